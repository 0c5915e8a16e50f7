"""One indexing run over stored tables: every intermediate result, built once.

``IndexerRun`` wires the operators together lazily. Results several sinks
share (the parsed resources, their facts, the decoded transform responses and
the routing outcomes) are materialised in the checkpoint folder, so each
resource is looked up and parsed once per run however many sinks read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.config import DEFAULT_VOCABULARY, Vocabulary
from graphsync.operators import events as ev
from graphsync.operators import routing
from graphsync.operators.facts import cascade_chains, resource_facts
from graphsync.operators.search import build_documents
from graphsync.sources import resources as rs
from graphsync.sources import transforms as tr
from graphsync.session import cut_lineage
from graphsync.sources.tables import Tables


class IndexerRun:
    """Lazily built pieces of one run.

    messages: the change messages to apply (defaults to the stored table).
    indexers: the indexer configuration (defaults to the stored table).
    """

    def __init__(self, spark: SparkSession, base_dir: str, vocab: Vocabulary = DEFAULT_VOCABULARY,
                 messages: DataFrame | None = None, indexers: DataFrame | None = None,
                 persist: bool = True):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.vocab = vocab
        self._messages = messages
        self._indexers = indexers
        self._persist = persist
        self._persisted: list[DataFrame] = []

    STATIC = ("current", "profile", "decoded", "facts", "documents", "indexers")

    def for_messages(self, messages: DataFrame) -> "IndexerRun":
        """A run over other messages that shares this run's resource-side results.

        Resources, transform responses and the indexer configuration do not
        depend on the events, so a stream computes them once and every
        micro-batch reuses them.
        """
        other = IndexerRun(self.spark, self.tables.base_dir, self.vocab, messages=messages,
                           indexers=self._indexers, persist=self._persist)
        for name in self.STATIC:
            setattr(other, name, getattr(self, name))
        other._persisted = self._persisted
        return other

    def reopened(self) -> "IndexerRun":
        """A run over the same tables as they are now."""
        return IndexerRun(self.spark, self.tables.base_dir, self.vocab, self._messages, self._indexers, self._persist)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise a shared intermediate once, in the reliable checkpoint folder.

        Later plans then start from a scan of it: the resource parse is not
        repeated per sink, its large expression tree is not re-analysed by
        every plan built on it, and a lost executor does not redo the parse.
        """
        if self._persist:
            df = cut_lineage(df)
        return df

    def release(self) -> None:
        """Drop references to this run's materialised intermediates."""
        self._persisted.clear()

    # --- events ---------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        return self._messages if self._messages is not None else self.tables.change_messages

    @cached_property
    def distinct(self) -> DataFrame:
        return ev.distinct_messages(self.messages)

    @cached_property
    def events(self) -> DataFrame:
        return ev.decode(self.distinct, self.vocab)

    @cached_property
    def judged(self) -> DataFrame:
        """The messages, de-duplicated and decoded once for the routing and the dead letters."""
        return self._keep(ev.judge(self.distinct, self.vocab))

    @cached_property
    def stored_events(self) -> DataFrame:
        """``events``, read from the judged messages."""
        return ev.well_formed(self.judged)

    # --- resources ------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return rs.current_resources(self.tables.resources, *rs.PROFILED)

    @cached_property
    def profile(self) -> DataFrame:
        return self._keep(rs.resource_profile(self.current, self.vocab))

    @cached_property
    def decoded(self) -> DataFrame:
        return self._keep(tr.decode_responses(self.tables.transform_results))

    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(resource_facts(self.profile, self.tables.transform_results,
                                         self.decoded))

    @cached_property
    def keyed(self) -> DataFrame:
        """resolve_transform_key: resources with a parsed graph and a key."""
        return self.profile.where(F.col("transform_key").isNotNull()).select(
            "uri", F.col("transform_subject").alias("subject"), "transform_key")

    # --- routing --------------------------------------------------------------
    @cached_property
    def indexers(self) -> list[routing.Indexer]:
        source = self._indexers if self._indexers is not None else self.tables.indexers
        return routing.load_indexers(source)

    @cached_property
    def chains(self) -> DataFrame:
        origins = self.stored_events.where(F.col("op") == "upsert").select("uri")
        return cascade_chains(origins, self.facts)

    @cached_property
    def outcomes(self) -> DataFrame:
        # Stored before each target gets a row per indexer, which costs little and is many times larger.
        looked_up = self._keep(routing.look_up(self.stored_events, self.facts, self.chains))
        return routing.fan_out(looked_up, self.indexers)

    @cached_property
    def actions(self) -> DataFrame:
        return routing.actions_of(self.outcomes)

    @cached_property
    def dead_letters(self) -> DataFrame:
        return ev.message_dead_letters(self.judged).unionByName(
            routing.dead_letter_rows(self.outcomes))

    @cached_property
    def _latest_keyed(self) -> DataFrame:
        # Stored, or Spark would apply what sinks ask of a uri to every event before it aggregates.
        return self._keep(routing.latest_actions(self.stored_events, self.facts, self.chains, self.indexers))

    def latest(self, keyed_only: bool = True) -> DataFrame:
        if keyed_only:
            return self._latest_keyed
        return routing.latest_actions(self.stored_events, self.facts, self.chains, self.indexers,
                                      keyed_only)

    # --- content --------------------------------------------------------------
    @cached_property
    def documents(self) -> DataFrame:
        keyed = self.profile.where(F.col("transform_key").isNotNull()).select(
            "uri", "transform_subject", "transform_key")
        return build_documents(keyed, self.decoded)

    def indexer(self, name: str) -> routing.Indexer | None:
        return next((ix for ix in self.indexers if ix.indexer == name), None)
