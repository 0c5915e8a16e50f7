"""Route events to sinks: gate, cascade, content availability, dead letters,
and the net change a keyed sink must apply.

The configured indexers are configuration (a handful of rows), so they are
collected once and turned into a literal array: giving every target one row per
indexer is an ``explode`` of that array, not a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.config import FILE_TARGETS, JCRXML, KEYED_TARGETS, NAMEDFIELDS
from graphsync.functions.archive import has_archive_path

RDF_LANGS = ("TURTLE", "N-TRIPLES", "N3", "RDF/XML", "RDF/XML-ABBREV")


@dataclass(frozen=True)
class Indexer:
    indexer: str
    content_kind: str
    target: str
    rdf_lang: str | None = None
    extension: str | None = None
    index_name: str | None = None


def load_indexers(indexers: DataFrame) -> list[Indexer]:
    """Read the indexer configuration (a few rows) and validate it up front."""
    rows = indexers.collect()
    out = [Indexer(r["indexer"], r["content_kind"], r["target"], r["rdf_lang"],
                   r["extension"], r["index_name"]) for r in rows]
    for ix in out:
        if ix.target == "rdf_file" and (ix.rdf_lang or "TURTLE") not in RDF_LANGS:
            raise ValueError(f"unsupported RDF language {ix.rdf_lang!r} for {ix.indexer}")
    return sorted(out, key=lambda ix: ix.indexer)


def indexer_array(indexers: list[Indexer]) -> Column:
    """Literal array of (indexer, content_kind, target, extension) structs."""
    return F.array(*[F.struct(F.lit(ix.indexer).alias("indexer"),
                              F.lit(ix.content_kind).alias("content_kind"),
                              F.lit(ix.target).alias("target"),
                              F.lit(ix.extension or default_extension(ix)).alias("extension"))
                     for ix in indexers]) if indexers else F.array().cast(
        "array<struct<indexer:string,content_kind:string,target:string,extension:string>>")


def default_extension(ix: Indexer) -> str:
    if ix.content_kind == JCRXML:
        return ".jcr.xml"
    if ix.target == "rdf_file":
        return ".nt" if (ix.rdf_lang or "") == "N-TRIPLES" else ".ttl"
    return ""


def upsert_targets(events: DataFrame, facts: DataFrame, chains: DataFrame) -> DataFrame:
    """Every upsert target: the event's own uri (hop 0) and each cascade parent.

    Returns seq, ts, hop, uri, cause, child. A cascade starts only from a
    found upsert; chains already encode the binary and system-area rules.
    """
    upserts = events.where(F.col("op") == "upsert")
    own = upserts.select("seq", "ts", F.lit(0).alias("hop"), "uri",
                         F.lit("event").alias("cause"), F.lit(None).cast("string").alias("child"))
    parents = (upserts.join(chains.withColumnRenamed("uri", "target"),
                            F.col("uri") == F.col("origin"))
               .select("seq", "ts", "hop", F.col("target").alias("uri"),
                       F.lit("parent").alias("cause"), "child"))
    return own.unionByName(parents)


def _content_reason(ix: Column) -> Column:
    """Why an indexable target gets no action on indexer ``ix``; NULL to act."""
    return (F.when(ix["content_kind"] == NAMEDFIELDS, F.col("fields_reason"))
            .when((ix["content_kind"] == JCRXML) & ~F.col("has_export"), F.lit("export_missing")))


def look_up(events: DataFrame, facts: DataFrame, chains: DataFrame, cause_event: str = "event") -> DataFrame:
    """Every removal and upsert target once, with what decides its actions.

    Columns: seq, ts, hop, uri, op, cause, found, parse_error, indexable,
    fields_reason, has_export; the last five are NULL for removals.
    """
    targets = upsert_targets(events, facts, chains).select(
        "seq", "ts", "hop", "uri", F.lit("upsert").alias("op"),
        F.when(F.col("cause") == "event", F.lit(cause_event)).otherwise(F.col("cause")).alias("cause"))
    narrow = facts.select("uri", "found", "parse_error", "indexable", "fields_reason", "has_export")
    removals = events.where(F.col("op") == "remove").select(
        "seq", "ts", F.lit(0).alias("hop"), "uri", "op", F.lit("event").alias("cause"))
    # A resource may receive a large share of all events: adaptive execution
    # splits the partition that holds it.
    looked_up = targets.join(narrow, "uri", "left").select(*targets.columns, *narrow.columns[1:])
    return looked_up.unionByName(removals, allowMissingColumns=True)


def fan_out(looked_up: DataFrame, indexers: list[Indexer]) -> DataFrame:
    """All routing outcomes, actions and rejects together, from ``look_up``.

    Columns: seq, ts, hop, uri, op, cause, indexer, target, content_kind,
    extension, reason. A row with reason NULL is an action of route_to_sinks;
    other rows are dead letters (indexer NULL for lookup failures).
    """
    event, upsert = ["seq", "ts", "hop", "uri", "op", "cause"], F.col("op") == "upsert"
    parts = ["indexer", "target", "content_kind", "extension"]
    failed = looked_up.where(upsert & ~F.coalesce(F.col("found"), F.lit(False))).select(
        *event, *[F.lit(None).cast("string").alias(c) for c in parts],
        F.when(F.coalesce(F.col("parse_error"), F.lit(False)), F.lit("parse_error"))
        .otherwise(F.lit("lookup_failed")).alias("reason"))
    routed = (looked_up.where(~upsert | (F.col("found") & F.col("indexable")))
              .select("*", F.explode(indexer_array(indexers)).alias("ix"))
              .select(*event, *[F.col("ix")[c].alias(c) for c in parts],
                      F.when(upsert, _content_reason(F.col("ix"))).alias("reason")))
    return failed.unionByName(routed)


def outcomes(events: DataFrame, facts: DataFrame, chains: DataFrame,
             indexers: list[Indexer], cause_event: str = "event") -> DataFrame:
    """All routing outcomes of the events, as ``fan_out`` gives them."""
    return fan_out(look_up(events, facts, chains, cause_event), indexers)


def actions_of(outcome: DataFrame) -> DataFrame:
    """route_to_sinks: the actions among the outcomes."""
    return (outcome.where(F.col("reason").isNull() & F.col("indexer").isNotNull())
            .select("seq", "hop", "uri", "op", "cause", "indexer"))


def sink_rejects(actions: DataFrame) -> DataFrame:
    """Actions refused by file sinks: 'trailing_slash' for ids ending in '/',
    then 'bad_path' where the archive path cannot be built.

    ``actions`` carries target. Returns the action columns plus ``reject``.
    """
    is_file = F.col("target").isin(*FILE_TARGETS)
    is_archive = F.col("target").isin("rdf_file", "xml_file")
    return actions.withColumn(
        "reject",
        F.when(is_file & F.col("uri").endswith("/"), F.lit("trailing_slash"))
        .when(is_archive & ~has_archive_path(F.col("uri")), F.lit("bad_path")))


def dead_letter_rows(outcome: DataFrame) -> DataFrame:
    """Dead letters of routing: lookups, missing content and file-sink refusals."""
    routed = outcome.where(F.col("reason").isNotNull()).select(
        "seq", "hop", "uri", "indexer", "reason")
    acted = sink_rejects(outcome.where(F.col("reason").isNull() & F.col("indexer").isNotNull()))
    refused = acted.where(F.col("reject").isNotNull()).select(
        "seq", "hop", "uri", "indexer", F.col("reject").alias("reason"))
    return routed.unionByName(refused)


def latest_actions(events: DataFrame, facts: DataFrame, chains: DataFrame,
                   indexers: list[Indexer], keyed_only: bool = True) -> DataFrame:
    """The last action per (indexer, uri) of keyed sinks, by order key (seq, -hop).

    Equal to taking the latest row of route_to_sinks per (indexer, uri), but
    computed from per-resource summaries: whether an upsert of u acts on an
    indexer depends on u alone, so only the last upsert and last removal of
    each uri (and of each cascading origin) can win. The events are reduced to
    those maxima by a map-side partial aggregation before any join, so a hot
    resource costs one row per task, not one per event.
    """
    chosen = [ix for ix in indexers if ix.target in KEYED_TARGETS] if keyed_only else indexers
    ixs = indexer_array(chosen)
    last = events.groupBy("uri").agg(
        F.max(F.when(F.col("op") == "upsert", F.col("seq"))).alias("last_upsert"),
        F.max(F.when(F.col("op") == "remove", F.col("seq"))).alias("last_remove"))
    upserted = last.where(F.col("last_upsert").isNotNull()).select(
        "uri", F.col("last_upsert").alias("seq"))
    own = upserted.select("uri", "seq", F.lit(0).alias("hop"))
    cascaded = (upserted.withColumnRenamed("uri", "origin")
                .join(chains.withColumnRenamed("uri", "target"), "origin")
                .select(F.col("target").alias("uri"), "seq", "hop"))
    candidates = own.unionByName(cascaded)
    narrow = facts.select("uri", "found", "indexable", "fields_reason", "has_export")
    acting = (candidates.join(narrow, "uri")
              .where(F.col("found") & F.col("indexable"))
              .select("uri", "seq", "hop", "fields_reason", "has_export",
                      F.explode(ixs).alias("ix"))
              .where(_content_reason(F.col("ix")).isNull())
              .select(F.col("ix.indexer").alias("indexer"), "uri", F.lit("upsert").alias("op"),
                      "seq", "hop"))
    removed = (last.where(F.col("last_remove").isNotNull())
               .select("uri", F.col("last_remove").alias("seq"), F.explode(ixs).alias("ix"))
               .select(F.col("ix.indexer").alias("indexer"), "uri", F.lit("remove").alias("op"),
                       "seq", F.lit(0).alias("hop")))
    both = acting.unionByName(removed)
    best = both.groupBy("indexer", "uri").agg(
        F.max_by(F.struct("op", "seq", "hop"), F.struct(F.col("seq"), -F.col("hop"))).alias("a"))
    return best.select("indexer", "uri", "a.op", "a.seq", "a.hop")
