"""Ready-made jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(``<name>.parquet`` per table) and returns a DataFrame; nothing is collected.
They are the entry points a scheduler or notebook calls; the operators they
wire together live in ``graphsync.operators``, ``graphsync.sources`` and
``graphsync.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.config import DEFAULT_VOCABULARY, FILE_TARGETS
from graphsync.functions.archive import archive_path as archive_path_expr
from graphsync.functions.archive import journal_name as journal_name_expr
from graphsync.functions.rdf_text import serialize
from graphsync.functions.uris import event_uri as event_uri_expr
from graphsync.operators import events as ev
from graphsync.operators import mapping as mp
from graphsync.operators import reindex as rx
from graphsync.operators import search as se
from graphsync.operators import triples as tx
from graphsync.operators.routing import sink_rejects
from graphsync.plans.run import IndexerRun
from graphsync.plans.store import SinkStore, scratch_root
from graphsync.session import cut_lineage
from graphsync.sources import resources as rs
from graphsync.sources import transforms as tr
from graphsync.sources.tables import read_table, table_path

V = DEFAULT_VOCABULARY


# --- change stream -----------------------------------------------------------

def read_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct delivered messages, columns unchanged."""
    return ev.distinct_messages(read_table(spark, base_dir, "change_messages"))


def event_uri(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource URI of each distinct message."""
    return read_change_events(spark, base_dir).select(
        "seq", event_uri_expr(F.col("base_url"), F.col("identifier")).alias("uri"))


def reject_malformed_events(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Messages whose URI cannot be built or does not parse, with the reason; written to the store's dead letters."""
    return _published(spark, store_root, "malformed", "dead_letters", ev.reject_malformed(read_change_events(spark, base_dir)))


def classify_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each well-formed message marked 'remove' or 'upsert'."""
    return IndexerRun(spark, base_dir).events.select("seq", "uri", "op")


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed resource events (seq, ts, uri, op): the input of every sink job."""
    return IndexerRun(spark, base_dir).events


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the broker delivered more than once."""
    return ev.redelivery_report(read_table(spark, base_dir, "change_messages"))


def events_per_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts, removals and seq range per resource: exposes hot resources."""
    return ev.events_per_resource(IndexerRun(spark, base_dir).events)


# --- resources ---------------------------------------------------------------

def current_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest fetch of each resource and whether it is available."""
    return rs.current_resources(read_table(spark, base_dir, "resources"), "fetched_at", "status", "available")


def fetch_resources_live(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Current headers and description of each upserted resource, from the recorded HTTP answers.

    The rows become a new version of the store's resources table.
    """
    from graphsync.sources import web
    changed = IndexerRun(spark, base_dir).events.where(F.col("op") == "upsert").select("uri")
    found = web.look_up(changed, read_table(spark, base_dir, "http_responses"))
    return _published(spark, store_root, "fetched", "resources", web.as_resources(found))


def mirror_repository(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every resource that a crawl from the repository's root reaches over its recorded HTTP answers.

    Found descriptions become a new version of the store's resources table, failed
    lookups its dead letters.
    """
    from graphsync.plans.mirror import mirror
    from graphsync.sources import web
    reached = cut_lineage(mirror(read_table(spark, base_dir, "http_responses"), V.root))
    store = _store(spark, store_root, "mirror")
    store.publish("resources", web.as_resources(reached.where("found")))
    store.publish("dead_letters", reached.where("not found").select(
        "uri", F.when(F.col("status") == 200, "parse_error").otherwise("lookup_failed").alias("reason")))
    return reached.select("uri", "description", "status", "found", "triples")


def resolve_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """URI whose RDF describes each resource."""
    return rs.resolve_description(rs.current_resources(read_table(spark, base_dir, "resources"), "link_headers"))


def parse_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triples of every available resource whose body parses, one graph per resource."""
    return rs.explode_triples(IndexerRun(spark, base_dir).profile)


def fetch_xml_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """XML export bytes of resources fetched with status 200."""
    return rs.xml_exports(rs.current_resources(read_table(spark, base_dir, "resources"), "status", "xml_export"))


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each upsert with the current state of its resource."""
    run = IndexerRun(spark, base_dir)
    upserts = run.events.where(F.col("op") == "upsert").select("seq", "uri")
    facts = run.facts.select("uri", "status", "found", "n_triples")
    return upserts.join(facts, "uri", "left").select(
        "seq", "uri", "status", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        F.coalesce(F.col("n_triples"), F.lit(0)).cast("long").alias("triples"))


def filter_indexable(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indexing gate for each found upsert."""
    run = IndexerRun(spark, base_dir)
    upserts = run.events.where(F.col("op") == "upsert").select("seq", "uri")
    return (upserts.join(run.facts.where("found").select("uri", "indexable"), "uri")
            .select("seq", "uri", "indexable"))


def cascade_to_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent upserts triggered by upserted binaries, up the chain."""
    run = IndexerRun(spark, base_dir)
    upserts = run.events.where(F.col("op") == "upsert").select("seq", F.col("uri").alias("origin"))
    return upserts.join(run.chains, "origin").select("seq", "hop", "uri", "child")


def resolve_transform_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transform key of each resource and the subject it runs on."""
    return IndexerRun(spark, base_dir).keyed


def _selected(run: IndexerRun) -> DataFrame:
    keyed = run.profile.where(F.col("transform_key").isNotNull()).select(
        "uri", "transform_subject", "transform_key", "subject_types", "triples")
    return mp.select_mapping(keyed, run.tables.field_mappings)


def select_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping picked for each keyed resource by key and RDF type."""
    return (_selected(IndexerRun(spark, base_dir)).where(F.col("node_type").isNotNull())
            .select("uri", F.col("transform_subject").alias("subject"), "transform_key",
                    "node_type"))


def project_named_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named fields computed in the cluster from the mapping rules and the graph."""
    run = IndexerRun(spark, base_dir)
    return mp.project_named_fields(_selected(run), run.tables.field_mappings)


def load_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supported rules of the stored mapping programs."""
    return mp.load_mappings(read_table(spark, base_dir, "field_mappings"))


def mapping_dead_letters(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Rejected mapping rules, and resources whose transform key selects no mapping; written to the store's dead letters."""
    run = IndexerRun(spark, base_dir)
    rules = mp.mapping_dead_letters(run.tables.field_mappings).select(
        F.lit("bad_rule").alias("reason"), "transform_key", "node_type", "line_no", "line",
        F.lit(None).cast("string").alias("uri"))
    unmapped = _selected(run).where(F.col("mapping_error").isNotNull()).select(
        F.col("mapping_error").alias("reason"), "transform_key", "uri")
    return _published(spark, store_root, "mapping-letters", "dead_letters", rules.unionByName(unmapped, allowMissingColumns=True))


def audit_containment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Containment links that only the container or only the child states."""
    from graphsync.plans import reindex as rp
    run = IndexerRun(spark, base_dir)
    return rp.one_sided_links(run.profile, run.vocab)


# --- transform responses -----------------------------------------------------

def fetch_transform_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored response status for each resource's transform subject and key."""
    run = IndexerRun(spark, base_dir)
    return tr.response_status(run.keyed, run.tables.transform_results)


def parse_named_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted responses decoded to one row per value."""
    return tr.parse_named_fields(IndexerRun(spark, base_dir).decoded)


def collect_named_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted responses as one value list per field."""
    return tr.collect_named_fields(IndexerRun(spark, base_dir).decoded)


def format_named_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal text of each accepted record."""
    return tr.format_named_fields(IndexerRun(spark, base_dir).decoded)


def build_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search document rows of every resource with an accepted record."""
    return IndexerRun(spark, base_dir).documents


# --- routing -------------------------------------------------------------------

def route_to_sinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered per-indexer action log."""
    return IndexerRun(spark, base_dir).actions


def latest_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last action per keyed indexer and resource."""
    return IndexerRun(spark, base_dir).latest()


def dead_letters(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every rejected message, lookup and sink action, with its reason; written to the store's dead letters."""
    letters = IndexerRun(spark, base_dir).dead_letters.dropDuplicates(["seq", "hop", "indexer", "reason"])
    return _published(spark, store_root, "letters", "dead_letters", letters)


def dead_letter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters counted by reason and indexer."""
    letters = dead_letters(spark, base_dir)
    return letters.groupBy("reason", "indexer").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("uri").alias("uris"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


# --- search index ----------------------------------------------------------------

def _search_latest(run: IndexerRun, name: str = "search") -> DataFrame:
    return run.latest().where(F.col("indexer") == name).select("uri", "op", "seq", "hop")


def maintain_search_index(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """The search index after the change log, from the stored prior index.

    It becomes a new version of the store's table.
    """
    run = IndexerRun(spark, base_dir)
    index = se.apply_latest(run.tables.search_index, _search_latest(run), run.documents)
    return _published(spark, store_root, "search", "search", index, run)


def search_index_from_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search index after the change log, starting empty."""
    run = IndexerRun(spark, base_dir)
    empty = run.tables.search_index.limit(0)
    return se.apply_latest(empty, _search_latest(run), run.documents).select(
        "doc_id", "field", "pos", "value")


def search_index_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the change log altered each document of the search index."""
    run = IndexerRun(spark, base_dir)
    before = run.tables.search_index
    after = se.apply_latest(before, _search_latest(run), run.documents)
    return se.index_changes(before, after)


def stale_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexed documents whose resource is gone or no longer indexable."""
    run = IndexerRun(spark, base_dir)
    docs = run.tables.search_index.select("doc_id").distinct()
    facts = run.facts.select(F.col("uri").alias("doc_id"), "found", "indexable")
    reason = (F.when(F.col("found").isNull(), F.lit("missing"))
              .when(~F.col("found"), F.lit("unavailable"))
              .when(~F.col("indexable"), F.lit("not_indexable")))
    return (docs.join(facts, "doc_id", "left").select("doc_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def get_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored documents of the resources named by the change log."""
    run = IndexerRun(spark, base_dir)
    asked = run.events.select(F.col("uri").alias("doc_id")).distinct()
    return run.tables.search_index.join(asked, "doc_id", "left_semi").select(
        "doc_id", "field", "pos", "value")


def search_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose 'subject' field holds the term 'goats'."""
    return se.search_term(read_table(spark, base_dir, "search_index"), "subject", "goats")


def search_phrase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose 'title' field holds the phrase 'quoted part'."""
    return se.search_phrase(read_table(spark, base_dir, "search_index"), "title", "quoted part")


def _store(spark: SparkSession, root: str | None, label: str) -> SinkStore:
    """The sink store at ``root``, by default a new folder beside the checkpoints."""
    return SinkStore(spark, root or scratch_root(spark, label))


def _published(spark: SparkSession, root: str | None, label: str, name: str, df: DataFrame, run: IndexerRun | None = None) -> DataFrame:
    """Write ``df`` as a new version of the store's table ``name`` and return what was written.

    With ``run`` the store also records the highest seq of its messages as applied to the table.
    """
    store = _store(spark, root, label)
    store.publish(name, df, {} if run is None else {name: run.messages.agg(F.max("seq")).first()[0]})
    return store.read(name, df.schema).select(*df.columns)


def _record_of(run: IndexerRun) -> DataFrame:
    """(uri, fields) of the accepted record of each keyed resource."""
    records = run.decoded.where("ok").select(F.col("subject").alias("transform_subject"),
                                             "transform_key", "fields")
    return (run.profile.where(F.col("transform_key").isNotNull())
            .select("uri", "transform_subject", "transform_key")
            .join(records, ["transform_subject", "transform_key"]).select("uri", "fields"))


def export_search_updates(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Add and delete-by-id commands for an external search server.

    They are also written under ``folder`` as JSON lines with one commit.
    """
    from graphsync.operators.exports import search_commands, write_search_updates
    run = IndexerRun(spark, base_dir)
    commands = cut_lineage(search_commands(_search_latest(run), _record_of(run)))
    write_search_updates(commands, folder or scratch_root(spark, "search-updates"))
    return commands


def export_bulk_index(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Bulk index and delete actions for a document-store sink, also written under ``folder``."""
    from graphsync.operators.exports import bulk_actions, write_bulk_index
    run = IndexerRun(spark, base_dir)
    ix = run.indexer("bulk")
    index_name = (ix.index_name if ix and ix.index_name else "index/record")
    actions = cut_lineage(bulk_actions(_search_latest(run, "bulk"), _record_of(run), index_name))
    write_bulk_index(actions, index_name, folder or scratch_root(spark, "bulk-index"))
    return actions


def reconcile_search_index(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Documents to add, replace or delete so that the search index matches the repository.

    The repaired index becomes a new version of the store's table.
    """
    from graphsync.plans import repair
    run = IndexerRun(spark, base_dir)
    repairs = cut_lineage(repair.search_repairs(run))
    _store(spark, store_root, "search-repair").publish("search", repair.repaired_search_index(run, repairs))
    return repairs


def compare_field_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that differ between stored transform responses and the mapping rules."""
    from graphsync.plans import repair
    run = IndexerRun(spark, base_dir)
    selected = _selected(run)
    mapped = mp.project_named_fields(selected, run.tables.field_mappings)
    return repair.field_differences(_record_of(run), mapped, selected.where("node_type is not null").select("uri"))


# --- file sinks ------------------------------------------------------------------

def _file_actions(run: IndexerRun) -> DataFrame:
    acts = run.outcomes.where(F.col("reason").isNull() & F.col("indexer").isNotNull())
    return sink_rejects(acts.where(F.col("target").isin(*FILE_TARGETS)))


def reject_trailing_slash(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-sink actions refused because the uri ends in '/'."""
    return (_file_actions(IndexerRun(spark, base_dir))
            .where(F.col("reject") == "trailing_slash")
            .select("seq", "hop", "uri", "indexer", "op"))


def archive_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive file path of each resource named by the change log ('.ttl')."""
    uris = IndexerRun(spark, base_dir).events.select("uri").distinct()
    return uris.select("uri", archive_path_expr(F.col("uri"), ".ttl").alias("path"))


def journal_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry name of each journal action."""
    run = IndexerRun(spark, base_dir)
    acts = run.outcomes.where(F.col("reason").isNull() & (F.col("indexer") == "journal"))
    return acts.select("seq", "hop", "uri", journal_name_expr(F.col("uri"), F.col("ts")).alias("name"))


def serialize_graphs(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Each parsed graph rendered in the language of each RDF-file indexer.

    Graphs that a language can't express go to the store's dead letters.
    """
    run = IndexerRun(spark, base_dir)
    langs = sorted({ix.rdf_lang or "TURTLE" for ix in run.indexers if ix.target == "rdf_file"})
    graphs = run.profile.where("found").select(F.col("uri").alias("graph"), "triples")
    parts = [graphs.select("graph", F.lit(lang).alias("rdf_lang"),
                           F.size("triples").cast("long").alias("n"),
                           serialize(F.col("triples"), lang).alias("content"))
             .withColumnRenamed("n", "triples") for lang in langs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = cut_lineage(out)
    _store(spark, store_root, "unwritable").publish("dead_letters", out.where("content is null").select(
        F.col("graph").alias("uri"), F.concat(F.lit("not expressible in "), "rdf_lang").alias("reason")))
    return out.where("content is not null")


def archive_rdf(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Final RDF archive: one file per (indexer, path), written as ``folder/indexer/path``.

    The table itself lies in a store under ``folder/_table``.
    """
    from graphsync.operators.archive import export_tree, rdf_archive
    folder = folder or scratch_root(spark, "rdf-archive")
    files = _published(spark, f"{folder}/_table", "", "rdf_files", rdf_archive(IndexerRun(spark, base_dir)))
    refused = export_tree(files.withColumn("path", F.concat_ws("/", "indexer", "path")), folder)
    _store(spark, f"{folder}/_table", "").publish("dead_letters", refused)
    return files


def archive_xml(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Final XML archive: one file per path, the last write wins; written under ``folder``.

    The table itself lies in a store under ``folder/_table``.
    """
    from graphsync.operators.archive import export_tree, xml_archive
    folder = folder or scratch_root(spark, "xml-archive")
    files = _published(spark, f"{folder}/_table", "", "xml_files", xml_archive(IndexerRun(spark, base_dir)))
    _store(spark, f"{folder}/_table", "").publish("dead_letters", export_tree(files, folder))
    return files


def journal_named_fields(spark: SparkSession, base_dir: str, folder: str | None = None, store_root: str | None = None) -> DataFrame:
    """Journal entries: one per named-field action, the whole history kept.

    They are added to the store's journal as one batch. With ``folder`` they are
    also exported as files.
    """
    from graphsync.operators.archive import export_tree, journal_entries, journal_files
    entries = _published(spark, store_root, "journal", "journal", journal_entries(IndexerRun(spark, base_dir)))
    if folder:
        export_tree(journal_files(entries), folder)
    return entries


def restore_triples_from_archive(spark: SparkSession, base_dir: str, indexer: str = "rdf_archive",
                                 store_root: str | None = None) -> DataFrame:
    """Triples of all archived resources, read back from the archive's files.

    They become a new version of the store's triple index.
    """
    from graphsync.plans import repair
    store = _store(spark, store_root, "restored")
    triples = cut_lineage(repair.restored_triples(IndexerRun(spark, base_dir), indexer, f"{store.root}/files"))
    store.publish("triples", triples)
    return triples


def record_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which resources were updated and which removed."""
    run = IndexerRun(spark, base_dir)
    return run.actions.where(F.col("indexer") == "notify").select("uri", "op").distinct()


# --- triple index --------------------------------------------------------------

def uri_in_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored IRI object lies within its subject."""
    return tx.uri_in_scope(read_table(spark, base_dir, "triple_store"))


def _removals(run: IndexerRun) -> DataFrame:
    return run.events.where(F.col("op") == "remove").select("seq", "uri")


def removal_scope_linked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects each removal deletes: the root and its linked in-scope objects."""
    run = IndexerRun(spark, base_dir)
    return tx.removal_scope_linked(_removals(run), run.tables.triple_store)


def removal_scope_subtree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored subject within each removed resource."""
    run = IndexerRun(spark, base_dir)
    return tx.removal_scope_subtree(_removals(run), run.tables.triple_store)


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored triples about each changed resource."""
    run = IndexerRun(spark, base_dir)
    return tx.describe(run.tables.triple_store, run.events)


def match_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Children found by their parent link."""
    return tx.match_triples(read_table(spark, base_dir, "triple_store"), V.parent_predicate)


def count_described_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored triple count of each changed resource."""
    run = IndexerRun(spark, base_dir)
    return tx.count_described_triples(run.tables.triple_store, run.events)


# --- reindex -------------------------------------------------------------------

def validate_reindex_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, message and recursion of each reindex request."""
    return rx.validate_requests(read_table(spark, base_dir, "reindex_requests"))


def reindex_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts of the roots of non-recursive reindex requests."""
    from graphsync.plans import reindex as rp
    return rp.reindex_resources(IndexerRun(spark, base_dir))


def reindex_recursive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources reachable from each recursive request's root."""
    from graphsync.plans import reindex as rp
    return rp.reindex_recursive(IndexerRun(spark, base_dir)).drop("depth")


def crawl_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least containment depth of each resource a recursive reindex reaches."""
    from graphsync.plans import reindex as rp
    return rp.reindex_recursive(IndexerRun(spark, base_dir)).select("request_id", "uri", "depth")


def _reindex(run: IndexerRun, store: SinkStore, targets: DataFrame) -> DataFrame:
    """Upsert the targets in every sink and return what was upserted where."""
    from graphsync.plans import reindex as rp
    from graphsync.plans.batch import apply_upserts
    apply_upserts(run, store, targets)
    return rp.upserts_of(run, targets)


def reindex_from_requests(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every upsert the reindex requests cause, per indexer, applied to the store's sinks.

    The store's table ``reindex_answers`` holds the status and message of each request.
    """
    from graphsync.plans import reindex as rp
    from graphsync.plans.batch import seed_from_tables
    run = IndexerRun(spark, base_dir)
    store = _store(spark, store_root, "reindex")
    if not store.labels():
        seed_from_tables(store, run)
    upserts = _reindex(run, store, rp.targets_of(run))
    store.publish("reindex_answers", rx.validate_requests(run.tables.reindex_requests).select("request_id", "status", "message"))
    return upserts


def crawl_from_change_log(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every upsert of a reindex from the parents of all removed resources.

    The sinks get the change log first, then these upserts.
    """
    from graphsync.plans import reindex as rp
    run = IndexerRun(spark, base_dir)
    store = _store(spark, store_root, "crawl")
    _apply_log(run, store)
    return _reindex(run, store, rp.parents_of_removed(run)).drop("request_id")


def full_rebuild(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Search index rebuilt from empty by a recursive reindex of the repository root.

    It becomes a new version of the store's table.
    """
    from graphsync.plans import reindex as rp
    rebuilt = cut_lineage(rp.full_rebuild(IndexerRun(spark, base_dir), V.root))
    _store(spark, store_root, "rebuild").publish("search", rebuilt.withColumn("indexed_seq", F.lit(0).cast("long")))
    return rebuilt


def unreachable_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available resources no container lists, which a full rebuild would miss."""
    from graphsync.plans import reindex as rp
    return rp.unreachable_resources(IndexerRun(spark, base_dir), V.root)


# --- triple index maintenance ------------------------------------------------------

def _triple_run(run: IndexerRun, ops: tuple[str, ...] = ("upsert", "remove"), subtree: bool = False):
    from graphsync.operators.triple_index import TripleIndexRun
    acts = run.actions.where((F.col("indexer") == "triples") & F.col("op").isin(*ops))
    graphs = run.profile.where("found").select("uri", "triples")
    return TripleIndexRun(run.tables.triple_store, acts, graphs, subtree=subtree)


def delete_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored triple index after the removals of the change log alone."""
    return _triple_run(IndexerRun(spark, base_dir), ("remove",)).final_index()


def replace_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored triple index after the routed upserts alone."""
    return _triple_run(IndexerRun(spark, base_dir), ("upsert",)).final_index()


def maintain_triple_index(spark: SparkSession, base_dir: str, store_root: str | None = None, subtree: bool = False) -> DataFrame:
    """The triple index after the whole ordered change log.

    It becomes a new version of the store's table. With ``subtree`` a removal
    deletes all that lies within the resource, not only what it links to.
    """
    run = IndexerRun(spark, base_dir)
    return _published(spark, store_root, "triples", "triples", _triple_run(run, subtree=subtree).final_index(), run)


def export_sparql_updates(spark: SparkSession, base_dir: str, folder: str | None = None,
                          form: bool = False) -> DataFrame:
    """SPARQL Update requests that bring an external store along, per action.

    They are also written under ``folder`` in order, with ``form`` as form-encoded bodies.
    """
    from graphsync.operators.exports import write_sparql_updates
    requests = cut_lineage(_triple_run(IndexerRun(spark, base_dir)).requests())
    write_sparql_updates(requests, folder or scratch_root(spark, "sparql-updates"), form)
    return requests


def reconcile_triple_index(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Triples to insert or delete so that the triple index matches the repository.

    The repaired index becomes a new version of the store's table.
    """
    from graphsync.plans import repair
    run = IndexerRun(spark, base_dir)
    repairs = cut_lineage(repair.triple_repairs(run))
    _store(spark, store_root, "triple-repair").publish("triples", repair.repaired_triple_index(run, repairs))
    return repairs


def purge_removed_subtrees(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Entries of the maintained indexes that lie within a resource removed since they were written.

    Both indexes become new versions of the store's tables without them.
    """
    from graphsync.operators.audit import orphans
    run, store = IndexerRun(spark, base_dir), _store(spark, store_root, "purged")
    search = cut_lineage(se.apply_latest(run.tables.search_index, _search_latest(run), run.documents))
    triples = cut_lineage(_triple_run(run).final_index())
    stated = run.profile.where("found").select("uri", F.explode(F.array_distinct(F.transform("triples", lambda t: t["s"]))).alias("s"))
    upserted = run.actions.where("indexer = 'triples' and op = 'upsert'").groupBy("uri").agg(F.max("seq").alias("seq"))
    written = stated.join(upserted, "uri").groupBy("s").agg(F.max("seq").alias("written"))
    entries = (search.groupBy(F.col("doc_id").alias("entry")).agg(F.max("indexed_seq").alias("written")).withColumn("indexer", F.lit("search"))
               .unionByName(triples.select("s").distinct().join(written, "s", "left").select(
                   F.col("s").alias("entry"), "written", F.lit("triples").alias("indexer"))))
    found = cut_lineage(orphans(entries, _removals(run)))
    for table, index, key in (("search", search, "doc_id"), ("triples", triples, "s")):
        gone = found.where(F.col("indexer") == table).select(F.col("entry").alias(key))
        store.publish(table, index.join(gone, key, "left_anti"))
    return found


def resource_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each resource existed, from appearance to removal, and who changed it."""
    from graphsync.operators.audit import lifetimes
    run = IndexerRun(spark, base_dir)
    return lifetimes(run.events.join(run.distinct.select("seq", "user_name"), "seq"))


def unmapped_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Properties that indexable resources carry but their field mapping leaves out."""
    from graphsync.operators.audit import unmapped_properties as left_out
    run = IndexerRun(spark, base_dir)
    indexable = run.profile.where("indexable").select("uri")
    selected = _selected(run).where(F.col("node_type").isNotNull()).join(indexable, "uri", "left_semi")
    return left_out(selected, mp.load_mappings(run.tables.field_mappings))


# --- whole indexer: batch and stream ---------------------------------------------

def _restricted(spark: SparkSession, base_dir: str, only: list[str] | None) -> IndexerRun:
    ixs = read_table(spark, base_dir, "indexers")
    if only is not None:
        ixs = ixs.where(F.col("indexer").isin(*only))
    return IndexerRun(spark, base_dir, indexers=ixs)


def _apply_log(run: IndexerRun, store: SinkStore) -> None:
    """Apply the run's messages to every sink of the store; a new store starts from the stored indexes."""
    from graphsync.plans.batch import apply_messages, seed_from_tables
    last = store.last_version()
    if last is None:
        seed_from_tables(store, run)
    apply_messages(run, store, run.messages, 0 if last is None else last + 1)


def index_changes_batch(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the whole change log to every configured sink as one batch.

    Sink tables live under ``store_root``, by default a new folder beside the
    checkpoints. A later run with the same root applies only new messages. The
    result is the per-indexer count of all actions and rejects so far.
    """
    from graphsync.plans.batch import read_summary
    store = _store(spark, store_root, "index-batch")
    _apply_log(IndexerRun(spark, base_dir), store)
    return read_summary(store)


def _stream(spark: SparkSession, base_dir: str, only: list[str] | None = None,
            custom=()):
    from graphsync.plans.batch import seed_from_tables
    from graphsync.streaming.stream import run_to_end
    run = _restricted(spark, base_dir, only)
    root = scratch_root(spark, "index-stream")
    store = SinkStore(spark, root)
    seed_from_tables(store, run)
    checkpoint = root + "/_stream_checkpoint"
    run_to_end(run, store, table_path(base_dir, "change_messages"), checkpoint, custom_sinks=custom)
    return run, store, checkpoint


def stream_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the change stream into every sink; per-indexer totals."""
    from graphsync.plans.batch import read_summary
    _, store, _ = _stream(spark, base_dir)
    return read_summary(store)


def stream_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search index maintained alone from the change stream."""
    from graphsync.plans.batch import SEARCH
    _, store, _ = _stream(spark, base_dir, ["search"])
    return store.read("search", SEARCH)


def stream_triple_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The triple index maintained alone from the change stream."""
    from graphsync.plans.batch import TRIPLES
    _, store, _ = _stream(spark, base_dir, ["triples"])
    return store.read("triples", TRIPLES)


def resume_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the stream, restart it from its checkpoint and replay its last
    batch; the search index must be what one clean run gives."""
    from graphsync.plans.batch import SEARCH
    from graphsync.streaming.stream import replay_last_batch, run_to_end
    run, store, checkpoint = _stream(spark, base_dir)
    run_to_end(run, store, table_path(base_dir, "change_messages"), checkpoint)
    replay_last_batch(run, store, run.tables.change_messages)
    return store.read("search", SEARCH)


def custom_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions delivered to a registered sink ('custom', content kind RDF)."""
    from graphsync.plans.batch import CustomSink, apply_messages, seed_from_tables
    root = scratch_root(spark, "custom-sink")
    delivered_dir = root + "/delivered"

    def deliver(actions: DataFrame, label: str) -> None:
        # A removal hands over no graph, so it counts no triples.
        count = F.when(F.col("op") == "upsert", F.size("content"))
        actions.select("seq", "hop", "uri", "op", F.coalesce(count, F.lit(0)).cast("long").alias("triples")).write.mode(
            "overwrite").parquet(f"{delivered_dir}/{label}")

    run = IndexerRun(spark, base_dir)
    store = SinkStore(spark, root + "/sinks")
    seed_from_tables(store, run)
    apply_messages(run, store, run.messages, 0, (CustomSink("custom", "RDF", deliver),))
    return spark.read.parquet(f"{delivered_dir}/{store.labels()[-1]}")


def index_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources present in only one of the final search and triple indexes."""
    run = IndexerRun(spark, base_dir)
    search = se.apply_latest(run.tables.search_index, _search_latest(run), run.documents)
    triples = _triple_run(run).final_index()
    docs = search.select(F.col("doc_id").alias("uri")).distinct().withColumn("in_search", F.lit(True))
    subjects = triples.select(F.col("s").alias("uri")).distinct().withColumn("in_triples", F.lit(True))
    both = docs.join(subjects, "uri", "full").join(run.current.select("uri"), "uri", "left_semi")
    return (both.select("uri", F.coalesce("in_search", F.lit(False)).alias("in_search"),
                        F.coalesce("in_triples", F.lit(False)).alias("in_triples"))
            .where(F.col("in_search") != F.col("in_triples")))
