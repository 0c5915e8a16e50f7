"""Stored repository fetches: the current state of each resource, its parsed
graph and the facts the indexer derives from that graph.

The facts (indexable, binary, parent, transform key, node types, children) are
computed once per resource with array functions over its parsed triple array,
so no job explodes a graph just to test one triple, and joins from events to
resources are plain equi-joins on ``uri`` against one row per resource.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.config import DEFAULT_VOCABULARY, Vocabulary
from graphsync.functions.turtle import read_graphs
from graphsync.functions.uris import last_describedby

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "datatype", "lang"]


PROFILED = ("status", "link_headers", "rdf_body", "available", "has_export")


def current_resources(resources: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the latest fetch of each uri.

    Besides stored columns there are ``available`` (a usable body) and
    ``has_export``. Only what is asked for is read and shuffled: bodies and
    exports are most of the table.

    ``max_by`` keeps the latest fetch in one aggregation; rows equal in uri and
    fetched_at are copies, so ties do not matter.
    """
    ok = F.col("status") == 200
    flagged = resources.withColumns({"available": ok & F.col("rdf_body").isNotNull(),
                                     "has_export": ok & F.col("xml_export").isNotNull()})
    latest = flagged.groupBy("uri").agg(F.max_by(F.struct(*columns), "fetched_at").alias("r"))
    return latest.select("uri", "r.*")


def resolve_description(current: DataFrame) -> DataFrame:
    """The URI whose RDF describes each resource: the last describedby link, else itself."""
    return current.select("uri", F.coalesce(last_describedby(F.col("link_headers")),
                                            F.col("uri")).alias("description"))


def xml_exports(current: DataFrame) -> DataFrame:
    """Export bytes of each resource fetched with status 200 that has one."""
    return (current.where((F.col("status") == 200) & F.col("xml_export").isNotNull())
            .select("uri", F.col("xml_export").alias("export")))


def _objects(triples: Column, keep) -> Column:
    return F.transform(F.filter(triples, keep), lambda t: t["o"])


def resource_profile(current: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Parse each current resource and derive what the indexer needs from it.

    Columns: uri, status, available, parse_error (available but unparsable),
    found (available and parsed), triples (the parsed graph; NULL when not
    found), n_triples, indexable, cascades (a binary outside the system area),
    parent, transform_subject, transform_key, subject_types, children,
    has_export.
    """
    parsed = read_graphs(
        current.withColumn("__body", F.when(F.col("available"), F.col("rdf_body"))),
        "__body", "uri")
    uri = F.col("uri")
    triples = F.col("triples")
    link = last_describedby(F.col("link_headers"))
    meta = F.concat(uri, F.lit("/" + vocab.metadata_suffix))

    def is_type(t, subject, type_iri):
        return ((t["p"] == vocab.rdf_type) & (t["o_kind"] == "iri") & (t["o"] == type_iri)
                & subject(t))

    own_keys = F.array_min(_objects(triples, lambda t: (t["s"] == uri)
                                    & (t["p"] == vocab.transform_predicate)
                                    & (t["o_kind"] == "literal")))
    link_keys = F.array_min(_objects(triples, lambda t: (t["s"] == F.col("__link"))
                                     & (t["p"] == vocab.transform_predicate)
                                     & (t["o_kind"] == "literal")))
    found = F.coalesce(F.col("parse_ok"), F.lit(False))
    profile = parsed.withColumn("__link", link).select(
        "uri", "status", "available",
        (F.col("available") & ~found).alias("parse_error"),
        found.alias("found"),
        F.when(found, triples).alias("triples"),
        F.when(found, F.size(triples)).otherwise(F.lit(0)).cast("long").alias("n_triples"),
        (found & F.exists(triples, lambda t: is_type(
            t, lambda x: (x["s"] == uri) | (x["s"] == meta), vocab.indexable_type))).alias("indexable"),
        (found & F.exists(triples, lambda t: is_type(t, lambda x: x["s"] == uri, vocab.binary_type))
         & ~uri.contains(vocab.system_marker)).alias("cascades"),
        F.when(found, F.array_min(_objects(
            triples, lambda t: (t["s"] == uri) & (t["p"] == vocab.parent_predicate)
            & (t["o_kind"] == "iri")))).alias("parent"),
        F.when(found & own_keys.isNotNull(), uri)
        .when(found & link_keys.isNotNull(), F.col("__link")).alias("transform_subject"),
        F.when(found, F.coalesce(own_keys, link_keys)).alias("transform_key"),
        F.when(found, F.array_distinct(_objects(
            triples, lambda t: (t["p"] == vocab.contains_predicate) & (t["o_kind"] == "iri"))))
        .alias("children"),
        "has_export",
    )
    subject_types = F.when(F.col("found") & F.col("transform_subject").isNotNull(), F.array_distinct(
        _objects(triples, lambda t: (t["s"] == F.col("transform_subject"))
                 & (t["p"] == vocab.rdf_type) & (t["o_kind"] == "iri"))))
    return profile.withColumn("subject_types", subject_types)


def explode_triples(profile: DataFrame, graph_col: str = "graph") -> DataFrame:
    """Long form of the parsed graphs: one row per (graph, triple)."""
    return (profile.where(F.col("found"))
            .select(F.col("uri").alias(graph_col), F.explode("triples").alias("t"))
            .select(graph_col, *[F.col("t." + c).alias(c) for c in TRIPLE_COLUMNS]))


# SQL statement of current_resources, for DuckDB over the stored tables.
CURRENT_RESOURCES_SQL = """
SELECT uri, fetched_at, status, (status = 200 AND rdf_body IS NOT NULL) AS available
FROM resources
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC) = 1
"""

FETCH_XML_EXPORTS_SQL = """
SELECT uri, xml_export AS export FROM (
  SELECT * FROM resources
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC) = 1)
WHERE status = 200 AND xml_export IS NOT NULL
"""
