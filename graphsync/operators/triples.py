"""Reads over the stored triple index and the scope of a removal.

"Within a resource" (itself, a path below it, a fragment of it) is a
``startswith`` test, which Spark can only join as a nested loop. The subtree
scope therefore explodes each stored subject into the resources that would
have it in scope (its prefixes ending before '/' or '#') and joins on equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.functions.uris import in_scope, scope_roots
from graphsync.sources.resources import TRIPLE_COLUMNS


def uri_in_scope(index: DataFrame) -> DataFrame:
    """Each distinct (s, o) with an IRI object, and whether o lies within s."""
    return (index.where(F.col("o_kind") == "iri").select("s", "o").distinct()
            .withColumn("in_scope", in_scope(F.col("o"), F.col("s"))))


def removal_scope_linked(removals: DataFrame, index: DataFrame) -> DataFrame:
    """Subjects a removal deletes: the root and its linked in-scope IRI objects.

    ``removals`` has seq and uri. One hop only; duplicates collapse.
    """
    links = (index.where(F.col("o_kind") == "iri")
             .where(in_scope(F.col("o"), F.col("s")))
             .select(F.col("s").alias("root"), F.col("o").alias("subject")).distinct())
    roots = removals.select("seq", F.col("uri").alias("root"))
    linked = roots.join(links, "root").select("seq", "root", "subject")
    own = roots.select("seq", "root", F.col("root").alias("subject"))
    return linked.unionByName(own).distinct()


def removal_scope_subtree(removals: DataFrame, index: DataFrame) -> DataFrame:
    """Every stored subject within each removed root, linked or not, and the root."""
    subjects = index.select("s").distinct()
    within = subjects.select(F.col("s").alias("subject"),
                             F.explode(scope_roots(F.col("s"))).alias("root")).distinct()
    roots = removals.select("seq", F.col("uri").alias("root"))
    found = roots.join(within, "root").select("seq", "root", "subject")
    own = roots.select("seq", "root", F.col("root").alias("subject"))
    return found.unionByName(own).distinct()


def describe(index: DataFrame, uris: DataFrame) -> DataFrame:
    """Stored triples whose subject is one of ``uris`` (outbound only)."""
    return index.join(uris.select(F.col("uri").alias("s")).distinct(), "s", "left_semi") \
        .select(*TRIPLE_COLUMNS)


def match_triples(index: DataFrame, predicate: str) -> DataFrame:
    """Bindings of (?child, predicate, ?parent), with the object's kind."""
    return (index.where(F.col("p") == predicate)
            .select(F.col("s").alias("child"), F.col("o").alias("parent"),
                    F.col("o_kind").alias("kind")).distinct())


def count_described_triples(index: DataFrame, uris: DataFrame) -> DataFrame:
    """Stored triple count of each uri, 0 when it has none.

    The index is aggregated per subject first (partial aggregation), then
    joined to the uris, so a subject with many triples is one row in the join.
    """
    counts = index.groupBy("s").agg(F.count(F.lit(1)).alias("triples"))
    return (uris.select("uri").distinct()
            .join(counts, F.col("uri") == F.col("s"), "left")
            .select("uri", F.coalesce(F.col("triples"), F.lit(0)).cast("long").alias("triples")))


# SQL statements of the same reads, for DuckDB over the stored tables.
URI_IN_SCOPE_SQL = """
SELECT s, o, (o = s OR starts_with(o, s || '/') OR starts_with(o, s || '#')) AS in_scope
FROM (SELECT DISTINCT s, o FROM triple_store WHERE o_kind = 'iri')
"""

MATCH_TRIPLES_SQL = """
SELECT DISTINCT s AS child, o AS parent, o_kind AS kind FROM triple_store
WHERE p = 'http://vocab.example.net/repository#hasParent'
"""

_CHANGED_URIS_SQL = "SELECT DISTINCT uri FROM ({events})"

DESCRIBE_SQL = """
SELECT t.s, t.p, t.o, t.o_kind, t.datatype, t.lang FROM triple_store t
WHERE t.s IN ({changed})
"""

COUNT_DESCRIBED_TRIPLES_SQL = """
SELECT u.uri, count(t.s) AS triples
FROM ({changed}) u LEFT JOIN triple_store t ON t.s = u.uri GROUP BY u.uri
"""

REMOVAL_SCOPE_LINKED_SQL = """
SELECT DISTINCT seq, root, subject FROM (
  SELECT r.seq, r.uri AS root, r.uri AS subject FROM ({removals}) r
  UNION ALL
  SELECT r.seq, r.uri, t.o FROM ({removals}) r JOIN triple_store t ON t.s = r.uri
  WHERE t.o_kind = 'iri' AND (t.o = r.uri OR starts_with(t.o, r.uri || '/')
                              OR starts_with(t.o, r.uri || '#')))
"""

REMOVAL_SCOPE_SUBTREE_SQL = """
SELECT DISTINCT seq, root, subject FROM (
  SELECT r.seq, r.uri AS root, r.uri AS subject FROM ({removals}) r
  UNION ALL
  SELECT r.seq, r.uri, t.s FROM ({removals}) r JOIN (SELECT DISTINCT s FROM triple_store) t
    ON t.s = r.uri OR starts_with(t.s, r.uri || '/') OR starts_with(t.s, r.uri || '#'))
"""


def scope_sql(template: str, events_sql: str) -> str:
    """Fill a statement above with the decoded-events statement."""
    removals = f"SELECT seq, uri FROM ({events_sql}) WHERE op = 'remove'"
    return template.format(changed=_CHANGED_URIS_SQL.format(events=events_sql), removals=removals)
