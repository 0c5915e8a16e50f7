"""The search index: documents, maintenance from the action log, and reads.

The index is kept long, one row per (doc_id, field, pos), so documents can be
compared, joined and de-duplicated without map columns.
"""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = r"[\p{L}\p{N}]+"


def build_documents(keyed: DataFrame, decoded: DataFrame) -> DataFrame:
    """Search documents of resources with an accepted record.

    ``keyed`` has uri, transform_subject, transform_key. Field 'id' holds the
    uri alone, replacing any mapped 'id'; other fields keep their values and
    positions. Returns doc_id, field, pos, value.
    """
    records = decoded.where("ok").select(F.col("subject").alias("transform_subject"),
                                         "transform_key", "fields")
    docs = keyed.select("uri", "transform_subject", "transform_key").join(
        records, ["transform_subject", "transform_key"])
    values = (docs.select("uri", F.explode(F.filter("fields", lambda f: f["field"] != "id"))
                          .alias("f"))
              .select(F.col("uri").alias("doc_id"), F.col("f.field").alias("field"),
                      F.posexplode("f.values").alias("pos", "value")))
    ids = docs.select(F.col("uri").alias("doc_id"), F.lit("id").alias("field"),
                      F.lit(0).alias("pos"), F.col("uri").alias("value"))
    return values.unionByName(ids)


def apply_latest(prior: DataFrame, latest: DataFrame, documents: DataFrame) -> DataFrame:
    """Apply the net action per document to the prior index.

    ``latest`` has uri, op, seq: the last action of each touched document. An
    upsert replaces the whole document by its new rows, stamped with the
    action's seq; a removal deletes it; untouched documents keep their rows.
    """
    touched = latest.select(F.col("uri").alias("doc_id"), "op", "seq")
    kept = prior.join(touched.select("doc_id"), "doc_id", "left_anti")
    written = (touched.where(F.col("op") == "upsert").join(documents, "doc_id")
               .select("doc_id", "field", "pos", "value", F.col("seq").alias("indexed_seq")))
    return kept.select("doc_id", "field", "pos", "value", "indexed_seq").unionByName(written)


def index_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per document: 'added', 'removed', 'replaced' or 'unchanged', with field counts.

    Each side is reduced to one row per doc_id (a sorted array of its rows and
    its distinct field count) before the comparison, so the full outer join
    matches one row to one row.
    """
    def summary(df, suffix):
        return df.groupBy("doc_id").agg(
            F.array_sort(F.collect_list(F.struct("field", "pos", "value"))).alias("rows" + suffix),
            F.countDistinct("field").alias("fields" + suffix))

    joined = summary(before, "_before").join(summary(after, "_after"), "doc_id", "full")
    change = (F.when(F.col("rows_before").isNull(), F.lit("added"))
              .when(F.col("rows_after").isNull(), F.lit("removed"))
              .when(F.col("rows_before") == F.col("rows_after"), F.lit("unchanged"))
              .otherwise(F.lit("replaced")))
    return joined.select("doc_id", change.alias("change"),
                         F.coalesce("fields_before", F.lit(0)).cast("long").alias("fields_before"),
                         F.coalesce("fields_after", F.lit(0)).cast("long").alias("fields_after"))


def tokens(value) -> F.Column:
    """Maximal runs of Unicode letters and digits, lower-cased once they are cut: a lower-case
    form may hold marks that would part them."""
    return F.transform(F.regexp_extract_all(value, F.lit(_TOKEN), 0), F.lower)


def search_term(index: DataFrame, field: str, term: str) -> DataFrame:
    """Documents with a value of ``field`` whose tokens include ``term``."""
    needle = term.lower()
    return (index.where((F.col("field") == field)
                        & F.array_contains(tokens(F.col("value")), F.lit(needle)))
            .select("doc_id").distinct())


def search_phrase(index: DataFrame, field: str, phrase: str) -> DataFrame:
    """Documents with a value of ``field`` holding the phrase's tokens consecutively.

    Tokens are joined by one space on both sides, so a phrase match is a
    substring match bounded by spaces; tokens of two values are never joined.
    """
    words = [w.lower() for w in regex.findall(_TOKEN, phrase)]
    if not words:
        return index.where(F.lit(False)).select("doc_id")
    needle = " " + " ".join(words) + " "
    joined = F.concat(F.lit(" "), F.array_join(tokens(F.col("value")), " "), F.lit(" "))
    return (index.where((F.col("field") == field) & (F.instr(joined, needle) > 0))
            .select("doc_id").distinct())


# SQL statement of search_term with the parameters its job uses.
SEARCH_TERM_SQL = """
SELECT DISTINCT doc_id FROM search_index
WHERE field = 'subject'
  AND list_contains(regexp_extract_all(lower(value), '[\\p{L}\\p{N}]+'), 'goats')
"""
