"""Stored field-transform responses: look-up and strict decoding.

A response body is a JSON list of objects from field name to a list of values;
only the first object counts. Spark's JSON reader is lenient where the record
must be rejected (a repeated key, a null element, a malformed later object) and
rewrites numbers (``1.50`` becomes ``1.5``), so the check runs in a small
vectorised pandas UDF over the standard ``json`` module. Everything around it
(filtering, joins, exploding, formatting) is built-in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]))),
])


class _Rejected(ValueError):
    pass


class _Object(list):
    """A decoded JSON object: its (name, value) pairs in order, and whether a
    name repeats."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.repeats = len({k for k, _ in pairs}) != len(pairs)


def _reject_constant(name):
    raise _Rejected(name)


def decode_record(body: str | None):
    """Decode one response body to (True, [(field, [values])]) or (False, None).

    The whole body must be well-formed JSON; its first element must be an
    object whose values are all arrays of strings, numbers or booleans, with
    no name twice. Values become strings: a JSON string as is, a number or
    boolean as written.
    """
    if body is None:
        return False, None
    try:
        doc = json.loads(body, parse_int=str, parse_float=str,
                         parse_constant=_reject_constant, object_pairs_hook=_Object)
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(doc, list) or isinstance(doc, _Object) or not doc:
        return False, None
    first = doc[0]
    if not isinstance(first, _Object) or first.repeats:
        return False, None
    fields = []
    for name, values in first:
        if not isinstance(values, list) or isinstance(values, _Object):
            return False, None
        out = []
        for v in values:
            if isinstance(v, bool):
                out.append("true" if v else "false")
            elif isinstance(v, str):
                out.append(v)
            else:
                return False, None
        fields.append((name, out))
    # An escaped lone surrogate is legal JSON but no text that can be stored.
    if any("\ud800" <= c <= "\udfff" for name, out in fields for text in (name, *out) for c in text):
        return False, None
    return True, fields


# Ship this module's code with the UDF, so executors need no installed copy of
# the package to decode responses.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(RECORD_TYPE)
def _decode_records(bodies: pd.Series) -> pd.DataFrame:
    oks, fields = [], []
    for body in bodies:
        ok, rec = decode_record(body)
        oks.append(ok)
        fields.append([{"field": k, "values": v} for k, v in rec] if ok else None)
    return pd.DataFrame({"ok": oks, "fields": fields})


def decode_responses(transform_results: DataFrame) -> DataFrame:
    """Status-200 responses with their decoded first record.

    Columns: subject, transform_key, ok, fields (array of field and values,
    in the order of the body, empty arrays kept; NULL when not ok).
    """
    decoded = (transform_results.where(F.col("status") == 200)
               .select("subject", "transform_key", _decode_records(F.col("body")).alias("r")))
    return decoded.select("subject", "transform_key", F.col("r.ok").alias("ok"),
                          F.col("r.fields").alias("fields"))


def parse_named_fields(decoded: DataFrame) -> DataFrame:
    """Long form of accepted records: one row per (subject, key, field, pos, value)."""
    return (decoded.where("ok")
            .select("subject", "transform_key", F.explode("fields").alias("f"))
            .select("subject", "transform_key", F.col("f.field").alias("field"),
                    F.posexplode("f.values").alias("pos", "value")))


def collect_named_fields(decoded: DataFrame) -> DataFrame:
    """One row per (subject, key, field) with values, in order, duplicates kept.

    The record arrives whole from the decoder, so no grouping is needed.
    """
    return (decoded.where("ok")
            .select("subject", "transform_key", F.explode("fields").alias("f"))
            .where(F.size("f.values") > 0)
            .select("subject", "transform_key", F.col("f.field").alias("field"),
                    F.col("f.values").alias("values")))


def format_record(fields) -> F.Column:
    """Journal text of a record: '{a=[x, y], b=[]}' with fields sorted by name, '' when empty."""
    entries = F.transform(
        F.array_sort(fields, lambda a, b: F.when(a["field"] < b["field"], -1)
                     .when(a["field"] > b["field"], 1).otherwise(0)),
        lambda f: F.concat(f["field"], F.lit("=["), F.array_join(f["values"], ", "), F.lit("]")))
    return F.when(F.size(fields) == 0, F.lit("")).otherwise(
        F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")))


def format_named_fields(decoded: DataFrame) -> DataFrame:
    """Journal text of each accepted record."""
    return decoded.where("ok").select("subject", "transform_key",
                                      format_record(F.col("fields")).alias("text"))


def response_status(keys: DataFrame, transform_results: DataFrame) -> DataFrame:
    """Status of the stored response for each (uri, subject, transform_key).

    ``keys`` has uri, subject and transform_key; ``ok`` is true for status 200.
    """
    responses = transform_results.select("subject", "transform_key", "status").dropDuplicates(
        ["subject", "transform_key"])
    return (keys.join(responses, ["subject", "transform_key"], "left")
            .select("uri", "subject", "transform_key", "status",
                    F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok")))
