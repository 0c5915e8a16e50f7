"""Declared schemas of the stored inputs and a reader that enforces them.

Reading with an explicit schema skips inference, keeps column types stable
between batch and streaming reads, and lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANGE_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("user_name", T.StringType()),
])

RESOURCES = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("link_headers", T.ArrayType(T.StringType())),
    T.StructField("content_type", T.StringType()),
    T.StructField("rdf_body", T.StringType()),
    T.StructField("xml_export", T.BinaryType()),
])

TRANSFORM_RESULTS = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("transform_key", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FIELD_MAPPINGS = T.StructType([
    T.StructField("transform_key", T.StringType()),
    T.StructField("node_type", T.StringType()),
    T.StructField("program", T.StringType()),
])

INDEXERS = T.StructType([
    T.StructField("indexer", T.StringType()),
    T.StructField("content_kind", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("rdf_lang", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("index_name", T.StringType()),
])

REINDEX_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("base_uri", T.StringType()),
    T.StructField("recursive", T.StringType()),
    T.StructField("requested_by", T.StringType()),
])

TRIPLES = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()),
    T.StructField("o_kind", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("lang", T.StringType()),
])

SEARCH_INDEX = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("indexed_seq", T.LongType()),
])

HTTP_RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "change_messages": CHANGE_MESSAGES,
    "resources": RESOURCES,
    "transform_results": TRANSFORM_RESULTS,
    "field_mappings": FIELD_MAPPINGS,
    "indexers": INDEXERS,
    "reindex_requests": REINDEX_REQUESTS,
    "triple_store": TRIPLES,
    "search_index": SEARCH_INDEX,
    "http_responses": HTTP_RESPONSES,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored table ``name`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the stored tables of one folder, each read once per job."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
