"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.session import ensure_checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stored table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet (with ``options`` of the writer) next to the checkpoints and read it back.

    Unlike a cached table it outlives a lost executor, and later readers prune
    its columns.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_ids(labels: DataFrame, wanted: str, most: int) -> DataFrame:
    """Up to ``most`` distinct doc_id of labelled rows that satisfy ``wanted``, drawn by hash.

    The bound makes the table safe to broadcast.
    """
    ids = labels.where(wanted).where("doc_id is not null").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def kth_largest(keys: DataFrame, column: str, k: int, bins: int = 1024) -> float | None:
    """The k-th largest value of a column (None for k < 1 or no rows).

    Counts values in equal bins and looks again only at the bin that holds the
    wanted one, so the driver sees at most ``bins`` counts at a time.
    """
    values = keys.select(F.col(column).cast("double").alias("v")).where("v is not null")
    low, high = values.agg(F.min("v"), F.max("v")).first()
    if k < 1 or low is None:
        return None
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col("v") - low) / width), F.lit(bins - 1)) if width else F.lit(0)
        counts = (values.where(F.col("v").between(low, high)).groupBy(place.alias("bin"))
                  .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
                  .orderBy(F.desc("low")).collect())
        for r in counts:
            if k <= r["n"]:
                break
            k -= r["n"]
        if (r["low"], r["high"]) == (low, high) or r is counts[-1] and k > r["n"]:
            return r["low"]
        low, high = r["low"], r["high"]
    return low
