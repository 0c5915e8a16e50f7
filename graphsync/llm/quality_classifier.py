"""Select documents that read like a target corpus, by importance resampling.

Two generative models over hashed n-grams (words, punctuation runs and their
pairs) are counted: one from the target documents, one from all raw text. A
document's log weight is the summed log ratio of the two over its n-grams, and
a Gumbel top-k draws the sample. An n-gram counts once per document, so that one
text repeating itself doesn't speak for the corpus. It is hashed into two
tables and has the milder of both ratios, so a rare word that shares one bucket
with a telling one isn't taken for it.

Ratios are taken relative to the typical n-gram, so length alone earns nothing,
and an n-gram counts only where the two models differ by more than chance and
at least twofold: small biases of frequent words would add up in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.llm.hashing import FOLDED_ITEMS, windows, word_groups
from graphsync.llm.shared import kth_largest, written

_BITS = 20
BUCKETS = 1 << _BITS
_TABLES = 2


def _buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each group of rows: first row, number of rows, then row and buckets of each distinct n-gram."""
    for group in word_groups(texts, FOLDED_ITEMS):
        row, rows = group.rows(), len(group.bounds) - 1
        pair, at = windows(group, 2)
        # A word said twice in a row is one feature, whatever the word.
        pair[group.words[at] == group.words[at + 1]] = 0
        value = np.concatenate([group.words, pair]) >> np.uint64(64 - _TABLES * _BITS)
        key = (np.concatenate([row, row[at]]) << _TABLES * _BITS) | value.astype(np.int64)
        key.sort()
        key = key[np.diff(key, prepend=-1) > 0]
        own = [(key >> k * _BITS & BUCKETS - 1) + k * BUCKETS for k in range(_TABLES)]
        yield group.first, rows, key >> _TABLES * _BITS, np.stack(own)


def fit(documents: DataFrame, is_target: Column, text: str = "text", prior: float = 2.0,
        sure: float = 2.5, fold: float = 2.0) -> np.ndarray:
    """Log ratio of target to raw text for each bucket, from all rows of ``documents``.

    ``prior`` pseudo-counts pull ratios to 1; those within ``sure`` standard
    deviations, or a factor ``fold``, of the typical ratio are taken as 1.
    Without target rows every ratio is 1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, _TABLES * BUCKETS), np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, _, row, buckets in _buckets(batch.column(0)):
                raw += np.bincount(buckets.ravel(), minlength=len(raw))
                target += np.bincount(buckets[:, chosen[first + row]].ravel(), minlength=len(raw))
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "raw": raw[used], "target": target[used]})

    rows = (documents.select(F.col(text).alias("text"), F.coalesce(is_target, F.lit(False)).alias("chosen"))
            .mapInArrow(count, "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    bucket, raw, target = (rows.column(c).to_numpy() for c in ("bucket", "raw", "target"))
    ratio = np.zeros(_TABLES * BUCKETS, np.float32)
    if not target.sum():
        return ratio
    order = np.argsort(target / raw)
    middle = np.searchsorted(np.cumsum(raw[order]), raw.sum() / 2)
    typical = max((target / raw)[order][middle], target.sum() / raw.sum() / 2)
    expected = raw * typical
    differs = np.abs(target - expected) > sure * np.sqrt(expected + 1)
    log_ratio = np.log((target + prior) / (expected + prior))
    ratio[bucket] = np.where(differs & (np.abs(log_ratio) >= np.log(fold)), log_ratio, 0)
    return ratio


def with_keys(documents: DataFrame, ratio: np.ndarray, text: str = "text", key: str = "doc_id",
              temperature: float = 0.2, seed: int = 17) -> DataFrame:
    """Each row as struct ``row``, with its log_weight and its Gumbel ``key``."""
    shared = documents.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for first, rows, row, buckets in _buckets(batch.column(1)):
                ratios = shared.value[buckets]
                mildest = np.take_along_axis(ratios, np.abs(ratios).argmin(0)[None], 0)[0]
                total[first:first + rows] += np.bincount(row, mildest, rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total)], names=["row", "log_weight"])

    source = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    schema = documents.select(F.struct("*").alias("row")).schema.add("log_weight", "double")
    uniform = (F.pmod(F.xxhash64(F.col(f"row.{key}"), F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return source.mapInArrow(score, schema).withColumn(
        "key", F.col("log_weight") - temperature * F.log(-F.log(uniform)))


def resample(documents: DataFrame, ratio: np.ndarray, size: int | None = None, least_log_weight: float = -3.0,
             text: str = "text", key: str = "doc_id") -> tuple[DataFrame, float]:
    """Rows with their keys, and the key from which on a row belongs to the sample.

    ``size`` rows with the largest keys are drawn. By default that is the number
    of rows with at least ``least_log_weight``: those that the target model finds
    not much less likely than raw text. Rows with equal keys at the cut all stay.
    A null or empty text has log weight 0.
    """
    keyed = with_keys(documents, ratio, text, key)
    keys = written(keyed.select("log_weight", "key"), "sample-keys")
    if size is None:
        size = keys.where(F.col("log_weight") >= least_log_weight).count()
    cut = kth_largest(keys, "key", size)
    return keyed, float("inf") if cut is None else cut
