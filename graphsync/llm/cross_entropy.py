"""Score documents by cross-entropy difference between two n-gram models.

A target model and a background model are counted over all words and word pairs
of all documents. Both are bigram models, smoothed towards their own unigrams. A
document's score is its loss per token under the target model minus that under
the background model; low values read like the target.

The counts grow with the corpus, so they are a table, dealt into buckets by hash.
Documents are scored in portions: each asks every bucket once for the counts of
its distinct n-grams, so a frequent n-gram is no more work than a rare one.
Sorted n-grams (hashes of 56 bits) and their counts travel as packed arrays. N-grams
that occur once, and not in the target, are left out of the table: what a counted
document doesn't find there is its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.llm.hashing import FOLDED_WORDS, Group, windows, word_groups
from graphsync.llm.shared import written

_SMOOTHING = 50.0
#: Bytes of text that one portion, and the n-grams of one bucket, stem from.
PORTION_BYTES = 8 << 20
_WORD, _HIGH = np.uint64(1 << 8), np.uint64((1 << 64) - (1 << 9))
_COUNTS = "bucket int, grams binary, target binary, background binary"


class Models(NamedTuple):
    """Table of n-gram counts by bucket, number of buckets, distinct words, and tokens of target and background."""

    counts: DataFrame
    buckets: int
    words: int
    tokens: tuple[int, int]


def _grams(group: Group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word (marked by _WORD), each pair of words within a text, and the place of a pair's second word."""
    pair, at = windows(group, 2)
    return group.words & _HIGH | _WORD, pair & _HIGH, at + 1


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, all first bytes before all second ones: most of these planes compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _cuts(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Ends of the buckets, which are equal ranges of values, in sorted n-grams."""
    limits = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(grams, limits), [len(grams)]])


def _sum(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, sorted, and the sums of their counts (2 x n-grams)."""
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    return grams[first], np.add.reduceat(counts[:, order], first, axis=1) if len(first) else counts[:, :0]


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpacked(x, kind) for x in column.to_pylist()] or [np.zeros(0, kind)])


def _portions(documents: DataFrame, text: str) -> int:
    """Number of portions: by size, and enough to keep all tasks busy."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PORTION_BYTES))


def fit(documents: DataFrame, is_target: Column, text: str = "text") -> Models:
    """Count both models: the target over its rows, the background over all rows."""
    buckets = _portions(documents, text)

    def pack(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, counts = _sum(np.concatenate([g for g, _ in found]), np.concatenate([c for _, c in found], axis=1))
        cuts = _cuts(grams, buckets)
        used = np.flatnonzero(np.diff(cuts))
        parts = [[_packed(x[cuts[k]:cuts[k + 1]]) for k in used] for x in (grams, *counts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *(pa.array(x, pa.binary()) for x in parts)],
            names=["bucket", "grams", "target", "background"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for group in word_groups(batch.column(0), FOLDED_WORDS):
                word, pair, at = _grams(group)
                target = chosen[group.first + group.rows()]
                target = np.concatenate([target, target[at]]).astype(np.int64)
                found.append(_sum(np.concatenate([word, pair]), np.stack([target, np.ones_like(target)])))
                size += len(group.data)
                if size >= PORTION_BYTES:
                    yield pack(found)
                    found, size = [], 0
        if found:
            yield pack(found)

    def add(part: pa.Table) -> pa.Table:
        counts = np.stack([_unpack(part[c], np.int64) for c in ("target", "background")])
        grams, counts = _sum(_unpack(part["grams"], np.uint64), counts)
        word, kept = (grams & _WORD).astype(bool), (counts[0] > 0) | (counts[1] > 1)
        return pa.table({
            "bucket": part["bucket"][:1], "grams": pa.array([_packed(grams[kept])], pa.binary()),
            "target": pa.array([_packed(counts[0, kept])], pa.binary()), "background": pa.array([_packed(counts[1, kept])], pa.binary()),
            "words": [int(word.sum())], "target_tokens": [int(counts[0, word].sum())], "tokens": [int(counts[1, word].sum())]})

    counts = written(documents.select(F.col(text).alias("text"), F.coalesce(is_target, F.lit(False)).alias("chosen"))
                     .mapInArrow(count, _COUNTS).groupBy("bucket")
                     .applyInArrow(add, _COUNTS + ", words long, target_tokens long, tokens long"), "ngram-counts", compression="zstd")
    words, target, tokens = (x or 0 for x in counts.agg(F.sum("words"), F.sum("target_tokens"), F.sum("tokens")).first())
    return Models(counts.select("bucket", "grams", "target", "background"), buckets, words, (target, tokens))


def score(documents: DataFrame, models: Models, text: str = "text", keep: tuple[str, ...] = (), counted: bool = True) -> DataFrame:
    """Columns ``keep``, then n_tokens, target_loss, background_loss and their difference.

    ``counted`` tells that the models were fitted on these documents. Of others,
    n-grams that the corpus holds once are taken for unseen.
    A null, empty or blank text has no tokens and 0 in every column.
    """
    table, buckets, n_words, n_tokens = models
    wanted = documents.select(*keep, F.col(text).alias("_text"))
    portion = F.pmod(F.xxhash64(*wanted.columns), F.lit(_portions(documents, text))).cast("int")
    wanted = wanted.withColumn("_portion", portion)

    def distinct(texts: pa.ChunkedArray) -> np.ndarray:
        found = [np.unique(np.concatenate(_grams(g)[:2])) for t in texts.chunks for g in word_groups(t, FOLDED_WORDS)]
        return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]))

    def ask(part: pa.Table) -> pa.Table:
        grams = distinct(part["_text"])
        cuts = _cuts(grams, buckets)
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({"portion": pa.array([part["_portion"][0].as_py()] * len(used), pa.int32()),
                         "bucket": used.astype(np.int32),
                         "grams": pa.array([_packed(grams[cuts[k]:cuts[k + 1]]) for k in used], pa.binary())})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        grams = _unpack(known["grams"], np.uint64)
        counts = np.stack([_unpack(known[c], np.int64) for c in ("target", "background")])
        out = []
        for one in asked["grams"]:
            one = _unpacked(one.as_py(), np.uint64)
            at = np.minimum(np.searchsorted(grams, one), max(len(grams) - 1, 0))
            out.append(_packed((counts[:, at] * (grams[at] == one) if len(grams) else np.zeros((2, len(one)), np.int64)).ravel()))
        return pa.table({"portion": asked["portion"], "bucket": asked["bucket"], "counts": pa.array(out, pa.binary())})

    def measure(part: pa.Table, answers: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        groups = [(done, g, *_grams(g)) for done, t in zip(np.cumsum([0, *map(len, part["_text"].chunks)]), part["_text"].chunks)
                  for g in word_groups(t, FOLDED_WORDS)]
        # The place of each n-gram among the distinct ones, in whose order the answers come.
        places = np.unique(np.concatenate([x for g in groups for x in g[2:4]] or [np.zeros(0, np.uint64)]), return_inverse=True)[1]
        answers = answers.sort_by("bucket")["counts"].to_pylist()
        counts = np.concatenate([_unpacked(x, np.int64).reshape(2, -1) for x in answers] or [np.zeros((2, 0), np.int64)], axis=1)
        counts[1] = np.maximum(counts[1], int(counted))
        tokens, total = np.zeros(len(part), np.int64), np.zeros((2, len(part)))
        for done, group, word, pair, at in groups:
            word, pair, places = np.split(places, [len(word), len(word) + len(pair)])
            rows = len(group.bounds) - 1
            own = slice(done + group.first, done + group.first + rows)
            tokens[own] = np.diff(group.bounds)
            for k in range(2):
                single = counts[k][word]
                chance = (single + 1) / (n_tokens[k] + n_words + 1)
                chance[at] = (counts[k][pair] + _SMOOTHING * chance[at]) / (single[at - 1] + _SMOOTHING)
                total[k, own] = np.bincount(group.rows(), -np.log(chance), rows)
        loss = total / np.maximum(tokens, 1)
        return pa.table([*(part[c] for c in range(len(keep))), pa.array(tokens), pa.array(loss[0]), pa.array(loss[1])],
                        names=[*keep, "n_tokens", "target_loss", "background_loss"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields[:len(keep)]]
                       + ["n_tokens long", "target_loss double", "background_loss double"])
    answers = (wanted.groupBy("_portion").applyInArrow(ask, "portion int, bucket int, grams binary").groupBy("bucket")
               .cogroup(table.groupBy("bucket")).applyInArrow(answer, "portion int, bucket int, counts binary"))
    return (wanted.groupBy("_portion").cogroup(answers.groupBy("portion")).applyInArrow(measure, schema)
            .withColumn("difference", F.expr("target_loss - background_loss")))
