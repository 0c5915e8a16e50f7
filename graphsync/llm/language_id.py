"""Language identification by naive Bayes over hashed character n-grams.

N-grams of UTF-8 bytes (letters only, A-Z lower-cased, word ends marked) are
hashed into ``BUCKETS`` features. Training counts them for each language with
numpy in each task and sums the counts on Spark. The log-probability matrix
(``BUCKETS`` x languages, at most ``MAX_LANGUAGES``) is broadcast, and a text's
score is the sum of its n-grams' rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.llm.hashing import byte_view, row_groups

BUCKETS = 1 << 15
MAX_LANGUAGES = 256
UNDETERMINED = "und"
_SIZES = (2, 3, 4)
_GROUP_BYTES = 1 << 19

# Everything but letters and the bytes of longer characters becomes a blank.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class Model(NamedTuple):
    languages: list[str]
    log_prob: np.ndarray  # BUCKETS x languages
    prior: np.ndarray


def features(data: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the n-gram that starts at each byte, for each n-gram size."""
    b = _LETTER[data].astype(np.uint32)
    for size in _SIZES:
        n = len(b) - size + 1
        if n <= 0:
            return
        code = b[:n].copy()
        for k in range(1, size):
            code = (code << np.uint32(8)) | b[k:n + k]
        code = (code ^ np.uint32(size)) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        yield ((code * np.uint32(0x85EBCA77)) >> np.uint32(17)).astype(np.int64)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> Model:
    """Learn from every row with a language; rows without one are left out."""
    known = labelled.where(F.col(language).isNotNull()).select(
        F.col(language).alias("lang"), F.col(text).alias("text"))
    names = [r["lang"] for r in known.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    names.sort()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), BUCKETS), np.int64)
        texts = np.zeros(len(names), np.int64)
        for batch in batches:
            code = np.searchsorted(names, batch.column(0).to_numpy(zero_copy_only=False).astype(str))
            texts += np.bincount(code, minlength=len(names))
            data, at = byte_view(batch.column(1))
            for i in np.flatnonzero(np.diff(at)):
                for begin in range(at[i], at[i + 1], _GROUP_BYTES):
                    for bucket in features(data[begin:min(begin + _GROUP_BYTES, at[i + 1])]):
                        total[code[i]] += np.bincount(bucket, minlength=BUCKETS)
        for k in range(len(names)):
            used = np.flatnonzero(total[k])
            yield pa.RecordBatch.from_pydict({
                "k": np.full(len(used) + 1, k, np.int32), "bucket": np.append(used, -1).astype(np.int32),
                "n": np.append(total[k, used], texts[k])})

    rows = (known.mapInArrow(count, "k int, bucket int, n long").groupBy("k", "bucket")
            .agg(F.sum("n").alias("n")).toArrow())
    k, bucket, n = (rows.column(c).to_numpy() for c in ("k", "bucket", "n"))
    counts = np.full((BUCKETS, len(names)), smoothing)
    seen = bucket >= 0
    counts[bucket[seen], k[seen]] += n[seen]
    texts = np.full(len(names), 1.0)
    texts[k[~seen]] += n[~seen]
    return Model(names, np.log(counts / counts.sum(0)).astype(np.float32), np.log(texts / texts.sum()))


def classify(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text (-1: none), and its probability."""
    data, at = byte_view(texts)
    n, languages = len(texts), len(model.languages)
    total = np.zeros((n, languages))
    for first, last in row_groups(at, _GROUP_BYTES):
        for begin in range(at[first], at[last], _GROUP_BYTES * 2):
            end = min(begin + _GROUP_BYTES * 2, at[last])
            cuts = np.clip(at[first:last + 1], begin, end) - begin
            for bucket in features(data[begin:end]):
                # Those that reach into the next text belong to neither.
                cut = np.minimum(cuts, len(bucket))
                size = end - begin - len(bucket) + 1
                value = model.log_prob[bucket]
                for back in range(1, size):
                    across = cuts[1:-1] - back
                    value[across[(across >= 0) & (across < len(bucket))]] = 0
                full = np.flatnonzero(np.diff(cut))
                if len(full):
                    total[first + full] += np.add.reduceat(value, cut[full], axis=0, dtype=np.float64)
    lettered = np.array([_has_letter(data[at[i]:at[i + 1]]) for i in range(n)], bool)
    total += model.prior
    # The mean over n-grams would never be sure, their plain sum always is.
    total /= np.sqrt(np.maximum(np.diff(at), 1.0))[:, None]
    best = total.argmax(1) if languages else np.zeros(n, int)
    score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1) if languages else np.zeros(n)
    return np.where(lettered & (languages > 0), best, -1), np.where(lettered, score, 0.0)


def _has_letter(data: np.ndarray) -> bool:
    for begin in range(0, len(data), 4096):
        lower = data[begin:begin + 4096] | 0x20
        if ((lower >= ord("a")) & (lower <= ord("z"))).any():
            return True
    return bool(len(data)) and any(map(str.isalpha, data.tobytes().decode("utf-8", "replace")))


def predict(documents: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep``, then lang_pred and score (0 to 1) of every row's whole text.

    A text that is null or has no letter is 'und' with score 0; so is every text
    when the model has learned no language. Repeated rows get equal results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Model(*shared.value)
        names = np.array([*held.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = classify(batch.column(batch.num_columns - 1), held)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                names=[*keep, "lang_pred", "score"])

    wanted = documents.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields[:-1]]
                       + ["lang_pred string", "score double"])
    return wanted.mapInArrow(label, schema)
