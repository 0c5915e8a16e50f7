"""Near-duplicate groups of documents by MinHash, banding and exact verification.

1. Each text becomes the set of its distinct word shingles. Texts with equal
   sets form a class, and only one document stands for it from then on.
2. A fast similarity sketch places the hashed shingles into ``COORDINATES``
   bins, round after round, until every bin is filled. Sets agree in a
   coordinate with a chance of their similarity, sharply concentrated.
3. Documents that agree in all coordinates of a band share a bucket. At
   similarity 0.8 a pair shares no bucket with a chance of about 3 in a million.
4. Buckets are verified on the full sets by leaders: a leader is compared with
   the members that aren't in its group yet, then leaves the bucket. Leaders come
   from a bucket's oldest group first, so most strays join it after a few
   comparisons, and their number grows by round until no bucket holds two groups.
5. From the second round on, a pair is compared only if its parity maps allow a
   link. Two sets differ in at least as many shingles as their maps differ in
   bits, so this rules out most pairs below the limit and never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsync.llm.hashing import FOLDED_WORDS, Group, mix, windows, word_groups
from graphsync.llm.shared import written

BANDS, ROWS = 32, 5
COORDINATES = BANDS * ROWS
_LEADERS_GROW = 16
PARITY_WORDS = 8


def shingle_sets(group: Group, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, sorted; a shorter text is one shingle."""
    value, at = windows(group, size)
    row = group.rows()[at]
    length = np.diff(group.bounds)
    with np.errstate(over="ignore"):
        for k in range(1, size):
            short = np.flatnonzero(length == k)
            if len(short):
                whole = np.full(len(short), k, np.uint64)
                for j in range(k):
                    whole = mix(whole + group.words[group.bounds[short] + j])
                value, row = np.append(value, whole), np.append(row, short)
    order = np.argsort(value)
    order = order[np.argsort(row[order], kind="stable")]
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return row[new], value[new]


def sketch(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """``COORDINATES`` values for each row's set; rows without a set stay at the maximum."""
    empty = np.uint64(2**64 - 1)
    out = np.full(rows * COORDINATES, empty, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(2 * COORDINATES):
            h = mix(value + np.uint64((k + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1))
            place = (h >> np.uint64(40)) % np.uint64(COORDINATES) if k < COORDINATES else k - COORDINATES
            # Earlier rounds count as smaller, so a filled bin never changes later.
            rank = (np.uint64(k) << np.uint64(40)) | (h & np.uint64((1 << 40) - 1))
            np.minimum.at(out, row * COORDINATES + np.asarray(place, np.int64), rank)
            open_rows = (out.reshape(rows, -1) == empty).any(1)
            still = open_rows[row]
            if not still.any():
                break
            row, value = row[still], value[still]
    return out.reshape(rows, COORDINATES)


def parity_maps(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """``PARITY_WORDS`` 64-bit words for each row's set: bit b is set if bin b holds an odd number of shingles."""
    bits = 64 * PARITY_WORDS
    with np.errstate(over="ignore"):
        place = (mix(value) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(row * bits + place, minlength=rows * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(rows, bits), axis=1).view(np.int64)


def _signatures(texts: pa.Array, size: int) -> list[pa.Array]:
    n = len(texts)
    count, first, second = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    bands = np.zeros((n, BANDS), np.uint64)
    for group in word_groups(texts, FOLDED_WORDS):
        rows = len(group.bounds) - 1
        row, value = shingle_sets(group, size)
        own = slice(group.first, group.first + rows)
        count[own] = np.bincount(row, minlength=rows)
        with np.errstate(over="ignore"):
            full = np.flatnonzero(count[own])
            if len(full):
                starts = np.searchsorted(row, full)
                first[group.first + full] = np.add.reduceat(mix(value + np.uint64(1)), starts)
                second[group.first + full] = np.add.reduceat(mix(value ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
            parts = sketch(row, value, rows).reshape(rows, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS)).copy()
            for k in range(ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
            bands[own] = band
    flat = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
    return [pa.array(count), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
            flat.cast(pa.list_(pa.int64()))]


def signatures(documents: DataFrame, text: str, key: str, shingle_words: int) -> DataFrame:
    """id, n_shingles, two hashes of the whole set, and the bucket of each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_signatures(batch.column(1), shingle_words)],
                                             names=["id", "n_shingles", "first", "second", "bands"])

    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sign, "id long, n_shingles long, first long, second long, bands array<long>")


def full_sets(documents: DataFrame, ids: DataFrame, text: str, key: str, shingle_words: int) -> DataFrame:
    """id, number, parity map and hashes of all shingles of the documents named in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch.column(1), FOLDED_WORDS):
                rows = len(group.bounds) - 1
                row, value = shingle_sets(group, shingle_words)
                cuts = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
                size = np.bincount(row, minlength=rows)
                parity = pa.FixedSizeListArray.from_arrays(pa.array(parity_maps(row, value, rows).ravel()), PARITY_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(group.first, rows), pa.array(size), parity.cast(pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(cuts, value.view(np.int64))],
                    names=["id", "size", "parity", "shingles"])

    wanted = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return (wanted.join(ids, "id", "left_semi").mapInArrow(sets, "id long, size long, parity array<long>, shingles array<long>")
            .dropDuplicates(["id"]))


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id, as (id, component).

    Alternates large-star and small-star steps until the edges are stars around
    the smallest ids. Every step is a grouped minimum and a join; a hub's
    neighbours are never gathered.
    """
    edges = written(links.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a > b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) as m")
        large = both.join(least, "a").where("b > a").selectExpr("b as a", "m as b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("explode(array(struct(a, m as b), struct(b as a, m as b))) as e")
        edges = written(small.select("e.a", "e.b").where("a > b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.selectExpr("a as id", "b as component")
        state = now


def link_groups(classes: DataFrame, sets_of, similarity: float) -> DataFrame:
    """(id, component) of the class representatives that are linked with others."""
    percent = round(100 * similarity)
    apart = " + ".join(f"bit_count(parity[{k}] ^ leader_parity[{k}])" for k in range(PARITY_WORDS))
    may_link = f"{100 + percent} * ({apart}) <= {100 - percent} * (size + leader_size)"
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = written(buckets.join(shared, "bucket"), "buckets")
    if members.isEmpty():
        return classes.sparkSession.createDataFrame([], "id long, component long")
    sets = written(sets_of(members.select("id").distinct()), "shingle-sets")
    groups = None
    leaders, tested = _LEADERS_GROW, None
    while True:
        if groups is None:
            marked = members.withColumn("component", F.col("id"))
            leading = marked.groupBy("bucket").agg(F.min("id").alias("leader")).withColumn("group", F.col("leader"))
        else:
            marked = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
            mixed = (marked.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                     .where("x < y").select("bucket"))
            marked = written(marked.join(mixed, "bucket").join(sets.select("id", "size", "parity"), "id"), "open-buckets")
            if marked.isEmpty():
                return groups
            rank = F.row_number().over(Window.partitionBy("bucket").orderBy("component", F.xxhash64("id"), "id"))
            leading = (marked.withColumn("rank", rank).where(F.col("rank") <= leaders)
                       .selectExpr("bucket", "id as leader", "component as group", "size as leader_size",
                                   "parity as leader_parity"))
        leading = written(leading, "leaders")
        near = marked.join(leading, "bucket").where("id != leader and component != group")
        pairs = ((near if groups is None else near.where(may_link)).selectExpr("least(id, leader) as a", "greatest(id, leader) as b").distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = written(pairs, "pairs")
        tested = pairs if tested is None else tested.union(pairs)
        found = (pairs.join(sets.selectExpr("id as b", "shingles as y"), "b")
                 .join(sets.selectExpr("id as a", "shingles as x"), "a")
                 .selectExpr("a", "b", "size(x) + size(y) as total", "size(array_intersect(x, y)) as same")
                 .where(f"100 * same >= {percent} * (total - same)").select("a", "b"))
        if groups is not None:
            found = found.union(groups.selectExpr("id as a", "component as b"))
        groups = components(found)
        members = written(marked.select("bucket", "id").join(
            leading.selectExpr("bucket", "leader as id"), ["bucket", "id"], "left_anti"), "buckets")
        leaders *= _LEADERS_GROW


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Per row: ``key``, n_shingles, component_id and kept.

    Documents whose shingle sets have at least ``similarity`` (intersection over
    union) are linked, and component_id is the smallest id reachable. ``kept`` is
    true for the document that names its component. Null, empty and blank texts
    have no shingles and are linked with nothing. Rows with a null id take the
    component of an equal text and else have none, and are kept then. Rows that
    repeat an id are one document and share its result.
    """
    signed = written(signatures(documents, text, key, shingle_words), "signatures")
    own = ["n_shingles", "first", "second"]
    classes = (signed.where("n_shingles > 0").groupBy(*own)
               .agg(F.min(F.struct("id", "bands")).alias("r"), F.min("id").alias("id")))
    classes = written(classes.where("id is not null").select(*own, "id", F.col("r.bands").alias("bands")), "classes")
    groups = link_groups(classes, lambda ids: full_sets(documents, ids, text, key, shingle_words), similarity)
    named = (classes.select(*own, F.col("id").alias("representative"))
             .join(groups.withColumnRenamed("id", "representative"), "representative", "left")
             .select(*own, F.coalesce("component", "representative").alias("component_id")))
    return (signed.select("id", *own).join(named, own, "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
