"""Find the word sequences that stick together, by language.

Phrases of one to four words are counted as stripes: each prefix keys a counter of
the words that follow it. Tasks exchange their stripes as packed arrays, which are
merged entry by entry, and the merged ones hold all that the ranking asks for: how
often a phrase occurs, how often its parts do, and how often its most frequent
extension does.

Most phrases are too rare to matter. So a first pass over the texts counts hashes of
all phrases and keeps a bitmap of those that may be frequent (at most 2**``MAP_BITS``
bits, whatever the size of the corpus). A rare phrase that shares its bit with a
frequent one costs some work, and no frequent one is lost, so all counts are exact.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsync.llm.hashing import FOLDED_WORDS, Alphabet, Group, mix, word_groups
from graphsync.llm.shared import written

LONGEST = 4
MAP_BITS = 30
_SLICE_BITS = 20
#: Hashes, or phrases, that a task counts at a time.
_BLOCK = 2_000_000
#: Parts that the stripe of a prefix of no, one, two or three words is split into.
_SPLIT = (1 << 32, 64, 1, 1)
_STOPS = b".,;:!?\n\x0b\x0c\r"
_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _phrase_words() -> Alphabet:
    kind, value = FOLDED_WORDS.kind.copy(), FOLDED_WORDS.value.copy()
    for b in _STOPS:
        kind[b] = value[b] = 0
    return Alphabet(kind, value)


_WORDS = _phrase_words()
_IS_STOP = np.isin(np.arange(256), list(_STOPS))


def _parts(texts: DataFrame) -> int:
    """Parts that tasks share their counts in: as many as the session has shuffle partitions, or up to twice that."""
    return 1 << max(1, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[Group, np.ndarray]]:
    """Hashed words of the texts, with the place of each word's language in ``names``, which grows."""
    for batch in batches:
        coded = batch.column(0).dictionary_encode()
        for name in coded.dictionary.to_pylist():
            if name not in names:
                names.append(name)
        place = np.array([names.index(x) for x in coded.dictionary.to_pylist()], np.int64)
        row_language = place[coded.indices.to_numpy(zero_copy_only=False)]
        for group in word_groups(batch.column(1), _WORDS):
            if len(group.words):
                yield group, row_language[group.first + group.rows()]


def _keys(group: Group, language: np.ndarray, names: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two and so on: the hash of each phrase within its language, and where they start."""
    row, piece = group.rows(), np.cumsum(_IS_STOP[group.data])[group.start]
    joined = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    with np.errstate(over="ignore"):
        key = mix(group.words + mix(np.array([crc32(x.encode()) for x in names], np.uint64))[language])
        run = np.ones(len(key), bool)
        yield key, np.arange(len(key))
        for size in range(2, LONGEST + 1):
            key, run = mix(key[:-1] * _RATIO + group.words[size - 1:]), run[:-1] & joined[size - 2:]
            start = np.flatnonzero(run)
            yield key[start], start


def frequent_keys(texts: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """Bitmap of the phrases that may occur ``least`` times, and the hash bits that place one in it.

    ``texts`` has the columns language and text. The first bits of a hash name a
    part, which one task counts; it returns its slice of the bitmap.
    """
    top = min(_parts(texts).bit_length() - 1, MAP_BITS - 3)
    low = min(_SLICE_BITS, MAP_BITS - top)

    def shares(keys: list[np.ndarray]) -> pa.RecordBatch:
        """A block's hashes by part, 32 bits of each, none more than ``least`` times."""
        ordered = np.concatenate(keys) >> np.uint64(32 - top)
        ordered.sort()
        enough = np.zeros(len(ordered), bool)
        enough[least:] = ordered[least:] == ordered[:-least]
        ordered = ordered[~enough]
        cuts = np.searchsorted(ordered, np.arange((1 << top) + 1, dtype=np.uint64) << np.uint64(32))
        places, parts = ordered.astype(np.uint32), np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "places": pa.array(
            [places[cuts[k]:cuts[k + 1]].tobytes() for k in parts], pa.binary())})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, keys, n = [], [], 0
        for group, language in _groups(batches, names):
            for key, _ in _keys(group, language, names):
                keys.append(key)
                n += len(key)
            if n > _BLOCK:
                yield shares(keys)
                keys, n = [], 0
        if n:
            yield shares(keys)

    def frequent(table: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), np.uint32).copy()
        places.sort()
        often = places[least - 1:][places[least - 1:] == places[:max(0, len(places) - least + 1)]]
        bits = np.zeros(1 << low, bool)
        bits[often >> np.uint32(32 - low)] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    found = (texts.mapInArrow(hashed, "part int, places binary").groupBy("part")
             .applyInArrow(frequent, "part int, bits binary").collect())
    bitmap = np.zeros((1 << top, 1 << low - 3), np.uint8)
    for r in found:
        bitmap[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return bitmap.reshape(-1), top + low


def _merged(n: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal entries (the first column sorts first): order of the rows, first rows of entries, counts."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
    first = np.flatnonzero(new)
    return order, first, np.add.reduceat(n[order], first)


def _stripes(n: np.ndarray, language: np.ndarray, words: list[np.ndarray], names: list[str], text_of: dict[int, str], parts: int) -> pa.RecordBatch:
    """A block's stripes, packed by language and part; ``n`` counts the phrases that ``words`` spells out."""
    size, prefix = len(words), np.zeros(len(n), np.uint64)
    with np.errstate(over="ignore"):
        for word in words[:-1]:
            prefix = mix(prefix * _RATIO + word)
        part = (mix(prefix + words[-1] % np.uint64(_SPLIT[size - 1])) % np.uint64(parts)).astype(np.int64)
    order, first, n = _merged(n, [language, part, *words])
    order = order[first]
    place, words = language[order] * parts + part[order], np.stack([w[order] for w in words], axis=1)
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
    return pa.RecordBatch.from_pylist([{
        "language": names[place[a] // parts], "size": size, "part": place[a] % parts, "words": words[a:b].tobytes(), "n": n[a:b].tobytes(),
        "text": [text_of[w] for w in words[a:b, 0].tolist()] if size == 1 else None} for a, b in zip(cuts, cuts[1:])], _SCHEMA)


_SCHEMA = pa.schema({"language": pa.string(), "size": pa.int32(), "part": pa.int32(), "words": pa.binary(), "n": pa.binary(),
                     "text": pa.list_(pa.string())})


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """language, phrase (hashes of its words), n and text (of single words) of all phrases that occur ``least`` times.

    The empty phrase counts all words of its language. ``texts`` has the columns
    language and text.
    """
    bitmap, bits = frequent_keys(texts, least)
    shared, parts = texts.sparkSession.sparkContext.broadcast(bitmap), _parts(texts)

    def often(keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - bits)
        return np.flatnonzero(shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        totals = np.zeros(0, np.int64)
        held, text_of, n = [[] for _ in range(LONGEST)], {}, 0

        def stripes() -> Iterator[pa.RecordBatch]:
            for blocks in held:
                counts, *columns = (np.concatenate(c) for c in zip(*blocks)) if blocks else [()]
                if len(counts):
                    yield _stripes(counts, columns[0], columns[1:], names, text_of, parts)
                blocks.clear()
            text_of.clear()

        for group, language in _groups(batches, names):
            totals = np.pad(totals, (0, len(names) - len(totals))) + np.bincount(language, minlength=len(names))
            for size, (key, start) in enumerate(_keys(group, language, names), 1):
                start = start[often(key)]
                columns = [language[start], *(group.words[start + k] for k in range(size))]
                counts = np.ones(len(start), np.int64)
                if size == 1 and len(start):
                    order, first, counts = _merged(counts, columns)
                    columns = [c[order[first]] for c in columns]
                    for word, i in zip(columns[1].tolist(), start[order[first]].tolist()):
                        if word not in text_of:
                            end = group.start[i + 1] if i + 1 < len(group.start) else len(group.data)
                            text_of[word] = group.data[group.start[i]:end].tobytes().rstrip(b" \t" + _STOPS).lower().decode()
                held[size - 1].append((counts, *columns))
                n += len(counts)
            if n > _BLOCK:
                yield from stripes()
                n = 0
        yield from stripes()
        yield pa.RecordBatch.from_pylist([{"language": name, "size": 0, "part": 0, "words": b"", "n": total.tobytes()}
                                          for name, total in zip(names, totals)], _SCHEMA)

    def merge(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        n = np.frombuffer(b"".join(table.column("n").to_pylist()), np.int64)
        if size == 0:
            return pa.table({"language": table.column("language")[:1], "phrase": pa.array([[]], pa.list_(pa.int64())), "n": [n.sum()],
                             "text": pa.array([None], pa.string())})
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.int64).reshape(-1, size)
        order, first, n = _merged(n, list(words.T))
        row = order[first[n >= least]]
        text = table.column("text").combine_chunks().flatten().take(pa.array(row)) if size == 1 else pa.nulls(len(row), pa.string())
        return pa.table({"language": pa.array([table.column("language")[0].as_py()] * len(row), pa.string()), "phrase": pa.ListArray.from_arrays(
            pa.array(np.arange(len(row) + 1) * size, pa.int32()), pa.array(words[row].reshape(-1))), "n": n[n >= least], "text": text})

    return (texts.mapInArrow(count, "language string, size int, part int, words binary, n binary, text array<string>")
            .groupBy("language", "size", "part").applyInArrow(merge, "language string, phrase array<long>, n long, text string"))


def collocations(texts: DataFrame, column: str = "text", language: str = "lang", least: int = 30, subsumed: int = 80,
                 most: int = 2000) -> DataFrame:
    """The phrases of each language whose words stick together most.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks;
    a phrase is two to four words in a row in one piece that occur ``least`` times.
    Its score compares a, its count, with l and r, those of its two parts:
    2,000,000 a / (l + r), rounded down, at the cut where this is lowest. A phrase
    is left out if an extension occurs at least ``subsumed`` % as often.

    Returns lang, rank (to ``most``, by score, count and phrase), phrase, a, l, r,
    n (all words of the language) and score. A null language is ``und``, a null or
    empty text has no words, repeated rows count each, no rows give none.
    """
    known = texts.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.col(column).alias("text"))
    counts = written(count_phrases(known, least), "phrases")
    phrases = counts.select("language", "phrase", "n")
    longer = (phrases.where("size(phrase) > 2").select("language", F.col("n").alias("extended"), F.explode(F.expr(
        "array(slice(phrase, 1, size(phrase) - 1), slice(phrase, 2, size(phrase) - 1))")).alias("phrase"))
              .groupBy("language", "phrase").agg(F.max("extended").alias("extended")))
    whole = (phrases.where("size(phrase) > 1").join(longer, ["language", "phrase"], "left")
             .where(f"extended is null or 100 * extended < {int(subsumed)} * n"))
    cuts = whole.select("language", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")).select(
        "*", F.expr("slice(phrase, 1, k)").alias("left"), F.expr(f"slice(phrase, k + 1, {LONGEST})").alias("right"))
    scored = (cuts.join(phrases.select("language", F.col("phrase").alias("left"), F.col("n").alias("l")), ["language", "left"])
              .join(phrases.select("language", F.col("phrase").alias("right"), F.col("n").alias("r")), ["language", "right"])
              .withColumn("score", F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (l + r)"))
              .groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("language", "phrase", "a", "cut.*"))
    best = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"))
    # Ties at the limit stay until their words are known.
    leading = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= most)
    words = counts.where("size(phrase) = 1").select("language", F.col("phrase")[0].alias("word"), "text")
    named = (leading.select("language", "phrase", F.posexplode("phrase").alias("pos", "word")).join(words, ["language", "word"])
             .groupBy("language", "phrase").agg(F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("words"))
             .select("language", "phrase", F.array_join("words.text", " ").alias("words")))
    totals = counts.where("size(phrase) = 0").select("language", F.col("n").alias("total"))
    return (leading.join(named, ["language", "phrase"]).withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "words")))
            .where(F.col("rank") <= most).join(totals, "language")
            .select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), F.col("words").alias("phrase"),
                    "a", "l", "r", F.col("total").alias("n"), "score"))
