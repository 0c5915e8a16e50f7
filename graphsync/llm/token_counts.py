"""Token counts of whole texts, exactly as a byte-level BPE tokenizer gives them.

A byte-level BPE never merges across the gap between a non-space character and
a space, so a text's count is the sum over its pieces cut there. Piece lengths
come from two tiers:

1. a table of the corpus's most frequent pieces, encoded once and broadcast
   (at most ``FREQUENT`` entries, whatever the size of the corpus);
2. a cache in each Python worker, which encodes a piece when it first meets it
   and stays warm from task to task.

Pieces are never shuffled: tasks send only their own bounded summaries, from
which the first tier is chosen. The summaries decide speed, never counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 32_768
_PER_TASK = 2_048
_SUMMARY = 200_000
_CACHED = 1_000_000
_LONGEST_CACHED = 64
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")


def pieces(text: str) -> tuple[str, list[str]]:
    """First piece, and the others without the one space each starts with."""
    if _SPACE_AFTER_SPACE.search(text):
        first, *rest = _CUT.split(text)
        return first, [x[1:] for x in rest]
    first, *rest = text.split(" ")
    return first, rest


class PieceLengths(dict):
    """Tokens of a space followed by the key; encodes what it doesn't hold."""

    def __init__(self, tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> int:
        n = self.encoded(" " + piece)
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= _CACHED:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if text[0] == " ":
            return self.encoded(text) if len(text) < 8 else self._from_space(text)
        first, rest = pieces(text)
        return self.encoded(first) + sum(map(self.__getitem__, rest))

    def _from_space(self, text: str) -> int:
        first, *rest = _CUT.split(text)
        return self.encoded(first) + sum(self[x[1:]] for x in rest)


def load_tokenizer(definition: str):
    """Tokenizer of a byte-level BPE definition (the JSON text of its file)."""
    import json

    from tokenizers import Tokenizer

    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or parts.get("normalizer"):
        raise ValueError("expected a byte-level BPE without normalizer or added prefix space")
    if any(re.search(r"\s", x["content"]) or x["lstrip"] or x["rstrip"] for x in parts["added_tokens"]):
        raise ValueError("special tokens may not hold or swallow white space")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_pieces(texts: DataFrame, column: str, most: int = FREQUENT) -> list[str]:
    """Most frequent pieces by the tasks' summaries: at most ``most`` short strings."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pieces(text.as_py() or "")[1])
                if len(seen) > _SUMMARY:
                    seen = Counter(dict(seen.most_common(_SUMMARY // 4)))
        top = [(x, n) for x, n in seen.most_common(_PER_TASK) if len(x) <= _LONGEST_CACHED]
        yield pa.RecordBatch.from_pydict({"piece": pa.array([x for x, _ in top], pa.string()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    rows = (texts.select(column).mapInArrow(summarise, "piece string, n long")
            .groupBy("piece").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "piece").limit(most).collect())
    return [r["piece"] for r in rows]


def count_tokens(texts: DataFrame, tokenizer_file: str, column: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep``, then n_bytes (UTF-8) and n_tokens of each row's whole text.

    No special tokens are added; the strings of special tokens inside a text
    count as the tokenizer counts them by default. A null text counts as empty:
    0 and 0. Repeated rows are counted each.
    """
    spark = texts.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    lengths = PieceLengths(load_tokenizer(definition), {})
    frequent = {x: lengths[x] for x in frequent_pieces(texts, column)}
    shared = spark.sparkContext.broadcast({"definition": definition, "frequent": frequent})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast from task to task, and with it this cache.
        held = shared.value
        if "lengths" not in held:
            held["lengths"] = PieceLengths(load_tokenizer(held["definition"]), held["frequent"])
        known = held["lengths"]
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            n = pa.array((known.count(x.as_py() or "") for x in text), pa.int64(), size=len(text))
            size = pc.fill_null(pc.cast(pc.binary_length(text), pa.int64()), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], size, n], names=[*keep, "n_bytes", "n_tokens"])

    wanted = texts.select(*keep, F.col(column).alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields[:-1]]
                       + ["n_bytes long", "n_tokens long"])
    return wanted.mapInArrow(count, schema)
