"""Pack token sequences of whole texts into windows with as little padding as can be.

Each text is tokenized and closed with an end token. Its full windows stand alone;
the rest of it, shorter than a window, is packed with other rests by minimum bin
slack: the longest rest opens a window, and a subset-sum table over the lengths at
hand, held as one bit set, tells which further lengths come closest to filling it.
Rests stay whole until a task runs short of them. Then they are cut to fill the
last windows, and what is left goes into windows whose length is a power of two,
which need no padding.

A task packs what it reads, so nothing is shuffled, and it holds at most
``POOL_TOKENS`` tokens besides the text at hand.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 2048
POOL_TOKENS = 1 << 22
#: A pool is packed down to this many tokens, so that the last windows still find a fit.
_SPARE_TOKENS = 1 << 18
#: Letters and digits that every Unicode version of the last decade classes alike.
_SETTLED = re.compile(r"[^\x00-\u024f\u0391-\u03a1\u03a3-\u03c9\u0400-\u0481\u2010-\u2027\u2030-\u205e]")


class Encoder:
    """Token ids of a byte-level BPE definition (the JSON text of a ``tokenizers`` file).

    Most texts go through tiktoken, which applies the same merges several times
    faster; characters that libraries may class differently go to tokenizers.
    """

    def __init__(self, definition: str):
        import tiktoken

        from graphsync.llm.token_counts import load_tokenizer

        self.slow = load_tokenizer(definition)
        parts = json.loads(definition)
        # Byte-level vocabularies write each byte as a printable character.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        ranks = {bytes(byte[c] for c in x): k for x, k in parts["model"]["vocab"].items() if x not in special}
        words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.fast = tiktoken.Encoding("packing", pat_str=words, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if _SETTLED.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


class Rest(NamedTuple):
    """Tokens of one text that wait for a window: its key, where they start, the text's length."""

    key: tuple
    start: int
    total: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Rest, Rest]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


def closest_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths whose sum comes closest to ``room`` without passing it.

    ``counts`` tells how many there are of each length. Bit s of ``reached`` is
    set if some choice sums to s; going back over the tables finds the choice.
    """
    within = (1 << room + 1) - 1
    reached, tables = 1, []
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            take = min(copies, left)
            tables.append((length, take, reached))
            reached |= reached << length * take & within
            left, copies = left - take, copies * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, take, before in reversed(tables):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


class Pool:
    """Rests by length, and the windows made of them."""

    def __init__(self, window: int):
        self.window, self.tokens = window, 0
        self.rests: dict[int, list[Rest]] = {}

    def add(self, rest: Rest) -> None:
        self.rests.setdefault(len(rest.ids), []).append(rest)
        self.tokens += len(rest.ids)

    def take(self, length: int) -> Rest:
        found = self.rests[length].pop()
        if not self.rests[length]:
            del self.rests[length]
        self.tokens -= length
        return found

    def next_window(self) -> list[Rest]:
        """The longest rest and those that fill up its window best."""
        first = self.take(max(self.rests))
        counts = {length: len(rests) for length, rests in self.rests.items()}
        return [first, *map(self.take, closest_fill(counts, self.window - len(first.ids)))]

    def windows(self, spare: int) -> Iterator[list[Rest]]:
        """Pack until ``spare`` tokens are left; a window with a gap gets a piece of the longest rest."""
        while self.tokens > max(spare, self.window - 1):
            held = self.next_window()
            gap = self.window - sum(len(r.ids) for r in held)
            while gap:
                piece = self.take(max(self.rests))
                if len(piece.ids) > gap:
                    piece, rest = piece.cut(gap)
                    self.add(rest)
                held.append(piece)
                gap -= len(piece.ids)
            yield held

    def last_windows(self) -> Iterator[list[Rest]]:
        """What is left, less than a window, in lengths that are powers of two."""
        while self.tokens:
            room, held = 1 << self.tokens.bit_length() - 1, []
            while room:
                piece = self.take(max(self.rests))
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    self.add(rest)
                held.append(piece)
                room -= len(piece.ids)
            yield held


def pack_texts(texts: DataFrame, tokenizer_file: str, end_token: int, column: str = "text", keep: tuple[str, ...] = (),
               window: int = WINDOW, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Pieces of all texts and their places in windows of ``window`` tokens.

    Returns ``keep``, then start and length (the piece among its text's tokens),
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), doc_tokens
    (all tokens of the text, with the end token), sequence_id and offset. Every
    token lies in exactly one piece. Windows are full, but for the last ones of a
    task, whose lengths are powers of two. A null or empty text is its end token;
    repeated rows are packed each; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = texts.sparkSession.sparkContext.broadcast({"definition": f.read()})
    wanted = texts.select(*keep, texts[column].alias("_text"))
    added = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields[:-1]] + [f"{c} long" for c in added])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = Encoder(held["definition"])
        encode = held["encoder"].encode
        pool, rows, kinds = Pool(window), [], None
        sequence = TaskContext.get().partitionId() << 40

        def place(pieces: list[Rest]) -> None:
            nonlocal sequence
            offset = 0
            for key, start, total, ids in pieces:
                rows.append((*key, start, len(ids), zlib.crc32(ids.astype("<u4", copy=False)), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def packed() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=[*keep, *added])

        for batch in batches:
            kinds = [c.type for c in batch.columns[:-1]] + [pa.int64()] * len(added)
            keys = zip(*(c.to_pylist() for c in batch.columns[:-1])) if keep else iter(tuple, None)
            for key, text in zip(keys, batch.column(batch.num_columns - 1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_token))
                full = len(ids) - len(ids) % window
                for start in range(0, full, window):
                    place([Rest(key, start, len(ids), ids[start:start + window])])
                if full < len(ids):
                    pool.add(Rest(key, full, len(ids), ids[full:].copy()))
                if pool.tokens > pool_tokens:
                    for pieces in pool.windows(min(_SPARE_TOKENS, pool_tokens // 2)):
                        place(pieces)
                if len(rows) > 10_000:
                    yield packed()
        for pieces in pool.windows(0):
            place(pieces)
        for pieces in pool.last_windows():
            place(pieces)
        if rows:
            yield packed()

    return wanted.mapInArrow(pack, schema)
