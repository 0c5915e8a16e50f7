"""Hash the words of whole Arrow batches of text at once, with numpy.

A batch of strings is one byte buffer plus offsets. Each word gets the 64-bit
value ``sum(T[byte] * r**position)``, computed for all words by one segmented
sum, so no Python code runs per document or per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in groups of about this many bytes, which bounds the arrays
# a task holds whatever the size of its Arrow batches.
GROUP_BYTES = 2 << 20
_PIECE = 1 << 18
_RATIO = 0x9E3779B97F4A7C15 | 5
_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stays distinct)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_RATIO, _PIECE)
_DOWN = _powers(pow(_RATIO, -1, 1 << 64), _PIECE)


class Alphabet(NamedTuple):
    """Byte classes (0 separates; a change of class starts a word) and byte values."""

    kind: np.ndarray
    value: np.ndarray


def _alphabet(fold_case: bool, split_punctuation: bool) -> Alphabet:
    kind = np.ones(256, np.uint8)
    if split_punctuation:
        for b in range(0x21, 0x7F):
            if not chr(b).isalnum():
                kind[b] = 2
    value = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    for b in _SPACE:
        kind[b] = value[b] = 0
    return Alphabet(kind, value)


#: Words between white space, as they are, or with A-Z lower-cased.
WORDS = _alphabet(False, False)
FOLDED_WORDS = _alphabet(True, False)
#: Lower-cased words and runs of ASCII punctuation, as separate items.
FOLDED_ITEMS = _alphabet(True, True)


class Group(NamedTuple):
    """The words of some consecutive rows of a batch.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i``; ``start`` is
    the place of each word's first byte in ``data``.
    """

    first: int
    bounds: np.ndarray
    words: np.ndarray
    start: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """Row (from 0 within the group) of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and the n + 1 offsets that part them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def _folded_pairs() -> np.ndarray:
    pairs = np.arange(1 << 16, dtype=np.uint16)
    for c in map(chr, range(0x80, 0x800)):
        folded = c.casefold().encode()
        if len(folded) == 2:
            pairs[int.from_bytes(c.encode())] = int.from_bytes(folded)
    return pairs


_FOLDED_PAIRS = _folded_pairs()


def fold_letters(texts: pa.Array) -> pa.Array:
    """Lower-case the letters of two bytes (Latin with accents, Greek, Cyrillic, Armenian); A-Z stay."""
    data, at = byte_view(texts)
    lead = np.flatnonzero((data[:-1] >= 0xC2) & (data[:-1] <= 0xDF))
    pair = _FOLDED_PAIRS[data[lead].astype(np.uint16) << 8 | data[lead + 1]]
    data = data.copy()
    data[lead], data[lead + 1] = pair >> 8, pair & 0xFF
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at), pa.py_buffer(data)])


def row_groups(offsets: np.ndarray, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``most`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _hash_words(data: np.ndarray, start: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        begin = start[i]
        j = int(np.searchsorted(start, begin + _PIECE, side="right"))
        if j < len(start):
            j -= 1  # the last word may reach beyond the piece
        end = start[j] if j < len(start) else len(data)
        if j <= i or end - begin > _PIECE:  # a word longer than a piece, or the last ones
            j = max(j, i + 1) if end - begin <= _PIECE else i + 1
            end = start[j] if j < len(start) else len(data)
        if end - begin <= _PIECE:
            terms = alphabet.value[data[begin:end]] * _UP[:end - begin]
            out[i:j] = np.add.reduceat(terms, start[i:j] - begin) * _DOWN[start[i:j] - begin]
        else:
            total = np.uint64(0)
            for at in range(begin, end, _PIECE):
                part = alphabet.value[data[at:min(at + _PIECE, end)]]
                shift = np.uint64(pow(_RATIO, int(at - begin), 1 << 64))
                total = total + np.add.reduce(part * _UP[:len(part)]) * shift
            out[i] = total
        i = j
    return mix(out)


def word_groups(texts: pa.Array, alphabet: Alphabet) -> Iterator[Group]:
    """Hashed words of every text of a batch, in order, group by group."""
    data, offsets = byte_view(texts)
    with np.errstate(over="ignore"):
        for first, last in row_groups(offsets):
            at = offsets[first:last + 1] - offsets[first]
            part = data[offsets[first]:offsets[last]]
            kind = alphabet.kind[part]
            new = np.empty(len(part), bool)
            new[:1] = True
            np.not_equal(kind[1:], kind[:-1], out=new[1:])
            new[at[:-1][at[:-1] < len(part)]] = True
            start = np.flatnonzero(new & (kind != 0))
            yield Group(first, np.searchsorted(start, at), _hash_words(part, start, alphabet), start, part)


def windows(group: Group, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a row, and the place of its first word."""
    n = len(group.words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        value = group.words[:n].copy()
        for k in range(1, size):
            value = mix(value * np.uint64(_RATIO)) + group.words[k:n + k]
    row = group.rows()
    inside = np.flatnonzero(row[:n] == row[size - 1:])
    return mix(value[inside]), inside
