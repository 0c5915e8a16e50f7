"""Packing against the tokenizer and an exhaustive search, on texts made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from graphsync.llm.packing import Encoder, closest_fill, pack_texts

tokenizers = pytest.importorskip("tokenizers")
END = 1


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_text(rng, n):
    return "".join(rng.choice([" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "a", "Bc", "é", "é", "ß", "ж", "Ω", "1", "½", "²", "٣", ".", "'s", "'LL",
                               "’", "漢", "😀", "Ɤ", "the", " of", "<|endoftext|>", "_", "​"]) for _ in range(n))


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    whole = tokenizers.Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    rng = random.Random(5)
    plain = [chr(c) for c in range(0x250)]
    texts = [odd_text(rng, 40) for _ in range(3000)] + ["".join(rng.choices(plain, k=30)) for _ in range(3000)]
    texts += ["", "w" * 5000, " " * 3000, "ab" * 3000 + "<|endoftext|>x"] + [f"a{c}b {c}1" for c in map(chr, range(0x2100))]
    for text in texts:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_closest_fill_equals_all_subsets():
    rng = random.Random(2)
    for _ in range(300):
        lengths, room = [rng.randrange(1, 30) for _ in range(rng.randrange(9))], rng.randrange(60)
        chosen = closest_fill({x: lengths.count(x) for x in lengths}, room)
        sums = {sum(c) for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n)}
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(x) <= lengths.count(x) for x in chosen)


@pytest.mark.parametrize("pool_tokens", [300, 1 << 20])
def test_windows_hold_every_token_once_without_padding(spark, vocabulary, pool_tokens):
    rng = random.Random(3)
    rows = [(k, odd_text(rng, rng.choice([0, 1, 5, 20, 60, 400]))) for k in range(300)] + [(900, None), (901, "x " * 9000), (902, "x"), (902, "x")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' as length").repartition(3)
    got = pack_texts(texts, vocabulary, END, keep=("doc_id",), window=64, pool_tokens=pool_tokens).collect()
    whole = tokenizers.Tokenizer.from_file(vocabulary)
    windows, pieces = {}, {}
    for r in got:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    short = 0
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 64 and at & (at - 1) == 0
        short += at < 64
    assert short <= 6 * texts.rdd.getNumPartitions()
    for doc_id, text in dict(rows).items():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, END], "<u4")
        copies, at = 1 + (doc_id == 902), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"])[::copies]:
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)


def test_no_rows_and_no_kept_columns(spark, vocabulary):
    texts = spark.createDataFrame([("a",)], "text string")
    assert pack_texts(texts, vocabulary, END).count() > 0
    assert pack_texts(texts.limit(0), vocabulary, END).count() == 0
