"""Collocations against a plain count of all phrases, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from graphsync.llm.phrases import collocations


def expected(rows, least, most):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in count.items():
        found = []
        for phrase, a in f.items():
            inside = [x for x in f if len(x) > len(phrase) and f[x] >= least and 100 * f[x] >= 80 * a
                      and any(x[i:i + len(phrase)] == phrase for i in range(len(x)))] if len(phrase) > 1 and a >= least else [1]
            if not inside:
                score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize("most", [7, 2000])
def test_collocations_equal_a_plain_count(spark, most):
    rng = random.Random(11)
    stock = ["new york city", "New York", "in spite of", "é à", "zürich", "a", "b", "the", "the", "of", "x-1", "#", "\tstrange ", "　", "q" * 300]
    rows = [(rng.choice(["en", "en", "en", "de", None]), "".join(rng.choice(stock) + rng.choice([" ", " ", " ", "  ", ", ", ".", "\n", "\r\n"]) for _ in range(60)))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", "once only"), ("fr", " .\n"), *[("en", "the same passage again")] * 40]
    texts = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'clash' as language").repartition(4)
    got = [tuple(r) for r in collocations(texts, least=8, most=most).collect()]
    assert len(got) > 20 and sorted(got) == sorted(expected(rows, 8, most))


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0
