"""Corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphsync.llm import (
    cross_entropy,
    decontamination,
    language_id,
    mixing,
    near_dedup,
    pii,
    quality_classifier,
    quality_rules,
    token_counts,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented personal data and keys.
ODD = [
    (0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "Ünï  cödé  \n\n x <|endoftext|> y　z 's"), (5, "a b a b a b a b"),
    (6, "x@y.example, 10.0.0.1 999.1.1.1 1.2.3.4.5 +49 (30) 123-456, 4111 1111 1111 1111 é a@b@c.example.org_d@e.example"),
    (7, "9" * 5000 + " " + "w" * 5000 + "\n" + "1.2" * 800), (8, "line one\nline one\n\nline two # $ | <"), (9, "line one\nline one\n\nline two # $ | <"),
    (10, 'token = "00112233445566778899aabbccddeeff"'),
]


def documents(spark, rows=ODD):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("_text", F.lit("clash"))


def words(text):
    return WORD.findall(text or "")


def test_quality_counts_equal_brute_force(spark):
    for r in quality_rules.apply_rules(documents(spark), keep=("doc_id",)).collect():
        text = dict(ODD)[r["doc_id"]] or ""
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] and not r["kept"]  # all have fewer than 50 words, or repeat them


def test_personal_data_spans_equal_plain_search(spark):
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(len(x) < 4 and int(x) < 256 for x in m.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda d, m: 12 <= len(d) <= 19 and sum(
                 sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda d, m: 9 <= len(d) <= 15)]
    found = pii.find_spans(documents(spark))
    result = pii.classify(found, pii.fit(found)).select(
        "row.doc_id", pii.described("sure").alias("sure"), pii.described("spans").alias("spans"),
        pii.masked("coalesce(row.text, '')", "spans").alias("masked"))
    for r in result.collect():
        text = dict(ODD)[r["doc_id"]] or ""
        spans = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text)
                       if ok(re.sub("[^0-9]", "", m[0]), m[0]))
        assert r["sure"] == ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in spans)
        if r["doc_id"] == 10:
            assert r["spans"] == "key:9:41" and r["masked"] == 'token = "[KEY]"'
        if r["doc_id"] == 6:
            assert r["masked"].startswith("[EMAIL], [IP] 999.1.1.1 [IP].5 [PHONE], [CARD] é ")


def test_token_counts_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = tokenizers.Tokenizer.from_file(file)
    rng = random.Random(3)
    rows = ODD + [(100 + k, "".join(rng.choice([" ", "  ", "\n", "\t", " ", "a", "Bc", "é", "1", ".", "'s", "\x1c", "ß!", "漢", "<|endoftext|>"])
                                    for _ in range(60))) for k in range(200)]
    for r in token_counts.count_tokens(documents(spark, rows), file, keep=("doc_id",)).collect():
        text = dict(rows)[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids)), repr(text)


def near_copies(rng, n):
    """Invented texts with exact copies, and copies in which some words were replaced."""
    base = [[f"w{rng.randrange(400)}" for _ in range(60)] for _ in range(6)]
    for k in range(n):
        text = list(base[k % 6])
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
            text[rng.randrange(60)] = f"v{rng.randrange(400)}"
        yield k, " ".join(text)


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = [*near_copies(random.Random(5), 90), (90, None), (91, " "), (92, "solo"), (93, "SOLO"), (94, "")]
    sets = {i: set(zip(w, w[1:])) or {tuple(w)} - {()} for i, t in rows for w in [words((t or "").lower())]}
    group = {i: i for i in sets}
    for _ in sets:  # smallest reachable id, by repeated relaxation
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_dedup.near_duplicates(documents(spark, rows), shingle_words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_parity_maps_differ_in_no_more_bits_than_their_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 40, 400, 400, 3000)]
    maps = near_dedup.parity_maps(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), len(sets))
    for a, x in zip(sets, maps):
        for b, y in zip(sets, maps):
            assert np.bitwise_count((x ^ y).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_url_rules(spark):
    expected = {
        "http://a.example.net/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://A.Example.NET/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://example.com/de/1#t": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"), "http://big-casino.org/": ("big-casino.org", "/", None, "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(expected)] * 2, "page_id int, url string")
    rules = url_filter.compile_rules(spark, (*url_filter.SITE_RULES, *url_filter.TERM_RULES))
    got = url_filter.judge_urls(pages, rules, keep=("page_id",)).collect()
    assert len(got) == 2 * len(expected)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == list(expected.values())[r["page_id"]]


def test_contamination_with_changed_numbers_and_names(spark):
    item = "On Monday a baker named Olga sold 12 loaves to Peter and then 12 loaves to her old friend Peter again"
    changed = item.replace("12", "47").replace("Peter", "Quinn")
    broken = item.replace("12", "47", 1).replace("Peter", "Quinn", 1)
    rows = [(1, "Well before it. " + item + " and after."), (2, changed), (3, broken), (4, "nothing of the kind is in this text at all"), (5, None)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, rows), bench, least_share=0.9).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in found} == {(1, 7, False), (2, 7, True)}


def leaks(spark, items, texts):
    """Pairs (place of the text, place of the item) that are found."""
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, list(enumerate(texts))), bench).collect()
    return {(r["doc_id"], r["item_id"]) for r in found}


def test_contamination_by_excerpts_and_edited_copies(spark):
    item = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60)]
    excerpt, too_short = item[20:33], item[20:32]
    edited = [x for k in range(0, 60, 12) for x in (*item[k:k + 12], "inserted")]
    texts = [" ".join(["before", *w, "after"]) for w in (excerpt, edited, too_short)]
    assert leaks(spark, [" ".join(item)], texts) == {(0, 0), (1, 0)}


def test_contamination_by_items_of_numbers_and_names(spark):
    items = ["Compute 12 + 7 * 3 - 15 / 5 + 40.", "Sort 17, 3, 29, 8, 12, 5 and 41 in order.", "Greet Ann Bob Cleo Dan Eve Finn Gus Hal Ida now"]
    changed = ["Compute 13 + 8 * 4 - 16 / 6 + 41.", "Sort 18, 4, 30, 9, 13, 6 and 42 in order."]
    assert leaks(spark, items, [f"So. {x} Well." for x in items] + changed) == {(k, k) for k in range(3)}


def test_contamination_in_another_letter_case(spark):
    item = "Wie viele Bücher hat Anna, wenn Peter ihr 3 Bücher aus der Ästhetik und Übung von Émile gibt und Öle kauft?"
    texts = [item.lower(), item.upper(), item.title(), item.lower().replace("3", "8")]
    assert leaks(spark, [item], texts) == {(k, 0) for k in range(4)}


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    stock = {"aa": "kala mano piru sete", "bb": "strz krch vlk prst"}  # invented languages
    rows = [(k, lang, " ".join(rng.choices(stock[lang].split(), k=9))) for k in range(80) for lang in stock]
    df = spark.createDataFrame(rows + [(900, None, "kala"), (901, "aa", None), (902, "bb", "12 34")], "doc_id long, lang string, text string")
    model = language_id.fit(df.where("doc_id < 60"))
    got = language_id.predict(df.where("doc_id >= 60"), model, keep=("doc_id", "lang")).collect()
    assert all(r["lang_pred"] == (r["lang"] or "aa") for r in got if r["doc_id"] < 901)
    assert {r["lang_pred"] for r in got if r["doc_id"] > 900} == {"und"} and all(0 <= r["score"] <= 1 for r in got)


def test_models_prefer_their_target(spark):
    rng = random.Random(2)
    good = [(k, " ".join(rng.choices("the river runs past an old mill".split(), k=30))) for k in range(150)]
    bad = [(k, " ".join(rng.choices("the buy cheap !!! now click".split(), k=30))) for k in range(150, 250)]
    df = documents(spark, good + bad + [(999, None)])
    target = F.col("doc_id") < 100
    score = {r["doc_id"]: r["difference"] for r in cross_entropy.score(df, cross_entropy.fit(df, target), keep=("doc_id",)).collect()}
    assert max(score[k] for k in range(100, 150)) < min(score[k] for k in range(150, 250)) and score[999] == 0
    keyed, cut = quality_classifier.resample(df, quality_classifier.fit(df, target))
    kept = {r["doc_id"] for r in keyed.where(F.col("key") >= cut).select("row.doc_id").collect()}
    assert kept == {*range(150), 999}


def test_losses_equal_brute_force_over_a_large_vocabulary(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(f"w{rng.randrange(rng.choice([50, 200_000]))}" for _ in range(400))) for k in range(500)] + [(900, None)]

    def counts(chosen):
        one, two = collections.Counter(), collections.Counter()
        for _, t in chosen:
            w = words(t)
            one.update(w), two.update(zip(w, w[1:]))
        return one, two, sum(one.values())

    background, target = counts(rows), counts(rows[:100])
    assert len(background[0]) > 1 << 16
    df = documents(spark, rows)
    models = cross_entropy.fit(df, F.col("doc_id") < 100)
    assert models.words == len(background[0])
    for r in cross_entropy.score(df, models, keep=("doc_id",)).collect():
        w = words(dict(rows)[r["doc_id"]])
        for name, (one, two, n) in (("background_loss", background), ("target_loss", target)):
            chance = [(one[x] + 1) / (n + len(background[0]) + 1) for x in w]
            chance[1:] = [(two[a, b] + 50 * p) / (one[a] + 50) for a, b, p in zip(w, w[1:], chance[1:])]
            assert r["n_tokens"] == len(w) and abs(r[name] + np.log(chance).sum() / max(len(w), 1)) < 1e-9


def test_telling_words_stand_out_among_many_common_ones(spark):
    common = F.expr("array_join(transform(sequence(1, 100000), x -> concat('w', x)), ' ')")
    telling = [f"bad{k}" for k in range(60)]
    other = F.expr("array_join(shuffle(array(%s)), ' . ')" % ", ".join(f"'{w}'" for w in telling))
    df = spark.range(80).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 40, common).otherwise(other).alias("text"))
    ratio = quality_classifier.fit(df, F.col("doc_id") < 40)
    probes = quality_classifier.with_keys(documents(spark, list(enumerate(telling))), ratio)
    assert probes.where("log_weight < -1").count() > 30


def test_mix_reaches_its_weights(spark):
    rows = [(k, "big" if k % 10 else None, "w " * (1 + k % 7)) for k in range(3000)] + [(5000, "empty", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixing.mix_sources(df, entropy_share=0.9).selectExpr("row.*", "n_tokens", "weight", "pass").toPandas()
    total = sum(len(words(t)) for _, _, t in rows)
    assert abs(mix.n_tokens.sum() - total) <= 14
    for _, part in mix.fillna({"source": "none"}).groupby("source"):
        assert abs(part.n_tokens.sum() / total - part.weight.iloc[0]) < 0.002
        copies = part.doc_id.value_counts()
        assert copies.max() - copies.min() <= 1


def test_each_pass_has_an_order_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 250)
    df = spark.createDataFrame([(k, "a", "w " * 5) for k in range(200)], "doc_id long, source string, text string")
    mix = mixing.mix_sources(df, budget_share=3.5).selectExpr("row.doc_id", "pass", "position").toPandas().sort_values("position")
    assert mix["pass"].is_monotonic_increasing and mix.position.between(0, 1).all() and mix.position.is_unique
    orders = [part.doc_id.tolist() for _, part in mix.groupby("pass")]
    assert [len(set(x)) for x in orders] == [200, 200, 200, 100]
    for k, one in enumerate(orders):
        for other in orders[k + 1:]:
            both = {frozenset(x) for x in zip(one, one[1:])} & {frozenset(x) for x in zip(other, other[1:])}
            assert len(both) < 20


def test_empty_tables(spark):
    df, ids = documents(spark, []), []
    for out in (quality_rules.apply_rules(df), near_dedup.near_duplicates(df), pii.classify(pii.find_spans(df), pii.fit(pii.find_spans(df))),
                language_id.predict(df, language_id.fit(df, language="_text")), mixing.mix_sources(df, source="_text"),
                cross_entropy.score(df, cross_entropy.fit(df, F.lit(True))),
                quality_classifier.resample(df, quality_classifier.fit(df, F.lit(True)))[0],
                decontamination.find_contamination(df, df.withColumnRenamed("doc_id", "item_id"))):
        assert out.collect() == ids
