"""Conversation repair against an exhaustive search, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from graphsync.llm.turn_repair import answers, choices, repair_turns, summarise

SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen = set()
    for role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        yield "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))


def cheapest(rows):
    """Cost, edits and roles of the first cheapest repair, by trying all edits in order of (cost, edits)."""
    faults = list(faults_of(rows))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        initials = "".join(r[:1] or "-" for r in roles)
        if i == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, roles
        if not re.fullmatch(r"s?(ua)*u?", initials) or (i, initials[-2:], len(initials) % 2) in done:
            continue
        done.add((i, initials[-2:], len(initials) % 2))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, (*roles, role)))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*roles, rows[i][0])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, (*roles, role)))


def repaired_text(rows, audit, roles):
    lines, turns, roles = [], iter(rows), iter(roles)
    for letter in audit:
        text = "" if letter == "I" else next(turns)[1]
        if letter != "D":
            lines.append(f"{next(roles)}:{text}")
    return "\n".join(lines)


@pytest.mark.parametrize("chunk_turns", [2, 4096])
def test_repairs_equal_an_exhaustive_search(spark, chunk_turns):
    rng = random.Random(7)
    talks = {}
    for conv in range(150):
        talks[conv] = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                        rng.choice([f"Said {k}.", f"Said {k}.", "Yes!", "", " \n", f"cut {k}", "no end"])) for k in range(rng.randrange(1, 9))]
    talks[None] = [("user", "Hello."), ("assistant", "Hi!")]
    rows = [(conv, 3 * k, role, text, "clash") for conv, talk in talks.items() for k, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk string").repartition(3)
    got = {r["conv_id"]: r for r in summarise(repair_turns(turns, chunk_turns)).collect()}
    assert len(got) == len(talks)
    for conv, talk in talks.items():
        cost, audit, roles = cheapest(talk)
        faults = list(faults_of(talk))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(talk, talk[1:])]
        r = got[conv]
        assert (r["cost"], r["audit"]) == (cost, audit), talk
        assert r["repaired_sha256"] == hashlib.sha256(repaired_text(talk, audit, roles).encode()).hexdigest()
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs) and r["gaps"] == 2 * (len(talk) - 1)


def test_repeated_rows_nulls_and_empty_tables(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [("a", None, "user", "Hi."), ("a", 1, "assistant", None), ("a", 1, "assistant", "Yes."), ("a", 1, "assistant", "Yes."), ("b", None, None, None)]
    edits = repair_turns(spark.createDataFrame(rows, schema))
    got = {r["conv_id"]: r for r in summarise(edits).collect()}
    assert sorted(got["a"]["audit"]) == sorted("KDKD") and got["a"]["cost"] == 4 and got["a"]["duplicate"] == got["a"]["blank"] == 1
    assert (got["b"]["audit"], got["b"]["gaps"], got["b"]["blank"]) == ("D", 0, 1)
    assert summarise(repair_turns(spark.createDataFrame([], schema))).count() == 0


def test_a_chunk_answers_for_every_vector_after_it():
    rng = random.Random(1)
    for _ in range(200):
        symbols = "".join(rng.choices("suaxSUAXbd", k=rng.randrange(1, 12)))
        cut = rng.randrange(len(symbols))
        head, tail = symbols[:cut], symbols[cut:]
        middle = answers(tail)[0]
        assert answers(symbols)[0] == answers(head)[middle]
        assert choices(symbols, 0) == choices(head, middle) + choices(tail, 0)
