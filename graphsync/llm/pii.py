"""Find and mask personal data by weak supervision, with built-in functions alone.

Checked patterns give the sure spans: e-mail and IP addresses, payment cards and
phone numbers. Looser patterns propose further ones: names, long numbers and
access keys. Three labelers (pattern, gazetteer, context) vote on every span, or
abstain. Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, and its posteriors train the classifier (naive Bayes
over a span's shape and surroundings) that decides about the proposed spans.

Only counts of vote patterns reach the Spark driver: a few hundred at most.
Offsets are code points from 0, ends exclusive.
"""

from __future__ import annotations

from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    """A kind of span: its regular expression, and the check on a match ``m`` (SQL)."""

    kind: str
    regex: str
    check: str = "true"


_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s + int(substr(
    '01234567890246813579', 1 + int(substr(reverse({_DIGITS}), i, 1)) + if(i % 2 = 0, 10, 0), 1))) % 10 = 0"""

# Possessive quantifiers and lookbehinds keep each search linear in the text: a
# run of fitting characters is tried from its start only.
SURE = (
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Pattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
            "m rlike '^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])([.]|$)){4}$'"),
    Pattern("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", _LUHN),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15"),
)
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
GIVEN_NAMES = ("Anna", "Carlos", "Claire", "David", "Elena", "Emma", "Hans", "Jean", "John", "Jose", "Julia", "Karl",
               "Laura", "Louis", "Maria", "Mary", "Michael", "Paul", "Peter", "Sarah", "Thomas")
PROPOSED = (
    Pattern("name", rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(GIVEN_NAMES)}) \p{{Lu}}\p{{L}}++(?: \p{{Lu}}\p{{L}}++)?"),
    Pattern("number", r"(?<![0-9A-Za-z.])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){8,18}+(?![ -]?[0-9A-Za-z])"),
    Pattern("key", r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{16,}+"),
)
KINDS = tuple(p.kind for p in (*SURE, *PROPOSED))
_CONTEXT = (r"(?i)(account|born|call|card|contact|e-?mail|iban|id|key|konto|mail|name|pass(word|port)?|phone|secret|ssn|"
            r"tel|token|telefon|compte|cuenta)\W{0,6}$")
_ISSUED = r"^(AKIA|ASIA|gh[pousr]_|sk_|pk_|xox|eyJ|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$)"
#: What each labeler says about a span: 'y', 'n', or '-' where it abstains.
LABELERS = {
    "pattern": rf"""case when x.kind in ({', '.join(f"'{p.kind}'" for p in SURE)}) then 'y'
        when x.kind = 'key' and x.m rlike '^[0-9a-f]{{32,}}$|{_ISSUED}' then 'y'
        when x.kind = 'number' and x.m rlike '^[0-9]+$' then 'n' else '-' end""",
    "gazetteer": f"case when x.kind = 'name' or x.m rlike '{_ISSUED}' then 'y' else '-' end",
    "context": f"case when x.before rlike r'{_CONTEXT}' then 'y' when x.kind in ('number', 'key') then 'n' else '-' end",
}


def _quoted(regex: str) -> str:
    return "r'" + regex + "'"


def _places(pattern: Pattern) -> str:
    """SQL: structs (start, m) of all matches, from the matches and the gaps between them."""
    k = pattern.kind
    gaps = f"split(_text, {_quoted(pattern.regex)})"
    return f"""if(size(_{k}) = 0, cast(array() as array<struct<start: int, m: string>>), aggregate(
        zip_with(_{k}, slice({gaps}, 1, size(_{k})), (m, gap) -> struct(m, gap)),
        struct(0 as at, cast(array() as array<struct<start: int, m: string>>) as found),
        (s, x) -> struct(s.at + length(x.gap) + length(x.m) as at,
                         array_append(s.found, struct(s.at + length(x.gap) as start, x.m as m)) as found),
        s -> filter(s.found, f -> {pattern.check.replace("(m,", "(f.m,").replace("m rlike", "f.m rlike")})))"""


def find_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Each row as struct ``row``, with ``sure`` and ``proposed`` spans, sorted.

    Sure spans are leftmost and don't overlap within a kind. Proposed ones that
    touch a sure span are left out. Null and empty texts have no spans.
    """
    df = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    patterns = (*SURE, *PROPOSED)
    df = df.select("row", "_text", *(
        F.expr(f"regexp_extract_all(_text, {_quoted(p.regex)}, 0)").alias(f"_{p.kind}") for p in patterns))
    df = df.select("row", "_text", *(F.expr(_places(p)).alias(f"_{p.kind}") for p in patterns))

    def spans(group: tuple[Pattern, ...]) -> str:
        parts = [f"""transform(_{p.kind}, f -> struct(f.start as start, {KINDS.index(p.kind)} as rank,
            f.start + length(f.m) as end, '{p.kind}' as kind, f.m as m,
            substr(_text, greatest(f.start - 23, 1), least(f.start, 24)) as before))""" for p in group]
        return f"array_sort(concat({', '.join(parts)}))"

    df = df.select("row", F.expr(spans(SURE)).alias("_sure"), F.expr(spans(PROPOSED)).alias("_proposed"))
    features = """array(concat('kind ', x.kind), concat('length ', x.kind, ' ', least(int(length(x.m) / 8), 5)),
        concat('digits ', x.kind, ' ', x.m rlike '^[0-9 -]+$'), concat('context ', x.before rlike r'""" + _CONTEXT + """'),
        concat('assigned ', x.before rlike '[=:] ?"?$'))"""
    label = f"""x -> struct(x.start as start, x.end as end, x.kind as kind, x.rank as rank,
        concat({', '.join(LABELERS.values())}) as votes, {features} as features)"""
    return df.select("row", F.expr(f"transform(_sure, {label})").alias("sure"), F.expr(f"""transform(filter(_proposed,
        x -> not exists(_sure, y -> y.start < x.end and x.start < y.end)), {label})""").alias("proposed"))


def estimate(patterns: dict[str, float], rounds: int = 50) -> dict[str, float]:
    """Chance that a span with each vote pattern is personal data, by expectation-maximisation.

    Labelers err independently, and abstaining says nothing. Before any data each
    is taken to be right in four of five votes.
    """
    positive = {v: min(max(0.5 + 0.2 * (v.count("y") - v.count("n")), 0.1), 0.9) for v in patterns}
    for _ in range(rounds):
        said = [{1: {"y": 8.0, "n": 2.0}, 0: {"y": 2.0, "n": 8.0}} for _ in LABELERS]
        share = {0: 1.0, 1: 1.0}
        for votes, n in patterns.items():
            for z, p in ((1, positive[votes]), (0, 1 - positive[votes])):
                share[z] += n * p
                for k, s in enumerate(votes):
                    if s != "-":
                        said[k][z][s] += n * p
        for votes in patterns:
            odds = log(share[1] / share[0])
            for k, s in enumerate(votes):
                if s != "-":
                    odds += log(said[k][1][s] / sum(said[k][1].values())) - log(said[k][0][s] / sum(said[k][0].values()))
            positive[votes] = 1 / (1 + exp(-max(min(odds, 30.0), -30.0)))
    return positive


def fit(spans: DataFrame) -> dict[str, float]:
    """Log odds of each span feature, and the prior ('' in the result), from all spans of ``find_spans``."""
    counts = (spans.select(F.explode(F.concat("sure", "proposed")).alias("x"))
              .groupBy("x.votes", "x.features").count().collect())
    patterns: dict[str, float] = {}
    for r in counts:
        patterns[r["votes"]] = patterns.get(r["votes"], 0) + r["count"]
    positive = estimate(patterns)
    total, seen = [0.0, 0.0], {}
    for r in counts:
        p = positive[r["votes"]]
        for z, part in ((1, p), (0, 1 - p)):
            total[z] += part * r["count"]
            for f in r["features"]:
                seen.setdefault(f, [0.0, 0.0])[z] += part * r["count"]
    # Few spans of one class say little: both start from a feature's overall frequency.
    common = {f: (sum(n) + 1) / (sum(total) + 2) for f, n in seen.items()}
    odds = {f: log((n[1] + 10 * common[f]) / (total[1] + 10)) - log((n[0] + 10 * common[f]) / (total[0] + 10))
            for f, n in sorted(seen.items())}
    return odds | {"": log((total[1] + 1) / (total[0] + 1))}


def classify(spans: DataFrame, odds: dict[str, float]) -> DataFrame:
    """``row`` with its ``sure`` spans and with all ``spans``: sure ones and accepted proposals."""
    known = F.create_map(*(F.lit(x) for pair in odds.items() for x in pair))

    def accepted(x: Column) -> Column:
        score = F.aggregate(x["features"], F.lit(odds[""]), lambda s, f: s + F.coalesce(F.element_at(known, f), F.lit(0.0)))
        return score > 0

    place = "x -> struct(x.start as start, x.rank as rank, x.end as end, x.kind as kind)"
    chosen = spans.select("row", "sure", F.filter("proposed", accepted).alias("proposed"))
    return chosen.select("row", F.expr(f"transform(sure, {place})").alias("sure"),
                         F.expr(f"array_sort(transform(concat(sure, proposed), {place}))").alias("spans"))


def described(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def masked(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping ones the first names it."""
    parts = "array<struct<start: int, end: int, kind: string>>"
    merged = f"""aggregate({spans}, cast(array() as {parts}), (s, x) ->
        case when size(s) > 0 and x.start < element_at(s, -1).end
             then concat(slice(s, 1, size(s) - 1), array(struct(element_at(s, -1).start as start,
                  greatest(element_at(s, -1).end, x.end) as end, element_at(s, -1).kind as kind)))
             else array_append(s, struct(x.start as start, x.end as end, x.kind as kind)) end)"""
    return F.expr(f"""case when size({spans}) = 0 then {text} else aggregate(array({merged}), '', (t, p) ->
        concat(array_join(transform(p, (x, i) -> concat(substr({text}, if(i = 0, 0, p[greatest(i - 1, 0)].end) + 1,
            x.start - if(i = 0, 0, p[greatest(i - 1, 0)].end)), '[', upper(x.kind), ']')), ''),
        substr({text}, element_at(p, -1).end + 1))) end""")
