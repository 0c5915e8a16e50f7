"""Rule-based quality filter: a threshold table compiled into one Spark projection.

All measures are built-in functions over the words and lines of one text, so a
row never leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "with", "for", "was",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht",
    "le", "la", "les", "des", "et", "un", "une", "que", "pour", "dans",
    "el", "los", "las", "de", "y", "en", "por", "con", "para", "una",
)


class Threshold(NamedTuple):
    """A text fails when ``measure`` is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Hard limits: too short, or mostly repeated three-word runs.
BASE_LIMITS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repetitive", "100 * n_repeat_words - 50 * n_words", most=0),
)
#: Ratios that prose keeps and lists, shouting and markup debris break.
LIMITS = (
    Threshold("word_length", "word_chars / n_words", least=2, most=15),
    Threshold("symbols", "n_symbols / n_words", most=0.1),
    Threshold("stop_words", "n_stop_words / n_words", least=0.02),
    Threshold("repeated_lines", "n_dup_lines / n_lines", most=0.5),
    Threshold("shouting", "n_upper_words / n_words", most=0.3),
)


def _fails(limit: Threshold) -> Column:
    value = F.expr(limit.measure.replace(" / n_words", " / greatest(n_words, 1)")
                   .replace(" / n_lines", " / greatest(n_lines, 1)"))
    checks = [value < limit.least] if limit.least is not None else []
    return reduce(Column.__or__, checks + ([value > limit.most] if limit.most is not None else []))


def repeated_words(words: str) -> list[tuple[str, Column]]:
    """Steps that count the words lying in a three-word window found again in the text.

    Windows are sorted as numbers: 32 bits of hash, then the place. Neighbours
    with equal hashes are looked at in full, so the count is exact, and the
    cost stays near-linear for texts of any length.
    """
    key = F.expr(f"""transform(
        if(size({words}) < 3, array(), sequence(0, size({words}) - 3)),
        i -> shiftleft(xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), 31) + i)""")
    same = F.expr("""filter(_keys, (x, i) ->
        (i > 0 and shiftright(_keys[greatest(i - 1, 0)], 31) = shiftright(x, 31))
        or (i < size(_keys) - 1 and shiftright(_keys[least(i + 1, size(_keys) - 1)], 31) = shiftright(x, 31)))""")
    window = F.expr(f"""array_sort(transform(_same, x -> struct(
        concat_ws(' ', {words}[int(x & 2147483647L)], {words}[int(x & 2147483647L) + 1],
                  {words}[int(x & 2147483647L) + 2]) as w,
        int(x & 2147483647L) as i)))""")
    place = F.expr("""array_sort(transform(filter(_windows, (x, i) ->
        (i > 0 and _windows[greatest(i - 1, 0)].w = x.w)
        or (i < size(_windows) - 1 and _windows[least(i + 1, size(_windows) - 1)].w = x.w)), x -> x.i))""")
    covered = F.expr("""aggregate(_places, struct(0L as n, -3 as last),
        (s, x) -> struct(s.n + least(3, x - s.last) as n, x as last), s -> s.n)""")
    return [("_keys", F.sort_array(key)), ("_same", same), ("_windows", window), ("_places", place),
            ("n_repeat_words", covered)]


def measure(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep``, then the counts that the limits are stated in."""
    whole = documents.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    words = F.filter(F.split("_text", SPACE + "+"), lambda x: x != "")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stop = "array(" + ", ".join(f"'{w}'" for w in STOP_WORDS) + ")"
    steps = whole.select(
        *keep, words.alias("_words"), lines.alias("_lines"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    steps = steps.select(
        *keep, "_words", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"size(filter(_words, x -> array_contains({stop}, lower(x))))").cast("long").alias("n_stop_words"),
        F.expr("size(filter(_words, x -> x rlike '^[^a-z]*[A-Z]{2}[^a-z]*$'))").cast("long").alias("n_upper_words"))
    for name, column in repeated_words("_words"):
        steps = steps.withColumn(name, column)
    return steps.drop("_words", "_keys", "_same", "_windows", "_places")


def apply_rules(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = (),
                base: tuple[Threshold, ...] = BASE_LIMITS, limits: tuple[Threshold, ...] = LIMITS) -> DataFrame:
    """Counts, base_failed, kept and the names of all failed rules, for every row.

    A null or empty text has no words: every count is 0 and it fails as too
    short. Repeated rows get equal results.
    """
    failed = F.array_compact(F.array(*(F.when(_fails(t), F.lit(t.name)) for t in (*base, *limits))))
    counts = measure(documents, text, keep)
    base_failed = reduce(Column.__or__, map(_fails, base))
    return counts.select("*", base_failed.alias("base_failed"), failed.alias("failed_rules")).withColumn(
        "kept", F.size("failed_rules") == 0)
