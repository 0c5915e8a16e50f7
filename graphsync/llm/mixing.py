"""Mix sources to target weights by temperature, within a token budget.

A source that holds a share p of all tokens gets a weight in proportion to
p ** exponent. The exponent is found by bisection: the largest that still reaches
a wanted entropy of the mix, or where no source is repeated more often than
allowed. Each source then fills its part of the budget with whole passes over its
documents, and a last, partial one. Documents are dealt into blocks by a hash, and
every pass takes the blocks, and the documents of each, in an order of its own; the
last pass stops at the document with which the budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphsync.llm.shared import written

_STEPS = 4  # bisection steps that one look at the sources decides
_LEVELS = 16
#: A source's documents are dealt into about one block per so many tokens.
BLOCK_TOKENS = 1_000_000
#: Primes: a pass steps through the blocks by one of them.
_STRIDES = (1_000_003, 1_299_709, 1_618_033, 2_750_159)


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")), F.lit(0)).cast("long")


def _flatness(sources: DataFrame, exponents: list[float], budget: float) -> list[tuple[float, float]]:
    """For each exponent: entropy of the mix in nats, and the most passes over any source."""
    total = F.lit(float(sources.agg(F.sum("tokens")).first()[0]))
    columns = []
    for k, e in enumerate(exponents):
        part = F.pow(F.col("tokens") / total, F.lit(e))
        columns += [F.sum(part).alias(f"sum{k}"), F.sum(part * F.log(part)).alias(f"log{k}"),
                    F.max(part / F.col("tokens")).alias(f"most{k}")]
    r = sources.agg(*columns).first()
    from math import log
    return [(log(r[f"sum{k}"]) - r[f"log{k}"] / r[f"sum{k}"], r[f"most{k}"] / r[f"sum{k}"] * budget)
            for k in range(len(exponents))]


def find_exponent(sources: DataFrame, budget: float, entropy_share: float, most_passes: float) -> float:
    """Largest exponent in [0, 1] with the wanted entropy, but at least the one that keeps passes in bounds."""

    def bisect(holds) -> tuple[float, float]:
        """Ends of the interval where ``holds`` turns from true (low) to false (high)."""
        low, high = 0.0, 1.0
        for _ in range(_LEVELS // _STEPS):
            n = 1 << _STEPS
            points = [low + (high - low) * k / n for k in range(n + 1)]
            true = [holds(*x) for x in _flatness(sources, points, budget)]
            if true[-1]:
                return high, high
            if not true[0]:
                return low, low
            k = true.index(False)
            low, high = points[k - 1], points[k]
        return low, high

    from math import log
    wanted = entropy_share * log(max(sources.count(), 1))
    by_entropy = bisect(lambda entropy, _: entropy >= wanted - 1e-9)[0]
    by_passes = bisect(lambda _, passes: passes > most_passes)[1]
    return max(by_entropy, by_passes)


def mix_sources(documents: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                budget_share: float = 1.0, entropy_share: float = 0.95, most_passes: float = 4.0,
                seed: int = 11) -> DataFrame:
    """Rows of the mix as struct ``row`` with n_tokens, weight, pass (from 0) and position.

    ``budget_share`` is the budget as a part of all tokens, ``entropy_share`` the
    wanted entropy as a part of the highest possible. A row is returned once per
    pass that reaches it. Sorted by ``position`` (0 to 1), any stretch of the mix
    has the target weights. A null source is a source of its own. Texts without
    words use up no budget and appear in whole passes and, by their place, in the
    last. Equal rows share their place, so they stay or go together.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(f"row.{key}"), F.col(f"row.{source}")), F.lit(1 << 52)) / float(1 << 52)
    rows = documents.select(F.struct("*").alias("row"), word_count(F.col(text)).alias("n_tokens")).withColumns(
        {"_source": F.col(f"row.{source}"), "_place": place})
    narrow = written(rows.select("_source", "_place", "n_tokens"), "mix-places")
    sources = written(narrow.groupBy("_source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows"))
                      .where("tokens > 0"), "mix-sources")
    if sources.isEmpty():
        return rows.select("row", "n_tokens", F.lit(0.0).alias("weight"), F.lit(0).alias("pass"),
                           F.lit(0.0).alias("position")).limit(0)
    total = sources.agg(F.sum("tokens")).first()[0]
    budget = budget_share * total
    exponent = find_exponent(sources, budget, entropy_share, most_passes)
    part = F.pow(F.col("tokens") / float(total), F.lit(exponent))
    scale = sources.agg(F.sum(part)).first()[0]
    plan = sources.withColumn("weight", part / scale).withColumn(
        "passes", F.round(F.col("weight") * budget / F.col("tokens"), 9)).withColumn(
        "rest", F.expr("(passes - floor(passes)) * tokens")).withColumn(
        "blocks", F.ceil(F.col("tokens") / BLOCK_TOKENS))
    plan = written(plan, "mix-plan")

    # The last pass: whole blocks up to the budget, then single documents of the next block.
    small = F.col("_source").eqNullSafe(F.col("of"))
    blocks = plan.select(F.col("_source").alias("of"), "rest", "blocks")
    dealt = narrow.join(blocks, small).withColumn("block", F.floor(F.col("_place") * F.col("blocks")))
    sums = dealt.groupBy("of", "rest", "block").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("block")) - F.col("n")
    edge = (sums.withColumn("before", before).where("before <= rest and before + n > rest")
            .select(F.col("of").alias("edge_of"), F.col("block").alias("edge"), "before"))
    last = dealt.join(edge, F.col("of").eqNullSafe(F.col("edge_of")) & (F.col("block") == F.col("edge")))
    upto = F.sum("n_tokens").over(Window.partitionBy("of", "block").orderBy("_place"))
    cuts = (last.withColumn("upto", F.col("before") + upto).where("upto > rest")
            .groupBy(F.col("of").alias("cut_of")).agg(F.min("_place").alias("cut")))
    plan = written(plan.join(cuts, F.col("_source").eqNullSafe(F.col("cut_of")), "left")
                   .select(F.col("_source").alias("of"), "weight", "passes", "blocks", F.coalesce("cut", F.lit(1.0)).alias("cut")),
                   "mix-cuts")

    drawn = rows.join(plan, small).withColumn(
        "pass", F.explode(F.expr("filter(sequence(0, int(floor(passes))), p -> p < floor(passes) or _place < cut)")))
    # Each pass has its own permutation of blocks and documents, and fills its stretch of the whole mix.
    whole = F.col("pass") < F.floor("passes")
    held = F.when(whole, F.col("blocks")).otherwise(F.ceil(F.col("cut") * F.col("blocks")))
    stride = F.get(F.array(*map(F.lit, _STRIDES)), F.col("pass") % len(_STRIDES))
    block = F.pmod(F.floor(F.col("_place") * F.col("blocks")) * stride + F.xxhash64(F.lit(seed), "pass") % 1_000_000, held)
    within = F.pmod(F.xxhash64("pass", "_place"), F.lit(1 << 52)) / float(1 << 52)
    inside = (block + within) / held * F.when(whole, F.lit(1.0)).otherwise(F.col("passes") - F.floor("passes"))
    return drawn.select("row", "n_tokens", "weight", "pass", ((F.col("pass") + inside) / F.col("passes")).alias("position"))
