"""Find benchmark items in documents, also when their numbers or names were changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders, and what they stood for is kept as slots. Windows of template
words are joined by hash with those of the benchmark. An unedited copy of an item
lies at one distance from it; inserted or dropped words part it into stretches at
neighbouring distances, which are added up. Within a copy, the slots must be
consistent: wherever the item repeats a value, the document repeats one too.
A long enough run of the item's own words tells an excerpt of any item.
Windows that are mostly placeholders would match by chance; they count only with
fewer of them.

Names are capitalised ASCII words inside a sentence. Another letter case hides or
feigns them, so each window is also joined with its names, and with all its words,
in lower case instead of placeholders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsync.llm.hashing import FOLDED_ITEMS, Group, fold_letters, windows, word_groups
from graphsync.llm.shared import written

WINDOW = 8
#: Items with fewer words than this are too short to tell from chance.
SHORTEST = 5
#: Stretches of one copy are shifted against the next by at most so many words.
NEAR = 16
#: So many unchanged words in a row are a copy, however long the item is.
VERBATIM = 13
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "cl", "l", "s", "sec", "seconds", "min", "minutes", "h",
         "hours", "days", "weeks", "months", "years", "inch", "inches", "feet", "ft", "miles", "pounds", "lb", "oz",
         "dollars", "euros", "cents", "percent", "degrees")
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_FILTER_BITS = 23
_SCHEMA = "id long, window long, place int, open boolean, slots array<long>"


def _unit_hashes() -> np.ndarray:
    return np.sort(np.concatenate([g.words for g in word_groups(pa.array([" ".join(UNITS)]), FOLDED_ITEMS)]))


def template(group: Group, units: np.ndarray) -> tuple[Group, np.ndarray]:
    """The group's words without punctuation, placeholders put in; and the original hashes."""
    first = group.data[group.start]
    is_word = FOLDED_ITEMS.kind[first] == 1
    line = np.cumsum(group.data == ord("\n"))[group.start] if len(group.start) else group.start
    opens = np.ones(len(first), bool)  # after punctuation, a line break or the text's start
    opens[1:] = ~is_word[:-1] | (line[1:] != line[:-1])
    opens[group.bounds[:-1][group.bounds[:-1] < len(first)]] = True
    digit = (first >= ord("0")) & (first <= ord("9"))
    name = (first >= ord("A")) & (first <= ord("Z")) & ~opens
    after_digit = np.append(False, digit[:-1])
    unit = after_digit & np.isin(group.words, units)
    value = np.select([digit, name, unit], [_NUMBER, _NAME, _UNIT], group.words)
    bounds = np.append(0, np.cumsum(is_word))[group.bounds]
    return group._replace(words=value[is_word], bounds=bounds, start=group.start[is_word]), group.words[is_word]


def _windows(texts: pa.Array, ids: pa.Array, sizes: list[int], whole: bool, wanted: np.ndarray | None
             ) -> Iterator[pa.RecordBatch]:
    """Rows of _SCHEMA; ``whole``: sizes below WINDOW only for texts of just that size."""
    units = _unit_hashes()
    for group in word_groups(fold_letters(texts), FOLDED_ITEMS):
        group, original = template(group, units)
        row, length = group.rows(), np.diff(group.bounds)
        slot = group.words <= _UNIT
        # All placeholders, those of numbers and units, and none.
        forms = [(f, group._replace(words=np.where(f, group.words, original)), np.append(0, np.cumsum(f)))
                 for f in (slot, slot & (group.words != _NAME), np.zeros(len(slot), bool))]
        for size in sizes:
            before = -1
            for k, (hidden, words, count) in enumerate(forms):
                value, at = windows(words, size)
                n = count[at + size] - count[at]
                use = (size - n > size // 2) & (n != before)  # equal counts: the same window as before
                before = n
                if whole and size < WINDOW:
                    use &= length[row[at]] == size
                if wanted is not None:
                    use &= wanted[(value >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
                value, at = value[use], at[use]
                slots = [original[i:i + size][hidden[i:i + size]].view(np.int64) for i in at]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(group.first + row[at])), pa.array(value.view(np.int64)),
                     pa.array((at - group.bounds[row[at]]).astype(np.int32)), pa.array(np.full(len(at), k == 0)),
                     pa.array(slots, pa.list_(pa.int64()))],
                    names=["id", "window", "place", "open", "slots"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                       item: str = "item_id", least_share: float = 0.3) -> DataFrame:
    """One row per document and benchmark item found in it: key, item, share, changed.

    ``share`` is the part of the item's windows that one copy in the document
    holds: at least ``least_share``, or less for an excerpt of ``VERBATIM`` or more
    unchanged words. ``changed`` tells whether slot values differ from the item's.
    Null and empty texts match nothing, nor do items of fewer than ``SHORTEST``
    words. Rows that repeat an id count as one document.
    """
    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _windows(batch.column(1), batch.column(0), [*range(SHORTEST, WINDOW + 1)], True, None)

    items = written(benchmark.select(F.col(item).cast("long").alias("id"), F.col(text).alias("text"))
                    .where("id is not null").mapInArrow(of_items, _SCHEMA), "benchmark-windows")
    # One bit per hash prefix: a filter of one size for any benchmark.
    prefixes = items.select(F.shiftrightunsigned("window", 64 - _FILTER_BITS).cast("int").alias("p")).distinct()
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[prefixes.toArrow().column(0).to_numpy()] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(wanted))
    short = items.groupBy("id").agg(F.max("place").alias("last")).where("last = 0").isEmpty()
    sizes = [WINDOW] if short else [*range(SHORTEST, WINDOW + 1)]

    def of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield from _windows(batch.column(1), batch.column(0), sizes, False, bits)

    found = (documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
             .where("id is not null").mapInArrow(of_documents, _SCHEMA))
    known = items.selectExpr("id as item", "window", "place as item_place", "slots as item_slots")
    total = items.groupBy(F.col("id").alias("item")).agg(
        F.countDistinct("place").alias("n_windows"), F.collect_set(F.expr("if(open, place, null)")).alias("open"))
    stretches = (found.join(known, "window")
                 .groupBy("id", "item", F.expr("place - item_place").alias("distance"))
                 .agg(F.collect_set("item_place").alias("places"),
                      F.sort_array(F.collect_set(F.expr("if(item_slots = slots, item_place, null)"))).alias("same"),
                      F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs")))
    consistent = "size({0}) = size(array_distinct(transform({0}, p -> p.item_slots)))"
    run = VERBATIM - WINDOW
    by_distance = Window.partitionBy("id", "item").orderBy("distance")
    copies = (stretches
              .withColumn("verbatim", F.expr(f"exists(transform(same, (p, i) -> get(same, i + {run}) <=> p + {run}), x -> x)"))
              .where(f"verbatim or {consistent.format('pairs')}")
              # Of a stretch with inconsistent slots, only the unchanged words count.
              .withColumn("whole", F.expr(consistent.format("pairs")))
              .withColumn("places", F.expr("if(whole, places, same)"))
              .withColumn("pairs", F.expr("if(whole, pairs, filter(pairs, p -> p.item_slots = p.slots))"))
              .withColumn("far", F.coalesce(F.col("distance") - F.lag("distance").over(by_distance) > NEAR, F.lit(False)))
              .withColumn("copy", F.sum(F.col("far").cast("int")).over(by_distance))
              .groupBy("id", "item", "copy")
              .agg(F.max("verbatim").alias("verbatim"), F.sort_array(F.collect_list(F.expr(
                  "struct(-size(places) as n, exists(pairs, p -> p.item_slots != p.slots) as changed, distance, places, pairs)")))
                  .alias("parts")))
    # From the longest stretch on, each that agrees with those before it adds its windows.
    merged = F.expr(f"""aggregate(slice(parts, 2, size(parts)), struct(parts[0].places as places, parts[0].pairs as pairs),
        (a, b) -> if({consistent.format("array_union(a.pairs, b.pairs)")},
                     struct(array_union(a.places, b.places) as places, array_union(a.pairs, b.pairs) as pairs), a))""")
    # Windows without placeholders to speak of can match in changed copies too; they count by themselves as well.
    share = F.greatest(F.size("merged.places") / F.col("n_windows"),
                       F.expr("coalesce(try_divide(size(array_intersect(merged.places, open)), size(open)), 0.0)"))
    return (copies.withColumn("merged", merged).join(total, "item")
            .select("id", "item", "verbatim", share.alias("share"),
                    F.expr("exists(merged.pairs, p -> p.item_slots != p.slots)").alias("changed"))
            .where(F.col("verbatim") | (F.col("share") >= least_share))
            .groupBy(F.col("id").alias(key), F.col("item").alias(item))
            .agg(F.max("share").alias("share"), F.min("changed").alias("changed")))
