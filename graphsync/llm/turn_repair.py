"""Repair the turn order of conversations with the fewest edits.

A sound conversation has an optional system turn, then user and assistant turns
in pairs. Every turn is kept, given another role or deleted, and empty turns may
be inserted; of all cheapest edits, those whose initials (D, I, K, R) come first
in the alphabet are taken.

This is a shortest path over four states (what the last turn was), found from
the end backwards, in chunks of ``CHUNK_TURNS`` turn numbers so that a very long
conversation spreads over many tasks:

1. Costs to finish matter only up to a constant, and only a few such cost vectors
   exist. A chunk doesn't know the one that its successor hands over, so it
   starts from all of them; the runs merge as soon as they differ only by
   constants, mostly within a few turns.
2. These answers are stitched from the last chunk to the first. This takes the
   place of repeated fix-up rounds, which a stretch of turns that must all be
   deleted would make as many as there are chunks.
3. Each chunk runs once more from its true vector, and the costs of that run
   guide the choice of edits from the first turn to the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_TURNS = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# What the repaired conversation ends with so far: nothing, a system, user or assistant turn.
_STATES = range(4)
_NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_ROLE = {2: "user", 3: "assistant"}
#: A turn as the search sees it: initial of its role (x: another), upper case if
#: truncated; b and d for blank and duplicate turns, which must go.
_SYMBOLS = "suaxSUAXbd"
_TO_FINISH = (0, 2 * INSERT, INSERT, 0)


def _added(state: int) -> int:
    """State after an inserted turn, or one whose role is changed: only one role fits."""
    return 3 if state == 2 else 2


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order: initial, cost, state after it."""
    yield "D", DELETE, state
    if symbol not in "bd":
        extra = TRUNCATED if symbol.isupper() else 0
        kept = _NEXT.get(symbol.lower(), (None,) * 4)[state]
        if kept is not None:
            yield "K", extra, kept
        yield "R", extra + RETYPE, _added(state)


def _before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish from each state before a turn, given those after it."""
    cost = [min(c + after[q] for _, c, q in _edits(symbol, state)) for state in _STATES]
    for _ in _STATES:
        cost = [min(cost[state], INSERT + cost[_added(state)]) for state in _STATES]
    return tuple(cost)


def _choice(symbol: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """First cheapest edits in the alphabet up to and including this turn, and the state after them."""
    cost, edits = _before(symbol, after), ""
    while True:
        options = [(e, q) for e, c, q in _edits(symbol, state) if c + after[q] == cost[state]]
        inserted = INSERT + cost[_added(state)] == cost[state]
        if options and (options[0][0] == "D" or not inserted):
            return edits + options[0][0], options[0][1]
        edits, state = edits + "I", _added(state)


def _search_tables():
    """All cost vectors up to a constant, and what each turn makes of them."""
    vectors, earlier, choice = [_TO_FINISH], [], []
    for after in vectors:
        row = {}
        for symbol in _SYMBOLS:
            cost = _before(symbol, after)
            least = tuple(c - min(cost) for c in cost)
            if least not in vectors:
                vectors.append(least)
            row[symbol] = vectors.index(least)
        earlier.append(row)
        choice.append({x: [_choice(x, q, after) for q in _STATES] for x in _SYMBOLS})
    return earlier, choice


_EARLIER, _CHOICE = _search_tables()


def answers(symbols: str) -> list[int]:
    """Vector before a chunk for each vector that may come after it."""
    now = list(range(len(_EARLIER)))
    for n, symbol in enumerate(reversed(symbols), 1):
        now = [_EARLIER[v][symbol] for v in now]
        if len(set(now)) == 1:
            one = now[0]
            for symbol in symbols[-n - 1::-1] if n < len(symbols) else "":
                one = _EARLIER[one][symbol]
            return [one] * len(now)
    return now


def choices(symbols: str, last: int) -> list[list[tuple[str, int]]]:
    """For each turn of a chunk, the edits to make in each state; ``last`` is the vector after it."""
    found = []
    for symbol in reversed(symbols):
        found.append(_CHOICE[last][symbol])
        last = _EARLIER[last][symbol]
    return found[::-1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)


def _chunks(turns: DataFrame) -> DataFrame:
    """conv_id, chunk, symbols and answers of each chunk, from the rows' digests alone."""
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    symbol = F.when(body == "", "b").when(F.right(body, F.lit(1)).isin(*".!?"), initial).otherwise(F.upper(initial))
    rows = turns.select("conv_id", "chunk", "turn", "digest", symbol.alias("symbol"))
    # The earliest of equal turns is found by an aggregate, which no hot text can slow down.
    first = (rows.groupBy(F.col("conv_id").alias("c"), F.col("digest").alias("d"))
             .agg(F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("first")))
    marked = rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")))
    late = ~F.col("turn").eqNullSafe(F.col("first")) & (F.col("symbol") != "b")
    ordered = (marked.select("conv_id", "chunk", "turn", "digest", F.when(late, "d").otherwise(F.col("symbol")).alias("symbol"))
               .repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", "turn", "digest"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _packed(_found(_rows(batches)), ["conv_id", "chunk", "symbols", "answers"], types):
            yield batch

    def _found(rows):
        for (conv, chunk), part in groupby(rows, itemgetter(0, 1)):
            symbols, previous = [], None
            for _, _, turn, digest, symbol in part:
                # Equal turns of one number lie side by side.
                symbols.append("d" if (turn, digest) == previous and symbol != "b" else symbol)
                previous = turn, digest
            text = "".join(symbols)
            yield conv, chunk, text, answers(text)

    kind = turns.schema["conv_id"].dataType.simpleString()
    types = [_arrow_type(turns, "conv_id"), pa.int64(), pa.string(), pa.list_(pa.int32())]
    return ordered.mapInArrow(search, f"conv_id {kind}, chunk long, symbols string, answers array<int>")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def _packed(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _stitched(chunks: DataFrame) -> DataFrame:
    """conv_id, chunk, symbols and ``last``, the cost vector after each chunk.

    A conversation is one row here, of a byte for each turn.
    """
    backwards = F.reverse(F.array_sort(F.collect_list(F.struct("chunk", "symbols", "answers"))))
    vectors = F.expr("""aggregate(backwards, array(0), (seen, x) -> array_append(seen, x.answers[element_at(seen, -1)]))""")
    return (chunks.groupBy("conv_id").agg(backwards.alias("backwards"))
            .select("conv_id", F.explode(F.arrays_zip("backwards", F.slice(vectors, 1, F.size("backwards")).alias("last"))).alias("x"))
            .select("conv_id", "x.backwards.chunk", "x.backwards.symbols", "x.last"))


def repair_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Edits that repair each conversation, in order and side by side in one partition.

    ``turns`` has conv_id, turn (long), role and text; other columns are left out.
    Turns go by number, null first, and equal numbers by a digest of role and text.
    A null role or text counts as empty; rows with a null conv_id form a
    conversation. Returns conv_id, turn, was_role, fault (blank, duplicate,
    truncated or null: the first that applies), edit (K keep, R other role, D
    delete, I insert), role and text. Deleted turns keep their row; inserted ones
    have no turn, was_role and an empty text. An empty table gives no rows.

    Texts pass through a task one by one: none holds a conversation.
    """
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    known = known.select("*", F.coalesce(F.floor(F.col("turn") / chunk_turns), F.lit(-1 << 62)).cast("long").alias("chunk"),
                         F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("digest"))
    plan = _stitched(_chunks(known)).select("conv_id", "chunk", F.lit(None).cast("long").alias("turn"), F.lit("").alias("digest"),
                                            F.lit(None).cast("string").alias("role"), F.col("symbols").alias("text"), "last")
    rows = known.select("conv_id", "chunk", "turn", "digest", "role", "text", F.lit(None).cast("int").alias("last"))
    # A chunk's plan has no digest, so it comes before the chunk's turns.
    ordered = (plan.unionByName(rows).repartition("conv_id")
               .sortWithinPartitions("conv_id", "chunk", F.col("last").isNull(), "turn", "digest"))
    names = ["conv_id", "turn", "was_role", "fault", "edit", "role", "text"]
    types = [_arrow_type(turns, "conv_id"), pa.int64(), *[pa.string()] * 5]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _packed(edited(_rows(batches)), names, types, 1024)

    def edited(rows):
        for conv, part in groupby(rows, itemgetter(0)):
            state = 0
            for _, _, turn, _, role, text, last in part:
                if last is not None:
                    planned = iter(zip(text, choices(text, last)))
                    continue
                symbol, options = next(planned)
                fault = {"b": "blank", "d": "duplicate"}.get(symbol, "truncated" if symbol.isupper() else None)
                letters, after = options[state]
                for _ in letters[1:]:
                    state = _added(state)
                    yield conv, None, None, None, "I", _ROLE[state], ""
                yield conv, turn, role, fault, letters[-1], _ROLE[after] if letters[-1] == "R" else role, text
                state = after
            for _ in range(_TO_FINISH[state] // INSERT):
                state = _added(state)
                yield conv, None, None, None, "I", _ROLE[state], ""

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(edit, f"conv_id {kind}, turn long, was_role string, fault string, edit string, role string, text string")


def summarise(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``, whose order it relies on.

    gaps counts missing turn numbers between the first and the last; blank,
    duplicate and truncated count faults, illegal the neighbours whose roles can't
    follow each other; cost and audit (the edits' initials) tell the repair, and
    repaired_sha256 is the hash of its ``role:text`` lines.
    """
    costs = {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [_arrow_type(edits, "conv_id"), *[pa.int64()] * 6, pa.string(), pa.string()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _packed(summaries(_rows(batches)), names, types)

    def summaries(rows):
        for conv, part in groupby(rows, itemgetter(0)):
            faults, audit, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, [], hashlib.sha256()
            illegal = cost = distinct = 0
            first = previous = before = None
            separator = ""
            for _, turn, was_role, fault, letter, role, text in part:
                audit.append(letter)
                cost += costs[letter] + (TRUNCATED if fault == "truncated" and letter != "D" else 0)
                if letter != "D":
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
                if letter == "I":
                    continue
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + was_role[:1] not in ("su", "ua", "au")
                before = was_role[:1]
                if turn is not None and turn != previous:
                    distinct += 1
                    first, previous = turn if first is None else first, turn
            gaps = 0 if first is None else previous - first + 1 - distinct
            yield conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(count, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string, repaired_sha256 string")
