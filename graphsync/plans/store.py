"""Sink tables on shared storage that change in part.

Keyed tables (the indexes and archives) are split by a hash of their key. A batch
writes only the parts that hold its keys, each to a folder named by the batch, and
then a commit record: the manifest, which names the folder of every part, and the
highest seq each sink applied. A reader follows the newest manifest. A batch stopped
in mid-write leaves folders that no manifest names, and its replay overwrites them,
so a restart, a replayed batch or a re-run leaves the tables as one clean run would.
"""

from __future__ import annotations

import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.files import SharedFolder
from graphsync.session import ensure_checkpoint_dir

#: Key of each table that is split into parts.
KEYS = {"search": "doc_id", "triples": "s", "rdf_files": "path", "xml_files": "path", "profiles": "uri", "records": "subject"}
PARTS = 32
_PART = "_part"


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for a job's output under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


class SinkStore:
    """Sink tables under ``root``: ``root/<table>/<label>`` plus ``root/_commits``.

    A batch's label is its number; a change made between two batches (a repair or
    a reindex) takes a revision of the newest label, so batch numbers stay those
    of the stream. Labels sort in the order of their commits.

    ``parts`` counts for a new store only: a batch rewrites whole parts, so they
    should hold some hundred megabytes each when the tables are full grown.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFolder(spark, root)
        self._new_parts = parts

    # --- commits --------------------------------------------------------------
    @staticmethod
    def label(version: int) -> str:
        return f"v{version:012d}"

    def labels(self) -> list[str]:
        """Labels of all commits, oldest first."""
        names = self.files.names(f"{self.root}/_commits")
        return sorted(n.removesuffix(".json") for n in names if n.endswith(".json"))

    def next_revision(self) -> str:
        """Label of a change that comes after the newest commit and before the next batch."""
        newest = (self.labels() or ["seed"])[-1]
        base, _, revision = newest.partition("-r")
        return f"{base}-r{int(revision or 0) + 1:06d}"

    def committed(self) -> list[int]:
        """Numbers of the committed batches."""
        return [int(name[1:]) for name in self.labels() if name[1:].isdigit()]

    def last_version(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def state(self) -> dict:
        """Newest commit record: where each table lies and the highest seq applied per sink."""
        labels = self.labels()
        return json.loads(self.files.read(f"{self.root}/_commits/{labels[-1]}.json")) if labels else {}

    def commit(self, label: str, tables: dict, applied: dict, **notes: dict) -> None:
        """Record ``label`` as complete: where the tables it wrote lie, and the seqs applied.

        ``notes`` are kept by table until a later commit replaces them.
        """
        previous = self.state()
        merged = dict(previous.get("applied", {}))
        for sink, seq in applied.items():
            if seq is not None:
                merged[sink] = max(seq, merged.get(sink, seq))
        record = previous | {name: previous.get(name, {}) | note for name, note in notes.items()}
        record |= {"tables": previous.get("tables", {}) | tables, "applied": merged}
        self.files.write(f"{self.root}/_commits/{label}.json", json.dumps(record))

    # --- parts ----------------------------------------------------------------
    @cached_property
    def parts(self) -> int:
        """Parts of each keyed table, fixed when the store is first written."""
        path = f"{self.root}/_parts"
        if not self.files.exists(path):
            self.files.write(path, str(self._new_parts))
        return int(self.files.read(path))

    def _placed(self, table: str, df: DataFrame) -> DataFrame:
        return df.withColumn(_PART, F.pmod(F.xxhash64(KEYS[table]), F.lit(self.parts)).cast("int"))

    def parts_of(self, table: str, keys: DataFrame) -> set[int]:
        """Parts of ``table`` that hold the keys in the column of ``keys`` named as its key."""
        return {r[0] for r in self._placed(table, keys.select(KEYS[table])).select(_PART).distinct().collect()}

    def _manifest(self, table: str) -> dict[str, str]:
        """Label of the folder that holds each part of a keyed table."""
        known = self.state().get("tables", {}).get(table)
        return known if known is not None else self._parts_in(table, "seed")

    def _parts_in(self, table: str, label: str) -> dict[str, str]:
        names = self.files.names(self.table_path(table, label))
        return {n.removeprefix(f"{_PART}="): label for n in names if n.startswith(f"{_PART}=")}

    # --- tables ---------------------------------------------------------------
    def table_path(self, table: str, label: str) -> str:
        return f"{self.root}/{table}/{label}"

    def seed(self, table: str, df: DataFrame) -> None:
        """Start ``table`` from an existing one (the state before the first batch)."""
        self.write(table, df, "seed")
        if not self.files.exists(self.table_path(table, "seed")):
            raise OSError(f"the table just written to {self.table_path(table, 'seed')} can't be found")

    def read(self, table: str, empty_schema, parts: set[int] | None = None) -> DataFrame:
        """Newest committed state of ``table``, else its seed, else an empty table.

        Of a keyed table, ``parts`` reads only those parts.
        """
        if table in KEYS:
            held = {k: label for k, label in self._manifest(table).items() if parts is None or int(k) in parts}
            paths = [f"{self.table_path(table, label)}/{_PART}={k}" for k, label in sorted(held.items())]
        else:
            path = self.table_path(table, self.state().get("tables", {}).get(table, "seed"))
            paths = [path] if self.files.exists(path) else []
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], empty_schema)

    def write(self, table: str, df: DataFrame, label: str) -> str | dict[str, str]:
        """Write rows of a table under ``label``, over a torn earlier attempt, and tell where they lie."""
        writer = df.write
        if table in KEYS:
            writer = self._placed(table, df).repartition(_PART).write.partitionBy(_PART)
        writer.mode("overwrite").parquet(self.table_path(table, label))
        return self._parts_in(table, label) if table in KEYS else label

    def replace(self, table: str, df: DataFrame, label: str, parts: set[int]) -> dict[str, str]:
        """Write the new rows of ``parts`` and return the manifest with them; other parts stay where they are."""
        kept = {k: held for k, held in self._manifest(table).items() if int(k) not in parts}
        return kept | self.write(table, df, label) if parts else kept

    def publish(self, table: str, df: DataFrame, applied: dict | None = None) -> None:
        """Put a whole new version of one table in place between batches."""
        label = self.next_revision()
        self.commit(label, {table: self.write(table, df, label)}, applied or {})

    # --- applied messages -----------------------------------------------------
    def note_applied(self, messages: DataFrame, label: str) -> None:
        """Remember the messages (seq, message_id) of a batch, filed under ranges of seq."""
        (messages.select("seq", "message_id", F.lit(label).alias("label"), _range_of("seq").alias("range"))
         .repartition("range").write.partitionBy("range").mode("append").parquet(f"{self.root}/applied"))

    def without_applied(self, messages: DataFrame) -> DataFrame:
        """Those of ``messages`` that no committed batch has applied.

        Only the ranges that the messages fall in are read, so the cost doesn't grow
        with history. Rows of a batch that was never committed don't count.
        """
        ranges = [r[0] for r in messages.select(_range_of("seq")).distinct().collect()]
        paths = [path for path in (f"{self.root}/applied/range={k}" for k in ranges) if self.files.exists(path)]
        if not paths:
            return messages
        applied = self.spark.read.schema("seq bigint, message_id string, label string").parquet(*paths)
        newest = self.label(self.last_version()) if self.committed() else ""
        return messages.join(applied.where(F.col("label") <= newest), ["seq", "message_id"], "left_anti")


def _range_of(seq: str) -> F.Column:
    return F.shiftright(F.col(seq), 24)
