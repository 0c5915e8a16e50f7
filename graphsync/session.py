"""Spark session settings the jobs are tuned for, and checkpoint handling."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins at runtime (broadcast when a
# side turns out small, split skewed partitions of a hot resource), and the
# session time zone pins timestamps to UTC for journal names.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "graphsync", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of SESSION_CONF to an existing session."""
    for key, value in SESSION_CONF.items():
        if key in ("spark.ui.enabled", "spark.ui.showConsoleProgress"):
            continue
        spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, taken from ``spark.checkpoint.dir``.

    On a cluster the directory must be shared storage named by the cluster's
    configuration, so it is an error to have none. Only a local-mode session
    without one (tests, a laptop) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder")
    folder = tempfile.mkdtemp(prefix="graphsync-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and drop its lineage.

    Used by the iterative jobs (crawl, cascade, triple-index rounds) so a lost
    executor recomputes one round, not the whole loop.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class LoopState:
    """Materialise the variables of an iterative job round by round.

    ``settle(df, name)`` persists and counts the new value of loop variable
    ``name``, then releases the value it replaces, so the cache holds one copy
    per variable instead of one per round (Spark matches every new plan against
    all cached plans, so a growing cache slows every later round). Every
    ``every`` rounds of a variable its value is written to the reliable
    checkpoint folder instead, which cuts the lineage a lost executor would
    otherwise have to replay.
    """

    def __init__(self, every: int = 4):
        self.every = every
        self.round = 0
        self.last_count = 0
        self._rounds: dict[str, int] = {}
        self._held: dict[str, DataFrame] = {}

    def settle(self, df: DataFrame, name: str = "frontier") -> DataFrame:
        self.round += 1
        n = self._rounds.get(name, 0) + 1
        self._rounds[name] = n
        out = cut_lineage(df) if n % self.every == 0 else df.persist()
        self.last_count = out.count()
        previous = self._held.get(name)
        if previous is not None:
            previous.unpersist()
        self._held[name] = out
        return out

    def release(self) -> None:
        """Drop every value still held (call when the loop's result is written)."""
        for df in self._held.values():
            df.unpersist()
        self._held.clear()
