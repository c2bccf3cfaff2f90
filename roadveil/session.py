"""Session and materialization helpers shared by the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local-mode session (tests, a laptop) without that setting gets a
    fresh folder of its own; a cluster session without it gets None, and
    jobs that need a shared folder refuse to run.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="roadveil-checkpoints-")
    if d:
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Write a reused table to the shared checkpoint folder and cut its lineage.

    A lost executor then neither forces a recomputation nor changes the rows.
    """
    if not checkpoint_dir(df.sparkSession):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint(eager=True)


def filled(cached: DataFrame) -> DataFrame:
    """The rows of a cached table, once all of them lie in the cache.

    The scans of one plan start together.  As long as the cache is empty, each
    of them computes the rows that no other executor has stored yet.
    """
    cached.count()
    return cached


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on (AQE on, UI off)."""
    b = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def dealt(df: DataFrame, parts: int) -> DataFrame:
    """The rows in ``parts`` partitions, by a hash of the whole row.

    Dealing them in turn would sort all rows that a task reads in memory first, and a
    task reads a whole row group.
    """
    return df.repartition(parts, *df.columns)


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Give a small scan enough partitions to use every core.

    A feed stored in few large row groups scans as a handful of tasks, while
    the per-message work (JSON parsing and editing) is CPU-bound.  When the
    scan has fewer partitions than ``per_core`` times the default
    parallelism its rows are dealt anew; a large feed already has that many
    splits and is left alone, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * per_core
    if df.rdd.getNumPartitions() < target:
        return dealt(df, target)
    return df
