"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for this run under ``spark.checkpoint.dir``."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it nor depend on its executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` once, bucketed by ``key``, so that grouping by it later needs no shuffle.

    Only the files stay; the table's name is dropped from the catalog at once.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    table = "stored_" + path.rsplit("-", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(table)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return written


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, those with the smallest hashes of ``key``; all of them if there are no more."""
    n = df.count()
    if n <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(rows / n * (1 << 40)))
