"""Consecutive numbering of rows in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadveil.session import materialize


def with_line_numbers(df: DataFrame, order_cols: list[str], out: str = "line_no") -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... following ``order_cols``.

    The rows are range-partitioned and sorted in parallel.  Each sorted
    partition then counts its rows; the per-partition counts (one row per
    partition) give offsets through a tiny window, and each row adds its
    position inside its partition.  No step gathers the rows in one task.  The
    sorted rows are written once with their partition, so counting and
    numbering see the same partitions.
    """
    ordered = materialize(
        df.orderBy(*order_cols).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias(out),
    )
