"""JSON-lines message files: one message per line.

Reading skips lines that are empty after trimming white space and lines that
start with ``#``; every other line is one message.  Writing puts one
published document per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _keep(df: DataFrame) -> DataFrame:
    t = F.trim(F.col("value"), F.lit(" \t\r\n"))
    return df.where((t != "") & ~F.col("value").startswith("#"))


def read_messages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Messages of JSON-lines files in ``path`` (batch, or a file stream)."""
    if streaming:
        return _keep(spark.readStream.text(path))
    return _keep(spark.read.text(path))


def write_messages(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``value`` column as JSON-lines text files."""
    df.select("value").write.mode(mode).text(path)
