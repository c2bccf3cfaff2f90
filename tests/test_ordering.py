"""Global numbering on more rows than one partition holds."""

from pyspark.sql import functions as F

from roadveil.operators.ordering import with_line_numbers


def test_numbers_are_consecutive_and_follow_the_order(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 7).alias("group"), F.col("id").cast("string").alias("text"))
    numbered = with_line_numbers(rows, ["key"], "n")
    got = numbered.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (1_000_000, 1_000_000, 1, 1_000_000)
    step = numbered.select("n", "key").join(numbered.select((F.col("n") - 1).alias("n"), F.col("key").alias("next")), "n")
    assert step.where("next < key").isEmpty()
