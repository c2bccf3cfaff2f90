"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.session import materialize

#: Links for each partition of the tables that are kept between rounds.
ROWS = 250_000


def component_labels(links: DataFrame) -> DataFrame:
    """``(v, label)`` for every vertex of ``links (a, b)``; the label is the component's smallest vertex.

    Every round a vertex takes the smallest label among itself and its
    neighbours and hands it on to the vertex that its own label names, so that
    all that follow that one learn of it.  Then it jumps to its label's label.
    So rounds grow with the logarithm of the longest chain, however its
    vertices are numbered.  Labels only ever fall, and the loop ends when none
    changed.
    Lineage is cut every round; the driver sees one flag per round.  The joins
    are never broadcasts, which would take all labels through the driver.
    What is kept between rounds has as many partitions as its rows need, since
    every round shuffles it again.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    parts = 1 + both.count() // ROWS
    keep = lambda df: materialize(df.repartition(parts))
    both = both.coalesce(parts)
    labels = keep(both.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.col("v")).alias("label")))
    while True:
        near = (
            both.join(labels.select(F.col("v").alias("b"), F.col("label").alias("near")).hint("merge"), "b")
            .groupBy(F.col("a").alias("v"))
            .agg(F.min("near").alias("near"))
        )
        low = F.least("label", "near").alias("label")
        own = F.struct("v", F.col("label").alias("old"), low)
        handed = F.struct(F.col("label").alias("v"), F.lit(None).cast(labels.schema["label"].dataType).alias("old"), low)
        step = labels.join(near.hint("merge"), "v").select(F.explode(F.array(own, handed)).alias("x")).groupBy("x.v").agg(F.max("x.old").alias("old"), F.min("x.label").alias("label"))
        jump = step.select(F.col("v").alias("label"), F.col("label").alias("next"))
        labels = keep(step.join(jump.hint("merge"), "label").select("v", "old", F.least("label", "next").alias("label")))
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("v", "label")
        labels = labels.select("v", "label")
