"""Surveyed GPS traces and decoded vehicle tracks: edges, segment metrics, thinning.

Order-dependent work avoids per-trace windows: one trace (or one busy vehicle)
may hold a large share of all points, and a window would put it in one task.
Instead the points are numbered once in a global order with
:func:`roadveil.operators.ordering.with_line_numbers` (a distributed sort),
consecutive points are paired by an equi-join on ``number + 1``, and the
position inside a trace is the number minus the trace's first number (a
keyed aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.functions import geo
from roadveil.operators.messages import keep_where
from roadveil.operators.ordering import with_line_numbers
from roadveil.sources.shapes import format_significant


def numbered_points(points: DataFrame) -> DataFrame:
    """Usable trace points (no null position, copies once) with ``vid`` from 0."""
    p = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    n = with_line_numbers(p, ["trace_id", "seq", "point_id"], "_n")
    return n.withColumn("vid", F.col("_n") - 1).drop("_n")


def consecutive_pairs(numbered: DataFrame) -> DataFrame:
    """Each point with the next point of its trace (columns suffixed 1 and 2)."""
    a = numbered.select(*[F.col(c).alias(f"{c}1") for c in numbered.columns])
    b = numbered.select(*[F.col(c).alias(f"{c}2") for c in numbered.columns])
    return a.join(b, (F.col("vid1") + 1 == F.col("vid2")) & (F.col("trace_id1") == F.col("trace_id2")))


def edges_from_points(points: DataFrame) -> DataFrame:
    """User-defined road edges joining consecutive trace points, with shape-file lines."""
    pairs = consecutive_pairs(numbered_points(points))

    def num(c):
        return format_significant(F.col(c), 17)

    line = F.concat(
        F.lit("edge,"), F.col("vid1").cast("string"), F.lit(","),
        F.col("vid1").cast("string"), F.lit(";"), num("lat1"), F.lit(";"), num("lon1"), F.lit(":"),
        F.col("vid2").cast("string"), F.lit(";"), num("lat2"), F.lit(";"), num("lon2"),
        F.lit(",way_type=user_defined:way_id="), F.col("trace_id1").cast("string"),
    )
    return pairs.select(
        F.col("trace_id1").alias("trace_id"),
        F.col("vid1").alias("edge_id"),
        F.col("vid1").alias("v1_id"),
        "lat1",
        "lon1",
        F.col("vid2").alias("v2_id"),
        "lat2",
        "lon2",
        F.lit("user_defined").alias("way_type"),
        F.col("trace_id1").alias("way_id"),
        line.alias("line"),
    )


def segment_metrics(points: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(numbered_points(points))
    a = (F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    dt = (F.unix_micros(F.col("recorded_at2")) - F.unix_micros(F.col("recorded_at1"))) / 1e6
    length = geo.equirect_m(*a)
    return pairs.select(
        F.col("trace_id1").alias("trace_id"),
        F.col("point_id1").alias("from_point"),
        F.col("point_id2").alias("to_point"),
        length.alias("length_m"),
        geo.haversine_m(*a).alias("haversine_m"),
        geo.bearing_deg(*a).alias("bearing_deg"),
        dt.alias("dt_s"),
        F.when(dt > 0, length / dt).alias("speed_mps"),
    )


def thin_traces(points: DataFrame, stride: int = 50, keep_last: bool = True) -> DataFrame:
    """Every ``stride``-th point of each trace from its first, plus (optionally) the last.

    The per-trace bounds (one row per trace) are joined back on the trace id;
    when one trace holds a large share of the points, adaptive execution
    splits its side of that join.
    """
    n = numbered_points(points)
    bounds = n.groupBy("trace_id").agg(F.min("vid").alias("first"), F.max("vid").alias("last"))
    j = n.join(bounds, "trace_id")
    pos = F.col("vid") - F.col("first")
    keep = (pos % stride == 0) | (F.lit(keep_last) & (F.col("vid") == F.col("last")))
    return j.where(keep).select("trace_id", pos.cast("int").alias("pos"), "point_id", "lat", "lon")


def thin_tracks(decoded: DataFrame, stride: int = 50) -> DataFrame:
    """Every ``stride``-th position of each vehicle's track, ordered by time then record.

    The global numbering sorts by (vehicle, time, record), so a busy vehicle
    spans many range partitions; its first number comes from a keyed
    aggregation, and adaptive execution splits the hot key in the join back.
    """
    d = keep_where(decoded, F.col("vehicle_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    d = d.dropDuplicates(["topic_partition", "msg_offset"]).select(
        "vehicle_id", "kafka_ts", "topic_partition", "msg_offset", "lat", "lon"
    )
    n = with_line_numbers(d, ["vehicle_id", "kafka_ts", "topic_partition", "msg_offset"], "_n")
    first = n.groupBy("vehicle_id").agg(F.min("_n").alias("_first"))
    pos = F.col("_n") - F.col("_first")
    j = n.join(first, "vehicle_id")
    return j.where(pos % stride == 0).select(
        "vehicle_id", pos.cast("int").alias("pos"), "topic_partition", "msg_offset", "lat", "lon"
    )
