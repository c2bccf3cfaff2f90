"""Jobs over surveyed traces and decoded vehicle tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadveil.operators import messages, traces
from roadveil.plans.context import Inputs

STRIDE = 50


def edges_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.edges_from_points(Inputs(spark, data_dir).table("trace_points"))


def trace_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.segment_metrics(Inputs(spark, data_dir).table("trace_points"))


def thin_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.thin_traces(Inputs(spark, data_dir).table("trace_points"), STRIDE, keep_last=True)


def thin_vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.thin_tracks(messages.decode(Inputs(spark, data_dir).feed), STRIDE)


# DuckDB statement of thin_trajectories (stride 50 plus the last point of each trace).
THIN_TRAJECTORIES_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM trace_points WHERE lat IS NOT NULL AND lon IS NOT NULL
), n AS (
  SELECT trace_id, point_id, lat, lon,
         row_number() OVER (PARTITION BY trace_id ORDER BY seq, point_id) - 1 AS pos,
         count(*) OVER (PARTITION BY trace_id) AS n
  FROM p
)
SELECT trace_id, CAST(pos AS INTEGER) AS pos, point_id, lat, lon
FROM n WHERE pos % 50 = 0 OR pos = n - 1
"""
