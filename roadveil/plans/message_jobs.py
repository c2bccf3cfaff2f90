"""Jobs over the stored message feed: validation, decoding, filters and geofence joins.

Every function takes the Spark session and the folder holding the input tables
and returns a DataFrame; nothing is collected.  Policy ``full`` supplies the
speed band, the map, the corridor extension and the region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadveil.functions import geo
from roadveil.operators import messages
from roadveil.operators.fence import in_region
from roadveil.plans.context import Inputs
from roadveil.plans.filtering import classify_with

KEY = ["topic_partition", "msg_offset"]
DECODED_OUT = KEY + messages.DECODED
FULL = "full"


def _decoded(inp: Inputs) -> DataFrame:
    return messages.decode(inp.feed)


def resolve_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row of switches and parameters per policy."""
    return Inputs(spark, data_dir).resolved_policies


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposition of every message with all filters off."""
    return messages.validate(Inputs(spark, data_dir).feed).select(*KEY, "disposition")


def decode_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle id, speed, position and timing of every parseable message."""
    return _decoded(Inputs(spark, data_dir)).select(*DECODED_OUT)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposition of every message under policy ``full``."""
    inp = Inputs(spark, data_dir)
    return classify_with(inp, inp.policy(FULL)).select(*KEY, "disposition")


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in audit table: disposition and the row's own decoded values, no ids."""
    inp = Inputs(spark, data_dir)
    c = classify_with(inp, inp.policy(FULL))
    return c.select(
        *KEY,
        "kafka_ts",
        "disposition",
        (F.col("disposition") == "success").alias("retained"),
        "sec_mark",
        "lat",
        "lon",
        "speed_mps",
    )


def filter_speed_rows(decoded: DataFrame, lo: float, hi: float, retain: bool = True) -> DataFrame:
    """Keep (or, with ``retain=False``, suppress) rows by the speed band."""
    inside = F.coalesce(F.col("speed_mps"), F.lit(0.0)).between(lo, hi)
    return messages.keep_where(decoded, inside if retain else ~inside)


def filter_region_rows(decoded: DataFrame, region) -> DataFrame:
    return messages.keep_where(decoded, in_region(F.col("lat"), F.col("lon"), region))


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pol = inp.policy(FULL)
    return filter_speed_rows(_decoded(inp), pol.speed_min, pol.speed_max).select(*DECODED_OUT)


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return filter_region_rows(_decoded(inp), inp.policy(FULL).region).select(*DECODED_OUT)


def _flagged(inp: Inputs) -> DataFrame:
    pol = inp.policy(FULL)
    fence = inp.fence(pol.map_name, pol.extension_m)
    return fence.flag(_decoded(inp), pol.region)


def geofence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each decoded message lies in the region and inside the fence."""
    return _flagged(Inputs(spark, data_dir)).select(*KEY, "lat", "lon", "in_fence")


def geofence_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.keep_where(_flagged(Inputs(spark, data_dir)), F.col("in_fence")).select(*DECODED_OUT)


def geofence_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.keep_where(_flagged(Inputs(spark, data_dir)), ~F.col("in_fence")).select(*DECODED_OUT)


def _matches(inp: Inputs, shape_type: str) -> DataFrame:
    pol = inp.policy(FULL)
    fence = inp.fence(pol.map_name, pol.extension_m)
    pts = messages.keep_where(_decoded(inp), F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return fence.matches(pts, shape_type=shape_type)


def within_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _matches(Inputs(spark, data_dir), "corridor")
    return m.select(*KEY, F.col("s.id").alias("shape_id"), F.col("s.way_type").alias("way_type"))


def within_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _matches(Inputs(spark, data_dir), "circle")
    d = geo.equirect_m(F.col("lat"), F.col("lon"), F.col("s.clat"), F.col("s.clon"))
    return m.select(*KEY, F.col("s.id").alias("shape_id"), d.alias("distance_m"))


def within_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _matches(Inputs(spark, data_dir), "cell")
    return m.select(*KEY, F.col("s.id").alias("shape_id"))


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic record; redelivered copies (same partition and offset) dropped.

    The shuffle is keyed by the record position, which is spread evenly,
    so hot vehicles or partitions do not skew it.
    """
    feed = Inputs(spark, data_dir).feed
    return feed.dropDuplicates(["topic", "topic_partition", "msg_offset"]).select(
        "msg_offset", "topic", "topic_partition", "msg_key", "value", "kafka_ts"
    )


def top_talkers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` vehicle ids sending the most messages, with their share.

    Counting is a partial (map-side) aggregation, so one very busy id costs
    one row per task before the shuffle; the total is a scalar subquery.
    """
    d = messages.keep_where(_decoded(Inputs(spark, data_dir)), F.col("vehicle_id").isNotNull())
    counts = d.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    top = counts.orderBy(F.desc("messages"), F.asc("vehicle_id")).limit(k)
    w = Window.orderBy(F.desc("messages"), F.asc("vehicle_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "vehicle_id",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


# DuckDB statement of dedupe_feed over the stored tables (views named as tables).
DEDUPE_FEED_SQL = """
SELECT msg_offset, topic, topic_partition, msg_key, value, kafka_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, topic_partition, msg_offset ORDER BY kafka_ts) AS rn
  FROM bsm_feed
) WHERE rn = 1
"""

# DuckDB statement of resolve_policies: the latest line per key, switches on only for 'ON'.
RESOLVE_POLICIES_SQL = """
WITH s AS (
  SELECT policy_name, substr(setting, 9) AS k, setting_value AS v, line_no
  FROM privacy_policies WHERE starts_with(setting, 'privacy.')
), l AS (
  SELECT policy_name, k, arg_max(v, line_no) AS v FROM s GROUP BY policy_name, k
), p AS (SELECT DISTINCT policy_name FROM privacy_policies WHERE starts_with(setting, 'privacy.'))
SELECT p.policy_name,
  coalesce((SELECT v = 'ON' FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.velocity'), false) AS velocity_on,
  coalesce((SELECT v = 'ON' FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.geofence'), false) AS geofence_on,
  coalesce((SELECT v = 'ON' FROM l WHERE l.policy_name = p.policy_name AND k = 'redaction.id'), false) AS id_on,
  coalesce((SELECT v = 'ON' FROM l WHERE l.policy_name = p.policy_name AND k = 'redaction.size'), false) AS size_on,
  coalesce((SELECT v = 'ON' FROM l WHERE l.policy_name = p.policy_name AND k = 'redaction.general'), false) AS general_on,
  coalesce((SELECT v = 'ON' FROM l WHERE l.policy_name = p.policy_name AND k = 'redaction.id.inclusions'), false) AS inclusions_on,
  coalesce((SELECT TRY_CAST(v AS DOUBLE) FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.velocity.min'), 2.2352) AS speed_min,
  coalesce((SELECT TRY_CAST(v AS DOUBLE) FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.velocity.max'), 35.7632) AS speed_max,
  coalesce((SELECT TRY_CAST(v AS DOUBLE) FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.geofence.extension'), 10.0) AS extension_m,
  (SELECT v FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.geofence.mapfile') AS map_name,
  (SELECT v FROM l WHERE l.policy_name = p.policy_name AND k = 'redaction.general.list') AS path_list,
  (SELECT v FROM l WHERE l.policy_name = p.policy_name AND k = 'topic.consumer') AS input_topic,
  (SELECT v FROM l WHERE l.policy_name = p.policy_name AND k = 'topic.producer') AS output_topic,
  (SELECT TRY_CAST(v AS DOUBLE) FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.geofence.sw.lat') AS sw_lat,
  (SELECT TRY_CAST(v AS DOUBLE) FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.geofence.sw.lon') AS sw_lon,
  (SELECT TRY_CAST(v AS DOUBLE) FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.geofence.ne.lat') AS ne_lat,
  (SELECT TRY_CAST(v AS DOUBLE) FROM l WHERE l.policy_name = p.policy_name AND k = 'filter.geofence.ne.lon') AS ne_lon,
  (SELECT string_split(v, ',') FROM l WHERE l.policy_name = p.policy_name AND k = 'redaction.id.included') AS included_ids
FROM p
"""
