"""Plan shape: spatial jobs are equi-joins, the JSON is parsed once, and random fences match brute force."""

import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadveil.functions.geo import EARTH_RADIUS_M
from roadveil.operators import fence as fence_ops
from roadveil.operators import messages, redact, spatial
from roadveil.plans import map_jobs, message_jobs, redaction_jobs
from roadveil.session import spread

SPATIAL = [
    message_jobs.geofence_flag,
    message_jobs.within_corridors,
    message_jobs.within_circles,
    message_jobs.within_grids,
    message_jobs.classify_messages,
    map_jobs.nearest_edge,
    map_jobs.crossing_edges,
    map_jobs.grid_cell_of_point,
]


@pytest.mark.parametrize("job", SPATIAL, ids=[j.__name__ for j in SPATIAL])
def test_no_nested_loop_or_cartesian_join(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_edited_documents_are_serialized_once(spark, sf0001):
    """Besides the result, only levelled documents are written out: once before the edit and once after it."""
    plan = optimized(redaction_jobs.scrub_metadata(spark, sf0001))
    assert len(re.findall("(?i)to_?json", plan)) == 3


def test_rows_are_dealt_without_a_sort(spark):
    """Dealing rows in turn would hold all that a task reads in memory."""
    rows = spread(spark.range(100).coalesce(1))
    assert rows.count() == 100
    assert "hashpartitioning" in rows._jdf.queryExecution().sparkPlan().toString()


def test_searched_documents_are_serialized_once(spark, sf0001):
    plan = optimized(redaction_jobs.find_field(spark, sf0001, ["status", "lights", "events"]))
    assert len(re.findall("(?i)to_?json", plan)) == 1


def test_shared_steps_of_paths_are_taken_once(spark):
    docs = spark.createDataFrame([('{"a": [{"b": {"c": 1, "d": [2]}}]}',)], "value string")
    rows, reached = redact.with_reached(messages.with_document(docs), ["a.b.c", "a.b.d", "a.x"])
    found = rows.select(*(F.size(nodes) for nodes in reached))
    assert tuple(found.first()) == (1, 1, 0)
    assert optimized(found).count("['b']") == 1


def _in_circle(lat, lon, c):
    p1, p2 = math.radians(lat), math.radians(c[0])
    dl = math.radians(c[1]) - math.radians(lon)
    return EARTH_RADIUS_M * math.hypot(dl * math.cos((p1 + p2) / 2), p2 - p1) <= c[2]


lat_s = st.floats(-60, 60)
lon_s = st.floats(-170, 170)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    circles=st.lists(st.tuples(lat_s, lon_s, st.floats(0, 3_000_000)), min_size=1, max_size=6),
    boxes=st.lists(st.tuples(lat_s, lon_s, st.floats(0, 5), st.floats(0, 5)), max_size=4),
    points=st.lists(st.tuples(lat_s, lon_s), min_size=1, max_size=40),
)
def test_random_fences_match_brute_force(spark, circles, boxes, points):
    """Made-up circles (up to continent size) and boxes; flags equal the brute-force test."""
    c_df = spark.createDataFrame(
        [(i, la, lo, r) for i, (la, lo, r) in enumerate(circles)], "circle_id long, lat double, lon double, radius_m double"
    )
    g_df = spark.createDataFrame(
        [(i, 0, la, lo, la + h, lo + w) for i, (la, lo, h, w) in enumerate(boxes)],
        "grid_row long, grid_col long, sw_lat double, sw_lon double, ne_lat double, ne_lon double",
    )
    shapes = fence_ops.circles(c_df).unionByName(fence_ops.cells(g_df))
    ext = spatial.extent_of_points(F.col("corners"))
    shapes = shapes.select("*", *[e.alias(n) for e, n in zip(ext, ["min_lat", "max_lat", "min_lon", "max_lon"])])
    cx = spatial.circle_index_extent(F.col("center_lat"), F.col("center_lon"), F.col("radius_m"), EARTH_RADIUS_M)
    is_c = F.col("shape_type") == "circle"
    shapes = shapes.select(
        "*",
        F.when(is_c, F.least(cx[0], "min_lat")).otherwise(F.col("min_lat")).alias("ix_min_lat"),
        F.when(is_c, F.greatest(cx[1], "max_lat")).otherwise(F.col("max_lat")).alias("ix_max_lat"),
        F.when(is_c, F.least(cx[2], "min_lon")).otherwise(F.col("min_lon")).alias("ix_min_lon"),
        F.when(is_c, F.greatest(cx[3], "max_lon")).otherwise(F.col("max_lon")).alias("ix_max_lon"),
    )
    f = fence_ops.Fence(shapes)
    pts = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(points)], "id long, lat double, lon double")
    got = {r.id: r.in_fence for r in f.flag(pts, None).collect()}
    for i, (la, lo) in enumerate(points):
        want = any(_in_circle(la, lo, c) for c in circles) or any(
            b[0] <= la <= b[0] + b[2] and b[1] <= lo <= b[1] + b[3] for b in boxes
        )
        assert got[i] == want, (la, lo)


def test_checks_copy_no_object_out_of_a_valid_document(spark):
    """A member that has to be an object is copied only where none was found."""
    plan = optimized(messages.validate(spark.createDataFrame([("{}",)], "value string")).select("disposition"))
    for path in ("$['metadata']", "$['payload']", "$['payload']['data']"):
        copied = [m.start() for m in re.finditer(re.escape(f", {path}, VariantType"), plan)]
        assert copied
        assert all(f", {path}, StructField" in plan[max(0, at - 250) : at] for at in copied)
