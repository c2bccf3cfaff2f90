"""The cell-keyed geofence equals a brute-force test of every point against every shape."""

import math

from pyspark.sql import functions as F

from roadveil.functions.geo import EARTH_RADIUS_M
from roadveil.operators import fence as fence_ops
from roadveil.operators import messages, spatial
from roadveil.plans.context import Inputs


def _inside(s, lat, lon):
    c = s["corners"]
    if s["shape_type"] == "corridor":
        for i in range(4):
            p, q = c[i], c[(i + 1) % 4]
            if (lon - p["lon"]) * (q["lat"] - p["lat"]) - (lat - p["lat"]) * (q["lon"] - p["lon"]) < 0:
                return False
        return True
    if s["shape_type"] == "circle":
        p1, p2 = math.radians(lat), math.radians(s["center_lat"])
        dl = math.radians(s["center_lon"]) - math.radians(lon)
        d = EARTH_RADIUS_M * math.hypot(dl * math.cos((p1 + p2) / 2), p2 - p1)
        return d <= s["radius_m"]
    return c[0]["lat"] <= lat <= c[2]["lat"] and c[0]["lon"] <= lon <= c[2]["lon"]


def test_flag_equals_brute_force_and_ignores_cell_size(spark, sf001):
    inp = Inputs(spark, sf001)
    pol = inp.policy("full")
    shapes = fence_ops.build_fence(inp.map_lines("state_roads"), pol.extension_m)
    rows = shapes.collect()
    pts = messages.decode(inp.feed)
    sw_lat, sw_lon, ne_lat, ne_lon = pol.region
    flags = {}
    for base in (0.01, 0.003, 0.2):
        f = fence_ops.Fence(shapes, base)
        flags[base] = {(r.topic_partition, r.msg_offset, r.lat, r.lon): r.in_fence for r in f.flag(pts, pol.region).collect()}
    assert flags[0.01] == flags[0.003] == flags[0.2]
    for (tp, off, lat, lon), got in flags[0.01].items():
        want = (
            lat is not None and lon is not None and sw_lat <= lat <= ne_lat and sw_lon <= lon <= ne_lon
            and any(_inside(s.asDict(recursive=True), lat, lon) for s in rows)
        )
        assert got == want, (tp, off, lat, lon)


def test_matches_on_overlapping_shapes(spark):
    """Two overlapping shapes give two matches but one flagged row; huge circles stay indexed."""
    shapes = spark.createDataFrame(
        [("m", 1, "circle", 1, 40.0, -105.0, 500.0), ("m", 2, "circle", 2, 40.001, -105.0, 500.0), ("m", 3, "circle", 3, 40.0, -100.0, 9_000_000.0)],
        "map_name string, line_no long, t string, circle_id long, lat double, lon double, radius_m double",
    ).select("map_name", "circle_id", "lat", "lon", "radius_m")
    table = fence_ops.circles(shapes)
    mn = F.array_min(F.transform("corners", lambda p: p["lat"]))
    table = table.select("*", mn.alias("min_lat"), F.array_max(F.transform("corners", lambda p: p["lat"])).alias("max_lat"),
                         F.array_min(F.transform("corners", lambda p: p["lon"])).alias("min_lon"),
                         F.array_max(F.transform("corners", lambda p: p["lon"])).alias("max_lon"))
    from roadveil.operators import spatial

    ext = spatial.circle_index_extent(F.col("center_lat"), F.col("center_lon"), F.col("radius_m"), EARTH_RADIUS_M)
    table = table.select("*", ext[0].alias("ix_min_lat"), ext[1].alias("ix_max_lat"), ext[2].alias("ix_min_lon"), ext[3].alias("ix_max_lon"))
    f = fence_ops.Fence(table)
    pts = spark.createDataFrame([(1, 40.0005, -105.0), (2, None, None), (3, 10.0, 10.0)], "id long, lat double, lon double")
    m = f.matches(pts).groupBy("id").count().collect()
    counts = {r.id: r["count"] for r in m}
    assert counts[1] == 3
    flagged = {r.id: r.in_fence for r in f.flag(pts, None).collect()}
    assert flagged == {1: True, 2: False, 3: False}


def _seg_m(lat, lon, a_lat, a_lon, b_lat, b_lon):
    dx, dy = b_lon - a_lon, b_lat - a_lat
    den = dx * dx + dy * dy
    if den == 0:
        return 0.0
    t = max(0.0, min(1.0, ((lon - a_lon) * dx + (lat - a_lat) * dy) / den))
    c_lat, c_lon = a_lat + t * dy, a_lon + t * dx
    p1, p2 = math.radians(lat), math.radians(c_lat)
    dl = math.radians(c_lon) - math.radians(lon)
    return EARTH_RADIUS_M * math.hypot(dl * math.cos((p1 + p2) / 2), p2 - p1)


def test_edges_within_radius_equal_brute_force(spark, sf0001):
    from roadveil.operators import nearby

    inp = Inputs(spark, sf0001)
    edges = inp.resolved_edges("state_roads")
    erows = edges.collect()
    pts = messages.decode(inp.feed).where("lat is not null and lon is not null")
    idx = nearby.EdgeIndex(edges, 100.0)
    got = {}
    for r in idx.within(pts).collect():
        got[(r.topic_partition, r.msg_offset)] = sorted((n.edge_id, round(n.distance_m, 6)) for n in r._near)
    for (tp, off), near in got.items():
        p = pts.where(f"topic_partition = {tp} and msg_offset = {off}").first()
        want = sorted(
            (e.edge_id, round(d, 6))
            for e in erows
            for d in [_seg_m(p.lat, p.lon, e.lat1, e.lon1, e.lat2, e.lon2)]
            if d <= 100.0
        )
        assert near == want


def test_dense_maps_get_smaller_cells(spark):
    """A hundred made-up circles on each side of a cell: a point meets few of them, and the flags stay right."""
    step = spatial.BASE_CELL_DEG / 100
    grid = spark.range(10_000).select("id", (40 + (F.col("id") % 100) * step).alias("lat"), (-105 + F.floor(F.col("id") / 100) * step).alias("lon"))
    shapes = fence_ops.with_extents(fence_ops.circles(grid.select(F.col("id").alias("circle_id"), "lat", "lon", F.lit(3.0).alias("radius_m"))))
    fence = fence_ops.Fence(shapes)
    assert fence.index.grouped.agg(F.max(F.size("items"))).first()[0] < 1000
    flags = fence.flag(grid.select("id", "lat", "lon").unionByName(grid.select("id", (F.col("lat") + step / 2).alias("lat"), "lon")), None)
    assert {(r.in_fence, r["count"]) for r in flags.groupBy("in_fence").count().collect()} == {(True, 10_000), (False, 10_000)}


def test_points_inside_any_shape_of_each_map(spark):
    """Each place once per map that holds it, without gathering the shapes of a cell into one row."""
    circles = spark.createDataFrame([(1, 39.0, -105.0, 50.0, "a"), (2, 39.0, -105.0, 90.0, "a"), (3, 39.0, -105.001, 90.0, "b"), (4, 10.0, 20.0, 900000.0, "b")], "circle_id long, lat double, lon double, radius_m double, map string")
    tagged = fence_ops.with_extents(fence_ops.circles(circles)).join(circles.select(F.col("circle_id").cast("string").alias("shape_id"), "map"), "shape_id")
    points = spark.createDataFrame([(39.0, -105.0), (39.0, -105.0), (39.0, -105.0005), (39.0, -105.0015), (39.1, -105.0), (12.0, 22.0), (None, -105.0)], "lat double, lon double")
    got = fence_ops.inside_any(points, tagged, "map")
    assert sorted(tuple(r) for r in got.collect()) == [(12.0, 22.0, "b"), (39.0, -105.0015, "b"), (39.0, -105.0005, "a"), (39.0, -105.0005, "b"), (39.0, -105.0, "a"), (39.0, -105.0, "b")]
    assert "collect_" not in got._jdf.queryExecution().optimizedPlan().toString()
