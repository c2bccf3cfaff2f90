"""Golden numbers of the sphere geometry and the corridor, circle and grid rules."""

import pytest
from pyspark.sql import functions as F

from roadveil.functions import geo
from roadveil.operators import roads

A = (35.952500, -83.932434)
B = (35.948878, -83.928081)


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_distances_and_bearings(spark):
    p, q = (48.857801, 2.295968), (41.728342, -49.948810)
    r = one(
        spark,
        geo.haversine_m(*p, *q).alias("h"),
        geo.equirect_m(*p, *q).alias("e"),
        geo.bearing_deg(*p, *q).alias("b"),
        geo.bearing_deg(*q, *p).alias("rb"),
    )
    assert r.h == pytest.approx(4084152.4248, abs=1e-3)
    assert r.e == pytest.approx(4167612.32403, abs=1e-3)
    assert r.b == pytest.approx(279.0319, abs=1e-3)
    assert r.rb == pytest.approx(60.53401, abs=1e-4)


def test_edge_length_and_bearing(spark):
    r = one(spark, geo.equirect_m(*A, *B).alias("l"), geo.bearing_deg(*A, *B).alias("b"))
    assert r.l == pytest.approx(562.537106, abs=1e-4)
    assert r.b == pytest.approx(135.78563, abs=1e-4)


def test_point_to_segment_distance(spark):
    r = one(spark, geo.point_segment_m(F.lit(35.951250), F.lit(-83.931861), F.lit(A[0]), F.lit(A[1]), F.lit(B[0]), F.lit(B[1])).alias("d"))
    assert r.d == pytest.approx(61.3234, abs=1e-3)


def test_segment_crossing(spark):
    c = (35.950715, -83.934971)
    f, g = (35.949813, -83.936214), (35.948272, -83.934421)
    lit = F.lit
    r = one(
        spark,
        geo.segments_cross(*map(lit, A), *map(lit, B), *map(lit, c), *map(lit, A)).alias("ab_ca"),
        geo.segments_cross(*map(lit, A), *map(lit, B), *map(lit, f), *map(lit, g)).alias("ab_fg"),
    )
    assert r.ab_ca is True and r.ab_fg is False


def test_corridor_corners_and_containment(spark):
    corners = geo.corridor_corners(F.lit(A[0]), F.lit(A[1]), F.lit(B[0]), F.lit(B[1]), F.lit(17.0), F.lit(0.0))
    ext = geo.corridor_corners(F.lit(A[0]), F.lit(A[1]), F.lit(B[0]), F.lit(B[1]), F.lit(17.0), F.lit(10.0))
    r = one(
        spark,
        corners.alias("c"),
        geo.in_quad(F.lit(35.951128), F.lit(-83.930657), corners).alias("yes"),
        geo.in_quad(F.lit(35.951130), F.lit(-83.930655), corners).alias("no"),
        geo.in_quad(F.lit(35.952511), F.lit(-83.932457), corners).alias("end0"),
        geo.in_quad(F.lit(35.952511), F.lit(-83.932457), ext).alias("end10"),
    )
    want = [(35.952553247, -83.9323663936), (35.948931247, -83.9280133967), (35.948824753, -83.9281486032), (35.952446753, -83.9325016063)]
    for got, (la, lo) in zip(r.c, want):
        assert got.lat == pytest.approx(la, abs=1e-8)
        assert got.lon == pytest.approx(lo, abs=1e-8)
    assert (r.yes, r.no, r.end0, r.end10) == (True, False, False, True)


def test_circle_containment(spark):
    c = (35.951250, -83.931861)
    r = one(
        spark,
        (geo.equirect_m(F.lit(35.951295), F.lit(-83.931768), *map(F.lit, c)) <= 10).alias("yes"),
        (geo.equirect_m(F.lit(35.951297), F.lit(-83.931765), *map(F.lit, c)) <= 10).alias("no"),
    )
    assert (r.yes, r.no) == (True, False)


def test_grid_over_cell(spark):
    regions = spark.createDataFrame(
        [("m", 1, 35.951853, -83.932832, 35.953642, -83.929975)],
        "file_name string, line_no long, sw_lat double, sw_lon double, ne_lat double, ne_lon double",
    )
    cells = roads.build_grid(regions, 10.0)
    assert cells.count() == 520
    p = (35.952670, -83.931534)
    hit = cells.where(
        (F.col("sw_lat") <= p[0]) & (F.col("ne_lat") >= p[0]) & (F.col("sw_lon") <= p[1]) & (F.col("ne_lon") >= p[1])
    ).collect()
    assert [h.cell_index for h in hit] == [271]
    idx = sorted(r.cell_index for r in cells.select("cell_index").collect())
    assert idx == list(range(520))


def test_vertex_degree(spark):
    pts = {
        "a": (35.952500, -83.932434), "b": (35.948878, -83.928081), "c": (35.950715, -83.934971),
        "d": (35.953302, -83.931344), "e": (35.952175, -83.936688), "f": (35.949813, -83.936214),
        "g": (35.948272, -83.934421),
    }
    ids = {k: i + 1 for i, k in enumerate(pts)}
    pairs = ["ab", "ca", "da", "ec", "fg", "fc"]
    rows = [("t", i + 2, i, ids[u], *pts[u], ids[v], *pts[v]) for i, (u, v) in enumerate(pairs)]
    edges = spark.createDataFrame(
        rows, "file_name string, line_no long, edge_id long, v1_id long, lat1 double, lon1 double, v2_id long, lat2 double, lon2 double"
    )
    deg = {r.vertex_id: (r.degree, r.outdegree) for r in roads.vertex_degrees(edges).collect()}
    assert deg[ids["a"]] == (3, 2)
    assert deg[ids["b"]] == (1, 0)
