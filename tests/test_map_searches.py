"""Searches over map shapes, compared with plain loops."""

import math
from contextlib import contextmanager

from pyspark.sql import functions as F

from roadveil.operators import nearby, roads, spatial
from roadveil.plans import map_jobs
from roadveil.plans.context import Inputs
from roadveil.sources import shapes

EDGE = "edge_id long, lat1 double, lon1 double, lat2 double, lon2 double"


def test_edges_one_bit_apart_are_equal(spark):
    up = lambda x: math.nextafter(x, math.inf)
    a, b, c = (40.1, -104.3), (40.2, -104.1), (40.1, -104.0)
    nudged = (up(a[0]), up(a[1]))
    rows = [(1, *a, *b), (2, *b, *nudged), (3, *a, *b), (4, *a, b[0] + 1e-12, b[1]), (5, *a, *c), (6, *c, up(a[0]), a[1]), (7, 0.0, 1.0, 1.0, 1.0), (8, 1.0, 1.0, -0.0, 1.0)]
    got = roads.distinct_edges(spark.createDataFrame(rows, EDGE)).collect()
    assert sorted((r.copies, r.edge_ids) for r in got) == [(1, [4]), (2, [5, 6]), (2, [7, 8]), (3, [1, 2, 3])]
    assert next((r.lat_a, r.lon_a, r.lat_b, r.lon_b) for r in got if r.copies == 3) == (*a, *b)


def test_points_fall_into_the_cells_that_hold_them(spark, sf0001):
    """Region corners, cell corners and points between, against every cell."""
    regions = shapes.load_grids(Inputs(spark, sf0001).map_lines(map_jobs.REST_AREAS)).limit(3)
    regions = spark.createDataFrame(regions.collect(), regions.schema)
    cells = roads.build_grid(regions).collect()
    some = cells[:: max(1, len(cells) // 150)]
    points = {(lat, lon) for c in some for lat in (c.sw_lat, c.ne_lat, (c.sw_lat + c.ne_lat) / 2) for lon in (c.sw_lon, c.ne_lon, (c.sw_lon + c.ne_lon) / 2)} | {(0.0, 0.0)}
    want = {(*p, c.file_name, c.line_no, c.cell_index) for p in points for c in cells if c.sw_lat <= p[0] <= c.ne_lat and c.sw_lon <= p[1] <= c.ne_lon}
    got = [tuple(r) for r in roads.cells_of_points(spark.createDataFrame(list(points), "lat double, lon double"), regions).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > len(some)


def test_a_long_edge_meets_only_what_lies_near_it(spark):
    """A made-up road across ten degrees, over a field of short ones."""
    ids = {"file_name": "roads", "v1_id": 1, "v2_id": 2}
    short = [(i * 60 + j, 40 + i / 6, -105 + j / 6) for i in range(60) for j in range(60)]
    rows = [(n, lat, lon, lat + 0.004, lon - 0.004) for n, lat, lon in short] + [(9999, 40.0, -105.0, 50.0, -95.0)]
    edges = spark.createDataFrame(rows, EDGE).select("*", F.col("edge_id").alias("line_no"), *(F.lit(v).alias(k) for k, v in ids.items()))
    items = map_jobs._segment_items(edges)
    pairs = spatial.extent_pairs(spatial.CellIndex(items), items.withColumnRenamed("s", "a")).where("a.edge_id = 9999 and s.edge_id != 9999")
    near = {r.edge_id for r in pairs.select("s.edge_id").distinct().collect()}
    assert {i * 60 + i for i in range(60)} <= near and len(near) < 200


def test_crowded_cells_are_split(spark):
    """A thousand made-up edges within one base cell; a point still finds its nearest one, close by or not."""
    at = lambda i: F.lit(39.0) + F.col("id") * 9e-6 + i * 1e-5
    edges = spark.range(1000).select(F.col("id").alias("edge_id"), at(0).alias("lat1"), F.lit(-105.0).alias("lon1"), at(1).alias("lat2"), F.lit(-105.0).alias("lon2"))
    index = nearby.EdgeIndex(edges, 400.0)
    assert index.close.index.base_deg < spatial.BASE_CELL_DEG
    points = spark.createDataFrame([(1, 39.0045003, -105.0001), (2, 38.9972, -105.0), (3, 38.99, -105.0)], "n int, lat double, lon double")
    found = {r.n: r._nearest for r in index.nearest(points).collect()}
    every = {r.n: min(r._near, default=None) for r in index.within(points).collect()}
    assert found == every
    assert found[1].distance_m < 10 and found[2].edge_id == 0 and found[3] is None


@contextmanager
def no_broadcasts(spark):
    """Any table that is sent through the driver fails the query."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_pieces_of_the_road_graph_stay_off_the_driver(spark):
    """Two roads of 150 vertices each, made up, one numbered in jumps."""
    roads_of = [[(7 * i) % 150 for i in range(150)], [1000 + i for i in range(150)]]
    edges = spark.createDataFrame([pair for road in roads_of for pair in zip(road, road[1:])], "v1_id long, v2_id long")
    with no_broadcasts(spark):
        got = {tuple(r) for r in roads.connected_components(edges).collect()}
    assert got == {(v, min(road), 150, 149) for road in roads_of for v in road}


def test_equal_edges_stay_off_the_driver(spark):
    """Three made-up edges, two of them the same stretch in both directions and one bit apart."""
    lat = 38.5
    rows = [(1, lat, -105.0, 38.6, -105.1), (2, 38.6, -105.1, math.nextafter(lat, 90), -105.0), (3, 38.7, -105.0, 38.8, -105.1)]
    edges = spark.createDataFrame(rows, "edge_id long, lat1 double, lon1 double, lat2 double, lon2 double")
    with no_broadcasts(spark):
        got = sorted((r.copies, r.edge_ids) for r in roads.distinct_edges(edges).collect())
    assert got == [(1, [3]), (2, [1, 2])]
