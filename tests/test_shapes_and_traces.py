"""Shape-file parsing with reject reasons, the write/read round trip, and trace edges."""

from pyspark.sql import functions as F

from roadveil.operators import roads, traces
from roadveil.sources import shapes

# Made-up map lines covering valid shapes and every reject reason.
LINES = [
    "type,id,geography,attributes",
    "edge,1,10;40.0;-105.0:11;40.001;-105.001,way_type=Motorway:way_id=7",
    "edge,  2 ,11 ; 40.001;-105.001 :12;40.002;-105.002,way_type=service",
    "edge,3,12;40.002;-105.002:13;40.003;-105.003,way_type=bogus:way_id=x:way_type=primary: =q",
    "circle,4,40.0:-105.0:50.5,name=rest stop",
    "grid,0_1,40.0:-105.0:40.01:-104.99",
    "grid,2_3,40.01:-104.99:40.0:-105.0",
    "",
    "# comment",
    "edge,5,1;2;3:4;5;6,a,b",
    "polygon,6,1:2",
    "EDGE,7,10;40.0;-105.0:11;40.0;-105.0",
    "edge,-8,10;40.0;-105.0:11;40.0;-105.0",
    "edge,9223372036854775808,10;40.0;-105.0:11;40.0;-105.0",
    "edge,10,10;40.0;-105.0:10;40.1;-105.0",
    "edge,11,10;40.0;-105.0",
    "edge,12,10;41.2x;-105.0:11;40.0;-105.0",
    "edge,13,10;85.0;-105.0:11;40.0;-105.0",
    "circle,14,40.0:-105.0:-1",
    "circle,15,40.0:180.0:1",
    "grid,1-2,40.0:-105.0:40.01:-104.99",
    "grid,4294967296_1,40.0:-105.0:40.01:-104.99",
    "type,id,geography,attributes",
    "edge,16,10;40.0;-105.0:11;40.0;-105.0,way_type=trunk\r",
]
WANT_REASONS = {
    8: "fields", 9: "fields", 10: "fields", 11: "type", 12: "type", 13: "id", 14: "id", 15: "geometry",
    16: "geometry", 17: "geometry", 18: "range", 19: "geometry", 20: "range", 21: "id", 22: "id", 23: "type",
}


def parsed(spark):
    df = spark.createDataFrame([("m", "f.csv", i + 1, l) for i, l in enumerate(LINES)], "map_name string, file_name string, line_no long, line string")
    return shapes.parse_shape_lines(df)


def test_reject_reasons_cover_every_line(spark):
    p = parsed(spark)
    rej = {r.line_no: r.reason for r in shapes.shape_rejects(p).collect()}
    assert rej == WANT_REASONS
    valid = [r.line_no for r in p.where(F.col("reason").isNull()).collect()]
    assert sorted(valid + list(rej)) == list(range(2, len(LINES) + 1))


def test_edge_fields_and_attributes(spark):
    e = {r.line_no: r for r in shapes.load_edges(parsed(spark)).collect()}
    assert e[3].edge_id == 2 and e[3].v1_id == 11 and e[3].lat1 == 40.001
    assert e[4].attributes == {"way_type": "primary", "way_id": "x"} and e[4].way_id is None
    assert e[2].way_id == 7 and e[24].way_type_raw == "trunk"
    classed = {r.line_no: (r.way_type, r.width_m) for r in roads.attach_road_class(shapes.load_edges(parsed(spark))).collect()}
    assert classed[2] == ("motorway", 22.0) and classed[4] == ("primary", 30.0) and 3 not in classed
    assert classed[24] == ("trunk", 16.0)


def test_write_then_read_gives_same_shapes(spark):
    p = parsed(spark)
    edges = roads.attach_road_class(shapes.load_edges(p))
    out = shapes.shape_file_lines(edges, shapes.load_circles(p), shapes.load_grids(p))
    lines = out.orderBy("line_no").collect()
    assert lines[0].line == shapes.HEADER and [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    back = spark.createDataFrame([("m", "w.csv", r.line_no, r.line) for r in lines], "map_name string, file_name string, line_no long, line string")
    q = shapes.parse_shape_lines(back)
    assert q.where(F.col("reason").isNotNull()).count() == 0
    cols = ["edge_id", "v1_id", "lat1", "lon1", "v2_id", "lat2", "lon2"]
    a = sorted(tuple(r) for r in edges.select(*cols).collect())
    b = sorted(tuple(r) for r in shapes.load_edges(q).select(*cols).collect())
    assert a == b
    c1 = sorted(tuple(r) for r in shapes.load_circles(p).select("circle_id", "lat", "lon", "radius_m").collect())
    c2 = sorted(tuple(r) for r in shapes.load_circles(q).select("circle_id", "lat", "lon", "radius_m").collect())
    assert c1 == c2
    g1 = sorted(tuple(r) for r in shapes.load_grids(p).drop("map_name", "file_name", "line_no").collect())
    g2 = sorted(tuple(r) for r in shapes.load_grids(q).drop("map_name", "file_name", "line_no").collect())
    assert g1 == g2


def test_trace_edges_match_brute_force(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 5, 4)
    # Made-up survey points: a repeated row, a repeated seq and a null position.
    pts = [
        (1, 7, 0, 40.0, -105.0, t0), (2, 7, 1, 40.001, -105.0, t0 + dt.timedelta(seconds=2)),
        (2, 7, 1, 40.001, -105.0, t0 + dt.timedelta(seconds=2)),
        (3, 7, 1, 40.002, -105.0, t0 + dt.timedelta(seconds=2)), (4, 7, 2, None, -105.0, t0),
        (5, 9, 0, 41.0, -104.0, t0), (6, 8, 5, 39.0, -104.5, t0),
    ]
    df = spark.createDataFrame(pts, "point_id long, trace_id long, seq int, lat double, lon double, recorded_at timestamp")
    got = sorted((r.trace_id, r.edge_id, r.v1_id, r.v2_id) for r in traces.edges_from_points(df).collect())
    usable = sorted({p for p in pts if p[3] is not None}, key=lambda p: (p[1], p[2], p[0]))
    want = []
    for i in range(len(usable) - 1):
        if usable[i][1] == usable[i + 1][1]:
            want.append((usable[i][1], i, i, i + 1))
    assert got == sorted(want)
    lines = {r.edge_id: r.line for r in traces.edges_from_points(df).collect()}
    back = spark.createDataFrame([("m", "x", 2, lines[1])], "map_name string, file_name string, line_no long, line string")
    e = shapes.load_edges(shapes.parse_shape_lines(back)).first()
    assert (e.lat1, e.lat2) == (40.001, 40.002) and e.way_id == 7
    seg = {r.from_point: r for r in traces.segment_metrics(df).collect()}
    assert seg[2].dt_s == 0.0 and seg[2].speed_mps is None and seg[1].dt_s == 2.0


def test_watchlist_edits(spark):
    import datetime as dt

    t = dt.datetime(2026, 5, 4)
    s = dt.timedelta(seconds=1)
    # Made-up list edits and vehicle ids.
    edits = [
        (1, "L", "add", "A", t), (2, "L", "add", "A", t + s), (3, "L", "add", "B", t), (4, "L", "remove", "B", t + 2 * s),
        (5, "L", "add", "C", t), (6, "L", "clear", None, t + 3 * s), (7, "L", "add", "D", t + 4 * s),
        (8, "L", "remove", "D", t + 5 * s), (9, "L", "add", "D", t + 6 * s), (10, "L", "add", " d", t + 6 * s),
        (11, "M", "add", "A", t), (12, "M", "clear", None, t), (13, "N", "add", "Z", t), (14, "N", "add", "Z", t),
    ]
    df = spark.createDataFrame(edits, "edit_id long, list_name string, op string, vehicle_id string, edited_at timestamp")
    from roadveil.operators import watchlist

    got = {(r.list_name, r.vehicle_id): r.added_at for r in watchlist.effective_lists(df).collect()}
    assert got == {("L", "D"): t + 6 * s, ("L", " d"): t + 6 * s, ("N", "Z"): t}


def test_numbers_of_a_map_line_are_read_once(spark):
    """One pattern for each of 8 decimals and the way id, two for each of 5 whole numbers, although checks and output both use them."""
    lines = spark.createDataFrame([("m", "f", 2, "edge,1,1;40;-105:2;40.1;-105,way_type=a:way_id=7:way_type=b")], "map_name string, file_name string, line_no long, line string")
    parsed = shapes.parse_shape_lines(lines)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 19
    assert parsed.first().attributes == {"way_id": "7", "way_type": "b"}
