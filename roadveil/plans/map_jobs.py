"""Road-map jobs: loading, checking and exporting the maps behind the geofence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.functions import geo
from roadveil.operators import fence as fence_ops
from roadveil.operators import messages, roads, spatial
from roadveil.plans.context import Inputs
from roadveil.sources import shapes

ROADS = "state_roads"
REST_AREAS = "rest_areas"
OTHER_ROADS = "corridor_mix"
EXTENSION_M = 10.0
# Policy region used to clip maps (that of policy ``full``).
FULL = "full"
KEY = ["topic_partition", "msg_offset"]


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    e = shapes.load_edges(Inputs(spark, data_dir).map_lines(ROADS))
    return e.drop("map_name")


def load_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.load_circles(Inputs(spark, data_dir).map_lines(REST_AREAS)).drop("map_name")


def load_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.load_grids(Inputs(spark, data_dir).map_lines(REST_AREAS)).drop("map_name")


def shape_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.shape_rejects(Inputs(spark, data_dir).parsed_map)


def attach_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    e = roads.attach_road_class(shapes.load_edges(Inputs(spark, data_dir).map_lines(ROADS)))
    return e.select("file_name", "line_no", "edge_id", "way_type", "width_m")


def resolve_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Inputs(spark, data_dir).resolved_edges(ROADS)
    return r.select("file_name", "line_no", "edge_id", "v1_id", "lat1", "lon1", "v2_id", "lat2", "lon2", "conflict1", "conflict2")


def prepare_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fence table of the road map: corridors, circles and cells with extents."""
    return Inputs(spark, data_dir).fence(ROADS, EXTENSION_M).table()


def edge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    m = roads.edge_metrics(Inputs(spark, data_dir).resolved_edges(ROADS))
    return m.select("file_name", "line_no", "edge_id", "length_m", "haversine_m", "bearing_deg", "mid_lat", "mid_lon", "dlat_deg", "dlon_deg")


def edge_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    m = roads.edge_metrics(Inputs(spark, data_dir).resolved_edges(ROADS))
    return roads.edge_length_by_class(m)


def build_grid(spark: SparkSession, data_dir: str, cell_m: float = 10.0) -> DataFrame:
    regions = shapes.load_grids(Inputs(spark, data_dir).map_lines(REST_AREAS))
    return roads.build_grid(regions, cell_m)


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    e = shapes.load_edges(inp.parsed_map.where(F.col("map_name").isin(ROADS, OTHER_ROADS)))
    return roads.distinct_edges(e)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.vertex_degrees(Inputs(spark, data_dir).resolved_edges(ROADS))


def road_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.connected_components(Inputs(spark, data_dir).resolved_edges(ROADS))


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map: shape counts by type, the box spanned by the shapes, and rejects."""
    inp = Inputs(spark, data_dir)
    f = fence_ops.build_fence(inp.parsed_map, EXTENSION_M)
    g = f.groupBy("map_name").agg(
        F.count_if(F.col("shape_type") == "corridor").alias("corridors"),
        F.count_if(F.col("shape_type") == "circle").alias("circles"),
        F.count_if(F.col("shape_type") == "cell").alias("cells"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
    )
    rej = shapes.shape_rejects(inp.parsed_map).groupBy("map_name").agg(F.count(F.lit(1)).alias("rejects"))
    names = inp.parsed_map.select("map_name").distinct()
    j = names.join(g, "map_name", "left").join(rej, "map_name", "left")
    return j.select(
        "map_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("corridors", "circles", "cells", "rejects")],
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
    )


def write_shape_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The road map's valid shapes as shape-file lines (header, circles, edges, cells)."""
    lines = Inputs(spark, data_dir).map_lines(ROADS)
    edges = roads.attach_road_class(shapes.load_edges(lines))
    return shapes.shape_file_lines(edges, shapes.load_circles(lines), shapes.load_grids(lines))


# ---------------------------------------------------------------------------
# Outlines and clipping.

CIRCLE_POINTS = 50


def shape_outlines(spark: SparkSession, data_dir: str, n: int = CIRCLE_POINTS) -> DataFrame:
    f = Inputs(spark, data_dir).fence(ROADS, EXTENSION_M).shapes
    step = 360.0 / n

    def circle_pt(i: Column) -> Column:
        la, lo = geo.destination(F.col("center_lat"), F.col("center_lon"), i.cast("double") * step, F.col("radius_m"))
        return geo.point(la, lo)

    circle_ring = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), circle_pt)
    ring0 = F.when(F.col("shape_type") == "circle", circle_ring).otherwise(F.col("corners"))
    ring = F.concat(ring0, F.array(ring0[0]))
    text = F.array_join(
        F.transform(
            F.col("ring"),
            lambda p: F.concat(shapes.format_significant(p["lon"], 10), F.lit(","), shapes.format_significant(p["lat"], 10), F.lit(",0")),
        ),
        " ",
    )
    out = f.select("shape_type", "shape_id", ring.alias("ring"), "min_lat", "max_lat", "min_lon", "max_lon")
    return out.select(
        "shape_type",
        "shape_id",
        "ring",
        text.alias("ring_text"),
        ((F.col("min_lat") + F.col("max_lat")) / 2.0).alias("center_lat"),
        ((F.col("min_lon") + F.col("max_lon")) / 2.0).alias("center_lon"),
        (F.col("max_lat") - F.col("min_lat")).alias("height_deg"),
        (F.col("max_lon") - F.col("min_lon")).alias("width_deg"),
    )


def _in_box(p: Column, box) -> Column:
    sw_lat, sw_lon, ne_lat, ne_lon = box
    return p["lat"].between(sw_lat, ne_lat) & p["lon"].between(sw_lon, ne_lon)


def _box_points(box) -> list[Column]:
    sw_lat, sw_lon, ne_lat, ne_lon = box
    return [geo.point(F.lit(a), F.lit(b)) for a, b in ((sw_lat, sw_lon), (ne_lat, sw_lon), (ne_lat, ne_lon), (sw_lat, ne_lon))]


def _sides(pts: list[Column]) -> list[tuple[Column, Column]]:
    return [(pts[i], pts[(i + 1) % len(pts)]) for i in range(len(pts))]


def touches_box(box) -> Column:
    """The shape (a fence row) touches a closed box, by the map loader's rules."""
    c = F.col("corners")
    corners = [c[i] for i in range(4)]
    bpts = _box_points(box)
    any_corner_in = F.exists(c, lambda p: _in_box(p, box))
    crosses = F.lit(False)
    for p, q in _sides(corners):
        for r, s in _sides(bpts):
            crosses = crosses | geo.segments_cross(p["lat"], p["lon"], q["lat"], q["lon"], r["lat"], r["lon"], s["lat"], s["lon"])
    box_in_corridor = F.lit(False)
    box_in_circle = F.lit(False)
    box_in_cell = F.lit(False)
    for b in bpts:
        box_in_corridor = box_in_corridor | geo.in_quad(b["lat"], b["lon"], c)
        box_in_circle = box_in_circle | (geo.equirect_m(b["lat"], b["lon"], F.col("center_lat"), F.col("center_lon")) <= F.col("radius_m"))
        box_in_cell = box_in_cell | (
            (corners[0]["lat"] <= b["lat"]) & (b["lat"] <= corners[2]["lat"]) & (corners[0]["lon"] <= b["lon"]) & (b["lon"] <= corners[2]["lon"])
        )
    center_in = _in_box(geo.point(F.col("center_lat"), F.col("center_lon")), box)
    t = F.col("shape_type")
    return (
        F.when(t == "corridor", any_corner_in | box_in_corridor | crosses)
        .when(t == "circle", center_in | any_corner_in | box_in_circle)
        .when(t == "cell", any_corner_in | box_in_cell)
        .otherwise(F.lit(False))
    )


def clip_map_to_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fence shapes touching the policy region (one box: a per-row predicate, no join)."""
    inp = Inputs(spark, data_dir)
    box = inp.policy(FULL).region
    f = inp.fence(ROADS, EXTENSION_M).shapes
    return f.where(F.coalesce(touches_box(box), F.lit(False))).select(*fence_ops.FENCE_COLUMNS)


# ---------------------------------------------------------------------------
# Pair searches.

# Covers rounding at the ends of the pieces of a long edge.
ROUNDING_DEG = 1e-9


def _segment_items(edges: DataFrame) -> DataFrame:
    """Edges as index items: a long one in pieces along its line, so that it meets only what lies near the line."""
    span = F.greatest(F.abs(F.col("lat2") - F.col("lat1")), F.abs(F.col("lon2") - F.col("lon1")))
    pieces = F.greatest(F.ceil(span / (2 * spatial.BASE_CELL_DEG)), F.lit(1)).cast("int")
    cut = edges.withColumn("_n", pieces).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    at = lambda c, i: F.col(f"{c}1") + (F.col(f"{c}2") - F.col(f"{c}1")) * (i / F.col("_n"))
    ends = {c: (at(c, F.col("_i")), at(c, F.col("_i") + 1)) for c in ("lat", "lon")}
    return cut.select(
        *(x for c in ends for x in ((F.least(*ends[c]) - ROUNDING_DEG).alias(f"ix_min_{c}"), (F.greatest(*ends[c]) + ROUNDING_DEG).alias(f"ix_max_{c}"))),
        F.struct("file_name", "line_no", "edge_id", "v1_id", "v2_id", "lat1", "lon1", "lat2", "lon2").alias("s"),
    )


def crossing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of intersecting edge lines, found through the cell index."""
    edges = Inputs(spark, data_dir).resolved_edges(ROADS)
    items = _segment_items(edges)
    index = spatial.CellIndex(items)
    pairs = spatial.extent_pairs(index, items.withColumnRenamed("s", "a"))
    a, b = F.col("a"), F.col("s")
    cross = geo.segments_cross(a["lat1"], a["lon1"], a["lat2"], a["lon2"], b["lat1"], b["lon1"], b["lat2"], b["lon2"])
    a_key = F.struct(a["file_name"], a["line_no"])
    b_key = F.struct(b["file_name"], b["line_no"])
    hits = pairs.where((a_key < b_key) & cross).dropDuplicates(["_ka", "_kb"])
    shared = (a["v1_id"] == b["v1_id"]) | (a["v1_id"] == b["v2_id"]) | (a["v2_id"] == b["v1_id"]) | (a["v2_id"] == b["v2_id"])
    return hits.select(
        F.least(a["edge_id"], b["edge_id"]).alias("edge_a"),
        F.greatest(a["edge_id"], b["edge_id"]).alias("edge_b"),
        shared.alias("shared_vertex"),
    )


def edges_touching_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which road edges touch or lie inside which rest-area boxes."""
    inp = Inputs(spark, data_dir)
    edges = inp.resolved_edges(ROADS)
    boxes = shapes.load_grids(inp.map_lines(REST_AREAS))
    box_items = boxes.select(
        F.least("sw_lat", "ne_lat").alias("ix_min_lat"),
        F.greatest("sw_lat", "ne_lat").alias("ix_max_lat"),
        F.least("sw_lon", "ne_lon").alias("ix_min_lon"),
        F.greatest("sw_lon", "ne_lon").alias("ix_max_lon"),
        F.struct("file_name", "line_no", "grid_row", "grid_col", "sw_lat", "sw_lon", "ne_lat", "ne_lon").alias("s"),
    )
    index = spatial.CellIndex(box_items)
    q = _segment_items(edges).withColumnRenamed("s", "a")
    pairs = spatial.extent_pairs(index, q)
    a, b = F.col("a"), F.col("s")

    def inbox(lat, lon):
        return (b["sw_lat"] <= lat) & (lat <= b["ne_lat"]) & (b["sw_lon"] <= lon) & (lon <= b["ne_lon"])

    corners = [(b["sw_lat"], b["sw_lon"]), (b["ne_lat"], b["sw_lon"]), (b["ne_lat"], b["ne_lon"]), (b["sw_lat"], b["ne_lon"])]
    crosses = F.lit(False)
    for i in range(4):
        (p_lat, p_lon), (q_lat, q_lon) = corners[i], corners[(i + 1) % 4]
        crosses = crosses | geo.segments_cross(a["lat1"], a["lon1"], a["lat2"], a["lon2"], p_lat, p_lon, q_lat, q_lon)
    in1, in2 = inbox(a["lat1"], a["lon1"]), inbox(a["lat2"], a["lon2"])
    hits = pairs.where(in1 | in2 | crosses).dropDuplicates(["_ka", "_kb"])
    return hits.select(
        a["file_name"].alias("edge_file"),
        a["line_no"].alias("edge_line"),
        a["edge_id"].alias("edge_id"),
        b["file_name"].alias("box_file"),
        b["line_no"].alias("box_line"),
        b["grid_row"].alias("grid_row"),
        b["grid_col"].alias("grid_col"),
        (in1 & in2).alias("inside"),
    )


def _points(inp: Inputs) -> DataFrame:
    return messages.keep_where(messages.decode(inp.feed), F.col("lat").isNotNull() & F.col("lon").isNotNull())


def distance_to_edges(spark: SparkSession, data_dir: str, max_m: float = 100.0) -> DataFrame:
    inp = Inputs(spark, data_dir)
    near = inp.edge_index(ROADS, max_m).within(_points(inp))
    return near.select(*KEY, F.explode("_near").alias("n")).select(*KEY, "n.edge_id", "n.distance_m")


def nearest_edge(spark: SparkSession, data_dir: str, max_m: float = 1000.0) -> DataFrame:
    inp = Inputs(spark, data_dir)
    near = messages.keep_where(inp.edge_index(ROADS, max_m).nearest(_points(inp)), F.col("_nearest").isNotNull())
    return near.select(*KEY, "_nearest.edge_id", "_nearest.way_type", "_nearest.distance_m")


def grid_cell_of_point(spark: SparkSession, data_dir: str, cell_m: float = 10.0) -> DataFrame:
    """Message positions assigned to the 10 m cells tiled over rest areas."""
    inp = Inputs(spark, data_dir)
    regions = shapes.load_grids(inp.map_lines(REST_AREAS))
    return roads.cells_of_points(_points(inp).select(*KEY, "lat", "lon"), regions, cell_m).drop("lat", "lon")


# DuckDB statements of load_circles and load_grids: fields split on commas and trimmed of
# spaces, tabs, CR and LF; decimal numbers only; ranges -84..80 for latitude, (-180, 180) for longitude.
_SHAPE_FIELDS_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
  FROM map_lines WHERE map_name = 'rest_areas' AND line_no <> 1
), g AS (
  SELECT *, list_transform(string_split(f[3], ':'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS g
  FROM l
  WHERE len(f) IN (3, 4)
    AND trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
    AND NOT starts_with(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '#')
)
"""
_NUM = "regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"

LOAD_CIRCLES_SQL = _SHAPE_FIELDS_SQL + f"""
SELECT file_name, line_no, CAST(f[2] AS BIGINT) AS circle_id,
       CAST(g[1] AS DOUBLE) AS lat, CAST(g[2] AS DOUBLE) AS lon, CAST(g[3] AS DOUBLE) AS radius_m
FROM g
WHERE f[1] = 'circle'
  AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS HUGEINT) <= 9223372036854775807
  AND len(g) = 3 AND {_NUM.format(x='g[1]')} AND {_NUM.format(x='g[2]')} AND {_NUM.format(x='g[3]')}
  AND CAST(g[3] AS DOUBLE) >= 0
  AND CAST(g[1] AS DOUBLE) BETWEEN -84 AND 80
  AND CAST(g[2] AS DOUBLE) > -180 AND CAST(g[2] AS DOUBLE) < 180
"""

LOAD_GRIDS_SQL = _SHAPE_FIELDS_SQL + f"""
SELECT file_name, line_no,
       CAST(string_split(f[2], '_')[1] AS BIGINT) AS grid_row, CAST(string_split(f[2], '_')[2] AS BIGINT) AS grid_col,
       CAST(g[1] AS DOUBLE) AS sw_lat, CAST(g[2] AS DOUBLE) AS sw_lon, CAST(g[3] AS DOUBLE) AS ne_lat, CAST(g[4] AS DOUBLE) AS ne_lon
FROM g
WHERE f[1] = 'grid'
  AND regexp_full_match(f[2], '[0-9]+_[0-9]+')
  AND TRY_CAST(string_split(f[2], '_')[1] AS HUGEINT) <= 4294967295
  AND TRY_CAST(string_split(f[2], '_')[2] AS HUGEINT) <= 4294967295
  AND len(g) = 4 AND {_NUM.format(x='g[1]')} AND {_NUM.format(x='g[2]')} AND {_NUM.format(x='g[3]')} AND {_NUM.format(x='g[4]')}
  AND CAST(g[1] AS DOUBLE) BETWEEN -84 AND 80 AND CAST(g[3] AS DOUBLE) BETWEEN -84 AND 80
  AND CAST(g[2] AS DOUBLE) > -180 AND CAST(g[2] AS DOUBLE) < 180
  AND CAST(g[4] AS DOUBLE) > -180 AND CAST(g[4] AS DOUBLE) < 180
"""


_WS = "' ' || chr(9) || chr(13) || chr(10)"
_CLASS_LIST = ", ".join(f"'{c}'" for c in roads.ROAD_CLASSES)
_WIDTHS = " ".join(f"WHEN '{k}' THEN {v}" for k, v in roads.CLASS_WIDTH_M.items())
_ID = "regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS HUGEINT) <= 9223372036854775807"

# DuckDB steps shared by the edge statements: valid edge lines of the road map with their
# fields, points and attributes (empty keys or values dropped).
def _edge_steps_sql(maps: str) -> str:
    return f"""
WITH l AS (
  SELECT file_name, line_no, line, list_transform(string_split(line, ','), lambda x: trim(x, {_WS})) AS f
  FROM map_lines WHERE {maps} AND line_no <> 1
), e AS (
  SELECT *, string_split(f[3], ':') AS pts FROM l
  WHERE len(f) IN (3, 4) AND trim(line, {_WS}) <> '' AND NOT starts_with(trim(line, {_WS}), '#')
    AND f[1] = 'edge' AND {_ID.format(x='f[2]')}
), p AS (
  SELECT *, list_transform(string_split(pts[1], ';'), lambda x: trim(x, {_WS})) AS p1,
            list_transform(string_split(pts[2], ';'), lambda x: trim(x, {_WS})) AS p2
  FROM e WHERE len(pts) = 2
), v AS (
  SELECT * FROM p
  WHERE len(p1) = 3 AND len(p2) = 3 AND {_ID.format(x='p1[1]')} AND {_ID.format(x='p2[1]')}
    AND {_NUM.format(x='p1[2]')} AND {_NUM.format(x='p1[3]')} AND {_NUM.format(x='p2[2]')} AND {_NUM.format(x='p2[3]')}
    AND CAST(p1[1] AS HUGEINT) <> CAST(p2[1] AS HUGEINT)
    AND CAST(p1[2] AS DOUBLE) BETWEEN -84 AND 80 AND CAST(p2[2] AS DOUBLE) BETWEEN -84 AND 80
    AND CAST(p1[3] AS DOUBLE) > -180 AND CAST(p1[3] AS DOUBLE) < 180
    AND CAST(p2[3] AS DOUBLE) > -180 AND CAST(p2[3] AS DOUBLE) < 180
), a AS (
  SELECT *, CASE WHEN len(f) = 4 THEN list_filter(
      list_transform(string_split(f[4], ':'), lambda q: {{'k': trim(split_part(q, '=', 1), {_WS}),
        'v': CASE WHEN strpos(q, '=') > 0 THEN trim(substr(q, strpos(q, '=') + 1), {_WS}) END}}),
      lambda t: length(t.k) > 0 AND length(t.v) > 0) ELSE [] END AS attrs
  FROM v
)
"""


_EDGE_STEPS_SQL = _edge_steps_sql("map_name = 'state_roads'")

# DuckDB statement of attach_road_class over the valid edge lines of the road map: the
# way_type attribute (last one wins) in lower case when it is a known class, else user_defined.
_CLASSED_SQL = _EDGE_STEPS_SQL + f"""
, w AS (
  SELECT *, lower((list_filter(attrs, lambda t: t.k = 'way_type'))[-1].v) AS low FROM a
), c AS (
  SELECT *, CASE WHEN low IN ({_CLASS_LIST}) THEN low ELSE 'user_defined' END AS way_type FROM w
), ce AS (
  SELECT file_name, line_no, CAST(f[2] AS BIGINT) AS edge_id, way_type,
         CAST(p1[1] AS BIGINT) AS v1_id, CAST(p1[2] AS DOUBLE) AS lat1, CAST(p1[3] AS DOUBLE) AS lon1,
         CAST(p2[1] AS BIGINT) AS v2_id, CAST(p2[2] AS DOUBLE) AS lat2, CAST(p2[3] AS DOUBLE) AS lon2
  FROM c WHERE way_type NOT IN ('pedestrian', 'service')
)
"""

ATTACH_ROAD_CLASS_SQL = _CLASSED_SQL + f"""
SELECT file_name, line_no, edge_id, way_type,
       CAST(CASE way_type {_WIDTHS} ELSE {roads.DEFAULT_WIDTH_M} END AS DOUBLE) AS width_m
FROM ce
"""

# Classed edges with end points fixed by the first definition in (file, line, end) order.
_RESOLVED_SQL = _CLASSED_SQL + """
, ends AS (
  SELECT v1_id AS vid, file_name, line_no, 1 AS e, lat1 AS lat, lon1 AS lon FROM ce
  UNION ALL
  SELECT v2_id, file_name, line_no, 2, lat2, lon2 FROM ce
), fx AS (
  SELECT vid, arg_min({'lat': lat, 'lon': lon}, {'f': file_name, 'l': line_no, 'e': e}) AS pos FROM ends GROUP BY vid
), rv AS (
  SELECT ce.file_name, ce.line_no, ce.edge_id, ce.v1_id, a.pos.lat AS lat1, a.pos.lon AS lon1,
         ce.v2_id, b.pos.lat AS lat2, b.pos.lon AS lon2,
         abs(ce.lat1 - a.pos.lat) > 2.220446049250313e-14 OR abs(ce.lon1 - a.pos.lon) > 2.220446049250313e-14 AS conflict1,
         abs(ce.lat2 - b.pos.lat) > 2.220446049250313e-14 OR abs(ce.lon2 - b.pos.lon) > 2.220446049250313e-14 AS conflict2
  FROM ce JOIN fx a ON a.vid = ce.v1_id JOIN fx b ON b.vid = ce.v2_id
)
"""

# DuckDB statement of resolve_vertices.
RESOLVE_VERTICES_SQL = _RESOLVED_SQL + """
SELECT * FROM rv
"""

# DuckDB statement of vertex_degrees over the resolved edges.
VERTEX_DEGREES_SQL = _RESOLVED_SQL + """
, ve AS (
  SELECT DISTINCT v1_id AS vertex_id, lat1 AS lat, lon1 AS lon, file_name, line_no, edge_id FROM rv
  UNION
  SELECT DISTINCT v2_id, lat2, lon2, file_name, line_no, edge_id FROM rv
)
SELECT vertex_id, any_value(lat) AS lat, any_value(lon) AS lon, CAST(count(*) AS INTEGER) AS degree,
       CAST(CASE WHEN count(*) > 2 THEN count(*) - 1 ELSE 0 END AS INTEGER) AS outdegree,
       list_sort(list(edge_id)) AS edge_ids
FROM ve GROUP BY vertex_id
"""


# DuckDB statement of load_edges: a repeated attribute key keeps its last value; way_id only
# when it is a decimal integer.
LOAD_EDGES_SQL = _EDGE_STEPS_SQL + """
, k AS (
  SELECT *, list_filter(attrs, lambda t, i: NOT list_contains(list_transform(attrs[i + 1:], lambda u: u.k), t.k)) AS kept
  FROM a
), m AS (
  SELECT *, map_from_entries(list_transform(kept, lambda t: {'key': t.k, 'value': t.v})) AS attributes,
         (list_filter(kept, lambda t: t.k = 'way_type'))[1].v AS way_type_raw,
         (list_filter(kept, lambda t: t.k = 'way_id'))[1].v AS way_id_raw
  FROM k
)
SELECT file_name, line_no, CAST(f[2] AS BIGINT) AS edge_id,
       CAST(p1[1] AS BIGINT) AS v1_id, CAST(p1[2] AS DOUBLE) AS lat1, CAST(p1[3] AS DOUBLE) AS lon1,
       CAST(p2[1] AS BIGINT) AS v2_id, CAST(p2[2] AS DOUBLE) AS lat2, CAST(p2[3] AS DOUBLE) AS lon2,
       way_type_raw,
       CASE WHEN regexp_full_match(way_id_raw, '[+-]?[0-9]+') THEN TRY_CAST(way_id_raw AS BIGINT) END AS way_id,
       attributes
FROM m
"""


def _ok(expr: str) -> str:
    return f"COALESCE({expr}, false)"


def _uint_sql(x: str, top: int) -> str:
    return _ok(f"regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS HUGEINT) <= {top}")


def _num_sql(x: str) -> str:
    return _ok(_NUM.format(x=x))


def _lat_sql(x: str) -> str:
    return f"TRY_CAST({x} AS DOUBLE) BETWEEN -84 AND 80"


def _lon_sql(x: str) -> str:
    return f"(TRY_CAST({x} AS DOUBLE) > -180 AND TRY_CAST({x} AS DOUBLE) < 180)"


# DuckDB statement of shape_rejects: every non-header line of every map that is not a
# valid edge, circle or cell, with the first failing reason.
SHAPE_REJECTS_SQL = f"""
WITH l AS (
  SELECT map_name, file_name, line_no, line, trim(line, {_WS}) AS st,
         list_transform(string_split(line, ','), lambda x: trim(x, {_WS})) AS f
  FROM map_lines WHERE line_no <> 1
), x AS (
  SELECT *, string_split(f[3], ':') AS pts, list_transform(string_split(f[3], ':'), lambda x: trim(x, {_WS})) AS gp,
         string_split(f[2], '_') AS gid
  FROM l
), y AS (
  SELECT *, list_transform(string_split(pts[1], ';'), lambda x: trim(x, {_WS})) AS p1,
            list_transform(string_split(pts[2], ';'), lambda x: trim(x, {_WS})) AS p2
  FROM x
), r AS (
  SELECT *, CASE
    WHEN len(f) < 3 OR len(f) > 4 OR st = '' OR starts_with(st, '#') THEN 'fields'
    WHEN f[1] NOT IN ('edge', 'circle', 'grid') THEN 'type'
    WHEN f[1] = 'grid' AND NOT (len(gid) = 2 AND {_uint_sql('gid[1]', 4294967295)} AND {_uint_sql('gid[2]', 4294967295)}) THEN 'id'
    WHEN f[1] <> 'grid' AND NOT {_uint_sql('f[2]', 9223372036854775807)} THEN 'id'
    WHEN f[1] = 'edge' AND NOT (len(pts) = 2 AND len(p1) = 3 AND len(p2) = 3
        AND {_uint_sql('p1[1]', 9223372036854775807)} AND {_uint_sql('p2[1]', 9223372036854775807)}
        AND {_num_sql('p1[2]')} AND {_num_sql('p1[3]')} AND {_num_sql('p2[2]')} AND {_num_sql('p2[3]')}
        AND TRY_CAST(p1[1] AS HUGEINT) <> TRY_CAST(p2[1] AS HUGEINT)) THEN 'geometry'
    WHEN f[1] = 'circle' AND NOT (len(gp) = 3 AND {_num_sql('gp[1]')} AND {_num_sql('gp[2]')} AND {_num_sql('gp[3]')}
        AND TRY_CAST(gp[3] AS DOUBLE) >= 0) THEN 'geometry'
    WHEN f[1] = 'grid' AND NOT (len(gp) = 4 AND {_num_sql('gp[1]')} AND {_num_sql('gp[2]')} AND {_num_sql('gp[3]')}
        AND {_num_sql('gp[4]')}) THEN 'geometry'
    WHEN f[1] = 'edge' AND NOT ({_lat_sql('p1[2]')} AND {_lon_sql('p1[3]')} AND {_lat_sql('p2[2]')} AND {_lon_sql('p2[3]')}) THEN 'range'
    WHEN f[1] = 'circle' AND NOT ({_lat_sql('gp[1]')} AND {_lon_sql('gp[2]')}) THEN 'range'
    WHEN f[1] = 'grid' AND NOT ({_lat_sql('gp[1]')} AND {_lon_sql('gp[2]')} AND {_lat_sql('gp[3]')} AND {_lon_sql('gp[4]')}) THEN 'range'
  END AS reason
  FROM y
)
SELECT map_name, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""


# DuckDB statement of distinct_edges over the edge lines of both road maps.
DISTINCT_EDGES_SQL = _edge_steps_sql("map_name IN ('state_roads', 'corridor_mix')") + """
, e2 AS (
  SELECT CAST(f[2] AS BIGINT) AS edge_id, CAST(p1[2] AS DOUBLE) AS la1, CAST(p1[3] AS DOUBLE) AS lo1,
         CAST(p2[2] AS DOUBLE) AS la2, CAST(p2[3] AS DOUBLE) AS lo2
  FROM a
), o AS (
  SELECT edge_id,
         CASE WHEN la1 < la2 OR (la1 = la2 AND lo1 <= lo2) THEN la1 ELSE la2 END AS lat_a,
         CASE WHEN la1 < la2 OR (la1 = la2 AND lo1 <= lo2) THEN lo1 ELSE lo2 END AS lon_a,
         CASE WHEN la1 < la2 OR (la1 = la2 AND lo1 <= lo2) THEN la2 ELSE la1 END AS lat_b,
         CASE WHEN la1 < la2 OR (la1 = la2 AND lo1 <= lo2) THEN lo2 ELSE lo1 END AS lon_b
  FROM e2
)
SELECT lat_a, lon_a, lat_b, lon_b, count(*) AS copies, list_sort(list(DISTINCT edge_id)) AS edge_ids
FROM o GROUP BY lat_a, lon_a, lat_b, lon_b
"""
