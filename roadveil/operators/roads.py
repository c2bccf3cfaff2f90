"""Road-map jobs: road classes, vertex resolution, edge geometry and graph checks.

All jobs take the typed edges of :mod:`roadveil.sources.shapes` and are plain
DataFrame plans: joins and aggregations keyed by vertex or edge, and spatial
pair searches through the cell index of :mod:`roadveil.operators.spatial`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadveil.functions import geo
from roadveil.operators import spatial
from roadveil.operators.components import component_labels
from roadveil.session import materialize

# Known road classes (OpenStreetMap highway values) in their usual order.
ROAD_CLASSES = (
    "motorway", "trunk", "primary", "secondary", "tertiary", "unclassified", "residential",
    "service", "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link",
    "living_street", "pedestrian", "track", "bus_guideway", "raceway", "road", "footway",
    "bridleway", "steps", "path", "cycleway", "proposed", "construction", "bus_stop", "crossing",
    "elevator", "emergency_access_point", "escape", "give_way", "mini_roundabout",
    "motorway_junction", "passing_place", "rest_area", "speed_camera", "street_lamp", "services",
    "stop", "traffic_signals", "turning_circle", "user_defined",
)
# Classes that are never part of a fence.
EXCLUDED_CLASSES = ("pedestrian", "service")
# Full corridor width in metres per class; every other class is 16 m.
CLASS_WIDTH_M = {
    "user_defined": 80.0,
    "primary": 30.0,
    "primary_link": 30.0,
    "motorway": 22.0,
    "unclassified": 22.0,
    "secondary_link": 18.0,
    "secondary": 17.0,
    "residential": 17.0,
}
DEFAULT_WIDTH_M = 16.0
UNKNOWN_CLASS = "user_defined"


def _ascii_lower(c):
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def width_of(way_type):
    out = None
    for k, w in CLASS_WIDTH_M.items():
        out = F.when(way_type == k, F.lit(w)) if out is None else out.when(way_type == k, F.lit(w))
    return out.otherwise(F.lit(DEFAULT_WIDTH_M))


def attach_road_class(edges: DataFrame) -> DataFrame:
    """Normalize ``way_type_raw`` to a known class, drop excluded classes, add width.

    The class table is a fixed literal list, so the lookup is an ``isin`` over
    constants, evaluated in generated code with no join.
    """
    low = _ascii_lower(F.col("way_type_raw"))
    way_type = F.when(low.isin(*ROAD_CLASSES), low).otherwise(F.lit(UNKNOWN_CLASS))
    out = edges.withColumn("way_type", way_type).where(~F.col("way_type").isin(*EXCLUDED_CLASSES))
    return out.withColumn("width_m", width_of(F.col("way_type")))


def resolve_vertices(edges: DataFrame) -> DataFrame:
    """Fix every vertex id's position by its first definition in map order.

    Order is ``(file_name, line_no)``, v1 before v2 within a line, per map.
    One aggregation by vertex id finds the first definition with ``min_by``;
    two equi-joins bring the fixed positions back to the edges.  ``conflict1``
    / ``conflict2`` flag lines whose own coordinates differ from the fixed
    ones by more than the coordinate tolerance.
    """
    keys = ["map_name"] if "map_name" in edges.columns else []
    ends = edges.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("v1_id").alias("vid"), F.struct("file_name", "line_no", F.lit(1).alias("end")).alias("o"),
                         F.col("lat1").alias("lat"), F.col("lon1").alias("lon")),
                F.struct(F.col("v2_id").alias("vid"), F.struct("file_name", "line_no", F.lit(2).alias("end")).alias("o"),
                         F.col("lat2").alias("lat"), F.col("lon2").alias("lon")),
            )
        ).alias("e"),
    ).select(*keys, "e.*")
    fixed = ends.groupBy(*keys, "vid").agg(F.min_by(F.struct("lat", "lon"), F.col("o")).alias("pos"))
    f1 = fixed.select(*keys, F.col("vid").alias("v1_id"), F.col("pos.lat").alias("flat1"), F.col("pos.lon").alias("flon1"))
    f2 = fixed.select(*keys, F.col("vid").alias("v2_id"), F.col("pos.lat").alias("flat2"), F.col("pos.lon").alias("flon2"))
    j = edges.join(f1, keys + ["v1_id"]).join(f2, keys + ["v2_id"])
    eps = geo.COORD_EPS
    c1 = (F.abs(F.col("lat1") - F.col("flat1")) > eps) | (F.abs(F.col("lon1") - F.col("flon1")) > eps)
    c2 = (F.abs(F.col("lat2") - F.col("flat2")) > eps) | (F.abs(F.col("lon2") - F.col("flon2")) > eps)
    rest = [c for c in edges.columns if c not in ("lat1", "lon1", "lat2", "lon2")]
    return j.select(
        *rest,
        F.col("flat1").alias("lat1"),
        F.col("flon1").alias("lon1"),
        F.col("flat2").alias("lat2"),
        F.col("flon2").alias("lon2"),
        c1.alias("conflict1"),
        c2.alias("conflict2"),
    )


def edge_metrics(edges: DataFrame) -> DataFrame:
    """Length (equirectangular and haversine), bearing, midpoint and deltas per edge."""
    a = (F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    mid_lat, mid_lon = geo.midpoint(*a)
    return edges.select(
        "*",
        geo.equirect_m(*a).alias("length_m"),
        geo.haversine_m(*a).alias("haversine_m"),
        geo.bearing_deg(*a).alias("bearing_deg"),
        mid_lat.alias("mid_lat"),
        mid_lon.alias("mid_lon"),
        (F.col("lat2") - F.col("lat1")).alias("dlat_deg"),
        (F.col("lon2") - F.col("lon1")).alias("dlon_deg"),
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Incident edge lines per vertex, the junction out-degree, and edge ids.

    The edge-id list per vertex is bounded by the vertex's degree (a road
    junction), not by the data volume.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("v1_id").alias("vertex_id"), F.col("lat1").alias("lat"), F.col("lon1").alias("lon")),
                F.struct(F.col("v2_id").alias("vertex_id"), F.col("lat2").alias("lat"), F.col("lon2").alias("lon")),
            )
        ).alias("v"),
        "file_name",
        "line_no",
        "edge_id",
    ).select("v.*", "file_name", "line_no", "edge_id")
    per_line = ends.dropDuplicates(["vertex_id", "file_name", "line_no"])
    g = per_line.groupBy("vertex_id").agg(
        F.first("lat").alias("lat"),
        F.first("lon").alias("lon"),
        F.count(F.lit(1)).cast("int").alias("degree"),
        F.sort_array(F.collect_list("edge_id")).alias("edge_ids"),
    )
    return g.select(
        "vertex_id",
        "lat",
        "lon",
        "degree",
        F.when(F.col("degree") > 2, F.col("degree") - 1).otherwise(F.lit(0)).cast("int").alias("outdegree"),
        "edge_ids",
    )


#: Boxes in which edges with nearly equal ends meet, in degrees.
SNAP_DEG = 1e-9


def _boxes(c: Column) -> Column:
    """The one or two boxes that hold every coordinate equal to ``c`` within the tolerance."""
    return F.array_distinct(F.array(*(F.floor((c + side * 2 * geo.COORD_EPS) / SNAP_DEG) for side in (-1, 1))))


def _same_point(p: Column, q: Column) -> Column:
    return (F.abs(p["lat"] - q["lat"]) <= geo.COORD_EPS) & (F.abs(p["lon"] - q["lon"]) <= geo.COORD_EPS)


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Classes of equal edges: same end points in either direction, within the coordinate tolerance.

    Ends are put in order, smaller ``(lat, lon)`` first, and edges with exactly
    the same ends grouped.  What is left meets in tiny boxes around both ends,
    where nearly equal edges are linked.  Linked edges form one class, shown
    with the ends of its smallest member.
    """
    p1 = F.struct(F.col("lat1").alias("lat"), F.col("lon1").alias("lon"))
    p2 = F.struct(F.col("lat2").alias("lat"), F.col("lon2").alias("lon"))
    ends = F.struct(F.least(p1, p2).alias("a"), F.greatest(p1, p2).alias("b"))
    exact = materialize(edges.groupBy(ends.alias("edge")).agg(F.count(F.lit(1)).alias("copies"), F.collect_set("edge_id").alias("edge_ids")))
    boxed = exact.select("edge")
    for end in ("a", "b"):
        for c in ("lat", "lon"):
            boxed = boxed.withColumn(f"{c}_{end}", F.explode(_boxes(F.col(f"edge.{end}.{c}"))))
    boxed = boxed.select("edge", F.array_sort(F.array(F.struct(F.col("lat_a").alias("y"), F.col("lon_a").alias("x")), F.struct(F.col("lat_b").alias("y"), F.col("lon_b").alias("x")))).alias("boxes"))
    e, o = F.col("edge"), F.col("other")
    equal = (_same_point(e["a"], o["a"]) & _same_point(e["b"], o["b"])) | (_same_point(e["a"], o["b"]) & _same_point(e["b"], o["a"]))
    links = boxed.join(boxed.withColumnRenamed("edge", "other").hint("merge"), "boxes").where((e < o) & equal)
    labels = component_labels(links.select(e.alias("a"), o.alias("b"))).withColumnRenamed("v", "edge")
    classes = exact.join(labels.hint("merge"), "edge", "left").groupBy(F.coalesce("label", "edge").alias("edge")).agg(
        F.sum("copies").alias("copies"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("edge_ids")))).alias("edge_ids")
    )
    return classes.select(*(F.col(f"edge.{end}.{c}").alias(f"{c}_{end}") for end in ("a", "b") for c in ("lat", "lon")), "copies", "edge_ids")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected pieces of the undirected road graph, with their numbers of vertices and edges."""
    labels = component_labels(edges.select(F.col("v1_id").alias("a"), F.col("v2_id").alias("b")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    edge_counts = (
        edges.join(labels.withColumnRenamed("v", "v1_id").hint("merge"), "v1_id")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return (
        labels.join(sizes.hint("merge"), "label")
        .join(edge_counts.hint("merge"), "label", "left")
        .select(
            F.col("v").alias("vertex_id"),
            F.col("label").alias("component_id"),
            "size",
            F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges"),
        )
    )


def edge_length_by_class(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("way_type").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum("length_m").alias("length_m"),
        F.sum("haversine_m").alias("haversine_m"),
        F.first("width_m").alias("width_m"),
    )


def _row_height(cell_m: float) -> Column:
    return F.degrees(F.lit(cell_m / geo.EARTH_RADIUS_M))


def grid_rows(regions: DataFrame, cell_m: float) -> DataFrame:
    """The rows of cells that tile each region from its north-west corner.

    Rows step south by ``deg(w/R)`` while the row's north edge ``a`` is above the
    south limit; within a row the longitude step ``s`` is the longitude gained
    going ``w`` metres due east from the row's north-west corner, and its
    ``ncols`` cells exist while their west edge is below the east limit.  Cells are
    numbered through the region; the window that counts those of earlier rows runs over
    rows (one per 10 m of height), never over cells.
    """
    dlat = _row_height(cell_m)
    valid = regions.where((F.col("ne_lat") > F.col("sw_lat")) & (F.col("ne_lon") > F.col("sw_lon")))
    nrows = F.ceil((F.col("ne_lat") - F.col("sw_lat")) / dlat).cast("int") + 1
    rows = valid.select("*", F.explode(F.sequence(F.lit(0), nrows)).alias("cell_row"))
    rows = rows.withColumn("a", F.col("ne_lat") - F.col("cell_row") * dlat).where(F.col("a") > F.col("sw_lat"))
    _, east_lon = geo.destination(F.col("a"), F.col("sw_lon"), 90.0, cell_m)
    rows = rows.withColumn("s", east_lon - F.col("sw_lon"))
    est = F.ceil((F.col("ne_lon") - F.col("sw_lon")) / F.col("s")).cast("int")
    ncols = (
        est
        + F.when(_west(est) < F.col("ne_lon"), 1).otherwise(0)
        - F.when((est > 0) & (_west(est - 1) >= F.col("ne_lon")), 1).otherwise(0)
    )
    w = Window.partitionBy("file_name", "line_no").orderBy("cell_row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("ncols", ncols).withColumn("first_index", F.coalesce(F.sum("ncols").over(w), F.lit(0)))


def _west(column: Column) -> Column:
    """The west edge of the cell in ``column`` of a grid row."""
    return F.col("sw_lon") + column * F.col("s")


def build_grid(regions: DataFrame, cell_m: float = 10.0) -> DataFrame:
    """Every cell of :func:`grid_rows`, generated per row, so that large regions spread over tasks."""
    cells = grid_rows(regions, cell_m).where(F.col("ncols") > 0).select("*", F.explode(F.sequence(F.lit(0), F.col("ncols") - 1)).alias("cell_col"))
    return cells.select(
        "file_name",
        "line_no",
        F.col("cell_row").cast("int").alias("cell_row"),
        F.col("cell_col").cast("int").alias("cell_col"),
        (F.col("first_index") + F.col("cell_col")).cast("int").alias("cell_index"),
        (F.col("a") - _row_height(cell_m)).alias("sw_lat"),
        _west(F.col("cell_col")).alias("sw_lon"),
        F.col("a").alias("ne_lat"),
        (_west(F.col("cell_col")) + F.col("s")).alias("ne_lon"),
    )


def cells_of_points(points: DataFrame, regions: DataFrame, cell_m: float = 10.0) -> DataFrame:
    """``points (lat, lon, ...)`` with ``file_name, line_no, cell_index`` of each grid cell that holds them, borders included.

    Only whole regions are indexed.  The row and the column follow from the
    distance to the region's corner; their neighbours are tried too, for
    points on a border, so a point has at most four cells in a region.
    """
    dlat = _row_height(cell_m)
    widest = 2 * dlat / F.cos(F.radians(F.greatest(F.abs("sw_lat"), F.abs("ne_lat"))))
    items = regions.select(
        (F.col("sw_lat") - 2 * dlat).alias("ix_min_lat"),
        F.col("ne_lat").alias("ix_max_lat"),
        F.col("sw_lon").alias("ix_min_lon"),
        (F.col("ne_lon") + widest).alias("ix_max_lon"),
        F.struct("file_name", "line_no", "ne_lat").alias("s"),
    ).where("ix_max_lat > ix_min_lat and ix_max_lon > ix_min_lon")
    lat, lon = F.col("lat"), F.col("lon")
    near = spatial.CellIndex(items).candidates(points, lat, lon).select(*points.columns, F.explode("_cand").alias("_region"))
    north = lambda row: F.col("_region.ne_lat") - row * dlat
    around = lambda n: F.sequence(n.cast("int") - 1, n.cast("int") + 1)
    rows = F.filter(around(F.floor((F.col("_region.ne_lat") - lat) / dlat)), lambda r: (north(r) - dlat <= lat) & (lat <= north(r)))
    placed = near.select(*points.columns, "_region.file_name", "_region.line_no", F.explode(rows).alias("cell_row"))
    grid = grid_rows(regions, cell_m).select("file_name", "line_no", "cell_row", "sw_lon", "s", "ncols", "first_index")
    columns = F.filter(around(F.floor((lon - F.col("sw_lon")) / F.col("s"))), lambda c: (c >= 0) & (c < F.col("ncols")) & (_west(c) <= lon) & (lon <= _west(c) + F.col("s")))
    found = placed.join(grid, ["file_name", "line_no", "cell_row"]).select("*", F.explode(columns).alias("cell_col"))
    return found.select(*points.columns, "file_name", "line_no", (F.col("first_index") + F.col("cell_col")).cast("int").alias("cell_index"))
