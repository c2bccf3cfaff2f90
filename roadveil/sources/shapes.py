"""Shape-file road maps: parsing, validation with reject reasons, and writing.

A map is a set of text files.  Each file starts with the header
``type,id,geography,attributes``; every other line is one shape::

    edge,ID,UID;LAT;LON:UID;LAT;LON,way_type=T:way_id=N
    circle,ID,LAT:LON:RADIUS_M
    grid,ROW_COL,SWLAT:SWLON:NELAT:NELON

Lines arrive as rows ``(map_name, file_name, line_no, line)`` so that line
order is explicit.  Parsing is one projection over all lines: every line gets
a shape type, its typed fields and either NULL or the first reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.operators.ordering import with_line_numbers

HEADER = "type,id,geography,attributes"
# Characters trimmed around every field and part.
_TRIM = " \t\r\n"
# Coordinate ranges accepted for shapes, in degrees.
LAT_MIN, LAT_MAX = -84.0, 80.0
LON_MIN, LON_MAX = -180.0, 180.0
ID_MAX = 2**63 - 1
GRID_INDEX_MAX = 4294967295

_INT_RE = r"^[0-9]+$"
_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _trim(c: Column) -> Column:
    return F.trim(c, F.lit(_TRIM))


def _uint(c: Column, max_value: int = ID_MAX) -> Column:
    """Decimal integer 0..max_value as BIGINT, else NULL."""
    v = F.when(c.rlike(_INT_RE), c.try_cast("decimal(38,0)"))
    return F.when(v <= F.lit(max_value), v.cast("bigint"))


def _num(c: Column) -> Column:
    """Decimal number as DOUBLE, else NULL."""
    return F.when(c.rlike(_NUM_RE), c.try_cast("double"))


def _lat_ok(c: Column) -> Column:
    return c.between(LAT_MIN, LAT_MAX)


def _lon_ok(c: Column) -> Column:
    return (c > LON_MIN) & (c < LON_MAX)


def parse_shape_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-header line into typed fields plus a reject reason.

    Output columns: the input columns, ``shape_type`` (edge, circle, grid or
    NULL), typed fields of each kind, and ``reason`` (NULL for a valid shape;
    otherwise ``fields``, ``type``, ``id``, ``geometry`` or ``range``).
    """
    # Staged projections: every split array is computed once as a column
    # (interpreted higher-order functions get no common-subexpression reuse).
    body = lines.where(F.col("line_no") != 1)
    c = F.col
    body = body.select("*", F.transform(F.split(c("line"), ",", -1), _trim).alias("_f"), _trim(c("line")).alias("_stripped"))
    body = body.select(
        "*",
        F.size(c("_f")).alias("_n"),
        c("_f")[0].alias("_typ"),
        F.get(c("_f"), 1).alias("_sid"),
        F.get(c("_f"), 2).alias("_geo"),
        F.get(c("_f"), 3).alias("_attrs"),
    )
    body = body.select(
        "*",
        F.split(c("_geo"), ":", -1).alias("_pts"),
        F.transform(F.split(c("_geo"), ":", -1), _trim).alias("_gp"),
        F.split(c("_sid"), "_", -1).alias("_gid"),
    )
    body = body.select(
        "*",
        F.transform(F.split(F.get(c("_pts"), 0), ";", -1), _trim).alias("_p1"),
        F.transform(F.split(F.get(c("_pts"), 1), ";", -1), _trim).alias("_p2"),
    )
    # Every number is read once, before the checks and the output that use it.
    p1, p2, gp, gid = c("_p1"), c("_p2"), c("_gp"), c("_gid")
    cell_id = lambda i: F.when(F.size(gid) == 2, _uint(F.get(gid, i), GRID_INDEX_MAX))
    numbers = {
        "shape_num": _uint(c("_sid")),
        "v1_id": _uint(F.get(p1, 0)), "lat1": _num(F.get(p1, 1)), "lon1": _num(F.get(p1, 2)),
        "v2_id": _uint(F.get(p2, 0)), "lat2": _num(F.get(p2, 1)), "lon2": _num(F.get(p2, 2)),
        "grid_row": cell_id(0), "grid_col": cell_id(1),
        **{f"part{i}": _num(F.get(gp, i)) for i in range(4)},
    }
    pairs = F.transform(
        F.split(c("_attrs"), ":", -1),
        lambda p: F.struct(
            _trim(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, _trim(F.regexp_extract(p, "^[^=]*=(.*)$", 1))).alias("v"),
        ),
    )
    pairs = F.filter(pairs, lambda e: (F.length(e["k"]) > 0) & (F.length(e["v"]) > 0))
    body = body.select("*", *(x.alias(f"_{name}") for name, x in numbers.items()), pairs.alias("_pairs"))
    v1_id, lat1, lon1, v2_id, lat2, lon2, g_row, g_col, shape_id = (
        c(f"_{name}") for name in ("v1_id", "lat1", "lon1", "v2_id", "lat2", "lon2", "grid_row", "grid_col", "shape_num")
    )
    n, typ, stripped = c("_n"), c("_typ"), c("_stripped")
    bad_fields = (n < 3) | (n > 4) | (stripped == "") | stripped.startswith("#")

    # Edge geography: exactly two points "uid;lat;lon".
    edge_geom_ok = (
        (F.size(c("_pts")) == 2)
        & (F.size(p1) == 3)
        & (F.size(p2) == 3)
        & v1_id.isNotNull()
        & v2_id.isNotNull()
        & lat1.isNotNull()
        & lon1.isNotNull()
        & lat2.isNotNull()
        & lon2.isNotNull()
        & (v1_id != v2_id)
    )
    edge_range_ok = _lat_ok(lat1) & _lon_ok(lon1) & _lat_ok(lat2) & _lon_ok(lon2)

    # Circle geography: lat:lon:radius.  Grid geography: swlat:swlon:nelat:nelon.
    g = [c(f"_part{i}") for i in range(4)]
    c_lat, c_lon, c_r = g[:3]
    circle_geom_ok = (F.size(gp) == 3) & c_lat.isNotNull() & c_lon.isNotNull() & c_r.isNotNull() & (c_r >= 0)
    circle_range_ok = _lat_ok(c_lat) & _lon_ok(c_lon)
    grid_geom_ok = (F.size(gp) == 4) & g[0].isNotNull() & g[1].isNotNull() & g[2].isNotNull() & g[3].isNotNull()
    grid_range_ok = _lat_ok(g[0]) & _lon_ok(g[1]) & _lat_ok(g[2]) & _lon_ok(g[3])

    reason = (
        F.when(bad_fields, "fields")
        .when(~typ.isin("edge", "circle", "grid"), "type")
        .when((typ == "grid") & (g_row.isNull() | g_col.isNull()), "id")
        .when((typ != "grid") & shape_id.isNull(), "id")
        .when((typ == "edge") & ~edge_geom_ok, "geometry")
        .when((typ == "circle") & ~circle_geom_ok, "geometry")
        .when((typ == "grid") & ~grid_geom_ok, "geometry")
        .when((typ == "edge") & ~edge_range_ok, "range")
        .when((typ == "circle") & ~circle_range_ok, "range")
        .when((typ == "grid") & ~grid_range_ok, "range")
    )

    # Attributes: split on ':', each pair at its first '='; trimmed; empty
    # keys or values dropped; a repeated key keeps its last value.
    keys = F.transform("_pairs", lambda e: e["k"])
    last_only = F.filter("_pairs", lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["k"]))
    once = F.when(F.size(F.array_distinct(keys)) == F.size(keys), c("_pairs")).otherwise(last_only)
    attributes = F.when(c("_attrs").isNotNull(), F.map_from_entries(once)).otherwise(F.create_map().cast("map<string,string>"))
    body = body.select("*", attributes.alias("_attributes"))
    way_id_raw = c("_attributes")["way_id"]

    internal = [x for x in body.columns if x.startswith("_")]
    return body.select(
        *[x for x in body.columns if x not in internal],
        F.when(typ.isin("edge", "circle", "grid") & ~bad_fields, typ).alias("shape_type"),
        reason.alias("reason"),
        shape_id.alias("shape_num"),
        v1_id.alias("v1_id"),
        lat1.alias("lat1"),
        lon1.alias("lon1"),
        v2_id.alias("v2_id"),
        lat2.alias("lat2"),
        lon2.alias("lon2"),
        c("_attributes").alias("attributes"),
        c("_attributes")["way_type"].alias("way_type_raw"),
        F.when(way_id_raw.rlike(r"^[+-]?[0-9]+$"), way_id_raw.try_cast("bigint")).alias("way_id"),
        c_lat.alias("c_lat"),
        c_lon.alias("c_lon"),
        c_r.alias("radius_m"),
        g_row.alias("grid_row"),
        g_col.alias("grid_col"),
        g[0].alias("sw_lat"),
        g[1].alias("sw_lon"),
        g[2].alias("ne_lat"),
        g[3].alias("ne_lon"),
    )


def load_edges(parsed: DataFrame) -> DataFrame:
    """Valid edge lines with their own coordinates and attributes."""
    return parsed.where((F.col("shape_type") == "edge") & F.col("reason").isNull()).select(
        *[c for c in ("map_name",) if c in parsed.columns],
        "file_name",
        "line_no",
        F.col("shape_num").alias("edge_id"),
        "v1_id",
        "lat1",
        "lon1",
        "v2_id",
        "lat2",
        "lon2",
        "way_type_raw",
        "way_id",
        "attributes",
    )


def load_circles(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("shape_type") == "circle") & F.col("reason").isNull()).select(
        *[c for c in ("map_name",) if c in parsed.columns],
        "file_name",
        "line_no",
        F.col("shape_num").alias("circle_id"),
        F.col("c_lat").alias("lat"),
        F.col("c_lon").alias("lon"),
        "radius_m",
    )


def load_grids(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("shape_type") == "grid") & F.col("reason").isNull()).select(
        *[c for c in ("map_name",) if c in parsed.columns],
        "file_name",
        "line_no",
        "grid_row",
        "grid_col",
        "sw_lat",
        "sw_lon",
        "ne_lat",
        "ne_lon",
    )


def shape_rejects(parsed: DataFrame) -> DataFrame:
    """Every non-header line that is not a valid shape, with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select("map_name", "file_name", "line_no", "line", "reason")


def read_shape_files(spark: SparkSession, path: str, map_name: str | None = None) -> DataFrame:
    """Read shape files into ``(map_name, file_name, line_no, line)`` rows.

    Each file is read whole so that line numbers are exact; shape files are
    map tiles, small next to the message data, and tiles parallelize across
    files.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    lines = raw.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)).alias("pos", "line"),
    )
    return lines.select(
        F.lit(map_name).cast("string").alias("map_name"),
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def format_significant(c: Column, digits: int = 16) -> Column:
    """Plain decimal text of a double rounded to ``digits`` significant digits, without exponent or trailing zeros.

    The value is rounded in scientific form; then the point moves by its
    exponent, whatever its size.
    """
    sci = F.format_string(f"%.{digits - 1}e", F.abs(c))
    figures, exponent = F.replace(F.substring_index(sci, "e", 1), F.lit("."), F.lit("")), F.substring_index(sci, "e", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), figures)
    whole = F.rpad(F.substring(figures, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    large = F.concat(whole, F.lit("."), F.substring(figures, exponent + 2, F.lit(digits)))
    plain = F.regexp_replace(F.when(exponent < 0, small).otherwise(large), r"\.?0*$", "")
    return F.when(c == 0, F.lit("0")).when(c.isNotNull(), F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.coalesce(plain, sci)))


def shape_file_lines(edges: DataFrame, circles: DataFrame, grids: DataFrame) -> DataFrame:
    """Lines of one shape file: header, then circles, edges and cells.

    ``edges`` need ``edge_id, v1_id, lat1, lon1, v2_id, lat2, lon2, way_type,
    way_id``; every group keeps its ``(file_name, line_no)`` order.  Numbers
    carry 16 significant digits.  The result has ``line_no`` from 1 and
    ``line``; line numbers come from one global ordering, which for a map
    (a bounded set of tiles) is a single small sort.
    """
    def n(name: str) -> Column:
        return format_significant(F.col(name), 16)

    circle_lines = circles.select(
        F.lit(1).alias("grp"),
        "file_name",
        "line_no",
        F.concat_ws(",", F.lit("circle"), F.col("circle_id").cast("string"), F.concat_ws(":", n("lat"), n("lon"), n("radius_m"))).alias("line"),
    )
    attrs = F.concat(
        F.lit("way_type="),
        F.col("way_type"),
        F.when(F.col("way_id").isNotNull(), F.concat(F.lit(":way_id="), F.col("way_id").cast("string"))).otherwise(F.lit("")),
    )
    edge_lines = edges.select(
        F.lit(2).alias("grp"),
        "file_name",
        "line_no",
        F.concat_ws(
            ",",
            F.lit("edge"),
            F.col("edge_id").cast("string"),
            F.concat(
                F.col("v1_id").cast("string"), F.lit(";"), n("lat1"), F.lit(";"), n("lon1"), F.lit(":"),
                F.col("v2_id").cast("string"), F.lit(";"), n("lat2"), F.lit(";"), n("lon2"),
            ),
            attrs,
        ).alias("line"),
    )
    grid_lines = grids.select(
        F.lit(3).alias("grp"),
        "file_name",
        "line_no",
        F.concat_ws(
            ",",
            F.lit("grid"),
            F.concat(F.col("grid_row").cast("string"), F.lit("_"), F.col("grid_col").cast("string")),
            F.concat_ws(":", n("sw_lat"), n("sw_lon"), n("ne_lat"), n("ne_lon")),
        ).alias("line"),
    )
    spark = edges.sparkSession
    header = spark.createDataFrame([(0, "", 0, HEADER)], "grp int, file_name string, line_no bigint, line string")
    allp = header.unionByName(circle_lines).unionByName(edge_lines).unionByName(grid_lines)
    numbered = with_line_numbers(allp, ["grp", "file_name", "line_no"], "out_line")
    return numbered.select(F.col("out_line").alias("line_no"), "line")
