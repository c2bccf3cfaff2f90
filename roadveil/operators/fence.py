"""The geofence: road corridors, circles and cells, and the joins against it.

:func:`build_fence` turns a map's parsed shape lines into one table of fence
shapes with their corners and extents.  :class:`Fence` wraps that table with
its cell index and answers the questions the filter asks:

* :meth:`Fence.flag`    - one boolean per input row (in region and in any shape);
  overlapping shapes never duplicate a row, because each cell holds an array
  of its shapes and the test is ``exists`` over it;
* :meth:`Fence.matches` - one row per (point row, containing shape).

Both are left/inner equi-joins on a cell key followed by the exact predicate.
The index is broadcast only after its entries have been counted and found
under :data:`roadveil.operators.spatial.BROADCAST_MAX_ENTRIES`; otherwise the
join stays a shuffle join that adaptive execution can split on skewed cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadveil.functions import geo
from roadveil.operators import roads, spatial
from roadveil.operators.messages import keep_where
from roadveil.sources import shapes as shp

FENCE_COLUMNS = [
    "shape_type",
    "shape_id",
    "way_type",
    "width_m",
    "radius_m",
    "corners",
    "min_lat",
    "max_lat",
    "min_lon",
    "max_lon",
]


def _keys(loaded: DataFrame) -> list[str]:
    """Where a shape comes from, as far as it is known."""
    return [c for c in ("map_name", "file_name", "line_no", "extension_m") if c in loaded.columns]


def corridors(resolved_edges: DataFrame, extension_m: float | None = None) -> DataFrame:
    """Corridor shapes of resolved, classed edges; without ``extension_m``, each edge has a column of that name."""
    extension = F.col("extension_m") if extension_m is None else F.lit(float(extension_m))
    corners = geo.corridor_corners(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"), F.col("width_m"), extension)
    return resolved_edges.select(
        *_keys(resolved_edges),
        F.lit("corridor").alias("shape_type"),
        F.col("edge_id").cast("string").alias("shape_id"),
        "way_type",
        F.col("width_m").cast("double").alias("width_m"),
        F.lit(None).cast("double").alias("radius_m"),
        corners.alias("corners"),
        F.lit(None).cast("double").alias("center_lat"),
        F.lit(None).cast("double").alias("center_lon"),
    )


def circles(loaded: DataFrame) -> DataFrame:
    return loaded.select(
        *_keys(loaded),
        F.lit("circle").alias("shape_type"),
        F.col("circle_id").cast("string").alias("shape_id"),
        F.lit(None).cast("string").alias("way_type"),
        F.lit(None).cast("double").alias("width_m"),
        F.col("radius_m"),
        geo.circle_cardinals(F.col("lat"), F.col("lon"), F.col("radius_m")).alias("corners"),
        F.col("lat").alias("center_lat"),
        F.col("lon").alias("center_lon"),
    )


def cells(loaded: DataFrame) -> DataFrame:
    return loaded.select(
        *_keys(loaded),
        F.lit("cell").alias("shape_type"),
        F.concat(F.col("grid_row").cast("string"), F.lit("_"), F.col("grid_col").cast("string")).alias("shape_id"),
        F.lit(None).cast("string").alias("way_type"),
        F.lit(None).cast("double").alias("width_m"),
        F.lit(None).cast("double").alias("radius_m"),
        geo.box_corners(F.col("sw_lat"), F.col("sw_lon"), F.col("ne_lat"), F.col("ne_lon")).alias("corners"),
        F.lit(None).cast("double").alias("center_lat"),
        F.lit(None).cast("double").alias("center_lon"),
    )


def build_fence(parsed: DataFrame, extension_m: float) -> DataFrame:
    """All fence shapes of parsed shape lines (one or many maps, keyed by map_name).

    Edges are classed (excluded classes dropped) and their end points fixed by
    first definition before corridors are built; circles and cells come
    straight from their loaders.  Adds the extent columns and the index
    extent ``ix_*`` used by the cell join.
    """
    return _joined_shapes(*_loaded(parsed), extension_m)


def build_fences(parsed: DataFrame, extensions: tuple[float, ...]) -> DataFrame:
    """The shapes of :func:`build_fence` for several extensions, which column ``extension_m`` tells apart."""
    each = F.explode(F.array(*(F.lit(float(e)) for e in extensions))).alias("extension_m")
    return _joined_shapes(*(loaded.select("*", each) for loaded in _loaded(parsed)))


def _loaded(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    edges = roads.resolve_vertices(roads.attach_road_class(shp.load_edges(parsed)))
    return edges, shp.load_circles(parsed), shp.load_grids(parsed)


def _joined_shapes(edges: DataFrame, loaded_circles: DataFrame, loaded_cells: DataFrame, extension_m: float | None = None) -> DataFrame:
    return with_extents(corridors(edges, extension_m).unionByName(circles(loaded_circles)).unionByName(cells(loaded_cells)))


def with_extents(allshapes: DataFrame) -> DataFrame:
    """Add the extents of the corners and of all points inside."""
    mn_lat, mx_lat, mn_lon, mx_lon = spatial.extent_of_points(F.col("corners"))
    out = allshapes.select("*", mn_lat.alias("min_lat"), mx_lat.alias("max_lat"), mn_lon.alias("min_lon"), mx_lon.alias("max_lon"))
    c_ext = spatial.circle_index_extent(F.col("center_lat"), F.col("center_lon"), F.col("radius_m"), geo.EARTH_RADIUS_M)
    is_circle = F.col("shape_type") == "circle"
    return out.select(
        "*",
        F.when(is_circle, F.least(c_ext[0], F.col("min_lat"))).otherwise(F.col("min_lat")).alias("ix_min_lat"),
        F.when(is_circle, F.greatest(c_ext[1], F.col("max_lat"))).otherwise(F.col("max_lat")).alias("ix_max_lat"),
        F.when(is_circle, F.least(c_ext[2], F.col("min_lon"))).otherwise(F.col("min_lon")).alias("ix_min_lon"),
        F.when(is_circle, F.greatest(c_ext[3], F.col("max_lon"))).otherwise(F.col("max_lon")).alias("ix_max_lon"),
    )


def shape_struct(*keep: str) -> Column:
    """What the predicate needs of a shape, and the columns to ``keep`` with it."""
    return F.struct(
        F.col("shape_type").alias("t"),
        F.col("shape_id").alias("id"),
        F.col("way_type").alias("way_type"),
        F.col("corners").alias("corners"),
        F.col("center_lat").alias("clat"),
        F.col("center_lon").alias("clon"),
        F.col("radius_m").alias("r"),
        *keep,
    )


def contains(s: Column, lat: Column, lon: Column) -> Column:
    """Exact point-in-shape test for a shape struct from :func:`shape_struct`."""
    c = s["corners"]
    in_cell = (c[0]["lat"] <= lat) & (lat <= c[2]["lat"]) & (c[0]["lon"] <= lon) & (lon <= c[2]["lon"])
    return (
        F.when(s["t"] == "corridor", geo.in_quad(lat, lon, c))
        .when(s["t"] == "circle", geo.equirect_m(lat, lon, s["clat"], s["clon"]) <= s["r"])
        .when(s["t"] == "cell", in_cell)
        .otherwise(F.lit(False))
    )


def in_region(lat: Column, lon: Column, region: tuple[float, float, float, float] | None) -> Column:
    ok = lat.isNotNull() & lon.isNotNull()
    if region is None:
        return ok
    sw_lat, sw_lon, ne_lat, ne_lon = region
    return ok & lat.between(sw_lat, ne_lat) & lon.between(sw_lon, ne_lon)


#: Cells of about 100 m, the length of a short road edge, in which :func:`inside_any` brings points and shapes together.
FINE_CELL_DEG = 0.001


def inside_any(points: DataFrame, shapes: DataFrame, *tags: str) -> DataFrame:
    """The distinct ``(lat, lon, *tags)`` of points that lie in at least one shape; ``tags`` are columns of ``shapes``.

    Both sides are shuffled by cell as single rows.  So no task holds a whole
    cell of a dense map, and no part of a map is cached or broadcast.  Each
    point is looked up at every level, which is cheaper than to build the
    shapes twice just to list theirs.
    """
    test = F.struct(F.col("shape_type").alias("t"), "corners", F.col("center_lat").alias("clat"), F.col("center_lon").alias("clon"), F.col("radius_m").alias("r"))
    extent = [f"ix_{side}" for side in ("min_lat", "max_lat", "min_lon", "max_lon")]
    cells = spatial.explode_cells(shapes.select(*extent, *tags, test.alias("s")), FINE_CELL_DEG).drop(*extent)
    places = points.select("lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL").distinct()
    places = places.select("*", F.explode(F.sequence(F.lit(0), F.lit(spatial.MAX_LEVEL))).alias("level"))
    size = spatial.cell_size(F.col("level"), FINE_CELL_DEG)
    places = places.select("*", F.floor(F.col("lat") / size).alias("cy"), F.floor(F.col("lon") / size).alias("cx"))
    met = cells.join(places, ["level", "cy", "cx"]).where(contains(F.col("s"), F.col("lat"), F.col("lon")))
    return met.select("lat", "lon", *tags).distinct()


def touching(shapes: DataFrame, region: tuple[float, float, float, float] | None) -> DataFrame:
    """The shapes that may hold a point of the region."""
    if region is None:
        return shapes
    sw_lat, sw_lon, ne_lat, ne_lon = region
    return keep_where(shapes, (F.col("ix_max_lat") >= sw_lat) & (F.col("ix_min_lat") <= ne_lat) & (F.col("ix_max_lon") >= sw_lon) & (F.col("ix_min_lon") <= ne_lon))


#: Shapes that a message is compared with, about, before the index takes smaller cells.
NEAR_SHAPES = 16


class Fence:
    """A fence table with its cell index, both cached for reuse.

    Without ``base_deg``, the cells fit how close the shapes lie together, so
    that a message meets few shapes in a dense map too.

    The fence derives from a map (a small, bounded input), so a lost cached
    block is cheap to recompute from its short lineage.
    """

    def __init__(self, shapes: DataFrame, base_deg: float | None = None, keep: tuple[str, ...] = (), limit: int = spatial.BROADCAST_MAX_ENTRIES):
        self.shapes = shapes.cache()
        base_deg = base_deg or spatial.bounded_cell(self.shapes, NEAR_SHAPES, limit)
        self.index = spatial.CellIndex(self.shapes.select("*", shape_struct(*keep).alias("s")), base_deg, limit)

    @property
    def levels(self) -> list[int]:
        return self.index.levels

    @property
    def entries(self) -> int:
        return self.index.entries

    @classmethod
    def from_shapes(cls, shapes: DataFrame, base_deg: float | None = None) -> "Fence":
        return cls(shapes, base_deg)

    def table(self) -> DataFrame:
        """The fence as a table with the public columns."""
        return self.shapes.select(*FENCE_COLUMNS)

    def containing(
        self,
        df: DataFrame,
        lat: str = "lat",
        lon: str = "lon",
        when: Column | None = None,
        shape_type: str | None = None,
        out: str = "_shapes",
    ) -> DataFrame:
        """Add ``out``: the shapes (of one type, optionally) containing the point."""
        la, lo = F.col(lat), F.col(lon)

        def keep(s):
            c = contains(s, la, lo)
            return c if shape_type is None else (s["t"] == shape_type) & c

        return self.index.candidates(df, la, lo, when, out, lambda items: F.filter(items, keep))

    def flag(
        self,
        df: DataFrame,
        region: tuple[float, float, float, float] | None,
        lat: str = "lat",
        lon: str = "lon",
        when: Column | None = None,
        out: str = "in_fence",
    ) -> DataFrame:
        """Add ``out``: the point is in the region and inside at least one shape.

        Rows with ``when`` false (or a null/out-of-region point) get no cell
        key and skip the join work; their flag is false.  Overlapping shapes
        never duplicate a row.
        """
        la, lo = F.col(lat), F.col(lon)
        ok = in_region(la, lo, region)
        if when is not None:
            ok = ok & F.coalesce(when, F.lit(False))
        cols = list(df.columns)
        df, hits = self.index.look_up(df, la, lo, lambda items: F.exists(items, lambda s: contains(s, la, lo)), ok)
        hit = F.lit(False)
        for h in hits:
            hit = hit | F.coalesce(h, F.lit(False))
        return df.select(*cols, (ok & hit).alias(out))

    def matches(self, points: DataFrame, lat: str = "lat", lon: str = "lon", shape_type: str | None = None) -> DataFrame:
        """One row per (point row, containing shape), with the shape struct ``s``."""
        inside = self.containing(points, lat, lon, shape_type=shape_type, out="_shapes")
        return inside.select(*points.columns, F.explode(F.col("_shapes")).alias("s"))


def fence_for_map(parsed_all: DataFrame, map_name: str, extension_m: float, base_deg: float | None = None) -> Fence:
    """The fence of one named map."""
    parsed = parsed_all.where(F.col("map_name") == map_name)
    return Fence.from_shapes(build_fence(parsed, extension_m), base_deg)
