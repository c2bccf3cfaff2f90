"""Cell-keyed spatial joins.

A bare spatial predicate makes Spark plan a nested-loop join.  Here every
shape is assigned to the grid cells its extent covers, every point to the one
cell it falls in, and the join is an equi-join on the cell key followed by the
exact predicate.  Results never depend on the cell size: a shape is listed in
every cell its extent touches, and a point inside a shape lies inside its
extent.

Cells are multi-resolution.  The base cell is ``base_deg`` degrees; a shape
whose extent is wider than a few base cells is indexed at a coarser level
(cell size ``base_deg * 2**level``) so that no shape expands into more than
about 25 cells, however large.  A point is looked up once per level that
occurs in the index (usually one or two), so huge circles cannot blow up the
index and small shapes keep tight cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_CELL_DEG = 0.01
MAX_LEVEL = 16
# Items that a cell may hold, seen from an item in it, before smaller cells are used.
CROWD = 64
# Upper bound of shape entries for a broadcast index, about 150 bytes each.
BROADCAST_MAX_ENTRIES = 400_000


def level_for_extent(min_lat: Column, max_lat: Column, min_lon: Column, max_lon: Column, base_deg: float) -> Column:
    """Smallest level whose cells cover the extent with at most ~3 cells per axis."""
    span = F.greatest(max_lat - min_lat, max_lon - min_lon)
    raw = F.ceil(F.log2(F.greatest(span / (3.0 * base_deg), F.lit(1.0))))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(MAX_LEVEL)).cast("int")


def cell_size(level: Column, base_deg: float) -> Column:
    return F.lit(base_deg) * F.pow(F.lit(2.0), level)


def explode_cells(shapes: DataFrame, base_deg: float = BASE_CELL_DEG) -> DataFrame:
    """One row per (shape, covering cell): adds ``level``, ``cy``, ``cx``.

    ``shapes`` needs ``ix_min_lat, ix_max_lat, ix_min_lon, ix_max_lon``: the
    index extent, which must contain every point the shape contains.
    """
    lvl = level_for_extent(F.col("ix_min_lat"), F.col("ix_max_lat"), F.col("ix_min_lon"), F.col("ix_max_lon"), base_deg)
    s = shapes.withColumn("level", lvl).withColumn("_cs", cell_size(F.col("level"), base_deg))
    y0 = F.floor(F.col("ix_min_lat") / F.col("_cs"))
    y1 = F.floor(F.col("ix_max_lat") / F.col("_cs"))
    x0 = F.floor(F.col("ix_min_lon") / F.col("_cs"))
    x1 = F.floor(F.col("ix_max_lon") / F.col("_cs"))
    s = s.withColumn("cy", F.explode(F.sequence(y0, y1))).withColumn("cx", F.explode(F.sequence(x0, x1)))
    return s.drop("_cs")


def point_cell(lat: Column, lon: Column, level: int, base_deg: float) -> tuple[Column, Column]:
    size = base_deg * (2.0**level)
    return F.floor(lat / F.lit(size)), F.floor(lon / F.lit(size))


def broadcast_if_bounded(index: DataFrame, entries: int, limit: int = BROADCAST_MAX_ENTRIES) -> DataFrame:
    """Broadcast the index only when its counted size is under the limit.

    Above it the join stays a shuffle join on the cell key, where adaptive
    execution splits skewed cells.
    """
    return F.broadcast(index) if entries <= limit else index


def extent_of_points(corners: Column) -> list[Column]:
    lats = F.transform(corners, lambda p: p["lat"])
    lons = F.transform(corners, lambda p: p["lon"])
    return [F.array_min(lats), F.array_max(lats), F.array_min(lons), F.array_max(lons)]


def circle_index_extent(lat: Column, lon: Column, radius_m: Column, earth_r: float) -> list[Column]:
    """Extent holding every point within an equirectangular radius of a centre.

    Latitude reach is ``r/R``; the longitude reach uses the smallest cosine of
    the mean latitude over that band, and covers all longitudes when the band
    reaches a pole.
    """
    dlat = F.degrees(radius_m / earth_r)
    mean_abs = F.least(F.abs(lat) + dlat / 2.0, F.lit(90.0))
    cmin = F.cos(F.radians(mean_abs))
    dlon = F.when(cmin > 1e-9, F.degrees(radius_m / earth_r) / cmin)
    pad = 1e-9
    return [
        F.greatest(lat - dlat - pad, F.lit(-90.0)),
        F.least(lat + dlat + pad, F.lit(90.0)),
        F.coalesce(F.greatest(lon - dlon - pad, F.lit(-180.0)), F.lit(-180.0)),
        F.coalesce(F.least(lon + dlon + pad, F.lit(180.0)), F.lit(180.0)),
    ]


def fitting_cell(items: DataFrame, most: int = CROWD) -> float:
    """The base cell for ``items``: :data:`BASE_CELL_DEG`, halved while cells hold over ``most`` items and are wider than the typical one."""
    found = explode_cells(items).groupBy("level", "cy", "cx").agg(F.count(F.lit(1)).cast("double").alias("n"))
    crowd = found.agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd")).first()["crowd"]
    if crowd is None or crowd <= most:
        return BASE_CELL_DEG
    span = F.greatest(F.col("ix_max_lat") - F.col("ix_min_lat"), F.col("ix_max_lon") - F.col("ix_min_lon"))
    typical = items.agg(F.percentile_approx(span, 0.5).alias("span")).first()["span"]
    halvings = min(math.ceil(math.log2(crowd / most) / 2), math.floor(math.log2(BASE_CELL_DEG / max(typical, 1e-6))))
    return BASE_CELL_DEG / 2 ** max(halvings, 0)


def bounded_cell(items: DataFrame, most: int, limit: int) -> float:
    """:func:`fitting_cell`, but no finer than an index of ``limit`` entries allows, if any cell keeps to that."""
    base = fitting_cell(items, most)
    sizes = [base * 2**n for n in range(round(math.log2(BASE_CELL_DEG / base)) + 1)]
    if len(sizes) == 1:
        return base
    extent = [F.col(f"ix_{side}") for side in ("min_lat", "max_lat", "min_lon", "max_lon")]

    def entries(size: float) -> Column:
        cell = cell_size(level_for_extent(*extent, size), size)
        across = lambda low, high: F.floor(high / cell) - F.floor(low / cell) + 1
        return F.sum(across(*extent[:2]) * across(*extent[2:]))

    counts = items.agg(*(entries(size).alias(f"n{i}") for i, size in enumerate(sizes))).first()
    return next((size for size, n in zip(sizes, counts, strict=True) if n <= limit), base)


class CellIndex:
    """Items (structs) indexed by the cells their extents cover.

    ``items`` needs ``ix_min_lat, ix_max_lat, ix_min_lon, ix_max_lon`` and a
    struct column ``s`` carrying what the predicate needs.  The index is
    built from map data (bounded by the road network, not by the message
    volume); one job counts its entries and lists its levels, and the count
    decides broadcasting.  An index that is small enough for that is cached.
    """

    def __init__(self, items: DataFrame, base_deg: float = BASE_CELL_DEG, limit: int = BROADCAST_MAX_ENTRIES):
        cells = explode_cells(items, base_deg).select("level", "cy", "cx", "s")
        stats = cells.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("level")).alias("levels")).first()
        self.base_deg = base_deg
        self.limit = limit
        self.entries = stats["n"]
        self.levels = list(stats["levels"])
        keep = lambda df: df.cache() if self.entries <= limit else df
        self.cells = keep(cells)
        self.grouped = keep(self.cells.groupBy("level", "cy", "cx").agg(F.collect_list("s").alias("items")))

    def look_up(self, df: DataFrame, lat: Column, lon: Column, pick: Callable[[Column], Column], when: Column | None = None, out: str = "_cand") -> tuple[DataFrame, list[Column]]:
        """Add a column for each level: ``pick`` of the items in the cell that the point falls in, NULL without such a cell.

        ``pick`` comes right after the join, so that rows do not take whole
        cells into the next one.  Rows with a null point, or ``when`` false,
        have no join work.
        """
        ok = lat.isNotNull() & lon.isNotNull()
        if when is not None:
            ok = ok & F.coalesce(when, F.lit(False))
        picked = []
        for lv in self.levels:
            cy, cx = point_cell(lat, lon, lv, self.base_deg)
            ky, kx, ks = f"_cy{lv}{out}", f"_cx{lv}{out}", f"_cs{lv}{out}"
            cols = list(df.columns)
            df = df.withColumn(ky, F.when(ok, cy)).withColumn(kx, F.when(ok, cx))
            idx = self.grouped.where(F.col("level") == lv).select(
                F.col("cy").alias(ky), F.col("cx").alias(kx), F.col("items").alias(ks)
            )
            df = df.join(broadcast_if_bounded(idx, self.entries, self.limit), [ky, kx], "left").select(*cols, pick(F.col(ks)).alias(ks))
            picked.append(F.col(ks))
        return df, picked

    def candidates(self, df: DataFrame, lat: Column, lon: Column, when: Column | None = None, out: str = "_cand", pick: Callable[[Column], Column] = lambda items: items) -> DataFrame:
        """Add ``out``: what the array function ``pick`` leaves of the items of every cell that the point falls in.

        Each item sits at exactly one level, so the array holds no duplicate.
        Rows without such a cell get an empty array.
        """
        cols = list(df.columns)
        df, picked = self.look_up(df, lat, lon, pick, when, out)
        none = pick(F.array().cast(self.grouped.schema["items"].dataType))
        arrays = [F.coalesce(x, none) for x in picked] or [none]
        return df.select(*cols, (F.concat(*arrays) if len(arrays) > 1 else arrays[0]).alias(out))


def extent_pairs(index: CellIndex, queries: DataFrame) -> DataFrame:
    """Candidate (query, item) pairs whose extents share a cell.

    ``queries`` has ``ix_*`` extents and a struct ``a``; the output has ``a``,
    the item ``s`` and the pair keys ``_ka``/``_kb``.  A pair can be found in
    several cells, so callers apply their exact predicate and then drop
    duplicate keys.  Each query expands only over the levels present in the
    index.
    """
    parts = []
    for lv in index.levels:
        size = index.base_deg * (2.0**lv)
        q = queries.select(
            "a",
            F.explode(F.sequence(F.floor(F.col("ix_min_lat") / size), F.floor(F.col("ix_max_lat") / size))).alias("cy"),
            F.floor(F.col("ix_min_lon") / size).alias("x0"),
            F.floor(F.col("ix_max_lon") / size).alias("x1"),
        ).select("a", "cy", F.explode(F.sequence("x0", "x1")).alias("cx"))
        cells = index.cells.where(F.col("level") == lv).select("cy", "cx", "s")
        parts.append(q.join(broadcast_if_bounded(cells, index.entries, index.limit), ["cy", "cx"]).select("a", "s"))
    if not parts:
        return queries.select("a").withColumn("s", F.lit(None)).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("_ka", F.col("a")).withColumn("_kb", F.col("s"))
