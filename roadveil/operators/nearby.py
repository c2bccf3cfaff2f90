"""Distances from points to road edges through a cell index.

Edges are indexed with their extent padded by the search radius, so every
edge within the radius of a point is a candidate of the point's cell.  The
padding is conservative for the distance used (projection in degree space,
equirectangular distance to the projected point).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadveil.functions import geo
from roadveil.operators import spatial


#: The nearest edge is first looked for within this part of the radius.
CLOSE = 1 / 16


class EdgeIndex:
    def __init__(self, edges: DataFrame, max_m: float, base_deg: float | None = None):
        self.edges = edges
        self.max_m = float(max_m)
        pad_lat = F.degrees(F.lit(self.max_m / geo.EARTH_RADIUS_M))
        top = F.least(F.greatest(F.abs(F.col("lat1")), F.abs(F.col("lat2"))) + pad_lat, F.lit(89.9))
        pad_lon = pad_lat / F.cos(F.radians(top))
        way = F.col("way_type") if "way_type" in edges.columns else F.lit(None).cast("string")
        padded = edges.select(
            "*",
            (F.least("lat1", "lat2") - pad_lat).alias("ix_min_lat"),
            (F.greatest("lat1", "lat2") + pad_lat).alias("ix_max_lat"),
            (F.least("lon1", "lon2") - pad_lon).alias("ix_min_lon"),
            (F.greatest("lon1", "lon2") + pad_lon).alias("ix_max_lon"),
            way.alias("_way"),
        )
        items = padded.select(
            "ix_min_lat",
            "ix_max_lat",
            "ix_min_lon",
            "ix_max_lon",
            F.struct(
                F.col("ix_min_lat").alias("b0"),
                F.col("ix_max_lat").alias("b1"),
                F.col("ix_min_lon").alias("b2"),
                F.col("ix_max_lon").alias("b3"),
                F.col("edge_id").alias("edge_id"),
                F.col("_way").alias("way_type"),
                F.col("lat1").alias("lat1"),
                F.col("lon1").alias("lon1"),
                F.col("lat2").alias("lat2"),
                F.col("lon2").alias("lon2"),
            ).alias("s"),
        )
        self.index = spatial.CellIndex(items, base_deg or spatial.fitting_cell(items))

    def within(self, points: DataFrame, lat: str = "lat", lon: str = "lon", out: str = "_near", when: Column | None = None) -> DataFrame:
        """Add ``out``: (distance_m, edge_id, way_type) of every edge within the radius."""
        la, lo = F.col(lat), F.col(lon)

        def near(items: Column) -> Column:
            # Cheap padded-box test first; exact distances only for edges that pass it.
            boxed = F.filter(items, lambda s: (s["b0"] <= la) & (la <= s["b1"]) & (s["b2"] <= lo) & (lo <= s["b3"]))
            with_d = F.transform(
                boxed,
                lambda s: F.struct(
                    geo.point_segment_m(la, lo, s["lat1"], s["lon1"], s["lat2"], s["lon2"]).alias("distance_m"),
                    s["edge_id"].alias("edge_id"),
                    s["way_type"].alias("way_type"),
                ),
            )
            return F.filter(with_d, lambda x: x["distance_m"] <= self.max_m)

        return self.index.candidates(points, la, lo, when, out, near)

    @cached_property
    def close(self) -> "EdgeIndex":
        return EdgeIndex(self.edges, self.max_m * CLOSE)

    def nearest(self, points: DataFrame, lat: str = "lat", lon: str = "lon", out: str = "_nearest") -> DataFrame:
        """Add ``out``: the nearest edge within the radius (ties: smaller edge id), or NULL.

        Only points without an edge close by are compared with all edges within the radius.
        """
        cols = list(points.columns)
        df = self.close.within(points, lat, lon, "_close").withColumn("_close", F.array_min("_close"))
        df = self.within(df, lat, lon, "_near", when=F.col("_close").isNull())
        return df.select(*cols, F.coalesce("_close", F.array_min("_near")).alias(out))
