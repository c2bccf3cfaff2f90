"""Fence reviews against plain loops over all stored messages and shapes."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from roadveil.sources import shapes
from tests import plain


def holds(corners, lat, lon):
    """Which of many four-cornered corridors hold a point."""
    out = np.ones(len(corners), bool)
    for k in range(4):
        p, q = corners[:, k], corners[:, (k + 1) % 4]
        out &= (lon - p[:, 1]) * (q[:, 0] - p[:, 0]) - (lat - p[:, 0]) * (q[:, 1] - p[:, 1]) >= 0
    return out


def meters(lat, lon, to_lat, to_lon):
    a, b, c, d = map(math.radians, (lat, lon, to_lat, to_lon))
    return 6378137 * math.hypot((d - b) * math.cos((a + c) / 2), c - a)


class PlainFence:
    def __init__(self, rows):
        self.roads = [r for r in rows if r.shape_type == "corridor"]
        self.rest = [r for r in rows if r.shape_type != "corridor"]
        self.corners = np.array([[(p.lat, p.lon) for p in r.corners] for r in self.roads]).reshape(-1, 4, 2)

    def around(self, lat, lon):
        found = [self.roads[i] for i in np.flatnonzero(holds(self.corners, lat, lon))]
        for r in self.rest:
            if r.shape_type == "circle":
                inside = meters(lat, lon, r.center_lat, r.center_lon) <= r.radius_m
            else:
                inside = r.min_lat <= lat <= r.max_lat and r.min_lon <= lon <= r.max_lon
            found += [r] * inside
        return found


def published_inside(inp, pol, everywhere=False):
    """``(id, lat, lon)`` of the messages whose fate the fence decides; with ``everywhere``, those without an id too."""
    rows = []
    for (value,) in inp.table("bsm_feed").select("value").collect():
        wanted = ("success",) if not everywhere else ("success", "missing", "other")
        seen = []
        label = plain.disposition(value, seen.append)
        if not seen or label not in wanted:
            continue
        node = seen[0]
        speed = 0 if node["speed"] == 8191 else node["speed"] * 0.02
        lat, lon = plain.position(node)
        if pol.speed_min <= speed <= pol.speed_max and None not in (lat, lon):
            sw_lat, sw_lon, ne_lat, ne_lon = pol.region
            if sw_lat <= lat <= ne_lat and sw_lon <= lon <= ne_lon:
                rows.append((node.get("id"), lat, lon))
    return rows


def in_cache(lines):
    """Whether every partition of the cached table below ``lines`` is stored."""
    return lines._jdf.queryExecution().withCachedData().collectLeaves().apply(0).cacheBuilder().isCachedColumnBuffersLoaded()


def test_written_numbers_read_back(spark):
    """Made-up numbers from very small to very large keep their digits and have no exponent."""
    values = [m * 10.0**e for e in range(-12, 17) for m in (1.0, 1.234567890123456, -9.87654321)] + [0.0, 5e-7, 39.7392358, -104.990251, 99999999.99999999]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", shapes.format_significant(F.col("v"), 17).alias("all"), shapes.format_significant(F.col("v"), 16).alias("most")).collect():
        assert float(r["all"]) == r.v and "e" not in r["all"].lower()
        assert float(r["most"]) == float(f"{r.v:.15e}")
