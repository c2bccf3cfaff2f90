"""Sphere geometry as Spark Column expressions.

Everything is built from ``pyspark.sql.functions`` math so it stays inside
whole-stage code generation.  Angles are degrees at the interface and radians
inside; the Earth is a sphere of radius ``EARTH_RADIUS_M``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres and the coordinate-equality tolerance in degrees
# (100 times double machine epsilon) used by the map rules.
EARTH_RADIUS_M = 6378137.0
COORD_EPS = 2.220446049250313e-14


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def wrap_lon(deg: Column) -> Column:
    """Longitude wrapped into [-180, 180) by (x + 540) mod 360 - 180."""
    return ((deg + 540.0) % 360.0) - 180.0


def equirect_m(lat1, lon1, lat2, lon2) -> Column:
    """Equirectangular distance in metres (mean-latitude cosine)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    x = dl * F.cos((p1 + p2) / 2.0)
    y = p2 - p1
    return F.lit(EARTH_RADIUS_M) * F.sqrt(x * x + y * y)


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres; the asin argument is clamped to 1."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2.0), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial bearing from point 1 to point 2, in [0, 360)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    return (F.degrees(F.atan2(y, x)) + 360.0) % 360.0


def destination(lat, lon, bearing, dist_m) -> tuple[Column, Column]:
    """Point reached from (lat, lon) going ``dist_m`` metres on ``bearing``."""
    p = F.radians(_c(lat))
    lam = F.radians(_c(lon))
    th = F.radians(_c(bearing))
    d = _c(dist_m) / EARTH_RADIUS_M
    p2 = F.asin(F.sin(p) * F.cos(d) + F.cos(p) * F.sin(d) * F.cos(th))
    l2 = lam + F.atan2(F.sin(th) * F.sin(d) * F.cos(p), F.cos(d) - F.sin(p) * F.sin(p2))
    return F.degrees(p2), wrap_lon(F.degrees(l2))


def midpoint(lat1, lon1, lat2, lon2) -> tuple[Column, Column]:
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    l1 = F.radians(_c(lon1))
    dl = F.radians(_c(lon2)) - l1
    bx = F.cos(p2) * F.cos(dl)
    by = F.cos(p2) * F.sin(dl)
    pm = F.atan2(F.sin(p1) + F.sin(p2), F.sqrt(F.pow(F.cos(p1) + bx, 2) + by * by))
    lm = l1 + F.atan2(by, F.cos(p1) + bx)
    return F.degrees(pm), wrap_lon(F.degrees(lm))


def point(lat: Column, lon: Column) -> Column:
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def side_test(lat: Column, lon: Column, p: Column, q: Column) -> Column:
    """Left-of test of a point against the directed side p->q, in degrees."""
    return (lon - p["lon"]) * (q["lat"] - p["lat"]) - (lat - p["lat"]) * (q["lon"] - p["lon"]) >= 0


def in_quad(lat: Column, lon: Column, corners: Column) -> Column:
    """Point inside the quadrilateral given by four ordered corners, boundary included."""
    c = [corners[i] for i in range(4)]
    return (
        side_test(lat, lon, c[0], c[1])
        & side_test(lat, lon, c[1], c[2])
        & side_test(lat, lon, c[2], c[3])
        & side_test(lat, lon, c[3], c[0])
    )


def corridor_corners(lat1, lon1, lat2, lon2, width_m, extension_m) -> Column:
    """Four ordered corners of a road corridor around the segment v1->v2.

    Both ends are pushed out by ``extension_m`` along the segment's bearing,
    then offset by half the width to either side.
    """
    t = bearing_deg(lat1, lon1, lat2, lon2)
    a_lat, a_lon = destination(lat1, lon1, t - 180.0, extension_m)
    b_lat, b_lon = destination(lat2, lon2, t, extension_m)
    half = _c(width_m) / 2.0
    c1 = destination(a_lat, a_lon, t - 90.0, half)
    c2 = destination(b_lat, b_lon, t - 90.0, half)
    c3 = destination(b_lat, b_lon, t + 90.0, half)
    c4 = destination(a_lat, a_lon, t + 90.0, half)
    return F.array(*[point(la, lo) for la, lo in (c1, c2, c3, c4)])


def circle_cardinals(lat, lon, radius_m) -> Column:
    """North, east, south and west points of a circle."""
    pts = [destination(lat, lon, b, radius_m) for b in (0.0, 90.0, 180.0, 270.0)]
    return F.array(*[point(la, lo) for la, lo in pts])


def box_corners(sw_lat, sw_lon, ne_lat, ne_lon) -> Column:
    """South-west, north-west, north-east, south-east corners of a box."""
    return F.array(
        point(_c(sw_lat), _c(sw_lon)),
        point(_c(ne_lat), _c(sw_lon)),
        point(_c(ne_lat), _c(ne_lon)),
        point(_c(sw_lat), _c(ne_lon)),
    )


def segments_cross(p_lat, p_lon, p2_lat, p2_lon, q_lat, q_lon, q2_lat, q2_lon) -> Column:
    """Segments P->P2 and Q->Q2 intersect (end points count, parallels never)."""
    rx, ry = p2_lon - p_lon, p2_lat - p_lat
    sx, sy = q2_lon - q_lon, q2_lat - q_lat
    d = rx * sy - ry * sx
    qx, qy = q_lon - p_lon, q_lat - p_lat
    t = F.try_divide(qx * sy - qy * sx, d)
    u = F.try_divide(qx * ry - qy * rx, d)
    return (F.abs(d) > COORD_EPS) & t.between(0.0, 1.0) & u.between(0.0, 1.0)


def point_segment_m(lat, lon, a_lat, a_lon, b_lat, b_lon) -> Column:
    """Distance in metres from a point to segment A->B.

    The projection is taken in raw degree space with t clamped to [0, 1]; the
    distance to the projected point is equirectangular.  A degenerate segment
    gives 0.
    """
    dx, dy = b_lon - a_lon, b_lat - a_lat
    den = dx * dx + dy * dy
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide((lon - a_lon) * dx + (lat - a_lat) * dy, den)))
    c_lat = a_lat + t * dy
    c_lon = a_lon + t * dx
    return F.when(den == 0, F.lit(0.0)).otherwise(equirect_m(lat, lon, c_lat, c_lon))
