"""Validation, decoding and classification of raw safety messages.

A message is one JSON document with a ``metadata`` envelope and the core data
at ``payload.data.value.BasicSafetyMessage.coreData``.  Every message gets one
disposition; the first failing check wins:

1. ``parse``   - not one JSON document, or its root is not an object; of a
   repeated key, the first value counts
2. ``missing`` / ``other`` - ``metadata`` or ``metadata.sanitized`` absent /
   mistyped (``sanitized`` must be a boolean)
3. ``payloadType`` absent (``missing``), not text (``other``), or not the
   frame payload type (``missing``)
4. any step of the path to ``coreData.speed`` absent (``missing``), or a step
   that is not an object (``other``); ``speed`` not an int32 (``other``)
5. ``speed`` - speed filter on and speed out of band (unavailable = 0 m/s)
6. ``lat`` / ``long`` absent (``missing``) or not int32 (``other``)
7. ``geoposition`` - geofence on and the point outside region or fence
8. ``id`` absent (``missing``) or not text (``other``)
9. ``success``

Everything is one ordered ``CASE`` over variant probes, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadveil.functions import variant as V

# The payload type of current message frames.
FRAME_PAYLOAD_TYPE = "org.roadside.model.MessageFramePayload"
# Path from the root to the core data object.
CORE_PATH = ("payload", "data", "value", "BasicSafetyMessage", "coreData")
# Wire sentinels meaning "unavailable".
SPEED_UNAVAILABLE = 8191
LAT_UNAVAILABLE = 900000001
LON_UNAVAILABLE = 1800000001
# Wire units: speed in 0.02 m/s, positions in 1e-7 degree.
SPEED_UNIT = 0.02
COORD_UNIT = 1e-7

DISPOSITIONS = ("success", "speed", "geoposition", "parse", "missing", "other")

DOC = "doc"


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Keep the rows where ``cond`` holds, evaluated once per row on computed columns.

    A plain ``where`` on a column computed from the parsed document is pushed
    down by Catalyst with the column's expression inlined, so the JSON would
    be parsed again for every reference in the check chain, and below any
    repartition.  Filtering through a generator (each row yields one or zero
    rows) keeps the condition on the already computed columns.
    """
    one = F.explode(F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", one.alias("_kept")).drop("_kept")


def with_document(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed document ``doc`` (a variant; NULL when not JSON)."""
    if DOC in df.columns:
        return df
    return V.with_parsed(df, value_col, DOC)


def _core(*leaf: str) -> Column:
    return V.member(F.col(DOC), *CORE_PATH, *leaf)


def _first(cases: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, label in cases:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def envelope_check() -> Column:
    """Disposition from steps 1 to 4 (up to and including the speed type), else NULL."""
    doc = F.col(DOC)

    def not_object(*path: str) -> list[tuple[Column, str]]:
        # Only where no object lies is the member itself looked at: it would be copied, with all that it holds.
        lacks = ~V.holds_object(doc, *path)
        return [(lacks & V.member(doc, *path).isNull(), "missing"), (lacks, "other")]

    san = V.member(doc, "metadata", "sanitized")
    ptype = V.member(doc, "metadata", "payloadType")
    cases: list[tuple[Column, str]] = [
        (doc.isNull() | ~V.is_object(doc), "parse"),
        *not_object("metadata"),
        (san.isNull(), "missing"),
        (~V.is_boolean(san), "other"),
        (ptype.isNull(), "missing"),
        (~V.is_text(ptype), "other"),
        (V.variant_get_text(ptype) != FRAME_PAYLOAD_TYPE, "missing"),
    ]
    for depth in range(1, len(CORE_PATH) + 1):
        cases += not_object(*CORE_PATH[:depth])
    speed = _core("speed")
    cases.append((speed.isNull(), "missing"))
    cases.append((~V.is_int32(speed), "other"))
    return _first(cases)


def position_check() -> Column:
    """Disposition of the lat/long type step, else NULL."""
    lat, lon = _core("lat"), _core("long")
    return _first(
        [
            (lat.isNull() | lon.isNull(), "missing"),
            (~V.is_int32(lat) | ~V.is_int32(lon), "other"),
        ]
    )


def id_check() -> Column:
    vid = _core("id")
    return _first([(vid.isNull(), "missing"), (~V.is_text(vid), "other")])


def decoded_columns() -> list[Column]:
    """vehicle_id, speed_mps, lat, lon, sec_mark, msg_cnt in physical units."""
    speed = V.int32_value(_core("speed"))
    lat = V.int32_value(_core("lat"))
    lon = V.int32_value(_core("long"))
    return [
        V.text_value(_core("id")).alias("vehicle_id"),
        F.when(speed != SPEED_UNAVAILABLE, speed.cast("double") * SPEED_UNIT).alias("speed_mps"),
        F.when(lat != LAT_UNAVAILABLE, lat.cast("double") * COORD_UNIT).alias("lat"),
        F.when(lon != LON_UNAVAILABLE, lon.cast("double") * COORD_UNIT).alias("lon"),
        V.int32_value(_core("secMark")).alias("sec_mark"),
        V.int32_value(_core("msgCnt")).alias("msg_cnt"),
    ]


DECODED = ["vehicle_id", "speed_mps", "lat", "lon", "sec_mark", "msg_cnt"]


def with_checks(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse once and add the check results and decoded values as columns.

    Added: ``doc``, ``_envelope``, ``_position``, ``_id``, and the decoded
    columns.  Later steps (speed band, geofence) only need these.
    """
    df = with_document(df, value_col)
    return df.select(
        "*",
        envelope_check().alias("_envelope"),
        position_check().alias("_position"),
        id_check().alias("_id"),
        *decoded_columns(),
    )


def speed_out_of_band(lo: float, hi: float) -> Column:
    """Unavailable speed counts as standing still (0 m/s)."""
    return ~F.coalesce(F.col("speed_mps"), F.lit(0.0)).between(lo, hi)


def disposition(velocity: tuple[float, float] | None, fence_flag: Column | None) -> Column:
    """The ordered check chain over the columns added by :func:`with_checks`.

    ``velocity`` is the speed band when the speed filter is on; ``fence_flag``
    is a boolean Column (in region and in the fence) when the geofence is on.
    """
    speed = F.when(speed_out_of_band(*velocity), F.lit("speed")) if velocity else F.lit(None)
    geo = F.when(~F.coalesce(fence_flag, F.lit(False)), F.lit("geoposition")) if fence_flag is not None else F.lit(None)
    return F.coalesce(
        F.col("_envelope"),
        speed,
        F.col("_position"),
        geo,
        F.col("_id"),
        F.lit("success"),
    ).cast("string")


def reaches_geofence(velocity: tuple[float, float] | None) -> Column:
    """True for rows whose disposition depends on the geofence step."""
    cond = F.col("_envelope").isNull() & F.col("_position").isNull()
    if velocity:
        cond = cond & ~speed_out_of_band(*velocity)
    return cond


def validate(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Label each message with all filters off (column ``disposition``)."""
    return with_checks(df, value_col).withColumn("disposition", disposition(None, None))


def decode(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Decoded core values for rows whose value is one JSON object."""
    df = with_document(df, value_col)
    return keep_where(df, F.col(DOC).isNotNull() & V.is_object(F.col(DOC))).select("*", *decoded_columns())
