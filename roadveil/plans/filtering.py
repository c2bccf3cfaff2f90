"""Classification of messages under a policy: the filter half of the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.operators import messages
from roadveil.operators.fence import Fence
from roadveil.operators.policy import Policy


def velocity_band(pol: Policy) -> tuple[float, float] | None:
    return (pol.speed_min, pol.speed_max) if pol.velocity_on else None


def classify(checked: DataFrame, pol: Policy, fence: Fence | None, out: str = "disposition") -> DataFrame:
    """Add the disposition of every row of ``checked`` (see :func:`messages.with_checks`).

    The geofence join only receives rows whose outcome depends on it: rows
    that already failed an earlier check get no cell key.
    """
    band = velocity_band(pol)
    flag = None
    if pol.geofence_on:
        if fence is None:
            raise ValueError(f"policy {pol.name!r} has the geofence on but no fence was given")
        checked = fence.flag(checked, pol.region, when=messages.reaches_geofence(band), out="_in_fence")
        flag = F.col("_in_fence")
    out_df = checked.withColumn(out, messages.disposition(band, flag))
    return out_df.drop("_in_fence") if flag is not None else out_df


def classify_with(inputs, pol: Policy, checked: DataFrame | None = None, out: str = "disposition") -> DataFrame:
    """Classify the stored feed (or ``checked``) under ``pol`` using the inputs' fence."""
    if checked is None:
        checked = messages.with_checks(inputs.feed)
    fence = inputs.fence(pol.map_name, pol.extension_m) if pol.geofence_on else None
    return classify(checked, pol, fence, out)
