"""Privacy policies: key/value settings resolved into typed switches.

A policy is written as ``privacy.*`` settings, one per line.  A later line
overrides an earlier one, a switch is on only for the exact text ``ON``, and
numbers fall back to their defaults when absent or unparsable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default speed band in m/s and corridor end extension in metres.
DEFAULT_SPEED_MIN = 2.2352
DEFAULT_SPEED_MAX = 35.7632
DEFAULT_EXTENSION_M = 10.0

SWITCHES = {
    "velocity_on": "filter.velocity",
    "geofence_on": "filter.geofence",
    "id_on": "redaction.id",
    "size_on": "redaction.size",
    "general_on": "redaction.general",
    "inclusions_on": "redaction.id.inclusions",
}
NUMBERS = {
    "speed_min": ("filter.velocity.min", DEFAULT_SPEED_MIN),
    "speed_max": ("filter.velocity.max", DEFAULT_SPEED_MAX),
    "extension_m": ("filter.geofence.extension", DEFAULT_EXTENSION_M),
}
TEXTS = {
    "map_name": "filter.geofence.mapfile",
    "path_list": "redaction.general.list",
    "input_topic": "topic.consumer",
    "output_topic": "topic.producer",
}
BOUNDS = {
    "sw_lat": "filter.geofence.sw.lat",
    "sw_lon": "filter.geofence.sw.lon",
    "ne_lat": "filter.geofence.ne.lat",
    "ne_lon": "filter.geofence.ne.lon",
}
INCLUDED = "redaction.id.included"


@dataclass(frozen=True)
class Policy:
    """One resolved policy, held on the driver and compiled into plans."""

    name: str = "default"
    velocity_on: bool = False
    geofence_on: bool = False
    id_on: bool = False
    size_on: bool = False
    general_on: bool = False
    inclusions_on: bool = False
    speed_min: float = DEFAULT_SPEED_MIN
    speed_max: float = DEFAULT_SPEED_MAX
    extension_m: float = DEFAULT_EXTENSION_M
    map_name: str | None = None
    path_list: str | None = None
    input_topic: str | None = None
    output_topic: str | None = None
    sw_lat: float | None = None
    sw_lon: float | None = None
    ne_lat: float | None = None
    ne_lon: float | None = None
    included_ids: tuple[str, ...] | None = None

    @property
    def region(self) -> tuple[float, float, float, float] | None:
        if None in (self.sw_lat, self.sw_lon, self.ne_lat, self.ne_lon):
            return None
        return (self.sw_lat, self.sw_lon, self.ne_lat, self.ne_lon)


def resolve_policies(settings: DataFrame) -> DataFrame:
    """One typed row per policy from ``(policy_name, line_no, setting, setting_value)``.

    Runs as a single grouped aggregation: each known key picks the value on
    its highest line with ``max_by``, so no per-policy list is ever collected.
    """
    s = settings.where(F.col("setting").startswith("privacy.")).select(
        "policy_name",
        "line_no",
        F.substring(F.col("setting"), len("privacy.") + 1, 10_000).alias("key"),
        F.col("setting_value").alias("val"),
    )
    keys = set(SWITCHES.values()) | {k for k, _ in NUMBERS.values()} | set(TEXTS.values())
    keys |= set(BOUNDS.values()) | {INCLUDED}

    def latest(key: str):
        return F.max_by("val", F.when(F.col("key") == key, F.col("line_no"))).alias(key)

    wide = s.groupBy("policy_name").agg(*[latest(k) for k in sorted(keys)])
    cols = [F.col("policy_name")]
    for name, key in SWITCHES.items():
        cols.append(F.coalesce(F.col(f"`{key}`") == "ON", F.lit(False)).alias(name))
    for name, (key, default) in NUMBERS.items():
        cols.append(F.coalesce(F.col(f"`{key}`").try_cast("double"), F.lit(default)).alias(name))
    for name, key in TEXTS.items():
        cols.append(F.col(f"`{key}`").alias(name))
    for name, key in BOUNDS.items():
        cols.append(F.col(f"`{key}`").try_cast("double").alias(name))
    cols.append(F.split(F.col(f"`{INCLUDED}`"), ",", -1).alias("included_ids"))
    return wide.select(*cols)


def collect_policies(resolved: DataFrame) -> dict[str, Policy]:
    """Bring the (small, fixed) resolved policy table to the driver."""
    out = {}
    for r in resolved.collect():
        d = r.asDict()
        name = d.pop("policy_name")
        ids = d.pop("included_ids")
        out[name] = Policy(name=name, included_ids=tuple(ids) if ids is not None else None, **d)
    return out
