"""Shared inputs of the jobs: tables, parsed maps, policies and fences.

A :class:`Inputs` object reads each table at most once per job and builds a
fence at most once per ``(map, extension)``.  Jobs take the folder holding
the tables as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.operators import fence as fence_ops
from roadveil.operators import messages, nearby, policy, roads
from roadveil.session import spread
from roadveil.sources import shapes
from roadveil.sources.tables import read_table


#: The large map that has a table of its own.
REGION_ROADS = "region_roads"

# Map-derived tables shared by all jobs of a session: maps are small, static
# inputs, so each fence and edge index is built once per (folder, map, setting).
_SHARED: dict[tuple, object] = {}


def _shared(key: tuple, build):
    if key not in _SHARED:
        _SHARED[key] = build()
    return _SHARED[key]


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._key = (spark.sparkContext.applicationId, data_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        return spread(self.table("bsm_feed"))

    @cached_property
    def parsed_map(self) -> DataFrame:
        """Parsed shape lines of every map (cached: they feed many map jobs)."""
        return _shared(self._key + ("parsed",), lambda: shapes.parse_shape_lines(self.table("map_lines")).cache())

    @cached_property
    def parsed_region(self) -> DataFrame:
        """Parsed shape lines of the large regional map, kept on disk: a task that reads them leaves its memory to joins."""
        return _shared(self._key + ("region",), lambda: shapes.parse_shape_lines(self.table("region_map_lines")).persist(StorageLevel.DISK_ONLY))

    def map_lines(self, map_name: str) -> DataFrame:
        parsed = self.parsed_region if map_name == REGION_ROADS else self.parsed_map
        return parsed.where(F.col("map_name") == map_name)

    @cached_property
    def resolved_policies(self) -> DataFrame:
        return policy.resolve_policies(self.table("privacy_policies"))

    @cached_property
    def policies(self) -> dict[str, policy.Policy]:
        return policy.collect_policies(self.resolved_policies)

    def policy(self, name: str) -> policy.Policy:
        return self.policies[name]

    def fence(self, map_name: str, extension_m: float) -> fence_ops.Fence:
        return _shared(
            self._key + ("fence", map_name, float(extension_m)),
            lambda: fence_ops.Fence(fence_ops.build_fence(self.map_lines(map_name), extension_m)),
        )

    def resolved_edges(self, map_name: str) -> DataFrame:
        """Classed edges of one map with end points fixed by first definition (cached)."""
        return _shared(
            self._key + ("edges", map_name),
            lambda: roads.resolve_vertices(roads.attach_road_class(shapes.load_edges(self.map_lines(map_name)))).cache(),
        )

    def edge_index(self, map_name: str, max_m: float) -> nearby.EdgeIndex:
        return _shared(self._key + ("edge_index", map_name, float(max_m)), lambda: nearby.EdgeIndex(self.resolved_edges(map_name), max_m))

    def path_lists(self) -> DataFrame:
        return self.table("redaction_paths")

    def paths(self, list_name: str) -> list[str]:
        """Non-empty path lines of one list in line order (a small, fixed table)."""
        rows = (
            self.path_lists()
            .where((F.col("list_name") == list_name) & (F.col("path") != ""))
            .orderBy("line_no")
            .select("path")
            .collect()
        )
        return [r[0] for r in rows]

    def policy_paths(self, pol: policy.Policy) -> list[str]:
        """The paths that a policy redacts."""
        return self.paths(pol.path_list) if pol.general_on and pol.path_list else []


def checked_feed(inputs: Inputs) -> DataFrame:
    return messages.with_checks(inputs.feed)
