"""Queries compared with their DuckDB statements over the same tables."""

import math

import duckdb
import pytest

from roadveil.plans import map_jobs, message_jobs, redaction_jobs, trace_jobs

CASES = [
    ("dedupe_feed", message_jobs.dedupe_feed, message_jobs.DEDUPE_FEED_SQL),
    ("resolve_policies", message_jobs.resolve_policies, message_jobs.RESOLVE_POLICIES_SQL),
    ("read_redaction_paths", redaction_jobs.read_redaction_paths, redaction_jobs.READ_REDACTION_PATHS_SQL),
    ("effective_id_list", redaction_jobs.effective_id_list, redaction_jobs.EFFECTIVE_ID_LIST_SQL),
    ("thin_trajectories", trace_jobs.thin_trajectories, trace_jobs.THIN_TRAJECTORIES_SQL),
    ("load_circles", map_jobs.load_circles, map_jobs.LOAD_CIRCLES_SQL),
    ("load_grids", map_jobs.load_grids, map_jobs.LOAD_GRIDS_SQL),
    ("attach_road_class", map_jobs.attach_road_class, map_jobs.ATTACH_ROAD_CLASS_SQL),
    ("load_edges", map_jobs.load_edges, map_jobs.LOAD_EDGES_SQL),
    ("shape_rejects", map_jobs.shape_rejects, map_jobs.SHAPE_REJECTS_SQL),
    ("resolve_vertices", map_jobs.resolve_vertices, map_jobs.RESOLVE_VERTICES_SQL),
    ("vertex_degrees", map_jobs.vertex_degrees, map_jobs.VERTEX_DEGREES_SQL),
    ("distinct_edges", map_jobs.distinct_edges, map_jobs.DISTINCT_EDGES_SQL),
]
TABLES = ["bsm_feed", "privacy_policies", "redaction_paths", "id_watchlist", "trace_points", "map_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb(spark, data_root, scale, name, fn, sql):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    df = fn(spark, folder)
    got = _rows([tuple(r) for r in df.collect()])
    assert got == want
