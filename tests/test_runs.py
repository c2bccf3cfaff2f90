"""Runs that write their products; the written files read back as the job's rows."""

import os
import tempfile

from roadveil.plans import runs
from roadveil.sources import shapes


def test_written_products(spark, sf0001):
    out = tempfile.mkdtemp(prefix="runs-")
    runs.run_sanitize_batch(spark, sf0001, f"{out}/batch")
    assert spark.read.text(f"{out}/batch/published").count() > 0
    totals = {r.disposition: r.messages for r in spark.read.parquet(f"{out}/batch/traffic_totals").collect()}
    assert totals[None] == spark.read.parquet(f"{sf0001}/bsm_feed.parquet").count()

    runs.run_prepare_geofence(spark, sf0001, f"{out}/fence")
    assert spark.read.parquet(f"{out}/fence/fence").count() > 0
    assert set(os.listdir(f"{out}/fence")) >= {"fence", "rejects", "vertex_conflicts"}

    runs.run_edges_from_points(spark, sf0001, f"{out}/traces")
    files = [f for f in os.listdir(f"{out}/traces") if f.startswith("part-")]
    assert len(files) == 1
    lines = open(os.path.join(out, "traces", files[0])).read().splitlines()
    assert lines[0] == shapes.HEADER and all(line.startswith("edge,") for line in lines[1:])
    back = shapes.read_shape_files(spark, f"{out}/traces", "traces")
    parsed = shapes.parse_shape_lines(back)
    assert parsed.where("reason is not null").count() == 0
    assert shapes.load_edges(parsed).count() == len(lines) - 1

    assert runs.run_audit_log(spark, sf0001, f"{out}/audit") is False
    assert not os.path.exists(f"{out}/audit")
