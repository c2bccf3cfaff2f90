"""Job runs that write their products, and a small command line.

The query functions return DataFrames; these runs store what a data team
keeps: published documents with their totals, the fence table with the rejects
and vertex conflicts of its map, shape files, and JSON-lines messages.
Outputs go under a folder given by the caller; nothing is removed.

    python -m roadveil.plans.runs sanitize-batch --data /data/tables --out /data/published
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.plans import fence_review, ingest_jobs, map_jobs, message_jobs, redaction_jobs, report_jobs, stream_jobs, trace_jobs
from roadveil.plans.context import Inputs
from roadveil.sources import shapes
from roadveil.streaming import jobs as streams


def write_text_file(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(line_no, line)`` rows as one text file, in line order.

    A shape file is one file with one header, so the (map-sized) lines are
    sorted and written by a single task.
    """
    lines.orderBy("line_no").coalesce(1).select("line").write.mode(mode).text(path)


def run_sanitize_batch(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Published documents (JSON lines) and the traffic totals of policy ``full``."""
    redaction_jobs.sanitize_batch(spark, data_dir).select("value").write.mode(mode).text(f"{out_dir}/published")
    report_jobs.traffic_totals(spark, data_dir).write.mode(mode).parquet(f"{out_dir}/traffic_totals")


def run_prepare_geofence(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """The fence table for reuse, the map's rejected lines, and its vertex conflicts."""
    inp = Inputs(spark, data_dir)
    map_jobs.prepare_geofence(spark, data_dir).write.mode(mode).parquet(f"{out_dir}/fence")
    shapes.shape_rejects(inp.map_lines(map_jobs.ROADS)).write.mode(mode).parquet(f"{out_dir}/rejects")
    conflicts = map_jobs.resolve_vertices(spark, data_dir).where(F.col("conflict1") | F.col("conflict2"))
    conflicts.write.mode(mode).parquet(f"{out_dir}/vertex_conflicts")


def run_write_shape_file(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    write_text_file(map_jobs.write_shape_file(spark, data_dir), out_path, mode)


def run_edges_from_points(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Trace edges as a shape file: the header, then one edge line per consecutive pair."""
    edges = trace_jobs.edges_from_points(spark, data_dir).select(F.col("edge_id").alias("k"), "line")
    header = spark.createDataFrame([(-1, shapes.HEADER)], "k long, line string")
    lines = header.unionByName(edges).select(F.col("k").alias("line_no"), "line")
    write_text_file(lines, out_path, mode)


def run_extend_map(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """The present road map with the surveyed stretches that it lacks, as one shape file."""
    write_text_file(fence_review.extended_map_lines(Inputs(spark, data_dir)), out_path, mode)


def run_ingest_csv(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Converted CSV log messages as JSON lines, ready for the filter."""
    ingest_jobs.ingest_csv_messages(spark, data_dir).select("value").write.mode(mode).text(out_path)


def run_migrate_archive(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Migrated archive messages as JSON lines, ready for the filter."""
    ingest_jobs.migrate_archive(spark, data_dir).select("value").write.mode(mode).text(out_path)


def run_audit_log(spark: SparkSession, data_dir: str, out_path: str, enabled: bool = False, mode: str = "errorifexists") -> bool:
    """Write the audit table only when asked for; it holds positions but no vehicle ids."""
    if not enabled:
        return False
    message_jobs.audit_log(spark, data_dir).write.mode(mode).parquet(out_path)
    return True


def run_policy_topics(spark: SparkSession, data_dir: str, out_dir: str, bootstrap: str, topic: str) -> None:
    """Publish a live topic under every policy, each to its own topic, until stopped; totals lie in the ledger under ``out_dir``.

    Start it again with the same folder to go on where it stopped.
    """
    inp = Inputs(spark, data_dir)
    feed = streams.read_topic(spark, topic, bootstrap, startingOffsets="earliest")
    send = lambda published: streams.send_to_topics(published, bootstrap)
    pols = [inp.policies[name] for name in sorted(inp.policies)]
    stream_jobs.publish_policies(inp, pols, feed, out_dir, send, {"processingTime": "10 seconds"}).awaitTermination()


RUNS = {
    "sanitize-batch": run_sanitize_batch,
    "prepare-geofence": run_prepare_geofence,
    "write-shape-file": run_write_shape_file,
    "edges-from-points": run_edges_from_points,
    "extend-map": run_extend_map,
    "ingest-csv": run_ingest_csv,
    "migrate-archive": run_migrate_archive,
}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Run a roadveil job and write its products.")
    ap.add_argument("job", choices=[*sorted(RUNS), "audit-log", "policy-topics"])
    ap.add_argument("--data", required=True, help="folder holding the input tables")
    ap.add_argument("--out", required=True, help="output folder or file path")
    ap.add_argument("--mode", default="errorifexists")
    ap.add_argument("--bootstrap", help="Kafka brokers, for policy-topics")
    ap.add_argument("--topic", help="the topic to read, for policy-topics")
    args = ap.parse_args(argv)
    from roadveil.session import build_session

    spark = build_session()
    if args.job == "audit-log":
        run_audit_log(spark, args.data, args.out, enabled=True, mode=args.mode)
    elif args.job == "policy-topics":
        run_policy_topics(spark, args.data, args.out, args.bootstrap, args.topic)
    else:
        RUNS[args.job](spark, args.data, args.out, mode=args.mode)


if __name__ == "__main__":
    main()
