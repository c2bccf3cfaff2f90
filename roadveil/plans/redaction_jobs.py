"""Redaction jobs: each edit on its own, the id lists, the audits and the whole filter."""

from __future__ import annotations

import json
import re
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.functions import variant as V
from roadveil.operators import messages, redact, watchlist
from roadveil.operators.policy import Policy
from roadveil.plans.context import Inputs
from roadveil.plans.filtering import classify_with
from roadveil.plans.sanitize import publish
from roadveil.session import spread

KEY = ["topic_partition", "msg_offset"]
FULL = "full"
SECRET_CONF = "roadveil.redaction.secret"
# Member names audited for leaks in raw and published documents.
FIND_NAMES = ["originIp", "timeOffset", "lights", "events", "doNotUse2", "doNotUse4", "status"]
LEAK_NAMES = ["timeOffset", "latOffset", "lonOffset", "lights", "events", "doNotUse2", "doNotUse4", "status", "originIp", "angle"]
# The list of ids kept by the opt-out watch list.
OPT_OUT_LIST = "fleet_opt_out"


def _valid(inp: Inputs) -> DataFrame:
    """Messages that pass validation with all filters off."""
    return messages.keep_where(messages.validate(inp.feed), F.col("disposition") == "success")


def _edited(df: DataFrame, plan: redact.EditPlan, extra: list[Column] | None = None) -> DataFrame:
    return df.select(*KEY, *(extra or []), redact.serialize(plan.compile(F.col(messages.DOC), F.col("value"))).alias("value"))


def scrub_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Always-on scrub: sanitized = true, originIp and asn1 blanked where present."""
    c = messages.with_checks(Inputs(spark, data_dir).feed)
    doc = F.col(messages.DOC)
    meta = V.member(doc, "metadata")
    ok = V.is_object(doc) & V.is_object(meta) & V.is_boolean(V.member(doc, "metadata", "sanitized"))
    rows = messages.keep_where(c, ok)
    plan = redact.EditPlan().mark_objects(redact.META)
    plan.set_if_present(redact.META + ("sanitized",), lambda x: V.json_literal("true"))
    plan.set_if_present(redact.META + ("originIp",), lambda x: V.json_literal('""'))
    plan.set_if_present(redact.META + ("asn1",), lambda x: V.json_literal('""'))
    return _edited(rows, plan)


def _id_plan(new_id: Column, listed: Column | None = None) -> redact.EditPlan:
    plan = redact.EditPlan().mark_objects(redact.CORE)
    return redact.replace_id(plan, new_id, listed)


def redact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message's id replaced by fresh random hex."""
    rows = _valid(Inputs(spark, data_dir)).withColumn("redacted_id", redact.random_id())
    return _edited(rows, _id_plan(F.col("redacted_id")), [F.col("redacted_id")])


def session_secret(spark: SparkSession) -> str:
    """The secret that the session sets; one without gets a random secret, which is the same until the session ends."""
    if not spark.conf.get(SECRET_CONF, None):
        spark.conf.set(SECRET_CONF, secrets.token_hex(32))
    return spark.conf.get(SECRET_CONF)


def redact_ids_keyed(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Ids replaced by an HMAC of a secret and the record position (reproducible)."""
    secret = secret or session_secret(spark)
    rows = _valid(Inputs(spark, data_dir)).withColumn(
        "redacted_id", redact.keyed_id(secret, F.col("topic"), F.col("topic_partition"), F.col("msg_offset"))
    )
    return _edited(rows, _id_plan(F.col("redacted_id")), [F.col("redacted_id")])


def _listed_redaction(rows: DataFrame, ids) -> DataFrame:
    flagged = redact.listed_flag(rows, ids, "listed").withColumn("_new_id", redact.random_id())
    plan = _id_plan(F.col("_new_id"), F.col("listed"))
    return _edited(flagged, plan, [F.col("listed")])


def redact_listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only ids on policy ``watchlist``'s inclusion list are replaced."""
    inp = Inputs(spark, data_dir)
    pol = inp.policy("watchlist")
    ids = list(pol.included_ids or []) if pol.inclusions_on else None
    return _listed_redaction(_valid(inp), ids)


def effective_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist.effective_lists(Inputs(spark, data_dir).table("id_watchlist"))


def redact_watchlist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on the maintained opt-out list (from its edit history) are replaced."""
    inp = Inputs(spark, data_dir)
    lists = watchlist.effective_lists(inp.table("id_watchlist"))
    ids = lists.where(F.col("list_name") == OPT_OUT_LIST).select("vehicle_id")
    return _listed_redaction(_valid(inp), ids)


def redact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = redact.zero_size(redact.EditPlan().mark_objects(redact.CORE))
    return _edited(_valid(Inputs(spark, data_dir)), plan)


def _paths_job(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    plan = redact.EditPlan().mark_objects(redact.META).mark_objects(redact.CORE)
    paths = inp.paths(list_name)
    redact.add_paths(plan, paths)
    return _edited(redact.reach_down(_valid(inp), paths), plan)


def redact_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``standard`` path list applied to valid messages."""
    return _paths_job(spark, data_dir, "standard")


def redact_paths_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``strict`` path list (paths ending on objects and arrays) applied to valid messages."""
    return _paths_job(spark, data_dir, "strict")


def scalars(text: Column) -> Column:
    """How many strings, numbers, booleans and nulls compact JSON holds, keys not counted."""
    tokens = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]++|\\.)*+":?|[^\[\]{},:"]+'), F.lit(0))
    return F.size(F.filter(tokens, lambda t: ~t.endswith(":"))).cast("long")


def redact_paths_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path list applied to the messages of whole drives, with the number of values that each removes."""
    inp = Inputs(spark, data_dir)
    names = [r[0] for r in inp.path_lists().select("list_name").distinct().orderBy("list_name").collect()]
    rows = messages.keep_where(messages.validate(spread(inp.table("drive_messages"))), F.col("disposition") == "success")
    for i, name in enumerate(names):
        rows = redact.with_walked(rows, inp.paths(name), f"_walked{i}")
    rows = rows.select("*", F.explode(F.array(*map(F.lit, names))).alias("list_name"))
    value = F.when(F.lit(False), F.lit(""))
    for i, name in enumerate(names):
        plan = redact.add_paths(redact.EditPlan().mark_objects(redact.META).mark_objects(redact.CORE), inp.paths(name))
        value = value.when(F.col("list_name") == name, redact.serialize(plan.compile(F.coalesce(f"_walked{i}", messages.DOC), F.col("value"))))
    edited = rows.select("message_id", "list_name", value.alias("value"), scalars(F.to_json(messages.DOC)).alias("_before"))
    return edited.select("message_id", "list_name", "value", (F.col("_before") - scalars(F.col("value"))).alias("removed"))


def find_field(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Messages carrying a member of a given name anywhere in the document."""
    names = names or FIND_NAMES
    df = messages.with_document(Inputs(spark, data_dir).feed)
    doc = F.col(messages.DOC)
    objs = messages.keep_where(df, doc.isNotNull() & V.is_object(doc)).select(*KEY, redact.serialize(doc).alias("_text"))
    present = redact.member_names_in(F.col("_text"), names)
    found = F.filter(
        F.array(*[F.when(p, F.lit(n)) for n, p in zip(names, present)]), lambda x: x.isNotNull()
    )
    return objs.select(*KEY, F.explode(found).alias("name"))


def path_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured path line, the valid messages where it reaches a scalar / anything.

    The path lists are a small configuration table: each line becomes two
    conditional counts of one aggregation over the messages.
    """
    inp = Inputs(spark, data_dir)
    lines = (
        inp.path_lists().where(F.col("path") != "").orderBy("list_name", "line_no").select("list_name", "line_no", "path").collect()
    )
    doc = F.col(messages.DOC)
    valid, reached = redact.with_reached(_valid(inp).select(redact.levelled(doc).alias(messages.DOC)), [r["path"] for r in lines])
    aggs = []
    for i, nodes in enumerate(reached):
        aggs.append(F.count_if(F.exists(nodes, redact.is_scalar)).alias(f"m{i}"))
        aggs.append(F.count_if(F.size(nodes) > 0).alias(f"r{i}"))
    if not lines:
        return spark.createDataFrame([], "list_name string, line_no int, path string, messages bigint, reached bigint")
    totals = valid.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r["list_name"]).alias("list_name"),
                F.lit(r["line_no"]).cast("int").alias("line_no"),
                F.lit(r["path"]).alias("path"),
                F.col(f"m{i}").cast("bigint").alias("messages"),
                F.col(f"r{i}").cast("bigint").alias("reached"),
            )
            for i, r in enumerate(lines)
        ]
    )
    return totals.select(F.explode(rows).alias("p")).select("p.*")


def sanitize_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published documents of policy ``full`` (classify, keep successes, redact)."""
    inp = Inputs(spark, data_dir)
    return sanitized(inp, inp.policy(FULL))


def sanitized(inp: Inputs, pol: Policy, df: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else KEY
    c = classify_with(inp, pol, messages.with_checks(df) if df is not None else None)
    ok = messages.keep_where(c, F.col("disposition") == "success")
    return publish(ok, pol, inp.policy_paths(pol), keep)


def _member_values(text: Column, name: str) -> Column:
    """Raw JSON texts of the values of every member ``name`` in compact JSON; empty for objects and arrays, which may hold the name again."""
    key = re.escape(json.dumps(name))
    value = r'("(?:[^"\\]++|\\.)*+"|[^,{}\[\]]*)'
    return F.regexp_extract_all(text, F.lit("[{,]" + key + ":" + value), 1)


def leak_audit_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the published documents that should be gone or blank."""
    pub = sanitize_batch(spark, data_dir)
    aggs = []
    for i, n in enumerate(LEAK_NAMES):
        vals = _member_values(F.col("value"), n)
        nonblank = F.exists(
            vals,
            lambda v: (v.startswith('"') & (v != '""'))
            | (v.rlike(r"^-?[0-9]") & ~v.try_cast("double").isin(0.0, 127.0)),
        )
        aggs.append(F.count_if(F.size(vals) > 0).alias(f"m{i}"))
        aggs.append(F.count_if(nonblank).alias(f"n{i}"))
    totals = pub.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("name"), F.col(f"m{i}").cast("bigint").alias("messages"), F.col(f"n{i}").cast("bigint").alias("nonblank"))
            for i, n in enumerate(LEAK_NAMES)
        ]
    )
    return totals.select(F.explode(rows).alias("p")).select("p.*")


def read_redaction_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path lists as ordered, split paths (lines taken exactly as written)."""
    p = Inputs(spark, data_dir).path_lists()
    return p.where(F.col("path") != "").select(
        "list_name", F.col("line_no").cast("int").alias("line_no"), "path", F.split(F.col("path"), r"\.", -1).alias("segments")
    )


# DuckDB statement of read_redaction_paths.
READ_REDACTION_PATHS_SQL = """
SELECT list_name, CAST(line_no AS INTEGER) AS line_no, path, string_split(path, '.') AS segments
FROM redaction_paths WHERE path <> ''
"""

# DuckDB statement of effective_id_list: per list, the edits after its last clear;
# an id is on the list when its last add/remove is an add; added_at is the first add
# after its last remove.
EFFECTIVE_ID_LIST_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY edited_at, edit_id) AS ord FROM id_watchlist
), c AS (
  SELECT list_name, max(ord) AS last_clear FROM e WHERE op = 'clear' GROUP BY list_name
), a AS (
  SELECT e.* FROM e LEFT JOIN c USING (list_name)
  WHERE e.op IN ('add', 'remove') AND e.vehicle_id IS NOT NULL AND (c.last_clear IS NULL OR e.ord > c.last_clear)
), s AS (
  SELECT list_name, vehicle_id, arg_max(op, ord) AS last_op,
         max(CASE WHEN op = 'remove' THEN ord END) AS last_remove
  FROM a GROUP BY list_name, vehicle_id
)
SELECT a.list_name, a.vehicle_id, arg_min(a.edited_at, a.ord) AS added_at
FROM a JOIN s USING (list_name, vehicle_id)
WHERE s.last_op = 'add' AND a.op = 'add' AND (s.last_remove IS NULL OR a.ord > s.last_remove)
GROUP BY a.list_name, a.vehicle_id
"""
