"""Redaction compared with a plain-Python walk of the same rules, on built and stored messages."""

import copy
import json

from pyspark.sql import functions as F

from roadveil.operators import messages, redact
from roadveil.operators.messages import FRAME_PAYLOAD_TYPE
from tests import plain

SUBTREES = set(redact.SUBTREE_NAMES)
NUM = {"angle": 127}
TXT = {"wheelBrakes": "80", "transmission": "unavailable", "traction": "unavailable", "abs": "unavailable",
       "scs": "unavailable", "brakeBoost": "unavailable", "auxBrakes": "unavailable"}


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def walk(node, segs):
    """Plain-Python walk of one path over parsed JSON (mutates ``node``)."""
    if isinstance(node, list):
        for e in node:
            walk(e, segs)
        return
    if not isinstance(node, dict) or segs[0] not in node:
        return
    k, last = segs[0], segs[-1]
    v = node[k]
    if k in SUBTREES:
        del node[k]
    elif isinstance(v, (dict, list)):
        walk(v, segs[1:] if len(segs) > 1 else segs)
    elif k == last:
        if k in NUM and is_num(v):
            node[k] = NUM[k]
        elif k in TXT and isinstance(v, str):
            node[k] = TXT[k]
        else:
            del node[k]


def plain_walk_paths(doc, paths):
    doc = copy.deepcopy(doc)
    for p in paths:
        if p:
            walk(doc, p.split("."))
    return doc


# Made-up message with nested arrays, nulls and unknown members.
DOC = {
    "metadata": {"sanitized": False, "payloadType": FRAME_PAYLOAD_TYPE, "originIp": 5, "extra": None},
    "payload": {"data": {"value": {"BasicSafetyMessage": {
        "coreData": {"id": "ABCD0001", "speed": 900, "lat": 1, "long": 2, "angle": 12, "transmission": 3,
                     "brakes": {"wheelBrakes": "00", "abs": None}, "size": {"width": 9}, "unknown": [1, {"x": None}]},
        "partII": [
            {"partII-Id": 0, "partII-Value": {"VehicleSafetyExtensions": {
                "events": {"value": "1"}, "lights": 4,
                "pathHistory": {"crumbData": [{"timeOffset": 1, "latOffset": 2}, [{"timeOffset": 3}], 7]}}}},
            {"partII-Id": 2, "partII-Value": {"SupplementalVehicleExtensions": {
                "status": {"statusDetails": 1}, "doNotUse1": {"rainRate": 4, "isRaining": "no"}}}},
        ]}}}},
}
PATHS = [
    "payload.data.value.BasicSafetyMessage.partII.partII-Value.VehicleSafetyExtensions.pathHistory.crumbData.timeOffset",
    "payload.data.value.BasicSafetyMessage.coreData.angle",
    "payload.data.value.BasicSafetyMessage.coreData.transmission",
    "payload.data.value.BasicSafetyMessage.coreData.brakes.wheelBrakes",
    "payload.data.value.BasicSafetyMessage.coreData.brakes.abs",
    "payload.data.value.BasicSafetyMessage.partII.partII-Value.VehicleSafetyExtensions.lights",
    "payload.data.value.BasicSafetyMessage.partII.partII-Value.VehicleSafetyExtensions.events",
    "payload.data.value.BasicSafetyMessage.partII.partII-Value.SupplementalVehicleExtensions.status.statusDetails",
    "payload.data.value.BasicSafetyMessage.partII.partII-Value.SupplementalVehicleExtensions.doNotUse1.rainRate",
    "payload.data.value.BasicSafetyMessage.coreData.noSuchField",
    "payload.data.value.BasicSafetyMessage.coreData.brakes",
    "metadata.extra ",
]


def run_paths(spark, docs, paths):
    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "msg_offset long, value string")
    df = messages.with_document(df)
    plan = redact.EditPlan().mark_objects(redact.META).mark_objects(redact.CORE)
    redact.add_paths(plan, paths)
    df = redact.reach_down(df, paths)
    out = df.select("msg_offset", redact.serialize(plan.compile(F.col(messages.DOC))).alias("v")).collect()
    return {r.msg_offset: json.loads(r.v) for r in out}


def test_paths_match_plain_walk(spark):
    got = run_paths(spark, [DOC], PATHS)[0]
    assert got == plain_walk_paths(DOC, PATHS)
    core = got["payload"]["data"]["value"]["BasicSafetyMessage"]["coreData"]
    assert core["angle"] == 127 and "transmission" not in core and core["brakes"] == {"wheelBrakes": "80"}
    assert core["unknown"] == [1, {"x": None}] and got["metadata"]["extra"] is None


def test_paths_on_stored_messages(spark, sf0001):
    from roadveil.plans.context import Inputs

    inp = Inputs(spark, sf0001)
    paths = inp.paths("standard") + inp.paths("strict")
    valid = messages.validate(inp.feed).where("disposition = 'success'").select("value").collect()
    docs = [json.loads(r.value.split("} trailing")[0] + ("}" if "} trailing" in r.value else "")) for r in valid]
    got = run_paths(spark, docs, paths)
    for i, d in enumerate(docs):
        assert got[i] == plain_walk_paths(d, paths)


def test_scrub_id_and_size(spark):
    df = spark.createDataFrame([(0, json.dumps(DOC))], "msg_offset long, value string")
    df = messages.with_document(df)
    plan = redact.zero_size(redact.replace_id(redact.scrub_metadata(redact.EditPlan()), F.lit("0badc0de")))
    once = plan.compile(F.col(messages.DOC))
    r = df.select(redact.serialize(once).alias("v")).first()
    got = json.loads(r.v)
    assert got["metadata"] == {"sanitized": True, "payloadType": FRAME_PAYLOAD_TYPE, "originIp": "", "extra": None}
    core = got["payload"]["data"]["value"]["BasicSafetyMessage"]["coreData"]
    assert core["id"] == "0badc0de" and core["size"] == {"width": 0}
    twice = df.select(redact.serialize(plan.compile(once)).alias("v")).first()
    assert json.loads(twice.v) == got


def test_random_and_keyed_ids(spark):
    df = spark.range(2000).select(F.col("id").alias("off"), F.lit("t").alias("topic"))
    r = df.select(redact.random_id().alias("a"), redact.keyed_id("s1", F.col("topic"), F.col("off")).alias("k1"),
                  redact.keyed_id("s1", F.col("topic"), F.col("off")).alias("k1b"),
                  redact.keyed_id("s2", F.col("topic"), F.col("off")).alias("k2")).collect()
    import re

    assert all(re.fullmatch("[0-9a-f]{8}", x.a) and re.fullmatch("[0-9a-f]{8}", x.k1) for x in r)
    assert len({x.a for x in r}) > 1990
    assert all(x.k1 == x.k1b for x in r) and sum(x.k1 == x.k2 for x in r) < 3
    import hashlib
    import hmac

    want = hmac.new(b"s1", "t\u00000".encode(), hashlib.sha256).hexdigest()[:8]
    assert r[0].k1 == want


def test_member_search(spark):
    text = json.dumps({"a": [{"status": None}], "b": "timeOffset", "c": {"x": '"lights":'}})
    df = spark.createDataFrame([(text,)], "value string")
    df = messages.with_document(df)
    flags = df.select(*redact.member_names_present(F.col(messages.DOC), ["status", "timeOffset", "lights"])).first()
    assert list(flags) == [True, False, False]


def test_values_under_nested_arrays_are_found(spark):
    """Made-up documents with a member under three and five arrays."""
    from roadveil.functions import variant as V

    docs = [('{"a":[[[{"t":1}]]]}',), ('{"a":[[[[[{"t":1}]]]],{"t":3}]}',)]
    df = spark.createDataFrame(docs, "value string").select(V.parse(F.col("value")).alias("doc"))
    assert [r.n for r in df.select(F.size(redact.reached_nodes(redact.levelled(F.col("doc")), ["a", "t"])).alias("n")).collect()] == [1, 2]


def test_paths_reach_through_any_number_of_arrays(spark):
    """Made-up documents whose objects lie under up to twelve arrays, beside empty arrays, texts with brackets and nulls."""
    deep = {"t": 1, "keep": "[[,]]\\", "say \"[": ["],[", "\ue000open", []], "n": [[], {}]}
    docs = [{"a": [[[{"t": 1}]]]}, {"a": [[], [1, [2, [[deep, None], []]], "x"], {"t": 3, "b": [[[{"t": 4}]]]}, [0.5]]}]
    for _ in range(12):
        deep = [deep]
    docs.append({"a": deep})
    got = run_paths(spark, docs, ["a.t", "a.b.t"])
    assert got == {i: plain_walk_paths(d, ["a.t", "a.b.t"]) for i, d in enumerate(docs)}
    assert '"t"' not in json.dumps(got)


def test_paths_go_all_the_way_down(spark):
    """Made-up documents with members of one name in each other, and scalars before a path's last segment."""
    deep = {"a": 1, "keep": 1.5}
    for _ in range(9):
        deep = {"a": deep, "b": [{"a": "x"}, 7]}
    docs = [{"a": {"a": {"a": {"a": 1}}}}, deep, {"a": [[{"a": [{"a": [{"a": None, "k": []}]}]}]]}, {"a": {"b": {"a": 5}}}, {"a": 5}, {"c": {"angle": {"angle": {"angle": {"angle": 4}}}}}]
    docs += [{"d": {"e": 3}}, {"d": {"e": {"d": {"e": 3}}}}, {"d": 4}]
    paths = ["a", "a.b.a", "c.angle", "d.e.d.e"]
    assert run_paths(spark, docs, paths) == {i: plain_walk_paths(d, paths) for i, d in enumerate(docs)}
    assert run_paths(spark, docs[:1], ["a"])[0] == {"a": {"a": {"a": {}}}}


def test_source_text_tells_which_documents_to_level(spark):
    """Made-up documents with white space between their brackets and names written with escapes."""
    texts = ['{"a" : [ [ {"t" : 1, "k" : 2} ] , [] ]}', '{"\\u0061" : {"a" : {"a" : {"a" : 1}, "k" : 3}}}', '{"a": {"t": 1}, "b": ",["}']
    paths = ["a.t", "a"]
    rows = redact.reach_down(messages.with_document(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, value string")), paths)
    plan = redact.add_paths(redact.EditPlan(), paths)
    got = {r.n: json.loads(r.v) for r in rows.select("n", redact.serialize(plan.compile(F.col(messages.DOC), F.col("value"))).alias("v")).collect()}
    assert got == {i: plain_walk_paths(json.loads(t), paths) for i, t in enumerate(texts)}


def count_scalars(v):
    return sum(map(count_scalars, v.values() if isinstance(v, dict) else v)) if isinstance(v, dict | list) else 1


def test_drives_like_plain_walk(spark, data_root):
    """All stored drives, with arrays nested up to nine levels and members of one name in each other."""
    from roadveil.plans.context import Inputs
    from roadveil.plans.redaction_jobs import redact_paths_deep

    folder = f"{data_root}/sf0.1"
    inp = Inputs(spark, folder)
    docs = {r.message_id: plain.document(r.value) for r in inp.table("drive_messages").collect() if plain.disposition(r.value) == "success"}
    lists = {name: inp.paths(name) for name in {r.list_name for r in inp.path_lists().collect()}}
    got = redact_paths_deep(spark, folder).collect()
    assert len(got) == len(docs) * len(lists) > 0
    for r in got:
        want = plain_walk_paths(docs[r.message_id], lists[r.list_name])
        assert json.loads(r.value) == want
        assert r.removed == count_scalars(docs[r.message_id]) - count_scalars(want)
