"""Every check of message validation, on messages built by the test (all values made up)."""

import json
from collections import Counter

from roadveil.operators import messages
from roadveil.operators.messages import FRAME_PAYLOAD_TYPE
from tests import plain


def good(**core):
    c = {"id": "A1B2C3D4", "speed": 870, "lat": 397000000, "long": -1045000000, "secMark": 100, "msgCnt": 5}
    c.update(core)
    c = {k: v for k, v in c.items() if v is not ...}
    return {
        "metadata": {"sanitized": False, "payloadType": FRAME_PAYLOAD_TYPE, "originIp": "10.0.0.1"},
        "payload": {"data": {"value": {"BasicSafetyMessage": {"coreData": c}}}},
    }


def raw(doc):
    return json.dumps(doc)


CASES = [
    (None, "parse"),
    ("", "parse"),
    ("not json", "parse"),
    ("[1, 2]", "parse"),
    ('"text"', "parse"),
    (raw({"payload": {}}), "missing"),
    (raw({"metadata": "x", "payload": {}}), "other"),
    (raw({"metadata": {"payloadType": FRAME_PAYLOAD_TYPE}}), "missing"),
    (raw({"metadata": {"sanitized": "false", "payloadType": FRAME_PAYLOAD_TYPE}}), "other"),
    (raw({"metadata": {"sanitized": None, "payloadType": FRAME_PAYLOAD_TYPE}}), "other"),
    (raw({"metadata": {"sanitized": False}}), "missing"),
    (raw({"metadata": {"sanitized": False, "payloadType": 7}}), "other"),
    (raw({"metadata": {"sanitized": False, "payloadType": "old.Payload"}}), "missing"),
    (raw({"metadata": {"sanitized": False, "payloadType": FRAME_PAYLOAD_TYPE}}), "missing"),
    (raw({"metadata": {"sanitized": False, "payloadType": FRAME_PAYLOAD_TYPE}, "payload": "x"}), "other"),
    (raw({"metadata": {"sanitized": False, "payloadType": FRAME_PAYLOAD_TYPE}, "payload": {"data": {"value": {}}}}), "missing"),
    (raw(good(speed=...)), "missing"),
    (raw(good(speed="870")), "other"),
    (raw(good(speed=8.7)), "other"),
    (raw(good(speed=1e3)), "other"),
    (raw(good(speed=3000000000)), "other"),
    (raw(good(speed=None)), "other"),
    (raw(good(lat=...)), "missing"),
    (raw(good(long="x")), "other"),
    (raw(good(lat=2**31)), "other"),
    (raw(good(id=...)), "missing"),
    (raw(good(id=12)), "other"),
    (raw(good()), "success"),
    (raw(good(speed=8191, lat=900000001)), "success"),
    ("  \n" + json.dumps(good(), indent=2), "success"),
    # Text after the document, made up to look like more of it.
    (raw(good()) + " \n\t", "success"),
    (raw(good()) + " x", "parse"),
    (raw(good()) + "] x", "parse"),
    (raw(good()) + '] {"a":1}', "parse"),
    (raw(good()) + ",", "parse"),
    (raw(good()) + ',"\ue000end"] {}', "parse"),
    (raw(good()) + raw(good()), "parse"),
    # Repeated keys: the first value counts.
    (raw(good()).replace('"speed": 870', '"speed": 870, "speed": "x"'), "success"),
    (raw(good()).replace('"speed": 870', '"speed": "x", "speed": 870'), "other"),
    (raw(good())[:-1] + ', "metadata": 5, "x": {"k": 1, "k": 2}}', "success"),
    (raw(good())[:-1] + ', "metadata": 5} x', "parse"),
    (raw(good())[:-1] + ', "metadata": 5, "n": NaN}', "parse"),
]


def test_validation_steps(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "msg_offset long, value string")
    got = {r.msg_offset: r.disposition for r in messages.validate(df).collect()}
    for i, (v, want) in enumerate(CASES):
        assert got[i] == want, (v, got[i], want)


def test_decoded_units_and_sentinels(spark):
    docs = [raw(good()), raw(good(speed=8191, lat=900000001, long=1800000001)), raw(good(id=5, secMark=1.5))]
    df = spark.createDataFrame(list(enumerate(docs)), "msg_offset long, value string")
    rows = {r.msg_offset: r for r in messages.decode(df).collect()}
    assert rows[0].speed_mps == 870 * 0.02 and rows[0].lat == 397000000 * 1e-7 and rows[0].lon == -1045000000 * 1e-7
    assert rows[0].vehicle_id == "A1B2C3D4" and rows[0].sec_mark == 100 and rows[0].msg_cnt == 5
    assert rows[1].speed_mps is None and rows[1].lat is None and rows[1].lon is None
    assert rows[2].vehicle_id is None and rows[2].sec_mark is None


def test_speed_and_geofence_interleave(spark):
    """A too-slow message without lat is 'speed'; filters off skip their step."""
    slow_no_lat = raw(good(speed=10, lat=...))
    df = spark.createDataFrame([(0, slow_no_lat)], "msg_offset long, value string")
    c = messages.with_checks(df)
    r = c.select(messages.disposition((2.235, 35.763), None).alias("d"), messages.disposition(None, None).alias("off")).first()
    assert (r.d, r.off) == ("speed", "missing")


def test_stored_messages_like_plain_python(spark, data_root):
    """All stored messages, with their trailing text and repeated keys."""
    feed = spark.read.parquet(f"{data_root}/sf0.1/bsm_feed.parquet")
    got = Counter((r.value, r.disposition) for r in messages.validate(feed).select("value", "disposition").collect())
    assert got == Counter((r.value, plain.disposition(r.value)) for r in feed.select("value").collect())
