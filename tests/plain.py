"""Plain-Python readings of safety messages, for tests to compare with."""

import json

from roadveil.operators.messages import CORE_PATH, FRAME_PAYLOAD_TYPE


def document(text):
    """The parsed document, each key with its first value; ValueError if the text holds anything else."""

    def refuse(constant):
        raise ValueError(constant)

    return json.loads(text or "", object_pairs_hook=lambda pairs: dict(reversed(pairs)), parse_constant=refuse)


def is_int32(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31


def fault(node, name, fits):
    """``missing``, ``other`` or None for a member of an object."""
    return "missing" if name not in node else None if fits(node[name]) else "other"


def disposition(text, fits=lambda core: None):
    """The disposition of a message; ``fits`` gets the core data once speed and position are numbers and may name a filter."""
    try:
        doc = document(text)
    except ValueError:
        return "parse"
    if not isinstance(doc, dict):
        return "parse"
    is_object, is_text = (lambda v: isinstance(v, dict)), (lambda v: isinstance(v, str))
    found = fault(doc, "metadata", is_object)
    found = found or fault(doc["metadata"], "sanitized", lambda v: isinstance(v, bool)) or fault(doc["metadata"], "payloadType", is_text)
    if found or doc["metadata"]["payloadType"] != FRAME_PAYLOAD_TYPE:
        return found or "missing"
    node = doc
    for step in CORE_PATH:
        if found := fault(node, step, is_object):
            return found
        node = node[step]
    if found := fault(node, "speed", is_int32):
        return found
    if "lat" not in node or "long" not in node:
        return "missing"
    if not (is_int32(node["lat"]) and is_int32(node["long"])):
        return "other"
    return fits(node) or fault(node, "id", is_text) or "success"


def core(text):
    node = document(text)
    for step in CORE_PATH:
        node = node[step]
    return node


def position(node):
    """Latitude and longitude in degrees, None where unavailable."""
    return (None if node["lat"] == 900000001 else node["lat"] * 1e-7), (None if node["long"] == 1800000001 else node["long"] * 1e-7)
