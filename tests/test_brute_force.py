"""Jobs without a SQL statement, compared with plain-Python versions on the stored tables."""

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from roadveil.plans import map_jobs, message_jobs, redaction_jobs
from roadveil.plans.context import Inputs

EPS = 2.220446049250313e-14


def _cross(p, p2, q, q2):
    rx, ry = p2[1] - p[1], p2[0] - p[0]
    sx, sy = q2[1] - q[1], q2[0] - q[0]
    d = rx * sy - ry * sx
    if abs(d) <= EPS:
        return False
    qx, qy = q[1] - p[1], q[0] - p[0]
    t = (qx * sy - qy * sx) / d
    u = (qx * ry - qy * rx) / d
    return 0 <= t <= 1 and 0 <= u <= 1


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_crossing_edges(spark, sf001):
    edges = Inputs(spark, sf001).resolved_edges("state_roads").collect()
    want = set()
    for i, a in enumerate(edges):
        for b in edges[i + 1:]:
            if _cross((a.lat1, a.lon1), (a.lat2, a.lon2), (b.lat1, b.lon1), (b.lat2, b.lon2)):
                shared = bool({a.v1_id, a.v2_id} & {b.v1_id, b.v2_id})
                want.add((min(a.edge_id, b.edge_id), max(a.edge_id, b.edge_id), shared))
    got = {(r.edge_a, r.edge_b, r.shared_vertex) for r in map_jobs.crossing_edges(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_edges_touching_cells(spark, sf01):
    inp = Inputs(spark, sf01)
    edges = inp.resolved_edges("state_roads").collect()
    from roadveil.sources import shapes

    boxes = shapes.load_grids(inp.map_lines("rest_areas")).collect()
    want = set()
    for e in edges:
        for b in boxes:
            def inb(lat, lon):
                return b.sw_lat <= lat <= b.ne_lat and b.sw_lon <= lon <= b.ne_lon

            cs = [(b.sw_lat, b.sw_lon), (b.ne_lat, b.sw_lon), (b.ne_lat, b.ne_lon), (b.sw_lat, b.ne_lon)]
            i1, i2 = inb(e.lat1, e.lon1), inb(e.lat2, e.lon2)
            crosses = any(_cross((e.lat1, e.lon1), (e.lat2, e.lon2), cs[k], cs[(k + 1) % 4]) for k in range(4))
            if i1 or i2 or crosses:
                want.add((e.file_name, e.line_no, b.file_name, b.line_no, i1 and i2))
    got = {(r.edge_file, r.edge_line, r.box_file, r.box_line, r.inside) for r in map_jobs.edges_touching_cells(spark, sf01).collect()}
    assert got == want and len(got) > 0


def test_components_match_union_find(spark, sf001):
    edges = Inputs(spark, sf001).resolved_edges("state_roads").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(e.v1_id), find(e.v2_id)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    comp = {v: min(vs) for vs in members.values() for v in vs}
    sizes = {min(vs): len(vs) for vs in members.values()}
    ecount = Counter(comp[e.v1_id] for e in edges)
    got = {r.vertex_id: (r.component_id, r.size, r.edges) for r in map_jobs.road_graph_components(spark, sf001).collect()}
    assert got == {v: (c, sizes[c], ecount[c]) for v, c in comp.items()}


def test_distinct_edges(spark, sf001):
    inp = Inputs(spark, sf001)
    from pyspark.sql import functions as F

    from roadveil.sources import shapes

    rows = shapes.load_edges(inp.parsed_map.where(F.col("map_name").isin("state_roads", "corridor_mix"))).collect()
    groups = defaultdict(list)
    for r in rows:
        a, b = sorted([(r.lat1, r.lon1), (r.lat2, r.lon2)])
        groups[(a, b)].append(r.edge_id)
    want = {(a[0], a[1], b[0], b[1], len(ids), tuple(sorted(set(ids)))) for (a, b), ids in groups.items()}
    got = {(r.lat_a, r.lon_a, r.lat_b, r.lon_b, r.copies, tuple(r.edge_ids)) for r in map_jobs.distinct_edges(spark, sf001).collect()}
    assert got == want


def _half_up(d: Decimal) -> int:
    return int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _walk_names(x, out):
    if isinstance(x, dict):
        for k, v in x.items():
            out.add(k)
            _walk_names(v, out)
    elif isinstance(x, list):
        for v in x:
            _walk_names(v, out)


def test_find_field(spark, sf0001):
    inp = Inputs(spark, sf0001)
    from pyspark.sql import functions as F

    from roadveil.operators import messages

    objs = messages.validate(inp.feed).where(F.col("disposition") != "parse").select("topic_partition", "msg_offset", "value").collect()
    want = Counter()
    dec = json.JSONDecoder()
    for r in objs:
        d, _ = dec.raw_decode(r.value.lstrip())
        names = set()
        _walk_names(d, names)
        for n in redaction_jobs.FIND_NAMES:
            if n in names:
                want[(r.topic_partition, r.msg_offset, n)] += 1
    got = Counter((r.topic_partition, r.msg_offset, r.name) for r in redaction_jobs.find_field(spark, sf0001).collect())
    assert got == want


def test_top_talkers(spark, sf001):
    d = message_jobs.decode_core(spark, sf001).collect()
    c = Counter(r.vehicle_id for r in d if r.vehicle_id is not None)
    total = sum(c.values())
    top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.vehicle_id, r.messages) for r in message_jobs.top_talkers(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(top)]
    share = {r.vehicle_id: r.share for r in message_jobs.top_talkers(spark, sf001).collect()}
    assert share[top[0][0]] == pytest.approx(top[0][1] / total)


def _reach(node, segs):
    nodes = [node]
    for seg in segs:
        flat = []
        stack = list(nodes)
        while stack:
            n = stack.pop()
            if isinstance(n, list):
                stack.extend(n)
            else:
                flat.append(n)
        nodes = [n[seg] for n in flat if isinstance(n, dict) and seg in n]
    return nodes


def test_path_coverage(spark, sf0001):
    inp = Inputs(spark, sf0001)
    from pyspark.sql import functions as F

    from roadveil.operators import messages

    valid = messages.validate(inp.feed).where(F.col("disposition") == "success").select("value").collect()
    dec = json.JSONDecoder()
    docs = [dec.raw_decode(r.value.lstrip())[0] for r in valid]
    lines = inp.path_lists().where(F.col("path") != "").collect()
    want = {}
    for ln in lines:
        reached = [_reach(d, ln.path.split(".")) for d in docs]
        scalar = sum(any(not isinstance(x, (dict, list)) for x in r) for r in reached)
        want[(ln.list_name, ln.line_no)] = (ln.path, scalar, sum(len(r) > 0 for r in reached))
    got = {(r.list_name, r.line_no): (r.path, r.messages, r.reached) for r in redaction_jobs.path_coverage(spark, sf0001).collect()}
    assert got == want


def test_resolve_vertices_and_edge_metrics(spark, sf01):
    import math

    from roadveil.operators import roads
    from roadveil.sources import shapes

    inp = Inputs(spark, sf01)
    classed = roads.attach_road_class(shapes.load_edges(inp.map_lines("state_roads"))).collect()
    first = {}
    for e in sorted(classed, key=lambda r: (r.file_name, r.line_no)):
        first.setdefault(e.v1_id, (e.lat1, e.lon1))
        first.setdefault(e.v2_id, (e.lat2, e.lon2))
    got = {(r.file_name, r.line_no): r for r in map_jobs.resolve_vertices(spark, sf01).collect()}
    assert len(got) == len(classed)
    conflicts = 0
    for e in classed:
        r = got[(e.file_name, e.line_no)]
        assert (r.lat1, r.lon1) == first[e.v1_id] and (r.lat2, r.lon2) == first[e.v2_id]
        c1 = abs(e.lat1 - first[e.v1_id][0]) > EPS or abs(e.lon1 - first[e.v1_id][1]) > EPS
        c2 = abs(e.lat2 - first[e.v2_id][0]) > EPS or abs(e.lon2 - first[e.v2_id][1]) > EPS
        assert (r.conflict1, r.conflict2) == (c1, c2)
        conflicts += c1 or c2
    assert conflicts > 0

    R = 6378137.0
    metrics = {(m.file_name, m.line_no): m for m in map_jobs.edge_metrics(spark, sf01).collect()}
    for key, r in got.items():
        p1, p2, l1 = math.radians(r.lat1), math.radians(r.lat2), math.radians(r.lon1)
        dp, dl = p2 - p1, math.radians(r.lon2) - l1
        m = metrics[key]
        assert m.length_m == pytest.approx(R * math.hypot(dl * math.cos((p1 + p2) / 2), dp), rel=1e-12, abs=1e-9)
        h = 2 * R * math.asin(min(1.0, math.sqrt(math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2)))
        assert m.haversine_m == pytest.approx(h, rel=1e-12, abs=1e-9)
        b = (math.degrees(math.atan2(math.sin(dl) * math.cos(p2), math.cos(p1) * math.sin(p2) - math.sin(p1) * math.cos(p2) * math.cos(dl))) + 360) % 360
        assert m.bearing_deg == pytest.approx(b, abs=1e-9)
        bx, by = math.cos(p2) * math.cos(dl), math.cos(p2) * math.sin(dl)
        mid_lat = math.degrees(math.atan2(math.sin(p1) + math.sin(p2), math.sqrt((math.cos(p1) + bx) ** 2 + by ** 2)))
        mid_lon = (math.degrees(l1 + math.atan2(by, math.cos(p1) + bx)) + 540) % 360 - 180
        assert (m.mid_lat, m.mid_lon) == (pytest.approx(mid_lat, abs=1e-12), pytest.approx(mid_lon, abs=1e-12))
