"""Redaction of open-schema message documents, entirely inside the JVM.

Every edit of one message is compiled into a single expression over the parsed
variant document.  The edits form a trie keyed by member name; at each object
on the trie the document is cast to ``MAP<STRING, VARIANT>``, members are
dropped with ``map_filter``, edited with ``transform_values`` and the object is
rebuilt with ``to_variant_object``.  Members off the trie are never touched,
so unknown fields and JSON nulls survive unchanged.

Arrays are walked element by element, also arrays directly inside arrays, at
any depth.  The expression stays linear in the size of the trie: a value
that might be an array is wrapped into a one-element array, transformed once
and unwrapped, so the per-object edit appears once in the plan.

Rules of path redaction (``paths``):

* a member named in :data:`SUBTREE_NAMES` reached at any step is removed whole;
* at the last segment a scalar member is removed, except the overwrites in
  :data:`NUMBER_OVERWRITES` and :data:`TEXT_OVERWRITES` for values of that type;
* a last segment that names an object or array looks for the same name again
  inside it, and so on down;
* a scalar before the last segment ends that branch, unless it has the name of
  the last segment: then it counts as reached;
* an absent member ends that branch without effect.

The expression looks inside one such object.  :func:`reach_down` comes first
and edits the few documents where members of one name lie deeper in each other.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadveil.functions import variant as V
from roadveil.operators.messages import CORE_PATH, DOC

# Members removed whole wherever a path reaches them.
SUBTREE_NAMES = ("doNotUse2", "doNotUse4", "status", "events", "lights")
# Required numeric leaves overwritten with the "unavailable" value instead of removed.
NUMBER_OVERWRITES = {"angle": "127"}
# Required text leaves overwritten instead of removed.
TEXT_OVERWRITES = {
    "wheelBrakes": '"80"',
    "transmission": '"unavailable"',
    "traction": '"unavailable"',
    "abs": '"unavailable"',
    "scs": '"unavailable"',
    "brakeBoost": '"unavailable"',
    "auxBrakes": '"unavailable"',
}

SetFn = Callable[[Column], Column]


@dataclass
class Node:
    """Edits below one member name."""

    set_fn: SetFn | None = None
    leaf: bool = False
    #: A scalar here counts as reached, although the path goes on.
    ends: bool = False
    remove_whole: bool = False
    known_object: bool = False
    children: dict[str, "Node"] = field(default_factory=dict)


@dataclass
class EditPlan:
    """A trie of edits, built step by step and compiled once."""

    root: dict[str, Node] = field(default_factory=dict)

    def _walk(self, segments) -> Node:
        level = self.root
        node = None
        for seg in segments:
            node = level.setdefault(seg, Node())
            level = node.children
        return node

    def mark_objects(self, segments) -> "EditPlan":
        """Declare every step of ``segments`` an object (checked by validation).

        Known objects are edited directly, without the array walk, which
        keeps the compiled expression shallow.
        """
        level = self.root
        for seg in segments:
            node = level.setdefault(seg, Node())
            node.known_object = True
            level = node.children
        return self

    def set_if_present(self, segments, fn: SetFn) -> "EditPlan":
        self._walk(segments).set_fn = fn
        return self

    def add_path(self, segments) -> "EditPlan":
        level = self.root
        for i, seg in enumerate(segments):
            node = level.setdefault(seg, Node())
            node.ends |= seg == segments[-1]
            if seg in SUBTREE_NAMES:
                node.remove_whole = True
                return self
            if i == len(segments) - 1:
                node.leaf = True
            level = node.children
        return self

    def compile(self, doc: Column, text: Column | None = None) -> Column:
        """The edited document; ``doc`` must be a JSON object (validated).

        ``text`` is the JSON that ``doc`` was parsed from.  With it, only
        documents that may hold an array inside an array are written out to
        be levelled; writing a variant costs more than all edits.
        """
        if not self.root:
            return doc

        def edited(nested: Column) -> Column:
            flat = F.when(nested, F.parse_json(_levelled(F.to_json(doc)))).otherwise(doc)
            return _bind(_edit_object(flat, self.root, 1), lambda e: F.when(nested, F.parse_json(_restored(F.to_json(e)))).otherwise(e))

        return _bind(_bind(F.to_json(doc), _has_nested) if text is None else may_nest(text), edited)


#: Elements that stand for the brackets of an array inside an array; texts of the document double the first character.
MARK = "\ue000"
OPENED, CLOSED = f'"{MARK}open"', f'"{MARK}close"'


def walk(value: object, path: list[str]) -> None:
    """Apply one path to parsed JSON, in place, however deep members of the same name lie in each other."""
    if isinstance(value, list):
        for element in value:
            walk(element, path)
    elif isinstance(value, dict) and path[0] in value:
        name, found = path[0], value[path[0]]
        if name in SUBTREE_NAMES:
            del value[name]
        elif isinstance(found, dict | list):
            walk(found, path[1:] or path)
        elif name == path[-1]:
            if name in NUMBER_OVERWRITES and isinstance(found, int | float) and not isinstance(found, bool):
                value[name] = json.loads(NUMBER_OVERWRITES[name])
            elif name in TEXT_OVERWRITES and isinstance(found, str):
                value[name] = json.loads(TEXT_OVERWRITES[name])
            else:
                del value[name]


@F.pandas_udf(StringType())
def walked(texts: pd.Series, paths: pd.Series) -> pd.Series:
    """Documents with all ``paths``, a JSON array of dotted paths, applied by :func:`walk`."""

    def edited(text: str | None, lines: str) -> str | None:
        if text is None:
            return None
        document = json.loads(text)
        for path in json.loads(lines):
            walk(document, path.split("."))
        return json.dumps(document, separators=(",", ":"))

    return pd.Series([edited(t, p) for t, p in zip(texts, paths, strict=True)], dtype=object)


def with_walked(df: DataFrame, paths: list[str], out: str, text_col: str = "value") -> DataFrame:
    """Add ``out``: the document with ``paths`` applied, where the name of a last segment lies in a member of that name, else NULL.

    ``text_col`` holds the JSON that the document was parsed from.  It tells
    which documents need a closer look, so that the others are not written out.
    """
    paths = [p for p in paths if p]
    names = sorted({re.escape(p.split(".")[-1]) for p in paths} - set(SUBTREE_NAMES))
    if not names:
        return df.withColumn(out, F.lit(None).cast("variant"))
    text = F.col(text_col)
    name = f'"({"|".join(names)})"\\s*:\\s*[\\[{{]'
    within = f'(?s){name}.*"\\1"\\s*:\\s*[\\[{{]'
    # A name may be written with escapes.
    likely = text.rlike(within) | F.contains(text, F.lit("\\"))
    rows = df.withColumn("_text", F.when(likely, F.to_json(DOC)))
    rows = rows.withColumn("_walked", walked(F.when(F.col("_text").rlike(within), F.col("_text")), F.lit(json.dumps(paths))))
    return rows.withColumn(out, F.try_parse_json("_walked")).drop("_text", "_walked")


def reach_down(df: DataFrame, paths: list[str], text_col: str = "value") -> DataFrame:
    """The rows with their documents ready for an :class:`EditPlan` with ``paths``, at any depth."""
    if not any(paths):
        return df
    return with_walked(df, paths, "_deep", text_col).withColumn(DOC, F.coalesce("_deep", DOC)).drop("_deep")


def _bind(x: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``fn`` on ``x`` with ``x`` referenced once in the plan."""
    return F.transform(F.array(x), fn)[0]


def _is_container(x: Column) -> Column:
    return V.is_object(x) | V.as_array(x).isNotNull()


def _overwrite_or_none(name: str, x: Column) -> Column | None:
    if name in NUMBER_OVERWRITES:
        return F.when(V.is_number(x), V.json_literal(NUMBER_OVERWRITES[name]))
    if name in TEXT_OVERWRITES:
        return F.when(V.is_text(x), V.json_literal(TEXT_OVERWRITES[name]))
    return None


def _removed(name: str, node: Node, x: Column) -> Column | None:
    """Condition under which member ``name`` (value ``x``) is dropped."""
    if node.remove_whole:
        return F.lit(True)
    if node.leaf or node.ends:
        if node.set_fn is not None:
            return F.lit(True)
        keep = _overwrite_or_none(name, x)
        scalar = ~_is_container(x)
        if keep is None:
            return scalar
        return scalar & keep.isNull()
    return None


def _edited(name: str, node: Node, x: Column, d5: int) -> Column | None:
    """New value of member ``name`` (value ``x``), or None when unchanged."""
    if node.remove_whole:
        return None
    if node.set_fn is not None:
        return node.set_fn(x)
    children = {k: n for k, n in node.children.items() if n.set_fn or n.leaf or n.remove_whole or n.children}
    if node.leaf and d5 > 0:
        children.setdefault(name, Node(leaf=True))
    if not children:
        inner = x
    elif node.known_object and not node.leaf:
        inner = F.when(V.is_object(x), _edit_object(x, children, d5)).otherwise(x)
    else:
        inner = _descend(x, children, d5 - 1 if node.leaf else d5)
    if node.leaf or node.ends:
        keep = _overwrite_or_none(name, x)
        if keep is not None:
            return F.coalesce(keep, inner)
    return inner if children else None


def _edit_object(x: Column, trie: dict[str, Node], d5: int) -> Column:
    m = F.try_variant_get(x, "$", "map<string,variant>")
    drops = list(trie.items())

    def drop_cond(k, v):
        c = F.lit(False)
        for name, node in drops:
            r = _removed(name, node, v)
            if r is not None:
                c = c | ((k == name) & r)
        return c

    if any(_removed(name, node, F.lit(None)) is not None for name, node in drops):
        m = F.map_filter(m, lambda k, v: ~drop_cond(k, v))
    conds = [name for name, node in trie.items() if not node.remove_whole]
    if conds:

        def new_value(k, v):
            out = None
            for name in conds:
                e = _edited(name, trie[name], v, d5)
                if e is None:
                    continue
                out = F.when(k == name, e) if out is None else out.when(k == name, e)
            return v if out is None else out.otherwise(v)

        m = F.transform_values(m, new_value)
    return F.to_variant_object(m)


def _descend(x: Column, trie: dict[str, Node], d5: int = 1) -> Column:
    """Apply ``trie`` to an object, or to every object of an array."""
    edit = lambda v: F.when(V.is_object(v), _edit_object(v, trie, d5)).otherwise(v)
    elements = F.when(V.is_nonempty_array(x), V.as_array(x)).otherwise(F.array(x))
    return _bind(F.transform(elements, edit), lambda o: F.when(V.is_nonempty_array(x), F.to_variant_object(o)).otherwise(o[0]))


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _has_nested(text: Column) -> Column:
    """Whether compact JSON may hold an array inside an array; only there does a bracket follow ``[`` or ``,``."""
    return F.contains(text, F.lit("[[")) | F.contains(text, F.lit(",["))


def may_nest(text: Column) -> Column:
    """:func:`_has_nested` of JSON with any white space."""
    return text.rlike(r"[\[,]\s*\[")


def _levelled(text: Column) -> Column:
    """Compact JSON with the elements of arrays inside arrays, at any depth, moved up between two marks.

    Escapes hide quotes and brackets in strings first, so what is left of
    them is structure.  An array is an element, not a member, if ``[`` or ``,``
    stands before it, and if no ``}`` and no next member follows it.
    """
    quoted = F.split(_replaced(text, ("\\\\", "\\u005c"), ('\\"', "\\u0022")), '"', -1)
    hidden = F.transform(quoted, lambda s, i: F.when(i % 2 == 1, _replaced(s, ("[", "\\u005b"), ("]", "\\u005d"), (MARK, MARK * 2))).otherwise(s))
    closed = F.regexp_replace(F.array_join(hidden, '"'), r'\](?=\]|,(?!"[^"]*+":))', f",{CLOSED}")
    return _replaced(F.regexp_replace(closed, r"(?<=[\[,])\[", f"{OPENED},"), (f"{OPENED},,{CLOSED}", f"{OPENED},{CLOSED}"))


def _restored(text: Column) -> Column:
    """Undo :func:`_levelled`."""
    return _replaced(text, (f"{OPENED},{CLOSED}", "[]"), (f"{OPENED},", "["), (f",{CLOSED}", "]"), (MARK * 2, MARK))


# ---------------------------------------------------------------------------
# Building blocks of the published document.

META = ("metadata",)
CORE = tuple(CORE_PATH)


def scrub_metadata(plan: EditPlan) -> EditPlan:
    """``sanitized`` = true; ``originIp`` and ``asn1`` blanked where present."""
    plan.mark_objects(META)
    plan.mark_objects(CORE)
    plan.set_if_present(META + ("sanitized",), lambda x: V.json_literal("true"))
    plan.set_if_present(META + ("originIp",), lambda x: V.json_literal('""'))
    plan.set_if_present(META + ("asn1",), lambda x: V.json_literal('""'))
    return plan


def replace_id(plan: EditPlan, new_id: Column, only_when: Column | None = None) -> EditPlan:
    """Replace ``coreData.id`` by ``new_id`` (a string Column), optionally only when a flag holds."""
    if only_when is None:
        plan.set_if_present(CORE + ("id",), lambda x: V.to_variant(new_id))
    else:
        plan.set_if_present(CORE + ("id",), lambda x: F.when(only_when, V.to_variant(new_id)).otherwise(x))
    return plan


def zero_size(plan: EditPlan) -> EditPlan:
    plan.set_if_present(CORE + ("size", "width"), lambda x: V.json_literal("0"))
    plan.set_if_present(CORE + ("size", "length"), lambda x: V.json_literal("0"))
    return plan


def add_paths(plan: EditPlan, paths: list[str]) -> EditPlan:
    for p in paths:
        if p != "":
            plan.add_path(p.split("."))
    return plan


# ---------------------------------------------------------------------------
# Identifiers.


def random_id() -> Column:
    """Eight random lower-case hex digits per row (from a version-4 UUID).

    The first eight digits of a random UUID carry 32 random bits; the
    generator is seeded per partition, so a retried task reproduces them.
    """
    return F.substring(F.expr("uuid()"), 1, 8)


def keyed_id(secret: str, *key_cols: Column) -> Column:
    """Eight hex digits of HMAC-SHA-256(secret, record key).

    The key is the record's position (topic, partition, offset), so replays
    and reruns publish the same id while the vehicle id plays no part.
    """
    block = 64
    k = secret.encode("utf-8")
    if len(k) > block:
        k = hashlib.sha256(k).digest()
    k = k.ljust(block, b"\x00")
    ipad = bytes(b ^ 0x36 for b in k)
    opad = bytes(b ^ 0x5C for b in k)
    msg = F.encode(F.concat_ws("\u0000", *[c.cast("string") for c in key_cols]), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), msg), 256))
    return F.substring(F.sha2(F.concat(F.lit(opad), inner), 256), 1, 8)


def core_id_text() -> Column:
    return V.text_value(V.member(F.col(DOC), *CORE, "id"))


def listed_flag(df: DataFrame, ids: list[str] | DataFrame | None, out: str = "listed") -> DataFrame:
    """Flag rows whose ``coreData.id`` equals a list entry exactly.

    ``None`` means no list: every row is listed.  A literal list becomes an
    ``InSet`` test; a list table is deduplicated and joined, broadcast only
    when its counted size is small.
    """
    vid = core_id_text()
    if ids is None:
        return df.withColumn(out, F.lit(True))
    if isinstance(ids, (list, tuple)):
        return df.withColumn(out, F.coalesce(vid.isin(*ids), F.lit(False)) if ids else F.lit(False))
    lst = ids.select(F.col(ids.columns[0]).alias("_lid")).distinct().withColumn("_hit", F.lit(True))
    n = lst.count()
    side = F.broadcast(lst) if n <= 1_000_000 else lst
    j = df.withColumn("_vid", vid).join(side, F.col("_vid") == F.col("_lid"), "left")
    return j.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_vid", "_lid", "_hit")


def serialize(doc: Column) -> Column:
    return F.to_json(doc)


# ---------------------------------------------------------------------------
# Search: leak audits and path coverage.


def member_names_present(doc: Column, names: list[str]) -> list[Column]:
    """Per name, whether some object at any depth has a member of that name."""
    return member_names_in(serialize(doc), names)


def member_names_in(text: Column, names: list[str]) -> list[Column]:
    """:func:`member_names_present` of a document that is already serialized.

    Compact JSON of the variant has every member key right after ``{`` or
    ``,`` and right before ``":``; a quote inside a string value is always
    escaped, so the two markers match keys only.
    """
    out = []
    for n in names:
        token = json.dumps(n)
        out.append(F.contains(text, F.lit("{" + token + ":")) | F.contains(text, F.lit("," + token + ":")))
    return out


def levelled(doc: Column) -> Column:
    """The document with arrays inside arrays levelled, for :func:`reached_nodes`."""
    text = F.to_json(doc)
    return F.when(_has_nested(text), F.parse_json(_levelled(text))).otherwise(doc)


def reached_nodes(doc: Column, segments: list[str]) -> Column:
    """All values that a dotted path reaches in a :func:`levelled` document, walking arrays at every step."""
    nodes = F.array(doc)
    for seg in segments:
        nodes = members_of(nodes, seg)
    return nodes


def members_of(nodes: Column, name: str) -> Column:
    """The members ``name`` of an array of values and of the elements of those that are arrays."""
    nodes = F.flatten(F.transform(nodes, lambda n: F.when(V.is_nonempty_array(n), V.as_array(n)).otherwise(F.array(n))))
    return F.filter(F.transform(nodes, lambda n: V.member(n, name)), lambda n: n.isNotNull())


def with_reached(df: DataFrame, paths: list[str]) -> tuple[DataFrame, list[Column]]:
    """Add what each path reaches in the :func:`levelled` document, as :func:`reached_nodes`; steps that paths share are taken once."""
    steps = {(): F.array(DOC)}
    split = [tuple(p.split(".")) for p in paths]
    for depth in range(1, max(map(len, split), default=0) + 1):
        ends = dict.fromkeys(p[:depth] for p in split if len(p) >= depth)
        names = {end: f"_reached{depth}_{i}" for i, end in enumerate(ends)}
        df = df.select("*", *(members_of(steps[end[:-1]], end[-1]).alias(name) for end, name in names.items()))
        steps |= {end: F.col(name) for end, name in names.items()}
    return df, [steps[p] for p in split]


def is_scalar(x: Column) -> Column:
    return ~_is_container(x)
