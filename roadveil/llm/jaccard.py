"""Similarity join of word n-gram sets with signature trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import stored
from roadveil.llm.wordhash import mixed, windows, word_hashes
from roadveil.operators.components import component_labels

#: Bits of a set's bitmap, and sets in a leaf of the tree.
BITS, LEAF = 4096, 32
#: Chance that a linked pair shares no bucket.
MISS = 1e-9
#: Most hash functions spent on a text's buckets, unless a low similarity needs more.
FUNCTIONS = 320
#: Sets that one task compares with each other; larger neighbourhoods are dealt out as pairs of blocks.
BLOCK = 6000


def shingle_set(text: bytes | None, words_each: int) -> np.ndarray:
    """The distinct ``words_each``-word shingles, sorted, A-Z lower-cased; a shorter text is one shingle."""
    words = word_hashes((text or b"").lower())
    return np.unique(windows(words, min(words_each, max(len(words), 1))))


def bucket_plan(similarity: float) -> tuple[int, int]:
    """``(rows, bands)``: the most selective buckets that keep the chance of a miss under :data:`MISS`."""
    best = (1, 1)
    for rows in range(1, 33):
        agree = similarity**rows
        bands = 1 if agree == 1 else math.ceil(math.log(MISS) / math.log1p(-agree))
        if rows == 1 or rows * bands <= FUNCTIONS:
            best = (rows, bands)
    return best


class Buckets:
    """Bucket keys of a set: ``bands`` groups of ``rows`` minimum hashes."""

    def __init__(self, similarity: float):
        self.rows, self.bands = bucket_plan(similarity)
        rng = np.random.default_rng(11)
        n = self.rows * self.bands
        self.factor = (rng.integers(0, 1 << 31, n, dtype=np.uint64) * 2 + 1).astype(np.uint32)
        self.shift = rng.integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32)
        self.powers = np.array([pow(0xD1342543DE82EF95, i, 1 << 64) for i in range(self.rows)], dtype=np.uint64)
        self.names = np.arange(1, self.bands + 1, dtype=np.uint64)

    def __call__(self, items: np.ndarray) -> np.ndarray:
        short = (items >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(short), 512):
            x = short[at : at + 512, None] * self.factor + self.shift
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            np.minimum(least, x.min(0), out=least)
        bands = (mixed(least.astype(np.uint64)).reshape(self.bands, self.rows) * self.powers).sum(1, dtype=np.uint64)
        return mixed(bands + self.names).view(np.int64)


class SignatureTree:
    """Sets under nodes that hold the union of their bitmaps and the range of their sizes.

    ``spare`` of a node is the most items that any of its sets has beyond one
    for each of its bits.  Two nodes' sets can share no more items than the
    nodes share bits, plus the smaller spare.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS), dtype=bool)
        for row, s in zip(bits, sets, strict=True):
            row[(s & np.uint64(BITS - 1)).astype(np.int64)] = True
        self.maps = np.packbits(bits, axis=1).view(np.uint64)
        self.spare = self.sizes - np.bitwise_count(self.maps).sum(1)
        self.root = self._node(np.arange(len(sets)))

    def _node(self, members: np.ndarray) -> dict:
        node = {"members": members, "map": np.bitwise_or.reduce(self.maps[members]), "low": self.sizes[members].min(), "high": self.sizes[members].max(), "spare": self.spare[members].max()}
        if len(members) > LEAF:
            ordered = members[np.argsort(self.sizes[members], kind="stable")]
            node["below"] = [self._node(half) for half in np.array_split(ordered, 2)]
        return node


def link_classes(tree: SignatureTree, similarity: float, other: SignatureTree | None = None) -> np.ndarray:
    """A class number for each set, equal where a chain of similar pairs leads from one to the other.

    Both trees are walked together.  A pair of nodes is left as soon as its
    largest possible overlap is too small, and sets that are in one class
    already are not compared again.  With ``other`` only pairs across the
    trees are linked; its sets are numbered after those of ``tree``.
    """
    sides = (tree, other or tree)
    sets = tree.sets + (other.sets if other else [])
    far = len(tree.sets) if other else 0
    classes = np.arange(len(sets))
    share = similarity / (1 + similarity) - 1e-12

    def leaves(a: np.ndarray, b: np.ndarray) -> None:
        x, y = sides
        common = np.bitwise_count(x.maps[a][:, None] & y.maps[b]).sum(2) + np.minimum(x.spare[a][:, None], y.spare[b])
        possible = common >= share * (x.sizes[a][:, None] + y.sizes[b])
        for i, at in enumerate(a):
            while True:
                ready = np.flatnonzero(possible[i] & (classes[b + far] != classes[at]))
                if not len(ready):
                    break
                j = ready[0]
                possible[i, j] = False
                p, q = sets[at], sets[b[j] + far]
                both = len(np.intersect1d(p, q, assume_unique=True))
                if round(both * 1e6) >= round(similarity * 1e6) * (len(p) + len(q) - both):
                    classes[classes == classes[b[j] + far]] = classes[at]

    stack = [(sides[0].root, sides[1].root)]
    while stack:
        a, b = stack.pop()
        overlap = np.bitwise_count(a["map"] & b["map"]).sum() + min(a["spare"], b["spare"])
        if a["high"] < similarity * b["low"] or b["high"] < similarity * a["low"] or overlap < share * (a["low"] + b["low"]):
            continue
        if a is b and "below" in a:
            left, right = a["below"]
            stack += [(left, right), (left, left), (right, right)]
        elif "below" in a and (len(a["members"]) >= len(b["members"]) or "below" not in b):
            stack += [(half, b) for half in a["below"]]
        elif "below" in b:
            stack += [(a, half) for half in b["below"]]
        else:
            leaves(a["members"], b["members"])
    return classes


def hub_links(entries: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all sets of each bucket, from rows of a ``set`` and the smallest set ``a`` of one of its buckets.

    A set is linked to the smallest of its hubs only, and that one to the others.  Sets that share many
    buckets share most hubs too, so large groups of near copies need few links beyond one for each set.
    """
    least = entries.groupBy("set").agg(F.min("a").alias("a"), F.collect_set("a").alias("hubs"))
    return least.select("a", F.explode(F.array_union("hubs", F.array("set"))).alias("b")).where("a < b").distinct()


def similar_documents(
    docs: DataFrame, words_each: int = 5, similarity: float = 0.8, block: int = BLOCK, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row: the smallest id that links lead to, itself included.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least ``similarity``.  Equal sets are one class from the start.  Classes
    that share a bucket of minimum hashes form neighbourhoods; a linked pair
    misses all its buckets with a chance under one in a billion.  Within a
    neighbourhood signature trees find the links exactly.  A neighbourhood of
    more than ``block`` sets is cut into blocks, and each pair of blocks is a
    task of its own.

    A null text and a text without words have an empty set, which links with
    nothing.  Rows that repeat are linked; a null id is no smallest id unless
    its component has no other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(similarity)
        for batch in batches:
            found = [shingle_set(x, words_each) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            sums = np.array([[s.sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)] for s in found], dtype=np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("row"), pa.array([len(s) for s in found], pa.int64()),
                    pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                    pa.array([buckets(s) if len(s) else None for s in found], pa.list_(pa.int64())),
                ],
                ["id", "row", "n", "set", "check", "buckets"],
            )

    sets = stored(keyed.mapInArrow(sketch, f"id {kind}, row long, n long, set long, check long, buckets array<long>"), "sets")
    classes = sets.where("n > 0").groupBy("set", "check").agg(F.min("id").alias("first"), F.min(F.struct("row", "buckets")).alias("one"))
    entries = classes.select("set", F.explode("one.buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("set").alias("a"), F.max("set").alias("z")).where("a < z").drop("z")
    near = stored(hub_links(entries.join(hubs, "bucket")), "near")
    around = component_labels(near).select(F.col("v").alias("set"), F.col("label").alias("around"))

    members = stored(classes.select("set", "check", F.col("one.row").alias("row")).join(around, "set"), "members")
    blocks = members.groupBy("around").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "own").alias("low"), F.greatest(i, "own").alias("high")))
    dealt = members.join(blocks, "around").withColumn("own", own).withColumn("task", F.explode(tasks))
    texts = keyed.select("row", "text").join(dealt.select("row", "set", "check", "around", "own", "task"), "row")

    def link(key: tuple, table: pa.Table) -> pa.Table:
        _, once = np.unique(np.stack([table.column(c).to_numpy() for c in ("own", "set", "check")]), axis=1, return_index=True)
        rows = table.take(pa.array(once))
        own = rows.column("own").to_numpy()
        found = [shingle_set(x, words_each) for x in rows.column("text").cast(pa.binary()).to_pylist()]
        cut = int((own == own.min()).sum())
        if cut < len(found):
            got = link_classes(SignatureTree(found[:cut]), similarity, SignatureTree(found[cut:]))
        else:
            got = link_classes(SignatureTree(found), similarity)
        names, numbers = rows.column("set").to_numpy(), rows.column("check").to_numpy()
        joined = np.flatnonzero(got != np.arange(len(got)))
        return pa.table({"a_set": names[got[joined]], "a_check": numbers[got[joined]], "b_set": names[joined], "b_check": numbers[joined]})

    links = stored(texts.groupBy("around", "task").applyInArrow(link, "a_set long, a_check long, b_set long, b_check long"), "links")
    linked = component_labels(links.select(F.struct("a_set", "a_check").alias("a"), F.struct(F.col("b_set").alias("a_set"), F.col("b_check").alias("a_check")).alias("b")))
    named = linked.select(F.col("v.a_set").alias("set"), F.col("v.a_check").alias("check"), "label")
    labelled = classes.select("set", "check", "first").join(named, ["set", "check"], "left").withColumn("label", F.coalesce("label", F.struct(F.col("set").alias("a_set"), F.col("check").alias("a_check"))))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    component = labelled.join(smallest, "label").select("set", "check", "component_id")
    return sets.select("id", "n", "set", "check").join(component, ["set", "check"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
