"""Repeated passages: documents matched block by block against an index of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import stored
from roadveil.llm.wordhash import CHECK, WORDS, covered, windows, word_hashes

#: Words of the run that names a block.
ANCHOR = 8
LOW, HIGH = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)


def cut_blocks(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(start, windows, anchor, content)`` of the blocks of one text.

    Every window of ``span`` words names the run of :data:`ANCHOR` words in it
    with the smallest hash, the leftmost of equals.  Consecutive windows that
    name the same place form a block.  The name depends on nothing but the
    window's own words, so equal windows always lie in blocks of one anchor.
    """
    n = len(words) - span + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    grams = windows(words, min(ANCHOR, span))
    least = (grams & HIGH) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, len(grams) - n + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    place = (least & LOW).astype(np.int64)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    count = np.diff(start, append=n)
    return start, count, grams[place[start]], WORDS.runs(WORDS.prefix(words), start, start + count + span - 1)


def _hashes(value: bytes | None) -> np.ndarray:
    return word_hashes(value or b"")


def remove_repeats(docs: DataFrame, span: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a window of ``span`` words that starts in more than one place of the corpus.

    The corpus is its own reference.  It is cut into blocks at places that the
    words themselves choose, and the blocks are indexed by anchor.  A document
    is then matched against that index, without a greedy parse into longest
    factors: neighbouring blocks that occur elsewhere as a whole join into
    stretches, called factors here, and only at their boundaries,
    where an anchor is shared but the blocks differ, single windows are looked
    up.  Index lookups are equi-joins, so a passage in a third of all documents
    is split over tasks, and no pairs of documents are formed.

    Returns a row per input row: the id, ``n_words``, ``n_removed``, and
    ``kept``, the remaining words joined by one space.  A null or blank text
    has no words; texts under ``span`` words lose nothing.  Rows with a null or
    repeated id are told apart by their text; equal rows repeat each other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.struct(F.col(id_col), F.xxhash64(text_col)).alias("row"), F.col(text_col).alias("text"))
    row_type = keyed.schema["row"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_blocks(_hashes(x), span) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            at = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            start, count, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(at)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                ["row", "start", "count", "anchor", "content"],
            )

    index = stored(keyed.mapInArrow(blocks, f"row {row_type}, start int, count int, anchor long, content long"), "blocks")
    # Tables of distinct keys are stored, since a join can split a frequent key only if no grouping shares its shuffle.
    shared = stored(
        index.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") == F.col("high")).alias("whole")),
        "shared",
    )
    factors = stored(
        index.select("row", "start", "count", "anchor").join(shared, "anchor")
        .groupBy("row")
        .agg(F.collect_set(F.when(F.col("whole"), F.struct("start", "count"))).alias("whole"), F.collect_set(F.when(~F.col("whole"), F.struct("start", "count"))).alias("edges")),
        "factors",
    )

    def edge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, starts, first, second = [], [], [], []
            for i, (text, edges) in enumerate(zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("edges").to_pylist(), strict=True)):
                words = _hashes(text)
                start = np.concatenate([np.arange(e["start"], e["start"] + e["count"]) for e in edges])
                at.append(np.full(len(start), i))
                starts.append(start)
                for rolling, out in ((WORDS, first), (CHECK, second)):
                    out.append(rolling.runs(rolling.prefix(words), start, start + span).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(np.concatenate(at))), *(pa.array(np.concatenate(x)) for x in (starts, first, second))], ["row", "start", "first", "second"]
            )

    at_edges = factors.where(F.size("edges") > 0).select("row", "edges")
    looked_up = stored(keyed.join(at_edges, "row").mapInArrow(edge_windows, f"row {row_type}, start long, first long, second long"), "edges")
    again = stored(looked_up.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "again")
    confirmed = looked_up.join(again, ["first", "second"]).groupBy("row").agg(F.collect_set("start").alias("single"))
    spans = factors.select("row", "whole").join(confirmed, "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, whole, single in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("whole").to_pylist(), batch.column("single").to_pylist(), strict=True):
                words = (text or b"").split()
                n = len(words)
                if whole or single:
                    start = np.array([f["start"] for f in whole or []] + (single or []), dtype=np.int64)
                    size = np.array([f["count"] + span - 1 for f in whole or []] + [span] * len(single or []), dtype=np.int64)
                    words = [words[i] for i in np.flatnonzero(~covered(start, size, n))]
                out.append((n, n - len(words), b" ".join(words)))
            n_words, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            ids = batch.column("row").flatten()[0]
            yield pa.RecordBatch.from_arrays([ids, pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "n_removed", "kept"])

    return keyed.join(spans, "row", "left").mapInArrow(cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept string")
