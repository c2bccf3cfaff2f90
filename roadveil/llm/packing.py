"""Packing tokenized documents into training sequences with a grouping genetic algorithm."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.llm.bpe import LibraryCoder, coder, read_tokenizer
from roadveil.llm.storage import stored

#: Pieces that one population packs; populations of a block, members of one, and generations of an epoch.
BLOCK, ISLANDS, MEMBERS, GENERATIONS = 4000, 2, 4, 12

Packing = list[list[int]]


def best_fit(lengths: list[int], items: list[int], size: int, bins: Packing | None = None) -> Packing:
    """Put each item, in the given order, where it leaves the least room; open a sequence if it fits nowhere."""
    bins = bins or []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for i, members in enumerate(bins):
        room = size - sum(lengths[x] for x in members)
        by_room[room].append(i)
        rooms |= 1 << room
    for item in items:
        need = lengths[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = size, len(bins)
            bins.append([item])
        by_room[room - need].append(at)
        rooms |= 1 << (room - need)
    return bins


def evolve(lengths: list[int], size: int, elites: list[Packing], seed: int) -> Packing:
    """The best packing found: fewest sequences, then the fullest ones.

    A child takes whole well-filled bins from one parent, then those bins of
    the other that hold none of the same documents; displaced documents are
    best-fitted, longest first.  The search ends early at the lower bound.
    """
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // size)
    fill = lambda members: sum(lengths[x] for x in members)
    worth = lambda packing: (len(packing), -sum(fill(b) ** 2 for b in packing))
    people = [[list(b) for b in p] for p in elites]
    spread = np.array(lengths, dtype=float)
    while len(people) < MEMBERS and (not people or min(map(len, people)) > least):
        noise = 0.02 * size * len(people) * rng.random(len(lengths))
        people.append(best_fit(lengths, np.argsort(-(spread + noise), kind="stable").tolist(), size))
    people.sort(key=worth)
    for _ in range(GENERATIONS):
        if len(people[0]) <= least:
            break
        a, b = (people[i] for i in rng.choice(len(people), 2, replace=False)) if len(people) > 1 else (people[0], people[0])
        full = sorted(b, key=fill, reverse=True)[: max(1, len(b) // 2)]
        given = [list(x) for x, taken in zip(full, rng.random(len(full)) < 0.7, strict=True) if taken]
        inside = {x for members in given for x in members}
        kept = [list(x) for x in a if inside.isdisjoint(x)]
        kept.sort(key=fill)
        loose, kept = kept[: len(kept) // 10], kept[len(kept) // 10 :]
        placed = inside.union(*kept) if kept else inside
        rest = sorted((x for x in range(len(lengths)) if x not in placed), key=lengths.__getitem__, reverse=True)
        people = sorted([*people, best_fit(lengths, rest, size, given + kept)], key=worth)[:MEMBERS]
    return people[0]


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int, separator: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each document and a separator, cut into pieces of at most ``size``: where they start, their length and checksum."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kind = docs.schema[id_col].dataType.simpleString()
    end = separator.to_bytes(4, "little")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(shared.value, LibraryCoder)
        for batch in batches:
            at, start, length, crc = [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = code.encode(text or "") + end
                for begin in range(0, len(ids), 4 * size):
                    piece = ids[begin : begin + 4 * size]
                    at.append(i)
                    start.append(begin // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc))], [id_col, "start", "length", "ids_crc32"])

    cut = docs.select(id_col, text_col).mapInArrow(rows, f"`{id_col}` {kind}, start long, length long, ids_crc32 long")
    return cut.withColumn("piece", (F.col("start") / size).cast("int")).withColumn("item", F.monotonically_increasing_id())


def _bins(numbers: np.ndarray) -> Packing:
    """Positions grouped by the number of their bin."""
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``(item, sequence_id, offset)`` for every row of ``pieces (item, length)``.

    Pieces are dealt into blocks of bounded size.  Each block is packed by
    several islands, populations of their own with other random numbers.  Then
    the islands' elites migrate to one population, which evolves further.
    Sequences that still have room are pooled over blocks and evolve once more
    with their present packing as elite, so no step adds sequences.
    """
    blocks = max(1, -(-pieces.count() // BLOCK))

    def island(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        packing = evolve(table["length"].tolist(), size, [], seed=1 + key[1])
        number = np.empty(len(table), dtype=np.int64)
        for n, members in enumerate(packing):
            number[members] = n
        return table.assign(bin=number)

    def settle(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["island", "item"], kind="stable")
        once = table[table["island"] == table["island"].iloc[0]]
        elites = [_bins(part["bin"].to_numpy()) for _, part in table.groupby("island")]
        lengths = once["length"].to_numpy()
        packing = evolve(lengths.tolist(), size, elites, seed=1)
        order = np.concatenate([np.array(b) for b in packing])
        counts = [len(b) for b in packing]
        filled = np.array([lengths[b].sum() for b in packing])
        ends = np.cumsum(lengths[order])
        starts = np.concatenate([[0], np.cumsum(filled)[:-1]])
        return pd.DataFrame(
            {
                "item": once["item"].to_numpy()[order], "length": lengths[order],
                "sequence_id": (key[0] << 32) + np.repeat(np.arange(len(packing)), counts),
                "offset": ends - lengths[order] - np.repeat(starts, counts), "room": size - np.repeat(filled, counts),
            }
        )

    dealt = pieces.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
    islands = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    evolved = islands.groupBy("block", "island").applyInPandas(island, "item long, length long, block long, island int, bin long")
    result = "item long, length long, sequence_id long, offset long, room long"
    packed = stored(evolved.groupBy("block").applyInPandas(settle, result), "packed")
    loose = packed.where(F.col("room") > size // 200)
    pools = max(1, -(-loose.count() // BLOCK))
    pooled = loose.select("item", "length", (blocks + F.pmod(F.xxhash64("sequence_id"), F.lit(pools))).alias("block"), F.lit(0).alias("island"), F.col("sequence_id").alias("bin"))
    again = pooled.groupBy("block").applyInPandas(settle, result)
    return packed.where(F.col("room") <= size // 200).unionByName(again).select("item", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, separator: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with their place in a training sequence of at most ``size`` tokens.

    A null or empty text is a piece of one separator.  Only documents of more
    than ``size`` tokens are cut.  Rows that repeat are packed each for itself.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path, size, separator, id_col, text_col), "pieces")
    return pieces.join(pack(pieces, size), "item").select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
