"""Byte-level byte-pair encoding in which every distinct word of a corpus is encoded once.

Documents are split into words where they lie.  A block of documents lists its
distinct words; each document keeps the positions of its words in that list.
The lists meet in a shuffle by word, where equal words of all blocks fall to
the same task and are encoded once.  The ids return to their block, and each
document is put together again by position.
"""

from __future__ import annotations

import base64
import json
import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import stored_by

#: How the vocabulary's texts are split before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place where a long text can be cut, since a word always starts at this blank.
SEAM = regex.compile(r"(?<=[!-~]) (?=[!-~])")
#: Characters of a block of documents, and of a piece of text that is split at once.
BLOCK, PIECE = 1 << 24, 1 << 20
#: Encoded words that a task remembers; beyond this many it starts afresh.
REMEMBERED = 2_000_000

CLASSES = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\n"}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, each with its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoding(ranks: dict[bytes, int], pattern: str = SPLIT) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def stand_ins() -> dict[int, str]:
    """Characters that the encoder's own splitter puts in another class than ``regex`` does, each with one of the right class.

    The two libraries know different versions of Unicode.
    """
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    single, found = {bytes([b]): b for b in range(256)}, {}
    for name, usual in CLASSES.items():
        kind = encoding(single, f"{name}+")
        there, here = set(kind.decode(kind.encode_ordinary(everything))), set(regex.findall(name, everything))
        found |= {ord(c): "!" for c in here - there if ord(c) not in found} | {ord(c): usual for c in there - here}
    return found


class Splitter:
    """Splits texts into words as the encoder does."""

    def __init__(self, odd: dict[int, str]):
        self.odd, self.word = odd, regex.compile(SPLIT)
        self.rare = re.compile(f"[{chr(min(odd))}-{chr(sys.maxunicode)}]") if odd else None
        codes = np.array(sorted(odd), dtype=np.int64)
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if odd else []
        self.unusual = re.compile("[" + "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs) + "]") if odd else None

    def words(self, text: str) -> Iterator[list[str]]:
        """The words in order, a piece of the text at a time."""
        at = 0
        while at < len(text):
            seam = SEAM.search(text, at + PIECE) if len(text) - at > PIECE else None
            end = seam.start() if seam else len(text)
            piece = text[at:end]
            if self.rare and self.rare.search(piece) and self.unusual.search(piece):
                yield [piece[slice(*m.span())] for m in self.word.finditer(piece.translate(self.odd))]
            else:
                yield self.word.findall(piece)
            at = end


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def row_of(numbers: list[int]) -> bytes:
    return np.array(numbers, "<u4").tobytes()


def packed(numbers: list[int]) -> bytes:
    return zlib.compress(row_of(numbers), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<u4")


def split_documents(docs: DataFrame, shards: int, id_col: str, text_col: str) -> DataFrame:
    """``(block, shard, id, places, words)``: a row for each document and, with a ``shard``, rows for the words of each block.

    ``places`` holds numbers of words in their block, ``words`` the words with
    those numbers; a word's hash decides on its shard.  What will be shuffled
    is packed.
    """
    kind, odd = docs.schema[id_col].dataType.simpleString(), stand_ins()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, numbers, size = Splitter(odd), Numbers(), 0
        block = TaskContext.get().partitionId() << 32

        def batch(ids: pa.Array, places: list[bytes], words: list[bytes | None], shard: list[int | None]) -> pa.RecordBatch:
            n = len(places)
            return pa.RecordBatch.from_arrays(
                [pa.array([block] * n, pa.int64()), pa.array(shard, pa.int32()), ids, pa.array(places, pa.binary()), pa.array(words, pa.binary())],
                ["block", "shard", "id", "places", "words"],
            )

        def vocabulary(like: pa.DataType) -> pa.RecordBatch:
            dealt: dict[int, list[str]] = {}
            for word in numbers:
                dealt.setdefault(zlib.crc32(word.encode()) % shards, []).append(word)
            places = [packed(list(map(numbers.__getitem__, words))) for words in dealt.values()]
            words = [zlib.compress(json.dumps(words, ensure_ascii=False).encode(), 1) for words in dealt.values()]
            return batch(pa.nulls(len(dealt), like), places, words, list(dealt))

        like = None
        for part in batches:
            like = part.column(0).type
            for at in range(0, len(part), 64):
                some = part.slice(at, 64)
                places = []
                for text in some.column(1).to_pylist():
                    places.append(row_of([n for words in split.words(text or "") for n in map(numbers.__getitem__, words)]))
                    size += len(text or "")
                yield batch(some.column(0), places, [None] * len(some), [None] * len(some))
                if size > BLOCK:
                    yield vocabulary(like)
                    numbers, size, block = Numbers(), 0, block + 1
        if numbers:
            yield vocabulary(like)

    return docs.select(id_col, text_col).mapInArrow(rows, f"block long, shard int, id {kind}, places binary, words binary")


def encode_words(words: DataFrame, ranks: dict[bytes, int], shards: int) -> DataFrame:
    """``(block, places, sizes, ids)``: the ids of all listed words, each distinct word being encoded once in its shard."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = encoding(shared.value).encode_ordinary, {}
        for part in batches:
            sizes, ids = [], []
            for data in part.column("words").to_pylist():
                listed = json.loads(zlib.decompress(data))
                if len(known) > REMEMBERED:
                    known.clear()
                for word in listed:
                    if word not in known:
                        known[word] = row_of(encode(word))
                codes = list(map(known.__getitem__, listed))
                sizes.append(packed(list(map(len, codes))))
                ids.append(zlib.compress(b"".join(codes), 1))
            yield pa.RecordBatch.from_arrays([part.column("block"), part.column("places"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], ["block", "places", "sizes", "ids"])

    dealt = words.select("block", "shard", "places", "words").repartitionById(shards, F.col("shard"))
    return dealt.mapInArrow(rows, "block long, places binary, sizes binary, ids binary")


def _join(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Documents of one block, put together from the ids of its words."""
    code: dict[int, bytes] = {}
    for places, sizes, ids in zip(*(words.column(c).to_pylist() for c in ("places", "sizes", "ids")), strict=True):
        data, ends = zlib.decompress(ids), np.cumsum(unpacked(sizes).astype(np.int64))
        code.update(zip(unpacked(places).tolist(), [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], strict=True))
    ids = [b"".join(map(code.__getitem__, np.frombuffer(places, "<u4").tolist())) for places in texts.column("places").to_pylist()]
    return pa.table({"id": texts.column("id"), "ids": pa.array(ids, pa.binary())})


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` for every row, ``ids`` being packed little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Rows keep whatever id they
    have, repeated or null.  The vocabulary has a fixed size and is broadcast.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = stored_by(split_documents(docs, shards, id_col, text_col), "block", "words")
    words = encode_words(split.where("shard IS NOT NULL"), ranks, shards)
    texts = split.where("shard IS NULL").select("block", "id", "places")
    joined = texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_join, f"id {kind}, ids binary")
    return joined.withColumnRenamed("id", id_col)


def decode_documents(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``coded`` with a column ``decoded``: the bytes of its ``ids``, looked up in the broadcast table of token bytes."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = coded.sparkSession.sparkContext.broadcast(tokens)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [b"".join(map(shared.value.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in coded.schema)
    return coded.mapInArrow(rows, f"{fields}, decoded binary")
