"""Which tokens of one tokenizer stand where which tokens of another do, counted over a corpus.

Both encodings of a text cut it at byte offsets; offsets that they share cut
it into groups.  Most groups hold one token of either side with the same
bytes.  These are counted in a vector with a place for each token of the first
vocabulary, from which an array leads to the same bytes in the second.  Only
pairs from the other groups are shuffled, each once for a block of documents.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from roadveil.llm.bytebpe import CLASSES, encoding
from roadveil.llm.storage import stored, stored_by

#: Characters of a block of documents; texts that are encoded together.
BLOCK, TOGETHER = 1 << 22, 64


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def unlike() -> str:
    """Characters that ``tokenizers`` and ``tiktoken`` put in different classes, such as letters new in Unicode."""
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    found, single = set(), {bytes([b]): b for b in range(256)}
    for name in CLASSES:
        kind, other = encoding(single, f"{name}+"), pre_tokenizers.Split(Regex(f"{name}+"), "removed")
        for at in range(0, len(everything), 4096):
            part = everything[at : at + 4096]
            found |= (set(part) - set("".join(x for x, _ in other.pre_tokenize_str(part)))) ^ set(kind.decode(kind.encode_ordinary(part)))
    return "".join(sorted(found))


class ByteTokens:
    """The byte-level tokenizer of a ``tokenizers`` file; special tokens in a text are plain text.

    Texts with characters of ``slow`` take that library itself, all others a faster one.
    """

    def __init__(self, spec: str, slow: str):
        self.spec, self.slow = spec, re.compile("[" + "".join(f"\\U{ord(c):08x}" for c in slow) + "]") if slow else None
        model, special = json.loads(spec)["model"], {t["content"] for t in json.loads(spec)["added_tokens"]}
        byte = _byte_of()
        self.ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = [model["vocab"]["".join(pair)] for pair in pairs]
        if made != sorted(made):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.tokens[i] = token
        self.fast = encoding(self.ranks)

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.spec)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if self.slow and not text.isascii() and self.slow.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A sentencepiece model, whose pieces begin with the blank that it puts before a text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


@dataclass
class Aligned:
    """Tokens of joined texts with their groups and links.

    A link is a stretch between neighbouring cuts of either side.  It belongs
    to exactly one token of each, so links are the overlapping pairs.
    """

    a: np.ndarray
    b: np.ndarray
    #: For each link: its tokens' places in ``a`` and ``b``, where it ends, whether a group ends there and whether it is a group of its own with equal bytes.
    at_a: np.ndarray
    at_b: np.ndarray
    end: np.ndarray
    closes: np.ndarray
    plain: np.ndarray


class Aligner:
    def __init__(self, spec: str, model: bytes, slow: str):
        self.first, self.second = ByteTokens(spec, slow), PieceTokens(model)
        self.a_size, self.b_size = (np.array([len(t) for t in x.tokens]) for x in (self.first, self.second))
        #: For each token of the first vocabulary, the one of the second with the same bytes, or -1.
        same = {t: i for i, t in reversed([*enumerate(self.second.tokens)])} | {t: i for i, t in enumerate(self.second.tokens) if not self.second.model.is_byte(i)}
        self.same = np.array([same.get(t, -1) for t in self.first.tokens])
        sides = ((self.a_size, ",|"), (self.b_size, ",;"))
        self.labels = [np.array([f"{i}{mark}" for i in range(len(size))], dtype=object) for size, marks in sides for mark in marks]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both encodings of each text; none if one of them does not spell it."""
        pieces = self.second.model.encode([t or "" for t in texts], num_threads=1)
        for text, b in zip(texts, pieces, strict=True):
            a = self.first.encode(" " + text) if text else []
            whole = (" " + (text or "")).encode()
            spelt = text and b"".join(map(self.first.tokens.__getitem__, a)) == whole == b"".join(map(self.second.tokens.__getitem__, b))
            yield (np.array(a, np.uint32), np.array(b, np.uint32)) if spelt else (np.zeros(0, np.uint32), np.zeros(0, np.uint32))

    def align(self, a: np.ndarray, b: np.ndarray) -> Aligned:
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        end = np.union1d(a_ends, b_ends)
        at_a, at_b = np.searchsorted(a_ends, end), np.searchsorted(b_ends, end)
        closes = (a_ends[at_a] == end) & (b_ends[at_b] == end)
        alone = closes & np.concatenate([[True], closes[:-1]])[: len(closes)]
        return Aligned(a, b, at_a, at_b, end, closes, alone & (self.same[a[at_a]] == b[at_b]))


@lru_cache(maxsize=1)
def aligner(spec: str, model: bytes, slow: str) -> Aligner:
    """One for each worker process."""
    return Aligner(spec, model, slow)


def write_groups(x: Aligned, bounds: np.ndarray, labels: list[np.ndarray]) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2``; ``bounds`` are the texts' ends in links.

    ``labels`` hold the ids as text: of either side, inside a group and at its side's end.
    """
    last_a, last_b = x.at_a[x.closes], x.at_b[x.closes]
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    words = np.empty(len(x.a) + len(x.b), dtype=object)
    at_a = np.arange(len(x.a)) + np.repeat(last_b + 1 - n_b, n_a)
    at_b = np.arange(len(x.b)) + np.repeat(last_a + 1, n_b)
    words[at_a], words[at_b] = labels[0][x.a], labels[2][x.b]
    words[at_a[last_a]], words[at_b[last_b]] = labels[1][x.a[last_a]], labels[3][x.b[last_b]]
    ends = [0, *(at_b[x.at_b[bounds - 1]] + 1).tolist()]
    return ["".join(words[i:j].tolist())[:-1] for i, j in zip(ends, ends[1:], strict=False)]


PAIR = np.uint64(32)


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.uint64) << PAIR) | b.astype(np.uint64)


def encode_both(docs: DataFrame, spec: str, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """``(block, id, a_ids, b_ids, a, b, links, plain)``: a row for each document, then rows that count the pairs of each block."""
    shared = docs.sparkSession.sparkContext.broadcast((spec, model, unlike()))
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["block", "id", "a_ids", "b_ids", "a", "b", "links", "plain"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*shared.value)
        block, size = TaskContext.get().partitionId() << 32, 0
        plain, others = np.zeros(len(both.same), np.int64), []

        def pairs(like: pa.DataType) -> pa.RecordBatch:
            seen = np.flatnonzero(plain)
            keys, counts = np.unique(np.concatenate(others), return_counts=True) if others else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            n = len(seen) + len(keys)
            a, b = np.concatenate([seen, keys >> PAIR]), np.concatenate([both.same[seen], keys & np.uint64(0xFFFFFFFF)])
            columns = [pa.array([block] * n, pa.int64()), pa.nulls(n, like), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())]
            columns += [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(np.concatenate([plain[seen], counts]))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(n) < len(seen))], names)

        like = None
        for batch in batches:
            like = batch.column(0).type
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                texts = some.column(1).to_pylist()
                coded, n = list(both.encode(texts)), len(some)
                x = both.align(*(np.concatenate(side) for side in zip(*coded, strict=True)))
                a, b = x.a[x.at_a], x.b[x.at_b]
                plain += np.bincount(a[x.plain], minlength=len(plain))
                others.append(_keys(a[~x.plain], b[~x.plain]))
                ids = [pa.array([side.tobytes() for side in sides], pa.binary()) for sides in zip(*coded, strict=True)]
                nothing = [pa.nulls(n, kind) for kind in (pa.int32(), pa.int32(), pa.int64(), pa.bool_())]
                yield pa.RecordBatch.from_arrays([pa.array([block] * n, pa.int64()), some.column(0), *ids, *nothing], names)
                size += sum(len(t or "") for t in texts)
                if size > BLOCK:
                    yield pairs(like)
                    plain, others, size, block = np.zeros(len(both.same), np.int64), [], 0, block + 1
        if size:
            yield pairs(like)

    return docs.select(id_col, text_col).mapInArrow(rows, f"block long, id {kind}, a_ids binary, b_ids binary, a int, b int, links long, plain boolean")


def align_documents(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row.

    ``spec`` is a byte-level ``tokenizers`` file and ``model`` a sentencepiece
    model; both see the text after a blank.  ``links`` are the pairs of tokens
    that overlap.  ``count_sum`` adds up how often each link's pair is linked
    in the corpus, and ``n_best`` counts links whose pair is the most frequent
    of its second token, ties included.  A null or empty text, or one that a
    tokenizer cannot spell, has zeros and no groups.  Rows keep whatever id
    they have.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    coded = stored_by(encode_both(docs, spec, model, id_col, text_col), "block", "tokens")
    pairs = coded.where("links IS NOT NULL").select("block", "a", "b", "links", "plain")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("links").alias("n"), F.bool_or("plain").alias("plain")), "pairs")
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    scored = stored(counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"), "plain"), "scored")
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    # At most one row for each token of the first vocabulary.
    usual = [(r.a, r.n, r.best) for r in scored.where("plain").collect()]
    shared = spark.sparkContext.broadcast((spec, model, unlike(), usual))

    def score(texts: pa.Table, others: pa.Table) -> pa.Table:
        both = aligner(*shared.value[:3])
        count, best = np.zeros(len(both.same), np.int64), np.zeros(len(both.same), bool)
        for a, n, top in shared.value[3]:
            count[a], best[a] = n, top
        keys = _keys(*(others.column(c).to_numpy() for c in "ab"))
        order = np.argsort(keys)
        keys = keys[order]
        pair_count, pair_best = others.column("n").to_numpy()[order], others.column("best").to_numpy()[order]

        def some(part: pa.Table) -> pa.Table:
            sides = [[np.frombuffer(x, np.uint32) for x in part.column(c).to_pylist()] for c in ("a_ids", "b_ids")]
            x = both.align(*map(np.concatenate, sides))
            a, b = x.a[x.at_a], x.b[x.at_b]
            n, top = count[a], best[a]
            place = np.searchsorted(keys, _keys(a[~x.plain], b[~x.plain]))
            n[~x.plain], top[~x.plain] = pair_count[place], pair_best[place]
            spelt = np.array([len(side) > 0 for side in sides[0]])
            ends = np.searchsorted(x.end, np.cumsum([both.a_size[side].sum() for side in sides[0]]), side="right")
            groups = np.full(len(spelt), "", dtype=object)
            groups[spelt] = write_groups(x, ends[spelt], both.labels)

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)

            sizes = [[len(ids) for ids in side] for side in sides]
            figures = [*sizes, total(x.closes), np.diff(ends, prepend=0), total(top), total(n)]
            return pa.table([part.column("id"), *(pa.array(v, pa.int64()) for v in figures), pa.array(groups, pa.string())], names)

        return pa.concat_tables([some(texts.slice(at, TOGETHER)) for at in range(0, len(texts), TOGETHER)])

    others = pairs.where("NOT plain").select(F.col("block").alias("of"), "a", "b").join(scored.drop("plain"), ["a", "b"])
    texts = coded.where("links IS NULL").select("block", "id", "a_ids", "b_ids")
    done = texts.groupBy("block").cogroup(others.groupBy("of")).applyInArrow(score, f"id {kind}, {', '.join(f'{c} long' for c in names[1:-1])}, groups string")
    return done.withColumnRenamed("id", id_col)
