"""Byte-pair encoding of whole words in one walk over the trie of a corpus's distinct words."""

from __future__ import annotations

import json
import math
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

END = "</w>"
#: Encoded words that a worker remembers; beyond this many it starts afresh.
REMEMBERED = 1_000_000
#: Characters that are split into words at once; longer texts are cut at blanks.
PIECE = 1 << 20
BLANK = re.compile(r"[\t-\r \x85\xa0  -     　]")


#: Blank to Python's ``split`` alone.
SEPARATORS = re.compile("[\x1c-\x1f]")


def _class(major: str) -> str:
    """The inside of a character class with all characters of a major Unicode category."""
    out, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            out.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(out)


def _lower(text: str) -> str:
    """Lower case character by character: a final sigma is no special case."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class WordCoder:
    """Encodes and decodes with a tokenizer file of the word-end kind.

    A prefix's encoding always ends in one certain token, and what stands
    before that token is the encoding of the shorter prefix.  So a trie node
    needs no more than its last token, found among the tokens that end there:
    it is the one that keeps apart from the last token before it.  New words
    are walked in sorted order, which is the depth-first order of their trie;
    the states of a shared prefix are computed once.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.made = {a + b: (a, b) for a, b in reversed(merges)}
        self.tails = {t[i:] for t in self.ids for i in range(len(t.removesuffix(END)))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.packed = {t: i.to_bytes(4, "little") for t, i in (self.ids | self.special).items()}
        self.start = max((self.ids | self.special).values()) + 1
        self.names = [""] * (self.start + 1)
        for t, i in (self.ids | self.special).items():
            self.names[i] = t
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        letters, numbers = _class("L"), _class("N")
        blank = BLANK.pattern[1:-1]
        self.word = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{blank}{letters}{numbers}]+")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.bytes = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain pair merging: the lowest rank first, the leftmost of equals."""
        while len(symbols) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self.rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def whole(self, token: str) -> bool:
        """Whether merging the token's own characters gives the token."""
        body = token.removesuffix(END)
        return self.merge([*body[:-1], body[-1] + token[len(body) :]]) == [token]

    @lru_cache(maxsize=None)
    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stand at one end of a token while it is merged, each with the rank of the merge that takes it in."""
        found: list[tuple[str, float]] = [(token, math.inf)]
        while token in self.made:
            pair = self.made[token]
            token = pair[side]
            found.append((token, self.rank[pair]))
        return found[::-1]

    def stays(self, before: int, token: int) -> bool:
        """Whether merging leaves the two tokens apart and whole; ``before`` is :attr:`start` at a word's start.

        Both tokens grow piece by piece, the lower rank first.  They stay apart
        if no two pieces that meet at the border would merge before either is
        taken into its own token.
        """
        key = before * self.start + token
        found = self.apart.get(key)
        if found is None:
            if before == self.start:
                found = self.whole(self.names[token])
            else:
                found = self.stays(self.start, token) and self._border_holds(self.names[before], self.names[token])
            self.apart[key] = found
        return found

    def _border_holds(self, before: str, token: str) -> bool:
        left, right, i, j = self.edge(before, 1), self.edge(token, 0), 0, 0
        while True:
            (a, a_taken), (b, b_taken) = left[i], right[j]
            across = self.rank.get((a, b), math.inf)
            if across < a_taken and across <= b_taken:
                return False
            if a_taken == b_taken == math.inf:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def last_token(self, word: str, end: int, states: list[int], tail: str = "") -> int:
        """The last token of ``word[:end] + tail``, given those of all shorter prefixes."""
        start = end - 1
        while start >= 0 and (token := word[start:end] + tail) in self.tails:
            number = self.ids.get(token)
            if number is not None and self.stays(states[start], number):
                return number
            start -= 1
        raise ValueError(f"the vocabulary cannot spell {word!r}")

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words."""
        spelled = sorted((w if w.isascii() and w.isprintable() else "".join(self.bytes[b] for b in w.encode()), w) for w in words)
        ids, apart, names, scale = self.ids, self.apart, self.names, self.start
        states, before = [scale], ""
        for word, text in spelled:
            size = len(word)
            shared = 1
            for a, b in zip(before, word):
                if a != b or shared == size:
                    break
                shared += 1
            del states[shared:]
            for end in range(len(states), size):
                last = names[states[-1]] + word[end - 1]
                number = ids.get(last)
                if number is None or not apart.get(states[end - len(last)] * scale + number):
                    number = self.last_token(word, end, states)
                states.append(number)
            number = self.last_token(word, size, states, END)
            tokens, at = [number], size - len(names[number]) + len(END)
            while at:
                tokens.append(states[at])
                at -= len(names[states[at]])
            self.known[text] = b"".join([self.packed[names[n]] for n in reversed(tokens)])
            before = word

    def _chunks(self, text: str) -> Iterator[list[str]]:
        """The text in lower case, split at blanks."""
        at = 0
        while at < len(text):
            gap = BLANK.search(text, at + PIECE) if len(text) - at > PIECE else None
            end = gap.start() if gap else len(text)
            part = _lower(unicodedata.normalize("NFC", text[at:end]))
            yield [x for x in BLANK.split(part) if x] if SEPARATORS.search(part) else part.split()
            at = end

    def _add(self, chunks: Iterable[str]) -> None:
        """Split chunks into words, learn those that are new and remember the chunks' ids."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = {c: self.word.findall(c) for c in chunks if c not in self.known}
        self.learn({w for words in split.values() for w in words if w not in self.known})
        for c, words in split.items():
            if len(words) > 1:
                self.known[c] = b"".join([self.known[w] for w in words])

    def encode(self, text: str) -> bytes:
        """The text's ids as packed little-endian unsigned 32-bit integers."""
        out = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.packed[part])
                continue
            for chunks in self._chunks(part):
                try:
                    ids = b"".join(map(self.known.__getitem__, chunks))
                except KeyError:
                    self._add(set(chunks))
                    ids = b"".join(map(self.known.__getitem__, chunks))
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The ids' tokens, joined by blanks, word ends shown."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class LibraryCoder(WordCoder):
    """The same ids, new words being merged by the tokenizers library."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__(tokenizer)
        self.model = Tokenizer.from_str(tokenizer).model

    def learn(self, words: Iterable[str]) -> None:
        for w in words:
            spelled = w if w.isascii() and w.isprintable() else "".join(self.bytes[b] for b in w.encode())
            self.known[w] = b"".join([self.packed[t.value] for t in self.model.tokenize(spelled)])


@lru_cache(maxsize=2)
def coder(tokenizer: str, kind: type[WordCoder] = WordCoder) -> WordCoder:
    """One coder for each worker process and tokenizer, so tasks share what it has learnt."""
    return kind(tokenizer)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` for every row.

    ``ids`` holds packed little-endian unsigned 32-bit integers and ``decoded``
    their text.  The driver reads the tokenizer file, which has a fixed size,
    and broadcasts it.  A null text counts as empty and has no ids.  Rows keep
    whatever id they have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [code.encode(x or "") for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(code.decode, ids), pa.string())], [id_col, "ids", "decoded"])

    return docs.select(id_col, text_col).mapInArrow(rows, f"`{id_col}` {kind}, ids binary, decoded string")
