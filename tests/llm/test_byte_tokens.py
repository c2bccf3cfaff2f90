"""Byte-level encoding and token alignment against the libraries and plain loops, on made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadveil.llm import alignment, bytebpe

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "\n \n", "a  b\t\tc ", "I'll we're''s 'S", "<|endoftext|><s></s><unk>", "½ Ⅷ 一二 naïve \x1c a\x1fb \x00", "a▁b ▁", "<0x41> 🤣 _x_",
    "\U000323b0࢏ x՘y \U00012550", "ﬁ ｆｕｌｌ é", "x" * 3000, " " * 500,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(300)]
    return ODD + ODD[:3] + [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids with a null and a repeated one, beside columns whose names the operators use themselves."""
    ids = [None, 5, 5, *range(10, 7 + len(texts))]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, block int, places string").repartition(3)


def test_ids_and_bytes_equal_the_library(docs, texts):
    ranks = bytebpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = bytebpe.encoding(ranks)
    coded = bytebpe.decode_documents(bytebpe.encode_documents(docs, ranks), ranks).collect()
    wanted = Counter((tuple(library.encode_ordinary(t or "")), (t or "").encode()) for t in texts)
    assert Counter((tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in coded) == wanted
    assert sum(r.doc_id == 5 for r in coded) == 2
    assert bytebpe.encode_documents(docs.limit(0), ranks).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(bytebpe, "PIECE", 20)
    split = bytebpe.Splitter(bytebpe.stand_ins())
    text = "one two  three\n four 'll 12 ab!? ࢏ " * 20
    pieces = list(split.words(text))
    monkeypatch.setattr(bytebpe, "PIECE", 1 << 20)
    assert len(pieces) > 5 and [w for p in pieces for w in p] == [w for p in split.words(text) for w in p]


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True)) if tokens else []


def test_alignment_equals_plain_loops(docs, texts):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    first, second = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    a_bytes, b_bytes = alignment.ByteTokens(spec, "").tokens, alignment.PieceTokens(model).tokens
    links, heads = [], []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(b_bytes[i] for i in b) != (" " + (text or "")).encode():
            a, b = [], []
        x, y = spans([a_bytes[i] for i in a]), spans([b_bytes[i] for i in b])
        cuts = sorted({e for _, e in x} & {e for _, e in y})
        inside = lambda ids, where, lo, hi: ",".join(str(i) for i, (s, e) in zip(ids, where, strict=True) if lo <= s and e <= hi)
        groups = ";".join(f"{inside(a, x, lo, hi)}|{inside(b, y, lo, hi)}" for lo, hi in zip([0, *cuts], cuts, strict=False))
        links.append([(i, j) for i, (s, e) in zip(a, x, strict=True) for j, (u, v) in zip(b, y, strict=True) if s < v and u < e])
        heads.append((len(a), len(b), len(cuts), groups))
    count = Counter(pair for pairs in links for pair in pairs)
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    wanted = [(*head[:3], len(ls), sum(count[p] == most[p[1]] for p in ls), sum(count[p] for p in ls), head[3]) for head, ls in zip(heads, links, strict=True)]
    got = [tuple(r)[1:] for r in alignment.align_documents(docs, spec, model).collect()]
    assert sorted(got) == sorted(wanted)
    assert alignment.align_documents(docs.limit(0), spec, model).count() == 0
