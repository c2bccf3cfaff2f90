"""Token operators against the tokenizers library, on made-up texts."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadveil.llm import bpe, packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "I'll we're''s", "ΑΣ ΟΔΟΣ", "½ Ⅷ 一二 naïve \x1c a\x1fb \x00", "<|endoftext|>x<|startoftext|>", "a" * 300, "🤣 _x_"]


@pytest.mark.parametrize("kind", [bpe.WordCoder, bpe.LibraryCoder])
def test_same_ids_as_the_library(kind):
    rng, library, coder = random.Random(1), Tokenizer.from_file(PATH), kind(bpe.read_tokenizer(PATH))
    for text in ODD + [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(1, 12))) for _ in range(50)) for _ in range(60)]:
        wanted = library.encode(text, add_special_tokens=False).ids
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert coder.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_sequences_hold_every_piece_once(spark):
    rng = random.Random(2)
    texts = [None, "", *(" ".join("ab" for _ in range(rng.randint(1, 150))) for _ in range(300))]
    docs = spark.createDataFrame([(i % 290, t) for i, t in enumerate(texts)], "doc_id long, text string")
    places, total = defaultdict(list), 0
    for r in packing.pack_documents(docs, PATH, size=64).collect():
        places[r.sequence_id].append((r.offset, r.length))
        total += r.length
    assert total == sum(len((t or "").split()) + 1 for t in texts)
    for members in places.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= -(-total // 64) + 2
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
