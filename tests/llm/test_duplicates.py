"""Exact copies, repeated passages and similar documents against plain Python on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadveil.llm import exact, jaccard, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = make(60), make(120).split()
    near = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in (5, 60, 110)]
    inside = [f"{make(30)} {shared}\n{make(20)}" for _ in range(4)]
    odd = [None, "", " \t\n", "one", "One", "ONE two", "x " * 90, "É a", "é a", shared + " " + shared]
    return [make(200), *near, " ".join(base), *inside, *odd, *odd[:4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids with a null and a repeated one, beside columns whose names the operators use themselves."""
    ids = [None, 7, 7, *range(10, 7 + len(texts))]
    rows = [(i, t, "x", 1, "y") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, n int, row string").repartition(3)


def lowered(text):
    return (text or "").encode().lower().decode()


def test_exact_groups(docs, texts):
    groups = Counter(map(lowered, texts))
    for key in (None, F.substring(F.sha2(exact.normalised(F.col("text")), 256), 1, 1)):
        got = exact.exact_duplicates(docs, digest=key).collect()
        assert sorted(r.group_size for r in got) == sorted(groups[lowered(t)] for t in texts)
        assert sum(r.kept for r in got) == len(groups)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(docs, texts):
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for w in split:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = [(r.n_words, r.n_removed, r.kept) for r in passages.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert passages.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [jaccard.BLOCK, 2])
def test_similar_documents(spark, texts, block):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        w = WORD.findall(lowered(t))
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    parent = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, 3, 0.9, block=block).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_buckets_miss_no_linked_pair_at_any_similarity():
    for similarity in (0.01, 0.05, 0.063, 0.3, 0.8, 0.9, 1.0):
        rows, bands = jaccard.bucket_plan(similarity)
        assert (1 - similarity**rows) ** bands <= jaccard.MISS * 1.001
