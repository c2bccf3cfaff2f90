"""The manifest against a plain recursive tree on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from roadveil.llm import manifest

COLUMNS = ("doc_id", "lang", "text")


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The root of ``nodes`` and for each of them the neighbours beside its path, as pairs of text before and after."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, where, strict=True):
            run = i - i % 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        where = [i // 8 for i in where]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        members = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r), leaf((*r[:2], (r[2] or "").lower() or r[2]))))
        trees[g] = members, *climb([leaf(r) for r in members])
    root, above = climb([trees[g][1] for g in order])
    out = []
    for g, rest in zip(order, above, strict=True):
        members, subroot, paths = trees[g]
        for row, path in zip(members, paths, strict=True):
            node = leaf((*row[:2], row[2] and row[2].lower()))
            for before, after in path + rest:
                node = h(before, node, after)
            out.append((row[0], leaf(row), subroot, root, h(*[x + y for x, y in path + rest]), node, node == root))
    return sorted(out, key=str)


def listed(spark, rows):
    """The rows beside columns whose names the operator uses itself."""
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, at int, node string").repartition(5)
    before = [F.col("doc_id"), F.col("lang")]
    return manifest.merkle_manifest(docs, manifest.leaf(*before, F.col("text")), manifest.leaf(*before, F.lower("text")))


def test_manifest_equals_plain_tree(spark):
    rows = [(None, None, None), (None, "de", "A"), (2**60 + 1, "de", "Ä"), (3, "", ""), (3, "", ""), (4, "é", "B" * 5000)]
    rows += [(i, "en", f"Text {i}" if i % 3 else f"text {i}") for i in range(manifest.SPAN + 10)] + [(i, "fr", "a") for i in range(9)]
    rows += [(i, f"l{i}", None) for i in range(8)]
    assert sorted(map(tuple, listed(spark, rows).collect()), key=str) == expected(rows)


def test_lone_row_is_its_own_root(spark):
    (row,) = listed(spark, [(1, "en", "a")]).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof == h()


def test_empty_table(spark):
    assert listed(spark, []).count() == 0
