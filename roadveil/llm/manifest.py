"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

``H`` is SHA-256 in lower-case hex over inputs written one after the other.
Rows form one tree for each group; the roots of the groups form a last tree.
In a tree, every :data:`FAN` neighbours become their ``H`` until one is left.

Trees are cut into superblocks of :data:`SPAN` neighbours.  A first pass
reduces every superblock to one node.  Those few nodes give each superblock
its outer nodes: the neighbours that stand beside its path up to the root.
Then leaves and outer nodes are co-grouped by superblock, where one function
finishes the reduction, joins the proofs and folds them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import stored
from roadveil.operators.ordering import with_line_numbers

FAN = 8
#: Neighbours that one task reduces at once: a power of :data:`FAN`.
SPAN = FAN**4

#: What stands before and after a node in its run, from the node's own level up.
Steps = list[tuple[str, str]]
STEPS = "array<struct<before:string,after:string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: Sequence[str], in_tree: int) -> Iterator[Sequence[str]]:
    """A superblock's nodes and their parents, level by level, up to the one node that stands for it.

    ``in_tree`` counts the nodes of the whole tree.  Where these are more than
    one superblock, even a superblock of few nodes rises as far as the others.
    """
    yield nodes
    width = SPAN if in_tree > SPAN else len(nodes)
    while width > 1:
        nodes = [digest("".join(nodes[i : i + FAN])) for i in range(0, len(nodes), FAN)]
        width = -(-width // FAN)
        yield nodes


def steps_up(tree: list[Sequence[str]], at: int) -> Steps:
    """The neighbours beside the path of node ``at`` to the top of ``tree``."""
    steps = []
    for nodes in tree[:-1]:
        start = at - at % FAN
        steps.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + FAN])))
        at //= FAN
    return steps


def fold(node: str, steps: Steps) -> str:
    """The root that a node and its neighbours lead to."""
    for before, after in steps:
        node = digest(before + node + after)
    return node


def _above(nodes: DataFrame) -> DataFrame:
    """Each superblock of ``nodes (tree, at, n, node)`` as one node of the next level."""

    def reduce(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("at")
        first = table.iloc[0]
        *_, (top,) = levels(table["node"].tolist(), first["n"])
        return pd.DataFrame({"tree": [first["tree"]], "at": [first["at"] // SPAN], "n": [-(-first["n"] // SPAN)], "node": [top]})

    blocks = nodes.select("tree", "at", "n", "node", F.expr(f"at div {SPAN}").alias("block"))
    return blocks.groupBy("tree", "block").applyInPandas(reduce, "tree long, at long, n long, node string")


def paths(nodes: DataFrame) -> DataFrame:
    """``(tree, at, steps, root)``: the way from each of ``nodes (tree, at, n, node)`` to the root of its tree."""
    if nodes.where(F.col("n") > 1).isEmpty():
        return nodes.select("tree", "at", F.array().cast(STEPS).alias("steps"), F.col("node").alias("root"))

    def join(table: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("at")
        tree = list(levels(table["node"].tolist(), table["n"].iloc[0]))
        rest = [tuple(s.values()) if isinstance(s, dict) else tuple(s) for s in outer["steps"].iloc[0]]
        steps = [steps_up(tree, i) + rest for i in range(len(table))]
        return pd.DataFrame({"tree": table["tree"], "at": table["at"], "steps": steps, "root": outer["root"].iloc[0]})

    blocks = nodes.withColumn("block", F.expr(f"at div {SPAN}"))
    outer = paths(stored(_above(nodes), "nodes")).withColumnRenamed("at", "block")
    grouped = blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
    return grouped.applyInPandas(join, f"tree long, at long, steps {STEPS}, root string")


def leaf(*values: Column) -> Column:
    """``H`` of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def merkle_manifest(docs: DataFrame, leaf_of: Column, found: Column | None = None, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """``(id, leaf, subroot, root, proof, folded_root, verified)`` for every row.

    ``leaf_of`` is the digest of a row as listed, see :func:`leaf`, and
    ``found`` the digest of the row as it is now; without it nothing has
    changed.  A row's ``proof`` is ``H`` of all neighbours beside its path to
    the root.  ``folded_root`` is what these and ``found`` lead to; the row is
    verified if that is the root.

    Groups and ids ascend, null first; rows with equal ids follow their
    digests.  Equal rows keep a leaf each.  An empty table has no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # Ids travel as text, since pandas would turn whole numbers beside a null into floats.
    rows = docs.select(F.col(group_col).alias("part"), F.col(id_col).alias("order"), F.col(id_col).cast("string").alias("id"), leaf_of.alias("node"), (leaf_of if found is None else found).alias("found"))
    lines = stored(with_line_numbers(rows, ["part", "order", "node", "found"], "line"), "leaves")
    parts = stored(lines.groupBy("part").agg(F.min("line").alias("tree"), F.count(F.lit(1)).alias("n")), "groups")
    parts = parts.withColumnRenamed("part", "of")
    leaves = lines.join(parts, F.col("part").eqNullSafe(F.col("of"))).select("tree", (F.col("line") - F.col("tree")).alias("at"), "n", "node", "found", "id")

    within = stored(paths(stored(_above(leaves), "superblocks")), "paths")
    roots = with_line_numbers(within.where("at = 0").select(F.col("tree").alias("part"), F.col("root").alias("node")), ["part"], "line")
    top = paths(roots.select(F.lit(0).cast("long").alias("tree"), (F.col("line") - 1).alias("at"), F.lit(parts.count()).cast("long").alias("n"), "node"))
    over = roots.join(top.withColumnsRenamed({"tree": "all", "steps": "rest", "root": "top"}), F.col("line") - 1 == F.col("at")).select("part", "rest", "top")
    outer = within.join(over, F.col("tree") == F.col("part")).select(
        "tree", F.col("at").alias("block"), F.concat("steps", "rest").alias("steps"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )

    def finish(table: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("at")
        tree, above = list(levels(table["node"].tolist(), table["n"].iloc[0])), outer.iloc[0]
        rest = [tuple(s.values()) if isinstance(s, dict) else tuple(s) for s in above["steps"]]
        steps = [steps_up(tree, i) + rest for i in range(len(table))]
        folded = [fold(node, way) for node, way in zip(table["found"], steps, strict=True)]
        return pd.DataFrame(
            {
                "id": table["id"], "leaf": table["node"], "subroot": above["subroot"], "root": above["root"],
                "proof": [digest("".join(x + y for x, y in way)) for way in steps], "folded_root": folded, "verified": [x == above["root"] for x in folded],
            }
        )

    blocks = leaves.withColumn("block", F.expr(f"at div {SPAN}"))
    grouped = blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
    done = grouped.applyInPandas(finish, "id string, leaf string, subroot string, root string, proof string, folded_root string, verified boolean")
    return done.select(F.col("id").cast(kind).alias(id_col), *done.columns[1:])
