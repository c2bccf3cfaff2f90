"""Id inclusion lists maintained as an edit history (add, remove, clear)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def effective_lists(edits: DataFrame) -> DataFrame:
    """The ids on each list after all edits, with the time each was (last) added.

    Edits apply per list in ``(edited_at, edit_id)`` order.  Three keyed
    aggregations replace a replay: the last ``clear`` per list, then per
    ``(list, id)`` the last operation after it and the last ``remove``, then
    the first ``add`` after that remove.  No list is ever gathered in one
    task, however many edits it has.
    """
    e = edits.select("list_name", "op", "vehicle_id", "edited_at", F.struct("edited_at", "edit_id").alias("ord"))
    clears = e.where(F.col("op") == "clear").groupBy("list_name").agg(F.max("ord").alias("last_clear"))
    ops = (
        e.where(F.col("op").isin("add", "remove") & F.col("vehicle_id").isNotNull())
        # One row per list name: bounded by the number of lists, not by the edits.
        .join(F.broadcast(clears), "list_name", "left")
        .where(F.col("last_clear").isNull() | (F.col("ord") > F.col("last_clear")))
    )
    state = ops.groupBy("list_name", "vehicle_id").agg(
        F.max_by("op", "ord").alias("last_op"),
        F.max(F.when(F.col("op") == "remove", F.col("ord"))).alias("last_remove"),
    )
    on = state.where(F.col("last_op") == "add")
    adds = ops.where(F.col("op") == "add").join(on, ["list_name", "vehicle_id"])
    adds = adds.where(F.col("last_remove").isNull() | (F.col("ord") > F.col("last_remove")))
    return adds.groupBy("list_name", "vehicle_id").agg(F.min_by("edited_at", "ord").alias("added_at"))
