"""Exact duplicates found by a stream whose keyed state lives on disk and never expires."""

from __future__ import annotations

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import shared_folder, stored

#: Keyed state on disk, without disk space reserved ahead for each of many small stores.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Repeated digests whose hashes are broadcast, at most, so that texts without a copy aren't shuffled.
MOST_HASHES = 2_000_000


def normalised(text: Column) -> Column:
    """Null as empty, and A-Z in lower case."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def remember(feed: str, schema: str, state: str, spark) -> DataFrame:
    """Run the stream over new files of ``feed`` and return its whole state.

    For each digest the state keeps the largest id with the place of its
    content, and a count.  The state lies under the path ``state``; a later call with the
    same paths goes on from there.
    """
    before = {name: spark.conf.get(name, None) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        (
            spark.readStream.schema(schema).parquet(feed)
            .groupBy("digest").agg(F.max("document").alias("kept"), F.count(F.lit(1)).alias("n"))
            .writeStream.format("noop").outputMode("update").option("checkpointLocation", state).trigger(availableNow=True).start()
        ).awaitTermination()
        return spark.read.format("statestore").load(state)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with the file and row that hold each document; rows that come from no file are written to one."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("__place")
    try:
        return docs.select("*", place)
    except AnalysisException:
        return stored(docs, "documents").select("*", place)


def exact_duplicates(docs: DataFrame, digest: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal when they are identical after lower-casing A-Z.  The row
    with the largest id stays; of rows that also share the id, the last one in
    the last file.  A null text counts as empty, a null id is smaller than any.

    The stream sees digests only.  Where a digest was hit again, the text is
    compared byte by byte with the content kept for it; should two different
    texts share a digest, their rows are grouped by the texts themselves.
    ``digest`` replaces SHA-256 of the normalised text as the key.
    """
    spark = docs.sparkSession
    text = normalised(F.col(text_col))
    placed = with_places(docs.select(id_col, text_col)).select(
        F.struct(F.col(id_col).alias("id"), F.col("__place").alias("place")).alias("document"), text.alias("text"), (F.sha2(text, 256) if digest is None else digest).alias("digest")
    )
    feed = placed.select("document", "digest", *([] if digest is None else [F.sha2("text", 256).alias("sha256")]))
    path = shared_folder(spark, "digests")
    feed.write.parquet(path)
    feed = spark.read.schema(feed.schema).parquet(path)
    state = remember(path, feed.schema, shared_folder(spark, "state"), spark)
    groups = state.select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("n"))

    hit = stored(groups.where("n > 1").select("digest", "keep"), "hit")
    likely = placed
    if hit.count() <= MOST_HASHES:
        hashed = F.xxhash64("digest").alias("hash")
        likely = placed.withColumn("hash", hashed).join(F.broadcast(hit.select(hashed)), "hash", "left_semi").drop("hash")
    members = stored(likely.join(hit, "digest"), "members")
    is_kept = F.col("document") == F.col("keep")
    originals = members.where(is_kept).select("digest", F.col("text").alias("original"))
    clash = members.where(~is_kept).join(originals, "digest").where("text != original").select("digest").distinct()
    by_document = feed.join(groups, "digest")
    if not clash.isEmpty():
        mixed = members.join(clash, "digest").drop("keep")
        apart = mixed.groupBy("digest", "text").agg(F.max("document").alias("keep"), F.count(F.lit(1)).alias("n"))
        by_text = mixed.join(apart, ["digest", "text"]).select("digest", "document", F.sha2("text", 256).alias("sha256"), "keep", "n")
        by_text = by_text if digest is not None else by_text.drop("sha256")
        by_document = by_document.join(clash, "digest", "left_anti").unionByName(by_text)
    return by_document.select(
        F.col("document.id").alias(id_col), F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("document") == F.col("keep")).alias("kept"), F.col("digest" if digest is None else "sha256").alias("text_sha256"),
    )
