"""From raw documents to packed training sequences, in stages that are each written as Parquet.

Every stage works on all that the one before kept.  All but the last return the
columns they were given.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.llm.exact import exact_duplicates, with_places
from roadveil.llm.jaccard import similar_documents
from roadveil.llm.packing import pack_documents
from roadveil.llm.quality import judge_quality
from roadveil.llm.queries import word_tokenizer
from roadveil.llm.storage import stored
from roadveil.llm.surrogates import replace_private_data
from roadveil.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key ``__row`` that orders by id and differs for every row, whatever the ids are."""
    return with_places(docs).withColumn("__row", F.struct("doc_id", "__place")).drop("__place")


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(rows.select("__row"), "__row", "left_semi").drop("__row")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules or the isolation forest reject."""
    rows = _numbered(docs)
    labels = rows.select("__row", "doc_id").join(read_table(spark, sf_dir, "labels"), "doc_id").select(F.col("__row").alias("doc_id"), "quality")
    return _only(rows, judge_quality(rows, labels, id_col="__row").where("kept"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    rows = _numbered(docs)
    return _only(rows, exact_duplicates(rows, id_col="__row").where("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that five-word shingles link at a similarity of 0.8, the one with the smallest id."""
    rows = _numbered(docs)
    return _only(rows, similar_documents(rows, id_col="__row").where("__row = component_id"))


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets, keyed by ``spark.roadveil.surrogateKey`` or else for this run alone."""
    key = spark.conf.get("spark.roadveil.surrogateKey", None) or secrets.token_hex(32)
    replaced = replace_private_data(docs, key)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("personal data", private_data),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
