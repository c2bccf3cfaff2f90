"""The corpus operators applied to stored tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadveil.llm import alignment, bpe, bytebpe, chat, exact, jaccard, manifest, packing, passages, quality, surrogates, toxicity, urls
from roadveil.sources.tables import read_table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and the verdict of the isolation forest for every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of those that stay."""
    cleaned = passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"), words_each=3, similarity=0.9)


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    coded = bpe.encode_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each group that stays."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict by the language sections that hosts keep, then by vocabulary."""
    allow, block = ("com/", "www.example.com/en/"), ("example.com/en/", "net/es/", "net/fr/")
    return urls.judge_urls(read_table(spark, data_dir, "pages"), allow, block)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the training text and its loss mask."""
    written = chat.format_conversations(turns).withColumn("text", chat.training_text(F.col("segments"))).withColumn("turns", chat.read_turns(F.col("text")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"]))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return written.withColumn("trained", F.array_join(trained, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = toxicity.toxicity(docs, toxicity.learn(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def private_data_replaced(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data and secrets replaced; without a key, by surrogates of this run alone."""
    return surrogates.replace_private_data(read_table(spark, data_dir, "documents"), key or secrets.token_hex(32)).select("doc_id", "text")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every third text has lost its capitals."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, text).otherwise(F.col("text"))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    listed = manifest.merkle_manifest(read_table(spark, data_dir, "documents"), manifest.leaf(*before, F.col("text")), manifest.leaf(*before, lowered))
    return listed.withColumnRenamed("proof", "proof_sha256")


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary, with digests of their ids and of the bytes decoded from them."""
    ranks = bytebpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = bytebpe.decode_documents(bytebpe.encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, with a digest of their groups."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = alignment.align_documents(read_table(spark, data_dir, "documents"), bpe.read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
