"""Corpus jobs: each reads the tables it needs from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attestlake.llm import (
    alignment,
    chat,
    exact_dedup,
    lattice,
    lexical,
    mixing,
    neighbours,
    packing,
    quality,
    secrets,
    simhash,
    url_filter,
    wrappers,
)
from attestlake.llm.rows import bucket_of

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_dedup.text_classes(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the mix of sources takes."""
    return mixing.take_by_weight(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model trained on four fifths of the labels."""
    held_out = bucket_of("doc_id", QUALITY_FOLDS) == 0
    return quality.held_out_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by models of nine tenths of them."""
    training = bucket_of("doc_id", LANGUAGE_MODEL_FOLDS) != 0
    scores = lattice.score_texts(_table(spark, folder, "documents"), training, _tokenizer("piece_bpe_32k.model"))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def neighbouring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    def count(kind: int) -> Column:
        # The function takes the span alone: a second parameter would get its place in the array.
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(secrets.KINDS[:-1])]
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.KINDS) - 1)
    return found.select("doc_id", *counts, F.sha2(secrets.written(base), 256).alias("base_sha256"), secrets.written(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.main_texts(_table(spark, folder, "pages"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's URL, by rules and by words in host names."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.hosts_with_words(pages))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in every document, and how usual their pairs are."""
    aligned = alignment.align_texts(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    )
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = alignment.link_statistics(aligned.select("doc_id", "n_a", "n_b", groups, "links"))
    return rated.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def found_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return lexical.search_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted texts."""
    formatted = chat.format_conversations(turns).select(
        "conv_id", chat.formatted_text("segments").alias("text"), chat.learned_text("segments").alias("learned")
    )
    read = formatted.withColumn("turns", chat.read_turns("text"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
