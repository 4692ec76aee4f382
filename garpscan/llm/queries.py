"""The operators applied to whole tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garpscan.llm import (
    line_dedup,
    nearest_vectors,
    packing,
    page_text,
    piece_spans,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_alignment,
    toxicity,
    url_filter,
)
from garpscan.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share; its remaining text as a digest."""
    docs = _table(spark, data_dir, "documents")
    cleaned = line_dedup.drop_frequent_lines(docs, line_dedup.file_batches(docs, 4))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them, as digests."""
    docs = _table(spark, data_dir, "documents")
    encoded = piece_spans.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, its length, and how much of the page's other text its host repeats."""
    texts = page_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has, as a digest of its words."""
    cut = substring_dedup.drop_repeated_windows(_table(spark, data_dir, "documents"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), quality_rules.WHITE), "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that are not held out."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all of them."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents that are not held out."""
    return quality_classifier.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document cover each other."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_documents(_table(spark, data_dir, "documents"), *files)
