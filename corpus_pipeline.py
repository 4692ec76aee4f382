"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept.  All but the last return the columns of ``documents``
with ``n_chars`` brought up to date; each result is stored before the next
stage reads it, so a lost executor costs no earlier stage.

Defined results: a document with a null or empty text fails the quality rules
and goes there; a stage given such texts all the same keeps them as they are,
apart from a null text that becomes empty where lines or passages are removed.
Nulls in other columns are kept, columns beyond those of ``documents`` are
dropped, repeated rows count each on its own, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garpscan.llm import jaccard_join, line_dedup, packing, quality_rules, substring_dedup
from garpscan.llm.queries import tokenizer_file
from garpscan.llm.tables import keep, passing_folders, run_folder
from garpscan.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return quality_rules.passing_documents(docs.select(*COLUMNS))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines found in ten documents or more go."""
    batches = line_dedup.file_batches(docs, 4)
    return _documents(line_dedup.drop_frequent_lines(docs, batches, carry=("lang", "source")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    groups = jaccard_join.similar_documents(docs)
    return docs.select(*COLUMNS).join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has go."""
    return _documents(substring_dedup.drop_repeated_windows(docs, carry=("lang", "source")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What is left is tokenized and packed into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        with passing_folders(spark):
            docs = keep(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs


def _documents(rows: DataFrame) -> DataFrame:
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)
