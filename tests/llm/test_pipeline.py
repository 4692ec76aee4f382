"""Every stage from documents to packed sequences, on small documents made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp
from garpscan.session import checkpoint_root
from tests.llm.texts import odd_texts, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of vocabularies")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc long, rule string"


def made_up(spark):
    passage = " ".join(words(99, 60, 10**6))
    texts = [f"{' '.join(words(i, 80, 10**6))}.\nshared footer line" for i in range(12)]
    texts += [texts[0], texts[1].replace("shared", "Shared")]
    texts += [f"{' '.join(words(50 + i, 70, 10**6))} {passage}" for i in range(2)]
    rows = [(i, t, None if i % 3 else "en", "s", None, 1, "x") for i, t in enumerate([*texts, *odd_texts()])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), texts, passage


def test_stages_pass_on_what_they_keep_and_leave_no_tables(spark, scratch_dir):
    docs, texts, passage = made_up(spark)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    kept = docs
    for name, stage in cp.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert tuple(kept.columns) == cp.COLUMNS, name
    left = {r["doc_id"]: r for r in kept.collect()}
    assert {*range(12), 14, 15} <= set(left) and not {12, 13} & set(left)
    assert all("footer" not in r["text"] and r["n_chars"] == len(r["text"]) for r in left.values())
    assert [passage in left[i]["text"].replace("\n", " ") for i in (14, 15)] == [True, False]

    home = os.path.join(checkpoint_root(spark), "garpscan-llm")
    before = set(os.listdir(home))
    pieces = cp.run(spark, scratch_dir)
    (folder,) = set(os.listdir(home)) - before
    assert folder.startswith("corpus-pipeline")
    tokens = defaultdict(int)
    for r in pieces.collect():
        tokens[r["doc_id"], r["doc_tokens"]] += r["length"]
    assert {doc for doc, _ in tokens} == set(left) and all(total == n for (_, total), n in tokens.items())


@pytest.mark.parametrize("stage", [name for name, _ in cp.STAGES])
def test_stages_take_odd_repeated_and_no_documents(spark, scratch_dir, stage):
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate([*odd_texts(), *odd_texts()])]
    odd = spark.createDataFrame(rows, SCHEMA)
    odd.write.parquet(os.path.join(scratch_dir, "odd"))
    run = dict(cp.STAGES)[stage]
    found = run(spark, spark.read.parquet(os.path.join(scratch_dir, "odd")), scratch_dir)
    assert found.select(F.count_distinct("doc_id")).first()[0] <= len(rows)
    odd.limit(0).write.parquet(os.path.join(scratch_dir, "none"))
    assert run(spark, spark.read.parquet(os.path.join(scratch_dir, "none")), scratch_dir).count() == 0
