"""The quality model on documents it has not seen, and on texts and labels out of the ordinary."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from garpscan.llm import quality_classifier as qc
from tests.llm.texts import documents, odd_texts, words

LABELS = "doc_id long, quality int, n int"


def made_up_texts(n: int) -> tuple[list[str], list[int]]:
    """Prose, and junk of three kinds: words with signs, cells of a table, one word over and over."""
    draw, texts, labels = random.Random(5), [], []
    for i in range(n):
        plain = words(i, draw.randrange(20, 80), known=10**6)
        junk = [" ".join(f"{w}%%%" for w in plain), " | ".join(plain), " ".join([plain[0]] * 30)][i % 3]
        labels.append(int(draw.random() < 0.7))
        texts.append(" ".join(plain) if labels[-1] else junk)
    return texts, labels


def test_held_out_documents_are_told_apart(spark):
    texts, labels = made_up_texts(400)
    texts += odd_texts()
    known = spark.createDataFrame([(i, y, 1) for i, y in enumerate(labels)] + [(3, None, 1), (None, 1, 1)], LABELS)
    rows = {r["doc_id"]: r for r in qc.score_quality(documents(spark, texts), known).collect()}
    assert len(rows) == len(texts)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows.values())
    unseen = [(rows[i]["score"], y) for i, y in enumerate(labels) if rows[i]["held_out"]]
    good, bad = [s for s, y in unseen if y], [s for s, y in unseen if not y]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    repeated = [rows[len(labels) + i]["score"] for i, t in enumerate(odd_texts()) if t and t.startswith("same")]
    assert repeated[0] == repeated[1]


def test_labels_of_held_out_documents_change_nothing(spark):
    texts, labels = made_up_texts(120)
    docs = documents(spark, texts)
    scores = []
    for other in (False, True):
        rows = spark.createDataFrame([(i, y, 1) for i, y in enumerate(labels)], LABELS)
        if other:
            flipped = F.when(qc.held_out("doc_id"), 1 - F.col("quality")).otherwise(F.col("quality"))
            rows = rows.withColumn("quality", flipped)
        scores.append({r["doc_id"]: r["score"] for r in qc.score_quality(docs, rows).collect()})
    assert scores[0] == scores[1]


def test_without_two_kinds_of_labels_every_document_scores_the_share(spark):
    docs = documents(spark, odd_texts())
    for labels, share in (([], 0.5), ([(1, 1, 0), (2, 1, 0), (3, 1, 0)], None)):
        scores = {r["score"] for r in qc.score_quality(docs, spark.createDataFrame(labels, LABELS)).collect()}
        assert len(scores) == 1 and (share is None or scores == {share})
    assert qc.score_quality(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_descent_ends_at_the_least_hinge_loss(monkeypatch):
    examples = [np.array(x, np.int32) for x in ([0], [0, 1], [1], [1, 2])]
    labels, ratios = np.array([1, 1, 0, 0]), np.zeros(qc.SLOTS)
    ratios[:3] = [1.0, -0.5, -1.0]
    monkeypatch.setattr(qc, "PASSES", 500)
    weights, constant = qc.fit_hinge(examples, labels, ratios)

    def loss(w: np.ndarray, b: float) -> float:
        total = (w @ w + b * b) / 2
        for slots, label in zip(examples, labels, strict=True):
            value = ratios[slots] / np.sqrt((ratios[slots] ** 2).sum())
            total += qc.PENALTY * max(0.0, 1 - (1 if label else -1) * (w[slots] @ value + b))
        return total

    best, draw = loss(weights[:3], constant), np.random.default_rng(1)
    assert all(best <= loss(weights[:3] + m[:3], constant + m[3]) + 1e-9 for m in draw.normal(0, 0.05, (2000, 4)))
