"""Vector search against brute force, and toxicity on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from garpscan.llm import nearest_vectors, toxicity
from tests.llm.texts import documents, odd_texts, words

SCHEMA = "vec_id long, embedding array<float>, id string, score int"


def test_search_finds_nearly_all_true_neighbours_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "INDEX_BLOCK", 300)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 16)) * draw.uniform(0.5, 2, (900, 1))
    vectors[100:140] = vectors[100]
    vectors = vectors.astype(np.float32).astype(float)
    odd = [None, [], [0.0] * 16, [None] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [1.0] * 3]
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(vectors)] + [(1000 + i, v, "x", None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors.nearest(table, table.where("vec_id % 20 = 0"), 7).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(by_query) == set(range(0, 900, 20))
    hits = 0
    for query, got in by_query.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)).tolist() if i != query][:7]
        assert len(got) == 7 and all(scores[i] == s for i, s in got)
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in got} & set(best))
    assert hits >= 0.9 * 7 * len(by_query)


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(5).integers(0, 4, (500, 8)).astype(np.uint8)
    index = nearest_vectors.MultiIndex(codes)
    for reach in range(3):
        distance = np.bitwise_count(codes ^ codes[7]).sum(axis=1)
        assert index.within(codes[7], reach).tolist() == np.flatnonzero(distance < 8 * (reach + 1)).tolist()


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], None, 1), (1, [0.5, 0.5], None, 1)], SCHEMA)
    got = nearest_vectors.nearest(table, table.where("vec_id = 0"), 20).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5)]
    assert nearest_vectors.nearest(table.limit(0), table.limit(0)).count() == 0


def test_toxicity_of_held_out_documents(spark):
    # Made-up insults mark the toxic documents.
    draw = random.Random(6)
    texts, marks = list(odd_texts()), [0] * len(odd_texts())
    for i in range(240):
        text = words(100 + i, 40)
        if toxic := int(i % 4 == 0):
            text += draw.sample(["blorgface", "snotwaffle", "gruntling", "dreckmuffin"], 3)
        draw.shuffle(text)
        texts.append(" ".join(text))
        marks.append(toxic)
    labels = spark.createDataFrame([(i, m, None) for i, m in enumerate(marks)], "doc_id long, toxic int, score int")
    got = toxicity.score_toxicity(documents(spark, texts), labels).collect()
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"]]
    assert len(held) > 20 and all(r["predicted"] == marks[r["doc_id"]] for r in held)
    assert not {e for r in got for e in r["evidence"]} & {r["doc_id"] for r in held}


def test_skipped_blocks_hold_no_nearer_example():
    draw = np.random.default_rng(7)
    examples = [Counter(draw.integers(0, 30, draw.integers(1, 9)).tolist()) for _ in range(500)]
    index = toxicity.ExampleIndex(examples, [0] * 500, list(range(500)), draw.uniform(1, 3, 30))
    vectors = np.zeros((500, 30))
    for place, i in enumerate(index.ids):
        terms, weights = index.weigh(examples[i])
        vectors[place, terms] = weights
    for query in examples[:40]:
        terms, weights = index.weigh(query)
        best = np.sort(vectors[:, terms] @ weights)[::-1][:15]
        assert np.allclose(index.nearest(query)[1], best)


def test_documents_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {r["score"] for r in toxicity.score_toxicity(documents(spark, odd_texts()), labels).collect()}
    assert len(scores) == 1 and toxicity.score_toxicity(documents(spark, []), labels).count() == 0
