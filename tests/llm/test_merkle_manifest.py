"""The manifest against a plain recursive reading of its definition."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from garpscan.llm.merkle_manifest import FIELDS, check_records, record_digest
from tests.llm.texts import odd_texts

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, leaf string, place int"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str], place: int, other: str) -> tuple[str, str, list[str]]:
    """The top over ``nodes``, the top if ``other`` stood at ``place``, and the siblings on the way."""
    siblings = []
    while len(nodes) > 1:
        low = place - place % 3
        siblings += [x for i, x in enumerate(nodes[low : low + 3], low) if i != place]
        changed = [*nodes[:place], other, *nodes[place + 1 :]]
        other, place = h(*changed[low : low + 3]), place // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], other, siblings


def expected(rows: list[tuple], received: dict[int, str]) -> dict[int, tuple]:
    trees: dict[str | None, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [climb([leaf(r) for r in trees[s]], 0, "")[0] for s in names]
    out = {}
    for at, source in enumerate(names):
        leaves = [leaf(r) for r in trees[source]]
        for i, row in enumerate(trees[source]):
            subroot, below, near = climb(leaves, i, received[row[0]])
            root, folded, far = climb(subroots, at, below)
            out[row[0]] = (leaves[i], subroot, root, h(*near, *far), folded, folded == root)
    return out


# Subtrees of 3 and 9 nodes make several layers of them out of few records.
@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_its_definition(spark, height):
    texts = [*odd_texts(), *(f"text {i}\nof many" for i in range(60))]
    sources = [None, "", "b", "ä", "Z", "hot", "hot", "hot", "hot", "hot", "hot"]
    rows = [(3 * i - 20, sources[i % len(sources)], "en" if i % 4 else None, i or None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x", None, 5) for r in rows], SCHEMA).repartition(4)
    arrived = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    received = {r[0]: leaf((*r[:4], r[4].replace("\n", "") if r[4] and r[0] % 2 == 0 else r[4])) for r in rows}
    found = check_records(docs, record_digest(*FIELDS[:4], arrived), height=height).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows, received)
    assert {r["verified"] for r in found} == {True, False}


def test_one_record_repeated_ids_lost_records_and_no_records(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "a", "x", None, 5)], SCHEMA)
    row = check_records(one, record_digest(*FIELDS)).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof_sha256"] == h()
    repeated = one.unionByName(one).unionByName(one.withColumn("doc_id", F.lit(None).cast("long")))
    assert [r["verified"] for r in check_records(repeated, record_digest(*FIELDS)).collect()] == [True] * 3
    lost = check_records(repeated, F.lit(None).cast("string")).collect()
    assert [(r["folded_root"], r["verified"]) for r in lost] == [(None, False)] * 3
    assert check_records(one.limit(0), record_digest(*FIELDS)).count() == 0
