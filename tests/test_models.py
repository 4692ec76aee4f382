"""Learned views: every company is listed with its peers' cluster; chances are probabilities."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from garpscan.plans import models
from garpscan.plans import queries as q
from garpscan.sources.tables import Tables


def test_peer_clusters_cover_every_company(spark, sf001):
    companies = q.company_metrics(spark, sf001).collect()
    features = ("PER", "PBR", "ROE", "Sales_growth", "OP_growth")
    complete = {r["Code"] for r in companies if all(r[c] is not None for c in features)}
    assert 0 < len(complete) < len(companies)
    clusters = q.peer_clusters(spark, sf001).collect()
    assert sorted(r["Code"] for r in clusters) == sorted(r["Code"] for r in companies)
    assert {r["Code"] for r in clusters if r["cluster"] is not None} == complete
    assert len({r["cluster"] for r in clusters} - {None}) <= 5


def test_peer_clusters_keep_companies_without_a_complete_peer(spark):
    # Invented companies: none, then one, with all five metrics.
    schema = "Code string, PER double, PBR double, ROE double, Sales_growth double, OP_growth double"
    partial = [("A", None, 1.0, 1.0, 1.0, 1.0), ("B", 1.0, 1.0, 1.0, None, 1.0)]
    for rows, expected in ((partial, {"A": None, "B": None}),
                           ([*partial, ("C", 1.0, 1.0, 1.0, 1.0, 1.0)], {"A": None, "B": None, "C": 0})):
        got = models.peer_clusters(spark.createDataFrame(rows, schema)).collect()
        assert {r["Code"]: r["cluster"] for r in got} == expected


def test_an_extreme_company_joins_its_peers(spark):
    """Invented companies of two kinds; one of each has a growth rate far beyond the others."""
    rows = [(f"L{i}", 5.0 + i * 0.01, 0.5, 20.0, 30.0, 30.0 + i) for i in range(30)]
    rows += [(f"H{i}", 80.0 + i * 0.01, 9.0, 2.0, -5.0, -5.0 - i * 0.1) for i in range(30)]
    rows[0], rows[30] = ("L0", 5.0, 0.5, 20.0, 1e9, math.inf), ("H0", 80.0, 9.0, 2.0, -5.0, -math.inf)
    schema = "Code string, PER double, PBR double, ROE double, Sales_growth double, OP_growth double"
    got = {r["Code"]: r["cluster"] for r in models.peer_clusters(spark.createDataFrame(rows, schema), k=2).collect()}
    assert got["L0"] == got["L7"] != got["H7"] == got["H0"]


def test_peer_medians_and_matches_follow_from_the_rows(spark, sf01):
    rows = q.peer_relative_screen(spark, sf01).collect()
    metrics = ("PER", "PBR", "ROE", "Sales_growth", "OP_growth")
    groups: dict[int, dict[str, object]] = {}
    for r in rows:
        if r["cluster"] is not None:
            groups.setdefault(r["cluster"], {})[r["Code"]] = r
    assert all(len(members) > 1 for members in groups.values())
    for r in rows:
        limits = {}
        for m in metrics:
            values = [x[m] for x in groups.get(r["cluster"], {}).values() if x[m] is not None and math.isfinite(x[m])]
            values = [v for v in values if v > 0 or m not in ("PER", "PBR")]
            limits[m] = statistics.median(values) if values else None
            assert r[f"{m}_median"] == (limits[m] and pytest.approx(limits[m]))
        known = all(r[m] is not None and r[f"{m}_median"] is not None for m in metrics)
        assert r["matched"] == (
            known and all(0 < r[m] <= r[f"{m}_median"] for m in metrics[:2])
            and all(r[m] >= r[f"{m}_median"] for m in metrics[2:])
        )
    assert any(r["matched"] for r in rows)


def test_peer_clusters_group_similar_companies(spark):
    # Two well-separated invented groups must not share a cluster.
    rows = [(f"L{i}", 5.0 + i * 0.01, 0.5, 20.0, 30.0, 30.0) for i in range(10)]
    rows += [(f"H{i}", 80.0 + i * 0.01, 9.0, 2.0, -5.0, -5.0) for i in range(10)]
    df = spark.createDataFrame(rows, "Code string, PER double, PBR double, ROE double, "
                                     "Sales_growth double, OP_growth double")
    from garpscan.plans.models import peer_clusters

    got = {r["Code"]: r["cluster"] for r in peer_clusters(df, k=2).collect()}
    assert len({got[f"L{i}"] for i in range(10)}) == 1
    assert len({got[f"H{i}"] for i in range(10)}) == 1
    assert got["L0"] != got["H0"]


def test_models_score_every_current_company(spark, sf001):
    current = q.company_metrics(spark, sf001, q.DEFAULT_MODEL_AS_OF)
    growing = current.where("Sales_growth >= 10 AND OP_growth >= 10")
    for fn, companies in ((q.growth_persistence_model, growing), (q.screen_pass_model, current)):
        rows = fn(spark, sf001).collect()
        assert sorted(r["Code"] for r in rows) == sorted(r["Code"] for r in companies.collect())
        chances = [r["probability"] for r in rows if r["probability"] is not None]
        assert chances and all(0.0 <= p <= 1.0 and not math.isnan(p) for p in chances)


def test_pairs_are_known_by_the_date_and_cross_a_leap_day(spark, sf001):
    tables = Tables(spark, sf001)
    label = F.coalesce(F.col("Sales_growth") > 0, F.lit(False))
    as_of = q.DEFAULT_MODEL_AS_OF
    pairs = models.year_later_pairs(tables.fin_summary, tables.daily_bars, label, as_of)
    starts = {r["as_of"] for r in pairs.select("as_of").distinct().collect()}
    assert starts and all(d.day == 1 and d.replace(year=d.year + 1) <= as_of for d in starts)
    assert pairs.where("label IS NULL").count() == 0
    early = models.year_later_pairs(tables.fin_summary, tables.daily_bars, label, q.DEFAULT_AS_OF)
    assert early.count() == 0


def test_chance_model_holds_out_well(spark):
    import random

    from garpscan.plans.models import fit_chance, score

    rnd = random.Random(1)
    # Invented pairs: growth now above ~15% mostly persists; noise flips 5% of labels.
    rows = []
    for i in range(600):
        s, o = rnd.uniform(-20, 50), rnd.uniform(-20, 50)
        label = float((s + o) / 2 > 15)
        if rnd.random() < 0.05:
            label = 1.0 - label
        rows.append((f"C{i}", s, o, label))
    df = spark.createDataFrame(rows, "Code string, Sales_growth double, OP_growth double, label double")
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    model = fit_chance(train, ("Sales_growth", "OP_growth"))
    scored = score(model, test, ["Code", "label"]).collect()
    accuracy = sum((r["probability"] >= 0.5) == (r["label"] == 1.0) for r in scored) / len(scored)
    majority = max(sum(r["label"] for r in scored), len(scored) - sum(r["label"] for r in scored)) / len(scored)
    assert accuracy >= 0.85 and accuracy > majority
