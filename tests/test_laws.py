"""Laws the queries must keep on the given tables."""

from __future__ import annotations

from garpscan.plans import queries as q
from garpscan.sources.tables import Tables


def test_latest_values_are_unique_per_code(spark, odd_dir):
    df = q.latest_filed_values(spark, odd_dir)
    assert df.count() == df.select("Code").distinct().count()
    assert df.where("Code IS NULL").count() == 0


def test_threshold_sweep_is_monotone(spark, sf001):
    grid = {(r["per_max"], r["pbr_max"], r["roe_min"], r["growth_min"]): r["matches"]
            for r in q.threshold_sweep(spark, sf001).collect()}
    assert len(grid) == 500
    for (per, pbr, roe, g), n in grid.items():
        for looser in ((per + 5, pbr, roe, g), (per, pbr + 1, roe, g)):
            if looser in grid:
                assert grid[looser] >= n
        for tighter in ((per, pbr, roe, g + 5),):
            if tighter in grid:
                assert grid[tighter] <= n


def test_sweep_agrees_with_the_screen_at_default_limits(spark, sf001):
    row = q.threshold_sweep(spark, sf001).where(
        "per_max = 20 AND pbr_max = 3 AND roe_min = 10 AND growth_min = 10").first()
    assert row["matches"] == q.screen(spark, sf001).select("Code").distinct().count()


def test_funnel_never_grows_and_ends_at_the_screen(spark, sf001):
    steps = [r["companies"] for r in q.screen_funnel(spark, sf001).orderBy("step").collect()]
    assert steps == sorted(steps, reverse=True)
    assert steps[-1] == q.screen(spark, sf001).select("Code").distinct().count()


def test_tighter_runs_never_match_more(spark, sf001):
    from pyspark.sql import functions as F

    from garpscan.plans.backtest import backtest

    t = Tables(spark, sf001)
    runs = t.screen_runs.where("label = 'default'")
    # Each run gets a tighter twin on the same as_of (ids shifted to stay unique).
    twins = runs.select(
        (F.col("run_id") + 1_000_000).alias("run_id"), "as_of",
        (F.col("per_max") - 5).alias("per_max"), (F.col("pbr_max") - 1).alias("pbr_max"),
        (F.col("roe_min") + 2).alias("roe_min"), (F.col("sales_growth_min") + 5).alias("sales_growth_min"),
        (F.col("op_growth_min") + 5).alias("op_growth_min"), F.lit("tighter").alias("label"),
    )
    matches, _ = backtest(t.fin_summary, t.daily_bars, t.listed_info, runs.unionByName(twins))
    counts = {r["run_id"]: r["count"] for r in matches.groupBy("run_id").count().collect()}
    loose_total = 0
    for r in runs.select("run_id").collect():
        loose = counts.get(r["run_id"], 0)
        assert counts.get(r["run_id"] + 1_000_000, 0) <= loose
        loose_total += loose
    assert loose_total > 0


def test_screen_rows_are_metrics_passing_limits(spark, sf001):
    metrics = q.company_metrics(spark, sf001)
    passing = metrics.where(
        "PER > 0 AND PER <= 20 AND PBR > 0 AND PBR <= 3 AND ROE >= 10 "
        "AND Sales_growth >= 10 AND OP_growth >= 10").select("Code").distinct()
    assert {r[0] for r in passing.collect()} == {r[0] for r in q.screen(spark, sf001).select("Code").collect()}


def test_metrics_history_matches_company_metrics_on_its_dates(spark, sf001):
    history = q.metrics_history(spark, sf001).where(f"as_of = DATE'{q.DEFAULT_AS_OF.isoformat()}'")
    run = history.select("run_id").first()
    if run is None:
        return
    one = history.where(f"run_id = {run[0]}").drop("run_id", "as_of")
    direct = q.company_metrics(spark, sf001)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
