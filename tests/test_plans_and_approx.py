"""Physical-plan checks and the error bounds of the approximate queries."""

from __future__ import annotations

from garpscan.plans import queries as q
from garpscan.plans.audits import duplicate_deliveries
from garpscan.plans.backtest import backtest
from garpscan.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_screen_scans_are_pruned_and_stay_in_the_jvm(spark, sf001):
    metrics = q.company_metrics(spark, sf001)
    plan = _plan(metrics)
    # Both filing windows and the snapshot day reach the parquet scans.
    assert "PushedFilters: [IsNotNull(DiscDate), Or(" in plan
    assert "PushedFilters: [IsNotNull(Date), EqualTo(Date," in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Only the screen's columns are read.
    assert "ReadSchema: struct<Code:string,DiscDate:date,seq:bigint,Sales:string,OP:string,EPS:string,BPS:string>" in plan
    assert "FEPS" not in plan


def test_backtest_has_no_pairing_joins(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(backtest(t.fin_summary, t.daily_bars, t.listed_info, t.screen_runs)[0])
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_repeated_deliveries_are_counted_without_copies_of_every_bar(spark):
    rows = [("1", 1, "10"), ("1", 1, "10"), ("1", 2, None), (None, 1, "7"), (None, 3, "8"), ("2", 1, "5")]
    bars = spark.createDataFrame(rows, "Code string, at int, C string").selectExpr(
        "Code", "date'2024-08-14' AS Date", "C", "timestamp_seconds(at) AS fetched_at"
    )
    found = duplicate_deliveries(bars)
    got = {r["Code"]: (r["rows"], r["deliveries"], r["closes"], r["conflicting"]) for r in found.collect()}
    assert got == {"1": (3, 2, 2, True), None: (2, 2, 2, True)}
    assert "Expand" not in _plan(found)


def test_top_filing_days_within_bounds(spark, sf001):
    fin = Tables(spark, sf001).fin_summary.where("DiscDate IS NOT NULL")
    n = fin.count()
    exact = {r["DiscDate"]: r["count"] for r in fin.groupBy("DiscDate").count().collect()}
    got = q.approx_top_filing_days(spark, sf001).collect()
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r["filings"] - exact[r["DiscDate"]]) <= 0.01 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {d for d, c in exact.items() if c > tenth + 0.02 * n}
    assert must <= {r["DiscDate"] for r in got}


def test_distinct_filers_within_five_percent(spark, sf001):
    fin = Tables(spark, sf001).fin_summary.where("Code IS NOT NULL AND DiscDate IS NOT NULL")
    rows = fin.selectExpr("trunc(DiscDate, 'month') AS m", "Code").distinct().groupBy("m").count().collect()
    exact = {r["m"]: r["count"] for r in rows}
    for r in q.approx_distinct_filers(spark, sf001).collect():
        assert abs(r["filers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_metric_quantiles_rank_error(spark, sf001):
    import math

    got = q.approx_metric_quantiles(spark, sf001).collect()
    assert got
    metrics = q.metrics_history(spark, sf001)
    for r in got[:12]:
        vals = sorted(v for (v,) in metrics.where(f"run_id = {r['run_id']}").select(r["metric"]).collect()
                      if v is not None and math.isfinite(v))
        n = len(vals)
        assert n == r["n"]
        for k in (10, 25, 50, 75, 90):
            v = r[f"p{k}"]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = k * n / 100
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
