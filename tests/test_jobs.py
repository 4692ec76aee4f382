"""Jobs that write: reruns replace, restarts skip finished work, nothing is duplicated."""

from __future__ import annotations

import os

from garpscan.plans import jobs
from garpscan.plans import queries as q
from garpscan.plans.backtest import backtest
from garpscan.sources.tables import Tables
from tests.compare import rows_equal


def _same(a, b):
    ok, msg = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()])
    assert ok, msg


def test_weekday_run_writes_and_rerun_replaces(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    out = jobs.weekday_run(t.fin_summary, t.daily_bars, t.listed_info, q.DEFAULT_AS_OF, scratch_dir)
    first = out.count()
    again = jobs.weekday_run(t.fin_summary, t.daily_bars, t.listed_info, q.DEFAULT_AS_OF, scratch_dir)
    assert again.count() == first == q.screen(spark, sf001).count()
    key = f"as_of={q.DEFAULT_AS_OF.isoformat()}"
    assert spark.read.parquet(os.path.join(scratch_dir, "results", key)).count() == first
    body = "\n".join(r[0] for r in spark.read.text(os.path.join(scratch_dir, "digest", key)).collect())
    assert body == q.screen_digest(spark, sf001).first()["body"]
    counts = {r["stage"]: r["rows"] for r in spark.read.parquet(os.path.join(scratch_dir, "counts", key)).collect()}
    assert counts["matches"] == first
    assert counts == {r["stage"]: r["rows"] for r in q.window_counts(spark, sf001).collect()}


def test_backtest_restart_skips_finished_runs(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    runs = t.screen_runs
    first_half = runs.where("run_id % 2 = 0")
    jobs.backtest_to(t.fin_summary, t.daily_bars, t.listed_info, first_half, scratch_dir)
    full = jobs.backtest_to(t.fin_summary, t.daily_bars, t.listed_info, runs, scratch_dir)
    again = jobs.backtest_to(t.fin_summary, t.daily_bars, t.listed_info, runs, scratch_dir)
    want, _ = backtest(t.fin_summary, t.daily_bars, t.listed_info, runs)
    _same(want, full)
    assert again.count() == full.count()


def test_landing_rerun_is_idempotent(spark, sf001, scratch_dir):
    once = q.land_disclosure_pages(spark, sf001, out_dir=scratch_dir).count()
    twice = q.land_disclosure_pages(spark, sf001, out_dir=scratch_dir).count()
    assert once == twice == q.land_disclosure_pages(spark, sf001).count()
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "disclosures_quarantine"))
    assert quarantined.where("reason IS NULL").count() == 0
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {
        "http_error", "bad_json", "page_gap", "unfinished", "superseded"}


def test_curated_filings_quarantine_null_codes(spark, odd_dir, scratch_dir):
    typed = q.curate_fin_summary(spark, odd_dir, out_dir=scratch_dir)
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "filings_quarantine"))
    raw = Tables(spark, odd_dir).fin_summary
    assert typed.count() + quarantine.count() == raw.select("seq").distinct().count()
    assert typed.where("Code IS NULL").count() == 0
    assert typed.select("seq").distinct().count() == typed.count()


def test_metrics_history_restart(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    some = t.screen_runs.where("run_id % 3 = 0")
    jobs.metrics_history_to(t.fin_summary, t.daily_bars, some, scratch_dir)
    full = jobs.metrics_history_to(t.fin_summary, t.daily_bars, t.screen_runs, scratch_dir)
    _same(q.metrics_history(spark, sf001), full)
    assert full.count() == jobs.metrics_history_to(t.fin_summary, t.daily_bars, t.screen_runs, scratch_dir).count()


def test_registered_run_sets_are_written_once(spark, sf001, scratch_dir):
    for query, folder in ((q.backtest_screen_runs, "results"), (q.metrics_history, "metrics")):
        first = query(spark, sf001, out_dir=os.path.join(scratch_dir, folder)).count()
        assert query(spark, sf001, out_dir=os.path.join(scratch_dir, folder)).count() == first > 0
        written = spark.read.parquet(os.path.join(scratch_dir, folder, folder))
        assert written.count() == first


def test_landed_screen_writes_result_and_digest(spark, sf001, scratch_dir):
    out = q.screen_from_landed_pages(spark, sf001, out_dir=scratch_dir)
    _same(q.screen_from_landed_pages(spark, sf001), out)
    key = f"as_of={q.DEFAULT_LANDED_AS_OF.isoformat()}"
    assert os.path.isdir(os.path.join(scratch_dir, "digest", key))
