"""Streaming jobs end in the same tables as their batch counterparts, and restart cleanly."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from garpscan.plans import audits, landing
from garpscan.plans import queries as q
from garpscan.plans.jobs import merge_landed_days
from garpscan.sources.tables import Tables
from garpscan.streaming import jobs as streams
from tests.compare import rows_equal


def _split(df, path, parts):
    """Write the table as several files so that the stream sees several batches."""
    df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts).repartition(parts, "_part").drop(
        "_part").write.mode("overwrite").parquet(path)


def _same(a, b):
    ok, msg = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()])
    assert ok, msg


@pytest.fixture()
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_stream_curated_bars_equals_batch(spark, tables, scratch_dir):
    src = os.path.join(scratch_dir, "bars_in")
    _split(tables.daily_bars, src, 4)
    work = os.path.join(scratch_dir, "work")
    out = streams.stream_curated_bars(spark, src, work)
    _same(audits.curate_daily_bars(tables.daily_bars), out)
    again = streams.stream_curated_bars(spark, src, work)
    assert again.count() == out.count()


def test_stream_latest_values_equals_batch_over_everything(spark, tables, scratch_dir):
    src = os.path.join(scratch_dir, "fin_in")
    _split(tables.fin_summary, src, 3)
    out = streams.stream_latest_filed_values(spark, src, os.path.join(scratch_dir, "work"))
    batch = streams.latest_values_state(tables.fin_summary)
    _same(batch, out)


def test_stream_land_pages_and_monitor_equal_batch(spark, tables, scratch_dir):
    src = os.path.join(scratch_dir, "pages_in")
    _split(tables.api_responses, src, 3)
    fins, bars = streams.stream_land_pages(spark, src, os.path.join(scratch_dir, "land"))
    _same(landing.disclosure_records(tables.api_responses), fins)
    _same(landing.bar_records(tables.api_responses), bars)
    mon = streams.stream_fetch_monitor(spark, src, os.path.join(scratch_dir, "monitor"))
    _same(landing.fetch_failure_summary(tables.api_responses), mon)


def test_merge_landed_days_is_independent_of_increments(spark, tables, scratch_dir):
    batch = landing.bar_records(tables.api_responses)
    monthly = merge_landed_days(spark, tables.api_responses, os.path.join(scratch_dir, "m1"))
    _same(batch, monthly)
    everything = [(dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1))]
    whole = merge_landed_days(spark, tables.api_responses, os.path.join(scratch_dir, "m2"), everything)
    _same(batch, whole)


def test_merge_takes_up_pages_that_arrive_after_a_restart(spark, tables, scratch_dir):
    pages = tables.api_responses
    work = os.path.join(scratch_dir, "m3")
    merge_landed_days(spark, pages.where("response_id % 2 = 0"), work)
    _same(landing.bar_records(pages), merge_landed_days(spark, pages, work))
    _same(landing.bar_records(pages), merge_landed_days(spark, pages, work))


def test_merge_resumes_after_a_stop_before_the_manifest(spark, tables, scratch_dir, monkeypatch):
    work = os.path.join(scratch_dir, "m4")
    merge_landed_days(spark, tables.api_responses.where("fetched_at < '2024-10-10'"), work)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(streams.pg, "accepted_fetches", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_landed_days(spark, tables.api_responses, work)
    everything = [(dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1))]
    _same(landing.bar_records(tables.api_responses), merge_landed_days(spark, tables.api_responses, work, everything))


def test_stream_screen_on_arrival_equals_screen(spark, sf001, tables, scratch_dir):
    fin_src, bars_src = os.path.join(scratch_dir, "f"), os.path.join(scratch_dir, "b")
    _split(tables.fin_summary, fin_src, 2)
    _split(tables.daily_bars, bars_src, 2)
    out = streams.stream_screen_on_arrival(spark, fin_src, bars_src, tables.listed_info,
                                           q.DEFAULT_AS_OF, os.path.join(scratch_dir, "w"))
    _same(q.screen(spark, sf001), out)
