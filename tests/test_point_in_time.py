"""The point-in-time replay equals screening, run by run, only the pages landed by as_of."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from garpscan.operators.errors import EmptyInputError
from garpscan.plans import landing
from garpscan.plans.point_in_time import point_in_time_backtest, utc_day
from garpscan.plans.screen import screen
from garpscan.sources.tables import Tables
from tests.compare import rows_equal


def _brute_force(pages, run):
    seen = pages.where(utc_day(F.col("fetched_at")) <= F.lit(run["as_of"]))
    try:
        fins, bars, master = landing.landed_inputs(seen, run["as_of"])
        out = screen(fins, bars, master, run["as_of"], name_col="CoName")
    except EmptyInputError:
        return []
    return [tuple(r) for r in out.collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_replay_equals_per_run_screens(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    runs = t.screen_runs.where("as_of BETWEEN DATE'2025-03-06' AND DATE'2025-03-18'")
    matches, skipped = point_in_time_backtest(t.api_responses, runs)
    got = matches.drop("as_of", "snapshot_date").collect()
    for run in runs.orderBy("run_id").collect():
        mine = [tuple(r)[1:] for r in got if r["run_id"] == run["run_id"]]
        ok, msg = rows_equal(mine, _brute_force(t.api_responses, run))
        assert ok, (run["run_id"], msg)
    assert skipped.where("master_attempt IS NULL").count() > 0
