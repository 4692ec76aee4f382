"""Limits chosen by earlier returns, and past runs screened again, on small inputs made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from garpscan.plans import queries as q
from garpscan.plans.tuning import limits_by_month

D = dt.date.fromisoformat
COLUMNS = (
    "as_of date, exit_date date, ret double, PER double, PBR double, ROE double, Sales_growth double, OP_growth double"
)


def test_limits_learn_only_from_returns_known_by_the_month(spark):
    good, dear = (9.0, 0.9, 16.0, 21.0, 50.0), (19.0, 0.9, 16.0, 21.0, 50.0)
    rows = [
        # Known to the runs of March, not yet to those of February.
        (D("2024-01-10"), D("2023-11-10"), 0.1, *good), (D("2024-01-10"), D("2023-11-10"), 0.3, *dear),
        (D("2024-02-01"), D("2023-12-20"), 0.7, *good),
        (D("2024-03-01"), D("2024-01-05"), 0.5, *dear), (D("2024-03-04"), D("2024-01-05"), math.inf, *dear),
        (D("2024-03-04"), D("2024-01-05"), None, *good), (D("2024-03-04"), D("2024-01-05"), -0.1, 15.0, 2.5, 11.0, 12.0, 12.0),
        (D("2024-04-01"), None, None, *good),
    ]
    returned = spark.createDataFrame(rows, COLUMNS)
    found = {r["month"].month: r for r in limits_by_month(returned, least_rows=2).collect()}
    assert found[1]["per_max"] is None and found[1]["matches"] is None and found[1]["default_ret"] == pytest.approx(0.2)
    assert found[2]["per_max"] is None and found[2]["default_ret"] == pytest.approx(0.7)
    march = found[3]
    # Looser limits earn the same; the tightest of them are taken.
    assert [march[c] for c in ("per_max", "pbr_max", "roe_min", "growth_min")] == [20.0, 1.0, 15.0, 20.0]
    assert march["train_ret"] == pytest.approx(0.2) and march["matches"] == 1
    assert march["ret"] == 0.5 and march["default_ret"] == pytest.approx(0.2)
    # By April the return of February is known as well: (0.1 + 0.7) / 2 without the dear company.
    assert found[4]["per_max"] == 10.0 and found[4]["train_ret"] == pytest.approx(0.4)
    assert found[4]["matches"] == 0 and found[4]["ret"] is None and found[4]["default_ret"] is None
    assert limits_by_month(returned.limit(0)).count() == 0


def test_corrections_replace_only_the_affected_runs(spark, sf0001, scratch_dir):
    first = q.correct_past_runs(spark, sf0001, out_dir=scratch_dir).collect()
    assert first
    affected = {r["run_id"] for r in q.affected_runs(spark, sf0001).collect()}
    assert {r["run_id"] for r in first} == affected
    never = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert q.correct_past_runs(spark, sf0001, never, scratch_dir).count() == 0
    stored = spark.read.parquet(f"{scratch_dir}/corrected_runs").select(*first[0].__fields__).collect()
    assert sorted(stored, key=lambda r: r["run_id"]) == sorted(first, key=lambda r: r["run_id"])
