"""The bucketed per-key helpers equal a plain per-key computation, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from garpscan.operators.latest import latest_by_period, latest_non_null
from garpscan.operators.ordered import previous_row, running_max_before


def _rows(seed: int = 3, n: int = 600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds about a third of the rows; some values are missing.
        key = "HOT" if rnd.random() < 0.34 else f"K{rnd.randrange(20)}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(200))
        val = None if rnd.random() < 0.2 else float(rnd.randrange(-50, 50))
        out.append((key, day, i * 7 + rnd.randrange(5), val))
    return out


def test_previous_row_matches_pandas(spark):
    rows = {(k, d): v for k, d, _, v in _rows()}
    data = [(k, d, v) for (k, d), v in rows.items()]
    df = spark.createDataFrame(data, "k string, d date, v double").repartition(5)
    got = previous_row(df, ["k"], "d", F.trunc("d", "month"), ["v"]).collect()
    pdf = pd.DataFrame(data, columns=["k", "d", "v"]).sort_values(["k", "d"])
    pdf["prev_d"] = pdf.groupby("k")["d"].shift(1)
    pdf["prev_v"] = pdf.groupby("k")["v"].shift(1)
    want = {(r.k, r.d): (None if pd.isna(r.prev_d) else r.prev_d, None if pd.isna(r.prev_v) else r.prev_v)
            for r in pdf.itertuples()}
    assert {(r["k"], r["d"]): (r["prev_d"], r["prev_v"]) for r in got} == want


def test_running_max_before_matches_brute_force(spark):
    data = [(k, s, d) for k, d, s, _ in _rows(5)]
    df = spark.createDataFrame(data, "k string, s long, d date").repartition(4)
    got = running_max_before(df, ["k"], "s", F.floor(F.col("s") / 500), "d", "m").collect()
    for r in got:
        earlier = [d for k, s, d in data if k == r["k"] and s < r["s"]]
        assert r["m"] == (max(earlier) if earlier else None)


def test_latest_non_null_takes_each_column_separately(spark):
    data = _rows(7)
    df = spark.createDataFrame(
        [(k, d, s, v, None if v is None else -v) for k, d, s, v in data],
        "k string, DiscDate date, seq long, a double, b double",
    ).repartition(6)
    got = {r["k"]: (r["a"], r["last_date"]) for r in latest_non_null(df, ["k"], ["a", "b"]).collect()}
    for key in {k for k, *_ in data}:
        rows = [(d, s, v) for k, d, s, v in data if k == key]
        present = [(d, s, v) for d, s, v in rows if v is not None]
        want_a = max(present)[2] if present else None
        assert got[key] == (want_a, max(d for d, _, _ in rows))


def test_latest_by_period_equals_two_separate_reductions(spark):
    data = _rows(11)
    df = spark.createDataFrame(
        [("now" if d.month > 3 else "prev", k, d, s, v) for k, d, s, v in data],
        "period string, k string, DiscDate date, seq long, a double",
    )
    side = {r["k"]: r for r in latest_by_period(df, ["k"], ["a"], "period", ["now", "prev"]).collect()}
    for p in ("now", "prev"):
        sep = latest_non_null(df.where(F.col("period") == p), ["k"], ["a"]).collect()
        for r in sep:
            assert side[r["k"]][f"a_{p}"] == r["a"]
            assert side[r["k"]][f"last_date_{p}"] == r["last_date"]
