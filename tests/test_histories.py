"""Master history, digest history and the portfolio on small inputs made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from garpscan import schemas
from garpscan.functions.text import DigestLabels
from garpscan.operators.errors import EmptyInputError
from garpscan.plans import queries as q
from garpscan.plans.master_history import master_history
from garpscan.plans.portfolio import screen_portfolio

D = dt.date.fromisoformat


def fetch(attempt: int, day: int, codes: list[str], **page) -> tuple:
    body = json.dumps({"data": [{"Code": c[0], "CoName": c[1:]} for c in codes]})
    page = {"status": 200, "body": body, "page_no": 1} | page
    moment = dt.datetime(2024, 1, day)
    return attempt * 10 + page["page_no"], "/listed/info", None, attempt, page["page_no"], page["status"], page["body"], moment


def test_master_records_are_valid_over_unbroken_series_of_fetches(spark):
    earlier = [
        fetch(1, 1, ["Ax", "Bx", "Bx"]), fetch(2, 2, [], status=500), fetch(3, 3, ["Ax", "Ax ", "By"]),
        fetch(4, 4, ["Bx"]), fetch(5, 5, ["Ax"], body='{"data": ['),
    ]
    # Attempts are numbered per table; the last fetch has no list at all.
    now = [fetch(1, 6, ["Ax", "Bx"]), fetch(2, 7, [], body='{"message": "none"}')]
    tables = [spark.createDataFrame(rows, schemas.API_RESPONSES) for rows in (earlier, now)]
    found = {(r["Code"] + r["CoName"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
             for r in master_history(tables).collect()}
    assert found == {("Ax", 1, 4), ("Ax ", 3, 4), ("Ax", 6, 7), ("Bx", 1, 3), ("By", 3, 4), ("Bx", 4, 7)}
    with pytest.raises(EmptyInputError, match="company master"):
        master_history([tables[0].where("attempt IN (2, 5)")])


def test_digest_history_follows_the_matches_and_takes_its_labels(spark, sf001):
    labels = DigestLabels(header="Found ", count_unit=" companies", no_matches="Nothing today", sales_growth="sales")
    rows = q.digest_history(spark, sf001, labels).orderBy("as_of", "run_id").collect()
    codes: set[str] = set()
    matching = {r["run_id"]: set(r["codes"]) for r in q.backtest_screen_runs(spark, sf001).groupBy("run_id").agg(
        q.F.collect_set("Code").alias("codes")).collect()}
    assert rows[0]["entered_codes"] is None and rows[0]["left_codes"] is None
    for i, r in enumerate(rows):
        codes = (codes - set(r["left_codes"])) | set(r["entered_codes"]) if i else matching.get(r["run_id"], set())
        assert codes == matching.get(r["run_id"], set())
        first = r["body"].splitlines()[0]
        assert first == (f"Found {r['n_matches']} companies" if r["n_matches"] else "Nothing today")


def test_portfolio_compounds_what_each_run_holds(spark):
    closes = {
        "A": {"2024-01-01": "100", "2024-01-03": "110", "2024-01-05": "121"},
        "B": {"2024-01-01": "50", "2024-01-02": "", "2024-01-05": "25"},
        "C": {"2024-01-03": "10", "2024-01-05": "20"},
    }
    names, rows = schemas.DAILY_BARS.fieldNames(), []
    for code, days in closes.items():
        for day, close in days.items():
            row = {"Code": code, "Date": D(day), "C": close, "fetched_at": dt.datetime(2024, 2, 1)}
            rows += [tuple(row.get(n) for n in names)] * 2
    bars = spark.createDataFrame(rows, schemas.DAILY_BARS)
    runs = spark.createDataFrame(
        [(1, D("2024-01-02"), 1), (2, D("2024-01-04"), 2), (3, D("2024-01-04"), 3), (4, D("2024-01-05"), 4), (5, D("2024-01-08"), 5)],
        "run_id long, as_of date, idx int")
    matches = spark.createDataFrame([(1, "A"), (1, "A"), (1, "C"), (3, "A"), (3, "B")], "run_id long, Code string")
    found = screen_portfolio(matches, runs, bars).orderBy("run_id").collect()
    assert [r["holdings"] for r in found] == [2, 0, 2, 0]
    # C had no price at the first run; the second run holds nothing; A gains 10% and B loses half at last.
    assert [r["ret"] for r in found] == [None, pytest.approx(0.05), 0.0, pytest.approx(-0.2)]
    # The market of the first run is B alone, then A and C.
    assert [r["market_ret"] for r in found] == [None, 0.0, 0.0, pytest.approx(0.55)]
    assert found[-1]["value"] == pytest.approx(1.05 * 0.8) and found[-1]["market_value"] == pytest.approx(1.55)
