"""Fiscal-period arithmetic on filings made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from garpscan import schemas
from garpscan.operators.errors import EmptyInputError
from garpscan.plans import fiscal

D = dt.date.fromisoformat
RESULT = "Results_Consolidated_JP"


def filings(spark, rows):
    """(Code, DiscDate, seq, CurPerType, CurPerEn, {measure: text}) as a filing table."""
    names = schemas.FIN_SUMMARY.fieldNames()
    full = []
    for code, day, seq, kind, end, values in rows:
        row = {"Code": code, "DiscDate": day and D(day), "seq": seq, "CurPerType": kind, "CurPerEn": end,
               "DocType": f"{kind}{RESULT}", **values}
        full.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(full, schemas.FIN_SUMMARY)


YEAR = [
    ("A", "2023-05-10", 1, "FY", "2023-03-31", {"Sales": "400", "OP": "40"}),
    ("A", "2022-08-10", 2, "1Q", "2022-06-30", {"Sales": "90", "OP": "9"}),
    ("A", "2023-08-10", 3, "1Q", "2023-06-30", {"Sales": "100", "OP": "-"}),
    ("A", "2023-11-10", 4, "2Q", "2023-09-30", {"Sales": "210", "OP": "20"}),
    ("A", "2024-02-10", 5, "3Q", "2023-12-31", {"Sales": "330", "OP": "30"}),
    ("A", "2024-05-10", 6, "FY", "2024-03-31", {"Sales": "460", "OP": "inf"}),
]


def test_quarters_add_up_to_the_year_and_repeats_change_nothing(spark):
    odd = [
        (None, "2024-05-10", 7, "FY", "2024-03-31", {"Sales": "1"}), ("A", None, 8, "FY", "2024-03-31", {"Sales": "1"}),
        ("A", "2024-05-10", 9, "4Q", "2024-03-31", {"Sales": "1"}), ("A", "2024-06-10", 10, "FY", "2024-3-31", {"Sales": "1"}),
        ("A", "2024-06-10", 11, "FY", "2024-03-31", {"Sales": "n/a", "OP": None}),
    ]
    found = fiscal.trailing_twelve_months(filings(spark, YEAR + odd + YEAR)).collect()
    rows = {(r["CurPerType"], str(r["period_end"])): r for r in found}
    assert len(rows) == len(found) == len(YEAR)
    year = [rows[k]["Sales_quarter"] for k in (
        ("1Q", "2023-06-30"), ("2Q", "2023-09-30"), ("3Q", "2023-12-31"), ("FY", "2024-03-31"))]
    assert year == [100, 110, 120, 130] and sum(year) == rows["FY", "2024-03-31"]["Sales_ttm"]
    assert rows["1Q", "2023-06-30"]["Sales_ttm"] == 100 + (400 - 90)
    # The year before has no second quarter, and one first quarter has no operating profit.
    assert rows["2Q", "2023-09-30"]["Sales_ttm"] is None and rows["2Q", "2023-09-30"]["OP_quarter"] is None
    assert rows["FY", "2024-03-31"]["OP_quarter"] == float("inf")


def test_forecasts_meet_the_year_they_speak_of(spark):
    revised = filings(spark, [("A", "2024-04-20", 20, "FY", "2024-03-31", {"DocType": fiscal.REVISION, "FSales": "450", "Sales": "9"})])
    rows = filings(spark, [
        ("A", "2023-05-10", 1, "FY", "2023-03-31", {"Sales": "400", "FSales": "500", "FOP": "0"}),
        ("A", "2023-08-10", 2, "1Q", "2023-06-30", {"FSales": "480"}),
        ("A", "2023-08-10", 3, "1Q", "2023-06-30", {"FSales": "470"}),
        ("A", "2024-05-10", 4, "FY", "2024-03-31", {"Sales": "460", "OP": "5", "FSales": "1"}),
        ("A", "2024-05-20", 5, "2Q", "2023-09-30", {"FSales": "2"}),
        ("A", "2024-06-01", 6, "FY", "2024-03-31", {"Sales": "459"}),
    ])
    found = {r["measure"]: r for r in fiscal.forecast_track_record(rows.unionByName(revised).unionByName(rows)).collect()}
    sales, op = found["Sales"], found["OP"]
    assert (str(sales["fy_end"]), sales["forecasts"], sales["first_forecast"], sales["last_forecast"]) == (
        "2024-03-31", 4, 500, 450)
    assert sales["actual"] == 459 and sales["last_error"] == (459 - 450) / 450 * 100
    assert (op["forecasts"], op["first_error"]) == (1, float("inf"))


def test_growth_is_taken_between_the_same_periods(spark):
    good = {"EPS": "100", "BPS": "800"}
    rows = [
        # Filed long before any window, at the end of a leap February.
        ("A", "2023-04-10", 1, "1Q", "2023-02-28", {"Sales": "100", "OP": "10"}),
        ("A", "2023-05-20", 2, "FY", "2022-11-30", {"Sales": "9000", "OP": "900"}),
        ("A", "2024-05-20", 3, "1Q", "2024-02-29", {"Sales": "120", "OP": "12", **good}),
        # Only another period was filed a year before.
        ("B", "2023-05-22", 4, "FY", "2023-03-31", {"Sales": "100", "OP": "10"}),
        ("B", "2024-05-20", 5, "1Q", "2024-03-31", {"Sales": "120", "OP": "12", **good}),
        # The current period has no date.
        ("C", "2023-05-22", 6, "FY", "2023-03-31", {"Sales": "100", "OP": "10"}),
        ("C", "2024-05-20", 7, "FY", "March", {"Sales": "120", "OP": "12", **good}),
    ]
    bar = {"Date": D("2024-06-11"), "C": "1000", "fetched_at": dt.datetime(2024, 6, 11, 9)}
    names = schemas.DAILY_BARS.fieldNames()
    bars = spark.createDataFrame([tuple((bar | {"Code": c}).get(n) for n in names) for c in "ABC"], schemas.DAILY_BARS)
    master = spark.createDataFrame([], schemas.LISTED_INFO)
    as_of = D("2024-09-10")
    found = fiscal.screen_with_fiscal_alignment(filings(spark, rows), bars, master, as_of).collect()
    assert [(r["Code"], r["CompanyName"], r["Sales_growth"]) for r in found] == [("A", "", 20.0)]
    # The weekday on which the prior year was disclosed does not matter.
    rows[0] = ("A", "2023-01-05", *rows[0][2:])
    assert fiscal.screen_with_fiscal_alignment(filings(spark, rows), bars, master, as_of).collect() == found
    with pytest.raises(EmptyInputError, match="current filing window"):
        fiscal.screen_with_fiscal_alignment(filings(spark, rows[:2]), bars, master, as_of)
    with pytest.raises(EmptyInputError, match="price snapshot"):
        fiscal.screen_with_fiscal_alignment(filings(spark, rows), bars.limit(0), master, as_of)
