"""Figures compared by fiscal period: quarters, trailing years, forecasts and aligned growth.

Filings report totals since the fiscal year began.  A period is the month in
which it ends and its type (``1Q``, ``2Q``, ``3Q`` or ``FY``), so the quarter
before, the year before and the full year between them are found by counting
months.  Instead of joining a table of periods with itself once per lookup,
each period is sent to every period that needs it and combined there in one
aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_CRITERIA, DEFAULT_WINDOWS, Criteria, ScreenWindows
from garpscan.functions.dates import is_weekday
from garpscan.functions.numbers import growth_pct, parse_number
from garpscan.operators.latest import latest_non_null
from garpscan.operators.metrics import criteria_predicate, with_metrics
from garpscan.operators.names import join_names
from garpscan.operators.snapshot import prices_on
from garpscan.operators.windows import NOW, disclosure_window
from garpscan.plans.screen import inspect_inputs
from garpscan.sources.pages import iso_date

#: Quarters that each reported total covers.
QUARTERS = {"1Q": 1, "2Q": 2, "3Q": 3, "FY": 4}
#: Measures that add up over a fiscal year.
TOTALS = ("Sales", "OP", "NP", "EPS")
REVISION = "EarnForecastRevision"


def period_month(text: Column | str = "CurPerEn") -> Column:
    """First day of the month in which a period ends; null unless its end is a ``yyyy-MM-dd`` date."""
    return F.trunc(iso_date(F.col(text) if isinstance(text, str) else text), "month")


def _number_of(period_type: str = "CurPerType") -> Column:
    """Quarters covered by a period type; null for other types."""
    return F.create_map(*[F.lit(x) for pair in QUARTERS.items() for x in pair])[F.col(period_type)]


def _without_nan(x: Column) -> Column:
    return F.nanvl(x, F.lit(None).cast("double"))


def trailing_twelve_months(fin: DataFrame) -> DataFrame:
    """Single-quarter and trailing-twelve-month figures of every reported period.

    A quarter is the total less that of the quarter before.  The trailing year
    adds to the total what the last full year had after the same quarter.
    Where a part is missing the figure is null.
    """
    rows = fin.where(F.col("Code").isNotNull()).select(
        "Code", "DiscDate", "seq", _number_of().alias("q"), period_month().alias("month"),
        *[parse_number(m).alias(m) for m in TOTALS],
    )
    totals = latest_non_null(rows, ["Code", "q", "month"], TOTALS).where(
        F.coalesce(*TOTALS).isNotNull()
    )
    # Where a period's totals are needed: (role, quarters covered there, months later).
    full_year = F.array(*[
        F.struct(F.lit(role).alias("role"), F.lit(q).alias("q"), F.lit(months).alias("months"))
        for role, q, months in [("own", 4, 0), *(("full_year", q, 3 * q) for q in (1, 2, 3))]
    ])
    part_year = F.array(*[
        F.struct(F.lit(role).alias("role"), (F.col("q") + more).alias("q"), F.lit(months).alias("months"))
        for role, more, months in [("own", 0, 0), ("quarter_before", 1, 3), ("year_before", 0, 12)]
    ])
    sent = totals.select(
        "Code", "month", *TOTALS, F.explode(F.when(F.col("q") == 4, full_year).otherwise(part_year)).alias("to")
    ).select("Code", "to.role", "to.q", F.add_months("month", F.col("to.months")).alias("month"), *TOTALS)

    def total(measure: str, role: str) -> Column:
        # At most one row has this role for a period.
        return F.max(F.when(F.col("role") == role, F.col(measure)))

    roles = ("own", "quarter_before", "year_before", "full_year")
    met = sent.groupBy("Code", "q", "month").agg(
        F.max(F.col("role") == "own").alias("reported"),
        *[total(m, role).alias(f"{m}_{role}") for m in TOTALS for role in roles],
    ).where("reported")
    figures = []
    for m in TOTALS:
        own, before, last, year = (F.col(f"{m}_{role}") for role in roles)
        figures.append(_without_nan(F.when(F.col("q") == 1, own).otherwise(own - before)).alias(f"{m}_quarter"))
        figures.append(_without_nan(F.when(F.col("q") == 4, own).otherwise(own + (year - last))).alias(f"{m}_ttm"))
    type_of = F.element_at(F.array(*[F.lit(t) for t in QUARTERS]), F.col("q"))
    return met.select("Code", type_of.alias("CurPerType"), F.last_day("month").alias("period_end"), *figures)


def forecast_track_record(fin: DataFrame) -> DataFrame:
    """Per company, fiscal year and measure: the first and last full-year forecast against the result.

    Only forecasts disclosed before the year's first result count.  Rows are
    first reduced to one per disclosure day, so what is compared within a
    company's fiscal year is bounded by the calendar.
    """
    revision = F.coalesce(F.col("DocType") == REVISION, F.lit(False))
    quarters = _number_of()
    to_year_end = F.when(revision, F.lit(0)).when(quarters == 4, F.lit(12)).otherwise(12 - 3 * quarters)
    is_result = ~revision & (quarters == 4)
    entries = [
        F.struct(
            F.lit(measure).alias("measure"), F.lit(kind == "forecast").alias("is_forecast"),
            F.add_months("month", months).alias("fy"), F.when(counts, parse_number(column)).alias("value"),
        )
        for measure, kind, column, months, counts in [
            (m, *rest) for m in ("Sales", "OP") for rest in [
                ("forecast", f"F{m}", to_year_end, F.lit(True)), ("result", m, F.lit(0), is_result)
            ]
        ]
    ]
    rows = (
        fin.select("Code", "DiscDate", "seq", "DocType", "CurPerType", "CurPerEn", "Sales", "OP", "FSales", "FOP")
        .where(F.col("Code").isNotNull() & F.col("DiscDate").isNotNull())
        .dropDuplicates(["seq"])
        .withColumn("month", period_month())
        .select("Code", "DiscDate", "seq", F.explode(F.array(*entries)).alias("x"))
        .select("Code", "DiscDate", "seq", "x.*")
        .where(F.col("value").isNotNull() & F.col("fy").isNotNull())
    )
    forecast = F.when(F.col("is_forecast"), F.col("seq"))
    result = F.when(~F.col("is_forecast"), F.col("seq"))
    keys = ["Code", "fy", "measure"]
    per_day = rows.groupBy(*keys, "DiscDate").agg(
        F.count(forecast).alias("forecasts"),
        F.min_by("value", forecast).alias("first"), F.max_by("value", forecast).alias("last"),
        F.max_by("value", result).alias("actual"),
    )
    known = F.min(F.when(F.col("actual").isNotNull(), F.col("DiscDate"))).over(Window.partitionBy(*keys))
    early = F.when((F.col("forecasts") > 0) & (F.col("DiscDate") < F.col("known")), F.col("DiscDate"))
    return per_day.withColumn("known", known).groupBy(*keys).agg(
        F.sum(F.when(early.isNotNull(), F.col("forecasts"))).alias("forecasts"),
        F.min_by("first", early).alias("first_forecast"), F.max_by("last", early).alias("last_forecast"),
        F.max_by("actual", F.when(F.col("actual").isNotNull(), F.col("DiscDate"))).alias("actual"),
    ).where(F.col("forecasts") > 0).select(
        "Code", F.last_day("fy").alias("fy_end"), "measure", "forecasts", "first_forecast", "last_forecast", "actual",
        growth_pct("actual", "first_forecast").alias("first_error"),
        growth_pct("actual", "last_forecast").alias("last_error"),
    )


def aligned_metrics(
    fin: DataFrame, bars: DataFrame, as_of: dt.date, snapshot_date: dt.date, windows: ScreenWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Company metrics with growth against the same fiscal period of the year before.

    Each of Sales and OP brings along the period of the filing that supplied
    its current value; the two may differ.
    """
    measures = ("Sales", "OP")
    current = disclosure_window(fin, as_of, windows).where(F.col("period") == NOW)

    def with_period(m: str) -> Column:
        value = parse_number(m)
        return F.when(value.isNotNull(), F.struct(
            value.alias("value"), F.col("CurPerType").alias("type"), period_month().alias("month")
        )).alias(m)

    now = latest_non_null(
        current.select("Code", "DiscDate", "seq", *map(with_period, measures),
                       *[parse_number(m).alias(m) for m in ("EPS", "BPS")]),
        ["Code"], [*measures, "EPS", "BPS"],
    )
    # A prior-year filing counts however long ago it was disclosed.
    last_day = windows.bounds(as_of)["now_to"]
    past = latest_non_null(
        fin.where((F.col("DiscDate") <= F.lit(last_day)) & is_weekday("DiscDate")).select(
            "Code", "DiscDate", "seq", F.col("CurPerType").alias("type"), period_month().alias("month"),
            *[parse_number(m).alias(m) for m in measures],
        ),
        ["Code", "type", "month"], measures,
    )
    for m in measures:
        prior = past.select(
            "Code", F.col("type").alias(f"{m}_type"), F.add_months("month", 12).alias(f"{m}_month"),
            F.col(m).alias(f"{m}_prev"),
        )
        now = now.withColumns({f"{m}_type": F.col(m)["type"], f"{m}_month": F.col(m)["month"]}).join(
            prior, ["Code", f"{m}_type", f"{m}_month"], "left"
        )
    prices = prices_on(bars, snapshot_date).select("Code", "Price")
    return with_metrics(now.join(prices, "Code", "left").select(
        "Code", "Price", "EPS", "BPS", F.col("Sales")["value"].alias("Sales_now"), "Sales_prev",
        F.col("OP")["value"].alias("OP_now"), "OP_prev",
    ))


def screen_with_fiscal_alignment(
    fin: DataFrame, bars: DataFrame, master: DataFrame, as_of: dt.date, criteria: Criteria = DEFAULT_CRITERIA,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """The screen with growth between the same fiscal period of two successive years.

    Fails with ``EmptyInputError`` when the current window or the price
    snapshot is empty; the prior window is not read.
    """
    inputs = inspect_inputs(fin, bars, as_of, windows, master)
    inputs.require(prior=False)
    passing = aligned_metrics(fin, bars, inputs.as_of, inputs.snapshot_date, windows).where(
        criteria_predicate(criteria)
    )
    return (
        join_names(passing, master, master_has_rows=inputs.master_rows > 0)
        .select(*schemas.RESULT_COLUMNS)
        .orderBy("Code", F.col("CompanyName").asc_nulls_first())
    )
