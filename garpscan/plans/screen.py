"""The screen at one ``as_of``: inputs check, company metrics, limits, names.

Flow (all lazy except the small input checks)::

    filings in the current and the year-earlier window (one pruned scan)
      ─ parse ─ latest non-null per Code and window, side by side ─┐ growth
    bars on the newest weekday with rows ─ latest delivery ─────────┤ left join → PER, PBR, ROE
    master ─ name column ───────────────────────────────────────────┘ limits, then left join
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_CRITERIA, DEFAULT_WINDOWS, Criteria, ScreenWindows, as_date
from garpscan.functions.dates import is_weekday
from garpscan.functions.numbers import growth_pct, parse_number
from garpscan.operators.errors import EmptyInputError
from garpscan.operators.latest import latest_by_period, latest_non_null
from garpscan.operators.metrics import criteria_predicate, with_metrics
from garpscan.operators.names import join_names
from garpscan.operators.snapshot import prices_on, snapshot_day
from garpscan.operators.windows import NOW, PREV, disclosure_window


@dataclass(frozen=True)
class ScreenInputs:
    """Row counts of one screen's inputs, gathered before the screen runs."""

    as_of: dt.date
    now_rows: int
    prev_rows: int
    snapshot_date: dt.date | None
    snapshot_rows: int
    master_rows: int | None = None  # 0 or 1: whether the master has a row; None if not checked

    @property
    def ok(self) -> bool:
        return self.now_rows > 0 and self.prev_rows > 0 and self.snapshot_rows > 0

    def require(self, prior: bool = True) -> None:
        """Fail naming the first empty input: current window, prior window (if ``prior``), snapshot."""
        if self.now_rows == 0:
            raise EmptyInputError("current filing window", f"as_of={self.as_of}")
        if prior and self.prev_rows == 0:
            raise EmptyInputError("prior filing window", f"as_of={self.as_of}")
        if self.snapshot_rows == 0:
            raise EmptyInputError("price snapshot", f"as_of={self.as_of}")


def inspect_inputs(
    fin: DataFrame,
    bars: DataFrame,
    as_of: dt.date | str,
    windows: ScreenWindows = DEFAULT_WINDOWS,
    master: DataFrame | None = None,
) -> ScreenInputs:
    """One small job: window row counts, bar rows per candidate day, master emptiness.

    The three aggregates are pruned to the screen's date ranges (the master
    stops at its first row) and unioned, so a handful of rows -- at most one
    per weekday of the price search -- come back to the driver.
    """
    as_of = as_date(as_of)
    b = windows.bounds(as_of)
    d = F.col("Date")
    no_day = F.lit(None).cast("date")
    parts = [
        disclosure_window(fin.select("DiscDate"), as_of, windows).groupBy("period").count()
        .select(F.col("period").alias("part"), no_day.alias("day"), "count"),
        bars.where((d >= F.lit(b["bars_from"])) & (d <= F.lit(b["bars_to"])) & is_weekday(d))
        .groupBy("Date").count().select(F.lit("bars").alias("part"), F.col("Date").alias("day"), "count"),
    ]
    if master is not None:
        parts.append(master.limit(1).groupBy().count().select(
            F.lit("master").alias("part"), no_day.alias("day"), "count"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = {NOW: 0, PREV: 0, "master": 0}
    days: dict[dt.date, int] = {}
    for r in rows.collect():
        if r["part"] == "bars":
            days[r["day"]] = int(r["count"])
        else:
            counts[r["part"]] = int(r["count"])
    snapshot = max(days) if days else None
    return ScreenInputs(
        as_of=as_of,
        now_rows=counts[NOW],
        prev_rows=counts[PREV],
        snapshot_date=snapshot,
        snapshot_rows=days.get(snapshot, 0),
        master_rows=counts["master"] if master is not None else None,
    )


def latest_filed_values(
    fin: DataFrame,
    as_of: dt.date | str,
    windows: ScreenWindows = DEFAULT_WINDOWS,
    measures: tuple[str, ...] = schemas.SCREEN_MEASURES,
) -> DataFrame:
    """Per ``(period, Code)``: each measure's newest non-null parsed value and ``last_date``."""
    w = disclosure_window(fin.select("Code", "DiscDate", "seq", *measures), as_of, windows)
    parsed = w.select("period", "Code", "DiscDate", "seq",
                      *[parse_number(m).alias(m) for m in measures])
    return latest_non_null(parsed, ["period", "Code"], list(measures))


def period_values(
    fin: DataFrame,
    as_of: dt.date | str,
    windows: ScreenWindows = DEFAULT_WINDOWS,
    measures: tuple[str, ...] = schemas.SCREEN_MEASURES,
) -> DataFrame:
    """Per Code: ``<measure>_now``, ``<measure>_prev`` and ``last_date_now`` / ``_prev``."""
    w = disclosure_window(fin.select("Code", "DiscDate", "seq", *measures), as_of, windows)
    parsed = w.select("period", "Code", "DiscDate", "seq",
                      *[parse_number(m).alias(m) for m in measures])
    return latest_by_period(parsed, ["Code"], list(measures), "period", [NOW, PREV])


def metrics_from_periods(values: DataFrame, keys: list[str], growth_from: tuple[str, str]) -> DataFrame:
    """Company metrics from side-by-side period values (companies with a current filing only)."""
    now_sales, now_op = growth_from
    base = values.where(F.col(f"last_date_{NOW}").isNotNull()).select(
        *keys, *([c for c in ("Price", "snapshot_date") if c in values.columns]),
        F.col(f"EPS_{NOW}").alias("EPS"), F.col(f"BPS_{NOW}").alias("BPS"),
        F.col(f"{now_sales}_{NOW}").alias("Sales_now"), F.col(f"Sales_{PREV}").alias("Sales_prev"),
        F.col(f"{now_op}_{NOW}").alias("OP_now"), F.col(f"OP_{PREV}").alias("OP_prev"),
    )
    return with_metrics(base)


def company_metrics(
    fin: DataFrame,
    bars: DataFrame,
    as_of: dt.date | str,
    windows: ScreenWindows = DEFAULT_WINDOWS,
    snapshot_date: dt.date | None = None,
    growth_from: tuple[str, str] = ("Sales", "OP"),
) -> DataFrame:
    """Every company filing in the current window with price, growth and ratios, no limits.

    ``snapshot_date`` is looked up when not given; without one every price is
    null.  ``growth_from`` names the current-window columns compared with the
    prior window's Sales and OP (``("FSales", "FOP")`` compares forecasts).
    """
    as_of = as_date(as_of)
    if snapshot_date is None:
        snapshot_date = snapshot_day(bars, as_of, windows)
    measures = tuple(dict.fromkeys(("Sales", "OP", "EPS", "BPS", *growth_from)))
    values = period_values(fin, as_of, windows, measures)
    if snapshot_date is not None:
        values = values.join(prices_on(bars, snapshot_date).select("Code", "Price"), "Code", "left")
    else:
        values = values.withColumn("Price", F.lit(None).cast("double"))
    return metrics_from_periods(values, ["Code"], growth_from).select(*schemas.METRIC_COLUMNS)


def screen(
    fin: DataFrame,
    bars: DataFrame,
    master: DataFrame,
    as_of: dt.date | str,
    criteria: Criteria = DEFAULT_CRITERIA,
    windows: ScreenWindows = DEFAULT_WINDOWS,
    name_col: str | None = None,
    growth_from: tuple[str, str] = ("Sales", "OP"),
) -> DataFrame:
    """Companies that are cheap, profitable and growing at ``as_of``.

    Fails with ``EmptyInputError`` naming the input when the current window,
    the prior window or the price snapshot is empty; zero matches is a normal
    result.  One row per passing company and master row, ordered by Code.
    """
    inputs = inspect_inputs(fin, bars, as_of, windows, master)
    inputs.require()
    metrics = company_metrics(fin, bars, inputs.as_of, windows, inputs.snapshot_date, growth_from)
    passing = metrics.where(criteria_predicate(criteria))
    return (
        join_names(passing, master, name_col, master_has_rows=inputs.master_rows > 0)
        .select(*schemas.RESULT_COLUMNS)
        .orderBy("Code", F.col("CompanyName").asc_nulls_first())
    )


def valuation_ratios(
    fin: DataFrame, bars: DataFrame, as_of: dt.date | str, windows: ScreenWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """PER, PBR, ROE of every current-window company with a Price, EPS or BPS present."""
    m = company_metrics(fin, bars, as_of, windows)
    return m.where(
        F.col("Price").isNotNull() | F.col("EPS").isNotNull() | F.col("BPS").isNotNull()
    ).select("Code", "Price", "EPS", "BPS", "PER", "PBR", "ROE")


def yoy_growth(
    fin: DataFrame, as_of: dt.date | str, windows: ScreenWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Year-on-year growth of sales and operating profit per current-window company."""
    v = period_values(fin, as_of, windows, ("Sales", "OP")).where(F.col(f"last_date_{NOW}").isNotNull())
    return v.select(
        "Code",
        F.col(f"Sales_{NOW}").alias("Sales_now"), F.col(f"Sales_{PREV}").alias("Sales_prev"),
        F.col(f"OP_{NOW}").alias("OP_now"), F.col(f"OP_{PREV}").alias("OP_prev"),
    ).select(
        "Code", "Sales_now", "Sales_prev", "OP_now", "OP_prev",
        growth_pct("Sales_now", "Sales_prev").alias("Sales_growth"),
        growth_pct("OP_now", "OP_prev").alias("OP_growth"),
    )


def window_counts(
    fin: DataFrame,
    bars: DataFrame,
    master: DataFrame,
    as_of: dt.date | str,
    criteria: Criteria = DEFAULT_CRITERIA,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """The counts a screen logs, one row per stage.

    'now_rows' / 'prev_rows' (filing rows, repeats included), 'now_codes' /
    'prev_codes' (distinct non-null codes), 'snapshot_rows' and 'matches'.
    """
    spark = fin.sparkSession
    w = disclosure_window(fin.select("Code", "DiscDate"), as_of, windows)
    now, prev = F.col("period") == NOW, F.col("period") == PREV
    filings = w.agg(
        F.count(F.when(now, 1)).alias("now_rows"),
        F.count(F.when(prev, 1)).alias("prev_rows"),
        F.count_distinct(F.when(now, F.col("Code"))).alias("now_codes"),
        F.count_distinct(F.when(prev, F.col("Code"))).alias("prev_codes"),
    ).select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
        for s in ("now_rows", "prev_rows", "now_codes", "prev_codes")
    ])).alias("r")).select("r.stage", "r.rows")
    inputs = inspect_inputs(fin, bars, as_of, windows)
    snapshot = spark.createDataFrame([("snapshot_rows", inputs.snapshot_rows)], "stage string, rows bigint")
    if inputs.ok:
        result = screen(fin, bars, master, as_of, criteria, windows)
        matches = result.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit("matches").alias("stage"), "rows")
    else:
        matches = spark.createDataFrame([("matches", 0)], "stage string, rows bigint")
    return filings.unionByName(snapshot).unionByName(matches)
