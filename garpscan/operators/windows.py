"""Select the filing rows a screen reads and tag them with their period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garpscan.config import DEFAULT_WINDOWS, ScreenWindows, as_date
from garpscan.functions.dates import is_weekday, window_bound_columns

NOW = "now"
PREV = "prev"


def _between(c: Column, lo, hi) -> Column:
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def disclosure_window(
    fin: DataFrame,
    as_of: dt.date | str,
    windows: ScreenWindows = DEFAULT_WINDOWS,
    date_col: str = "DiscDate",
) -> DataFrame:
    """Weekday filings in the current or the year-earlier window, tagged ``period``.

    The bounds are literals, so the range reaches the parquet scan as pushed
    filters.  Rows with a null date are dropped; null codes are kept (callers
    that reduce per company drop them).
    """
    b = windows.bounds(as_date(as_of))
    d = F.col(date_col)
    in_now = _between(d, b["now_from"], b["now_to"])
    in_prev = _between(d, b["prev_from"], b["prev_to"])
    return (
        fin.where((in_now | in_prev) & is_weekday(d))
        .select(F.when(in_now, F.lit(NOW)).otherwise(F.lit(PREV)).alias("period"), *fin.columns)
    )


def run_days(runs: DataFrame, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Expand each distinct ``as_of`` into the weekdays its screen reads.

    Output ``(as_of, kind, day)`` with kind 'now' / 'prev' for filing windows
    and 'bars' for the price search.  The size is at most
    ``distinct as_of x (2 * window_days + price_days)`` rows, independent of the
    data, which is what lets callers broadcast it.
    """
    b = window_bound_columns("as_of", windows)
    spans = F.array(
        F.struct(F.lit(NOW).alias("kind"), b["now_from"].alias("lo"), b["now_to"].alias("hi")),
        F.struct(F.lit(PREV).alias("kind"), b["prev_from"].alias("lo"), b["prev_to"].alias("hi")),
        F.struct(F.lit("bars").alias("kind"), b["bars_from"].alias("lo"), b["bars_to"].alias("hi")),
    )
    return (
        runs.select("as_of").distinct()
        .select("as_of", F.explode(spans).alias("w"))
        .select("as_of", F.col("w.kind").alias("kind"),
                F.explode(F.sequence("w.lo", "w.hi")).alias("day"))
        .where(is_weekday("day"))
    )


def date_span(runs_local: list[dt.date], windows: ScreenWindows = DEFAULT_WINDOWS) -> tuple[dt.date, dt.date]:
    """The smallest date range covering every window of the given as_of dates.

    Used as a literal pre-filter so that set-based plans still push a date
    range into the scan.
    """
    lo = min(windows.bounds(a)["prev_from"] for a in runs_local)
    hi = max(windows.bounds(a)["bars_to"] for a in runs_local)
    return lo, hi


def weekdays_only(df: DataFrame, date_col: str) -> DataFrame:
    """Drop rows dated on Saturdays or Sundays (there is no holiday calendar)."""
    return df.where(is_weekday(date_col))
