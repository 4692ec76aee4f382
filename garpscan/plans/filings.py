"""Filing-level plans: the screen's window, parsed measures, names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_WINDOWS, ScreenWindows
from garpscan.functions.numbers import parse_number
from garpscan.operators.errors import EmptyInputError
from garpscan.operators.snapshot import prices_on, snapshot_day
from garpscan.operators.windows import NOW, disclosure_window, weekdays_only
from garpscan.plans.screen import latest_filed_values


def window_rows(fin: DataFrame, as_of: dt.date | str, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Every filing row a screen at ``as_of`` reads, as delivered, tagged ``period``."""
    cols = [c for c in schemas.FIN_SUMMARY.fieldNames() if c not in ("seq",)]
    return disclosure_window(fin, as_of, windows).select("period", "seq", *cols)


def coerce_measures(fin: DataFrame, measures: tuple[str, ...] = schemas.SCREEN_MEASURES) -> DataFrame:
    """Every filing row with its text measures parsed to doubles (repeats kept)."""
    return fin.select("seq", "Code", "DiscDate", *[parse_number(m).alias(m) for m in measures])


def current_latest_values(fin: DataFrame, as_of: dt.date | str, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """The current window reduced to one row per Code: ``last_date`` and the latest measures."""
    return (
        latest_filed_values(fin, as_of, windows)
        .where(F.col("period") == NOW)
        .select("Code", "last_date", *schemas.SCREEN_MEASURES)
    )


def price_snapshot(bars: DataFrame, as_of: dt.date | str, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Every company's close on the market-wide snapshot day; fails when none qualifies."""
    day = snapshot_day(bars, as_of, windows)
    if day is None:
        raise EmptyInputError("price snapshot", f"no weekday with bars for as_of={as_of}")
    return prices_on(bars, day)


def weekday_filings(fin: DataFrame) -> DataFrame:
    """Filings dated Monday to Friday (the only ones a screen reads)."""
    return weekdays_only(fin.where(F.col("DiscDate").isNotNull()), "DiscDate")
