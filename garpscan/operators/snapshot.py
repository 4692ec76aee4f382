"""The market-wide price day of a screen and every company's close on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.config import DEFAULT_WINDOWS, ScreenWindows, as_date
from garpscan.functions.dates import is_weekday
from garpscan.functions.numbers import parse_number


def snapshot_day(
    bars: DataFrame, as_of: dt.date | str, windows: ScreenWindows = DEFAULT_WINDOWS
) -> dt.date | None:
    """The newest weekday in ``[end - 29, end]`` with any bar row, whatever its values.

    One date for the whole market: a company without a bar that day has no
    price even if it traded the day before.  A day whose closes are all blank
    still wins.  This runs one small aggregation (a pruned scan of the
    search range) and returns the date to the driver, or None.
    """
    b = windows.bounds(as_date(as_of))
    d = F.col("Date")
    row = (
        bars.where((d >= F.lit(b["bars_from"])) & (d <= F.lit(b["bars_to"])) & is_weekday(d))
        .agg(F.max(d).alias("day"))
        .first()
    )
    return row["day"] if row else None


def latest_close(bars: DataFrame, keys: tuple[str, ...] = ("Date", "Code")) -> DataFrame:
    """One row per ``keys``: ``Price``, the parsed close of the latest-``fetched_at`` delivery.

    Copies of a bar share ``fetched_at`` and are identical, so ties are
    harmless.  A blank close of the latest delivery gives a null price even
    when an earlier delivery had one: the newest delivery is what the feed
    currently says.  Parsing before the reduction equals parsing the winner,
    and keeps the aggregation buffer a double (a hash aggregate with a
    map-side step) instead of a string (a sort aggregate).
    """
    typed = bars.select(*keys, "fetched_at", parse_number("C").alias("Price"))
    return typed.groupBy(*keys).agg(F.max_by("Price", "fetched_at").alias("Price"))


def prices_on(bars: DataFrame, day: dt.date) -> DataFrame:
    """``(snapshot_date, Code, Price)`` for every company with a bar on ``day``."""
    on_day = bars.where(F.col("Date") == F.lit(day))
    return latest_close(on_day).select(F.col("Date").alias("snapshot_date"), "Code", "Price")


def market_days(bars: DataFrame) -> DataFrame:
    """Weekday dates with at least one bar row -- a small table (one row per day)."""
    return bars.where(is_weekday("Date")).groupBy("Date").agg(F.count(F.lit(1)).alias("bar_rows"))


def snapshot_days_for(run_days: DataFrame, days: DataFrame) -> DataFrame:
    """Per ``as_of``: its snapshot day and row count, from ``run_days`` of kind 'bars'.

    ``days`` is ``market_days(bars)``.  Both sides are bounded by the calendar,
    not by the number of companies, so this join is cheap at any scale.
    """
    search = run_days.where(F.col("kind") == "bars").select("as_of", F.col("day").alias("Date"))
    return (
        search.join(days, "Date")
        .groupBy("as_of")
        .agg(F.max_by(F.struct("Date", "bar_rows"), F.col("Date")).alias("s"))
        .select("as_of", F.col("s.Date").alias("snapshot_date"), F.col("s.bar_rows").alias("snapshot_rows"))
    )
