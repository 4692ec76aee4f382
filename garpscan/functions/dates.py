"""Date expressions: weekdays, request keys and window bounds as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from garpscan.config import ScreenWindows


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday.  There is no holiday calendar."""
    return F.weekday(_col(d)) < 5


def date_key(d: Column | str) -> Column:
    """The compact ``yyyyMMdd`` day key used to request a day's data."""
    return F.date_format(_col(d), "yyyyMMdd")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def window_bound_columns(as_of: Column | str, windows: ScreenWindows) -> dict[str, Column]:
    """The same bounds as ``ScreenWindows.bounds`` as column expressions."""
    end = F.date_sub(_col(as_of), windows.lag_days)
    return {
        "end": end,
        "now_from": F.date_sub(end, windows.window_days),
        "now_to": F.date_sub(end, 1),
        "prev_from": F.date_sub(end, windows.window_days + windows.year_days),
        "prev_to": F.date_sub(end, windows.year_days + 1),
        "bars_from": F.date_sub(end, windows.price_days - 1),
        "bars_to": end,
    }
