"""Screening limits and window lengths."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Criteria:
    """The five limits of the screen.

    A company passes when ``0 < PER <= per_max``, ``0 < PBR <= pbr_max``,
    ``ROE >= roe_min`` and both growth rates reach their minimum.  Ratios are
    compared unrounded; growth and ROE are in percent.
    """

    per_max: float = 20.0
    pbr_max: float = 3.0
    roe_min: float = 10.0
    sales_growth_min: float = 10.0
    op_growth_min: float = 10.0


DEFAULT_CRITERIA = Criteria()


@dataclass(frozen=True)
class ScreenWindows:
    """Calendar-day offsets that place a screen's reads around ``as_of``.

    ``end = as_of - lag_days`` accounts for the data plan's publication delay.
    Current filings are read on ``[end - window_days, end - 1]``, prior filings
    on the same window shifted back by ``year_days`` (a year is always 365
    days, also across 29 February) and prices on ``[end - price_days + 1, end]``.
    """

    lag_days: int = 90
    window_days: int = 30
    year_days: int = 365
    price_days: int = 30

    def end(self, as_of: dt.date) -> dt.date:
        return as_of - dt.timedelta(days=self.lag_days)

    def bounds(self, as_of: dt.date) -> dict[str, dt.date]:
        """All date bounds of one screen, inclusive on both sides."""
        end = self.end(as_of)
        day = dt.timedelta(days=1)
        return {
            "end": end,
            "now_from": end - self.window_days * day,
            "now_to": end - day,
            "prev_from": end - (self.window_days + self.year_days) * day,
            "prev_to": end - (self.year_days + 1) * day,
            "bars_from": end - (self.price_days - 1) * day,
            "bars_to": end,
        }


DEFAULT_WINDOWS = ScreenWindows()

# The as_of the table-level entry points use when the caller gives none: a
# Wednesday whose current window covers the May results season and whose
# prior window covers the one a year before.
DEFAULT_AS_OF = dt.date(2024, 8, 14)

# The as_of used when screening from landed pages: price pages start in
# August 2024, so the price search must lie after that.
DEFAULT_LANDED_AS_OF = dt.date(2025, 2, 14)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
