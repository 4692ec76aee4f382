"""Column expressions shared by every plan: parsing, ratios, dates and text."""

from garpscan.functions.numbers import NUMBER_PATTERN, parse_number, safe_divide, growth_pct
from garpscan.functions.dates import is_weekday, date_key, month_start

__all__ = [
    "NUMBER_PATTERN", "parse_number", "safe_divide", "growth_pct",
    "is_weekday", "date_key", "month_start",
]
