"""Number parsing and the screen's division rules, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The single rule that decides whether a delivered text is a number: optional
# sign, digits with an optional fraction and exponent, or inf/infinity, with
# surrounding white space, in any letter case.  Anything else -- '', '-',
# '1,234', full-width digits, a '円' suffix, 'NaN' -- is missing.
NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"



def _inf() -> Column:
    return F.lit(float("inf"))


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when ``text`` matches ``NUMBER_PATTERN`` (null for null text)."""
    return _col(text).rlike(NUMBER_PATTERN)


def parse_number(text: Column | str) -> Column:
    """Text to double under ``NUMBER_PATTERN``; anything unparsable is null.

    The pattern gates the cast, so the engine's own lenient spellings ('NaN',
    '1d', hexadecimal) never become numbers.
    """
    c = _col(text)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def safe_divide(n: Column | str, d: Column | str) -> Column:
    """``n / d`` where ``x / 0`` is +inf or -inf by the sign of x and 0/0 is null.

    Any NaN result (0/0, inf/inf) becomes null, so a comparison such as
    ``>= 10`` never passes on NaN.  A null input gives null.
    """
    n, d = _col(n), _col(d)
    return F.nanvl(F.when(d == 0, n * _inf()).otherwise(n / d), _null_double())


def growth_pct(now: Column | str, prev: Column | str) -> Column:
    """``(now - prev) / |prev| * 100``: a shrinking loss counts as growth."""
    now, prev = _col(now), _col(prev)
    return safe_divide(now - prev, F.abs(prev)) * 100


def per(price: Column | str, eps: Column | str) -> Column:
    """Price / earnings per share."""
    return safe_divide(price, eps)


def pbr(price: Column | str, bps: Column | str) -> Column:
    """Price / book value per share."""
    return safe_divide(price, bps)


def roe(eps: Column | str, bps: Column | str) -> Column:
    """Return on equity from per-share figures: divide first, then times 100."""
    return safe_divide(eps, bps) * 100


def is_finite(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != _inf())
