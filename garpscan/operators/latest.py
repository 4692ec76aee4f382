"""Per-company reduction to each measure's latest reported value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _latest_by(value: str, order: str):
    # max_by ignores rows whose ordering value is null, so nulling the order
    # where the value is null picks the newest *non-null* value.
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias(value)


def latest_per_day(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    date_col: str = "DiscDate",
    seq_col: str = "seq",
) -> DataFrame:
    """First level: one row per ``keys + date``, each column its highest-``seq`` non-null value.

    The ordering key is a single ``long``, so Spark plans a hash aggregate with
    a partial (map-side) step: a company with a huge share of the rows is
    reduced inside each input partition before the shuffle.
    """
    return df.groupBy(*keys, date_col).agg(*[_latest_by(c, seq_col) for c in cols])


def latest_over_days(
    daily: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    date_col: str = "DiscDate",
) -> DataFrame:
    """Second level: one row per ``keys``, each column from its newest day with a value."""
    return daily.groupBy(*keys).agg(
        F.max(date_col).alias("last_date"), *[_latest_by(c, date_col) for c in cols]
    )


def latest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    date_col: str = "DiscDate",
    seq_col: str = "seq",
) -> DataFrame:
    """One row per ``keys`` with the newest non-null value of each column separately.

    "Newest" is the greatest ``(date, seq)``; one output row may therefore mix
    filings (June's sales with May's EPS).  The lexicographic maximum is taken
    in two hash aggregations -- highest ``seq`` within a day, then latest day --
    instead of one sort aggregation over a struct key.  Rows with a null date or
    a null key are dropped.  ``last_date`` is the greatest date of the group.
    """
    clean = df.where(F.col(date_col).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    daily = latest_per_day(clean, keys, cols, date_col, seq_col)
    return latest_over_days(daily, keys, cols, date_col)


def latest_by_period(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    period_col: str,
    periods: Sequence[str],
    date_col: str = "DiscDate",
    seq_col: str = "seq",
) -> DataFrame:
    """One row per ``keys`` holding every period's latest non-null values side by side.

    Columns are ``<col>_<period>`` and ``last_date_<period>``.  A date belongs
    to one period, so the first level (per key, period and day) is as in
    ``latest_non_null`` and the second level picks, per period, the newest day
    with a value through a conditional ordering.  Both periods therefore come
    out of one scan and one shuffle, with no self-join.
    """
    keys = list(keys)
    clean = df.where(F.col(date_col).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    daily = latest_per_day(clean, [*keys, period_col], cols, date_col, seq_col)
    aggs = []
    for p in periods:
        in_p = F.col(period_col) == p
        aggs.append(F.max(F.when(in_p, F.col(date_col))).alias(f"last_date_{p}"))
        aggs += [
            F.max_by(F.col(c), F.when(in_p & F.col(c).isNotNull(), F.col(date_col))).alias(f"{c}_{p}")
            for c in cols
        ]
    return daily.groupBy(*keys).agg(*aggs)
