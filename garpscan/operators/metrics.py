"""Per-company growth and valuation metrics, and the five-limit filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garpscan.config import Criteria
from garpscan.functions.numbers import growth_pct, pbr, per, roe


def join_periods(now: DataFrame, prev: DataFrame, keys: Sequence[str] = ("Code",)) -> DataFrame:
    """Current-window values with the prior window's ``Sales_prev`` and ``OP_prev``.

    Both sides are already one row per key, so the left join is one-to-one; a
    company without a prior filing gets null prior values.
    """
    keys = list(keys)
    p = prev.select(*keys, F.col("Sales").alias("Sales_prev"), F.col("OP").alias("OP_prev"))
    n = now.select(
        *keys, "EPS", "BPS", F.col("Sales").alias("Sales_now"), F.col("OP").alias("OP_now")
    )
    return n.join(p, keys, "left")


def with_metrics(df: DataFrame) -> DataFrame:
    """Add PER, PBR, ROE and both growth rates with the screen's division rules."""
    return df.withColumns({
        "PER": per("Price", "EPS"),
        "PBR": pbr("Price", "BPS"),
        "ROE": roe("EPS", "BPS"),
        "Sales_growth": growth_pct("Sales_now", "Sales_prev"),
        "OP_growth": growth_pct("OP_now", "OP_prev"),
    })


def _lim(v: float | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def passes(
    per_max: float | Column,
    pbr_max: float | Column,
    roe_min: float | Column,
    sales_growth_min: float | Column,
    op_growth_min: float | Column,
) -> Column:
    """The five-limit predicate on unrounded metrics; a null metric fails.

    The explicit ``isNotNull`` tests let Catalyst turn the left joins that
    produced ``Price`` and the prior values into inner joins.
    """
    c = F.col
    return (
        c("Price").isNotNull() & c("Sales_prev").isNotNull() & c("OP_prev").isNotNull()
        & c("PER").isNotNull() & (c("PER") > 0) & (c("PER") <= _lim(per_max))
        & c("PBR").isNotNull() & (c("PBR") > 0) & (c("PBR") <= _lim(pbr_max))
        & c("ROE").isNotNull() & (c("ROE") >= _lim(roe_min))
        & c("Sales_growth").isNotNull() & (c("Sales_growth") >= _lim(sales_growth_min))
        & c("OP_growth").isNotNull() & (c("OP_growth") >= _lim(op_growth_min))
    )


def criteria_predicate(criteria: Criteria) -> Column:
    return passes(
        criteria.per_max, criteria.pbr_max, criteria.roe_min,
        criteria.sales_growth_min, criteria.op_growth_min,
    )


def run_predicate() -> Column:
    """The limits taken from a run's own columns (``screen_runs`` layout)."""
    c = F.col
    return passes(c("per_max"), c("pbr_max"), c("roe_min"), c("sales_growth_min"), c("op_growth_min"))
