"""Choose the screen's limits by what they earned before, and measure them on what came after."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garpscan.config import DEFAULT_WINDOWS, ScreenWindows
from garpscan.functions.numbers import is_finite
from garpscan.plans.analytics import LIMIT_AXES, grid_cells, limits_of_cell, sum_tighter_cells, with_limit_cell
from garpscan.plans.backtest import RunSet
from garpscan.plans.studies import returns_of_all

#: Mean returns closer than this count as equal.
TIE = 1e-9


@dataclass(frozen=True)
class GridPoint:
    """Limits that lie on the grid of the threshold sweep."""

    per_max: float = 20.0
    pbr_max: float = 3.0
    roe_min: float = 10.0
    growth_min: float = 10.0


def walk_forward_limits(
    fin: DataFrame, bars: DataFrame, runs: DataFrame, least_rows: int = 30, usual: GridPoint = GridPoint(),
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Per month of default runs: the limits that earned most in earlier runs, and what they earn now.

    Only returns known when the month's first run was made, in the data it
    saw, count for the choice.  Limits that fewer than ``least_rows`` of those
    companies pass are not chosen; ``usual`` limits give ``default_ret``.
    """
    default = runs.where(F.col("label") == "default")
    return limits_by_month(returns_of_all(RunSet(fin, bars, default, windows), default), least_rows, usual, windows)


def limits_by_month(
    returned: DataFrame, least_rows: int = 30, usual: GridPoint = GridPoint(), windows: ScreenWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """:func:`walk_forward_limits` from company metrics with ``as_of``, ``exit_date`` and ``ret``.

    Returns are first summed per run date and cell of the limit grid.  What is
    known by one month is known by all later ones, so each sum enters at the
    first month that may learn from it and is carried on from there.
    """
    axes = list(LIMIT_AXES)
    counts = is_finite("ret")
    cells = with_limit_cell(returned).groupBy("as_of", "exit_date", *axes).agg(
        F.count_if(counts).alias("n"), F.sum(F.when(counts, F.col("ret"))).alias("total")
    ).withColumn("month", F.trunc("as_of", "month")).checkpoint()
    # One entry per calendar month.
    months = cells.groupBy("month").agg(F.date_sub(F.min("as_of"), windows.lag_days).alias("seen_to"))
    calendar = F.array(*[
        F.struct(F.lit(r["month"]).alias("month"), F.lit(r["seen_to"]).alias("seen_to"))
        for r in months.orderBy("month").collect()
    ] or [F.lit(None).cast("struct<month: date, seen_to: date>")])
    knowing = F.filter(calendar, lambda m: (m["month"] > F.col("month")) & (m["seen_to"] >= F.col("exit_date")))
    kept = cells.where(F.col("n") > 0).dropna(subset=axes)
    now = kept.select("month", *axes, F.col("n").alias("n_now"), F.col("total").alias("total_now"))
    learnt = kept.select(
        F.get(knowing, F.lit(0))["month"].alias("month"), *axes, F.col("n").alias("n_past"), F.col("total").alias("total_past")
    ).where(F.col("month").isNotNull())
    sums = ("n_now", "total_now", "n_past", "total_past")
    per_cell = now.unionByName(learnt, allowMissingColumns=True).groupBy("month", *axes).agg(
        *[F.sum(s).alias(s) for s in sums]
    )
    cube = months.select("month", F.inline(grid_cells())).join(per_cell, ["month", *axes], "left").fillna(0, list(sums))
    so_far = Window.partitionBy(*axes).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cube = cube.withColumns({s: F.sum(s).over(so_far) for s in ("n_past", "total_past")})
    points = sum_tighter_cells(cube, sums, by=("month",)).select("month", *limits_of_cell(), *sums)

    points = points.withColumn("train_ret", F.when(
        F.col("n_past") >= max(1, least_rows), F.col("total_past") / F.col("n_past")
    )).withColumn("ret", F.when(F.col("n_now") > 0, F.col("total_now") / F.col("n_now")))
    points = points.withColumn("best", F.max("train_ret").over(Window.partitionBy("month")))
    tightest = F.struct("per_max", "pbr_max", -F.col("roe_min"), -F.col("growth_min"))
    chosen = F.min_by(
        F.struct(*axes, "train_ret", F.col("n_now").alias("matches"), "ret"),
        F.when(F.col("train_ret") >= F.col("best") - TIE, tightest),
    )
    is_usual = F.lit(True)
    for axis in axes:
        is_usual &= F.col(axis) == getattr(usual, axis)
    return points.groupBy("month").agg(
        chosen.alias("chosen"), F.max(F.when(is_usual, F.col("ret"))).alias("default_ret")
    ).select("month", "chosen.*", "default_ret")
