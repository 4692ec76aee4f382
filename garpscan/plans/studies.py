"""What the screen's delay costs, and which of its metrics tell winners from losers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garpscan.config import DEFAULT_WINDOWS, ScreenWindows
from garpscan.functions.numbers import is_finite, safe_divide
from garpscan.plans.analytics import forward_returns
from garpscan.plans.backtest import RunSet, matching_companies

METRICS = ("PER", "PBR", "ROE", "Sales_growth", "OP_growth")


def delay_cost(fin: DataFrame, bars: DataFrame, runs: DataFrame, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Each default run's matches in delayed data and in data up to its own date, with both prices.

    Runs for which either side lacks an input are left out.
    """
    default = runs.where(F.col("label") == "default")
    sides = {
        "digest": RunSet(fin, bars, default, windows), "current": RunSet(fin, bars, default, replace(windows, lag_days=0)),
    }
    ran = default.select("run_id", "as_of")
    for rs in sides.values():
        ran = ran.join(rs.inputs().where("ok").select("run_id"), "run_id", "left_semi")
    found = None
    for side, rs in sides.items():
        codes = matching_companies(rs).select("run_id", "Code", F.lit(True).alias(f"in_{side}"))
        found = codes if found is None else found.join(codes, ["run_id", "Code"], "full")
    found = found.join(ran, "run_id")
    for side, rs in sides.items():
        prices = rs.prices().select("as_of", "Code", F.col("Price").alias(f"{side}_price"))
        found = found.join(prices, ["as_of", "Code"], "left")
    listed = [F.coalesce(f"in_{side}", F.lit(False)).alias(f"in_{side}") for side in sides]
    return found.select(
        "run_id", "as_of", "Code", *listed, "digest_price", "current_price",
        (safe_divide("current_price", "digest_price") - 1).alias("missed_ret"),
    )


def returns_of_all(rs: RunSet, runs: DataFrame) -> DataFrame:
    """Metrics of every company at each of ``runs`` that has current filings and prices, with its later return."""
    ran = rs.inputs().where((F.col("now_rows") > 0) & (F.col("snapshot_rows") > 0)).select("run_id", "as_of")
    ran = ran.join(runs.select("run_id"), "run_id", "left_semi")
    metrics = F.broadcast(ran).join(rs.metrics(), "as_of")
    later = forward_returns(metrics, ran, rs.bars, since=rs.span[0])
    return metrics.join(later.select("run_id", "Code", "exit_date", "ret"), ["run_id", "Code"])


def metric_return_study(fin: DataFrame, bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Per metric and quintile of its values within a run: the mean later return, and that beyond all companies'."""
    default = runs.where(F.col("label") == "default")
    rows = returns_of_all(RunSet(fin, bars, default), default).where(is_finite("ret"))
    long = rows.select("run_id", "Code", "ret", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.when(F.lit(m not in ("PER", "PBR")) | (F.col(m) > 0), F.col(m)).alias("value"))
        for m in METRICS
    ])).alias("x")).select("run_id", "ret", "x.*").where(is_finite("value"))
    # One run's companies: as many as are listed.
    of_run = Window.partitionBy("run_id", "metric")
    smaller = F.rank().over(of_run.orderBy("value")) - 1
    ranked = long.withColumns({
        "quintile": (1 + F.floor(5 * smaller / F.count("*").over(of_run))).cast("int"), "all_ret": F.avg("ret").over(of_run),
    })
    per_run = ranked.groupBy("metric", "quintile", "run_id").agg(
        F.count("*").alias("n"), F.avg("ret").alias("ret"), F.first("all_ret").alias("all_ret")
    )
    return per_run.groupBy("metric", "quintile").agg(
        F.count("*").alias("runs"), F.sum("n").alias("companies"), F.avg("ret").alias("mean_ret"),
        F.avg(F.col("ret") - F.col("all_ret")).alias("mean_excess"),
    )
