"""Screens for many runs at once, as one set-based plan.

A run is a row of ``screen_runs``: an ``as_of`` and five limits.  Instead of
looping over runs (one Spark job each), every window a run reads is expanded
into ``(as_of, kind, day)`` rows -- a table bounded by the number of distinct
``as_of`` dates times ~90 days, independent of the data -- and joined to
per-day reductions of the filings and bars:

1. filings are reduced once per ``(Code, DiscDate)`` (highest ``seq`` wins per
   measure), so the expansion multiplies company-days, not raw rows;
2. the expansion joins them to each run's window days and a second hash
   aggregate keeps the latest day per ``(as_of, period, Code)``;
3. each ``as_of``'s snapshot day comes from a per-day bar count (a calendar
   sized table) and prices are reduced only on the distinct snapshot days.

Runs sharing an ``as_of`` share all of this work; limits are applied last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_WINDOWS, ScreenWindows
from garpscan.functions.dates import is_weekday, window_bound_columns
from garpscan.functions.numbers import parse_number
from garpscan.functions.text import DEFAULT_LABELS, DigestLabels
from garpscan.operators.latest import latest_per_day
from garpscan.operators.metrics import run_predicate
from garpscan.operators.names import join_names
from garpscan.operators.snapshot import latest_close, market_days, snapshot_days_for
from garpscan.operators.windows import NOW, PREV, date_span, run_days
from garpscan.plans.report import digest
from garpscan.plans.screen import metrics_from_periods
from garpscan.session import ensure_checkpoint_dir

# Rows of the run-day expansion above which it is joined by shuffle instead of
# broadcast.  The expansion has at most ~90 rows per distinct as_of.
BROADCAST_RUN_DAYS = 2_000_000


def _count(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


class RunSet:
    """Shared per-``as_of`` inputs of a set of runs, built lazily once."""

    def __init__(
        self,
        fin: DataFrame,
        bars: DataFrame,
        runs: DataFrame,
        windows: ScreenWindows = DEFAULT_WINDOWS,
        growth_from: tuple[str, str] = ("Sales", "OP"),
    ):
        self.fin, self.bars, self.runs, self.windows = fin, bars, runs, windows
        self.growth_from = growth_from
        bounds = runs.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"),
                          F.count_distinct("as_of").alias("n"), F.count(F.lit(1)).alias("runs")).first()
        self.run_count = int(bounds["runs"])
        self.empty = bounds["n"] == 0
        first = bounds["lo"] or dt.date(1970, 1, 1)
        last = bounds["hi"] or first
        self.span = date_span([first, last], windows)
        # The run-day expansion feeds several branches; keep it cached instead
        # of re-deriving it from the runs table in every branch (it is cheap
        # to rebuild if an executor holding it is lost).
        ensure_checkpoint_dir(runs.sparkSession)
        days = run_days(runs, windows).cache()
        n_rows = int(bounds["n"]) * (2 * windows.window_days + windows.price_days)
        self.days = F.broadcast(days) if n_rows <= BROADCAST_RUN_DAYS else days
        self._snapshots: DataFrame | None = None
        self._inputs: DataFrame | None = None

    def _in_span(self, df: DataFrame, col: str) -> DataFrame:
        lo, hi = self.span
        c = F.col(col)
        return df.where((c >= F.lit(lo)) & (c <= F.lit(hi)) & is_weekday(c))

    def filing_days(self) -> DataFrame:
        """Per ``(as_of, period)``: filing rows in the window (repeats and null codes included)."""
        per_day = self._in_span(self.fin.select("DiscDate"), "DiscDate").groupBy("DiscDate").count()
        d = self.days.where(F.col("kind") != "bars")
        return (
            d.join(per_day, d["day"] == per_day["DiscDate"])
            .groupBy("as_of", "kind").agg(F.sum("count").alias("rows"))
        )

    def snapshots(self) -> DataFrame:
        """Per ``as_of``: ``snapshot_date`` and ``snapshot_rows`` (runs without one are absent).

        One row per as_of, computed once and checkpointed: both the input
        checks and the prices read it.
        """
        if self._snapshots is None:
            days = market_days(self._in_span(self.bars.select("Date"), "Date"))
            self._snapshots = snapshot_days_for(self.days, days).checkpoint()
        return self._snapshots

    def inputs(self) -> DataFrame:
        """Per run: window row counts, snapshot, and whether all three inputs have rows.

        One row per run, computed once and checkpointed: the matches, the
        skipped-run list, digests and counts all read it.
        """
        if self._inputs is None:
            self._inputs = self._compute_inputs().checkpoint()
        return self._inputs

    def _compute_inputs(self) -> DataFrame:
        fd = self.filing_days()
        now = fd.where(F.col("kind") == NOW).select("as_of", F.col("rows").alias("now_rows"))
        prev = fd.where(F.col("kind") == PREV).select("as_of", F.col("rows").alias("prev_rows"))
        out = (
            self.runs.select("run_id", "as_of")
            .join(now, "as_of", "left").join(prev, "as_of", "left")
            .join(self.snapshots(), "as_of", "left")
        )
        out = out.select("run_id", "as_of", _count("now_rows"), _count("prev_rows"), "snapshot_date",
                         _count("snapshot_rows"))
        ok = (F.col("now_rows") > 0) & (F.col("prev_rows") > 0) & (F.col("snapshot_rows") > 0)
        return out.withColumn("ok", ok)

    def latest(self) -> DataFrame:
        """Per ``(as_of, Code)``: latest non-null measures of both windows side by side.

        Columns ``<measure>_now`` / ``<measure>_prev`` and ``last_date_now`` /
        ``last_date_prev``, as in ``latest_by_period``.
        """
        now_sales, now_op = self.growth_from
        measures = list(dict.fromkeys(("Sales", "OP", "EPS", "BPS", now_sales, now_op)))
        rows = self._in_span(
            self.fin.where(F.col("Code").isNotNull()).select("Code", "DiscDate", "seq", *measures),
            "DiscDate",
        ).select("Code", "DiscDate", "seq", *[parse_number(m).alias(m) for m in measures])
        daily = latest_per_day(rows, ["Code"], measures)
        d = self.days.where(F.col("kind") != "bars")
        expanded = daily.join(d, daily["DiscDate"] == d["day"]).drop("day")
        aggs = []
        for p in (NOW, PREV):
            in_p = F.col("kind") == p
            aggs.append(F.max(F.when(in_p, F.col("DiscDate"))).alias(f"last_date_{p}"))
            aggs += [F.max_by(F.col(m), F.when(in_p & F.col(m).isNotNull(), F.col("DiscDate"))).alias(f"{m}_{p}")
                     for m in measures]
        return expanded.groupBy("as_of", "Code").agg(*aggs)

    def prices(self) -> DataFrame:
        """Per ``(as_of, Code)``: the close on that as_of's snapshot day.

        The distinct snapshot days (at most one per as_of) are read back from
        the checkpointed snapshot table and pushed into the bar scan as an
        ``IN`` list, so only those days' row groups or partitions are read.
        """
        snaps = self.snapshots().select("as_of", "snapshot_date")
        days = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
        on_days = self.bars.where(F.col("Date").isin(days)) if days else self.bars.limit(0)
        closes = latest_close(on_days)
        # One row per distinct as_of: bounded by the runs table.
        snaps_b = F.broadcast(snaps)
        return closes.join(snaps_b, closes["Date"] == snaps_b["snapshot_date"]).select(
            "as_of", "snapshot_date", "Code", "Price"
        )

    def metrics(self) -> DataFrame:
        """Per ``(as_of, Code)`` with a current filing: all metrics, no limits."""
        values = self.latest().join(self.prices(), ["as_of", "Code"], "left")
        return metrics_from_periods(values, ["as_of", "Code"], self.growth_from).select(
            "as_of", "snapshot_date", *schemas.METRIC_COLUMNS
        )


def backtest(
    fin: DataFrame,
    bars: DataFrame,
    master: DataFrame,
    runs: DataFrame,
    windows: ScreenWindows = DEFAULT_WINDOWS,
    growth_from: tuple[str, str] = ("Sales", "OP"),
) -> tuple[DataFrame, DataFrame]:
    """All runs' matches, and the runs skipped for empty inputs.

    Returns ``(matches, skipped)``: ``matches`` has ``run_id``,
    ``snapshot_date`` and the screen's columns; ``skipped`` lists runs whose
    current window, prior window or snapshot is empty, with their counts.
    """
    return backtest_runset(RunSet(fin, bars, runs, windows, growth_from), master)


def matching_companies(rs: RunSet) -> DataFrame:
    """Metrics of the companies that pass each run's limits, one row per run and Code."""
    ok_runs = rs.inputs().where("ok").select("run_id", "as_of")
    limits = rs.runs.select("run_id", "per_max", "pbr_max", "roe_min", "sales_growth_min", "op_growth_min")
    # One row per screening request, counted when the run set was built.
    run_rows = ok_runs.join(limits, "run_id")
    if rs.run_count <= BROADCAST_RUN_DAYS:
        run_rows = F.broadcast(run_rows)
    return rs.metrics().join(run_rows, "as_of").where(run_predicate())


def backtest_runset(rs: RunSet, master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``backtest`` over an existing ``RunSet`` (so other outputs can share it)."""
    matches = join_names(matching_companies(rs), master).select("run_id", "snapshot_date", *schemas.RESULT_COLUMNS)
    return matches, rs.inputs().where(~F.col("ok"))


def digests(matches: DataFrame, inputs: DataFrame, labels: DigestLabels = DEFAULT_LABELS) -> DataFrame:
    """One digest per run with non-empty inputs; runs without matches get the no-match text."""
    per_run = digest(matches.drop("snapshot_date"), by=["run_id"], labels=labels)
    ran = inputs.where("ok").select("run_id")
    return ran.join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
        F.coalesce("body", F.lit(labels.no_matches)).alias("body"),
    )


def match_counts(matches: DataFrame, runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Per run: as_of, label, number of result rows and whether it ran."""
    counts = matches.groupBy("run_id").agg(F.count(F.lit(1)).alias("matches"))
    return (
        runs.select("run_id", "as_of", "label")
        .join(inputs.select("run_id", F.col("ok").alias("ran")), "run_id", "left")
        .join(counts, "run_id", "left")
        .select("run_id", "as_of", "label",
                F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                F.coalesce("ran", F.lit(False)).alias("ran"))
    )


def run_windows(runs: DataFrame, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Every run's date ranges and its ``yyyyMMdd`` end key."""
    b = window_bound_columns("as_of", windows)
    return runs.select(
        "run_id", "as_of", *[b[k].alias(k) for k in
                             ("end", "now_from", "now_to", "prev_from", "prev_to", "bars_from", "bars_to")],
        F.date_format(b["end"], "yyyyMMdd").alias("end_key"),
    )
