"""Replay screening runs from landed pages, each seeing only what had landed by its as_of.

A fetch is visible to a run when it is complete and its last page landed on
or before the run's ``as_of`` (UTC day).  Per run and requested day the
highest visible complete attempt is used; the master is the highest visible
complete master fetch.  Because the provider publishes with a delay, a run's
newest price days are often not landed yet, so its snapshot day can differ
from the one a later re-run over all pages would pick -- which is the point
of the replay: no look-ahead.

Plan shape: every join is an equi-join on (request day, attempt) or on
``as_of``; the master, fetched without a date, is matched to runs with an
as-of window over the small union of run dates and master landings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from garpscan import schemas
from garpscan.config import DEFAULT_WINDOWS, ScreenWindows
from garpscan.functions.dates import is_weekday, window_bound_columns
from garpscan.functions.numbers import parse_number
from garpscan.operators.latest import latest_non_null
from garpscan.operators.metrics import join_periods, run_predicate, with_metrics
from garpscan.operators.windows import NOW, PREV, run_days
from garpscan.plans import landing
from garpscan.sources import pages as pg


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def visible_attempts(verdicts: DataFrame, runs: DataFrame, windows: ScreenWindows) -> DataFrame:
    """Per ``(as_of, endpoint, request_date)`` needed by a run: the highest attempt landed by then."""
    days = run_days(runs, windows).select(
        "as_of",
        F.when(F.col("kind") == "bars", F.lit(pg.BARS_ENDPOINT)).otherwise(F.lit(pg.FINS_ENDPOINT)).alias("endpoint"),
        F.col("day").alias("request_date"),
    ).distinct()
    complete = verdicts.where("complete").select(
        "endpoint", "request_date", "attempt", utc_day(F.col("ready_at")).alias("ready_day")
    )
    return (
        days.join(complete, ["endpoint", "request_date"])
        .where(F.col("ready_day") <= F.col("as_of"))
        .groupBy("as_of", "endpoint", "request_date")
        .agg(F.max("attempt").alias("attempt"))
    )


def visible_master(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ``as_of``: the highest complete master attempt landed by then (absent if none).

    An as-of lookup written as a running maximum over the date-ordered union
    of run dates and master landings -- a table of runs plus master fetches.
    """
    landings = verdicts.where((F.col("endpoint") == pg.MASTER_ENDPOINT) & F.col("complete")).select(
        utc_day(F.col("ready_at")).alias("day"), F.col("attempt"), F.lit(0).alias("is_run")
    )
    asofs = runs.select(F.col("as_of").alias("day"), F.lit(None).cast("int").alias("attempt"),
                        F.lit(1).alias("is_run")).distinct()
    w = Window.orderBy("day", "is_run").rowsBetween(Window.unboundedPreceding, 0)
    return (
        landings.unionByName(asofs)
        .withColumn("seen", F.max("attempt").over(w))
        .where((F.col("is_run") == 1) & F.col("seen").isNotNull())
        .select(F.col("day").alias("as_of"), F.col("seen").alias("master_attempt"))
    )


def point_in_time_backtest(
    pages: DataFrame, runs: DataFrame, windows: ScreenWindows = DEFAULT_WINDOWS
) -> tuple[DataFrame, DataFrame]:
    """Every run's matches from pages landed by its as_of, and the runs it could not screen.

    Returns ``(matches, skipped)``.  ``matches`` has ``run_id``, ``as_of``,
    ``snapshot_date`` and the screen's columns; ``skipped`` lists runs with an
    empty current window, prior window or snapshot, or no landed master.
    """
    verdicts = pg.judge_fetches(pages)
    visible = visible_attempts(verdicts, runs, windows)
    # Records of every complete fetch, keyed by (request day, attempt).
    complete = verdicts.where("complete").select(*pg.FETCH_KEYS)
    chosen_pages = pg.select_pages(pages, complete)
    fins = landing.disclosure_records_of(chosen_pages).withColumn(
        "seq", F.struct("request_date", "attempt", "page_no", "pos"))
    bars = landing.bar_records_of(chosen_pages)

    def for_runs(rows: DataFrame, endpoint: str) -> DataFrame:
        v = visible.where(F.col("endpoint") == endpoint).drop("endpoint")
        return rows.join(v, ["request_date", "attempt"])

    b = window_bound_columns("as_of", windows)
    d = F.col("DiscDate")
    in_now = (d >= b["now_from"]) & (d <= b["now_to"])
    in_prev = (d >= b["prev_from"]) & (d <= b["prev_to"])
    fin_rows = for_runs(fins, pg.FINS_ENDPOINT)
    window_rows = fin_rows.where(d.isNotNull() & is_weekday(d) & (in_now | in_prev)).withColumn(
        "period", F.when(in_now, F.lit(NOW)).otherwise(F.lit(PREV)))
    counts = window_rows.groupBy("as_of").agg(
        F.count(F.when(F.col("period") == NOW, 1)).alias("now_rows"),
        F.count(F.when(F.col("period") == PREV, 1)).alias("prev_rows"),
    )
    parsed = window_rows.select("as_of", "period", "Code", "DiscDate", "seq",
                                *[parse_number(m).alias(m) for m in schemas.SCREEN_MEASURES])
    latest = latest_non_null(parsed, ["as_of", "period", "Code"], list(schemas.SCREEN_MEASURES))
    now = latest.where(F.col("period") == NOW).select("as_of", "Code", "EPS", "BPS", "Sales", "OP")
    prev = latest.where(F.col("period") == PREV).select("as_of", "Code", "Sales", "OP")

    dd = F.col("Date")
    bar_rows = for_runs(bars, pg.BARS_ENDPOINT).where(
        (dd >= b["bars_from"]) & (dd <= b["bars_to"]) & is_weekday(dd))
    snaps = bar_rows.groupBy("as_of", "Date").agg(F.count(F.lit(1)).alias("rows")).groupBy("as_of").agg(
        F.max_by(F.struct(F.col("Date").alias("snapshot_date"), F.col("rows").alias("snapshot_rows")),
                 "Date").alias("s")
    ).select("as_of", "s.snapshot_date", "s.snapshot_rows")
    on_day = bar_rows.join(snaps.select("as_of", F.col("snapshot_date").alias("Date")), ["as_of", "Date"])
    prices = on_day.select("as_of", "Code", "fetched_at", parse_number("C").alias("Price")).groupBy(
        "as_of", "Code").agg(F.max_by("Price", "fetched_at").alias("Price"))

    master_of = visible_master(verdicts, runs)
    inputs = (
        runs.select("run_id", "as_of").join(counts, "as_of", "left").join(snaps, "as_of", "left")
        .join(master_of, "as_of", "left")
        .withColumn("ok", (F.coalesce("now_rows", F.lit(0)) > 0) & (F.coalesce("prev_rows", F.lit(0)) > 0)
                    & (F.coalesce("snapshot_rows", F.lit(0)) > 0) & F.col("master_attempt").isNotNull())
    )
    metrics = with_metrics(
        join_periods(now, prev, ("as_of", "Code")).join(prices, ["as_of", "Code"], "left")
    )
    limits = runs.select("run_id", "per_max", "pbr_max", "roe_min", "sales_growth_min", "op_growth_min")
    ok_runs = inputs.where("ok").select("run_id", "as_of", "snapshot_date", "master_attempt").join(limits, "run_id")
    passing = metrics.join(F.broadcast(ok_runs), "as_of").where(run_predicate())
    master = landing.master_records_of(
        pg.select_pages(pages, complete.where(F.col("endpoint") == pg.MASTER_ENDPOINT))
    ).select(F.col("attempt").alias("master_attempt"), "Code", F.col("CoName").alias("CompanyName"))
    named = passing.join(master, ["master_attempt", "Code"], "left")
    matches = named.select("run_id", "as_of", "snapshot_date", *schemas.RESULT_COLUMNS)
    skipped = inputs.where(~F.col("ok"))
    return matches, skipped
