"""Jobs that write their outputs and can be rerun or resumed safely."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_CRITERIA, DEFAULT_WINDOWS, Criteria, ScreenWindows, as_date
from garpscan.operators.windows import NOW, PREV, disclosure_window
from garpscan.plans import backtest as bt
from garpscan.plans import landing as landing_plan
from garpscan.plans.report import digest
from garpscan.plans.screen import inspect_inputs, screen
from garpscan.session import ensure_checkpoint_dir
from garpscan.sources import pages as pg
from garpscan.sources.sinks import write_results, write_text
from garpscan.streaming.jobs import PageLanding
from garpscan.streaming.runner import path_exists


def weekday_run(
    fin: DataFrame,
    bars: DataFrame,
    master: DataFrame,
    as_of: dt.date | str,
    out_dir: str,
    criteria: Criteria = DEFAULT_CRITERIA,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """The weekday job: screen at ``as_of``, write result, digest text and row counts.

    Outputs live under ``out_dir`` in ``results/as_of=<date>``,
    ``digest/as_of=<date>`` and ``counts/as_of=<date>``; a rerun for the same
    date overwrites exactly those folders.  The result is written once and
    read back, so the digest and the counts do not recompute the screen.
    Fails naming the input when a filing window or the snapshot is empty.
    """
    spark = fin.sparkSession
    as_of = as_date(as_of)
    inputs = inspect_inputs(fin, bars, as_of, windows)
    inputs.require()
    key = f"as_of={as_of.isoformat()}"
    result_path = os.path.join(out_dir, "results", key)
    screen(fin, bars, master, as_of, criteria, windows).coalesce(1).write.mode("overwrite").parquet(result_path)
    result = spark.read.parquet(result_path).select(*schemas.RESULT_COLUMNS)
    write_text(digest(result), os.path.join(out_dir, "digest", key))
    w = disclosure_window(fin.select("Code", "DiscDate"), as_of, windows)
    now, prev = F.col("period") == NOW, F.col("period") == PREV
    counts = w.agg(
        F.count(F.when(now, 1)).alias("now_rows"),
        F.count(F.when(prev, 1)).alias("prev_rows"),
        F.count_distinct(F.when(now, F.col("Code"))).alias("now_codes"),
        F.count_distinct(F.when(prev, F.col("Code"))).alias("prev_codes"),
        F.lit(inputs.snapshot_rows).cast("bigint").alias("snapshot_rows"),
        F.lit(result.count()).cast("bigint").alias("matches"),
    )
    stages = ("now_rows", "prev_rows", "now_codes", "prev_codes", "snapshot_rows", "matches")
    counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages
    ])).alias("r")).select("r.stage", "r.rows").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "counts", key))
    return result.orderBy("Code", F.col("CompanyName").asc_nulls_first())


def backtest_to(
    fin: DataFrame,
    bars: DataFrame,
    master: DataFrame,
    runs: DataFrame,
    out_dir: str,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Write every run's matches partitioned by ``run_id``; a restart skips finished runs.

    A run is finished when it is recorded in ``done`` (runs with empty inputs
    are recorded in ``skipped`` and also count as finished).  Matches of a
    run are written before the run is recorded, and rewriting a run's
    partition is idempotent, so a restart duplicates nothing.
    """
    spark = fin.sparkSession
    results, done_path = os.path.join(out_dir, "results"), os.path.join(out_dir, "done")
    todo = runs
    if path_exists(spark, done_path):
        todo = runs.join(spark.read.parquet(done_path).select("run_id"), "run_id", "left_anti")
    if not todo.isEmpty():
        rs = bt.RunSet(fin, bars, todo, windows)
        inputs = rs.inputs()
        matches, skipped = bt.backtest_runset(rs, master)
        (matches.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("run_id").parquet(results))
        # Per-run partitions, so a replayed run replaces its entry instead of adding one.
        write_results(skipped, os.path.join(out_dir, "skipped"), partition_by=["run_id"])
        inputs.select("run_id").write.mode("append").parquet(done_path)
    cols = ["run_id", "snapshot_date", *schemas.RESULT_COLUMNS]
    if not path_exists(spark, results):
        return spark.createDataFrame([], "run_id bigint, snapshot_date date, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in schemas.SCREEN_RESULT.fields))
    return spark.read.parquet(results).select(*cols)


def fetched_at_increments(pages: DataFrame, unit: str = "month") -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive ``(lo, hi]`` ranges of ``fetched_at`` covering every page, one per ``unit``."""
    row = pages.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    # One cut per calendar unit that has pages: a calendar-sized list.
    cuts = [
        r["t"] for r in pages.select(F.date_trunc(unit, "fetched_at").alias("t")).distinct().orderBy("t").collect()
    ]
    bounds = [cuts[0] - dt.timedelta(microseconds=1), *cuts[1:], row["hi"]]
    return list(zip(bounds[:-1], bounds[1:]))


def merge_landed_days(
    spark: SparkSession,
    pages: DataFrame,
    work: str,
    increments: list[tuple[dt.datetime, dt.datetime]] | None = None,
) -> DataFrame:
    """Keep the bar table current from landed pages, one ``fetched_at`` increment at a time.

    After each increment every request day holds the records of its highest
    complete attempt seen so far.  What is new is told by the pages themselves:
    those that no finished increment has logged, whenever they were fetched.
    Every increment gets a number of its own, recorded once it is done, so a
    restart takes up the pages of one that was stopped.
    """
    ensure_checkpoint_dir(spark)
    landing = PageLanding(spark, work)
    progress = os.path.join(work, "progress")
    new = pages.where(F.col("endpoint") == pg.BARS_ENDPOINT)
    done, last = [], -1
    if path_exists(spark, progress):
        # Finished increment numbers: one per increment, a short list.
        rows = spark.read.schema("increment int, lo timestamp, hi timestamp").parquet(progress)
        done = [r["increment"] for r in rows.select("increment").distinct().collect()]
    if path_exists(spark, landing.log):
        logged = spark.read.schema("response_id bigint, batch_id int").parquet(landing.log)
        last = max([last, *done, *[r["batch_id"] for r in logged.select("batch_id").distinct().collect()]])
        seen = logged.where(F.col("batch_id").isin(done)).select("response_id")
        new = new.join(seen, "response_id", "left_anti").select(*pages.columns).checkpoint()
    for lo, hi in increments if increments is not None else fetched_at_increments(new):
        part = new.where((F.col("fetched_at") > F.lit(lo)) & (F.col("fetched_at") <= F.lit(hi)))
        if part.isEmpty():
            continue
        last += 1
        landing.process(part, last, done)
        spark.createDataFrame([(last, lo, hi)], "increment int, lo timestamp, hi timestamp").write.mode(
            "append").parquet(progress)
        done.append(last)
    no_pages = spark.createDataFrame([], schemas.API_RESPONSES)
    return landing.table(pg.BARS_ENDPOINT, landing_plan.bar_records(no_pages))


def metrics_history_to(
    fin: DataFrame,
    bars: DataFrame,
    runs: DataFrame,
    out_dir: str,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Write unfiltered company metrics per run, partitioned by ``as_of``; a restart skips finished runs.

    Runs whose current window or snapshot is empty are recorded as finished
    without rows.  A run's rows are written (its as_of partition replaced)
    before the run is recorded in ``done``.
    """
    spark = fin.sparkSession
    results, done_path = os.path.join(out_dir, "metrics"), os.path.join(out_dir, "done")
    todo = runs
    if path_exists(spark, done_path):
        todo = runs.join(spark.read.parquet(done_path).select("run_id"), "run_id", "left_anti")
    if not todo.isEmpty():
        rs = bt.RunSet(fin, bars, todo, windows)
        inputs = rs.inputs()
        ran = inputs.where((F.col("now_rows") > 0) & (F.col("snapshot_rows") > 0)).select("run_id", "as_of")
        # Runs sharing an as_of share its partition: rewrite it with every run of that date,
        # finished before or now.
        rows = ran.join(rs.metrics(), "as_of").select("run_id", "as_of", *schemas.METRIC_COLUMNS)
        if path_exists(spark, results):
            dates = ran.select("as_of").distinct()
            kept = spark.read.parquet(results).join(dates, "as_of", "left_semi").join(
                ran.select("run_id"), "run_id", "left_anti").select(*rows.columns)
            rows = rows.unionByName(kept).checkpoint()
        write_results(rows.repartition("as_of"), results, partition_by=["as_of"])
        inputs.select("run_id").write.mode("append").parquet(done_path)
    if not path_exists(spark, results):
        cols = ", ".join(f"{c} {'string' if c == 'Code' else 'double'}" for c in schemas.METRIC_COLUMNS)
        return spark.createDataFrame([], f"run_id bigint, as_of date, {cols}")
    return spark.read.parquet(results).select("run_id", "as_of", *schemas.METRIC_COLUMNS)
