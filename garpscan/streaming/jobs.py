"""Streaming jobs: the tables they maintain equal the batch results over all input."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_CRITERIA, DEFAULT_WINDOWS, Criteria, ScreenWindows, as_date
from garpscan.functions.numbers import parse_number
from garpscan.operators.errors import EmptyInputError
from garpscan.plans import audits, landing
from garpscan.plans import screen as screen_plan
from garpscan.session import ensure_checkpoint_dir
from garpscan.sources import pages as pg
from garpscan.sources.sinks import write_results
from garpscan.streaming.runner import file_stream, path_exists, run_available


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``, on any file system.

    Tables written with dynamic partition overwrite carry no ``_SUCCESS``
    marker at their root, so the folder itself is the evidence; partitions
    are moved into it only once their task output is committed.
    """
    return path_exists(spark, path)


def _overwrite_days(df: DataFrame, path: str, day_col: str) -> None:
    write_results(df.repartition(day_col), path, partition_by=[day_col])


# --- latest filed values -----------------------------------------------------


def latest_values_state(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per Code, each measure's newest non-null value by (DiscDate, seq).

    Spark keeps the per-Code aggregation state in its state store and
    checkpoints it with the query, so a restart continues from the last
    committed batch without counting rows twice.  A late row with an older
    DiscDate never overrides a newer value.
    """
    order = F.struct("DiscDate", "seq")
    parsed = rows.where(F.col("Code").isNotNull() & F.col("DiscDate").isNotNull()).select(
        "Code", "DiscDate", "seq", *[parse_number(m).alias(m) for m in schemas.SCREEN_MEASURES]
    )
    return parsed.groupBy("Code").agg(
        F.max("DiscDate").alias("last_date"),
        *[F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(m) for m in schemas.SCREEN_MEASURES],
    )


def stream_latest_filed_values(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Keep the per-Code latest values table current as filings stream in."""
    target = os.path.join(work, "latest_values")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete output: the whole (company-sized) state replaces the table.
        batch.write.mode("overwrite").parquet(target)

    agg = latest_values_state(file_stream(spark, source, schemas.FIN_SUMMARY))
    query = (
        agg.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(target).select("Code", "last_date", *schemas.SCREEN_MEASURES)


# --- curated bars ------------------------------------------------------------


def stream_curated_bars(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Upsert each batch of deliveries into the curated bar table, partitioned by Date.

    The table is its own state: a batch is reduced per (Code, Date), merged
    with the current rows of the dates it touches (the latest ``fetched_at``
    wins, whatever the arrival order) and those date partitions are rewritten.
    Replaying a batch merges the same rows again and changes nothing.
    """
    ensure_checkpoint_dir(spark)
    target = os.path.join(work, "curated_bars")
    cols = ["Code", "Date", *schemas.BAR_PRICES, "fetched_at"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = audits.curate_daily_bars(batch)
        if _exists(spark, target):
            dates = fresh.select("Date").distinct()
            current = spark.read.parquet(target).join(F.broadcast(dates), "Date", "left_semi").select(*cols)
            both = fresh.select(*cols).unionByName(current)
            fresh = both.groupBy("Code", "Date").agg(
                *[F.max_by(c, "fetched_at").alias(c) for c in schemas.BAR_PRICES],
                F.max("fetched_at").alias("fetched_at"),
            ).select(*cols)
            # Cut the lineage to the partitions about to be replaced.
            fresh = fresh.checkpoint()
        _overwrite_days(fresh, target, "Date")

    run_available(file_stream(spark, source, schemas.DAILY_BARS), merge,
                  os.path.join(work, "checkpoint"), "curated_bars")
    return spark.read.parquet(target).select(*cols)


# --- landed pages ------------------------------------------------------------


_NOT_KEY_CHAR = r"[^A-Za-z0-9]"


def _endpoint_key_text(endpoint: str | None) -> str:
    """``_endpoint_key`` for a Python string."""
    return re.sub(_NOT_KEY_CHAR, "_", endpoint or "")


def _endpoint_key(endpoint):
    """A partition-safe spelling of an endpoint path ('/fins/summary' -> '_fins_summary')."""
    return F.regexp_replace(F.coalesce(endpoint, F.lit("")), _NOT_KEY_CHAR, "_")


class PageLanding:
    """Landing of API pages into day tables governed by an accepted-fetch manifest.

    Pages are logged per batch (idempotently, by batch id).  After each batch
    the verdicts of the days it touched are recomputed from the logged pages'
    flags; records of newly accepted fetches are written to partitions keyed by
    ``(request_date, attempt)``, and the manifest gets a row per touched endpoint
    and day with its accepted attempt, or none.  The manifest is only appended
    to and its newest row per day counts, so a stop at any moment leaves the
    last finished state readable.  Readers join records with it, so a superseded
    or revoked fetch disappears without deleting files.
    """

    MANIFEST = "endpoint string, request_date date, attempt int, version long"

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work
        self.log = os.path.join(work, "pages_log")
        self.manifest = os.path.join(work, "accepted")
        self.tables = {
            pg.FINS_ENDPOINT: os.path.join(work, "disclosures"),
            pg.BARS_ENDPOINT: os.path.join(work, "bars"),
        }

    def process(self, batch: DataFrame, batch_id: int, finished: Collection[int] | None = None) -> None:
        """Land one batch.  With ``finished``, pages logged by other batches that never ended are ignored."""
        spark = self.spark
        # The log is partitioned by endpoint, request day and batch: replaying a
        # batch replaces exactly its own partitions, and re-judging a day reads
        # only that day's partitions.
        write_results(batch.withColumns({"ep": _endpoint_key(F.col("endpoint")), "batch_id": F.lit(batch_id)}),
                      self.log, partition_by=["ep", "request_date", "batch_id"])
        days = batch.select(*pg.DAY_KEYS).distinct()
        # The touched (endpoint, day) keys of one batch: bounded by endpoints x days.
        keys = days.collect()
        eps = sorted({_endpoint_key_text(r["endpoint"]) for r in keys})
        dates = sorted({r["request_date"] for r in keys if r["request_date"] is not None})
        undated = any(r["request_date"] is None for r in keys)
        on_dates = F.col("request_date").isin(dates) if dates else F.lit(False)
        if undated:
            on_dates = on_dates | F.col("request_date").isNull()
        logged = spark.read.parquet(self.log).where(F.col("ep").isin(eps) & on_dates)
        if finished is not None:
            logged = logged.where(F.col("batch_id").isin([*finished, batch_id]))
        logged = logged.select(*schemas.API_RESPONSES.fieldNames())
        days_b = F.broadcast(days)
        touched = logged.join(days_b, logged["endpoint"].eqNullSafe(days_b["endpoint"])
                              & logged["request_date"].eqNullSafe(days_b["request_date"]), "left_semi")
        verdicts = pg.judge_fetches(touched).checkpoint()
        accepted_now = pg.accepted_fetches(verdicts)
        for endpoint, path in self.tables.items():
            chosen = pg.select_pages(touched.where(F.col("endpoint") == endpoint), accepted_now)
            rows = (landing.disclosure_records if endpoint == pg.FINS_ENDPOINT else landing.bar_records)(chosen)
            if not rows.isEmpty():
                write_results(rows, path, partition_by=["request_date", "attempt"])
        now = F.broadcast(accepted_now.withColumnRenamed("endpoint", "e").withColumnRenamed("request_date", "d"))
        entries = days.join(
            now, days["endpoint"].eqNullSafe(now["e"]) & days["request_date"].eqNullSafe(now["d"]), "left"
        ).select("endpoint", "request_date", "attempt", F.lit(batch_id).cast("long").alias("version"))
        entries.write.mode("append").parquet(self.manifest)

    def accepted(self) -> DataFrame:
        """The accepted fetch of every endpoint and day that has one."""
        entries = self.spark.read.schema(self.MANIFEST).parquet(self.manifest)
        newest = entries.groupBy("endpoint", "request_date").agg(F.max_by("attempt", "version").alias("attempt"))
        return newest.where("attempt IS NOT NULL")

    def table(self, endpoint: str, empty: DataFrame) -> DataFrame:
        """The endpoint's rows of accepted fetches (``empty`` gives the columns)."""
        spark = self.spark
        path = self.tables[endpoint]
        if not (_exists(spark, path) and _exists(spark, self.manifest)):
            return empty
        columns = empty.columns
        acc = self.accepted().where(F.col("endpoint") == endpoint).drop("endpoint")
        rows = spark.read.parquet(path)
        return rows.join(F.broadcast(acc), ["request_date", "attempt"], "left_semi").select(*columns)


def stream_land_pages(spark: SparkSession, source: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Ingest landed pages as they arrive; returns the (disclosure, bar) tables."""
    ensure_checkpoint_dir(spark)
    landing_ = PageLanding(spark, work)
    run_available(file_stream(spark, source, schemas.API_RESPONSES), landing_.process,
                  os.path.join(work, "checkpoint"), "land_pages")
    no_pages = spark.createDataFrame([], schemas.API_RESPONSES)
    return (
        landing_.table(pg.FINS_ENDPOINT, landing.disclosure_records(no_pages)),
        landing_.table(pg.BARS_ENDPOINT, landing.bar_records(no_pages)),
    )


# --- fetch monitor -----------------------------------------------------------


def stream_fetch_monitor(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Re-publish fetch outcome counts per endpoint and month after every batch.

    Only per-page flags (a few bytes per page) are kept, partitioned by
    endpoint, month and batch.  After a batch, only the months it touched are
    re-judged from their flags -- a fetch's outcome can still change when its
    later pages land -- and only those months' summary partitions are replaced.
    """
    flags_log = os.path.join(work, "flags")
    summary = os.path.join(work, "summary")

    def update(batch: DataFrame, batch_id: int) -> None:
        flags = pg.page_flags(batch).withColumns({
            "ep": _endpoint_key(F.col("endpoint")),
            "month": F.trunc("request_date", "month"),
            "batch_id": F.lit(batch_id),
        })
        write_results(flags, flags_log, partition_by=["ep", "month", "batch_id"])
        # The (endpoint, month) pairs of one batch: bounded by endpoints x months.
        touched = flags.select("ep", "month").distinct().collect()
        eps = sorted({r["ep"] for r in touched})
        months = sorted({r["month"] for r in touched if r["month"] is not None})
        on_month = F.col("month").isin(months) if months else F.lit(False)
        if any(r["month"] is None for r in touched):
            on_month = on_month | F.col("month").isNull()
        pairs = F.broadcast(spark.createDataFrame([(r["ep"], r["month"]) for r in touched], "ep string, month date"))
        logged = spark.read.parquet(flags_log).where(F.col("ep").isin(eps) & on_month)
        logged = logged.join(pairs, logged["ep"].eqNullSafe(pairs["ep"])
                             & logged["month"].eqNullSafe(pairs["month"]), "left_semi")
        counts = landing.failure_summary_from_verdicts(pg.judge_flags(logged.drop("batch_id", "ep", "month")))
        write_results(counts.withColumn("ep", _endpoint_key(F.col("endpoint"))).withColumn("m", F.col("month")),
                      summary, partition_by=["ep", "m"])

    run_available(file_stream(spark, source, schemas.API_RESPONSES), update,
                  os.path.join(work, "checkpoint"), "fetch_monitor")
    return spark.read.parquet(summary).select("endpoint", "month", "outcome", "fetches", "lost_days")


# --- re-screen on arrival ----------------------------------------------------


def stream_screen_on_arrival(
    spark: SparkSession,
    fin_source: str,
    bars_source: str,
    master: DataFrame,
    as_of: dt.date | str,
    work: str,
    criteria: Criteria = DEFAULT_CRITERIA,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Re-run the screen at a fixed ``as_of`` whenever filings or bars arrive.

    Each stream keeps only the rows the screen at ``as_of`` can read (its
    filing windows, its price search range) and, after every batch, the
    screen over the kept rows replaces the published result.
    """
    as_of = as_date(as_of)
    b = windows.bounds(as_of)
    fin_store, bars_store = os.path.join(work, "filings"), os.path.join(work, "bars")
    result = os.path.join(work, "result")

    def republish() -> None:
        if not (_exists(spark, fin_store) and _exists(spark, bars_store)):
            return
        fin = spark.read.parquet(fin_store).select(*schemas.FIN_SUMMARY.fieldNames())
        bars = spark.read.parquet(bars_store).select(*schemas.DAILY_BARS.fieldNames())
        try:
            out = screen_plan.screen(fin, bars, master, as_of, criteria, windows)
        except EmptyInputError:
            return
        out.write.mode("overwrite").parquet(result)

    def keep(store: str, date_col: str, lo: dt.date, hi: dt.date):
        def process(batch: DataFrame, batch_id: int) -> None:
            d = F.col(date_col)
            rows = batch.where((d >= F.lit(lo)) & (d <= F.lit(hi))).withColumn("batch_id", F.lit(batch_id))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(store))
            republish()
        return process

    run_available(file_stream(spark, fin_source, schemas.FIN_SUMMARY),
                  keep(fin_store, "DiscDate", b["prev_from"], b["now_to"]),
                  os.path.join(work, "checkpoint_filings"), "screen_filings")
    run_available(file_stream(spark, bars_source, schemas.DAILY_BARS),
                  keep(bars_store, "Date", b["bars_from"], b["bars_to"]),
                  os.path.join(work, "checkpoint_bars"), "screen_bars")
    republish()
    if not _exists(spark, result):
        raise EmptyInputError("screen inputs", f"nothing to screen at as_of={as_of}")
    return spark.read.parquet(result).select(*schemas.RESULT_COLUMNS)
