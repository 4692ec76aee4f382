"""Ingest landed API pages into disclosure, bar and master tables, and audit the fetches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_WINDOWS, ScreenWindows, as_date
from garpscan.functions.dates import month_start
from garpscan.operators.checks import require_rows, union_batches
from garpscan.operators.windows import run_days
from garpscan.session import ensure_checkpoint_dir
from garpscan.sources import pages as pg
from garpscan.sources.sinks import write_results

DISCLOSURE_TEXT_FIELDS = tuple(f for f in schemas.DISCLOSURE_RECORD_FIELDS if f != "DiscDate")


def complete_chains(pages: DataFrame) -> DataFrame:
    """Verdict on every landed fetch: page count, completeness, reason, acceptance."""
    return pg.judge_fetches(pages).select(
        "endpoint", "request_date", "attempt", "pages", "complete", "reason", "accepted"
    )


def landed_batch_counts(pages: DataFrame) -> DataFrame:
    """Records per endpoint and request day delivered by the accepted fetch."""
    return pg.batch_counts(pages)


def disclosure_records(pages: DataFrame) -> DataFrame:
    """Accepted ``/fins/summary`` records with every field as delivered text."""
    recs = pg.accepted_records(pages, pg.FINS_ENDPOINT, schemas.DISCLOSURE_RECORD_FIELDS)
    return _disclosure_columns(recs)


def disclosure_records_of(pages: DataFrame) -> DataFrame:
    """``/fins/summary`` records of the given pages, whatever their fetch's verdict."""
    ep = pages.where(F.col("endpoint") == pg.FINS_ENDPOINT)
    return _disclosure_columns(pg.with_fields(pg.unpack_records(ep), schemas.DISCLOSURE_RECORD_FIELDS))


def _disclosure_columns(recs: DataFrame) -> DataFrame:
    return recs.select(
        "response_id", "request_date", "attempt", "page_no", "pos",
        pg.record_field("Code").alias("Code"),
        pg.iso_date(pg.record_field("DiscDate")).alias("DiscDate"),
        *[pg.record_field(f).alias(f) for f in DISCLOSURE_TEXT_FIELDS if f != "Code"],
    )


def bar_records(pages: DataFrame) -> DataFrame:
    """Accepted ``/equities/bars/daily`` records; ``Date`` comes from the record itself."""
    recs = pg.accepted_records(pages, pg.BARS_ENDPOINT, schemas.BAR_RECORD_FIELDS, keep=("fetched_at",))
    return _bar_columns(recs)


def bar_records_of(pages: DataFrame) -> DataFrame:
    """``/equities/bars/daily`` records of the given pages, whatever their fetch's verdict."""
    ep = pages.where(F.col("endpoint") == pg.BARS_ENDPOINT)
    return _bar_columns(pg.with_fields(pg.unpack_records(ep, keep=("fetched_at",)), schemas.BAR_RECORD_FIELDS))


def _bar_columns(recs: DataFrame) -> DataFrame:
    return recs.select(
        "response_id", "request_date", "attempt", "page_no", "pos",
        "fetched_at",
        pg.iso_date(pg.record_field("Date")).alias("Date"),
        *[pg.record_field(f).alias(f) for f in schemas.BAR_RECORD_FIELDS if f != "Date"],
    )


def master_records(pages: DataFrame) -> DataFrame:
    """Records of the accepted ``/listed/info`` fetch, in delivered column order.

    Fails rather than return an empty master when no master fetch is complete:
    an empty master would silently blank every company name.
    """
    ep = pages.where(F.col("endpoint") == pg.MASTER_ENDPOINT)
    # Judge the master's fetches once: the accepted one (a single row) both
    # answers the emptiness check and selects the pages to unpack.
    ensure_checkpoint_dir(pages.sparkSession)
    accepted = pg.accepted_fetches(pg.judge_fetches(ep)).checkpoint()
    require_rows(accepted, "company master", "no complete /listed/info fetch")
    recs = pg.with_fields(pg.unpack_records(pg.select_pages(ep, accepted)), schemas.MASTER_RECORD_FIELDS)
    return _master_columns(recs)


def master_records_of(pages: DataFrame) -> DataFrame:
    """``/listed/info`` records of the given pages, whatever their fetch's verdict."""
    ep = pages.where(F.col("endpoint") == pg.MASTER_ENDPOINT)
    return _master_columns(pg.with_fields(pg.unpack_records(ep), schemas.MASTER_RECORD_FIELDS))


def _master_columns(recs: DataFrame) -> DataFrame:
    return recs.select(
        "attempt", "page_no", "pos",
        *[pg.record_field(f).alias(f) for f in schemas.MASTER_RECORD_FIELDS if f != "ListingDate"],
        pg.iso_date(pg.record_field("ListingDate")).alias("ListingDate"),
    )


def stale_pages(pages: DataFrame) -> DataFrame:
    """Accepted bar records whose own Date differs from the requested day, counted."""
    bars = bar_records(pages)
    return (
        bars.where(F.col("Date").isNull() | (F.col("Date") != F.col("request_date")))
        .groupBy("request_date", "Date")
        .agg(F.first("attempt").alias("attempt"), F.count(F.lit(1)).alias("records"))
        .select("request_date", "attempt", "Date", "records")
    )


def fetch_failure_summary(pages: DataFrame) -> DataFrame:
    """Per endpoint, month and outcome: fetches, and days of the month never recovered."""
    return failure_summary_from_verdicts(pg.judge_fetches(pages))


def failure_summary_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """``fetch_failure_summary`` from fetch verdicts."""
    v = verdicts.withColumns({
        "month": month_start("request_date"),
        "outcome": F.coalesce(F.col("reason"), F.lit("ok")),
    })
    # A null request_date (the master) counts as one day.
    day = F.coalesce(F.col("request_date").cast("string"), F.lit("<undated>"))
    per_day = v.groupBy("endpoint", "month", day.alias("day")).agg(
        F.max(F.col("outcome") == "ok").alias("recovered")
    )
    lost = per_day.groupBy("endpoint", "month").agg(
        F.count(F.when(~F.col("recovered"), 1)).cast("bigint").alias("lost_days")
    )
    counts = v.groupBy("endpoint", "month", "outcome").agg(F.count(F.lit(1)).alias("fetches"))
    # The master's fetches have no request date, hence a null month: match it null-safely.
    cond = (counts["endpoint"] == lost["endpoint"]) & counts["month"].eqNullSafe(lost["month"])
    return counts.join(lost, cond, "left").select(
        counts["endpoint"], counts["month"], "outcome", "fetches", "lost_days"
    )


def fetch_plan_gaps(runs: DataFrame, pages: DataFrame, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Per run, the needed (endpoint, day) requests without a complete fetch."""
    days = run_days(runs, windows)
    needed = days.select(
        "as_of",
        F.when(F.col("kind") == "bars", F.lit(pg.BARS_ENDPOINT)).otherwise(F.lit(pg.FINS_ENDPOINT)).alias("endpoint"),
        F.col("day").alias("request_date"),
    ).distinct()
    complete = pg.judge_fetches(pages).where("complete").select("endpoint", "request_date").distinct()
    missing = needed.join(complete, ["endpoint", "request_date"], "left_anti")
    return runs.select("run_id", "as_of").join(missing, "as_of").select("run_id", "endpoint", "request_date")


def union_disclosure_sources(fin: DataFrame, landed: DataFrame) -> DataFrame:
    """Flat-table and landed-page filings as one bag of rows aligned by column name."""
    cols = (
        "source", "seq", "response_id", "request_date", "attempt", "page_no", "pos",
        *[f.name for f in schemas.FIN_SUMMARY.fields if f.name != "seq"],
    )
    table = fin.withColumn("source", F.lit("table"))
    paged = landed.withColumn("source", F.lit("pages"))
    return union_batches(fin.sparkSession, [table, paged]).select(*cols)


def dated_records(
    pages: DataFrame, filed: tuple[dt.date, dt.date], traded: tuple[dt.date, dt.date]
) -> tuple[DataFrame, DataFrame]:
    """Accepted disclosures and bars dated within the given ranges, checkpointed.

    A disclosure's ``seq`` is its arrival order (request day, attempt, page,
    position), as a struct so that no global numbering is needed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    fins = disclosure_records(pages).where(F.col("DiscDate").between(*filed)).withColumn(
        "seq", F.struct("request_date", "attempt", "page_no", "pos")
    ).checkpoint()
    return fins, bar_records(pages).where(F.col("Date").between(*traded)).checkpoint()


def landed_inputs(
    pages: DataFrame, as_of: dt.date | str, windows: ScreenWindows = DEFAULT_WINDOWS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Disclosures, bars and master for a screen at ``as_of``, shaped like the flat tables, from accepted pages.

    Records dated outside the screen's windows are left out before anything is
    stored.

    The three tables are checkpointed to the shared checkpoint folder: the
    screen runs several small jobs over them, and the page bodies should be
    parsed once, not once per job.
    """
    b = windows.bounds(as_date(as_of))
    fins, bars = dated_records(pages, (b["prev_from"], b["now_to"]), (b["bars_from"], b["bars_to"]))
    master = master_records(pages).select(*schemas.MASTER_RECORD_FIELDS).checkpoint()
    return fins, bars, master


def write_by_day(df: DataFrame, path: str, day_col: str = "request_date") -> None:
    """Write a whole table partitioned by day; a rerun leaves no day that has no rows any more."""
    write_results(df.repartition(day_col), path, partition_by=[day_col], replace_partitions=False)


def land_pages(pages: DataFrame, endpoint: str, out_dir: str) -> DataFrame:
    """Ingest one endpoint: write its table by request day and quarantine rejected pages.

    Returns the landed rows read back from the written table, which a rerun
    replaces as a whole.
    """
    ep = pages.where(F.col("endpoint") == endpoint)
    rows = {pg.FINS_ENDPOINT: disclosure_records, pg.BARS_ENDPOINT: bar_records}[endpoint](pages)
    name = {pg.FINS_ENDPOINT: "disclosures", pg.BARS_ENDPOINT: "bars"}[endpoint]
    table = f"{out_dir}/{name}"
    write_by_day(rows, table)
    quarantine = pg.rejected_pages(ep, pg.judge_fetches(ep))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/{name}_quarantine")
    return rows.sparkSession.read.parquet(table).select(*rows.columns)

