"""What landed pages change: differences to the flat tables, and past runs to make again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_WINDOWS, ScreenWindows
from garpscan.functions.numbers import parse_number
from garpscan.operators.windows import date_span, run_days
from garpscan.plans import landing
from garpscan.plans.backtest import RunSet, matching_companies
from garpscan.session import ensure_checkpoint_dir
from garpscan.sources import pages as pg
from garpscan.sources.sinks import write_results

#: Bar fields that are compared as numbers.
BAR_NUMBERS = ("O", "H", "L", "C", "Vo", "Va", "AdjFactor", "AdjC")


def _comparable(column: str, numbers: tuple[str, ...]) -> list[Column]:
    """A column as grouping keys: a number by its value, any other text as it is."""
    if column not in numbers:
        return [F.col(column)]
    value = parse_number(column)
    return [value.alias(f"{column}_number"), F.when(value.isNull(), F.col(column)).alias(column)]


def compare_records(table: DataFrame, landed: DataFrame, day: str, columns: list[str], numbers: tuple[str, ...]) -> DataFrame:
    """Every distinct record of either side with how often the ``table`` and the landed ``pages`` hold it."""
    both = table.select(*columns, F.lit(1).alias("t"), F.lit(0).alias("p")).unionByName(
        landed.select(*columns, F.lit(0).alias("t"), F.lit(1).alias("p"))
    )
    keys = [key for column in columns if column != day for key in _comparable(column, numbers)]
    return both.groupBy(F.col(day).alias("day"), *keys).agg(
        F.sum("t").alias("table_rows"), F.sum("p").alias("page_rows")
    ).withColumn("matched", F.least("table_rows", "page_rows"))


def feed_reconciliation(fin: DataFrame, bars: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Per feed and day: records in the flat table, in the landed pages, and in both (as bags).

    The records whose counts differ are written to ``unmatched_filings`` and
    ``unmatched_bars`` under ``out_dir``, with their counts on both sides.
    """
    ensure_checkpoint_dir(fin.sparkSession)
    feeds = {
        "filings": (fin, landing.disclosure_records(pages), "DiscDate", list(schemas.DISCLOSURE_RECORD_FIELDS),
                    schemas.FIN_MEASURES),
        "bars": (bars, landing.bar_records(pages), "Date", list(schemas.BAR_RECORD_FIELDS), BAR_NUMBERS),
    }
    days = []
    for feed, sides in feeds.items():
        compared = compare_records(*sides).checkpoint()
        write_results(compared.where("table_rows <> page_rows"), f"{out_dir}/unmatched_{feed}")
        days.append(compared.groupBy("day").agg(
            *[F.sum(c).alias(c) for c in ("table_rows", "page_rows", "matched")]
        ).select(F.lit(feed).alias("feed"), "*"))
    return days[0].unionByName(days[1]).withColumns({
        "only_in_table": F.col("table_rows") - F.col("matched"), "only_in_pages": F.col("page_rows") - F.col("matched"),
    })


def changed_days(pages: DataFrame, since: dt.datetime) -> DataFrame:
    """Requested filing and bar days whose accepted records differ between the pages before ``since`` and all pages.

    Fetches are judged on each set of pages alone.  Only days whose accepted
    pages are not the same ones are unpacked, and their records compared as
    bags: what a day gained and lost must cancel out.
    """
    feeds = pages.where(F.col("endpoint").isin(pg.FINS_ENDPOINT, pg.BARS_ENDPOINT))
    sides = []
    for part, sign in ((feeds.where(F.col("fetched_at") < F.lit(since)), -1), (feeds, 1)):
        accepted = pg.select_pages(part, pg.accepted_fetches(pg.judge_fetches(part)))
        sides.append(accepted.select("response_id", F.lit(sign).alias("sign")))
    # Pages accepted both times cancel out here already.
    moved = sides[0].unionByName(sides[1]).groupBy("response_id").agg(F.sum("sign").alias("sign")).where("sign <> 0")
    ensure_checkpoint_dir(pages.sparkSession)
    moved = feeds.join(moved, "response_id").checkpoint()
    signs = moved.select("response_id", "sign")
    changed = []
    for endpoint, records, fields in (
        (pg.FINS_ENDPOINT, landing.disclosure_records_of, schemas.DISCLOSURE_RECORD_FIELDS),
        (pg.BARS_ENDPOINT, landing.bar_records_of, schemas.BAR_RECORD_FIELDS),
    ):
        held = records(moved.drop("sign")).join(signs, "response_id")
        left = held.groupBy("request_date", *fields).agg(F.sum("sign").alias("left")).where("left <> 0")
        changed.append(left.select(F.lit(endpoint).alias("endpoint"), "request_date").distinct())
    return changed[0].unionByName(changed[1])


def affected_runs(
    runs: DataFrame, pages: DataFrame, since: dt.datetime, windows: ScreenWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Runs before ``since`` that read a day whose records have changed by pages landed since, with how many days."""
    past = runs.where(F.col("as_of") < F.lit(since.date()))
    days = run_days(past, windows).select(
        "as_of", F.col("day").alias("request_date"),
        F.when(F.col("kind") == "bars", pg.BARS_ENDPOINT).otherwise(pg.FINS_ENDPOINT).alias("endpoint"),
    ).distinct()
    per_date = days.join(changed_days(pages, since), ["endpoint", "request_date"]).groupBy("as_of").agg(
        F.count_if(F.col("endpoint") == pg.FINS_ENDPOINT).alias("filing_days"),
        F.count_if(F.col("endpoint") == pg.BARS_ENDPOINT).alias("bar_days"),
    )
    return past.select("run_id", "as_of").join(per_date, "as_of").select("run_id", "as_of", "filing_days", "bar_days")


def matches_from_pages(pages: DataFrame, runs: DataFrame, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Per run: its price day and the codes it matches in the accepted records of ``pages``.

    ``codes`` is null where a filing window or the price day is empty.  A
    run's codes are at most the listed companies, so they fit one row.
    """
    dates = runs.agg(F.min("as_of"), F.max("as_of")).first()
    span = date_span([d or dt.date(1970, 1, 1) for d in dates], windows)
    rs = RunSet(*landing.dated_records(pages, span, span), runs, windows)
    codes = matching_companies(rs).groupBy("run_id").agg(F.array_sort(F.collect_set("Code")).alias("codes"))
    found = F.when(F.col("ok"), F.coalesce("codes", F.array().cast("array<string>")))
    return rs.inputs().join(codes, "run_id", "left").select("run_id", "snapshot_date", found.alias("codes"))


def correct_past_runs(
    runs: DataFrame, pages: DataFrame, since: dt.datetime, out_dir: str, windows: ScreenWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Screen the runs affected by pages landed since again, with their matches before and after.

    Each affected run replaces its own partition of ``corrected_runs`` under
    ``out_dir``; the results stored for other runs stay as they are.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    again = runs.join(affected_runs(runs, pages, since, windows), "run_id", "left_semi").checkpoint()
    before = matches_from_pages(pages.where(F.col("fetched_at") < F.lit(since)), again, windows)
    after = matches_from_pages(pages, again, windows)
    corrected = again.select("run_id", "as_of")
    for when, found in (("before", before), ("after", after)):
        corrected = corrected.join(found.select(
            "run_id", F.col("snapshot_date").alias(f"snapshot_{when}"), F.col("codes").alias(f"codes_{when}")
        ), "run_id")
    corrected = corrected.select(
        "run_id", "as_of", "snapshot_before", "snapshot_after", "codes_before", "codes_after"
    ).checkpoint()
    write_results(corrected.repartition("run_id"), f"{out_dir}/corrected_runs", partition_by=["run_id"])
    return corrected
