"""The company master as it was at any moment, from all its landed fetches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.operators.checks import require_rows
from garpscan.session import ensure_checkpoint_dir
from garpscan.sources import pages as pg


def fetched_masters(pages: DataFrame) -> DataFrame:
    """Records of every complete master fetch of one landing table, with the moment ``landed`` of its last page."""
    ep = pages.where(F.col("endpoint") == pg.MASTER_ENDPOINT)
    complete = pg.judge_fetches(ep).where("complete").select("attempt", F.col("ready_at").alias("landed"))
    # One row per fetch of the whole master: their number grows with time, not with the market.
    complete = F.broadcast(complete)
    records = pg.with_fields(pg.unpack_records(ep.join(complete.select("attempt"), "attempt", "left_semi")),
                             schemas.MASTER_RECORD_FIELDS)
    fields = [
        (pg.iso_date(pg.record_field(f)) if f == "ListingDate" else pg.record_field(f)).alias(f)
        for f in schemas.MASTER_RECORD_FIELDS
    ]
    # A fetch without records still ends the validity of all earlier ones.
    return complete.join(records.select("attempt", F.lit(True).alias("held"), *fields), "attempt", "left").drop("attempt")


def master_history(landings: Sequence[DataFrame]) -> DataFrame:
    """One row per distinct record and unbroken series of complete fetches that hold it.

    ``valid_from`` is the landing of the first of them, ``valid_to`` that of the
    next complete fetch after the series (null if there is none).  Attempts are
    numbered per landing table.  Fails when no fetch is complete: an empty
    history would pass for a market without companies.
    """
    ensure_checkpoint_dir(landings[0].sparkSession)
    fields = list(schemas.MASTER_RECORD_FIELDS)
    rows = reduce(DataFrame.unionByName, map(fetched_masters, landings)).distinct().checkpoint()
    require_rows(rows, "company master", "no complete /listed/info fetch")
    in_time = Window.orderBy("landed")
    moments = rows.select("landed").distinct().select(
        "landed", F.row_number().over(in_time).alias("n"), F.lead("landed").over(in_time).alias("next")
    )
    # Within a series of fetches that hold a record, its rank among them keeps up with their numbers.
    rank = F.row_number().over(Window.partitionBy(*fields).orderBy("n"))
    series = rows.where("held").join(F.broadcast(moments), "landed").withColumn("series", F.col("n") - rank)
    return series.groupBy(*fields, "series").agg(
        F.min("landed").alias("valid_from"), F.max_by("next", "n").alias("valid_to")
    ).drop("series")
