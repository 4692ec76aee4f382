"""Tables turned into landed pages and landed back screen the same as the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from garpscan import schemas
from garpscan.plans import landing
from garpscan.plans.screen import screen
from tests import fixtures as fx
from tests.compare import rows_equal

FETCHED = dt.datetime(2024, 9, 1, 1, 0)


def _pages(df, endpoint, day_col, fields, order, first_id):
    """One single-page fetch per day whose body lists that day's rows in ``order``."""
    recs = df.select(
        F.col(day_col).alias("request_date") if day_col else F.lit(None).cast("date").alias("request_date"),
        F.struct(*[F.col(o) for o in order], F.struct(*[F.col(f).cast("string").alias(f) for f in fields]).alias("r"))
        .alias("x"),
    )
    per_day = recs.groupBy("request_date").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    body = F.to_json(F.struct(F.transform("xs", lambda x: x["r"]).alias("data"), F.lit("").alias("pagination_key")))
    return per_day.select(
        (F.lit(first_id) + F.dense_rank().over(Window.orderBy("request_date"))).cast("long").alias("response_id"),
        F.lit(endpoint).alias("endpoint"), "request_date", F.lit(1).alias("attempt"), F.lit(1).alias("page_no"),
        F.lit(200).alias("status"), body.alias("body"), F.lit(FETCHED).alias("fetched_at"),
    )


def test_landed_round_trip_screens_the_same(spark):
    fin, bars, master = fx.fin_df(spark), fx.bars_df(spark), fx.master_df(spark)
    fields = list(schemas.DISCLOSURE_RECORD_FIELDS)
    pages = (
        _pages(fin.where("DiscDate IS NOT NULL"), "/fins/summary", "DiscDate", fields, ["seq"], 0)
        .unionByName(_pages(bars, "/equities/bars/daily", "Date", list(schemas.BAR_RECORD_FIELDS), ["Code"], 1000))
        .unionByName(_pages(master, "/listed/info", None, list(schemas.MASTER_RECORD_FIELDS), ["Code"], 2000))
    )
    fins_l, bars_l, master_l = landing.landed_inputs(pages, fx.AS_OF)
    landed = screen(fins_l, bars_l, master_l, fx.AS_OF, name_col="CoName")
    flat = screen(fin, bars, master, fx.AS_OF)
    ok, msg = rows_equal([tuple(r) for r in landed.collect()], [tuple(r) for r in flat.collect()])
    assert ok, msg
    assert landed.count() == len(fx.EXPECTED)
