"""What following the screen's digests would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garpscan.functions.dates import is_weekday
from garpscan.functions.numbers import is_finite
from garpscan.operators.snapshot import latest_close


def screen_portfolio(matches: DataFrame, ordered_runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Per run: its holdings, the return since the run before, and the value built up, against the market.

    Each run's matches are held in equal parts until the next run.  A price is
    the latest positive close up to a run's date, so between two runs only
    companies with a new close change in price: each company's closes are
    reduced to one per run interval, and its previous one is a lag away.  No
    table of all companies at all runs is needed.
    """
    closes = latest_close(bars.where(is_weekday("Date")))
    span = closes.agg(F.min("Date").alias("first"), F.max("Date").alias("last")).first()
    in_order = Window.orderBy("idx")
    runs = ordered_runs.where(F.col("as_of") <= F.lit(span["last"])).select("run_id", "as_of", "idx")
    # Every calendar day up to the last run belongs to the first run on or after it.
    since = F.coalesce(F.date_add(F.lag("as_of").over(in_order), 1), F.least(F.lit(span["first"]), "as_of"))
    days = F.broadcast(
        runs.withColumn("since", since).where(F.col("since") <= F.col("as_of")).select(
            "idx", F.explode(F.sequence("since", "as_of")).alias("Date")
        )
    )
    usable = closes.where(is_finite("Price") & (F.col("Price") > 0))
    at_run = usable.join(days, "Date").groupBy("Code", "idx").agg(F.max_by("Price", "Date").alias("Price"))
    before = F.lag("Price").over(Window.partitionBy("Code").orderBy("idx"))
    changes = at_run.select("Code", "idx", (F.col("Price") / before - 1).alias("change")).where("change IS NOT NULL")

    def mean_change(held: DataFrame, name: str) -> DataFrame:
        """The mean price change of what each run holds until the next one, under the next one's number."""
        until = held.select("Code", (F.col("idx") + 1).alias("idx"))
        return until.join(changes, ["Code", "idx"], "left").groupBy("idx").agg(
            F.avg(F.coalesce("change", F.lit(0.0))).alias(name)
        )

    holdings = matches.select("run_id", "Code").distinct().join(runs.select("run_id", "idx"), "run_id")
    # The market at a run is every company with a bar on the newest market day up to it.
    market_days = closes.select("Date").distinct()
    newest = runs.join(F.broadcast(market_days), F.col("Date") <= F.col("as_of")).groupBy("idx").agg(
        F.max("Date").alias("Date")
    )
    market = closes.select("Code", "Date").join(F.broadcast(newest), "Date")
    counts = holdings.groupBy("idx").agg(F.count("*").alias("holdings"))
    table = runs.join(counts, "idx", "left").join(mean_change(holdings, "ret"), "idx", "left").join(
        mean_change(market, "market_ret"), "idx", "left"
    )

    def since_the_last(name: str) -> F.Column:
        return F.when(F.lag("idx").over(in_order).isNotNull(), F.coalesce(name, F.lit(0.0)))

    table = table.withColumns({name: since_the_last(name) for name in ("ret", "market_ret")})

    def value(name: str) -> F.Column:
        growth = 1 + F.coalesce(name, F.lit(0.0))
        return F.product(growth).over(in_order.rowsBetween(Window.unboundedPreceding, 0))

    return table.select(
        "run_id", "as_of", F.coalesce("holdings", F.lit(0)).cast("long").alias("holdings"), "ret", "market_ret",
        value("ret").alias("value"), value("market_ret").alias("market_value"),
    )
