"""Feed audits and curated tables over the raw filings, bars and master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.functions.dates import is_weekday, month_start
from garpscan.functions.numbers import NUMBER_PATTERN, parse_number
from garpscan.operators.ordered import previous_row, running_max_before

MEASURES = list(schemas.FIN_MEASURES)


def _blank(c: Column) -> Column:
    return c.rlike(r"^\s*$")


def _nan(c: Column) -> Column:
    return F.lower(c) == "nan"


def quarantine_unparsable_measures(fin: DataFrame) -> DataFrame:
    """One row per filing and measure whose text is present but not a number.

    '' and null are missing rather than bad; 'NaN' is bad.  Repeated input rows
    stay repeated.
    """
    long = fin.select("seq", "Code", "DiscDate", *MEASURES).unpivot(
        ["seq", "Code", "DiscDate"], MEASURES, "measure", "raw"
    )
    raw = F.col("raw")
    return long.where(raw.isNotNull() & (raw != "") & ~raw.rlike(NUMBER_PATTERN)).select(
        "seq", "Code", "DiscDate", "measure", "raw"
    )


def measure_quality_report(fin: DataFrame) -> DataFrame:
    """Per measure: rows, nulls, blanks, 'NaN', parsed and other values.

    One pass with partial aggregation: every counter is computed in a single
    global aggregate, then the one summary row is turned into one row per
    measure.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        c = F.col(m)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{m}__nulls"),
            F.count(F.when(_blank(c), 1)).alias(f"{m}__blanks"),
            F.count(F.when(_nan(c), 1)).alias(f"{m}__nan"),
            F.count(F.when(c.rlike(NUMBER_PATTERN), 1)).alias(f"{m}__parsed"),
        ]
    wide = fin.select(*MEASURES).agg(*aggs)
    per = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}__nulls").alias("nulls"),
            F.col(f"{m}__blanks").alias("blanks"),
            F.col(f"{m}__nan").alias("nan"),
            F.col(f"{m}__parsed").alias("parsed"),
        )
        for m in MEASURES
    ])).alias("m")
    out = wide.select("rows", per).select("m.measure", "rows", "m.nulls", "m.blanks", "m.nan", "m.parsed")
    other = F.col("rows") - F.col("nulls") - F.col("blanks") - F.col("nan") - F.col("parsed")
    return out.select(
        "measure", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "nan", "parsed")],
        other.cast("bigint").alias("other"),
    )


def orphan_codes(fin: DataFrame, bars: DataFrame, master: DataFrame) -> DataFrame:
    """Codes missing from at least one of filings, bars and master, with row counts."""
    f = fin.where(F.col("Code").isNotNull()).groupBy("Code").agg(F.count(F.lit(1)).alias("filings"))
    b = bars.where(F.col("Code").isNotNull()).groupBy("Code").agg(F.count(F.lit(1)).alias("bars"))
    m = master.where(F.col("Code").isNotNull()).select("Code").distinct().withColumn("_m", F.lit(True))
    allc = f.join(b, "Code", "full_outer").join(m, "Code", "full_outer")
    out = allc.select(
        "Code",
        F.col("filings").isNotNull().alias("in_filings"),
        F.col("bars").isNotNull().alias("in_bars"),
        F.col("_m").isNotNull().alias("in_master"),
        F.coalesce("filings", F.lit(0)).cast("bigint").alias("filings"),
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
    )
    return out.where(~(F.col("in_filings") & F.col("in_bars") & F.col("in_master")))


def master_duplicates(master: DataFrame) -> DataFrame:
    """Codes with two or more master rows, their count and distinct names."""
    return (
        master.groupBy("Code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("CoName")).alias("names"))
        .where(F.col("n_rows") >= 2)
    )


def curate_daily_bars(bars: DataFrame) -> DataFrame:
    """One typed bar per (Code, Date): the latest delivery wins.

    Prices are parsed before the reduction so that every aggregation buffer
    is a double and Spark keeps a hash aggregate with a map-side step; a day
    delivered many times (a stale feed) collapses inside each input partition.
    """
    prices = [parse_number(c).alias(c) for c in schemas.BAR_PRICES]
    typed = bars.select("Code", "Date", "fetched_at", *prices)
    return typed.groupBy("Code", "Date").agg(
        *[F.max_by(c, "fetched_at").alias(c) for c in schemas.BAR_PRICES],
        F.max("fetched_at").alias("fetched_at"),
    ).select("Code", "Date", *schemas.BAR_PRICES, "fetched_at")


def curate_fin_summary(fin: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed filings (one row per seq, null codes excluded) and the null-code quarantine."""
    distinct = fin.dropDuplicates(["seq"])
    typed = distinct.where(F.col("Code").isNotNull()).select(
        "seq", "Code", "DiscDate", "DiscNo", "DocType", "CurPerType",
        *[parse_number(m).alias(m) for m in MEASURES],
    )
    quarantine = distinct.where(F.col("Code").isNull())
    return typed, quarantine


def duplicate_deliveries(bars: DataFrame) -> DataFrame:
    """(Code, Date) bars delivered in more than one row, and whether their closes conflict.

    Deliveries and closes are counted apart: distinct counts side by side
    would hold every bar three times in a task's memory.
    """
    rows = F.sum("n").alias("rows")
    deliveries = bars.groupBy("Code", "Date", "fetched_at").agg(F.count(F.lit(1)).alias("n")).groupBy("Code", "Date").agg(
        rows, F.count(F.lit(1)).alias("deliveries"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
    ).where("rows > 1")
    closes = bars.groupBy("Code", "Date", "C").agg(F.count(F.lit(1)).alias("n")).groupBy("Code", "Date").agg(
        rows, F.count(F.lit(1)).alias("closes")
    ).where("rows > 1").select(F.col("Code").alias("_code"), F.col("Date").alias("_date"), "closes")
    same = F.col("Code").eqNullSafe(F.col("_code")) & F.col("Date").eqNullSafe(F.col("_date"))
    return deliveries.join(closes, same).select(
        "Code", "Date", "rows", "deliveries", "closes", (F.col("closes") > 1).alias("conflicting"),
        "first_fetch", "last_fetch",
    )


def _utc_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")


def stale_deliveries(bars: DataFrame) -> DataFrame:
    """Re-deliveries of a trading day at least a day after its first delivery, at scale.

    A delivery is the rows sharing ``fetched_at``.  Single late corrections
    (under half the first delivery's rows) are not stale.
    """
    per = bars.groupBy("Date", "fetched_at").agg(F.count(F.lit(1)).alias("rows"))
    first = per.groupBy("Date").agg(
        F.min_by(F.struct("fetched_at", "rows"), "fetched_at").alias("first")
    )
    j = per.join(first, "Date")
    lag = _utc_day(F.col("fetched_at")) - _utc_day(F.col("first.fetched_at"))
    return j.where(
        (F.col("fetched_at") != F.col("first.fetched_at"))
        & (lag >= 1)
        & (F.col("rows") * 2 >= F.col("first.rows"))
    ).select("Date", "fetched_at", "rows", lag.cast("int").alias("lag_days"))


def seq_buckets(df: DataFrame, col: str = "seq", buckets: int = 64) -> Column:
    """Equal-width buckets of a long column, from one small min/max aggregate."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return F.lit(0)
    width = max((hi - lo) // buckets + 1, 1)
    return F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("long")


def late_filings(fin: DataFrame) -> DataFrame:
    """Filings that arrived after a later-dated filing of the same company.

    ``newer_date`` is the latest DiscDate among the company's filings with a
    smaller seq.  The running maximum is bucketed by seq, so a company with a
    huge share of the filings is spread over many tasks.
    """
    rows = (
        fin.where(F.col("Code").isNotNull() & F.col("DiscDate").isNotNull())
        .select("seq", "Code", "DiscDate")
        .dropDuplicates(["seq"])
    )
    with_max = running_max_before(rows, ["Code"], "seq", seq_buckets(rows), "DiscDate", "newer_date")
    return with_max.where(F.col("newer_date") > F.col("DiscDate")).select(
        "seq", "Code", "DiscDate", "newer_date"
    )


def weekend_rows(fin: DataFrame, bars: DataFrame) -> DataFrame:
    """Filing and bar rows dated on Saturdays or Sundays, per source and day."""
    def per_day(df: DataFrame, source: str, day: str) -> DataFrame:
        return (
            df.where(F.col(day).isNotNull() & ~is_weekday(day))
            .groupBy(F.col(day).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Code").alias("codes"))
            .select(F.lit(source).alias("source"), "day", "rows", F.col("codes").cast("bigint"))
        )

    return per_day(fin, "fin_summary", "DiscDate").unionByName(per_day(bars, "daily_bars", "Date"))


def filing_calendar(fin: DataFrame) -> DataFrame:
    """Filings and filing companies per disclosure day and document type."""
    rows = fin.where(F.col("DiscDate").isNotNull()).dropDuplicates(["seq"])
    return rows.groupBy("DiscDate", "DocType").agg(
        F.count_distinct("seq").cast("bigint").alias("filings"),
        F.count_distinct("Code").cast("bigint").alias("companies"),
    ).withColumn("weekday", (F.weekday("DiscDate") + 1).cast("int"))


def price_coverage(bars: DataFrame) -> DataFrame:
    """Per trading day: companies, companies with a usable close, blank closes, deliveries."""
    latest = bars.groupBy("Date", "Code").agg(F.max_by("C", "fetched_at").alias("C"))
    per_day = latest.groupBy("Date").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count(F.when(F.col("C").rlike(NUMBER_PATTERN), 1)).alias("priced"),
        F.count(F.when(F.col("C").isNull() | (F.col("C") == ""), 1)).alias("blank"),
    )
    deliveries = bars.groupBy("Date").agg(F.count_distinct("fetched_at").alias("deliveries"))
    return per_day.join(deliveries, "Date").select(
        "Date", *[F.col(c).cast("bigint").alias(c) for c in ("codes", "priced", "blank", "deliveries")]
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns per company over market days (weekdays with any bar).

    The previous close is found per company through month buckets, so the
    hottest company is not funnelled into a single task.
    """
    closes = (
        bars.where(is_weekday("Date"))
        .select("Code", "Date", "fetched_at", parse_number("C").alias("close"))
        .groupBy("Code", "Date")
        .agg(F.max_by("close", "fetched_at").alias("close"))
    )
    with_prev = previous_row(closes, ["Code"], "Date", month_start("Date"), ["close"])
    ret = F.when(
        F.col("close").isNotNull() & F.col("prev_close").isNotNull() & (F.col("prev_close") != 0),
        F.col("close") / F.col("prev_close") - 1,
    )
    return with_prev.select(
        "Code", "Date", "close", F.col("prev_Date").alias("prev_date"), "prev_close", ret.alias("ret")
    )


def top_filing_days(fin: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest disclosure days by row count (repeats included).

    Days are bounded by the calendar, so the exact per-day count is a small
    aggregate; the top-k limit is the report itself.
    """
    return (
        fin.where(F.col("DiscDate").isNotNull())
        .groupBy("DiscDate").agg(F.count(F.lit(1)).alias("filings"))
        .orderBy(F.col("filings").desc(), F.col("DiscDate"))
        .limit(k)
    )


def distinct_filers(fin: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct filing companies per month (HyperLogLog++, relative error ``rsd``)."""
    return (
        fin.where(F.col("Code").isNotNull() & F.col("DiscDate").isNotNull())
        .groupBy(month_start("DiscDate").alias("month"))
        .agg(F.approx_count_distinct("Code", rsd).cast("bigint").alias("filers"))
    )
