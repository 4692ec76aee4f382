"""One document per company: names, filings, last price and past matches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.functions.dates import is_weekday
from garpscan.functions.numbers import parse_number
from garpscan.operators.snapshot import latest_close

MEASURES = ("Sales", "OP", "NP", "EPS", "BPS", "FSales", "FOP")


def company_dossiers(
    fin: DataFrame, bars: DataFrame, master: DataFrame, matches: DataFrame, default_runs: DataFrame
) -> DataFrame:
    """Per company of any input: everything a reader of a digest may look up by its code.

    A company's filings and matches fit one row: they grow with the years it is
    listed, not with the market.
    """
    names = master.groupBy("Code").agg(F.array_sort(F.collect_set("CoName")).alias("names"))
    filing = F.struct(
        "seq", "DiscDate", "DocType", "CurPerType", "CurPerEn", *[parse_number(m).alias(m) for m in MEASURES]
    )
    # Repeated deliveries go before anything is collected.
    once = fin.where(F.col("Code").isNotNull()).dropDuplicates(["seq"])
    in_order = F.struct(F.col("DiscDate").isNull().alias("undated"), "DiscDate", "seq", filing.alias("filing"))
    filings = once.groupBy("Code").agg(
        F.transform(F.array_sort(F.collect_list(in_order)), lambda x: x["filing"]).alias("filings")
    )
    closes = latest_close(bars.where(is_weekday("Date")))
    priced = F.when(F.col("Price").isNotNull(), F.col("Date"))
    last = closes.groupBy("Code").agg(F.max(priced).alias("last_date"), F.max_by("Price", priced).alias("last_price"))
    held = matches.select("run_id", "Code").distinct().join(default_runs.select("run_id", "as_of"), "run_id")
    matched = held.groupBy("Code").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("as_of", "run_id"))), lambda x: F.struct(x["run_id"], x["as_of"])
    ).alias("matches"))
    rows = reduce(lambda a, b: a.join(b, "Code", "full"), [names, filings, last, matched]).where(F.col("Code").isNotNull())

    def listed(column: str) -> F.Column:
        kind = rows.schema[column].dataType
        return F.coalesce(column, F.array().cast(kind)).alias(column)

    return rows.select("Code", listed("names"), listed("filings"), "last_date", "last_price", listed("matches"))
