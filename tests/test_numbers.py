"""The number rule and the division rules on small hand-made rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from garpscan.functions.numbers import growth_pct, parse_number, roe, safe_divide


def test_parse_number_accepts_only_the_rule(spark):
    cases = {
        " 1.5 ": 1.5, "Inf": math.inf, "INFINITY": math.inf, "-inf": -math.inf, "1e5": 1e5,
        "1.": 1.0, ".5": 0.5, "+1": 1.0, "1E+05": 1e5, "\t2\t": 2.0,
        "NaN": None, "1,000": None, "１２": None, "12円": None, "": None, "-": None,
        "0x1p3": None, "1d": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_number("s").alias("v")).collect()}
    assert got == cases


def test_parse_round_trips_decimal_text_of_doubles(spark):
    values = [0.1, 1 / 3, 12345.678, -2.5e-7, 1e300, 3.3]
    df = spark.createDataFrame([(repr(v),) for v in values], "s string")
    assert [r[0] for r in df.select(parse_number("s")).collect()] == values


def test_division_rules(spark):
    rows = [(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (None, 0.0), (1.0, None), (math.inf, math.inf), (6.0, 3.0)]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [r[0] for r in df.select(safe_divide("n", "d")).collect()]
    assert got == [math.inf, None, -math.inf, None, None, None, 2.0]


def test_growth_keeps_the_order_of_operations(spark):
    df = spark.createDataFrame([(110.0, 100.0), (3.3, 3.0), (-50.0, -100.0), (5.0, 0.0), (0.0, 0.0)],
                               "now double, prev double")
    got = [r[0] for r in df.select(growth_pct("now", "prev")).collect()]
    assert got[0] == 10.0
    assert got[1] == 9.999999999999993
    assert got[2] == 50.0
    assert got[3] == math.inf
    assert got[4] is None


def test_roe_divides_before_scaling(spark):
    df = spark.createDataFrame([(100.0, 800.0)], "e double, b double")
    assert df.select(roe("e", "b")).first()[0] == (100.0 / 800.0) * 100
    assert df.select(roe(F.lit(0.0), F.lit(0.0))).first()[0] is None
