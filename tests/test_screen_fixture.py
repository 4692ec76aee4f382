"""The screen end to end on a hand-made fixture with one case per tricky rule."""

from __future__ import annotations

import math

import pytest

from garpscan.operators.errors import EmptyInputError
from garpscan.plans.report import digest
from garpscan.plans.screen import company_metrics, screen
from tests import fixtures as fx


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and (math.isinf(a) or math.isinf(b)):
        return a == b
    if isinstance(a, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def _rows_equal(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)


def test_screen_matches_the_fixture(spark):
    out = screen(fx.fin_df(spark), fx.bars_df(spark), fx.master_df(spark), fx.AS_OF)
    _rows_equal([tuple(r) for r in out.collect()], fx.EXPECTED)


def test_digest_is_byte_exact(spark):
    out = screen(fx.fin_df(spark), fx.bars_df(spark), fx.master_df(spark), fx.AS_OF)
    row = digest(out).first()
    assert row["n_matches"] == 4
    assert row["body"] == fx.EXPECTED_DIGEST


def test_partition_count_does_not_change_the_result(spark):
    fin = fx.fin_df(spark).repartition(7)
    bars = fx.bars_df(spark).repartition(3)
    out = screen(fin, bars, fx.master_df(spark), fx.AS_OF)
    _rows_equal([tuple(r) for r in out.collect()], fx.EXPECTED)


def test_metrics_law_screen_is_metrics_passing_limits(spark):
    m = company_metrics(fx.fin_df(spark), fx.bars_df(spark), fx.AS_OF)
    codes = {r["Code"] for r in m.collect()}
    assert None not in codes
    assert {"A001", "A002", "A003", "A004", "A011"} <= codes
    a011 = m.where("Code = 'A011'").first()
    assert a011["PER"] == math.inf  # the higher seq wins the tie and has zero EPS


@pytest.mark.parametrize("which", ["now", "prev", "bars"])
def test_empty_inputs_raise_naming_the_input(spark, which):
    fin_rows = fx.FILINGS
    if which == "now":
        fin_rows = [r for r in fx.FILINGS if not r[1].startswith("2024")]
    if which == "prev":
        fin_rows = [r for r in fx.FILINGS if not r[1].startswith("2023")]
    bars_rows = [] if which == "bars" else fx.BARS
    with pytest.raises(EmptyInputError) as err:
        screen(fx.fin_df(spark, fin_rows), fx.bars_df(spark, bars_rows), fx.master_df(spark), fx.AS_OF)
    assert {"now": "current", "prev": "prior", "bars": "snapshot"}[which] in str(err.value)


def test_empty_master_gives_blank_names(spark):
    out = screen(fx.fin_df(spark), fx.bars_df(spark), fx.master_df(spark, []), fx.AS_OF)
    assert [(r["Code"], r["CompanyName"]) for r in out.collect()] == [
        ("A001", ""), ("A002", ""), ("A003", ""), ("A004", "")]


def test_master_without_a_name_column_gives_blank_names(spark):
    master = fx.master_df(spark).select("Code", "NameEnglish")
    out = screen(fx.fin_df(spark), fx.bars_df(spark), master, fx.AS_OF)
    assert {r["CompanyName"] for r in out.collect()} == {""}


def test_duplicate_master_rows_multiply_results(spark):
    master = fx.master_df(spark, fx.MASTER + [("A001", "Alpha Renamed", "アルファ新商事")])
    out = screen(fx.fin_df(spark), fx.bars_df(spark), master, fx.AS_OF)
    assert [r["Code"] for r in out.collect()].count("A001") == 2


def test_blank_bar_on_the_newest_day_wins_and_nothing_matches(spark):
    bars = fx.bars_df(spark, fx.BARS + [("A001", "2024-06-12", "")])
    out = screen(fx.fin_df(spark), bars, fx.master_df(spark), fx.AS_OF)
    assert out.count() == 0
    assert digest(out).first()["body"] == "本日の該当銘柄なし"


def test_tighter_limits_never_add_matches(spark):
    from garpscan.config import Criteria

    fin, bars, master = fx.fin_df(spark), fx.bars_df(spark), fx.master_df(spark)
    loose = screen(fin, bars, master, fx.AS_OF, Criteria(25, 4, 5, 5, 5)).count()
    default = screen(fin, bars, master, fx.AS_OF).count()
    tight = screen(fin, bars, master, fx.AS_OF, Criteria(15, 2, 12, 20, 20)).count()
    assert loose >= default >= tight


def test_snapshot_misses_and_failures_explain_the_fixture(spark):
    from garpscan.plans.analytics import screen_failures, snapshot_misses

    fin, bars = fx.fin_df(spark), fx.bars_df(spark)
    metrics = company_metrics(fin, bars, fx.AS_OF)
    misses = {r["Code"]: r for r in snapshot_misses(metrics, bars, fx.AS_OF, fx.D("2024-06-11")).collect()}
    # A008 traded on 2024-06-10 but has no bar on the market-wide day.
    assert misses["A008"]["last_bar"] == fx.D("2024-06-10")
    assert misses["A008"]["snapshot_date"] == fx.D("2024-06-11")
    failed = {r["Code"]: (r["failed"], r["passes"]) for r in screen_failures(metrics).collect()}
    assert failed["A001"] == ([], True)
    assert failed["A008"][0][0] == "price"
    assert "prior" in failed["A006"][0]
    assert failed["A010"][0] == ["sales_growth"]
