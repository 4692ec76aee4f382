"""Page chains: which fetches are complete and which records are unpacked.

The bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from garpscan import schemas
from garpscan.plans.landing import bar_records, complete_chains, disclosure_records
from garpscan.sources.pages import unpack_pages

D = dt.date.fromisoformat
PAGES = [
    ("2024-05-13", 1, 1, 200, '{"data":[{"Code":"P1"}],"pagination_key":"k"}'),
    ("2024-05-13", 1, 2, 200, '{"data":[{"Code":"P2"}],"pagination_key":""}'),
    ("2024-05-14", 1, 1, 200, '{"note":"[x]","z":[{"Code":"P3"}],"a":[{"Code":"X1"}]}'),
    ("2024-05-15", 1, 1, 200, '{"data":[{"Code":"X2"}],"pagination_key":"k"}'),
    ("2024-05-15", 1, 2, 429, '{"message":"limit"}'),
    ("2024-05-16", 1, 1, 200, '{"data":[{"Code":"P4"}],"pagination_key":"k"}'),
    ("2024-05-16", 1, 2, 200, '{"message":"end","pagination_key":"k2"}'),
    ("2024-05-17", 1, 1, 200, '{"data":[]}'),
    ("2024-05-20", 1, 1, 200, '{"data":[{"Code"'),
    ("2024-05-21", 1, 1, 200, '{"data":[{"Code":"X3"}],"pagination_key":"k"}'),
    ("2024-05-22", 1, 2, 200, '{"data":[{"Code":"X4"}]}'),
    ("2024-05-23", 1, 1, 200, '{"data":[{"Code":"X5"}]}'),
    ("2024-05-23", 2, 1, 200, '{"data":[{"Code":"P5", "EPS": 12.5}]}'),
]


def pages_df(spark):
    ts = dt.datetime(2024, 8, 20, 1, 0)
    rows = [(i, "/fins/summary", D(d), a, p, s, b, ts) for i, (d, a, p, s, b) in enumerate(PAGES)]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def test_chain_verdicts(spark):
    v = {(str(r["request_date"]), r["attempt"]): (r["complete"], r["reason"], r["accepted"])
         for r in complete_chains(pages_df(spark)).collect()}
    assert v[("2024-05-13", 1)] == (True, None, True)
    assert v[("2024-05-14", 1)] == (True, None, True)
    assert v[("2024-05-15", 1)] == (False, "http_error", False)
    assert v[("2024-05-16", 1)] == (True, None, True)
    assert v[("2024-05-17", 1)] == (True, None, True)
    assert v[("2024-05-20", 1)] == (False, "bad_json", False)
    assert v[("2024-05-21", 1)] == (False, "unfinished", False)
    assert v[("2024-05-22", 1)] == (False, "page_gap", False)
    assert v[("2024-05-23", 1)] == (True, None, False)
    assert v[("2024-05-23", 2)] == (True, None, True)


def test_accepted_records_take_the_first_list_in_document_order(spark):
    codes = sorted(r["Code"] for r in disclosure_records(pages_df(spark)).collect())
    assert codes == ["P1", "P2", "P3", "P4", "P5"]


def test_json_numbers_keep_their_text(spark):
    row = disclosure_records(pages_df(spark)).where("Code = 'P5'").first()
    assert row["EPS"] == "12.5"


def test_numbers_are_landed_as_written_in_both_feeds(spark):
    written = ["1.50", "12345678.5", "1e3", "-0.10", "100000000000000000000", "7"]
    record = ",".join(f'"{name}":{x}' for name, x in zip(("O", "H", "L", "C", "Vo", "AdjC"), written, strict=True))
    told = '"Code":"a\\"1.50, 2-3","note":[1.50,{"x":2.0}],"UL":null,"LL":true'
    body = f'{{"n": 1.0, "data": [{{{record},{told}}}], "pagination_key": ""}}'
    filing = '{"data":[{"Code":"F","Sales":12345678.50,"OP":-1E+2,"EPS":"1.50"}]}'
    ts = dt.datetime(2024, 8, 20, 1, 0)
    rows = [(1, "/equities/bars/daily", D("2024-08-19"), 1, 1, 200, body, ts),
            (2, "/fins/summary", D("2024-08-19"), 1, 1, 200, filing, ts)]
    pages = spark.createDataFrame(rows, schemas.API_RESPONSES)
    bar = bar_records(pages).first()
    assert [bar[c] for c in ("O", "H", "L", "C", "Vo", "AdjC")] == written
    assert (bar["Code"], bar["UL"], bar["LL"]) == ('a"1.50, 2-3', None, "true")
    disclosure = disclosure_records(pages).first()
    assert [disclosure[c] for c in ("Sales", "OP", "EPS")] == ["12345678.50", "-1E+2", "1.50"]
    unpacked = unpack_pages(pages).where("response_id = 1").first()["record"]
    assert unpacked == f"{{{record},{told}}}"


def test_unpack_ignores_outcome_and_round_trips_records(spark):
    out = unpack_pages(pages_df(spark)).collect()
    got = sorted(json.loads(r["record"])["Code"] for r in out)
    assert got == ["P1", "P2", "P3", "P4", "P5", "X2", "X3", "X4", "X5"]
    p3 = [r for r in out if json.loads(r["record"])["Code"] == "P3"][0]
    assert p3["pos"] == 0
