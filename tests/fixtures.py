"""Small invented inputs: every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from garpscan import schemas

D = dt.date.fromisoformat

# (Code, DiscDate, seq, Sales, OP, EPS, BPS) -- invented filings around as_of 2024-09-10.
FILINGS = [
    ("A001", "2023-05-15", 1, "1000", "100", "80", "700"),
    ("A001", "2024-05-13", 2, "1200", "150", "100", "800"),
    ("A002", "2023-06-12", 3, "1000", "100", "40", "400"),
    ("A002", "2024-05-14", 4, "1100", "120", "50", "400"),
    ("A002", "2024-06-11", 5, "1500", "", "NaN", "500"),
    ("A003", "2023-05-15", 6, "100", "0", "1", "400"),
    ("A003", "2024-05-20", 7, "110", "5", "100", "500"),
    ("A004", "2023-05-15", 8, "1000", "-100", "-", "400"),
    ("A004", "2024-05-20", 9, "1250", "-50", "100", "500"),
    ("A005", "2023-05-15", 10, "1000", "0", "80", "400"),
    ("A005", "2024-05-20", 11, "1200", "0", "100", "500"),
    ("A006", "2023-06-13", 12, "1000", "100", "80", "400"),
    ("A006", "2024-05-20", 13, "1200", "150", "100", "500"),
    ("A007", "2023-05-15", 14, "1000", "100", "80", "400"),
    ("A007", "2024-05-20", 15, "1200", "150", "-100", "-500"),
    ("A008", "2023-05-15", 16, "1000", "100", "80", "400"),
    ("A008", "2024-05-20", 17, "1200", "150", "100", "500"),
    ("A009", "2023-05-15", 18, "1000", "100", "80", "400"),
    ("A009", "2024-05-10", 19, "1200", "150", "100", "500"),
    ("A009", "2024-05-18", 20, "1200", "150", "100", "500"),
    ("A009", "2024-06-12", 21, "1200", "150", "100", "500"),
    ("A010", "2023-05-15", 22, "3", "100", "80", "400"),
    ("A010", "2024-05-20", 23, "3.3", "150", "100", "500"),
    ("A011", "2023-05-15", 24, "1000", "100", "80", "400"),
    ("A011", "2024-05-20", 25, "1200", "150", "100", "500"),
    ("A011", "2024-05-20", 26, "1200", "150", "0", "500"),
    (None, "2024-05-20", 27, "1200", "150", "100", "500"),
]

# (Code, Date, C) -- invented closes; nothing on 2024-06-12, so 2024-06-11 is the snapshot.
BARS = [
    ("A001", "2024-06-11", "1500"), ("A001", "2024-06-13", "9999"), ("A002", "2024-06-11", "1000"),
    ("A003", "2024-06-11", "1500"), ("A004", "2024-06-11", "1224.5"), ("A005", "2024-06-11", "1000"),
    ("A006", "2024-06-11", "1000"), ("A007", "2024-06-11", "1000"), ("A008", "2024-06-10", "1000"),
    ("A009", "2024-06-11", "1000"), ("A010", "2024-06-11", "1000"), ("A011", "2024-06-11", "1000"),
]

# (Code, NameEnglish, CoName) -- invented names; NameEnglish is a decoy column.
MASTER = [
    ("A001", "Alpha Trading", "アルファ商事"),
    ("A002", "Beta Tech", "ベータテック"),
    ("A004", "Delta Works", "デルタ工業"),
]

AS_OF = D("2024-09-10")

EXPECTED = [
    ("A001", "アルファ商事", 1500.0, 15.0, 1.875, 12.5, 20.0, 50.0),
    ("A002", "ベータテック", 1000.0, 20.0, 2.0, 10.0, 50.0, 20.0),
    ("A003", None, 1500.0, 15.0, 3.0, 20.0, 10.0, float("inf")),
    ("A004", "デルタ工業", 1224.5, 12.245, 2.449, 20.0, 25.0, 50.0),
]

EXPECTED_DIGEST = (
    "【割安成長株スクリーニング】4銘柄\n"
    "\n"
    "A001 アルファ商事 ¥1,500\n"
    "  PER:15.0 PBR:1.88 ROE:12.5% 売上成長:20.0% 営業利益成長:50.0%\n"
    "A002 ベータテック ¥1,000\n"
    "  PER:20.0 PBR:2.00 ROE:10.0% 売上成長:50.0% 営業利益成長:20.0%\n"
    "A003  ¥1,500\n"
    "  PER:15.0 PBR:3.00 ROE:20.0% 売上成長:10.0% 営業利益成長:inf%\n"
    "A004 デルタ工業 ¥1,224\n"
    "  PER:12.2 PBR:2.45 ROE:20.0% 売上成長:25.0% 営業利益成長:50.0%"
)


def fin_df(spark, rows=FILINGS):
    full = []
    for code, d, seq, sales, op, eps, bps in rows:
        rec = {f: None for f in schemas.FIN_SUMMARY.fieldNames()}
        rec.update(Code=code, DiscDate=D(d), seq=seq, Sales=sales, OP=op, EPS=eps, BPS=bps,
                   DiscNo=str(seq), DocType="FYResults_Consolidated_JP", CurPerType="FY", CurPerEn="2024-03-31")
        full.append(tuple(rec[f] for f in schemas.FIN_SUMMARY.fieldNames()))
    return spark.createDataFrame(full, schemas.FIN_SUMMARY)


def bars_df(spark, rows=BARS):
    fetched = dt.datetime(2024, 6, 20, 1, 0)
    full = []
    for code, d, c in rows:
        rec = {f: None for f in schemas.DAILY_BARS.fieldNames()}
        rec.update(Code=code, Date=D(d), C=c, fetched_at=fetched)
        full.append(tuple(rec[f] for f in schemas.DAILY_BARS.fieldNames()))
    return spark.createDataFrame(full, schemas.DAILY_BARS)


def master_df(spark, rows=MASTER):
    full = []
    for code, en, name in rows:
        rec = {f: None for f in schemas.LISTED_INFO.fieldNames()}
        rec.update(Code=code, NameEnglish=en, CoName=name, ListingDate=D("2000-01-01"),
                   SectorCode="0050", MarketCode="A1", SectorName="商社")
        full.append(tuple(rec[f] for f in schemas.LISTED_INFO.fieldNames()))
    return spark.createDataFrame(full, schemas.LISTED_INFO)
