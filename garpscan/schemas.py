"""Declared schemas of the inputs and of the tables the library writes.

Measures are read as text, exactly as the data provider delivers them, and are
parsed by ``garpscan.functions.numbers.parse_number``.  Declaring the schemas
keeps column order stable (the master's name column is found by position) and
keeps the schema on empty inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
L = T.LongType()
I = T.IntegerType()
DBL = T.DoubleType()
TS = T.TimestampType()
B = T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Every measure column of a financial summary, in delivered order.
FIN_MEASURES = (
    "Sales", "OP", "OdP", "NP", "EPS", "BPS", "TA", "Eq", "EqAR",
    "FSales", "FOP", "FNP", "FEPS",
)
# The measures the screen reads.
SCREEN_MEASURES = ("Sales", "OP", "EPS", "BPS")
# Price columns of a daily bar that are parsed when bars are curated.
BAR_PRICES = ("O", "H", "L", "C", "Vo", "AdjC")

FIN_SUMMARY = struct(
    ("Code", S), ("DiscDate", D), ("DiscTime", S), ("DiscNo", S), ("DocType", S),
    ("CurPerType", S), ("CurPerEn", S), ("seq", L),
    *[(m, S) for m in FIN_MEASURES],
)

DAILY_BARS = struct(
    ("Code", S), ("Date", D), ("O", S), ("H", S), ("L", S), ("C", S), ("Vo", S), ("Va", S),
    ("UL", S), ("LL", S), ("AdjFactor", S), ("AdjO", S), ("AdjH", S), ("AdjL", S),
    ("AdjC", S), ("AdjVo", S), ("fetched_at", TS),
)

LISTED_INFO = struct(
    ("Code", S), ("NameEnglish", S), ("CoName", S), ("SectorCode", S), ("SectorName", S),
    ("MarketCode", S), ("MarketName", S), ("ScaleCategory", S), ("ListingDate", D),
)

API_RESPONSES = struct(
    ("response_id", L), ("endpoint", S), ("request_date", D), ("attempt", I),
    ("page_no", I), ("status", I), ("body", S), ("fetched_at", TS),
)

SCREEN_RUNS = struct(
    ("run_id", L), ("as_of", D), ("per_max", DBL), ("pbr_max", DBL), ("roe_min", DBL),
    ("sales_growth_min", DBL), ("op_growth_min", DBL), ("label", S),
)

# Record fields of landed pages, per endpoint, in delivered order.  Every field
# is kept as text; dates are parsed afterwards.
DISCLOSURE_RECORD_FIELDS = (
    "Code", "DiscDate", "DiscTime", "DiscNo", "DocType", "CurPerType", "CurPerEn",
    *FIN_MEASURES,
)
BAR_RECORD_FIELDS = (
    "Date", "Code", "O", "H", "L", "C", "UL", "LL", "Vo", "Va", "AdjFactor", "AdjC",
)
MASTER_RECORD_FIELDS = (
    "Code", "NameEnglish", "CoName", "SectorCode", "SectorName", "MarketCode",
    "MarketName", "ScaleCategory", "ListingDate",
)

SCREEN_RESULT = struct(
    ("Code", S), ("CompanyName", S), ("Price", DBL), ("PER", DBL), ("PBR", DBL),
    ("ROE", DBL), ("Sales_growth", DBL), ("OP_growth", DBL),
)
RESULT_COLUMNS = tuple(f.name for f in SCREEN_RESULT.fields)

METRIC_COLUMNS = (
    "Code", "Price", "EPS", "BPS", "Sales_now", "Sales_prev", "OP_now", "OP_prev",
    "PER", "PBR", "ROE", "Sales_growth", "OP_growth",
)
