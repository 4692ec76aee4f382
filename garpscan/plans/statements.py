"""DuckDB statements that state what a query returns, used to test the Spark plans.

Each ``<name>.sql`` beside this module computes query ``name`` over tables
registered as views under their own names.  The files share a few
placeholders, expanded here:

* ``{as_of}`` -- the screen date, ``yyyy-MM-dd``;
* ``{num}`` -- the number-parsing pattern (RE2 syntax, case folded by hand);
* ``{screen_metrics}`` / ``{backtest_metrics}`` / ``{page_verdicts}`` --
  shared common table expressions of one screen, of every run in
  ``screen_runs``, or of the landed pages' fetch verdicts;
* ``{backtest_metrics_undelayed}`` -- the same for runs that see data up to their own date;
* ``{now_sales}`` / ``{now_op}`` -- current-window columns compared for growth;
* ``{parse:X}`` -- column X parsed by the number rule, named X;
* ``{day:X}`` -- text X as a date, null unless it is written ``yyyy-MM-dd``;
* ``{entry}`` -- a screened company's two digest lines;
* ``{div:N:D}`` -- the screen's division: ±inf by the sign of N when D is 0,
  null for 0/0, NaN or a null input.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from garpscan.config import DEFAULT_AS_OF, DEFAULT_LANDED_AS_OF

_DIR = Path(__file__).parent
# Files holding shared common table expressions rather than whole statements.
_FRAGMENTS = ("screen_metrics", "backtest_metrics", "page_verdicts")

# The number rule of garpscan.functions.numbers.NUMBER_PATTERN, spelled for RE2
# without the (?i) flag so that '\d' and '\s' keep their ASCII meaning.
NUMBER_PATTERN_RE2 = (
    r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"
)

# One company's two digest lines (Code, CompanyName and the six numbers in scope).
_ENTRY = (
    "Code || ' ' || coalesce(CompanyName, '') || ' ¥' || format('{:,.0f}', Price) || chr(10) "
    "|| '  PER:' || format('{:.1f}', PER) || ' PBR:' || format('{:.2f}', PBR) "
    "|| ' ROE:' || format('{:.1f}', ROE) || '% 売上成長:' || format('{:.1f}', Sales_growth) "
    "|| '% 営業利益成長:' || format('{:.1f}', OP_growth) || '%'"
)

_DIV = re.compile(r"\{div:([^:{}]+):([^{}]+)\}")
_PARSE = re.compile(r"\{parse:(\w+)\}")
_DAY = re.compile(r"\{day:([\w.]+)\}")


def _division(match: re.Match) -> str:
    n, d = match.group(1), match.group(2)
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL "
        f"WHEN ({d}) = 0 THEN CASE WHEN ({n}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({n}) < 0 THEN '-inf'::DOUBLE END "
        f"WHEN isnan(({n}) / ({d})) THEN NULL ELSE ({n}) / ({d}) END)"
    )


# Queries that must end in exactly another query's rows: streaming and
# incremental versions, and the weekday job.
SAME_ROWS_AS = {
    "stream_curated_bars": "curate_daily_bars",
    "stream_land_pages": "land_disclosure_pages",
    "stream_fetch_monitor": "fetch_failure_summary",
    "stream_screen_on_arrival": "screen",
    "merge_landed_days": "land_bar_pages",
    "screen_weekday_run": "screen",
}

# Queries whose table-level entry point uses another default as_of.
_DEFAULT_AS_OF = {"screen_from_landed_pages": DEFAULT_LANDED_AS_OF}


def _fragment(name: str) -> str:
    """Shared expressions without their opening comment."""
    lines = (_DIR / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def statement(name: str, as_of: dt.date | None = None) -> str:
    """The DuckDB statement of query ``name`` with its placeholders expanded.

    ``as_of`` defaults to the one the query's table-level entry point uses.
    """
    as_of = as_of or _DEFAULT_AS_OF.get(name, DEFAULT_AS_OF)
    name = SAME_ROWS_AS.get(name, name)
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    text = text.replace("{affected_runs}", _fragment("affected_runs"))
    for fragment in _FRAGMENTS:
        text = text.replace("{" + fragment + "}", _fragment(fragment))
    text = text.replace("{backtest_metrics_undelayed}", _fragment("backtest_metrics").replace("{lag}", "0"))
    text = text.replace("{lag}", "90")
    forecast = name == "screen_forecast_growth"
    text = text.replace("{now_sales}", "FSales" if forecast else "Sales")
    text = text.replace("{now_op}", "FOP" if forecast else "OP")
    text = text.replace("{entry}", _ENTRY)
    text = _DIV.sub(_division, text)
    text = _DAY.sub(
        r"CASE WHEN regexp_full_match(\1, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(\1 AS DATE) END", text
    )
    text = _PARSE.sub(
        lambda m: f"CASE WHEN regexp_matches({m.group(1)}, '{{num}}') "
        f"THEN TRY_CAST(trim({m.group(1)}) AS DOUBLE) END AS {m.group(1)}",
        text,
    )
    text = text.replace("{num}", NUMBER_PATTERN_RE2)
    return text.replace("{as_of}", as_of.isoformat())


def available() -> list[str]:
    """Names of every query that has a statement."""
    files = {p.stem for p in _DIR.glob("*.sql") if p.stem not in _FRAGMENTS}
    return sorted(files | set(SAME_ROWS_AS))
