"""Text rendering of screen rows: fixed decimals, thousands commas, infinity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DigestLabels:
    """The fixed texts of a digest; the defaults are in the data provider's language."""

    header: str = "【割安成長株スクリーニング】"
    count_unit: str = "銘柄"
    no_matches: str = "本日の該当銘柄なし"
    currency: str = "¥"
    per: str = "PER"
    pbr: str = "PBR"
    roe: str = "ROE"
    sales_growth: str = "売上成長"
    op_growth: str = "営業利益成長"


DEFAULT_LABELS = DigestLabels()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _infinity_as_text(formatted: Column) -> Column:
    # The JVM formatter prints infinity as the symbol; the digest spells it out.
    return F.replace(formatted, F.lit("∞"), F.lit("inf"))


def fixed(x: Column | str, decimals: int) -> Column:
    """Fixed-point text with ``decimals`` digits, no grouping, never scientific.

    Rounds the exact binary value to nearest, ties to even (12.25 -> '12.2').
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return _infinity_as_text(F.call_function("format_number", _col(x), F.lit(pattern)))


def grouped_whole(x: Column | str) -> Column:
    """Whole number with thousands commas (1224.5 -> '1,224')."""
    return _infinity_as_text(F.format_number(_col(x), 0))


def entry_text(labels: DigestLabels = DEFAULT_LABELS) -> Column:
    """The two digest lines of one screened company, from the result's columns.

    ``<Code> <CompanyName> ¥<Price>`` then
    ``  PER:<x.x> PBR:<x.xx> ROE:<x.x>% 売上成長:<x.x>% 営業利益成長:<x.x>%``.
    A null name prints as nothing.
    """
    return F.concat(
        F.col("Code"), F.lit(" "), F.coalesce("CompanyName", F.lit("")),
        F.lit(f" {labels.currency}"), grouped_whole("Price"),
        F.lit(f"\n  {labels.per}:"), fixed("PER", 1),
        F.lit(f" {labels.pbr}:"), fixed("PBR", 2),
        F.lit(f" {labels.roe}:"), fixed("ROE", 1),
        F.lit(f"% {labels.sales_growth}:"), fixed("Sales_growth", 1),
        F.lit(f"% {labels.op_growth}:"), fixed("OP_growth", 1),
        F.lit("%"),
    )


def digest_body(n_matches: Column, entries: Column, labels: DigestLabels = DEFAULT_LABELS) -> Column:
    """Header with the count, a blank line, then the entries; or the no-match sentence.

    ``entries`` is an array of entry texts already in report order.
    """
    return F.when(n_matches == 0, F.lit(labels.no_matches)).otherwise(
        F.concat(
            F.lit(labels.header), n_matches.cast("string"), F.lit(f"{labels.count_unit}\n\n"),
            F.array_join(entries, "\n"),
        )
    )
