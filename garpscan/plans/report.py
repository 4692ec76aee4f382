"""Render screen results as digest entries and one-message digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.functions.text import DEFAULT_LABELS, DigestLabels, digest_body, entry_text


def format_entries(result: DataFrame, labels: DigestLabels = DEFAULT_LABELS) -> DataFrame:
    """One row per screen row: ``Code``, ``CompanyName`` and its two-line ``entry``.

    Formatting runs on the executors, inside whole-stage codegen.
    """
    return result.select("Code", "CompanyName", entry_text(labels).alias("entry"))


def digest(result: DataFrame, by: Sequence[str] = (), labels: DigestLabels = DEFAULT_LABELS) -> DataFrame:
    """One row per group of ``by`` (one row overall by default): ``n_matches`` and ``body``.

    Entries are ordered by Code, then CompanyName with nulls first.  Each
    group's body holds one entry per match, so its size is bounded by the
    number of listed companies, not by the size of the input tables.  With no
    ``by`` an empty result still yields one row with the no-match sentence.
    """
    by = list(by)
    entries = result.select(*by, "Code", "CompanyName", entry_text(labels).alias("entry"))
    agg = (entries.groupBy(*by) if by else entries.groupBy()).agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.array_sort(F.collect_list(F.struct("Code", "CompanyName", "entry"))).alias("items"),
    )
    return agg.select(
        *by,
        F.col("n_matches").cast("bigint").alias("n_matches"),
        digest_body(F.col("n_matches"), F.transform("items", lambda x: x["entry"]), labels).alias("body"),
    )
