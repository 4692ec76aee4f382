"""Publish results: tables in any Spark format, and text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_results(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    replace_partitions: bool = True,
) -> None:
    """Write ``df`` to ``path`` as ``fmt`` (parquet, orc, json, csv, ...).

    With ``partition_by`` and ``replace_partitions`` only the partitions
    present in ``df`` are replaced (dynamic partition overwrite), so a rerun
    for one date or run leaves the others alone.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_text(df: DataFrame, path: str, column: str = "body") -> None:
    """Write one text column as UTF-8 text, one value per row, replacing ``path``."""
    df.select(column).coalesce(1).write.mode("overwrite").text(path)
