"""Company names from the master, attached exactly as the screen does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_local_name(column: str) -> bool:
    """Whether a column holds names in the local language: 'Name' in its name, but not 'English'.

    The test is case-sensitive.
    """
    return "Name" in column and "English" not in column


def name_column(master: DataFrame) -> str | None:
    """The first column of local names.

    Column order therefore matters, which is why the master is read with a
    declared schema.
    """
    for column in master.columns:
        if is_local_name(column):
            return column
    return None


def join_names(
    df: DataFrame, master: DataFrame, name_col: str | None = None, master_has_rows: bool | None = None
) -> DataFrame:
    """Left-join ``CompanyName`` onto ``df`` by ``Code``.

    A code without a master row keeps one row with a null name; a code with two
    master rows gets two rows.  When the master has no name column, or no rows
    at all, every row gets ``''`` -- which needs one cheap emptiness check,
    unless the caller already knows (``master_has_rows``).
    """
    col = name_col or name_column(master)
    has_rows = (not master.isEmpty()) if master_has_rows is None and col is not None else master_has_rows
    if col is None or not has_rows:
        return df.withColumn("CompanyName", F.lit(""))
    names = master.where(F.col("Code").isNotNull()).select(
        "Code", F.col(col).alias("CompanyName")
    )
    return df.join(names, "Code", "left")


def company_names(fin: DataFrame, master: DataFrame, name_col: str | None = None) -> DataFrame:
    """Names for every distinct non-null ``Code`` of the filings."""
    codes = fin.where(F.col("Code").isNotNull()).select("Code").distinct()
    return join_names(codes, master, name_col).select("Code", "CompanyName")
