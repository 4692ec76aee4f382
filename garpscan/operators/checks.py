"""Data checks and bag unions used at the edges of a run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from garpscan.operators.errors import EmptyInputError


def require_rows(df: DataFrame, label: str, detail: str = "") -> DataFrame:
    """Return ``df`` unchanged, or fail naming ``label`` when it has no rows.

    One cheap job (``isEmpty`` stops at the first row).
    """
    if df.isEmpty():
        raise EmptyInputError(label, detail)
    return df


def union_batches(
    spark: SparkSession, dfs: Sequence[DataFrame], schema: T.StructType | None = None
) -> DataFrame:
    """Bag union aligned by column name: absent columns are null, duplicates stay.

    No input gives an empty table with ``schema`` (or no columns).
    """
    if not dfs:
        return spark.createDataFrame([], schema or T.StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
