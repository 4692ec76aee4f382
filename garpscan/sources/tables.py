"""Read the input tables with declared schemas.

Every reader is lazy: it returns a DataFrame whose scan Catalyst prunes to the
columns and date ranges a plan needs (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from garpscan import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "fin_summary": schemas.FIN_SUMMARY,
    "daily_bars": schemas.DAILY_BARS,
    "listed_info": schemas.LISTED_INFO,
    "api_responses": schemas.API_RESPONSES,
    "master_responses": schemas.API_RESPONSES,
    "screen_runs": schemas.SCREEN_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` -- a file or a directory of parquet parts."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema (no inference, stable column order)."""
    return spark.read.schema(schema).parquet(path)


@dataclass
class Tables:
    """Lazy access to the named input tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, table_path(self.data_dir, name), TABLE_SCHEMAS[name]
            )
        return self._cache[name]

    @property
    def fin_summary(self) -> DataFrame:
        return self.get("fin_summary")

    @property
    def daily_bars(self) -> DataFrame:
        return self.get("daily_bars")

    @property
    def listed_info(self) -> DataFrame:
        return self.get("listed_info")

    @property
    def api_responses(self) -> DataFrame:
        return self.get("api_responses")

    @property
    def master_responses(self) -> DataFrame:
        return self.get("master_responses")

    @property
    def screen_runs(self) -> DataFrame:
        return self.get("screen_runs")
