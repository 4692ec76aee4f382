"""Run a streaming job to the end of its available input."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API (local, HDFS, object stores)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A parquet stream over ``path``: a folder of files, or one file (one batch).

    A single file is watched through its folder with a name filter, so the
    other tables beside it are not read.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader.parquet(path)


def run_available(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process every available file in micro-batches, then stop.

    The checkpoint records finished batches; a restart resumes after the last
    one.  ``process`` must be idempotent for a batch id.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
