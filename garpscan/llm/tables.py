"""Tables that operators keep between their steps, and the Arrow batches they map over."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from garpscan.session import checkpoint_root

#: Documents that a worker holds with their results at a time: long texts make Spark's own batches large.
BATCH_ROWS = 1000


#: Folders that runs of this process have made and not removed yet.
_made: list[str] = []


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder.

    Results are read from it, so it stays until the session ends, or until the
    end of a :func:`passing_folders` block.
    """
    folder = os.path.join(checkpoint_root(spark), "garpscan-llm", f"{job}-{uuid.uuid4().hex}")
    files, path = _file_system(spark, folder)
    files.mkdirs(path)
    files.deleteOnExit(path)
    _made.append(folder)
    return folder


@contextmanager
def passing_folders(spark: SparkSession) -> Iterator[None]:
    """Remove what runs inside the block have kept between their steps: their results are stored elsewhere by its end."""
    before = len(_made)
    yield
    while len(_made) > before:
        files, path = _file_system(spark, _made.pop())
        files.delete(path, True)


def _file_system(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def keep(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later steps start from the files, on any executor."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = BATCH_ROWS
) -> DataFrame:
    """Apply ``fn`` to the rows of ``df``, so many ``rows`` at a time."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield fn(batch.slice(start, rows))

    return df.mapInArrow(each, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
