"""Per-key "previous row" and "running maximum" without one task per key.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a key holding a third of the data serialises a third of the job.
These helpers split each key's rows into buckets of the ordering column,
compute within ``(key, bucket)`` windows, and stitch buckets together through
a per-bucket summary that has one row per non-empty bucket -- small even for
the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + order`` and ``prefix + v`` from each row's predecessor within ``keys``.

    ``bucket`` must be monotone in ``order`` (for example the month of a date);
    rows of one key and bucket are ordered by ``order``.  The first row of a
    key gets nulls.  ``order`` must be unique within a key.
    """
    keys = list(keys)
    fields = [order, *values]
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    with_lag = b.withColumns({f"_in_{f}": F.lag(f).over(inner) for f in fields}).withColumn(
        "_first", F.row_number().over(inner) == 1
    )
    last_of_bucket = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*_cols(fields)), F.col(order)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last_of_bucket.select(
        *keys, "_bucket", F.lag("_last").over(across).alias("_carry")
    )
    joined = with_lag.join(carried, [*keys, "_bucket"], "left")
    out = joined.withColumns({
        prefix + f: F.when(F.col("_first"), F.col("_carry")[f]).otherwise(F.col(f"_in_{f}"))
        for f in fields
    })
    return out.drop("_bucket", "_first", "_carry", *[f"_in_{f}" for f in fields])


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = the maximum of ``value`` over the key's rows with a smaller ``order``.

    Rows sharing ``order`` do not see each other.  Computed as the running
    maximum inside ``(key, bucket)`` plus the maximum of all earlier buckets.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    # Rows sharing an order value must not see each other, so the running
    # maximum runs over one pre-aggregated row per order value.
    per_order = b.groupBy(*keys, "_bucket", order).agg(F.max(value).alias("_m"))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_order = per_order.withColumn("_before_in", F.max("_m").over(w_in))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bm"))
    w_across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bucket = per_bucket.withColumn("_before_buckets", F.max("_bm").over(w_across))
    joined = (
        b.join(per_order.select(*keys, "_bucket", order, "_before_in"), [*keys, "_bucket", order])
        .join(per_bucket.select(*keys, "_bucket", "_before_buckets"), [*keys, "_bucket"])
    )
    return joined.withColumn(
        out, F.greatest(F.col("_before_in"), F.col("_before_buckets"))
    ).drop("_bucket", "_before_in", "_before_buckets")
