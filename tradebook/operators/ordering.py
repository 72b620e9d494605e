"""Global order without funnelling all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.sources.checkpoints import checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based ``name`` column numbering all rows in ``order`` (which must be total).

    The rows are range-partitioned and sorted, then checkpointed so that partition layout is fixed.
    Each partition's row count gives its offset (a table with one row per partition), and a row's
    position is its partition's offset plus its index inside the partition. Nothing is gathered
    into a single task.
    """
    checkpoint_dir(df.sparkSession)
    laid_out = df.orderBy(*order).checkpoint(eager=True)
    tagged = laid_out.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row_in_part", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_row_in_part") + 1).cast("bigint"))
        .drop("_pid", "_row_in_part", "_offset")
    )
