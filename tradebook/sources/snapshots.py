"""Stored report snapshots.

A snapshot is written as the next numbered version ``version=<n>`` under its target folder and
read back from there. Readers take the greatest version whose folder holds Spark's ``_SUCCESS``
marker, so a write that dies half-way leaves the previous snapshot in force. Earlier versions
stay in place; nothing under the target is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradebook.operators.ordering import with_position
from tradebook.sources.upsert import committed_versions, next_version


def _next_version_path(spark: SparkSession, target: str) -> str:
    """A version folder numbered above every existing one, committed or not."""
    return os.path.join(target, f"version={next_version(spark, target)}")


def latest_snapshot(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The greatest committed snapshot under ``target``."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(target, f"version={versions[-1]}"))


def snapshot_replace(df: DataFrame, target: str) -> DataFrame:
    """Store ``df`` as the new current snapshot under ``target`` and read it back."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(_next_version_path(spark, target))
    return latest_snapshot(spark, target)


def snapshot_reload(df: DataFrame, target: str, schema: StructType) -> DataFrame:
    """Store ``df`` under a declared schema (columns matched by name, types cast, extra columns
    an error) as the new current snapshot, and read it back under that schema."""
    spark = df.sparkSession
    df.to(schema).write.mode("errorifexists").parquet(_next_version_path(spark, target))
    return latest_snapshot(spark, target, schema)


def snapshot_sorted(
    df: DataFrame, target: str, order: list[Column], position: str = "position", schema: StructType | None = None
) -> DataFrame:
    """Store ``df`` laid out in ``order`` with a 1-based ``position`` column, and read it back.

    Rows are range-partitioned by the order and numbered without gathering them into one task
    (``with_position``); each file holds a contiguous, sorted run of positions. The rows are read
    back without another sort; ``position`` tells their order. With a ``schema`` (of the stored
    columns but the position) they are stored and read under it.
    """
    spark = df.sparkSession
    laid_out = with_position(df if schema is None else df.to(schema), order, position).sortWithinPartitions(position)
    laid_out.write.mode("errorifexists").parquet(_next_version_path(spark, target))
    return latest_snapshot(spark, target, laid_out.schema)
