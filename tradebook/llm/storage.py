"""Intermediate tables, written once to the shared folder and read back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.sources.checkpoints import work_folder

#: Bits for a row's place in its file. The 34 bits left tell up to some hundred thousand files apart.
_ROW_BITS = 29


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the folder of ``spark.checkpoint.dir`` and return it as read from there.

    This cuts the lineage, computes the table once however often it is read, and tells Spark its
    true size, by which it chooses how to join.
    """
    spark = table.sparkSession
    path = work_folder(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def fresh(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` has it in any letter case."""
    lowered = {column.lower() for column in taken}
    while name.lower() in lowered:
        name += "_"
    return name


def numbered(table: DataFrame, name: str) -> DataFrame:
    """``table`` with a column ``name`` that numbers its rows, alike in every read.

    Spark deals files out by the number of cores, which changes when executors come or go, so places
    in partitions can't be told again later. The number is made of the row's file and its place
    there. A table that isn't read from files as it stands is stored first.
    """
    try:
        rows = table.select("*", F.col("_metadata.file_path").alias(name), F.col("_metadata.row_index").alias(name + "_place"))
    except AnalysisException:
        return numbered(stored(table, "rows"), name)
    path = lambda column: F.regexp_replace(column, "^file:/+", "file:/")
    slot = lambda column, seed: F.pmod(F.xxhash64(F.lit(seed), path(column)), F.lit(1 << 63 - _ROW_BITS))
    names = table.inputFiles()
    if names:
        files = table.sparkSession.createDataFrame([(file,) for file in names], "file string")
        seeds = (s for s in range(1000) if files.select(slot(F.col("file"), s)).distinct().count() == len(names))
        seed = next(seeds)  # the first that gives no two files the same number
    else:
        seed = 0
    number = slot(F.col(name), seed) * F.lit(1 << _ROW_BITS) + F.col(name + "_place")
    return rows.withColumn(name, number).drop(name + "_place")


@contextmanager
def same_splits(spark: SparkSession) -> Iterator[None]:
    """Within it, files that are read several times are split alike, even if the number of cores changes."""
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, before or str(max(spark.sparkContext.defaultParallelism, 1)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
