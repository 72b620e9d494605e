"""A stored current table, kept by idempotent upserts into hash buckets of its key.

Rows lie in buckets by the hash of their key. A merge reads and rewrites only the buckets that its
extract touches, each into a new folder ``data/version=<n>/bucket=<b>``. Then it stores the list of
buckets with the version that holds each, as ``buckets/version=<n>``. The greatest committed list is
the current table. So a merge that dies half-way changes nothing, a small extract leaves the files
of other buckets as they are, and earlier versions stay readable.

Per key the row with the greatest version column wins; an equal or older one changes nothing.
Merging the same extract again, or an extract of only newer versions, gives the same table as one
merge over all rows seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tradebook.sources.tables import latest_versions

_VERSION = re.compile(r"^version=(\d+)$")
_BUCKETS = "bucket int, version int"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Snapshot numbers under ``target`` that finished writing."""
    fs, hpath = hadoop_fs(spark, target)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def next_version(spark: SparkSession, target: str) -> int:
    """A number above every snapshot under ``target``, committed or not."""
    fs, hpath = hadoop_fs(spark, target)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    taken = [int(m.group(1)) for status in found if (m := _VERSION.match(status.getPath().getName()))]
    return max(taken, default=-1) + 1


def _with(schema: StructType, name: str) -> StructType:
    return StructType([*schema.fields, StructField(name, IntegerType())])


class CurrentTable:
    """The current table below ``path``: one row per ``key``, that with the greatest ``order``.

    ``buckets`` counts for a new table only; choose it so that a bucket holds a few files.
    ``summary`` may turn the rows, which then have a ``bucket``, into figures per bucket that add up
    over all buckets. They are stored with every merge, so :meth:`summaries` stay current without
    reading the buckets that a merge leaves alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str = "id",
        order: str = "modified_at",
        buckets: int = 64,
        summary: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.path, self.schema, self.key, self.order = spark, path, schema, key, order
        self.summary, self._buckets = summary, buckets

    def _held(self) -> dict[int, int]:
        """The version that holds each bucket, and the number of buckets under -1."""
        versions = committed_versions(self.spark, f"{self.path}/buckets")
        if not versions:
            return {-1: self._buckets}
        rows = self.spark.read.schema(_BUCKETS).parquet(f"{self.path}/buckets/version={versions[-1]}")
        return {row.bucket: row.version for row in rows.collect()}  # one row per bucket

    def _rows(self, held: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/data/version={version}/bucket={bucket}" for bucket, version in held.items() if bucket >= 0]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows(self._held())

    def summaries(self) -> DataFrame:
        """The summary's rows of every bucket."""
        held = {bucket: version for bucket, version in self._held().items() if bucket >= 0}
        schema = self.summary(self.spark.createDataFrame([], self.schema).withColumn("bucket", F.lit(0))).schema
        if not held:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/summary/version={version}" for version in sorted(set(held.values()))]
        rows = self.spark.read.option("basePath", f"{self.path}/summary").schema(_with(schema, "version")).parquet(*paths)
        return rows.join(self.spark.createDataFrame(sorted(held.items()), _BUCKETS), ["bucket", "version"], "left_semi").drop("version")

    def merge(self, extract: DataFrame) -> int:
        """Upserts ``extract`` and returns the number of the version it made."""
        held = self._held()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(held[-1])).cast("int").alias("bucket")
        version = next_version(self.spark, f"{self.path}/data")
        extract = extract.select(*self.schema.fieldNames())
        touched = {row.bucket for row in extract.select(bucket).distinct().collect()}  # as many as there are buckets
        before = self._rows({b: v for b, v in held.items() if b in touched})
        merged = latest_versions(before.unionByName(extract), self.key, self.order).to(self.schema)
        self._write(merged.select("*", bucket), "data", version)
        if self.summary:
            written = self.spark.read.schema(_with(self.schema, "bucket"))
            self._write(self.summary(written.parquet(f"{self.path}/data/version={version}")), "summary", version)
        held |= {b: version for b in touched}
        self.spark.createDataFrame(sorted(held.items()), _BUCKETS).coalesce(1).write.parquet(f"{self.path}/buckets/version={version}")
        return version

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        # Few files per bucket, while a large bucket is still written by several tasks.
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{kind}/version={version}")
