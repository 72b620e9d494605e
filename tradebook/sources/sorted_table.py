"""A stored table in a global order that takes new rows without being sorted anew.

Rows lie in ranges of the order, each in a folder ``data/version=<n>/range=<r>`` with every row's place
in its range. An insert reads and rewrites only the ranges that its rows fall into, and cuts those that
grew too long. Then it stores the list of ranges with their lowest keys and row counts as
``ranges/version=<n>``; the greatest committed list is the current table. A row's position is its place
plus the rows of the ranges before, so it is right after every insert although most files stay as they are.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradebook.operators.ordering import with_position
from tradebook.sources.upsert import committed_versions, next_version

_RANGE = "version int, range string"


class SortedTable:
    """The table below ``path``, in ascending order of ``key``.

    ``key`` is a struct of expressions over the columns of ``schema``, nulls first, that tells all rows
    apart. A row with the key of a stored one replaces it, so inserting rows again changes nothing. Of
    several such rows in one insert, any one stays. ``rows`` is the length at which ranges are cut.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Column, rows: int = 1_000_000):
        self.spark, self.path, self.schema, self.key, self.rows = spark, path, schema, key, rows
        self._key_type = spark.createDataFrame([], schema).select(key.alias("low")).schema["low"]

    def _ranges(self) -> DataFrame | None:
        versions = committed_versions(self.spark, f"{self.path}/ranges")
        schema = StructType([*StructType.fromDDL(_RANGE), self._key_type, StructField("n", LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/ranges/version={versions[-1]}") if versions else None

    def _stored(self, ranges: list[tuple[int, str]]) -> DataFrame:
        """The rows of some ranges, with ``_place``, ``version`` and ``range``."""
        schema = StructType([*self.schema, StructField("_place", LongType()), *StructType.fromDDL(_RANGE)])
        paths = [f"{self.path}/data/version={version}/range={name}" for version, name in ranges]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", f"{self.path}/data").schema(schema).parquet(*paths)

    def read(self, position: str = "position") -> DataFrame:
        """All rows, with their 1-based ``position`` in the order."""
        ranges = self._ranges()
        listed = ranges.orderBy("low").select("version", "range", "n").collect() if ranges else []  # one row per range
        before = accumulate((r.n for r in listed), initial=0)
        offsets = self.spark.createDataFrame([(r.version, r.range, b) for r, b in zip(listed, before)], f"{_RANGE}, _before long")
        rows = self._stored([(r.version, r.range) for r in listed]).join(offsets, ["version", "range"])
        return rows.select(*self.schema.fieldNames(), (F.col("_before") + F.col("_place")).alias(position))

    def insert(self, new: DataFrame) -> int:
        """Adds the rows of ``new`` and returns the number of the version it made."""
        version, ranges = next_version(self.spark, f"{self.path}/data"), self._ranges()
        new = new.to(self.schema).withColumn("_key", self.key).dropDuplicates(["_key"])
        if ranges is None:
            rows, kept = new.withColumn("_slot", F.lit(0)), None
        else:
            # A row belongs to the last range that starts at or before it, or else to the first one.
            lows = ranges.agg(F.array_sort(F.collect_list("low"))).scalar()
            slot = lambda key: F.greatest(F.size(F.filter("_lows", lambda low: low <= key)), F.lit(1))
            new = new.withColumn("_lows", lows).withColumn("_slot", slot(F.col("_key"))).drop("_lows")
            touched = {row._slot for row in new.select("_slot").distinct().collect()}
            listed = ranges.orderBy("low").select("version", "range").collect()
            slots = [(r.version, r.range, i) for i, r in enumerate(listed, 1) if i in touched]
            old = self._stored([(v, name) for v, name, _ in slots]).withColumn("_key", self.key)
            old = old.join(self.spark.createDataFrame(slots, f"{_RANGE}, _slot int"), ["version", "range"]).drop("version", "range", "_place")
            replaced = new.select(F.col("_key").alias("_new"))
            rows = old.join(replaced, F.col("_key").eqNullSafe(F.col("_new")), "left_anti").unionByName(new)
            kept = ranges.join(self.spark.createDataFrame(slots, f"{_RANGE}, _slot int"), ["version", "range"], "left_anti")
        self._write(rows, version)
        written = self.spark.read.schema(StructType([*self.schema, StructField("range", StringType())])).parquet(f"{self.path}/data/version={version}")
        made = written.groupBy("range").agg(F.min(self.key).alias("low"), F.count("*").alias("n")).select(F.lit(version).alias("version"), "range", "low", "n")
        (made if kept is None else made.unionByName(kept)).coalesce(1).write.parquet(f"{self.path}/ranges/version={version}")
        return version

    def _write(self, rows: DataFrame, version: int) -> None:
        """Sorts the touched ranges together, and cuts each into pieces of about equal length."""
        placed = with_position(rows, [F.col("_key")], "_at")
        spans = placed.groupBy("_slot").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        length = F.ceil(F.col("_n") / F.ceil(F.col("_n") / self.rows))
        cut = placed.join(spans, "_slot").withColumn("_length", length).withColumn("_at", F.col("_at") - F.col("_first"))
        pieces = cut.withColumn("range", F.concat_ws("-", "_slot", F.floor(F.col("_at") / F.col("_length"))))
        pieces.select(*self.schema.fieldNames(), (F.col("_at") % F.col("_length") + 1).alias("_place"), "range").write.partitionBy(
            "range"
        ).parquet(f"{self.path}/data/version={version}")
