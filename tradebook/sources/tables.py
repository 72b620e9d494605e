"""Typed access to the trading tables of one data root.

``Tables(spark, root)`` reads ``{root}/{name}.parquet`` under the declared schema. The reads are
lazy; Catalyst prunes columns and pushes filters into each scan. ``current(name)`` gives the
latest version of every document row, computed once per ``Tables`` object so that every operator
built from the same object shares one plan fragment (and Spark reuses its exchange).
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.schema import DOCUMENT_TABLES, schema_of


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one trading table under its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def is_live(column: str = "is_deleted") -> Column:
    """True only for rows whose delete flag is known to be false; a null flag counts as deleted."""
    return F.col(column) == F.lit(False)


def latest_versions(df: DataFrame, key: str = "id", version: str = "modified_at") -> DataFrame:
    """Keep, per key, the row with the greatest version.

    Rows equal in key and version are exact copies, so the pick is deterministic. The filter on
    ``row_number() == 1`` is planned as a WindowGroupLimit, which drops older versions inside each
    map task before the shuffle by key.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


class Tables:
    """The trading tables under one root folder.

    With ``known_at``, documents are current as of the end of that day: later versions don't count,
    so reports made from the tables show what was known then.
    """

    def __init__(self, spark: SparkSession, root: str, known_at: datetime.date | None = None):
        self.spark = spark
        self.root = root
        self.known_at = known_at
        self._raw: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}
        self._memo: dict[object, DataFrame] = {}
        self._store: Callable[[str, DataFrame], DataFrame] | None = None

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        """Latest version of each row of a document table; other tables are returned as read."""
        if name not in DOCUMENT_TABLES:
            return self.raw(name)
        if name not in self._current:
            versions = self.raw(name)
            if self.known_at:
                after = F.lit(self.known_at + datetime.timedelta(1)).cast("timestamp_ntz")
                versions = versions.where(F.col("modified_at") < after)
            self._current[name] = latest_versions(versions)
        return self._current[name]

    def memo(self, key: object, build) -> DataFrame:
        """The DataFrame built by ``build()`` for ``key``, built once per ``Tables`` object.

        Operators that share a sub-plan (the job frame, payment performance, allocated invoice
        lines) build it once, which keeps plan construction short and lets Spark reuse the
        sub-plan's exchanges when it occurs several times in one query.
        """
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def shared(self, name: str, build, *key: object) -> DataFrame:
        """Like ``memo``, for rows that take much work and that several reports need.

        After ``store_shared`` they are stored as ``name`` and read back, so that work is done once.
        ``key`` tells frames of one name apart.
        """
        store = self._store or (lambda _, rows: rows)
        return self.memo(("shared", name, *key), lambda: store(name, build()))

    def store_shared(self, store: Callable[[str, DataFrame], DataFrame]) -> None:
        """From now on, keep shared rows by ``store``, which takes their name and rows and returns the stored ones."""
        self._store = store

    def use_current(self, name: str, df: DataFrame) -> None:
        """Serve ``df`` (for example a stored current table) as the current rows of ``name``."""
        self._current[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            schema_of(name)
        except KeyError as exc:
            raise AttributeError(name) from exc
        return self.current(name)
