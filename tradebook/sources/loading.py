"""Loading the raw trading tables: schema check, key and reference validation, quarantine.

Every table is read under its declared schema. A row is quarantined, with a reason, when its key
(first column) is null, or when a non-null ``job_id``, ``line_id`` or ``line_seller_id`` names no
row of ``jobs``, ``fuel_lines`` or ``line_sellers`` (the first failing check wins). All other rows
are kept unchanged, repeated and deleted rows included. Reference checks are left joins against
the distinct parent keys, so each is one shuffle on the key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradebook.schema import TABLE_NAMES, key_of, schema_of
from tradebook.sources.tables import table_path

# Reference columns and the table whose key they must name, in checking order.
PARENTS = (("job_id", "jobs"), ("line_id", "fuel_lines"), ("line_seller_id", "line_sellers"))

#: The verdict on rows without a fault; that on others is their reason.
KEPT = "kept"


class SchemaMismatch(ValueError):
    """A table file whose columns differ from the declared schema."""


def check_file_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the file's column names or types differ from the declared schema."""
    found = spark.read.parquet(table_path(root, name)).schema
    declared = schema_of(name)
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: columns {got} do not match the declared {want}")


def flag_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's rows with a ``quarantine_reason`` column (NULL for rows that are kept)."""
    df = spark.read.schema(schema_of(name)).parquet(table_path(root, name))
    reason = F.when(F.col(key_of(name)).isNull(), F.lit("null key"))
    if name != "registry":
        for column, parent in PARENTS:
            if column not in df.columns or parent == name:
                continue
            keys = (
                spark.read.schema(schema_of(parent))
                .parquet(table_path(root, parent))
                .select(F.col(key_of(parent)).alias(f"_known_{column}"))
                .where(F.col(f"_known_{column}").isNotNull())
                .distinct()
            )
            df = df.join(keys, df[column] == keys[f"_known_{column}"], "left")
            reason = reason.when(
                F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(), F.lit("unknown parent")
            )
    helper = [c for c in df.columns if c.startswith("_known_")]
    return df.withColumn("quarantine_reason", reason).drop(*helper)


def _loaded(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    schema = StructType([*schema_of(name), StructField("verdict", StringType())])
    return spark.read.schema(schema).parquet(os.path.join(out_root, "loaded", name))


def kept_rows(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The rows of a table that a load below ``out_root`` kept."""
    return _loaded(spark, out_root, name).where(F.col("verdict") == KEPT).drop("verdict")


def load_trading_tables(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Validate all twelve tables; write the rows to ``out_root/loaded/<table>``, under the table's own
    schema in folders by ``verdict``, and quarantined ones also to ``out_root/quarantine`` (table name,
    reason, raw row as JSON). :func:`kept_rows` reads what was kept.

    Returns one row per table: table_name, rows_read, rows_kept, rows_quarantined.
    """
    for name in TABLE_NAMES:
        check_file_schema(spark, root, name)
    quarantine_path = os.path.join(out_root, "quarantine")
    counts = []
    quarantined = []
    for name in TABLE_NAMES:
        columns = schema_of(name).fieldNames()
        # Rows are split by verdict into partition folders, so each table is written once.
        path = os.path.join(out_root, "loaded", name)
        flagged = flag_rows(spark, root, name).withColumn("verdict", F.coalesce("quarantine_reason", F.lit(KEPT)))
        flagged.drop("quarantine_reason").write.partitionBy("verdict").parquet(path)
        loaded = _loaded(spark, out_root, name)
        quarantined_row = F.col("verdict") != KEPT
        bad = loaded.where(quarantined_row)
        quarantined.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.col("verdict").alias("reason"),
                F.to_json(F.struct(*columns)).alias("raw_row"),
            )
        )
        counts.append(
            loaded.groupBy()
            .agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count(F.when(~quarantined_row, 1)).alias("rows_kept"),
                F.count(F.when(quarantined_row, 1)).alias("rows_quarantined"),
            )
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined")
        )
    all_bad = quarantined[0]
    for part in quarantined[1:]:
        all_bad = all_bad.unionByName(part)
    all_bad.write.mode("overwrite").parquet(quarantine_path)
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
