"""Refresh of all eleven reports at one as-of date, each stored as a new snapshot.

The refresh first stores the current version of both document tables (newest ``modified_at``
per row id) once, and every report reads those stored tables, so the de-duplication of the
extracts runs once instead of once per report and each report's lineage starts at a stored
table. What several reports share, such as each line's deal or the management lines, is stored by
the first that needs it and read by the others. Each report is then written as the next snapshot version under its own folder; the
export ledgers are laid out in ledger order with a position column.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tradebook.config import ReportConfig
from tradebook.functions.dates import day
from tradebook.functions.labels import LEDGER_STATUS, decode
from tradebook.schema import DOCUMENT_TABLES
from tradebook.sources.snapshots import snapshot_replace, snapshot_sorted
from tradebook.sources.sorted_table import SortedTable
from tradebook.sources.tables import Tables, latest_versions


def _reports() -> dict[str, Callable[[Tables, ReportConfig], DataFrame]]:
    from tradebook.plans import aging, ledgers, legacy, management

    def with_legacy(ledger: Callable[..., DataFrame], side: str) -> Callable[[Tables, ReportConfig], DataFrame]:
        return lambda t, cfg: ledger(t, cfg, legacy.legacy_ledger(t, side))

    def with_facilities(report: Callable[..., DataFrame]) -> Callable[[Tables, ReportConfig], DataFrame]:
        return lambda t, cfg: report(t, cfg, aging.first_financing_facility(t))

    return {
        "payables_report": aging.payables_report,
        "receivables_report": with_facilities(aging.receivables_report),
        "purchase_ledger": with_legacy(ledgers.purchase_ledger, "seller"),
        "sales_ledger": with_legacy(ledgers.sales_ledger, "customer"),
        "management_by_job": management.management_by_job,
        "management_by_fuel": management.management_by_fuel,
        "management_detail": management.management_detail,
        "payables_export": aging.payables_export,
        "receivables_export": with_facilities(aging.receivables_export),
        "purchase_export": with_legacy(ledgers.purchase_export_rows, "seller"),
        "sales_export": with_legacy(ledgers.sales_export_rows, "customer"),
    }


# Reports stored in ledger order, with a position column.
ORDERED_REPORTS = ("purchase_export", "sales_export")

REFRESH_SCHEMA = StructType(
    [
        StructField("report", StringType(), False),
        StructField("snapshot", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("columns", IntegerType(), False),
        StructField("as_of", StringType(), False),
    ]
)


def store_current_documents(t: Tables, target: str) -> None:
    """Store the current version of each document table under ``target`` and serve the stored
    tables as ``t``'s current rows."""
    for name in DOCUMENT_TABLES:
        stored = snapshot_replace(latest_versions(t.raw(name)), os.path.join(target, name))
        t.use_current(name, stored)


def refresh_reports(spark: SparkSession, root: str, target: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Run all eleven reports over the tables under ``root`` at ``cfg.as_of`` and store each as
    a new snapshot under ``target/<report>``. Returns one row per report: its snapshot folder,
    row count and column count."""
    from tradebook.plans.ledgers import ledger_order

    t = Tables(spark, root)
    store_current_documents(t, os.path.join(target, "current"))
    t.store_shared(lambda name, rows: snapshot_replace(rows, os.path.join(target, "shared", name)))
    done = []
    for name, build in _reports().items():
        df = build(t, cfg)
        folder = os.path.join(target, name)
        if name in ORDERED_REPORTS:
            stored = snapshot_sorted(df, folder, ledger_order(df))
        else:
            stored = snapshot_replace(df, folder)
        done.append((name, folder, stored.count(), len(stored.columns), cfg.as_of.isoformat()))
    return spark.createDataFrame(done, REFRESH_SCHEMA)


def job_register(t: Tables) -> DataFrame:
    """Every job with its ledger status label, delivery start date and the ledger sort keys
    (undated first, then date and job number descending)."""
    from tradebook.plans.ledgers import ledger_job_number

    start = day(F.col("delivery_start_at"))
    return t.raw("jobs").select(
        "job_id",
        F.col("code").alias("job_code"),
        decode(F.col("status"), LEDGER_STATUS).alias("job_status"),
        start.alias("delivery_start_date"),
        "is_deleted",
        F.when(start.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("undated_rank"),
        ledger_job_number(F.col("code")).alias("job_number"),
    )


def job_register_order() -> list:
    return [
        F.col("undated_rank").asc(),
        F.col("delivery_start_date").desc_nulls_last(),
        F.col("job_number").desc_nulls_last(),
        F.col("job_id").asc(),
    ]


def sorted_job_register(t: Tables, target: str) -> DataFrame:
    """Store the job register laid out in ledger order under ``target`` and read it back; its
    position column tells the order."""
    return snapshot_sorted(job_register(t), target, job_register_order())


def growing_job_register(t: Tables, target: str) -> DataFrame:
    """The job register in ledger order, as it stands after the newest quarter's jobs were inserted.

    The jobs created before are stored first. The insert rewrites only the parts of the order that new
    jobs fall into, and the positions equal those of a full sort. Repeated rows of a job count once.
    """
    register = job_register(t)
    key = F.struct(
        "undated_rank",
        F.coalesce(-F.unix_date("delivery_start_date"), F.lit(2**31 - 1)).alias("newest_first"),
        F.coalesce(-F.col("job_number"), F.lit(2**63 - 1)).alias("highest_first"),
        "job_id",
    )
    table = SortedTable(t.spark, target, register.schema, key)
    created = t.raw("jobs").select("job_id", F.date_trunc("quarter", "created_at").alias("quarter"))
    newest = created.where(F.col("quarter") == created.agg(F.max("quarter")).scalar())
    table.insert(register.join(newest, "job_id", "left_anti"))
    table.insert(register.join(newest, "job_id", "left_semi"))
    return table.read()
