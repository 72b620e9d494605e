"""What jobs earned: their invoiced result kept up to date, and its totals by month, trader and port."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradebook.operators.documents import SIDE_TABLE, documents, with_usd
from tradebook.sources.tables import Tables, is_live
from tradebook.sources.upsert import CurrentTable

JOB_RESULTS = "job_id bigint, result_usd double, refresh int"


def _versions(t: Tables) -> DataFrame:
    """All versions of the documents of both sides."""
    columns = ("id", "job_id", "currency_id", "rate", "type", "total", "is_deleted", "modified_at")
    sides = [t.raw(table).select(F.lit(side).alias("side"), *columns) for side, table in SIDE_TABLE.items()]
    return sides[0].unionByName(sides[1])


def _job_results(versions: DataFrame, t: Tables) -> DataFrame:
    """Customer documents less seller documents in USD per job, by the latest of the versions of each document."""
    fields = F.struct("job_id", "currency_id", "rate", "type", "total", "is_deleted")
    latest = versions.groupBy("side", "id").agg(F.max_by(fields, "modified_at").alias("v")).select("side", "v.*")
    amount = F.when(F.col("side") == "customer", F.col("usd")).otherwise(-F.col("usd"))
    counted = F.when(is_live(), amount).otherwise(F.lit(0.0))
    return with_usd(latest, t, {"usd": "total"}).groupBy("job_id").agg(F.sum(counted).alias("result_usd"))


def job_result_store(t: Tables, path: str) -> CurrentTable:
    """Where the result of every job is kept, as of its latest refresh."""
    return CurrentTable(t.spark, path, StructType.fromDDL(JOB_RESULTS), key="job_id", order="refresh")


def job_result_refresh(t: Tables, path: str, since: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Brings stored job results from the end of ``since`` up to date, and returns the jobs this concerned.

    First every job's result is stored as known then. Documents with a later version are changed:
    they are traced to the job they belonged to and the one they belong to now. Only these jobs are
    computed anew and merged into the store, which then equals a full run.
    """
    later = F.col("modified_at") >= F.lit(since + _dt.timedelta(1)).cast("timestamp_ntz")
    versions, store = _versions(t), job_result_store(t, path)
    store.merge(_job_results(versions.where(~later), t).withColumn("refresh", F.lit(0)))
    before = store.read()

    changed = versions.where(later).select("side", "id").distinct()
    moves = versions.join(changed, ["side", "id"], "left_semi").groupBy("side", "id").agg(
        F.max_by("job_id", "modified_at").alias("now"),
        F.max_by("job_id", F.when(~later, F.col("modified_at"))).alias("then"),
    )
    jobs = moves.select(F.explode(F.array_distinct(F.array("now", "then"))).alias("job_id")).where("job_id IS NOT NULL")
    jobs = jobs.groupBy("job_id").agg(F.count(F.lit(1)).alias("changed_documents"))

    # Whatever was ever in one of these jobs may be in it now.
    concerned = versions.join(jobs, "job_id", "left_semi").select("side", "id").distinct()
    results = _job_results(versions.join(concerned, ["side", "id"], "left_semi"), t)
    anew = jobs.select("job_id").join(results, "job_id", "left").fillna(0.0, ["result_usd"])
    store.merge(anew.withColumn("refresh", F.lit(1)))
    return (
        jobs.join(before.select("job_id", F.col("result_usd").alias("old_result_usd")), "job_id", "left")
        .join(store.read().select("job_id", F.col("result_usd").alias("new_result_usd")), "job_id")
        .fillna(0.0, ["old_result_usd"])
    )


def trading_result_cube(t: Tables) -> DataFrame:
    """Invoiced sales, purchases and result in USD for every combination of month, trader and port.

    ``level`` names the columns that a row is for; the others are NULL. Jobs are first added up per
    combination and customer, so the eight levels are made of few rows.
    """
    side = lambda name: F.sum(F.when(F.col("side") == name, F.col("usd")).otherwise(F.lit(0.0)))
    amounts = ("sales_usd", "purchases_usd")
    billed = (
        with_usd(documents(t), t, {"usd": "total"})
        .groupBy("job_id")
        .agg(side("customer").alias("sales_usd"), side("seller").alias("purchases_usd"))
    )
    keys = ("month", "trader_id", "port_id")
    rows = (
        t.raw("jobs").where(is_live())
        .join(billed, "job_id")
        .withColumn("month", F.trunc("delivery_start_at", "month"))
        .groupBy(*keys, "customer_id")
        .agg(F.count(F.lit(1)).alias("jobs"), *[F.sum(a).alias(a) for a in amounts])
    )
    totals = rows.cube(*keys).agg(
        F.grouping_id().alias("grouping"),
        F.sum("jobs").alias("jobs"),
        F.count_distinct("customer_id").alias("customers"),
        *[F.sum(a).alias(a) for a in amounts],
    )
    inside = [F.when(F.col("grouping").bitwiseAND(4 >> i) == 0, F.lit(key)) for i, key in enumerate(keys)]
    level = F.when(F.col("grouping") == 7, F.lit("all")).otherwise(F.concat_ws("+", *inside))
    return totals.select(
        level.alias("level"), *keys, "jobs", "customers", *amounts, (F.col("sales_usd") - F.col("purchases_usd")).alias("result_usd")
    )
