"""Receipt dates of merged customer invoices and customer payment performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.dates import day
from tradebook.functions.numeric import round_half_away
from tradebook.sources.tables import Tables, is_live


def receipt_date():
    """Date the money arrived: settled, else acknowledged."""
    return F.coalesce(day(F.col("settled_at")), day(F.col("acknowledged_at")))


def merge_code_receipts(t: Tables) -> DataFrame:
    """(merge_code, first_id, receipt_date): per merge code, across jobs, the receipt date of the
    current customer row with the smallest id (deleted rows included).

    A partial aggregate per merge code keeps a merge code with very many rows cheap to reduce.
    """
    cur = t.current("customer_invoices").where(F.col("merge_code").isNotNull())
    first = cur.groupBy("merge_code").agg(
        F.min(F.struct(F.col("id"), receipt_date().alias("receipt_date"))).alias("f")
    )
    return first.select("merge_code", F.col("f.id").alias("first_id"), F.col("f.receipt_date").alias("receipt_date"))


def merged_receipt_dates(t: Tables) -> DataFrame:
    cur = t.current("customer_invoices").where(F.col("merge_code").isNotNull()).select("id", "merge_code")
    return cur.join(merge_code_receipts(t), "merge_code", "left").select("id", "merge_code", "receipt_date")


def customer_payment_performance(t: Tables) -> DataFrame:
    """Per-customer payment performance (see ``build_payment_performance``), built once per
    ``Tables`` object."""
    return t.memo("customer_payment_performance", lambda: build_payment_performance(t))


def build_payment_performance(t: Tables) -> DataFrame:
    """Per customer, mean days from due date to receipt over settled documents (status 50 or 60)
    of live jobs, notes included; a merged invoice counts once, as its first row, with the
    receipt date of its merge code. Two digits."""
    jobs = t.raw("jobs").where(is_live()).select("job_id", "customer_id")
    counted = (
        t.current("customer_invoices")
        .where(F.col("status").isin(50, 60))
        .join(jobs, "job_id", "inner")
        .join(merge_code_receipts(t).drop("first_id"), "merge_code", "left")
        .withColumn(
            "receipt",
            F.when(F.col("merge_code").isNull(), receipt_date()).otherwise(F.col("receipt_date")),
        )
    )
    unmerged = counted.where(F.col("merge_code").isNull()).select(
        "customer_id", F.datediff(F.col("receipt"), day(F.col("due_at"))).alias("days")
    )
    merged = (
        counted.where(F.col("merge_code").isNotNull())
        .groupBy("customer_id", "merge_code")
        .agg(F.min(F.struct("id", "due_at", "receipt")).alias("f"))
        .select("customer_id", F.datediff(F.col("f.receipt"), day(F.col("f.due_at"))).alias("days"))
    )
    days = unmerged.unionByName(merged).where(F.col("days").isNotNull())
    return (
        days.groupBy("customer_id")
        .agg(F.avg(F.col("days").cast("double")).alias("days_late"))
        .select("customer_id", round_half_away(F.col("days_late"), 2).alias("days_late"))
    )


#: Size of a summary of delays. Its ranks are then off by less than half a percent as a rule.
SUMMARY_SIZE = 800
#: Under which summaries are stored.
MONTHLY_DELAYS = "customer_id bigint, month date, documents bigint, delays binary"


def monthly_payment_delays(t: Tables) -> DataFrame:
    """``customer_id, month, documents, delays``: a summary of the days that each customer paid late, by month of receipt.

    Counts settled invoices with a total, so a merged one counts once, by its header row. The
    summaries can be merged over any months and customers, see :func:`payment_delays`.
    """
    jobs = t.raw("jobs").where(F.col("customer_id").isNotNull()).select("job_id", "customer_id")
    late = F.datediff(receipt_date(), day(F.col("due_at")))
    return (
        t.current("customer_invoices")
        .where(is_live() & (F.col("type") == 0) & F.col("status").isin(50, 60) & (F.col("total") != 0))
        .join(jobs, "job_id")
        .withColumns({"late": late.cast("bigint"), "month": F.trunc(receipt_date(), "month")})
        .where("late IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("documents"), F.kll_sketch_agg_bigint("late", SUMMARY_SIZE).alias("delays"))
    )


def payment_delays(monthly: DataFrame, *keys) -> DataFrame:
    """Number of documents, median and 90th percentile of the days late per ``keys``, from monthly summaries alone."""
    merged = monthly.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), F.kll_merge_agg_bigint("delays", SUMMARY_SIZE).alias("delays")
    )
    at = lambda share: F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).cast("int")
    return merged.withColumns({"median_days": at(0.5), "p90_days": at(0.9)}).drop("delays")


def yearly_payment_delays(monthly: DataFrame) -> DataFrame:
    return payment_delays(monthly, "customer_id", F.year("month").alias("year"))
