"""Reports that watch the document flow: cash expected per week, deliveries that were not billed,
and how the open balance developed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.config import AED_PEG
from tradebook.functions.dates import day
from tradebook.functions.numeric import zero_if_null
from tradebook.operators.dimensions import currency_codes
from tradebook.operators.documents import SIDE_TABLE, documents, side_documents, signed
from tradebook.sources.tables import Tables, is_live

# Amounts are added and taken away again as exact decimals, so that a settled month ends at 0.
_EXACT = "decimal(38,12)"


def cash_flow_calendar(t: Tables) -> DataFrame:
    """Receipts and payments of open documents per currency and week (its Monday), and the running
    net position of the currency.

    A document falls on its expected date, else its due date; one without either is left out.
    Balances stay in their own currency, and credit notes count as negative.
    """
    amount = signed(F.col("balance"), F.col("type"))
    weeks = (
        documents(t)
        .where(F.col("balance") != 0)
        .withColumn("week_start", F.date_trunc("week", F.coalesce("expected_at", "due_at")).cast("date"))
        .where(F.col("week_start").isNotNull())
        .join(currency_codes(t), "currency_id", "left")
        .groupBy("currency_code", "week_start")
        .agg(
            zero_if_null(F.sum(F.when(F.col("side") == "customer", amount))).alias("receipts"),
            zero_if_null(F.sum(F.when(F.col("side") == "seller", amount))).alias("payments"),
        )
        .withColumn("net", F.col("receipts") - F.col("payments"))
    )
    so_far = Window.partitionBy("currency_code").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.withColumn("running_net", F.sum("net").over(so_far))


def delivery_billing_match(t: Tables) -> DataFrame:
    """Every live line with a live delivery, next to the quantities that its purchase and sales
    invoices bill.

    Deliveries add up only if all are in the line's unit; otherwise the delivered quantity is NULL.
    Notes are not invoices. ``billing`` tells which sides have an invoice at all.
    """
    lines = t.raw("fuel_lines").where(is_live()).select("line_id", "job_id", "unit")
    delivered = (
        t.raw("deliveries")
        .where(is_live())
        .groupBy("line_id")
        .agg(
            day(F.min("delivered_at")).alias("delivered_date"),
            F.sum("qty").alias("_qty"),
            F.min("unit").alias("_least_unit"),
            F.max("unit").alias("_greatest_unit"),
            F.bool_and(F.col("unit").isNotNull()).alias("_units_known"),
        )
    )
    rows = lines.join(delivered, "line_id")
    for side in ("seller", "customer"):
        invoices = side_documents(t, side).where(F.col("type") == 0)
        billed = invoices.groupBy("line_id").agg(F.sum("qty").alias(f"{side}_qty"), F.lit(True).alias(f"_{side}"))
        rows = rows.join(billed, "line_id", "left")
    same_unit = F.col("_units_known") & (F.col("_least_unit") == F.col("unit")) & (F.col("_greatest_unit") == F.col("unit"))
    by_seller, by_customer = F.col("_seller").isNotNull(), F.col("_customer").isNotNull()
    return rows.select(
        "line_id",
        "job_id",
        "delivered_date",
        F.when(same_unit, F.col("_qty")).alias("delivered_qty"),
        "seller_qty",
        "customer_qty",
        F.when(by_seller & by_customer, "both")
        .when(by_seller, "seller only")
        .when(by_customer, "customer only")
        .otherwise("none")
        .alias("billing"),
    )


def open_balance_history(t: Tables) -> DataFrame:
    """What was open and overdue on each side at every month end, as the extracts knew it then."""
    return _side_history(t, "seller").unionByName(_side_history(t, "customer"))


def _side_history(t: Tables, side: str) -> DataFrame:
    """One row per month between the side's first and last version.

    A version holds from the month it was written in until the month of the next one. It enters the
    sums in the first month and leaves them in the last, so its row is never repeated per month.
    """
    versions = t.raw(SIDE_TABLE[side])
    month = F.trunc("modified_at", "month")
    fields = ("balance", "rate", "currency_id", "due_at", "is_deleted")
    # Of the versions within a month only the last one is seen at its end; this also drops copies.
    last = versions.groupBy("id", month.alias("month")).agg(F.max_by(F.struct(*fields), "modified_at").alias("v"))
    states = (
        last.withColumn("until", F.lead("month").over(Window.partitionBy("id").orderBy("month")))
        .select("month", "until", "v.*")
        .where(is_live() & (F.col("balance") != 0))
        .join(currency_codes(t), "currency_id", "left")
    )
    usd = F.when(F.col("currency_code") == "AED", F.col("balance") / F.lit(AED_PEG)).otherwise(
        F.col("balance") * F.col("rate")
    )
    # The first month whose last day comes after the due day.
    late_from = F.greatest(F.col("month"), F.trunc(F.date_add(day(F.col("due_at")), 1), "month"))
    is_late = F.col("due_at").isNotNull() & (F.col("until").isNull() | (late_from < F.col("until")))
    states = states.withColumns({"usd": zero_if_null(usd).cast(_EXACT), "late_from": F.when(is_late, late_from)})

    def change(at: str, sign: int, counted: Column, overdue: Column) -> Column:
        amount = F.col("usd") * sign
        zero = F.lit(0).cast(_EXACT)
        return F.struct(
            F.col(at).alias("month"),
            F.when(counted, sign).otherwise(0).alias("documents"),
            F.when(counted, amount).otherwise(zero).cast(_EXACT).alias("balance"),
            F.when(overdue, amount).otherwise(zero).cast(_EXACT).alias("overdue"),
        )

    yes, no = F.lit(True), F.lit(False)
    changes = states.select(
        F.inline(
            F.array(
                change("month", 1, yes, no),
                change("late_from", 1, no, yes),
                change("until", -1, yes, F.col("late_from").isNotNull()),
            )
        )
    ).where(F.col("month").isNotNull())
    monthly = changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("documents", "balance", "overdue")])
    months = versions.agg(F.min(month).alias("first"), F.max(month).alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    so_far = Window.partitionBy("side").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far).cast(kind), F.lit(0).cast(kind))

    return (
        months.join(monthly, "month", "left")
        .withColumn("side", F.lit(side))
        .select(
            "side",
            F.last_day("month").alias("month_end"),
            total("documents", "bigint").alias("documents"),
            total("balance", "double").alias("balance_usd"),
            total("overdue", "double").alias("overdue_usd"),
        )
    )
