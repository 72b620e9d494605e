"""Per-job roll-ups: settlement status, currency lists and unit economics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions.numeric import round_half_away, zero_if_null
from tradebook.operators.dimensions import currency_codes
from tradebook.operators.documents import documents
from tradebook.sources.tables import Tables

# Settlement labels of a job's billed invoices per side: full, part and none.
SETTLEMENT_STATUS = {
    "seller": ("Paid", "Partly Paid", "Not Paid"),
    "customer": ("Received", "Partly Received", "Not Received"),
}


def settlement_status(side: Column, paid: Column, billed: Column, rule: str = "job") -> Column:
    """Full when paid covers the billed subtotal, part when anything is paid, else none.

    Rule 'job' compares sums rounded to two digits, and a NULL sum fails each test. Rule 'fuel'
    compares raw sums, reads NULL as 0 and needs something billed for the full label.
    """
    if rule == "job":
        full = round_half_away(paid, 2) >= round_half_away(billed, 2)
    elif rule == "fuel":
        paid, billed = zero_if_null(paid), zero_if_null(billed)
        full = (paid >= billed) & (billed > F.lit(0))
    else:
        raise ValueError(f"unknown settlement rule {rule!r}")
    labels = {}
    for i in range(3):
        labels[i] = F.when(side == F.lit("seller"), F.lit(SETTLEMENT_STATUS["seller"][i])).otherwise(
            F.lit(SETTLEMENT_STATUS["customer"][i])
        )
    return (
        F.when(F.coalesce(full, F.lit(False)), labels[0])
        .when(F.coalesce(paid > F.lit(0), F.lit(False)), labels[1])
        .otherwise(labels[2])
    )


def job_settlement_status(t: Tables, rule: str = "job") -> DataFrame:
    sums = (
        documents(t)
        .where(F.col("type") == 0)
        .groupBy("job_id", "side")
        .agg(F.sum("subtotal").alias("billed"), F.sum("paid").alias("paid"))
    )
    return sums.select(
        "job_id", "side", "billed", "paid", settlement_status(F.col("side"), F.col("paid"), F.col("billed"), rule).alias("status")
    )


def currency_list(codes: Column) -> Column:
    """Distinct codes sorted in binary order, joined by ','; NULL instead of an empty list."""
    return F.nullif(F.array_join(F.array_sort(F.collect_set(codes)), ","), F.lit(""))


def document_currencies(t: Tables) -> DataFrame:
    """(job_id, side, currency_code): distinct codes of each job's live current documents."""
    return (
        documents(t)
        .select("job_id", "side", "currency_id")
        .join(currency_codes(t), "currency_id", "inner")
        .where(F.col("currency_code").isNotNull())
        .select("job_id", "side", "currency_code")
        .distinct()
    )


def job_currency_lists(t: Tables) -> DataFrame:
    codes = document_currencies(t)
    lists = codes.groupBy("job_id").agg(
        currency_list(F.when(F.col("side") == "seller", F.col("currency_code"))).alias("buy_currencies"),
        currency_list(F.when(F.col("side") == "customer", F.col("currency_code"))).alias("sell_currencies"),
    )
    return t.raw("jobs").select("job_id").join(lists, "job_id", "left")
