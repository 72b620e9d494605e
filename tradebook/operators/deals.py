"""Operators over jobs (deals): status labels, code order, and the winning offer of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.codes import code_number
from tradebook.functions.labels import AGING_STATUS, LEDGER_STATUS, MANAGEMENT_STATUS, decode
from tradebook.operators.ordering import with_position
from tradebook.operators.stacking import stacked
from tradebook.sources.tables import Tables, is_live


def job_status_labels(t: Tables) -> DataFrame:
    """Aging, ledger and management labels of every job's status (deleted jobs too)."""
    status = F.col("status")
    return t.raw("jobs").select(
        "job_id",
        "status",
        decode(status, AGING_STATUS).alias("aging_label"),
        decode(status, LEDGER_STATUS).alias("ledger_label"),
        decode(status, MANAGEMENT_STATUS).alias("management_label"),
    )


def jobs_by_code_number(t: Tables) -> DataFrame:
    """Every job with the number in its code and its position in descending number order
    (unparsable codes last, ties by job id)."""
    jobs = t.raw("jobs").select("job_id", "code", code_number(F.col("code")).alias("code_number"))
    return with_position(jobs, [F.col("code_number").desc_nulls_last(), F.col("job_id").asc()])


def line_deals(t: Tables) -> DataFrame:
    """The deal of each line: one row per ``line_id, seller_id`` with an offer, built once per ``Tables``.

    A seller may have made several offers for a line. The deal is a live one before a deleted one,
    then one that is booked and nominated, then one with any live nomination, then the smallest
    ``line_seller_id``. ``offer`` holds its terms, ``nomination`` and ``margin`` its live nomination
    and prices (of several, a booked one first, then the greatest id; null without), and the costs
    add up what the deal's live extra costs charge either side.
    """
    return t.shared("line_deals", lambda: _build_line_deals(t))


def _build_line_deals(t: Tables) -> DataFrame:
    booked = F.coalesce(F.col("is_booked") & F.col("is_nominated"), F.lit(False))
    parts = {
        "offer": t.raw("line_sellers").select(
            "line_seller_id", "line_id", "seller_id", "job_id", "supplier_id", "currency_id", "rate", "is_deleted"
        ),
        "nomination": t.raw("nominations").where(is_live()).select(
            "line_seller_id", booked.alias("booked"), "nomination_id", "qty_max", "stem_at", "booked_at", "customer_credit_days"
        ),
        "margin": t.raw("margins").where(is_live()).select(
            "line_seller_id", "margin_id", "margin", "buy_price", "buy_price_usd", "sell_price", "sell_price_usd",
            "currency_id", "rate",
        ),
        "cost": t.raw("misc_costs").where(is_live()).select(
            "line_seller_id", "is_from_customer", "is_to_seller", "amount", "amount_usd"
        ),
    }
    costs = [
        F.sum(F.when(F.col(f"cost.{flag}"), F.col(f"cost.{amount}"))).alias(f"{side}_{name}")
        for side, flag in (("customer", "is_from_customer"), ("seller", "is_to_seller"))
        for name, amount in (("cost_local", "amount"), ("cost_usd", "amount_usd"))
    ]
    offers = stacked("line_seller_id", parts).agg(
        *[F.max(part).alias(part) for part in ("offer", "nomination", "margin")], *costs
    )
    order = F.struct(
        ~F.coalesce(F.col("offer.is_deleted") == F.lit(False), F.lit(False)),
        F.when(F.col("nomination.booked"), 0).when(F.col("nomination").isNotNull(), 1).otherwise(2),
        "line_seller_id",
    )
    return (
        offers.groupBy(F.col("offer.line_id").alias("line_id"), F.col("offer.seller_id").alias("seller_id"))
        .agg(F.min_by(F.struct(*offers.columns), order).alias("deal"))
        .where("line_id IS NOT NULL AND seller_id IS NOT NULL")
        .select("line_id", "seller_id", "deal.*")
    )


def live_line_deals(t: Tables) -> DataFrame:
    """The rows of :func:`line_deals` whose offer is live."""
    return line_deals(t).where(F.col("offer.is_deleted") == F.lit(False))
