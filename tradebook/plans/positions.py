"""Open positions: estimated exposure of uninvoiced bookings, and net positions per counterparty.

``open_exposure`` values every open booking (a booked, nominated nomination whose line is live,
undelivered and not cancelled) on both sides: from the live proformas of its line when there are
any, else as the nominated maximum times the deal price plus the job's extra costs of that side.

``open_position_by_counterparty`` nets the receivables aging against the payables aging per
counterparty name at one as-of date, so a company that both buys from and sells to the house
shows one net figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.config import ReportConfig
from tradebook.functions.numeric import money, zero_if_null
from tradebook.operators.dimensions import registry_slice
from tradebook.operators.lines import uninvoiced_bookings
from tradebook.plans.aging import job_costs_usd, payables_report, receivables_report
from tradebook.sources.tables import Tables, is_live

# Per side: deal price columns, where the deal currency and rate come from, extra-cost flag.
_SIDE_TERMS = {
    "seller": ("buy_price", "buy_price_usd", "offer", "is_to_seller"),
    "customer": ("sell_price", "sell_price_usd", "margin", "is_from_customer"),
}


def _usd(amount: Column, code: Column, rate: Column, peg: float) -> Column:
    return F.when(code == F.lit("AED"), amount / F.lit(peg)).otherwise(amount * rate)


def open_exposure(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Balance, total and paid of each open booking that its side has not invoiced, in deal currency and USD.

    ``basis`` is ``proforma`` when the line has live proformas of that side (their sums are
    used; paid counts NULL as 0), else ``estimate``: total and balance are the nominated maximum
    times the deal price plus the job's extra costs of the side (deleted cost rows included, as
    the aging reports count them) and nothing is paid. Amounts are rounded to cents.
    """
    peg = cfg.aed_peg
    ls = t.raw("line_sellers").select(
        "line_seller_id", F.col("currency_id").alias("offer_currency_id"), F.col("rate").alias("offer_rate")
    )
    margins = t.raw("margins").where(is_live()).select(
        "line_seller_id", "buy_price", "buy_price_usd", "sell_price", "sell_price_usd",
        F.col("currency_id").alias("margin_currency_id"), F.col("rate").alias("margin_rate"),
    )
    out = []
    for side, (price, price_usd, source, flag) in _SIDE_TERMS.items():
        noms = uninvoiced_bookings(t, side).select("nomination_id", "job_id", "line_id", "line_seller_id", "qty_max")
        bookings = noms.join(ls, "line_seller_id").join(margins, "line_seller_id", "left")
        proformas = (
            t.raw("proformas")
            .where(is_live() & (F.col("side") == F.lit(side)))
            .groupBy("line_id")
            .agg(
                F.sum("balance").alias("pf_balance"),
                F.sum("total").alias("pf_total"),
                F.sum(zero_if_null(F.col("paid"))).alias("pf_paid"),
            )
        )
        codes = registry_slice(t, None, {f"{source}_currency_id": "entity_id", "currency": "code"})
        rows = (
            bookings.join(proformas, "line_id", "left")
            .join(job_costs_usd(t, flag), "job_id", "left")
            .join(codes, f"{source}_currency_id", "left")
        )
        code, rate = F.col("currency"), F.col(f"{source}_rate")
        cost = zero_if_null(F.col("job_cost_usd"))
        estimate = F.col("qty_max") * F.col(price) + cost
        estimate_usd = F.when(code == F.lit("AED"), estimate / F.lit(peg)).otherwise(
            F.col("qty_max") * F.col(price_usd) + cost
        )
        has_pf = F.col("pf_total").isNotNull() | F.col("pf_balance").isNotNull() | (F.col("pf_paid") != F.lit(0))
        figures = {}
        for name, pf_col, est, est_usd in (
            ("balance", "pf_balance", estimate, estimate_usd),
            ("total", "pf_total", estimate, estimate_usd),
            ("paid", "pf_paid", F.lit(0.0), F.lit(0.0)),
        ):
            figures[name] = money(F.when(has_pf, F.col(pf_col)).otherwise(est))
            figures[f"{name}_usd"] = money(F.when(has_pf, _usd(F.col(pf_col), code, rate, peg)).otherwise(est_usd))
        out.append(
            rows.select(
                F.lit(side).alias("side"), "nomination_id", "job_id", "line_id", "currency",
                F.when(has_pf, F.lit("proforma")).otherwise(F.lit("estimate")).alias("basis"),
                *[v.alias(k) for k, v in figures.items()],
            )
        )
    return out[0].unionByName(out[1])


def party_key(name: Column) -> Column:
    """Counterparty key of a name: trimmed and lower-cased, so spellings of one company meet."""
    return F.lower(F.trim(name))


def open_position_by_counterparty(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per counterparty name: outstanding receivables and payables in USD at ``cfg.as_of``, the
    overdue part of each, and the net position (receivable minus payable)."""

    def per_party(report: DataFrame, name: str, prefix: str) -> DataFrame:
        overdue = F.col("overdue_days") > F.lit(0)
        return (
            report.where(F.col(name).isNotNull())
            .groupBy(party_key(F.col(name)).alias("party_key"))
            .agg(
                F.min(name).alias(f"{prefix}_name"),
                F.sum("outstanding_amount_usd").alias(prefix),
                F.sum(F.when(overdue, F.col("outstanding_amount_usd"))).alias(f"overdue_{prefix}"),
                F.count(F.lit(1)).alias(f"{prefix}_rows"),
            )
        )

    rec = per_party(receivables_report(t, cfg), "customer_name", "receivable_usd")
    pay = per_party(payables_report(t, cfg), "seller_name", "payable_usd")
    both = rec.join(pay, "party_key", "full")
    return both.select(
        F.coalesce(F.col("receivable_usd_name"), F.col("payable_usd_name")).alias("counterparty"),
        "party_key",
        money(F.col("receivable_usd")).alias("receivable_usd"),
        money(F.col("overdue_receivable_usd")).alias("overdue_receivable_usd"),
        money(F.col("payable_usd")).alias("payable_usd"),
        money(F.col("overdue_payable_usd")).alias("overdue_payable_usd"),
        money(zero_if_null(F.col("receivable_usd")) - zero_if_null(F.col("payable_usd"))).alias("net_position_usd"),
        F.coalesce(F.col("receivable_usd_rows"), F.lit(0)).alias("receivable_rows"),
        F.coalesce(F.col("payable_usd_rows"), F.lit(0)).alias("payable_rows"),
        F.lit(cfg.as_of).alias("as_of"),
    )


# Overdue-day buckets of the aging summary: (first day, last day, column); None is open-ended.
AGING_BUCKETS = (
    (None, 0, "not_due_usd"),
    (1, 30, "overdue_1_30_usd"),
    (31, 60, "overdue_31_60_usd"),
    (61, 90, "overdue_61_90_usd"),
    (91, None, "overdue_over_90_usd"),
)


def in_bucket(days: Column, first: int | None, last: int | None) -> Column:
    """Whether ``days`` lies from ``first`` to ``last``; None leaves that end open."""
    cond = days.isNotNull()
    if first is not None:
        cond = cond & (days >= F.lit(first))
    if last is not None:
        cond = cond & (days <= F.lit(last))
    return cond


def aging_buckets(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Outstanding USD per side and counterparty at ``cfg.as_of``, split by days past due:
    not yet due, 1-30, 31-60, 61-90 and over 90 days, plus rows that are not aged (booked and
    partly booked jobs) and the total. Reads the payables and receivables aging reports."""
    parts = []
    for side, report, name in (
        ("seller", payables_report(t, cfg), "seller_name"),
        ("customer", receivables_report(t, cfg), "customer_name"),
    ):
        days, amount = F.col("overdue_days"), F.col("outstanding_amount_usd")
        parts.append(
            report.groupBy(F.lit(side).alias("side"), F.col(name).alias("counterparty")).agg(
                *[F.sum(F.when(in_bucket(days, a, b), amount)).alias(col) for a, b, col in AGING_BUCKETS],
                F.sum(F.when(days.isNull(), amount)).alias("unaged_usd"),
                F.sum(amount).alias("total_usd"),
                F.count(F.lit(1)).alias("rows"),
            )
        )
    out = parts[0].unionByName(parts[1])
    money_cols = [c for _, _, c in AGING_BUCKETS] + ["unaged_usd", "total_usd"]
    return out.withColumns({c: money(F.col(c)) for c in money_cols}).withColumn("as_of", F.lit(cfg.as_of))
