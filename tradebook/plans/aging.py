"""Payables and receivables aging at an as-of date.

Each report stacks two kinds of rows:

* booked items -- open nominations not yet invoiced, valued by their proforma or estimated as
  maximum quantity times deal price plus the job's extra costs, labelled 'Uninvoiced';
* invoiced items -- current live documents with non-zero totals on jobs that are booked,
  delivered, or cancelled with a penalty.

Payables sums the stacked rows over 19 attributes; receivables takes them as a set and collapses
them per invoice, aged from the earliest due date. Both are sorted by job number, descending.
Each booking and document counts once: a line's advances are added up before they are joined, and
a line has one deal with its seller.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.config import ReportConfig
from tradebook.functions.codes import code_number
from tradebook.functions.dates import add_days, as_of_date, day
from tradebook.functions.labels import (
    AGING_STATUS,
    CUSTOMER_INVOICE_STATUS,
    PAYABLE_TYPE,
    SELLER_INVOICE_STATUS,
    decode,
)
from tradebook.functions.numeric import money, null
from tradebook.operators.deals import line_deals
from tradebook.operators.dimensions import registry_slice
from tradebook.operators.documents import earliest_live_delivery, side_documents
from tradebook.operators.lines import uninvoiced_bookings
from tradebook.sources.tables import Tables, is_live


# Receivables write the lost-stem status without a space.
RECEIVABLES_STATUS = {**AGING_STATUS, 1500: "LostStem"}

# Attribute columns of the payables report, in report order, then its measures.
PAYABLES_KEYS = [
    "seller_invoice_number", "seller_name", "customer_group_name", "broker_name", "seller_group",
    "job_number", "payment_due_date", "invoice_date", "overdue_days", "vessel", "port_name",
    "assignee", "delivery_date", "expected_payment_date", "currency", "invoice_status",
    "cancellation_status", "job_status", "payment_status",
]
PAYABLES_MEASURES = [
    "outstanding_amount", "outstanding_amount_usd", "invoice_amount", "invoice_amount_usd",
    "amount_paid_so_far", "amount_paid_so_far_usd",
]
PAYABLES_COLUMNS = [
    "seller_name", "customer_group_name", "broker_name", "seller_group", "job_number",
    "seller_invoice_number", "payment_due_date", "invoice_date", "overdue_days",
    "outstanding_amount", "outstanding_amount_usd", "invoice_amount", "invoice_amount_usd",
    "amount_paid_so_far", "amount_paid_so_far_usd", "vessel", "port_name", "assignee",
    "delivery_date", "expected_payment_date", "currency", "invoice_status", "cancellation_status",
    "job_status", "payment_status", "filter_date",
]
RECEIVABLES_MEASURES = [
    "outstanding_amount", "outstanding_amount_usd", "invoice_amount", "invoice_amount_usd",
    "amount_received_so_far", "amount_received_so_far_usd",
]
RECEIVABLES_COLUMNS = [
    "customer_name", "customer_group", "financing_facility", "job_number", "invoice_number",
    "payment_due_date", "invoice_date", "overdue_days", "outstanding_amount",
    "outstanding_amount_usd", "invoice_amount", "invoice_amount_usd", "amount_received_so_far",
    "amount_received_so_far_usd", "delivery_date", "expected_payment_received_date", "currency",
    "vessel", "port_name", "assignee", "invoice_status", "cancellation_status", "job_status",
    "filter_date",
]


def _usd(amount: Column, code: Column, rate: Column, peg: float) -> Column:
    return F.when(code == F.lit("AED"), amount / F.lit(peg)).otherwise(amount * rate)


def _names(t: Tables, out: str, live_only: bool = False) -> DataFrame:
    cols = {f"{out}_id": "entity_id", out: "name"}
    if live_only:
        cols[f"{out}_deleted"] = "is_deleted"
        dim = registry_slice(t, None, cols)
        return dim.where(F.col(f"{out}_deleted") == F.lit(False)).drop(f"{out}_deleted")
    return registry_slice(t, None, cols)


def job_attributes(t: Tables, inner_places: bool, live_customer: bool) -> DataFrame:
    """Jobs with code, status, start, customer and the names of vessel, port, trader and customer
    group. ``inner_places`` drops jobs whose vessel, port or trader is unknown."""
    jobs = t.raw("jobs").select(
        "job_id",
        F.col("code").alias("job_number"),
        F.col("status").alias("job_status_code"),
        "delivery_start_at",
        "customer_id",
        "vessel_id",
        "port_id",
        "trader_id",
    )
    how = "inner" if inner_places else "left"
    jobs = (
        jobs.join(_names(t, "vessel"), "vessel_id", how)
        .join(_names(t, "port_name"), F.col("port_id") == F.col("port_name_id"), how)
        .join(_names(t, "assignee"), F.col("trader_id") == F.col("assignee_id"), how)
    )
    customers = registry_slice(
        t, None, {"customer_id": "entity_id", "customer_name": "name", "_group": "group_id", "_c_del": "is_deleted"}
    )
    groups = registry_slice(t, None, {"_group": "entity_id", "customer_group": "name", "_g_del": "is_deleted"})
    if live_customer:
        customers = customers.where(F.col("_c_del") == F.lit(False))
        groups = groups.where(F.col("_g_del") == F.lit(False))
    jobs = jobs.join(customers, "customer_id", "left").join(groups, "_group", "left")
    return jobs.drop("_group", "_c_del", "_g_del", "vessel_id", "port_name_id", "assignee_id")


def _advances(t: Tables, side: str, key: str, live_only: bool = True) -> DataFrame:
    """The proforma advances of one side added up per ``key``, with the earliest due date."""
    advances = t.raw("proformas").where(F.col("side") == side)
    if live_only:
        advances = advances.where(is_live())
    return advances.groupBy(key).agg(
        F.min("due_at").alias("pf_due_at"), *[F.sum(c).alias(f"pf_{c}") for c in ("balance", "total", "paid")]
    )


def job_costs_usd(t: Tables, flag: str) -> DataFrame:
    """(job_id, job_cost_usd): USD extra costs per job on one side, deleted rows included, as
    the aging reports have always counted them."""
    return (
        t.raw("misc_costs")
        .where(F.col(flag) == F.lit(True))
        .groupBy("job_id")
        .agg(F.sum("amount_usd").alias("job_cost_usd"))
    )


def _booked_status_filter(status: Column, delivered: Column) -> Column:
    """Partly booked, booked or partly delivered jobs, or delivered jobs whose line is not."""
    return status.isin(700, 800, 900) | ((status == F.lit(1000)) & (delivered == F.lit(False)))


def _invoiced_status_filter(status: Column, penalty: Column) -> Column:
    return status.isin(700, 800, 900, 1000) | ((status == F.lit(9000)) & penalty)


def _overdue(as_of: _dt.date | None, due: Column) -> Column:
    return F.datediff(as_of_date(as_of), due)


# ---------------------------------------------------------------------------------------------
# Payables


def booked_payable_items(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Aging rows of open seller bookings, valued by proforma or estimate, labelled Uninvoiced."""
    peg = cfg.aed_peg
    noms = uninvoiced_bookings(t, "seller").select(
        "nomination_id", "job_id", "line_id", "line_seller_id", "qty_max", "seller_credit_days"
    )
    ls = t.raw("line_sellers").select(
        "line_seller_id", F.col("seller_id").alias("ls_seller_id"), F.col("currency_id").alias("offer_currency_id"),
        F.col("rate").alias("offer_rate"),
    )
    lines = t.raw("fuel_lines").select(
        "line_id", F.col("seller_id").alias("line_seller"), "is_delivered", "is_cancelled",
    )
    margins = t.raw("margins").select("line_seller_id", "buy_price", "buy_price_usd")
    currency = registry_slice(t, None, {"offer_currency_id": "entity_id", "currency": "code"})
    brokers = t.raw("brokerage").where(is_live() & F.col("seller_broker_id").isNotNull()).groupBy("line_id").agg(
        F.max_by("seller_broker_id", "brokerage_id").alias("broker_name_id")
    )
    rows = (
        noms.join(line_deals(t).select("line_seller_id"), "line_seller_id", "left_semi")
        .join(ls, "line_seller_id")
        .join(job_attributes(t, inner_places=False, live_customer=True), "job_id")
        .join(lines, "line_id")
        .where(F.col("line_seller") == F.col("ls_seller_id"))
        .join(margins, "line_seller_id")
        .join(currency, "offer_currency_id")
        .join(job_costs_usd(t, "is_to_seller"), "job_id", "left")
        .join(_advances(t, "seller", "line_id"), "line_id", "left")
        .join(brokers, "line_id", "left")
        .join(_names(t, "broker_name", live_only=True), "broker_name_id", "left")
        .join(_names(t, "seller_name"), F.col("line_seller") == F.col("seller_name_id"), "left")
    )
    rows = rows.join(
        registry_slice(t, None, {"seller_name_id": "entity_id", "_seller_group_id": "group_id"}).withColumnRenamed(
            "seller_name_id", "_sid"
        ),
        F.col("line_seller") == F.col("_sid"),
        "left",
    ).join(_names(t, "seller_group"), F.col("_seller_group_id") == F.col("seller_group_id"), "left")
    rows = rows.where(_booked_status_filter(F.col("job_status_code"), F.col("is_delivered")))

    estimable = (F.col("is_delivered") == F.lit(False)) | (F.col("is_cancelled") == F.lit(True))
    code, rate = F.col("currency"), F.col("offer_rate")
    estimate = F.col("qty_max") * F.col("buy_price") + F.coalesce(F.col("job_cost_usd"), F.lit(0.0))
    estimate_usd_rate = F.col("qty_max") * F.col("buy_price_usd") + F.coalesce(F.col("job_cost_usd"), F.lit(0.0))
    estimate_usd = F.when(code == F.lit("AED"), estimate / F.lit(peg)).otherwise(estimate_usd_rate)

    def from_proforma(col: str, local: Column, usd: Column) -> tuple[Column, Column]:
        pfc = F.col(col)
        amount = F.when(estimable & pfc.isNotNull(), money(pfc)).when(estimable, local).otherwise(F.lit(0.0))
        amount_usd = F.when(estimable & pfc.isNotNull(), money(_usd(pfc, code, rate, peg))).when(
            estimable, usd
        ).otherwise(F.lit(0.0))
        return amount, amount_usd

    out_amt, out_usd = from_proforma("pf_balance", estimate, estimate_usd)
    inv_amt, inv_usd = from_proforma("pf_total", estimate, estimate_usd)
    paid = F.when(estimable & F.col("pf_paid").isNotNull(), money(F.col("pf_paid"))).otherwise(F.lit(0.0))
    paid_usd = F.when(
        estimable & F.col("pf_paid").isNotNull(), money(_usd(F.col("pf_paid"), code, rate, peg))
    ).otherwise(F.lit(0.0))
    due = F.coalesce(day(F.col("pf_due_at")), add_days(F.col("delivery_start_at"), F.col("seller_credit_days")))
    return rows.select(
        "seller_name",
        F.col("customer_group").alias("customer_group_name"),
        "broker_name",
        "seller_group",
        "job_number",
        null("string").alias("seller_invoice_number"),
        due.alias("payment_due_date"),
        null("date").alias("invoice_date"),
        null("int").alias("overdue_days"),
        out_amt.alias("outstanding_amount"),
        out_usd.alias("outstanding_amount_usd"),
        inv_amt.alias("invoice_amount"),
        inv_usd.alias("invoice_amount_usd"),
        paid.alias("amount_paid_so_far"),
        paid_usd.alias("amount_paid_so_far_usd"),
        "vessel",
        "port_name",
        "assignee",
        day(F.col("delivery_start_at")).alias("delivery_date"),
        null("date").alias("expected_payment_date"),
        "currency",
        F.lit("Uninvoiced").alias("invoice_status"),
        null("string").alias("cancellation_status"),
        decode(F.col("job_status_code"), AGING_STATUS).alias("job_status"),
        null("string").alias("payment_status"),
    )


def _invoice_lines(t: Tables, side: str) -> DataFrame:
    """Current live documents of one side with non-zero total and subtotal, on live, not-lost
    lines of live jobs."""
    lines = t.raw("fuel_lines").where(is_live() & (F.col("is_lost") == F.lit(False))).select("line_id")
    jobs = t.raw("jobs").where(is_live()).select("job_id")
    return (
        side_documents(t, side)
        .join(lines, "line_id", "left_semi")
        .join(jobs, "job_id", "left_semi")
        .where((F.col("total") != F.lit(0)) & (F.col("subtotal") != F.lit(0)))
    )


def _job_lines(t: Tables) -> DataFrame:
    return t.raw("fuel_lines").select(
        F.col("job_id").alias("l_job_id"),
        "line_id",
        F.col("seller_id").alias("line_seller"),
        "is_cancelled",
        "cancel_type",
        "is_delivered",
    )


def _with_penalty() -> Column:
    return F.coalesce(F.col("cancel_type") == F.lit(0), F.lit(False))


def _payable_documents(t: Tables) -> DataFrame:
    """Seller documents on booked, delivered or penalty-cancelled jobs, with all that either payables report shows."""
    docs = _invoice_lines(t, "seller").select(
        F.col("line_id").alias("d_line_id"), F.col("seller_id").alias("d_seller_id"), "counterparty_id", "number",
        "due_at", "invoiced_at", "approved_at", "expected_at", "balance", "total", "status", "settlement_type",
    )
    offers = line_deals(t).select(
        F.col("line_id").alias("o_line_id"), F.col("seller_id").alias("o_seller_id"),
        F.col("offer.currency_id").alias("offer_currency_id"), F.col("offer.rate").alias("offer_rate"),
    )
    currency = registry_slice(t, None, {"offer_currency_id": "entity_id", "currency": "code"})
    advances = _advances(t, "seller", "line_id").select(F.col("line_id").alias("d_line_id"), "pf_paid")
    deliveries = earliest_live_delivery(t).select(
        F.col("line_id").alias("d_line_id"), F.col("first_delivered_at").alias("delivered_at")
    )
    rows = (
        job_attributes(t, inner_places=True, live_customer=True)
        .join(_job_lines(t), F.col("l_job_id") == F.col("job_id"))
        .join(offers, (F.col("o_line_id") == F.col("line_id")) & (F.col("o_seller_id") == F.col("line_seller")))
        .join(currency, "offer_currency_id")
        .join(docs, F.col("d_line_id") == F.col("line_id"), "left")
        .join(advances, "d_line_id", "left")
        .join(deliveries, "d_line_id", "left")
        .join(_names(t, "seller_name"), F.col("d_seller_id") == F.col("seller_name_id"), "left")
        .join(_names(t, "broker_name", live_only=True), F.col("counterparty_id") == F.col("broker_name_id"), "left")
    )
    rows = rows.join(
        registry_slice(t, None, {"_sid": "entity_id", "_seller_group_id": "group_id"}),
        F.col("d_seller_id") == F.col("_sid"),
        "left",
    ).join(_names(t, "seller_group"), F.col("_seller_group_id") == F.col("seller_group_id"), "left")
    return rows.where(_invoiced_status_filter(F.col("job_status_code"), _with_penalty())).select(
        "seller_name", "customer_group", "broker_name", "seller_group", "job_number", "number", "due_at", "invoiced_at",
        "approved_at", "expected_at", "delivered_at", "balance", "total", "pf_paid", "currency", "offer_rate", "vessel",
        "port_name", "assignee", "status", "settlement_type", "job_status_code", "is_cancelled", "cancel_type",
    )


def invoiced_payable_items(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct aging rows of seller documents on booked, delivered or penalty-cancelled jobs."""
    peg = cfg.aed_peg
    rows = t.shared("payable_documents", lambda: _payable_documents(t))
    penalty = _with_penalty()
    code, rate = F.col("currency"), F.col("offer_rate")
    settled = F.coalesce(F.col("total") - F.col("balance"), F.lit(0.0))
    paid = F.when(F.col("pf_paid").isNotNull(), F.col("pf_paid") + settled).otherwise(settled)
    if cfg.profile == "export":
        delivery = day(F.col("delivered_at"))
    else:
        delivery = F.when(
            penalty & (F.col("is_cancelled") == F.lit(True)), day(F.col("approved_at"))
        ).otherwise(day(F.col("delivered_at")))
    return rows.select(
        "seller_name",
        F.col("customer_group").alias("customer_group_name"),
        "broker_name",
        "seller_group",
        "job_number",
        F.col("number").alias("seller_invoice_number"),
        day(F.col("due_at")).alias("payment_due_date"),
        day(F.col("invoiced_at")).alias("invoice_date"),
        _overdue(cfg.as_of, day(F.col("due_at"))).alias("overdue_days"),
        money(F.col("balance")).alias("outstanding_amount"),
        money(_usd(F.col("balance"), code, rate, peg)).alias("outstanding_amount_usd"),
        money(F.col("total")).alias("invoice_amount"),
        money(_usd(F.col("total"), code, rate, peg)).alias("invoice_amount_usd"),
        money(paid).alias("amount_paid_so_far"),
        money(_usd(paid, code, rate, peg)).alias("amount_paid_so_far_usd"),
        "vessel",
        "port_name",
        "assignee",
        delivery.alias("delivery_date"),
        day(F.col("expected_at")).alias("expected_payment_date"),
        "currency",
        decode(F.coalesce(F.col("status"), F.lit(0)), SELLER_INVOICE_STATUS).alias("invoice_status"),
        F.when(penalty, F.lit("With Penalty")).alias("cancellation_status"),
        decode(F.col("job_status_code"), AGING_STATUS).alias("job_status"),
        decode(F.coalesce(F.col("settlement_type"), F.lit(0)), PAYABLE_TYPE).alias("payment_status"),
    ).distinct()


def _by_job_number(df: DataFrame) -> DataFrame:
    """Sort by the number in the job code, descending; unparsable codes last."""
    return df.orderBy(code_number(F.col("job_number")).desc_nulls_last(), F.col("job_number"))


def payables_report(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """What is owed to sellers at ``cfg.as_of``: booked and invoiced rows summed over their 19
    attributes, aged, without rows that name no seller, sorted by job number."""
    stacked = booked_payable_items(t, cfg).unionByName(invoiced_payable_items(t, cfg))
    grouped = stacked.groupBy(*PAYABLES_KEYS).agg(*[F.sum(m).alias(m) for m in PAYABLES_MEASURES])
    overdue = (
        F.when(F.col("job_status").isin("Booked", "Partly Booked"), null("int"))
        .when(F.col("invoice_status") == F.lit("Paid"), F.lit(0))
        .otherwise(F.col("overdue_days"))
    )
    report = (
        grouped.where(F.col("seller_name").isNotNull())
        .withColumn("overdue_days", overdue)
        .withColumn("filter_date", F.coalesce(F.col("expected_payment_date"), F.col("payment_due_date")))
        .select(*PAYABLES_COLUMNS)
    )
    return _by_job_number(report)


def payables_export(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The payables aging with the plain delivery date."""
    return payables_report(t, cfg.export())


# ---------------------------------------------------------------------------------------------
# Receivables


def booked_receivable_items(
    t: Tables, cfg: ReportConfig = ReportConfig(), facilities: DataFrame | None = None
) -> DataFrame:
    """Aging rows of open customer bookings, valued by proforma or estimate, labelled Uninvoiced."""
    peg = cfg.aed_peg
    noms = uninvoiced_bookings(t, "customer").select(
        "nomination_id", "job_id", "line_id", "line_seller_id", "qty_max", "customer_credit_days"
    )
    margins = t.raw("margins").where(is_live()).select(
        "line_seller_id", "sell_price", "sell_price_usd", F.col("rate").alias("margin_rate"),
        F.col("currency_id").alias("margin_currency_id"),
    )
    currency = registry_slice(t, None, {"margin_currency_id": "entity_id", "currency_code": "code"})
    lines = t.raw("fuel_lines").select("line_id", "is_delivered")
    rows = (
        noms.join(margins, "line_seller_id")
        .join(_advances(t, "customer", "nomination_id"), "nomination_id", "left")
        .join(job_attributes(t, inner_places=True, live_customer=False), "job_id")
        .where(F.col("customer_name").isNotNull())
        .join(lines, "line_id")
        .join(job_costs_usd(t, "is_from_customer"), "job_id", "left")
        .join(currency, "margin_currency_id")
    )
    rows = _with_facility(rows, facilities)
    rows = rows.where(_booked_status_filter(F.col("job_status_code"), F.col("is_delivered")))
    code, rate = F.col("currency_code"), F.col("margin_rate")
    cost = F.col("job_cost_usd")
    local = money(F.col("qty_max") * F.col("sell_price") + F.coalesce(cost, F.lit(0.0)))
    usd_base = F.col("qty_max") * F.col("sell_price_usd") + F.coalesce(cost, F.lit(0.0))
    aed = money((F.col("qty_max") * F.col("sell_price") + F.coalesce(cost, F.lit(0.0))) / F.lit(peg))
    # The established report applies the margin's rate again to the USD price in the outstanding
    # figure only; fix_defects applies it once.
    outstanding_usd_other = money(usd_base) if cfg.fix_defects else money(
        F.when(cost.isNull(), F.col("qty_max") * F.col("sell_price_usd") * rate).otherwise(usd_base * rate)
    )
    est_out_usd = F.when(code == F.lit("AED"), aed).otherwise(outstanding_usd_other)
    est_inv_usd = F.when(code == F.lit("AED"), aed).otherwise(money(usd_base))

    def pick(col: str, estimate: Column, estimate_usd: Column) -> tuple[Column, Column]:
        pfc = F.col(col)
        return (
            F.when(pfc.isNotNull(), money(pfc)).otherwise(estimate),
            F.when(pfc.isNotNull(), money(_usd(pfc, code, rate, peg))).otherwise(estimate_usd),
        )

    out_amt, out_usd = pick("pf_balance", local, est_out_usd)
    inv_amt, inv_usd = pick("pf_total", local, est_inv_usd)
    received = F.coalesce(F.col("pf_paid"), F.lit(0.0))
    received_usd = F.when(F.col("pf_paid").isNotNull(), money(_usd(F.col("pf_paid"), code, rate, peg))).otherwise(
        F.lit(0.0)
    )
    due = F.coalesce(day(F.col("pf_due_at")), add_days(F.col("delivery_start_at"), F.col("customer_credit_days")))
    return rows.select(
        "customer_name",
        "customer_group",
        "financing_facility",
        "job_number",
        null("string").alias("invoice_number"),
        due.alias("payment_due_date"),
        null("date").alias("invoice_date"),
        null("int").alias("overdue_days"),
        out_amt.alias("outstanding_amount"),
        out_usd.alias("outstanding_amount_usd"),
        inv_amt.alias("invoice_amount"),
        inv_usd.alias("invoice_amount_usd"),
        received.alias("amount_received_so_far"),
        received_usd.alias("amount_received_so_far_usd"),
        "vessel",
        "port_name",
        "assignee",
        day(F.col("delivery_start_at")).alias("delivery_date"),
        null("date").alias("expected_payment_received_date"),
        F.col("currency_code").alias("currency"),
        F.lit("Uninvoiced").alias("invoice_status"),
        null("string").alias("cancellation_status"),
        decode(F.col("job_status_code"), RECEIVABLES_STATUS).alias("job_status"),
    )


def _with_facility(rows: DataFrame, facilities: DataFrame | None) -> DataFrame:
    if facilities is None:
        return rows.withColumn("financing_facility", null("string"))
    return rows.join(facilities.select("customer_id", "financing_facility"), "customer_id", "left")


def _receivable_documents(t: Tables, live_advances: bool) -> DataFrame:
    """Customer documents on booked, delivered or penalty-cancelled jobs, with all that either receivables report shows."""
    docs = _invoice_lines(t, "customer").select(
        F.col("line_id").alias("d_line_id"), F.col("job_id").alias("d_job_id"), "margin_id", "number", "due_at",
        "approved_at", "expected_at", "balance", "total", "status", "type",
    )
    margins = t.raw("margins").select(
        F.col("margin_id").alias("m_margin_id"), F.col("job_id").alias("m_job_id"), F.col("rate").alias("margin_rate"),
        F.col("currency_id").alias("margin_currency_id"),
    )
    currency = registry_slice(t, None, {"margin_currency_id": "entity_id", "currency_code": "code"})
    advances = _advances(t, "customer", "line_id", live_only=live_advances).select(F.col("line_id").alias("d_line_id"), "pf_paid")
    deliveries = earliest_live_delivery(t).select(
        F.col("line_id").alias("d_line_id"), F.col("first_delivered_at").alias("delivered_at")
    )
    rows = (
        job_attributes(t, inner_places=True, live_customer=False)
        .where(F.col("customer_name").isNotNull())
        .join(_job_lines(t), F.col("l_job_id") == F.col("job_id"))
        .join(docs, F.col("d_line_id") == F.col("line_id"))
        .join(margins, (F.col("m_margin_id") == F.col("margin_id")) & (F.col("m_job_id") == F.col("job_id")))
        .join(currency, "margin_currency_id")
        .join(advances, "d_line_id", "left")
        .join(deliveries, "d_line_id", "left")
    )
    return rows.where(_invoiced_status_filter(F.col("job_status_code"), _with_penalty())).select(
        "customer_id", "customer_name", "customer_group", "job_number", "number", "due_at", "approved_at", "expected_at",
        "delivered_at", "balance", "total", "pf_paid", "currency_code", "margin_rate", "vessel", "port_name", "assignee",
        "status", "type", "job_status_code", "is_cancelled", "cancel_type",
    )


def invoiced_receivable_items(
    t: Tables, cfg: ReportConfig = ReportConfig(), facilities: DataFrame | None = None
) -> DataFrame:
    """Distinct aging rows of customer documents on booked, delivered or penalty-cancelled jobs."""
    peg = cfg.aed_peg
    rows = t.shared("receivable_documents", lambda: _receivable_documents(t, cfg.fix_defects), cfg.fix_defects)
    rows = _with_facility(rows, facilities)
    penalty = _with_penalty()
    code, rate = F.col("currency_code"), F.col("margin_rate")
    settled = F.coalesce(F.col("total"), F.lit(0.0)) - F.coalesce(F.col("balance"), F.lit(0.0))
    received = F.when(F.col("pf_paid").isNotNull(), settled + F.col("pf_paid")).otherwise(settled)
    if cfg.profile == "export":
        delivery = day(F.col("delivered_at"))
    else:
        delivery = F.when(
            penalty & (F.col("is_cancelled") == F.lit(True)), day(F.col("approved_at"))
        ).otherwise(day(F.col("delivered_at")))
    status = F.when(F.col("type").isNull(), F.lit("Uninvoiced")).otherwise(
        decode(F.col("status"), CUSTOMER_INVOICE_STATUS)
    )
    return rows.select(
        "customer_name",
        "customer_group",
        "financing_facility",
        "job_number",
        F.col("number").alias("invoice_number"),
        day(F.col("due_at")).alias("payment_due_date"),
        day(F.col("approved_at")).alias("invoice_date"),
        _overdue(cfg.as_of, day(F.col("due_at"))).alias("overdue_days"),
        money(F.col("balance")).alias("outstanding_amount"),
        money(_usd(F.col("balance"), code, rate, peg)).alias("outstanding_amount_usd"),
        money(F.col("total")).alias("invoice_amount"),
        money(_usd(F.col("total"), code, rate, peg)).alias("invoice_amount_usd"),
        received.alias("amount_received_so_far"),
        money(_usd(received, code, rate, peg)).alias("amount_received_so_far_usd"),
        "vessel",
        "port_name",
        "assignee",
        delivery.alias("delivery_date"),
        day(F.col("expected_at")).alias("expected_payment_received_date"),
        F.col("currency_code").alias("currency"),
        status.alias("invoice_status"),
        F.when(penalty, F.lit("With Penalty")).alias("cancellation_status"),
        decode(F.col("job_status_code"), RECEIVABLES_STATUS).alias("job_status"),
    ).distinct()


RECEIVABLES_GROUP = [
    "customer_name", "financing_facility", "customer_group", "job_number", "invoice_number",
    "payment_due_date", "invoice_date", "expected_payment_received_date", "currency",
    "invoice_status", "cancellation_status", "job_status", "vessel", "port_name", "assignee",
]


def receivables_report(
    t: Tables, cfg: ReportConfig = ReportConfig(), facilities: DataFrame | None = None
) -> DataFrame:
    """What customers owe at ``cfg.as_of``: booked and invoiced rows as a set, collapsed per
    invoice (job number when there is none) and aged from its earliest due date.

    ``facilities`` (customer_id, financing_facility) names each customer's financing facility;
    without it the column is NULL.
    """
    rows = booked_receivable_items(t, cfg, facilities).unionByName(
        invoiced_receivable_items(t, cfg, facilities)
    ).distinct()
    key = F.coalesce(F.col("invoice_number"), F.col("job_number"))
    # Earliest dates per invoice key: an aggregate joined back, so each key is reduced map-side.
    firsts = rows.groupBy(key.alias("_key")).agg(
        F.min("payment_due_date").alias("_min_due"), F.min("invoice_date").alias("_min_invoice")
    )
    rows = rows.join(firsts, key == F.col("_key"), "left").withColumn(
        "payment_due_date", F.col("_min_due")
    ).withColumn("invoice_date", F.col("_min_invoice"))
    grouped = rows.groupBy(*RECEIVABLES_GROUP).agg(
        *[F.sum(m).alias(m) for m in RECEIVABLES_MEASURES], F.max("delivery_date").alias("delivery_date")
    )
    overdue = (
        F.when(F.col("job_status").isin("Booked", "Partly Booked"), null("int"))
        .when(F.col("invoice_status") == F.lit("Received"), F.lit(0))
        .otherwise(_overdue(cfg.as_of, F.col("payment_due_date")))
    )
    report = grouped.withColumn("overdue_days", overdue).withColumn(
        "filter_date", F.coalesce(F.col("expected_payment_received_date"), F.col("payment_due_date"))
    )
    columns = RECEIVABLES_COLUMNS
    if cfg.profile == "export":
        columns = [c for c in columns if c != "filter_date"]
    return _by_job_number(report.select(*columns))


def receivables_export(
    t: Tables, cfg: ReportConfig = ReportConfig(), facilities: DataFrame | None = None
) -> DataFrame:
    """The receivables aging with the plain delivery date and no filter date."""
    return receivables_report(t, cfg.export(), facilities)


def first_financing_facility(t: Tables) -> DataFrame:
    """(customer_id, financing_facility): the facility named on each customer's earliest live
    credit review (ties broken by review id); a deleted facility gives NULL."""
    first = (
        t.raw("credit_reviews")
        .where(is_live())
        .groupBy("customer_id")
        .agg(F.min(F.struct("created_at", "review_id", "facility_id")).alias("f"))
        .select("customer_id", F.col("f.facility_id").alias("facility_id"))
    )
    names = t.raw("facilities").where(is_live()).select("facility_id", F.col("name").alias("financing_facility"))
    return first.join(names, "facility_id", "left").select("customer_id", "financing_facility")
