"""Management (profitability) reports: per job, per fuel line, and unaggregated detail.

The reports stack two kinds of rows over jobs that are partly booked, booked, partly delivered,
delivered or cancelled (status 650, 700, 800, 900, 1000, 9000):

* base lines -- one per live fuel line with a deal, valued per side (open lines at maximum quantity
  times deal price plus the deal's extra cost, realised lines at their invoices' rebuilt figures).
  A line's invoices of both sides, deliveries and brokerage are added up in one pass, so none of
  them counts twice;
* notes -- customer and seller credit and debit notes, signed and priced.

Invoice lines carry merged-invoice allocations (header charges, rebuilt totals and payments net of
tax, see ``tradebook.operators.allocation``) and the proforma advances of their line.

By default the figures reproduce the established reports; ``ReportConfig.fix_defects`` switches
the known slip of a backward-only header fill to its corrected form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.config import ReportConfig
from tradebook.functions.dates import add_days, day
from tradebook.functions.labels import (
    CANCEL_TYPE,
    INVOICE_TYPE,
    MANAGEMENT_STATUS,
    TRADE_TYPE,
    decode,
)
from tradebook.functions.numeric import money, null, round_half_away, safe_divide, zero_if_null
from tradebook.functions.units import to_tonnes
from tradebook.operators.allocation import (
    proforma_rows,
    with_advances,
    with_allocated_charges,
    with_description,
    with_line_advances,
    with_net_paid,
    with_rebuilt_totals,
)
from tradebook.operators.deals import live_line_deals
from tradebook.operators.dimensions import registry_slice
from tradebook.operators.documents import documents, side_documents, signed, with_payee
from tradebook.operators.lines import (
    line_deliveries,
    drop_trade_type_counts,
    latest_brokerage,
    segment_of,
    stage,
    trade_type_counts,
    trade_types_from_counts,
)
from tradebook.operators.performance import customer_payment_performance
from tradebook.operators.rollups import settlement_status
from tradebook.operators.stacking import stacked
from tradebook.sources.tables import Tables, is_live

MANAGED_STATUSES = (650, 700, 800, 900, 1000, 9000)
REPORTED_LABELS = ("Partly Booked", "Booked", "Partly Delivered", "Delivered", "Cancelled Stem")


def _usd(amount: Column, code: Column, rate: Column, peg: float) -> Column:
    return F.when(code == F.lit("AED"), amount / F.lit(peg)).otherwise(amount * rate)


def _live_codes(t: Tables, id_col: str, out: str) -> DataFrame:
    dim = registry_slice(t, None, {id_col: "entity_id", out: "code", "_d": "is_deleted"})
    return dim.where(F.col("_d") == F.lit(False)).drop("_d")


def _names(t: Tables, id_col: str, out: str, extra: dict[str, str] | None = None) -> DataFrame:
    cols = {id_col: "entity_id", out: "name"}
    cols.update(extra or {})
    return registry_slice(t, None, cols)


# ---------------------------------------------------------------------------------------------
# Document lines


def live_lines(t: Tables) -> DataFrame:
    """Ids of the lines that are neither deleted nor lost."""
    return t.raw("fuel_lines").where(is_live() & (F.col("is_lost") == F.lit(False))).select("line_id")


def invoice_lines(t: Tables, side: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Allocated type-0 invoice lines of one side (see ``build_invoice_lines``)."""
    return all_invoice_lines(t, cfg).where(F.col("side") == side)


def all_invoice_lines(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Allocated type-0 invoice lines of both sides, built once per ``Tables`` object."""
    return t.memo(("invoice_lines", cfg), lambda: build_invoice_lines(t, cfg))


def build_invoice_lines(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Type-0 invoice rows of both sides on live, not-lost lines, with header charges allocated,
    subtotal and total rebuilt for merged invoices (stored for unmerged ones), the payment net of
    tax and the line's proforma advances added.

    Columns: id, side, job_id, line_id, number, merge_code, currency_id, rate, price, qty,
    settlement_type, due_at, approved_at, settled_at, acknowledged_at, margin_id, seller_id,
    counterparty_id, additional, vat, discount, subtotal, total, net_paid, advance, paid.
    """
    whole = cfg.whole_group_fill or cfg.fix_defects
    docs = documents(t).where(F.col("type") == 0)
    # All that a document takes from its line is joined first, while the documents lie by line.
    reported = live_lines(t).distinct().withColumn("_reported", F.lit(True))
    rows = with_line_advances(with_description(docs, t), t, whole).join(reported, "line_id", "left")
    rows = with_advances(with_net_paid(with_rebuilt_totals(with_allocated_charges(rows, whole)), whole))
    # Documents are shared out over all their lines before lines without a report drop out.
    rows = rows.where("_reported")
    merged = F.col("merge_code").isNotNull()
    total = F.when(merged, F.col("rebuilt_total")).otherwise(F.col("total"))
    paid = F.when(total == F.lit(0), F.lit(0.0)).otherwise(zero_if_null(F.col("net_paid")) + F.col("advance"))
    return rows.select(
        "id", "side", "job_id", "line_id", "number", "merge_code", "currency_id", "rate", "price",
        "qty", "settlement_type", "due_at", "approved_at", "settled_at", "acknowledged_at",
        "margin_id", "seller_id", "counterparty_id",
        F.col("alloc_additional").alias("additional"),
        F.col("alloc_vat").alias("vat"),
        F.col("alloc_discount").alias("discount"),
        F.when(merged, F.col("rebuilt_subtotal")).otherwise(F.col("subtotal")).alias("subtotal"),
        total.alias("total"),
        "net_paid",
        "advance",
        paid.alias("paid"),
    )


def proforma_lines(t: Tables, side: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Advance documents of one side per line: merged ones allocated over their lines and rebuilt
    at the deal price, unmerged ones as stored; payment net of tax; deal price, currency, rate."""
    whole = cfg.whole_group_fill or cfg.fix_defects
    return proforma_rows(t, side, whole).select(
        "proforma_id", "side", "job_id", "line_id", "number", "merge_code", "currency_id", "rate",
        "price", "qty", "weight",
        F.col("alloc_additional").alias("additional"),
        F.col("alloc_vat").alias("vat"),
        F.col("rebuilt_subtotal").alias("subtotal"),
        F.col("rebuilt_total").alias("total"),
        "paid",
        "net_paid",
    )


# ---------------------------------------------------------------------------------------------
# Base lines


def _job_frame(t: Tables) -> DataFrame:
    """Jobs in the managed statuses with their customer's payment performance."""
    return t.memo("management_job_frame", lambda: _build_job_frame(t))


def _build_job_frame(t: Tables) -> DataFrame:
    jobs = t.raw("jobs").where(F.col("status").isin(*MANAGED_STATUSES)).select(
        "job_id", F.col("code").alias("job_code"), F.col("status").alias("job_status_code"),
        "delivery_start_at", "customer_id", "vessel_id", "port_id", "trader_id",
        F.col("is_deleted").alias("job_deleted"),
    )
    perf = customer_payment_performance(t).withColumnRenamed("days_late", "payment_performance")
    return jobs.join(perf, "customer_id", "left")


def _with_job_names(rows: DataFrame, t: Tables, cfg: ReportConfig) -> DataFrame:
    """Rows of ``_job_frame`` with the names of vessel, port, trader and buyer, the segment and the status label.

    Names are long, so they are added once the rows need not be moved or sorted any more.
    """
    live = lambda c: F.col(c) == F.lit(False)
    vessels = registry_slice(t, None, {"vessel_id": "entity_id", "vessel": "name", "_vd": "is_deleted"}).where(live("_vd"))
    ports = registry_slice(t, None, {"port_id": "entity_id", "port": "name", "_pd": "is_deleted"}).where(live("_pd"))
    traders = registry_slice(
        t, None, {"trader_id": "entity_id", "trader": "name", "user_id": "code", "user_email": "email", "_td": "is_deleted"}
    ).where(live("_td"))
    buyers = registry_slice(
        t, None, {"customer_id": "entity_id", "buyer": "name", "_cg": "group_id", "_cd": "is_deleted"}
    ).where(live("_cd"))
    groups = registry_slice(t, None, {"_cg": "entity_id", "_group_name": "name", "_gd": "is_deleted"}).where(live("_gd"))
    out = (
        rows.join(vessels, "vessel_id", "left")
        .join(ports, "port_id", "left")
        .join(traders, "trader_id", "left")
        .join(buyers, "customer_id", "left")
        .join(groups, "_cg", "left")
        .withColumn("customer_in_out", segment_of(F.col("_group_name"), cfg.in_house_group, cfg.cargo_deal_groups))
        .withColumn("job_status", decode(F.col("job_status_code"), MANAGEMENT_STATUS))
    )
    return out.drop("vessel_id", "port_id", "trader_id", "_cg", "_group_name", "_vd", "_pd", "_td", "_cd", "_gd")


def _prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def _line_facts(t: Tables, cfg: ReportConfig) -> DataFrame:
    """One row per line with its deliveries, latest brokerage and the invoices of both sides, added up once.

    The figures of customer invoices start with ``c_``, those of seller invoices with ``s_``.
    """
    paid_alone = F.when(F.col("total") == F.lit(0), F.lit(0.0)).otherwise(
        zero_if_null(F.col("net_paid")) + F.when(F.col("merge_code").isNotNull(), F.col("advance")).otherwise(F.lit(0.0))
    )
    invoices = (
        all_invoice_lines(t, cfg)
        .join(_live_codes(t, "currency_id", "code"), "currency_id", "left")
        .select(
            "line_id", "side", "id", "number", "code", "rate", "price", "qty", "subtotal", "total",
            paid_alone.alias("paid"),
            # Every unmerged invoice of a line shows the line's whole advance.
            F.when(F.col("merge_code").isNull() & (F.col("total") != F.lit(0)), F.col("advance")).alias("line_advance"),
            F.coalesce("settlement_type", F.lit(0)).alias("settlement_type"),
            "due_at", "approved_at", F.coalesce("settled_at", "acknowledged_at").alias("settled_at"),
        )
    )
    brokerage = latest_brokerage(t.raw("brokerage").where(is_live())).select(
        "line_id", "seller_fee", "seller_rate", "seller_basis", "customer_fee", "customer_rate", "customer_basis"
    )
    parts = {"invoice": invoices, "delivery": line_deliveries(t), "brokerage": brokerage}
    facts = stacked("line_id", parts).agg(
        F.max("delivery").alias("delivery"),
        F.max("brokerage").alias("brokerage"),
        *_invoice_sums("customer", "c_", cfg.aed_peg),
        *_invoice_sums("seller", "s_", cfg.aed_peg),
    )
    return facts.select("*", "delivery.*", "brokerage.*").drop("delivery", "brokerage")


def _invoice_sums(side: str, prefix: str, peg: float) -> list[Column]:
    """Aggregates over the invoices of one side of a line.

    Amounts in USD convert each invoice by its own currency. ``_if_aed`` takes invoices of unknown
    currency as AED, for deals in AED. Local amounts are null if the invoices differ in currency.
    A price is the invoice's own, or weighted by quantity over several.
    """
    own = F.col("invoice.side") == F.lit(side)
    of = lambda name: F.when(own, F.col(f"invoice.{name}"))
    count, code, rate, qty = F.count(of("id")), F.col("invoice.code"), F.col("invoice.rate"), of("qty")
    one_currency = F.coalesce(F.min(of("code")) == F.max(of("code")), F.lit(True))

    def total(name: str, convert) -> Column:
        out = F.sum(convert(of(name)))
        return out + zero_if_null(F.avg(convert(of("line_advance")))) if name == "paid" else out

    def price(convert) -> Column:
        each = convert(of("price"))
        return F.when(count == 1, F.max(each)).otherwise(safe_divide(F.sum(each * qty), F.sum(F.when(each.isNotNull(), qty))))

    joined = lambda name, mark: F.nullif(F.array_join(F.array_sort(F.collect_set(of(name))), mark), F.lit(""))
    settlement = of("settlement_type")
    sums = {
        "code": joined("code", ","),
        "number": joined("number", ", "),
        "qty": F.sum(qty),
        "price": F.when(one_currency, price(lambda x: x)),
        "price_usd": price(lambda x: x * rate),
        "settlement_type": F.when(F.min(settlement) == F.max(settlement), F.min(settlement)).when(count > 0, F.lit(1)),
        "due_at": F.min(of("due_at")),
        "approved_at": F.min(of("approved_at")),
        "settled_at": F.when(F.count(of("settled_at")) == count, F.max(of("settled_at"))),
    }
    for name in ("subtotal", "total", "paid"):
        sums[name] = F.when(one_currency, total(name, lambda x: x))
        sums[f"{name}_usd"] = total(name, lambda x: _usd(x, code, rate, peg))
        sums[f"{name}_usd_if_aed"] = total(name, lambda x: _usd(x, F.coalesce(code, F.lit("AED")), rate, peg))
    return [column.alias(prefix + name) for name, column in sums.items()]


def management_base_lines(t: Tables, cfg: ReportConfig = ReportConfig(), round_lines: bool = True) -> DataFrame:
    """Valued lines of managed jobs, both sides, with tonnes, brokerage and settlement labels."""
    peg = cfg.aed_peg
    rnd = money if round_lines else (lambda c: c)
    lines = t.raw("fuel_lines").where(is_live() & (F.col("is_lost") == F.lit(False)))
    deals = live_line_deals(t).select(
        "line_id", "seller_id", "offer.supplier_id", F.col("offer.currency_id").alias("offer_currency_id"),
        F.col("nomination.qty_max").alias("nom_qty_max"), "nomination.stem_at", "nomination.booked_at",
        "nomination.customer_credit_days", "margin.margin", "margin.buy_price", "margin.buy_price_usd",
        "margin.sell_price", "margin.sell_price_usd", F.col("margin.currency_id").alias("margin_currency_id"),
        "customer_cost_local", "customer_cost_usd", "seller_cost_local", "seller_cost_usd",
    )
    rows = (
        lines.join(_job_frame(t), "job_id", "inner")
        .join(deals, ["line_id", "seller_id"])
        .join(_line_facts(t, cfg), "line_id", "left")
        .join(_names(t, "seller_id", "seller"), "seller_id", "left")
        .join(_names(t, "supplier_id", "supplier"), "supplier_id", "left")
        .join(_live_codes(t, "margin_currency_id", "deal_sell_code"), "margin_currency_id", "left")
        .join(_live_codes(t, "offer_currency_id", "deal_buy_code"), "offer_currency_id", "left")
    )
    rows = _with_job_names(_with_grade_group(rows, t), t, cfg)
    st = stage()
    is_open = st == F.lit("open")
    sell_code = F.coalesce(F.col("c_code"), F.col("deal_sell_code"))
    buy_code = F.coalesce(F.col("s_code"), F.col("deal_buy_code"))

    def invoiced(name: str, deal_code: Column) -> Column:
        return F.when(deal_code == F.lit("AED"), F.col(f"{name}_usd_if_aed")).otherwise(F.col(f"{name}_usd"))

    def side_value(code: Column, open_aed: Column, open_other: Column, name: str, deal_code: Column) -> Column:
        return (
            F.when(is_open & (code == F.lit("AED")), rnd(open_aed))
            .when(is_open, rnd(open_other))
            .otherwise(rnd(invoiced(name, deal_code)))
        )

    qmax = F.col("nom_qty_max")
    c_cost, s_cost = zero_if_null(F.col("customer_cost_usd")), zero_if_null(F.col("seller_cost_usd"))
    c_open_aed = qmax * (F.col("sell_price") / F.lit(peg)) + c_cost
    c_open = qmax * F.col("sell_price_usd") + c_cost
    s_open_aed = qmax * (F.col("buy_price") / F.lit(peg)) + s_cost
    s_open = qmax * F.col("buy_price_usd") + s_cost

    deal_sell, deal_buy = F.col("deal_sell_code"), F.col("deal_buy_code")

    penalty = (F.col("is_cancelled") == F.lit(True)) & (F.col("cancel_type") == F.lit(0))
    booked = (F.col("is_booked") == F.lit(True)) & (F.col("is_nominated") == F.lit(True))
    delivery = (
        F.when(~F.col("job_status_code").isin(700, 800, 9000), day(F.col("delivered_at")))
        .when(booked & (F.col("is_delivered") == F.lit(False)), day(F.col("delivery_start_at")))
        .when(booked & penalty, day(F.col("c_approved_at")))
    )
    best_qty = F.coalesce(F.col("c_qty"), F.col("bdn_qty"), qmax)
    qty_unit = F.coalesce(F.col("bdn_unit"), F.col("unit"))
    brokerage = _brokerage(peg)
    labelled = rows.withColumn("stage", st)
    pay_label = settlement_label_for(labelled, "seller", "s_settlement_type")
    rec_label = settlement_label_for(labelled, "customer", "c_settlement_type")
    return labelled.select(
        "job_id",
        "job_code",
        "line_id",
        F.col("description").alias("fuel"),
        "trade_type",
        decode(F.col("trade_type"), TRADE_TYPE).alias("trade_type_label"),
        "seller",
        "supplier",
        F.when(F.col("job_status_code").isin(900, 1000), F.lit("Invoice")).alias("invoice_type"),
        "vessel",
        "port",
        "trader",
        "user_id",
        "user_email",
        "buyer",
        "customer_id",
        "payment_performance",
        "customer_in_out",
        "job_status",
        decode(F.col("cancel_type"), CANCEL_TYPE).alias("cancellation_status"),
        day(F.coalesce(F.col("stem_at"), F.col("booked_at"))).alias("stem_date"),
        delivery.alias("delivery_date"),
        (money(F.col("margin")) if round_lines else F.col("margin")).alias("margin_per_mt"),
        to_tonnes(best_qty, qty_unit, F.col("grade_group")).alias("qty"),
        F.col("c_number").alias("customer_invoice_number"),
        side_value(sell_code, c_open_aed, c_open, "c_subtotal", deal_sell).alias("customer_invoice_amount"),
        side_value(sell_code, c_open_aed, c_open, "c_total", deal_sell).alias("customer_invoice_total_amount"),
        F.col("s_number").alias("seller_invoice_number"),
        side_value(buy_code, s_open_aed, s_open, "s_subtotal", deal_buy).alias("seller_invoice_amount"),
        side_value(buy_code, s_open_aed, s_open, "s_total", deal_buy).alias("seller_invoice_total_amount"),
        F.when(~F.coalesce(is_open, F.lit(False)), rnd(invoiced("c_paid", deal_sell))).alias("amount_received"),
        F.when(~F.coalesce(is_open, F.lit(False)), rnd(invoiced("s_paid", deal_buy))).alias("amount_paid"),
        pay_label.alias("payment_status"),
        rec_label.alias("receipt_status"),
        money(F.coalesce(F.col("s_price_usd"), F.col("buy_price_usd"))).alias("buying_price"),
        money(F.coalesce(F.col("s_price"), F.col("buy_price"))).alias("buying_price_local"),
        buy_code.alias("buying_currency"),
        money(F.coalesce(F.col("c_price_usd"), F.col("sell_price_usd"))).alias("selling_price"),
        money(F.coalesce(F.col("c_price"), F.col("sell_price"))).alias("selling_price_local"),
        sell_code.alias("selling_currency"),
        brokerage.alias("total_brokerage"),
        # Local-currency figures and dates for the detail report.
        F.when(is_open, qmax * F.col("sell_price") + zero_if_null(F.col("customer_cost_local")))
        .otherwise(F.col("c_subtotal"))
        .alias("customer_amount_local"),
        F.when(is_open, qmax * F.col("buy_price") + zero_if_null(F.col("seller_cost_local")))
        .otherwise(F.col("s_subtotal"))
        .alias("seller_amount_local"),
        F.col("c_paid").alias("received_local"),
        F.col("s_paid").alias("paid_local"),
        F.when(is_open, add_days(F.col("delivery_start_at"), F.col("customer_credit_days")))
        .otherwise(day(F.col("c_due_at")))
        .alias("due_date"),
        F.when(~F.coalesce(is_open, F.lit(False)), day(F.col("c_settled_at")))
        .alias("settled_date"),
        day(F.col("c_approved_at")).alias("invoice_date"),
        F.lit(None).cast("string").alias("payee"),
        F.lit("line").alias("row_kind"),
        "stage",
    )


def settlement_label_for(df: DataFrame, side: str, type_col: str) -> Column:
    code = F.coalesce(F.col(type_col), F.lit(0))
    labels = {"seller": ("Not paid", "Partly paid", "Paid"), "customer": ("Not received", "Partly received", "Received")}[side]
    realised = F.when(code == 0, F.lit(labels[0])).when(code == 1, F.lit(labels[1])).when(code == 2, F.lit(labels[2]))
    return F.when(F.col("stage") == "open", F.lit(labels[0])).when(F.col("stage") == "realised", realised)


def _with_grade_group(rows: DataFrame, t: Tables) -> DataFrame:
    fuels = registry_slice(t, None, {"fuel_id": "entity_id", "_fuel_group": "group_id", "_fd": "is_deleted"}).where(
        F.col("_fd") == F.lit(False)
    )
    groups = registry_slice(t, None, {"_fuel_group": "entity_id", "grade_group": "code", "_gd": "is_deleted"}).where(
        F.col("_gd") == F.lit(False)
    )
    return rows.join(fuels, "fuel_id", "left").join(groups, "_fuel_group", "left").drop("_fuel_group", "_fd", "_gd")


def _brokerage(peg: float) -> Column:
    """USD brokerage of the row: each side's fee, per unit times the nominated maximum, pegged by
    that side's deal currency; a side without a fee adds 0."""

    def part(side: str, code: Column) -> Column:
        fee = F.col(f"{side}_fee")
        base = F.when(F.col(f"{side}_basis") == F.lit(0), fee * F.col("nom_qty_max")).otherwise(fee)
        usd = F.when(code == F.lit("AED"), base / F.lit(peg)).otherwise(base * F.col(f"{side}_rate"))
        return F.coalesce(usd, F.lit(0.0))

    return F.when(
        F.col("seller_fee").isNotNull() | F.col("customer_fee").isNotNull(),
        part("seller", F.col("deal_buy_code")) + part("customer", F.col("deal_sell_code")),
    )


# ---------------------------------------------------------------------------------------------
# Notes


def note_lines(t: Tables, side: str, cfg: ReportConfig = ReportConfig(), round_lines: bool = True) -> DataFrame:
    """Credit and debit notes of one side on live, not-lost lines that are delivered or cancelled
    (or whose job is cancelled), with a live job and a live nomination; signed and priced."""
    peg = cfg.aed_peg
    rnd = money if round_lines else (lambda c: c)
    notes = side_documents(t, side).where(F.col("type") != 0)
    if side == "customer":
        notes = notes.withColumn("seller_id", F.lit(None).cast("bigint")).withColumn(
            "counterparty_id", F.lit(None).cast("bigint")
        )
    notes = _prefixed(
        notes.select(
            "id", "line_id", "number", "type", "currency_id", "rate", "price", "qty", "subtotal", "total",
            "paid", "settlement_type", "due_at", "approved_at", "settled_at", "acknowledged_at", "seller_id",
            "counterparty_id", *([] if side == "customer" else ["invoiced_at"]),
        ),
        "n_",
    )
    lines = t.raw("fuel_lines").where(is_live() & (F.col("is_lost") == F.lit(False)))
    jobs = _job_frame(t).where(F.col("job_deleted") == F.lit(False))
    deals = live_line_deals(t).where("nomination IS NOT NULL").select(
        "line_id", "seller_id", "offer.supplier_id", F.col("offer.currency_id").alias("offer_currency_id"),
        F.col("nomination.qty_max").alias("nom_qty_max"), "nomination.stem_at", "nomination.booked_at",
        "margin.margin", F.col("margin.currency_id").alias("margin_currency_id"), F.col("margin.rate").alias("margin_rate"),
    )
    rows = (
        lines.join(notes, "line_id")
        .join(jobs, "job_id")
        .join(deals, ["line_id", "seller_id"])
        .join(line_deliveries(t), "line_id", "left")
        .join(_names(t, "seller_id", "seller"), "seller_id", "left")
        .join(_names(t, "supplier_id", "supplier"), "supplier_id", "left")
        .join(_live_codes(t, "n_currency_id", "n_code"), "n_currency_id", "left")
        .join(_live_codes(t, "margin_currency_id", "deal_sell_code"), "margin_currency_id", "left")
        .join(_live_codes(t, "offer_currency_id", "deal_buy_code"), "offer_currency_id", "left")
        .where(
            (F.col("is_delivered") == F.lit(True))
            | (F.col("is_cancelled") == F.lit(True))
            | (F.col("job_status_code") == F.lit(9000))
        )
    )
    rows = _with_job_names(_with_grade_group(rows, t), t, cfg)
    if side == "seller":
        lines_seller = t.raw("fuel_lines").select("line_id", F.col("seller_id").alias("line_seller_of_line"))
        rows = with_payee(
            rows.withColumnRenamed("seller_id", "_line_seller_id")
            .withColumnRenamed("n_seller_id", "seller_id")
            .withColumnRenamed("n_counterparty_id", "counterparty_id")
            .join(lines_seller, "line_id", "left"),
            t,
        ).withColumnRenamed("seller_id", "n_seller_id").withColumnRenamed("_line_seller_id", "seller_id")
    else:
        rows = rows.withColumn("payee_name", null("string"))
    doc_type = F.col("n_type")
    deal_code = F.col("deal_sell_code") if side == "customer" else F.col("deal_buy_code")
    code = F.coalesce(F.col("n_code"), deal_code)
    sub_rate = F.col("margin_rate") if side == "customer" else F.col("n_rate")
    s_sub = signed(F.col("n_subtotal"), doc_type)
    s_tot = signed(F.col("n_total"), doc_type)
    s_paid = signed(F.col("n_paid"), doc_type)
    subtotal_usd = rnd(_usd(s_sub, code, sub_rate, peg))
    total_usd = rnd(_usd(s_tot, code, F.col("n_rate"), peg))
    paid_usd = rnd(_usd(s_paid, deal_code, F.col("n_rate"), peg))
    best_qty = F.coalesce(F.col("n_qty"), F.col("bdn_qty"), F.col("nom_qty_max"))
    unit_known = F.coalesce(F.col("bdn_unit"), F.col("unit")).isNotNull()
    by_qty = F.when(F.col("n_subtotal").isNotNull() & unit_known, safe_divide(s_sub, best_qty))
    price = F.coalesce(F.col("n_price") * F.col("n_rate"), money(by_qty * F.col("n_rate")))
    price_local = F.coalesce(F.col("n_price"), money(by_qty))
    penalty = (F.col("is_cancelled") == F.lit(True)) & (F.col("cancel_type") == F.lit(0))
    delivery = F.when(penalty, day(F.col("n_approved_at"))).otherwise(day(F.col("delivered_at")))
    rows = rows.withColumn("stage", stage())
    label = settlement_label_for(rows, side, "n_settlement_type")
    is_c = side == "customer"
    return rows.select(
        "job_id",
        "job_code",
        "line_id",
        F.col("description").alias("fuel"),
        "trade_type",
        decode(F.col("trade_type"), TRADE_TYPE).alias("trade_type_label"),
        "seller",
        "supplier",
        decode(doc_type, INVOICE_TYPE).alias("invoice_type"),
        "vessel",
        "port",
        "trader",
        "user_id",
        "user_email",
        "buyer",
        "customer_id",
        "payment_performance",
        "customer_in_out",
        "job_status",
        decode(F.col("cancel_type"), CANCEL_TYPE).alias("cancellation_status"),
        day(F.coalesce(F.col("stem_at"), F.col("booked_at"))).alias("stem_date"),
        delivery.alias("delivery_date"),
        F.col("margin").alias("margin_per_mt"),
        to_tonnes(best_qty, F.coalesce(F.col("bdn_unit"), F.col("unit")), F.col("grade_group")).alias("qty"),
        (F.col("n_number") if is_c else null("string")).alias("customer_invoice_number"),
        (subtotal_usd if is_c else null("double")).alias("customer_invoice_amount"),
        (total_usd if is_c else null("double")).alias("customer_invoice_total_amount"),
        (null("string") if is_c else F.col("n_number")).alias("seller_invoice_number"),
        (null("double") if is_c else subtotal_usd).alias("seller_invoice_amount"),
        (null("double") if is_c else total_usd).alias("seller_invoice_total_amount"),
        (paid_usd if is_c else null("double")).alias("amount_received"),
        (null("double") if is_c else paid_usd).alias("amount_paid"),
        (null("string") if is_c else label).alias("payment_status"),
        (label if is_c else null("string")).alias("receipt_status"),
        (null("double") if is_c else price).alias("buying_price"),
        (null("double") if is_c else price_local).alias("buying_price_local"),
        (null("string") if is_c else code).alias("buying_currency"),
        (price if is_c else null("double")).alias("selling_price"),
        (price_local if is_c else null("double")).alias("selling_price_local"),
        (code if is_c else null("string")).alias("selling_currency"),
        null("double").alias("total_brokerage"),
        (s_sub if is_c else null("double")).alias("customer_amount_local"),
        (null("double") if is_c else s_sub).alias("seller_amount_local"),
        (s_paid if is_c else null("double")).alias("received_local"),
        (null("double") if is_c else s_paid).alias("paid_local"),
        day(F.col("n_due_at")).alias("due_date"),
        day(F.coalesce(F.col("n_settled_at"), F.col("n_acknowledged_at"))).alias("settled_date"),
        day(F.col("n_approved_at" if is_c else "n_invoiced_at")).alias("invoice_date"),
        F.col("payee_name").alias("payee"),
        F.lit(f"{side}_note").alias("row_kind"),
        "stage",
    )


# Amounts in USD of a management line or note.
LINE_AMOUNTS = (
    "customer_invoice_amount", "customer_invoice_total_amount", "seller_invoice_amount",
    "seller_invoice_total_amount", "amount_received", "amount_paid",
)


def management_lines(t: Tables, cfg: ReportConfig = ReportConfig(), round_lines: bool = True) -> DataFrame:
    """Base lines and both sides' notes, stacked. Rounded lines come from the same rows as unrounded ones."""
    rows = t.shared("management_lines", lambda: (
        management_base_lines(t, cfg, round_lines=False)
        .unionByName(note_lines(t, "customer", cfg, round_lines=False))
        .unionByName(note_lines(t, "seller", cfg, round_lines=False))
    ), cfg)
    if not round_lines:
        return rows
    margin = F.when(F.col("row_kind") == F.lit("line"), money(F.col("margin_per_mt"))).otherwise(F.col("margin_per_mt"))
    return rows.withColumns({"margin_per_mt": margin, **{c: money(F.col(c)) for c in LINE_AMOUNTS}})


# ---------------------------------------------------------------------------------------------
# Reports

def _billed_qty() -> Column:
    """Quantity that counts as billed: invoice rows, or every row of booked, partly booked and
    cancelled jobs."""
    return F.when(
        (F.col("invoice_type") == F.lit("Invoice"))
        | F.col("job_status").isin("Booked", "Partly Booked", "Cancelled Stem"),
        F.col("qty"),
    )

MANAGEMENT_BY_JOB_COLUMNS = [
    "job_code", "vessel", "port", "trader", "user_id", "user_email", "buyer", "payment_performance",
    "customer_in_out", "job_status", "margin_per_mt", "selling_price", "buying_price", "qty", "stem_date",
    "delivery_date", "customer_invoice_amount", "customer_invoice_total_amount", "seller_invoice_amount",
    "seller_invoice_total_amount", "amount_received", "amount_paid", "receipt_status", "payment_status",
    "buying_currency", "selling_currency", "trade_type", "total_brokerage",
]

_JOB_KEYS = ["job_id", "job_code", "vessel", "port", "trader", "user_id", "user_email", "buyer", "customer_in_out", "job_status"]


def _currency_sets() -> list[Column]:
    """Aggregate columns: the distinct buying and selling currency codes of a group."""
    return [
        F.collect_set("buying_currency").alias("_buy_codes"),
        F.collect_set("selling_currency").alias("_sell_codes"),
    ]


def _code_list(codes: Column) -> Column:
    """Distinct codes sorted in binary order, joined by ','; NULL instead of an empty list."""
    single = F.split(F.array_join(codes, ","), ",")  # an entry lists several if a line's invoices differ
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(single)), ","), F.lit(""))


def _unit_economics(sum_fn, rounding) -> list[Column]:
    qty = sum_fn(_billed_qty())
    return [
        rounding(safe_divide(sum_fn(F.col("margin_per_mt") * _billed_qty()), qty)).alias("margin_per_mt"),
        qty.alias("qty"),
    ]


def job_rollup(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per job in the reported statuses: lines rounded, then each sum rounded (brokerage is not);
    keeps ``job_id`` next to the report columns."""
    rows = management_lines(t, cfg, round_lines=True)
    agg = rows.groupBy(*_JOB_KEYS).agg(
        F.avg("payment_performance").alias("payment_performance"),
        *_unit_economics(F.sum, lambda c: money(c)),
        F.min("stem_date").alias("stem_date"),
        F.min("delivery_date").alias("delivery_date"),
        *[
            money(F.sum(c)).alias(c)
            for c in (
                "customer_invoice_amount", "customer_invoice_total_amount", "seller_invoice_amount",
                "seller_invoice_total_amount", "amount_received", "amount_paid",
            )
        ],
        F.sum("total_brokerage").alias("total_brokerage"),
        *_currency_sets(),
        *trade_type_counts(),
    )
    cancelled = F.col("job_status") == F.lit("Cancelled Stem")
    out = agg.where(F.col("job_status").isin(*REPORTED_LABELS)).withColumns(
        {
            "buying_currency": _code_list(F.col("_buy_codes")),
            "selling_currency": _code_list(F.col("_sell_codes")),
            "trade_type": trade_types_from_counts(),
            "receipt_status": settlement_status(
                F.lit("customer"), F.col("amount_received"), F.col("customer_invoice_amount")
            ),
            "payment_status": settlement_status(F.lit("seller"), F.col("amount_paid"), F.col("seller_invoice_amount")),
            "selling_price": F.when(~cancelled, money(safe_divide(F.col("customer_invoice_amount"), F.col("qty")))),
            "buying_price": F.when(~cancelled, money(safe_divide(F.col("seller_invoice_amount"), F.col("qty")))),
            "margin_per_mt": F.when(~cancelled, F.col("margin_per_mt")),
            "qty": F.when(~cancelled, F.col("qty")),
        }
    )
    return drop_trade_type_counts(out).drop("_buy_codes", "_sell_codes")


def management_by_job(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Profitability per job in USD (28 columns)."""
    return job_rollup(t, cfg).select(*MANAGEMENT_BY_JOB_COLUMNS)


def job_unit_economics(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per job: billed quantity in tonnes (invoice rows, or every row of booked, partly booked and
    cancelled jobs), quantity-weighted margin, and buy and sell prices per tonne; all four are
    NULL on cancelled jobs."""
    return job_rollup(t, cfg).select(
        "job_id", "job_code", "job_status", "qty", "margin_per_mt", "buying_price", "selling_price"
    )


def line_values(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Value of each management base line per side.

    Open lines are valued at the nominated maximum times the deal price plus the deal's extra
    cost; realised lines at their invoice line's rebuilt subtotal, total and paid amount (paid is
    NULL on open lines). Amounts are given in USD and in the local currency of the document, or
    of the deal when there is none.
    """
    base = management_base_lines(t, cfg, round_lines=True)
    sides = []
    for side, amount, total, paid, local, paid_local, number, currency in (
        ("customer", "customer_invoice_amount", "customer_invoice_total_amount", "amount_received",
         "customer_amount_local", "received_local", "customer_invoice_number", "selling_currency"),
        ("seller", "seller_invoice_amount", "seller_invoice_total_amount", "amount_paid",
         "seller_amount_local", "paid_local", "seller_invoice_number", "buying_currency"),
    ):
        sides.append(
            base.select(
                "job_id", "line_id", F.lit(side).alias("side"), "stage",
                F.col(number).alias("invoice_number"), F.col(currency).alias("currency"),
                F.col(local).alias("amount_local"),
                F.when(F.col("stage") == F.lit("open"), null("double")).otherwise(F.col(paid_local)).alias("paid_local"),
                F.col(amount).alias("amount_usd"), F.col(total).alias("total_usd"), F.col(paid).alias("paid_usd"),
            )
        )
    return sides[0].unionByName(sides[1])


MANAGEMENT_BY_FUEL_COLUMNS = (
    MANAGEMENT_BY_JOB_COLUMNS[:10] + ["line_id", "fuel", "cancellation_status"] + MANAGEMENT_BY_JOB_COLUMNS[10:]
)


def management_by_fuel(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Profitability per fuel line and cancellation status (31 columns)."""
    return fuel_rollup(t, cfg).select(*MANAGEMENT_BY_FUEL_COLUMNS)


def fuel_rollup(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per fuel line and cancellation status: unrounded lines, NULL sums as 0, rounded once at
    the end; currency lists stay per job. Keeps ``job_id`` next to the report columns."""
    rows = management_lines(t, cfg, round_lines=False)
    keys = _JOB_KEYS + ["line_id", "fuel", "cancellation_status"]
    zsum = lambda c: F.sum(F.coalesce(c, F.lit(0.0)))
    amounts = (
        "customer_invoice_amount", "customer_invoice_total_amount", "seller_invoice_amount",
        "seller_invoice_total_amount", "amount_received", "amount_paid",
    )
    agg = rows.groupBy(*keys).agg(
        F.avg("payment_performance").alias("payment_performance"),
        zsum(F.col("margin_per_mt") * _billed_qty()).alias("_margin_qty"),
        F.sum(_billed_qty()).alias("qty"),
        F.min("stem_date").alias("stem_date"),
        F.min("delivery_date").alias("delivery_date"),
        *[zsum(F.col(c)).alias(c) for c in amounts],
        zsum(F.col("total_brokerage")).alias("total_brokerage"),
        *_currency_sets(),
        *trade_type_counts(),
    )
    # Currency lists stay per job: the per-fuel code sets are merged over the job's rows of the
    # (already aggregated) result.
    job = Window.partitionBy("job_id")
    cancelled = F.col("job_status") == F.lit("Cancelled Stem")
    out = agg.where(F.col("job_status").isin(*REPORTED_LABELS)).withColumns(
        {
            "buying_currency": _code_list(F.flatten(F.collect_list("_buy_codes").over(job))),
            "selling_currency": _code_list(F.flatten(F.collect_list("_sell_codes").over(job))),
            "trade_type": trade_types_from_counts(),
            "receipt_status": settlement_status(
                F.lit("customer"), F.col("amount_received"), F.col("customer_invoice_amount"), "fuel"
            ),
            "payment_status": settlement_status(
                F.lit("seller"), F.col("amount_paid"), F.col("seller_invoice_amount"), "fuel"
            ),
            "margin_per_mt": F.when(~cancelled, money(safe_divide(F.col("_margin_qty"), F.col("qty")))),
            "selling_price": F.when(~cancelled, money(safe_divide(F.col("customer_invoice_amount"), F.col("qty")))),
            "buying_price": F.when(~cancelled, money(safe_divide(F.col("seller_invoice_amount"), F.col("qty")))),
            "qty": F.when(~cancelled, round_half_away(F.col("qty"), 4)),
            **{c: money(F.col(c)) for c in (*amounts, "total_brokerage")},
        }
    )
    return drop_trade_type_counts(out).drop("_buy_codes", "_sell_codes", "_margin_qty")


MANAGEMENT_DETAIL_COLUMNS = [
    "job_code", "line_id", "fuel", "invoice_type", "trade_type_label", "seller", "supplier", "payee",
    "vessel", "port", "trader", "user_id", "user_email", "buyer", "customer_in_out", "job_status",
    "cancellation_status", "stem_date", "delivery_date", "margin_per_mt", "qty",
    "customer_invoice_number", "selling_currency", "selling_price_local", "selling_price", "customer_amount_local", "customer_invoice_amount",
    "customer_invoice_total_amount", "received_local", "amount_received", "receipt_status",
    "seller_invoice_number", "buying_currency", "buying_price_local", "buying_price", "seller_amount_local", "seller_invoice_amount",
    "seller_invoice_total_amount", "paid_local", "amount_paid", "payment_status",
    "total_brokerage", "due_date", "settled_date", "invoice_date",
]


def management_detail(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Unaggregated management lines and notes with their currencies, unit prices and amounts in local
    currency and USD, brokerage and the payee of seller notes.

    ``due_date``, ``settled_date`` and ``invoice_date`` are those of the customer's invoice, or of the
    note on either side. An open line is due the customer's credit days after delivery starts.
    """
    rows = management_lines(t, cfg, round_lines=True)
    return rows.where(F.col("job_status").isin(*REPORTED_LABELS)).select(*MANAGEMENT_DETAIL_COLUMNS)


def job_and_fuel_reconciliation(t: Tables, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per job, the management totals next to the per-fuel report summed over the job, and their
    differences. Rounding per line in one and once at the end in the other leaves differences of
    a few cents per line; ``within_rounding`` flags those within ten cents per fuel row."""
    by_job = job_rollup(t, cfg).select(
        "job_id", "job_code", F.col("customer_invoice_amount").alias("job_sales"),
        F.col("seller_invoice_amount").alias("job_purchases"),
    )
    by_fuel = fuel_rollup(t, cfg).groupBy("job_id").agg(
        F.sum("customer_invoice_amount").alias("fuel_sales"),
        F.sum("seller_invoice_amount").alias("fuel_purchases"),
        F.count(F.lit(1)).alias("fuel_rows"),
    )
    out = by_job.join(by_fuel, "job_id", "full")
    sales_diff = zero_if_null(F.col("job_sales")) - zero_if_null(F.col("fuel_sales"))
    purchase_diff = zero_if_null(F.col("job_purchases")) - zero_if_null(F.col("fuel_purchases"))
    tolerance = F.lit(0.1) * (zero_if_null(F.col("fuel_rows").cast("double")) + F.lit(1.0))
    return out.select(
        "job_id", "job_code", "job_sales", "fuel_sales", money(sales_diff).alias("sales_difference"),
        "job_purchases", "fuel_purchases", money(purchase_diff).alias("purchase_difference"),
        ((F.abs(sales_diff) <= tolerance) & (F.abs(purchase_diff) <= tolerance)).alias("within_rounding"),
    )
