"""Purchase and sales ledgers: one row per fuel line and document of one side.

Both ledgers cover jobs that are partly booked, booked, partly delivered, delivered or cancelled
(status 650, 700, 800, 900, 1000, 9000) and show, per row, the deal (vessel, port, dates,
quantities in their unit and in tonnes), the prices of both sides in their currency and in USD,
the brokerage terms of the line, the own side's document with its payment figures and, for
type-0 documents only, the other side's invoice figures.

* The purchase ledger needs a winning seller with a booked, nominated nomination that has a
  booking time; its rows are tagged with the live source ``GS``.
* The sales ledger joins everything with left joins, so a job without lines still shows.

Deliveries, proforma advances and the other side's invoices of a line are added up before they are
joined, so a document has one row. A proforma advance repeats on every document of its line.

The export profile (``ReportConfig.export()``) shows the plain delivery date, leaves proforma
advances out of the paid amount, takes the document's own credit days as its terms and, in the
purchase ledger, drops the nomination times and user ids. Legacy ledger rows, once conformed by
``conform_legacy``, are stacked under the live rows.

Plan shape: the line frame (job, line, winning line-seller, nomination, margin, extra costs) is
built on line-seller keys, then every fact table joins on ``line_id``, so the large fact joins
share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradebook.config import ReportConfig
from tradebook.functions.codes import code_number
from tradebook.functions.dates import day
from tradebook.functions.labels import (
    CANCEL_TYPE,
    INVOICE_TYPE,
    LEDGER_STATUS,
    SETTLEMENT_LABELS,
    decode,
)
from tradebook.functions.money import to_usd
from tradebook.functions.numeric import money, null
from tradebook.functions.units import UNIT_LABELS, to_tonnes
from tradebook.operators.deals import live_line_deals
from tradebook.operators.dimensions import registry_slice
from tradebook.operators.documents import side_documents
from tradebook.operators.lines import latest_brokerage, line_deliveries
from tradebook.sources.tables import Tables, is_live

LEDGER_STATUSES = (650, 700, 800, 900, 1000, 9000)
LIVE_SOURCE = "GS"
OTHER_SIDE = {"seller": "customer", "customer": "seller"}
# Ledger trade-type labels (lower-case spot, as the ledgers write it).
LEDGER_TRADE_TYPE = {0: "spot", 1: "Contract"}
UNIT_LABEL_MAP = dict(enumerate(UNIT_LABELS))


# Columns of both ledgers, in report order. Side-specific columns follow the side's own names.
_COMMON_HEAD = [
    "data_source", "job_code", "vessel_name", "port_name", "stem_date",
    "seller_nomination_sent_on", "customer_nomination_sent_on", "delivery_start_date",
    "delivery_date",
]
_BROKER_TERMS = [
    "seller_broker_name", "customer_broker_name", "seller_broker_basis", "seller_broker_unit",
    "customer_broker_basis", "customer_broker_unit",
]
_DOCUMENT = [
    "invoice_number", "invoice_date", "invoice_type", "job_status", "cancellation_status",
    "inquiry_received_date", "payment_due_date", "expected_payment_date", "date_settled",
]
_QUANTITIES = [
    "quantity_min", "quantity_min_mt", "quantity_max", "quantity_max_mt", "bdn_billing_quantity",
    "bdn_unit", "bdn_qty_mt", "fuel_name", "grade_spec_name",
]
_PRICES = [
    "selling_price", "selling_price_currency", "selling_price_usd", "buying_price",
    "buying_price_currency", "buying_price_usd",
]
_BROKERAGE = [
    "seller_brokerage", "seller_brokerage_currency", "seller_brokerage_usd",
    "customer_brokerage", "customer_brokerage_currency", "customer_brokerage_usd",
]
MISC_ITEMS = ("one", "two", "three", "four", "five")
_MISC = [f"misc_cost_item_{n}_{k}" for n in MISC_ITEMS for k in ("name", "amount")]
_CUSTOMER_FIGURES = [
    "customer_invoice_total_amount", "customer_invoice_total_amount_usd",
    "customer_invoice_subtotal", "customer_invoice_subtotal_usd", "customer_grade_misc_cost",
    "customer_invoice_additional_cost", "customer_currency",
]
_SELLER_FIGURES = [
    "seller_invoice_total_amount", "seller_invoice_total_amount_usd", "seller_invoice_subtotal",
    "seller_invoice_subtotal_usd",
]
_SELLER_COSTS = ["seller_grade_misc_cost", "seller_invoice_additional_cost", "seller_currency"]
_TAIL = ["assignee", "user_id", "user_email", "trade_type", "payment_terms", "payment_status",
         "creation_date", "last_modification_date"]

PURCHASE_LEDGER_COLUMNS = (
    _COMMON_HEAD + ["seller_name", "supplier_name"] + _BROKER_TERMS + _DOCUMENT + _QUANTITIES
    + _PRICES + _BROKERAGE + ["margin"] + _MISC + _CUSTOMER_FIGURES + _SELLER_FIGURES
    + ["amount_paid", "amount_paid_usd"] + _SELLER_COSTS + _TAIL
)
SALES_LEDGER_COLUMNS = (
    _COMMON_HEAD + ["customer_name", "customer_group", "incorporation_jurisdiction", "supplier_name"]
    + _BROKER_TERMS + _DOCUMENT + _QUANTITIES + _PRICES + _BROKERAGE + ["margin"] + _MISC
    + _CUSTOMER_FIGURES[:4] + ["amount_received", "amount_received_usd"] + _CUSTOMER_FIGURES[4:]
    + _SELLER_FIGURES + _SELLER_COSTS + _TAIL
)
# The export purchase ledger leaves out nomination times and user ids.
PURCHASE_EXPORT_DROPPED = ("seller_nomination_sent_on", "customer_nomination_sent_on", "user_id", "user_email")
# Sort keys of the ledger order, kept as columns by the purchase export.
SORT_KEYS = ("source_rank", "undated_rank", "job_number")


def _dim(t: Tables, columns: dict[str, str], kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Live registry rows as a lookup; a deleted row gives NULLs but keeps the fact row."""
    cols = dict(columns)
    cols["_deleted"] = "is_deleted"
    return registry_slice(t, kinds, cols).where(F.col("_deleted") == F.lit(False)).drop("_deleted")


def _usd_strict(amount: Column, code: Column, rate: Column, peg: float) -> Column:
    """USD value rounded to cents; a null currency gives NULL."""
    return money(to_usd(amount, code, rate, strict=True, peg=peg))


def ledger_brokerage(t: Tables, peg: float) -> DataFrame:
    """Per line, its latest live brokerage row with a fee: both sides' broker names, basis labels,
    units (NULL for a lump sum), fees in their currency and in USD (rounded to cents)."""
    # Keep only brokerage rows of their line's own job here, on the small side, so that the
    # ledger joins them on the line id alone and reuses the line partitioning of its facts.
    own_job = t.raw("fuel_lines").select("line_id", "job_id")
    out = latest_brokerage(t.raw("brokerage").where(is_live()).join(own_job, ["line_id", "job_id"], "left_semi"))
    cols = []
    for side in ("seller", "customer"):
        out = out.join(
            _dim(t, {f"{side}_currency_id": "entity_id", f"_{side}_code": "code"}),
            f"{side}_currency_id",
            "left",
        ).join(_dim(t, {f"{side}_broker_id": "entity_id", f"{side}_broker_name": "name"}), f"{side}_broker_id", "left")
        basis = F.col(f"{side}_basis")
        code = F.col(f"_{side}_code")
        fee = F.col(f"{side}_fee")
        usd = F.when(code == F.lit("AED"), fee / F.lit(peg)).otherwise(fee * F.col(f"{side}_rate"))
        cols += [
            F.col(f"{side}_broker_name"),
            F.when(fee.isNull(), null("string"))
            .when(basis == F.lit(0), F.lit("Unit"))
            .otherwise(F.lit("Lumpsum"))
            .alias(f"{side}_broker_basis"),
            F.when(basis == F.lit(0), decode(F.col(f"{side}_unit"), UNIT_LABEL_MAP)).alias(f"{side}_broker_unit"),
            fee.alias(f"{side}_brokerage"),
            code.alias(f"{side}_brokerage_currency"),
            money(usd).alias(f"{side}_brokerage_usd"),
        ]
    return out.select(F.col("line_id").alias("_brk_line"), *cols)


def _side_costs(t: Tables, flag: str, out: str) -> DataFrame:
    """USD extra costs of one side per job and line-seller."""
    return (
        t.raw("misc_costs")
        .where(is_live() & (F.col(flag) == F.lit(True)))
        .groupBy(F.col("job_id").alias("_cost_job"), "line_seller_id")
        .agg(F.sum("amount_usd").alias(out))
    )


def _documents(t: Tables, side: str, prefix: str, type0_only: bool) -> DataFrame:
    docs = side_documents(t, side)
    if type0_only:
        docs = docs.where(F.col("type") == F.lit(0))
    keep = [
        "id", "line_id", "number", "type", "settlement_type", "payment_term", "credit_days", "rate",
        "qty", "price", "additional_usd", "misc_cost", "subtotal", "total", "paid", "due_at",
        "expected_at", "approved_at", "settled_at", "acknowledged_at", "created_at", "modified_at",
    ]
    if side == "seller":
        keep += ["seller_id", "supplier_id", "counterparty_id", "invoiced_at"]
    return docs.select(*[F.col(c).alias(c if c == "line_id" else prefix + c) for c in keep])


def _line_invoices(t: Tables, side: str) -> DataFrame:
    """One row per line with invoices of ``side``: their amounts added up, and the latest one's price."""
    return _documents(t, side, "o_", type0_only=True).groupBy(F.col("line_id").alias("_o_line")).agg(
        *[F.sum(c).alias(c) for c in ("o_total", "o_subtotal", "o_additional_usd", "o_misc_cost")],
        F.max_by("o_price", "o_id").alias("o_price"),
    )


def _line_frame(t: Tables, side: str) -> DataFrame:
    """Jobs of the ledger statuses with their live lines, winning line-seller, nomination, margin
    and both sides' extra costs. The purchase ledger keeps only lines with a booked, nominated
    nomination that has a booking time; the sales ledger keeps every job."""
    purchase = side == "seller"
    how = "inner" if purchase else "left"
    jobs = t.raw("jobs").where(F.col("status").isin(*LEDGER_STATUSES)).select(
        "job_id", F.col("code").alias("job_code"), F.col("status").alias("job_status_code"),
        "customer_id", "vessel_id", "port_id", "trader_id", "delivery_start_at",
        F.col("created_at").alias("job_created_at"),
    )
    lines = t.raw("fuel_lines").where(is_live() & (F.col("is_lost") == F.lit(False))).select(
        "line_id", F.col("job_id").alias("_line_job"), F.col("seller_id").alias("_line_seller"), "fuel_id",
        F.col("grade_spec_id").alias("line_grade_spec_id"), "description", "unit", "trade_type",
        F.col("qty_min").alias("line_qty_min"), F.col("qty_max").alias("line_qty_max"),
        "is_cancelled", "cancel_type",
    )
    ls = live_line_deals(t).select(
        "line_seller_id", F.col("offer.job_id").alias("_ls_job"), F.col("line_id").alias("_ls_line"),
        F.col("seller_id").alias("_ls_seller"), F.col("offer.supplier_id").alias("ls_supplier_id"),
        F.col("offer.currency_id").alias("offer_currency_id"), F.col("offer.rate").alias("offer_rate"),
    )
    noms = t.raw("nominations").where(is_live())
    if purchase:
        noms = noms.where(
            (F.col("is_booked") == F.lit(True)) & (F.col("is_nominated") == F.lit(True)) & F.col("booked_at").isNotNull()
        )
    noms = noms.select(
        F.col("job_id").alias("_nom_job"), F.col("line_seller_id").alias("_nom_ls"),
        F.col("qty_min").alias("nom_qty_min"), F.col("qty_max").alias("nom_qty_max"),
        "customer_credit_days", "seller_credit_days", "stem_at", "booked_at", "nominated_at",
        F.col("grade_spec_id").alias("nom_grade_spec_id"),
    )
    margins = t.raw("margins").where(is_live()).select(
        F.col("line_seller_id").alias("_m_ls"), F.col("job_id").alias("_m_job"),
        F.col("currency_id").alias("margin_currency_id"), F.col("rate").alias("margin_rate"),
        "buy_price", "buy_price_usd", "sell_price", "sell_price_usd", "margin",
    )
    rows = jobs.join(lines, F.col("_line_job") == F.col("job_id"), how)
    rows = rows.join(
        ls, (F.col("_ls_line") == F.col("line_id")) & (F.col("_ls_seller") == F.col("_line_seller")), how
    )
    rows = rows.join(
        noms, (F.col("_nom_ls") == F.col("line_seller_id")) & (F.col("_nom_job") == F.col("_line_job")), how
    )
    margin_on = F.col("_m_ls") == F.col("line_seller_id")
    if not purchase:
        margin_on = margin_on & (F.col("_m_job") == F.col("_ls_job"))
    rows = rows.join(margins, margin_on, "left")
    for flag, out in (("is_from_customer", "deal_customer_cost"), ("is_to_seller", "deal_seller_cost")):
        costs = _side_costs(t, flag, out).withColumnRenamed("line_seller_id", f"_{out}_ls")
        rows = rows.join(
            costs,
            (F.col(f"_{out}_ls") == F.col("line_seller_id")) & (F.col("_cost_job") == F.col("_ls_job")),
            "left",
        ).drop("_cost_job", f"_{out}_ls")
    return rows


def _line_facts(t: Tables, side: str, peg: float) -> DataFrame:
    """The line frame with deliveries, own documents, proformas, the other side's invoices and brokerage."""
    rows = _line_frame(t, side)

    deliveries = line_deliveries(t).withColumnsRenamed({"line_id": "_dl_line", "bdn_unit": "bdn_unit_code"})
    proformas = (
        t.raw("proformas").where(is_live() & (F.col("side") == F.lit(side)))
        .groupBy(F.col("line_id").alias("_pf_line")).agg(F.sum("paid").alias("proforma_paid"))
    )
    own = _documents(t, side, "d_", type0_only=False).withColumnRenamed("line_id", "_d_line")
    counter = _line_invoices(t, OTHER_SIDE[side])
    brk = ledger_brokerage(t, peg)
    # Fact joins, all on the line id, so they share one hash partitioning of the line frame.
    return (
        rows.join(deliveries, F.col("_dl_line") == F.col("line_id"), "left")
        .join(own, F.col("_d_line") == F.col("line_id"), "left")
        .join(proformas, F.col("_pf_line") == F.col("line_id"), "left")
        .join(counter, F.col("_o_line") == F.col("line_id"), "left")
        .join(brk, F.col("_brk_line") == F.col("line_id"), "left")
    )


def ledger_rows(t: Tables, side: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Live ledger rows of one side (``seller`` for purchases, ``customer`` for sales), with the
    ledger-order sort keys ``source_rank``, ``undated_rank`` and ``job_number``."""
    purchase = side == "seller"
    export = cfg.profile == "export"
    peg = cfg.aed_peg
    rows = t.shared(f"{side}_line_facts", lambda: _line_facts(t, side, peg), peg)

    # Registry lookups.
    rows = (
        rows.join(_dim(t, {"vessel_id": "entity_id", "vessel_name": "name"}), "vessel_id", "left")
        .join(_dim(t, {"port_id": "entity_id", "port_name": "name"}), "port_id", "left")
        .join(
            _dim(t, {"trader_id": "entity_id", "assignee": "name", "user_id": "code", "user_email": "email"}),
            "trader_id",
            "left",
        )
        .join(_dim(t, {"fuel_id": "entity_id", "_grade_group_id": "group_id"}), "fuel_id", "left")
        .join(_dim(t, {"_grade_group_id": "entity_id", "grade_group": "code"}), "_grade_group_id", "left")
        .join(_dim(t, {"line_grade_spec_id": "entity_id", "_line_spec": "name"}), "line_grade_spec_id", "left")
        .join(_dim(t, {"nom_grade_spec_id": "entity_id", "_nom_spec": "name"}), "nom_grade_spec_id", "left")
        .join(_dim(t, {"margin_currency_id": "entity_id", "sell_code": "code"}), "margin_currency_id", "left")
        .join(_dim(t, {"offer_currency_id": "entity_id", "buy_code": "code"}), "offer_currency_id", "left")
        .join(_dim(t, {"ls_supplier_id": "entity_id", "ls_supplier_name": "name"}, ("supplier",)), "ls_supplier_id", "left")
    )
    if purchase:
        parties = _dim(
            t,
            {"d_counterparty_id": "entity_id", "_cp_kind": "kind", "_cp_name": "name"},
            ("surveyor", "agent", "supplier", "broker", "seller"),
        )
        rows = (
            rows.join(parties, "d_counterparty_id", "left")
            .join(_dim(t, {"d_seller_id": "entity_id", "_doc_seller": "name"}, ("seller",)), "d_seller_id", "left")
            .join(_dim(t, {"_line_seller": "entity_id", "_line_seller_name": "name"}, ("seller",)), "_line_seller", "left")
            .join(_dim(t, {"d_supplier_id": "entity_id", "_doc_supplier": "name"}, ("supplier",)), "d_supplier_id", "left")
        )
    else:
        rows = (
            rows.join(_dim(t, {"customer_id": "entity_id", "customer_name": "name", "_cgroup": "group_id",
                                "_ccountry": "country_id"}, ("customer",)), "customer_id", "left")
            .join(_dim(t, {"_cgroup": "entity_id", "customer_group": "name"}), "_cgroup", "left")
            .join(_dim(t, {"_ccountry": "entity_id", "incorporation_jurisdiction": "name"}), "_ccountry", "left")
        )

    # Values.
    own_type = F.col("d_type")
    counter_shown = own_type == F.lit(0)
    penalty = (F.col("is_cancelled") == F.lit(True)) & (F.col("cancel_type") == F.lit(0))
    delivery_date = day(F.col("delivered_at"))
    if not export:
        delivery_date = F.when(penalty, day(F.col("d_approved_at"))).otherwise(delivery_date)
    qmin = F.coalesce(F.col("nom_qty_min"), F.col("line_qty_min"))
    qmax = F.coalesce(F.col("nom_qty_max"), F.col("line_qty_max"))
    bdn = F.coalesce(F.col("d_qty"), F.col("bdn_qty"))
    sell_code, buy_code = F.col("sell_code"), F.col("buy_code")
    offer_rate, margin_rate = F.col("offer_rate"), F.col("margin_rate")

    if purchase:
        selling_price = F.col("sell_price")
        selling_usd = F.when(sell_code == F.lit("AED"), money(F.col("sell_price") / F.lit(peg))).when(
            sell_code != F.lit("AED"), money(F.col("sell_price_usd"))
        )
        buying_price = F.coalesce(F.col("d_price"), F.col("buy_price"))
        buy_doc_price = F.col("d_price")
    else:
        selling_price = F.coalesce(F.col("d_price"), F.col("sell_price"))
        selling_usd = F.when(
            sell_code == F.lit("AED"), money(F.coalesce(F.col("d_price") / F.lit(peg), F.col("sell_price") / F.lit(peg)))
        ).when(
            sell_code != F.lit("AED"),
            money(F.coalesce(F.col("d_price") * margin_rate, F.col("sell_price_usd"))),
        )
        buying_price = money(F.coalesce(F.col("o_price"), F.col("buy_price")))
        buy_doc_price = F.col("o_price")
    buying_usd = F.when(
        buy_code == F.lit("AED"), money(F.coalesce(buy_doc_price / F.lit(peg), F.col("buy_price") / F.lit(peg)))
    ).when(buy_code != F.lit("AED"), money(F.coalesce(buy_doc_price * offer_rate, F.col("buy_price_usd"))))

    # Paid (purchase) or received (sales): stored amount plus a non-zero proforma advance, each
    # rounded in USD before adding. The export leaves advances out.
    stored_paid = F.col("d_paid")
    advance = F.col("proforma_paid")
    has_advance = advance.isNotNull() & (advance != F.lit(0))
    if purchase:
        paid_code, paid_rate = buy_code, offer_rate
    else:
        paid_code = sell_code
        paid_rate = margin_rate if cfg.fix_defects else offer_rate
    if export:
        paid_local = stored_paid if purchase else money(stored_paid)
        paid_usd = _usd_strict(stored_paid, paid_code, paid_rate, peg)
        if not purchase and not cfg.fix_defects:
            # The export sales ledger tests the AED case twice, so any other currency gives NULL.
            paid_usd = F.when(paid_code == F.lit("AED"), money(stored_paid / F.lit(peg)))
    else:
        paid_local = F.when(has_advance, stored_paid + advance).otherwise(stored_paid)
        paid_usd = F.when(
            has_advance,
            _usd_strict(stored_paid, paid_code, paid_rate, peg) + _usd_strict(advance, paid_code, paid_rate, peg),
        ).otherwise(_usd_strict(stored_paid, paid_code, paid_rate, peg))

    def counter_col(col: Column) -> Column:
        return F.when(counter_shown, col)

    if purchase:
        cust_total, cust_sub = counter_col(F.col("o_total")), counter_col(F.col("o_subtotal"))
        cust_total_usd = counter_col(_usd_strict(F.col("o_total"), sell_code, margin_rate, peg))
        cust_sub_usd = counter_col(_usd_strict(F.col("o_subtotal"), sell_code, margin_rate, peg))
        cust_misc = F.when(own_type.isNull(), F.col("deal_customer_cost")).when(counter_shown, F.col("o_misc_cost"))
        cust_addl = counter_col(F.col("o_additional_usd"))
        cust_currency = sell_code
        sel_total, sel_sub = F.col("d_total"), F.col("d_subtotal")
        sel_total_usd = _usd_strict(F.col("d_total"), buy_code, offer_rate, peg)
        sel_sub_usd = _usd_strict(F.col("d_subtotal"), buy_code, offer_rate, peg)
        sel_misc = F.coalesce(F.col("d_misc_cost"), F.col("deal_seller_cost"))
        sel_addl = F.col("d_additional_usd")
        sel_currency = buy_code
        credit_days = F.col("seller_credit_days")
        settled = F.coalesce(F.col("d_settled_at"), F.col("d_acknowledged_at"))
        invoice_date = day(F.col("d_invoiced_at"))
    else:
        cust_total, cust_sub = F.col("d_total"), F.col("d_subtotal")
        cust_total_usd = _usd_strict(F.col("d_total"), sell_code, margin_rate, peg)
        cust_sub_usd = _usd_strict(F.col("d_subtotal"), sell_code, margin_rate, peg)
        cust_misc = F.coalesce(F.col("d_misc_cost"), F.col("deal_customer_cost"))
        cust_addl = F.col("d_additional_usd")
        cust_currency = sell_code
        sel_total, sel_sub = counter_col(F.col("o_total")), counter_col(F.col("o_subtotal"))
        sel_total_usd = counter_col(_usd_strict(F.col("o_total"), buy_code, offer_rate, peg))
        sel_sub_usd = counter_col(_usd_strict(F.col("o_subtotal"), buy_code, offer_rate, peg))
        sel_misc = F.when(own_type.isNull(), F.col("deal_seller_cost")).when(counter_shown, F.col("o_misc_cost"))
        sel_addl = counter_col(F.col("o_additional_usd"))
        sel_currency = counter_col(buy_code)
        credit_days = F.col("customer_credit_days")
        settled = F.col("d_settled_at")
        invoice_date = day(F.col("d_approved_at"))
    terms = F.coalesce(F.col("d_credit_days") if export else F.col("d_payment_term"), credit_days)
    labels = SETTLEMENT_LABELS[side]
    default_label = "Not paid" if purchase else "Not Received"
    stem_date = day(F.coalesce(F.col("stem_at"), F.col("booked_at")))

    values: dict[str, Column] = {
        "data_source": F.lit(LIVE_SOURCE),
        "job_code": F.col("job_code"),
        "vessel_name": F.col("vessel_name"),
        "port_name": F.col("port_name"),
        "stem_date": stem_date,
        "seller_nomination_sent_on": F.col("booked_at"),
        "customer_nomination_sent_on": F.col("nominated_at"),
        "delivery_start_date": day(F.col("delivery_start_at")),
        "delivery_date": delivery_date,
        "seller_broker_name": F.col("seller_broker_name"),
        "customer_broker_name": F.col("customer_broker_name"),
        "seller_broker_basis": F.col("seller_broker_basis"),
        "seller_broker_unit": F.col("seller_broker_unit"),
        "customer_broker_basis": F.col("customer_broker_basis"),
        "customer_broker_unit": F.col("customer_broker_unit"),
        "invoice_number": F.col("d_number"),
        "invoice_date": invoice_date,
        "invoice_type": decode(own_type, INVOICE_TYPE),
        "job_status": decode(F.col("job_status_code"), LEDGER_STATUS),
        "cancellation_status": decode(F.col("cancel_type"), CANCEL_TYPE),
        "inquiry_received_date": day(F.col("job_created_at")),
        "payment_due_date": day(F.col("d_due_at")),
        "expected_payment_date": day(F.col("d_expected_at")),
        "date_settled": day(settled),
        "quantity_min": qmin,
        "quantity_min_mt": to_tonnes(qmin, F.col("unit"), F.col("grade_group")),
        "quantity_max": qmax,
        "quantity_max_mt": to_tonnes(qmax, F.col("unit"), F.col("grade_group")),
        "bdn_billing_quantity": bdn,
        "bdn_unit": decode(F.col("bdn_unit_code"), UNIT_LABEL_MAP),
        "bdn_qty_mt": to_tonnes(bdn, F.col("bdn_unit_code"), F.col("grade_group")),
        "fuel_name": F.col("description"),
        "grade_spec_name": F.coalesce(F.col("_line_spec"), F.col("_nom_spec")),
        "selling_price": selling_price,
        "selling_price_currency": sell_code,
        "selling_price_usd": selling_usd,
        "buying_price": buying_price,
        "buying_price_currency": buy_code,
        "buying_price_usd": buying_usd,
        "seller_brokerage": F.col("seller_brokerage"),
        "seller_brokerage_currency": F.col("seller_brokerage_currency"),
        "seller_brokerage_usd": F.col("seller_brokerage_usd"),
        "customer_brokerage": F.col("customer_brokerage"),
        "customer_brokerage_currency": F.col("customer_brokerage_currency"),
        "customer_brokerage_usd": F.col("customer_brokerage_usd"),
        "margin": money(F.col("margin")),
        "customer_invoice_total_amount": cust_total,
        "customer_invoice_total_amount_usd": cust_total_usd,
        "customer_invoice_subtotal": cust_sub,
        "customer_invoice_subtotal_usd": cust_sub_usd,
        "customer_grade_misc_cost": cust_misc,
        "customer_invoice_additional_cost": cust_addl,
        "customer_currency": cust_currency,
        "seller_invoice_total_amount": sel_total,
        "seller_invoice_total_amount_usd": sel_total_usd,
        "seller_invoice_subtotal": sel_sub,
        "seller_invoice_subtotal_usd": sel_sub_usd,
        "seller_grade_misc_cost": sel_misc,
        "seller_invoice_additional_cost": sel_addl,
        "seller_currency": sel_currency,
        "assignee": F.col("assignee"),
        "user_id": F.col("user_id"),
        "user_email": F.col("user_email"),
        "trade_type": decode(F.col("trade_type"), LEDGER_TRADE_TYPE),
        "payment_terms": terms,
        "payment_status": decode(F.col("d_settlement_type"), labels, default_label),
        "creation_date": day(F.col("d_created_at")),
        "last_modification_date": day(F.col("d_modified_at")),
    }
    for item in MISC_ITEMS:
        values[f"misc_cost_item_{item}_name"] = null("string")
        values[f"misc_cost_item_{item}_amount"] = null("double")
    if purchase:
        kind, name = F.col("_cp_kind"), F.col("_cp_name")
        by_kind = lambda k: F.when(kind == F.lit(k), name)
        # The line-seller's supplier outranks brokers and sellers, as in the established ledger.
        values["seller_name"] = F.coalesce(
            by_kind("surveyor"), by_kind("agent"), F.col("ls_supplier_name"), by_kind("broker"),
            by_kind("seller"), F.col("_doc_seller"), F.col("_line_seller_name"),
        )
        values["supplier_name"] = F.coalesce(F.col("_doc_supplier"), by_kind("supplier"))
        values["amount_paid"] = paid_local
        values["amount_paid_usd"] = paid_usd
        columns = PURCHASE_LEDGER_COLUMNS
    else:
        values["customer_name"] = F.col("customer_name")
        values["customer_group"] = F.col("customer_group")
        values["incorporation_jurisdiction"] = F.col("incorporation_jurisdiction")
        values["supplier_name"] = F.col("ls_supplier_name")
        values["amount_received"] = paid_local
        values["amount_received_usd"] = paid_usd
        columns = SALES_LEDGER_COLUMNS
    sort_keys = [
        F.lit(0).alias("source_rank"),
        F.when(stem_date.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("undated_rank"),
        ledger_job_number(F.col("job_code")).alias("job_number"),
    ]
    return rows.select(*[values[c].alias(c) for c in columns], *sort_keys)


def ledger_job_number(code: Column) -> Column:
    """Job number for the ledger order: 0 for a null or one-character code, NULL if the rest is
    not a number."""
    trimmed = F.rtrim(code)
    return F.when(code.isNull() | (F.length(trimmed) <= 1), F.lit(0).cast("bigint")).otherwise(code_number(code))


def ledger_order(df: DataFrame) -> list[Column]:
    """Ledger order: live rows before legacy, undated rows first, then stem date and job number
    descending (unparsable numbers last); the remaining columns break ties."""
    keys = [
        F.col("source_rank").asc(),
        F.col("undated_rank").asc(),
        F.col("stem_date").desc_nulls_last(),
        F.col("job_number").desc_nulls_last(),
    ]
    taken = {"source_rank", "undated_rank", "stem_date", "job_number"}
    return keys + [F.col(c).asc_nulls_first() for c in df.columns if c not in taken]


def _with_legacy(live: DataFrame, legacy: DataFrame | None) -> DataFrame:
    if legacy is None:
        return live
    return live.unionByName(legacy.select(*live.columns))


def purchase_ledger(t: Tables, cfg: ReportConfig = ReportConfig(), legacy: DataFrame | None = None) -> DataFrame:
    """Purchase ledger: live rows (plus conformed legacy rows when given), unsorted."""
    return _with_legacy(ledger_rows(t, "seller", cfg), legacy).drop(*SORT_KEYS)


def sales_ledger(t: Tables, cfg: ReportConfig = ReportConfig(), legacy: DataFrame | None = None) -> DataFrame:
    """Sales ledger: live rows (plus conformed legacy rows when given), unsorted."""
    return _with_legacy(ledger_rows(t, "customer", cfg), legacy).drop(*SORT_KEYS)


def purchase_export_rows(t: Tables, cfg: ReportConfig = ReportConfig(), legacy: DataFrame | None = None) -> DataFrame:
    """Export purchase ledger rows with the three sort keys, before storing."""
    rows = _with_legacy(ledger_rows(t, "seller", cfg.export()), legacy)
    return rows.drop(*PURCHASE_EXPORT_DROPPED)


def sales_export_rows(t: Tables, cfg: ReportConfig = ReportConfig(), legacy: DataFrame | None = None) -> DataFrame:
    """Export sales ledger rows with the sort keys, before storing."""
    return _with_legacy(ledger_rows(t, "customer", cfg.export()), legacy)


# ---------------------------------------------------------------------------------------------
# The other side's figures on ledger rows


def counter_figure(own_type: Column, value: Column) -> Column:
    """The other side's invoice figure, shown only on rows whose own document is an invoice
    (type 0), so credit and debit notes do not repeat it."""
    return F.when(own_type == F.lit(0), value)


def counter_misc_cost(own_type: Column, counter_misc: Column, deal_cost: Column) -> Column:
    """The other side's extra cost: the deal's when the row has no own document, the other
    side's invoice figure on invoice rows, else NULL."""
    return F.when(own_type.isNull(), deal_cost).when(own_type == F.lit(0), counter_misc)


def counter_side_figures(t: Tables) -> DataFrame:
    """Per side, every live, not-lost line of a winning line-seller with its own current live
    documents (or none) and the other side's type-0 invoices on the same line: the other side's
    total, subtotal, additional cost and extra cost as a ledger row shows them."""
    lines = t.raw("fuel_lines").where(is_live() & (F.col("is_lost") == F.lit(False))).select(
        "line_id", F.col("job_id").alias("_line_job"), F.col("seller_id").alias("_line_seller")
    )
    ls = t.raw("line_sellers").where(is_live()).select(
        "line_seller_id", F.col("job_id").alias("_ls_job"), F.col("line_id").alias("_ls_line"),
        F.col("seller_id").alias("_ls_seller"),
    )
    base = lines.join(ls, (F.col("_ls_line") == F.col("line_id")) & (F.col("_ls_seller") == F.col("_line_seller")))
    out = []
    for side in ("seller", "customer"):
        other = OTHER_SIDE[side]
        flag = "is_from_customer" if other == "customer" else "is_to_seller"
        own = _documents(t, side, "d_", type0_only=False).select(
            F.col("line_id").alias("_d_line"), "d_id", "d_type"
        )
        counter = _documents(t, other, "o_", type0_only=True).select(
            F.col("line_id").alias("_o_line"), "o_id", "o_total", "o_subtotal", "o_additional_usd", "o_misc_cost"
        )
        costs = _side_costs(t, flag, "deal_cost").withColumnRenamed("line_seller_id", "_cost_ls")
        rows = (
            base.join(own, F.col("_d_line") == F.col("line_id"), "left")
            .join(counter, F.col("_o_line") == F.col("line_id"), "left")
            .join(costs, (F.col("_cost_ls") == F.col("line_seller_id")) & (F.col("_cost_job") == F.col("_ls_job")), "left")
        )
        own_type = F.col("d_type")
        out.append(
            rows.select(
                F.lit(side).alias("side"),
                "line_id",
                F.col("d_id").alias("id"),
                decode(own_type, INVOICE_TYPE).alias("invoice_type"),
                counter_figure(own_type, F.col("o_id")).alias("counter_id"),
                counter_figure(own_type, F.col("o_total")).alias("counter_total"),
                counter_figure(own_type, F.col("o_subtotal")).alias("counter_subtotal"),
                counter_figure(own_type, F.col("o_additional_usd")).alias("counter_additional_cost"),
                counter_misc_cost(own_type, F.col("o_misc_cost"), F.col("deal_cost")).alias("counter_misc_cost"),
            )
        )
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------------------------------------
# Legacy ledger rows

# Text the legacy extracts write for a missing value.
LEGACY_MISSING = "N\\A"
# Legacy columns, all text: the live ledger columns they carry.
LEGACY_TEXT_COLUMNS = (
    "data_source", "job_code", "vessel_name", "port_name", "invoice_number", "job_status",
    "fuel_name", "grade_spec_name", "assignee", "trade_type",
)
LEGACY_DATE_COLUMNS = (
    "stem_date", "delivery_start_date", "delivery_date", "invoice_date", "inquiry_received_date",
    "payment_due_date", "date_settled", "creation_date", "last_modification_date",
)
LEGACY_NUMBER_COLUMNS = (
    "quantity_min", "quantity_max", "bdn_billing_quantity", "selling_price", "buying_price", "margin",
    "customer_invoice_total_amount", "seller_invoice_total_amount",
)


def _legacy_text(c: str) -> Column:
    """A legacy text value with the missing marker and blank text read as NULL."""
    value = F.trim(F.col(c))
    return F.when((value == F.lit(LEGACY_MISSING)) | (value == F.lit("")), null("string")).otherwise(F.col(c))


def ledger_schema(side: str) -> StructType:
    """Declared columns of a side's ledger, its sort keys last."""
    columns = PURCHASE_LEDGER_COLUMNS if side == "seller" else SALES_LEDGER_COLUMNS
    live_types = {c: "string" for c in columns}
    for c in LEGACY_DATE_COLUMNS:
        live_types[c] = "date"
    doubles = set(LEGACY_NUMBER_COLUMNS) | {
        "quantity_min_mt", "quantity_max_mt", "bdn_qty_mt", "selling_price_usd", "buying_price_usd",
        "seller_brokerage", "seller_brokerage_usd", "customer_brokerage", "customer_brokerage_usd",
        "customer_invoice_total_amount_usd", "customer_invoice_subtotal", "customer_invoice_subtotal_usd",
        "customer_grade_misc_cost", "customer_invoice_additional_cost", "seller_invoice_total_amount_usd",
        "seller_invoice_subtotal", "seller_invoice_subtotal_usd", "seller_grade_misc_cost",
        "seller_invoice_additional_cost", "amount_paid", "amount_paid_usd", "amount_received",
        "amount_received_usd",
    } | {f"misc_cost_item_{n}_amount" for n in MISC_ITEMS}
    for c in doubles:
        live_types[c] = "double"
    live_types["payment_terms"] = "int"
    live_types["seller_nomination_sent_on"] = "timestamp_ntz"
    live_types["customer_nomination_sent_on"] = "timestamp_ntz"
    live_types |= {"source_rank": "int", "undated_rank": "int", "job_number": "bigint"}
    return StructType.fromDDL(", ".join(f"{c} {live_types[c]}" for c in (*columns, *SORT_KEYS)))


def conform_legacy(legacy: DataFrame, side: str) -> DataFrame:
    """Fit loosely typed legacy ledger rows (every column text) to the live ledger layout.

    Dates and numbers are parsed with ``try_cast`` (junk gives NULL), the missing marker ``N\\A``
    reads as NULL, payment terms count only when they are whole days written in digits, the five
    extra-cost amounts add up to the grade extra cost of both sides (NULL when any is missing),
    margin and invoice totals are rounded to cents, and every column the legacy rows do not carry
    is a typed NULL. Rows get the legacy sort keys (``source_rank`` 1).
    """
    purchase = side == "seller"
    schema = ledger_schema(side)
    values: dict[str, Column] = {}
    for c in LEGACY_TEXT_COLUMNS:
        values[c] = _legacy_text(c)
    for c in LEGACY_DATE_COLUMNS:
        values[c] = _legacy_text(c).try_cast("timestamp_ntz").cast("date")
    for c in LEGACY_NUMBER_COLUMNS:
        values[c] = _legacy_text(c).try_cast("double")
    for c in ("margin", "customer_invoice_total_amount", "seller_invoice_total_amount"):
        values[c] = money(values[c])
    for n in MISC_ITEMS:
        values[f"misc_cost_item_{n}_name"] = _legacy_text(f"misc_cost_item_{n}_name")
        values[f"misc_cost_item_{n}_amount"] = _legacy_text(f"misc_cost_item_{n}_amount").try_cast("double")
    misc_total = None
    for n in MISC_ITEMS:
        amount = values[f"misc_cost_item_{n}_amount"]
        misc_total = amount if misc_total is None else misc_total + amount
    values["customer_grade_misc_cost"] = misc_total
    values["seller_grade_misc_cost"] = misc_total
    terms = F.trim(F.col("payment_terms"))
    values["payment_terms"] = F.when(terms.rlike(r"^[0-9]+\z"), terms.try_cast("int"))
    if purchase:
        values["seller_name"] = _legacy_text("seller_name")
        values["supplier_name"] = _legacy_text("supplier_name")
    else:
        values["customer_name"] = _legacy_text("customer_name")
        values["customer_group"] = _legacy_text("customer_group")
        values["supplier_name"] = _legacy_text("supplier_name")
    stem_date = values["stem_date"]
    return legacy.select(
        *[
            values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema if field.name not in SORT_KEYS
        ],
        F.lit(1).alias("source_rank"),
        F.when(stem_date.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("undated_rank"),
        ledger_job_number(values["job_code"]).alias("job_number"),
    )


def legacy_text_columns(side: str) -> list[str]:
    """Columns of a legacy extract of one side, all text."""
    names = list(LEGACY_TEXT_COLUMNS) + list(LEGACY_DATE_COLUMNS) + list(LEGACY_NUMBER_COLUMNS)
    names += [f"misc_cost_item_{n}_{k}" for n in MISC_ITEMS for k in ("name", "amount")]
    names += ["payment_terms"]
    names += ["seller_name", "supplier_name"] if side == "seller" else ["customer_name", "customer_group", "supplier_name"]
    return names
