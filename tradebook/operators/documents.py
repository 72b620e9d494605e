"""Operators over document rows (invoices and notes) of both sides.

Both document tables are brought to one shape with a ``side`` column ('seller' or 'customer'),
so each rule is written once and runs over both sides in one plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.config import AED_PEG
from tradebook.functions.dates import add_days, as_of_date, day
from tradebook.functions.money import to_usd
from tradebook.functions.numeric import money, safe_divide, zero_if_null
from tradebook.operators.dimensions import currency_codes, registry_slice
from tradebook.sources.tables import Tables, is_live

SIDES = ("seller", "customer")
SIDE_TABLE = {"seller": "seller_invoices", "customer": "customer_invoices"}


def side_documents(t: Tables, side: str, live: bool = True) -> DataFrame:
    """Current rows of one side's documents, tagged with ``side``."""
    df = t.current(SIDE_TABLE[side])
    if live:
        df = df.where(is_live())
    return df.withColumn("side", F.lit(side))


def documents(t: Tables, live: bool = True) -> DataFrame:
    """Current document rows of both sides, one shape; side-specific columns are NULL elsewhere."""
    return side_documents(t, "seller", live).unionByName(
        side_documents(t, "customer", live), allowMissingColumns=True
    )


def signed(amount, doc_type):
    """Credit notes (type 1) are negative whatever sign was stored; other types as stored."""
    return F.when(doc_type == F.lit(1), -F.abs(amount)).otherwise(amount)


def with_usd(docs: DataFrame, t: Tables, amounts: dict[str, str]) -> DataFrame:
    """``docs`` with further columns in USD, named by the keys of ``amounts``, of its amount columns.

    Credit notes are negative. A missing rate or amount gives 0.
    """
    codes = registry_slice(t, None, {"currency_id": "entity_id", "_code": "code"})
    usd = lambda amount: zero_if_null(to_usd(signed(F.col(amount), F.col("type")), F.col("_code"), F.col("rate")))
    return docs.join(codes, "currency_id", "left").withColumns({k: usd(v) for k, v in amounts.items()}).drop("_code")


def signed_note_amounts(t: Tables) -> DataFrame:
    """Signed subtotal and total of every live current credit or debit note of both sides."""
    notes = documents(t).where(F.col("type").isin(1, 2))
    return notes.select(
        "side",
        "id",
        "type",
        signed(F.col("subtotal"), F.col("type")).alias("subtotal"),
        signed(F.col("total"), F.col("type")).alias("total"),
    )


def note_unit_prices(t: Tables) -> DataFrame:
    """Unit price of each live current note: its price unsigned, else signed subtotal / qty.

    The quotient needs the note's line to carry a unit; a null or zero qty gives NULL.
    """
    notes = documents(t).where(F.col("type").isin(1, 2))
    lines = t.raw("fuel_lines").select("line_id", F.col("unit").alias("line_unit"))
    joined = notes.join(lines, "line_id", "left")
    per_qty = safe_divide(signed(F.col("subtotal"), F.col("type")), F.col("qty"))
    price = F.when(F.col("price").isNotNull(), F.abs(F.col("price"))).when(
        F.col("line_unit").isNotNull(), per_qty
    )
    return joined.select("side", "id", price.alias("unit_price"))


def document_amounts_usd(t: Tables, strict: bool = False, peg: float = AED_PEG) -> DataFrame:
    """USD subtotal, total, paid and balance of each live current document row, two digits."""
    docs = documents(t).join(currency_codes(t), "currency_id", "left")
    code, rate = F.col("currency_code"), F.col("rate")
    return docs.select(
        "side",
        "id",
        "currency_code",
        *[
            money(to_usd(F.col(c), code, rate, strict=strict, peg=peg)).alias(f"{c}_usd")
            for c in ("subtotal", "total", "paid", "balance")
        ],
    )


def cash_dates(t: Tables) -> DataFrame:
    """Cash-filter date (expected, else due) and settled date (settled, else acknowledged)."""
    return documents(t).select(
        "side",
        "id",
        F.coalesce(day(F.col("expected_at")), day(F.col("due_at"))).alias("filter_date"),
        F.coalesce(day(F.col("settled_at")), day(F.col("acknowledged_at"))).alias("settled_date"),
    )


def with_due_date(docs: DataFrame, t: Tables) -> DataFrame:
    """Adds ``due_date``: the stored due date, else the job's delivery start plus credit days.

    Deleted jobs still supply their delivery start.
    """
    starts = t.raw("jobs").select("job_id", F.col("delivery_start_at").alias("_job_start"))
    return (
        docs.join(starts, "job_id", "left")
        .withColumn(
            "due_date",
            F.coalesce(day(F.col("due_at")), add_days(F.col("_job_start"), F.col("credit_days"))),
        )
        .drop("_job_start")
    )


def due_dates(t: Tables) -> DataFrame:
    return with_due_date(documents(t), t).select("side", "id", "due_date")


def earliest_live_delivery(t: Tables) -> DataFrame:
    """(line_id, first_delivered_at): earliest delivery time over live deliveries of each line."""
    return (
        t.raw("deliveries")
        .where(is_live())
        .groupBy("line_id")
        .agg(F.min("delivered_at").alias("first_delivered_at"))
    )


def effective_delivery_dates(t: Tables) -> DataFrame:
    """Delivery date of each document row: approval date when its line was cancelled with
    penalty, else the date of the line's earliest live delivery."""
    lines = t.raw("fuel_lines").select("line_id", "is_cancelled", "cancel_type")
    docs = (
        documents(t)
        .join(lines, "line_id", "left")
        .join(earliest_live_delivery(t), "line_id", "left")
    )
    penalty = (F.col("is_cancelled") == F.lit(True)) & (F.col("cancel_type") == F.lit(0))
    date = F.when(penalty, day(F.col("approved_at"))).otherwise(day(F.col("first_delivered_at")))
    return docs.select("side", "id", date.alias("delivery_date"))


def overdue_days(t: Tables, as_of: _dt.date | None) -> DataFrame:
    """Days past due at ``as_of``; 0 once settled; NULL on Booked and Partly Booked jobs."""
    statuses = t.raw("jobs").select("job_id", F.col("status").alias("job_status"))
    docs = with_due_date(documents(t), t).join(statuses, "job_id", "left")
    settled = ((F.col("side") == "seller") & (F.col("status") == 50)) | (
        (F.col("side") == "customer") & (F.col("status") == 60)
    )
    days = (
        F.when(F.col("job_status").isin(700, 800), F.lit(None).cast("int"))
        .when(settled, F.lit(0))
        .otherwise(F.datediff(as_of_date(as_of), F.col("due_date")))
    )
    return docs.select("side", "id", "due_date", days.alias("overdue_days"))


def line_advances(t: Tables) -> DataFrame:
    """(side, line_id, advance): paid over live proformas per side and line."""
    return (
        t.raw("proformas")
        .where(is_live())
        .groupBy("side", "line_id")
        .agg(F.sum("paid").alias("advance"))
    )


def paid_to_date(t: Tables) -> DataFrame:
    """Aging paid amount: total minus balance plus the line's same-side proforma advance.

    Seller rows zero a null difference; customer rows zero each null operand. The advance is 0
    when the line has none and repeats on every document of the line.
    """
    docs = documents(t).join(line_advances(t), ["side", "line_id"], "left")
    advance = F.coalesce(F.col("advance"), F.lit(0.0))
    seller_paid = F.coalesce(F.col("total") - F.col("balance"), F.lit(0.0))
    customer_paid = F.coalesce(F.col("total"), F.lit(0.0)) - F.coalesce(F.col("balance"), F.lit(0.0))
    paid = F.when(F.col("side") == "seller", seller_paid).otherwise(customer_paid) + advance
    return docs.select("side", "id", advance.alias("advance"), paid.alias("paid_to_date"))


def paid_without_date_audit(t: Tables) -> DataFrame:
    """Live current rows that record a payment (paid > 0) but no settlement time."""
    return (
        documents(t)
        .where((F.col("paid") > 0) & F.col("settled_at").isNull())
        .select("side", "id", "job_id", "number", "paid")
    )


def document_version_audit(t: Tables) -> DataFrame:
    """Per side and id with more than one raw row: rows, distinct versions, exact copies and the
    first and last modification times. Raw rows, deleted ones included."""
    parts = []
    for side in SIDES:
        raw = t.raw(SIDE_TABLE[side]).select("id", "modified_at")
        # Count copies of each version first, so a hot id is pre-aggregated map-side.
        per_version = raw.groupBy("id", "modified_at").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_version.groupBy("id")
            .agg(
                F.sum("_n").alias("rows"),
                F.count("modified_at").alias("versions"),
                F.min("modified_at").alias("first_modified_at"),
                F.max("modified_at").alias("last_modified_at"),
            )
            .where(F.col("rows") > 1)
            .withColumn("side", F.lit(side))
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        "side",
        "id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("rows") - F.col("versions")).cast("bigint").alias("copies"),
        "first_modified_at",
        "last_modified_at",
    )


# Counterparty kinds a seller document can pay, in order of preference.
PAYEE_KINDS = ("surveyor", "agent", "supplier", "broker", "seller")


def with_payee(docs: DataFrame, t: Tables, line_seller_col: str = "line_seller_of_line") -> DataFrame:
    """Adds ``payee_kind`` and ``payee_name`` to seller document rows.

    The counterparty is looked up among the payee kinds in order of preference; failing that, the
    document's seller, then the seller of its line (kind 'seller' for both fallbacks).
    """
    parties = registry_slice(
        t, PAYEE_KINDS, {"_cp_id": "entity_id", "_cp_kind": "kind", "_cp_name": "name"}
    )
    rank = F.array_position(F.array(*[F.lit(k) for k in PAYEE_KINDS]), F.col("_cp_kind"))
    # Ids are unique across the registry, so at most one party matches; the rank keeps the
    # stated preference explicit.
    parties = parties.withColumn("_cp_rank", rank)
    sellers = registry_slice(t, ("seller",), {"_s_id": "entity_id", "_s_name": "name"})
    line_sellers = registry_slice(t, ("seller",), {"_ls_id": "entity_id", "_ls_name": "name"})
    out = (
        docs.join(parties, docs["counterparty_id"] == parties["_cp_id"], "left")
        .join(sellers, F.col("seller_id") == sellers["_s_id"], "left")
        .join(line_sellers, F.col(line_seller_col) == line_sellers["_ls_id"], "left")
    )
    kind = (
        F.when(F.col("_cp_id").isNotNull(), F.col("_cp_kind"))
        .when(F.col("_s_id").isNotNull() | F.col("_ls_id").isNotNull(), F.lit("seller"))
    )
    name = F.when(F.col("_cp_id").isNotNull(), F.col("_cp_name")).otherwise(
        F.coalesce(F.col("_s_name"), F.col("_ls_name"))
    )
    return out.withColumn("payee_kind", kind).withColumn("payee_name", name).drop(
        "_cp_id", "_cp_kind", "_cp_name", "_cp_rank", "_s_id", "_s_name", "_ls_id", "_ls_name"
    )


def payee_names(t: Tables) -> DataFrame:
    """Payee of each live current seller document row."""
    docs = side_documents(t, "seller")
    lines = t.raw("fuel_lines").select("line_id", F.col("seller_id").alias("line_seller_of_line"))
    docs = docs.join(lines, "line_id", "left")
    return with_payee(docs, t).select("id", "payee_kind", "payee_name")


def collapsed_receivable_invoices(t: Tables) -> DataFrame:
    """One row per customer invoice key (number as stored, else the job's code) with the
    earliest due and invoice dates, the latest delivery date among rows with a due date, and
    summed total, balance and paid."""
    codes = t.raw("jobs").select("job_id", F.col("code").alias("job_code"))
    docs = (
        side_documents(t, "customer")
        .join(codes, "job_id", "left")
        .join(earliest_live_delivery(t), "line_id", "left")
    )
    key = F.coalesce(F.col("number"), F.col("job_code"))
    return (
        docs.withColumn("invoice_key", key)
        .groupBy("invoice_key")
        .agg(
            F.min(day(F.col("due_at"))).alias("due_date"),
            F.min(day(F.col("approved_at"))).alias("invoice_date"),
            F.max(
                F.when(F.col("due_at").isNotNull(), day(F.col("first_delivered_at")))
            ).alias("delivery_date"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("total").alias("total"),
            F.sum("balance").alias("balance"),
            F.sum("paid").alias("paid"),
        )
    )
