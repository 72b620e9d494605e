"""Allocation of merged-invoice header charges and payments over the invoice's lines.

A merged invoice is one document spread over several lines of a job that share a merge code.
Its additional cost, VAT, discount and payment are stored on one header row (usually the first),
and the other rows hold 0 or NULL there. These operators spread the header over the group:

* ``fill(x)`` keeps a row's own non-zero value, else takes the greatest value so far in the group
  (ordered by line description, then id); with ``whole_group`` the greatest of the whole group.
* charges are ``fill(charge) * weight`` with ``weight = qty / group qty``;
* totals are rebuilt from price, quantity and the allocated charges;
* the payment, net of tax, is shared by rebuilt subtotal.

Every window runs over one partitioning: (side, job, merge code), with each unmerged row in a
group of its own, so a single exchange serves all of them. For that the key of unmerged rows is a
column, since Spark takes an expression among the keys for another one in each window. Groups are
bounded by the lines of one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions.numeric import safe_divide, zero_if_null
from tradebook.operators.documents import documents
from tradebook.sources.tables import Tables


def _merged() -> Column:
    return F.col("merge_code").isNotNull()


def merge_group_keys() -> list[Column]:
    """Partition keys of a merge group; an unmerged row is a group of its own."""
    return [F.col("side"), F.col("job_id"), F.col("merge_code"), F.col("unmerged_id")]


def with_merge_group(df: DataFrame) -> DataFrame:
    """Adds ``unmerged_id``, the last of ``merge_group_keys``, unless it is there."""
    if "unmerged_id" in df.columns:
        return df
    return df.withColumn("unmerged_id", F.when(F.col("merge_code").isNull(), F.col("id")))


def group_window():
    return Window.partitionBy(*merge_group_keys())


def running_window(whole_group: bool = False):
    order = [F.col("description").asc_nulls_first(), F.col("id").asc()]
    w = Window.partitionBy(*merge_group_keys()).orderBy(*order)
    if whole_group:
        return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill(x: Column, whole_group: bool = False) -> Column:
    """The row's value when neither NULL nor 0, else the greatest value of the group so far."""
    return F.when(x.isNotNull() & (x != F.lit(0)), x).otherwise(F.max(x).over(running_window(whole_group)))


def with_description(docs: DataFrame, t: Tables) -> DataFrame:
    lines = t.raw("fuel_lines").select("line_id", "description")
    return docs.join(lines, "line_id", "left")


def invoice_rows(t: Tables) -> DataFrame:
    """Live current type-0 document rows of both sides, with their line's description."""
    return with_description(documents(t).where(F.col("type") == 0), t)


def with_allocated_charges(
    df: DataFrame,
    whole_group: bool = False,
    additional: Column | None = None,
    with_discount: bool = True,
) -> DataFrame:
    """Adds ``weight``, ``alloc_additional``, ``alloc_vat`` and ``alloc_discount``.

    Merged rows take ``fill(charge) * weight``; unmerged rows keep their own charges (weight is
    NULL for them). ``additional`` defaults to ``additional_usd / rate`` (local currency).
    """
    if additional is None:
        additional = F.try_divide(F.col("additional_usd"), F.col("rate"))
    weight = safe_divide(F.col("qty"), F.sum("qty").over(group_window()))
    df = with_merge_group(df).withColumns({"_additional": additional, "weight": F.when(_merged(), weight)})
    charges = {"alloc_additional": "_additional", "alloc_vat": "vat"}
    if with_discount:
        charges["alloc_discount"] = "discount"
    df = df.withColumns(
        {
            out: F.when(_merged(), fill(F.col(src), whole_group) * F.col("weight")).otherwise(F.col(src))
            for out, src in charges.items()
        }
    )
    return df.drop("_additional")


def with_rebuilt_totals(df: DataFrame, price: Column | None = None) -> DataFrame:
    """Adds ``rebuilt_subtotal`` = price * qty + additional + misc_cost / rate - discount and
    ``rebuilt_total`` = subtotal + vat, each NULL term counting as 0."""
    if price is None:
        price = F.col("price")
    subtotal = (
        zero_if_null(price * F.col("qty"))
        + zero_if_null(F.col("alloc_additional"))
        + zero_if_null(F.try_divide(F.col("misc_cost"), F.col("rate")))
        - zero_if_null(F.col("alloc_discount"))
    )
    return df.withColumn("rebuilt_subtotal", subtotal).withColumn(
        "rebuilt_total", F.col("rebuilt_subtotal") + zero_if_null(F.col("alloc_vat"))
    )


def net_of_tax(paid: Column, subtotal: Column, total: Column) -> Column:
    """paid - paid * (total - subtotal) / total; 0 when total is 0."""
    return F.when(total == F.lit(0), F.lit(0.0)).otherwise(
        paid - paid * F.try_divide(total - subtotal, total)
    )


def with_net_paid(df: DataFrame, whole_group: bool = False) -> DataFrame:
    """Adds ``net_paid``: merged rows share the group's payment, net of tax, by rebuilt
    subtotal; unmerged rows net their own stored payment."""
    g = group_window()
    s, tot = F.col("rebuilt_subtotal"), F.col("rebuilt_total")
    sum_s, sum_t = F.sum(s).over(g), F.sum(tot).over(g)
    share = F.when(s == F.lit(0), F.lit(0.0)).otherwise(F.try_divide(s, F.nullif(sum_s, F.lit(0.0))))
    p = fill(F.col("paid"), whole_group)
    merged = F.when(tot == F.lit(0), F.lit(0.0)).otherwise(
        (p - p * F.try_divide(sum_t - sum_s, F.nullif(sum_t, F.lit(0.0)))) * share
    )
    unmerged = net_of_tax(F.col("paid"), F.col("subtotal"), F.col("total"))
    return with_merge_group(df).withColumns(
        {"share": F.when(_merged(), share), "net_paid": F.when(_merged(), merged).otherwise(unmerged)}
    )


def header_charge_allocation(t: Tables, whole_group: bool = False) -> DataFrame:
    rows = with_allocated_charges(invoice_rows(t).where(_merged()), whole_group)
    return rows.select(
        "side",
        "id",
        "job_id",
        "merge_code",
        "weight",
        F.col("alloc_additional").alias("additional"),
        F.col("alloc_vat").alias("vat"),
        F.col("alloc_discount").alias("discount"),
    )


def header_charge_conservation(t: Tables) -> DataFrame:
    """Per merged invoice: the header VAT, the VAT the backward fill allocates, and the gap."""
    rows = with_allocated_charges(invoice_rows(t).where(_merged()), whole_group=False)
    return (
        rows.groupBy("side", "job_id", "merge_code")
        .agg(F.max("vat").alias("header_vat"), F.sum("alloc_vat").alias("allocated_vat"))
        .withColumn("shortfall", F.col("header_vat") - F.col("allocated_vat"))
    )


def rebuilt_line_totals(t: Tables, whole_group: bool = False) -> DataFrame:
    rows = with_rebuilt_totals(with_allocated_charges(invoice_rows(t), whole_group))
    return rows.select(
        "side",
        "id",
        F.col("rebuilt_subtotal").alias("subtotal"),
        F.col("rebuilt_total").alias("total"),
    )


def merged_payment_allocation(t: Tables, whole_group: bool = False) -> DataFrame:
    rows = with_rebuilt_totals(with_allocated_charges(invoice_rows(t).where(_merged()), whole_group))
    return with_net_paid(rows, whole_group).select("side", "id", "net_paid")


def net_of_tax_payments(t: Tables) -> DataFrame:
    rows = documents(t).where((F.col("type") == 0) & F.col("merge_code").isNull())
    return rows.select(
        "side", "id", net_of_tax(F.col("paid"), F.col("subtotal"), F.col("total")).alias("net_paid")
    )


def proforma_rows(t: Tables, side: str, whole_group: bool = False) -> DataFrame:
    """Valued proformas of one side (see ``build_proforma_rows``), built once per ``Tables``."""
    return t.memo(("proforma_rows", side, whole_group), lambda: build_proforma_rows(t, side, whole_group))


def build_proforma_rows(t: Tables, side: str, whole_group: bool = False) -> DataFrame:
    """Live proformas of one side on live, not-lost lines, valued at the deal price.

    Merged proformas get their header charges allocated and their subtotal and total rebuilt
    from the deal price (the margin's buy price for sellers, sell price for customers); unmerged
    ones keep their stored figures. ``net_paid`` is the payment net of tax. The currency and rate
    are the seller's offer for sellers and the margin's selling currency for customers.
    """
    pf = t.raw("proformas").where((F.col("is_deleted") == F.lit(False)) & (F.col("side") == side))
    lines = t.raw("fuel_lines").where(
        (F.col("is_deleted") == F.lit(False)) & (F.col("is_lost") == F.lit(False))
    ).select("line_id", "description")
    margins = t.raw("margins").where(F.col("is_deleted") == F.lit(False))
    if side == "seller":
        deal = margins.select("line_seller_id", F.col("buy_price").alias("price"))
        offer = t.raw("line_sellers").where(F.col("is_deleted") == F.lit(False)).select(
            "line_seller_id", "currency_id", "rate"
        )
        deal = deal.join(offer, "line_seller_id", "full")
    else:
        deal = margins.select(
            "line_seller_id", F.col("sell_price").alias("price"), "currency_id", "rate"
        )
    deal = deal.groupBy("line_seller_id").agg(
        F.max(F.struct("price", "currency_id", "rate")).alias("d")
    ).select("line_seller_id", "d.*")
    rows = (
        pf.withColumn("id", F.col("proforma_id"))
        .join(lines, "line_id", "inner")
        .join(deal, "line_seller_id", "left")
        .withColumns({"misc_cost": F.lit(None).cast("double"), "discount": F.lit(None).cast("double")})
    )
    rows = with_rebuilt_totals(with_allocated_charges(rows, whole_group))
    rows = rows.withColumns(
        {
            "rebuilt_subtotal": F.when(_merged(), F.col("rebuilt_subtotal")).otherwise(F.col("subtotal")),
            "rebuilt_total": F.when(_merged(), F.col("rebuilt_total")).otherwise(F.col("total")),
        }
    )
    return with_net_paid(rows, whole_group)


def proforma_net_payments(t: Tables, whole_group: bool = False) -> DataFrame:
    """(side, line_id, proforma_id, net_paid) for the live proformas of both sides."""
    return t.memo(("proforma_net_payments", whole_group), lambda: _build_net_payments(t, whole_group))


def _build_net_payments(t: Tables, whole_group: bool) -> DataFrame:
    parts = [
        proforma_rows(t, side, whole_group).select("side", "line_id", "proforma_id", "net_paid")
        for side in ("seller", "customer")
    ]
    return parts[0].unionByName(parts[1])


def with_line_advances(rows: DataFrame, t: Tables, whole_group: bool = False) -> DataFrame:
    """Adds ``line_advance``, the net proforma payments of the row's line and side.

    It joins by line alone, as ``with_description`` does, so both need the rows partitioned once.
    """
    paid = lambda side: F.sum(F.when(F.col("side") == F.lit(side), F.col("net_paid")))
    advances = (
        proforma_net_payments(t, whole_group)
        .groupBy("line_id")
        .agg(paid("seller").alias("_seller_advance"), paid("customer").alias("_customer_advance"))
    )
    own = F.when(F.col("side") == F.lit("seller"), F.col("_seller_advance")).otherwise(F.col("_customer_advance"))
    rows = rows.join(advances, "line_id", "left").withColumn("line_advance", own)
    return rows.drop("_seller_advance", "_customer_advance")


def with_advances(rows: DataFrame) -> DataFrame:
    """Adds ``advance``, the net proforma payments that count towards an invoice row.

    Needs the columns of ``with_line_advances`` and ``with_net_paid``. See ``advances_applied`` for the rule.
    """
    pooled = F.sum(zero_if_null(F.col("line_advance"))).over(group_window()) * zero_if_null(F.col("share"))
    advance = F.when(F.col("rebuilt_total") == F.lit(0), F.lit(0.0)).when(
        _merged(), pooled
    ).otherwise(zero_if_null(F.col("line_advance")))
    return rows.withColumn("advance", advance).drop("line_advance")


def advances_applied(t: Tables, whole_group: bool = False) -> DataFrame:
    """Each live current type-0 invoice row with the net proforma payments of its line added.

    Within a merged invoice the advances of the group's lines are pooled and shared by rebuilt
    subtotal; an unmerged row takes its own line's advance. NULL terms count as 0, and a row whose
    rebuilt total is 0 gets 0. Columns: side, id, job_id, line_id, merge_code, net_paid, advance,
    paid_with_advance.
    """
    rows = with_line_advances(invoice_rows(t), t, whole_group)
    rows = with_net_paid(with_rebuilt_totals(with_allocated_charges(rows, whole_group)), whole_group)
    return with_advances(rows).select(
        "side",
        "id",
        "job_id",
        "line_id",
        "merge_code",
        "net_paid",
        "advance",
        (zero_if_null(F.col("net_paid")) + F.col("advance")).alias("paid_with_advance"),
    )
