"""The ledgers kept before the live tables: fitted to the live layout, their names linked to master data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.plans import ledgers
from tradebook.sources.tables import Tables

LEGACY_TABLE = {"seller": "legacy_purchases", "customer": "legacy_sales"}

# Ledger column: the legacy column that holds it. All others have the same name or none.
_RENAMED = {
    "data_source": "source", "vessel_name": "vessel", "port_name": "port", "fuel_name": "fuel",
    "grade_spec_name": "grade_spec", "stem_date": "stem_at", "delivery_start_date": "delivery_start_at",
    "delivery_date": "delivered_at", "invoice_date": "invoiced_at", "inquiry_received_date": "inquiry_at",
    "payment_due_date": "due_at", "date_settled": "date_paid", "creation_date": "created_at",
    "last_modification_date": "modified_at", "quantity_min": "qty_min", "quantity_max": "qty_max",
    "bdn_billing_quantity": "billed_qty", "selling_price": "sell_price", "buying_price": "buy_price",
    "customer_invoice_total_amount": "customer_total", "seller_invoice_total_amount": "seller_total",
    "seller_name": "seller", "customer_name": "customer", "supplier_name": "supplier",
    **{f"misc_cost_item_{n}_{kind}": f"misc_{kind}_{i}" for i, n in enumerate(ledgers.MISC_ITEMS, 1) for kind in ("name", "amount")},
}

# Master-data kinds that the legacy ledgers name; their columns are called after the kind.
_SALES_KINDS = ["customer", "supplier", "vessel", "port"]
_PURCHASE_KINDS = ["seller", "supplier", "vessel", "port"]


def legacy_ledger(t: Tables, side: str) -> DataFrame:
    """Legacy rows of one side in the live ledger layout, with their sort keys."""
    raw = t.raw(LEGACY_TABLE[side])
    columns = []
    for name in ledgers.legacy_text_columns(side):
        source = _RENAMED.get(name, name)
        value = F.col(source).cast("string") if source in raw.columns else F.lit(None).cast("string")
        columns.append(value.alias(name))
    return ledgers.conform_legacy(raw.select(*columns), side)


def legacy_conformed(t: Tables) -> DataFrame:
    """Legacy purchases and sales in the live ledger layout; columns of one side only are NULL on the other."""
    sides = [legacy_ledger(t, side).withColumn("side", F.lit(side)) for side in LEGACY_TABLE]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)


def _spelling(name: str) -> Column:
    """A name without regard to case, outer spaces and the length of inner runs of spaces."""
    return F.regexp_replace(F.trim(F.lower(F.col(name))), " +", " ")


def _names_in_use(t: Tables) -> DataFrame:
    """``kind, name, legacy_rows, _spelling``: every party, vessel and port name of the legacy ledgers."""
    names = [
        t.raw(table).select(*kinds).unpivot([], kinds, "kind", "name")
        for table, kinds in (("legacy_sales", _SALES_KINDS), ("legacy_purchases", _PURCHASE_KINDS))
    ]
    return (
        names[0].unionByName(names[1])
        .where(F.col("name").isNotNull())
        .groupBy("kind", "name")
        .agg(F.count(F.lit(1)).alias("legacy_rows"))
        .withColumn("_spelling", _spelling("name"))
    )


def legacy_party_links(t: Tables) -> DataFrame:
    """Every party, vessel and port name of the legacy ledgers with the master-data row of that name.

    ``candidates`` counts the rows that match; a live one is preferred, then the smallest id.
    Names without a match have no ``entity_id``.
    """
    used = _names_in_use(t)
    known = (
        t.raw("registry")
        .groupBy("kind", _spelling("name").alias("_spelling"))
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.min(F.struct(F.coalesce("is_deleted", F.lit(True)).alias("gone"), "entity_id")).alias("best"),
        )
    )
    return used.join(known, ["kind", "_spelling"], "left").select(
        "kind", "name", "legacy_rows", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("best.entity_id").alias("entity_id"),
    )


def _sequences(spelling: str) -> Column:
    """The distinct runs of three characters of a name; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.length(spelling) - 2)
    runs = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(spelling), i, F.lit(3))))
    return F.when(F.length(spelling) >= 3, runs).otherwise(F.array().cast("array<string>"))


def legacy_name_suggestions(t: Tables, least: float = 0.3) -> DataFrame:
    """Master data that may be meant by the legacy names without an exact match, most similar first.

    Similarity is the share of runs of three characters that two names have in common. An index from
    runs to registry names finds all that share one; the registry doesn't grow with the ledgers,
    and each spelling is looked up once.
    """
    known = t.raw("registry").where(F.col("name").isNotNull()).select("kind", "entity_id", _spelling("name").alias("_spelling"))
    names = _names_in_use(t).join(known, ["kind", "_spelling"], "left_anti")
    wanted = names.select("kind", "_spelling").distinct().withColumn("runs", _sequences("_spelling"))
    index = known.withColumn("runs", _sequences("_spelling")).select(
        "kind", "entity_id", F.size("runs").alias("known_runs"), F.explode("runs").alias("run")
    )
    shared = (
        wanted.select("kind", "_spelling", F.size("runs").alias("own_runs"), F.explode("runs").alias("run"))
        .join(index, ["kind", "run"])
        .groupBy("kind", "_spelling", "own_runs", "entity_id", "known_runs")
        .agg(F.count(F.lit(1)).alias("both"))
        .withColumn("similarity", F.col("both") / (F.col("own_runs") + F.col("known_runs") - F.col("both")))
        .where(F.col("similarity") >= least)
    )
    best = Window.partitionBy("kind", "_spelling").orderBy(F.desc("similarity"), "entity_id")
    ranked = shared.select("kind", "_spelling", "entity_id", "similarity", F.row_number().over(best).alias("rank"))
    return names.join(ranked, ["kind", "_spelling"]).select("kind", "name", "entity_id", "similarity", "rank")
