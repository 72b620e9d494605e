"""Operators over fuel lines, bookings, brokerage and deal costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.config import AED_PEG, CARGO_DEAL_GROUPS, IN_HOUSE_GROUP
from tradebook.functions.labels import SETTLEMENT_LABELS, TRADE_TYPE, decode
from tradebook.functions.money import to_usd
from tradebook.functions.numeric import money
from tradebook.functions.units import TONNES_PER_UNIT, to_tonnes
from tradebook.operators.dimensions import registry_slice
from tradebook.operators.documents import SIDES, documents, side_documents
from tradebook.operators.stacking import stacked
from tradebook.sources.tables import Tables, is_live


def is_true(column: str) -> Column:
    return F.col(column) == F.lit(True)


def is_false(column: str) -> Column:
    return F.col(column) == F.lit(False)


def stage(prefix: str = "") -> Column:
    """Stage of a booked line: 'open' until delivered, then 'realised' once delivered or
    cancelled. The open test comes first, so a cancelled undelivered line is still open."""
    booked = is_true(prefix + "is_booked") & is_true(prefix + "is_nominated")
    delivered = is_true(prefix + "is_delivered")
    cancelled = is_true(prefix + "is_cancelled")
    return F.when(booked & ~F.coalesce(delivered, F.lit(False)), F.lit("open")).when(
        booked & (delivered | cancelled), F.lit("realised")
    )


def live_lines(t: Tables) -> DataFrame:
    return t.raw("fuel_lines").where(is_live())


def line_stages(t: Tables) -> DataFrame:
    """Stage of every live fuel line that is known not to be lost."""
    return live_lines(t).where(is_false("is_lost")).select("line_id", "job_id", stage().alias("stage"))


def with_grade_group(lines: DataFrame, t: Tables) -> DataFrame:
    """Adds ``grade_group``: the registry code of the group of the line's fuel, as stored."""
    fuels = registry_slice(t, None, {"fuel_id": "entity_id", "_fuel_group": "group_id"})
    groups = registry_slice(t, None, {"_fuel_group": "entity_id", "grade_group": "code"})
    return lines.join(fuels, "fuel_id", "left").join(groups, "_fuel_group", "left").drop(
        "_fuel_group"
    )


def line_tonnes(t: Tables) -> DataFrame:
    """Quantity range of each live, not-lost fuel line in metric tonnes."""
    lines = with_grade_group(
        live_lines(t).where(~F.coalesce(is_true("is_lost"), F.lit(False))), t
    )
    unit, group = F.col("unit"), F.col("grade_group")
    return lines.select(
        "line_id",
        "grade_group",
        "unit",
        to_tonnes(F.col("qty_min"), unit, group).alias("qty_min_mt"),
        to_tonnes(F.col("qty_max"), unit, group).alias("qty_max_mt"),
    )


def line_deliveries(t: Tables) -> DataFrame:
    """One row per line with live deliveries: ``bdn_qty, bdn_unit, delivered_at``.

    Quantities add up; if a line's deliveries differ in unit, the sum is in metric tonnes. The time
    is that of the earliest delivery.
    """
    return t.shared("line_deliveries", lambda: _build_line_deliveries(t))


def _build_line_deliveries(t: Tables) -> DataFrame:
    # Stacked rather than joined with their lines: sorting all lines takes more memory than adding up
    # the tonnes of every grade group and picking the line's own.
    grades = {group: i for i, group in enumerate(TONNES_PER_UNIT)}
    grade = F.coalesce(*[F.when(F.col("grade_group") == F.lit(group), i) for group, i in grades.items()])
    parts = {
        "line": with_grade_group(t.raw("fuel_lines").select("line_id", "fuel_id"), t).select("line_id", grade.alias("grade")),
        "delivery": t.raw("deliveries").where(is_live()).select("line_id", "qty", "unit", "delivered_at"),
    }
    qty, unit = F.col("delivery.qty"), F.col("delivery.unit")
    sums = stacked("line_id", parts).agg(
        F.count("delivery").alias("deliveries"), F.max("line.grade").alias("grade"), F.sum(qty).alias("qty"),
        *[F.sum(to_tonnes(qty, unit, F.lit(group))).alias(f"tonnes_{i}") for group, i in grades.items()],
        F.min(unit).alias("unit"), F.max(unit).alias("other_unit"), F.min("delivery.delivered_at").alias("delivered_at"),
    )
    tonnes = F.when(F.col("grade").isNull(), F.col("qty"))
    for i in grades.values():
        tonnes = tonnes.when(F.col("grade") == i, F.col(f"tonnes_{i}"))
    mixed = F.col("unit") != F.col("other_unit")
    return sums.where("deliveries > 0").select(
        "line_id",
        F.when(mixed, tonnes).otherwise(F.col("qty")).alias("bdn_qty"),
        F.when(mixed, F.lit(0)).otherwise(F.col("unit")).alias("bdn_unit"),
        "delivered_at",
    )


def open_nominations(t: Tables) -> DataFrame:
    """Booked, nominated, live nominations whose line-seller is live and whose line is live and
    known to be neither lost, delivered nor cancelled."""
    lines = live_lines(t).where(
        is_false("is_lost") & is_false("is_delivered") & is_false("is_cancelled")
    ).select("line_id")
    line_sellers = (
        t.raw("line_sellers").where(is_live()).select("line_seller_id", "line_id")
        .join(lines, "line_id", "left_semi")
    )
    noms = t.raw("nominations").where(
        is_live() & is_true("is_booked") & is_true("is_nominated")
    )
    return noms.join(line_sellers, "line_seller_id", "inner").select(
        "nomination_id", "job_id", "line_seller_id", "line_id", "qty_min", "qty_max", "stem_at"
    )


def uninvoiced_bookings(t: Tables, side: str) -> DataFrame:
    """Open nominations whose line has no current live invoice on ``side``, with all their columns
    and their ``line_id``."""
    invoiced = side_documents(t, side).where(F.col("type") == F.lit(0)).select("line_id")
    bookings = open_nominations(t).join(invoiced, "line_id", "left_anti").select("nomination_id", "line_id")
    return t.raw("nominations").where(is_live()).join(bookings, "nomination_id")


def latest_live_nomination(t: Tables) -> DataFrame:
    """Per line, the live nomination with the greatest id among the line's live line-sellers."""
    line_sellers = t.raw("line_sellers").where(is_live()).select("line_seller_id", "line_id")
    noms = t.raw("nominations").where(is_live()).join(line_sellers, "line_seller_id")
    best = noms.groupBy("line_id").agg(
        F.max(
            F.struct(
                "nomination_id", "qty_min", "qty_max", "stem_at", "booked_at", "grade_spec_id"
            )
        ).alias("n")
    )
    return best.select("line_id", "n.*")


def best_known_line_values(t: Tables) -> DataFrame:
    """Best-known quantity, range, stem date and grade spec of every live fuel line."""
    billed = (
        documents(t)
        .where((F.col("side") == "seller") & (F.col("type") == 0))
        .groupBy("line_id")
        .agg(F.sum("qty").alias("billed_qty"))
    )
    delivered = (
        t.raw("deliveries").where(is_live()).groupBy("line_id").agg(F.sum("qty").alias("delivered_qty"))
    )
    nom = latest_live_nomination(t).select(
        "line_id",
        F.col("qty_min").alias("n_qty_min"),
        F.col("qty_max").alias("n_qty_max"),
        F.col("stem_at").alias("n_stem_at"),
        F.col("booked_at").alias("n_booked_at"),
        F.col("grade_spec_id").alias("n_grade_spec_id"),
    )
    lines = (
        live_lines(t)
        .select("line_id", "qty_min", "qty_max", "grade_spec_id")
        .join(billed, "line_id", "left")
        .join(delivered, "line_id", "left")
        .join(nom, "line_id", "left")
    )
    return lines.select(
        "line_id",
        F.coalesce("billed_qty", "delivered_qty", "n_qty_max").alias("qty"),
        F.coalesce("n_qty_min", "qty_min").alias("qty_min"),
        F.coalesce("n_qty_max", "qty_max").alias("qty_max"),
        F.coalesce("n_stem_at", "n_booked_at").alias("stem_at"),
        F.coalesce("grade_spec_id", "n_grade_spec_id").alias("grade_spec_id"),
    )


BROKERAGE_SIDES = ("seller", "customer")


def latest_brokerage(brk: DataFrame) -> DataFrame:
    """The rows of ``brk`` with a fee, for each line only the one with the greatest id."""
    charged = brk.where(F.col("seller_fee").isNotNull() | F.col("customer_fee").isNotNull())
    latest = charged.groupBy("line_id").agg(F.max_by(F.struct(*brk.columns), "brokerage_id").alias("latest"))
    return latest.select("latest.*")


def brokerage_terms(t: Tables, peg: float = AED_PEG) -> DataFrame:
    """Per live brokerage row and side with a fee: broker, currency, fee, USD fee, basis, unit."""
    brk = t.raw("brokerage").where(is_live())
    sides = []
    for side in BROKERAGE_SIDES:
        sides.append(
            brk.where(F.col(f"{side}_fee").isNotNull()).select(
                "brokerage_id",
                "line_id",
                F.lit(side).alias("side"),
                F.col(f"{side}_broker_id").alias("broker_id"),
                F.col(f"{side}_currency_id").alias("currency_id"),
                F.col(f"{side}_fee").alias("fee"),
                F.col(f"{side}_rate").alias("rate"),
                F.col(f"{side}_basis").alias("basis"),
                F.col(f"{side}_unit").alias("side_unit"),
            )
        )
    terms = sides[0].unionByName(sides[1])
    brokers = registry_slice(t, None, {"broker_id": "entity_id", "broker_name": "name"})
    currencies = registry_slice(t, None, {"currency_id": "entity_id", "currency_code": "code"})
    terms = terms.join(brokers, "broker_id", "left").join(currencies, "currency_id", "left")
    per_unit = F.col("basis") == F.lit(0)
    return terms.select(
        "brokerage_id",
        "line_id",
        "side",
        "broker_name",
        "currency_code",
        "fee",
        money(to_usd(F.col("fee"), F.col("currency_code"), F.col("rate"), peg=peg)).alias("fee_usd"),
        F.when(per_unit, F.lit("Unit")).otherwise(F.lit("Lumpsum")).alias("basis_label"),
        F.when(per_unit, F.col("side_unit")).alias("unit"),
    )


def _brokered_deals(t: Tables) -> DataFrame:
    """Per line, over its live offers by the line's seller: the greatest nominated quantity, and the
    currency codes of the first offer and of the latest live margin."""
    offers = t.raw("line_sellers").where(is_live()).select("line_seller_id", "line_id", "seller_id", "currency_id")
    offers = offers.join(t.raw("fuel_lines").select("line_id", "seller_id"), ["line_id", "seller_id"], "left_semi")
    parts = {
        "offer": offers.drop("seller_id"),
        "nomination": t.raw("nominations").where(is_live()).select("line_seller_id", "qty_max"),
        "margin": t.raw("margins").where(is_live()).select("line_seller_id", "margin_id", "currency_id"),
    }
    per_offer = stacked("line_seller_id", parts).agg(
        F.max("offer").alias("offer"), F.max("nomination.qty_max").alias("qty_max"), F.max("margin").alias("margin")
    )
    per_line = (
        per_offer.where("offer IS NOT NULL")
        .groupBy(F.col("offer.line_id").alias("line_id"))
        .agg(
            F.max("qty_max").alias("nominated_max"),
            F.min(F.struct("line_seller_id", "offer.currency_id"))["currency_id"].alias("seller_currency"),
            F.max("margin")["currency_id"].alias("customer_currency"),
        )
    )
    for side in BROKERAGE_SIDES:
        codes = registry_slice(t, None, {f"{side}_currency": "entity_id", f"{side}_deal_code": "code"})
        per_line = per_line.join(codes, f"{side}_currency", "left")
    return per_line.select("line_id", "nominated_max", *[f"{side}_deal_code" for side in BROKERAGE_SIDES])


def brokerage_part(side: str, peg: float = AED_PEG) -> Column:
    """USD brokerage of one side. A per-unit fee multiplies the nominated maximum. The currency of
    the side's deal decides how to convert, not the fee's own; whatever lacks makes the part 0."""
    fee, code = F.col(f"{side}_fee"), F.col(f"{side}_deal_code")
    base = F.when(F.col(f"{side}_basis") == F.lit(0), fee * F.col("nominated_max")).otherwise(fee)
    return F.coalesce(to_usd(base, code, F.col(f"{side}_rate"), strict=True, peg=peg), F.lit(0.0))


def brokerage_totals(t: Tables, peg: float = AED_PEG) -> DataFrame:
    """Brokerage of both sides in USD per live brokerage row, unrounded."""
    rows = t.raw("brokerage").where(is_live()).join(_brokered_deals(t), "line_id", "left")
    total = brokerage_part("seller", peg) + brokerage_part("customer", peg)
    return rows.select("brokerage_id", "line_id", total.alias("brokerage_usd"))


def misc_cost_totals(t: Tables) -> DataFrame:
    """Extra deal costs per job and side, as stored (currencies are not converted)."""
    costs = t.raw("misc_costs").where(is_live())
    parts = []
    for side, flag in (("customer", "is_from_customer"), ("seller", "is_to_seller")):
        parts.append(
            costs.where(is_true(flag))
            .groupBy("job_id")
            .agg(
                F.count(F.lit(1)).alias("cost_rows"),
                F.sum("amount").alias("amount"),
                F.sum("amount_usd").alias("amount_usd"),
            )
            .withColumn("side", F.lit(side))
        )
    return parts[0].unionByName(parts[1]).select("job_id", "side", "cost_rows", "amount", "amount_usd")


def segment_of(group_name: Column, in_house_group: str, cargo_groups=CARGO_DEAL_GROUPS) -> Column:
    """In-house, 'Cargo Deals' or '3rd Party' by exact customer group name."""
    return (
        F.when(group_name == F.lit(in_house_group), F.lit(in_house_group))
        .when(group_name.isin(*cargo_groups), F.lit("Cargo Deals"))
        .otherwise(F.lit("3rd Party"))
    )


def customer_segments(t: Tables, in_house_group: str = IN_HOUSE_GROUP) -> DataFrame:
    """Segment of every registry customer, deleted ones too."""
    customers = t.raw("registry").where(F.col("kind") == "customer").select(
        F.col("entity_id").alias("customer_id"), F.col("group_id")
    )
    groups = registry_slice(t, None, {"group_id": "entity_id", "group_name": "name"})
    return customers.join(groups, "group_id", "left").select(
        "customer_id", "group_name", segment_of(F.col("group_name"), in_house_group).alias("segment")
    )


def trade_type_summary(lines: DataFrame, key: str = "job_id") -> DataFrame:
    """Per key, the one trade-type label, or all labels sorted with duplicates kept.

    Lines are first counted per key and label, so a key with many lines never gathers its rows:
    the final list is rebuilt from at most one entry per distinct label.
    """
    labelled = lines.withColumn("_label", decode(F.col("trade_type"), TRADE_TYPE)).where(
        F.col("_label").isNotNull()
    )
    counts = labelled.groupBy(key, "_label").agg(F.count(F.lit(1)).alias("_n"))
    per_key = counts.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_label", "_n"))).alias("_labels")
    )
    repeated = F.flatten(F.transform("_labels", lambda e: F.array_repeat(e["_label"], e["_n"].cast("int"))))
    text = F.when(F.size("_labels") == 1, F.col("_labels")[0]["_label"]).otherwise(
        F.array_join(repeated, ", ")
    )
    return per_key.select(key, text.alias("trade_types"))


def job_trade_types(t: Tables) -> DataFrame:
    lines = live_lines(t).where(is_false("is_lost"))
    return trade_type_summary(lines)


def line_settlement_labels(t: Tables) -> DataFrame:
    """Settlement label per live staged line, side and type-0 document of that side."""
    lines = (
        live_lines(t)
        .where(is_false("is_lost"))
        .select("line_id", stage().alias("stage"))
        .where(F.col("stage").isNotNull())
        .withColumn("side", F.explode(F.array(*[F.lit(s) for s in SIDES])))
    )
    docs = documents(t).where(F.col("type") == 0).select("line_id", "side", "id", "settlement_type")
    joined = lines.join(docs, ["line_id", "side"], "left")
    return joined.select("line_id", "side", "id", settlement_label().alias("label"))


def settlement_label() -> Column:
    """'open' lines are unpaid; 'realised' lines decode their document's settlement type
    (NULL reads as 0); a realised line without a document has no label."""
    open_label = F.when(F.col("side") == "seller", F.lit("Not paid")).otherwise(F.lit("Not received"))
    code = F.coalesce(F.col("settlement_type"), F.lit(0))
    realised = F.when(F.col("side") == "seller", decode(code, SETTLEMENT_LABELS["seller"])).otherwise(
        decode(code, SETTLEMENT_LABELS["customer"])
    )
    return F.when(F.col("stage") == "open", open_label).when(
        (F.col("stage") == "realised") & F.col("id").isNotNull(), realised
    )


def trade_type_counts() -> list[Column]:
    """Aggregate columns counting a group's rows per trade-type label, labels in binary order.

    With ``trade_types_from_counts`` they give the same text as ``trade_type_summary`` inside any
    other aggregation, without a separate pass over the rows.
    """
    label = decode(F.col("trade_type"), TRADE_TYPE)
    return [
        F.count_if(label == F.lit(name)).alias(f"_trade_type_{i}")
        for i, name in enumerate(sorted(TRADE_TYPE.values()))
    ]


def trade_types_from_counts() -> Column:
    """The one trade-type label of the group, or all labels sorted with duplicates kept; NULL
    when no row has a known trade type."""
    names = sorted(TRADE_TYPE.values())
    counts = [F.col(f"_trade_type_{i}") for i in range(len(names))]
    present = sum((F.when(c > 0, F.lit(1)).otherwise(F.lit(0)) for c in counts), F.lit(0))
    single = F.coalesce(*[F.when(c > 0, F.lit(n)) for c, n in zip(counts, names)])
    repeated = F.concat(*[F.array_repeat(F.lit(n), c.cast("int")) for c, n in zip(counts, names)])
    return F.when(present == 1, single).when(present > 1, F.array_join(repeated, ", "))


def drop_trade_type_counts(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_trade_type_")])
