"""Risks of the business: exchange rates, what customers owed at most, and purchases above the market."""

from __future__ import annotations

import datetime as _dt
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.config import DEFAULT_AS_OF
from tradebook.functions.dates import day
from tradebook.functions.numeric import zero_if_null
from tradebook.operators.dimensions import currency_codes
from tradebook.operators.documents import documents, side_documents, signed, with_usd
from tradebook.sources.tables import Tables, is_live

# Amounts enter and leave a running sum as exact decimals, so that a settled customer ends at 0.
_EXACT = "decimal(38,12)"
# Days back in which other purchases of a fuel make up its price.
BENCHMARK_DAYS = 30
# Days of purchases that are compared in one task.
SPAN_DAYS = 180


def daily_rates(docs: DataFrame) -> DataFrame:
    """``currency_code, day, day_rate, last_day``: each currency's rate on every day from its first to its last document.

    A day's rate is that of the document created last up to its end; at equal times the greatest.
    The table grows with the calendar, not with the documents.
    """
    latest = F.max(F.struct("created_at", "rate"))["rate"]
    days = docs.groupBy("currency_code", day(F.col("created_at")).alias("day")).agg(latest.alias("day_rate"))
    following = Window.partitionBy("currency_code").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(following), 1), F.col("day"))
    spans = days.where("day IS NOT NULL").withColumns(
        {"until": until, "last_day": F.max("day").over(Window.partitionBy("currency_code"))}
    )
    return spans.select("currency_code", F.explode(F.sequence("day", "until")).alias("day"), "day_rate", "last_day")


def exchange_gains(t: Tables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gain or loss in USD of each document in a floating currency, against its own rate.

    What was paid is realised at the rate of the day it was settled, what is open is not yet
    realised and taken at that of ``as_of``. Both are losses to a seller's document where they are
    gains to a customer's. A part whose day or rate is missing is 0.
    """
    docs = (
        documents(t)
        .join(currency_codes(t), "currency_id", "left")
        .where(F.col("rate").isNotNull() & ~F.col("currency_code").isin("USD", "AED"))
    )
    rates = daily_rates(docs)
    ends = rates.groupBy("currency_code").agg(F.max("last_day").alias("last_day"))
    rates = rates.drop("last_day")
    rows = docs.join(ends, "currency_code", "left").withColumns(
        {
            "settled_day": F.when(F.col("settled_at").isNotNull(), F.least(day(F.col("settled_at")), F.col("last_day"))),
            "open_day": F.least(F.lit(as_of), F.col("last_day")),
        }
    )
    for kind in ("settled", "open"):
        on_day = rates.withColumnsRenamed({"day": f"{kind}_day", "day_rate": f"{kind}_rate"})
        rows = rows.join(on_day, ["currency_code", f"{kind}_day"], "left")
    sign = F.when(F.col("side") == "seller", -1.0).otherwise(1.0)
    gain = lambda amount, rate: zero_if_null(signed(F.col(amount), F.col("type")) * (F.col(rate) - F.col("rate")) * sign) + F.lit(0.0)
    return rows.select(
        "side", "id", "currency_code",
        gain("paid", "settled_rate").alias("realised_usd"), gain("balance", "open_rate").alias("unrealised_usd"),
    )


def peak_customer_exposure(t: Tables) -> DataFrame:
    """The most that each customer ever owed at one time in USD, and when that was first reached.

    A document owes its total until it is settled, then its balance. A customer's changes are summed
    up within each month first, and the months on top of that, so no task holds a large customer.
    """
    jobs = t.raw("jobs").where(F.col("customer_id").isNotNull()).select("job_id", "customer_id")
    docs = with_usd(side_documents(t, "customer").join(jobs, "job_id"), t, {"whole": "total", "rest": "balance"})
    whole, rest = F.col("whole").cast(_EXACT), F.col("rest").cast(_EXACT)
    settles = F.coalesce(F.col("settled_at") > F.col("created_at"), F.lit(False))
    change = lambda at, amount: F.struct(at.alias("at"), amount.cast(_EXACT).alias("amount"))
    changes = docs.select(
        "customer_id",
        F.inline(
            F.array(
                change(F.col("created_at"), F.when(settles, whole).otherwise(rest)),
                change(F.when(settles, F.col("settled_at")), rest - whole),
            )
        ),
    )
    instants = changes.where("at IS NOT NULL").groupBy("customer_id", "at").agg(F.sum("amount").cast(_EXACT).alias("amount"))
    instants = instants.withColumn("month", F.trunc("at", "month"))
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = instants.groupBy("customer_id", "month").agg(F.sum("amount").alias("amount"))
    months = months.select("customer_id", "month", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("customer_id", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owed = (
        instants.withColumn("within", F.sum("amount").over(so_far))
        .join(months, ["customer_id", "month"])
        .select("customer_id", "at", (F.col("carried") + F.col("within")).alias("owed"))
    )
    peaks = owed.groupBy("customer_id").agg(F.greatest(F.max("owed"), F.lit(0)).alias("peak"))
    reached = (F.col("peak") > 0) & (F.col("owed") >= F.col("peak") - F.lit("0.01").cast("decimal(3,2)"))
    firsts = owed.join(peaks, "customer_id").groupBy("customer_id", "peak").agg(F.min(F.when(reached, F.col("at"))).alias("peak_at"))
    counts = docs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("documents"))
    return counts.join(firsts, "customer_id", "left").select(
        "customer_id", "documents", zero_if_null(F.col("peak").cast("double")).alias("peak_usd"), "peak_at"
    )


def _with_peers(group: pd.DataFrame) -> pd.DataFrame:
    """Number and median price of the purchases before each one, over a window that moves along in time."""
    group = group.sort_values("booked_at", kind="stable")
    times, prices = group["booked_at"].to_numpy(), group["price_usd"].tolist()
    first = times.searchsorted(times - pd.Timedelta(days=BENCHMARK_DAYS).to_timedelta64(), side="left")
    last = times.searchsorted(times, side="left")
    held, start, end, peers, medians = [], 0, 0, [], []
    for a, b in zip(first.tolist(), last.tolist()):
        for price in prices[end:b]:
            insort(held, price)
        for price in prices[start:a]:
            del held[bisect_left(held, price)]
        start, end, n = a, b, len(held)
        peers.append(n)
        medians.append((held[(n - 1) // 2] + held[n // 2]) / 2 if n else None)
    group["peers"], group["benchmark_usd"] = peers, pd.Series(medians, index=group.index, dtype="float64")
    return group.loc[group["own"], ["nomination_id", "price_usd", "qty_max", "peers", "benchmark_usd"]]


def purchase_price_benchmark(t: Tables) -> DataFrame:
    """Each booked purchase next to the median price of the same fuel and unit in the 30 days before.

    ``excess_usd`` is what the purchase cost above that. Purchases are dealt out by fuel and half a
    year, with the 30 days before it, so no task holds a fuel's whole history.
    """
    bought = t.raw("nominations").where(is_live() & F.col("is_booked") & F.col("booked_at").isNotNull())
    offers = t.raw("line_sellers").select("line_seller_id", "line_id")
    fuels = t.raw("fuel_lines").select("line_id", "fuel_id", "unit")
    prices = (
        t.raw("margins").where(is_live() & F.col("buy_price_usd").isNotNull())
        .groupBy("line_seller_id").agg(F.max_by("buy_price_usd", "margin_id").alias("price_usd"))
    )
    rows = (
        bought.select("nomination_id", "line_seller_id", "booked_at", "qty_max")
        .join(offers, "line_seller_id").join(fuels, "line_id").join(prices, "line_seller_id")
        .where("fuel_id IS NOT NULL AND unit IS NOT NULL")
    )
    days = F.datediff(day(F.col("booked_at")), F.lit(_dt.date(1970, 1, 1)))
    span, place = F.floor(days / SPAN_DAYS), F.pmod(days, F.lit(SPAN_DAYS))
    part = lambda number, own: F.struct(number.alias("span"), F.lit(own).alias("own"))
    carried = F.when(place >= SPAN_DAYS - BENCHMARK_DAYS, F.array(part(span, True), part(span + 1, False)))
    both = F.explode(F.coalesce(carried, F.array(part(span, True))))
    dealt = rows.withColumn("part", both).select(
        "nomination_id", "booked_at", "qty_max", "price_usd", "fuel_id", "unit", "part.span", "part.own"
    )
    compared = dealt.groupBy("fuel_id", "unit", "span").applyInPandas(
        _with_peers, "nomination_id bigint, price_usd double, qty_max double, peers bigint, benchmark_usd double"
    )
    excess = (F.col("price_usd") - F.col("benchmark_usd")) * F.col("qty_max")
    return compared.select("nomination_id", "price_usd", "peers", "benchmark_usd", excess.alias("excess_usd"))
