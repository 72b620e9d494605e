"""Aging as it was known at past dates, from the versions of the documents."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions.dates import day
from tradebook.operators.documents import SIDE_TABLE, with_usd
from tradebook.plans.positions import AGING_BUCKETS, in_bucket
from tradebook.sources.tables import Tables, is_live

#: The ends of the quarters that are looked back on unless a caller names other dates.
QUARTER_ENDS = tuple(_dt.date(y, m, d) for y in (2023, 2024, 2025) for m, d in ((3, 31), (6, 30), (9, 30), (12, 31)))


def states_at(versions: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """The version of each document that was in force at the end of each date, with the date as ``as_of``.

    A version holds from its own day until that of the next one. It gives a row only for the dates
    within, so all dates take one pass over the versions; deleted ones end what was before them.
    """
    written = day(F.col("modified_at"))
    # Of the versions of a day only the last one is seen at its end; this also drops copies.
    last = versions.groupBy("id", written.alias("held_from")).agg(F.max_by(F.struct(*versions.columns), "modified_at").alias("v"))
    until = F.lead("held_from").over(Window.partitionBy("id").orderBy("held_from"))
    wanted = F.array(*[F.lit(d) for d in sorted(set(dates))])
    within = lambda d: (d >= F.col("held_from")) & (F.col("until").isNull() | (d < F.col("until")))
    return (
        last.withColumn("until", until)
        .select("v.*", F.explode(F.filter(wanted, within)).alias("as_of"))
        .where(is_live())
    )


def aging_history(t: Tables, dates: Sequence[_dt.date] = QUARTER_ENDS) -> DataFrame:
    """What was open per side and party at each date, by days past due then, in USD.

    ``party_id`` is the seller, or the customer of the document's job. Credit notes are negative;
    documents without a due date are ``unaged_usd``.
    """
    parties = t.raw("jobs").select("job_id", "customer_id")
    out = []
    for side, table in SIDE_TABLE.items():
        party = "seller_id" if side == "seller" else "customer_id"
        rows = t.raw(table) if side == "seller" else t.raw(table).join(parties, "job_id", "left")
        columns = ("id", "modified_at", "is_deleted", "type", "currency_id", "rate", "balance", "due_at")
        rows = rows.select(F.col(party).alias("party_id"), *columns)
        open_ = with_usd(states_at(rows, dates).where(F.col("balance") != 0), t, {"usd": "balance"})
        late, none = F.datediff("as_of", day(F.col("due_at"))), F.lit(0.0)
        aged = [F.sum(F.when(in_bucket(late, a, b), F.col("usd")).otherwise(none)).alias(name) for a, b, name in AGING_BUCKETS]
        out.append(
            open_.groupBy("as_of", F.lit(side).alias("side"), "party_id").agg(
                F.count(F.lit(1)).alias("documents"),
                *aged,
                F.sum(F.when(late.isNull(), F.col("usd")).otherwise(none)).alias("unaged_usd"),
                F.sum("usd").alias("total_usd"),
            )
        )
    return out[0].unionByName(out[1])
