"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a target by its weight, and target over size is the
source's repetition rate. A document is taken ``floor(rate)`` times, and once more with the
fraction left over as the probability, by a coin seeded with the document itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.storage import fresh, stored
from tradebook.llm.text import word_count

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Targets of sources: ``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn. Together they get ``share``
    times all sizes, none more than ``most`` times its own; what a full source leaves goes to the
    others by weight. A source fills up in the order of its limit over its weight, so the level at
    which the others stop follows from running sums. The windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size"))
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.array(*[F.lit(float(w)) for w in weights])
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    return (
        totals.withColumn("weight", F.get(choice, (F.row_number().over(in_order) - 1) % len(weights)))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("stop", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("limit", F.col("stop.level") * F.col("weight")), "limit").alias("target"),
        )
    )


def with_copies(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """``docs`` with a struct column ``mix`` of ``size, source_size, target, copies``.

    ``size`` is the number of words, 0 for null. The column's name gets underscores if it is taken;
    it is always the last. Rows that repeat id and text share their coin, so reruns agree.
    ``targets`` goes to :func:`source_targets`.
    """
    sizes = docs.select(F.col("source").cast("string").alias("source"), word_count("text").alias("size"))
    goals = stored(source_targets(sizes, **targets), "source-targets")
    name = fresh("mix", docs.columns)
    goal = goals.select(F.struct("*").alias(name))
    sized = docs.withColumn(fresh("size", docs.columns), word_count("text"))
    size = F.col(sized.columns[-1])
    rate = F.when(F.col(f"{name}.source_size") > 0, F.col(f"{name}.target") / F.col(f"{name}.source_size")).otherwise(0.0)
    coin = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11) / float(2**53)
    copies = F.floor(rate) + (coin < rate - F.floor(rate)).cast("int")
    return sized.join(goal, sized["source"].eqNullSafe(F.col(f"{name}.source")), "left").select(
        *[sized[f"`{c.replace('`', '``')}`"] for c in docs.columns],
        F.struct(
            size.alias("size"),
            F.col(f"{name}.source_size").alias("source_size"),
            F.col(f"{name}.target").alias("target"),
            copies.cast("long").alias("copies"),
        ).alias(name),
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    marked = with_copies(docs, **options)
    mix = marked.columns[-1]
    turn = fresh("turn", marked.columns)
    repeated = marked.withColumn(turn, F.explode(F.array_repeat(F.lit(0), F.col(f"{mix}.copies").cast("int"))))
    return repeated.drop(mix, turn)
