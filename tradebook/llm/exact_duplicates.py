"""Exact copies by progressive refinement: text length, then a prefix hash, then the full hash.

Each level only looks at rows that share their key of the level before with another row, so most
rows never have their full hash shuffled. Texts are equal when they are identical after each run
of white space became one space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.storage import fresh, numbered, stored
from tradebook.llm.text import one_spaced

PREFIX_CHARS = 256


def exact_copies(docs: DataFrame, row_id: str | None = None) -> DataFrame:
    """One row per document: ``row_id, doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` stays; a null id counts as the largest, and
    of rows that repeat an id and text the first one read stays. A null text counts as empty, and
    empty texts are copies of each other. Texts may be of any length, and an empty table gives no rows.
    ``row_id`` names a column that numbers the rows already. Other columns are ignored.
    """
    if not row_id:  # the numbers are stored with the keys, so they needn't be told again
        docs, row_id = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id")), "row_id"
    normalised = one_spaced("text")
    keys = stored(
        docs.select(F.col(row_id).alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), normalised.alias("text"))
        .select(
            "row_id",
            "doc_id",
            F.length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "text-keys",
    )
    several = F.col("count") > 1
    by_length = keys.groupBy("length").count().where(several)
    by_prefix = keys.join(by_length, "length", "left_semi").groupBy("length", "prefix").count().where(several)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
    groups = (
        keys.join(by_prefix, ["length", "prefix"], "left_semi")
        .groupBy("length", "prefix", "text_sha256")
        .agg(first.alias("first"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return keys.join(groups, ["length", "prefix", "text_sha256"], "left").select(
        "row_id",
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    row_id = fresh("row_id", docs.columns)
    rows = numbered(docs, row_id)
    dropped = exact_copies(rows, row_id).where("NOT kept").select(F.col("row_id").alias(row_id))
    return rows.join(stored(dropped, "copies"), row_id, "left_anti").drop(row_id)
