"""The open balance owed to each seller, kept current from the stream of document versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.operators.documents import with_usd
from tradebook.schema import schema_of
from tradebook.sources.tables import Tables, is_live
from tradebook.sources.upsert import CurrentTable


def seller_balance_table(t: Tables, path: str) -> CurrentTable:
    """A current table of seller documents that also keeps what each bucket of them owes.

    A new version replaces the old one in its bucket, whose balances are then added up anew. So
    nothing of the old version remains, and neither late nor repeated versions count.
    """

    def owed(rows: DataFrame) -> DataFrame:
        is_open = is_live() & (F.col("balance") != 0)
        return (
            with_usd(rows.where(is_open), t, {"usd": "balance"})
            .groupBy("bucket", "seller_id")
            .agg(F.count(F.lit(1)).alias("open_documents"), F.sum("usd").alias("balance_usd"))
        )

    return CurrentTable(t.spark, path, schema_of("seller_invoices"), summary=owed)


def open_balances(current: CurrentTable) -> DataFrame:
    """Number of open documents and their balance in USD for each seller with any."""
    totals = current.summaries().groupBy("seller_id")
    return totals.agg(F.sum("open_documents").alias("open_documents"), F.sum("balance_usd").alias("balance_usd"))
