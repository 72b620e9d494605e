"""Adding up several kinds of rows per key without joining them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def stacked(key: str, parts: dict[str, DataFrame]) -> GroupedData:
    """The rows of all parts under one another, grouped by ``key``.

    A row holds its part's other columns in a struct of the part's name and null for all other
    parts, so one aggregation takes the measures of every part. Rows of one part never multiply
    those of another, however many a key has of each.
    """
    rows = [
        part.select(key, F.struct(*[c for c in part.columns if c != key]).alias(name)) for name, part in parts.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).groupBy(key)
