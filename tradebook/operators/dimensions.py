"""Lookups into the registry of master data.

The registry holds every named entity (currencies, parties, fuels, ports, ...) under a unique
``entity_id``. Lookups are plain joins: Spark broadcasts the registry as long as it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.sources.tables import Tables

def registry_slice(t: Tables, kinds: tuple[str, ...] | None, columns: dict[str, str]) -> DataFrame:
    """Registry rows of the given kinds (all kinds when None), deleted rows included.

    ``columns`` maps output names to registry columns; ``entity_id`` is always kept.
    """
    key = ("registry_slice", kinds, tuple(columns.items()))
    return t.memo(key, lambda: _build_slice(t, kinds, columns))


def _build_slice(t: Tables, kinds: tuple[str, ...] | None, columns: dict[str, str]) -> DataFrame:
    reg = t.raw("registry")
    if kinds is not None:
        reg = reg.where(F.col("kind").isin(*kinds))
    return reg.select(*[F.col(src).alias(dst) for dst, src in columns.items()])


def currency_codes(t: Tables) -> DataFrame:
    """(currency_id, currency_code): the registry code of every id, deleted rows included."""
    return registry_slice(t, None, {"currency_id": "entity_id", "currency_code": "code"})
