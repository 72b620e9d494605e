"""Rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round half away from zero, stable for binary doubles.

    A tiny bias (1e-6 of the last digit) lets values such as 1.005, stored as 1.00499999..., round
    up as written. Adding 0.0 turns -0.0 into 0.0. NULL stays NULL.
    """
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5 + 1e-6)) / F.lit(scale) + F.lit(
        0.0
    )


def money(x: Column) -> Column:
    """Money is shown with two digits."""
    return round_half_away(x, 2)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL (never an error or infinity)."""
    return F.try_divide(a, F.nullif(b, F.lit(0.0)))


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0.0))


def null(data_type: str) -> Column:
    """A typed NULL literal."""
    return F.lit(None).cast(data_type)
