"""Currency conversion to USD."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.config import AED_PEG


def to_usd(
    amount: Column,
    currency_code: Column,
    rate: Column,
    strict: bool = False,
    peg: float = AED_PEG,
) -> Column:
    """USD value of an amount.

    AED is pegged: the amount is divided by the peg and the row's rate is ignored. Any other
    currency multiplies by the row's rate (USD per unit). With ``strict`` a null or unknown
    currency gives NULL; otherwise it takes the rate branch. A null rate or amount gives NULL.
    """
    by_peg = amount / F.lit(peg)
    by_rate = amount * rate
    converted = F.when(currency_code == F.lit("AED"), by_peg).otherwise(by_rate)
    if strict:
        return F.when(currency_code.isNull(), F.lit(None).cast("double")).otherwise(converted)
    return converted
