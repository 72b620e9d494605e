"""Conversion of fuel quantities to metric tonnes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.functions.numeric import round_half_away

# Unit codes of fuel lines and deliveries, in code order 0-7.
UNIT_LABELS = ("MT", "KG", "Litres", "IG", "CBM", "US Gallons", "Barrels", "KL")

# Tonnes per unit for units 0-7 (MT, KG, Litres, IG, CBM, US Gallons, Barrels, KL), by grade group.
TONNES_PER_UNIT = {
    "GO": (1, 0.001, 0.00085, 0.0038641765, 0.85, 0.0032, 0.134, 0.85),
    "FO": (1, 0.001, 0.00094, 0.0042733246, 0.94, 0.0037, 0.157, 0.94),
}


def _factor_map(group: str) -> Column:
    pairs = []
    for unit, factor in enumerate(TONNES_PER_UNIT[group]):
        pairs += [F.lit(unit), F.lit(float(factor))]
    return F.create_map(*pairs)


def to_tonnes(qty: Column, unit: Column, grade_group: Column, digits: int = 4) -> Column:
    """Quantity in metric tonnes.

    Gas oil (GO) and fuel oil (FO) convert by the table above: MT passes unchanged and unrounded,
    other units multiply and round to ``digits``; an unknown or null unit gives NULL. Any other
    grade group (or none) passes the quantity unchanged. Group codes match exactly.
    """
    converted = None
    for group in TONNES_PER_UNIT:
        factor = F.try_element_at(_factor_map(group), unit)
        value = (
            F.when(unit == F.lit(0), qty)
            .when(factor.isNotNull(), round_half_away(qty * factor, digits))
            .otherwise(F.lit(None).cast("double"))
        )
        if converted is None:
            converted = F.when(grade_group == F.lit(group), value)
        else:
            converted = converted.when(grade_group == F.lit(group), value)
    return converted.otherwise(qty)
