"""Job codes: a letter followed by digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_number(code: Column) -> Column:
    """The number of a job code: trailing spaces removed, first character dropped, digits only.

    NULL when the remainder is empty, null or holds anything but digits, so a malformed code
    never fails a sort.
    """
    rest = F.substring(F.rtrim(code), 2, 1 << 30)
    return F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))
