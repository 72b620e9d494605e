"""Words of a text, as column expressions. Words are runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def words(text: str) -> Column:
    return F.regexp_extract_all(whole(text), F.lit(WORD), F.lit(0))


def word_count(text: str) -> Column:
    return F.size(words(text)).cast("long")


def one_spaced(text: str) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(whole(text), SPACES, " ")
