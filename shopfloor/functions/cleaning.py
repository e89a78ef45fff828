"""Cleaning of hand-typed feed values.

Raw delivery feeds write "no value" as NULL, the empty string or the word
``null``; measures carry unit suffixes (``20km``, ``6.2 km``, ``15 mins``) and
modifier lists are comma-separated ids with or without spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in the raw feeds.
NO_VALUE = ("", "null")

PICKUP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col) -> Column:
    """NULL when the text is NULL, '' or 'null'; the text unchanged otherwise."""
    c = _c(col)
    return F.when(c.isin(*NO_VALUE), F.lit(None).cast("string")).otherwise(c)


def id_list(col) -> Column:
    """Parse a raw id list into ``array<int>``.

    NULL, '' and 'null' give an empty list; otherwise the text is split on ',',
    each piece is trimmed and read as an integer, keeping order and repeats;
    pieces that are empty or not integers are dropped.
    """
    text = blank_to_null(col)
    ids = F.transform(F.split(text, ","), lambda piece: F.trim(piece).try_cast("int"))
    return F.when(text.isNull(), F.array().cast("array<int>")).otherwise(
        F.filter(ids, lambda x: x.isNotNull()))


def text_before(col, unit: str) -> Column:
    """The trimmed text before the first ``unit`` (all of it when absent)."""
    return F.trim(F.split_part(blank_to_null(col), F.lit(unit), F.lit(1)))


def distance_km(col) -> Column:
    """Distance as a double: the number before the first 'km'; NULL when unreadable."""
    return text_before(col, "km").try_cast("double")


def distance_km_exact(col) -> Column:
    """Distance as ``decimal(18,6)`` for sums and means that must not drift."""
    return text_before(col, "km").try_cast("decimal(18,6)")


def duration_min(col) -> Column:
    """Duration in whole minutes: the integer before the first 'min'; NULL when unreadable."""
    return text_before(col, "min").try_cast("int")


def pickup_time(col) -> Column:
    """Pickup timestamp parsed as yyyy-MM-dd HH:mm:ss; NULL when unparseable."""
    return F.try_to_timestamp(blank_to_null(col), F.lit(PICKUP_FORMAT))


def is_delivered(cancellation) -> Column:
    """A dispatch is delivered when its cancellation text is NULL, '' or 'null'."""
    return blank_to_null(cancellation).isNull()
