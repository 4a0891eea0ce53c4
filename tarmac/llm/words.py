"""Column expressions for white-space separated words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The runs of non-white-space of a text, in order; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body``
    uses it inside the function of an array operation."""
    return F.transform(F.array(value), body)[0]
