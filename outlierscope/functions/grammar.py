"""The grammar of a point-file line and its parsing into coordinates.

A good line is exactly ``NUM,NUM`` where ``NUM`` is an optional sign, optional
ASCII digits and a point, then ASCII digits. Nothing is trimmed. The pattern is
anchored with ``\\A`` and ``\\z``: a ``$`` anchor would still accept a trailing
line separator such as U+2028.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One plain decimal number: optional sign, optional "digits." prefix, digits.
NUMBER = r"[+-]?([0-9]*[.])?[0-9]+"
# A whole good line: two numbers separated by one comma, anchored at both ends.
POINT_LINE = r"\A" + NUMBER + "," + NUMBER + r"\z"


def is_point_line(value: Column) -> Column:
    """True when the whole line is ``NUM,NUM``; NULL lines are not good."""
    return F.coalesce(value.rlike(POINT_LINE), F.lit(False))


def first_field(value: Column) -> Column:
    return F.substring_index(value, ",", 1)


def second_field(value: Column) -> Column:
    return F.substring_index(value, ",", -1)


def to_double(field: Column) -> Column:
    """Decimal text to the nearest double; beyond the double range it is +-Infinity."""
    return field.try_cast("double")


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite (-0.0 counts as finite)."""
    return F.coalesce(
        c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False)
    )
