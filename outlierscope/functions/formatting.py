"""Rendering doubles and report lines the way the outlier report prints them.

A value is shown with the fewest significant digits that read back to the same
double. Magnitudes in [0.001, 10^7) and zero are plain decimals with at least
one digit after the point; other magnitudes use one digit, a point, at least
one more digit, ``E`` and the exponent. Python's ``repr`` yields the shortest
round-trip digits, so the layout is a small per-value helper run inside an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The report line, with the two coordinates in original units.
REPORT_PREFIX = "Outlier (x,y): ( "
REPORT_MIDDLE = " , "
REPORT_SUFFIX = ")"


def shortest_double_text(v: float | None) -> str | None:
    """Shortest round-trip text of ``v`` in plain or ``d.dddE±n`` layout."""
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign, digit_tuple, exp = Decimal(repr(v)).as_tuple()
    digits = "".join(map(str, digit_tuple)).rstrip("0") or "0"
    # scientific exponent of the leading digit
    sci = len(digit_tuple) + exp - 1
    neg = "-" if sign else ""
    if 1e-3 <= abs(v) < 1e7:
        if sci >= 0:
            whole = digits[: sci + 1].ljust(sci + 1, "0")
            frac = digits[sci + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-sci - 1) + digits
        return f"{neg}{whole}.{frac}"
    return f"{neg}{digits[0]}.{digits[1:] or '0'}E{sci}"


@F.pandas_udf(T.StringType())
def _shortest_text(values: pd.Series) -> pd.Series:
    nulls = values.isna() & ~values.apply(lambda v: isinstance(v, float))
    out = values.map(lambda v: shortest_double_text(float(v)))
    return out.mask(nulls, None)


def double_text(c: Column) -> Column:
    """Column form of :func:`shortest_double_text`."""
    return _shortest_text(c.cast("double"))


def report_line(x: Column, y: Column) -> Column:
    """``Outlier (x,y): ( X , Y)`` for coordinates in original units."""
    return F.concat(
        F.lit(REPORT_PREFIX), double_text(x), F.lit(REPORT_MIDDLE), double_text(y),
        F.lit(REPORT_SUFFIX),
    )
