"""Squared Euclidean distances as native expressions.

Centres are a small driver-side table (at most k rows of d values, k chosen by
the caller). The distance from a row to its own centre indexes one literal
array of centres, so the expression has d terms whatever k is. Distances are
squared everywhere; both outlier rules are defined on squared distances.
Coordinates are added left to right, first coordinate first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def coords(features: str | Column, dim: int) -> list[Column]:
    """The ``dim`` elements of an ``array<double>`` feature column."""
    col = F.col(features) if isinstance(features, str) else features
    return [col[i] for i in range(dim)]


def sqdist_to_point(xs: Sequence[Column], center: Sequence[float]) -> Column:
    """Squared distance from the coordinates ``xs`` to one fixed point."""
    terms = []
    for x, c in zip(xs, center, strict=True):
        diff = x - F.lit(float(c))
        terms.append(diff * diff)
    return reduce(lambda a, b: a + b, terms)


def sqdist_columns(xs: Sequence[Column], ys: Sequence[Column]) -> Column:
    """Squared distance between two coordinate lists given as columns."""
    terms = []
    for x, y in zip(xs, ys, strict=True):
        diff = x - y
        terms.append(diff * diff)
    return reduce(lambda a, b: a + b, terms)


def centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    """All centres as one literal ``array<array<double>>``, indexed by cluster number."""
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])


def sqdist_to_own_center(
    xs: Sequence[Column], centers: Sequence[Sequence[float]], cluster: Column
) -> Column:
    """Squared distance from a row to the centre numbered by ``cluster``."""
    table = centers_literal(centers)
    own = table[cluster]
    return sqdist_columns(xs, [own[i] for i in range(len(xs))])
