"""Feature vectors, usable rows, bounds and min-max scaling.

Bounds are one global aggregate (a partial min/max per task, then a single
tiny merge), collected as 2·d numbers and inlined into the scaling expression.
Scaling is true division ``(v - lo) / (hi - lo)``, with 0.5 for a constant
coordinate, so that it never divides by zero under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlierscope.functions.grammar import is_finite


@dataclass(frozen=True)
class Bounds:
    """Per-feature (lo, hi), in feature order."""

    features: tuple[str, ...]
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    def scale(self, values: Sequence[float]) -> list[float]:
        """One point's coordinates scaled; 0.5 for a constant coordinate."""
        return [0.5 if hi == lo else (v - lo) / (hi - lo) for v, (lo, hi) in zip(values, self.pairs(), strict=True)]

    def unscale(self, values: Sequence[float]) -> list[float]:
        """One scaled point in original units."""
        return [lo if hi == lo else v * (hi - lo) + lo for v, (lo, hi) in zip(values, self.pairs(), strict=True)]

    def pairs(self) -> list[tuple[float, float]]:
        return list(zip(self.lo, self.hi))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one ``array<double>`` column; NULL, NaN and infinities stay."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


# Above this many coordinates, checks and bounds use one array expression or a
# grouped aggregate instead of one term per coordinate, which keeps plans small.
WIDE_COORDS = 8


def all_finite(cols: Sequence[str | Column]) -> Column:
    """True when every coordinate is non-null, not NaN and not infinite."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(cs) > WIDE_COORDS:
        return F.forall(F.array(*[c.cast("double") for c in cs]), is_finite)
    cond = F.lit(True)
    for c in cs:
        cond = cond & is_finite(c)
    return cond


def usable_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose coordinates are all finite; every other row is dropped, repeats kept."""
    return df.where(all_finite(cols))


def count_points(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def feature_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, lo, hi)`` per coordinate over the given (already usable) rows."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_lo{i}").alias("lo"),
                 F.col(f"_hi{i}").alias("hi"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


def count_and_bounds(df: DataFrame, cols: Sequence[str]) -> tuple[int, Bounds]:
    """Row count and per-coordinate bounds of ``df`` from one aggregation (2·d + 1 values)."""
    if len(cols) > WIDE_COORDS:
        long = df.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in cols]))
                         .alias("_pos", "_v"))
        rows = {r["_pos"]: r for r in long.groupBy("_pos").agg(
            F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
        ).collect()}
        n = rows[0]["_n"] if rows else 0
        lo = tuple(rows[i]["_lo"] if i in rows else None for i in range(len(cols)))
        hi = tuple(rows[i]["_hi"] if i in rows else None for i in range(len(cols)))
        return n, Bounds(tuple(cols), lo, hi)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return row["_n"], Bounds(
        tuple(cols),
        tuple(row[f"_lo{i}"] for i in range(len(cols))),
        tuple(row[f"_hi{i}"] for i in range(len(cols))),
    )


def collect_bounds(df: DataFrame, cols: Sequence[str]) -> Bounds:
    """Bounds of the usable rows of ``df`` as driver-side numbers (2·d values)."""
    return count_and_bounds(df, cols)[1]


def scale_expr(c: Column, lo: float | None, hi: float | None) -> Column:
    """``(c - lo) / (hi - lo)``, or 0.5 when the coordinate is constant."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.lit(0.5)
    return (c - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def unscale_expr(c: Column, lo: float | None, hi: float | None) -> Column:
    """``c·(hi - lo) + lo``, ``lo`` when the coordinate is constant, NULL without bounds."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.lit(float(lo))
    return c * F.lit(float(hi) - float(lo)) + F.lit(float(lo))


def minmax_scale(
    df: DataFrame,
    cols: Sequence[str],
    bounds: Bounds | None = None,
    out: str = "features",
    null_unusable: bool = False,
) -> DataFrame:
    """Add ``out``: the min-max scaled coordinates as ``array<double>``.

    Without ``bounds`` they are taken over ``df`` itself. With ``null_unusable``
    an element is NULL where its input is NULL, NaN or infinite. Values beyond
    the bounds are not clipped.
    """
    if bounds is None:
        bounds = collect_bounds(df, cols)
    elems = []
    for c, (lo, hi) in zip(cols, bounds.pairs(), strict=True):
        e = scale_expr(F.col(c), lo, hi)
        if null_unusable:
            e = F.when(is_finite(F.col(c)), e)
        elems.append(e)
    return df.withColumn(out, F.array(*elems))


def minmax_unscale(
    df: DataFrame, features: str, bounds: Bounds, out_cols: Sequence[str] | None = None
) -> DataFrame:
    """Map a scaled ``array<double>`` column back to original units, one column per feature."""
    names = list(out_cols or bounds.features)
    f = F.col(features)
    for i, (name, (lo, hi)) in enumerate(zip(names, bounds.pairs(), strict=True)):
        df = df.withColumn(name, unscale_expr(f[i], lo, hi))
    return df
