"""Exact medians of many rows by group, without gathering or sorting a group.

Doubles, read as whole numbers, keep their order. A histogram of their first bits shows
in which step the median lies, the next one looks at the following bits of rows in that
step only, and after five passes all 64 bits are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP_BITS = 13


def _ordered(values: np.ndarray) -> np.ndarray:
    """Doubles as whole numbers in the same order (and back: it is its own inverse on int64)."""
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(2 ** 63 - 1))


def exact_medians(df: DataFrame, by: str, value: str) -> dict[int, float]:
    """The median of ``value`` for each group number in ``by``; of an even number of rows, the mean of the middle two.

    Group numbers are small whole numbers. Null, NaN and infinite values do not count. ``df`` is read six times, so cache or write it.
    """
    rows = df.select(F.col(by).cast("int").alias("g"), F.col(value).cast("double").alias("v")).where(F.abs("v") < float("inf"))
    counts = {r["g"]: r["count"] for r in rows.where("g is not null").groupBy("g").count().collect()}
    if not counts:
        return {}
    groups = max(counts) + 1
    # the two middle rows of each group: first bits known so far, and place among the rows with these bits
    known = np.zeros((2, groups), np.int64)
    place = np.array([[(counts.get(g, 1) - 1 + i) // 2 for g in range(groups)] for i in (0, 1)])
    left = 64
    while left:
        before, left = left, max(0, left - STEP_BITS)

        def histogram(batches: Iterator[pa.RecordBatch], known=known, before=before, left=left) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group, bits = batch["g"].to_numpy(), _ordered(batch["v"].to_numpy() + 0.0)
                if before < 64:
                    inside = (bits >> before == known[:, group]).any(axis=0)
                    group, bits = group[inside], bits[inside]
                steps = pa.table({"g": group, "step": bits >> left}).group_by(["g", "step"]).aggregate([([], "count_all")])
                yield from steps.rename_columns(["g", "step", "n"]).to_batches()

        found = rows.where("g is not null").mapInArrow(histogram, "g int, step long, n long").groupBy("g", "step").agg(F.sum("n").alias("n"))
        steps: dict[int, list[tuple[int, int]]] = {}
        for r in found.collect():
            steps.setdefault(r["g"], []).append((r["step"], r["n"]))
        narrowed = known.copy()
        for g, own in steps.items():
            for i in (0, 1):
                for step, n in sorted(own):
                    if before < 64 and step >> (before - left) != known[i, g]:
                        continue
                    if place[i, g] < n:
                        narrowed[i, g] = step
                        break
                    place[i, g] -= n
        known = narrowed
    middle = _ordered(known.view(np.float64)).view(np.float64)
    return {g: float((middle[0, g] + middle[1, g]) / 2) for g in counts}
