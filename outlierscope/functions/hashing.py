"""Order-free pseudo-random numbers derived from a row's id.

``h(s)`` is the first 8 hexadecimal digits of the lowercase MD5 of the UTF-8
string ``s``, read as an unsigned 32-bit integer. It drives the reproducible
k-means initialisation and the seeded stratified sample, so that results do not
depend on partitioning, row order or the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_u32(s: Column) -> Column:
    """h(s): the first 32 bits of MD5(s) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def md5_unit(s: Column) -> Column:
    """h(s) / 2^32, a number in [0, 1)."""
    return md5_u32(s) / F.lit(TWO_POW_32)


def id_text(id_col: Column) -> Column:
    """The decimal text of an id column (strings pass through unchanged)."""
    return id_col.cast("string")


def init_key(seed: int, id_col: Column) -> Column:
    """h('<seed>:<id>'), the key that orders rows for the initial centres."""
    return md5_u32(F.concat(F.lit(f"{seed}:"), id_text(id_col)))


def sample_draw(seed: int, id_col: Column) -> Column:
    """h('sample:<seed>:<id>') / 2^32, compared with a sampling rate."""
    return md5_unit(F.concat(F.lit(f"sample:{seed}:"), id_text(id_col)))
