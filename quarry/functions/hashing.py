"""Seeded, partition-independent hashing.

``rand()`` and ``randomSplit`` depend on how rows are partitioned, so every random
choice in the jobs uses a hash of a seed and a stable key instead: the first eight
hex digits of ``md5('<seed>:<key>')`` read as an unsigned 32-bit integer. The same
value is easy to compute in any SQL engine, which keeps results reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296


def seeded_hash(seed, *parts) -> Column:
    """Integer in [0, 2^32) from md5 of ``seed:part1:part2...`` (parts cast to text)."""
    pieces = [F.lit(str(seed))]
    for part in parts:
        pieces.append(F.lit(":"))
        col = F.col(part) if isinstance(part, str) else part
        pieces.append(col.cast("string"))
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def below_fraction(h: Column, fraction: float) -> Column:
    """True when hash ``h`` falls below ``fraction`` of the 2^32 range."""
    return h < F.lit(fraction * TWO_32)
