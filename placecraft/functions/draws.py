"""Seeded random draws that depend only on their coordinates.

``rand(seed)`` depends on how rows are partitioned.  Here every draw is a
hash of (seed, purpose, row coordinates), so the same parameters give the
same tables under any partitioning and on any cluster size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, purpose: str, *coords: Column) -> Column:
    """A draw from the open interval (0, 1), fixed by seed, purpose and coordinates."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *coords)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def index_below(n: Column | int, seed: int, purpose: str, *coords: Column) -> Column:
    """A uniform integer in 0 .. n-1."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(seed, purpose, *coords) * n_col).cast("long")


def standard_normal(seed: int, purpose: str, *coords: Column) -> Column:
    """A standard normal draw (Box-Muller transform of two uniform draws)."""
    u1 = uniform(seed, purpose + ":r", *coords)
    u2 = uniform(seed, purpose + ":theta", *coords)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
