"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round half to even at 2 decimals the way NumPy does: rint(x * 100) / 100."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def uniform_hash(key: Column, seed: int, purpose: str) -> Column:
    """A repeatable draw in [0, 1) per key, independent of partitioning.

    The first 8 hex digits of md5('<seed>:<purpose>:<key>') divided by 2^32.
    Each purpose gets its own salt so that separate draws are independent.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
