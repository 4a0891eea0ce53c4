"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def seeded_uniform(seed: int, *keys: str | Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of ``seed`` and the keys.

    Unlike ``rand(seed)``, the value depends only on the row's key values, so
    it is the same whatever the partitioning and survives recomputation.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den``, or ``default`` when ``den`` is 0 or NULL."""
    out = F.when(den != 0, num.cast("double") / den)
    return out if default is None else F.coalesce(out, F.lit(default))
