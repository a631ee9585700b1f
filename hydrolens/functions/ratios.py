"""Null-safe sums and guarded ratios.

Spark runs in ANSI mode, where ``x / 0`` raises, so every division in the
library goes through one of these helpers and names its zero policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: Column | str) -> Column:
    """SUM that skips nulls and is 0 when nothing was summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def ratio_zero(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``scale * num / den``; 0 unless ``den > 0`` and ``num`` is non-null."""
    n, d = _col(num), _col(den)
    return F.when((d > 0) & n.isNotNull(), n / d * F.lit(scale)).otherwise(F.lit(0.0))


def ratio_null(num: Column | str, den: Column | str, scale: float = 1.0,
               positive_only: bool = False) -> Column:
    """``scale * num / den``; NULL when ``den`` is 0 (or not > 0)."""
    n, d = _col(num), _col(den)
    ok = d > 0 if positive_only else d != 0
    return F.when(ok, n / d * F.lit(scale))


def finite_or_zero(c: Column | str) -> Column:
    """The value when it is a finite number, else 0."""
    x = _col(c)
    bad = x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Limit to ``[lo, hi]``; NULL stays NULL (``least(greatest(NULL))`` would not)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
