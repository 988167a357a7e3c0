"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, scale: int = 1) -> Column:
    """Round to ``scale`` decimals, ties to even, on the scaled binary value.

    ``rint(x * 10) / 10`` reproduces NumPy's ``round`` bit for bit, which
    ``round`` and ``bround`` (decimal-exact) do not always do.
    """
    c = F.col(c) if isinstance(c, str) else c
    factor = F.lit(float(10**scale))
    return F.rint(c * factor) / factor
