"""Exact order statistics on sorted arrays, for window frames.

``percentile`` refuses some frames and keeps a hash map per row; sorting the frame's values (at
most a window's worth) and interpolating keeps the work inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantile_place(sorted_values: Column, q: float, least: int = 1) -> Column:
    """Where the quantile ``q`` of an array lies: ``q * (n - 1)``, or NULL with fewer than ``least`` values."""
    n = F.size(sorted_values)
    return F.when(n >= least, (n - 1).cast("double") * F.lit(q))


def value_at(sorted_values: Column, place: Column) -> Column:
    """The value at a place of a sorted, NULL-free array, interpolated between its neighbours.

    ``place`` should be a column: it is read several times, and what computes it would be repeated in the
    generated code, which the JVM doesn't compile if it gets long.
    """
    low = F.floor(place).cast("int")
    lo, hi = F.get(sorted_values, low), F.get(sorted_values, F.ceil(place).cast("int"))
    return lo + (hi - lo) * (place - low)
