"""Gap filling on bucket series: bounded linear interpolation, one-bucket edge fill, and the
removal of buckets that stay incomplete.

For each NULL bucket the previous value ``a`` (``p`` buckets before) comes from a running
``last(ignorenulls)`` over the device's ascending bucket order, and the next value ``b`` (``n``
buckets after) from the same running aggregate over descending order. Both frames are running
frames, so the look-ahead costs O(rows), not O(rows x gap). A device has one bucket for each interval
however many readings it sent, so its buckets fit one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog


def _fill(df: DataFrame, fields: list[str], value: Callable[[Column, Column, Column, Column], Column],
          flag: bool) -> DataFrame:
    """Fill NULL buckets with ``value(a, p, b, n)`` of their nearest values before and after.

    All fields share one ascending and one descending window.
    """
    before = Window.partitionBy("device_id").orderBy(F.col("k").asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("device_id").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    point = {f: F.when(F.col(f).isNotNull(), F.struct(F.col("k").alias("k"), F.col(f).alias("v"))) for f in fields}
    df = df.withColumns({f"_{f}_prev": F.last(point[f], ignorenulls=True).over(before) for f in fields})
    df = df.withColumns({f"_{f}_next": F.last(point[f], ignorenulls=True).over(after) for f in fields})
    filled = {f: F.coalesce(F.col(f), value(F.col(f"_{f}_prev.v"), F.col("k") - F.col(f"_{f}_prev.k"),
                                            F.col(f"_{f}_next.v"), F.col(f"_{f}_next.k") - F.col("k"))) for f in fields}
    flags = {f"{f}_imputed": F.col(f).isNull() & filled[f].isNotNull() for f in fields} if flag else {}
    return df.withColumns(filled | flags).drop(*[f"_{f}_{side}" for f in fields for side in ("prev", "next")])


def _interpolated(a: Column, p: Column, b: Column, n: Column, limit: int) -> Column:
    return a + (b - a) * F.least(p, F.lit(limit)) / (p + n)


def interpolate_gaps(df: DataFrame, limit: int = 3,
                     fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Fill the first ``limit`` buckets of each interior gap by linear interpolation."""
    return _fill(df, fields, lambda a, p, b, n: F.when(p <= limit, _interpolated(a, p, b, n, limit)), flag=False)


def edge_fill(df: DataFrame, limit: int = 3, fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Bounded interpolation, then one bucket forward and one backward; adds ``<f>_imputed``.

    For a NULL bucket, the first matching case wins: both neighbours exist and ``p <= limit + 1``
    gives ``a + (b - a) * min(p, limit) / (p + n)``; only ``a`` exists and ``p = 1`` gives ``a``;
    ``b`` exists and ``n = 1`` gives ``b``; otherwise NULL.
    """
    def value(a: Column, p: Column, b: Column, n: Column) -> Column:
        return (F.when(a.isNotNull() & b.isNotNull() & (p <= limit + 1), _interpolated(a, p, b, n, limit))
                .when(a.isNotNull() & b.isNull() & (p == 1), a).when(b.isNotNull() & (n == 1), b))

    return _fill(df, fields, value, flag=True)


def drop_incomplete(df: DataFrame, fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Keep buckets in which every sensor the device ever reported (after filling) has a value.

    A device with no reported sensor keeps nothing. Adds ``<f>_present`` per field.
    """
    d = Window.partitionBy("device_id")
    df = df.withColumns({f"{f}_present": F.max(F.col(f).isNotNull()).over(d) for f in fields})
    any_present = F.greatest(*[F.col(f"{f}_present") for f in fields])
    complete = F.lit(True)
    for f in fields:
        complete = complete & (F.col(f).isNotNull() | ~F.col(f"{f}_present"))
    return df.where(any_present & complete)
