"""Features and scaling of kept buckets: rolling mean and deviation, delta, dew point, min-max and
standard scaling per device.

All are window expressions over the device's kept buckets in time order; rolling frames count
kept buckets, so they reach across dropped or missing ones. Scaling statistics use an unbounded
per-device frame, one pass per device, never a fleet-wide model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog

# Magnus formula coefficients for the dew point over water (a, b in degrees Celsius).
MAGNUS_A = 17.62
MAGNUS_B = 243.12


def _ordered() -> Window:
    return Window.partitionBy("device_id").orderBy("ts")


def _present(f: str) -> Column:
    """True if the device reported the field (non-NULL in at least one kept bucket)."""
    return F.max(F.col(f).isNotNull()).over(Window.partitionBy("device_id"))


def rolling_stats(df: DataFrame, window: int = 5,
                  fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Trailing mean and sample deviation over the bucket and the ``window - 1`` before it."""
    frame = _ordered().rowsBetween(-(window - 1), 0)
    cols = {}
    for f in fields:
        x = F.col(f)
        cols[f"{f}_rollmean"] = F.when(_present(f), F.avg(x).over(frame))
        cols[f"{f}_rollstd"] = F.when(_present(f), F.coalesce(F.stddev_samp(x).over(frame),
                                                            F.lit(0.0)))
    return df.withColumns(cols)


def delta(df: DataFrame, fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Change from the device's previous kept bucket; 0 for its first."""
    w = _ordered()
    return df.withColumns({
        f"{f}_delta": F.when(_present(f), F.coalesce(F.col(f) - F.lag(f).over(w), F.lit(0.0)))
        for f in fields})


def dew_point_expr(t: Column, humidity: Column) -> Column:
    """Magnus dew point with relative humidity clipped below at 1 %; NULL if an input is NULL."""
    rh = F.when(humidity < 1, F.lit(1.0)).otherwise(humidity)
    g = F.log(rh / 100) + MAGNUS_A * t / (MAGNUS_B + t)
    return F.when(t.isNotNull() & humidity.isNotNull(), MAGNUS_B * g / (MAGNUS_A - g))


def dew_point(df: DataFrame) -> DataFrame:
    return df.withColumn("dew_point", dew_point_expr(F.col("temperature"), F.col("humidity")))


def scale(df: DataFrame, fields: list[str] = catalog.SENSOR_FIELDS,
          keep_params: bool = False) -> DataFrame:
    """Adds ``<f>_minmax`` and ``<f>_z`` per device; a constant sensor scales to 0.

    With ``keep_params`` also keeps ``<f>_min``, ``<f>_max``, ``<f>_mean`` and ``<f>_std``.
    """
    d = Window.partitionBy("device_id")
    params = {}
    for f in fields:
        x = F.col(f)
        params.update({f"{f}_min": F.min(x).over(d), f"{f}_max": F.max(x).over(d),
                       f"{f}_mean": F.avg(x).over(d), f"{f}_std": F.stddev_pop(x).over(d)})
    df = df.withColumns(params)
    cols = {}
    for f in fields:
        x, mn, mx = F.col(f), F.col(f"{f}_min"), F.col(f"{f}_max")
        const = mx == mn
        cols[f"{f}_minmax"] = F.when(const, F.lit(0.0)).otherwise((x - mn) / (mx - mn))
        cols[f"{f}_z"] = F.when(const, F.lit(0.0)).otherwise((x - F.col(f"{f}_mean"))
                                                            / F.col(f"{f}_std"))
        cols[f"{f}_minmax"] = F.when(x.isNotNull(), cols[f"{f}_minmax"])
        cols[f"{f}_z"] = F.when(x.isNotNull(), cols[f"{f}_z"])
    df = df.withColumns(cols)
    if not keep_params:
        df = df.drop(*params.keys())
    return df


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)
