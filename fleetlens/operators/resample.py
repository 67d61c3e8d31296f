"""Tumbling-window aggregation: bucket means per device, long-form window means, and pivots."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators import spans

_RULE = re.compile(r"^\s*(\d+)\s*(ms|s|sec|min|m|h|d)\s*$")
_UNIT_SECONDS = {"ms": 0.001, "s": 1, "sec": 1, "min": 60, "m": 60, "h": 3600, "d": 86400}


def rule_seconds(rule: str) -> int:
    """Length of a resampling rule such as ``30s``, ``1min``, ``5min`` or ``6h`` in seconds."""
    m = _RULE.match(rule)
    if not m:
        raise ValueError(f"bad resampling rule: {rule!r}")
    secs = int(m.group(1)) * _UNIT_SECONDS[m.group(2)]
    if secs <= 0 or secs != int(secs):
        raise ValueError(f"resampling rule must be a whole number of seconds: {rule!r}")
    return int(secs)


def bucket_index(ts: Column, origin_s: Column, rule_s: int) -> Column:
    """Bucket number counted from the origin: floor((ts - origin) / rule)."""
    return F.floor((F.unix_micros(ts) / 1_000_000 - origin_s) / rule_s).cast("long")


def bucket_start(origin_s: Column, k: Column, rule_s: int) -> Column:
    return F.timestamp_seconds(origin_s + k * rule_s)


def resample(series: DataFrame, rule: str = "30s", fields: list[str] = catalog.SENSOR_FIELDS,
             full_grid: bool = True, fill_reach: int | None = None, partitions: int | None = None) -> DataFrame:
    """Tumbling means per device with ``n_samples`` and ``n_outliers``, labelled by bucket start.

    Buckets count from 00:00 UTC of the day of the device's first row (not from the epoch, which
    differs for rules that do not divide a day). With ``full_grid`` every bucket from the device's
    first to its last is returned, empty ones with NULL means and zero counts. Without it only
    occupied buckets are returned; with ``fill_reach`` also the empty buckets that gap filling
    can reach. Rows carry ``k`` (bucket number) and ``origin_s`` for later steps. Expects ``<f>_is_outlier`` flags (missing ones count as false).
    ``partitions`` is how many partitions the devices are dealt over; by default the session decides.
    """
    rule_s = rule_seconds(rule)
    if 86_400 % rule_s == 0:  # buckets counted from any midnight are the same
        origin = F.lit(0).cast("long")
    else:
        series = spans.join_device_totals(series.drop("first_ts"), series, [F.min("ts").alias("first_ts")])
        origin = F.unix_seconds(F.date_trunc("day", "first_ts"))
    flags = [F.coalesce(F.col(f"{f}_is_outlier").cast("long"), F.lit(0))
             if f"{f}_is_outlier" in series.columns else F.lit(0) for f in fields]
    per_row = (series.withColumn("origin_s", origin)
               .withColumn("k", bucket_index(F.col("ts"), F.col("origin_s"), rule_s))
               .withColumn("_n_out", sum(flags[1:], flags[0])))
    occupied = (per_row.groupBy("device_id", "k")
                .agg(F.first("origin_s").alias("origin_s"),
                     *[F.avg(f).alias(f) for f in fields],
                     F.count(F.lit(1)).alias("n_samples"),
                     F.sum("_n_out").cast("long").alias("n_samples_out")))
    occupied = occupied.withColumnRenamed("n_samples_out", "n_outliers")
    if not full_grid and fill_reach is None:
        return occupied.withColumn("ts", bucket_start(F.col("origin_s"), F.col("k"), rule_s))
    if partitions:
        occupied = occupied.repartition(partitions, "device_id")
    out = expand_grid(occupied, ["device_id"], fields, fill_reach)
    return out.withColumn("ts", bucket_start(F.col("origin_s"), F.col("k"), rule_s))


def expand_grid(occupied: DataFrame, keys: list[str], value_cols: list[str],
                reach: int | None = None) -> DataFrame:
    """Add the empty buckets between each series' occupied buckets, without a join.

    Each occupied bucket ``k`` emits itself and the empty buckets up to the next occupied one
    (``lead(k)``). With ``reach`` only the empty buckets that gap filling can reach are emitted:
    the ``reach`` buckets after an occupied one, and the one right before the next occupied one.
    Empty buckets carry NULL values, zero counts and ``empty = true``.
    """
    w = Window.partitionBy(*keys).orderBy("k")
    nk = F.lead("k").over(w)
    last_gap = F.coalesce(nk - 1, F.col("k"))
    if reach is None:
        ks = F.sequence(F.col("k"), last_gap)
    else:
        near = F.sequence(F.col("k"), F.least(last_gap, F.col("k") + reach))
        ks = F.array_distinct(F.concat(near, F.array(last_gap)))
    exploded = occupied.withColumn("_ks", ks).select(
        "*", F.posexplode("_ks").alias("_pos", "_k"))
    first = F.col("_pos") == 0
    cols = {c: F.when(first, F.col(c)) for c in value_cols}
    cols.update({"n_samples": F.when(first, F.col("n_samples")).otherwise(F.lit(0)).cast("long"),
                 "n_outliers": F.when(first, F.col("n_outliers")).otherwise(F.lit(0)).cast("long"),
                 "empty": ~first, "k": F.col("_k")})
    return exploded.withColumns(cols).drop("_ks", "_pos", "_k")


def window_mean(points: DataFrame, every_s: int = 10,
                keys: tuple[str, ...] = ("device_id", "run", "field")) -> DataFrame:
    """Mean and count of long-form points in epoch-aligned windows, labelled by window end.

    Windows run from each series' first to its last, empty ones included (NULL mean, n 0).
    """
    k = F.floor(F.unix_micros("ts") / (every_s * 1_000_000)).cast("long")
    agg = (points.withColumn("k", k).groupBy(*keys, "k")
           .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n_samples"))
           .withColumn("n_outliers", F.lit(0)))
    grid = expand_grid(agg, list(keys), ["mean"])
    return grid.select(*keys, F.timestamp_seconds((F.col("k") + 1) * every_s).alias("window_end"),
                       "mean", F.col("n_samples").alias("n"))


def pivot_fields(points: DataFrame, fields: list[str],
                 keys: tuple[str, ...] = ("device_id", "run", "ts")) -> DataFrame:
    """Long form to one wide row per series and time, a column per known field (greatest value).

    The known fields are passed explicitly so that the pivot needs no extra pass to find them.
    """
    return (points.where(F.col("field").isin(fields))
            .groupBy(*keys).pivot("field", fields).agg(F.max("value")))
