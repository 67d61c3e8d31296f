"""Delivery and latency of each device step by step, to see when something went bad."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.quantiles import exact_quantiles, join_groups
from fleetlens.functions.timeutil import ts_lit
from fleetlens.operators.monitor import in_range

COUNTS = ["stored", "lost", "duplicates", "rejected"]
_KEYS = ["device_id", "step"]


def fleet_timeline(raw: DataFrame, events: DataFrame, rejected: DataFrame, metrics: DataFrame,
                   start: dt.datetime, stop: dt.datetime, step: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """A row per device and step of [``start``, ``stop``), for devices with a row in any table there.

    Counts are 0 and latencies NULL in steps without rows. Repeated rows count each time.
    """
    step_s = int(step.total_seconds())

    def rows(df: DataFrame, e2e=F.lit(None), **counts) -> DataFrame:
        number = F.floor((F.unix_micros("ts") - F.unix_micros(ts_lit(start))) / (step_s * 1_000_000))
        return in_range(df, start, stop).select(
            "device_id", number.cast("int").alias("step"), e2e.cast("double").alias("value"),
            *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])

    latencies = rows(metrics, F.when(F.col("kind") == "write", F.col("e2e_ms")))
    parts = (rows(raw, stored=F.lit(1)).unionByName(rows(rejected, rejected=F.lit(1))).unionByName(latencies)
             .unionByName(rows(events, lost=F.coalesce("lost", F.lit(0)), duplicates=F.col("kind") == "duplicate")))
    seen = parts.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS], F.count("value").alias("n_e2e"),
                                     F.max("value").alias("e2e_max"))
    seen = join_groups(seen, exact_quantiles(latencies, _KEYS, [0.5, 0.95]), _KEYS, "left")
    last = -(-int((stop - start).total_seconds()) // step_s) - 1
    grid = parts.select("device_id").distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(last))))
    counts = {c: F.coalesce(c, F.lit(0)) for c in [*COUNTS, "n_e2e"]}
    return (join_groups(grid, seen, _KEYS, "left").withColumns(counts)
            .select("device_id", F.timestamp_micros(F.unix_micros(ts_lit(start)) + F.col("step").cast("long") * step_s * 1_000_000).alias("ts"),
                    *COUNTS, (100.0 * F.col("lost") / F.greatest(F.col("stored") + F.col("lost"), F.lit(1))).alias("loss_pct"),
                    "n_e2e", F.col("quantiles")[0].alias("e2e_p50"), F.col("quantiles")[1].alias("e2e_p95"), "e2e_max"))
