"""Latency statistics over stored pipeline metrics: exact summaries, the end-to-end histogram,
and bounded-error quantiles for tables too large for exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.quantiles import exact_quantiles, join_groups

# Components and the metric kind and column each one reads.
COMPONENTS = [("rtt", "rtt", "rtt_ms"), ("net", "write", "net_ms"), ("proc", "write", "proc_ms"),
              ("write", "write", "write_ms"), ("e2e", "write", "e2e_ms")]
QUANTILES = [0.5, 0.95, 0.99]
N_BINS = 30


def components(metrics: DataFrame) -> DataFrame:
    """One row per non-NULL latency value: ``device_id``, ``component``, ``value``."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("component"),
                 F.when(F.col("kind") == kind, F.col(col)).cast("double").alias("value"))
        for name, kind, col in COMPONENTS]))
    return (metrics.where(F.col("kind").isin("rtt", "write"))
            .select("device_id", stacked.alias("c")).select("device_id", "c.component", "c.value")
            .where(F.col("value").isNotNull()))


STAT_COLUMNS = ["n", "min", "mean", "p50", "p95", "p99", "max", "std"]


def _statistics(values: DataFrame, keys: list[str]) -> DataFrame:
    plain = values.groupBy(*keys).agg(F.count("value").alias("n"), F.min("value").alias("min"), F.avg("value").alias("mean"),
                                      F.max("value").alias("max"), F.stddev_samp("value").alias("std"))
    q = F.col("quantiles")
    return (join_groups(plain, exact_quantiles(values, keys, QUANTILES), keys)
            .withColumns({"p50": q[0], "p95": q[1], "p99": q[2]}).select(*keys, *STAT_COLUMNS))


def summary(metrics: DataFrame, per_device: bool = True) -> DataFrame:
    """Exact statistics per component; per device and component plus the fleet (device NULL)."""
    comps = components(metrics)
    fleet = _statistics(comps, ["component"])
    if not per_device:
        return fleet
    return _statistics(comps, ["device_id", "component"]).unionByName(fleet, allowMissingColumns=True)


def approx_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fleet quantiles per component with rank error at most ``1 / accuracy`` of n."""
    q = F.percentile_approx("value", QUANTILES, accuracy)
    return components(metrics).groupBy("component").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), q[0].alias("p50"),
        q[1].alias("p95"), q[2].alias("p99"), F.max("value").alias("max"))


def histogram(spark: SparkSession, metrics: DataFrame, bins: int = N_BINS) -> DataFrame:
    """End-to-end latency clipped at its P99 in ``bins`` equal bins, with P50 and P95 marks.

    The four bounds are one aggregate row; the binning is then a narrow expression and a
    ``groupBy(bin)`` over the values.
    """
    e2e = components(metrics).where(F.col("component") == "e2e")
    b = _statistics(e2e, ["component"]).withColumnRenamed("min", "lo").first()
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if b is None:
        return frame.select("bin", F.lit(None).cast("double").alias("bin_lo"),
                            F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("long")
                            .alias("n"), F.lit(None).cast("double").alias("p50"),
                            F.lit(None).cast("double").alias("p95"))
    lo, hi = float(b["lo"]), float(b["p99"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    clipped = F.least(F.col("value"), F.lit(float(b["p99"])))
    raw_idx = F.floor((clipped - lo) / width).cast("int")
    # Agree exactly with the printed edges lo + i * width, whatever the rounding of the division.
    idx = (F.when(clipped < F.lit(lo) + raw_idx * width, raw_idx - 1)
           .when(clipped >= F.lit(lo) + (raw_idx + 1) * width, raw_idx + 1)
           .otherwise(raw_idx))
    idx = F.greatest(F.least(idx, F.lit(bins - 1)), F.lit(0))
    counts = e2e.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).alias("bin_lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.lit(float(b["p50"])).alias("p50"), F.lit(float(b["p95"])).alias("p95"))
            .orderBy("bin"))
