"""Preprocess: clean, de-spike, resample, gap-fill, featurise and scale each device's readings.

The steps run for the whole fleet at once. Steps on readings work on spans of a few hours, so a device
that sends much of the data is spread over many tasks; steps on buckets, of which a device has one for
each interval, are windows over the device. Only the empty buckets that gap filling can reach are materialised; the counts
of all buckets and empty buckets follow from the bucket numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators import cleaning, features, gaps, outliers, resample, spans

FIELDS = catalog.SENSOR_FIELDS
PARTITION_ROWS = 100_000  # readings whose buckets a task holds


@dataclass(frozen=True)
class Params:
    rule: str = "30s"
    outlier_method: str = "iqr"
    outlier_window: int = 15
    fill_limit: int = 3
    feature_window: int = 5
    min_rows: int = 3


def eligible(raw: DataFrame, min_rows: int = 3) -> DataFrame:
    """Rows of devices with at least ``min_rows`` rows (counted before deduplication).

    Adds ``rows_in``, the device's row count.
    """
    return spans.join_device_totals(raw, raw, [F.count(F.lit(1)).alias("rows_in")], f"rows_in >= {min_rows}")


def series(raw: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """The cleaned series: deduplicated timestamps, out-of-range values set to NULL."""
    cols = ["device_id", "ts", "arrival", *FIELDS]
    if "rows_in" in raw.columns:
        cols.append("rows_in")
    return cleaning.clean_ranges(cleaning.dedupe_timestamps(spans.with_span(raw.select(*cols))), rules)


def masked(raw: DataFrame, rules: dict[str, dict], p: Params = Params()) -> DataFrame:
    """The series with outliers flagged and set to NULL (bounds kept for the report)."""
    return outliers.mask_outliers(series(eligible(raw, p.min_rows), rules), rules,
                                  p.outlier_method, p.outlier_window, keep_bounds=True)


def bucket_partitions(raw: DataFrame) -> int:
    """How many partitions the buckets of ``raw`` need, so that a task's memory doesn't grow with the fleet.

    Adaptive execution joins partitions by their compressed size. Buckets compress well and grow many columns
    in the task that reads them, so it would give a task far too many. Counts ``raw``.
    """
    return max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // PARTITION_ROWS + 1)


def filled_buckets(masked_series: DataFrame, p: Params = Params(), partitions: int | None = None) -> DataFrame:
    """Bucket means with gap filling; includes only the empty buckets filling can reach.

    ``partitions`` is that of :func:`fleetlens.operators.resample.resample`.
    """
    buckets = resample.resample(masked_series, p.rule, FIELDS, full_grid=False,
                                fill_reach=p.fill_limit + 1, partitions=partitions)
    return gaps.edge_fill(buckets, p.fill_limit, FIELDS)


def finish(filled: DataFrame, p: Params = Params(), keep_params: bool = False) -> DataFrame:
    """Drop incomplete buckets, then add features and scaling."""
    kept = gaps.drop_incomplete(filled, FIELDS)
    out = features.rolling_stats(kept, p.feature_window, FIELDS)
    out = features.delta(out, FIELDS)
    out = features.dew_point(out)
    out = features.scale(out, FIELDS, keep_params=keep_params)
    return out.withColumns({f"{f}_imputed": F.when(F.col(f"{f}_present"), F.col(f"{f}_imputed"))
                            for f in FIELDS})


OUTPUT_COLUMNS = ["device_id", "ts"] + [f + s for f in FIELDS for s in catalog.PROCESSED_SUFFIXES] + [
    "dew_point", "n_samples", "n_outliers"]


def preprocess(raw: DataFrame, rules: dict[str, dict], p: Params = Params()) -> DataFrame:
    """Processed buckets for every device with enough rows; one row per kept bucket."""
    return finish(filled_buckets(masked(raw, rules, p), p), p).select(*OUTPUT_COLUMNS)


def report(raw: DataFrame, rules: dict[str, dict], p: Params = Params(),
           masked_series: DataFrame | None = None, filled: DataFrame | None = None) -> DataFrame:
    """What each stage removed, flagged and filled, per device and sensor, with the scaler."""
    m = masked_series if masked_series is not None else masked(raw, rules, p)
    fb = filled if filled is not None else filled_buckets(m, p)
    raw_stats = m.groupBy("device_id").agg(
        F.first("rows_in").alias("rows_in"), F.count(F.lit(1)).alias("rows_dedup"),
        *[F.count_if(F.col(f"{f}_out_of_range")).alias(f"{f}__out_of_range") for f in FIELDS],
        *[F.count_if(F.col(f).isNull() & ~F.col(f"{f}_is_outlier")).alias(f"{f}__missing_before")
          for f in FIELDS],
        *[F.count_if(F.col(f"{f}_is_outlier")).alias(f"{f}__outliers") for f in FIELDS],
        *[F.bround(F.min(f"{f}_lo"), 3).alias(f"{f}__bound_lo") for f in FIELDS],
        *[F.bround(F.max(f"{f}_hi"), 3).alias(f"{f}__bound_hi") for f in FIELDS])
    kept = finish(fb.withColumn("_all", F.lit(True)), p, keep_params=True)
    kept_stats = kept.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows_out"),
        *[F.first(f"{f}_{s}").alias(f"{f}__{s}") for f in FIELDS
          for s in ("min", "max", "mean", "std")])
    bucket_stats = fb.groupBy("device_id").agg(
        (F.max("k") - F.min("k") + 1).alias("windows"),
        F.count_if(~F.col("empty")).alias("occupied"),
        *[F.count_if(F.col(f"{f}_imputed")).alias(f"{f}__imputed") for f in FIELDS])
    joined = (raw_stats.join(bucket_stats, "device_id", "left")
              .join(kept_stats, "device_id", "left"))
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 *[F.col(f"{f}__{s}").alias(s) for s in
                   ("out_of_range", "missing_before", "outliers", "bound_lo", "bound_hi", "imputed",
                    "min", "max", "mean", "std")]) for f in FIELDS]))
    windows = F.coalesce(F.col("windows"), F.lit(0))
    rows_out = F.coalesce(F.col("rows_out"), F.lit(0))
    return joined.select(
        "device_id",
        F.col("rows_in").cast("long").alias("rows_in"),
        (F.col("rows_in") - F.col("rows_dedup")).cast("long").alias("duplicates_removed"),
        windows.cast("long").alias("windows"),
        (windows - F.coalesce(F.col("occupied"), F.lit(0))).cast("long").alias("empty_windows"),
        (windows - rows_out).cast("long").alias("rows_dropped_after_impute"),
        rows_out.cast("long").alias("rows_out"),
        per_field.alias("s")).select(
        "device_id", "s.field", "rows_in", "duplicates_removed", "windows", "empty_windows",
        "rows_dropped_after_impute", "rows_out",
        F.col("s.out_of_range").cast("long").alias("out_of_range"),
        (F.col("s.missing_before") - F.lit(0)).cast("long").alias("missing_before"),
        F.col("s.outliers").cast("long").alias("outliers"),
        F.col("s.bound_lo").alias("bound_lo"), F.col("s.bound_hi").alias("bound_hi"),
        F.col("s.imputed").cast("long").alias("imputed"),
        F.col("s.min").alias("min"), F.col("s.max").alias("max"), F.col("s.mean").alias("mean"),
        F.col("s.std").alias("std"))
