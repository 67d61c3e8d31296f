"""Time lookups between raw readings and processed buckets, written as union plus running
windows (never an inequality join, which would pair every reading with every bucket)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators import spans


def nearest_processed(raw: DataFrame, processed: DataFrame, rule: str = "30s",
                      method: str = "iqr", tolerance_s: float = 300.0,
                      fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Match each raw reading to its device's nearest processed bucket within the tolerance.

    At equal distance the later bucket wins. One row per raw reading and field, with the raw
    value, the bucket time and the bucket's value of that field (both NULL without a match).
    """
    buckets = (processed.where((F.col("rule") == rule) & (F.col("outlier_method") == method))
               .select("device_id", "ts", F.struct("ts", *fields).alias("_b"),
                       F.lit(0).alias("_side"), F.lit(None).cast("long").alias("arrival"),
                       *[F.lit(None).cast("double").alias(f"_raw_{f}") for f in fields]))
    readings = raw.select("device_id", "ts", F.lit(None).alias("_b").cast(buckets.schema["_b"].dataType),
                          F.lit(1).alias("_side"), "arrival",
                          *[F.col(f).alias(f"_raw_{f}") for f in fields])
    # Readings and buckets meet in spans; a bucket is also put where only its tolerance reaches.
    span = lambda shift: F.floor((F.unix_micros("ts") / 1e6 + shift) / spans.SPAN_S)
    near = F.sequence(span(-float(tolerance_s)), span(float(tolerance_s)))
    both = buckets.withColumn("span", F.explode(near)).unionByName(readings.withColumn("span", span(0.0)))
    # Buckets sort before readings at the same time, so both directions see an exact match.
    up = (Window.partitionBy(*spans.KEYS).orderBy(F.col("ts").asc(), F.col("_side").asc())
          .rowsBetween(Window.unboundedPreceding, 0))
    down = (Window.partitionBy(*spans.KEYS).orderBy(F.col("ts").desc(), F.col("_side").asc())
            .rowsBetween(Window.unboundedPreceding, 0))
    prev = F.last("_b", ignorenulls=True).over(up)
    nxt = F.last("_b", ignorenulls=True).over(down)
    m = both.withColumn("_prev", prev).withColumn("_next", nxt).where(F.col("_side") == 1)
    dp = (F.unix_micros("ts") - F.unix_micros("_prev.ts")) / 1e6
    dn = (F.unix_micros("_next.ts") - F.unix_micros("ts")) / 1e6
    tol = float(tolerance_s)
    use_next = F.col("_next").isNotNull() & (dn <= tol) & (F.col("_prev").isNull() | (dp > tol)
                                                        | (dn <= dp))
    use_prev = ~use_next & F.col("_prev").isNotNull() & (dp <= tol)
    m = m.withColumn("_m", F.when(use_next, F.col("_next")).when(use_prev, F.col("_prev")))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_raw_{f}").alias("raw_value"),
                 F.col(f"_m.{f}").alias("matched_value")) for f in fields]))
    return m.select("arrival", "device_id", "ts", F.col("_m.ts").alias("bucket_ts"),
                    stacked.alias("r")).select(
        "arrival", "device_id", "r.field", "ts", "r.raw_value", "bucket_ts", "r.matched_value")


def processed_spread(processed: DataFrame, rule: str = "30s", method: str = "iqr",
                     fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Per device and field, the sample deviation of processed values, or 1 when 0 or undefined."""
    p = processed.where((F.col("rule") == rule) & (F.col("outlier_method") == method))
    g = p.groupBy("device_id").agg(*[F.stddev_samp(f).alias(f) for f in fields])
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("s"))
                                  for f in fields]))
    s = F.col("r.s")
    return g.select("device_id", stacked.alias("r")).select(
        "device_id", "r.field",
        F.when(s.isNull() | F.isnan(s) | (s == 0), F.lit(1.0)).otherwise(s).alias("s"))


def _far() -> Column:
    """Whether a matched reading lies beyond ``3 * s + 1`` of its bucket's value; null where a value is missing."""
    return F.abs(F.col("raw_value") - F.col("matched_value")) > 3 * F.coalesce("s", F.lit(1.0)) + 1


def overlay(raw: DataFrame, processed: DataFrame, rule: str = "30s", method: str = "iqr",
            fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Points that lay readings over their processed series: ``device_id``, ``field``, ``series``, ``ts``, ``value``.

    The series of readings are ``raw`` and, for those far from their nearest bucket, also ``outlier``; the
    buckets give ``processed``, ``rollmean``, ``delta`` and ``minmax``. Devices without buckets are left out,
    and NULL values give no point.
    """
    p = processed.where((F.col("rule") == rule) & (F.col("outlier_method") == method))
    raw = raw.join(p.select("device_id").distinct(), "device_id", "left_semi")
    near = nearest_processed(raw, p, rule, method, fields=fields).join(
        processed_spread(p, rule, method, fields), ["device_id", "field"], "left")
    kinds = F.when(_far(), F.array(F.lit("raw"), F.lit("outlier"))).otherwise(F.array(F.lit("raw")))
    readings = near.select("device_id", "field", F.explode(kinds).alias("series"), "ts", F.col("raw_value").alias("value"))
    series = {"processed": "", "rollmean": "_rollmean", "delta": "_delta", "minmax": "_minmax"}
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(name).alias("series"), "ts", F.col(f + suffix).alias("value"))
                       for f in fields for name, suffix in series.items()])
    return readings.unionByName(p.select("device_id", F.inline(values))).where("value IS NOT NULL")


def residual_markers(nearest: DataFrame, spread: DataFrame) -> DataFrame:
    """Readings farther than ``3 * s + 1`` from the value of their nearest bucket."""
    far = F.abs(F.col("raw_value") - F.col("matched_value")) > 3 * F.col("s") + 1
    return (nearest.where(F.col("raw_value").isNotNull() & F.col("matched_value").isNotNull())
            .join(spread, ["device_id", "field"], "left")
            .withColumn("s", F.coalesce("s", F.lit(1.0)))
            .where(far))


def processed_overview(raw: DataFrame, processed: DataFrame, rule: str = "30s",
                       method: str = "iqr", fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Per device and field: bucket counts and sums, residual markers and matched readings."""
    p = processed.where((F.col("rule") == rule) & (F.col("outlier_method") == method))
    sums = p.groupBy("device_id").agg(F.count(F.lit(1)).alias("buckets"),
                                      F.sum("n_samples").cast("long").alias("raw_samples"),
                                      F.sum("n_outliers").cast("long").alias("outliers_removed"))
    near = nearest_processed(raw, processed, rule, method, fields=fields)
    spread = processed_spread(processed, rule, method, fields)
    marked = (near.join(spread, ["device_id", "field"], "left")
              .withColumn("s", F.coalesce("s", F.lit(1.0))))
    far = (F.col("raw_value").isNotNull() & F.col("matched_value").isNotNull()
           & (F.abs(F.col("raw_value") - F.col("matched_value")) > 3 * F.col("s") + 1))
    counts = marked.groupBy("device_id", "field").agg(
        F.count_if(far).alias("markers"),
        F.count_if(F.col("raw_value").isNotNull() & F.col("bucket_ts").isNotNull()).alias("matched"))
    grid = sums.select("*", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    return (grid.join(counts, ["device_id", "field"], "left")
            .select("device_id", "field", F.col("buckets").cast("long"), "raw_samples",
                    "outliers_removed", F.coalesce("markers", F.lit(0)).cast("long").alias("markers"),
                    F.coalesce("matched", F.lit(0)).cast("long").alias("matched")))
