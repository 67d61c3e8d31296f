"""Delivery health: the event feed, counts per kind, fleet and per-device KPIs, ingest rates,
processed-bucket summaries and storage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.timeutil import seconds_between


def event_feed(events: DataFrame, rejected: DataFrame, ordered: bool = True) -> DataFrame:
    """Quality events and rejections together, tagged by measurement; repeats kept."""
    q = events.select(F.lit("quality_event").alias("measurement"), "device_id", "kind", "ts",
                      "count", "seq", "lost", "detail")
    r = rejected.select(F.lit("rejected").alias("measurement"), "device_id", "kind", "ts", "count",
                        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("lost"),
                        F.lit(None).cast("string").alias("detail"))
    feed = q.unionByName(r)
    return feed.orderBy("ts") if ordered else feed


def quality_by_kind(feed: DataFrame, device: str | None = None) -> DataFrame:
    """Rows and lost packets per kind, most frequent first; optionally one device plus 'unknown'."""
    if device is not None:
        feed = feed.where(F.col("device_id").isin(device, "unknown"))
    return (feed.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("lost"), F.lit(0)).cast("long").alias("lost"))
            .orderBy(F.col("rows").desc()))


def _loss_pct(stored, lost):
    return 100.0 * lost / F.greatest(stored + lost, F.lit(1))


def delivery_parts(raw: DataFrame, events: DataFrame, rejected: DataFrame) -> DataFrame:
    """Narrow per-row contributions of the three tables, ready for one aggregation."""
    z = F.lit(0).cast("long")
    a = raw.select("device_id", F.lit(1).cast("long").alias("stored"), z.alias("lost"),
                   z.alias("duplicates"), z.alias("rejected"), "ts")
    b = events.select("device_id", z.alias("stored"),
                      F.coalesce(F.col("lost"), z).cast("long").alias("lost"),
                      (F.col("kind") == "duplicate").cast("long").alias("duplicates"),
                      z.alias("rejected"), F.lit(None).cast("timestamp").alias("ts"))
    c = rejected.select("device_id", z.alias("stored"), z.alias("lost"), z.alias("duplicates"),
                        F.lit(1).cast("long").alias("rejected"),
                        F.lit(None).cast("timestamp").alias("ts"))
    return a.unionByName(b).unionByName(c)


def delivery_kpis(raw: DataFrame, events: DataFrame, rejected: DataFrame) -> DataFrame:
    """Fleet totals in one row: stored, lost, duplicates, rejected and the loss percentage."""
    t = delivery_parts(raw, events, rejected).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("stored", "lost", "duplicates", "rejected")])
    return t.withColumn("loss_pct", _loss_pct(F.col("stored"), F.col("lost")).cast("double"))


def _rates(n, span_s, retention_days: int, fields_per_point: int):
    rate = n / F.greatest(span_s, F.lit(1.0))
    per_day = rate * 86400
    per_ret = per_day * retention_days
    return rate, per_day, per_ret, per_ret * fields_per_point


def ingest_rate(raw: DataFrame, retention_days: int, fields_per_point: int = 10) -> DataFrame:
    """Per device with at least two rows: rows per second, projected to a day and to retention."""
    g = raw.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"),
                                     F.max("ts").alias("t1")).where(F.col("n") >= 2)
    span = seconds_between(F.col("t1"), F.col("t0"))
    rate, per_day, per_ret, fv = _rates(F.col("n"), span, retention_days, fields_per_point)
    return g.select("device_id", F.col("n").cast("long"), span.alias("span_s"),
                    rate.alias("rate_per_s"), per_day.alias("per_day"),
                    per_ret.alias("per_retention"), fv.alias("field_values"))


def quality_overview(raw: DataFrame, events: DataFrame, rejected: DataFrame,
                     retention_days: int, fields_per_point: int = 10) -> DataFrame:
    """Per device: delivery counts, loss percentage, ingest rate and storage projection."""
    g = delivery_parts(raw, events, rejected).groupBy("device_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("stored", "lost", "duplicates", "rejected")],
        F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    span = seconds_between(F.col("t1"), F.col("t0"))
    rate, per_day, per_ret, fv = _rates(F.col("stored"), span, retention_days, fields_per_point)
    ok = F.col("stored") >= 2
    return g.select("device_id", "stored", "lost", "duplicates", "rejected",
                    _loss_pct(F.col("stored"), F.col("lost")).cast("double").alias("loss_pct"),
                    F.when(ok, rate).alias("rate_per_s"), F.when(ok, per_day).alias("per_day"),
                    F.when(ok, per_ret).alias("per_retention"),
                    F.when(ok, fv).alias("field_values"))


def processed_summary(processed: DataFrame) -> DataFrame:
    """Buckets, raw samples and removed outliers per device, rule and method."""
    return processed.groupBy("device_id", "rule", "outlier_method").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("n_samples").cast("long").alias("raw_samples"),
        F.sum("n_outliers").cast("long").alias("outliers_removed"))


def field_value_count(df: DataFrame) -> F.Column:
    """Number of non-NULL values in a row's field columns (all but tags, ts and arrival)."""
    skip = set(catalog.TAG_COLUMNS) | {"ts", "arrival", "date"}
    cols = [c for c in df.columns if c not in skip]
    if not cols:
        return F.lit(0)
    return sum(F.col(c).isNotNull().cast("long") for c in cols)


def table_stats(name: str, df: DataFrame) -> DataFrame:
    """Points, non-NULL field values and bytes on disk of one stored table (one row)."""
    counts = df.select(field_value_count(df).alias("fv")).agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("fv"), F.lit(0)).alias("field_values"))
    files = (df.select("_metadata.file_path", "_metadata.file_size").distinct()
             .agg(F.coalesce(F.sum("file_size"), F.lit(0)).alias("bytes")))
    return (counts.withColumn("measurement", F.lit(name))
            .join(files.withColumn("measurement", F.lit(name)), "measurement"))


def storage_stats(tables: dict[str, DataFrame], retention: DataFrame) -> DataFrame:
    """Per bucket and measurement: points, non-NULL field values, retention and megabytes."""
    parts = None
    for name, df in tables.items():
        s = table_stats(name, df)
        parts = s if parts is None else parts.unionByName(s)
    return (retention.join(parts, "measurement", "left")
            .select("bucket", "measurement",
                    F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                    F.coalesce("field_values", F.lit(0)).cast("long").alias("field_values"),
                    F.col("retention_days").cast("long"),
                    (F.coalesce("bytes", F.lit(0)) / 1e6).cast("double").alias("megabytes")))
