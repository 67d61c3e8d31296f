"""Periodic reprocessing: every trigger, rerun preprocess over the recent look-back of the devices
that sent readings and overwrite their processed buckets, so late rows are picked up.

Each micro-batch of streamed readings is first kept in a raw store (its own folder per batch id,
partitioned by date). The batch's clock is its newest reading (or the processing time on a live
clock); a device's rewrite range starts at ``clock - lookback`` or at its oldest reading in the
batch, whichever is earlier, aligned down to a bucket boundary.
Preprocess reads ``history`` more of the stored readings before that start, so rolling windows and
gap filling see their context, but only buckets inside the range are written. Scaling is fitted per
run over what it reads, as every rerun does. The processed buckets of the touched devices in the
range are replaced (old ones removed, new ones written) through date-partition overwrite, so a
retried batch produces the same table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators.resample import rule_seconds
from fleetlens.plans import preprocess as prep
from fleetlens.sources import maintenance, store
from fleetlens.streaming import sources

RAW_TABLE = "raw_batches"
PROCESSED_TABLE = "sensor_processed"


def create_processed_store(spark: SparkSession, out_root: str) -> None:
    """An empty processed table, whose dates reprocessing replaces."""
    empty = spark.createDataFrame([], processed_schema(spark))
    maintenance.create_store(spark, out_root, {PROCESSED_TABLE: empty})


def processed_schema(spark: SparkSession):
    from pyspark.sql import types as T
    types = {"device_id": T.StringType(), "rule": T.StringType(),
             "outlier_method": T.StringType(), "ts": T.TimestampType(),
             "n_samples": T.LongType(), "n_outliers": T.LongType()}
    return T.StructType([T.StructField(c, types.get(c, T.BooleanType() if c.endswith("_imputed")
                                                   else T.DoubleType()))
                         for c in catalog.PROCESSED_COLUMNS])


def _align(t, rule_s: int):
    """``t`` aligned down to the bucket grid counted from its day's 00:00 UTC."""
    day = F.date_trunc("day", t)
    offset = F.unix_seconds(t) - F.unix_seconds(day)
    return F.timestamp_seconds(F.unix_seconds(day) + F.floor(offset / rule_s) * rule_s)


def reprocess_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str,
                    rules: dict[str, dict], lookback: dt.timedelta, history: dt.timedelta,
                    p: prep.Params = prep.Params(), live_clock: bool = False) -> None:
    """Keep the batch's readings, then rerun preprocess over the look-back of its devices.

    A device's rewrite range starts at the earlier of ``clock - lookback`` and its oldest reading
    in the batch (both aligned to the bucket grid), so a late or large batch is covered whole.
    """
    raw_path = os.path.join(out_root, RAW_TABLE)
    store.with_date(batch).write.mode("overwrite").partitionBy(store.DATE_COLUMN).parquet(
        sources.batch_path(out_root, RAW_TABLE, batch_id))
    kept_batch = spark.read.parquet(sources.batch_path(out_root, RAW_TABLE, batch_id))
    first = kept_batch.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if first["hi"] is None:
        return
    if live_clock:
        clock = dt.datetime.now(dt.timezone.utc)
    else:
        clock = first["hi"].replace(tzinfo=dt.timezone.utc) if first["hi"].tzinfo is None \
            else first["hi"]
    rule_s = rule_seconds(p.rule)
    recent = F.lit(clock - lookback).cast("timestamp")
    starts = (kept_batch.groupBy("device_id").agg(F.min("ts").alias("_lo"))
              .select("device_id", _align(F.least(F.col("_lo"), recent), rule_s).alias("_start")))
    lo = first["lo"].replace(tzinfo=dt.timezone.utc) if first["lo"].tzinfo is None else first["lo"]
    earliest = min(lo, clock - lookback) - history - dt.timedelta(seconds=rule_s)
    hist_s = int(history.total_seconds())
    stored = (spark.read.parquet(raw_path)
              .where(F.col(store.DATE_COLUMN) >= F.lit(earliest.date()))
              .drop(store.DATE_COLUMN, "batch_id")
              .join(starts, "device_id")
              .where(F.unix_seconds("ts") >= F.unix_seconds("_start") - hist_s)
              .drop("_start"))
    new = (prep.preprocess(stored, rules, p).join(starts, "device_id")
           .where(F.col("ts") >= F.col("_start"))
           .select("device_id", F.lit(p.rule).alias("rule"),
                   F.lit(p.outlier_method).alias("outlier_method"),
                   F.date_trunc("second", "ts").alias("ts"), *catalog.PROCESSED_VALUE_COLUMNS))
    first_date = F.lit((min(lo, clock - lookback) - dt.timedelta(seconds=rule_s)).date())
    old_dates = (maintenance.read(spark, out_root, PROCESSED_TABLE)
                 .where(F.to_date("ts") >= first_date))
    replaced = ((F.col("_start").isNotNull()) & (F.col("ts") >= F.col("_start"))
                & (F.col("rule") == p.rule) & (F.col("outlier_method") == p.outlier_method))
    kept = (old_dates.join(starts, "device_id", "left").where(~F.coalesce(replaced, F.lit(False)))
            .select(*catalog.PROCESSED_COLUMNS))
    merged = kept.unionByName(new.select(*catalog.PROCESSED_COLUMNS)).checkpoint()
    dates = sorted({r[0] for r in merged.select(F.to_date("ts")).distinct().collect()}
                   | {r[0] for r in old_dates.select(F.to_date("ts")).distinct().collect()})
    maintenance.replace_dates(spark, out_root, PROCESSED_TABLE, merged, dates)


def start(spark: SparkSession, raw: DataFrame, rules: dict[str, dict], out_root: str,
          checkpoint: str, lookback: dt.timedelta = dt.timedelta(hours=1),
          history: dt.timedelta = dt.timedelta(minutes=10), every_s: int = 60,
          trigger: dict | None = None, live_clock: bool = False, p: prep.Params = prep.Params()):
    """Start reprocessing over a streaming DataFrame of readings; returns the query."""
    if not maintenance.exists(spark, out_root, PROCESSED_TABLE):
        create_processed_store(spark, out_root)
    trigger = trigger or {"processingTime": f"{every_s} seconds"}

    def write(batch: DataFrame, batch_id: int) -> None:
        reprocess_batch(spark, batch, batch_id, out_root, rules, lookback, history, p, live_clock)

    return (raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def processed(spark: SparkSession, out_root: str) -> DataFrame:
    """The processed table as the reruns left it."""
    return maintenance.read(spark, out_root, PROCESSED_TABLE).select(
        *catalog.PROCESSED_COLUMNS)
