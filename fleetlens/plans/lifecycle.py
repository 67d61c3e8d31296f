"""The life of a store in three runs that share nothing but its folder: fill, preprocess, expire.

Each run may be a process of its own, on its own schedule. Repeating a run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators.delivery import field_value_count
from fleetlens.plans import ingest, ingest_writer, preprocess_writer
from fleetlens.plans import preprocess as prep
from fleetlens.sources import maintenance


def fill(spark: SparkSession, root: str, envelopes: DataFrame, rules: dict[str, dict]) -> None:
    """Ingest raw messages into the store's readings, events, rejections and metrics."""
    ingest_writer.merge_outputs(spark, ingest.build(envelopes, rules), root)


def preprocess(spark: SparkSession, root: str, rules: dict[str, dict], p: prep.Params = prep.Params()) -> None:
    """Preprocess the readings that the store holds into its processed buckets."""
    buckets = prep.preprocess(maintenance.read(spark, root, "sensor_raw"), rules, p)
    preprocess_writer.merge(spark, root, preprocess_writer.stored_buckets(buckets, p))


def expire(spark: SparkSession, root: str, retention_days: dict[str, int], as_of: dt.datetime) -> None:
    """Remove from each table what is older than its retention."""
    for name, days in retention_days.items():
        maintenance.expire(spark, root, name, as_of - dt.timedelta(days=days))


def contents(spark: SparkSession, root: str) -> DataFrame:
    """``measurement``, ``points``, ``field_values``, ``first_ts`` and ``last_ts`` of each table as it is now."""
    found = None
    for name in catalog.MEASUREMENTS:
        rows = maintenance.read(spark, root, name)
        counts = rows.select("ts", field_value_count(rows).alias("n")).agg(
            F.count("ts").alias("points"), F.coalesce(F.sum("n"), F.lit(0)).alias("field_values"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        counts = counts.select(F.lit(name).alias("measurement"), "*")
        found = counts if found is None else found.unionByName(counts)
    return found
