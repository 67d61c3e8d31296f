"""Preprocessing into a store: buckets merged by key, for one or several bucket lengths and methods, and exports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog, session
from fleetlens.plans import preprocess as prep
from fleetlens.sources import maintenance


def stored_buckets(buckets: DataFrame, p: prep.Params) -> DataFrame:
    """Buckets in the layout of ``sensor_processed``, to the second."""
    return buckets.select("device_id", F.lit(p.rule).alias("rule"), F.lit(p.outlier_method).alias("outlier_method"),
                          F.date_trunc("second", "ts").alias("ts"), *catalog.PROCESSED_VALUE_COLUMNS)


def merge(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Merge rows into the store's ``sensor_processed``: values that are not NULL replace those of their key.

    Returns ``rows``, computed.
    """
    return maintenance.upsert(spark, root, "sensor_processed", rows, catalog.PROCESSED_KEYS, catalog.PROCESSED_VALUE_COLUMNS)


def export(raw: DataFrame, processed: DataFrame, report: DataFrame, out: str) -> None:
    """CSV files of each device's readings and buckets, and the report as JSON, in new folders of ``out``.

    A device has a file for each day, so no task writes all its rows.
    """
    for name, rows, order in [("raw", raw, ["ts", "arrival"]), ("processed", processed, ["ts"])]:
        (rows.repartition("device_id", F.to_date("ts")).sortWithinPartitions("device_id", *order)
         .write.partitionBy("device_id").option("header", "true").csv(f"{out}/{name}"))
    report.write.json(f"{out}/report")


def run(spark: SparkSession, raw: DataFrame, rules: dict[str, dict], root: str, exports: str,
        p: prep.Params = prep.Params()) -> None:
    """Preprocess ``raw`` once, merge the buckets into the store at ``root`` and export rows and report."""
    session.checkpoint_root(spark)
    masked = prep.masked(raw, rules, p).checkpoint()
    filled = prep.filled_buckets(masked, p, prep.bucket_partitions(raw)).checkpoint()
    buckets = merge(spark, root, stored_buckets(prep.finish(filled, p), p))
    export(raw, buckets.select(*prep.OUTPUT_COLUMNS), prep.report(raw, rules, p, masked, filled), exports)


def backfill(spark: SparkSession, raw: DataFrame, rules: dict[str, dict], root: str, bucket_lengths: list[str],
             methods: list[str]) -> DataFrame:
    """Preprocess ``raw`` for each bucket length and outlier method, and merge all buckets into the store.

    Returns the buckets. Outliers are found once for each method.
    """
    session.checkpoint_root(spark)
    found, partitions = None, prep.bucket_partitions(raw)
    for method in methods:
        p = prep.Params(outlier_method=method)
        masked = prep.masked(raw, rules, p).checkpoint()
        for length in bucket_lengths:
            p = replace(p, rule=length)
            rows = stored_buckets(prep.finish(prep.filled_buckets(masked, p, partitions), p), p)
            found = rows if found is None else found.unionByName(rows)
    return merge(spark, root, found)
