"""Reading the stored Parquet tables of a telemetry store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet`` (file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(root, name))


def field_rules(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The field catalogue: from the store's ``field_rules`` table, else the built-in defaults."""
    if root is not None:
        return read_table(spark, root, "field_rules")
    return spark.createDataFrame(catalog.DEFAULT_FIELD_RULES, catalog.FIELD_RULES_SCHEMA)


def rules_by_field(spark: SparkSession, rules: DataFrame) -> dict[str, dict]:
    """The field catalogue as a small Python mapping (a row for each field that devices report)."""
    return {r["field"]: r.asDict() for r in rules.collect()}


def retention_days(spark: SparkSession, retention: DataFrame) -> dict[str, int]:
    """Retention per measurement from the ``bucket_retention`` table, a row for each measurement."""
    return {r["measurement"]: int(r["retention_days"])
            for r in retention.select("measurement", "retention_days").collect()}


def sensor_raw(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw readings with the declared column order and types."""
    df = read_table(spark, root, "sensor_raw")
    return df.select([F.col(f.name).cast(f.dataType) for f in catalog.SENSOR_RAW_SCHEMA.fields])
