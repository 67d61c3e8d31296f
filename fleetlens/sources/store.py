"""Writing and reading measurements of a telemetry store: Parquet partitioned by event date.

Writes go through Spark's dynamic partition overwrite, so a write replaces exactly the dates it
carries and leaves every other date untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "date"


def measurement_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def with_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds the partition column: the UTC date of ``ts``."""
    return df.withColumn(DATE_COLUMN, F.to_date(F.col(ts)))


def write_measurement(df: DataFrame, root: str, name: str, mode: str = "append") -> str:
    """Write rows of a measurement, partitioned by date. ``mode`` is append or overwrite."""
    path = measurement_path(root, name)
    (with_date(df).write.mode(mode).partitionBy(DATE_COLUMN)
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    return path


def read_measurement(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a measurement written by :func:`write_measurement`, without the partition column."""
    df = spark.read.parquet(measurement_path(root, name))
    return df.drop(DATE_COLUMN)


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> str:
    """Append rows as JSON lines (NULL values are left out of each line)."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)
    return path
