"""CSV series: the first column is the time in ISO-8601 UTC, then one column per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import catalog

VALUE_COLUMNS = catalog.CHECKED_FIELDS


def write_series(df: DataFrame, path: str, values: list[str] = VALUE_COLUMNS,
                 order: tuple[str, ...] = ("ts", "arrival"), single_file: bool = False) -> str:
    """Write ``ts`` (ISO-8601 UTC with milliseconds) and the value columns with a header line.

    Rows are range-partitioned by the order columns and sorted, so the part files, read in name
    order, hold the rows in that order. NULL values are written as empty cells.
    """
    iso = F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    out = df.repartitionByRange(*order) if not single_file else df.coalesce(1)
    out = out.sortWithinPartitions(*order).select(iso.alias("ts"), *values)
    out.write.mode("overwrite").option("header", "true").option("nullValue", "").csv(path)
    return path


def read_series(spark: SparkSession, path: str, device_id: str = "csv",
                values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Read a CSV series; the file has no device column, so ``device_id`` is a parameter."""
    schema = T.StructType([T.StructField("ts", T.StringType())]
                          + [T.StructField(v, T.DoubleType()) for v in values])
    df = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return df.select(F.lit(device_id).alias("device_id"),
                     F.to_timestamp("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSX").alias("ts"), *values)
