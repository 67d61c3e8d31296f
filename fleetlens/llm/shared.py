"""Intermediate tables in the shared folder, and bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import session


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table written to a new shared folder and read back, which cuts its lineage."""
    path = session.new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_sample(df: DataFrame, column: str, most: int) -> DataFrame:
    """Rows with the ``most`` smallest hashes of ``column``, one for each distinct value.

    The choice depends neither on the table's order nor on how often a value is repeated.
    """
    hashed = df.withColumn("sample_hash", F.xxhash64(column))
    lowest = hashed.select("sample_hash").distinct().orderBy("sample_hash").limit(most)
    last = lowest.agg(F.max("sample_hash")).first()[0]
    return (hashed.where(F.col("sample_hash") <= F.lit(last).cast("long")).dropDuplicates(["sample_hash"])
            .drop("sample_hash"))
