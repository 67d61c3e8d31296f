"""Measurements of a store that any process can write, read, correct and expire.

A store is a folder that the caller names. Each of its tables keeps Parquet files by date, and a log
that tells which write holds each date and what columns the table has. A write puts the dates it changes
into a folder of its own and then adds them to the log in one file, so readers see all of a write or
nothing, and a write that failed leaves no trace in the table. Nothing is overwritten or removed:
:func:`superseded` lists the folders that the tables no longer use, for the owner of the storage to delete.
A table takes one writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import session
from fleetlens.sources import store

FIELD_VERSIONS = "field_versions"  # which write each value of a row comes from
_LOG_SCHEMA = "write long, date string, folder string, columns string"


def _log_path(root: str, name: str) -> str:
    return os.path.join(store.measurement_path(root, name), "log")


def _log(spark: SparkSession, root: str, name: str) -> dict[str | None, tuple[int, str | None, str]]:
    """For each date its latest write, the folder that holds it (null once emptied) and the columns.

    The date null stands for the table as a whole. There is an entry for each calendar day; a table that
    was never written has none.
    """
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(_log_path(root, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = log.groupBy("date").agg(F.max(F.struct("write", "folder", "columns")).alias("l")).select("date", "l.*")
    return {r["date"]: (r["write"], r["folder"], r["columns"]) for r in latest.collect()}


def _commit(spark: SparkSession, root: str, name: str, folders: dict[str, str | None], schema: T.StructType) -> None:
    """Make ``folders`` the place of their dates, and ``schema`` the table's columns, in one step."""
    write = max([w for w, _, _ in _log(spark, root, name).values()], default=0) + 1
    rows = [(write, None, None, schema.json())] + [(write, d, f, None) for d, f in folders.items()]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(root, name))


def create_store(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` to the store at ``root``; a table that is there already gets new contents."""
    for name, df in tables.items():
        old = [d for d in _log(spark, root, name) if d is not None]
        replace_dates(spark, root, name, df, old, store.with_date(df).schema)
    return root


def _schema(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The columns of a measurement, ``date`` included."""
    return T.StructType.fromJson(json.loads(_log(spark, root, name)[None][2]))


def merge_fieldwise(rows: DataFrame, keys: list[str], values: list[str], versions: dict[str, Column]
                    ) -> DataFrame:
    """One row per key; each value column takes the non-NULL value of the highest version.

    ``versions`` gives the version of each value. They are returned in ``field_versions``. Of values
    with equal versions the largest counts, so the result doesn't depend on the order of rows. Spark
    combines map-side before the shuffle, so repeated writes of a hot key never gather in one place.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(versions[c].alias("version"), F.col(c).alias("value"))))
              .alias(c) for c in values]
    merged = rows.groupBy(*keys).agg(*latest)
    return merged.select(*keys, *[F.col(c)["value"].alias(c) for c in values],
                         F.struct(*[F.col(c)["version"].alias(c) for c in values]).alias(FIELD_VERSIONS))


def replace_fieldwise(old: DataFrame | None, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key of both; values of ``new`` that are not NULL replace those of ``old``, if there are any."""
    if old is None:
        return new.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
    both = (old.select(*keys, *values, F.lit(False).alias("_new"))
            .unionByName(new.select(*keys, *values, F.lit(True).alias("_new"))))
    latest = lambda c: F.coalesce(F.max(F.when(F.col("_new"), F.col(c))), F.max(F.when(~F.col("_new"), F.col(c))))
    return both.groupBy(*keys).agg(*[latest(c).alias(c) for c in values])


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    log = _log(spark, root, name)
    schema = T.StructType.fromJson(json.loads(log.pop(None)[2]))
    path = store.measurement_path(root, name)
    places = [os.path.join(path, folder, f"{store.DATE_COLUMN}={date}") for date, (_, folder, _) in log.items() if folder]
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*places).select(*schema.names)


def exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the store has the measurement, be it empty."""
    return bool(_log(spark, root, name))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a measurement as it is now, also one without rows."""
    return _stored(spark, root, name).drop(store.DATE_COLUMN, FIELD_VERSIONS)


def superseded(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``path`` of each date folder that a later write replaced or emptied, safe to delete once no reader uses it."""
    log = spark.read.schema(_LOG_SCHEMA).json(_log_path(root, name)).where("date IS NOT NULL")
    last = log.groupBy("date").agg(F.max("write").alias("last"))
    place = F.concat_ws("/", F.lit(store.measurement_path(root, name)), "folder", F.concat(F.lit(f"{store.DATE_COLUMN}="), "date"))
    return log.join(last, "date").where("write < last AND folder IS NOT NULL").select(place.alias("path"))


def _dates(df: DataFrame) -> list[str]:
    """The distinct dates of stored rows (one value per calendar day, a small list)."""
    return [r[0] for r in df.select(F.col(store.DATE_COLUMN).cast("string")).distinct().collect()]


def _staged(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` with their date, written to a new folder for staged tables and read back."""
    path = session.new_work_dir(spark, f"staged-{name}")
    dated = store.with_date(rows)
    dated.write.parquet(path)
    return spark.read.schema(dated.schema).parquet(path)


def replace_dates(spark: SparkSession, root: str, name: str, rows: DataFrame, dates: list,
                  schema: T.StructType | None = None) -> None:
    """Let ``rows`` take the place of the given dates of a measurement, and of all dates they have rows of.

    Dates without rows are empty afterwards. ``schema`` is given when the table is new or gains columns.
    """
    if not dates and schema is None:
        return
    folder = f"write={uuid.uuid4().hex}"
    path = os.path.join(store.measurement_path(root, name), folder)
    dated = store.with_date(rows)
    dated.write.partitionBy(store.DATE_COLUMN).parquet(path)
    kept = _dates(spark.read.schema(dated.schema).parquet(path))
    _commit(spark, root, name, {str(d): None for d in dates} | {d: folder for d in kept}, schema or _schema(spark, root, name))


def upsert(spark: SparkSession, root: str, name: str, new: DataFrame, keys: list[str],
           values: list[str], order: str | None = None) -> DataFrame:
    """Merge ``new`` rows into a measurement field by field, rewriting only the touched dates.

    A measurement that the store lacks is made, with the columns of ``new``.

    With ``order`` (an integer column such as ``arrival``) each field keeps the value of the row with
    the greatest one, whenever that row was written, so writing rows again changes nothing; the column
    itself keeps the greatest. Without it, new values replace stored ones. Returns ``new`` as written to a
    folder for staged tables, so that callers need not compute it again.
    """
    new = _staged(spark, name, new.select(*keys, *values, *([order] if order else [])))
    if not exists(spark, root, name):
        _commit(spark, root, name, {}, new.schema)
    dates = _dates(new)
    schema = _schema(spark, root, name)
    old = _stored(spark, root, name).where(F.col(store.DATE_COLUMN).isin(dates))
    if not order and FIELD_VERSIONS not in schema.names:
        log = _log(spark, root, name)
        held = any(d in log and log[d][1] for d in dates)
        merged = replace_fieldwise(old if held else None, new, keys, values)
        replace_dates(spark, root, name, merged.select(*[c for c in schema.names if c != store.DATE_COLUMN]), dates)
        return new

    def versioned(df: DataFrame, version: Column) -> DataFrame:
        own = {c: version for c in values}
        if FIELD_VERSIONS in df.columns and order:
            own = {c: F.coalesce(F.col(FIELD_VERSIONS)[c], version) for c in values}
        return df.select(*keys, *values, version.alias("_row"), F.struct(*[own[c].alias(c) for c in values]).alias("_versions"))

    by_order = F.col(order).cast("long") if order else None
    both = (versioned(old, by_order if order else F.lit(0).cast("long"))
            .unionByName(versioned(new, by_order if order else F.lit(1).cast("long"))))
    if order:
        # The order column is a value like the others: its own version is itself.
        both = both.withColumn(order, F.col("_row").cast(schema[order].dataType))
        versions = {order: F.col("_row")} | {c: F.col("_versions")[c] for c in values}
        merged = merge_fieldwise(both, keys, [order, *values], versions)
        if FIELD_VERSIONS not in schema.names:
            schema = T.StructType([*schema.fields, merged.schema[FIELD_VERSIONS]])
    else:
        merged = merge_fieldwise(both, keys, values, {c: F.col("_versions")[c] for c in values})
    merged = merged.select(*[c for c in schema.names if c != store.DATE_COLUMN])
    replace_dates(spark, root, name, merged, dates, schema)
    return new


def expire(spark: SparkSession, root: str, name: str, cutoff) -> None:
    """Keep exactly the rows with ``ts >= cutoff``: older dates are emptied, the boundary rewritten."""
    cut = F.lit(cutoff).cast("timestamp")
    touched = _stored(spark, root, name).where(F.col(store.DATE_COLUMN) <= F.to_date(cut))
    replace_dates(spark, root, name, touched.where(F.col("ts") >= cut), _dates(touched))


def delete_range(spark: SparkSession, root: str, name: str, start, stop,
                 device: str | None = None) -> None:
    """Delete rows with ``start <= ts <= stop`` (of one device, if given); keep the schema."""
    s, e = F.lit(start).cast("timestamp"), F.lit(stop).cast("timestamp")
    hit = (F.col("ts") >= s) & (F.col("ts") <= e)
    if device is not None:
        hit = hit & F.col("device_id").eqNullSafe(device)
    touched = _stored(spark, root, name).where(F.col(store.DATE_COLUMN).between(F.to_date(s), F.to_date(e)))
    replace_dates(spark, root, name, touched.where(~hit), _dates(touched))
