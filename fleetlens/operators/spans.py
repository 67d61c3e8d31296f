"""Long series in spans of time, so that a device with much of the data is spread over many tasks.

A window over a whole device would put all its readings into one task. Steps that look only at rows
nearby work within spans of six hours instead. Rows close to a border need the neighbouring spans
too; they get their results from a second window over just the rows around borders, whose number
depends on the time covered, not on how many readings came in. What must be known of a whole device
is aggregated and joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import session

SPAN_S = 6 * 3600
KEYS = ["device_id", "span"]


def with_span(df: DataFrame) -> DataFrame:
    """``df`` with ``span``, the number of the six hours that ``ts`` lies in."""
    if "span" in df.columns:
        return df
    return df.withColumn("span", F.floor(F.unix_micros("ts") / (SPAN_S * 1_000_000)))


def over_neighbours(df: DataFrame, reach: int, step: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """Apply ``step`` to each device's rows in time order, split over spans.

    ``step(rows, keys)`` adds columns from windows partitioned by ``keys`` that look at most ``reach``
    rows back and ahead. The result is that of windows over whole devices.
    """
    span = Window.partitionBy(*KEYS)
    ranked = (with_span(df).withColumn("_before", F.row_number().over(span.orderBy("ts", "arrival")) - 1)
              .withColumn("_after", F.count(F.lit(1)).over(span) - F.col("_before") - 1))
    nearest = F.least("_before", "_after")
    inside = step(ranked, KEYS).where(nearest >= reach)
    # The rows that the outermost ``reach`` rows of a span look at are among the outermost two times as many.
    borders = step(ranked.where(nearest < 2 * reach), ["device_id"]).where(nearest < reach)
    return inside.unionByName(borders).drop("_before", "_after")


def join_device_totals(df: DataFrame, source: DataFrame, totals: list[Column], where: str = "true") -> DataFrame:
    """Join ``df`` with ``totals`` of its device, aggregated over ``source``; keeps devices that meet ``where``.

    The totals, a row for each device, are written first. So Spark knows their size when it chooses
    between sending them to all tasks and a join that splits large devices.
    """
    path = session.new_work_dir(df.sparkSession, "device-totals")
    found = source.groupBy("device_id").agg(*totals).where(where)
    found.write.parquet(path)
    return df.join(df.sparkSession.read.schema(found.schema).parquet(path), "device_id")
