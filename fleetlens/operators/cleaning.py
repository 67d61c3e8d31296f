"""Cleaning raw readings: one row per device and timestamp, and physically valid values only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators import spans


def dedupe_timestamps(raw: DataFrame) -> DataFrame:
    """Keep, per device and timestamp, the row received first (lowest ``arrival``).

    Exact repeated rows share ``arrival`` and count once. Expressed as a ``lag`` in time order within
    spans, so that it shares the exchange and sort with the following series steps.
    """
    w = Window.partitionBy(*spans.KEYS).orderBy("ts", "arrival")
    kept = (spans.with_span(raw).withColumn("_prev_ts", F.lag("ts").over(w))
            .where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts"))))
    return kept.select(*raw.columns)


def clean_ranges(df: DataFrame, rules: dict[str, dict],
                 fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """NULL out values outside each field's valid range (both ends valid) and NaN.

    Adds ``<f>_out_of_range``: true iff a number was set to NULL for being out of range.
    """
    cols = {}
    for f in fields:
        x = F.col(f)
        lo, hi = float(rules[f]["lo"]), float(rules[f]["hi"])
        number = x.isNotNull() & ~F.isnan(x)
        inside = (x >= lo) & (x <= hi)
        cols[f] = F.when(number & inside, x)
        cols[f"{f}_out_of_range"] = number & ~inside
    return df.withColumns(cols)
