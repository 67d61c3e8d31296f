"""The JSON-lines point log: one ``{bucket, measurement, tags, fields, time_ms}`` object per line.

Reading keeps a line only if it is one JSON object with a string ``measurement``, an integer
``time_ms`` and objects ``tags`` and ``fields``; anything else is skipped silently. Tags and
fields are flattened into typed columns. Writing leaves NULL fields out of each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions import jsonx

TAGS = ["device_id", "device_group", "ts_source", "kind", "rule", "outlier_method"]
INTEGER_FIELDS = ["seq", "count", "lost", "n_samples"]
DOUBLE_FIELDS = ["temperature", "humidity", "distance_cm", "light_lux", "rssi", "proc_latency_ms",
                 "write_ms", "proc_ms"]


def scan_lines(lines: DataFrame, line_col: str = "line", integer_fields=INTEGER_FIELDS,
               double_fields=DOUBLE_FIELDS, tags=TAGS, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Parse point-log lines into typed rows, dropping lines that are not well-formed points."""
    df = jsonx.with_parsed(lines.select(*keep, F.col(line_col).alias("_line")), "_line", "_v")
    vv = F.col("_v")
    kind = jsonx.json_kind(vv)
    ok = ((kind == "object")
          & (jsonx.json_kind(jsonx.key(vv, "measurement")) == "string")
          & (jsonx.json_kind(jsonx.key(vv, "time_ms")) == "integer")
          & (jsonx.json_kind(jsonx.key(vv, "tags")) == "object")
          & (jsonx.json_kind(jsonx.key(vv, "fields")) == "object"))

    def get(path: str, dtype: str) -> Column:
        return F.try_variant_get(vv, path, dtype)

    cols = [*keep, get("$.bucket", "string").alias("bucket"),
            get("$.measurement", "string").alias("measurement"),
            F.timestamp_millis(get("$.time_ms", "long")).alias("ts")]
    cols += [get(f"$.tags.{t}", "string").alias(t) for t in tags]
    cols += [get(f"$.fields.{f}", "long").alias(f) for f in integer_fields]
    cols += [get(f"$.fields.{f}", "double").alias(f) for f in double_fields]
    return df.where(F.coalesce(ok, F.lit(False))).select(*cols)


def raw_readings(points: DataFrame) -> DataFrame:
    """``sensor_raw`` points of a scanned log as readings, with ``line_no`` as arrival order."""
    return (points.where(F.col("measurement") == "sensor_raw")
            .select("device_id", "ts", F.col("line_no").alias("arrival"),
                    *catalog.SENSOR_FIELDS))


def point_lines(raw: DataFrame, bucket: str = "telemetry_raw",
                measurement: str = "sensor_raw") -> DataFrame:
    """``sensor_raw`` rows as point-log lines (one JSON text per row, NULL fields left out)."""
    fields = ["seq", "uptime_s", *catalog.CHECKED_FIELDS, "net_latency_ms", "proc_latency_ms"]
    point = F.struct(F.lit(bucket).alias("bucket"), F.lit(measurement).alias("measurement"),
                     F.struct("device_id", "device_group", "ts_source").alias("tags"),
                     F.struct(*fields).alias("fields"),
                     F.unix_millis("ts").alias("time_ms"))
    return raw.select(F.to_json(point, {"ignoreNullFields": "true"}).alias("line"))


def write_lines(lines: DataFrame, path: str) -> str:
    """Append lines to a folder of text files; earlier files stay."""
    lines.write.mode("append").text(path)
    return path
