"""Field catalogue, table schemas and the constants that define the telemetry data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The four physical sensors, in the order every per-field output uses.
SENSOR_FIELDS = ["temperature", "humidity", "distance_cm", "light_lux"]
# Fields checked at ingest: the sensors, then the signal strength (not a sensor).
CHECKED_FIELDS = SENSOR_FIELDS + ["rssi"]

# Default field catalogue: valid range (both ends valid), minimum spread for outlier fences, and
# alert rule. The same values ship as the ``field_rules`` table; jobs read that table.
DEFAULT_FIELD_RULES = [
    # field, lo, hi, min_spread, alert_op, alert_threshold, is_sensor
    ("temperature", -40.0, 80.0, 0.5, ">", 35.0, True),
    ("humidity", 0.0, 100.0, 1.0, "<", 30.0, True),
    ("distance_cm", 2.0, 400.0, 2.0, "<", 20.0, True),
    ("light_lux", 0.0, 100000.0, 20.0, None, None, True),
    ("rssi", -120.0, 0.0, None, None, None, False),
]

FIELD_RULES_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("min_spread", T.DoubleType()),
    T.StructField("alert_op", T.StringType()),
    T.StructField("alert_threshold", T.DoubleType()),
    T.StructField("is_sensor", T.BooleanType()),
])

# Retention per measurement, in days: raw measurements 7, processed buckets 30.
DEFAULT_RETENTION = [
    ("sensor_raw", "telemetry_raw", 7),
    ("quality_event", "telemetry_raw", 7),
    ("rejected", "telemetry_raw", 7),
    ("pipeline_metrics", "telemetry_raw", 7),
    ("sensor_processed", "telemetry_processed", 30),
]

ENVELOPES_SCHEMA = T.StructType([
    T.StructField("arrival", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("recv_ms", T.LongType()),
    T.StructField("proc_ms", T.DoubleType()),
    T.StructField("write_ms", T.DoubleType()),
])

SENSOR_RAW_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("device_group", T.StringType()),
    T.StructField("ts_source", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("uptime_s", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("distance_cm", T.DoubleType()),
    T.StructField("light_lux", T.DoubleType()),
    T.StructField("rssi", T.DoubleType()),
    T.StructField("net_latency_ms", T.DoubleType()),
    T.StructField("proc_latency_ms", T.DoubleType()),
    T.StructField("arrival", T.LongType()),
])
SENSOR_RAW_COLUMNS = [f.name for f in SENSOR_RAW_SCHEMA.fields]

# Feature suffixes of a processed bucket, per sensor, in stored column order.
PROCESSED_SUFFIXES = ["", "_rollmean", "_rollstd", "_delta", "_minmax", "_z", "_imputed"]
PROCESSED_VALUE_COLUMNS = [f + s for f in SENSOR_FIELDS for s in PROCESSED_SUFFIXES] + [
    "dew_point", "n_samples", "n_outliers"]
PROCESSED_KEYS = ["device_id", "rule", "outlier_method", "ts"]
PROCESSED_COLUMNS = PROCESSED_KEYS + PROCESSED_VALUE_COLUMNS

QUALITY_EVENT_COLUMNS = ["device_id", "kind", "ts", "count", "seq", "lost", "detail"]
REJECTED_COLUMNS = ["device_id", "kind", "ts", "count"]
PIPELINE_METRICS_COLUMNS = ["device_id", "kind", "ts", "seq", "rtt_ms", "net_ms", "proc_ms",
                            "write_ms", "e2e_ms", "clock_net_ms", "clock_skew_ms"]

# Tag (key) columns of the stored measurements; every other column except ts and arrival is a field.
TAG_COLUMNS = ["device_id", "device_group", "ts_source", "kind", "rule", "outlier_method"]

# Stored measurements and the bucket each belongs to.
MEASUREMENTS = ["sensor_raw", "quality_event", "rejected", "pipeline_metrics", "sensor_processed"]
