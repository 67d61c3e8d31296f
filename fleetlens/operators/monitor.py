"""Monitoring queries over stored readings: device lists, status, latest values, alerts, display
series and the newest rows.

Latest-row questions are aggregations (``max_by`` over ``(ts, arrival)``), which Spark combines
map-side before the shuffle. Latest-two questions use a rank filter that Spark executes as a
partial group limit before the shuffle, so a device's full history never moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.timeutil import seconds_between, ts_lit

ONLINE_AGE_S = 30.0


def in_range(df: DataFrame, start, stop) -> DataFrame:
    """Rows with ``start <= ts < stop``."""
    return df.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(stop)))


def list_devices(raw: DataFrame, as_of, lookback) -> DataFrame:
    """Distinct devices with a reading in ``[as_of - lookback, as_of)``, sorted by id."""
    start = as_of - lookback
    return in_range(raw.select("device_id", "ts"), start, as_of).select("device_id").distinct() \
        .orderBy("device_id")


def latest_row(raw: DataFrame, cols: list[str], keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Per key, the columns of the row with the greatest ``(ts, arrival)``."""
    order = F.struct("ts", "arrival")
    return raw.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("r")).select(
        *keys, "r.*")


def device_status(raw: DataFrame, as_of, online_age_s: float = ONLINE_AGE_S) -> DataFrame:
    """Each device's last reading at or before ``as_of``, its age and whether it is online."""
    rows = raw.where(F.col("ts") <= ts_lit(as_of))
    last = latest_row(rows, ["ts", "seq", "rssi"])
    age = seconds_between(ts_lit(as_of), F.col("ts"))
    return last.select("device_id", "ts", age.alias("age_s"), "seq", "rssi",
                       (age < online_age_s).alias("online"))


def long_values(raw: DataFrame, fields: list[str] = catalog.SENSOR_FIELDS,
                keep: tuple[str, ...] = ("device_id", "ts", "arrival")) -> DataFrame:
    """One row per reading and non-NULL field: ``keep`` columns, ``field`` and ``value``."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                  for f in fields]))
    return (raw.select(*keep, stacked.alias("fv")).select(*keep, "fv.field", "fv.value")
            .where(F.col("value").isNotNull()))


def latest_values(raw: DataFrame, fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Latest non-NULL value per device and field, and its change from the one before (0 if none).

    Exact repeated rows (same ``arrival``) count once.
    """
    lv = long_values(raw, fields)
    w = Window.partitionBy("device_id", "field").orderBy(F.col("ts").desc(), F.col("arrival").desc())
    top = lv.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= 2)
    agg = top.groupBy("device_id", "field").agg(
        F.max_by(F.struct("ts", "value"), F.when(F.col("_rank") == 1, F.lit(1))).alias("last"),
        F.max_by(F.col("value"), F.when(F.col("_rank") == 2, F.lit(1))).alias("prev"))
    return agg.select("device_id", "field", F.col("last.ts").alias("ts"),
                      F.col("last.value").alias("value"),
                      F.coalesce(F.col("last.value") - F.col("prev"), F.lit(0.0)).alias("change"))


def alert_condition(field: Column, value: Column, rules: dict[str, dict]) -> Column:
    """True iff the field has an alert rule and ``value`` is strictly beyond its threshold."""
    cond = F.lit(False)
    for name, r in rules.items():
        op, thr = r.get("alert_op"), r.get("alert_threshold")
        if op is None or thr is None:
            continue
        beyond = value > float(thr) if op == ">" else value < float(thr)
        cond = F.when(field == name, F.coalesce(beyond, F.lit(False))).otherwise(cond)
    return cond


def rule_column(field: Column, rules: dict[str, dict], key: str, dtype: str) -> Column:
    out = F.lit(None).cast(dtype)
    for name, r in rules.items():
        if r.get(key) is not None:
            out = F.when(field == name, F.lit(r[key]).cast(dtype)).otherwise(out)
    return out


def threshold_alerts(latest: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """Latest values strictly beyond their field's alert threshold."""
    f = F.col("field")
    return (latest.where(alert_condition(f, F.col("value"), rules))
            .select("device_id", "field", "ts", "value",
                    rule_column(f, rules, "alert_op", "string").alias("alert_op"),
                    rule_column(f, rules, "alert_threshold", "double").alias("alert_threshold")))


def local_series(raw: DataFrame, zone: str = "Asia/Ho_Chi_Minh",
                 fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Per-field non-NULL readings with the wall-clock time in a display zone."""
    lv = long_values(raw, fields, keep=("device_id", "ts"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("ts").cast("timestamp_ntz"))
    return lv.select("device_id", "field", "ts", local.alias("ts_local"), "value")


def latest_rows(df: DataFrame, n: int = 20, keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """The newest ``n`` rows per key by ``(ts, arrival)``, newest first, with their rank."""
    order = [F.col("ts").desc()] + ([F.col("arrival").desc()] if "arrival" in df.columns else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("rank", *df.columns))


def realtime_overview(raw: DataFrame, rules: dict[str, dict], as_of, lookback,
                      fields: list[str] = catalog.SENSOR_FIELDS,
                      online_age_s: float = ONLINE_AGE_S) -> DataFrame:
    """Fleet monitor over ``[as_of - lookback, as_of)``: status, latest value, change and alert."""
    rows = in_range(raw, as_of - lookback, as_of)
    status = latest_row(rows, ["ts", "seq", "rssi"]).select(
        "device_id", F.col("ts").alias("last_ts"), F.col("seq").alias("last_seq"),
        F.col("rssi").alias("last_rssi"))
    values = latest_values(rows, fields)
    grid = status.select("*", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    age = seconds_between(ts_lit(as_of), F.col("last_ts"))
    out = grid.join(values.select("device_id", "field", "value", "change"),
                    ["device_id", "field"], "left")
    return out.select("device_id", "field", "last_ts", "last_seq", "last_rssi", age.alias("age_s"),
                      (age < online_age_s).alias("online"), "value", "change",
                      alert_condition(F.col("field"), F.col("value"), rules).alias("alert"))


def latest_clock_skew(metrics: DataFrame) -> DataFrame:
    """Each device's latest recorded clock skew in seconds (largest value among equal times)."""
    last = (metrics.where(F.col("clock_skew_ms").isNotNull())
            .groupBy("device_id").agg(F.max(F.struct("ts", "clock_skew_ms")).alias("m")))
    return last.select("device_id", F.col("m.ts").alias("ts"),
                       (F.col("m.clock_skew_ms") / 1000).alias("clock_skew_s"))
