"""Runnable jobs: each reads a telemetry store at ``root`` and returns one result DataFrame.

``root`` holds one Parquet table per name (``envelopes``, ``sensor_raw``, ``sensor_processed``,
``pipeline_metrics``, ``quality_event``, ``rejected``, ``field_points``, ``point_log``,
``field_rules``, ``bucket_retention``). Jobs that write (sinks, table maintenance, ingest) write
into a new folder under the session's shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog, session
from fleetlens.functions import timeutil
from fleetlens.operators import (alerts, asof, cleaning, delivery, features, gaps, latency, loss, monitor,
                                 outliers, routing, sequence, validate)
from fleetlens.operators import resample as resampling
from fleetlens.operators import timeline
from fleetlens.plans import ingest, ingest_writer, lifecycle, preprocess_writer
from fleetlens.plans import preprocess as prep
from fleetlens.sources import csv_series, maintenance, point_log, store, tables

UTC = dt.timezone.utc


def _rules(spark: SparkSession, root: str) -> dict[str, dict]:
    return tables.rules_by_field(spark, tables.field_rules(spark, root))


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return tables.read_table(spark, root, "envelopes")


def _routed(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_messages(_envelopes(spark, root))


def _frames(spark: SparkSession, root: str) -> ingest.IngestFrames:
    return ingest.build(_envelopes(spark, root), _rules(spark, root))


# ---------------------------------------------------------------- ingest: routing and validation

def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the fleet's group on the inbound channels, with channel and topic device."""
    return _routed(spark, root).select("arrival", "channel", "topic_device", "recv_ms", "payload")


def _telemetry(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root).where(F.col("channel") == "telemetry")


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parse result per telemetry payload: invalid_json, not_object or NULL, and the key count."""
    return (validate.parse_payloads(_telemetry(spark, root))
            .select("arrival", F.col("parse_error").alias("error"), "n_keys"))


def _identity(spark: SparkSession, root: str) -> DataFrame:
    parsed = validate.parse_payloads(_telemetry(spark, root))
    return validate.check_identity(parsed.where(F.col("parse_error").isNull()))


def check_identity(spark: SparkSession, root: str) -> DataFrame:
    """Identity checks of telemetry objects: device id, topic match, sequence number, uptime."""
    df = _identity(spark, root)
    failed_id = F.exists("id_errors", lambda e: e.isin("bad_device_id",
                                                       "device_id_topic_mismatch"))
    return df.select("arrival", F.col("id_errors").alias("errors"),
                     F.when(~failed_id, F.col("device_id")).alias("device_id"),
                     "seq", "uptime_s", "bad_uptime")


def _identity_ok(spark: SparkSession, root: str) -> DataFrame:
    return _identity(spark, root).where(F.size("id_errors") == 0)


def resolve_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time per message: device clock within 30 s of receipt, else receive time."""
    return (validate.resolve_event_time(_identity_ok(spark, root))
            .select("arrival", "ts", "ts_ms", "ts_source", "clock_skew_ms", "replaced"))


def check_fields(spark: SparkSession, root: str) -> DataFrame:
    """Checked sensor and signal values with a warning per dropped field."""
    df = validate.check_fields(validate.resolve_event_time(_identity_ok(spark, root)),
                               _rules(spark, root))
    return df.select("arrival", *catalog.CHECKED_FIELDS,
                     F.col("field_warnings").alias("warnings"), "n_valid")


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Validation result per telemetry message."""
    return validate.validation_output(_frames(spark, root).validated)


def status_events(spark: SparkSession, root: str) -> DataFrame:
    """Status messages as quality events whose kind carries the text."""
    return routing.status_events(_routed(spark, root))


def rtt_samples(spark: SparkSession, root: str) -> DataFrame:
    """Plausible round-trip times from pong replies."""
    return routing.rtt_samples(_routed(spark, root)).drop("recv_ms")


# ---------------------------------------------------------------- ingest: sequence and outputs

def classify_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Sequence status and packets lost of each accepted message."""
    return (_frames(spark, root).classified
            .select("arrival", "device_id", "seq", "uptime_s", "status", "lost"))


def true_packet_loss(spark: SparkSession, root: str) -> DataFrame:
    """Packets of each device that never arrived, late and re-sent ones not counted as lost."""
    return loss.true_packet_loss(_frames(spark, root).validated.where("ok"))


def asof_rtt(spark: SparkSession, root: str) -> DataFrame:
    """Each stored message with its device's latest earlier round-trip time."""
    return (ingest.stored(_frames(spark, root).classified)
            .select("arrival", "device_id", "rtt_ms", "rtt_arrival"))


def raw_points(spark: SparkSession, root: str) -> DataFrame:
    """Stored reading rows built from accepted, non-duplicate telemetry."""
    return ingest.raw_points(_frames(spark, root).classified)


def quality_events(spark: SparkSession, root: str) -> DataFrame:
    """Delivery events per accepted message."""
    return ingest.quality_events(_frames(spark, root).classified)


def latency_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Latency components of each stored message whose write succeeded."""
    return ingest.latency_metrics(_frames(spark, root).classified)


def ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Totals of an ingest run."""
    return ingest.counters(_frames(spark, root))


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Refused telemetry with reasons; writes the dead-letter log and the rejected points."""
    frames = _frames(spark, root)
    refused = frames.refused.checkpoint()
    out = session.new_work_dir(spark, "dead-letters")
    store.write_json_lines(refused.select("recv_ms", "topic", "reason", "payload"),
                           f"{out}/dead_letters")
    store.write_measurement(ingest.rejected_points(refused), out, "rejected")
    return ingest.dead_letters(refused)


def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Full ingest: writes every output table and returns one outcome row per telemetry message."""
    out = session.new_work_dir(spark, "ingest")
    return ingest_writer.run(spark, _frames(spark, root), out)


# ---------------------------------------------------------------- preprocess steps



def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.sensor_raw(spark, root)


def dedupe_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """One reading per device and timestamp, the first received."""
    return cleaning.dedupe_timestamps(_raw(spark, root))


def clean_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Readings with physically impossible values set to NULL, flagged per sensor."""
    return cleaning.clean_ranges(_raw(spark, root), _rules(spark, root))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return prep.series(_raw(spark, root), _rules(spark, root))


def outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Whole-series Tukey fences per device and sensor."""
    return outliers.whole_series_summary(_series(spark, root), _rules(spark, root), "iqr")


def outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Whole-series mean +- 3 deviations per device and sensor."""
    return outliers.whole_series_summary(_series(spark, root), _rules(spark, root), "zscore")


def outliers_rolling_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Rolling Tukey fences over 15 readings, per row and sensor."""
    return outliers.rolling_flags(_series(spark, root), _rules(spark, root), "iqr", 15)


def outliers_rolling_mad(spark: SparkSession, root: str) -> DataFrame:
    """Rolling median and scaled MAD over 15 readings, per row and sensor."""
    return outliers.rolling_flags(_series(spark, root), _rules(spark, root), "zscore", 15)


def _masked(spark: SparkSession, root: str) -> DataFrame:
    return outliers.mask_outliers(_series(spark, root), _rules(spark, root), "iqr", 15)


def mask_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings with rolling-IQR outliers set to NULL and flagged."""
    f = catalog.SENSOR_FIELDS
    return _masked(spark, root).select("device_id", "ts", "arrival", *f,
                                       *[f"{x}_is_outlier" for x in f])


def _resampled(spark: SparkSession, root: str) -> DataFrame:
    return resampling.resample(_masked(spark, root), "30s")


BUCKET_COLUMNS = ["device_id", "ts", *catalog.SENSOR_FIELDS, "n_samples", "n_outliers"]
FILLED_COLUMNS = ["device_id", "ts", *catalog.SENSOR_FIELDS,
                  *[f"{f}_imputed" for f in catalog.SENSOR_FIELDS], "n_samples", "n_outliers"]


def resample(spark: SparkSession, root: str) -> DataFrame:
    """30-second bucket means per device, empty buckets included."""
    return _resampled(spark, root).select(*BUCKET_COLUMNS)


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Bucket means with the first three buckets of interior gaps interpolated."""
    return gaps.interpolate_gaps(_resampled(spark, root), 3).select(*BUCKET_COLUMNS)


def _edge_filled(spark: SparkSession, root: str) -> DataFrame:
    return gaps.edge_fill(_resampled(spark, root), 3)


def edge_fill(spark: SparkSession, root: str) -> DataFrame:
    """Complete gap filling with imputed flags."""
    return _edge_filled(spark, root).select(*FILLED_COLUMNS)


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return gaps.drop_incomplete(_edge_filled(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Buckets in which every sensor the device reported has a value."""
    return _kept(spark, root).select(*FILLED_COLUMNS)


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean and sample deviation over the last five kept buckets."""
    f = catalog.SENSOR_FIELDS
    return features.rolling_stats(_kept(spark, root), 5).select(
        "device_id", "ts", *[f"{x}_rollmean" for x in f], *[f"{x}_rollstd" for x in f])


def delta(spark: SparkSession, root: str) -> DataFrame:
    """Change from the previous kept bucket per sensor."""
    f = catalog.SENSOR_FIELDS
    return features.delta(_kept(spark, root)).select("device_id", "ts", *[f"{x}_delta" for x in f])


def dew_point(spark: SparkSession, root: str) -> DataFrame:
    """Magnus dew point of each cleaned raw reading."""
    df = cleaning.clean_ranges(_raw(spark, root), _rules(spark, root))
    return features.dew_point(df).select("arrival", "device_id", "ts", "temperature", "humidity",
                                         "dew_point")


def _preprocess_kept(spark: SparkSession, root: str) -> DataFrame:
    p = prep.Params()
    raw = _raw(spark, root)
    return gaps.drop_incomplete(prep.filled_buckets(prep.masked(raw, _rules(spark, root), p), p))


def scale_minmax(spark: SparkSession, root: str) -> DataFrame:
    """Per-device min-max scaling of kept buckets."""
    f = catalog.SENSOR_FIELDS
    return features.scale(_preprocess_kept(spark, root)).select(
        "device_id", "ts", *[f"{x}_minmax" for x in f])


def scale_standard(spark: SparkSession, root: str) -> DataFrame:
    """Per-device standard scaling of kept buckets (population deviation)."""
    f = catalog.SENSOR_FIELDS
    return features.scale(_preprocess_kept(spark, root)).select(
        "device_id", "ts", *[f"{x}_z" for x in f])


def scaler_params(spark: SparkSession, root: str) -> DataFrame:
    """Fitted min, max, mean and population deviation per device and reported sensor."""
    kept = _preprocess_kept(spark, root)
    aggs = []
    for f in catalog.SENSOR_FIELDS:
        aggs.append(F.struct(F.lit(f).alias("field"), F.min(f).alias("min"), F.max(f).alias("max"),
                             F.avg(f).alias("mean"), F.stddev_pop(f).alias("std"),
                             F.count(f).alias("n")))
    per_device = kept.groupBy("device_id").agg(F.array(*aggs).alias("p"))
    return (per_device.select("device_id", F.explode("p").alias("r"))
            .where(F.col("r.n") > 0)
            .select("device_id", "r.field", "r.min", "r.max", "r.mean", "r.std"))


def preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Processed 30-second buckets for every device (rolling IQR outliers, fill limit 3).

    They are merged into the ``sensor_processed`` of a new store. Its folder ``exports`` gets CSV files of each
    device's readings and buckets, and the report as JSON.
    """
    out = session.new_work_dir(spark, "preprocess")
    preprocess_writer.run(spark, _raw(spark, root), _rules(spark, root), out, f"{out}/exports")
    return maintenance.read(spark, out, "sensor_processed").select(*prep.OUTPUT_COLUMNS)


def backfill_processed(spark: SparkSession, root: str, start="2026-11-02T12:00:00", stop="2026-11-03T12:00:00",
                       device: str | None = None, rules=("30s", "1min", "5min"), methods=("iqr", "zscore")) -> DataFrame:
    """Processed buckets of the readings with ``start <= ts < stop``, for each bucket length and outlier method.

    Readings outside the range play no part. The buckets are merged into the ``sensor_processed`` of a new store.
    """
    raw = monitor.in_range(_raw(spark, root), timeutil.instant(start), timeutil.instant(stop))
    if device is not None:
        raw = raw.where(F.col("device_id") == device)
    out = session.new_work_dir(spark, "backfill")
    return preprocess_writer.backfill(spark, raw, _rules(spark, root), out, rules, methods).select(
        "device_id", "rule", "outlier_method", *prep.OUTPUT_COLUMNS[1:])


def preprocess_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device and sensor: what each preprocessing stage removed, flagged and filled."""
    return prep.report(_raw(spark, root), _rules(spark, root))


# ---------------------------------------------------------------- monitoring



def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def list_devices(spark: SparkSession, root: str, as_of="2026-11-04T00:00:00",
                 lookback_minutes: int = 1440) -> DataFrame:
    """Devices with raw readings in the look-back before ``as_of``, sorted."""
    return monitor.list_devices(_raw(spark, root), timeutil.instant(as_of),
                                dt.timedelta(minutes=lookback_minutes))


def device_status(spark: SparkSession, root: str, as_of="2026-11-04T00:00:00") -> DataFrame:
    """Last reading, age, sequence number, signal and liveness per device."""
    return monitor.device_status(_raw(spark, root), timeutil.instant(as_of))


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-NULL value of each sensor per device with its change."""
    return monitor.latest_values(_raw(spark, root))


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Latest values beyond their alert thresholds."""
    return monitor.threshold_alerts(monitor.latest_values(_raw(spark, root)), _rules(spark, root))


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past threshold alert: when it began, how bad it got and when it cleared."""
    return alerts.alert_history(_raw(spark, root), _rules(spark, root))


def local_series(spark: SparkSession, root: str, zone: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """Per-field non-NULL readings with display-zone wall-clock times."""
    return monitor.local_series(_raw(spark, root), zone)


def latest_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The newest ``n`` raw readings of each device, newest first."""
    return monitor.latest_rows(_raw(spark, root), n)


def latest_processed_rows(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest ``n`` processed buckets per device, rule and method, newest first."""
    return monitor.latest_rows(_table(spark, root, "sensor_processed"), n,
                               ("device_id", "rule", "outlier_method"))


def realtime_overview(spark: SparkSession, root: str, as_of="2026-11-03T12:00:00",
                      lookback_minutes: int = 30) -> DataFrame:
    """Fleet monitor as of a time: status, latest value, change and alert per device and sensor."""
    return monitor.realtime_overview(_raw(spark, root), _rules(spark, root),
                                     timeutil.instant(as_of), dt.timedelta(minutes=lookback_minutes))


def latest_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Each device's latest recorded clock skew in seconds."""
    return monitor.latest_clock_skew(_table(spark, root, "pipeline_metrics"))


def processed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Processed bucket counts and sums per device, rule and method."""
    return delivery.processed_summary(_table(spark, root, "sensor_processed"))


def nearest_processed(spark: SparkSession, root: str) -> DataFrame:
    """Each raw reading matched to the nearest 30 s / iqr processed bucket within 5 minutes."""
    return asof.nearest_processed(_raw(spark, root), _table(spark, root, "sensor_processed"))


def residual_markers(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings far from the value of their nearest processed bucket."""
    processed = _table(spark, root, "sensor_processed")
    near = asof.nearest_processed(_raw(spark, root), processed)
    return asof.residual_markers(near, asof.processed_spread(processed)).select(
        "arrival", "device_id", "field", "ts", "raw_value", "bucket_ts", "matched_value", "s")


def raw_vs_processed(spark: SparkSession, root: str, as_of="2026-11-03T12:00:00", lookback_minutes: int = 1440,
                     rule: str = "30s", method: str = "iqr", device: str | None = None) -> DataFrame:
    """Chart points that lay the look-back's readings over their processed series, with outliers marked."""
    stop = timeutil.instant(as_of)
    recent = [monitor.in_range(df, stop - dt.timedelta(minutes=lookback_minutes), stop)
              for df in (_raw(spark, root), _table(spark, root, "sensor_processed"))]
    if device is not None:
        recent = [df.where(F.col("device_id") == device) for df in recent]
    return asof.overlay(*recent, rule, method)


def processed_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per device and sensor: processed bucket counts and sums, markers and matched readings."""
    return asof.processed_overview(_raw(spark, root), _table(spark, root, "sensor_processed"))


# ---------------------------------------------------------------- latency and delivery

def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency statistics per device and component, and for the whole fleet."""
    return latency.summary(_table(spark, root, "pipeline_metrics"))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fleet end-to-end latency histogram clipped at P99, with P50 and P95."""
    return latency.histogram(spark, _table(spark, root, "pipeline_metrics"))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Fleet latency quantiles with bounded rank error."""
    return latency.approx_quantiles(_table(spark, root, "pipeline_metrics"))


def event_feed(spark: SparkSession, root: str) -> DataFrame:
    """Quality events and rejections together, in time order."""
    return delivery.event_feed(_table(spark, root, "quality_event"),
                               _table(spark, root, "rejected"))


def quality_by_kind(spark: SparkSession, root: str, device: str | None = None) -> DataFrame:
    """Events and packets lost per kind, most frequent first."""
    feed = delivery.event_feed(_table(spark, root, "quality_event"),
                               _table(spark, root, "rejected"), ordered=False)
    return delivery.quality_by_kind(feed, device)


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet delivery totals and loss percentage."""
    return delivery.delivery_kpis(_raw(spark, root), _table(spark, root, "quality_event"),
                                  _table(spark, root, "rejected"))


def _raw_retention(spark: SparkSession, root: str) -> int:
    return tables.retention_days(spark, _table(spark, root, "bucket_retention"))["sensor_raw"]


def ingest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-device write rate of raw readings and its projections."""
    return delivery.ingest_rate(_raw(spark, root), _raw_retention(spark, root))


def quality_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per-device delivery health, ingest rate and storage projection."""
    return delivery.quality_overview(_raw(spark, root), _table(spark, root, "quality_event"),
                                     _table(spark, root, "rejected"), _raw_retention(spark, root))


def fleet_timeline(spark: SparkSession, root: str, as_of="2026-11-03T12:00:00", lookback_minutes: int = 1440,
                   step_minutes: int = 60) -> DataFrame:
    """Delivery counts and end-to-end latency of each device for every hour of the look-back."""
    stop = timeutil.instant(as_of)
    return timeline.fleet_timeline(
        _raw(spark, root), *[_table(spark, root, t) for t in ("quality_event", "rejected", "pipeline_metrics")],
        stop - dt.timedelta(minutes=lookback_minutes), stop, dt.timedelta(minutes=step_minutes))


def storage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket and measurement: points, non-NULL field values, retention and megabytes."""
    stored = {m: _table(spark, root, m) for m in catalog.MEASUREMENTS}
    return delivery.storage_stats(stored, _table(spark, root, "bucket_retention"))


# ---------------------------------------------------------------- scans


KNOWN_POINT_FIELDS = ["temperature", "humidity", "distance_cm", "light_lux", "seq"]


def range_scan(spark: SparkSession, root: str, start="2026-11-03T00:00:00", stop=None, device: str | None = None,
               fields: list[str] | None = None, as_of="2026-11-03T06:00:00") -> DataFrame:
    """Raw readings with ``start <= ts < stop``, optionally one device and some fields, ordered by ts then arrival.

    ``start`` may be a look-back such as ``6h`` before ``as_of``, which is also where the range ends by default.
    """
    if isinstance(start, str) and timeutil.is_lookback(start):
        start = timeutil.instant(as_of) - timeutil.lookback(start)
    stop = as_of if stop is None else stop
    df = monitor.in_range(_raw(spark, root), timeutil.instant(start), timeutil.instant(stop))
    if device is not None:
        df = df.where(F.col("device_id") == device)
    if fields is not None:
        known = [*catalog.CHECKED_FIELDS, "seq", "uptime_s", "net_latency_ms", "proc_latency_ms"]
        drop = [f for f in known if f not in fields]
        df = df.drop(*drop)
    return df.orderBy("ts", "arrival")


def window_mean(spark: SparkSession, root: str, every_s: int = 10) -> DataFrame:
    """10-second means of every series and field of the long-form points, empty windows kept."""
    return resampling.window_mean(_table(spark, root, "field_points"), every_s)


def pivot_fields(spark: SparkSession, root: str) -> DataFrame:
    """Long-form points as one wide row per series and time."""
    return resampling.pivot_fields(_table(spark, root, "field_points"), KNOWN_POINT_FIELDS)


def point_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """The point log's well-formed lines as typed rows."""
    return point_log.scan_lines(_table(spark, root, "point_log"))


def preprocess_from_point_log(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess the raw readings found in the point log."""
    raw = point_log.raw_readings(point_log.scan_lines(_table(spark, root, "point_log")))
    return prep.preprocess(raw, _rules(spark, root))


def envelopes_to_processed(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the broker messages, store their readings, preprocess these and store the buckets."""
    work = session.new_work_dir(spark, "envelopes-to-processed")
    maintenance.create_store(spark, work, {"sensor_raw": ingest.raw_points(_frames(spark, root).classified)})
    lifecycle.preprocess(spark, work, _rules(spark, root))
    return maintenance.read(spark, work, "sensor_processed").select(*prep.OUTPUT_COLUMNS)


# ---------------------------------------------------------------- sinks and table maintenance


RAW_KEYS = ["device_id", "device_group", "ts_source", "ts"]
RAW_VALUES = ["seq", "uptime_s", *catalog.CHECKED_FIELDS, "net_latency_ms", "proc_latency_ms"]


def _store_copy(spark: SparkSession, root: str, names: list[str], purpose: str) -> str:
    work = session.new_work_dir(spark, purpose)
    data = {n: (_raw(spark, root) if n == "sensor_raw" else _table(spark, root, n)) for n in names}
    return maintenance.create_store(spark, work, data)


def upsert_points(spark: SparkSession, root: str) -> DataFrame:
    """Write readings into an empty store; same series and time merge field by field."""
    work = session.new_work_dir(spark, "upsert")
    raw = _raw(spark, root)
    maintenance.create_store(spark, work, {"sensor_raw": raw.limit(0)})
    maintenance.upsert(spark, work, "sensor_raw", raw, RAW_KEYS, RAW_VALUES, order="arrival")
    return maintenance.read(spark, work, "sensor_raw").select(*catalog.SENSOR_RAW_COLUMNS)


def processed_sink(spark: SparkSession, root: str) -> DataFrame:
    """Merge this run's processed buckets into the stored table under rule 30s and method iqr."""
    work = _store_copy(spark, root, ["sensor_processed"], "processed-sink")
    buckets = prep.preprocess(_raw(spark, root), _rules(spark, root))
    preprocess_writer.merge(spark, work, preprocess_writer.stored_buckets(buckets, prep.Params()))
    return maintenance.read(spark, work, "sensor_processed").select(*catalog.PROCESSED_COLUMNS)


def expire_retention(spark: SparkSession, root: str, as_of="2026-11-10T12:00:00") -> DataFrame:
    """Remove rows older than each measurement's retention; returns sensor_raw afterwards."""
    work = _store_copy(spark, root, catalog.MEASUREMENTS, "retention")
    days = tables.retention_days(spark, _table(spark, root, "bucket_retention"))
    now = timeutil.instant(as_of)
    for name in catalog.MEASUREMENTS:
        maintenance.expire(spark, work, name, now - dt.timedelta(days=days[name]))
    return maintenance.read(spark, work, "sensor_raw").select(*catalog.SENSOR_RAW_COLUMNS)


def store_lifecycle(spark: SparkSession, root: str, store_root: str | None = None, as_of="2026-11-10T12:00:00"
                    ) -> DataFrame:
    """Fill the store at ``store_root`` from raw messages, preprocess what it holds, then expire old rows.

    Without ``store_root`` a new store is made. Returns what each table held before and after expiry.
    """
    where = store_root or session.new_work_dir(spark, "store")
    rules, retention = _rules(spark, root), _table(spark, root, "bucket_retention")
    lifecycle.fill(spark, where, _envelopes(spark, root), rules)
    lifecycle.preprocess(spark, where, rules)
    before = lifecycle.contents(spark, where).select("measurement", F.col("points").alias("written"))
    lifecycle.expire(spark, where, tables.retention_days(spark, retention), timeutil.instant(as_of))
    return (retention.select("bucket", "measurement").join(before, "measurement")
            .join(lifecycle.contents(spark, where), "measurement")
            .select("bucket", "measurement", "written", "points", "field_values", "first_ts", "last_ts"))


def delete_range(spark: SparkSession, root: str, start="2026-11-02T06:00:00",
                 stop="2026-11-02T18:00:00", device: str | None = None) -> DataFrame:
    """Delete every point in [start, stop] of all measurements; returns sensor_raw afterwards."""
    work = _store_copy(spark, root, catalog.MEASUREMENTS, "delete-range")
    s, e = timeutil.instant(start), timeutil.instant(stop)
    for name in catalog.MEASUREMENTS:
        maintenance.delete_range(spark, work, name, s, e, device)
    return maintenance.read(spark, work, "sensor_raw").select(*catalog.SENSOR_RAW_COLUMNS)


SINK_INTEGER_FIELDS = ["seq", "uptime_s"]
SINK_DOUBLE_FIELDS = [*catalog.CHECKED_FIELDS, "net_latency_ms", "proc_latency_ms"]


def point_log_sink(spark: SparkSession, root: str) -> DataFrame:
    """Append readings to a point-log folder as JSON lines and read them back."""
    path = session.new_work_dir(spark, "point-log")
    point_log.write_lines(point_log.point_lines(_raw(spark, root)), path)
    back = point_log.scan_lines(spark.read.text(path).withColumnRenamed("value", "line"),
                                integer_fields=SINK_INTEGER_FIELDS, double_fields=SINK_DOUBLE_FIELDS,
                                tags=["device_id", "device_group", "ts_source"], keep=())
    return back.select("bucket", "measurement", "ts", "device_id", "device_group", "ts_source",
                       *SINK_INTEGER_FIELDS, *SINK_DOUBLE_FIELDS)


def export_results(spark: SparkSession, root: str) -> DataFrame:
    """Per-device CSV files of raw and processed rows, the run report as JSON and the latency
    summary as CSV; returns one row per written output with its row count."""
    out = session.new_work_dir(spark, "export")
    preprocess_writer.run(spark, _raw(spark, root), _rules(spark, root), out, out)
    summary = latency.summary(_table(spark, root, "pipeline_metrics"), per_device=False)
    (summary.select("component", *[F.bround(c, 2).alias(c) if c != "n" else F.col(c)
                                   for c in latency.STAT_COLUMNS])
     .coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{out}/latency_summary"))
    parts = []
    for kind, fmt in [("raw", "csv"), ("processed", "csv"), ("report", "json"),
                      ("latency_summary", "csv")]:
        reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
        df = getattr(reader, fmt)(f"{out}/{kind}")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(kind).alias("output"), F.lit(f"{out}/{kind}").alias("path"),
                             "rows"))
    result = parts[0]
    for x in parts[1:]:
        result = result.unionByName(x)
    return result


def latency_report(spark: SparkSession, root: str, device: str | None = None) -> DataFrame:
    """Latency statistics per component over all stored metrics (optionally one device), with the
    e2e histogram, the packet-loss line and event counts written beside the summary CSV."""
    out = session.new_work_dir(spark, "latency-report")
    metrics = _table(spark, root, "pipeline_metrics")
    raw, events, rejected = _raw(spark, root), _table(spark, root, "quality_event"), \
        _table(spark, root, "rejected")
    if device is not None:
        metrics, raw, events, rejected = [d.where(F.col("device_id") == device)
                                          for d in (metrics, raw, events, rejected)]
    summary = latency.summary(metrics, per_device=False).checkpoint()
    (summary.select("component", *[F.bround(c, 2).alias(c) if c != "n" else F.col(c)
                                   for c in latency.STAT_COLUMNS])
     .coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{out}/summary"))
    latency.histogram(spark, metrics).write.mode("overwrite").json(f"{out}/e2e_histogram")
    (delivery.delivery_kpis(raw, events, rejected).select("stored", "lost", "loss_pct")
     .write.mode("overwrite").json(f"{out}/loss"))
    (delivery.quality_by_kind(delivery.event_feed(events, rejected, ordered=False))
     .write.mode("overwrite").json(f"{out}/event_counts"))
    return summary
