"""Reference SQL for some queries, written for DuckDB over the stored tables registered as views.

Tests run each statement and compare it with the Spark query of the same name.
"""

# Fleet delivery totals over the whole tables.
DELIVERY_KPIS_SQL = """
SELECT s.stored, q.lost, q.duplicates, r.rejected,
       100.0 * q.lost / greatest(s.stored + q.lost, 1) AS loss_pct
FROM (SELECT count(*) AS stored FROM sensor_raw) s,
     (SELECT coalesce(sum(coalesce(lost, 0)), 0) AS lost,
             count(*) FILTER (WHERE kind = 'duplicate') AS duplicates FROM quality_event) q,
     (SELECT count(*) AS rejected FROM rejected) r
"""

# Buckets, raw samples and removed outliers per device, rule and method.
PROCESSED_SUMMARY_SQL = """
SELECT device_id, rule, outlier_method, count(*) AS buckets, sum(n_samples) AS raw_samples,
       sum(n_outliers) AS outliers_removed
FROM sensor_processed GROUP BY device_id, rule, outlier_method
"""

# Rows and lost packets per event kind over quality events and rejections.
QUALITY_BY_KIND_SQL = """
SELECT kind, count(*) AS rows, coalesce(sum(coalesce(lost, 0)), 0) AS lost FROM (
  SELECT kind, lost FROM quality_event
  UNION ALL SELECT kind, NULL AS lost FROM rejected) GROUP BY kind ORDER BY rows DESC
"""

# One reading per device and timestamp, the lowest arrival.
DEDUPE_TIMESTAMPS_SQL = """
SELECT DISTINCT ON (device_id, ts) * FROM sensor_raw ORDER BY device_id, ts, arrival
"""

# Per-device write rate of raw readings with at least two rows.
INGEST_RATE_SQL = """
WITH g AS (SELECT device_id, count(*) AS n,
                  (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 1000.0 AS span_s
           FROM sensor_raw GROUP BY device_id HAVING count(*) >= 2),
     r AS (SELECT retention_days FROM bucket_retention WHERE measurement = 'sensor_raw')
SELECT device_id, n, span_s, n / greatest(span_s, 1) AS rate_per_s,
       n / greatest(span_s, 1) * 86400 AS per_day,
       n / greatest(span_s, 1) * 86400 * r.retention_days AS per_retention,
       n / greatest(span_s, 1) * 86400 * r.retention_days * 10 AS field_values
FROM g, r
"""

# Long-form points as one wide row per series and time.
PIVOT_FIELDS_SQL = """
SELECT device_id, run, ts,
       max(value) FILTER (WHERE field = 'temperature') AS temperature,
       max(value) FILTER (WHERE field = 'humidity') AS humidity,
       max(value) FILTER (WHERE field = 'distance_cm') AS distance_cm,
       max(value) FILTER (WHERE field = 'light_lux') AS light_lux,
       max(value) FILTER (WHERE field = 'seq') AS seq
FROM field_points
WHERE field IN ('temperature', 'humidity', 'distance_cm', 'light_lux', 'seq')
GROUP BY device_id, run, ts
"""

# Exact latency statistics per device and component plus the fleet rows (device NULL).
LATENCY_SUMMARY_SQL = """
WITH c AS (
  SELECT device_id, 'rtt' AS component, rtt_ms AS v FROM pipeline_metrics WHERE kind = 'rtt'
  UNION ALL SELECT device_id, 'net', net_ms FROM pipeline_metrics WHERE kind = 'write'
  UNION ALL SELECT device_id, 'proc', proc_ms FROM pipeline_metrics WHERE kind = 'write'
  UNION ALL SELECT device_id, 'write', write_ms FROM pipeline_metrics WHERE kind = 'write'
  UNION ALL SELECT device_id, 'e2e', e2e_ms FROM pipeline_metrics WHERE kind = 'write')
SELECT device_id, component, count(v) AS n, min(v) AS min, avg(v) AS mean,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99, max(v) AS max, stddev_samp(v) AS std
FROM c WHERE v IS NOT NULL
GROUP BY GROUPING SETS ((device_id, component), (component))
"""

# Each device's latest reading at or before 2026-11-04 00:00 UTC, its age and liveness.
DEVICE_STATUS_SQL = """
WITH last AS (
  SELECT device_id, arg_max(struct_pack(ts := ts, seq := seq, rssi := rssi), (ts, arrival)) AS r
  FROM sensor_raw WHERE ts <= TIMESTAMPTZ '2026-11-04 00:00:00+00' GROUP BY device_id)
SELECT device_id, r.ts AS ts,
       (epoch_us(TIMESTAMPTZ '2026-11-04 00:00:00+00') - epoch_us(r.ts)) / 1e6 AS age_s,
       r.seq AS seq, r.rssi AS rssi,
       (epoch_us(TIMESTAMPTZ '2026-11-04 00:00:00+00') - epoch_us(r.ts)) / 1e6 < 30 AS online
FROM last
"""

# Latest non-NULL value per device and sensor and its change from the one before (0 if none);
# rows with the same (ts, arrival) count once.
LATEST_VALUES_SQL = """
WITH long AS (
  SELECT DISTINCT device_id, ts, arrival, field, value FROM (
    SELECT device_id, ts, arrival, 'temperature' AS field, temperature AS value FROM sensor_raw
    UNION ALL SELECT device_id, ts, arrival, 'humidity', humidity FROM sensor_raw
    UNION ALL SELECT device_id, ts, arrival, 'distance_cm', distance_cm FROM sensor_raw
    UNION ALL SELECT device_id, ts, arrival, 'light_lux', light_lux FROM sensor_raw)
  WHERE value IS NOT NULL),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY device_id, field ORDER BY ts DESC, arrival DESC) AS k
  FROM long)
SELECT a.device_id, a.field, a.ts, a.value, coalesce(a.value - b.value, 0.0) AS change
FROM (SELECT * FROM ranked WHERE k = 1) a
LEFT JOIN (SELECT device_id, field, any_value(value) AS value FROM ranked WHERE k = 2
           GROUP BY device_id, field) b USING (device_id, field)
"""

# Each device's latest recorded clock skew in seconds; the largest value among equal times.
LATEST_CLOCK_SKEW_SQL = """
SELECT device_id, max(ts) AS ts,
       arg_max(clock_skew_ms, (ts, clock_skew_ms)) / 1000.0 AS clock_skew_s
FROM pipeline_metrics WHERE clock_skew_ms IS NOT NULL GROUP BY device_id
"""

# Devices with a reading in the day before 2026-11-04 00:00 UTC.
LIST_DEVICES_SQL = """
SELECT DISTINCT device_id FROM sensor_raw
WHERE ts >= TIMESTAMPTZ '2026-11-03 00:00:00+00' AND ts < TIMESTAMPTZ '2026-11-04 00:00:00+00'
ORDER BY device_id
"""

# Runs of neighbouring values beyond their sensor's alert threshold, per device and sensor.
ALERT_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT device_id, field, ts, arrival, value FROM (
    UNPIVOT (SELECT device_id, ts, arrival, temperature, humidity, distance_cm, light_lux FROM sensor_raw)
    ON temperature, humidity, distance_cm, light_lux INTO NAME field VALUE value)),
a AS (
  SELECT v.*, r.alert_op, CASE WHEN alert_op = '>' THEN value > alert_threshold ELSE value < alert_threshold END AS alert,
         lead(ts) OVER w AS next_ts, row_number() OVER w AS place
  FROM v JOIN field_rules r USING (field) WHERE r.alert_op IS NOT NULL
  WINDOW w AS (PARTITION BY device_id, field ORDER BY ts, arrival)),
e AS (
  SELECT *, place - row_number() OVER (PARTITION BY device_id, field ORDER BY ts, arrival) AS island FROM a WHERE alert),
f AS (SELECT *, max(place) OVER (PARTITION BY device_id, field, island) AS last_place FROM e)
SELECT device_id, field, row_number() OVER (PARTITION BY device_id, field ORDER BY min(place)) AS episode,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
       CASE WHEN alert_op = '>' THEN max(value) ELSE min(value) END AS worst, max(next_ts) FILTER (WHERE place = last_place) AS cleared_ts
FROM f GROUP BY device_id, field, island, alert_op
"""

# Delivery counts and end-to-end latency of each device for each of 24 hours.
FLEET_TIMELINE_SQL = """
WITH p AS (
  SELECT device_id, ts, 1 AS stored, 0 AS lost, 0 AS duplicates, 0 AS rejected, NULL AS e2e FROM sensor_raw
  UNION ALL SELECT device_id, ts, 0, coalesce(lost, 0), (kind = 'duplicate')::INT, 0, NULL FROM quality_event
  UNION ALL SELECT device_id, ts, 0, 0, 0, 1, NULL FROM rejected
  UNION ALL SELECT device_id, ts, 0, 0, 0, 0, CASE WHEN kind = 'write' THEN e2e_ms END FROM pipeline_metrics),
r AS (SELECT * FROM p WHERE ts >= TIMESTAMPTZ '2026-11-02 12:00:00+00' AND ts < TIMESTAMPTZ '2026-11-03 12:00:00+00'),
g AS (SELECT device_id, TIMESTAMPTZ '2026-11-02 12:00:00+00' + to_hours(i::INT) AS ts
      FROM (SELECT DISTINCT device_id FROM r), range(24) t(i))
SELECT g.device_id, g.ts, coalesce(sum(stored), 0)::BIGINT AS stored, coalesce(sum(lost), 0)::BIGINT AS lost,
       coalesce(sum(duplicates), 0)::BIGINT AS duplicates, coalesce(sum(rejected), 0)::BIGINT AS rejected,
       100.0 * coalesce(sum(lost), 0) / greatest(coalesce(sum(stored) + sum(lost), 0), 1) AS loss_pct, count(e2e) AS n_e2e,
       quantile_cont(e2e, 0.5) AS e2e_p50, quantile_cont(e2e, 0.95) AS e2e_p95, max(e2e) AS e2e_max
FROM g LEFT JOIN r ON r.device_id = g.device_id AND r.ts >= g.ts AND r.ts < g.ts + INTERVAL 1 HOUR
GROUP BY g.device_id, g.ts
"""

# A day's readings over their processed series; readings far from their nearest bucket are outliers too.
RAW_VS_PROCESSED_SQL = """
WITH b AS (SELECT * FROM sensor_processed WHERE rule = '30s' AND outlier_method = 'iqr'
           AND ts >= TIMESTAMPTZ '2026-11-02 12:00:00+00' AND ts < TIMESTAMPTZ '2026-11-03 12:00:00+00'),
r AS (SELECT row_number() OVER () AS id, * FROM sensor_raw WHERE device_id IN (SELECT device_id FROM b)
      AND ts >= TIMESTAMPTZ '2026-11-02 12:00:00+00' AND ts < TIMESTAMPTZ '2026-11-03 12:00:00+00'),
rv AS (UNPIVOT (SELECT id, device_id, ts, temperature, humidity, distance_cm, light_lux FROM r)
       ON temperature, humidity, distance_cm, light_lux INTO NAME field VALUE value),
bv AS (UNPIVOT (SELECT device_id, ts, COLUMNS('^(temperature|humidity|distance_cm|light_lux)(_rollmean|_delta|_minmax)?$') FROM b)
       ON COLUMNS(* EXCLUDE (device_id, ts)) INTO NAME name VALUE value),
s AS (SELECT device_id, name AS field, stddev_samp(value) AS s FROM bv GROUP BY device_id, name),
nearest AS (
  SELECT r.id, arg_min(b.ts, (abs(epoch_us(b.ts) - epoch_us(r.ts)), -epoch_us(b.ts))) AS bucket
  FROM r JOIN b ON b.device_id = r.device_id AND b.ts BETWEEN r.ts - INTERVAL 5 MINUTE AND r.ts + INTERVAL 5 MINUTE
  GROUP BY r.id)
SELECT device_id, field, 'raw' AS series, ts, value FROM rv
UNION ALL
SELECT rv.device_id, rv.field, 'outlier', rv.ts, rv.value
FROM rv JOIN nearest n USING (id) JOIN bv ON bv.device_id = rv.device_id AND bv.ts = n.bucket AND bv.name = rv.field
JOIN s ON s.device_id = rv.device_id AND s.field = rv.field
WHERE abs(rv.value - bv.value) > 3 * coalesce(nullif(s.s, 0), 1) + 1
UNION ALL
SELECT device_id, regexp_replace(name, '_(rollmean|delta|minmax)$', ''),
       coalesce(nullif(regexp_extract(name, '_(rollmean|delta|minmax)$', 1), ''), 'processed'), ts, value FROM bv
"""

ORACLE_SQL = {
    "delivery_kpis": DELIVERY_KPIS_SQL,
    "processed_summary": PROCESSED_SUMMARY_SQL,
    "quality_by_kind": QUALITY_BY_KIND_SQL,
    "dedupe_timestamps": DEDUPE_TIMESTAMPS_SQL,
    "ingest_rate": INGEST_RATE_SQL,
    "pivot_fields": PIVOT_FIELDS_SQL,
    "latency_summary": LATENCY_SUMMARY_SQL,
    "device_status": DEVICE_STATUS_SQL,
    "latest_values": LATEST_VALUES_SQL,
    "latest_clock_skew": LATEST_CLOCK_SKEW_SQL,
    "list_devices": LIST_DEVICES_SQL,
    "alert_history": ALERT_HISTORY_SQL,
    "fleet_timeline": FLEET_TIMELINE_SQL,
    "raw_vs_processed": RAW_VS_PROCESSED_SQL,
}
