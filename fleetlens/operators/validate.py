"""Validation of telemetry payloads (parse, identity, event time, field checks).

All rules are column expressions over one parsed VARIANT, evaluated in a single projection per
row; nothing here shuffles. Rule order, and therefore the order of errors and warnings, is:

1. parse: ``invalid_json`` or ``not_object`` stop the row;
2. identity: ``bad_device_id`` or ``device_id_topic_mismatch``, then ``bad_seq``; the warning
   ``bad_uptime``; any identity error stops the row;
3. event time: the device clock within ``max_skew_ms`` of receipt, else the receive time with the
   warning ``ts_replaced_by_gateway`` and the recorded clock skew;
4. fields: mistyped values warn ``<f>:wrong_type``, out-of-range values warn
   ``<f>:out_of_range(<v>)``; a message left without a valid sensor is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions import jsonx

DEVICE_ID_PATTERN = "^[A-Za-z0-9_-]{1,32}\\z"
MAX_CLOCK_SKEW_MS = 30_000


def _arr(*items: Column) -> Column:
    """Array of the non-NULL strings among the items, in order."""
    # Spark generates code for this, but not for ``filter`` and what it reads.
    return F.concat(*[F.when(x.isNotNull(), F.array(x)).otherwise(F.array().cast("array<string>")) for x in items])


def _null_str() -> Column:
    return F.lit(None).cast("string")


def parse_payloads(telemetry: DataFrame) -> DataFrame:
    """Adds ``v`` (the parsed VARIANT), ``parse_error`` and ``n_keys``."""
    df = jsonx.with_parsed(telemetry, "payload", "v")
    df = df.withColumn("_kind", jsonx.top_kind(F.col("payload"), F.col("v")))
    clean = F.col("v").isNotNull()
    df = df.withColumn("parse_error", F.when(~clean, "invalid_json")
                       .when(F.col("_kind") != "object", "not_object"))
    return (df.withColumn("n_keys", F.when(F.col("parse_error").isNull(),
                                           F.size(F.try_variant_get("v", "$", "map<string,variant>"))
                                           .cast("long")))
            .drop("_kind"))


_READ_AS = {"device_id": "string", "seq": "long", "uptime_s": "long", "ts": "long"} | {f: "double" for f in catalog.CHECKED_FIELDS}


def _with_values(parsed: DataFrame) -> DataFrame:
    """Adds ``_read``: the JSON type and the value of each key that a rule looks at."""
    if "_read" in parsed.columns:
        return parsed
    v = F.col("v")
    read = F.struct(*[F.struct(jsonx.json_kind(jsonx.key(v, k)).alias("kind"), F.try_variant_get(v, f"$.{k}", t).alias("value")).alias(k)
                      for k, t in _READ_AS.items()])
    return jsonx.computed_once(parsed, read, "_read")


def check_identity(parsed: DataFrame) -> DataFrame:
    """Adds ``id_errors``, ``device_id``, ``seq``, ``uptime_s`` and ``bad_uptime``.

    Expects the columns of :func:`parse_payloads` and ``topic_device``.
    """
    df = _with_values(parsed)
    df = df.withColumns({f"_{short}{end}": F.col(f"_read.{name}.{part}")
                         for short, name in (("did", "device_id"), ("seq", "seq"), ("up", "uptime_s"))
                         for end, part in (("_k", "kind"), ("", "value"))})
    df = df.withColumns({
        "_did_ok": (F.col("_did_k") == "string")
        & F.coalesce(F.col("_did").rlike(DEVICE_ID_PATTERN), F.lit(False)),
        "_seq_ok": (F.col("_seq_k") == "integer") & F.coalesce(F.col("_seq") >= 0, F.lit(False)),
        "_up_ok": (F.col("_up_k") == "integer") & F.coalesce(F.col("_up") >= 0, F.lit(False)),
    })
    td = F.col("topic_device")
    mismatch = F.col("_did_ok") & td.isNotNull() & (td != "") & (td != F.col("_did"))
    return (df.withColumns({
        "id_errors": _arr(F.when(~F.col("_did_ok"), "bad_device_id")
                          .when(mismatch, "device_id_topic_mismatch"),
                          F.when(~F.col("_seq_ok"), "bad_seq")),
        "device_id": F.when(F.col("_did_ok"), F.col("_did")),
        "seq": F.when(F.col("_seq_ok"), F.col("_seq")),
        "uptime_s": F.when(F.col("_up_k").isNull(), F.lit(0).cast("long"))
        .when(F.col("_up_ok"), F.col("_up")),
        "bad_uptime": F.col("_up_k").isNotNull() & ~F.col("_up_ok")})
        .drop("_did_k", "_did", "_seq_k", "_seq", "_up_k", "_up", "_did_ok", "_seq_ok", "_up_ok"))


def resolve_event_time(checked: DataFrame, max_skew_ms: int = MAX_CLOCK_SKEW_MS) -> DataFrame:
    """Adds ``ts_ms``, ``ts``, ``ts_source``, ``clock_skew_ms`` and ``replaced``.

    The device clock is trusted when it is a JSON integer within ``max_skew_ms`` of ``recv_ms``
    (both ends included); otherwise the receive time is used and, for a positive device time,
    ``clock_skew_ms = recv_ms - ts`` is kept.
    """
    df = _with_values(checked).withColumn("_t", F.when(F.col("_read.ts.kind") == "integer", F.col("_read.ts.value")))
    df = df.withColumn("_diff", F.try_subtract(F.col("recv_ms"), F.col("_t")))
    df = df.withColumn("_dev", F.coalesce(F.abs("_diff") <= max_skew_ms, F.lit(False)))
    dev = F.col("_dev")
    return (df.withColumns({
        "replaced": ~dev,
        "ts_ms": F.when(dev, F.col("_t")).otherwise(F.col("recv_ms")),
        "ts_source": F.when(dev, "device").otherwise("gateway"),
        "clock_skew_ms": F.when(~dev & (F.col("_t") > 0), F.col("_diff"))})
        .withColumn("ts", F.timestamp_millis("ts_ms"))
        .drop("_t", "_diff", "_dev"))


def check_fields(timed: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """Adds the five checked values, ``field_warnings`` and ``n_valid``.

    ``rules`` maps a field name to its catalogue row (``lo``, ``hi``).
    """
    kinds = {f"_k_{f}": F.col(f"_read.{f}.kind") for f in catalog.CHECKED_FIELDS}
    nums = {f"_x_{f}": F.col(f"_read.{f}.value") for f in catalog.CHECKED_FIELDS}
    df = _with_values(timed).withColumns({**kinds, **nums})
    flags = {}
    for f in catalog.CHECKED_FIELDS:
        num = F.col(f"_x_{f}")
        finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != float("inf"))
        lo, hi = float(rules[f]["lo"]), float(rules[f]["hi"])
        flags[f"_num_{f}"] = F.col(f"_k_{f}").isin("integer", "number") & finite
        flags[f"_in_{f}"] = (num >= lo) & (num <= hi)
    df = df.withColumns(flags)
    out, warns = {}, []
    for f in catalog.CHECKED_FIELDS:
        is_num, inside, num = F.col(f"_num_{f}"), F.col(f"_in_{f}"), F.col(f"_x_{f}")
        out[f] = F.when(is_num & inside, num)
        out[f"_w_{f}"] = (F.when(F.col(f"_k_{f}").isin("string", "array", "object"),
                                 F.lit(f"{f}:wrong_type"))
                          .when(is_num & ~inside,
                                F.concat(F.lit(f"{f}:out_of_range("), jsonx.py_float_repr(num),
                                         F.lit(")"))))
    df = df.withColumns(out)
    n_valid = sum(F.col(f).isNotNull().cast("int") for f in catalog.SENSOR_FIELDS)
    tmp = [c for f in catalog.CHECKED_FIELDS for c in (f"_k_{f}", f"_x_{f}", f"_num_{f}",
                                                       f"_in_{f}", f"_w_{f}")]
    return (df.withColumn("field_warnings", _arr(*[F.col(f"_w_{f}") for f in catalog.CHECKED_FIELDS]))
            .withColumn("n_valid", n_valid.cast("int"))
            .drop(*tmp))


def validate_messages(telemetry: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """All validation rules over routed telemetry rows.

    Keeps the input columns and adds ``ok``, ``errors``, ``warnings``, the record columns
    (``device_id``, ``seq``, ``uptime_s``, ``ts_ms``, ``ts``, ``ts_source``, ``clock_skew_ms``,
    the four sensors and ``rssi``; NULL unless ok) and the rule intermediates ``parse_error``,
    ``id_errors``, ``bad_uptime``, ``replaced`` and ``field_warnings``.
    """
    df = check_fields(resolve_event_time(check_identity(parse_payloads(telemetry))), rules)
    parse_ok = F.col("parse_error").isNull()
    id_ok = parse_ok & (F.size("id_errors") == 0)
    sensor_ok = id_ok & (F.col("n_valid") > 0)
    errors = (F.when(~parse_ok, F.array(F.col("parse_error")))
              .when(~id_ok, F.col("id_errors"))
              .when(~sensor_ok, F.array(F.lit("no_valid_sensor_value")))
              .otherwise(F.array().cast("array<string>")))
    warnings = (F.when(~parse_ok, F.array().cast("array<string>"))
                .when(~id_ok, _arr(F.when(F.col("bad_uptime"), F.lit("bad_uptime"))))
                .otherwise(F.concat(_arr(F.when(F.col("bad_uptime"), F.lit("bad_uptime")),
                                         F.when(F.col("replaced"), F.lit("ts_replaced_by_gateway"))),
                                    F.col("field_warnings"))))
    record = ["device_id", "seq", "uptime_s", "ts_ms", "ts", "ts_source", "clock_skew_ms"] + \
        catalog.CHECKED_FIELDS
    df = df.drop("_read").withColumn("ok", sensor_ok).withColumn("errors", errors).withColumn("warnings", warnings)
    return df.withColumns({c: F.when(F.col("ok"), F.col(c)) for c in record})


def validation_output(validated: DataFrame) -> DataFrame:
    """The public validation result: one row per telemetry message."""
    return validated.select(
        "arrival", "ok", "errors", "warnings", "device_id", "seq", "uptime_s", "ts_ms", "ts_source",
        "clock_skew_ms", *catalog.CHECKED_FIELDS)
