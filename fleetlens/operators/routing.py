"""Message routing: keep one group's broker messages and split them by channel.

Topics look like ``<org>/iot/<group>/<device>/<channel>``. Routing is a narrow projection and
filter, so it fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import jsonx

INBOUND_CHANNELS = ["telemetry", "status", "pong"]


def route_messages(envelopes: DataFrame, org: str = "halden", group: str = "g07") -> DataFrame:
    """Keep messages of one org and group on the inbound channels.

    A topic must have exactly five '/'-separated segments, the first three being ``org``, ``iot``
    and ``group``, the fifth one of the inbound channels; matching is exact. Adds ``channel`` and
    ``topic_device`` (the fourth segment, possibly empty) and keeps every envelope column.
    """
    parts = F.split(F.col("topic"), "/", -1)
    return (envelopes
            .where((F.size(parts) == 5)
                   & (F.get(parts, 0) == org) & (F.get(parts, 1) == "iot")
                   & (F.get(parts, 2) == group)
                   & F.get(parts, 4).isin(INBOUND_CHANNELS))
            .withColumn("channel", F.get(parts, 4))
            .withColumn("topic_device", F.get(parts, 3))
            .withColumn("device_group", F.get(parts, 2)))


def device_or_unknown(topic_device: str = "topic_device") -> F.Column:
    """The topic's device, or 'unknown' when that segment is empty."""
    c = F.col(topic_device)
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def status_events(routed: DataFrame) -> DataFrame:
    """Status messages as quality events of kind ``status_<text>``, the text taken verbatim."""
    return (routed.where(F.col("channel") == "status")
            .select("arrival",
                    device_or_unknown().alias("device_id"),
                    F.concat(F.lit("status_"), F.col("payload")).alias("kind"),
                    F.timestamp_millis("recv_ms").alias("ts"),
                    F.lit(1).cast("long").alias("count")))


def _pong_time(v: F.Column) -> F.Column:
    """The ``t`` of a pong, a VARIANT, read as an integer; NULL when it cannot be.

    Accepted: a JSON integer, a JSON decimal truncated toward zero, or a string holding an
    optionally signed decimal integer with surrounding white space.
    """
    t = F.variant_get(v, "$.t", "variant")
    s = F.schema_of_variant(t)
    text = F.try_variant_get(t, "$", "string")
    trimmed = F.regexp_replace(text, "^\\s+|\\s+$", "")
    from_text = F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("long"))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return (F.when(~is_object, F.lit(None).cast("long"))
            .when(s == "BIGINT", F.try_variant_get(t, "$", "long"))
            .when(s.startswith("DECIMAL") | (s == "DOUBLE"),
                  F.try_variant_get(t, "$", "double").try_cast("long"))
            .when(s == "STRING", from_text))


def rtt_samples(routed: DataFrame, max_rtt_ms: float = 60000.0) -> DataFrame:
    """Round-trip times from pong replies: ``recv_ms - t``, kept when ``0 <= rtt < max_rtt_ms``.

    Malformed pongs, and pongs from the future or older than ``max_rtt_ms``, are dropped silently.
    """
    pongs = jsonx.with_parsed(routed.where(F.col("channel") == "pong"), "payload", "v")
    pongs = jsonx.computed_once(pongs.select("arrival", "recv_ms", device_or_unknown().alias("device_id"), "v"),
                                _pong_time(F.col("v")), "t")
    rtt = F.try_subtract(F.col("recv_ms"), F.col("t")).cast("double")
    return (pongs.where(F.col("t").isNotNull())
            .withColumn("rtt_ms", rtt)
            .where((F.col("rtt_ms") >= 0) & (F.col("rtt_ms") < max_rtt_ms))
            .select("arrival", "device_id", F.timestamp_millis("recv_ms").alias("ts"), "rtt_ms",
                    "recv_ms"))
