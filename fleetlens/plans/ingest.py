"""Ingest: raw broker messages to stored readings, events, rejections and latency metrics.

One plan for the whole fleet. Routing and validation are narrow projections over the scan; the
only shuffle is the sequence fold's repartition by ``device_id``. Every output table is a
projection of two frames: ``classified`` (accepted telemetry with its sequence status and RTT) and
``refused`` (rejected telemetry). When several outputs are written, the validated messages and
``classified`` are first written to the shared checkpoint folder, so that each sink reads them without
validating or folding again, and a lost executor does not force the fold to run again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators import routing, sequence, validate

# Warnings that do not count as a dropped field.
TIME_WARNING = "ts_replaced_by_gateway"


@dataclass
class IngestFrames:
    routed: DataFrame
    validated: DataFrame
    accepted: DataFrame
    pongs: DataFrame
    refused: DataFrame
    fold: Callable[[DataFrame, DataFrame], DataFrame]

    @cached_property
    def classified(self) -> DataFrame:
        """Accepted telemetry with its sequence status and round-trip time."""
        return self.fold(self.accepted, self.pongs)


def build(envelopes: DataFrame, rules: dict[str, dict], org: str = "halden",
          group: str = "g07", fold=None) -> IngestFrames:
    """The ingest plan's frames, lazily. Batch classification counts the devices' rows when it is first asked for.

    ``fold`` classifies accepted telemetry given the kept pongs; the default is the batch fold
    (:func:`fleetlens.operators.sequence.sequence_fold`); streams pass their stateful variant.
    """
    if "proc_ms" not in envelopes.columns:
        envelopes = envelopes.withColumn("proc_ms", F.lit(None).cast("double"))
    if "write_ms" not in envelopes.columns:
        envelopes = envelopes.withColumn("write_ms", F.lit(None).cast("double"))
    routed = routing.route_messages(envelopes, org, group)
    tele = routed.where(F.col("channel") == "telemetry")
    validated = validate.validate_messages(tele, rules)
    accepted, refused = split_validated(validated)
    pongs = routing.rtt_samples(routed)
    sizes = tele.select(F.col("topic_device").alias("device_id"), "recv_ms")
    return IngestFrames(routed, validated, accepted, pongs, refused, fold or partial(sequence.sequence_fold, sizes=sizes))


VALIDATED_COLUMNS = ["arrival", "topic", "topic_device", "device_group", "recv_ms", "payload", "proc_ms", "write_ms", "ok",
                     "errors", "warnings", "device_id", "seq", "uptime_s", "ts_ms", "ts", "ts_source", "clock_skew_ms",
                     *catalog.CHECKED_FIELDS]


def _accepted_columns() -> list[str | Column]:
    other_warn = F.array_remove("warnings", TIME_WARNING)
    return ["device_group", "recv_ms", "seq", "uptime_s", "ts_ms", "ts", "ts_source", "clock_skew_ms",
            *catalog.CHECKED_FIELDS, "proc_ms", "write_ms", F.size(other_warn).cast("long").alias("n_warnings"),
            F.when(F.size(other_warn) > 0, F.array_join(other_warn, ";")).alias("detail")]


def with_refused(validated: DataFrame) -> DataFrame:
    """Accepted and refused telemetry as rows of one table, told apart by ``refused``, so that both come from one
    validation. What only refused messages need is NULL for the others."""
    refused = ~F.col("ok")
    return validated.select(
        "arrival", F.when(refused, routing.device_or_unknown()).otherwise(F.col("device_id")).alias("device_id"),
        *_accepted_columns(), refused.alias("refused"), F.when(refused, F.col("topic")).alias("topic"),
        F.when(refused, F.array_join("errors", ",")).alias("reason"), F.when(refused, F.col("payload")).alias("payload"))


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and refused telemetry of validated messages, which need the ``VALIDATED_COLUMNS``."""
    accepted = validated.where(F.col("ok")).select("arrival", "device_id", *_accepted_columns())
    refused = (validated.where(~F.col("ok"))
               .select("arrival", "topic", "recv_ms",
                       F.array_join("errors", ",").alias("reason"), "payload",
                       routing.device_or_unknown().alias("device_id")))
    return accepted, refused


def stored(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") != "duplicate")


def raw_points(classified: DataFrame) -> DataFrame:
    """Stored readings: accepted, non-duplicate messages, in the ``sensor_raw`` layout."""
    return stored(classified).select(
        "device_id", "device_group", "ts_source", "ts", "seq", "uptime_s",
        *catalog.CHECKED_FIELDS,
        F.when(F.col("ts_source") == "device", (F.col("recv_ms") - F.col("ts_ms")).cast("double"))
        .alias("net_latency_ms"),
        F.coalesce(F.col("proc_ms"), F.lit(0.0)).alias("proc_latency_ms"),
        "arrival")


def _event(kind: Column, count: Column, seq: Column, lost: Column, detail: Column) -> Column:
    return F.struct(kind.alias("kind"), count.cast("long").alias("count"),
                    seq.cast("long").alias("seq"), lost.cast("long").alias("lost"),
                    detail.cast("string").alias("detail"))


def quality_events(classified: DataFrame) -> DataFrame:
    """Delivery events: one per duplicate, gap, restart or out_of_order, plus field_dropped."""
    st = F.col("status")
    null = F.lit(None)
    seq_ev = (F.when(st == "duplicate", _event(st, F.lit(1), F.col("seq"), null, null))
              .when(st.isin("gap", "restart", "out_of_order"),
                    _event(st, F.lit(1), F.col("seq"), F.col("lost"), null)))
    drop_ev = F.when((st != "duplicate") & (F.col("n_warnings") > 0),
                     _event(F.lit("field_dropped"), F.col("n_warnings"), null, null,
                            F.col("detail")))
    events = F.filter(F.array(seq_ev, drop_ev), lambda e: e.isNotNull())
    return (classified.where(st.isin("duplicate", "gap", "restart", "out_of_order")
                             | (F.col("n_warnings") > 0))
            .select("arrival", "device_id", F.timestamp_millis("recv_ms").alias("ts"),
                    F.explode(events).alias("e"))
            .select("arrival", "device_id", "e.kind", "ts", "e.count", "e.seq", "e.lost",
                    "e.detail"))


def latency_metrics(classified: DataFrame) -> DataFrame:
    """Per stored message with a successful write: network, processing, write and e2e latency."""
    proc = F.coalesce(F.col("proc_ms"), F.lit(0.0))
    write = F.coalesce(F.col("write_ms"), F.lit(0.0))
    clock_net = F.when(F.col("ts_source") == "device",
                       (F.col("recv_ms") - F.col("ts_ms")).cast("double"))
    net = F.when(F.col("rtt_ms").isNotNull(), F.col("rtt_ms") / 2).otherwise(clock_net)
    return (stored(classified).where(write >= 0)
            .select("arrival", "device_id", F.lit("write").alias("kind"),
                    F.timestamp_millis("recv_ms").alias("ts"), "seq",
                    net.alias("net_ms"), proc.alias("proc_ms"), write.alias("write_ms"),
                    (net + proc + write).alias("e2e_ms"), clock_net.alias("clock_net_ms"),
                    F.col("clock_skew_ms").cast("double").alias("clock_skew_ms")))


def rtt_metrics(pongs: DataFrame, *extra: str) -> DataFrame:
    """Kept round-trip samples in the ``pipeline_metrics`` layout (kind ``rtt``), with ``extra`` columns."""
    return pongs.select(*extra, "device_id", F.lit("rtt").alias("kind"), "ts",
                        F.lit(None).cast("long").alias("seq"), "rtt_ms",
                        *[F.lit(None).cast("double").alias(c) for c in
                          ["net_ms", "proc_ms", "write_ms", "e2e_ms", "clock_net_ms",
                           "clock_skew_ms"]])


def dead_letters(refused: DataFrame) -> DataFrame:
    """Refused telemetry with its reason and the payload exactly as received."""
    return refused.select("arrival", "topic", "recv_ms", "reason", "payload", "device_id")


def rejected_points(refused: DataFrame, *extra: str) -> DataFrame:
    """One ``rejected`` point per refused message, at its receive time, with ``extra`` columns."""
    return refused.select(*extra, "device_id", F.col("reason").alias("kind"),
                          F.timestamp_millis("recv_ms").alias("ts"),
                          F.lit(1).cast("long").alias("count"))


def outcomes(frames: IngestFrames) -> DataFrame:
    """One outcome row per telemetry message: rejected, duplicate or stored."""
    acc = frames.classified.select(
        "arrival", "device_id",
        F.when(F.col("status") == "duplicate", "duplicate").otherwise("stored").alias("outcome"),
        F.col("status").alias("seq_status"), F.col("lost").cast("long").alias("lost"),
        F.lit(None).cast("string").alias("reason"),
        F.col("n_warnings").cast("long").alias("n_warnings"))
    rej = frames.refused.select(
        "arrival", "device_id", F.lit("rejected").alias("outcome"),
        F.lit(None).cast("string").alias("seq_status"), F.lit(None).cast("long").alias("lost"),
        "reason", F.lit(None).cast("long").alias("n_warnings"))
    return acc.unionByName(rej)


def counters(frames: IngestFrames) -> DataFrame:
    """Totals of an ingest run in one row, from a single aggregate over the outcome rows."""
    o = F.col("outcome")
    st = F.col("seq_status")
    return outcomes(frames).agg(
        F.count(F.lit(1)).cast("long").alias("received"),
        F.count_if(o == "rejected").cast("long").alias("rejected"),
        F.count_if(st == "duplicate").cast("long").alias("duplicate"),
        F.count_if(st == "gap").cast("long").alias("gap"),
        F.count_if(st == "restart").cast("long").alias("restart"),
        F.count_if(st == "out_of_order").cast("long").alias("out_of_order"),
        F.coalesce(F.sum("lost"), F.lit(0)).cast("long").alias("lost_packets"),
        F.coalesce(F.sum(F.when(o == "stored", F.col("n_warnings"))), F.lit(0))
        .cast("long").alias("field_warnings"),
        F.count_if(o == "stored").cast("long").alias("stored"))
