"""Writing every ingest output to a store."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.llm.shared import written
from fleetlens.operators import routing
from fleetlens.plans import ingest
from fleetlens.sources import maintenance, store


def outputs(frames: ingest.IngestFrames) -> dict[str, DataFrame]:
    """The rows of each stored table, with the ``arrival`` of the message they come from."""
    events = ingest.quality_events(frames.classified).unionByName(
        routing.status_events(frames.routed), allowMissingColumns=True)
    metrics = ingest.latency_metrics(frames.classified).unionByName(
        ingest.rtt_metrics(frames.pongs, "arrival"), allowMissingColumns=True)
    return {"sensor_raw": ingest.raw_points(frames.classified), "quality_event": events,
            "rejected": ingest.rejected_points(frames.refused, "arrival"), "pipeline_metrics": metrics}


def settled(frames: ingest.IngestFrames) -> ingest.IngestFrames:
    """The same frames with validation and classification done once, in written tables."""
    # Only refused messages need their payload from here on.
    payload = F.when(~F.col("ok"), F.col("payload")).alias("payload")
    columns = [payload if c == "payload" else c for c in ingest.VALIDATED_COLUMNS]
    validated = written(frames.validated.select(*columns), "validated")
    accepted, refused = ingest.split_validated(validated)
    done = replace(frames, validated=validated, accepted=accepted, refused=refused, pongs=written(frames.pongs, "pongs"))
    done.classified = written(done.classified, "classified")
    return done


def write_outputs(frames: ingest.IngestFrames, out_root: str, mode: str = "append") -> None:
    """Write sensor_raw, quality_event, rejected, pipeline_metrics and the dead-letter log."""
    for name, rows in outputs(frames).items():
        store.write_measurement(rows if name == "sensor_raw" else rows.drop("arrival"), out_root, name, mode)
    store.write_json_lines(frames.refused.select("recv_ms", "topic", "reason", "payload"),
                           f"{out_root}/dead_letters", mode)


def merge_outputs(spark: SparkSession, frames: ingest.IngestFrames, out_root: str) -> None:
    """Merge all ingest outputs into a store's tables, where rows of equal tags and time are one row.

    Each field keeps the value of the latest message that had one, so ingesting messages again changes nothing.
    """
    for name, rows in outputs(settled(frames)).items():
        keys = [c for c in rows.columns if c in catalog.TAG_COLUMNS] + ["ts"]
        values = [c for c in rows.columns if c not in keys and c != "arrival"]
        maintenance.upsert(spark, out_root, name, rows, keys, values, order="arrival")


def run(spark: SparkSession, frames: ingest.IngestFrames, out_root: str) -> DataFrame:
    """Classify once, write all outputs, return outcomes."""
    frames = settled(frames)
    write_outputs(frames, out_root)
    outcomes = ingest.outcomes(frames)
    outcomes.write.mode("overwrite").parquet(f"{out_root}/outcomes")
    return spark.read.parquet(f"{out_root}/outcomes")
