"""Silences of devices, reported as they happen: when a device went offline, and when it came back.

The state of a device is its stretches of readings: times between which it was never silent for longer than
allowed. It is a map, so a batch rewrites only the stretches it touches. A reading, however late, either lies
within a stretch, lengthens one, joins two or starts one; a device's silences are what lies between its
stretches. A batch emits the silences that it changed, and marks those that no longer hold as gone. For the
latest stretch a timer, kept with the state across restarts, reports the silence when it is due, without new
input. After a restart, Spark looks at timers from the first new reading of any device on. Neither the order of readings nor the size of batches changes what is known in the end.

The session needs the RocksDB state store (:data:`STATE_STORE`).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from fleetlens.operators.monitor import ONLINE_AGE_S
from fleetlens.streaming import sources

STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
UPDATES = "device_id string, last_us long, last_seq long, back_us long, gone boolean"
_COLUMNS = [part.split()[0] for part in UPDATES.split(", ")]


class Silences(StatefulProcessor):
    """Keeps each device's stretches: from their first reading's time to the last one's, with its arrival and number."""

    def __init__(self, silent_us: int, as_of_us: int | None):
        self.silent_us, self.as_of_us = silent_us, as_of_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stretches = handle.getMapState("stretches", "first_us long", "last_us long, arrival long, seq long")

    def _known(self) -> dict[int, tuple]:
        return {int(k[0]): tuple(int(x) for x in v) for k, v in self.stretches.iterator()}

    def _now(self, timers) -> int:
        return timers.getCurrentProcessingTimeInMs() * 1000 if self.as_of_us is None else self.as_of_us

    def _silences(self, stretches: dict[int, tuple], now: int) -> dict[int, tuple]:
        """The number of the last reading before each silence, and the time of the first one after it or None."""
        first = sorted(stretches)
        return {stretches[a][0]: (stretches[a][2], b) for a, b in zip(first, [*first[1:], None])
                if stretches[a][0] + self.silent_us <= now}

    def _merged(self, stretches: dict[int, tuple], readings: pd.DataFrame) -> dict[int, tuple]:
        """The stretches with more readings, each a stretch of its own at first."""
        new = [(int(t), (int(t), int(a), int(s))) for t, a, s in readings[["ts_us", "arrival", "seq"]].itertuples(index=False)]
        merged: dict[int, tuple] = {}
        first = None
        for start, end in sorted([*stretches.items(), *new]):
            if first is not None and start <= merged[first][0] + self.silent_us:
                merged[first] = max(merged[first], end)
            else:
                first = start
                merged[first] = end
        return merged

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = stretches = self._known()
        for readings in rows:
            stretches = self._merged(stretches, readings)
        for first in before.keys() - stretches.keys():
            self.stretches.removeKey((first,))
        for first, end in stretches.items():
            if before.get(first) != end:
                self.stretches.updateValue((first,), end)
        now = self._now(timerValues)
        if self.as_of_us is None:
            self._watch(stretches[max(stretches)][0], now)
        yield self._changes(key[0], self._silences(before, now), self._silences(stretches, now))

    def _watch(self, last_us: int, now: int) -> None:
        """Keep one timer, for the silence that follows the latest reading."""
        due = -(-(last_us + self.silent_us) // 1000)
        for timer in list(self.handle.listTimers()):
            if timer != due:
                self.handle.deleteTimer(timer)
        if due * 1000 > now:
            self.handle.registerTimer(due)

    def _changes(self, device: str, before: dict[int, tuple], after: dict[int, tuple]) -> pd.DataFrame:
        rows = [(device, last, *after[last], False) for last in after if after[last] != before.get(last)]
        rows += [(device, last, *before[last], True) for last in before.keys() - after.keys()]
        return pd.DataFrame(rows, columns=_COLUMNS).astype({"back_us": "Int64", "gone": bool})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        silences = self._silences(self._known(), self._now(timerValues))
        open_ = {last: told for last, told in silences.items() if told[1] is None}
        yield self._changes(key[0], {}, open_)

    def close(self) -> None:
        pass


def silence_updates(raw: DataFrame, as_of: dt.datetime | None = None, silent_s: float = ONLINE_AGE_S) -> DataFrame:
    """Silences that each micro-batch or timer changed. ``as_of`` fixes the clock and leaves out later readings."""
    from fleetlens.session import ship_package
    ship_package(raw.sparkSession)
    as_of_us = None if as_of is None else int(as_of.timestamp() * 1_000_000)
    readings = raw.select("device_id", F.unix_micros("ts").alias("ts_us"), "arrival", F.coalesce("seq", F.lit(-1)).alias("seq"))
    if as_of_us is not None:
        readings = readings.where(F.col("ts_us") <= as_of_us)
    # With timers Spark runs a batch at every trigger, so a replay with a fixed clock goes without them.
    return readings.groupBy("device_id").transformWithStateInPandas(
        Silences(int(silent_s * 1_000_000), as_of_us), UPDATES, "Update", "ProcessingTime" if as_of is None else "None")


def start(raw: DataFrame, out_root: str, checkpoint: str, as_of: dt.datetime | None = None, trigger: dict | None = None,
          silent_s: float = ONLINE_AGE_S):
    """Start reporting silences over a streaming DataFrame of readings; returns the query."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sources.write_batch(batch, out_root, "silences", batch_id)

    return (silence_updates(raw, as_of, silent_s).writeStream.foreachBatch(write).outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def silences(spark: SparkSession, out_root: str, silent_s: float = ONLINE_AGE_S) -> DataFrame:
    """All silences that hold by now: ``device_id``, ``last_ts``, ``last_seq``, ``offline_at`` and ``back_at``."""
    updates = spark.read.parquet(os.path.join(out_root, "silences"))
    newest = updates.groupBy("device_id", "last_us").agg(
        F.max_by(F.struct("last_seq", "back_us", "gone"), "batch_id").alias("r")).where("NOT r.gone")
    return newest.select(
        "device_id", F.timestamp_micros("last_us").alias("last_ts"), F.when(F.col("r.last_seq") >= 0, F.col("r.last_seq")).alias("last_seq"),
        F.timestamp_micros(F.col("last_us") + int(silent_s * 1_000_000)).alias("offline_at"),
        F.timestamp_micros("r.back_us").alias("back_at"))
