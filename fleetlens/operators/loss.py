"""Packets that never arrived, whatever order the others came in.

A device numbers its messages from its start on. A number is lost if it lies between the smallest and the
largest one received since that start and never came, not even late or re-sent. So what counts is the set of
numbers of each start, which needs no order: it is kept as one bit for each number, 64 to a row, and rows of
the same block merge on every task before and after the shuffle. Neither a device nor a start has to fit into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import session

# Times at which a device seems to have started differ by rounding and clock corrections. Starts further apart
# than this many seconds are different ones.
SAME_START_S = 60
# A device clock before the year 2000 was never set.
CLOCK_SET_MS = 946_684_800_000


def _clock_ms() -> Column:
    """The device's own time of a message, NULL if its clock wasn't set."""
    clock = F.when(F.col("ts_source") == "device", F.col("ts_ms")).otherwise(F.col("recv_ms") - F.col("clock_skew_ms"))
    return F.when(clock >= CLOCK_SET_MS, clock)


def _starts(timed: DataFrame) -> DataFrame:
    """``starts``, each device's start times in ascending order: by its clock, or by receipt if it has none.

    A start has messages with at least two numbers; a single one can stem from a clock that was wrong for a moment.
    """
    seen = timed.where("start_s IS NOT NULL").groupBy("device_id", "clocked", "start_s").agg(
        F.min("seq").alias("low"), F.max("seq").alias("high"))
    earlier = Window.partitionBy("device_id", "clocked").orderBy("start_s")
    apart = F.col("start_s") - F.lag("start_s").over(earlier) > SAME_START_S
    found = (seen.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(earlier))
             .groupBy("device_id", "clocked", "number")
             .agg(F.min("start_s").alias("start_s"), F.min("low").alias("low"), F.max("high").alias("high")).where("low < high"))
    of = lambda clocked: F.array_sort(F.collect_list(F.when(F.col("clocked") == clocked, F.col("start_s"))))
    return (found.groupBy("device_id").agg(of(True).alias("by_clock"), of(False).alias("by_receipt"))
            .select("device_id", F.when(F.size("by_clock") > 0, F.col("by_clock")).otherwise(F.col("by_receipt"))
                    .alias("starts")))


def true_packet_loss(accepted: DataFrame) -> DataFrame:
    """Per device: ``starts`` with messages, distinct numbers ``received``, numbers ``lost`` and ``loss_pct``.

    ``accepted`` has accepted telemetry: ``device_id``, ``seq``, ``uptime_s``, ``recv_ms``, ``ts_source``,
    ``ts_ms`` and ``clock_skew_ms``. A message's uptime and clock tell its start, also if it came hours late.
    Without an uptime (NULL or 0) it belongs to the latest start before it. Messages of a device whose clock was never set
    are placed by their receipt; if they come late, they can seem to stem from a start of their own, and their
    numbers then count as lost. Numbers lost before the first or after the last one received of a start can't be
    known and don't count.
    """
    clock = F.col("clock_ms")
    seconds = F.floor(F.coalesce(clock, F.col("recv_ms")) / 1000)
    timed = accepted.withColumn("clock_ms", _clock_ms()).select(
        "device_id", "seq", clock.isNotNull().alias("clocked"), seconds.alias("at_s"),
        F.when(F.col("uptime_s") > 0, seconds - F.col("uptime_s")).alias("start_s"))
    path = session.new_work_dir(accepted.sparkSession, "numbers")
    timed.write.parquet(path)  # read twice, and much smaller than the messages
    timed = accepted.sparkSession.read.schema(timed.schema).parquet(path)
    latest = F.coalesce("start_s", "at_s") + SAME_START_S
    placed = timed.join(_starts(timed), "device_id", "left").withColumn("latest", latest).withColumn(
        "start", F.expr("greatest(size(filter(starts, s -> s <= latest)), 1)"))
    blocks = placed.groupBy("device_id", "start", F.expr("seq div 64").alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(seq % 64))")).alias("numbers"), F.min("seq").alias("low"), F.max("seq").alias("high"))
    starts = blocks.groupBy("device_id", "start").agg(
        F.sum(F.bit_count("numbers")).alias("received"), (F.max("high") - F.min("low") + 1).alias("sent"))
    received, sent = F.sum("received"), F.sum("sent")
    return starts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("starts"), received.alias("received"), (sent - received).alias("lost"),
        (100.0 * (sent - received) / sent).alias("loss_pct"))
