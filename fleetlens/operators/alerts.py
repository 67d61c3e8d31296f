"""Past threshold alerts: runs of neighbouring values beyond a sensor's threshold.

Whether a value starts a run depends only on the value before it. Readings are therefore split into spans of
time, each ordered for itself; a small table with the first and last value of every span tells how spans
continue one another and how many runs began before. So every alerting value gets the number of its run, and a
run is an aggregation over its values, however many spans it covers. No task holds all readings of a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog, session
from fleetlens.operators import monitor, spans

KEYS = ["device_id", "field"]


def alert_history(raw: DataFrame, rules: dict[str, dict], fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """One row per ``device_id``, ``field`` and ``episode``, a longest run of values beyond the threshold.

    ``raw`` has readings with ``ts`` and ``arrival``, which order them; exact repeated rows count once. Episodes
    are numbered from 1. Returns ``start_ts`` and ``end_ts`` (the first and last value's times), ``n`` values,
    the ``worst`` of them and ``cleared_ts``, the next value's time, NULL if there is none. NULL readings and
    silences neither end nor extend an episode.
    """
    rules = {f: r for f, r in rules.items() if f in fields and r.get("alert_op") and r.get("alert_threshold") is not None}
    values = monitor.long_values(raw, list(rules) or fields, keep=("device_id", "ts", "arrival")).distinct()
    alerting = monitor.alert_condition(F.col("field"), F.col("value"), rules)
    in_span = Window.partitionBy(*KEYS, "span").orderBy("ts", "arrival")
    marked = spans.with_span(values).withColumn("alert", alerting).withColumns({
        "before": F.lag("alert").over(in_span), "next_ts": F.lead("ts").over(in_span)})
    path = session.new_work_dir(raw.sparkSession, "alert-values")
    marked.write.parquet(path)
    marked = raw.sparkSession.read.schema(marked.schema).parquet(path)

    order = F.struct("ts", "arrival")
    begins = F.col("alert") & ~F.col("before")  # NULL for a span's first value, which isn't counted here
    ends = marked.groupBy(*KEYS, "span").agg(
        F.min("ts").alias("first_ts"), F.min_by("alert", order).alias("first"), F.max_by("alert", order).alias("last"),
        F.count_if(begins).alias("begun"))
    by_time = Window.partitionBy(*KEYS).orderBy("span")
    joined = (ends.withColumn("continues", F.coalesce(F.lag("last").over(by_time), F.lit(False)))
              .withColumn("begun", F.col("begun") + (F.col("first") & ~F.col("continues")).cast("long"))
              .select(*KEYS, "span", "continues", F.lead("first_ts").over(by_time).alias("later_ts"),
                      (F.sum("begun").over(by_time) - F.col("begun")).alias("earlier")))
    starts = F.col("alert") & ~F.coalesce("before", "continues")
    numbered = marked.join(joined, [*KEYS, "span"]).withColumn(
        "episode", F.col("earlier") + F.sum(starts.cast("long")).over(in_span))
    worst = monitor.rule_column(F.col("field"), rules, "alert_op", "string") == ">"
    return (numbered.where("alert").groupBy(*KEYS, "episode").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"),
        F.max("value").alias("highest"), F.min("value").alias("lowest"),
        F.max_by(F.coalesce("next_ts", "later_ts"), order).alias("cleared_ts"))
        .select(*KEYS, "episode", "start_ts", "end_ts", "n",
                F.when(worst, F.col("highest")).otherwise(F.col("lowest")).alias("worst"), "cleared_ts"))
