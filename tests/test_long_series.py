"""Series split over spans of time, and quantiles split over cells, against plain versions of both."""

import datetime as dt
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.quantiles import exact_quantiles
from fleetlens.operators import asof, outliers
from fleetlens.plans import preprocess

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
RULES = {"temperature": {"min_spread": 0.5}}


def _readings():
    """Made-up readings of one device: busy hours, then spans of six hours with only one to three readings."""
    chosen = random.Random(4)
    hours = [i / 9 for i in range(150)] + [18.5, 25, 26, 27, 31, 37, 38, 43] + [48 + i / 20 for i in range(200)]
    return [(START + dt.timedelta(hours=h), None if chosen.random() < 0.1 else chosen.choice([20, 21, 22, 60]) + chosen.random())
            for h in hours]


def _frame(values, i, reach=7):
    return [x for x in values[max(0, i - reach):i + reach + 1] if x is not None]


def test_rolling_fences_reach_across_spans(spark):
    readings = _readings()
    frame = spark.createDataFrame([("d1", ts, i, x) for i, (ts, x) in enumerate(readings)],
                                  "device_id string, ts timestamp, arrival long, temperature double")
    values = [x for _, x in readings]
    got = outliers.rolling_flags(frame, RULES, "iqr", 15, ["temperature"]).orderBy("ts").collect()
    for i, row in enumerate(got):
        q1, q3 = np.percentile(_frame(values, i), [25, 75])
        spread = 1.5 * max(q3 - q1, 0.5)
        assert (row["lo"], row["hi"]) == pytest.approx((q1 - spread, q3 + spread))
    got = outliers.rolling_flags(frame, RULES, "zscore", 15, ["temperature"]).orderBy("ts").collect()
    medians = [float(np.median(_frame(values, i))) for i in range(len(values))]
    residuals = [None if x is None else abs(x - m) for x, m in zip(values, medians)]
    for i, row in enumerate(got):
        spread = 3 * max(1.4826 * float(np.median(_frame(residuals, i))), 0.5)
        assert (row["med"], row["hi"]) == pytest.approx((medians[i], medians[i] + spread))
    assert len(got) == len(values)


@pytest.mark.parametrize("method", outliers.METHODS)
def test_code_of_fences_is_short_enough_to_be_compiled(spark, capsys, method):
    frame = spark.createDataFrame([], "device_id string, ts timestamp, arrival long, " + ", ".join(f"{f} double" for f in catalog.SENSOR_FIELDS))
    rules = {f: {"min_spread": 0.5} for f in catalog.SENSOR_FIELDS}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its code before it runs
    try:
        outliers.add_rolling_bounds(frame, rules, method).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods


def test_three_values_give_no_fences(spark):
    frame = spark.createDataFrame([("d1", START + dt.timedelta(minutes=i), i, 20.0 if i < 3 else None) for i in range(6)],
                                  "device_id string, ts timestamp, arrival long, temperature double")
    for window in (0, 15):
        found = outliers.add_bounds(frame, RULES, "iqr", window, ["temperature"]).collect()
        assert [(r["temperature_lo"], r["temperature_is_outlier"]) for r in found] == [(None, False)] * 6


def test_exact_quantiles_of_each_group(spark):
    chosen, wanted = random.Random(8), [0.0, 0.25, 0.5, 0.99, 1.0]
    groups = {"a": [chosen.gauss(0, 100) for _ in range(501)], None: [round(chosen.gauss(5, 2)) + 0.0 for _ in range(300)], "one": [7.0]}
    frame = spark.createDataFrame([(k, x) for k, xs in groups.items() for x in [*xs, None]], "name string, value double")
    got = {r["name"]: r["quantiles"] for r in exact_quantiles(frame, ["name"], wanted).collect()}
    assert got.keys() == groups.keys()
    for k, xs in groups.items():
        assert got[k] == pytest.approx(np.quantile(xs, wanted).tolist())


def test_nearest_bucket_lies_in_the_next_span(spark):
    at = lambda minutes: START + dt.timedelta(hours=6, minutes=minutes)
    raw = spark.createDataFrame([("d1", at(-1), 1, 5.0), ("d1", at(-20), 2, 6.0), ("d1", at(2), 3, 7.0)],
                                "device_id string, ts timestamp, arrival long, temperature double")
    buckets = spark.createDataFrame([("d1", "30s", "iqr", at(1), 9.0), ("d1", "30s", "iqr", at(-2), 8.0)],
                                    "device_id string, rule string, outlier_method string, ts timestamp, temperature double")
    found = asof.nearest_processed(raw, buckets, fields=["temperature"]).collect()
    assert {r["arrival"]: r["matched_value"] for r in found} == {1: 8.0, 2: None, 3: 9.0}


def test_buckets_of_many_devices_are_not_joined_into_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(preprocess, "PARTITION_ROWS", 50)
    # Made-up readings: 200 devices with four each.
    raw = spark.createDataFrame([(f"d{i % 200}", START + dt.timedelta(seconds=40 * (i // 200)), i, 20.0 + i % 7) for i in range(800)],
                                "device_id string, ts timestamp, arrival long, temperature double")
    raw = raw.withColumns({f: F.lit(None).cast("double") for f in preprocess.FIELDS if f != "temperature"})
    assert preprocess.bucket_partitions(raw) == 17
    dealt = preprocess.filled_buckets(raw, partitions=17)
    rows = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) == 17 and max(r["count"] for r in rows) < 200
    joined = preprocess.filled_buckets(raw)
    assert dealt.exceptAll(joined).isEmpty() and joined.exceptAll(dealt).isEmpty()
