"""Preprocessing steps on short series whose results are worked out by hand."""

import datetime as dt

import pytest

from fleetlens.operators import cleaning, features, gaps, outliers, resample
from fleetlens.sources import tables

DAY = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
FIELD = ["temperature"]


def _series(spark, values, step=30):
    rows = [("d1", DAY + dt.timedelta(seconds=i * step), i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "device_id string, ts timestamp, arrival long, temperature double")


def _column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


@pytest.fixture(scope="module")
def rules(spark):
    return {"temperature": tables.rules_by_field(spark, tables.field_rules(spark))["temperature"]}


def test_first_arrival_of_a_time_stays(spark):
    rows = [("d1", DAY, 2, 7.0), ("d1", DAY, 1, 5.0), ("d2", DAY, 3, 9.0)]
    frame = spark.createDataFrame(rows, "device_id string, ts timestamp, arrival long, temperature double")
    assert sorted(r["arrival"] for r in cleaning.dedupe_timestamps(frame).collect()) == [1, 3]


def test_values_outside_three_half_quartile_ranges_are_masked(spark, rules):
    # quartiles of 10, 11, 12, 13, 40 are 11 and 13, so the fences are 8 and 16
    masked = outliers.mask_outliers(_series(spark, [10, 11, 12, 13, 40]), rules, "iqr", 0, FIELD)
    assert _column(masked, "temperature") == [10, 11, 12, 13, None]


def test_buckets_average_and_keep_empty_ones(spark):
    frame = _series(spark, [1, 3, 5, None, None, 9], step=15).where("arrival NOT IN (3, 4)")
    got = resample.resample(frame, "15s", FIELD).orderBy("ts").collect()
    assert [(r["temperature"], r["n_samples"]) for r in got] == [(1, 1), (3, 1), (5, 1), (None, 0), (None, 0), (9, 1)]
    got = resample.resample(frame, "30s", FIELD).orderBy("ts").collect()
    assert [(r["temperature"], r["n_samples"]) for r in got] == [(2, 2), (5, 1), (9, 1)]


def test_gaps_fill_up_to_the_limit_and_edges_by_one(spark):
    frame = resample.resample(_series(spark, [None, None, 1, None, 3, None, None]), "30s", FIELD)
    assert _column(gaps.interpolate_gaps(frame, 3, FIELD), "temperature") == [None, None, 1, 2, 3, None, None]
    assert _column(gaps.edge_fill(frame, 3, FIELD), "temperature") == [None, 1, 1, 2, 3, 3, None]


def test_features_of_a_short_series(spark):
    frame = resample.resample(_series(spark, [2, 4, 9]), "30s", FIELD)
    rolled = features.rolling_stats(frame, 2, FIELD)
    assert _column(rolled, "temperature_rollmean") == [2, 3, 6.5]
    assert _column(rolled, "temperature_rollstd") == pytest.approx([0, 2 ** 0.5, 12.5 ** 0.5])
    assert _column(features.delta(frame, FIELD), "temperature_delta") == [0, 2, 5]


def test_dew_point_is_the_temperature_in_saturated_air(spark):
    frame = spark.createDataFrame([(1, 20.0, 100.0), (2, 20.0, 50.0), (3, None, 50.0)], "k int, temperature double, humidity double")
    got = _column(features.dew_point(frame), "dew_point", "k")
    assert got[:2] == pytest.approx([20.0, 9.26], abs=0.01) and got[2] is None
