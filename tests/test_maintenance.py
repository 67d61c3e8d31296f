"""Store maintenance on a few made-up readings."""

import datetime as dt

from fleetlens import session
from fleetlens.sources import maintenance

SCHEMA = "device_id string, ts timestamp, temperature double, humidity double, arrival long"
KEYS, VALUES = ["device_id", "ts"], ["temperature", "humidity"]


def at(day, hour=0):
    return dt.datetime(2026, 11, day, hour, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((r["device_id"], r["ts"].day, r["temperature"], r["humidity"], r["arrival"]) for r in df.collect())


def readings(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_writing_rows_again_changes_nothing(spark):
    root = session.new_work_dir(spark, "test-upsert")
    first, second = ("a", at(2), 1.0, 5.0, 1), ("a", at(2), 2.0, None, 2)
    maintenance.create_store(spark, root, {"t": readings(spark).limit(0)})
    for batch in ([first], [second], [first], [first, second], [("b", at(3), 7.0, 7.0, 9)]):
        maintenance.upsert(spark, root, "t", readings(spark, *batch), KEYS, VALUES, order="arrival")
    assert rows(maintenance.read(spark, root, "t")) == [("a", 2, 2.0, 5.0, 2), ("b", 3, 7.0, 7.0, 9)]


def test_old_and_deleted_rows_go_and_the_table_stays_readable(spark):
    root = session.new_work_dir(spark, "test-expire")
    data = readings(spark, ("a", at(2), 1.0, 1.0, 1), ("a", at(3, 1), 2.0, 2.0, 2), ("b", at(3, 9), 3.0, 3.0, 3))
    maintenance.create_store(spark, root, {"t": data})
    before = maintenance.read(spark, root, "t")
    maintenance.expire(spark, root, "t", at(3, 1))
    assert before.count() == 3  # a reader keeps the table as it was when it started
    assert maintenance.superseded(spark, root, "t").count() == 2
    assert rows(maintenance.read(spark, root, "t")) == [("a", 3, 2.0, 2.0, 2), ("b", 3, 3.0, 3.0, 3)]
    maintenance.delete_range(spark, root, "t", at(3), at(4), device="a")
    assert rows(maintenance.read(spark, root, "t")) == [("b", 3, 3.0, 3.0, 3)]
    maintenance.delete_range(spark, root, "t", at(1), at(9))
    emptied = maintenance.read(spark, root, "t")
    assert (emptied.count(), emptied.columns) == (0, data.columns)


def test_first_rows_of_equal_keys_merge_without_stored_ones(spark):
    new = spark.createDataFrame([("d1", 1.0, None), ("d1", None, 2), ("d2", None, None)], "device_id string, a double, b long")
    merged = maintenance.replace_fieldwise(None, new, ["device_id"], ["a", "b"])
    assert sorted(tuple(r) for r in merged.collect()) == [("d1", 1.0, 2), ("d2", None, None)]
