"""A store filled, preprocessed and expired by runs that share only its folder; backfills of a time range."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from fleetlens import catalog, jobs, session
from fleetlens.sources import maintenance
from tests.compare import assert_same_rows

EXPIRE = """
import datetime as dt, sys
from fleetlens import session
from fleetlens.plans import lifecycle
spark = session.local_session(cores=2, shuffle_partitions=2)
days = {"sensor_raw": 0, "quality_event": 7, "rejected": 7, "pipeline_metrics": 7, "sensor_processed": 7}
lifecycle.expire(spark, sys.argv[1], days, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
"""


def _records(df):
    return [r.asDict() for r in df.collect()]


def test_repeated_runs_give_the_same_store(spark, data_dir):
    root, where = os.path.join(data_dir, "odd"), session.new_work_dir(spark, "test-store")
    first = jobs.store_lifecycle(spark, root, where)
    rows = _records(first)
    assert {r["measurement"] for r in rows} == set(catalog.MEASUREMENTS)
    assert all(0 < r["written"] and r["points"] <= r["written"] for r in rows)
    assert_same_rows(_records(jobs.store_lifecycle(spark, root, where)), rows, first.columns)
    stored = maintenance.read(spark, where, "sensor_raw")
    assert stored.count() == stored.select("device_id", "device_group", "ts_source", "ts").distinct().count()
    # Another process, which knows nothing but the folder, can empty the store.
    subprocess.run([sys.executable, "-c", EXPIRE, where], check=True, timeout=300,
                   cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert [maintenance.read(spark, where, name).count() for name in catalog.MEASUREMENTS] == [0] * 5


def test_backfill_of_one_device_rule_and_method_is_part_of_the_whole(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    whole = jobs.backfill_processed(spark, root)
    device = whole.agg(F.min("device_id")).first()[0]
    part = whole.where((F.col("device_id") == device) & (F.col("rule") == "1min") & (F.col("outlier_method") == "zscore"))
    alone = jobs.backfill_processed(spark, root, device=device, rules=["1min"], methods=["zscore"])
    assert part.count() > 0
    assert_same_rows(_records(alone), _records(part), whole.columns)


def test_ingest_stores_what_it_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    outcomes = {r["outcome"]: r["count"] for r in jobs.ingest_run(spark, root).groupBy("outcome").count().collect()}
    totals = jobs.ingest_counters(spark, root).first()
    assert outcomes["stored"] == totals["stored"] and outcomes["rejected"] == totals["rejected"]
