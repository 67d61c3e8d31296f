"""Ingest rules on hand-worked messages. All payloads are made up for these tests."""

import json
import re

import pytest

from fleetlens.operators import routing, validate
from fleetlens.sources import tables

NOW = 1_800_000_000_000
GOOD = {"device_id": "d1", "seq": 5, "ts": NOW - 100, "uptime_s": 9, "temperature": 20.5, "rssi": -60}


def _telemetry(spark, payloads):
    rows = [(i, "telemetry", "d1", NOW, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "arrival long, channel string, topic_device string, recv_ms long, payload string")


@pytest.mark.parametrize("payload, error", [
    (json.dumps(GOOD), None),
    ("  " + json.dumps(GOOD) + "\n", None),
    ('{"a":1}}', "invalid_json"),
    ('{"a":1} {"b":2}', "invalid_json"),
    ("12 34", "invalid_json"),
    ("1],[2", "invalid_json"),
    ('{"a":1},"end of payload"] junk', "invalid_json"),
    ("", "invalid_json"),
    ('{"a":', "invalid_json"),
    ("42", "not_object"),
    ("null", "not_object"),
    ("[1]", "not_object"),
])
def test_payload_is_one_json_object(spark, payload, error):
    assert validate.parse_payloads(_telemetry(spark, [payload])).first()["parse_error"] == error


def test_validation_runs_in_generated_code(spark, capsys):
    rules = tables.rules_by_field(spark, tables.field_rules(spark))
    validate.validate_messages(_telemetry(spark, [json.dumps(GOOD)]).where("recv_ms > 0"), rules).explain()
    steps = re.findall(r"^[ :+-]*(\*\(\d+\) )?(?:Project|Generate) ", capsys.readouterr().out, re.M)
    assert len(steps) > 2 and all(steps)


def test_messages_are_accepted_or_refused_for_each_reason(spark):
    changed = [({}, True, []), ({"device_id": "d 1"}, False, ["bad_device_id"]),
               ({"device_id": "d2"}, False, ["device_id_topic_mismatch"]), ({"seq": -1}, False, ["bad_seq"]),
               ({"seq": True}, False, ["bad_seq"]), ({"seq": 1.0}, False, ["bad_seq"]),
               ({"temperature": None}, False, ["no_valid_sensor_value"]),
               ({"temperature": 999}, False, ["no_valid_sensor_value"]), ({"rssi": 31}, True, []),
               ({"uptime_s": "x"}, True, [])]
    frame = _telemetry(spark, [json.dumps(GOOD | change) for change, _, _ in changed])
    rules = tables.rules_by_field(spark, tables.field_rules(spark))
    got = {r["arrival"]: r for r in validate.validate_messages(frame, rules).collect()}
    for i, (change, ok, errors) in enumerate(changed):
        assert (got[i]["ok"], list(got[i]["errors"])) == (ok, errors), change


def test_round_trip_needs_a_whole_json_object(spark):
    payloads = [f'{{"t":{NOW - 50}}}', f'{{"t":{NOW - 50}}} junk', f'{{"t":"{NOW - 20}"}}', '{"t":null}',
                f'{{"t":{NOW + 5}}}', f'{{"t":{NOW - 60_000}}}']
    frame = _telemetry(spark, payloads).replace("telemetry", "pong", "channel")
    assert {r["arrival"]: r["rtt_ms"] for r in routing.rtt_samples(frame).collect()} == {0: 50.0, 2: 20.0}


def test_all_rules_of_a_long_catalogue_are_read(spark):
    rules = spark.range(1500).selectExpr("concat('f', id) AS field", "0.0 AS lo", "1.0 AS hi")
    assert len(tables.rules_by_field(spark, rules)) == 1500


def test_choosing_accepted_messages_reads_each_key_once(spark):
    rules = tables.rules_by_field(spark, tables.field_rules(spark))
    chosen = validate.validate_messages(_telemetry(spark, [json.dumps(GOOD)]), rules).where("ok").select("device_id", "seq", "temperature")
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$.{key}, {kind}Type, false") for key, kind in (("device_id", "String"), ("seq", "Long"), ("temperature", "Double"))
            ] == [1, 1, 1]
