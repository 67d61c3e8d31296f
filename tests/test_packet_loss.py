"""Packets lost per device, on messages made up for the test, against plain sets of numbers."""

import random

from fleetlens.operators import loss

START = 1_800_000_000
SCHEMA = "device_id string, seq long, uptime_s long, recv_ms long, ts_source string, ts_ms long, clock_skew_ms long"


def message(device, start, seq, late_s=0, uptime=True, clock=True):
    """A message sent 5 s after the one before it and received ``late_s`` later."""
    sent = (start + 5 * seq) * 1000
    received = sent + late_s * 1000 + 40
    on_time = clock and late_s <= 30
    return (device, seq, 5 * seq if uptime else None, received, "device" if on_time else "gateway",
            sent if on_time else received, None if on_time or not clock else received - sent)


def test_only_numbers_that_never_came_are_lost(spark):
    chance = random.Random(5)
    rows, expected = [], {}
    for device in ("a", "b", "c"):
        lost = received = 0
        for start in (START, START + 40_000):  # the device restarts and counts from 0 again
            numbers = [n for n in range(3000) if chance.random() < 0.9]
            lost += numbers[-1] - numbers[0] + 1 - len(numbers)
            received += len(numbers)
            for n in numbers:
                known = chance.random() < 0.95
                late = chance.choice([0] * 9 + [7, 5000, 90_000]) if known else 0  # some only after the next restart
                rows.append(message(device, start, n, late, uptime=known))
            rows += [message(device, start, n, 60) for n in numbers[::50]]  # re-sent
        expected[device] = (2, received, lost)
    rows += [message("unset", START, n, clock=False) for n in (3, 4, 8)]
    rows += [message("no uptime", START, n, uptime=False) for n in (0, 0, 2)]
    expected |= {"unset": (1, 3, 3), "no uptime": (1, 2, 1)}
    chance.shuffle(rows)
    got = loss.true_packet_loss(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["device_id"]: (r["starts"], r["received"], r["lost"]) for r in got} == expected
    assert all(abs(r["loss_pct"] - 100 * r["lost"] / (r["lost"] + r["received"])) < 1e-9 for r in got)
    assert loss.true_packet_loss(spark.createDataFrame([], SCHEMA)).count() == 0
