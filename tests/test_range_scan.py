"""Ranges of raw readings given by instants and by look-backs."""

import os

from fleetlens import jobs


def test_look_back_ends_at_its_reference_time(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ids = lambda **options: [r["arrival"] for r in jobs.range_scan(spark, root, **options).collect()]
    expected = ids(start="2026-11-03T12:00:00", stop="2026-11-03T18:00:00")
    assert expected and ids(start="6h", as_of="2026-11-03T18:00:00") == expected
    assert ids() == ids(start="2026-11-03T00:00:00", stop="2026-11-03T06:00:00")
