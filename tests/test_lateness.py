"""Watermarks, lateness classes and window firings on a hand-checked case.

One key, 15 s windows, 3 s bound, 60 s allowed lateness.
"""

import pytest
from pyspark.sql import functions as F

from keyedflow.operators import lateness, watermarks

T0 = 1547718000
ROWS = [
    (1, "s", T0 + 199, 35.8),
    (2, "s", T0 + 213, 30.0),
    (3, "s", T0 + 205, 20.0),
    (4, "s", T0 + 273, 31.0),
    (5, "s", T0 + 206, 10.0),
    (6, "s", T0 + 212, 25.0),
]


@pytest.fixture(scope="module")
def labelled(make_readings):
    return watermarks.classify_lateness(make_readings(ROWS), bound_s=3, size_s=15, lateness_s=60, block_size=2)


def test_classes(labelled):
    got = [r["class"] for r in labelled.orderBy("seq").collect()]
    assert got == ["on_time", "on_time", "late_accepted", "on_time", "too_late", "late_accepted"]
    wms = [r["wm"] for r in labelled.orderBy("seq").collect()]
    assert wms[0] is None
    assert int(wms[1].timestamp()) == T0 + 196


def test_firings(labelled):
    out = lateness.window_firings(labelled)
    got = sorted(
        (int(r["window_start"].timestamp()) - T0, r["firing"], r["trigger_seq"], r["max_event_s"] - T0, r["min_temperature"])
        for r in out.collect()
    )
    assert got == [
        (195, 0, None, 199, 35.8),
        (195, 1, 3, 205, 20.0),
        (210, 0, None, 213, 30.0),
        (210, 1, 6, 213, 25.0),
        (270, 0, None, 273, 31.0),
    ]


def test_final_and_late_outputs(labelled):
    final = sorted(
        (int(r["window_start"].timestamp()) - T0, r["max_event_s"] - T0, r["min_temperature"])
        for r in lateness.final_windows(labelled).collect()
    )
    assert final == [(195, 205, 20.0), (210, 213, 25.0), (270, 273, 31.0)]
    late = lateness.late_rows(labelled, ["seq", "temperature"]).collect()
    assert [(r[0], r[1]) for r in late] == [(5, 10.0)]


def test_punctuated_watermark_only_moves_on_marker(make_readings):
    df = make_readings([(1, "x", 1000, 1.0), (2, "m", 500, 1.0), (3, "x", 400, 1.0), (4, "x", 441, 1.0)])
    out = watermarks.classify_lateness(df, bound_s=60, advances=F.col("sensor_id") == "m", block_size=2)
    got = {r["seq"]: (r["wm"], r["class"]) for r in out.collect()}
    assert got[1] == (None, "on_time") and got[2] == (None, "on_time")
    assert int(got[3][0].timestamp()) == 440 and got[3][1] == "late_accepted"
    assert got[4][1] == "on_time"


def test_ascending_watermark_is_one_millisecond_below(make_readings):
    df = make_readings([(1, "x", 100, 1.0), (2, "x", 105, 1.0)])
    out = watermarks.classify_lateness(df, ascending=True).orderBy("seq").collect()
    assert out[1]["wm"].timestamp() == pytest.approx(99.999)
    assert out[1]["class"] == "on_time"
