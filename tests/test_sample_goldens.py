"""Golden results on the 12-row reading sample of the original study jobs.

Row seq is the line number; rows 9 to 11 arrive out of event-time order and
rows 5 and 9 tie on key and time.  Small block sizes force the blocked scans
to combine several blocks.
"""

import pytest
from pyspark.sql import functions as F

from keyedflow.operators import changelog, rolling, routing, topn, windows
from keyedflow.functions.scalars import jvm_split, string_hash

T0 = 1547718000
SAMPLE = [
    (1, "sensor_1", T0 + 199, 35.8),
    (2, "sensor_6", T0 + 201, 15.4),
    (3, "sensor_7", T0 + 202, 6.7),
    (4, "sensor_10", T0 + 205, 38.1),
    (5, "sensor_1", T0 + 206, 35.9),
    (6, "sensor_6", T0 + 207, 15.5),
    (7, "sensor_7", T0 + 208, 6.8),
    (8, "sensor_10", T0 + 209, 38.2),
    (9, "sensor_1", T0 + 206, 34.9),
    (10, "sensor_1", T0 + 207, 36.9),
    (11, "sensor_1", T0 + 208, 32.9),
    (12, "sensor_1", T0 + 209, 38.9),
]
BLOCK = 4


@pytest.fixture(scope="module")
def sample(make_readings):
    return make_readings(SAMPLE)


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_group_counts_and_average(sample):
    counts = {r[0]: r[1] for r in sample.groupBy("sensor_id").count().collect()}
    assert counts == {"sensor_1": 6, "sensor_6": 2, "sensor_7": 2, "sensor_10": 2}
    avg = {r[0]: r[1] for r in sample.groupBy("sensor_id").agg(F.avg("temperature")).collect()}
    assert avg["sensor_1"] == pytest.approx(35.883333, abs=1e-6)
    assert avg["sensor_6"] == pytest.approx(15.45)


def test_rolling_min_by_winners(sample):
    out = rolling.rolling_min_by(sample.where("sensor_id = 'sensor_1'"), block_size=BLOCK)
    assert [r[0] for r in by_seq(out, "min_seq")] == [1, 1, 9, 9, 11, 11]


def test_rolling_min_keeps_first_event_time(sample):
    out = rolling.rolling_min(sample.where("sensor_id = 'sensor_1'"), block_size=BLOCK)
    rows = by_seq(out, "min_temperature", "event_s")
    assert [r[0] for r in rows] == [35.8, 35.8, 34.9, 34.9, 32.9, 32.9]
    assert {r[1] for r in rows} == {T0 + 199}


def test_rolling_reduce(sample):
    out = rolling.rolling_extremes(sample.where("sensor_id = 'sensor_1'"), block_size=BLOCK)
    rows = by_seq(out, "max_event_s", "min_temperature")
    assert [r[0] - T0 for r in rows] == [199, 206, 206, 207, 208, 209]
    assert [r[1] for r in rows] == [35.8, 35.8, 34.9, 34.9, 32.9, 32.9]


def test_tumbling_reduce_15s(sample):
    r = windows.with_event_time(sample)
    out = windows.window_extremes(r, "15 seconds")
    got = {row["sensor_id"]: (row["max_event_s"] - T0, row["min_temperature"]) for row in out.collect()}
    assert got == {"sensor_1": (209, 32.9), "sensor_6": (207, 15.4), "sensor_7": (208, 6.7), "sensor_10": (209, 38.1)}


def test_tumbling_stats_10s(sample):
    out = windows.tumbling_stats(windows.with_event_time(sample), "10 seconds")
    got = {
        (r["sensor_id"], int(r["window_end"].timestamp()) - T0): (r["cnt"], round(r["temp_avg"], 6), int(r["ts_min"].timestamp()) - T0)
        for r in out.collect()
    }
    assert got == {
        ("sensor_1", 200): (1, 35.8, 199),
        ("sensor_1", 210): (5, 35.9, 206),
        ("sensor_6", 210): (2, 15.45, 201),
        ("sensor_7", 210): (2, 6.75, 202),
        ("sensor_10", 210): (2, 38.15, 205),
    }


def test_sliding_windows(sample):
    r = windows.with_event_time(sample.where("sensor_id = 'sensor_1'"))
    out = windows.window_extremes(r, "15 seconds", "5 seconds")
    got = {int(x["window_start"].timestamp()) - T0: x["min_temperature"] for x in out.collect()}
    assert got == {185: 35.8, 190: 35.8, 195: 32.9, 200: 32.9, 205: 32.9}


def test_over_three_rows(sample):
    out = windows.over_rows(sample.where("sensor_id = 'sensor_1'"), preceding=2, rows_per_block=2)
    rows = sorted(((r["event_s"], r["seq"]), r["cnt"], round(r["temp_avg"], 6)) for r in out.collect())
    assert [r[1] for r in rows] == [1, 2, 3, 3, 3, 3]
    assert [r[2] for r in rows] == [35.8, 35.85, 35.533333, 35.9, 34.9, 36.233333]


def test_hash_factor_666(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_6",), ("sensor_7",), ("sensor_10",), ("",), ("a\U0001F600",), (None,)], "s string")
    got = [r[0] for r in df.select(string_hash("s", 666)).collect()]
    assert got == [-1244966384, -1244963054, -1244962388, 60809728, -1000, 1242832256, None]


def test_split_on_underscore(spark, sample):
    words = sample.select(F.explode(jvm_split("sensor_id", "_")))
    assert words.count() == 24
    df = spark.createDataFrame([("a__b__",), ("___",), ("",)], "s string")
    got = [r[0] for r in df.select(jvm_split("s", "_")).collect()]
    assert got == [["a", "", "b"], [], [""]]


def test_prefix_and_routes(sample):
    assert routing.prefix_filter(sample, "s1").count() == 0
    assert routing.prefix_filter(sample, "sensor_1").count() == 8
    routed = routing.route_by_threshold(sample, 30.0)
    counts = {r[0]: r[1] for r in routed.groupBy("route").count().collect()}
    assert counts == {"major": 8, "minor": 4}


def test_top2(sample):
    out = topn.top_n_per_key(sample, 2, pad=0.0)
    got = {(r["sensor_id"], r["rank"]): r["temp"] for r in out.collect()}
    assert got == {
        ("sensor_1", 1): 38.9, ("sensor_1", 2): 36.9, ("sensor_6", 1): 15.5, ("sensor_6", 2): 15.4,
        ("sensor_7", 1): 6.8, ("sensor_7", 2): 6.7, ("sensor_10", 1): 38.2, ("sensor_10", 2): 38.1,
    }


def test_top2_edges(make_readings):
    df = make_readings([(1, "a", 0, 5.0), (2, "b", 0, 5.0), (3, "b", 1, 5.0), (4, "c", 0, 5.0), (5, "c", 1, -1.0)])
    got = {(r["sensor_id"], r["rank"]): r["temp"] for r in topn.top_n_per_key(df, 2, pad=0.0).collect()}
    assert got == {("a", 1): 5.0, ("a", 2): 0.0, ("b", 1): 5.0, ("b", 2): 5.0, ("c", 1): 5.0, ("c", 2): -1.0}


def test_count_windows(sample):
    out = windows.count_windows(sample, 3, block_size=BLOCK)
    got = sorted((r["sensor_id"], r["max_event_s"] - T0, r["min_temperature"]) for r in out.collect())
    assert got == [("sensor_1", 206, 34.9), ("sensor_1", 209, 32.9)]


def test_latest_per_key(sample):
    from keyedflow.operators.state import latest_per_key

    got = {r[0]: r[1] for r in latest_per_key(sample).collect()}
    assert got == {"sensor_1": 38.9, "sensor_6": 15.5, "sensor_7": 6.8, "sensor_10": 38.2}


def test_count_changelog(sample):
    out = changelog.count_changelog(sample, block_size=BLOCK)
    adds = out.where("is_add").count()
    retracts = out.where("not is_add").count()
    assert (adds, retracts) == (12, 8)
    net = out.groupBy("sensor_id", "cnt").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n")).where("n != 0")
    assert {(r[0], r[1]) for r in net.select("sensor_id", "cnt").collect()} == {
        ("sensor_1", 6), ("sensor_6", 2), ("sensor_7", 2), ("sensor_10", 2)
    }


def test_session_edge(make_readings):
    df = make_readings([(1, "a", 0, 1.0), (2, "a", 30, 2.0), (3, "a", 61, 3.0)])
    out = windows.session_stats(df, 30, rows_per_block=1)
    got = sorted((int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["cnt"]) for r in out.collect())
    assert got == [(0, 60, 2), (61, 91, 1)]


def test_generic_retract_stream_reproduces_final_counts(sample):
    from keyedflow.operators.rolling import running_count

    counted = running_count(sample, block_size=BLOCK).withColumn("prev_cnt", F.when(F.col("cnt") > 1, F.col("cnt") - 1))
    log = changelog.retract_stream(counted, "seq", "sensor_id", {"cnt": "cnt"}, {"cnt": "prev_cnt"})
    assert log.where("is_add").count() == 12 and log.where("not is_add").count() == 8
    direct = changelog.count_changelog(sample, block_size=BLOCK)
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, direct.collect()))


def test_csv_table_and_lines_readers(spark, tmp_path):
    from keyedflow.schema import READING_RECORD_SCHEMA
    from keyedflow.sources import read_csv_table, read_lines

    path = tmp_path / "landed.tsv"
    path.write_text("sensor_1\t1547718199\t35.8\nsensor_6\t1547718201\t15.4\n")
    table = read_csv_table(spark, str(path), READING_RECORD_SCHEMA, name="landed_for_test", sep="\t")
    got = spark.sql("SELECT id, temperature FROM landed_for_test WHERE id = 'sensor_1'").collect()
    assert [tuple(r) for r in got] == [("sensor_1", 35.8)]
    assert table.count() == 2
    assert read_lines(spark, str(path)).count() == 2
