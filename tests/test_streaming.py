"""Streaming jobs: restarts from checkpoints give the same result as one run.

Input tables are split into several files; a run processes the files present
when it starts, then more files land and the job is restarted from its
checkpoint.
"""

import random

import pytest
from pyspark.sql import functions as F
from keyedflow.operators.rolling import usable
from keyedflow.streaming import jobs
from keyedflow.streaming.sources import stream_messages, stream_readings, stream_text_lines
from keyedflow.sinks.upserts import ensure_table


def land(df, folder, name, parts):
    """Write ``df`` as ``parts`` files named name-<i>.parquet, split on seq order."""
    pdf = df.toPandas()
    chunks = [pdf.iloc[i::parts] for i in range(parts)] if "seq" not in pdf else [
        pdf.sort_values("seq").iloc[i * len(pdf) // parts: (i + 1) * len(pdf) // parts] for i in range(parts)
    ]
    return chunks


def write_part(spark, pdf, schema, path):
    spark.createDataFrame(pdf, schema).coalesce(1).write.mode("overwrite").parquet(path + ".dir")
    import glob
    import shutil

    src = glob.glob(path + ".dir/part-*.parquet")[0]
    shutil.copy(src, path)


def write_spark_part(df, path):
    """Write a Spark DataFrame as one Parquet file (keeps NaN apart from null)."""
    import glob
    import shutil

    df.coalesce(1).write.mode("overwrite").parquet(path + ".dir")
    shutil.copy(glob.glob(path + ".dir/part-*.parquet")[0], path)


@pytest.fixture()
def readings_parts(spark, make_readings, tmp_path):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 301):
        temp = float(rnd.choice([5, 10, 21, 22, 40, -3]))
        rows.append((seq, rnd.choice(["s1", "s2", "s3", "s1"]), 1000 + seq, temp, 1000 + seq))
    df = make_readings(rows)
    return df, land(df, None, "readings", 4)


def test_char_counts_resume(spark, tmp_path):
    import os

    lines = spark.createDataFrame(
        [("d1", 1, "ab a"), ("d1", 2, ""), ("d2", 1, "bé\U0001F600"), ("d2", 2, "aa")],
        "doc_name string, line_no long, line string",
    )
    inp, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inp)
    pdf = lines.toPandas()
    for i in range(2):
        write_part(spark, pdf.iloc[i * 2: (i + 1) * 2], lines.schema, f"{inp}/text_lines-{i}.parquet")
        jobs.run_until_exhausted(jobs.char_count_query(stream_text_lines(spark, inp), out, ck))
    got = {r["token"]: r["cnt"] for r in jobs.latest_snapshot(spark, out, ["token"]).collect()}
    assert got == {"a": 4, "b": 2, " ": 1, "é": 1, "\U0001F600": 1}


def test_topic_ingest_exactly_once(spark, tmp_path):
    import datetime as dt
    import os

    ts = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    # Topic messages made up for the test.
    msgs = [("sensor", 0, o, ts + dt.timedelta(seconds=o), f"s{o % 3},{1741000000 + o},{o}.5") for o in range(40)]
    msgs += [("sensor", 0, 5, ts + dt.timedelta(seconds=5), "s2,1741000005,5.5")]  # a replayed copy
    msgs += [("sensor_tsv", 1, 0, ts, "bad payload")]
    schema = "topic string, topic_partition int, topic_offset long, msg_ts timestamp, payload string"
    df = spark.createDataFrame(msgs, schema)
    pdf = df.toPandas()
    root = tmp_path
    inp = str(root / "in")
    os.makedirs(inp)
    cuts = [0, 15, 30, len(pdf)]
    for i in range(3):
        write_part(spark, pdf.iloc[cuts[i]: cuts[i + 1]], df.schema, f"{inp}/sensor_messages-{i}.parquet")
        jobs.run_until_exhausted(
            jobs.topic_ingest_query(stream_messages(spark, inp), str(root / "t"), str(root / "q"), str(root / "ck"))
        )
    table = spark.read.parquet(str(root / "t"))
    assert table.count() == 40
    assert table.select("topic", "topic_partition", "topic_offset").distinct().count() == 40
    assert spark.read.parquet(str(root / "q")).count() == 1


def test_count_upserts_into_database(spark, make_readings, tmp_path):
    import os
    import sqlite3

    db = str(tmp_path / "store.db")

    def connect():
        return sqlite3.connect(db, timeout=30)

    ensure_table(connect, "CREATE TABLE IF NOT EXISTS sensor_count (id TEXT NOT NULL PRIMARY KEY, cnt INTEGER NOT NULL)")
    df = make_readings([(i, ["a", "b", None][i % 3], i, 1.0) for i in range(1, 31)])
    inp, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    os.makedirs(inp)
    pdf = df.toPandas()
    for i in range(3):
        write_part(spark, pdf.iloc[i * 10: (i + 1) * 10], df.schema, f"{inp}/readings-{i}.parquet")
        jobs.run_until_exhausted(jobs.sensor_count_query(stream_readings(spark, inp), jobs.upsert_counts_to_db(connect), ck))
    with connect() as conn:
        got = dict(conn.execute("SELECT id, cnt FROM sensor_count").fetchall())
    assert got == {"a": 10, "b": 10}


def test_select_filter_proctime_stream_matches_batch(spark, make_readings, tmp_path):
    from keyedflow.plans.transforms import select_filter_proctime_stream

    df = make_readings([(1, "sensor_1", 5, 1.0, 7), (2, "SENSOR_1", 5, 2.0, 8), (3, "sensor_1 ", 6, 3.0, 9), (4, "sensor_1", 6, None, 10)])
    inp = str(tmp_path / "in")
    import os

    os.makedirs(inp)
    write_spark_part(df, f"{inp}/readings-0.parquet")
    out = select_filter_proctime_stream(spark, stream_readings(spark, inp))
    assert out.isStreaming
    jobs.run_until_exhausted(
        out.writeStream.format("parquet").outputMode("append").option("path", str(tmp_path / "o")).option("checkpointLocation", str(tmp_path / "ck"))
    )
    got = sorted((r["seq"], r["temperature"]) for r in spark.read.parquet(str(tmp_path / "o")).collect())
    assert got == [(1, 1.0), (4, None)]


def test_tumbling_stats_stream_emits_each_window_once(spark, make_readings, tmp_path):
    import os

    rows = [(i, "s", 100 + i, float(i)) for i in range(1, 30)] + [(100, "s", 10_000, 0.0)]
    df = make_readings(rows)
    inp = str(tmp_path / "in")
    os.makedirs(inp)
    pdf_parts = [(1, 15), (15, 30), (100, 101)]
    for i, (lo, hi) in enumerate(pdf_parts):
        write_spark_part(df.where(f"seq >= {lo} and seq < {hi}"), f"{inp}/readings-{i}.parquet")
    jobs.run_until_exhausted(jobs.tumbling_stats_query(stream_readings(spark, inp, 1), str(tmp_path / "o"), str(tmp_path / "ck")))
    got = spark.read.parquet(str(tmp_path / "o"))
    ends = [int(r["window_end"].timestamp()) for r in got.collect()]
    assert len(ends) == len(set(ends))
    assert sorted(ends) == [110, 120, 130]


def test_row_frames_stream_matches_batch_frames(spark, make_readings, tmp_path):
    import os

    from keyedflow.operators.windows import over_rows

    # in event-time order per file, with a far-future row at the end to flush
    rows = [(1, "a", 100, 1.0), (2, "b", 101, 5.0), (3, "a", 103, float("nan")), (4, "a", 104, 3.0),
            (5, "a", 110, 4.0), (6, "b", 111, 6.0), (7, "a", 112, None), (8, "a", 120, 8.0)]
    df = make_readings(rows)
    sentinel = make_readings([(99, "z", 100_000, 0.0)])
    inp = str(tmp_path / "in")
    os.makedirs(inp)
    write_spark_part(df.where("seq <= 4"), f"{inp}/readings-0.parquet")
    write_spark_part(df.where("seq > 4"), f"{inp}/readings-1.parquet")
    write_spark_part(sentinel, f"{inp}/readings-2.parquet")
    jobs.run_until_exhausted(jobs.row_frames_query(stream_readings(spark, inp, 1), str(tmp_path / "o"), str(tmp_path / "ck")))
    got = {r["seq"]: (r["cnt"], r["temp_avg"]) for r in spark.read.parquet(str(tmp_path / "o")).where("sensor_id != 'z'").collect()}
    want = {r["seq"]: (r["cnt"], r["temp_avg"]) for r in over_rows(df, 2).collect()}
    assert got == want


@pytest.mark.parametrize("variant", ["bounded", "punctuated"])
def test_lateness_classes_stream_matches_batch(spark, make_readings, tmp_path, variant):
    import os

    from keyedflow.operators.watermarks import classify_lateness

    rnd = random.Random(5)
    rows, clock = [], 2000
    for seq in range(1, 151):
        clock += rnd.choice([0, 1, 2, 5])
        rows.append((seq, rnd.choice(["sensor_1", "s2", "s3"]), clock + rnd.choice([-90, -20, -4, 0, 0, 1]), 1.0, clock))
    df = make_readings(rows)
    advances = (F.col("sensor_id") == "sensor_1") if variant == "punctuated" else None
    bound = 60 if variant == "punctuated" else 3
    inp = str(tmp_path / "in")
    os.makedirs(inp)
    cuts = [(1, 50), (50, 51), (51, 120), (120, 151)]
    for i, (lo, hi) in enumerate(cuts):
        write_spark_part(df.where(f"seq >= {lo} and seq < {hi}"), f"{inp}/readings-{i}.parquet")
        if i in (1, 3):
            jobs.run_until_exhausted(
                jobs.lateness_classes_query(
                    stream_readings(spark, inp, 1), str(tmp_path / "o"), str(tmp_path / "st"), str(tmp_path / "ck"),
                    bound_s=bound, advances=advances,
                )
            )
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "o")).select("seq", "wm", "class").collect())
    want = sorted(tuple(r) for r in classify_lateness(df, bound, advances=advances).select("seq", "wm", "class").collect())
    assert got == want
    assert len({r[2] for r in want}) >= 2


def test_windowed_min_stream_matches_batch_firings(spark, make_readings, tmp_path):
    import os

    from keyedflow.operators import lateness, watermarks

    rnd = random.Random(9)
    rows, clock = [], 5000
    for seq in range(1, 161):
        clock += rnd.choice([0, 1, 2, 4])
        rows.append((seq, rnd.choice(["a", "b"]), clock + rnd.choice([-100, -30, -12, -2, 0, 0, 1]), float(rnd.randint(0, 40)), clock))
    df = make_readings(rows)
    # a far-future reading of another sensor closes every window at the end
    sentinel = make_readings([(10_000, "zz", 10**7, 0.0, 10**7)])
    inp = str(tmp_path / "in")
    os.makedirs(inp)
    for i, (lo, hi) in enumerate([(1, 60), (60, 61), (61, 130), (130, 161)]):
        write_spark_part(df.where(f"seq >= {lo} and seq < {hi}"), f"{inp}/readings-{i}.parquet")
    o, lo_, st, ck = (str(tmp_path / x) for x in ("o", "late", "st", "ck"))
    jobs.run_until_exhausted(jobs.windowed_min_query(stream_readings(spark, inp, 1), o, lo_, st, ck))
    write_spark_part(sentinel, f"{inp}/readings-9.parquet")
    jobs.run_until_exhausted(jobs.windowed_min_query(stream_readings(spark, inp, 1), o, lo_, st, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(o).drop("batch_id").where("sensor_id != 'zz'").collect())
    labelled = watermarks.classify_lateness(df)
    want = sorted(tuple(r) for r in lateness.window_firings(labelled).collect())
    assert got == want and any(r[2] > 0 for r in want)
    late_got = sorted(r["seq"] for r in spark.read.parquet(lo_).collect())
    late_want = sorted(r["seq"] for r in lateness.late_rows(labelled, ["seq"]).collect())
    assert late_got == late_want and late_want


def test_old_messages_and_late_copies_are_taken_in_once_from_a_folder_table(spark, tmp_path):
    import datetime as dt

    from keyedflow.streaming.jobs import topic_ingest_query
    from keyedflow.streaming.sources import stream_messages

    day = dt.datetime(2025, 3, 9)
    ddl = "topic string, topic_partition int, topic_offset long, msg_ts timestamp, payload string"
    folder = str(tmp_path / "in")

    def land(rows):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_messages.parquet")
        query = topic_ingest_query(stream_messages(spark, folder), str(tmp_path / "out"), str(tmp_path / "bad"), str(tmp_path / "cp"))
        query.trigger(availableNow=True).start().awaitTermination(120)

    new = [("sensor", 0, i, day, f"sensor_1,{1741000000 + i},20.5") for i in range(10)]
    old = [("sensor_tsv", 0, i, day - dt.timedelta(days=6), f"sensor_2\t{1741000000 + i}\t20.5") for i in range(5)]
    land(new)
    land(old + new[:3])
    assert spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "out")).count() == 15
