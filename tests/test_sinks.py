"""Sink writers against embedded stand-ins for external stores.

SQLite stands in for the SQL database; the key-value and search clients
below are small fakes made up for the test that persist into SQLite, so
writes from every task are visible to the test.
"""

import json
import os
import sqlite3
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedflow.operators.resources import map_with_resource
from keyedflow.plans.delivery import latest_temp_updates, merge_latest
from keyedflow.sinks.upserts import bulk_index, ensure_table, set_hash_fields, upsert_rows
from pyspark import cloudpickle

# The fakes below run on the executors, which cannot import this test file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeHashClient:
    """Made-up stand-in for a key-value client with pipelined HSET."""

    def __init__(self, db):
        self.conn = sqlite3.connect(db, timeout=30)
        self.conn.execute("CREATE TABLE IF NOT EXISTS h (name TEXT, field TEXT, value TEXT, PRIMARY KEY (name, field))")

    def pipeline(self):
        client = self

        class Pipe:
            def __init__(self):
                self.ops = []

            def hset(self, name, field, value):
                self.ops.append((name, field, value))

            def execute(self):
                client.conn.executemany("INSERT OR REPLACE INTO h VALUES (?, ?, ?)", self.ops)
                client.conn.commit()

        return Pipe()

    def close(self):
        self.conn.close()


class FakeSearchClient:
    """Made-up stand-in for a search client with a bulk index call."""

    def __init__(self, db):
        self.conn = sqlite3.connect(db, timeout=30)
        self.conn.execute("CREATE TABLE IF NOT EXISTS docs (idx TEXT, id TEXT, source TEXT, PRIMARY KEY (idx, id))")

    def bulk(self, actions):
        self.conn.executemany(
            "INSERT OR REPLACE INTO docs VALUES (?, ?, ?)",
            [(a["_index"], a["_id"], json.dumps(a["_source"], sort_keys=True)) for a in actions],
        )
        self.conn.commit()

    def close(self):
        self.conn.close()


def test_latest_temperature_upsert_is_idempotent(spark, make_readings, tmp_path):
    db = str(tmp_path / "db.sqlite")

    def connect():
        return sqlite3.connect(db, timeout=30)

    ensure_table(connect, "CREATE TABLE IF NOT EXISTS sensor_temp (id TEXT PRIMARY KEY, temp REAL)")
    with connect() as c:
        c.executemany("INSERT INTO sensor_temp VALUES (?, ?)", [("a", 1.0), ("old", None), ("SENSOR_1", 3.0)])
    readings = make_readings([(1, "a", 0, 5.0), (2, "a", 1, 6.0), (3, "b", 0, float("nan")), (4, "b", 1, 7.0), (5, "a", 2, None)])
    updates = latest_temp_updates(readings)
    for _ in range(2):
        upsert_rows(updates, connect, "sensor_temp", ["id"], ["temp"], batch_size=1)
    with connect() as c:
        got = dict(c.execute("SELECT id, temp FROM sensor_temp").fetchall())
    assert got == {"a": 6.0, "b": 7.0, "old": None, "SENSOR_1": 3.0}
    current = spark.createDataFrame([("a", 1.0), ("old", None), ("SENSOR_1", 3.0)], "id string, temp double")
    assert {r[0]: r[1] for r in merge_latest(current, updates).collect()} == got


def test_hash_fields_last_write_wins(spark, tmp_path):
    db = str(tmp_path / "kv.sqlite")
    df = spark.createDataFrame([("s1", "1.5"), ("s2", "NaN")], "field string, value string").repartition(2)
    set_hash_fields(df, lambda: FakeHashClient(db), "sensor_temp", batch_size=1)
    with sqlite3.connect(db) as c:
        assert sorted(c.execute("SELECT * FROM h").fetchall()) == [("sensor_temp", "s1", "1.5"), ("sensor_temp", "s2", "NaN")]


def test_bulk_index_replay_overwrites(spark, tmp_path):
    db = str(tmp_path / "search.sqlite")
    docs = spark.createDataFrame([("1", "s1", "35.0", "10"), ("2", "s2", "NaN", "11")], "doc_id string, id string, temperature string, timestamp string")
    for _ in range(2):
        bulk_index(docs, lambda: FakeSearchClient(db), "sensor", "doc_id")
    with sqlite3.connect(db) as c:
        rows = c.execute("SELECT idx, id, source FROM docs ORDER BY id").fetchall()
    assert [(r[0], r[1], json.loads(r[2])) for r in rows] == [
        ("sensor", "1", {"id": "s1", "temperature": "35.0", "timestamp": "10"}),
        ("sensor", "2", {"id": "s2", "temperature": "NaN", "timestamp": "11"}),
    ]


class MarkerResource:
    """Made-up per-task resource that records its open and close in files."""

    def __init__(self, folder):
        import uuid

        self.path = os.path.join(folder, uuid.uuid4().hex)
        with open(self.path, "w") as f:
            f.write("open\n")

    def close(self):
        with open(self.path, "a") as f:
            f.write("close\n")


def test_one_resource_per_task(spark, tmp_path):
    folder = str(tmp_path / "markers")
    os.makedirs(folder)
    df = spark.range(100).select(F.col("id").alias("seq"), F.concat(F.lit("s"), F.col("id").cast("string")).alias("sensor_id")).repartition(3)

    def fn(res, batch):
        return pd.DataFrame({"seq": batch["seq"], "label": batch["sensor_id"] + " temperature"})

    out = map_with_resource(df, lambda: MarkerResource(folder), fn, "seq long, label string")
    assert out.count() == 100
    marks = [open(os.path.join(folder, f)).read() for f in os.listdir(folder)]
    assert len(marks) == 3 and all(m == "open\nclose\n" for m in marks)


def test_resource_closed_on_failure(spark, tmp_path):
    folder = str(tmp_path / "fail")
    os.makedirs(folder)
    df = spark.range(10).select(F.col("id").alias("seq")).coalesce(1)

    def fn(res, batch):
        raise ValueError("boom")

    with pytest.raises(Exception):
        map_with_resource(df, lambda: MarkerResource(folder), fn, "seq long").collect()
    marks = [open(os.path.join(folder, f)).read() for f in os.listdir(folder)]
    assert marks and all(m.endswith("close\n") for m in marks)
