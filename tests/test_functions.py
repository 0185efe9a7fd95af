"""Scalar functions, their SQL registrations and the record number form."""

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.registry import register_functions
from keyedflow.functions.scalars import csv_field, json_string, record_number, string_hash


def test_record_number_form(spark):
    values = [35.0, -3.25, 1e7, 1e-4, -0.0, 0.001, 9999999.0, float("nan"), float("inf"), float("-inf"), 123456.789]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(record_number("x")).collect()]
    assert got == ["35.0", "-3.25", "1.0E7", "1.0E-4", "-0.0", "0.001", "9999999.0", "NaN", "Infinity", "-Infinity", "123456.789"]


def test_sql_functions_match_dataframe_calls(spark):
    register_functions(spark)
    ids = [("sensor_1",), ("SENSOR_1",), ("sensor_1 ",), ("a\U0001F600",), ("",), (None,), ("\u00e9",), ("e\u0301",)]
    df = spark.createDataFrame(ids, "s string")
    df.createOrReplaceTempView("ids_for_hash")
    via_sql = spark.sql("SELECT s, id_hash(s, 666) AS h, id_suffixed(s) AS x FROM ids_for_hash").collect()
    via_df = df.select("s", string_hash("s", 666).alias("h"), F.concat("s", F.lit("大力出奇迹！")).alias("x")).collect()
    assert sorted(map(tuple, via_sql), key=repr) == sorted(map(tuple, via_df), key=repr)
    hashes = {r["s"]: r["h"] for r in via_sql}
    assert hashes["sensor_1"] == -1244966384 and hashes[""] == -1000 and hashes["a\U0001F600"] == 1242832256
    assert hashes["\u00e9"] != hashes["e\u0301"]


def test_lateral_split_words(spark):
    register_functions(spark)
    df = spark.createDataFrame([(1, "a__b__"), (2, "___"), (3, ""), (4, "sensor_1"), (5, None)], "seq long, s string")
    df.createOrReplaceTempView("ids_for_split")
    got = sorted(tuple(r) for r in spark.sql("SELECT t.seq, w.pos, w.word, w.word_length FROM ids_for_split t, LATERAL split_words(t.s, '_') w").collect())
    assert got == [(1, 1, "a", 1), (1, 2, "", 0), (1, 3, "b", 1), (3, 1, "", 0), (4, 1, "sensor", 6), (4, 2, "1", 1)]


def test_avg_temp_aggregate_in_sql(spark):
    register_functions(spark)
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("a", float("nan")), ("b", None)], "k string, t double")
    df.createOrReplaceTempView("temps_for_avg")
    got = {r[0]: r[1] for r in spark.sql("SELECT k, avg_temp(t) FROM temps_for_avg GROUP BY k").collect()}
    assert got == {"a": 1.5, "b": None}


@pytest.mark.parametrize(
    "raw,expected",
    [("plain", "plain"), ("a;b", '"a;b"'), ('q"x', '"q""x"'), ("line\nbreak", '"line\nbreak"')],
)
def test_csv_field(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(csv_field("s", ";")).first()[0]
    assert got == expected


def test_json_string(spark):
    got = spark.createDataFrame([('a"b\\c\n',)], "s string").select(json_string("s")).first()[0]
    assert got == '"a\\"b\\\\c\\n"'
