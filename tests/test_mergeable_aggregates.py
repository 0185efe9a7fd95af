"""Aggregates in four parts: merging in any order, and the same result from SQL."""

import numpy as np
import pytest

from keyedflow.functions import mergeable
from keyedflow.functions.mergeable import DRIFT, Aggregate, aggregate_by, register_aggregate
from keyedflow.functions.registry import register_functions

DAY = 86_400
ROWS = [("a", 0, 20.0), ("a", DAY, 21.5), ("b", 5, 1.0), ("b", 5, 2.0), (None, 1, 1.0), ("", 0, 3.0), ("", DAY, 3.0), ("", 2 * DAY, 0.0)]
SCHEMA = "sensor_id string, event_s long, temperature double"
DRIFTS = [("", 3, -1.5), ("a", 2, 1.5), ("b", 2, None)]
#: A second aggregate with a state of another kind: the span of the values.
SPAN = Aggregate(
    lambda: [],
    lambda s, v: [min([*s, v.min()]), max([*s, v.max()])],
    lambda a, b: [min(a + b), max(a + b)],
    lambda s: (float(s[1] - s[0]),),
    "span double",
)


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitions(spark, parts, monkeypatch):
    monkeypatch.setattr(mergeable, "HELD_ROWS", 2)
    monkeypatch.setattr(mergeable, "HELD_KEYS", 2)
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(parts)
    assert sorted(map(tuple, aggregate_by(df, "sensor_id", ["event_s", "temperature"], DRIFT).collect())) == DRIFTS
    assert sorted(map(tuple, aggregate_by(df, "sensor_id", ["temperature"], SPAN).collect())) == [("", 3.0), ("a", 1.5), ("b", 1.0)]
    assert aggregate_by(df.limit(0), "sensor_id", ["temperature"], SPAN).count() == 0


def test_sql_merges_partial_states(spark):
    register_aggregate(spark, "drift", DRIFT)
    spark.createDataFrame(ROWS, SCHEMA).repartition(5).createOrReplaceTempView("drifting")
    parts = "SELECT * FROM drift_parts(TABLE(SELECT sensor_id, event_s, temperature FROM drifting))"
    assert spark.sql(parts).where("key = ''").count() > 1
    got = spark.sql(f"SELECT * FROM drift(TABLE({parts}) PARTITION BY key)").collect()
    assert sorted(map(tuple, got)) == DRIFTS


def test_sql_average_skips_missing_values(spark):
    register_functions(spark)
    rows = [("a", 1.0), ("a", None), ("a", float("nan")), ("a", 4.0), ("b", None), (None, 1.0)]
    spark.createDataFrame(rows, "k string, v double").repartition(4).createOrReplaceTempView("averaged")
    got = spark.sql("SELECT * FROM merged_avg(TABLE(SELECT * FROM merged_avg_parts(TABLE(averaged))) PARTITION BY key)").collect()
    assert sorted(map(tuple, got)) == [("a", 2.5), ("b", None)]


def test_any_split_gives_the_slope_of_one_pass():
    rng = np.random.default_rng(3)
    seconds, values = rng.integers(1_500_000_000, 1_500_900_000, 500), rng.normal(20, 5, 500)
    want = DRIFT.result(DRIFT.add(DRIFT.start(), seconds, values))
    for cuts in ([1], [250], [3, 4, 499]):
        state = DRIFT.start()
        for s, v in zip(np.split(seconds, cuts), np.split(values, cuts)):
            state = DRIFT.merge(DRIFT.add(DRIFT.start(), s, v), state)
        assert DRIFT.result(state) == pytest.approx(want, abs=2e-6)
    assert want[1] == pytest.approx(np.polyfit((seconds - seconds.min()) / DAY, values, 1)[0], abs=1e-6)
