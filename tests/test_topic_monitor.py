"""Monitoring runs that are cut and stopped anywhere give what a single run gives."""

from collections import Counter

import pytest
from keyedflow.plans.topic_monitor import TopicMonitor


def outputs(monitor):
    return [Counter(map(tuple, rows.collect())) for rows in (monitor.alerts(), monitor.rejected(), monitor.sensors())]


def test_the_reading_before_a_run_counts_for_its_first_jump(spark, tmp_path):
    ddl = "topic string, topic_partition int, topic_offset long, msg_ts timestamp, payload string"

    def message(offset, payload):
        return spark.createDataFrame([("sensor", 0, offset, None, payload)], ddl).selectExpr("topic", "topic_partition", "topic_offset", f"timestamp_seconds({offset}) AS msg_ts", "payload")

    temperatures = spark.createDataFrame([("a", 90.0), ("old", None)], "id string, temp double")
    monitor = TopicMonitor(spark, str(tmp_path))
    for offset, payload in enumerate(["a,1,20.0", "a,2,31.0", "a;3", "a,4,20.5"]):
        monitor.take(message(offset, payload), temperatures)
    assert sorted(map(tuple, monitor.alerts().collect())) == [("a", 20.0, 31.0), ("a", 31.0, 20.5)]
    assert sorted(map(tuple, monitor.sensors().collect())) == [("a", 3, 1, 2, 20.5), ("old", 0, 0, 0, None)]
    assert [r.payload for r in monitor.rejected().collect()] == ["a;3"]
