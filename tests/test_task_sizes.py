"""Large tables are dealt into more tasks than Spark's fixed number, with the same results."""

import pytest
from pyspark.sql import functions as F

from keyedflow.operators import scan


def busy_and_quiet_keys(spark):
    """300 rows, half of them of one key."""
    number = F.col("id")
    return spark.range(300).select(F.when(number % 2 == 0, "busy").otherwise(F.concat(F.lit("s"), number % 7)).alias("sensor_id"), (number * 7 % 500).alias("event_s"))


def test_a_busy_key_is_cut_without_bringing_its_rows_together(spark):
    rows, threshold = busy_and_quiet_keys(spark), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a table too large to broadcast
    try:
        blocked = scan.adaptive_blocks(rows, ["sensor_id"], "event_s", rows_per_block=40)
        plan = blocked._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        blocks = blocked.where("sensor_id = 'busy'").groupBy("_kf_blk").count().collect()
    finally:
        spark.conf.set(threshold, before)
    assert len(blocks) == 4 and max(b["count"] for b in blocks) <= 40


def test_groups_over_many_blocks_are_summed_up_in_as_many_tasks_as_they_need(spark, monkeypatch):
    rows = busy_and_quiet_keys(spark)
    blocked = scan.adaptive_blocks(rows, ["sensor_id"], "event_s", rows_per_block=40).withColumn("part", F.col("event_s") % 3)
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 20)
    found = scan.block_groups(blocked, ["sensor_id", "part"], [scan.Scan("n", "sum", F.lit(1)), scan.Scan("last", "max", F.col("event_s"))], 300)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    whole = rows.groupBy("sensor_id", (F.col("event_s") % 3).alias("part")).agg(F.count(F.lit(1)), F.max("event_s"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
