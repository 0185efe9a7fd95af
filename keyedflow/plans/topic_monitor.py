"""Monitoring of the raw topics in runs that take up where the last one ended.

A run has several outputs: rejected messages, alerts and the table of sensors.
All lie in a folder of its own and count from the moment that one record names
this folder.  A run that is stopped before has no effect, and the next one takes
the same messages again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.alerts import jumped
from keyedflow.operators.rolling import usable
from keyedflow.operators.scan import Scan, adaptive_blocks, keyed_scan
from keyedflow.sources.parsing import message_fields, parse_fields

_PARTITION = ["topic", "topic_partition"]
_ORDER = ["at_us", *_PARTITION, "topic_offset"]


class TopicMonitor:
    """Jump alerts, rejected messages and the state of every sensor, kept below ``root``.

    Only one run may be under way at a time.  Outputs of stopped runs stay on
    disk, and are never read.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: float = 10.0, high: float = 30.0):
        self.spark, self.root = spark, root.rstrip("/")
        self.threshold, self.high = threshold, high

    def runs(self) -> list[str]:
        """Folders of the finished runs, the oldest first."""
        try:
            done = self.spark.read.schema("run long, folder string").parquet(f"{self.root}/finished")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r.folder for r in done.orderBy("run").collect()]

    def _finish(self, run: int, folder: str) -> None:
        """One row is one file, which appears whole or not at all."""
        record = self.spark.range(run, run + 1, 1, 1).select(F.col("id").alias("run"), F.lit(folder).alias("folder"))
        record.write.mode("append").parquet(f"{self.root}/finished")

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def take(self, messages: DataFrame, temperatures: DataFrame, until: str | None = None) -> None:
        """Take in all messages beyond those that earlier runs took.

        With ``until``, messages with a later ``msg_ts`` are left to the next run.
        Within a partition this time must not fall as the offset grows.  Readings
        are ordered by it, so choose a time that all partitions have reached.
        ``temperatures`` (id, temp) is the stored table before the first run.
        """
        runs = self.runs()
        folder = f"{self.root}/run-{uuid.uuid4().hex}"
        if runs:
            sensors, offsets = (self.spark.read.parquet(f"{runs[-1]}/{name}") for name in ("sensors", "offsets"))
        else:
            sensors = temperatures.select("id", *[F.lit(0).cast("long").alias(c) for c in ("readings", "high", "jumps")], "temp")
            offsets = messages.select(*_PARTITION, F.col("topic_offset").alias("taken")).limit(0)
        if until is not None:
            messages = messages.where(F.col("msg_ts") <= F.lit(until).cast("timestamp"))
        fresh = messages.join(offsets, _PARTITION, "left").where("taken is null or topic_offset > taken")
        fresh = fresh.dropDuplicates([*_PARTITION, "topic_offset"])
        fields = parse_fields(message_fields(F.col("topic"), F.col("payload"))).alias("p")
        taken = fresh.select(F.unix_micros("msg_ts").alias("at_us"), *_ORDER[1:], "payload", fields).select(*_ORDER, "payload", "p.*")
        taken = self._write(taken, f"{folder}/messages")

        readings = self._write(self._with_previous(taken, sensors), f"{folder}/readings")
        jump = jumped("temperature", "previous", self.threshold)
        readings.where(jump).select("id", "previous", F.col("temperature").alias("current")).write.parquet(f"{folder}/alerts")
        figures = readings.groupBy("id").agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(F.col("temperature") > self.high).alias("high"), F.count_if(jump).alias("jumps"),
            F.max(F.struct(*_ORDER, "temperature"))["temperature"].alias("temp"),
        )
        both = sensors.alias("old").join(figures.alias("new"), "id", "full")
        sums = [(F.coalesce(f"old.{c}", F.lit(0)) + F.coalesce(f"new.{c}", F.lit(0))).alias(c) for c in ("readings", "high", "jumps")]
        both.select("id", *sums, F.coalesce("new.temp", "old.temp").alias("temp")).write.parquet(f"{folder}/sensors")
        reached = taken.select(*_PARTITION, F.col("topic_offset").alias("taken")).union(offsets)
        reached.groupBy(*_PARTITION).agg(F.max("taken").alias("taken")).write.parquet(f"{folder}/offsets")
        self._finish(len(runs), folder)

    def _with_previous(self, taken: DataFrame, sensors: DataFrame) -> DataFrame:
        """Usable readings with the temperature before them, which an earlier run may have taken."""
        valid = usable(taken.where("valid")).where(~F.abs("temperature").isin(float("inf")))
        rows = valid.select(F.col("sensor_id").alias("id"), *_ORDER, "temperature")
        # A sensor's last reading stands before its new ones, as nulls come first.
        last = sensors.where("readings > 0").select("id", *[F.lit(None).alias(c) for c in _ORDER], F.col("temp").alias("temperature"))
        latest = Scan("before", "max", F.struct(*_ORDER, "temperature"), exclusive=True)
        scanned = keyed_scan(adaptive_blocks(rows.union(last), ["id"], "at_us"), ["id"], _ORDER, [latest], None)
        return scanned.where("at_us is not null").select("id", *_ORDER, "temperature", F.col("before.temperature").alias("previous"))

    def _all(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{folder}/{name}" for folder in self.runs()])

    def alerts(self) -> DataFrame:
        """``id``, ``previous`` and ``current`` temperature of every jump so far."""
        return self._all("alerts")

    def rejected(self) -> DataFrame:
        """Messages so far that hold no reading: topic, partition, offset and payload."""
        return self._all("messages").where("not valid").select(*_PARTITION, "topic_offset", "payload")

    def sensors(self) -> DataFrame:
        """The stored table after the last run: ``id``, ``readings``, ``high``, ``jumps`` and the latest ``temp``."""
        return self.spark.read.parquet(f"{self.runs()[-1]}/sensors")
