"""Streaming jobs and the helpers that run them.

Every job takes its input stream, an output location and a checkpoint
location under the shared checkpoint folder.  Outputs written from
``foreachBatch`` go to a folder per micro-batch id and overwrite it, so a
micro-batch replayed after a failure rewrites the same files instead of
adding copies; together with the checkpointed offsets and state this gives
exactly-once results across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.rolling import usable
from keyedflow.operators.text import tokens
from keyedflow.operators.windows import tumbling_stats, with_event_time
from keyedflow.session import use_rocksdb_state
from keyedflow.sinks.upserts import upsert_rows
from keyedflow.sources.parsing import parse_topic_messages
from keyedflow.streaming.processors import JUMP_ALERT_SCHEMA, JumpAlertProcessor

BATCH_COLUMN = "batch_id"


def run_until_exhausted(writer) -> None:
    """Start a stream writer with the available-now trigger and wait: it
    processes everything present at start, in one or more micro-batches."""
    q = writer.trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()


def write_batch_folder(batch: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``output/batch_id=<id>``, replacing a
    previous attempt of the same batch."""
    batch.write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")


def latest_snapshot(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert changelog written by batch folders:
    per key, the row of the latest batch."""
    log = spark.read.parquet(output)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", BATCH_COLUMN)


def char_count_query(lines: DataFrame, output: str, checkpoint: str):
    """Running count per non-empty character; after each micro-batch the
    changed counts are written as that batch's folder (update mode)."""
    counts = (
        lines.select(F.explode(tokens("line")).alias("token"))
        .where(F.col("token") != "")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda b, i: write_batch_folder(b, output, i))
    )


def sensor_count_query(readings: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str):
    """Running reading count per sensor id, handed to ``on_batch`` as the
    changed (id, cnt) rows of each micro-batch."""
    counts = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy(F.col("sensor_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_batch)


def upsert_counts_to_db(connect, table: str = "sensor_count") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that upserts (id, cnt) into a SQL table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(batch, connect, table, ["id"], ["cnt"])

    return handle


def topic_ingest_query(
    messages: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
):
    """Ingest both topics exactly once into a readings table.

    Replayed copies of a message (same topic, partition and offset) are
    dropped however late they come, and no message is dropped for its age; the
    state holds the keys of all messages and lies on disk with RocksDB.  Each
    micro-batch writes its valid readings and its quarantined messages to
    batch folders, so a replayed batch overwrites its own output.
    """
    keyed = messages.dropDuplicates(["topic", "topic_partition", "topic_offset"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_topic_messages(batch, deduplicate=False).persist()
        try:
            write_batch_folder(
                parsed.where("valid").select(
                    "topic", "topic_partition", "topic_offset", "sensor_id", "event_s", "temperature"
                ),
                output,
                batch_id,
            )
            bad = parsed.where(~F.col("valid")).select("topic", "topic_partition", "topic_offset")
            write_batch_folder(
                bad.join(batch.select("topic", "topic_partition", "topic_offset", "payload"),
                         on=["topic", "topic_partition", "topic_offset"]).dropDuplicates(
                    ["topic", "topic_partition", "topic_offset"]),
                quarantine,
                batch_id,
            )
        finally:
            parsed.unpersist()

    return keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def _jump_alerts(readings: DataFrame, threshold: float) -> DataFrame:
    use_rocksdb_state(readings.sparkSession)
    return (
        usable(readings)
        .select("seq", "sensor_id", "temperature")
        .groupBy("sensor_id")
        .transformWithStateInPandas(JumpAlertProcessor(threshold), JUMP_ALERT_SCHEMA, "append", "None")
    )


def jump_alert_query(readings: DataFrame, output: str, checkpoint: str, threshold: float = 10.0):
    """Jump alerts with the last temperature per sensor in keyed state."""
    return (
        _jump_alerts(readings, threshold).writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )


def tumbling_stats_query(readings: DataFrame, output: str, checkpoint: str, delay: str = "2 seconds"):
    """10 s window statistics per sensor, each window written once (append
    mode) when the watermark passes its end; late rows are dropped."""
    stats = tumbling_stats(
        with_event_time(readings.where(F.col("sensor_id").isNotNull())).withWatermark("ts", delay),
        "10 seconds",
    )
    return (
        stats.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )


def start(writer) -> StreamingQuery:
    """Start a long-running query with the default trigger."""
    return writer.start()


def row_frames_query(readings: DataFrame, output: str, checkpoint: str, preceding: int = 2, delay: str = "2 seconds"):
    """Per-row event-time frames (count and average over the row and the
    ``preceding`` rows before it) as an append-only stream.  Each row is
    written once the watermark passes its event time; rows at or behind the
    watermark are dropped.  A row far in the future flushes held rows at the
    end of a finite input."""
    from keyedflow.streaming.processors import ROW_FRAME_SCHEMA, RowFrameProcessor

    use_rocksdb_state(readings.sparkSession)
    frames = (
        readings.where(F.col("sensor_id").isNotNull())
        .select("seq", "sensor_id", "event_s", "temperature", F.timestamp_seconds("event_s").alias("ts"))
        .withWatermark("ts", delay)
        .groupBy("sensor_id")
        .transformWithStateInPandas(RowFrameProcessor(preceding), ROW_FRAME_SCHEMA, "append", "EventTime")
    )
    return (
        frames.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )


def rising_alerts_query(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: int = 10,
    mode: str = "per_rise",
    clock: str = "arrival_ts",
    delay: str = "1 second",
):
    """Rising-temperature warnings as a stream, timers driven by the clock column.

    The watermark runs on the clock (which never decreases with arrival), so
    a timer fires once no row of any sensor can still arrive before its due
    time.  Timers pending when the input ends fire once the watermark passes
    them, for example after a far-future row.
    """
    from keyedflow.streaming.processors import RISING_ALERT_SCHEMA, RisingAlertProcessor

    use_rocksdb_state(readings.sparkSession)
    alerts = (
        usable(readings)
        .select("seq", "sensor_id", "temperature", F.col(clock).alias("clock"), F.unix_micros(F.col(clock)).alias("clock_us"))
        .withWatermark("clock", delay)
        .groupBy("sensor_id")
        .transformWithStateInPandas(RisingAlertProcessor(interval_s, mode), RISING_ALERT_SCHEMA, "append", "EventTime")
    )
    return (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )


def lateness_classes_query(
    readings: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    bound_s: int = 3,
    size_s: int = 15,
    lateness_s: int = 60,
    advances=None,
    ascending: bool = False,
):
    """Per-row lateness classes over a stream, exactly as in batch.

    Spark's own watermark moves once per micro-batch; here each micro-batch
    is classified with the batch operator, starting from the largest event
    time of all earlier batches, which is kept in a one-row table per batch
    id under ``state``.  A replayed batch reads the same earlier row and
    overwrites its own outputs, so results do not depend on where batches
    are cut or on restarts.  ``advances`` (a column condition) makes a
    punctuated watermark; ``ascending`` a maximum-minus-1-ms watermark.
    Rows must arrive in ``seq`` order across batches.
    """
    from keyedflow.operators.watermarks import classify_lateness

    spark = readings.sparkSession
    kept = usable(readings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = None
        if batch_id > 0:
            prev_rows = spark.read.parquet(f"{state}/{BATCH_COLUMN}={batch_id - 1}").collect()
            previous = prev_rows[0][0] if prev_rows else None
        labelled = classify_lateness(
            batch, bound_s, size_s, lateness_s, advances=advances, ascending=ascending, initial=previous
        )
        write_batch_folder(labelled.select("seq", "sensor_id", "window_end", "wm", "class"), output, batch_id)
        moved = batch if advances is None else batch.where(advances)
        latest = moved.agg(F.max("event_s").alias("m")).select(
            F.greatest(F.col("m"), F.lit(previous).cast("long")).alias("m")
        )
        write_batch_folder(latest, state, batch_id)

    return kept.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


_WINDOW_STATE = (
    "sensor_id string, window_start_s long, omx long, omn double, tmx long, tmn double, fired boolean, nlate long"
)


def windowed_min_query(
    readings: DataFrame,
    output: str,
    late_output: str,
    state: str,
    checkpoint: str,
    bound_s: int = 3,
    size_s: int = 15,
    lateness_s: int = 60,
):
    """Per sensor and window: latest event time and lowest temperature, fired
    when the watermark passes the window end and again for each accepted late
    reading; too-late readings go to ``late_output``.

    Each micro-batch is labelled with the exact per-row watermark (carried in
    a one-row table per batch id), then merged into a small table of open
    windows (on-time and accepted aggregates, whether firing 0 was emitted,
    late firings so far), also kept per batch id.  A window's state is
    dropped once the watermark passes its end plus the allowed lateness.
    Main and late outputs are written by the same batch from one labelling.
    """
    from keyedflow.operators.watermarks import LATE_ACCEPTED, ON_TIME, TOO_LATE, classify_lateness

    spark = readings.sparkSession
    kept = usable(readings)

    def previous(kind: str, batch_id: int, schema: str):
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{state}/{kind}/{BATCH_COLUMN}={batch_id - 1}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark_rows = previous("mark", batch_id, "m long").collect()
        mark = mark_rows[0][0] if mark_rows else None
        labelled = classify_lateness(batch, bound_s, size_s, lateness_s, initial=mark).persist()
        try:
            wkey = ["sensor_id", "window_start_s"]
            new_mark = labelled.agg(F.max("event_s")).first()[0]
            new_mark = max(x for x in (mark, new_mark) if x is not None) if (mark, new_mark) != (None, None) else None
            wm_end = None if new_mark is None else new_mark - bound_s

            on = labelled.where(F.col("class") == ON_TIME).groupBy(*wkey).agg(
                F.max("event_s").alias("bmx"), F.min("temperature").alias("bmn")
            )
            w = Window.partitionBy(*wkey).orderBy("seq")
            run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            late = labelled.where(F.col("class") == LATE_ACCEPTED).select(
                *wkey, "seq", F.row_number().over(w).alias("k"),
                F.max("event_s").over(run).alias("lmx"), F.min("temperature").over(run).alias("lmn"),
            )
            prev = previous("windows", batch_id, _WINDOW_STATE)
            merged = prev.join(on, on=wkey, how="full").select(
                *wkey,
                F.greatest("omx", "bmx").alias("omx"),
                F.least("omn", "bmn").alias("omn"),
                F.greatest("tmx", "bmx").alias("tmx"),
                F.least("tmn", "bmn").alias("tmn"),
                F.coalesce("fired", F.lit(False)).alias("fired"),
                F.coalesce("nlate", F.lit(0).cast("long")).alias("nlate"),
            )
            late_fired = late.join(merged, on=wkey, how="left").select(
                "sensor_id",
                F.timestamp_seconds("window_start_s").alias("window_start"),
                (F.coalesce("nlate", F.lit(0)) + F.col("k")).cast("int").alias("firing"),
                F.col("seq").alias("trigger_seq"),
                F.greatest("lmx", "tmx").alias("max_event_s"),
                F.least("lmn", "tmn").alias("min_temperature"),
            )
            closes = F.lit(False) if wm_end is None else (F.col("window_start_s") + size_s <= F.lit(wm_end))
            late_tot = late.groupBy(*wkey).agg(
                F.count(F.lit(1)).alias("n"), F.max("lmx").alias("xmx"), F.min("lmn").alias("xmn")
            )
            after = merged.join(late_tot, on=wkey, how="full").select(
                *wkey, "omx", "omn",
                F.greatest("tmx", "xmx").alias("tmx"), F.least("tmn", "xmn").alias("tmn"),
                F.coalesce("fired", F.lit(False)).alias("fired"),
                (F.coalesce("nlate", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("nlate"),
            ).withColumn("_close", closes)
            first_fired = after.where(~F.col("fired") & F.col("_close") & F.col("omx").isNotNull()).select(
                "sensor_id",
                F.timestamp_seconds("window_start_s").alias("window_start"),
                F.lit(0).alias("firing"),
                F.lit(None).cast("long").alias("trigger_seq"),
                F.col("omx").alias("max_event_s"),
                F.col("omn").alias("min_temperature"),
            )
            write_batch_folder(first_fired.unionByName(late_fired), output, batch_id)
            write_batch_folder(
                labelled.where(F.col("class") == TOO_LATE).select(*batch.columns), late_output, batch_id
            )
            expired = F.lit(False) if wm_end is None else (
                F.col("window_start_s") + size_s + lateness_s <= F.lit(wm_end)
            )
            remaining = after.where(~expired).select(
                *wkey, "omx", "omn", "tmx", "tmn", (F.col("fired") | F.col("_close")).alias("fired"), "nlate"
            )
            write_batch_folder(remaining, f"{state}/windows", batch_id)
            write_batch_folder(spark.createDataFrame([(new_mark,)], "m long"), f"{state}/mark", batch_id)
        finally:
            labelled.unpersist()

    return kept.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
