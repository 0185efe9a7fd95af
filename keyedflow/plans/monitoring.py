"""Monitoring jobs: file audits, incidents, sensor faults, uptime and the whole topic run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.scalars import utc_day
from keyedflow.operators.rolling import usable
from keyedflow.operators.scan import Scan, adaptive_blocks, block_groups, keyed_scan, seq_blocks
from keyedflow.plans.ingest import PARSED_LINES_REFERENCE_SQL, PARSED_MESSAGES_REFERENCE_SQL, UNION_READINGS_REFERENCE_SQL
from keyedflow.plans.ingest import union_file_and_topic_readings
from keyedflow.plans.topic_monitor import TopicMonitor
from keyedflow.session import new_scratch_path
from keyedflow.sinks.upserts import append_counts
from keyedflow.sources import parsing, reading_lines, readings, sensor_messages, sensor_temp_table

_DAY_S = 86_400


def landed_file_audit(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per landed file: accepted lines, rejected lines by reason, and the file it is a copy of.

    Two files are copies if they hold the same line numbers with the same text.
    They are compared by 128 bits of order-free digest, so no task needs to hold
    a file.  Rejected lines go to ``quarantine`` (Parquet) with their reason.
    """
    checked = parsing.checked_lines(reading_lines(spark, folder))
    rejected = checked.where("reason is not null").select("file_name", "line_no", "line", "reason")
    rejected.write.parquet(quarantine or new_scratch_path(spark, "rejected_lines"))

    def digest(salt: int):
        return F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line"))

    files = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in parsing.REJECT_REASONS],
        F.struct(digest(1).alias("a"), digest(2).alias("b")).alias("content"),
    )
    originals = files.groupBy("lines", "content").agg(F.min(F.struct(F.length("file_name"), "file_name"))["file_name"].alias("original"))
    copy_of = F.when(F.col("original") != F.col("file_name"), F.col("original"))
    return files.join(originals, ["lines", "content"]).select(
        "file_name", "lines", "accepted", *parsing.REJECT_REASONS, copy_of.alias("copy_of")
    )


def overheating_episodes(spark: SparkSession, folder: str, limit: float = 30.0) -> DataFrame:
    """Unbroken stretches of readings above ``limit`` per sensor, in event time.

    The last cool reading before a row names its stretch, and the cool reading
    that ends a stretch has the same one before it, so one blocked scan and one
    aggregation find length, peak and recovery.
    """
    r = usable(readings(spark, folder)).select("seq", "sensor_id", "event_s", "temperature")
    hot = F.col("temperature") > limit
    place = F.struct("event_s", "seq")
    since = Scan("_cool", "max", F.when(~hot, place), exclusive=True)
    marked = keyed_scan(adaptive_blocks(r, ["sensor_id"], "event_s"), ["sensor_id"], ["event_s", "seq"], [since], None)
    figures = [
        Scan("_first", "min", F.when(hot, place)),
        Scan("end_s", "max", F.when(hot, F.col("event_s"))),
        Scan("readings", "sum", hot.cast("long")),
        Scan("peak", "max", F.when(hot, F.col("temperature"))),
        Scan("recovered_s", "min", F.when(~hot, F.col("event_s"))),
    ]
    return (
        block_groups(marked, ["sensor_id", "_cool"], figures, r.count())
        .where("readings > 0")
        .select("sensor_id", F.col("_first.seq").alias("first_seq"), F.col("_first.event_s").alias("start_s"), "end_s", "readings", "peak", "recovered_s")
    )


def simultaneous_overheating(spark: SparkSession, folder: str, limit: float = 30.0) -> DataFrame:
    """From which second how many sensors were above ``limit`` at the same time.

    Starts and recoveries are added up per second first, so that the running
    sum sees each second once; it is scanned in blocks of about twelve days.
    """
    hot = overheating_episodes(spark, folder, limit)
    change = lambda at, by: F.struct(F.col(at).alias("at_s"), F.lit(by).alias("by"))
    changes = hot.select(F.inline(F.array(change("start_s", 1), change("recovered_s", -1)))).where("at_s is not null")
    net = changes.groupBy("at_s").agg(F.sum("by").alias("by")).where("by <> 0")
    counted = keyed_scan(net, [], ["at_s"], [Scan("hot_sensors", "sum", F.col("by"))], seq_blocks("at_s"))
    return counted.select("at_s", "hot_sensors")


def faulty_spike_readings(spark: SparkSession, folder: str, tolerance: float = 10.0) -> DataFrame:
    """Readings more than ``tolerance`` away from their sensor's median of that UTC hour.

    The median is exact; it comes from counts per distinct temperature, which
    are combined before the shuffle, and is joined back to the readings.
    """
    finite = ~F.abs("temperature").isin(float("inf"))
    r = usable(readings(spark, folder)).where(finite).select("seq", "sensor_id", "event_s", "temperature")
    hourly = r.withColumn("_hour", F.floor(F.col("event_s") / 3600))
    medians = hourly.groupBy("sensor_id", "_hour").agg(F.percentile("temperature", 0.5).alias("median"))
    return (
        hourly.join(medians, ["sensor_id", "_hour"])
        .where(F.abs(F.col("temperature") - F.col("median")) > tolerance)
        .select("seq", "sensor_id", "event_s", "temperature", "median")
    )


def sensor_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes with readings and longest silence per sensor and UTC day, silent days included.

    Readings of one second count once, so a sensor's day never has more than
    86,400 rows, however much it sends.
    """
    r = readings(spark, folder).where(F.col("sensor_id").isNotNull())
    alive = r.select("sensor_id", "event_s").distinct()
    day = F.floor(F.col("event_s") / _DAY_S)
    second = F.col("event_s") - day * _DAY_S
    by_day = alive.select("sensor_id", day.alias("_day"), second.alias("_s"))
    per_day = by_day.groupBy("sensor_id", "_day").agg(F.array_sort(F.collect_list("_s")).alias("s"))
    gaps = F.zip_with(F.concat("s", F.array(F.lit(_DAY_S).cast("long"))), F.concat(F.array(F.lit(0).cast("long")), "s"), lambda b, a: b - a)
    minutes = F.size(F.array_distinct(F.transform("s", lambda x: F.floor(x / 60))))
    seen = per_day.select("sensor_id", "_day", minutes.cast("long").alias("minutes_seen"), F.array_max(gaps).alias("longest_gap_s"))
    days = r.agg(F.collect_set(day).alias("days"))
    silent = (
        r.select("sensor_id").distinct().withColumn("_days", days.scalar())
        .select("sensor_id", F.explode("_days").alias("_day"), F.lit(0).cast("long").alias("minutes_seen"), F.lit(_DAY_S).cast("long").alias("longest_gap_s"))
    )
    both = seen.unionByName(silent).groupBy("sensor_id", "_day")
    return both.agg(F.max("minutes_seen").alias("minutes_seen"), F.min("longest_gap_s").alias("longest_gap_s")).select(
        "sensor_id", utc_day(F.col("_day") * _DAY_S).alias("day"), "minutes_seen", "longest_gap_s"
    )


def reading_history_backfill(spark: SparkSession, folder: str, history: str | None = None, quarantine: str | None = None) -> DataFrame:
    """One row per distinct reading of all landed files and both topics, with its copies by way.

    The history is a table of counts at ``history``, to which a run appends only
    what is new, so running it again on the same input changes nothing.
    Invalid lines and messages go to ``quarantine`` (Parquet).
    """
    root = new_scratch_path(spark, "reading_history")
    quarantine = quarantine or f"{root}/quarantine"
    parsing.quarantined_lines(reading_lines(spark, folder)).write.parquet(f"{quarantine}/lines")
    parsing.quarantined_messages(sensor_messages(spark, folder)).write.parquet(f"{quarantine}/messages")
    by_way = union_file_and_topic_readings(spark, folder).groupBy("sensor_id", "event_s", "temperature")
    counts = by_way.agg(*[F.count_if(F.col("origin") == way).alias(f"{way}_copies") for way in ("file", "topic")])
    return append_counts(counts, history or f"{root}/history", ["sensor_id", "event_s", "temperature"])


def topic_monitoring_run(spark: SparkSession, folder: str, output: str | None = None, until: str | None = None) -> DataFrame:
    """Take both topics in, raise jump alerts, update the stored temperatures and report each id.

    Called again with the same ``output``, it goes on with the messages that
    came since, and after a stop with those that the stopped run had taken.
    """
    monitor = TopicMonitor(spark, output or new_scratch_path(spark, "topic_monitoring"))
    monitor.take(sensor_messages(spark, folder), sensor_temp_table(spark, folder), until)
    return monitor.sensors()


# Reference SQL (DuckDB dialect).
_USABLE_SQL = "sensor_id IS NOT NULL AND temperature IS NOT NULL AND CAST(temperature AS VARCHAR) <> 'nan'"
_FINITE_SQL = _USABLE_SQL + " AND CAST(temperature AS VARCHAR) NOT IN ('inf', '-inf')"

FILE_AUDIT_REFERENCE_SQL = (
    f"WITH p AS ({PARSED_LINES_REFERENCE_SQL}), "
    "t AS (SELECT file_name, line_no, line, string_split(regexp_replace(CASE WHEN line_no = 1 THEN "
    "regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') ELSE regexp_replace(line, '\\r$', '') END, '\\t+$', ''), chr(9)) AS f "
    "FROM reading_lines), "
    "r AS (SELECT file_name, line_no, line, CASE WHEN valid THEN 'ok' WHEN len(f) < 3 THEN 'few' "
    "WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'time' ELSE 'temp' END AS why "
    "FROM t JOIN p USING (file_name, line_no)), "
    "g AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE why = 'ok') AS accepted, count(*) FILTER (WHERE why = 'few') AS too_few_fields, "
    "count(*) FILTER (WHERE why = 'time') AS bad_time, count(*) FILTER (WHERE why = 'temp') AS bad_temperature, "
    "list({'n': line_no, 't': line} ORDER BY line_no) AS content FROM r GROUP BY file_name), "
    "o AS (SELECT *, first(file_name) OVER (PARTITION BY content ORDER BY length(file_name), file_name) AS original FROM g) "
    "SELECT file_name, lines, accepted, too_few_fields, bad_time, bad_temperature, nullif(original, file_name) AS copy_of FROM o"
)

OVERHEATING_REFERENCE_SQL = (
    f"WITH k AS (SELECT * FROM readings WHERE {_USABLE_SQL}), "
    "m AS (SELECT *, temperature > 30 AS hot, lead(event_s) OVER w AS next_s, "
    "sum(CASE WHEN temperature > 30 THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS run FROM k WINDOW w AS (PARTITION BY sensor_id ORDER BY event_s, seq)) "
    "SELECT sensor_id, arg_min(seq, (event_s, seq)) AS first_seq, min(event_s) AS start_s, max(event_s) AS end_s, count(*) AS readings, "
    "max(temperature) AS peak, max_by({'v': next_s}, (event_s, seq)).v AS recovered_s FROM m WHERE hot GROUP BY sensor_id, run"
)

SIMULTANEOUS_OVERHEATING_REFERENCE_SQL = (
    f"WITH e AS ({OVERHEATING_REFERENCE_SQL}), c AS (SELECT start_s AS at_s, 1 AS change FROM e UNION ALL SELECT recovered_s, -1 FROM e WHERE recovered_s IS NOT NULL) "
    "SELECT at_s, (sum(sum(change)) OVER (ORDER BY at_s))::BIGINT AS hot_sensors FROM c GROUP BY at_s QUALIFY sum(change) <> 0"
)

SPIKES_REFERENCE_SQL = (
    f"SELECT seq, sensor_id, event_s, temperature, m AS median FROM (SELECT *, median(temperature) OVER (PARTITION BY sensor_id, event_s // 3600) AS m "
    f"FROM readings WHERE {_FINITE_SQL}) WHERE abs(temperature - m) > 10"
)

UPTIME_REFERENCE_SQL = (
    "WITH r AS (SELECT DISTINCT sensor_id, event_s // 86400 AS d, event_s % 86400 AS s FROM readings WHERE sensor_id IS NOT NULL), "
    "g AS (SELECT *, s - lag(s, 1, 0) OVER w AS before, lead(s, 1, 86400) OVER w - s AS after FROM r WINDOW w AS (PARTITION BY sensor_id, d ORDER BY s)), "
    "a AS (SELECT sensor_id, d, count(DISTINCT s // 60) AS n, greatest(max(before), max(after)) AS gap FROM g GROUP BY ALL) "
    "SELECT i.sensor_id, strftime(DATE '1970-01-01' + d::INTEGER, '%Y-%m-%d') AS day, coalesce(n, 0) AS minutes_seen, coalesce(gap, 86400) AS longest_gap_s "
    "FROM (SELECT DISTINCT sensor_id FROM r) i CROSS JOIN (SELECT DISTINCT d FROM r) LEFT JOIN a USING (sensor_id, d)"
)

READING_HISTORY_REFERENCE_SQL = (
    "SELECT sensor_id, event_s, temperature + 0.0 AS temperature, count(*) FILTER (WHERE origin = 'file') AS file_copies, "
    f"count(*) FILTER (WHERE origin = 'topic') AS topic_copies FROM ({UNION_READINGS_REFERENCE_SQL}) GROUP BY 1, 2, 3"
)

TOPIC_MONITORING_REFERENCE_SQL = (
    f"WITH k AS (SELECT * FROM ({PARSED_MESSAGES_REFERENCE_SQL}) WHERE valid AND {_FINITE_SQL}), "
    "m AS (SELECT *, row_number() OVER w AS n, lag(temperature) OVER w AS previous FROM k "
    "WINDOW w AS (PARTITION BY sensor_id ORDER BY msg_ts, topic, topic_partition, topic_offset)), "
    "a AS (SELECT sensor_id AS id, count(*) AS readings, count(*) FILTER (WHERE temperature > 30) AS high, "
    "count(*) FILTER (WHERE abs(temperature - previous) > 10) AS jumps, arg_max(temperature, n) AS last FROM m GROUP BY 1) "
    "SELECT id, coalesce(readings, 0) AS readings, coalesce(high, 0) AS high, coalesce(jumps, 0) AS jumps, coalesce(last, temp) AS temp "
    "FROM a FULL JOIN sensor_temp USING (id)"
)
