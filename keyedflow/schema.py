"""Column names and schemas shared by the jobs."""

from pyspark.sql import types as T

# The ingest stream of sensor readings.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("event_s", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Declared schema of a reading record in files and topics.
READING_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

RAW_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("doc_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
