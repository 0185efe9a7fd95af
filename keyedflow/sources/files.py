"""Readers of landed text and delimited files, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files at ``path``: (file_name, line).

    Lines keep their text exactly (a trailing carriage return included); the
    file name allows routing bad lines back to their source.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(path, lineSep="\n").select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    name: str | None = None,
    sep: str = ",",
    streaming: bool = False,
    on_error: str = "quarantine",
) -> DataFrame:
    """Delimited files as a table with a declared schema (never inferred),
    optionally registered as a temporary view ``name`` for SQL.

    A line with a field that doesn't fit its type, or with another number of
    fields, is never loaded with nulls.  It is left out, and found by
    :func:`malformed_csv_lines`; with ``on_error="fail"`` it stops the job.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    lines = _parsed_csv(spark, path, schema, sep, streaming)
    bad = F.col("record").getField(_MALFORMED).isNotNull()
    if on_error == "fail":
        message = F.concat(F.lit("malformed line in "), "file_name", F.lit(": "), "line")
        lines = lines.withColumn("record", F.when(bad, F.raise_error(message).cast(lines.schema["record"].dataType)).otherwise(F.col("record")))
    else:
        lines = lines.where(~bad)
    df = lines.select(*[F.col("record").getField(f.name).alias(f.name) for f in schema])
    if name:
        df.createOrReplaceTempView(name)
    return df


def malformed_csv_lines(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", streaming: bool = False) -> DataFrame:
    """The lines that :func:`read_csv_table` leaves out, as (file_name, line)."""
    lines = _parsed_csv(spark, path, schema, sep, streaming)
    return lines.where(F.col("record").getField(_MALFORMED).isNotNull()).select("file_name", "line")


_MALFORMED = "_malformed_line"


def _parsed_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str, streaming: bool) -> DataFrame:
    """Non-empty lines with ``record``: their fields, and their text if they don't fit ``schema``."""
    declared = T.StructType([*schema.fields, T.StructField(_MALFORMED, T.StringType())])
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared)
    record = F.from_csv("line", ddl, {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _MALFORMED})
    lines = read_lines(spark, path, streaming).withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    return lines.where("line <> ''").withColumn("record", record)


def as_table(df: DataFrame, name: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Register ``df`` as view ``name``, optionally picking and renaming
    columns (``{"new_name": "existing_column"}``, in output order)."""
    if columns:
        df = df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])
    df.createOrReplaceTempView(name)
    return df
