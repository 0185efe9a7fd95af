"""Registration of the library's functions by name, for use from SQL.

Scalar and table functions are registered as SQL functions, so a SQL caller
gets the same native expressions as the DataFrame calls.  The average
aggregate is offered to SQL as an Arrow-batched pandas aggregate; the
DataFrame jobs use Spark's native ``sum``/``count``, which aggregate partially
before the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from keyedflow.functions.mergeable import AVERAGE, register_aggregate
from keyedflow.functions.scalars import ID_SUFFIX

_UNITS = (
    "CASE WHEN length(hex(encode(s, 'UTF-16BE'))) = 0 THEN CAST(array() AS ARRAY<BIGINT>) "
    "ELSE transform(sequence(0, CAST(length(hex(encode(s, 'UTF-16BE'))) / 4 - 1 AS INT)), "
    "i -> CAST(conv(substring(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT)) END"
)

# Scaled JVM string hash: fold (31 * h + unit) mod 2^32 over UTF-16 units,
# then (h * factor - 1000) mod 2^32 as a signed 32-bit integer.
STRING_HASH_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) RETURNS INT RETURN "
    "CASE WHEN s IS NULL THEN NULL ELSE CAST(pmod(pmod(aggregate(" + _UNITS + ", CAST(0 AS BIGINT), "
    "(acc, u) -> pmod(acc * 31 + u, 4294967296)) * CAST(factor AS BIGINT), 4294967296) - 1000 + 2147483648, "
    "4294967296) - 2147483648 AS INT) END"
)

SUFFIX_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN concat(s, '{suffix}')"
)

# Table function: the pieces of a string split on a literal separator, JVM
# style (trailing empty pieces dropped, empty input gives one empty piece).
SPLIT_WORDS_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING) "
    "RETURNS TABLE(pos INT, word STRING, word_length INT) RETURN "
    "SELECT p + 1 AS pos, w AS word, char_length(w) AS word_length FROM ("
    "SELECT posexplode(CASE WHEN s = '' THEN array('') "
    "WHEN regexp_replace(s, concat('(', '\\\\Q', sep, '\\\\E', ')+\\\\z'), '') = '' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(regexp_replace(s, concat('(', '\\\\Q', sep, '\\\\E', ')+\\\\z'), ''), concat('\\\\Q', sep, '\\\\E'), -1) END) AS (p, w))"
)


def _average(values: pd.Series) -> float | None:
    """Sum-and-count average of the non-null, non-NaN values of a group."""
    valid = values.dropna()
    return float(valid.sum() / len(valid)) if len(valid) else None


def average_udaf():
    """The sum-and-count average as a grouped-aggregate pandas function."""
    return pandas_udf(_average, DoubleType())


def register_functions(spark: SparkSession, factor: int = 666) -> None:
    """Register ``id_hash``, ``id_suffixed``, ``split_words``, ``avg_temp`` and ``merged_avg``.

    ``avg_temp`` holds a group in one worker; ``merged_avg`` and
    ``merged_avg_parts`` add up each task's rows first, for keys of any size.

    ``id_hash(s, factor)`` takes the factor as an argument; ``factor`` here is
    the default used by the single-argument ``id_hash_default(s)``.
    """
    spark.sql(STRING_HASH_SQL.format(name="id_hash"))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION id_hash_default(s STRING) RETURNS INT "
        f"RETURN id_hash(s, {int(factor)})"
    )
    spark.sql(SUFFIX_SQL.format(name="id_suffixed", suffix=ID_SUFFIX))
    spark.sql(SPLIT_WORDS_SQL.format(name="split_words"))
    spark.udf.register("avg_temp", average_udaf())
    register_aggregate(spark, "merged_avg", AVERAGE)
