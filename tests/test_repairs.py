"""Rejected records and their repair, malformed files, infinite jumps and blocks of uneven keys, on made-up rows."""

import re

import pytest
from pyspark.sql import functions as F
from keyedflow.operators.scan import adaptive_blocks
from keyedflow.schema import READING_RECORD_SCHEMA
from keyedflow.sources.files import malformed_csv_lines, read_csv_table, read_lines


def reading(fields):
    """The typed reading that ``fields`` hold, or None."""
    while fields and not fields[-1]:
        fields = fields[:-1]
    if len(fields) < 3 or not re.fullmatch(r"[+-]?[0-9]+", fields[1]) or not -(2**63) <= int(fields[1]) < 2**63:
        return None
    number = fields[2].strip("".join(map(chr, range(33))))
    if not re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", number):
        return None
    return fields[0], int(fields[1]), str(float(number))


def repair(text, own, other):
    fields = text.split(own if own in text else other)
    if len(fields) >= 3:
        fields[1] = re.sub(r"\.0+\Z", "", fields[1])
        if fields[2].count(",") == 1:
            fields[2] = fields[2].replace(",", ".")
    return reading(fields)


def test_malformed_fields_are_kept_apart_or_stop_the_job(spark, tmp_path):
    path = tmp_path / "landed.csv"
    path.write_bytes(b"s1,10,1.5\r\ns2,ten,2\ns3,30\n\ns4,40,4,extra\ns\r5,50,5\n")
    table = read_csv_table(spark, str(path), READING_RECORD_SCHEMA, name="landed_table")
    assert sorted(map(tuple, table.collect())) == [("s\r5", 50, 5.0), ("s1", 10, 1.5)]
    assert spark.sql("SELECT count(*) FROM landed_table").first()[0] == 2
    bad = malformed_csv_lines(spark, str(path), READING_RECORD_SCHEMA).collect()
    assert sorted(r.line for r in bad) == ["s2,ten,2", "s3,30", "s4,40,4,extra"]
    assert all(r.file_name.endswith("landed.csv") for r in bad)
    with pytest.raises(Exception, match="malformed line"):
        read_csv_table(spark, str(path), READING_RECORD_SCHEMA, on_error="fail").collect()
    assert "s\r5,50,5" in {r.line for r in read_lines(spark, str(path)).collect()}


def test_blocks_hold_the_wanted_rows_despite_a_far_off_time(spark):
    """A key with one reading in the far future, and one with a single row."""
    times = F.when(F.col("id") == 0, 10**12).otherwise(F.col("id") * F.col("id") % 90_001)
    rows = spark.range(20_000).select(F.lit("hot").alias("k"), times.alias("t")).union(spark.createDataFrame([("cold", 5)], "k string, t long"))
    blocked = adaptive_blocks(rows, ["k"], "t", rows_per_block=1_000)
    sizes = blocked.groupBy("k", "_kf_blk").agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("k", "_kf_blk").collect()
    assert sum(r.n for r in sizes) == 20_001 and max(r.n for r in sizes) <= 2_000
    hot = [r for r in sizes if r.k == "hot"]
    assert all(a.hi < b.lo for a, b in zip(hot, hot[1:]))
