"""The generic blocked scan equals a plain window scan, for random inputs
made up for the test (keys, unique orders, nulls) and random block sizes."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyedflow.operators.scan import Scan, keyed_scan, seq_blocks

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=5, deadline=None)
@given(rows_strategy, st.integers(1, 7))
def test_blocked_scan_equals_window_scan(spark, rows, block):
    data = [(i + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    specs = [
        Scan("mn", "min", F.col("v")),
        Scan("mx_ex", "max", F.col("v"), True),
        Scan("sm", "sum", F.col("v")),
        Scan("sm_ex", "sum", F.col("v"), True),
    ]
    got = {r["seq"]: (r["mn"], r["mx_ex"], r["sm"], r["sm_ex"]) for r in keyed_scan(df, ["k"], ["seq"], specs, seq_blocks("seq", block)).collect()}
    w = Window.partitionBy("k").orderBy("seq")
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    want = {
        r["seq"]: (r["mn"], r["mx_ex"], r["sm"], r["sm_ex"])
        for r in df.select(
            "seq",
            F.min("v").over(inc).alias("mn"),
            F.max("v").over(exc).alias("mx_ex"),
            F.sum("v").over(inc).alias("sm"),
            F.sum("v").over(exc).alias("sm_ex"),
        ).collect()
    }
    assert got == want
