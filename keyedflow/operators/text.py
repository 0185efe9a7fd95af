"""Character counts over lines of text.

Lines split into their Unicode code points exactly as stored (no trimming,
case folding or normalisation); an empty line yields one empty token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import Scan, keyed_scan


def tokens(line: str = "line") -> F.Column:
    """The code points of ``line`` as an array; ``[""]`` for an empty line."""
    return F.split(F.col(line), "", -1)


def char_counts(lines: DataFrame, line: str = "line", keep_empty: bool = True) -> DataFrame:
    """(token, cnt) over all lines.  Counting is a partial aggregate, so even
    the hottest token (the space) is pre-counted in every task before the
    shuffle."""
    tok = lines.select(F.explode(tokens(line)).alias("token"))
    if not keep_empty:
        tok = tok.where(F.col("token") != "")
    return tok.groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))


def char_running_counts(
    lines: DataFrame, doc: str = "doc_name", line_no: str = "line_no", line: str = "line"
) -> DataFrame:
    """One row per non-empty token occurrence with its running count in stream
    order (doc, line number, position).

    A running count per token is a prefix sum keyed by token.  Documents are
    the blocks of the scan: each (token, document) is counted on its own and
    the per-document totals are prefix-summed per token, so the space
    character is not counted in a single task.
    """
    occ = lines.select(doc, line_no, F.posexplode(tokens(line)).alias("pos", "token")).where(
        F.col("token") != ""
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))
    counted = keyed_scan(
        occ, ["token"], [line_no, "pos"], [Scan("cnt", "sum", F.lit(1).cast("long"))], F.col(doc)
    )
    return counted.select(doc, line_no, "pos", "token", "cnt")
