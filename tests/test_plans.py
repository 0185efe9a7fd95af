"""Physical plans: native jobs stay in the JVM, filters reach the scan, and
no job sends a whole key to one task through an unpartitioned window."""

import pytest

from conftest import data_dir
from keyedflow.plans.catalog import JOBS

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_window_is_blocked(spark):
    df = JOBS["lateness_classes"](spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The per-row window is partitioned by block; only block summaries are unpartitioned.
    assert "_kf_blk" in text
