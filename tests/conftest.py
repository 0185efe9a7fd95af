import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, below TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keyedflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()

READINGS_DDL = "seq long, sensor_id string, event_s long, temperature double, arrival_ts timestamp"


@pytest.fixture(scope="session")
def make_readings(spark):
    """Build a readings DataFrame from (seq, id, event_s, temperature[, clock_s]) tuples.

    The clock (arrival time) defaults to the event time.
    """
    import datetime as dt

    def build(rows):
        out = []
        for r in rows:
            seq, sid, ev, temp = r[:4]
            clock = r[4] if len(r) > 4 else ev
            ts = None if clock is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=clock)
            out.append((seq, sid, ev, temp, ts))
        return spark.createDataFrame(out, READINGS_DDL)

    return build
