"""Session helpers: scratch locations and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC session time and adaptive execution,
# which coalesces small shuffle partitions and splits skewed ones at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the operators assume (UTC time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sink outputs and lineage cuts of the jobs live under
    it, so they survive the loss of any executor.  The setting must be present;
    the library never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write outputs or streaming checkpoints"
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/keyedflow/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back, to cut lineage between steps.

    Later steps then start from files that outlive any executor, and Spark
    knows their true size when it decides whether a join side may be broadcast.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: required by ``transformWithState``
    (value, list and map state) and it spills large state to local disk
    instead of holding it on the executor heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
