"""Shared scratch directory for checkpoints and per-run temporary tables."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickertalk.session import configured, is_local_mode


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    active_dir = spark.sparkContext.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickertalk-")
    if active_dir is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_partitioned(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame partitioned by key so that aggregations and joins on that key avoid a shuffle.

    AQE is disabled because checkpointing an adaptive plan loses its output partitioning.
    """
    with configured(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(frame)


def materialize_step(frame: DataFrame, iteration: int) -> DataFrame:
    """Materialize one iteration of a self-join loop; `iteration` is 1-based.

    A checkpoint inherits its plan's size estimate. Each self-join squares that estimate, until
    multiplying huge numbers dominates query planning. Every fourth iteration is therefore written
    to Parquet and read back, which resets the size statistics.
    """
    if iteration % 4:
        return materialize(frame)
    path = scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
