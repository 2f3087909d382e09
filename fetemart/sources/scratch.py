"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
COMPRESSION = "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="fetemart-")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    if (
        folder := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the cluster's shared checkpoint folder."""
    return f"{_get_checkpoint_folder(spark)}/fetemart/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint folder and read it back, so it is computed only once."""
    spark = frame.sparkSession
    folder = new_scratch_path(spark)
    frame.write.parquet(folder, compression=COMPRESSION)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
