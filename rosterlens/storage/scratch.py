"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlens.session import run_concurrently
from rosterlens.storage.files import hadoop_path, get_hadoop_filesystem

# Compression codec for tables that are mostly long or repetitive text.
TEXT_COMPRESSION = "zstd"

_SCRATCH_NAME = f"scratch-{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rosterlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rosterlens/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it on exit."""
    temp_dir = new_scratch_path(spark, label)
    try:
        yield temp_dir
    finally:
        get_hadoop_filesystem(spark, temp_dir).delete(
            hadoop_path(spark, temp_dir), True
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse. Unlike a cache, the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, as an alternative to ``checkpoint``.

    This enables column and partition pruning, and gives the optimizer the actual size instead of an
    estimate that every join would inflate. The files are deleted when the process exits.
    """
    spark = rows.sparkSession
    scratch_dir = f"{get_checkpoint_dir(spark)}/rosterlens/{_SCRATCH_NAME}"
    filesystem = get_hadoop_filesystem(spark, scratch_dir)
    path = hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return _write_and_read_back(
        rows, f"{scratch_dir}/{uuid.uuid4().hex}", partition_by, compression
    )


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's materialized data before it exits. Intended for long-lived sessions.

    DataFrames materialized before this call must not be used afterwards.
    """
    scratch_dir = f"{get_checkpoint_dir(spark)}/rosterlens/{_SCRATCH_NAME}"
    get_hadoop_filesystem(spark, scratch_dir).delete(
        hadoop_path(spark, scratch_dir), True
    )


def materialize_all(
    *tables: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    writes = (partial(materialize, df, partition_by, compression) for df in tables)
    return run_concurrently(tables[0].sparkSession, writes)


@contextmanager
def materialize_temporarily(
    spark: SparkSession, *tables: DataFrame
) -> Iterator[list[DataFrame]]:
    """Materialize DataFrames until the context exits, so that micro-batches leave no files behind.

    The tables are read back in the given session, regardless of which session created them.
    """
    with temporary_folder(spark, "batch") as temp_dir:
        writes = (
            partial(_write_and_read_back, df, f"{temp_dir}/{index}", reader=spark)
            for index, df in enumerate(tables)
        )
        yield run_concurrently(spark, writes)


def _write_and_read_back(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
