"""Shared streaming job lifecycle and a streaming source for stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlens.operators.frames import require_columns
from rosterlens.session import file_count
from rosterlens.storage.files import hadoop_path, get_hadoop_filesystem
from rosterlens.storage.versions import VersionedFolder


class StreamJob(ABC):
    """Base class for jobs that stream into the tables in a folder and resume from a checkpoint.

    On restart, Spark replays the interrupted micro-batch. Each table tracks its last committed
    batch ID, so every batch is applied exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        self.spark = spark
        self.folder = folder
        # Prune columns explicitly: Spark cannot tell which ones ``store`` uses and would read all.
        self.columns = columns

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only updated groups."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        require_columns(stream_df, self.columns, "The stream")
        return (
            self.prepare(stream_df.selectExpr(*self.columns))
            .writeStream.foreachBatch(self.store)
            .outputMode("update")
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/progress")
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


def read_table_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    landing_dir: str,
    batches: int,
) -> DataFrame:
    """Stream the given columns of a Parquet table in about ``batches`` micro-batches.

    A folder is streamed in place, including files added later. The file source cannot split a file
    across batches, so a single file is repartitioned into files under ``landing_dir``, and each
    restart stages only the new rows.
    """
    source_df = spark.read.parquet(path).selectExpr(*columns)
    landing = VersionedFolder(spark, landing_dir)
    if landing.record() or get_hadoop_filesystem(spark, path).isFile(
        hadoop_path(spark, path)
    ):
        path = _stage_new_rows(source_df, landing, batches)
    num_files = file_count(spark.read.schema(source_df.schema).parquet(path))
    reader = spark.readStream.schema(source_df.schema)
    return reader.option("maxFilesPerTrigger", max(num_files // batches, 1)).parquet(
        path
    )


def _stage_new_rows(df: DataFrame, landing: VersionedFolder, batches: int) -> str:
    """Stage any new rows and return a glob pattern matching all staged folders."""
    staged_glob = f"{landing.path}/version=*"
    files_per_batch = -(-df.rdd.getNumPartitions() // batches) or 1
    if landing.record():
        df = df.exceptAll(df.sparkSession.read.schema(df.schema).parquet(staged_glob))
    with landing.publish(adds=True) as folder:
        df.repartition(batches * files_per_batch).write.parquet(folder, "append")
    return staged_glob
