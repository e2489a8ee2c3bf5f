"""Parquet tables with atomic overwrite, append and upsert operations."""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlens.functions.dates import is_year
from rosterlens.operators.frames import union_all
from rosterlens.operators.joins import skew_join
from rosterlens.operators.ordering import filter_newer_records
from rosterlens.session import run_concurrently
from rosterlens.storage.files import get_folder_size
from rosterlens.storage.scratch import materialize_temporarily
from rosterlens.storage.versions import VersionedFolder

MAX_SEGMENTS = 12


class StoredTable:
    """A merge-on-read table made of segments, each a published Parquet folder.

    Each write stores only the changed rows, as a new segment. With a ``key``, a segment's rows
    supersede rows with the same key in all earlier segments; without one, segments are appended.
    At ``MAX_SEGMENTS``, recent segments are compacted into one to keep reads cheap.

    ``by_year`` partitions the files by ``rok``, enabling partition pruning for single-year reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        by_year: bool = False,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._key = list(key)
        self._by_year = by_year

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self._versions.record() is not None

    def read(self, year: int | None = None) -> DataFrame:
        """Return a snapshot, optionally of one ``year``; valid until a replace or compaction."""
        record = self._versions.current_record()
        base_df, *delta_dfs = self._segments(record)
        if year is not None and record["by_year"]:
            base_df = base_df.filter(F.col("_year") == str(year))
        df = _drop_superseded_rows([base_df, *delta_dfs], record["key"])
        if year is not None:
            df = df.filter(F.col("rok") == str(year))
        return _live(df)

    def last_change(self) -> DataFrame:
        """Return the rows written by the latest ``replace`` or ``merge``."""
        return _live(self._segments(self._versions.current_record())[-1])

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        segment_df = df.withColumn("_live", F.lit(True))
        self._versions.show_only(self._publish(segment_df, earlier=[], batch_id=None))
        return self.read()

    def merge(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df`` into the table, using null-safe key equality.

        Stored rows for the keys in ``cleared`` are deleted even if ``df`` has no replacement.
        A previously merged ``batch_id`` is skipped, which makes stream restarts idempotent.
        """
        record = self._versions.record()
        last_batch_id = record["batch_id"] if record else None
        if (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        ):
            # A stateful stream commits its state only if the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        if record and len(_list_segment_folders(record)) >= MAX_SEGMENTS:
            self._fold(record)
            record = self._versions.record()

        segment_df = df.withColumn("_live", F.lit(True))
        if cleared is not None:
            tombstones_df = cleared.select(*self._key, F.lit(False).alias("_live"))
            segment_df = segment_df.unionByName(tombstones_df, allowMissingColumns=True)
        earlier = _list_segment_folders(record) if record else []
        active_folders = self._publish(
            segment_df, earlier, last_batch_id if batch_id is None else batch_id
        )
        self._versions.show_only(active_folders)

    def merge_newer(
        self, df: DataFrame, order_by: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert the rows (one per key) that are newer than every stored version by ``order_by``.

        The input is materialized first so that Spark knows its size. If it is small, Spark
        broadcasts its keys instead of shuffling the table.
        """
        record = self._versions.record()
        if record is None:
            self.merge(df, batch_id=batch_id)
            return
        stored_df = _live(union_all(self._segments(record)))
        key_struct = F.struct(*self._key)
        with materialize_temporarily(self._spark, df) as [incoming_df]:
            keys_df = incoming_df.select(key_struct.alias("_key"))
            matched_df = stored_df.join(
                keys_df, key_struct == F.col("_key"), "left_semi"
            )
            self.merge(
                filter_newer_records(incoming_df, matched_df, self._key, order_by),
                batch_id=batch_id,
            )

    def _fold(self, record: dict) -> None:
        """Compact segments. To limit rewrites, skip old ones larger than all later ones combined."""
        folders = _list_segment_folders(record)
        sizes = [
            get_folder_size(self._spark, f"{self._versions.path}/{name}")
            for name in folders
        ]
        num_retained = 0
        while num_retained < (MAX_SEGMENTS - 1) // 2 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        df = _drop_superseded_rows(
            self._segments(record)[num_retained:], record["key"]
        ).drop("_segment")
        self._publish(
            df if num_retained else df.filter("_live"),
            folders[:num_retained],
            record["batch_id"],
        )

    def _publish(
        self, segment_df: DataFrame, earlier: list[str], batch_id: int | None
    ) -> list[str]:
        """Publish a segment and return the table's active segment folders."""
        if self._by_year:
            # Partition paths cannot distinguish null, empty and invalid years, so keep rok as data.
            segment_df = segment_df.withColumn(
                "_year", F.when(is_year("rok"), F.col("rok")).otherwise("other")
            )
        with self._versions.publish(
            adds=True,
            earlier=earlier,
            batch_id=batch_id,
            key=self._key,
            by_year=self._by_year,
            schema=segment_df.schema.jsonValue(),
        ) as folder:
            segment_df.write.parquet(
                folder, "append", "_year" if self._by_year else None
            )
        return [*earlier, posixpath.basename(folder)]

    def _segments(self, record: dict) -> list[DataFrame]:
        reader = self._spark.read.schema(StructType.fromJson(record["schema"]))
        return [
            reader.parquet(f"{self._versions.path}/{folder}").withColumn(
                "_segment", F.lit(index)
            )
            for index, folder in enumerate(_list_segment_folders(record))
        ]


def replace_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite the named tables in ``folder`` concurrently and return their stored rows."""
    spark = next(iter(tables.values())).sparkSession
    targets = (StoredTable(spark, f"{folder}/{name}") for name in tables)
    return run_concurrently(
        spark,
        (partial(table.replace, df) for table, df in zip(targets, tables.values())),
    )


def _list_segment_folders(record: dict) -> list[str]:
    return [*record["earlier"], record["folder"]]


def _live(df: DataFrame) -> DataFrame:
    """Drop tombstones and internal metadata columns."""
    return df.filter("_live").drop("_segment", "_live", "_year")


def _drop_superseded_rows(
    segments: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Keep each key's rows from its latest segment, without aggregating the base segment."""
    df = union_all(segments)
    if len(segments) == 1 or not key:
        return df
    key_struct = F.struct(*key).alias("_key")
    latest_segment_df = (
        union_all(segments[1:])
        .groupBy(key_struct)
        .agg(F.max("_segment").alias("_latest"))
    )
    return (
        skew_join(df.select("*", key_struct), latest_segment_df, ["_key"], "left")
        .filter("_latest IS NULL OR _latest = _segment")
        .drop("_key", "_latest")
    )
