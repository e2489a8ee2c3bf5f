"""Entropy-coded token id files, sorted by ``doc_id``.

A published version contains three tables. Parquet serves only as a container, so that files are
committed atomically on any storage and split across readers at block boundaries.

* ``frequencies``: the global token frequency table used to encode every block.
* ``blocks``: independent ``rans.Block``s of whole documents, with their ids and lengths. File
  names and rows are ordered by ``doc_id``.
* ``parts``: the starting token offset of each partition (the blocks written by one task).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlens.llm.batches import (
    buffers,
    from_buffers,
    lengths_to_offsets,
    iter_slices,
)
from rosterlens.llm.rans import Block, RansCoder, scale_counts
from rosterlens.llm.tokenizer import TextEncoder, ids_crc32
from rosterlens.session import register_pickle_by_value
from rosterlens.storage.scratch import temporary_folder
from rosterlens.storage.versions import VersionedFolder

_INT64_LIST_TYPE = pa.list_(pa.int64())
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "doc_ids": _INT64_LIST_TYPE,
        "lengths": _INT64_LIST_TYPE,
        "n_tokens": pa.int64(),
        "states": pa.binary(),
        "positions": _INT64_LIST_TYPE,
        "checksums": _INT64_LIST_TYPE,
        "stream": pa.binary(),
    }
)
# Readers load a whole row group into memory, and by default the writer only checks the row group
# size every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, path: str, block_tokens: int = 1 << 20
) -> None:
    """Tokenize all documents and publish their token ids at ``path``, replacing existing data.

    A block ends with the first document that brings it to at least ``block_tokens`` tokens. Null
    ``doc_id``s sort first. Rows with duplicate ``doc_id``s are all written, ordered by a hash of
    their token ids.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, "tokens") as temp_dir:
        encoder.encode(docs).write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            temp_dir, compression="zstd"
        )
        tokens = spark.read.schema("doc_id bigint, ids binary").parquet(temp_dir)
        frequencies = scale_counts(_count_ids(tokens, encoder))
        encode = partial(_encode_partition, frequencies, encoder.id_type, block_tokens)
        blocks = (
            # The hash tie-breaker lets rows with the same doc_id be split across tasks.
            tokens.withColumn("tie", F.xxhash64("ids"))
            .orderBy("doc_id", "tie")
            .mapInArrow(encode, from_arrow_schema(_BLOCK_SCHEMA))
        )
        with VersionedFolder(spark, path).publish(
            id_type=encoder.id_type.str
        ) as folder:
            frequency_table = pa.table(
                {"id": np.arange(len(frequencies)), "frequency": frequencies}
            )
            spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
                f"{folder}/frequencies"
            )
            blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                f"{folder}/blocks", compression="none"
            )
            _compute_partition_offsets(_read_blocks(spark, folder)).write.parquet(
                f"{folder}/parts"
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all blocks in parallel into ``(doc_id, start, n_tokens, ids_crc32, ids)``.

    ``start`` is the document's global token offset. The read fails if a block is corrupt.
    """
    register_pickle_by_value()
    published = VersionedFolder(spark, path)
    folder = published.current()
    id_type = np.dtype(published.current_record()["id_type"])
    frequency_table = (
        spark.read.parquet(f"{folder}/frequencies").toArrow().sort_by("id")
    )
    decode = partial(_decode_blocks, frequency_table["frequency"].to_numpy(), id_type)
    # Small enough to broadcast: one row per write task.
    partition_offsets = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    return (
        _read_blocks(spark, folder)
        .join(partition_offsets, "part")
        .mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
        )
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{folder}/blocks"
    )


def _compute_partition_offsets(blocks: DataFrame) -> DataFrame:
    partition_sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    end_offset = F.sum("n_tokens").over(Window.orderBy("part"))
    return partition_sizes.select(
        "part", (end_offset - F.col("n_tokens")).alias("part_start")
    )


def _count_ids(tokens: DataFrame, encoder: TextEncoder) -> np.ndarray:
    id_type = encoder.id_type
    vocabulary_size = encoder.vocabulary_size

    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"]):
                packed_ids, _ = buffers(batch["ids"][row_slice])
                counts += np.bincount(
                    packed_ids.view(id_type), minlength=vocabulary_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition_ids, "id bigint, uses bigint")
        .groupBy("id")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _encode_partition(
    frequencies: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder, token_offset = RansCoder(frequencies), 0
    for documents in _group_into_blocks(batches, block_tokens * id_type.itemsize):
        doc_ids, packed_ids = zip(*documents)
        block = coder.encode(np.frombuffer(b"".join(packed_ids), id_type))
        metadata = {
            "part": TaskContext.get().partitionId(),
            "start_in_part": token_offset,
            "doc_ids": doc_ids,
            "lengths": [len(ids) // id_type.itemsize for ids in packed_ids],
        }
        yield pa.RecordBatch.from_pylist([metadata | block._asdict()], _BLOCK_SCHEMA)
        token_offset += block.n_tokens


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    documents, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["ids"]):
            for document in zip(
                batch["doc_id"][row_slice].to_pylist(),
                batch["ids"][row_slice].to_pylist(),
            ):
                documents.append(document)
                buffered_bytes += len(document[1])
                if buffered_bytes >= block_bytes:
                    yield documents
                    documents, buffered_bytes = [], 0
    if documents:
        yield documents


def _decode_blocks(
    frequencies: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in batches:
        for row_idx in range(len(batch)):
            (row,) = batch.slice(row_idx, 1).to_pylist()
            ids = coder.decode(Block(*(row[name] for name in Block._fields))).astype(
                id_type
            )
            offsets = lengths_to_offsets(row["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["part_start"] + row["start_in_part"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        ids_crc32(doc_tokens)
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                    "ids": from_buffers(ids, offsets * id_type.itemsize),
                }
            )
