"""Pack tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece and adds the multiset of lengths that fills
it closest to capacity, found by subset-sum dynamic programming on a bitset.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlens.llm.tokenizer import ids_crc32
from rosterlens.session import register_pickle_by_value

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)
_TOKENS_PER_BATCH = 1 << 21


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_sequences(
    tokens: DataFrame,
    id_type: np.dtype,
    capacity: int = 2048,
    max_slack: int = 16,
    pool_size: int = 8192,
) -> DataFrame:
    """Split ``(doc_id, ids)`` into pieces and pack them into sequences of up to ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence (contiguous from 0) and ``ids``.
    Every token belongs to exactly one piece. Sequence ids are unique, but not consecutive.

    A long document is split into full sequences plus a shorter remainder. A remainder is split
    again only to fill a sequence whose best packing leaves more than ``max_slack`` unused
    positions; set ``max_slack`` to ``capacity`` to disable this. Pieces are hash-partitioned to
    spread out sources and duplicates, and each task buffers at most ``pool_size`` at a time.

    Rows with null or empty ``ids`` are dropped. Input rows are not deduplicated. Ties are broken
    by hash, so a retried task produces the same sequences.
    """
    if capacity < 1 or pool_size < 2:
        raise ValueError("capacity must be at least 1 and pool_size at least 2")
    register_pickle_by_value()
    itemsize = id_type.itemsize
    pieces = (
        tokens.selectExpr(
            "CAST(doc_id AS BIGINT)", "ids", f"length(ids) DIV {itemsize} AS doc_tokens"
        )
        .withColumn(
            "start",
            F.expr(
                f"explode(IF(doc_tokens > 0, sequence(0, doc_tokens - 1, {capacity}), NULL))"
            ),
        )
        .withColumn(
            "ids",
            F.expr(f"substring(ids, start * {itemsize} + 1, {capacity * itemsize})"),
        )
        .withColumn("lot", F.xxhash64("doc_id", "start", "ids"))
    )
    pack_fn = partial(
        _pack_partition,
        id_type=id_type,
        capacity=capacity,
        max_slack=max_slack,
        size=pool_size,
    )
    return (
        pieces.repartition("lot")
        .sortWithinPartitions("lot", "doc_id", "start")
        .withColumn(
            "first_sequence", F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
        )
        .mapInArrow(pack_fn, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, id_type: np.dtype, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, n_tokens, piece_lengths, ids)``.

    ``ids`` is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "placed.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.expr(f"INT(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
    padding = F.lit(np.array(pad_id, id_type).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("placed"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("placed.length").alias("piece_lengths"),
            F.rpad(concatenated_ids, padded_length * id_type.itemsize, padding).alias(
                "ids"
            ),
        )
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the piece counts by length that maximize total length within ``capacity``.

    ``length_counts`` yields ``(length, count)`` in order of preference. Bit s of ``reachable`` is
    set if some multiset sums to s. Counts use binary splitting into groups of 1, 2, 4, ... pieces.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class _PiecePool:
    """Buffer of pieces still to be packed, indexed by length."""

    def __init__(self, capacity: int, max_slack: int):
        self.size = 0
        self._capacity = capacity
        self._max_slack = max_slack
        self._pieces: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        if len(piece.ids) not in self._pieces:
            insort(self._lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)
        self.size += 1

    def next_sequence(self) -> list[Piece]:
        sequence = [self._take(self._lengths[-1])]
        slack = self._capacity - len(sequence[0].ids)
        # Prefer long pieces so that short ones remain available to fill later gaps.
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        length_counts = (
            (length, len(self._pieces[length])) for length in candidate_lengths
        )
        for length in solve_subset_sum(length_counts, slack).elements():
            sequence.append(self._take(length))
            slack -= length
        if slack > self._max_slack and self.size:
            piece = self._take(self._lengths[0])
            sequence.append(piece._replace(ids=piece.ids[:slack]))
            self.add(piece._replace(start=piece.start + slack, ids=piece.ids[slack:]))
        return sequence

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.size -= 1
        return piece


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    id_type: np.dtype,
    capacity: int,
    max_slack: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return

    def iter_sequences() -> Iterator[list[Piece]]:
        pool = _PiecePool(capacity, max_slack)
        for batch in chain([first_batch], batches):
            for *metadata, ids in zip(
                *(batch[name].to_pylist() for name in Piece._fields)
            ):
                pool.add(Piece(*metadata, np.frombuffer(ids, id_type)))
                if pool.size >= size:
                    while pool.size > size // 2:
                        yield pool.next_sequence()
        while pool.size:
            yield pool.next_sequence()

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, sequence in enumerate(
            iter_sequences(), first_batch["first_sequence"][0].as_py()
        ):
            offset = 0
            for doc_id, start, doc_tokens, ids in sequence:
                metadata = doc_id, start, len(ids), ids_crc32(ids), doc_tokens
                yield *metadata, sequence_id, offset, ids.tobytes()
                offset += len(ids)

    for rows in batched(iter_rows(), min(10_000, _TOKENS_PER_BATCH // capacity + 1)):
        yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)
