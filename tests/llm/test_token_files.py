import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from rosterlens.llm.rans import MAX_LANES, STEPS_PER_CHECKPOINT, RansCoder, scale_counts
from rosterlens.llm.token_files import read_token_files, write_token_files
from rosterlens.storage.versions import VersionedFolder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import local, override_spark_conf


def encode_ids(token_ids):
    coder = RansCoder(scale_counts(np.bincount(token_ids, minlength=1000)))
    return coder, coder.encode(token_ids)


def skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 1000


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000, 600_001])
def test_block_encoding_round_trips(count):
    coder, block = encode_ids(skewed_ids(count))
    assert np.array_equal(coder.decode(block), skewed_ids(count))


def test_single_symbol_block_has_empty_stream():
    coder, block = encode_ids(np.full(3000, 7))
    assert block.stream == b"" and coder.decode(block).tolist() == [7] * 3000


def test_block_compresses_near_entropy_and_decodes_from_checkpoint():
    token_ids = skewed_ids(700_000)
    coder, block = encode_ids(token_ids)
    entropy_bytes = (
        -np.log2(np.bincount(token_ids)[token_ids] / len(token_ids)).sum() / 8
    )
    assert len(block.stream) + len(block.states) < 1.04 * entropy_bytes
    segment_size = MAX_LANES * STEPS_PER_CHECKPOINT
    assert np.array_equal(
        coder.decode_segment(block, 1), token_ids[segment_size : 2 * segment_size]
    )


def test_decode_rejects_corrupt_stream():
    coder, block = encode_ids(skewed_ids(5000))
    # Deliberately corrupt the stream with a bit flip or truncation.
    for stream in (
        bytes([block.stream[0] ^ 1]) + block.stream[1:],
        block.stream[:-400],
    ):
        with pytest.raises(ValueError, match="damaged"):
            coder.decode(block._replace(stream=stream))


def test_encode_rejects_id_missing_from_frequency_table():
    coder, _ = encode_ids(np.array([1, 2]))
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.array([3]))


def test_files_store_all_tokens_in_doc_id_order(spark, encoder, plain_ids, tmp_path):
    rows = EDGE_CASE_ROWS + [(n * 37 % 200, generate_text(n, n)) for n in range(200)]
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), encoder, str(tmp_path), block_tokens=2000
        )
    restored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    token_ids = [
        tuple(np.frombuffer(row.ids, encoder.id_type).tolist()) for row in restored_rows
    ]
    doc_ids = [row.doc_id for row in restored_rows]
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (n, tuple(plain_ids(text))) for n, text in rows
    )
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert [row.start for row in restored_rows] == [
        0,
        *accumulate(map(len, token_ids[:-1])),
    ]
    for row, doc_token_ids in zip(restored_rows, token_ids):
        assert row.ids_crc32 == zlib.crc32(
            struct.pack(f"<{row.n_tokens}I", *doc_token_ids)
        )

    files = sorted(
        local(VersionedFolder(spark, str(tmp_path)).current()).glob("blocks/part-*")
    )
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"]
        for doc_id in block.as_py()
    ]
    assert len(files) > 1 and stored_doc_ids == doc_ids


def test_empty_input_overwrites_existing_files(spark, encoder, tmp_path):
    for rows in ([(1, "one")], []):
        write_token_files(documents(spark, rows), encoder, str(tmp_path))
        assert read_token_files(spark, str(tmp_path)).count() == len(rows)
