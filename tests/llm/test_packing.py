import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlens.llm.packing import solve_subset_sum, pack_sequences, assemble_sequences
from rosterlens.llm.tokenizer import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import override_spark_conf

ID_TYPE = np.dtype("<u2")


def unpack_ids(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


def make_docs_with_lengths(spark, lengths):
    rows = [
        (n, np.arange(length, dtype=ID_TYPE).tobytes())
        for n, length in enumerate(lengths)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, ids binary")


def sequence_lengths(pieces):
    """Return sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_chunked_encoding_matches_full_text_encoding(spark, encoder, plain_ids):
    parts = [*" \n\t\r'.,!1aZéß\x85\xa0 　\x1c中😀", "'s", "'ll", "  ", "<|endoftext|>"]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for n in range(3000)]
    actual = dict(encoder.encode(documents(spark, rows)).collect())
    assert {n: unpack_ids(actual[n]) for n, _ in rows} == {
        n: plain_ids(text) for n, text in rows
    }


def test_incompatible_tokenizer_falls_back_to_full_text_encoding(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "It's  a TEST, éh?"
    [row] = TextEncoder(path, end_id=7).encode(documents(spark, [(1, text)])).collect()
    assert unpack_ids(row.ids) == [*Tokenizer.from_file(path).encode(text).ids, 7]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    def sum_lengths(counts):
        return sum(length * count for length, count in counts)

    choices = product(*(range(count + 1) for count in length_counts.values()))
    totals = (sum_lengths(zip(length_counts, counts)) for counts in choices)
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts)
    assert sum_lengths(selected.items()) == max(
        total for total in totals if total <= capacity
    )


def test_every_token_is_packed_exactly_once(spark, encoder, plain_ids):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 3 + n * 7 % 200)) for n in range(300)]
    tokens_df = encoder.encode(documents(spark, rows))
    pieces = pack_sequences(
        tokens_df, encoder.id_type, capacity=256, max_slack=2, pool_size=64
    ).collect()

    packed_tokens = Counter()
    for piece in pieces:
        ids = unpack_ids(piece.ids)
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids))
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *indexed_id)
            for indexed_id in enumerate(ids, piece.start)
        )
    expected_docs = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (n, len(ids), *indexed_id)
        for n, ids in expected_docs
        for indexed_id in enumerate(ids)
    )
    lengths = sequence_lengths(pieces)
    assert lengths[-1] == 256 and sum(lengths) > 0.99 * 256 * len(lengths)


def test_subset_sum_fills_sequences_where_greedy_packing_fails(spark):
    pieces = pack_sequences(
        make_docs_with_lengths(spark, [5, 4, 4, 3, 2, 2]),
        ID_TYPE,
        capacity=10,
        max_slack=10,
    ).collect()
    assert len(pieces) == 6 and sequence_lengths(pieces) == [10, 10]


def test_pieces_are_split_only_when_max_slack_is_exceeded(spark):
    tokens_df = make_docs_with_lengths(spark, [6] * 10)
    assert (
        sequence_lengths(
            pack_sequences(tokens_df, ID_TYPE, capacity=10, max_slack=10).collect()
        )
        == [6] * 10
    )
    assert (
        sequence_lengths(
            pack_sequences(tokens_df, ID_TYPE, capacity=10, max_slack=0).collect()
        )
        == [10] * 6
    )


def test_packing_is_independent_of_row_order(spark):
    tokens_df = make_docs_with_lengths(spark, [1 + n * 13 % 50 for n in range(200)])
    original, shuffled = (
        pack_sequences(df, ID_TYPE, 64).collect()
        for df in (tokens_df, tokens_df.repartition(5))
    )
    assert sorted(original) == sorted(shuffled)


def test_sequence_ids_are_unique_across_coalesced_partitions(spark):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pieces = (
            pack_sequences(make_docs_with_lengths(spark, [8] * 40), ID_TYPE, capacity=8)
            .coalesce(1)
            .collect()
        )
    assert sequence_lengths(pieces) == [8] * 40


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def pack_and_assemble(*lengths):
        pieces_df = pack_sequences(
            make_docs_with_lengths(spark, lengths), ID_TYPE, capacity=8
        )
        [row] = assemble_sequences(pieces_df, ID_TYPE, pad_id=300, capacity=8).collect()
        return row.piece_lengths, unpack_ids(row.ids)

    assert pack_and_assemble(3, 2) == ([3, 2], [0, 1, 2, 0, 1, 300, 300, 300])
    assert pack_and_assemble(3, 1) == ([3, 1], [0, 1, 2, 0])


def test_empty_input_produces_no_pieces(spark, encoder):
    assert pack_sequences(encoder.encode(documents(spark, [])), ID_TYPE).collect() == []
    no_tokens_df = spark.createDataFrame(
        [(1, None), (2, b"")], "doc_id bigint, ids binary"
    )
    assert pack_sequences(no_tokens_df, ID_TYPE).collect() == []
