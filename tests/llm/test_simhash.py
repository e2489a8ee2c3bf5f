import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rosterlens.llm.bk_tree import BKTree
from rosterlens.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset

ROWS = EDGE_CASE_ROWS + [
    *((n, f"{generate_text('base', 3000)} ending {n}") for n in range(1, 6)),
    (6, "a b c d"),
    (7, "A  b\nC\td"),
    (8, "again " * 40 + "and again"),
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def reference_components(fingerprints, radius):
    """Return ``(doc_id, fingerprint, component_id)`` rows using brute-force pairwise comparison."""
    unvisited, component_ids = {value for _, value in fingerprints}, {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if hamming_distance(member, other) <= radius
            }
            unvisited -= neighbours
            component += neighbours
        doc_ids = (
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        )
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]


def clustered_fingerprints():
    """Generate isolated fingerprints, a long chain, a dense cluster and many exact duplicates."""
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(120):
        values.append(values[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    values += [values[0] ^ rng.getrandbits(16) << 48 for _ in range(400)] + [
        values[1]
    ] * 300
    rng.shuffle(values)
    return list(enumerate(map(signed, values)))


@pytest.mark.parametrize("radius", [0, 2, 9])
def test_bk_tree_search_matches_linear_scan(radius):
    values = sorted({value for _, value in clustered_fingerprints()} | {0, -1})
    matches = BKTree.build(np.array(values * 2)).search(np.array(values[::3]), radius)
    expected_pairs = [
        (a, b) for a in values[::3] for b in values if hamming_distance(a, b) <= radius
    ]
    assert sorted(zip(*(side.tolist() for side in matches))) == expected_pairs


@pytest.mark.parametrize(
    "options", [{"radius": 3}, {"radius": 2, "shard_size": 8, "max_broadcast_bytes": 0}]
)
def test_sharding_preserves_connected_components(spark, options):
    fingerprints = clustered_fingerprints()
    result_df = group_fingerprints(
        spark.createDataFrame(fingerprints, ["doc_id", "fingerprint"]), **options
    )
    assert to_multiset(result_df.drop("leads")) == to_multiset(
        reference_components(fingerprints, options["radius"])
    )


def test_near_duplicate_groups_match_reference_on_edge_cases(spark):
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS], 2
    )
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, ROWS))
    ) == to_multiset(expected)
    component_ids = {doc_id: component_id for doc_id, _, component_id in expected}
    assert (component_ids[5], component_ids[7], component_ids[902]) == (1, 6, 900)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_rows = to_multiset(drop_near_duplicates(docs_df))
    dropped_ids = {2, 3, 4, 5, 7, 901, 902}
    assert deduplicated_rows == to_multiset(
        {row for row in docs_df.collect() if row.doc_id not in dropped_ids}
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
