"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated before comparison. Any two within the Hamming radius match on whole
blocks of bits, so each fingerprint only needs to search the trees of the few shards its blocks hash
to (Manku, Jain and Das Sarma, 2007). This blocking does not miss any matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterlens.functions.columns import ColumnOrName
from rosterlens.llm.batches import (
    buffers,
    apply_text_udf,
    offsets_to_segment_ids,
    concat_ranges,
)
from rosterlens.llm.bk_tree import BKTree
from rosterlens.llm.documents import repartition_corpus, document_key
from rosterlens.llm.words import (
    WHITE_SPACE,
    character_mask,
    ascii_lower,
    find_words,
    substrings,
)
from rosterlens.operators.graphs import connected_components, find_component_roots
from rosterlens.operators.joins import salted_join, skew_join
from rosterlens.session import register_pickle_by_value
from rosterlens.storage.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20

_SEED = 42
_BYTES_PER_NODE = 16
_PROBE_GROUPS = 4
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the text as a signed integer.

    The text is split on ASCII whitespace and A to Z are lowercased. Each shingle of
    ``shingle_words`` words (or all words, for a shorter text) is joined by spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so ties and texts with no
    words give zero.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 2048
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest
    id in the row's connected component, including its own. It is null only if all those ids are
    null. Texts with no words all have fingerprint zero, so they fall in the same group.
    """
    fingerprints_df = repartition_corpus(docs).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints_df), radius, shard_size).drop(
        "leads"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text.
    """
    # A string key keeps its type when materialised, so the window and the join share one shuffle.
    doc_key = document_key().cast("string").alias("document")
    fingerprints_df = repartition_corpus(docs).select(
        "doc_id", doc_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    representatives_df = (
        group_fingerprints(materialize(fingerprints_df), radius)
        .filter("leads AND doc_id <=> component_id")
        .groupBy("fingerprint")
        .agg(F.min("document").alias("document"))
    )
    # Spark also applies this limit before the shuffle, so heavily duplicated rows don't cause skew.
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return (
        docs.select(doc_key, F.struct("*").alias("row"))
        .withColumn("nth", row_number)
        .filter("nth = 1")
        .join(representatives_df, "document")
        .select("row.*")
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = 2,
    shard_size: int = 2048,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)`` rows. The input is read more than once.

    ``leads`` flags each group's single representative fingerprint, which has that id.

    Each BK-tree holds about ``shard_size`` fingerprints. The trees are broadcast if their estimated
    size is within ``max_broadcast_bytes``; otherwise they are sort-merge joined with their probes.
    """
    if not 0 <= radius <= 30 or shard_size < 2 ** (radius + 1):
        raise ValueError(
            "radius must be 0 to 30, and shard_size at least 2 ** (radius + 1)"
        )
    register_pickle_by_value()
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    candidates_df = _find_candidate_buckets(distinct_df, radius, shard_size)
    n_nodes = candidates_df.count()
    shard = F.pmod(
        F.xxhash64("mask", "bits"), F.lit(math.ceil((n_nodes + 1) / shard_size))
    )
    sharded_df = candidates_df.select(shard.alias("shard"), "fingerprint")

    trees_df = sharded_df.groupBy("shard").applyInArrow(
        _build_tree, "shard bigint, nodes array<bigint>, edges array<bigint>"
    )
    can_broadcast = n_nodes * _BYTES_PER_NODE <= max_broadcast_bytes
    links_df = (
        sharded_df.groupBy(
            "shard", F.pmod(F.xxhash64("fingerprint"), F.lit(_PROBE_GROUPS))
        )
        .agg(F.collect_set("fingerprint").alias("probes"))
        .join(trees_df.hint("broadcast" if can_broadcast else "merge"), "shard")
        .select("probes", "nodes", "edges")
        .mapInArrow(partial(_search_trees, radius), "fingerprint bigint, root bigint")
    )

    memberships_df = links_df.join(distinct_df, "fingerprint").selectExpr(
        "struct(least_id IS NULL AS nameless, least_id, fingerprint) AS member",
        "struct(root) AS tie",
    )
    linked_df = connected_components(materialize(memberships_df)).select(
        "member.fingerprint", "leader"
    )
    components_df = distinct_df.join(linked_df, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(leader.least_id, least_id) AS component_id",
        "leader IS NULL OR leader.fingerprint = fingerprint AS leads",
    )
    grouped_df = salted_join(
        fingerprints_df, components_df, ["fingerprint"], ["doc_id"]
    )
    return grouped_df.select(*fingerprints_df.columns, "component_id", "leads")


def _find_candidate_buckets(
    distinct_df: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(mask, bits, fingerprint)`` for buckets of 2 to ``max_bucket_size`` fingerprints.

    A bucket holds the fingerprints with the same ``bits`` under its ``mask``. Any pair within the
    radius shares a bucket, because it matches on at least two of the radius + 2 blocks. Oversized
    buckets are split the same way: their varying bits are divided into radius + 1 groups, and such
    a pair matches on at least one.
    """
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + 2))
        for start in range(radius + 2)
    ]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(
        np.int64
    )
    split_masks_sql = f"""transform(sequence(0, {radius}), part -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
               (bit, nth) -> nth % {radius + 1} = part),
        mask, (wider, bit) -> wider | shiftleft(1L, bit)))"""

    pending_df = distinct_df.select(
        "fingerprint", F.lit(masks.tolist()).cast("array<bigint>").alias("masks")
    )
    levels = []
    while True:
        members = pending_df.selectExpr(
            "fingerprint", "explode(masks) AS mask"
        ).selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")
        buckets_df = materialize(
            (members.distinct() if levels else members)
            .groupBy("mask", "bits")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter("size > 1")
            .selectExpr(
                "mask",
                "bits",
                f"IF(size > {max_bucket_size}, {split_masks_sql}, NULL) AS masks",
            )
        )
        level_df = materialize(skew_join(members, buckets_df, ["mask", "bits"]))
        levels.append(level_df.filter("masks IS NULL").drop("masks"))
        pending_df = level_df.filter("masks IS NOT NULL")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, levels)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    data, offsets = buffers(texts)
    starts, ends = find_words(~character_mask(data, WHITE_SPACE), offsets)
    words = substrings(ascii_lower(data), starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)

    shingle_starts = concat_ranges(
        word_offsets[:-1], np.maximum(n_words - shingle_words + 1, 0)
    )
    shingle_parts = (words.take(shingle_starts + i) for i in range(shingle_words))
    short_rows = np.flatnonzero((n_words > 0) & (n_words < shingle_words))
    short_shingles = pc.binary_join(
        pa.ListArray.from_arrays(word_offsets, words).take(short_rows), b" "
    )
    shingles = pa.concat_arrays(
        [pc.binary_join_element_wise(*shingle_parts, b" "), short_shingles]
    )
    row_ids = np.append(
        offsets_to_segment_ids(word_offsets)[shingle_starts], short_rows
    )
    digests = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(shingles))

    # A 256-bin histogram per byte needs an eighth as many passes as counting each bit separately.
    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(row_ids, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _build_tree(members: pa.Table) -> pa.Table:
    tree = BKTree.build(members["fingerprint"].to_numpy())
    return pa.table(
        {"shard": members["shard"][:1], "nodes": [tree.nodes], "edges": [tree.edges]}
    )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each matched fingerprint to its local component root instead of emitting every pair."""
    for batch in batches:
        for row in zip(batch["probes"], batch["nodes"], batch["edges"]):
            probes, nodes, edges = (cell.values.to_numpy() for cell in row)
            a, b = BKTree(nodes, edges).search(probes, radius)
            vertices, endpoints = np.unique([a[a < b], b[a < b]], return_inverse=True)
            roots = vertices[
                find_component_roots(*endpoints.reshape(2, -1), len(vertices))
            ]
            yield pa.record_batch({"fingerprint": vertices, "root": roots})
