"""Graph algorithms on edge lists, with iteration counts logarithmic in the longest path."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.operators.joins import skew_join
from rosterlens.session import register_pickle_by_value
from rosterlens.storage.scratch import checkpoint, materialize

EDGES_PER_CHUNK = 1_000_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs directed shortest paths as ``(source, target, steps)``, without self-pairs.

    Each iteration extends only the longest known paths by all known paths, which doubles the
    maximum length and builds every path of a tree exactly once. Terminates on cyclic graphs too.
    """
    paths = checkpoint(
        edges.filter("source <> target")
        .selectExpr("source", "target", "1 AS steps")
        .distinct()
    )
    max_steps = 1
    while not (frontier := paths.filter(F.col("steps") == max_steps)).isEmpty():
        extended = skew_join(
            frontier.selectExpr("source", "target AS via"),
            paths.selectExpr(
                "source AS via", "target", f"steps + {max_steps} AS steps"
            ),
            ["via"],
        )
        paths = checkpoint(
            paths.unionByName(extended.drop("via").filter("source <> target"))
            .groupBy("source", "target")
            .agg(F.min("steps").alias("steps"))
        )
        max_steps *= 2
    return paths


def aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Aggregate ``(node, parent, amount, marked)`` rows by subtree. Roots have a null parent.

    Returns each ``node`` with its subtree's node count (``units``), ``depth``, total ``amount`` and
    whether it contains a ``marked`` node. Nodes on a cycle are also marked; their totals are invalid.

    Uses pointer doubling with one row per node. Each node aggregates its descendants fewer than
    ``distance`` steps away and points to the ancestor that many steps up. Propagating the
    aggregates to that ancestor doubles the distance.
    """
    state = materialize(
        nodes.selectExpr(
            "node", "parent", "1L AS units", "0 AS depth", "amount", "marked"
        )
    )
    distance, prev_parent_count = 1, None
    # The distinct parent count stops changing once only cycles remain.
    while (parent_count := state.agg(F.count_distinct("parent")).first()[0]) not in (
        0,
        prev_parent_count,
    ):
        ancestors = state.selectExpr("node AS parent", "parent AS further")
        reparented = skew_join(state, ancestors, ["parent"], "left").withColumn(
            "parent", F.col("further")
        )
        propagated = state.filter("parent IS NOT NULL").selectExpr(
            "parent AS node",
            "units",
            f"depth + {distance} AS depth",
            "amount",
            "marked",
        )
        state = materialize(
            reparented.unionByName(propagated, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.sum(name).alias(name) for name in ("units", "amount")),
                *(F.max(name).alias(name) for name in ("parent", "depth", "marked")),
            )
        )
        distance = 2 * distance
        prev_parent_count = parent_count
    cycle_nodes = state.selectExpr("parent AS node", "true AS on_cycle").distinct()
    return state.join(cycle_nodes, "node", "left").selectExpr(
        "node", "units", "depth", "amount", "marked OR on_cycle IS TRUE AS marked"
    )


def connected_components(
    memberships: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Group members that are connected, directly or transitively, by a shared ``tie`` value.

    ``memberships`` has the struct columns ``member`` and ``tie``. Returns each ``member`` with the
    smallest member of its component as ``leader``, and the ``group_size``. The graph is bipartite,
    so a ``tie`` shared by n members needs only n edges rather than one per pair of members.
    """
    member_type = memberships.schema["member"].dataType
    edges = memberships.distinct().selectExpr(
        "to_json(member) AS a", "'#' || to_json(tie) AS b"
    )
    members = (
        _connected_components(edges, links_per_chunk)
        .filter("NOT startswith(node, '#')")
        .select(F.from_json("node", member_type).alias("member"), "root")
    )
    components = members.groupBy("root").agg(
        F.min("member").alias("leader"), F.count("*").alias("group_size")
    )
    return skew_join(members, components, ["root"]).drop("root")


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node to the smallest in its component, given in-memory edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _connected_components(edges: DataFrame, links_per_chunk: int) -> DataFrame:
    """Return ``(node, root)`` for the string nodes of edges ``(a, b)``, with one root per component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the
    first node of its neighbourhood in a random order, and the edges between the resulting roots
    feed the next iteration. Each iteration is expected to remove at least a quarter of the nodes.
    Here the neighbourhood is the whole component within a chunk, which usually removes far more.
    """
    register_pickle_by_value()
    contract = partial(_contract_chunks, links_per_chunk=links_per_chunk)
    root_mappings = []
    for seed in count():
        roots = materialize(
            edges.selectExpr(
                "a",
                "b",
                *(
                    f"xxhash64({seed}, {endpoint}) AS {endpoint}_lot"
                    for endpoint in "ab"
                ),
            )
            .mapInArrow(contract, "node string, lot bigint, root string")
            .groupBy("node")
            .agg(F.expr("min(struct(lot, root)).root AS root"))
        )
        root_mappings.append(roots)
        edges = materialize(
            edges.transform(skew_join, roots.toDF("a", "a_root"), ["a"])
            .transform(skew_join, roots.toDF("b", "b_root"), ["b"])
            .filter("a_root <> b_root")
            .selectExpr("least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    roots = root_mappings.pop()
    for prev_roots in reversed(root_mappings):
        merged = skew_join(
            prev_roots, roots.toDF("root", "later_root"), ["root"], "left"
        )
        roots = merged.selectExpr("node", "coalesce(later_root, root) AS root")
    return roots


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], links_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= links_per_chunk:
            yield _contract_chunk(chunk)
            chunk, edge_count = [], 0
    if edge_count:
        yield _contract_chunk(chunk)


def _contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the node with the lowest hash (``lot``) in its chunk-local component."""
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in chunk]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [batch[f"{endpoint}_lot"] for endpoint in "ab" for batch in chunk]
    )
    hash_order = np.argsort(hashes)

    roots = find_component_roots(
        *np.split(np.argsort(hash_order)[codes], 2), len(hashes)
    )
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch(
        {"node": nodes, "lot": hashes[hash_order][roots], "root": nodes.take(roots)}
    )
