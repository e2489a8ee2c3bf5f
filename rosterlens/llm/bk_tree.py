"""Burkhard-Keller tree (BK-tree) for Hamming distance search over 64-bit fingerprints."""

from typing import NamedTuple

import numpy as np

from rosterlens.llm.batches import concat_ranges

_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """BK-tree stored as two flat arrays, with nodes in breadth-first order.

    Each child is keyed by its distance to its parent: ``edges[i]`` is ``parent * 65 + distance``
    for node ``i + 1``. The edges are sorted, so a node's children within a distance range are
    contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree level by level from a non-empty array of fingerprints."""
        unique_fingerprints = np.unique(fingerprints)
        nodes = unique_fingerprints[:1]
        pending = unique_fingerprints[1:]
        edges = np.empty(0, np.int64)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                pending, nodes[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_indices, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs within ``radius`` bits, as two parallel arrays.

        By the triangle inequality, a query at distance d from a node can only match in subtrees
        whose edge distance is between d - radius and d + radius.
        """
        node_indices = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_nodes = [self.nodes[:0]]
        while len(queries):
            distances = hamming_distance(queries, self.nodes[node_indices])
            matched_queries.append(queries[distances <= radius])
            matched_nodes.append(self.nodes[node_indices[distances <= radius]])
            min_edge_keys = node_indices * _NUM_DISTANCES + np.maximum(
                distances - radius, 0
            )
            max_edge_keys = node_indices * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            edge_starts = np.searchsorted(self.edges, min_edge_keys)
            child_counts = (
                np.searchsorted(self.edges, max_edge_keys, "right") - edge_starts
            )
            queries = np.repeat(queries, child_counts)
            node_indices = concat_ranges(edge_starts + 1, child_counts)
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the differing bits between two arrays of 64-bit integers, element-wise."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
