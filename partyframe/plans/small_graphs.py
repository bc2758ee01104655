"""In-memory algorithms for batches of complete dependency graphs that fit in one task. See `graphs`.

Names are first encoded as integer IDs, and all graphs in the batch are then solved as a single graph.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def levels(links: pa.RecordBatch) -> pa.RecordBatch:
    """Return the `graph`, `node`, `level` and level `width` of every node, by topological sort (Kahn 1962).

    Each edge means that `node` is at least `steps` levels above `need`, or above 0 if that is null.
    """
    weights = links["steps"].to_numpy()
    has_dependency = links["need"].is_valid().to_numpy(zero_copy_only=False)
    graphs, nodes, dependencies, n_nodes = _encode_graph_ids(
        links, links["need"].drop_null(), np.flatnonzero(has_dependency)
    )
    level = np.zeros(n_nodes, np.int32)
    in_degree = np.bincount(nodes[has_dependency], minlength=n_nodes)
    np.maximum.at(level, nodes[~has_dependency], weights[~has_dependency])
    order, offsets = _build_adjacency_index(dependencies, n_nodes)
    dependencies = dependencies[order]
    dependents = nodes[has_dependency][order]
    weights = weights[has_dependency][order]

    defined_nodes, first_rows = np.unique(nodes, return_index=True)
    ready = defined_nodes[in_degree[defined_nodes] == 0]
    while len(ready):
        out_degree = offsets[ready + 1] - offsets[ready]
        edges = np.repeat(
            offsets[ready + 1] - np.cumsum(out_degree), out_degree
        ) + np.arange(out_degree.sum())
        successors = dependents[edges]
        np.maximum.at(level, successors, level[dependencies[edges]] + weights[edges])
        np.subtract.at(in_degree, successors, 1)
        ready = np.unique(successors[in_degree[successors] == 0])

    is_unresolved = in_degree[defined_nodes] > 0
    level_ids = np.unique(
        graphs[first_rows] << 32 | np.where(is_unresolved, 0, level[defined_nodes] + 1),
        return_inverse=True,
    )[1]
    result = (
        links.select(["graph", "node"])
        .take(first_rows)
        .append_column("level", pa.array(level[defined_nodes], mask=is_unresolved))
    )
    return result.append_column(
        "width", pa.array(np.bincount(level_ids)[level_ids], mask=is_unresolved)
    )


def ancestor_counts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return each `asked` row's `id` and number of marked `ancestors`, omitting rows with none."""
    is_marked, is_queried = (
        rows[name].fill_null(False).to_numpy(zero_copy_only=False)
        for name in ("marked", "asked")
    )
    edge_rows = pc.list_parent_indices(rows["needs"]).to_numpy()
    graphs, nodes, dependencies, n_nodes = _encode_graph_ids(
        rows, rows["needs"].flatten(), edge_rows
    )

    # Each marked row gets one bit within its graph. A node's bitset covers its own rows and all its ancestors.
    bitsets = np.zeros(n_nodes, object)
    bit_positions = np.arange(is_marked.sum()) - np.searchsorted(
        graphs[is_marked], graphs[is_marked]
    )
    np.bitwise_or.at(bitsets, nodes[is_marked], 1 << bit_positions.astype(object))

    # Visit only edges reachable from a marked node. In topological order one pass is enough, unless there are cycles.
    order, offsets = _build_adjacency_index(dependencies, n_nodes)
    edges = order[
        _topological_edge_order(
            nodes[is_marked].tolist(), nodes[edge_rows][order], offsets
        )
    ]
    previous_bitsets = None
    while np.any(bitsets != previous_bitsets):
        previous_bitsets = bitsets.copy()
        for dependency, dependent in zip(
            dependencies[edges].tolist(), nodes[edge_rows[edges]].tolist()
        ):
            bitsets[dependent] |= bitsets[dependency]

    ancestor_bitsets = np.zeros(len(rows), object)
    query_edges = edges[is_queried[edge_rows[edges]]]
    np.bitwise_or.at(
        ancestor_bitsets, edge_rows[query_edges], bitsets[dependencies[query_edges]]
    )
    result_rows = np.flatnonzero(ancestor_bitsets)
    counts = np.fromiter(map(int.bit_count, ancestor_bitsets[result_rows]), np.int64)
    return pa.record_batch({"id": rows["id"].take(result_rows), "ancestors": counts})


def _encode_graph_ids(
    rows: pa.RecordBatch, dependencies: pa.Array, edge_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return integer IDs for each row's graph and node and for `dependencies`, plus the node count.

    `edge_rows` holds the index of the row that each dependency belongs to.
    """
    graph_ids = (
        rows["graph"].dictionary_encode("encode").indices.to_numpy().astype(np.int64)
    )
    name_ids = (
        pa.concat_arrays([rows["node"], dependencies])
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    unique_keys, node_ids = np.unique(
        np.append(graph_ids, graph_ids[edge_rows]) << 32 | name_ids, return_inverse=True
    )
    return graph_ids, node_ids[: len(rows)], node_ids[len(rows) :], len(unique_keys)


def _build_adjacency_index(
    dependencies: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a CSR-style index: the edge indices sorted by dependency, and each node's offset into them."""
    return np.argsort(dependencies), np.append(
        0, np.cumsum(np.bincount(dependencies, minlength=n_nodes))
    )


def _topological_edge_order(
    sources: Sequence[int], dependents: np.ndarray, offsets: np.ndarray
) -> list[int]:
    """Return the edges reachable from `sources` in topological order, except within cycles.

    Uses the reverse postorder of a depth-first search, with an explicit stack instead of recursion.
    """
    postorder = []
    visited = set()
    stack = [(None, iter(sources))]
    while stack:
        node, successors = stack[-1]
        next_node = next(
            (successor for successor in successors if successor not in visited), None
        )
        if next_node is None:
            stack.pop()
            postorder.append(node)
        else:
            visited.add(next_node)
            stack.append(
                (
                    next_node,
                    iter(
                        dependents[offsets[next_node] : offsets[next_node + 1]].tolist()
                    ),
                )
            )
    return [
        edge
        for node in reversed(postorder[:-1])
        for edge in range(offsets[node], offsets[node + 1])
    ]
