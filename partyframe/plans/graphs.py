"""Compute node levels and ancestor counts across many dependency graphs.

The input has one row per `id`, with its `graph`, its `node` name and its dependencies in `needs`
(no nulls or duplicates). Rows that share a name form one node. Graphs may contain cycles and
missing dependencies.

Most graphs are tiny but some are deep, and traversing them with joins would cost several Spark jobs
per level. Graphs within the size limits are therefore shuffled once and solved inside tasks. Larger
graphs are never sent to a single task: they use distributed joins, with the same result. The joins
first contract single-dependency chains by pointer jumping, in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from partyframe.plans import small_graphs
from partyframe.plans.joins import SizedFrame, dimension_join, lookup_join, measured
from partyframe.plans.storage import checkpoint_frame

# Graphs with at most this many rows plus edges are solved inside a task. Ancestor bitsets take
# (graph size * marked rows) bits, so that product is capped too.
MAX_SIZE_IN_TASK = 1_000_000
MAX_BITS_IN_TASK = 2_500_000_000

_NODE_KEY = ["graph", "node"]
_DEPENDENCY_KEY = ["graph", "need"]
_LEVELS_SCHEMA = "graph string, node string, level int, width long"
_MAX_UNION_BRANCHES = 16
_WORDS_PER_PAGE = 64


def compute_node_levels(rows: DataFrame) -> DataFrame:
    """Compute `level` per `graph` and `node`: the length of the longest path to a node with no dependencies.

    `width` is the number of nodes on that level of the graph. Both are null for a node that is part
    of a cycle, or that transitively depends on a cycle or a missing node.
    """
    small_df, large_df = _split_by_size(
        rows.selectExpr("graph", "node", "needs", "false as marked")
    )
    levels = _solve_per_partition(
        _build_weighted_edges(small_df), small_graphs.levels, _LEVELS_SCHEMA
    )
    return levels if large_df is None else levels.union(_levels_by_joins(large_df))


def count_marked_ancestors(rows: DataFrame) -> DataFrame:
    """Return each `asked` row's `id` and number of distinct `marked` `ancestors`, omitting rows with none."""
    small_df, large_df = _split_by_size(
        rows.select("graph", "node", "needs", "id", "marked", "asked")
    )
    counts = _solve_per_partition(
        small_df, small_graphs.ancestor_counts, "id string, ancestors long"
    )
    return counts if large_df is None else counts.union(_ancestors_by_joins(large_df))


def _split_by_size(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into small and large graphs. The second result is None if no graph is large."""
    sizes = rows.groupBy("graph").agg(
        expr("sum(size(needs) + 1) as size"), expr("count_if(marked) as marks")
    )
    is_large = f"size > {MAX_SIZE_IN_TASK} or double(size) * marks > {MAX_BITS_IN_TASK}"
    large_graphs = measured(sizes.filter(is_large).select("graph"))
    if not large_graphs.n_rows:
        return rows, None
    large_rows = checkpoint_frame(
        dimension_join(rows, large_graphs, ["graph"], "left_semi")
    )
    return dimension_join(rows, large_graphs, ["graph"], "left_anti"), large_rows


def _solve_per_partition(
    rows: DataFrame, solver: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Stream each partition through `solver`, never splitting a graph across batches."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            if (
                last_graph_start := batch["graph"]
                .dictionary_encode("encode")
                .indices.to_numpy()
                .argmax()
            ):
                yield solver(pa.concat_batches([*pending, batch[:last_graph_start]]))
                pending = []
            pending.append(batch[last_graph_start:])
        if pending:
            yield solver(pa.concat_batches(pending))

    return (
        rows.repartition("graph")
        .sortWithinPartitions("graph")
        .mapInArrow(solve_partition, schema)
    )


def _build_weighted_edges(rows: DataFrame) -> DataFrame:
    """Explode dependencies into edges: `node` is at least `steps` levels above `need`, or above 0 if that is null."""
    return rows.selectExpr(*_NODE_KEY, "explode_outer(needs) as need").selectExpr(
        "*", "int(need is not null) as steps"
    )


def _as_dependency_lookup(node_table: SizedFrame, *names: str) -> SizedFrame:
    """Rename a per-node table's columns for a join on the dependency key, using `names` for the non-key columns."""
    return replace(node_table, frame=node_table.frame.toDF(*_DEPENDENCY_KEY, *names))


def _shortcut_edges(links: DataFrame, shortcuts: SizedFrame) -> DataFrame:
    """Extend each edge through its dependency's edge in `shortcuts`, if there is one, summing their weights."""
    joined = dimension_join(
        links,
        _as_dependency_lookup(shortcuts, "further", "more"),
        _DEPENDENCY_KEY,
        "left",
    )
    return joined.selectExpr(
        *_NODE_KEY,
        "coalesce(further, need) as need",
        "steps + coalesce(more, 0) as steps",
    )


def _single_dependency_edges(links: DataFrame) -> DataFrame:
    """Return the edges of nodes that have exactly one dependency."""
    dependencies = links.groupBy(*_NODE_KEY).agg(
        F.min("need").alias("need"), F.max("need").alias("last_need")
    )
    return dependencies.filter("need = last_need").selectExpr(
        *_NODE_KEY, "need", "1 as steps"
    )


def _iter_pointer_jumps(chain_edges: DataFrame) -> Iterator[SizedFrame]:
    """Yield the input edges, then the result of each pointer-jumping round, doubling the jump length each time."""
    shortcuts, jump_length = measured(chain_edges), 1
    yield shortcuts
    while (
        jump_length < shortcuts.n_rows
        and not shortcuts.frame.filter(f"steps = {jump_length}").isEmpty()
    ):
        shortcuts = measured(_shortcut_edges(shortcuts.frame, shortcuts))
        jump_length = 2 * jump_length
        yield shortcuts


def _contract_linear_paths(chain_edges: DataFrame) -> SizedFrame:
    """Return an edge from each node to the root of its chain, or into the cycle that the chain leads to."""
    return deque(_iter_pointer_jumps(chain_edges), maxlen=1).pop()


def _levels_by_joins(rows: DataFrame) -> DataFrame:
    shortcuts = _contract_linear_paths(
        _single_dependency_edges(_build_weighted_edges(rows))
    )
    junctions = measured(
        _compute_topological_levels(
            _shortcut_edges(
                dimension_join(
                    _build_weighted_edges(rows), shortcuts, _NODE_KEY, "left_anti"
                ),
                shortcuts,
            )
        )
    )
    chain_nodes = dimension_join(
        shortcuts.frame,
        _as_dependency_lookup(junctions, "level"),
        _DEPENDENCY_KEY,
        "left",
    )
    nodes = junctions.frame.union(chain_nodes.selectExpr(*_NODE_KEY, "level + steps"))
    widths = measured(nodes.groupBy("graph", "level").agg(count("*").alias("width")))
    return dimension_join(nodes, widths, ["graph", "level"], "left").select(
        *_NODE_KEY, "level", "width"
    )


def _compute_topological_levels(all_edges: DataFrame) -> DataFrame:
    """Compute each node's `level`, removing resolved nodes until the rest fit in a task or cannot be resolved."""
    edges, resolved_dfs = measured(all_edges), []
    while edges.n_rows > MAX_SIZE_IN_TASK:
        nodes = edges.frame.groupBy(*_NODE_KEY).agg(
            expr("if(count(need) = 0, max(steps), null) as level")
        )
        ready = measured(nodes.filter("level is not null"))
        if not ready.n_rows:
            return reduce(DataFrame.union, resolved_dfs, nodes)
        resolved_dfs.append(ready.frame)
        if len(resolved_dfs) > _MAX_UNION_BRANCHES:
            resolved_dfs = [
                checkpoint_frame(
                    reduce(DataFrame.union, resolved_dfs).hint("rebalance")
                )
            ]
        pending_edges = dimension_join(edges.frame, ready, _NODE_KEY, "left_anti")
        joined = dimension_join(
            pending_edges,
            _as_dependency_lookup(ready, "level"),
            _DEPENDENCY_KEY,
            "left",
        )
        edges = measured(
            joined.selectExpr(
                *_NODE_KEY,
                "if(level is null, need, null) need",
                "steps + nvl(level, 0) steps",
            )
        )
    return reduce(
        DataFrame.union,
        resolved_dfs,
        _solve_per_partition(edges.frame, small_graphs.levels, _LEVELS_SCHEMA).drop(
            "width"
        ),
    )


def _ancestors_by_joins(rows: DataFrame) -> DataFrame:
    """Count the marked ancestors of each `asked` row using distributed joins.

    Rows with the same dependencies share one synthetic node for them. An unmarked node with a single
    dependency has that dependency's ancestor set and is bypassed, so identical sets are stored once.
    """
    prefixed_df = rows.selectExpr(
        "* except (node, needs)",
        "concat('task ', node) as node",
        "transform(needs, name -> concat('task ', name)) as needs",
        "if(size(needs) = 0, null, sha2(to_json(sort_array(needs)), 256)) as common",
    )
    synthetic_edges = prefixed_df.filter("common is not null").selectExpr(
        *_NODE_KEY, "common as need"
    )
    edges = checkpoint_frame(
        synthetic_edges.union(
            prefixed_df.selectExpr("graph", "common", "explode(needs)")
        ).distinct()
    )
    marks = checkpoint_frame(
        prefixed_df.filter("marked").select(
            *_NODE_KEY, monotonically_increasing_id().alias("mark")
        )
    )
    shortcuts = _contract_linear_paths(
        _single_dependency_edges(edges).join(
            marks.select(*_NODE_KEY).distinct(), _NODE_KEY, "left_anti"
        )
    )
    contracted_edges = _shortcut_edges(
        dimension_join(edges, shortcuts, _NODE_KEY, "left_anti").withColumn(
            "steps", lit(1)
        ),
        shortcuts,
    )

    bitsets = _propagate_ancestor_bitsets(
        checkpoint_frame(contracted_edges.drop("steps").distinct()), marks
    )
    counts = measured(
        bitsets.groupBy(*_NODE_KEY).agg(F.sum(bit_count("bits")).alias("ancestors"))
    )
    query_edges = _shortcut_edges(
        prefixed_df.filter("asked").selectExpr(
            "graph", "id as node", "common as need", "0 as steps"
        ),
        shortcuts,
    )
    return dimension_join(
        query_edges,
        _as_dependency_lookup(counts, "ancestors"),
        _DEPENDENCY_KEY,
        "inner",
    ).selectExpr("node as id", "ancestors")


def _propagate_ancestor_bitsets(edges: DataFrame, marks: DataFrame) -> DataFrame:
    """Build each node's bitset of its own and its ancestors' marked rows, as `bits` per 64-bit `word`.

    Bits propagate along single-dependency chains by pointer jumping. Newly set bits then propagate
    along the edges until a fixed point is reached.
    """

    def merge_bitsets(*dfs: DataFrame) -> SizedFrame:
        return measured(
            reduce(DataFrame.unionByName, dfs)
            .groupBy(*_NODE_KEY, "word")
            .agg(expr("bit_or(bits) bits"))
        )

    bitsets = merge_bitsets(
        marks.selectExpr(
            *_NODE_KEY, "mark div 64 as word", "shiftleft(1L, int(mark % 64)) as bits"
        )
    )
    for shortcuts in _iter_pointer_jumps(_single_dependency_edges(edges)):
        bitsets = merge_bitsets(
            bitsets.frame,
            _join_dependency_bitsets(shortcuts.frame.drop("steps"), bitsets),
        )
    edges = dimension_join(edges, shortcuts, _NODE_KEY, "left_anti").unionByName(
        shortcuts.frame.drop("steps")
    )
    frontier = bitsets
    while True:
        existing = bitsets.frame.selectExpr(
            *_NODE_KEY, "word", "0L as offered", "bits as known"
        )
        incoming = _join_dependency_bitsets(edges, frontier).selectExpr(
            *_NODE_KEY, "word", "bits as offered", "0L as known"
        )
        new_bits = (
            existing.union(incoming)
            .groupBy(*_NODE_KEY, "word")
            .agg(expr("bit_or(offered) & ~bit_or(known) as bits"))
        )
        frontier = measured(new_bits.filter("bits != 0"))
        if not frontier.n_rows:
            return bitsets.frame
        bitsets = merge_bitsets(bitsets.frame, frontier.frame)


def _join_dependency_bitsets(edges: DataFrame, bitsets: SizedFrame) -> DataFrame:
    """Join each edge to its dependency's bitset, returning `graph`, `node`, `word` and `bits`."""
    words = _as_dependency_lookup(bitsets, "word", "bits")
    if words.fits_broadcast:
        return edges.join(words.as_join_side(), _DEPENDENCY_KEY).drop("need")
    # Split large bitsets into pages so that no single task joins all of a node's words to all its dependents.
    page = expr(f"word div {_WORDS_PER_PAGE} as page")
    pages = words.frame.groupBy(*_DEPENDENCY_KEY, page).agg(
        expr("collect_list(struct(word, bits)) as words")
    )
    page_index = pages.groupBy(*_DEPENDENCY_KEY).agg(
        collect_list("page").alias("pages")
    )
    edge_pages = lookup_join(edges, page_index, _DEPENDENCY_KEY, "inner").selectExpr(
        *_DEPENDENCY_KEY, "node", "explode(pages) as page"
    )
    return lookup_join(
        edge_pages, pages, [*_DEPENDENCY_KEY, "page"], "inner"
    ).selectExpr(*_NODE_KEY, "inline(words)")
