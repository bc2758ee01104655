"""Check the in-task, join-based and mixed graph strategies against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from typing import NamedTuple

import pytest

from partyframe.plans import graphs, joins
from tests.support import assert_rows, table

SCHEMA = "id string, graph string, node string, needs array<string>, marked boolean, asked boolean"


class Row(NamedTuple):
    id: str
    graph: str
    node: str
    needs: list[str]
    marked: bool
    asked: bool


def generate_graph_rows():
    rng = random.Random(8)
    adjacency_lists = {
        "line": [("a", []), ("b", ["a"]), ("c", ["b"]), ("d", ["c", "a"])],
        "cycle": [
            ("a", []),
            ("b", ["a", "c"]),
            ("c", ["b"]),
            ("d", ["c"]),
            ("e", ["e"]),
            ("f", ["a"]),
        ],
        "unknown": [("a", ["nowhere"]), ("b", ["a"]), ("c", [])],
        "twins": [("a", []), ("b", []), ("b", ["a"]), ("c", ["b"]), ("", ["c"])],
        "fan": [
            *((f"s{n}", []) for n in range(150)),
            ("join", [f"s{n}" for n in range(150)]),
            ("x", ["join"]),
        ],
    }
    adjacency_lists["fan"] += [(f"t{n}", ["x"]) for n in range(5)]
    for index in range(12):
        names = "abcdef"
        adjacency_lists[f"random{index}"] = [
            (name, rng.sample(names, rng.choice([0, 0, 1, 2]))) for name in names + "a"
        ]
    return [
        Row(
            f"{graph}/{index}",
            graph,
            node,
            dependencies,
            rng.random() < 0.6,
            rng.random() < 0.8,
        )
        for graph, nodes in adjacency_lists.items()
        for index, (node, dependencies) in enumerate(nodes)
    ]


def brute_force_levels(rows):
    dependencies_by_node = defaultdict(set)
    for row in rows:
        dependencies_by_node[row.graph, row.node] |= {
            (row.graph, dependency) for dependency in row.needs
        }
    levels = {}
    for _ in rows:
        for node, dependencies in dependencies_by_node.items():
            if dependencies <= set(levels):
                levels[node] = max(
                    (levels[dependency] + 1 for dependency in dependencies), default=0
                )
    level_widths = Counter((graph, level) for (graph, _), level in levels.items())
    return [
        (*node, levels.get(node), level_widths.get((node[0], levels.get(node))))
        for node in dependencies_by_node
    ]


def brute_force_ancestors(rows):
    for row in filter(lambda row: row.asked, rows):
        ancestors, stack = {}, [row]
        while stack:
            dependencies = stack.pop().needs
            parents = [
                candidate
                for candidate in rows
                if candidate.graph == row.graph
                and candidate.node in dependencies
                and candidate.id not in ancestors
            ]
            ancestors |= {parent.id: parent.marked for parent in parents}
            stack += parents
        if any(ancestors.values()):
            yield row.id, sum(ancestors.values())


@pytest.fixture(
    params=[(1000, 1 << 20), (30, 1 << 20), (0, 0)],
    ids=["in tasks", "mixed", "by shuffled joins"],
)
def strategy(request, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_SIZE_IN_TASK", request.param[0])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param[1])


def test_node_levels_match_brute_force(spark, strategy):
    rows = generate_graph_rows()
    assert_rows(
        graphs.compute_node_levels(table(spark, SCHEMA, rows)), brute_force_levels(rows)
    )


def test_marked_ancestor_counts_match_brute_force(spark, strategy):
    rows = generate_graph_rows()
    assert_rows(
        graphs.count_marked_ancestors(table(spark, SCHEMA, rows)),
        brute_force_ancestors(rows),
    )


def test_handles_graph_deeper_than_recursion_limit(spark):
    rows = [
        Row(str(n), "deep", str(n), [str(n - 1)] if n else [], True, n == 4999)
        for n in range(5000)
    ]
    assert_rows(
        graphs.compute_node_levels(table(spark, SCHEMA, rows)),
        [("deep", str(n), n, 1) for n in range(5000)],
    )
    assert_rows(
        graphs.count_marked_ancestors(table(spark, SCHEMA, rows)), [("4999", 4999)]
    )


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each DataFrame that the join-based strategy materializes and measures."""
    row_counts = []

    def measured_spy(df):
        row_counts.append((result := joins.measured(df)).n_rows)
        return result

    monkeypatch.setattr(graphs, "measured", measured_spy)
    monkeypatch.setattr(graphs, "MAX_SIZE_IN_TASK", 100)
    return row_counts


def test_long_path_takes_logarithmic_number_of_iterations(spark, stored_sizes):
    rows = [
        Row(str(n), "path", str(n), [str(n - 1)] if n else [], n % 300 == 0, n > 59_997)
        for n in range(60_000)
    ]
    assert_rows(
        graphs.compute_node_levels(table(spark, SCHEMA, rows)),
        [("path", str(n), n, 1) for n in range(60_000)],
    )
    assert_rows(
        graphs.count_marked_ancestors(table(spark, SCHEMA, rows)),
        [("59998", 200), ("59999", 200)],
    )
    assert len(stored_sizes) < 4 * math.log2(len(rows))


def test_identical_ancestor_sets_are_deduplicated(spark, stored_sizes):
    indices = range(6400)
    adjacency_list = [
        *((f"s{n}", []) for n in indices),
        ("hub", [f"s{n}" for n in indices]),
        ("other", []),
    ]
    adjacency_list += [
        *((f"m{n}", ["hub", "other"]) for n in indices),
        *((f"t{n}", [f"m{n}"]) for n in indices),
    ]
    rows = [
        Row(node, "wide", node, dependencies, node[0] == "s", node[0] == "t")
        for node, dependencies in adjacency_list
    ]
    assert_rows(
        graphs.count_marked_ancestors(table(spark, SCHEMA, rows)),
        [(f"t{n}", len(indices)) for n in indices],
    )
    assert max(stored_sizes) <= 2 * len(rows)
