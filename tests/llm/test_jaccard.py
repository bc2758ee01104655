import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from partyframe.llm import components, jaccard, shingles
from partyframe.llm.components import LINK_SCHEMA, component_roots
from partyframe.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
    similarity_join,
)
from partyframe.llm.shingles import SimilarityParams
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
    random_words,
)
from tests.support import table


def shingle_set(text, n_words):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def all_similar_pairs(rows, params):
    shingle_sets = sorted(
        (
            (doc_id, shingle_set(text, params.n_words))
            for doc_id, text in rows
            if doc_id is not None
        )
    )
    threshold = Fraction(str(params.threshold))
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if left_id != right_id and (intersection_size := len(left_set & right_set)):
            if intersection_size >= threshold * (
                union_size := len(left_set) + len(right_set) - intersection_size
            ):
                yield left_id, right_id, intersection_size, union_size


def min_id_by_component(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_components(rows, params):
    roots = min_id_by_component(
        [doc_id for doc_id, _ in rows], all_similar_pairs(rows, params)
    )
    return [
        (doc_id, len(shingle_set(text, params.n_words)), roots[doc_id])
        for doc_id, text in rows
    ]


def near_duplicates():
    """Generate clusters with similarities around the thresholds, a chain of overlapping texts, and very short texts."""
    rng = random.Random(1)

    def replace_random_words(words, n_edits):
        edited_words = list(words)
        for _ in range(n_edits):
            edited_words[rng.randrange(len(edited_words))] = f"e{rng.randrange(40)}"
        return edited_words

    texts = [
        replace_random_words(random_words(120, "hot"), rng.randrange(4))
        for _ in range(150)
    ] + [random_words(80, "same")] * 70
    texts += [
        replace_random_words(random_words(20 + 9 * group, group), rng.randrange(5))
        for group in range(25)
        for _ in range(4)
    ]
    texts += [
        random_words(400, "chain")[start : start + 100] for start in range(0, 200, 4)
    ]
    texts += [
        random_words(rng.randrange(1, 25), seed, vocabulary=2) for seed in range(120)
    ]
    texts += [
        random_words(12, "edge"),
        random_words(11, "edge"),
        ["ÄB", "C"],
        ["äb", "c"],
        ["Äb\tc"],
    ]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        (None, " ".join(texts[0])),
        (4, " ".join(texts[1])),
        *enumerate(map(" ".join, texts), 100),
    ]


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 150_000)
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 2048)
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)


def test_connected_components_match_brute_force(spark, shuffles_only, tiny_tiles):
    rows = near_duplicates()
    params = SimilarityParams(3, 0.9)
    actual = similarity_components(
        with_clashing_columns(documents(spark, rows)), params
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_components(rows, params))


def test_similar_pairs_match_brute_force(spark, tiny_tiles):
    rows = near_duplicates()
    params = SimilarityParams(4, 0.6)
    actual = similar_pairs(documents(spark, rows), params).collect()
    assert sort_rows(actual) == sort_rows(all_similar_pairs(rows, params))


def test_similarity_join_counts_all_links_and_lists_those_between_distinct_sets(spark):
    rows = near_duplicates()
    params = SimilarityParams()
    shingle_sets = [frozenset(shingle_set(text, params.n_words)) for _, text in rows]
    classes = {}
    for index, (doc_id, _) in enumerate(rows):
        classes.setdefault(
            (
                shingle_sets[index]
                if shingle_sets[index] and doc_id is not None
                else index
            ),
            [],
        ).append(index)
    members_by_representative = {
        min(indices, key=lambda index: rows[index][0]): indices
        for indices in classes.values()
    }
    indexed_rows = [
        (index, text) for index, (doc_id, text) in enumerate(rows) if doc_id is not None
    ]
    pairs = list(all_similar_pairs(indexed_rows, params))
    n_links = Counter(index for pair in pairs for index in pair[:2])

    joined = similarity_join(with_clashing_columns(documents(spark, rows)), params)
    assert sort_rows(joined.members.collect()) == sort_rows(
        (
            rows[index][0],
            len(shingle_sets[index]),
            rows[representative][0],
            len(indices),
            n_links[index],
        )
        for representative, indices in members_by_representative.items()
        for index in indices
    )
    assert sort_rows(joined.links.collect()) == sort_rows(
        (*sorted([rows[left][0], rows[right][0]]), *sizes)
        for left, right, *sizes in pairs
        if {left, right} <= set(members_by_representative)
    )


def test_similarity_join_does_not_expand_large_duplicate_groups(spark):
    text = " ".join(random_words(30, "copied"))
    docs = spark.range(30_000).selectExpr(
        "id as doc_id", f"if(id % 3 = 0, '{text} more', '{text}') as text"
    )
    joined = similarity_join(docs)
    assert joined.links.collect() == [(0, 1, 26, 27)]
    classes = (
        joined.members.select("class_id", "class_size", "n_links").distinct().collect()
    )
    assert sort_rows(classes) == [(0, 10_000, 29_999), (1, 20_000, 29_999)]


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = near_duplicates()
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    roots = [root for *_, root in brute_force_components(rows, SimilarityParams())]
    expected = [(*row, "node") for row, root in zip(rows, roots) if row[0] == root]
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(
        (row.doc_id, row.text, row.node) for row in deduped_df.collect()
    ) == sort_rows(expected)


def test_similarity_components_handles_empty_input(spark):
    assert similarity_components(documents(spark, [])).collect() == []


def test_similarity_join_handles_empty_input(spark):
    joined = similarity_join(documents(spark, []))
    assert joined.members.collect() == joined.links.collect() == []


def test_finds_components_of_long_path_and_large_star_graphs(
    spark, shuffles_only, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 600)
    path_nodes = random.Random(2).sample(range(-200, 200), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(1001, 3000)),
        (5000, 5000),
    ]
    roots = min_id_by_component({node for edge in edges for node in edge}, edges)
    actual = component_roots(table(spark, LINK_SCHEMA, edges)).collect()
    assert sort_rows(actual) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityParams(threshold=0)
