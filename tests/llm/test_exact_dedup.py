import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, sha2

from partyframe.llm.exact_dedup import (
    build_duplicate_filter,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "One"),
    (21, "one "),
    (22, "one"),
    (None, "one"),
    (4, "another text under the same id"),
]
ROWS += [
    (100 + index, "hot" if index % 3 == 0 else f"text {index // 2}")
    for index in range(600)
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_maps_each_row_to_its_canonical_document(spark, shuffles_only):
    assert sort_rows(exact_duplicates(documents(spark, ROWS)).collect()) == sort_rows(
        brute_force(ROWS)
    )


def test_saturated_filter_does_not_change_results(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "string(id % 59000) as text")
    counts = (
        exact_duplicates(docs, max_filter_bytes=1)
        .groupBy("group_size", "kept")
        .count()
        .collect()
    )
    assert sort_rows(counts) == [(1, True, 58_000), (2, False, 1000), (2, True, 1000)]


def test_filter_has_few_false_positives_and_unique_rows_skip_shuffle(spark):
    digests = spark.range(50_000, numPartitions=4).select(
        sha2(expr("string(id % 49000)"), 256).alias("digest")
    )
    unique_df, candidates_df = build_duplicate_filter(digests, 50_000).split(digests)
    assert 2000 <= candidates_df.count() < 2500
    assert unique_df.count() + candidates_df.count() == 50_000
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_filter_at_one_eighth_size_still_prunes_most_rows(spark):
    digests = spark.range(49_000).select(
        sha2(expr("string(id % 48000)"), 256).alias("digest")
    )
    duplicate_filter = build_duplicate_filter(digests, 49_000, max_bytes=3 * 4096)
    assert (
        duplicate_filter.blocks.count() == 3
        and 2000 <= duplicate_filter.split(digests)[1].count() < 4000
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark, shuffles_only):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest(), row.digest)
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], row[4], "digest") for row in brute_force(ROWS) if row[3]
    )


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
