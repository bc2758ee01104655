import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from partyframe.llm.mixing import MixingTarget, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, table

SOURCES = ["web"] * 14 + ["books"] * 4 + ["code", None]
ROWS = [
    (index, "word " * (1 + index % 9), SOURCES[index % 20]) for index in range(3000)
]
TOKENS_BY_SOURCE = Counter(source for _, text, source in ROWS for _ in text.split())


def make_corpus(spark, rows=ROWS, partitions=3):
    return table(spark, "doc_id long, text string, source string", rows, partitions)


def expected_source_weights(exponent):
    raw_weights = np.array(list(TOKENS_BY_SOURCE.values()), float) ** exponent
    return dict(zip(TOKENS_BY_SOURCE, raw_weights / raw_weights.sum()))


def test_mixture_meets_entropy_target_and_token_budgets(spark, shuffles_only):
    mixture = mix_sources(
        make_corpus(spark), MixingTarget(entropy=0.9, max_epochs=10, budget=1.2)
    )
    weights = expected_source_weights(mixture.exponent)
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.9 * math.log(4), abs=1e-7)
    assert {
        row.source: row.weight for row in mixture.sources.collect()
    } == pytest.approx(weights)
    assert "Python" not in get_physical_plan(
        mixture.documents
    ) and "Arrow" not in get_physical_plan(mixture.documents)

    mixed_rows = mixture.documents.collect()
    for source, weight in weights.items():
        budget = round(weight * 1.2 * TOKENS_BY_SOURCE.total())
        source_rows = sorted(
            (row for row in mixed_rows if row.source == source),
            key=lambda row: row.position,
        )
        cumulative_tokens = np.cumsum([0, *(row.n_tokens for row in source_rows)])
        assert cumulative_tokens[-2] < budget <= cumulative_tokens[-1]
        assert [row.position for row in source_rows] == pytest.approx(
            cumulative_tokens[:-1] / budget
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        sample_counts = Counter(row.doc_id for row in source_rows)
        epochs = budget // TOKENS_BY_SOURCE[source]
        assert {
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        } == {epochs, epochs + 1}


def test_max_epochs_limits_upsampling(spark):
    mixture = mix_sources(make_corpus(spark), MixingTarget(entropy=1, max_epochs=2))
    epochs = [
        weight * TOKENS_BY_SOURCE.total() / TOKENS_BY_SOURCE[source]
        for source, weight in expected_source_weights(mixture.exponent).items()
    ]
    assert max(epochs) == pytest.approx(2, abs=1e-6) and max(epochs) <= 2 + 1e-9


@pytest.mark.parametrize(("entropy", "exponent"), [(1.0, 0.0), (0.1, 1.0)])
def test_exponent_is_clamped_between_uniform_and_proportional_weights(
    spark, entropy, exponent
):
    assert (
        mix_sources(make_corpus(spark), MixingTarget(entropy, max_epochs=100)).exponent
        == exponent
    )


def test_order_differs_per_epoch_and_depends_only_on_seed(spark):
    def get_epoch_orders(partitions, seed):
        docs = make_corpus(
            spark, [(index, "a b", "web") for index in range(100)], partitions
        )
        mixed_df = mix_sources(
            docs, MixingTarget(max_epochs=2, budget=2), seed=seed
        ).documents.orderBy("position")
        ids = [row.doc_id for row in mixed_df.collect()]
        return ids[:100], ids[100:]

    first_epoch, second_epoch = get_epoch_orders(1, seed=0)
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(100))
    assert (
        (first_epoch, second_epoch)
        == get_epoch_orders(5, seed=0)
        != get_epoch_orders(5, seed=1)
    )


def test_single_source_preserves_all_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "source", lit(None).cast("string")
    )
    mixed_rows = mix_sources(docs).documents.collect()
    assert sort_rows(
        (row.doc_id, row.text, row.block, row.epoch) for row in mixed_rows
    ) == sort_rows((*row, "block", 0) for row in EDGE_CASE_ROWS)


def test_accepts_custom_token_counts_and_excludes_sources_without_tokens(spark):
    docs = make_corpus(spark, [(5, "a", "web"), (-3, "b", "void"), (None, "c", "void")])
    assert [
        (row.source, row.n_tokens)
        for row in mix_sources(docs, tokens=col("doc_id")).documents.collect()
    ] == [("web", 5)]


def test_empty_input_returns_empty_mixture(spark):
    mixture = mix_sources(make_corpus(spark, []))
    assert mixture.documents.collect() == mixture.sources.collect() == []


@pytest.mark.parametrize(
    "settings", [{"entropy": 1.5}, {"budget": 0}, {"budget": 3, "max_epochs": 2}]
)
def test_rejects_invalid_targets(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        MixingTarget(**settings)


def test_null_ids_do_not_cause_partition_skew(spark, shuffles_only):
    docs = spark.range(4000).selectExpr(
        "bigint(null) as doc_id", "string(id) as text", "'web' as source"
    )
    counts = (
        mix_sources(docs)
        .documents.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    )
    partition_sizes = [size for _, size in counts]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000
