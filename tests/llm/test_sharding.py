import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from partyframe.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def assert_balanced_shards(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    ("n_rows", "n_shards", "n_partitions"),
    [(1003, 7, 20), (5, 40, 8), (30, 1, 1), (0, 3, 4)],
)
def test_shards_are_balanced_with_contiguous_slots(
    spark, n_rows, n_shards, n_partitions
):
    docs = documents(spark, [(index, "text") for index in range(n_rows)])
    rows = shuffle_into_shards(docs, n_shards, n_partitions=n_partitions).collect()
    assert sorted(row.doc_id for row in rows) == list(range(n_rows))
    assert_balanced_shards(rows, n_shards)


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    sharded_df = shuffle_into_shards(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), 3
    )
    rows = sharded_df.collect()
    assert sharded_df.dtypes[-2:] == [("shard", "int"), ("slot", "bigint")]
    assert sort_rows((row.doc_id, row.text, row.rank) for row in rows) == sort_rows(
        (*row, "rank") for row in EDGE_CASE_ROWS
    )
    assert_balanced_shards(rows, 3)


def test_assignments_depend_on_seed_not_input_partitioning(spark):
    def get_assignments(n_partitions, seed):
        docs = documents(spark, [(index, "text") for index in range(200)], n_partitions)
        return sort_rows(shuffle_into_shards(docs, 4, seed).collect())

    assert (
        get_assignments(1, seed=5)
        == get_assignments(7, seed=5)
        != get_assignments(7, seed=6)
    )


def test_shuffled_order_is_independent_of_input_order(spark):
    sharded_df = shuffle_into_shards(
        spark.range(20_000).toDF("doc_id"), 5, n_partitions=16
    )
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
    cell_counts = Counter(
        (row.doc_id // 2000, row.shard, row.slot // 1000)
        for row in sharded_df.collect()
    )
    chi_square = sum((count - 100) ** 2 / 100 for count in cell_counts.values())
    # With 9 * 19 degrees of freedom, these bounds are four standard deviations from the mean.
    assert len(cell_counts) == 200 and 97 < chi_square < 245


def test_communication_matrix_has_exact_margins_and_hypergeometric_cells(spark):
    sizes, n_targets = [0, 4000, 1000, 3000], 1000
    cells = communication_matrix(spark, sizes, n_targets, seed=1).collect()
    matrix = np.zeros((len(sizes), n_targets), int)
    for cell in cells:
        matrix[cell.source, cell.target] = cell.n_rows
    assert list(matrix.sum(axis=1)) == sizes and set(matrix.sum(axis=0)) == {8}
    assert all(
        cell.first_rank == matrix[cell.source, : cell.target].sum() for cell in cells
    )
    for source, size in list(enumerate(sizes))[1:]:
        expected_pmf = [
            math.comb(size, k) * math.comb(8000 - size, 8 - k) / math.comb(8000, 8)
            for k in range(9)
        ]
        observed_pmf = np.bincount(matrix[source], minlength=9) / n_targets
        assert np.abs(np.cumsum(observed_pmf) - np.cumsum(expected_pmf)).max() < 0.045


def test_communication_matrix_supports_billions_of_rows(spark):
    cells = communication_matrix(spark, [3 * 10**9, 10**9], 2, seed=0).collect()
    assert sum(cell.n_rows for cell in cells if cell.target == 0) == 2 * 10**9
    assert all(
        0 < abs(cell.n_rows - 10**9 / 2) < 10**5 for cell in cells if cell.source == 1
    )


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(10).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    assert sorted(
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()
    ) == [0, 1, 2, 3, 4]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        shuffle_into_shards(documents(spark, []), 0)


def test_null_and_duplicate_ids_are_distributed_evenly_across_shards(spark):
    docs = spark.range(6000).selectExpr(
        "array(null, 7, id)[int(id % 3)] as doc_id", "string(id) as text"
    )
    rows = shuffle_into_shards(docs, 5).collect()
    assert_balanced_shards(rows, 5)
    for doc_id in (None, 7):
        assert all(
            330 < sum(row.doc_id == doc_id and row.shard == shard for row in rows) < 470
            for shard in range(5)
        )
