"""Uniform random shuffle into shards of exact sizes, using only DataFrame operations.

Implements Gustedt's method (Randomized permutations in a coarse grained parallel environment, 2003).
A communication matrix specifies how many rows each source partition sends to each shard. It is
sampled from the hypergeometric distribution induced by a uniform permutation. Each source permutes
its rows and splits them according to the matrix, and each shard permutes the rows it receives.

Sources are hash partitions and all random numbers are seeded hashes, so task retries are
deterministic and the result is independent of the input partitioning. Each source sorts only its
rows' random keys (the `lot` column) and records the keys at the split boundaries. Full rows are
then shuffled once. Each shard is randomly split into subpartitions that are permuted independently,
so no task has to sort an entire shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from partyframe.functions.columns import array_sql
from partyframe.llm.corpus import pack_rows, row_identity_hash, tie_breaker, unpack_rows
from partyframe.plans.storage import checkpoint_frame
from partyframe.session import get_shuffle_partitions

# Split boundaries are broadcast at 12 bytes per cell, so use fewer sources when there are many shards.
_MAX_MATRIX_CELLS = 1 << 23

# Number of bisection levels between repartitions of the matrix rows across all tasks.
_HALVINGS_PER_STAGE = 5


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, n_partitions: int | None = None
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. The result is deterministic for the same rows, `seed` and
    `n_partitions` (default: the session's shuffle partitions). Text is unchanged, including nulls.
    Rows with null or duplicate ids are shuffled like any other. Rows with the same id and text get
    distinct but adjacent slots. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    spark = docs.sparkSession
    n_partitions = n_partitions or get_shuffle_partitions(spark)
    n_sources = (
        1 << max(1, min(n_partitions, _MAX_MATRIX_CELLS // n_shards)).bit_length() - 1
    )
    parts_per_shard = math.ceil(n_partitions / n_shards)

    source = pmod(_seeded_hash("source", seed), lit(n_sources)).cast("int")
    packed = pack_rows(docs, identity=row_identity_hash(docs))
    keyed = packed.withColumns(
        {"source": source, "lot": _seeded_hash("first order", seed)}
    )
    sort_keys = checkpoint_frame(keyed.select("source", "lot"))
    source_sizes = _count_rows_per_partition(sort_keys, "source", n_sources)
    boundaries = checkpoint_frame(
        _cuts(sort_keys, communication_matrix(spark, source_sizes, n_shards, seed))
    )

    def assign_subpartitions(df: DataFrame) -> DataFrame:
        part = col("target") * parts_per_shard + pmod(
            xxhash64("lot"), lit(parts_per_shard)
        ).cast("int")
        return _with_target(df, boundaries, n_shards).withColumn("part", part)

    # Duplicate rows share a sort key and cannot be split. Using actual counts lets them overflow into the next shard.
    part_sizes = _count_rows_per_partition(
        assign_subpartitions(sort_keys), "part", n_shards * parts_per_shard
    )
    part_window = Window.partitionBy("part").orderBy(
        _seeded_hash("second order", seed), tie_breaker(keyed)
    )
    part_offset = expr(array_sql(accumulate(part_sizes, initial=0), "bigint"))[
        col("part")
    ]
    ranked = assign_subpartitions(keyed).withColumn(
        "nth", part_offset + row_number().over(part_window)
    )
    sharded = ranked.withColumn(
        "shard", expr(f"int((nth * {n_shards} - 1) div {max(sum(source_sizes), 1)}L)")
    )
    slot = expr(f"nth - 1 - {_target_offset_sql('shard', sum(source_sizes), n_shards)}")
    return unpack_rows(sharded.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    spark: SparkSession, source_sizes: Sequence[int], n_targets: int, seed: int
) -> DataFrame:
    """Return the nonzero matrix cells: `source` sends `n_rows` rows to `target`, starting at `first_rank`.

    `source_sizes` holds the row count of each source, and its length must be a power of two. Rows
    are divided evenly among targets. Target ranges are bisected until each contains one target.
    Each range tracks, as prefix sums over the sources, the rows sent to the targets `before` it
    and to all targets `through` its end.
    """
    n_rows = sum(source_sizes)
    ranges = spark.range(1, numPartitions=1).selectExpr(
        "0 as low",
        f"{n_targets} as high",
        f"array_repeat(0L, {len(source_sizes) + 1}) as before",
        f"{array_sql(accumulate(source_sizes, initial=0), 'bigint')} as through",
    )
    n_draws = f"{_target_offset_sql('middle', n_rows, n_targets)} - {_target_offset_sql('low', n_rows, n_targets)}"
    sampled_sums = _multivariate_draw_sql(
        "pool", n_draws, len(source_sizes), f"{seed}L, middle"
    )
    # Use a generator (explode) so the optimizer does not recompute `pool` in every lambda that references it.
    pool = "explode(array(zip_with(through, before, (a, b) -> a - b))) as pool"
    bisect_sql = """inline(array(
        named_struct('low', low, 'high', middle, 'before', before, 'through', border),
        named_struct('low', middle, 'high', high, 'before', border, 'through', through)))"""
    for level in range(1, (n_targets - 1).bit_length() + 1):
        with_pool = ranges.selectExpr("*", "shiftright(low + high, 1) as middle", pool)
        with_boundary = with_pool.selectExpr(
            "*", f"zip_with(before, {sampled_sums}, (a, b) -> a + b) as border"
        )
        ranges = with_boundary.selectExpr(bisect_sql).filter("low < high")
        if level % _HALVINGS_PER_STAGE == 0:
            ranges = ranges.repartition(get_shuffle_partitions(spark), "low")
    cell = """named_struct(
        'source', s,
        'first_rank', before[s + 1] - before[s],
        'n_rows', through[s + 1] - through[s] - before[s + 1] + before[s])"""
    cells = ranges.selectExpr(
        "low as target",
        f"inline(transform(sequence(0, {len(source_sizes) - 1}), s -> {cell}))",
    )
    return cells.filter("n_rows > 0")


def _seeded_hash(salt: str, seed: int) -> Column:
    return xxhash64(lit(f"{salt} {seed}"), "identity")


def _target_offset_sql(target: str, n_rows: int, n_targets: int) -> str:
    """Build SQL for the number of rows assigned to all targets before `target`."""
    return f"(({target}) * {n_rows}L div {n_targets})"


def _count_rows_per_partition(
    df: DataFrame, partition_col: str, n_partitions: int
) -> list[int]:
    counts = dict(df.groupBy(partition_col).count().collect())
    return [counts.get(partition_id, 0) for partition_id in range(n_partitions)]


def _cuts(sort_keys: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return each `source`'s split boundaries: the ascending first sort keys (`first_lots`) sent to its `targets`."""
    rank = row_number().over(Window.partitionBy("source").orderBy("lot")) - 1
    first_keys = sort_keys.withColumn("first_rank", rank).join(
        matrix, ["source", "first_rank"]
    )
    by_source = first_keys.groupBy("source").agg(
        sort_array(collect_list(struct("lot", "target"))).alias("cuts")
    )
    return by_source.selectExpr(
        "source", "cuts.lot as first_lots", "cuts.target as targets"
    )


def _with_target(df: DataFrame, boundaries: DataFrame, n_targets: int) -> DataFrame:
    """Add `target` by binary searching for the last boundary at or below each row's sort key (`lot`)."""
    joined = df.join(broadcast(boundaries), "source").withColumn("cut", lit(0))
    for bit in reversed(range((n_targets - 1).bit_length())):
        probe_index = f"cut + {1 << bit}"
        joined = joined.withColumn(
            "cut",
            expr(f"if(get(first_lots, {probe_index}) <= lot, {probe_index}, cut)"),
        )
    return joined.selectExpr(*df.columns, "targets[cut] as target")


def _multivariate_draw_sql(
    population: str, n_draws: str, n_sources: int, salt: str
) -> str:
    """Build SQL for a multivariate hypergeometric sample of `n_draws` rows from `population`.

    Both `population` and the result are prefix sums of per-source row counts. The first and last
    sums are known, and each step samples the midpoints between known sums.
    """
    widths = array_sql(
        [n_sources >> step for step in range(n_sources.bit_length() - 1)], "int"
    )
    urn = f"""named_struct(
        'total', {population}[(i + 1) * width] - {population}[i * width],
        'good', {population}[i * width + shiftright(width, 1)] - {population}[i * width],
        'draws', sums[i + 1] - known)"""
    midpoint_sum = f"known + transform(array({urn}), urn -> {_hypergeometric_sql(f'{salt}, width, i')})[0]"
    refined = f"transform(sums, (known, i) -> if(i + 1 = size(sums), array(known), array(known, {midpoint_sum})))"
    return f"aggregate({widths}, array(0L, {n_draws}), (sums, width) -> flatten({refined}))"


def _hypergeometric_sql(salt: str) -> str:
    """Build SQL for a hypergeometric sample: `urn.draws` draws from `urn.total` rows with `urn.good` successes.

    Uses the Gumbel-max trick, choosing the outcome that maximizes log probability plus Gumbel noise.
    By Hoeffding's bound, the truncated tails have a total probability below 1e-21.
    """
    mean = "urn.draws * (urn.good / greatest(urn.total, 1))"
    max_deviation = "5 * sqrt(least(urn.draws, urn.good))"
    lower_bound = f"greatest(0L, urn.draws + urn.good - urn.total, floor({mean} - {max_deviation}))"
    upper_bound = f"least(urn.draws, urn.good, ceil({mean} + {max_deviation}))"
    uniform = f"(shiftrightunsigned(xxhash64({salt}, k), 12) + 0.5D) / {1 << 52}D"
    pmf_ratio = "(urn.good - k) / (k + 1) * (urn.draws - k) / (urn.total - urn.good - urn.draws + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log_p', 0D, 'best', named_struct('score', double('-inf'), 'k', 0L)),
        (state, k) -> named_struct(
            'log_p', state.log_p + ln({pmf_ratio}),
            'best', greatest(state.best, named_struct('score', state.log_p - ln(-ln({uniform})), 'k', k))),
        state -> state.best.k)"""
