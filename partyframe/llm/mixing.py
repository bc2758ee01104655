"""Temperature-based source mixing using only DataFrame operations.

A source with a fraction `p` of all tokens gets a weight proportional to `p ** exponent`: 1 keeps the
original distribution and 0 makes it uniform. The exponent is found by bisection. Each source then
fills its share of the token budget with blocks of its documents, in a new random order each epoch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from partyframe.llm.corpus import (
    pack_rows,
    row_identity_hash,
    tie_breaker,
    unpack_rows,
    word_count,
)
from partyframe.plans.storage import checkpoint_frame, checkpoint_with_metrics

# Each Spark job evaluates every midpoint reachable within this many bisection steps.
_STEPS_PER_JOB = 7
_BISECTION_JOBS = 4
_TOLERANCE = 1e-12

# A single task sorts a source's blocks, so the block count is capped; past the cap, blocks grow.
_ROWS_PER_BLOCK = 1024
_MIN_BLOCKS, _MAX_BLOCKS = 256, 1 << 20


@dataclass(frozen=True)
class MixingTarget:
    """Mixing constraints: weights are flattened until they reach `entropy` or a source would exceed `max_epochs`.

    `entropy` is a fraction of the entropy of uniform weights. `budget` is the size of the mixture as
    a multiple of the corpus token count.
    """

    entropy: float = 0.999
    max_epochs: float = 1.5
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError(f"entropy must lie between 0 and 1, not {self.entropy}")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                f"budget must be above 0 and at most max_epochs, not {self.budget}"
            )


@dataclass(frozen=True)
class Mixture:
    """Mixing result: the exponent, per-source statistics (`source`, `tokens`, `weight`, `budget`) and sampled rows."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixingTarget = MixingTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Upsample or downsample documents so that the token share of each `source` matches its weight.

    Output rows keep their columns and gain `n_tokens`, `epoch` (zero-based) and `position`, the
    fraction of the source's budget consumed before the row. Sorting by `position` interleaves the
    sources evenly. A source may exceed its budget by less than one document.

    `tokens` is the per-row token count and defaults to the word count; null or negative counts are
    treated as 0. A null source is treated as a separate source. Duplicate rows and rows with null
    IDs are handled like any other. Zero-token rows are sampled with their block, but a source with
    no tokens has no weight and is excluded. Empty input produces an empty mixture.
    """
    n_blocks = min(max(docs.count() // _ROWS_PER_BLOCK, _MIN_BLOCKS), _MAX_BLOCKS)
    token_count = word_count() if tokens is None else tokens
    packed_df = pack_rows(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        origin=struct(col("source").alias("source")),
        block=pmod(xxhash64(lit(seed), row_identity_hash(docs)), lit(n_blocks)),
        n_tokens=greatest(token_count.cast("long"), lit(0)),
    )
    blocks_df = checkpoint_frame(
        packed_df.groupBy("origin", "block").agg(
            F.sum("n_tokens").alias("block_tokens")
        )
    )
    totals_df = (
        blocks_df.groupBy("origin")
        .agg(F.sum("block_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    source_sizes_df, metrics = checkpoint_with_metrics(
        totals_df, n_sources=count("*"), n_tokens=F.sum("tokens")
    )
    source_sizes_df = source_sizes_df.coalesce(
        1 + metrics["n_sources"] // _ROWS_PER_BLOCK
    )

    exponent = bisect_exponent(source_sizes_df, target)
    raw_weight = F.pow("tokens", exponent)
    weight = raw_weight / lit(source_sizes_df.agg(F.sum(raw_weight)).first()[0]).cast(
        "double"
    )
    budget = F.round(weight * (target.budget * (metrics["n_tokens"] or 0))).cast("long")
    sources_df = source_sizes_df.withColumns({"weight": weight, "budget": budget})
    mixed_df = _apply_schedule(
        packed_df, _build_block_schedule(blocks_df, sources_df, seed), seed
    )
    return Mixture(
        exponent,
        sources_df.select("origin.source", "tokens", "weight", "budget"),
        mixed_df,
    )


def bisect_exponent(source_sizes_df: DataFrame, target: MixingTarget) -> float:
    """Find the smallest exponent within the target's entropy and epoch limits, given each source's `tokens`.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    low, width = 0.0, 1.0
    n_steps = 1 << _STEPS_PER_JOB
    raw_weight = F.pow("tokens", "exponent")
    total_weight = F.sum(raw_weight)
    entropy = log(total_weight) - F.sum(raw_weight * log(raw_weight)) / total_weight
    epochs = (
        F.max(raw_weight / col("tokens"))
        / total_weight
        * F.sum("tokens")
        * target.budget
    )
    exceeds_target = (
        greatest(entropy - target.entropy * log(count("*")), epochs - target.max_epochs)
        > _TOLERANCE
    )
    for _ in range(_BISECTION_JOBS):
        width /= n_steps
        steps_df = source_sizes_df.select(
            "tokens", explode(sequence(lit(0), lit(n_steps - 1))).alias("step")
        )
        candidates = steps_df.withColumn("exponent", low + width * col("step")).groupBy(
            "exponent"
        )
        low = (
            candidates.agg(exceeds_target.alias("is_too_flat"))
            .filter("is_too_flat")
            .agg(F.max("exponent"))
            .first()[0]
        )
        if low is None:
            return 0.0
    return low + width


def _build_block_schedule(
    blocks_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Return each sampled block with `turns`, which lists each `epoch` and the block's token offset (`spent`) in its source."""
    epochs = expr("explode(sequence(0, int(budget div tokens)))")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    token_offset = (
        col("epoch") * col("tokens")
        + F.sum("block_tokens").over(epoch_window)
        - col("block_tokens")
    )
    block_epochs_df = (
        blocks_df.join(sources_df, "origin")
        .withColumn("epoch", epochs)
        .withColumn("spent", token_offset)
    )
    # The inclusive bound keeps zero-token blocks at the end of an epoch that exactly fills the budget.
    scheduled_df = block_epochs_df.filter("spent <= budget and epoch * tokens < budget")
    return scheduled_df.groupBy("origin", "block").agg(
        F.max("budget").alias("budget"),
        collect_list(struct("epoch", "spent")).alias("turns"),
    )


def _apply_schedule(
    packed_df: DataFrame, schedule_df: DataFrame, seed: int
) -> DataFrame:
    block_window = Window.partitionBy("origin", "block").orderBy(
        xxhash64("row.doc_id", lit(seed)), tie_breaker(packed_df)
    )
    preceding_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n_tokens")
    doc_epochs_df = (
        packed_df.withColumn("earlier", preceding_tokens)
        .join(schedule_df, ["origin", "block"])
        .select("*", inline("turns"))
    )
    within_budget_df = doc_epochs_df.filter(
        "spent + earlier + least(n_tokens, 1) <= budget"
    )
    positioned_df = within_budget_df.withColumn(
        "position", expr("(spent + earlier) / budget")
    )
    return unpack_rows(positioned_df, "n_tokens", "epoch", "position")
