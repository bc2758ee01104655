"""Two-pass exact deduplication using a counting Bloom filter.

The first pass counts the texts that hash to each cell of the filter, saturating at two. A text can
only have a duplicate if all its cells reach two. The second pass probes the filter: duplicate
candidates are shuffled and grouped by SHA-256, and all other rows skip the shuffle.

The counting filter grows with the corpus and stays distributed. Few cells reach two, so if the
filter exceeds `max_filter_bytes`, its layers are combined with a bitwise OR to fit that broadcast
limit. This raises the false positive rate, but the result is exact at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    col,
    conv,
    count,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    substring,
)

from partyframe.llm.corpus import (
    pack_rows,
    text_or_empty,
    tie_breaker,
    unpack_rows,
    with_group_aggregates,
)
from partyframe.plans.joins import first_row_per_key
from partyframe.plans.storage import checkpoint_frame, checkpoint_with_metrics

MAX_FILTER_BYTES = 128 << 20

# These settings give a false positive rate of about 1 in 200.
_CELLS_PER_ROW = 16
_PROBES = 3

# Blocked Bloom filter: all cells for a text are in one block, so a single lookup finds them.
_BLOCK_CELLS = 1 << 15
_FILTER_SCHEMA = "block long, bits array<long>"


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A Bloom filter of possibly duplicated digests, stored as a DataFrame of `block` and `bits`."""

    blocks: DataFrame
    n_blocks: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` by `digest` into definitely unique rows and duplicate candidates, without a shuffle."""
        probed_df = df.join(
            broadcast(self.blocks), _block_index(self.n_blocks) == col("block"), "left"
        )
        hits = [
            bit_get(col("bits")[shiftright(cell, 6)], cell % 64)
            for cell in _probe_positions()
        ]
        is_candidate = least(*hits).eqNullSafe(1)
        return probed_df.filter(~is_candidate).drop("block", "bits"), probed_df.filter(
            is_candidate
        ).drop("block", "bits")


def exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per input row.

    Texts must be identical to match, with null treated as an empty string. Each group keeps exactly
    one row, the one with the largest id, even if that row is itself duplicated. Null ids sort
    lowest. Empty input produces an empty result.
    """
    digests_df, bloom_filter = _build_digests_and_filter(docs, max_filter_bytes)
    unique_df, candidates_df = bloom_filter.split(digests_df)
    sort_key = struct("doc_id", "row_no")
    grouped_df = with_group_aggregates(
        candidates_df,
        ["digest"],
        "row_no",
        keeper=(F.max, sort_key),
        group_size=(F.sum, lit(1)),
    )
    singletons_df = unique_df.withColumns(
        {"keeper": sort_key, "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(grouped_df).selectExpr(
        "doc_id",
        "keeper.doc_id as keep_id",
        "group_size",
        "row_no = keeper.row_no as kept",
        "digest as text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, returning the rows that `exact_duplicates` keeps with all columns unchanged."""
    digests_df, bloom_filter = _build_digests_and_filter(docs, max_filter_bytes)
    # Wrap the join key in a struct to make the join null-safe on `doc_id`.
    join_key = struct("digest", "doc_id").alias("key")
    retained_keys_df = (
        bloom_filter.split(digests_df)[1]
        .groupBy("digest")
        .agg(F.max("doc_id").alias("doc_id"))
        .select(join_key)
    )
    unique_df, candidates_df = bloom_filter.split(
        pack_rows(docs, doc_id=col("doc_id"), digest=_digest())
    )
    retained_df = candidates_df.select("row", join_key).join(
        retained_keys_df, "key", "left_semi"
    )
    return unpack_rows(unique_df).union(
        unpack_rows(first_row_per_key(retained_df, ["key"], [tie_breaker(retained_df)]))
    )


def build_duplicate_filter(
    digests_df: DataFrame, n_rows: int, max_bytes: int = MAX_FILTER_BYTES
) -> DuplicateBloomFilter:
    """Build a Bloom filter from `n_rows` hex SHA-256 values in `digest`. The filter has at least one block."""
    required_blocks = max(1, math.ceil(n_rows * _CELLS_PER_ROW / _BLOCK_CELLS))
    n_blocks = min(required_blocks, max(1, 8 * max_bytes // _BLOCK_CELLS))
    n_layers = math.ceil(required_blocks / n_blocks)
    layer = _block_index(n_blocks) * n_layers + _digest_part(33, 12) % n_layers
    cells_df = digests_df.select(
        array(*[layer * _BLOCK_CELLS + cell for cell in _probe_positions()]).alias(
            "cells"
        )
    )
    partial_filters_df = cells_df.mapInArrow(
        partial(_build_partial_filters, n_layers * _BLOCK_CELLS),
        "block long, cells array<int>",
    )

    def merge_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_layers * _BLOCK_CELLS, np.uint32)
        for batch in batches:
            np.add.at(counts, batch["cells"].flatten().to_numpy(), np.uint32(1))
        bits = np.packbits(
            (counts > 1).reshape(n_layers, -1).any(axis=0), bitorder="little"
        ).view("<i8")
        yield pa.record_batch({"block": [key[0].as_py()], "bits": [bits]})

    return DuplicateBloomFilter(
        checkpoint_frame(
            partial_filters_df.groupBy("block").applyInArrow(
                merge_filters, _FILTER_SCHEMA
            )
        ),
        n_blocks,
    )


def _build_digests_and_filter(
    docs: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DuplicateBloomFilter]:
    hashed_df = docs.select(
        "doc_id",
        _digest().alias("digest"),
        monotonically_increasing_id().alias("row_no"),
    )
    digests_df, metrics = checkpoint_with_metrics(hashed_df, rows=count("*"))
    return digests_df, build_duplicate_filter(
        digests_df, metrics["rows"], max_filter_bytes
    )


def _digest() -> Column:
    return sha2(text_or_empty(), 256)


def _digest_part(first_digit: int, n_digits: int) -> Column:
    return conv(substring("digest", first_digit, n_digits), 16, 10).cast("long")


def _block_index(n_blocks: int) -> Column:
    return _digest_part(1, 12) % n_blocks


def _probe_positions() -> list[Column]:
    return [
        (_digest_part(13 + 4 * probe, 4) % _BLOCK_CELLS).cast("int")
        for probe in range(_PROBES)
    ]


def _build_partial_filters(
    cells_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse partial filter per batch, listing the cells hit in each block at most twice each."""
    for batch in filter(len, batches):
        cells, counts = np.unique(
            batch["cells"].flatten().to_numpy(), return_counts=True
        )
        block_ids, cell_ids = np.divmod(
            np.repeat(cells, np.minimum(counts, 2)), cells_per_block
        )
        blocks, offsets = np.unique(block_ids, return_index=True)
        cell_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(cell_ids)), cell_ids.astype(np.int32)
        )
        yield pa.record_batch({"block": blocks, "cells": cell_lists})
