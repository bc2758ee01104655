"""Assemble CSV lines into records in parallel, with support for multiline fields.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. However,
the final quote state of a line, and therefore of a block of lines, can be computed for both possible
initial states. The first scan summarizes each block's state transition, a window over the summaries
gives each block's initial state, and a second scan assembles the records. Only fragments of records
that cross block boundaries are shuffled.

The input has the columns `file`, `block` and `value`. Each block must be in a single partition with
its lines in order, and the first block of each file must be 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from partyframe.functions.csv_text import ends_inside_quotes

# An unclosed quote can consume the rest of the file. Records above this size are treated as malformed.
MAX_RECORD_BYTES = 64 << 20

# Columns that flag whether a line or block ends inside quotes, mapped to the initial state each assumes.
_INITIAL_QUOTE_STATES = {"from_outside": False, "from_inside": True}
_FRAGMENT_SCHEMA = "file string, block long, place long, value string, is_continued boolean, is_unfinished boolean"


def build_record_fragments(lines_df: DataFrame, is_split: bool) -> DataFrame:
    """Concatenate each block's lines into record fragments, numbered by `place`.

    A block's first fragment is flagged `is_continued` if its record began in an earlier block, and its
    last is flagged `is_unfinished` if it ends inside quotes. If `is_split` is false, each file is a
    single block and one scan is enough.
    """
    flagged_df = lines_df.withColumns(
        {
            name: ends_inside_quotes(col("value"), state)
            for name, state in _INITIAL_QUOTE_STATES.items()
        }
    )
    if is_split:
        # Safe to broadcast: at most one row per block, which is smaller than Spark's own metadata for the scan.
        flagged_df = flagged_df.join(
            broadcast(_find_blocks_starting_in_quotes(flagged_df)),
            ["file", "block"],
            "left",
        )
    starts_inside = col("starts_inside").isNotNull() if is_split else lit(False)
    return flagged_df.withColumn("starts_inside", starts_inside).mapInArrow(
        _assemble_fragments, _FRAGMENT_SCHEMA
    )


def merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge continued or unfinished fragments into records. Each block has at most two such fragments."""
    file_window = "over (partition by file order by block, place)"
    numbered_df = fragments_df.selectExpr(
        "*", f"count_if(not is_continued) {file_window} as record"
    )
    preceding_window = "over (partition by file, record order by block rows between unbounded preceding and 1 preceding)"
    offsets_df = numbered_df.selectExpr(
        "*",
        f"coalesce(sum(octet_length(value)) {preceding_window}, 0) as earlier_bytes",
    )
    by_record = offsets_df.filter(f"earlier_bytes <= {MAX_RECORD_BYTES}").groupBy(
        "file", "record"
    )
    records_df = by_record.agg(
        expr("sort_array(collect_list(struct(block, place, value))) as pieces")
    )
    return records_df.selectExpr(
        "file",
        "pieces[0].block as block",
        "pieces[0].place as place",
        r"array_join(pieces.value, '\n') as value",
    )


def _find_blocks_starting_in_quotes(flagged_df: DataFrame) -> DataFrame:
    """Return the `file` and `block` of each block that starts inside quotes.

    This applies the logic of `_compute_quote_states` to blocks instead of lines.
    """
    flags_df = flagged_df.drop("value")
    blocks_df = flags_df.mapInArrow(
        _summarize_block_quote_states, flags_df.schema
    ).selectExpr(
        "*",
        "count_if(from_outside and not from_inside) over (partition by file order by block) % 2 = 1 as is_flipped",
    )
    preceding_window = "over (partition by file order by block rows between unbounded preceding and 1 preceding)"
    last_reset_state = f"last(if(from_outside = from_inside, from_outside != is_flipped, null), true) {preceding_window} is true"
    initial_states_df = blocks_df.selectExpr(
        "file",
        "block",
        f"({last_reset_state}) != (last(is_flipped) {preceding_window} is true) as starts_inside",
    )
    return initial_states_df.filter("starts_inside")


def _compute_quote_states(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line keeps the state, flips it, or resets it to a fixed value."""
    from_outside, from_inside = (
        lines[name].to_numpy(zero_copy_only=False) for name in _INITIAL_QUOTE_STATES
    )
    is_flipped = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            starts_inside,
            (from_outside ^ is_flipped)[last_reset_index],
        )
        ^ is_flipped
    )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        key_changed = pc.or_(
            *[
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "block")
            ]
        )
        boundaries = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        return [
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        ]

    chunks = (
        chunk for batch in filter(len, batches) for chunk in split_by_block(batch)
    )
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["block"][0].as_py())
    )


def _summarize_block_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file, block), chunks in _group_by_block(batches):
        end_states = _INITIAL_QUOTE_STATES
        for chunk in chunks:
            end_states = {
                name: bool(_compute_quote_states(chunk, state)[-1])
                for name, state in end_states.items()
            }
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, **end_states}])


def _assemble_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in _group_by_block(batches):
        pending, n_emitted, in_quotes = [], 0, None
        for chunk in chunks:
            states = _compute_quote_states(
                chunk,
                chunk["starts_inside"][0].as_py() if in_quotes is None else in_quotes,
            )
            end_offsets = np.flatnonzero(~states) + 1
            in_quotes = states[-1]
            if len(end_offsets):
                yield _build_fragment_batch(
                    [*pending, chunk],
                    sum(map(len, pending)) + end_offsets,
                    n_emitted,
                    is_unfinished=False,
                )
                pending = []
                chunk = chunk[end_offsets[-1] :]
                n_emitted = n_emitted + len(end_offsets)
            pending.append(chunk)
        if in_quotes:
            yield _build_fragment_batch(
                pending, [sum(map(len, pending))], n_emitted, is_unfinished=True
            )


def _build_fragment_batch(
    chunks: list[pa.RecordBatch],
    end_offsets: Sequence[int],
    n_emitted: int,
    is_unfinished: bool,
) -> pa.RecordBatch:
    lines = pa.concat_batches(chunks)
    positions = n_emitted + np.arange(len(end_offsets))
    return pa.record_batch(
        {
            "file": lines["file"][: len(end_offsets)],
            "block": lines["block"][: len(end_offsets)],
            "place": positions,
            "value": pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, end_offsets), lines["value"]),
                "\n",
            ),
            "is_continued": (positions == 0) & lines["starts_inside"][0].as_py(),
            "is_unfinished": np.full(len(end_offsets), is_unfinished),
        }
    )
