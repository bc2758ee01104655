"""Corpus-wide deduplication of line sequences using content-defined chunking.

A rolling hash is computed over the line hashes of each text, with a chunk boundary at every local
minimum. Boundaries depend only on neighbouring lines, so a passage is split the same way wherever
it appears. Only its first and last chunks overlap the surrounding text, but a short passage has no
other chunks. To cover these cases, bridging chunks span the boundaries: from each line, they extend
forwards and backwards over the fewest lines that reach the minimum passage length.

Chunks are first compared by hash, without shuffling any text. Chunks with duplicate hashes are then
compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from partyframe.llm.corpus import (
    WORD,
    let,
    pack_rows,
    materialize,
    text_or_empty,
    unpack_rows,
    with_group_aggregates,
)
from partyframe.plans.storage import checkpoint_frame


@dataclass(frozen=True)
class ChunkingParams:
    """Parameters for content-defined chunking.

    The rolling hash covers `window` lines. A local minimum must be lower than the hashes of the
    `radius` lines on either side. Interior chunks have more than `radius` lines, and
    `2 * radius + 1` on average. Bridging chunks have at least `passage_words` words; set it to
    None to disable them.
    """

    window: int = 2
    radius: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if not (1 <= self.window <= 64 and self.radius >= 1):
            raise ValueError(
                f"window must lie between 1 and 64, and radius be at least 1: {self}"
            )
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError(f"passage_words must be at least 1, or None: {self}")

    def spans(self, lines: Column) -> Column:
        """Return the zero-based `first_line` and `n_lines` of each chunk eligible for deduplication."""
        rolling_hashes = let(
            transform(lines, lambda line: xxhash64(line)), self._rolled
        )
        multiline_spans = F.filter(
            let(let(rolling_hashes, self._ends), _spans_between),
            lambda span: span["n_lines"] > 1,
        )
        return (
            concat(multiline_spans, let(self._word_counts(lines), self._bridges))
            if self.passage_words
            else multiline_spans
        )

    def _word_counts(self, lines: Column) -> Column:
        """Return the word count of each line, capped at `passage_words`."""
        return transform(
            lines,
            lambda line: least(regexp_count(line, lit(WORD)), lit(self.passage_words)),
        )

    def _bridges(self, word_counts: Column) -> Column:
        """Return the line span of each window of `passage_words` words that starts or ends at a line boundary."""
        word_to_line = flatten(
            transform(
                word_counts, lambda count, line_index: array_repeat(line_index, count)
            )
        )

        def build_spans(word_layout: Column) -> Column:
            line_indices = word_layout["line"]
            last_offset = self.passage_words - 1
            forward_starts = array_prepend(word_layout["ends"], 0)
            backward_starts = transform(
                word_layout["ends"], lambda end: end - self.passage_words
            )
            starts = F.filter(
                concat(forward_starts, backward_starts),
                lambda start: (start >= 0) & (start + last_offset < size(line_indices)),
            )
            return transform(
                starts,
                lambda start: _span(
                    line_indices[start], line_indices[start + last_offset] + 1
                ),
            )

        return let(
            struct(word_to_line.alias("line"), _prefix_sums(word_counts).alias("ends")),
            build_spans,
        )

    def _rolled(self, hashes: Column) -> Column:
        """Return the cyclic polynomial hash of the window ending at each line."""

        def rotate_lagged_hash(index: Column, lag: int) -> Column:
            value = coalesce(get(hashes, index - lag), lit(0))
            return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

        lags = range(self.window)
        return transform(
            hashes,
            lambda _, index: reduce(
                _xor, [rotate_lagged_hash(index, lag) for lag in lags]
            ),
        )

    def _ends(self, rolling_hashes: Column) -> Column:
        """Return the exclusive end line index of each chunk."""
        offsets = [offset for offset in range(-self.radius, self.radius + 1) if offset]

        def is_boundary(line_number: Column) -> Column:
            neighbour_min = least(
                *[get(rolling_hashes, line_number - 1 + offset) for offset in offsets]
            )
            return (line_number == size(rolling_hashes)) | (
                rolling_hashes[line_number - 1] < neighbour_min
            )

        return F.filter(sequence(lit(1), size(rolling_hashes)), is_boundary)


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Remove chunks that occur earlier in the corpus from each row's `text`, keeping all rows.

    A duplicate line sequence with at least `passage_words` words is removed from its first word to
    its last. The first occurrence is kept, ordered by document ID and then by line. The added
    `removed` column lists the `first_line` and `n_lines` of each removed span. Lines are split on LF.

    A single line with fewer words is not a chunk, so null and empty texts are unchanged. A text with
    all its lines removed becomes empty. Null IDs sort first. Rows with the same ID and text are
    treated as one document and get the same result. Empty input produces empty output.
    """
    packed_df = pack_rows(
        docs, doc=struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
    )
    lines = split(text_or_empty("row.text"), "\n")
    candidates_df = checkpoint_frame(
        _find_duplicate_candidates(packed_df, lines, chunking)
    )

    # Group by chunk text for an exact byte comparison. Each task pre-aggregates before the shuffle.
    candidate_docs_df = packed_df.join(_spans_by_document(candidates_df), "doc")
    chunks_df = candidate_docs_df.select(
        "doc",
        inline(let(lines, lambda doc_lines: _extract_chunks(doc_lines, col("spans")))),
    )
    first_occurrences_df = materialize(
        chunks_df.groupBy("chunk")
        .agg(F.min(struct("doc", "span")).alias("first"))
        .select("first.*")
    )

    duplicates_df = _spans_by_document(
        candidates_df.join(first_occurrences_df, ["doc", "span"], "left_anti")
    )
    annotated_df = packed_df.join(duplicates_df, "doc", "left").withColumn(
        "removed", _merge_spans(coalesce("spans", array()))
    )
    deduplicated_text = let(
        lines, lambda doc_lines: _remove_spans(doc_lines, col("removed"))
    )
    text = when(size("removed") > 0, deduplicated_text).otherwise(col("row.text"))
    return unpack_rows(
        annotated_df.withColumn("row", col("row").withField("text", text)), "removed"
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _prefix_sums(counts: Column) -> Column:
    """Compute prefix sums by stride doubling. Appending one sum at a time would copy the array per element."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        shifted_sums = concat(
            array_repeat(lit(0), stride), F.slice(sums, 1, size(sums) - stride)
        )
        return zip_with(sums, shifted_sums, lambda x, y: x + y)

    return aggregate(
        sequence(lit(0), log2(size(counts)).cast("int")), counts, scan_step
    )


def _chunk_hash(chunk: Column) -> Column:
    return xxhash64(chunk)


def _find_duplicate_candidates(
    packed_df: DataFrame, lines: Column, chunking: ChunkingParams
) -> DataFrame:
    """Return the `doc` and `span` of each chunk whose hash occurs more than once."""

    def hash_chunks(doc_lines: Column) -> Column:
        spans = _deduplicate_spans(chunking.spans(doc_lines))
        return transform(
            spans, lambda span: struct(span, _chunk_hash(_span_text(doc_lines, span)))
        )

    hashes_df = checkpoint_frame(
        packed_df.select("doc", inline(let(lines, hash_chunks)).alias("span", "hash"))
    )
    counts_df = with_group_aggregates(
        hashes_df, ["hash"], "doc", occurrences=(F.sum, lit(1))
    )
    return counts_df.filter("occurrences > 1").select("doc", "span")


def _spans_by_document(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.groupBy("doc").agg(sort_array(collect_set("span")).alias("spans"))


def _span(start: Column, end: Column) -> Column:
    return struct(
        start.cast("int").alias("first_line"),
        (end - start).cast("int").alias("n_lines"),
    )


def _end(span: Column) -> Column:
    return span["first_line"] + span["n_lines"]


def _spans_between(ends: Column) -> Column:
    return transform(
        ends, lambda end, index: _span(coalesce(get(ends, index - 1), lit(0)), end)
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate spans by encoding them as longs, since `array_distinct` hashes numbers but compares structs pairwise.

    The key encodes start and length. A long's hash is the XOR of its halves, so keys built from
    start and end would mostly collide.
    """

    def decode_span(key: Column) -> Column:
        return _span(shiftright(key, 32), shiftright(key, 32) + key % (1 << 32))

    keys = transform(
        spans, lambda span: span["first_line"] * (1 << 32) + span["n_lines"]
    )
    return transform(array_distinct(keys), decode_span)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans. The input must be sorted."""

    def group_consecutive(covered_lines: Column) -> Column:
        next_lines = transform(covered_lines, lambda line: line + 1)
        return zip_with(
            array_except(covered_lines, next_lines),
            array_except(next_lines, covered_lines),
            _span,
        )

    return let(
        flatten(
            transform(spans, lambda span: sequence(span["first_line"], _end(span) - 1))
        ),
        group_consecutive,
    )


def _span_text(lines: Column, span: Column) -> Column:
    return array_join(F.slice(lines, span["first_line"] + 1, span["n_lines"]), "\n")


def _extract_chunks(lines: Column, spans: Column) -> Column:
    """Return structs pairing each `span` with its text in `chunk`."""
    return transform(
        spans,
        lambda span: struct(span.alias("span"), _span_text(lines, span).alias("chunk")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Join the lines outside the given spans into a text. The spans must be sorted."""

    def get_gap_lines(index: Column) -> Column:
        start = coalesce(_end(get(spans, index - 1)), lit(0))
        return F.slice(
            lines,
            start + 1,
            coalesce(get(spans, index)["first_line"], size(lines)) - start,
        )

    return array_join(
        flatten(transform(sequence(lit(0), size(spans)), get_gap_lines)), "\n"
    )
