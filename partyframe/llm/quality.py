"""Rule-based quality filtering with per-line content/boilerplate classification.

A conditional random field (CRF) labels the lines of a document jointly using Viterbi decoding, so a
short heading within prose counts as content while a plain line within a menu does not. A document is
kept if it passes the base rules and enough of its characters are in content lines. Scoring requires
no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from partyframe.llm.corpus import (
    select_id_and_text,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from partyframe.llm.crf import LinearChainCRF, fit_crf
from partyframe.llm.line_features import LineStats, compute_line_stats
from partyframe.llm.tasks import slice_batches

# Feature weights before training. Positive values favor the content label.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "length": 3.0,
    "has_stop": 2.0,
    "capitals": -8.0,
    "digits": -6.0,
    "marks": -10.0,
    "symbols": -16.0,
    "exclamations": -8.0,
    "repeats": -1.0,
    "echoes": -12.0,
    "separators": -8.0,
    "is_duplicate": -2.0,
}
PRIOR_LINE_MODEL = LinearChainCRF(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.0, -1.5], [-1.5, 0.0]])
)

# Lines per training sequence, and the maximum number of lines sampled from one document.
_CHAIN_LINES = 16

_RUN_SCHEMA = "doc_id long, good double, features binary"
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, line_is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules fail below `min_words` words or above `max_repeat_percent` repeated words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def score_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the `doc_id` of each input row with the following quality metrics for its full text.

    - `n_words`, `word_chars`: number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once.
    - `line_is_content`: the label of each non-blank line.
    - `content_share`: fraction of `word_chars` in content lines, or 0 if there are no words.
    - `base_failed`, `kept`: whether the base rules failed, and the final filter decision.

    Null or empty text has no words and is not kept. Rows are scored independently, so duplicate
    rows and null ids pass through.
    """
    return _with_verdicts(docs.select("doc_id", "text"), model, rules).select(
        "row.doc_id", "verdict.*"
    )


def filter_quality_documents(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all columns unchanged."""
    return unpack_rows(_with_verdicts(docs, model, rules).filter("verdict.kept"))


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2000
) -> LinearChainCRF:
    """Train the line classifier on up to `max_documents` documents with `quality` 0 or 1, sampled by id hash.

    Lines inherit their document's label. Line spans from different documents are concatenated into
    training sequences so that the model also sees label transitions. Null and conflicting labels
    are ignored. Falls back to `PRIOR_LINE_MODEL` unless both classes are present.
    """
    valid_labels = labels.filter("doc_id is not null and quality in (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("good"))
        .filter("good in (0, 1)")
    )
    sampled = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    spans = (
        select_id_and_text(docs)
        .join(broadcast(sampled), "doc_id")
        .mapInArrow(_extract_training_sequences, _RUN_SCHEMA)
    )
    train_rows = (
        spans.orderBy(xxhash64("doc_id"), "features").limit(max_documents).collect()
    )

    features = [
        np.frombuffer(row.features).reshape(-1, len(_PRIOR_WEIGHTS))
        for row in train_rows
    ]
    line_labels = np.repeat(
        [row.good for row in train_rows],
        [len(doc_features) for doc_features in features],
    )
    n_lines = len(line_labels) // _CHAIN_LINES * _CHAIN_LINES
    if len(set(line_labels[:n_lines])) < 2:
        return PRIOR_LINE_MODEL
    sequences = np.concatenate(features)[:n_lines].reshape(
        -1, _CHAIN_LINES, len(_PRIOR_WEIGHTS)
    )
    return fit_crf(
        sequences, line_labels[:n_lines].reshape(-1, _CHAIN_LINES), PRIOR_LINE_MODEL
    )


def _with_verdicts(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules
) -> DataFrame:
    def score_texts(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [
                _compute_verdicts(batch["text"], model, rules).to_struct_array()
                for batch in slices
            ]
        )

    return pack_rows(
        docs, verdict=arrow_udf(score_texts, _VERDICT_SCHEMA)(text_or_empty())
    )


def _feature_matrix(stats: LineStats) -> np.ndarray:
    features = stats.features()
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _line_offsets(stats: LineStats, n_texts: int) -> np.ndarray:
    return np.searchsorted(stats.text, np.arange(n_texts + 1))


def _compute_verdicts(
    texts: pa.Array, model: LinearChainCRF, rules: QualityRules
) -> pa.RecordBatch:
    stats = compute_line_stats(texts)
    scores = (_feature_matrix(stats) @ model.weights).tolist()
    offsets = _line_offsets(stats, len(texts))
    labels = chain.from_iterable(
        model.viterbi(scores[start:end]) for start, end in pairwise(offsets)
    )
    is_content = np.fromiter(labels, bool)

    def sum_by_doc(counts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(counts))[offsets])

    n_words = sum_by_doc(stats.n_words)
    word_chars = sum_by_doc(stats.word_chars)
    n_repeat_words = sum_by_doc(stats.n_repeat_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    content_share = sum_by_doc(stats.word_chars * is_content) / np.maximum(
        word_chars, 1
    )
    return pa.record_batch(
        {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": sum_by_doc(stats.characters["symbol"]),
            "n_dup_lines": sum_by_doc(stats.is_duplicate),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= rules.min_content_share),
            "content_share": content_share,
            "line_is_content": pa.ListArray.from_arrays(offsets, is_content),
        }
    )


def _extract_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield serialized features for up to `_CHAIN_LINES` lines from the middle of each training document."""
    for batch in slice_batches(batches, "text"):
        stats = compute_line_stats(batch["text"])
        doc_matrices = np.split(
            _feature_matrix(stats), _line_offsets(stats, len(batch))[1:-1]
        )
        spans = [
            matrix[max(len(matrix) - _CHAIN_LINES, 0) // 2 :][:_CHAIN_LINES].tobytes()
            for matrix in doc_matrices
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "good": batch["good"], "features": spans}
        )
