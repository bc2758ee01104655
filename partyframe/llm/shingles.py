"""Build the shingle sets of a corpus and their prefixes under several global orderings.

Each ordering sorts shingles by ascending document frequency, binned into classes of its own width,
and breaks ties with its own hash. Frequencies are counted over the whole corpus. One row per shingle
would make this by far the largest shuffle, so documents are partitioned into blocks and shingles
into buckets, and the shingles of each (block, bucket) pair are packed into a single row.

A shingle is a 64-bit fingerprint of its words. Counts are keyed by its bucket and its low 32 bits.
A collision inflates the frequency equally for all documents, so it does not affect the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from partyframe.llm.corpus import select_id_and_text, materialize
from partyframe.llm.tasks import to_binary_array, bytes_and_offsets, split_words

# Frequency class width for each global ordering, on a log2 scale.
CLASS_WIDTHS = (1, 2, 3)

# Approximate bytes of input text per document block and per shingle bucket.
BLOCK_BYTES = 3 << 20
BUCKET_BYTES = 8 << 20

# Per-document overhead in a block, excluding the text.
_ROW_BYTES = 64

_SETS_SCHEMA = (
    "set_id long, doc_id long, n_shingles long, shared binary, prefixes array<array<long>>, anchors array<long>, "
    "anchor_frequency long"
)


@dataclass(frozen=True)
class SimilarityParams:
    """Documents are similar if the Jaccard index of their `n_words`-word shingle sets is at least `threshold`.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than `n_words` has
    a single shingle containing all its words. A text with no words never matches.
    """

    n_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"n_words must be at least 1, and threshold above 0 and at most 1: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding cannot exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, n_shingles: int) -> int:
        """Return the prefix length that covers the first shingle shared with a similar set, in any global ordering."""
        numerator, denominator = self.ratio
        return min(
            n_shingles, n_shingles * (denominator - numerator) // denominator + 1
        )


def build_ordered_shingle_sets(
    docs: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return a materialized DataFrame with a unique `set_id`, the `doc_id` and `n_shingles` for each row.

    A set whose prefix contains only shingles unique to it cannot match another set, and its
    remaining columns are null. For other sets, `shared` holds the shingles that also occur
    elsewhere, and `prefixes` holds those that fall in each ordering's prefix. `anchors` holds, per
    ordering, the first shingle in the prefix's highest frequency class. Near duplicates usually
    have the same anchor.
    """
    texts = select_id_and_text(docs)
    n_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    n_buckets = math.ceil(n_bytes / BUCKET_BYTES)
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))

    def count_shingles(block: pa.Table) -> pa.Table:
        return _counts_by_bucket(block, similarity, n_buckets)

    def build_sets(block: pa.Table, bucket_classes: pa.Table) -> pa.Table:
        return _with_prefixes(block, bucket_classes, similarity)

    counts = blocks.groupBy("block").applyInArrow(
        count_shingles, "sender long, bucket long, shingles binary, counts binary"
    )
    classes = counts.groupBy("bucket").applyInArrow(
        _frequency_classes, "asker long, part long, classes binary"
    )
    return materialize(
        blocks.groupBy("block")
        .cogroup(classes.groupBy("asker"))
        .applyInArrow(build_sets, _SETS_SCHEMA)
    )


def _shingle_sets(block: pa.Table, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text."""
    words, text_indices = split_words(pc.ascii_lower(block["text"].combine_chunks()))
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    ngram_hashes = hashes
    for lag in range(1, n_words):
        ngram_hashes = _splitmix64_finalize(ngram_hashes[:-1]) + hashes[lag:]

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < n_words:
            return np.array(
                [xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())] * (end > start),
                np.uint64,
            )
        shingles = np.sort(ngram_hashes[start : end - n_words + 1])
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    return [
        get_shingles(*span)
        for span in pairwise(
            np.searchsorted(text_indices, range(len(block) + 1)).tolist()
        )
    ]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _counts_by_bucket(
    block: pa.Table, similarity: SimilarityParams, n_buckets: int
) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(_shingle_sets(block, similarity.n_words)), return_counts=True
    )
    # Buckets are range partitions, so sorting the results by bucket restores the shingle order.
    buckets, starts = np.unique((shingles >> 32) * n_buckets >> 32, return_index=True)
    offsets = np.append(starts, len(shingles))
    return pa.table(
        {
            "sender": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "shingles": to_binary_array(shingles.astype(np.uint32), offsets),
            "counts": to_binary_array(
                np.minimum(counts, 255).astype(np.uint8), offsets
            ),
        }
    )


def _frequency_classes(bucket: pa.Table) -> pa.Table:
    """Return ceil(log2(document frequency)) for each block's shingles. Class 0 means a single document."""
    counts, offsets = bytes_and_offsets(bucket["counts"])
    _, inverse = np.unique(
        bytes_and_offsets(bucket["shingles"])[0].view(np.uint32), return_inverse=True
    )
    classes = np.ceil(np.log2(np.bincount(inverse, counts))).astype(np.uint8)[inverse]
    return pa.table(
        {
            "asker": bucket["sender"],
            "part": bucket["bucket"],
            "classes": to_binary_array(classes, offsets),
        }
    )


def _with_prefixes(
    block: pa.Table, bucket_classes: pa.Table, similarity: SimilarityParams
) -> pa.Table:
    sets = _shingle_sets(block, similarity.n_words)
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    classes = np.frombuffer(
        b"".join(bucket_classes.sort_by("part")["classes"].to_pylist()), np.uint8
    )[inverse]
    rows = [
        _order_shingles(shingles, doc_classes, similarity.prefix_length(len(shingles)))
        for shingles, doc_classes in zip(sets, np.split(classes, np.cumsum(sizes)[:-1]))
    ]
    shared, prefixes, anchors, frequencies = zip(*rows)
    return pa.table(
        {
            "set_id": (block["block"][0].as_py() << 31) + np.arange(len(block)),
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "shared": pa.array(shared, pa.binary()),
            "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int64()))),
            "anchors": pa.array(anchors, pa.list_(pa.int64())),
            "anchor_frequency": pa.array(frequencies, pa.int64()),
        }
    )


def _order_shingles(
    shingles: np.ndarray, classes: np.ndarray, prefix_length: int
) -> tuple:
    # Shingles unique to one document sort first in every ordering and can never match.
    n_remaining = prefix_length - (len(classes) - np.count_nonzero(classes))
    if n_remaining <= 0:
        return None, None, None, None
    shared = shingles[classes > 0]
    classes = classes[classes > 0].astype(np.uint64)
    prefixes, anchors = [], []
    for order, width in enumerate(CLASS_WIDTHS):
        bins = (classes - 1) // width
        prefix_indices = np.argsort(
            bins << 58 | _splitmix64_finalize(shared + order) >> 6, kind="stable"
        )[:n_remaining]
        prefixes.append(shared[prefix_indices].view(np.int64))
        anchors.append(prefix_indices[np.argmax(bins[prefix_indices])])
    return (
        shared.tobytes(),
        prefixes,
        shared[anchors].view(np.int64),
        1 << int(classes[anchors[0]]),
    )
