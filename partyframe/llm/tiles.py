"""Filter and verify candidate pairs within a tile, a bounded group of shingle sets. See `jaccard`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from partyframe.llm.shingles import CLASS_WIDTHS, SimilarityParams
from partyframe.llm.tasks import bytes_and_offsets


def find_verified_pairs(
    tile: pa.Table, similarity: SimilarityParams, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the two `node` values, intersection size and union size for each pair of similar sets.

    Pairs with the same nonzero `side` are skipped, as are pairs with the same node. With `spanning`,
    sets already connected through pairs found in this tile are also skipped. Groups of sets are
    represented as integer bitmasks.
    """
    numerator, denominator = similarity.ratio
    nodes, sizes, sides = (
        tile[name].to_pylist() for name in ("node", "n_shingles", "side")
    )
    bitmaps = _build_shingle_bitmaps(tile)
    side_masks = _members_by_value(sides) | {0: 0}
    component_ids = list(nodes)
    component_masks = _members_by_value(nodes)
    for right, candidates in enumerate(_prefix_filter_candidates(tile)):
        candidates &= ~side_masks[sides[right]] & ~component_masks[component_ids[right]]
        while candidates:
            left = candidates.bit_length() - 1
            candidates ^= 1 << left
            intersection = (bitmaps[left] & bitmaps[right]).bit_count()
            union = sizes[left] + sizes[right] - intersection
            if intersection * denominator >= union * numerator:
                yield max(nodes[left], nodes[right]), min(
                    nodes[left], nodes[right]
                ), intersection, union
                if spanning:
                    candidates &= ~_merge(component_ids, component_masks, left, right)


def _prefix_filter_candidates(tile: pa.Table) -> Iterator[int]:
    """For each set, yield a bitmask of the earlier sets that share a prefix shingle with it in every ordering."""
    prefix_lists = tile["prefixes"].combine_chunks().flatten()
    prefixes = np.split(
        prefix_lists.flatten().to_numpy(),
        np.cumsum(prefix_lists.value_lengths().to_numpy())[:-1],
    )
    inverted_indexes = [{} for _ in CLASS_WIDTHS]
    for row_index in range(len(tile)):
        row_bit = 1 << row_index
        candidates = (1 << row_index) - 1
        for order, inverted_index in enumerate(inverted_indexes):
            matches = 0
            for shingle in prefixes[row_index * len(inverted_indexes) + order].tolist():
                postings = inverted_index.get(shingle, 0)
                inverted_index[shingle] = postings | row_bit
                matches |= postings
            candidates &= matches
        yield candidates


def _build_shingle_bitmaps(tile: pa.Table) -> list[int]:
    """Encode each set's shared shingles as a bitmap with one bit per distinct shingle in the tile."""
    data, offsets = bytes_and_offsets(tile["shared"])
    distinct_shingles, bit_indices = np.unique(data.view(np.int64), return_inverse=True)
    bitmaps = []
    for row_bit_indices in np.split(bit_indices, offsets[1:-1] // 8):
        is_present = np.zeros(len(distinct_shingles), bool)
        is_present[row_bit_indices] = True
        bitmaps.append(int.from_bytes(np.packbits(is_present).tobytes()))
    return bitmaps


def _members_by_value(values: list[int]) -> dict[int, int]:
    masks = dict.fromkeys(values, 0)
    for row_index, value in enumerate(values):
        masks[value] |= 1 << row_index
    return masks


def _merge(
    component_ids: list[int], component_masks: dict[int, int], left: int, right: int
) -> int:
    """Merge the components of two sets using union by size, and return the merged component's bitmask."""
    smaller, larger = sorted(
        (component_ids[left], component_ids[right]),
        key=lambda c: component_masks[c].bit_count(),
    )
    to_relabel = component_masks.pop(smaller)
    component_masks[larger] |= to_relabel
    while to_relabel:
        row_index = to_relabel.bit_length() - 1
        component_ids[row_index], to_relabel = larger, to_relabel ^ 1 << row_index
    return component_masks[larger]
