"""Segment-level caching to avoid tokenizing every occurrence of the same word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa

from partyframe.llm.tasks import to_binary_array, bytes_and_offsets

_MAX_CACHED_SEGMENT_BYTES = 48


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


@dataclass
class SegmentEncoder:
    """Encodes texts segment by segment, splitting only where the token ids are unaffected.

    `cuts` returns a mask of the UTF-8 bytes at which a segment may start, based on the preceding
    bytes and at most one byte of lookahead. `encode_segments` returns the serialized ids of each
    segment. The first `capacity` short segments are cached, at about 150 bytes per entry. All
    others are re-encoded on each call.
    """

    cuts: Callable[[np.ndarray], np.ndarray]
    encode_segments: Callable[[Sequence[str]], Iterable[bytes]]
    capacity: int
    _known: dict[bytes, bytes] = field(default_factory=dict)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the serialized token ids of each text."""
        data, text_offsets = bytes_and_offsets(texts)
        is_start = np.append(self.cuts(data), True)
        # Ignore a split at the last byte of a text, since its lookahead byte belongs to the next text.
        is_start[text_offsets[1:] - 1] = False
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        segments = to_binary_array(data, starts).dictionary_encode()
        encoded_segments = self._looked_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = bytes_and_offsets(
            pa.array(encoded_segments, pa.binary()).take(segments.indices)
        )
        return to_binary_array(ids, offsets[np.searchsorted(starts, text_offsets)])

    def _looked_up(self, segments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, segments))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            misses,
            self.encode_segments([segments[i].decode() for i in misses]),
            strict=True,
        ):
            encoded[index] = ids
            if (
                len(self._known) < self.capacity
                and len(segments[index]) <= _MAX_CACHED_SEGMENT_BYTES
            ):
                self._known[segments[index]] = ids
        return encoded
