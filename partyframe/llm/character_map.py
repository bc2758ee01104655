"""The character map of a SentencePiece normaliser, such as NFKC, as a deterministic transducer over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_START = 0

# Bit layout of a unit in the map's public format, a double-array trie.
_LABEL_BITS, _OUTPUT_BITS = 0x800000FF, 0x7FFFFFFF
_IS_FINAL = 1 << 8
_IS_FAR = 1 << 9
_OFFSET_SHIFT = 10
_BLOCK_BYTES = 1024


class CharacterMap:
    """Normalises text left to right using the longest matching rule. Unmatched bytes pass through unchanged."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        if not 0 < trie_size < len(charsmap) - 4 or trie_size % _BLOCK_BYTES:
            raise ValueError("the character map of the SentencePiece model is damaged")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).tolist()
        self._outputs = charsmap[4 + trie_size :]

        # Few byte pairs can start a rule, so precompute them and skip the trie lookup everywhere else.
        self._may_start = np.zeros((256, 256), bool)
        for first in range(256):
            if (state := self._step(_START, first)) is not None:
                is_final = bool(self._units[state] & _IS_FINAL)
                self._may_start[first] = [
                    is_final or self._step(state, second) is not None
                    for second in range(256)
                ]

    def rewrite(self, texts: pa.Array) -> pa.Array:
        rewritten = [
            self._rewritten(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(rewritten, pa.large_binary()).cast(texts.type)

    def _rewritten(self, text: bytes) -> bytes:
        data = np.frombuffer(text + b"\0", np.uint8)
        parts = []
        cursor = 0
        for start in np.flatnonzero(self._may_start[data[:-1], data[1:]]).tolist():
            if start >= cursor and (match := self._longest_match(text, start)):
                end, state = match
                parts += [text[cursor:start], self._output(state)]
                cursor = end
        return b"".join([*parts, text[cursor:]])

    def _longest_match(self, text: bytes, start: int) -> tuple[int, int] | None:
        """Return the end offset and final state of the longest match at `start`, or None if no rule matches."""
        state, end, match = _START, start, None
        while end < len(text) and (state := self._step(state, text[end])) is not None:
            end += 1
            if self._units[state] & _IS_FINAL:
                match = end, state
        return match

    def _step(self, state: int, byte: int) -> int | None:
        next_state = self._base(state) ^ byte
        return next_state if self._units[next_state] & _LABEL_BITS == byte else None

    def _output(self, state: int) -> bytes:
        start = self._units[self._base(state)] & _OUTPUT_BITS
        return self._outputs[start : self._outputs.index(0, start)]

    def _base(self, state: int) -> int:
        unit = self._units[state]
        return state ^ (unit >> _OFFSET_SHIFT << (8 if unit & _IS_FAR else 0))
