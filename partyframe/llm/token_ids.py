"""Turning texts into serialized token ids with the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from partyframe.llm.segments import SegmentEncoder
from partyframe.llm.tasks import to_binary_array

_MAX_CACHED_WORDS = 690_000

_BYTES = np.arange(256, dtype=np.uint8)
_IS_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = (_BYTES | 0x20 >= ord("a")) & (_BYTES | 0x20 <= ord("z"))
_ENDS_LETTERS = (_BYTES < 0x80) & ~_IS_LETTER

# In UTF-8, all white space beyond ASCII starts with one of these bytes.
_STARTS_VISIBLE = _IS_VISIBLE_ASCII | (
    (_BYTES >= 0xC0) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
)

# Latin, Greek and Cyrillic letters after an optional space.
_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+")

# The byte-level alphabet: printable bytes stand for themselves, and the others count on from 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


class TokenIdEncoder:
    """Gives the ids of a `tokenizer.json`, followed by `end_id`, as little-endian integers of `dtype`.

    No other special token is added, and the spelling of one in a text is ordinary text.
    """

    def __init__(self, model: bytes, end_id: int):
        # A task has one core. The library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self.dtype = (
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = np.array(end_id, self.dtype).tobytes()
        self._is_byte_level, self._merge = (
            _splits_at_words(model),
            self._tokenizer.model.tokenize,
        )
        cuts = _word_starts if self._is_byte_level else _no_split_points
        self._segments = SegmentEncoder(cuts, self._encode_segments, _MAX_CACHED_WORDS)

    def encode(self, texts: pa.Array) -> list[bytes]:
        return pc.binary_join_element_wise(
            self._segments.encode(texts), self._end, b""
        ).to_pylist()

    def _encode_segments(self, segments: Sequence[str]) -> list[bytes]:
        lists = list(map(self._ids, segments))
        ids = np.fromiter(chain.from_iterable(lists), self.dtype)
        return (
            to_binary_array(ids, np.cumsum([0, *map(len, lists)]))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _ids(self, segment: str) -> list[int]:
        if self._is_byte_level and _ONE_WORD.fullmatch(segment):
            # There is nothing to split, and the library's model alone is several times faster.
            return [
                token.id
                for token in self._merge(
                    segment.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        return self._tokenizer.encode_batch_fast([segment], add_special_tokens=False)[
            0
        ].ids


def _splits_at_words(model: bytes) -> bool:
    """Whether this is a plain byte-level tokenizer, which encodes each match of its standard pattern alone."""
    settings = json.loads(model)
    splitter = settings["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (
            splitter["add_prefix_space"]
            or settings["normalizer"]
            or settings["model"].get("dropout")
        )
        and all(token["special"] for token in settings["added_tokens"])
    )


def _no_split_points(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Places where the byte-level pattern always splits, and splits each side as it would alone."""
    cuts = _no_split_points(data)
    starts_visible = _STARTS_VISIBLE.take(data)
    cuts[:-1] = (data[:-1] == ord(" ")) & starts_visible[1:]
    cuts[1:] |= _IS_LETTER.take(data[:-1]) & _ENDS_LETTERS.take(data[1:])
    breaks = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    cuts[breaks + 1] |= _IS_VISIBLE_ASCII[data[breaks - 1]] & starts_visible[breaks + 1]
    return cuts
