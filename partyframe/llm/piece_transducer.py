"""A SentencePiece model compiled into a weighted transducer over the tropical semiring.

The input is composed with a cascade of three transducers:

1. The normaliser (unweighted), which applies the model's `CharacterMap` and then its whitespace rules.
2. The lexicon, a trie that consumes characters and emits a piece on each arc back to its root. An
   out-of-vocabulary character takes a fallback arc, which emits its UTF-8 bytes or, if the model
   has no byte fallback, the unknown ID.
3. The grammar, whose state is the previous piece and which assigns a weight to the next one.

In a unigram model, a piece's weight is its negative log probability. In a byte-pair encoding (BPE)
model, scores are merge ranks and cannot be meaningfully summed. However, a sequence is the BPE
encoding of its text if and only if every adjacent pair is the encoding of its own text (Berglund,
Martens and van der Merwe, Constructing a BPE tokenization DFA, 2024). Such pairs therefore get
weight 0 and all others infinity. For both model types, the shortest path matches SentencePiece's
own encoding.
"""

from __future__ import annotations

import struct
from functools import partial
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from partyframe.llm.character_map import CharacterMap
from partyframe.llm.piece_model import SPACE_MARK, PieceType, read_piece_model
from partyframe.llm.segments import SegmentEncoder
from partyframe.llm.tasks import to_binary_array, bytes_and_offsets

# In a unigram model, an unknown character costs this much more than the least likely piece.
_FALLBACK_PENALTY = 10.0

# The grammar is expanded lazily, and at most this many of its arcs are cached.
# The same limit applies to the shortest-path cache.
_MAX_CACHE_ENTRIES = 340_000

# The key under which a trie state stores its output arc back to the root.
_OUTPUT = ""


class _Arc(NamedTuple):
    """The lexicon's output arc for a piece. `heads` and `tails` hold the first and last symbol
    at each merge step that builds the piece, paired with the rank of the piece's next merge.
    """

    label: int
    ids: bytes
    weight: float
    heads: tuple[tuple[str, float], ...]
    tails: tuple[tuple[str, float], ...]


class PieceTransducer:
    """Encodes and decodes batches of texts using a serialised SentencePiece model."""

    def __init__(self, model_file: bytes):
        model = self._model = read_piece_model(model_file)
        normal_pieces = {
            index: piece
            for index, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        piece_texts = {
            index: piece.text.replace(SPACE_MARK, " ")
            for index, piece in normal_pieces.items()
        }
        byte_pieces = {
            index: piece.text
            for index, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._costs = {
            piece_texts[index]: -piece.score for index, piece in normal_pieces.items()
        }
        self._byte_ids = {
            int(text[1:-1], 16): struct.pack("<i", index)
            for index, text in byte_pieces.items()
        }
        self._fallback_weight = (
            0.0 if model.is_byte_pair else max(self._costs.values()) + _FALLBACK_PENALTY
        )
        self._unknown_id = [piece.kind for piece in model.pieces].index(
            PieceType.UNKNOWN
        )
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._grammar: dict[int, float] = {}

        self._lexicon: dict = {}
        # If two bytes are never adjacent in any piece, no arc spans them and the text can be split there.
        self._separable = np.tile(np.arange(256) >> 6 != 2, (256, 1))
        for index, text in piece_texts.items():
            self._add_piece(index, text)
        self._segments = SegmentEncoder(
            self._cuts, partial(map, self._shortest_path), _MAX_CACHE_ENTRIES
        )

        surfaces = [
            model.unknown_surface if piece.kind == PieceType.UNKNOWN else b""
            for piece in model.pieces
        ]
        for index, text in piece_texts.items():
            surfaces[index] = text.encode()
        for index, text in byte_pieces.items():
            surfaces[index] = bytes([int(text[1:-1], 16)])
        # Pieces at the start of a text are decoded without the prefix space added by the normaliser.
        strips_leading_space = model.adds_prefix or model.squeezes_spaces
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if strips_leading_space and index in piece_texts
                else surface
            )
            for index, surface in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._ends_opening = np.array(
            [
                bool(surface)
                for surface in (leading_surfaces if model.squeezes_spaces else surfaces)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = bytes_and_offsets(
            self._segments.encode(self._normalised(texts))
        )
        ids, starts = data.view("<i4"), offsets // 4
        if not self._model.has_byte_fallback:
            ids, starts = _collapse_repeated_id(self._unknown_id, ids, starts)
        return pa.ListArray.from_arrays(starts, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of IDs to bytes. Arbitrary byte-fallback IDs may produce invalid UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        n_pieces = len(self._model.pieces)
        starts = np.append(0, np.cumsum(lengths))
        if ((ids < 0) | (ids >= n_pieces)).any():
            raise ValueError(f"piece ids must lie between 0 and {n_pieces - 1}")
        n_emitted = np.append(0, np.cumsum(self._ends_opening[ids]))
        is_leading = n_emitted[:-1] == np.repeat(n_emitted[starts[:-1]], lengths)
        data, offsets = bytes_and_offsets(
            self._surfaces.take(ids + n_pieces * is_leading)
        )
        return to_binary_array(data, offsets[starts])

    def _normalised(self, texts: pa.Array) -> pa.Array:
        # A non-empty text still gets the prefix even if the character map deletes all its characters.
        was_empty = pc.equal(texts, "")
        if self._character_map:
            texts = self._character_map.rewrite(texts)
        if self._model.squeezes_spaces:
            texts = pc.ascii_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.adds_prefix:
            texts = pc.if_else(
                was_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.ascii_rtrim(texts, " ") if self._model.squeezes_spaces else texts

    def _add_piece(self, piece_id: int, text: str) -> None:
        weight, heads, tails = self._costs[text], [], []
        if self._model.is_byte_pair:
            symbols, rank = list(text), 0.0
            while rank < inf:
                ranks = [
                    self._costs.get(left + right, inf)
                    for left, right in pairwise(symbols)
                ]
                rank = min(ranks, default=inf)
                heads.append((symbols[0], rank))
                tails.append((symbols[-1], rank))
                if rank < inf:
                    merge_index = ranks.index(rank)
                    symbols[merge_index : merge_index + 2] = [
                        symbols[merge_index] + symbols[merge_index + 1]
                    ]
            weight = 0.0 if len(symbols) == 1 else inf
        state = self._lexicon
        for character in text:
            state = state.setdefault(character, {})
        state[_OUTPUT] = _Arc(
            piece_id, struct.pack("<i", piece_id), weight, tuple(heads), tuple(tails)
        )
        for pair in pairwise(text.encode()):
            self._separable[pair] = False

    def _fallback_arc(self, character: str) -> _Arc:
        ids = struct.pack("<i", self._unknown_id)
        merge_history = ((character, inf),)
        if self._model.has_byte_fallback:
            ids = b"".join(map(self._byte_ids.get, character.encode()))
        return _Arc(
            len(self._surfaces) + ord(character),
            ids,
            self._fallback_weight,
            merge_history,
            merge_history,
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separable.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def _shortest_path(self, text: str) -> bytes:
        """Return the IDs on the minimum-weight path through the composition with a normalised text.

        The composition is acyclic, so states are relaxed in text order. At most one grammar state
        is reachable at each position, so one entry per position is enough.
        """
        lexicon = self._lexicon
        grammar = self._grammar
        length = len(text)
        has_grammar = self._model.is_byte_pair
        distances = [0.0] + [inf] * length
        backpointers = [(0, None)] * (length + 1)
        for start, character in enumerate(text):
            distance = distances[start]
            prev_arc = backpointers[start][1]
            state, end = lexicon.get(character, {}), start + 1
            arc = state.get(_OUTPUT) or self._fallback_arc(character)
            while True:
                if arc and (total := distance + arc.weight) < distances[end]:
                    if has_grammar and prev_arc:
                        weight = grammar.get(prev_arc.label << 32 | arc.label)
                        total += (
                            self._expand_grammar(prev_arc, arc)
                            if weight is None
                            else weight
                        )
                    if total < distances[end]:
                        distances[end], backpointers[end] = total, (start, arc)
                if end == length or (state := state.get(text[end])) is None:
                    break
                arc, end = state.get(_OUTPUT), end + 1
        path, position = [], length
        while position:
            position, arc = backpointers[position]
            path.append(arc.ids)
        return b"".join(reversed(path))

    def _expand_grammar(self, left: _Arc, right: _Arc) -> float:
        """Return 0 if both pieces finish merging before any merge across their boundary applies, else infinity."""
        left_step = right_step = 0
        while True:
            (tail, left_rank), (head, right_rank) = (
                left.tails[left_step],
                right.heads[right_step],
            )
            boundary_rank = self._costs.get(tail + head, inf)
            # Break rank ties in favour of the leftmost merge.
            if (
                is_merged := boundary_rank < left_rank and boundary_rank <= right_rank
            ) or left_rank == right_rank == inf:
                break
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1
        weight = inf if is_merged else 0.0
        if len(self._grammar) < _MAX_CACHE_ENTRIES:
            self._grammar[left.label << 32 | right.label] = weight
        return weight


def _collapse_repeated_id(
    target_id: int, ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of `target_id` within each text, returning the new IDs and start offsets."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != target_id) | (ids[:-1] != target_id)
    keep_mask[starts] = True
    return ids[keep_mask[:-1]], np.cumsum(keep_mask)[starts] - 1
