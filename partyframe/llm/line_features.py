"""Per-line statistics for a batch of texts, used by the quality rules and for line labelling."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from partyframe.llm.tasks import bytes_and_offsets, split_words

# Characters are classified by their leading UTF-8 byte; continuation bytes are not counted.
# Outside ASCII, the symbol and emoji blocks count as marks and everything else as letters.
_CHAR_CLASSES = {
    "nothing": b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0)),
    "small": string.ascii_lowercase.encode()
    + bytes([*range(0xC3, 0xE2), *range(0xE3, 0xF0)]),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
    "stop": b".?",
    "comma": b",;:'\"()-",
}
_PUNCTUATION_CLASS = len(_CHAR_CLASSES)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_CHAR_CLASSES.values())
                if byte in members
            ),
            _PUNCTUATION_CLASS,
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class LineStats:
    """Counts for each line with at least one word, in input order. `text` is the index of the line's parent text."""

    text: np.ndarray
    n_words: np.ndarray
    n_repeat_words: np.ndarray
    n_echo_words: np.ndarray
    n_separators: np.ndarray
    is_duplicate: np.ndarray
    characters: dict[str, np.ndarray]

    @property
    def word_chars(self) -> np.ndarray:
        return sum(self.characters.values())

    def features(self) -> dict[str, np.ndarray]:
        """Return features that distinguish prose from menus, noise and all-caps or exclamatory text.

        Square roots amplify the small ratios of rare character classes. All features are scaled by
        line length, so a long line is labelled mainly by its own features and a short one by its
        neighbours.
        """
        char_ratios = {
            char_class: counts / (self.word_chars + 8)
            for char_class, counts in self.characters.items()
        }
        length_weight = np.sqrt(np.minimum(self.n_words, 100) / 10)
        raw_features = {
            "bias": np.ones(len(self.text)),
            "length": np.log1p(np.minimum(self.n_words, 100)) / np.log1p(100),
            "has_stop": self.characters["stop"] > 0,
            "capitals": char_ratios["capital"],
            "digits": char_ratios["digit"],
            "marks": char_ratios["mark"],
            "symbols": np.sqrt(char_ratios["symbol"]),
            "exclamations": np.sqrt(char_ratios["exclamation"]),
            "repeats": self.n_repeat_words / (self.n_words + 2),
            "echoes": self.n_echo_words / (self.n_words + 2),
            "separators": self.n_separators / (self.n_words + 2),
            "is_duplicate": self.is_duplicate,
        }
        return {name: length_weight * values for name, values in raw_features.items()}


def compute_line_stats(texts: pa.Array) -> LineStats:
    """Compute per-line statistics, splitting lines on LF and words on ASCII whitespace.

    `n_repeat_words` counts words in a trigram that occurs more than once in the same text; trigrams
    may span lines. `n_echo_words` counts words equal to the previous word, and `n_separators` counts
    punctuation-only words. `is_duplicate` flags lines equal to an earlier line in the same text.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_to_text = pc.list_parent_indices(line_lists).to_numpy()
    words, word_to_line = split_words(lines)
    word_ids = words.indices.to_numpy()
    word_to_text = line_to_text[word_to_line]

    is_separator = pc.match_substring_regex(words.dictionary, "^[[:punct:]]+$")
    is_consecutive_repeat = np.zeros(len(word_ids), bool)
    is_consecutive_repeat[1:] = (word_ids[1:] == word_ids[:-1]) & (
        word_to_line[1:] == word_to_line[:-1]
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            line_to_text << 32 | lines.dictionary_encode().indices.to_numpy(), True
        )[1]
    ] = False

    data, offsets = bytes_and_offsets(lines)
    bin_indices = np.repeat(
        np.arange(len(lines)) * (_PUNCTUATION_CLASS + 1), np.diff(offsets)
    ) + _BYTE_TO_CLASS.take(data)
    class_counts = np.bincount(
        bin_indices, minlength=len(lines) * (_PUNCTUATION_CLASS + 1)
    ).reshape(len(lines), -1)

    n_words = np.bincount(word_to_line, minlength=len(lines))
    has_words = n_words > 0

    def count_words_per_line(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[word_mask], minlength=len(lines))[has_words]

    return LineStats(
        line_to_text[has_words],
        n_words[has_words],
        count_words_per_line(_in_repeated_window(word_ids, word_to_text)),
        count_words_per_line(is_consecutive_repeat),
        count_words_per_line(is_separator.to_numpy(zero_copy_only=False)[word_ids]),
        is_duplicate[has_words],
        {
            name: class_counts[has_words, class_id]
            for class_id, name in enumerate([*_CHAR_CLASSES, "mark"])
            if name != "nothing"
        },
    )


def _in_repeated_window(word_ids: np.ndarray, word_to_text: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(word_to_text[:-2] == word_to_text[2:])
    keys = np.column_stack(
        [
            word_to_text[starts].astype(np.int32),
            word_ids[starts],
            word_ids[starts + 1],
            word_ids[starts + 2],
        ]
    )
    trigrams = pa.Array.from_buffers(
        pa.binary(16), len(starts), [None, pa.py_buffer(keys.ravel())]
    )
    trigram_ids = trigrams.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[
        np.concatenate([repeated_starts, repeated_starts + 1, repeated_starts + 2])
    ] = True
    return in_repeated_trigram
