"""Language-independent line features for the quality model."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from talkmart.llm.arrays import owners
from talkmart.llm.text_blocks import NON_WHITESPACE, Words, byte_slices

_PROSE_PUNCTUATION = ".,;:'\"()-"
_EMPHASIS_PUNCTUATION = "!?"

# Character classes, defined by the leading UTF-8 byte of each character.
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "emphasis_marks": _EMPHASIS_PUNCTUATION.encode(),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_CHAR_CLASSES["symbols"] = bytes(set(range(0x80)).difference(*_CHAR_CLASSES.values()))

# UTF-8 continuation bytes map to an extra class that is excluded from the counts.
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_CHAR_CLASSES.values())
                if byte in members
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ]
)

FEATURES = (
    *_CHAR_CLASSES,
    "length",
    "word_length",
    "short_words",
    "doubled_words",
    "distinct_words",
    "ends_a_sentence",
    "repeats_a_line",
)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines in a block of texts, with their features."""

    offsets: np.ndarray  # text boundaries in the per-line arrays
    numbers: (
        np.ndarray
    )  # zero-based line numbers within each text, counting blank lines
    lengths: np.ndarray  # in code points
    features: np.ndarray  # one row of FEATURES per line

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> Self:
        """Compute features for every non-blank line in the texts."""
        words = Words.of(texts, NON_WHITESPACE)
        byte_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        word_offsets = np.searchsorted(words.starts, byte_offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        first_lines = np.searchsorted(byte_offsets, words.text_offsets)
        offsets = np.searchsorted(non_blank, first_lines)
        doc_indices = owners(offsets)

        class_counts = _count_char_classes(words.data, byte_offsets)[non_blank]
        lengths = class_counts.sum(axis=1)
        line_codes = (
            byte_slices(words.data, byte_offsets).dictionary_encode().indices.to_numpy()
        )
        is_duplicate = np.ones(len(non_blank))
        is_duplicate[
            np.unique(doc_indices << 32 | line_codes[non_blank], return_index=True)[1]
        ] = 0
        # The square root spreads out small ratios, where prose and low-quality text differ most.
        feature_values = {
            **dict(zip(_CHAR_CLASSES, np.sqrt(class_counts.T / lengths), strict=True)),
            **_compute_word_features(
                words, np.append(word_offsets[non_blank], len(words))
            ),
            "length": np.log(lengths),
            "repeats_a_line": is_duplicate,
        }
        features = np.column_stack([feature_values[name] for name in FEATURES])
        return cls(offsets, non_blank - first_lines[doc_indices], lengths, features)


def _count_char_classes(data: np.ndarray, line_offsets: np.ndarray) -> np.ndarray:
    """Count each line's characters by class, excluding the trailing newline."""
    num_lines = len(line_offsets) - 1
    num_classes = len(_CHAR_CLASSES) + 1
    bins = np.repeat(np.arange(num_lines) * num_classes, np.diff(line_offsets))
    bins += _BYTE_TO_CHAR_CLASS.take(data)
    counts = np.bincount(bins, minlength=num_lines * num_classes).reshape(
        num_lines, num_classes
    )
    counts[:, _BYTE_TO_CHAR_CLASS[ord("\n")]] -= 1
    return counts[:, :-1]


def _compute_word_features(
    words: Words, line_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_offsets[:-1], dtype=float) / np.diff(
            line_offsets
        )

    word_lengths = words.ends - words.starts
    line_word_keys = (
        owners(line_offsets) << 32
        | words.spellings().dictionary_encode().indices.to_numpy()
    )
    last_bytes = words.data[words.ends[line_offsets[1:] - 1] - 1]
    return {
        "word_length": np.log(mean_per_line(word_lengths)),
        "short_words": mean_per_line(word_lengths <= 3),
        "doubled_words": mean_per_line(np.diff(line_word_keys, prepend=-1) == 0),
        "distinct_words": mean_per_line(
            np.diff(np.sort(line_word_keys), prepend=-1) != 0
        ),
        "ends_a_sentence": np.isin(last_bytes, list(b".!?\"'")),
    }
