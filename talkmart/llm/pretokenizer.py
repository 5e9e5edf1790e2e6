r"""Regex-free pre-tokenization for byte-level BPE.

Text is split into pieces equivalent to the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that encodes the limited lookahead the pattern needs.
Each class maps to a transition function of a small finite automaton. Function composition is
associative, so a single prefix scan yields the state before every code point. That state and the
class determine whether a new piece starts there.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talkmart.llm.arrays import prefix_scan
from talkmart.llm.text_blocks import byte_slices, code_point_starts

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    SYMBOL = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LAST_SPACE = 4  # U+0020 followed by non-whitespace
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_CONTRACTION = 6  # apostrophe of a one-letter contraction
    LONG_CONTRACTION = 7  # apostrophe of a two-letter contraction


class _State(IntEnum):
    BETWEEN_PIECES = 0
    AFTER_SPACE = 1
    IN_SYMBOLS = 2
    IN_LETTERS = 3
    IN_NUMBERS = 4
    IN_BLANKS = 5
    ONE_LETTER_LEFT = 6
    TWO_LETTERS_LEFT = 7


# The state after the first code point of a piece.
_START_STATE_BY_CLASS = {
    _CharClass.SYMBOL: _State.IN_SYMBOLS,
    _CharClass.LETTER: _State.IN_LETTERS,
    _CharClass.NUMBER: _State.IN_NUMBERS,
    _CharClass.BLANK: _State.IN_BLANKS,
    _CharClass.LAST_SPACE: _State.AFTER_SPACE,
    _CharClass.LAST_BLANK: _State.BETWEEN_PIECES,
    _CharClass.SHORT_CONTRACTION: _State.ONE_LETTER_LEFT,
    _CharClass.LONG_CONTRACTION: _State.TWO_LETTERS_LEFT,
}


def find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of pieces in concatenated UTF-8 texts. No piece spans two texts."""
    if not len(data):
        return np.zeros(1, np.int64)
    byte_offsets = code_point_starts(data)
    is_boundary = np.zeros(len(byte_offsets) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    classes = _classify(code_points, is_boundary)

    class_transitions, compositions, end_states, starts_piece = _build_automaton()
    is_text_start = is_boundary[:-1]
    transitions = class_transitions[0].take(classes)
    transitions[is_text_start] = class_transitions[1].take(classes[is_text_start])
    prefixes = prefix_scan(
        transitions,
        lambda first, second: compositions.take(first * len(compositions) + second),
    )
    states = np.roll(end_states.take(prefixes), 1)
    states[is_text_start] = _State.BETWEEN_PIECES
    return np.append(
        byte_offsets[starts_piece.take(states * len(_CharClass) + classes)], len(data)
    )


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if state is _State.TWO_LETTERS_LEFT:
        return _State.ONE_LETTER_LEFT, False
    if state is _State.ONE_LETTER_LEFT:
        return _State.BETWEEN_PIECES, False
    is_apostrophe = char_class in (
        _CharClass.SHORT_CONTRACTION,
        _CharClass.LONG_CONTRACTION,
    )
    if is_apostrophe and state in (_State.IN_SYMBOLS, _State.AFTER_SPACE):
        return _State.IN_SYMBOLS, False
    if char_class in (_CharClass.SYMBOL, _CharClass.LETTER, _CharClass.NUMBER):
        return _START_STATE_BY_CLASS[char_class], state not in (
            _START_STATE_BY_CLASS[char_class],
            _State.AFTER_SPACE,
        )
    return _START_STATE_BY_CLASS[char_class], not (
        char_class is _CharClass.BLANK and state is _State.IN_BLANKS
    )


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all compositions of the transition functions, so composing is a table lookup.

    Returns four tables: each class's function id mid-text and at the start of a text, the
    composition table, each function's end state, and piece-start flags indexed by state and class.
    """
    mid_text = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    at_start = [
        (function[_State.BETWEEN_PIECES],) * len(_State) for function in mid_text
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    seen = {*mid_text, *at_start}
    while (
        new := {compose(first, second) for first in seen for second in mid_text} - seen
    ):
        seen |= new
    ids = {function: index for index, function in enumerate(sorted(seen))}
    return (
        np.array(
            [[ids[function] for function in row] for row in (mid_text, at_start)],
            np.int32,
        ),
        np.array(
            [[ids[compose(first, second)] for second in ids] for first in ids], np.int32
        ),
        np.array([function[_State.BETWEEN_PIECES] for function in ids], np.uint8),
        np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CharClass]
                for state in _State
            ]
        ),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map code points to base classes using Arrow, whose Unicode tables are newer than Python's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    offsets = np.append(code_point_starts(data), len(data))
    characters = byte_slices(data, offsets).view(pa.large_string())
    classes = np.full(sys.maxunicode + 1, _CharClass.SYMBOL, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _CharClass.LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _CharClass.NUMBER
    classes[list(_WHITESPACE_CODE_POINTS)] = _CharClass.BLANK
    return classes


def _classify(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Classify code points with lookahead. ``is_boundary`` marks text starts and end of input."""
    classes = _build_char_class_table().take(code_points)
    is_whitespace = classes == _CharClass.BLANK
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), _CharClass.LAST_SPACE, _CharClass.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else _CharClass.LONG_CONTRACTION
        )
    return classes
