r"""Regex-free pre-tokenization for byte-level BPE.

Texts are split into the pieces that this pattern would match:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class defines a transition function of a finite-state machine.
Function composition is associative, so a parallel prefix scan computes the state at every position in a batch.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. The last four require lookahead: a space or other whitespace character directly
# before non-whitespace, and an apostrophe before a one-letter or two-letter contraction suffix.
(
    _LETTER,
    _NUMBER,
    _MARK,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
    _SHORT_APOSTROPHE,
    _LONG_APOSTROPHE,
) = _CLASSES = range(8)
# States: inside a run of one of the first four classes, after a leading space, after a complete piece, and
# with one or two contraction letters remaining. A piece that begins with class `c` starts in state `c`.
_LETTERS, _NUMBERS, _MARKS, _BLANKS, _SPACED, _FINISHED, _ONE_MORE, _TWO_MORE = (
    _STATES
) = range(8)


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of `char_class`, and whether that code point starts a new piece."""
    if state in (_ONE_MORE, _TWO_MORE) and char_class == _LETTER:
        return state - 1, False
    if state in (_MARKS, _SPACED) and char_class in (
        _SHORT_APOSTROPHE,
        _LONG_APOSTROPHE,
    ):
        return _MARKS, False
    continues_piece = (state == char_class <= _BLANK) or (
        state == _SPACED and char_class <= _MARK
    )
    return char_class, not continues_piece


def _build_char_class_table() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(code_points.astype("<u4").view("<U1"))
    table = np.full(sys.maxunicode + 1, _MARK, np.uint8)
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _NUMBER
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        _LETTER
    )
    table[_WHITE_SPACE] = _BLANK
    return table


class Pretokenizer:
    """Splits texts using lookup tables of character classes and of transition functions closed under composition."""

    def __init__(self) -> None:
        self._classes = _build_char_class_table()
        # Transition `c` handles class `c` within a text, and transition `8 + c` handles it at the start of a text.
        transitions = [
            tuple(_next_state(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        transitions += [(char_class,) * len(_STATES) for char_class in _CLASSES]
        while True:
            composed = [
                tuple(second[state] for state in first)
                for first, second in product(transitions, repeat=2)
            ]
            if set(composed) <= set(transitions):
                break
            transitions += sorted(set(composed) - set(transitions))
        self._n_functions = len(transitions)
        self._composed = np.array([transitions.index(fn) for fn in composed], np.uint16)
        self._unsettled = np.array([len(set(fn)) > 1 for fn in transitions])
        self._opens = np.array(
            [
                _next_state(fn[0], char_class)[1]
                for fn in transitions
                for char_class in _CLASSES
            ]
        )

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return the class of each code point. `is_text_start` must be padded with two positions past the end."""
        char_classes = self._classes.take(code_points)
        is_whitespace = char_classes == _BLANK
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
        )
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_text_start[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            char_classes[positions] = (
                _SHORT_APOSTROPHE if len(suffix) == 1 else _LONG_APOSTROPHE
            )
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose transitions with a prefix scan. Constant ones are final, so few need more than one doubling step."""
        transitions[1:] = self._composed.take(
            transitions[:-1] * self._n_functions + transitions[1:]
        )
        transitions[2:] = self._composed.take(
            transitions[:-2] * self._n_functions + transitions[2:]
        )
        pending = np.flatnonzero(self._unsettled.take(transitions))
        stride = 4
        while len(pending):
            transitions[pending] = self._composed[
                transitions[pending - stride] * self._n_functions + transitions[pending]
            ]
            pending = pending[self._unsettled[transitions[pending]]]
            stride = 2 * stride
        return transitions

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in concatenated UTF-8 texts. Pieces never cross text boundaries."""
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
        char_classes = self._classify(code_points, is_text_start)
        is_piece_start = is_text_start[:-2]
        prefix_transitions = self._scan(
            char_classes + is_piece_start * np.uint16(len(_CLASSES))
        )
        is_piece_start[1:] |= self._opens.take(
            prefix_transitions[:-1] * len(_CLASSES) + char_classes[1:]
        )
        return np.append(byte_offsets[is_piece_start], len(data))
