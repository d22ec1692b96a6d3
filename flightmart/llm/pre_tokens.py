r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regex.

Produces the same boundaries as the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the pattern's limited lookahead.
Each class defines a transition function of a small finite automaton. Function composition is
associative, so a parallel prefix scan computes all the states at once (Hillis and Steele, 1986).
"""

import sys
import unicodedata

import numpy as np

# Character classes. LEAD is a space and LAST is other whitespace, each followed by non-whitespace.
# QUOTE_1 and QUOTE_2 are apostrophes that start a one- or two-letter contraction suffix.
LETTER, NUMBER, OTHER, WHITE, LEAD, LAST, QUOTE_1, QUOTE_2 = _CLASSES = range(8)
# Each state is named after the class that transitions into it. After LAST or a complete
# contraction, the next character always starts a pre-token.
_STATES, _CLOSED = _CLASSES, LAST

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Whitespace characters outside the Unicode separator categories.
_CONTROL_SPACES = "\t\n\v\f\r\x85"
# Letters and numbers added in Unicode 15.1 and 16.0, missing from older Python versions.
_RECENT_UNICODE_RANGES = {
    LETTER: "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 "
    "11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D "
    "16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D",
    NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


class PreTokenizer:
    """Pre-tokenizer backed by lookup tables of character classes and composed transitions."""

    def __init__(self) -> None:
        self._classes = _code_point_classes()
        # Each class has a start-of-text variant that ignores the previous state.
        table = [
            [_transition(state, char_class) for state in _STATES]
            for char_class in _CLASSES
        ]
        table += [
            [_transition(_CLOSED, char_class) for _ in _STATES]
            for char_class in _CLASSES
        ]
        transitions = [tuple(state for state, _ in row) for row in table]
        functions = _transition_closure(transitions)
        self._cuts = np.array(
            [[is_boundary for _, is_boundary in row] for row in table]
        ).ravel()
        self._function_of = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )
        self._state_of = np.array([function[0] for function in functions], np.uint8)
        self._constants = sum(len(set(function)) == 1 for function in functions)
        self._composed = np.zeros(256 * 256, np.uint8)
        for i, first in enumerate(functions):
            for j, second in enumerate(functions):
                self._composed[i << 8 | j] = functions.index(_compose(first, second))

    def boundaries(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each pre-token's byte offset in concatenated UTF-8 texts, plus the end offset."""
        if not len(data):
            return np.zeros(1, np.int64)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
        classes = (
            self._classify(code_points, is_text_start)
            | is_text_start[:-2].view(np.uint8) << 3
        )
        prev_states = np.roll(self._scan(classes), 1)
        return np.append(
            byte_offsets[self._cuts[classes << 3 | prev_states]], len(data)
        )

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        classes = self._classes[code_points]
        is_whitespace = classes == WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
        )
        classes[run_ends] = np.where(code_points[run_ends] == ord(" "), LEAD, LAST)
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes

    def _scan(self, classes: np.ndarray) -> np.ndarray:
        """Compute the state after each character, stopping once all compositions are constant."""
        functions, stride = self._function_of[classes], 1
        while functions.max() >= self._constants:
            pairs = functions[:-stride].astype(np.uint16) << 8 | functions[stride:]
            functions[stride:] = self._composed[pairs]
            stride *= 2
        return self._state_of[functions]


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a character of this class starts a pre-token."""
    if char_class == LETTER and state in (QUOTE_1, QUOTE_2):
        return (QUOTE_1 if state == QUOTE_2 else _CLOSED), False
    if char_class in (QUOTE_1, QUOTE_2) and state in (OTHER, LEAD):
        return OTHER, False
    if char_class in (LETTER, NUMBER, OTHER, WHITE):
        return char_class, state not in (char_class, LEAD)
    return char_class, True


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _transition_closure(transitions: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of the transitions under composition, with constant functions first."""
    closure = set(transitions)
    while (
        new := {_compose(first, second) for first in closure for second in transitions}
        - closure
    ):
        closure |= new
    return sorted(closure, key=lambda function: (len(set(function)), function))


def _code_point_classes() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    major_categories = np.fromiter(categories, "S1")
    classes = np.full(len(major_categories), OTHER, np.uint8)
    for category, char_class in ((b"L", LETTER), (b"N", NUMBER), (b"Z", WHITE)):
        classes[major_categories == category] = char_class
    classes[[ord(space) for space in _CONTROL_SPACES]] = WHITE
    for char_class, ranges in _RECENT_UNICODE_RANGES.items():
        for bounds in (hex_range.split("-") for hex_range in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return classes
