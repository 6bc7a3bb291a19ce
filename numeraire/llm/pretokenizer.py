r"""Vectorized pre-tokenizer that splits texts into pieces for byte-level BPE without a regex engine.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each character is assigned a class that encodes the pattern's limited lookahead, and each class defines a
state transition function. Function composition is associative, so the state before each character is
computed with a parallel prefix scan over whole arrays instead of a per-character loop.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from numeraire.llm.characters import (
    character_offsets,
    to_code_points,
    string_to_code_points,
    build_property_table,
)
from numeraire.llm.ragged import Ragged

# Contraction suffixes the pattern matches after an apostrophe, and the Unicode White_Space characters.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


class CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    WHITE = 3
    SPACE_BEFORE_TEXT = 4
    WHITE_BEFORE_TEXT = 5
    APOSTROPHE_AND_ONE = 6
    APOSTROPHE_AND_TWO = 7


class State(IntEnum):
    FRESH = 0
    LETTERS = 1
    NUMBERS = 2
    OTHERS = 3
    WHITES = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_RUN_STATES = {CharClass.LETTER: State.LETTERS, CharClass.NUMBER: State.NUMBERS}
_START_STATES = {
    CharClass.WHITE: State.WHITES,
    CharClass.SPACE_BEFORE_TEXT: State.AFTER_SPACE,
    CharClass.WHITE_BEFORE_TEXT: State.FRESH,
    CharClass.APOSTROPHE_AND_ONE: State.ONE_TO_GO,
    CharClass.APOSTROPHE_AND_TWO: State.TWO_TO_GO,
}


def split_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pieces of all texts as UTF-8 byte slices, and each text's offset into the piece array."""
    utf8_bytes = Ragged.from_binary(texts)
    code_points = to_code_points(texts)
    machine = _build_state_machine()
    char_classes = _classify(code_points)
    transitions = machine.step_of_kind.take(char_classes)
    transitions[code_points.offsets[1:][code_points.lengths() > 0] - 1] = State.FRESH
    # The last state is FRESH, so the roll also gives the first character its initial state.
    prev_states = np.roll(_prefix_scan(transitions, machine.compose), 1)
    is_boundary = np.append(
        machine.starts_piece.take(prev_states * len(CharClass) + char_classes), True
    )
    offsets = character_offsets(utf8_bytes.values)[is_boundary]
    return Ragged(utf8_bytes.values, offsets).to_binary(), np.searchsorted(
        offsets, utf8_bytes.offsets
    )


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (State.TWO_TO_GO, State.ONE_TO_GO):
        return State.ONE_TO_GO if state == State.TWO_TO_GO else State.FRESH, False
    if char_class in (
        CharClass.WHITE,
        CharClass.SPACE_BEFORE_TEXT,
        CharClass.WHITE_BEFORE_TEXT,
    ):
        return _START_STATES[char_class], (state, char_class) != (
            State.WHITES,
            CharClass.WHITE,
        )
    run_state = _RUN_STATES.get(char_class, State.OTHERS)
    return (
        (run_state, False)
        if state in (run_state, State.AFTER_SPACE)
        else (_START_STATES.get(char_class, run_state), True)
    )


class _StateMachine(NamedTuple):
    """Lookup tables for transition functions by id. An id ``i < len(State)`` maps every state to state ``i``."""

    step_of_kind: np.ndarray
    compose: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_state_machine() -> _StateMachine:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = [
        tuple(_transition(state, char_class)[0] for state in State)
        for char_class in CharClass
    ]
    functions = [(state,) * len(State) for state in State] + transitions
    for function in functions:
        functions += sorted(
            {compose(function, transition) for transition in transitions}.difference(
                functions
            )
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    return _StateMachine(
        np.array([function_ids[transition] for transition in transitions], np.uint16),
        np.array(
            [
                [function_ids[compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint16,
        ),
        np.array(
            [
                [_transition(state, char_class)[1] for char_class in CharClass]
                for state in State
            ]
        ),
    )


def _prefix_scan(transitions: np.ndarray, compose_table: np.ndarray) -> np.ndarray:
    """Compose each transition with its predecessors, doubling the stride until all are constant functions."""
    stride = 1
    while transitions.max(initial=0) >= len(State):
        shifted = np.concatenate(
            [np.full(stride, State.FRESH, transitions.dtype), transitions]
        )[: len(transitions)]
        transitions = compose_table.take(shifted * len(compose_table) + transitions)
        stride = 2 * stride
    return transitions


@cache
def _build_char_class_table() -> np.ndarray:
    is_letter = build_property_table(pc.utf8_is_alpha)
    char_classes = np.where(is_letter, CharClass.LETTER, CharClass.OTHER).astype(
        np.uint8
    )
    char_classes[build_property_table(pc.utf8_is_numeric)] = CharClass.NUMBER
    char_classes[string_to_code_points(WHITESPACE)] = CharClass.WHITE
    return char_classes


def _classify(code_points: Ragged) -> np.ndarray:
    values = code_points.values
    char_classes = _build_char_class_table().take(code_points.values)
    continues_text = np.append(char_classes != CharClass.WHITE.value, False)
    continues_text[code_points.offsets] = False
    whitespace_ends = np.flatnonzero(
        (char_classes == CharClass.WHITE.value) & continues_text[1:]
    )
    char_classes[whitespace_ends] = np.where(
        values[whitespace_ends] == ord(" "),
        CharClass.SPACE_BEFORE_TEXT,
        CharClass.WHITE_BEFORE_TEXT,
    )

    apostrophes = np.flatnonzero(values == ord("'"))
    text_ends = code_points.offsets[
        np.searchsorted(code_points.offsets, apostrophes, "right")
    ]
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[values[matches + offset] == ord(letter)]
        char_classes[matches] = (
            CharClass.APOSTROPHE_AND_ONE
            if len(suffix) == 1
            else CharClass.APOSTROPHE_AND_TWO
        )
    return char_classes
