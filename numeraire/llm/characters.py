"""Helpers for converting text to code point arrays and building Unicode property lookup tables."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from numeraire.llm.ragged import Ragged


def to_code_points(texts: pa.Array) -> Ragged:
    concatenated = str(Ragged.from_binary(texts).values.data, "utf-8")
    return Ragged.of_lengths(
        string_to_code_points(concatenated), pc.utf8_length(texts).to_numpy()
    )


def string_to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_property_table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by evaluating an Arrow string predicate on every code point."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(characters.encode(), np.uint8)
    return predicate(
        Ragged(data, character_offsets(data)).to_binary().view(pa.string())
    ).to_numpy(zero_copy_only=False)


def character_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return each character's starting byte offset, followed by the end offset of the last character."""
    return np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))
