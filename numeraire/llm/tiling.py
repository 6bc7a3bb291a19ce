"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of word hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from numeraire.llm.words import GOLDEN_RATIO

_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous match between an item and a text. Positions are zero-based word offsets."""

    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_length: int, text_starts: np.ndarray
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common runs of unmarked words, down to ``min_length``.

    Tiles never overlap. Ties in length are broken by item position, then by text position.
    ``text_starts`` must be ascending and include every text position where a ``min_length``-word match starts.
    """
    item_seq = _MarkedSequence(item, np.arange(len(item)))
    text_seq = _MarkedSequence(text, text_starts)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item_seq.free_windows(length)[1], text_seq.free_windows(length)[1]
        ).any()

    tiles = []
    lengths = range(min_length, min(len(item), len(text)) + 1)
    while num_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_matches(item_seq, text_seq, lengths[num_matching_lengths - 1])
        lengths = lengths[: num_matching_lengths - 1]
    return tiles


class _MarkedSequence:
    """A word sequence with prefix sums for Karp-Rabin window hashes and the unmarked run length at each start."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._starts = starts
        self._room = len(words) - starts
        self._sums = np.append(
            np.uint64(0), np.cumsum(words * np.full(len(words), GOLDEN_RATIO).cumprod())
        )
        self._unshift = np.full(len(words), _INVERSE_BASE).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of windows with no marked words."""
        starts = self._starts[self._room >= length]
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        # Checking the endpoints is enough: existing tiles are at least this long, so none fits between them.
        return not (self.marked[start] or self.marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self.marked[start : start + length] = True
        np.minimum(
            self._room,
            start - self._starts,
            out=self._room,
            where=self._starts < start + length,
        )


def _mark_matches(
    item: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[Tile]:
    starts_by_hash, tiles = defaultdict(list), []
    for start, window_hash in zip(
        *(values.tolist() for values in text.free_windows(length))
    ):
        starts_by_hash[window_hash].append(start)
    for start, window_hash in zip(
        *(values.tolist() for values in item.free_windows(length))
    ):
        words = item.words[start : start + length]
        for text_start in (
            starts_by_hash[window_hash] if item.is_free(start, length) else ()
        ):
            if text.is_free(text_start, length) and np.array_equal(
                words, text.words[text_start : text_start + length]
            ):
                item.mark(start, length)
                text.mark(text_start, length)
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
