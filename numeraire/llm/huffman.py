"""Canonical, length-limited Huffman codes for token ids, with vectorized encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from numeraire.llm.ragged import lengths_to_offsets

# The decoding table has 2 ** length entries.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0.

    When counts are tied, smaller ids get the longer codes. If only one id is used, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code. Codes are ordered by length and then id, so only the lengths need to be stored."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        unused_bits = self._bits - lengths[self._ids].astype(np.int64)
        self._table_shares = 1 << unused_bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._ids] = (
            lengths_to_offsets(self._table_shares)[:-1] >> unused_bits
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the lookahead bits to ``id * 32 + length`` for the code they start with."""
        return np.repeat(
            self._ids * 32 + self.lengths[self._ids], self._table_shares
        ).astype(np.int32)

    def decode_blocks(
        self, data: bytes, bit_offsets: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode a row of ``count`` ids per offset, vectorized across blocks. Ids past the end are undefined."""
        words = np.frombuffer(data + bytes(8 + -len(data) % 4), ">u4").astype(np.int64)
        windows = words[:-1] << 32 | words[1:]
        positions = bit_offsets.astype(np.int64)
        entries = np.empty((count, len(bit_offsets)), np.int32)
        for entry in entries:
            lookahead = windows.take(positions >> 5, mode="clip") >> (
                64 - self._bits - (positions & 31)
            )
            entry[:] = self._table.take(lookahead & (2**self._bits - 1), mode="clip")
            positions += entry & 31
        return np.right_shift(entries.T, 5, order="C")


class BitWriter:
    """Encodes a stream of ids, most significant bit first, and records the bit offset of each block."""

    def __init__(self, code: CanonicalCode, ids_per_block: int):
        self._code, self._block_ids = code, ids_per_block
        self._ids = self._bits = self._unfinished = 0
        self._checkpoints: list[np.ndarray] = []

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` and return the completed 32-bit words, buffering any remaining bits."""
        lengths = self._code.lengths.take(ids)
        if not lengths.all():
            raise ValueError("Some ids have no code.")
        pending_bits = self._bits % 32
        bit_offsets = lengths_to_offsets(lengths) + pending_bits
        starts = bit_offsets[:-1]
        end = int(bit_offsets[-1])
        self._checkpoints.append(
            starts[-self._ids % self._block_ids :: self._block_ids]
            + (self._bits - pending_bits)
        )

        # Shift each code into the 64-bit window at its starting word. Codes never overlap, so addition acts as OR.
        shifted_codes = self._code.codes.take(ids) << (
            64 - lengths - (starts & 31)
        ).view(np.uint64)
        windows = np.zeros(end // 32 + 1, np.uint64)
        np.add.at(windows, starts >> 5, shifted_codes)
        words = windows >> 32
        words[1:] |= windows[:-1] & 0xFFFFFFFF
        words[0] |= self._unfinished
        self._ids, self._bits, self._unfinished = (
            self._ids + len(ids),
            self._bits + end - pending_bits,
            int(words[-1]),
        )
        return words[:-1].astype(">u4").tobytes()

    def finish(self) -> tuple[bytes, np.ndarray]:
        """Return the final word and the bit offsets of all blocks, including the end-of-stream offset."""
        return self._unfinished.to_bytes(4, "big"), np.concatenate(
            [*self._checkpoints, [self._bits]]
        )
