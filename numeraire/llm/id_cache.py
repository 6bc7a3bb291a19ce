"""A cache from strings to token ids, backed by flat, fixed-size arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from numeraire.llm.ragged import Ragged

SLOTS_PER_ENTRY, IDS_PER_ENTRY = 4, 6


class IdCache:
    """Memoizes a function that returns a row of token ids per string. The cache is cleared when it is full.

    Each entry is keyed by the string's 128-bit hash and takes 64 bytes, a third of what it would in a dict.
    """

    def __init__(self, encode: Callable[[pa.Array], Ragged], capacity: int = 2**21):
        self._encode = encode
        self._slots = np.zeros(SLOTS_PER_ENTRY * capacity, np.int32)
        self._keys = np.zeros((capacity, 2), np.uint64)
        self._ids = Ragged(
            np.zeros(IDS_PER_ENTRY * capacity, np.int32),
            np.zeros(capacity + 1, np.int64),
        )
        self._used = 0

    def __call__(self, strings: pa.Array) -> Ragged:
        digests = map(
            xxhash.xxh3_128_digest,
            strings.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        slots = (keys[:, 0] % len(self._slots)).astype(np.intp)
        entries = self._slots.take(slots)
        is_hit = (entries < self._used) & (
            self._keys.take(entries, axis=0) == keys
        ).all(axis=1)

        cached_ids = self._ids.take(entries[is_hit])
        new_ids = self._encode(strings.filter(~is_hit))
        self._store(slots[~is_hit], keys[~is_hit], new_ids)
        return Ragged.interleave(is_hit, cached_ids, new_ids)

    def _store(self, slots: np.ndarray, keys: np.ndarray, ids: Ragged) -> None:
        start = self._used
        end = self._used + len(ids)
        offset = self._ids.offsets[self._used]
        if end > len(self._keys) or offset + len(ids.values) > len(self._ids.values):
            self._used = 0
            return
        self._slots[slots] = np.arange(start, end)
        self._keys[start:end] = keys
        self._ids.offsets[start : end + 1] = offset + ids.offsets
        self._ids.values[offset : offset + len(ids.values)] = ids.values
        self._used = end
