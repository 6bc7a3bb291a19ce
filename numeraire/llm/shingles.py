"""Word shingle sets and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from numeraire.llm import hyperminhash
from numeraire.llm.ragged import Ragged
from numeraire.llm.words import split_on_whitespace, window_hashes


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is one shingle."""
    word_hashes = split_on_whitespace(pc.ascii_lower(texts)).hashes()
    is_shingle_start = word_hashes.remaining() >= width
    is_shingle_start[word_hashes.offsets[:-1][word_hashes.lengths() > 0]] = True
    shingles = word_hashes.with_values(window_hashes(word_hashes, width)).where(
        is_shingle_start
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(
        (shingles.values != np.roll(shingles.values, -1)) | (shingles.remaining() == 1)
    )


def unpack_registers(sketches: pa.Array) -> np.ndarray:
    return Ragged.from_binary(sketches, np.uint16).values.reshape(
        -1, hyperminhash.BUCKETS
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """A Jaccard threshold and the sketch parameters derived from it."""

    threshold: Fraction
    band_width: int
    lowest_estimate: float

    @classmethod
    def at_least(cls, threshold: float) -> SimilarityConfig:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        return cls(
            exact_threshold,
            hyperminhash.band_width(threshold),
            hyperminhash.lowest_estimate(threshold),
        )

    @property
    def bands(self) -> int:
        return hyperminhash.BUCKETS // self.band_width

    def holds(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (left_size + right_size - overlap) * self.threshold.numerator
        )

    def confirms(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Return whether each row-aligned pair of sets in ``left`` and ``right`` meets the Jaccard threshold."""
        overlap = [
            len(np.intersect1d(left[row], right[row], assume_unique=True))
            for row in range(len(left))
        ]
        return self.holds(np.array(overlap), left.lengths(), right.lengths())

    def spanning_links(
        self,
        sets: Ragged,
        registers: np.ndarray,
        components: np.ndarray,
        band: int,
        probes: int,
    ) -> Iterator[tuple[int, int]]:
        """Yield similar row pairs that form a spanning forest over ``components``.

        The first ``probes`` rows are compared with the remaining rows, or with each other if none remain. Pairs
        whose sketches also collide in an LSH band before ``band`` are skipped, since that band handles them.
        """
        components = components.copy()
        sizes = sets.lengths()
        shingle_ids, unique_hashes = pd.factorize(sets.values)
        encoded_sets = sets.with_values(shingle_ids)
        in_probe = np.zeros(len(unique_hashes), bool)
        prior_bands = (
            registers[:, : band * self.band_width]
            .reshape(len(sets), band, self.band_width)
            .transpose(2, 0, 1)
        )
        prior_bands = np.ascontiguousarray(prior_bands)
        for probe in range(probes):
            start = probes if probes < len(sets) else probe + 1
            rows = start + np.flatnonzero(components[start:] != components[probe])
            rows = rows[
                ~(prior_bands[:, rows] == prior_bands[:, [probe]])
                .all(axis=0)
                .any(axis=1)
            ]
            if not len(rows):
                continue
            estimates = hyperminhash.estimate_jaccard(
                registers[rows], registers[probe], sizes[rows], sizes[probe]
            )
            rows = rows[estimates >= self.lowest_estimate]
            candidates = encoded_sets.take(rows)
            in_probe[encoded_sets[probe]] = True
            overlap = np.add.reduceat(
                in_probe.take(candidates.values),
                candidates.offsets[:-1],
                dtype=np.int64,
            )
            in_probe[encoded_sets[probe]] = False
            rows = rows[self.holds(overlap, sizes[rows], sizes[probe])]
            matched_components, first_indices = np.unique(
                components[rows], return_index=True
            )
            yield from ((probe, row) for row in rows[first_indices])
            components[np.isin(components, matched_components)] = components[probe]
