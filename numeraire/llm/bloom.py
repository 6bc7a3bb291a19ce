"""Blocked Bloom filters of bounded size, built and probed with DataFrame functions only.

A filter is broadcast and splits a table into candidate matches and definite non-matches, so that only the
candidates need a shuffle. It uses two bytes per key, up to ``max_bytes``. Larger filters are folded down to
that size. Folding causes no false negatives, but raises the false positive rate, in the worst case to 100%.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numeraire.locations import materialize

MAX_FILTER_BYTES = 128 * 2**20

# A key sets one bit in each sector of one 64-bit word, so a probe is a single lookup.
SECTORS, SECTOR_BITS = 3, 21
WORD_BYTES, KEYS_PER_WORD = 8, 4
# Words are broadcast in pages because the per-row overhead is several times the size of a word.
PAGE_BITS = 5
WORDS_PER_PAGE = 2**PAGE_BITS


class BloomFilter:
    """A Bloom filter built from rows of a ``word`` index (taken modulo ``size``) and its ``bits`` mask."""

    def __init__(self, words: DataFrame, size: int):
        word = F.col("word") % size
        slots = words.select(
            F.shiftright(word, PAGE_BITS).alias("page"),
            (word % WORDS_PER_PAGE).alias("slot"),
            "bits",
        )
        slot_exprs = ", ".join(
            f"bit_or(if(slot = {slot}, bits, 0))" for slot in range(WORDS_PER_PAGE)
        )
        self._pages = materialize(
            slots.groupBy("page").agg(F.expr(f"array({slot_exprs})").alias("words"))
        )
        self._size = size

    @classmethod
    def of_keys(
        cls, materialized_df: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter containing every value in the column, including null."""
        size, _ = _compute_size_and_folds(materialized_df.count(), max_bytes)
        key = F.col(column)
        return cls(
            materialized_df.select(
                _word_index(key, size).alias("word"), sum(_bits(key)).alias("bits")
            ),
            size,
        )

    @classmethod
    def of_repeats(
        cls, materialized_df: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from the bits set by at least two rows, so that it contains every duplicated value.

        Bits are counted in a distributed aggregation at the filter's unfolded size. Few are set twice,
        so the result can be folded many times before it saturates.
        """
        size, folds = _compute_size_and_folds(materialized_df.count(), max_bytes)
        key = F.col(column)
        sector_masks = [
            (2**SECTOR_BITS - 1) << sector * SECTOR_BITS for sector in range(SECTORS)
        ]
        repeated_bits = (
            materialized_df.select(
                _word_index(key, size * folds).alias("word"),
                F.explode(F.array(*_bits(key))).alias("bit"),
            )
            .groupBy("word", "bit")
            .count()
            .where(F.col("count") > 1)
            .groupBy("word")
            .agg(F.bit_or("bit").alias("bits"))
            .where(
                reduce(
                    and_, (F.col("bits").bitwiseAND(mask) != 0 for mask in sector_masks)
                )
            )
        )
        return cls(repeated_bits, size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``key`` into definite non-matches and candidate matches, without a shuffle.

        ``key`` must have the type of the filter's values. It is evaluated several times, so it should be cheap.
        """
        word = _word_index(key, self._size)
        bits = sum(_bits(key))
        pages = F.broadcast(self._pages)
        filter_bits = F.get(pages["words"], (word % WORDS_PER_PAGE).cast("int"))
        might_contain = (pages["page"] == F.shiftright(word, PAGE_BITS)) & (
            filter_bits.bitwiseAND(bits) == bits
        )
        return df.join(pages, might_contain, "left_anti"), df.join(
            pages, might_contain, "left_semi"
        )


def _compute_size_and_folds(num_keys: int, max_bytes: int) -> tuple[int, int]:
    """Return the filter size in words and the fold factor (unfolded words per stored word)."""
    unfolded_size = num_keys // KEYS_PER_WORD + 1
    size = min(unfolded_size, max(1, max_bytes // WORD_BYTES))
    return size, -(-unfolded_size // size)


def _word_index(key: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size))


def _bits(key: Column) -> list[Column]:
    def build_bit_mask(sector: int) -> Column:
        position = (
            F.pmod(F.xxhash64(key, F.lit(sector)), F.lit(SECTOR_BITS)).cast("int")
            + sector * SECTOR_BITS
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return [build_bit_mask(sector) for sector in range(SECTORS)]
