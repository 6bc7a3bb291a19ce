"""Join a fact table with skewed keys to a lookup table that is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df`` so that adaptive query execution (AQE) can split hot keys across tasks.

    AQE only applies its skew join optimisation when both sides come directly from a shuffle. A ``lookup_df``
    just grouped by ``join_keys`` would keep its partitioning and silently disable it. Adding the key hash to
    the join keys forces a separate shuffle and gives the sort a cheap leading column. Spark still broadcasts
    ``lookup_df`` automatically if it turns out to be small enough.
    """
    key_hash = F.xxhash64(*join_keys)
    joined = fact_df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *join_keys], how
    )
    return joined.drop(_KEY_HASH)
