"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.frames import literal_rows

SYLLABLES = "ba ke di lo mu na pe ri so tu va ze".split()

# Column names that operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "score label digest row word size group shard slot node kept component text_hash ids count part item_id a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(1, 400_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Ünï 語 🙂 it's 12\x00"),
    (5, LONG_TEXT),
    (6, generate_text(2, 40)),
    (6, generate_text(2, 40)),
    (7, generate_text(2, 40)),
    (None, generate_text(3, 40)),
    (None, None),
    (-8, "one"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_rows(spark, rows, "doc_id bigint, text string")


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
        | {"lang": F.lit(None).cast("string")}
    )


def to_string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(zip(*df.select(*columns).toArrow().to_pydict().values()))
