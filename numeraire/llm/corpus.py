"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numeraire.llm.bloom import BloomFilter
from numeraire.locations import materialize

# Assumes rows of two or three numeric columns; about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def sha256_bytes(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def join_with_prefilter(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or semi-join ``df`` to a narrow, materialized lookup table, avoiding a shuffle of unmatched rows.

    A small lookup table is broadcast. For a larger one, a broadcast Bloom filter selects the candidates to shuffle.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_key, how)
    _, candidates = BloomFilter.of_keys(lookup_df, join_key).split(df, df[join_key])
    return candidates.join(lookup_df, join_key, how)


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` on ``doc_id`` and ``text_hash``, the xxhash64 of the text.

    The hash distinguishes rows with duplicate or null ids. If there are too many keys to broadcast, a Bloom
    filter on the excluded ids lets most other documents skip the shuffle.
    """
    keys = materialize(exclusions.select("doc_id", "text_hash"))
    doc_id = docs["doc_id"].cast("bigint")
    join_condition = doc_id.eqNullSafe(keys["doc_id"]) & (
        F.xxhash64(sanitize_text(docs["text"])) == keys["text_hash"]
    )
    if keys.count() <= max_broadcast_rows:
        return docs.join(F.broadcast(keys), join_condition, "left_anti")
    unmatched, candidates = BloomFilter.of_keys(keys, "doc_id").split(docs, doc_id)
    return unmatched.union(candidates.join(keys, join_condition, "left_anti"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning ``doc_id``, ``label`` and the full ``text``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. If an id has several labels
    or texts, the maximum is used. With ``balanced``, classes are sampled about equally, provided each has
    enough documents. Only ids are sorted, and only the sampled texts are shuffled.
    """
    texts = select_id_and_text(docs)
    labelled_ids = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled_ids = labelled_ids.join(texts.select("doc_id"), "doc_id", "left_semi")
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double")
    if balanced:
        labelled_ids = labelled_ids.join(
            materialize(labels.groupBy("label").count()), "label"
        )
        sort_key *= F.col("count")
    sampled_ids = (
        labelled_ids.orderBy(sort_key, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    return (
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
