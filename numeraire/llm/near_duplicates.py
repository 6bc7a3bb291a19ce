"""Near-duplicate clustering with HyperMinHash LSH, without materializing all pairs in a cluster.

1. Sketch each text and select one representative per distinct shingle set.
2. Assign representatives to the same LSH bucket when their compressed registers match across a whole band.
3. Compare each bucket member with the bucket's leader. This connects most clusters at linear cost.
4. If hot buckets with many components remain, apply two linear-cost skew mitigations. Prune texts that share
   too few shingles with all other components combined to match any of them, such as templated pages. Also
   compare texts within random blocks, which connects clusters that have no central text.
5. Split the rest of each bucket into blocks. Each task compares one pair of blocks and returns only the
   edges that merge components. The largest component is not compared with itself.

Each comparison filters on the collision-corrected Jaccard estimate, then verifies the match on the full sets.
Bucket size is not capped, and steps 3 and 4 are only optimizations: step 5 finds every edge they miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.llm import hyperminhash
from numeraire.llm.components import connected_components, relabel
from numeraire.llm.corpus import (
    select_id_and_text,
    join_with_prefilter,
    exclude_documents,
)
from numeraire.llm.ragged import Ragged
from numeraire.llm.shingles import (
    SimilarityConfig,
    unpack_registers,
    build_shingle_sets,
)
from numeraire.llm.tasks import Columns, map_batches, map_texts, slice_batches
from numeraire.locations import Location, materialize, get_shared_scratch_dir

# Target members per block (about 4 MB). Each member has weight 1, plus 1 per SHINGLES_PER_MEMBER shingles.
BLOCK_MEMBERS, SHINGLES_PER_MEMBER = 1000, 500
# A bucket is hot if it has more than this many blocks outside its largest component.
HOT_BUCKET_BLOCKS = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether the two ids match) for each row.

    Two texts are connected if the Jaccard similarity of their word shingles is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. Words are split on ASCII whitespace, and
    A-Z are lowercased. Texts with no words and rows with a null id never match and are always kept. Rows
    with the same id are treated as one document and assigned the same component.
    """
    return _with_components(docs, shingle_words, threshold, block_members).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per cluster found by :func:`find_near_duplicates`."""
    return exclude_documents(
        docs,
        _with_components(docs, shingle_words, threshold, BLOCK_MEMBERS).where(
            ~F.col("kept")
        ),
    )


def _with_components(
    docs: DataFrame, shingle_words: int, threshold: float, block_members: int
) -> DataFrame:
    similarity = SimilarityConfig.at_least(threshold)
    texts = select_id_and_text(docs)
    sketches = materialize(_build_sketches(texts, shingle_words))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_shingle_set = sketches.where(is_eligible).groupBy(
        "set_hash", "n_shingles", "registers"
    )
    representatives = materialize(by_shingle_set.agg(F.min("doc_id").alias("node")))

    with get_shared_scratch_dir(docs.sparkSession).temporary_child(
        "near-duplicates"
    ) as scratch:
        members = _assign_lsh_buckets(representatives, similarity, scratch)
        candidates = materialize(
            _load_candidate_shingles(texts, members, shingle_words, scratch), scratch
        )
        components = _find_components(
            members, candidates, similarity, block_members, scratch
        )

    df = sketches.withColumn("set_hash", F.when(is_eligible, F.col("set_hash")))
    df = relabel(
        df.join(representatives.select("set_hash", "node"), "set_hash", "left"),
        "node",
        components,
    )
    component = F.coalesce("node", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component).alias("kept")
    return df.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept, "text_hash"
    )


def _find_components(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_members: int,
    scratch: Location,
) -> DataFrame:
    def with_components(df: DataFrame, known_edges: DataFrame) -> DataFrame:
        labelled = relabel(
            df.withColumn("component", F.col("node")),
            "component",
            connected_components(known_edges),
        )
        return materialize(labelled, scratch)

    edges = _find_leader_edges(members, candidates, similarity, scratch)
    members = with_components(
        members.where(F.col("node") != F.col("leader")).drop("leader"), edges
    )
    block_plans = materialize(_plan_blocks(members, block_members), scratch)

    for step in ("set aside", "mix", "set aside"):
        hot_buckets = block_plans.where(F.col("minor_blocks") > HOT_BUCKET_BLOCKS)
        if hot_buckets.isEmpty():
            break
        hot_members = members.join(hot_buckets, "bucket")
        if step == "mix":
            edges = edges.union(
                materialize(
                    _find_edges_in_tiles(
                        _assign_random_blocks(hot_members), candidates, similarity
                    ),
                    scratch,
                )
            )
            members = with_components(members, edges)
        else:
            hot_members = hot_members.join(
                _find_cross_component_candidates(
                    hot_members, candidates, similarity, scratch
                ),
                "node",
                "left_semi",
            )
            other_members = members.join(hot_buckets, "bucket", "left_anti")
            members = materialize(
                other_members.union(hot_members.select(other_members.columns)), scratch
            )
        block_plans = materialize(_plan_blocks(members, block_members), scratch)

    tiles = _block_pairs(members.join(block_plans, "bucket"))
    return connected_components(
        edges.union(_find_edges_in_tiles(tiles, candidates, similarity))
    )


def _build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = build_shingle_sets(batch, shingle_words)
        return (
            sets.lengths(),
            [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
            _build_packed_sketches(sets),
        )

    df = texts.withColumn("text_hash", F.xxhash64("text"))
    return map_texts(
        df, sketch_batch, "n_shingles bigint, set_hash binary, registers binary"
    )


def _build_packed_sketches(sets: Ragged) -> pa.BinaryArray:
    return Ragged.of_lengths(
        hyperminhash.compute_sketches(sets).ravel(),
        np.full(len(sets), hyperminhash.BUCKETS),
    ).to_binary()


def _assign_lsh_buckets(
    representatives: DataFrame, similarity: SimilarityConfig, scratch: Location
) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_shingles`` and ``leader`` (the smallest node) for non-singleton buckets.

    The low byte of a bucket id is the band index; the remaining bytes are a hash of that band's registers.
    """
    band_bytes = similarity.band_width * hyperminhash.REGISTER_BYTES
    buckets = [
        F.shiftleft(
            F.xxhash64(F.substring("registers", band * band_bytes + 1, band_bytes)), 8
        )
        + band
        for band in range(similarity.bands)
    ]
    banded = representatives.select(
        F.explode(F.array(*buckets)).alias("bucket"), "node", "n_shingles"
    )
    leaders = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    candidate_buckets = materialize(
        leaders.where(F.col("members") > 1).drop("members"), scratch
    )
    return materialize(
        join_with_prefilter(banded, candidate_buckets, "bucket"), scratch
    )


def _load_candidate_shingles(
    texts: DataFrame, members: DataFrame, shingle_words: int, scratch: Location
) -> DataFrame:
    """Compute sketches and shingles for nodes that share a bucket. Only these texts are sent to Python again."""

    def shingle_batch(batch: pa.Array) -> Columns:
        sets = build_shingle_sets(batch, shingle_words)
        return sets.lengths(), _build_packed_sketches(sets), sets.to_binary()

    nodes = materialize(members.select("node").distinct(), scratch)
    candidate_texts = join_with_prefilter(
        texts.withColumnRenamed("doc_id", "node"), nodes, "node", "left_semi"
    ).distinct()
    return map_texts(
        candidate_texts, shingle_batch, "size bigint, registers binary, shingles binary"
    )


def _find_leader_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Location,
) -> DataFrame:
    def join_candidate_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("right", "left"):
            renamed = [F.col(name).alias(f"{side}_{name}") for name in columns]
            pairs = pairs.join(
                candidates.select(F.col("node").alias(side), *renamed), side
            )
        return pairs

    def filter_by_estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "left_registers"):
            registers = unpack_registers(batch["left_registers"]), unpack_registers(
                batch["right_registers"]
            )
            estimates = hyperminhash.estimate_jaccard(
                *registers, batch["left_size"], batch["right_size"]
            )
            yield batch.select(["left", "right"]).filter(
                estimates >= similarity.lowest_estimate
            ).columns

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "left_shingles"):
            sets = (
                Ragged.from_binary(batch[name], np.uint64)
                for name in ("left_shingles", "right_shingles")
            )
            yield batch.select(["left", "right"]).filter(
                similarity.confirms(*sets)
            ).columns

    pairs = (
        members.where(F.col("node") != F.col("leader"))
        .select("leader", "node")
        .toDF("left", "right")
        .distinct()
    )
    pairs = materialize(
        map_batches(
            join_candidate_columns(pairs, "size", "registers"),
            filter_by_estimate,
            pairs.schema,
        ),
        scratch,
    )
    return materialize(
        map_batches(
            join_candidate_columns(pairs, "shingles"), verify_pairs, pairs.schema
        ),
        scratch,
    )


def _plan_blocks(members: DataFrame, block_members: int) -> DataFrame:
    """Compute block counts for each bucket that has multiple components.

    ``major`` is the largest component, ``major_blocks`` is its block count, and ``minor_blocks`` is the block
    count for all other components. A bucket that fits in one block has no major component.
    """
    weight = 1 + F.floor(F.col("n_shingles") / SHINGLES_PER_MEMBER)
    total = F.col("total")
    largest = F.col("largest")
    return (
        members.groupBy("bucket", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "component")).alias("largest"),
        )
        .where(total > largest["weight"])
        .select(
            "bucket",
            F.when(total > block_members, largest["component"]).alias("major"),
            F.when(total > block_members, F.ceil(largest["weight"] / block_members))
            .otherwise(0)
            .alias("major_blocks"),
            F.ceil((total - largest["weight"]) / block_members).alias("minor_blocks"),
        )
    )


def _assign_random_blocks(planned: DataFrame) -> DataFrame:
    """Hash-partition members into single-block tiles, regardless of component."""
    block = F.pmod(
        F.xxhash64("bucket", "node"), F.col("minor_blocks") + F.col("major_blocks")
    )
    return planned.select(
        "bucket", "node", "component", *map(block.alias, ("block", "low", "high"))
    )


def _block_pairs(planned: DataFrame) -> DataFrame:
    """Replicate each member to every tile (a ``low``, ``high`` block pair) that includes its ``block``.

    The major component's blocks are numbered last and are paired only with minor blocks.
    """
    minor_blocks = F.col("minor_blocks")
    major_blocks = F.col("major_blocks")
    is_major = F.col("component") == F.col("major")
    node_hash = F.xxhash64("node")
    block = F.when(is_major, minor_blocks + F.pmod(node_hash, major_blocks)).otherwise(
        F.pmod(node_hash, minor_blocks)
    )
    partners = F.sequence(
        F.lit(0), minor_blocks + F.when(is_major, 0).otherwise(major_blocks) - 1
    )
    paired = planned.select(
        "bucket",
        "node",
        "component",
        block.alias("block"),
        F.explode(partners).alias("partner"),
    )
    return paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _find_cross_component_candidates(
    hot_members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Location,
) -> DataFrame:
    """Return nodes that share enough shingles with other components in ``hot_members`` to reach the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "shingles"):
            sets = Ragged.from_binary(batch["shingles"], np.int64)
            yield *batch.drop_columns("shingles").take(
                sets.owners()
            ).columns, sets.values

    texts = (
        hot_members.select("node", "component")
        .distinct()
        .join(candidates.drop("registers"), "node")
    )
    shingles = map_batches(
        texts,
        explode_shingles,
        "node bigint, component bigint, size bigint, shingle bigint",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    return (
        shingles.join(
            materialize(shingle_flags.where("is_shared"), scratch),
            "shingle",
            "left_semi",
        )
        .groupBy("node", "size")
        .count()
        .where(similarity.holds(F.col("count"), F.col("size"), F.col("count")))
    )


def _find_edges_in_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        [batch] = tile.sort_by("block").combine_chunks().to_batches()
        edges = similarity.spanning_links(
            Ragged.from_binary(batch["shingles"], np.uint64),
            unpack_registers(batch["registers"]),
            batch["component"].to_numpy(),
            band=batch["bucket"][0].as_py() & 0xFF,
            probes=pc.equal(batch["block"], batch["low"]).true_count,
        )
        left, right = batch["node"].to_numpy()[
            np.array(list(edges), np.intp).reshape(-1, 2).T
        ]
        return pa.table({"left": left, "right": right})

    df = tiles.join(candidates, "node")
    return df.groupBy("bucket", "low", "high").applyInArrow(
        find_tile_edges, "left bigint, right bigint"
    )
