"""Byte-level BPE using a ranks file. Produces the same ids as tiktoken, without special tokens."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.llm.corpus import select_id_and_text
from numeraire.llm.id_cache import IdCache
from numeraire.llm.pretokenizer import split_pieces
from numeraire.llm.ragged import Ragged, lengths_to_offsets, split_by_size
from numeraire.llm.tasks import SLICE_BYTES, Columns, map_batches, map_texts

# Pieces of up to this many bytes use vectorized merges; longer ones are merged individually with a heap.
MATRIX_WIDTH = 48
MAX_CACHED_PIECES = 2**19
NO_TOKEN = np.iinfo(np.int32).max


def encode_documents(
    docs: DataFrame, ranks_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and ``offsets`` (each token's starting byte).

    ``round_trip`` adds ``decoded``, the bytes decoded from the ids. Null or empty text produces no tokens.
    The ranks file is read on the driver and broadcast to the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def encode(texts: pa.Array) -> Columns:
        codec = _get_codec(ranks.value)
        ids = codec.encode(texts)
        columns = [ids.to_lists(), codec.offsets(ids).to_lists()]
        return [*columns, codec.decode(ids)] if round_trip else columns

    schema = "ids array<int>, offsets array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_texts(select_id_and_text(docs), encode, schema)


def decode_documents(encoded_df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded`` bytes. Null ``ids`` yield no bytes; an unknown id raises an error.

    Any slice of a document's ids decodes to the bytes of its text between the slice's start and end offsets.
    """
    ranks = encoded_df.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, ids in (batch.columns for batch in batches):
            for start, stop in split_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
            ):
                yield doc_ids[start:stop], _get_codec(ranks.value).decode(
                    Ragged.from_lists(ids[start:stop])
                )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_batches(ids_df, decode, "doc_id bigint, decoded binary")


class BytePairCodec:
    """A BPE codec built from ``<base64 token> <rank>`` lines. Ranks must count from 0 and cover all single bytes."""

    def __init__(self, rank_lines: bytes):
        fields = rank_lines.split()
        self._ranks = ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks must count from 0 without gaps or repeats.")
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._token_bytes = Ragged.from_binary(self._tokens)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] * len(ranks) + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), NO_TOKEN], np.int32)
        self._piece_ids = IdCache(self._merge_pieces, MAX_CACHED_PIECES)

    def encode(self, texts: pa.Array) -> Ragged:
        pieces, text_offsets = split_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        return Ragged(dict_encoded.indices.to_numpy(), text_offsets).expand(
            self._piece_ids(dict_encoded.dictionary)
        )

    def offsets(self, ids: Ragged) -> Ragged:
        starts = lengths_to_offsets(self._token_bytes.lengths().take(ids.values))
        return ids.with_values(
            (starts[:-1] - np.repeat(starts[ids.offsets[:-1]], ids.lengths())).astype(
                np.int32
            )
        )

    def decode(self, ids: Ragged) -> pa.BinaryArray:
        if (
            not 0
            <= ids.values.min(initial=0)
            <= ids.values.max(initial=0)
            < len(self._ranks)
        ):
            raise ValueError("Some token ids are not in the vocabulary.")
        return ids.expand(self._token_bytes).to_binary()

    def _merge_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode each piece by vocabulary lookup, or else by repeatedly merging its leftmost lowest-ranked pair.

        Each piece's ids are written at its starting byte offset, and unused positions are dropped.
        """
        data = Ragged.from_binary(pieces)
        starts = data.offsets[:-1]
        lengths = data.lengths()
        ids = np.full(len(data.values), NO_TOKEN, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        lengths[ids[starts] != NO_TOKEN] = 0

        for piece_index in np.flatnonzero(lengths > MATRIX_WIDTH):
            merged_ids = self._merge_long(data[piece_index].tobytes())
            ids[starts[piece_index] : starts[piece_index] + len(merged_ids)] = (
                merged_ids
            )

        max_width = min(MATRIX_WIDTH, lengths.max(initial=0))
        row_starts = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            row_starts = np.concatenate([row_starts, new_starts])
            rows = np.concatenate(
                [rows, self._byte_ids[data.values[new_starts[:, None] + columns]]]
            )
            can_merge, merged_rows = self._merge_once(rows)
            ids[row_starts[~can_merge, None] + columns] = rows[~can_merge]
            row_starts = row_starts[can_merge]
            rows = merged_rows
        return data.with_values(ids).where(ids != NO_TOKEN)

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with a mergeable pair, and those rows after their lowest-ranked merge."""
        pairs = rows[:, :-1] * len(self._ranks) + rows[:, 1:]
        ranks = np.full(rows.shape, NO_TOKEN, np.int32)
        ranks[:, :-1] = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        best_col = ranks.argmin(axis=1, keepdims=True)
        best_rank = np.take_along_axis(ranks, best_col, axis=1)
        can_merge = best_rank[:, 0] != NO_TOKEN
        cols = np.arange(pairs.shape[1])
        return (
            can_merge,
            np.where(
                cols == best_col,
                best_rank,
                np.where(cols < best_col, rows[:, :-1], rows[:, 1:]),
            )[can_merge],
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges in O(n log n) time over a linked list of byte ranges. An end of 0 marks a removed range."""
        ranks, size = self._ranks, len(piece)
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None and end:
                heapq.heappush(heap, (rank, start, ends[start], end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                if start:
                    push_candidate(prev_starts[start])
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


@lru_cache(maxsize=1)
def _get_codec(rank_lines: bytes) -> BytePairCodec:
    """Return the Python worker's shared codec, so that its cache is reused across tasks."""
    return BytePairCodec(rank_lines)
