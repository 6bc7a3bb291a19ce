"""A self-contained, random-access file format for Huffman-coded token ids.

    codes        the token ids of all documents as a single bit stream
    checkpoints  the bit offset of each block of ids, followed by the end offset
    doc ids      the non-null document ids; documents with a null id are stored last
    offsets      the token offset of each document, followed by the total token count
    lengths      the canonical code length of each token id, one byte each
    trailer      the entry counts of these four tables, the ids per block, and the magic bytes

All numbers except the code lengths are little-endian 64-bit integers.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from numeraire.llm.huffman import BitWriter, CanonicalCode
from numeraire.llm.ragged import Ragged, lengths_to_offsets

MAGIC = b"TOKHUF01"
BLOCK_IDS = 512
_TRAILER = struct.Struct("<5q8s")


def write_token_file(
    stream: pa.NativeFile,
    code: CanonicalCode,
    batches: Iterable[tuple[pa.Array, Ragged]],
) -> int:
    """Write one or more batches of doc ids and token ids, and return the token count. Null doc ids must come last."""
    writer = BitWriter(code, BLOCK_IDS)
    doc_ids = []
    doc_lengths = []
    for batch_doc_ids, token_ids in batches:
        stream.write(writer.encode(token_ids.values))
        doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
        doc_lengths.append(token_ids.lengths())
    (final_bytes, checkpoints), offsets = writer.finish(), lengths_to_offsets(
        np.concatenate(doc_lengths)
    )
    tables = [checkpoints, np.concatenate(doc_ids), offsets]
    stream.write(
        final_bytes
        + np.concatenate(tables).astype("<i8").tobytes()
        + code.lengths.tobytes()
    )
    stream.write(_TRAILER.pack(*map(len, tables), len(code.lengths), BLOCK_IDS, MAGIC))
    return int(offsets[-1])


class TokenFile:
    """A token file reader that loads the metadata tables eagerly and decodes blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(_TRAILER.size, max(0, file.size() - _TRAILER.size))
        if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        *entry_counts, vocab_size, self._block_ids, _ = _TRAILER.unpack(trailer)
        tables_size = 8 * sum(entry_counts) + vocab_size
        tables = file.read_at(tables_size, file.size() - _TRAILER.size - tables_size)
        entries = np.frombuffer(tables, "<i8", sum(entry_counts))
        self._checkpoints, doc_ids, self.offsets = np.split(
            entries, np.cumsum(entry_counts[:-1])
        )
        null_doc_ids = pa.nulls(len(self.offsets) - 1 - len(doc_ids), pa.int64())
        self.doc_ids = pa.concat_arrays([pa.array(doc_ids), null_doc_ids])
        self._file = file
        self._code = CanonicalCode(
            np.frombuffer(tables, np.uint8, offset=entries.nbytes)
        )

    def documents(self, start: int, stop: int) -> Ragged:
        offsets = self.offsets[start : stop + 1]
        return Ragged(
            self.tokens(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"The file has {self.offsets[-1]} tokens.")
        bit_offsets = self._checkpoints[
            start // self._block_ids : -(-stop // self._block_ids) + 1
        ]
        first_byte = int(bit_offsets[0]) // 8
        data = self._file.read_at(
            int(bit_offsets[-1] + 7) // 8 - first_byte, first_byte
        )
        ids = self._code.decode_blocks(
            data, bit_offsets[:-1] - 8 * first_byte, self._block_ids
        ).ravel()
        return ids[start % self._block_ids :][: stop - start]
