"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from hazecast.llm.blocks import DocumentBlocks
from hazecast.llm.frames import broadcast_model
from hazecast.llm.tokenizing import Encoder

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = """
    doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long"""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document, and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its token ``ids`` as little-endian 32-bit integers, and its
    ``sequence_id`` and ``offset`` in that sequence. Sequence ids are unique but not consecutive.

    Only documents longer than ``capacity`` are split, into full windows and a remainder. Documents
    are hash-partitioned into blocks of about ``block_bytes`` of text, so that each block has the
    corpus's length distribution, and each block is packed by one task.

    A null or empty text yields one piece containing ``end_id``. Every row is packed, including
    duplicates and rows with a null ``doc_id``. Pieces of equal length are placed in ``doc_id``
    order. Empty input yields no pieces, and other columns are ignored.
    """
    encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_path))

    def pack_block(block_id: int, block: pa.Table) -> pa.Table:
        # A task has one core, but the tokenizer would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, counts = encoder.value.encode(block["text"])
        ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_tokens = counts.astype(np.int64) + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = lengths_to_segment_ids(piece_counts)
        starts = capacity * concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
        byte_offsets = lengths_to_offsets(lengths * _TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": (block_id << 32) + sequence_ids,
                "offset": offsets,
            }
        )

    sanitized_docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return DocumentBlocks(sanitized_docs, block_bytes).apply(pack_block, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and ordered piece ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, longest first, to its best-fit window. Return window ids and offsets."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = _CapacitySegmentTree(capacity)
    n_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[piece], offsets[piece] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return windows, offsets


class _CapacitySegmentTree:
    """A segment tree indexed by remaining capacity. Each node counts the windows in its range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, remaining: int) -> None:
        self._by_room[remaining].append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``; return it and its remaining capacity, or None."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._by_room[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1
