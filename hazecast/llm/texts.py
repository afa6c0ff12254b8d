"""Store a batch of texts in one NumPy byte array to avoid allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    lengths_to_offsets,
    hash_windows,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    slices_by_weight,
)

TextColumn = pa.Array | pa.ChunkedArray

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class TextBuffer:
    """Newline-terminated texts concatenated in ``data``. Null text is treated as empty."""

    def __init__(self, column: TextColumn) -> None:
        empty, line_feed = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
        filled = pc.fill_null(column.cast(pa.large_binary()), empty)
        terminated = pc.binary_join_element_wise(filled, empty, line_feed)
        if isinstance(terminated, pa.ChunkedArray):
            terminated = terminated.combine_chunks()
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        padded = np.zeros(offsets[-1] + 8, np.uint8)
        self.data = padded[: offsets[-1]]
        self.data[:] = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        # Strided view that reads the eight bytes starting at each position as one uint64.
        self.octets = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.starts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def spaced_words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return self._runs((self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09))

    def plain_words(self) -> Words:
        """Return the runs of ASCII letters, digits and non-ASCII characters as words."""
        is_letter = (self.data | 0x20) - ord("a") < 26
        return self._runs(is_letter | (self.data - ord("0") < 10) | (self.data >= 0x80))

    def hash_ranges(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 1
    ) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Different seeds give independent hashes."""
        salt = mix64(np.array([seed], np.uint64)) | 1

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = (
                self.octets[positions] & BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            return mix64(chunks + remaining.view(np.uint64) * salt)

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_ranges = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_ranges] - 1) // 8
        range_ids = np.repeat(long_ranges, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            range_ids,
            hash_chunks(starts[range_ids] + offsets, lengths[range_ids] - offsets),
        )
        return hashes

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the given sorted, disjoint byte ranges removed."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        keep_mask[self.ends] = False
        n_removed = np.bincount(self.text_at(starts), ends - starts, len(self)).astype(
            np.int64
        )
        offsets = lengths_to_offsets(self.ends - self.starts - n_removed).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[keep_mask])]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def _runs(self, is_word_byte: np.ndarray) -> Words:
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Words(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )


def text_slices(column: TextColumn, max_bytes: int) -> Iterator[TextColumn]:
    """Yield batches of whole texts, about ``max_bytes`` each, to bound a task's memory use."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy()
    return (column[rows] for rows in slices_by_weight(sizes + 1, max_bytes))


def hash_shingles(column: TextColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased ``width``-word shingles and the shingle count per text.

    A text with fewer than ``width`` words, even an empty one, has one shingle of all its words.
    """
    texts = TextBuffer(pc.utf8_lower(column))
    words = texts.spaced_words()
    padded_counts = np.maximum(words.counts, width)
    offsets = lengths_to_offsets(padded_counts)
    padded = np.ones(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = texts.hash_ranges(
        words.starts, words.ends
    )
    counts = padded_counts - width + 1
    return hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)], counts


def merge_windows(
    starts: np.ndarray, width: int, text_starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted windows that overlap or touch, and return the merged starts and ends.

    ``text_starts`` holds the first position of each text; windows are never merged across texts.
    """
    text_ids = np.searchsorted(text_starts, starts, "right")
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (np.diff(starts) > width) | (np.diff(text_ids) > 0)
    return starts[is_run_start], starts[np.roll(is_run_start, -1)] + width


def span_lists(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray
) -> pa.ListArray:
    """Group sorted ranges into one list of (start, end) per text, relative to that text's start."""
    offsets = np.append(np.searchsorted(starts, text_starts), len(starts))
    text_start = text_starts[lengths_to_segment_ids(np.diff(offsets))]
    spans = pa.StructArray.from_arrays(
        [starts - text_start, ends - text_start], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
