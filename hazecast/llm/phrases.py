"""Suffix sorting with a prefix-free parse, following Boucher et al., "Prefix-Free Parsing for
Building Big BWTs" (2019).

A phrase runs from one trigger string to the end of the next. No phrase suffix that contains its
closing trigger is a proper prefix of another. Corpus suffixes can therefore be ordered by the rank
of their phrase suffixes in the dictionary's suffix array, with ties broken by the rank of the
following phrases in the parse's suffix array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    lengths_to_offsets,
    row_change_mask,
    hash_pairs,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_sliding_windows,
)
from hazecast.llm.texts import TextBuffer

_ROLLING_BYTES = 8
_ROLLING_FACTOR = 0x9E3779B97F4A7C15
_SCAN_BATCH_SIZE = 1 << 16


def trigger_width(length: int) -> int:
    """Return the largest width at which every ``length``-byte string contains a full trigger."""
    if length <= _ROLLING_BYTES:
        raise ValueError(f"the match length must be over {_ROLLING_BYTES} bytes")
    return (length + _ROLLING_BYTES + 1) // 2


def find_triggers(texts: TextBuffer, width: int) -> np.ndarray:
    """Return the positions of ``width``-byte windows whose minimum rolling hash is at either end.

    Like the usual ``hash % p == 0`` test, this depends only on the window's content. Unlike that
    test, it bounds the gap between triggers for any text.
    """
    last_offset = width - _ROLLING_BYTES
    position_batches = [np.empty(0, np.int64)]
    for start in range(0, len(texts.data) - last_offset, _SCAN_BATCH_SIZE):
        octets = texts.octets[start : start + _SCAN_BATCH_SIZE + last_offset]
        hashes = (octets * _ROLLING_FACTOR >> 32).astype(np.uint32)
        endpoint_minima = np.minimum(hashes[:-last_offset], hashes[last_offset:])
        position_batches.append(
            start
            + np.flatnonzero(
                endpoint_minima
                == reduce_sliding_windows(hashes, last_offset + 1, np.minimum)
            )
        )
    positions = np.concatenate(position_batches)
    return positions[positions + width <= texts.ends[texts.text_at(positions)]]


def hash_strings(
    texts: TextBuffer, positions: np.ndarray, width: int, seed: int = 1
) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes starting at each position."""
    hashes = np.full(len(positions), seed, np.uint64)
    for offset in range(0, width, 8):
        hashes = hash_pairs(hashes, texts.octets[positions + min(offset, width - 8)])
    return hash_pairs(hashes, np.uint64(seed))


def distinct_strings(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Dictionary-encode byte ranges, returning the distinct values and each range's value index."""
    data, value_to_index = texts.data.tobytes(), {}
    spans = zip(memoryview(starts), memoryview(ends))
    index_iter = (
        value_to_index.setdefault(data[start:end], len(value_to_index))
        for start, end in spans
    )
    indices = np.fromiter(index_iter, np.int64, len(starts))
    return pa.array(list(value_to_index), pa.binary()), indices


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling.

    Each suffix stops at the end of its own string, and equal suffixes share a rank.
    """
    suffix_lengths = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(symbols)
    )
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < lengths.max():
        if ranks.max() >= 1 << 31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        next_ranks = np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        ranks = ranks * (ranks.max() + 1) + next_ranks
        prefix_length *= 2
    return np.unique(ranks, return_inverse=True)[1]


@dataclass(frozen=True)
class SuffixOrder:
    """Suffixes in ascending order, each identified by a text index and an offset into that text."""

    texts: np.ndarray
    offsets: np.ndarray
    matches_next: np.ndarray


def sort_suffixes(contexts: pa.BinaryArray, length: int) -> SuffixOrder:
    """Sort the suffixes of at least ``length`` bytes and flag adjacent matches.

    A suffix matches the next if their first ``length`` bytes are equal. In each context, all
    suffixes of at least that length must start at or before the first trigger.
    """
    texts = TextBuffer(contexts)
    width = trigger_width(length)
    triggers = find_triggers(texts, width)
    trigger_rows = texts.text_at(triggers)
    is_first = row_change_mask(trigger_rows)
    anchors = triggers[is_first]

    phrases, phrase_ids = distinct_strings(texts, texts.starts, anchors + width)
    dictionary = TextBuffer(phrases)
    phrase_lengths = dictionary.ends - dictionary.starts
    dictionary_ranks = suffix_ranks(
        np.delete(dictionary.data, dictionary.ends), phrase_lengths
    )

    ends = np.where(
        np.roll(is_first, -1), texts.ends[trigger_rows], np.roll(triggers, -1) + width
    )
    later_phrases, parse = distinct_strings(texts, triggers, ends)
    parse = pc.rank(later_phrases).to_numpy()[parse]
    parse_order = np.argsort(suffix_ranks(parse, np.bincount(trigger_rows))[is_first])
    parse_ranks = np.argsort(parse_order)

    counts = texts.ends - texts.starts - length + 1
    rows = lengths_to_segment_ids(counts)
    offsets = concat_ranges(0, counts)
    head_ranks = dictionary_ranks[
        lengths_to_offsets(phrase_lengths)[phrase_ids[rows]] + offsets
    ]
    order = np.argsort(head_ranks * len(texts) + parse_ranks[rows])
    rows = rows[order]
    offsets = offsets[order]
    head_ranks = head_ranks[order]

    tied = np.flatnonzero(head_ranks[:-1] == head_ranks[1:])
    lcp = _common_prefix_lengths(
        texts, anchors[parse_order], texts.ends[parse_order], length
    )
    after_anchor = _range_minima(
        lcp, parse_ranks[rows[tied]], parse_ranks[rows[tied + 1]]
    )
    before_anchor = (anchors - texts.starts)[rows[tied]] - offsets[tied]
    matches_next = np.zeros(len(rows), bool)
    matches_next[tied] = before_anchor + after_anchor >= length
    return SuffixOrder(rows, offsets, matches_next)


def _common_prefix_lengths(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent ranges, up to ``max_length``."""
    prefixes = np.lib.stride_tricks.sliding_window_view(
        np.pad(texts.data, (0, max_length)), max_length
    )[starts]
    is_mismatch = np.pad(
        prefixes[:-1] != prefixes[1:], ((0, 0), (0, 1)), constant_values=True
    )
    lengths = ends - starts
    return np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:]))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using two overlapping power-of-two windows."""
    minima = np.empty(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[ends[pending] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        pending = pending[ends[pending] - starts[pending] >= width]
    return minima
