"""Tokenize texts into word sequences and extract word and character n-gram features."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from hazecast.llm.texts import BYTE_PREFIX_MASKS, TextColumn, TextBuffer

_NGRAM_BYTE_LENGTHS = (5, 6, 7)
# N-grams are keyed by their bytes, and words by their hash with this bit set. N-gram keys never
# set this bit, so the two cannot collide.
WORD_BIT = np.uint64(1 << 63)


class Vocabulary:
    """Maps a fixed set of unsigned 64-bit keys to integer IDs."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self._index = keys, pd.Index(keys)

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the ID of each key, or -1 for out-of-vocabulary keys."""
        return self._index.get_indexer(keys.ravel()).reshape(keys.shape)


@dataclass(frozen=True)
class Features:
    """A ragged array of features, where word ID ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features of the given words as (indices into ``word_ids``, feature values)."""
        counts = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return (
            lengths_to_segment_ids(counts),
            self.values[concat_ranges(self.bounds[word_ids], counts)],
        )

    def within(self, vocabulary: Vocabulary) -> "Features":
        """Map features to vocabulary IDs, dropping out-of-vocabulary features."""
        feature_ids = vocabulary.numbers(self.values)
        known_indices = np.flatnonzero(feature_ids >= 0)
        return Features(
            feature_ids[known_indices], np.searchsorted(known_indices, self.bounds)
        )


class WordSequences:
    """Lowercased texts encoded as sequences of word IDs.

    One extra ID, ``padding``, is reserved for a padding token with no features.
    """

    def __init__(self, column: TextColumn) -> None:
        texts = TextBuffer(pc.utf8_lower(column))
        spans = texts.plain_words()
        self.hashes = texts.hash_ranges(spans.starts, spans.ends)
        self.bounds = spans.bounds
        self.words, unique_hashes = pd.factorize(self.hashes)
        self.padding = len(unique_hashes)
        span_indices = np.empty(len(unique_hashes), np.int64)
        span_indices[self.words] = np.arange(len(self.words))
        self.features = _extract_word_features(
            texts, spans.starts[span_indices], spans.ends[span_indices], unique_hashes
        )

    def windows(self, stride: int, margin: int) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows with shape (step, window), and the window count per text.

        Every word falls in the middle ``stride`` steps of exactly one window. Positions outside the
        text are padded, and a single all-padding window is appended after the last text.
        """
        window_counts = -(-np.diff(self.bounds) // stride)
        text_ids = lengths_to_segment_ids(window_counts)
        starts = self.bounds[text_ids]
        ends = self.bounds[text_ids + 1]
        steps = np.arange(-margin, stride + margin)[:, None]
        positions = starts + stride * concat_ranges(0, window_counts) + steps
        positions[(positions < starts) | (positions >= ends)] = -1
        positions = np.pad(positions, ((0, 0), (0, 1)), constant_values=-1)
        return np.append(self.words, self.padding)[positions], window_counts


def _extract_word_features(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> Features:
    """Return each word's key and n-gram keys. N-grams include a space on each side of the word."""
    lengths = ends - starts + 2
    offsets = lengths_to_offsets(lengths)
    padded = texts.data[concat_ranges(starts - 1, lengths)]
    padded[offsets[:-1]] = padded[offsets[1:] - 1] = ord(" ")
    byte_windows = TextBuffer(pa.array([padded.tobytes()])).octets[: len(padded)]

    remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(padded))
    fits_in_word = remaining_bytes[:, None] >= _NGRAM_BYTE_LENGTHS
    ngrams = (byte_windows[:, None] & BYTE_PREFIX_MASKS[list(_NGRAM_BYTE_LENGTHS)])[
        fits_in_word
    ]
    ngram_counts = sum(
        np.maximum(lengths - size + 1, 0) for size in _NGRAM_BYTE_LENGTHS
    )
    values = np.insert(ngrams, lengths_to_offsets(ngram_counts)[:-1], hashes | WORD_BIT)
    return Features(values, lengths_to_offsets(ngram_counts + 1))
