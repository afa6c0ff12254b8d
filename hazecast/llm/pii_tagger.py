"""Tag names, street addresses and secrets with a skip-chain conditional random field (CRF).

A token is a PII candidate if it contains a capital or a digit, or is the value of an assignment.
All other tokens are treated as non-PII and used only as context, which keeps the graph small. Chain
edges connect adjacent tokens. Skip edges connect a token to its previous mention anywhere in the
document, ignoring case and a trailing "s", and every few mentions also to the first. This
propagates a label across a document in a few steps, with an edge count linear in its length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from hazecast.llm.arrays import row_change_mask, group_rows, hash_pairs
from hazecast.llm.crf import Beliefs, Graph, Potentials, fit_potentials
from hazecast.llm.pii_patterns import Span
from hazecast.llm.texts import TextColumn, TextBuffer
from hazecast.llm.word_features import Vocabulary

LEARNED_KINDS = ("name", "address", "secret")

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_LENGTH_CLASSES = (2, 3, 6, 16)
_CAPITAL, _SEVERAL_CAPITALS, _SOME_DIGITS, _ALL_DIGITS, _LENGTH = (
    1 << bit for bit in range(5)
)
_MIN_TEXTS_PER_FEATURE = 8
_MENTIONS_PER_SKIP_EDGE = 4


class Tokens:
    """The candidate PII tokens in a batch of texts, with their features and edges."""

    def __init__(self, column: TextColumn) -> None:
        column = pc.replace_substring_regex(column, _NON_ASCII_PUNCTUATION, "'")
        self._texts = TextBuffer(column)
        self._folded = TextBuffer(pc.ascii_lower(column))
        self._words = self._texts.plain_words()
        self._shapes = self._find_shapes()
        starts = self._words.starts
        data = self._texts.data
        is_value = data[starts - 1] == ord("=")
        is_value |= (data[starts - 1] == ord(" ")) & (
            data[np.maximum(starts - 2, 0)] == ord(":")
        )
        self._open = np.flatnonzero((self._shapes % _LENGTH > 0) | is_value)
        self.starts, self.ends = starts[self._open], self._words.ends[self._open]
        self.rows = self._texts.text_at(self.starts)
        is_adjacent = (self.starts[1:] == self.ends[:-1] + 1) & (
            data[self.ends[:-1]] != ord("\n")
        )
        self._chained = np.flatnonzero(is_adjacent)

    def features(self) -> np.ndarray:
        """Return hashed features of each token and its context, with shape (templates, tokens)."""
        word, shape = self._neighbour(0)
        (prev_word, prev_shape), (next_word, next_shape) = self._neighbour(
            -1
        ), self._neighbour(1)
        prev2_word, _ = self._neighbour(-2)
        prev_ends = np.append(self._words.ends, 0)[self._open - 1]
        next_starts = np.append(self._words.starts, len(self._texts.data))[
            self._open + 1
        ]
        left_sep = self._texts.hash_ranges(
            np.maximum(prev_ends, self._texts.starts[self.rows]), self.starts
        )
        right_sep = self._texts.hash_ranges(
            self.ends, np.minimum(next_starts, self._texts.ends[self.rows])
        )
        char_flags = shape % _LENGTH
        # A word such as "Dear" at or before the start of a chain is a feature of all its tokens.
        run_starts = np.arange(len(word))
        run_starts[self._chained + 1] = 0
        run_starts = np.maximum.accumulate(run_starts)
        templates = [
            word,
            shape,
            hash_pairs(prev_word, char_flags),
            hash_pairs(prev_word, left_sep),
            hash_pairs(prev2_word, prev_word),
            hash_pairs(prev_word[run_starts], char_flags),
            word[run_starts] * (run_starts < np.arange(len(word))),
            hash_pairs(next_word, char_flags),
            hash_pairs(left_sep, char_flags),
            hash_pairs(right_sep, char_flags),
            hash_pairs(
                hash_pairs(prev_shape % _LENGTH, char_flags), next_shape % _LENGTH
            ),
        ]
        return np.stack(
            [hash_pairs(keys, np.uint64(i)) for i, keys in enumerate(templates)]
        )

    def edges(self) -> list[np.ndarray]:
        """Return the chain edges and the skip edges."""
        is_plural = (self._folded.data[self.ends - 1] == ord("s")) & (
            self.ends - self.starts > 3
        )
        stems = self._folded.hash_ranges(self.starts, self.ends - is_plural)
        is_mention = (self.ends - self.starts > 2) & (
            self._shapes[self._open] & _ALL_DIGITS == 0
        )
        # Consecutive repeats of a word count as one mention.
        is_mention[self._chained + 1] &= (
            stems[self._chained + 1] != stems[self._chained]
        )
        nodes = np.flatnonzero(is_mention)
        nodes = nodes[np.argsort(stems[nodes], kind="stable")]
        is_first = row_change_mask(stems[nodes], self.rows[nodes])
        first_mentions = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        repeats = np.flatnonzero(~is_first)
        linked_to_first = repeats[
            (repeats - first_mentions[repeats]) % _MENTIONS_PER_SKIP_EDGE == 0
        ]
        skip_edges = np.stack(
            [
                np.append(repeats - 1, first_mentions[linked_to_first]),
                np.append(repeats, linked_to_first),
            ]
        )
        return [np.stack([self._chained, self._chained + 1]), nodes[skip_edges]]

    def spans(self, beliefs: np.ndarray, min_confidence: float) -> list[list[Span]]:
        """Decode each text's spans from runs of chained tokens with the same nonzero label.

        Runs with a mean belief below ``min_confidence`` are dropped.
        """
        labels = beliefs.argmax(axis=0)
        is_run_start = np.ones(len(labels), bool)
        is_run_start[self._chained + 1] = (
            labels[self._chained + 1] != labels[self._chained]
        )
        run_ids = np.cumsum(is_run_start) - 1
        is_pii = (labels > 0) & (
            np.bincount(run_ids, beliefs.max(axis=0) - min_confidence)[run_ids] >= 0
        )
        first_tokens, last_tokens = (
            np.flatnonzero(is_boundary & is_pii)
            for is_boundary in (is_run_start, np.roll(is_run_start, -1))
        )
        rows = self.rows[first_tokens]
        spans = [[] for _ in range(len(self._texts))]
        starts, ends = self.code_points(
            np.stack([self.starts[first_tokens], self.ends[last_tokens]]), rows
        )
        for row, label, start, end in zip(
            rows, labels[first_tokens], starts.tolist(), ends.tolist()
        ):
            spans[row].append((LEARNED_KINDS[label - 1], start, end))
        return spans

    def code_points(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of their texts."""
        continuations = np.flatnonzero(self._texts.data & 0xC0 == 0x80)
        text_starts = self._texts.starts[rows]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(text_starts)
        return positions - text_starts - n_continuations

    def _neighbour(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and shape of the word ``offset`` words away, or zeros outside the text."""
        indices = self._open + offset
        bounds = self._words.bounds
        is_inside = (indices >= bounds[self.rows]) & (indices < bounds[self.rows + 1])
        indices = np.where(is_inside, indices, self._open)
        hashes = self._folded.hash_ranges(
            self._words.starts[indices], self._words.ends[indices]
        )
        return hashes * is_inside, self._shapes[indices].astype(np.uint64) * is_inside

    def _find_shapes(self) -> np.ndarray:
        data = self._texts.data
        starts = self._words.starts
        lengths = self._words.ends - starts

        def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
            word_indices = (
                np.searchsorted(starts, np.flatnonzero(byte_mask), "right") - 1
            )
            return np.bincount(word_indices, minlength=len(starts))

        n_digits = count_per_word(data - ord("0") < 10)
        n_capitals = count_per_word(data - ord("A") < 26)
        # Non-ASCII Latin, Greek and Cyrillic letters take two bytes in UTF-8.
        two_byte_indices = np.flatnonzero(data[starts] & 0xE0 == 0xC0)
        first_byte = data[starts[two_byte_indices]].astype(np.uint32)
        second_byte = data[starts[two_byte_indices] + 1]
        initials = (first_byte & 0x1F) << 6 | second_byte & 0x3F
        n_capitals[two_byte_indices] += np.strings.isupper(initials.view("U1"))
        shapes = _LENGTH * sum(
            (lengths >= limit).view(np.uint8) for limit in _LENGTH_CLASSES
        )
        shapes[n_capitals > 0] |= _CAPITAL
        shapes[n_capitals > 1] |= _SEVERAL_CAPITALS
        shapes[n_digits > 0] |= _SOME_DIGITS
        shapes[n_digits == lengths] |= _ALL_DIGITS
        return shapes


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger that reports a span if the mean belief in its kind is at least ``confidence``."""

    vocabulary: Vocabulary
    potentials: Potentials
    confidence: float = 0.8

    @classmethod
    def train(cls, texts: TextColumn, spans: Sequence[Sequence[Span]]) -> "Tagger":
        """Fit a tagger on in-memory texts, each annotated with all its spans of `LEARNED_KINDS`."""
        tokens = Tokens(texts)
        starts = tokens.code_points(tokens.starts, tokens.rows)
        labels = np.zeros_like(tokens.rows)
        for row, doc_spans in enumerate(spans):
            doc_slice = slice(*np.searchsorted(tokens.rows, [row, row + 1]))
            for kind, start, end in doc_spans:
                is_inside = (start <= starts[doc_slice]) & (starts[doc_slice] < end)
                labels[doc_slice][is_inside] = LEARNED_KINDS.index(kind) + 1

        features = tokens.features()
        distinct_indices, _ = group_rows(
            features.ravel(), np.tile(tokens.rows, len(features))
        )
        keys, doc_frequencies = np.unique(
            features.ravel()[distinct_indices], return_counts=True
        )
        vocabulary = Vocabulary(keys[doc_frequencies >= _MIN_TEXTS_PER_FEATURE])
        graph = Graph(vocabulary.numbers(features), tokens.edges())
        one_hot_labels = np.eye(len(LEARNED_KINDS) + 1, dtype=np.float32)[:, labels]
        return cls(vocabulary, fit_potentials(graph, one_hot_labels, len(vocabulary)))

    def tag(self, texts: TextColumn) -> list[list[Span]]:
        """Return the predicted spans of each text, ordered by start."""
        tokens = Tokens(texts)
        graph = Graph(self.vocabulary.numbers(tokens.features()), tokens.edges())
        return tokens.spans(Beliefs(graph, self.potentials).of_nodes(), self.confidence)
