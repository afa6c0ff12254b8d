"""A MinHash LSH forest, based on Bawa, Condie and Ganesan, "LSH Forest" (2005).

Each tree is a trie of the documents' signatures. Two documents with Jaccard similarity ``s`` share
a prefix of length ``k`` in a tree with probability ``s ** k``. Matching starts at the leaves, and
the prefix is shortened until pairs exactly at the threshold reach the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hazecast.llm.arrays import lengths_to_offsets, hash_pairs, mix64

_PRODUCTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LshForest:
    trees: int = 32
    depth: int = 8

    def recall(self, similarity: float, prefix: int) -> float:
        """Return the probability that a pair shares a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix) ** self.trees

    def prefixes(self, similarity: float, recall: float) -> list[int]:
        """Return prefix lengths from the full depth down to the first that achieves ``recall``."""
        lengths = [self.depth]
        while self.recall(similarity, lengths[-1]) < recall:
            if lengths[-1] == 1:
                raise ValueError(
                    f"{self.trees} trees cannot reach a recall of {recall}"
                )
            lengths.append(lengths[-1] - 1)
        return lengths

    def sign(self, shingle_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures of shape (depth, trees, documents) from shingle hashes."""
        values = (shingle_hashes >> 32).astype(np.uint32)
        offsets = lengths_to_offsets(counts)[:-1]
        seeds = np.arange(1, self.depth * self.trees + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32)[:, None] | 1
        batch_size = max(1, _PRODUCTS_PER_BATCH // len(values))
        min_hashes = [
            np.minimum.reduceat(
                multipliers[start : start + batch_size] * values, offsets, axis=1
            )
            for start in range(0, len(multipliers), batch_size)
        ]
        return np.concatenate(min_hashes).reshape(self.depth, self.trees, len(counts))

    def subtrees(self, signatures: np.ndarray, prefix: int) -> np.ndarray:
        """Hash each document's signature prefix in each tree, with shape (documents, trees)."""
        node_hashes = np.arange(1, self.trees + 1, dtype=np.uint64)[:, None]
        for level in signatures[:prefix]:
            node_hashes = hash_pairs(node_hashes, level)
        return mix64(node_hashes).view(np.int64).T

    def ascend(
        self, signatures: np.ndarray, prefixes: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield the documents' node ids for each prefix length, with shape (trees, documents).

        Each trie is represented by its sorted leaves, so a node is a run of adjacent leaves that
        share a prefix of at least that length.
        """
        order = np.lexsort(signatures[::-1])
        leaves = np.take_along_axis(signatures, order[None], axis=2)
        common_prefix_lengths = np.logical_and.accumulate(
            leaves == np.roll(leaves, 1, axis=2)
        ).sum(axis=0)
        inverse_order = np.argsort(order, axis=1)
        for prefix in prefixes:
            node_ids = np.cumsum(common_prefix_lengths < prefix, axis=1, dtype=np.int32)
            yield np.take_along_axis(node_ids, inverse_order, axis=1)
