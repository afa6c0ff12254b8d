"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter.

Most windows in a corpus are unique. The sketch filters those out at four bytes each, and only the
remaining candidates are grouped exactly. A fixed-size sketch would saturate, so this one is sharded
and grows with the corpus. It is never broadcast or collected.
"""

from collections.abc import Generator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazecast.llm.arrays import (
    group_rows,
    hash_windows,
    min_by_group,
    mix64,
    concat_ranges,
)
from hazecast.llm.blocks import DocumentBlocks, ShardedLookup, LookupRequests
from hazecast.llm.texts import TextBuffer, Words, merge_windows, span_lists

# These dimensions give a false positive rate of about 1% on unique windows.
_SKETCH_ROWS = 3
_COUNTERS_PER_ENTRY = 4

_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, text string, n_words long, removed array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a row with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input and identified by a 96-bit fingerprint within their shard. Returns
    one row per input row: ``doc_id``, the remaining ``text`` with its spacing preserved, the
    input's ``n_words``, and the ``removed`` word index ranges, end exclusive.

    Null text becomes empty, and long texts are never truncated. Rows that share a ``doc_id`` are
    not deduplicated against each other, and a null ``doc_id`` sorts last. Empty input gives empty
    output, and other columns are ignored.
    """
    sketch_lookup = ShardedLookup(
        {"probe": "int", "count": "tinyint"}, "boolean", _is_estimated_repeated
    )
    exact_lookup = ShardedLookup(
        {"probe": "int", "rest": "long", "doc_id": "long"},
        "boolean",
        _has_earlier_occurrence,
    )
    job = partial(_deduplicate_block, window=window)
    return DocumentBlocks(docs, block_bytes).apply_with_lookups(
        job, [sketch_lookup, exact_lookup], _RESULT_SCHEMA
    )


def estimate_counts(probes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse count-min sketches and return the estimated count of each entry.

    Each probe hashes to one counter per row. Counters only increase, so they never underestimate.
    """
    width = _COUNTERS_PER_ENTRY * len(probes)
    probes = probes.view(np.uint32).astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(probes), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_SKETCH_ROWS):
        buckets = ((mix64(probes + (row << 32)) >> 32) * width >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _is_estimated_repeated(sketches: pa.Table) -> np.ndarray:
    return (
        estimate_counts(sketches["probe"].to_numpy(), sketches["count"].to_numpy()) > 1
    )


def _has_earlier_occurrence(windows: pa.Table) -> np.ndarray:
    """Return whether each window also occurs in a document with a smaller id, in any block."""
    _, groups = group_rows(windows["probe"].to_numpy(), windows["rest"].to_numpy())
    doc_ids = windows["doc_id"].to_numpy()
    return doc_ids > min_by_group(doc_ids, groups)[groups]


def _deduplicate_block(
    block: pa.Table, window: int
) -> Generator[LookupRequests | pa.Table, pa.Array, None]:
    texts = TextBuffer(block["text"])
    words = texts.spaced_words()
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))

    def compute_window_hashes(seed: int) -> np.ndarray:
        return hash_windows(texts.hash_ranges(words.starts, words.ends, seed), window)

    # This block's sketch is sparse, so send only its nonzero entries.
    shard_keys = compute_window_hashes(seed=1)[starts]
    entries, counts = np.unique(shard_keys, return_counts=True)
    sketch = {
        "probe": entries.astype(np.int32),
        "count": np.minimum(counts, 2).astype(np.int8),
    }
    is_repeated = yield LookupRequests(entries, sketch)

    is_candidate = pc.is_in(shard_keys, pa.array(entries).filter(is_repeated)).to_numpy(
        False
    )
    starts = starts[is_candidate]
    shard_keys = shard_keys[is_candidate]
    secondary_hashes = compute_window_hashes(seed=2)[starts].view(np.int64)
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    doc_ids = pc.fill_null(block["doc_id"], _MAX_DOC_ID).to_numpy()[rows]
    distinct, groups = group_rows(shard_keys, secondary_hashes)
    min_doc_ids = min_by_group(doc_ids, groups)
    keys = {
        "probe": shard_keys[distinct].astype(np.int32),
        "rest": secondary_hashes[distinct],
    }
    occurs_earlier = yield LookupRequests(
        shard_keys[distinct], keys | {"doc_id": min_doc_ids}
    )

    is_duplicate = occurs_earlier.to_numpy(False)[groups] | (
        doc_ids > min_doc_ids[groups]
    )
    yield _cut(
        block,
        texts,
        words,
        *merge_windows(starts[is_duplicate], window, words.bounds[:-1])
    )


def _cut(
    block: pa.Table,
    texts: TextBuffer,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Remove the given word ranges along with their trailing whitespace."""
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    byte_ends = np.minimum(next_word_starts, texts.ends[texts.text_at(byte_starts)])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": texts.without(byte_starts, byte_ends).view(pa.string()),
            "n_words": words.counts,
            "removed": span_lists(starts, ends, words.bounds[:-1]),
        }
    )
