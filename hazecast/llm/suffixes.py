"""Remove repeated byte substrings by comparing adjacent suffixes in the corpus's suffix order.

Equal substrings have the same first trigger, so the suffix sort is sharded by trigger. Each shard
receives *contexts*: a phrase that ends with its trigger, plus as much of the following phrases as
the match length can reach. Only the contexts of repeated triggers are sent, each once per block,
so the sort scales with the number of distinct repeats rather than their total occurrences.
"""

from collections.abc import Generator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazecast.llm.arrays import (
    lengths_to_offsets,
    row_change_mask,
    group_rows,
    concat_ranges,
    slices_by_weight,
)
from hazecast.llm.blocks import DocumentBlocks, ShardedLookup, LookupRequests
from hazecast.llm.phrases import (
    distinct_strings,
    find_triggers,
    hash_strings,
    sort_suffixes,
    trigger_width,
)
from hazecast.llm.texts import TextBuffer, merge_windows, span_lists

_UNIQUE, _REPEATED, _CROWDED = range(3)
_SORT_BATCH_SIZE = 1024
_RESULT_SCHEMA = "doc_id long, kept binary, n_bytes long, removed array<struct<start long, end long>>"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, crowd: int = 10_000, block_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Returns one row per input row: ``doc_id``, the ``kept``
    UTF-8 bytes (a removal may split a character), the input's ``n_bytes``, and the ``removed`` byte
    ranges, end exclusive.

    A trigger that occurs more than ``crowd`` times is a hot key that would skew its shard. Its
    substrings are instead distributed individually across all shards and matched by 128-bit
    fingerprints, with the same result.

    Null text is treated as empty, and long texts are never truncated. Ids do not affect matching,
    so they may be null or duplicated, and duplicate rows count as repeats. Empty input gives empty
    output, and other columns are ignored.
    """
    frequency_lookup = ShardedLookup(
        {"trigger": "int", "count": "int"},
        "tinyint",
        partial(_classify_trigger_frequency, crowd=crowd),
    )
    context_schema = {"trigger": "int", "context": "binary", "count": "tinyint"}
    match_lookup = ShardedLookup(
        context_schema, "binary", partial(_mark_repeats, length=length)
    )
    job = partial(_deduplicate_block, length=length)
    return DocumentBlocks(docs, block_bytes).apply_with_lookups(
        job, [frequency_lookup, match_lookup], _RESULT_SCHEMA
    )


def _deduplicate_block(
    block: pa.Table, length: int
) -> Generator[LookupRequests | pa.Table, pa.Array, None]:
    texts = TextBuffer(block["text"])
    shard_keys, run_starts, run_lengths = _split_by_trigger(texts, length)
    triggers, trigger_ids, counts = np.unique(
        shard_keys, return_inverse=True, return_counts=True
    )
    trigger_counts = {
        "trigger": triggers.astype(np.int32),
        "count": counts.astype(np.int32),
    }
    freq_classes = (yield LookupRequests(triggers, trigger_counts)).to_numpy()[
        trigger_ids
    ]

    hot_positions = concat_ranges(
        run_starts[freq_classes == _CROWDED], run_lengths[freq_classes == _CROWDED]
    )
    shard_keys, run_starts, run_lengths = (
        values[freq_classes == _REPEATED]
        for values in (shard_keys, run_starts, run_lengths)
    )
    contexts, context_ids = distinct_strings(
        texts, run_starts, run_starts + run_lengths - 1 + length
    )
    shard_keys = shard_keys[np.unique(context_ids, return_index=True)[1]]
    fingerprint_shard_keys, fingerprints, fingerprint_ids = _compute_fingerprints(
        texts, hot_positions, length
    )
    fingerprint_ids += len(contexts)
    counts = np.bincount(np.concatenate([context_ids, fingerprint_ids]))
    null_triggers = pa.nulls(len(fingerprints), pa.int32())
    bitmaps = yield LookupRequests(
        np.concatenate([shard_keys, fingerprint_shard_keys]),
        {
            "trigger": pa.concat_arrays(
                [pa.array(shard_keys.astype(np.int32)), null_triggers]
            ),
            "context": pa.concat_arrays([contexts, fingerprints]),
            "count": np.minimum(counts, 2).astype(np.int8),
        },
    )

    bitmaps = TextBuffer(bitmaps)
    bits = np.unpackbits(bitmaps.data).view(bool)
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[concat_ranges(run_starts, run_lengths)] = bits[
        concat_ranges(8 * bitmaps.starts[context_ids], run_lengths)
    ]
    is_repeated[hot_positions] = bits[8 * bitmaps.starts[fingerprint_ids]]
    starts, ends = merge_windows(np.flatnonzero(is_repeated), length, texts.starts)
    yield pa.table(
        {
            "doc_id": block["doc_id"],
            "kept": texts.without(starts, ends),
            "n_bytes": texts.ends - texts.starts,
            "removed": span_lists(starts, ends, texts.starts),
        }
    )


def _split_by_trigger(
    texts: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all substrings of ``length`` bytes into runs that have the same first trigger.

    Returns each run's trigger hash, start position and substring count.
    """
    width = trigger_width(length)
    triggers = find_triggers(texts, width)
    text_ids = texts.text_at(triggers)
    run_starts = np.where(
        row_change_mask(text_ids), texts.starts[text_ids], np.roll(triggers, 1) + 1
    )
    run_lengths = np.minimum(triggers, texts.ends[text_ids] - length) - run_starts + 1
    is_nonempty = run_lengths > 0
    return (
        hash_strings(texts, triggers[is_nonempty], width),
        run_starts[is_nonempty],
        run_lengths[is_nonempty],
    )


def _compute_fingerprints(
    texts: TextBuffer, positions: np.ndarray, length: int
) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray]:
    """Return shard keys and fingerprints of distinct substrings, and each position's index."""
    halves = [hash_strings(texts, positions, length, seed) for seed in (2, 3)]
    distinct, fingerprint_ids = group_rows(*halves)
    fingerprints = np.column_stack([half[distinct] for half in halves])
    packed = pa.Array.from_buffers(
        pa.binary(16), len(fingerprints), [None, pa.py_buffer(fingerprints)]
    )
    return fingerprints[:, 0], packed.cast(pa.binary()), fingerprint_ids


def _classify_trigger_frequency(triggers: pa.Table, crowd: int) -> np.ndarray:
    """Classify each trigger as unique, repeated or hot (``_CROWDED``) by its total count.

    Triggers whose hashes collide are counted together, which only causes more contexts to be sent.
    """
    _, groups = np.unique(triggers["trigger"].to_numpy(), return_inverse=True)
    totals = np.bincount(groups, triggers["count"].to_numpy())[groups]
    return np.select(
        [totals > crowd, totals > 1], [_CROWDED, _REPEATED], _UNIQUE
    ).astype(np.int8)


def _mark_repeats(asked: pa.Table, length: int) -> pa.BinaryArray:
    """Return a bitmap per context that marks the offsets where a repeated substring starts."""
    encoded = asked["context"].combine_chunks().dictionary_encode()
    contexts = encoded.dictionary
    context_ids = encoded.indices.to_numpy()
    bitmaps = np.zeros((len(contexts), length - trigger_width(length) + 1), bool)
    # Each distinct context is sorted only once, so mark duplicated contexts as fully repeated here.
    bitmaps[np.bincount(context_ids, asked["count"].to_numpy()) > 1] = True

    triggers = asked["trigger"].take(np.unique(context_ids, return_index=True)[1])
    by_trigger = pc.sort_indices(triggers).to_numpy()[
        : len(triggers) - triggers.null_count
    ]
    _, sizes = np.unique(triggers.drop_null().to_numpy(), return_counts=True)
    by_trigger = by_trigger[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    offsets = lengths_to_offsets(sizes)
    for batch in slices_by_weight(sizes, _SORT_BATCH_SIZE):
        batch_context_ids = by_trigger[offsets[batch.start] : offsets[batch.stop]]
        suffixes = sort_suffixes(contexts.take(batch_context_ids), length)
        is_repeated = suffixes.matches_next | np.roll(suffixes.matches_next, 1)
        bitmaps[
            batch_context_ids[suffixes.texts[is_repeated]],
            suffixes.offsets[is_repeated],
        ] = True

    packed = np.packbits(bitmaps, axis=1)[context_ids]
    arrow_type = pa.binary(packed.shape[1])
    buffers = [None, pa.py_buffer(packed)]
    return pa.Array.from_buffers(arrow_type, len(packed), buffers).cast(pa.binary())
