from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from hazecast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, sort_rows

WORD_VOCABULARY = "word_bpe_49k.json"


def get_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=80), st.integers(32, 40))
def test_best_fit_decreasing_matches_brute_force(lengths, capacity):
    remaining_capacities, expected_offsets = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in remaining_capacities if free >= length), default=capacity
        )
        if best_fit in remaining_capacities:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
        expected_offsets.append(capacity - best_fit)
    lengths = np.array(lengths, np.int64)
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    assert offsets[np.argsort(-lengths, kind="stable")].tolist() == expected_offsets
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(
        remaining_capacities
    )


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once(spark, vocabulary):
    edge_case_text = "It's ΟΔΟΣ e ́x y\x1c<|endoftext|>z\x0b'll İ\x85 12"
    rows = (
        make_edge_case_rows()
        + [(n, prose(3 * n, n)) for n in range(60)]
        + [(70, edge_case_text)]
    )
    path = resolve_tokenizer_path(vocabulary)
    capacity = 256
    chunks = pack_documents(
        make_documents_df(spark, rows), path, 2, capacity, 400_000
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            expected.append((doc_id, start, ids[start : start + capacity], len(ids)))
    actual = [
        (chunk.doc_id, chunk.start, get_token_ids(chunk), chunk.doc_tokens)
        for chunk in chunks
    ]
    assert sort_rows(actual) == sort_rows(expected)

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and chunk.length == len(get_token_ids(chunk))
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == capacity


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    docs_df = make_documents_df(spark, [(1, "a " * 12), (2, "b"), (3, "c " * 7)])
    chunks_df = pack_documents(
        docs_df, resolve_tokenizer_path(WORD_VOCABULARY), end_id=2, capacity=16
    )
    unpadded, padded = (
        assemble_sequences(chunks_df, 9, capacity=16).orderBy("n_tokens").collect()
    )
    assert (unpadded.lengths, len(get_token_ids(unpadded))) == ([8], 8)
    assert (
        padded.lengths,
        get_token_ids(padded)[12::2],
        get_token_ids(padded)[15:],
    ) == ([13, 2], [2, 2], [9])


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_VOCABULARY), 2
        ).collect()
        == []
    )
