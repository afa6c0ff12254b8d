import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.phrases import (
    find_triggers,
    sort_suffixes,
    suffix_ranks,
    trigger_width,
)
from hazecast.llm.suffixes import remove_repeated_bytes
from hazecast.llm.texts import TextBuffer
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, sort_rows


def brute_force_dedup(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if substring_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, retained_bytes, len(data), [(run[0], run[-1] + 1) for run in runs]


def run_byte_dedup(spark, rows, **options):
    return [
        (
            row.doc_id,
            bytes(row.kept),
            row.n_bytes,
            [tuple(span) for span in row.removed],
        )
        for row in remove_repeated_bytes(
            make_documents_df(spark, rows), **options
        ).collect()
    ]


def test_edge_case_rows_and_boundary_lengths_match_brute_force(spark):
    letters = "".join(random.Random(1).choices("abcdefghij", k=900))
    rows = make_edge_case_rows() + [
        (1, f"1{letters[:200]}1"),
        (2, letters[:200]),
        (3, f"3{letters[200:399]}3"),
        (4, f"4{letters[200:399]}4"),
        (5, letters[400:550]),
        (6, letters[550:700]),
        (7, f"{letters[400:550]}\n{letters[550:700]}"),
        (8, f"é{letters[700:]}è" + prose(30, 1) + f"©{letters[700:]}ê"),
        (9, "ab" * 101),
    ]
    assert sort_rows(run_byte_dedup(spark, rows)) == sort_rows(
        brute_force_dedup(rows, 200)
    )


@pytest.mark.parametrize(
    ("length", "crowd", "block_bytes"),
    [(13, 10_000, 1 << 20), (14, 3, 2000), (40, 10, 5000)],
)
def test_dense_duplicates_match_brute_force_across_skew_thresholds(
    spark, length, crowd, block_bytes
):
    rng = random.Random(length)
    source_text = "".join(rng.choices("ab", k=600))
    rows = []
    for doc_id in range(120):
        start = rng.randrange(550)
        noise = ["".join(rng.choices("ab\n", k=rng.randrange(30))) for _ in range(2)]
        rows.append(
            (doc_id, source_text[start : start + rng.randrange(60)].join(noise))
        )
    result = run_byte_dedup(
        spark, rows, length=length, crowd=crowd, block_bytes=block_bytes
    )
    assert sort_rows(result) == sort_rows(brute_force_dedup(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert run_byte_dedup(spark, []) == []


@settings(deadline=None)
@given(st.text("ab\x00", min_size=40, max_size=200), st.integers(9, 40))
def test_every_substring_of_match_length_contains_a_trigger(text, length):
    width = trigger_width(length)
    triggers = find_triggers(TextBuffer(pa.array([text])), width)
    for start in range(len(text) - length + 1):
        assert ((triggers >= start) & (triggers + width <= start + length)).any()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 255), min_size=1, max_size=40), min_size=1, max_size=5
    )
)
def test_suffix_ranks_match_naive_sort(strings):
    suffixes = [
        tuple(string[start:]) for string in strings for start in range(len(string))
    ]
    ranks = suffix_ranks(
        np.concatenate(strings), np.array([len(string) for string in strings])
    )
    sorted_suffixes = sorted(set(suffixes))
    assert ranks.tolist() == [sorted_suffixes.index(suffix) for suffix in suffixes]


def test_dictionary_and_parse_yield_lexicographic_suffix_order():
    length = 24
    data = bytes(random.Random(2).choices(b"ab", [9, 1], k=3000))
    triggers = find_triggers(TextBuffer(pa.array([data])), trigger_width(length))
    triggers = triggers[triggers + length <= len(data)]
    contexts = [
        data[previous + 1 : current + length]
        for previous, current in zip(triggers, triggers[1:])
    ]
    order = sort_suffixes(pa.array(contexts), length)
    suffixes = [
        contexts[row][offset:] for row, offset in zip(order.texts, order.offsets)
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == triggers[-1] - triggers[0]
    prefix_matches = [
        left[:length] == right[:length] for left, right in zip(suffixes, suffixes[1:])
    ]
    assert order.matches_next.tolist() == [*prefix_matches, False] and any(
        prefix_matches
    )
