import math
import random
import re
from itertools import groupby

import numpy as np
import pytest

from hazecast.llm.substrings import estimate_counts, remove_repeated_passages
from tests.comparing import get_executed_plan
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, sort_rows


def brute_force_dedup(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, math.inf), math.inf if doc_id is None else doc_id
            )
    for doc_id, words in tokenized:
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            min_doc_id = min_doc_ids[tuple(words[start : start + window])]
            if min_doc_id < (math.inf if doc_id is None else doc_id):
                removal_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        yield doc_id, retained_words, len(words), [
            (run[0], run[-1] + 1) for run in runs
        ]


def run_passage_dedup(spark, rows, **options):
    return [
        (
            row.doc_id,
            row.text.split(),
            row.n_words,
            [tuple(span) for span in row.removed],
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), **options
        ).collect()
    ]


def test_edge_case_rows_match_brute_force(spark):
    passage = prose(50, 1)
    rows = make_edge_case_rows() + [
        (3, f"{prose(20, 2)}\n{passage} {prose(9, 3)}"),
        (1, passage.replace(" ", " \t")),
        (2, " ".join(passage.split()[1:]) + " other"),
        (4, f"{passage} {passage}"),
        (5, passage),
        (6, passage.upper()),
        (7, " ".join([prose(55, 4)] * 3)),
    ]
    assert sort_rows(run_passage_dedup(spark, rows)) == sort_rows(
        brute_force_dedup(rows, 50)
    )


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_dense_duplicates_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(150)]
    result = run_passage_dedup(spark, rows, window=7, block_bytes=block_bytes)
    assert sort_rows(result) == sort_rows(brute_force_dedup(rows, 7))


def test_duplicate_rows_exceeding_block_size_each_produce_a_result(spark):
    rows = [(2, prose(60, 1))] * 200 + [(1, prose(55, 1))]
    assert sort_rows(run_passage_dedup(spark, rows, block_bytes=8000)) == sort_rows(
        brute_force_dedup(rows, 50)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_documents_df(spark, [(1, "a b c"), (2, " x\n\na  b c\ty\n z")])
    texts = {
        row.doc_id: row.text
        for row in remove_repeated_passages(docs, window=3).collect()
    }
    assert texts == {1: "a b c", 2: " x\n\ny\n z"}


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == []


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    hashes = np.random.default_rng(0).integers(-(2**31), 2**31, 50_000).astype(np.int32)
    hashes = np.concatenate([hashes, hashes[:5000]])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = estimate_counts(hashes, np.ones(len(hashes), np.int8))
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.02


def test_plan_has_single_scan_and_no_hash_partitioning(spark, small_data):
    docs = spark.read.parquet(str(small_data / "documents.parquet"))
    plan = get_executed_plan(remove_repeated_passages(docs))
    assert plan.count("FileScan") == 1
    assert "hashpartitioning" not in plan
