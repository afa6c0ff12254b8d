import re

import pytest

from hazecast.llm.decontamination import (
    OverlapSettings,
    remove_benchmark_spans,
    drop_contaminated,
    measure_contamination,
)
from hazecast.session import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, prose(13, 1)),
    (2, prose(30, 2)),
    (10, prose(20, 2)),
    (10, prose(20, 2)),
    (3, "Short, short QUESTION?"),
    (4, "Éclair"),
    (None, prose(15, 902)),
    (5, None),
    (6, "?!"),
]
ROWS = make_edge_case_rows() + [
    (1, f"{prose(247, 11)} {prose(13, 1)}"),
    (2, f"{prose(13, 1)} {prose(248, 12)}"),
    (3, f"{prose(12, 1)} other {prose(13, 1)[1:]}"),
    (4, "-- " + prose(30, 2).replace(" ", "_\n").replace("k", "K")),
    (5, "a short short question; SHORT short question short short"),
    (6, "éclair Éclairs ÉCLAIR"),
]


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(rows, items):
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, split_words(item_text)) for item_id, item_text in items
        ):
            for ngram in (
                item_words[i : i + 13]
                for i in range(max(len(item_words) - 12, bool(item_words)))
            ):
                for start in range(len(words)):
                    if words[start : start + len(ngram)] == ngram:
                        matched_positions.update(range(start, start + len(ngram)))
                        matched_ids.add(item_id)
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        ), is_contaminated


@pytest.mark.parametrize(
    ("items", "overlap"),
    [
        (BENCHMARK_ITEMS, OverlapSettings()),
        (BENCHMARK_ITEMS[:4], OverlapSettings()),
        (BENCHMARK_ITEMS, OverlapSettings(broadcast_bytes=0)),
    ],
    ids=["short items", "long items", "too large to broadcast"],
)
def test_edge_cases_match_brute_force(spark, items, overlap):
    result_df = measure_contamination(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, items), overlap
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_contamination(ROWS, items)
    )


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, ROWS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, result in zip(ROWS, brute_force_contamination(ROWS, BENCHMARK_ITEMS))
        if not result[-1]
    ]
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    clean_rows = [(2, " No. "), (3, None)]
    rows = [
        (1, "(Ask a short, short question: Éclair!) Why? Éclair. Done."),
        *clean_rows,
    ]
    result_df = remove_benchmark_spans(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert sort_rows(result_df.select("doc_id", "text").collect()) == [
        (1, "(Ask a Why? Done."),
        *clean_rows,
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        measure_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = measure_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert sort_rows(result_df.collect()) == [(1, 2, [], [], False)]
