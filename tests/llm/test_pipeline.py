"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hazecast.llm.queries import VOCABULARY_FILE
from hazecast.llm.tokenizing import resolve_tokenizer_path
from hazecast.session import create_small_df
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, sort_rows
from tests.llm.test_toxicity import insulting

CLEAN_ROWS = [(n, prose(40 + n, n)) for n in range(120)]
TOXIC_ROWS = [(n, insulting(60, n)) for n in range(200, 240)]
PII_ROW = (303, "write to made.up@example.org today")


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(rows):
        labels = [(n, 0) for n, _ in CLEAN_ROWS] + [(n, 1) for n, _ in TOXIC_ROWS[:30]]
        tables = {
            "documents": make_documents_df(spark, rows).withColumn(
                "n_chars", F.length("text")
            ),
            "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
            "benchmark": create_small_df(
                spark, [(1, prose(20, 500))], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_applies_every_stage_and_keeps_clean_documents(spark, corpus_of):
    duplicates = [(300, CLEAN_ROWS[100][1]), (301, CLEAN_ROWS[101][1] + " more")]
    contaminated_row = (302, f"{prose(100, 501)} {prose(20, 500)}")
    data_dir = corpus_of(
        [
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *duplicates,
            contaminated_row,
            PII_ROW,
            *make_edge_case_rows(),
        ]
    )
    first_chunks = corpus_pipeline.run(spark, data_dir).filter("start = 0").collect()

    expected = [*range(120), 303, -5, 900, 903, 904, 904, 906, 907]
    assert sorted(chunk.doc_id for chunk in first_chunks) == sorted(expected)
    [packed_ids] = [chunk.ids for chunk in first_chunks if chunk.doc_id == 303]
    redacted = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE)).encode(
        "write to [EMAIL] today"
    )
    assert np.frombuffer(packed_ids, "<u4").tolist() == [*redacted.ids, 2]


def test_redaction_recomputes_n_chars(spark):
    docs = make_documents_df(spark, [PII_ROW, (1, None)]).withColumn(
        "n_chars", F.lit(34).cast("long")
    )
    redacted = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert redacted.dtypes == docs.dtypes
    assert sort_rows(redacted.select("doc_id", "n_chars").collect()) == [
        (1, None),
        (303, 22),
    ]


def test_empty_corpus_returns_no_rows(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).collect() == []
