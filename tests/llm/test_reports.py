"""Validate the built-in reports on a sample corpus against SQL, brute force or held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hazecast.llm import queries
from hazecast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import sort_rows
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_suffixes import brute_force_dedup


@pytest.fixture(scope="module")
def corpus(data_root):
    return data_root / "sf0.01"


def load_texts(data_dir):
    table = pq.read_table(data_dir / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_repeated_bytes_match_brute_force(spark, small_data):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, size, spans in brute_force_dedup(
            load_texts(small_data), 200
        )
    ]
    actual = queries.repeated_bytes(spark, str(small_data)).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_packed_chunks_match_token_checksums_and_limit_padding(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in load_texts(corpus)
    }
    chunks = queries.packed_pieces(spark, str(corpus)).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.98 * 4096 * len({chunk.sequence_id for chunk in chunks})


def test_pii_report_lists_reference_pattern_spans_first(spark, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, str(corpus)).collect()
    }
    for doc_id, text in load_texts(corpus):
        spans, row = find_reference_spans(text), rows_by_id[doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        kinds = [kind for kind, _, _ in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
    assert any("secret" in row.spans for row in rows_by_id.values())
    assert sum("name" in row.spans for row in rows_by_id.values()) < 0.005 * len(
        rows_by_id
    )


def test_toxicity_ranks_held_out_documents_without_label_leakage(
    spark, corpus, tmp_path
):
    scores = queries.toxicity_scores(spark, str(corpus)).toPandas()
    labels = pq.read_table(corpus / "labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.9

    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id
    ]
    flipped_labels = labels.assign(toxic=labels.toxic ^ np.int32(is_held_out))
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(corpus / "documents.parquet")
    assert queries.toxicity_scores(spark, str(tmp_path)).toPandas().equals(scores)
