import random

import numpy as np
import pytest

from hazecast.llm.forest import LshForest
from hazecast.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    words,
)


def brute_force_components(rows):
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        set(zip(*(tokens[i:] for i in range(5)))) or {tuple(tokens)}
        for tokens in tokenized
    ]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for a in shingle_sets] for b in shingle_sets]
    )
    return find_connected_components([doc_id for doc_id, _ in rows], adjacency)


def mutate_text(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for replacement in words(n_edits, seed):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


@pytest.mark.parametrize(
    "part_shingles", [1 << 18, 5000], ids=["one tile", "many tiles"]
)
def test_links_and_clusters_match_brute_force(spark, part_shingles):
    rows = [(n, mutate_text(prose(150, 1), n % 6, n)) for n in range(200)]
    rows += [(300 + n, " ".join(words(300, 2)[9 * n : 9 * n + 100])) for n in range(20)]
    # Jaccard similarity to document 400 is exactly 0.8 for 401 and just below that for 402.
    rows += [(400, prose(44, 3)), (401, prose(54, 3).upper()), (402, prose(35, 3))]
    rows += [
        (500, "two words"),
        (501, "Two\nwords"),
        (502, "two words more"),
        *make_edge_case_rows(),
    ]
    settings = SimilaritySettings(part_shingles=part_shingles)
    result = cluster_near_duplicates(make_documents_df(spark, rows), settings).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(
        brute_force_components(rows)
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in result)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(200, 1)
    rows = make_edge_case_rows() + [
        (7, text),
        (7, mutate_text(text, 1, 1)),
        (8, text),
        (None, prose(9, 5)),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [-5, 7, 900, 903, 904, 904, 906, 907, None]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_prefixes_shorten_until_target_recall_is_reached():
    forest = LshForest()
    assert forest.prefixes(0.95, 0.99999) == [8]
    assert forest.prefixes(0.8, 0.999) == [8, 7]
    assert forest.prefixes(0.8, 0.99999) == [8, 7, 6, 5]
    with pytest.raises(ValueError, match="cannot reach"):
        forest.prefixes(0.1, 0.99999)


def test_per_tree_collision_rate_matches_expected_probability():
    forest, n_pairs = LshForest(), 1000
    shingles = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 50), dtype=np.uint64
    )
    paired_shingles = np.concatenate([shingles[:, :45], shingles[:, 5:]])
    signatures = forest.sign(paired_shingles.ravel(), np.full(2 * n_pairs, 45))
    for prefix_length, nodes in zip([8, 5, 1], forest.ascend(signatures, [8, 5, 1])):
        collisions = nodes[:, :n_pairs] == nodes[:, n_pairs:]
        assert collisions.mean() == pytest.approx(0.8**prefix_length, abs=0.015)
