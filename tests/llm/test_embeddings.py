import itertools

import numpy as np
import pytest

from hazecast.llm.caps import design_filters, list_decode
from hazecast.llm.embeddings import find_near_duplicate_vectors
from hazecast.session import create_small_df
from tests.llm.corpus import find_connected_components, sort_rows, with_clashing_columns


def collect_components(spark, rows, **options):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>, label int")
    vectors_df = with_clashing_columns(df.repartition(3))
    result = find_near_duplicate_vectors(vectors_df, **options).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    return sort_rows((row.vec_id, row.component_id, row.n_links) for row in result)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("part_vectors", [1000, 40], ids=["one tile", "many tiles"])
def test_links_and_components_match_brute_force(spark, part_vectors):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.standard_normal((60, 64)))[
        np.minimum(np.arange(450) // 4, 59)
    ]
    vectors = centroids + rng.uniform(0, 0.05, (450, 1)) * rng.standard_normal(
        (450, 64)
    )
    labels = rng.integers(2, size=450)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    ids = rng.permutation(450).tolist()
    rows = zip(ids, (vectors * rng.uniform(0.1, 9, (450, 1))).tolist(), labels.tolist())
    result = collect_components(spark, rows, recall=0.999999, part_vectors=part_vectors)
    assert result == sort_rows(find_connected_components(ids, adjacency))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    expected = [(n, n, 0) for n in range(12)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected += [(20, 20, 0), (21, 21, 0), (22, 22, 0)]
    rows += [(31, [1.0, 2.0], 1)] * 2 + [
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected += [(31, 30, 3), (31, 30, 3), (30, 30, 3), (None, 30, 3)]
    rows += [(31, [2.0, -1.0], 1), (None, [1.0, 2.0], 2)]
    expected += [(31, 31, 0), (None, None, 0)]
    assert collect_components(spark, rows) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_components(spark, []) == []


def test_list_decode_returns_exactly_the_directions_meeting_threshold():
    scores = np.random.default_rng(1).standard_normal((4, 30, 5))
    expected = [
        (row, direction_id)
        for row in range(30)
        for direction_id, block_scores in enumerate(itertools.product(*scores[:, row]))
        if sum(block_scores) >= 4
    ]
    assert sorted(zip(*list_decode(scores, 4))) == expected


@pytest.mark.parametrize(
    ("dimensions", "population"), [(64, 50_000), (8, 100), (301, 10_000), (64, 10**9)]
)
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    dimensions, population
):
    queries, orthogonal = l2_normalize(
        np.random.default_rng(2).standard_normal((2, 2000, dimensions))
    )
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * queries).sum(axis=1, keepdims=True) * queries
    )
    filters = design_filters(dimensions, population, cosine=0.93, recall=0.999, seed=0)

    def compute_collision_rate(candidates):
        assignments = [
            set(zip(*filters.passed(vectors))) for vectors in (queries, candidates)
        ]
        return len({row for row, _ in assignments[0] & assignments[1]}) / len(queries)

    assert (
        compute_collision_rate(0.93 * queries + np.sqrt(1 - 0.93**2) * orthogonal)
        >= 0.995
    )
    assert compute_collision_rate(orthogonal) <= 0.002
