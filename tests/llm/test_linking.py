"""Tests that dense near-duplicate clusters give exact results without all-pairs comparison."""

import numpy as np
from pyspark.sql import functions as F

from hazecast.llm.embeddings import find_near_duplicate_vectors
from hazecast.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hazecast.llm.linking import cluster_linked_items
from hazecast.session import create_small_df
from hazecast.sources.storage import materialize
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    sort_rows,
    words,
)


def test_dense_cluster_needs_linear_number_of_comparisons(spark):
    """Cluster 1-D points in a single bucket, linking pairs within a distance of 1."""
    points = np.concatenate([[0], np.linspace(-0.49, 0.49, 995), [0.7, -1.2, -2.1, 9]])
    points_df = create_small_df(
        spark, enumerate(points.tolist()), "key long, place double"
    )
    id_cols = {"item": F.col("key"), "first_id": F.col("key")}
    constant_cols = {
        "copies": F.lit(1),
        "weight": F.lit(1),
        "buckets": F.array(F.lit(7)),
    }
    items_df = materialize(points_df.withColumns(id_cols | constant_cols), "points")
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(max_distance):
        def compare(tile):
            tile_points = tile.members["place"].to_numpy()
            distances = abs(tile_points[tile.left, None] - tile_points[tile.right])
            comparison_count.add(distances.size)
            return distances <= max_distance

        return compare

    clusters_df = cluster_linked_items(
        items_df, points_df, make_comparator(1), make_comparator(0.5), part_weight=50
    )
    expected = find_connected_components(
        list(range(len(points))), abs(points[:, None] - points) <= 1
    )
    assert sort_rows(
        clusters_df.select("key", "class_id", "n_links").collect()
    ) == sort_rows(expected)
    assert comparison_count.value < 6 * len(points)


def test_dense_text_cluster_with_outliers_matches_brute_force(spark):
    rng, tokenized = np.random.default_rng(0), []
    for doc_id in range(150):
        tokens = words(400, 0)
        for position in rng.integers(400, size=1 if doc_id % 5 else 2 + doc_id // 10):
            tokens[position] = f"changed{doc_id}"
        tokenized.append(tokens)
    tokenized += tokenized[:20]
    shingle_sets = [set(zip(*(tokens[i:] for i in range(5)))) for tokens in tokenized]
    adjacency = np.array(
        [[len(a & b) / len(a | b) >= 0.8 for b in shingle_sets] for a in shingle_sets]
    )
    expected = find_connected_components(list(range(len(tokenized))), adjacency)

    docs_df = make_documents_df(spark, enumerate(map(" ".join, tokenized)))
    small_tile_settings = SimilaritySettings(part_shingles=8000)
    clusters_df = cluster_near_duplicates(docs_df, small_tile_settings).select(
        "doc_id", "class_id", "n_links"
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(expected)
    retained_ids = [
        row.doc_id
        for row in drop_near_duplicates(docs_df, small_tile_settings).collect()
    ]
    assert sorted(retained_ids) == sorted({class_id for _, class_id, _ in expected})


def test_dense_vector_cluster_with_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    noise = np.where(np.arange(300) % 10, 0.1, 0.35)[:, None] * rng.standard_normal(
        (300, 64)
    )
    vectors = (rng.standard_normal(64) + noise)[np.arange(330) % 300]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = find_connected_components(
        list(range(len(unit_vectors))), unit_vectors @ unit_vectors.T >= 0.93
    )

    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    vectors_df = create_small_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, recall=0.999999, part_vectors=40
    )
    assert sort_rows(
        result_df.select("vec_id", "component_id", "n_links").collect()
    ) == sort_rows(expected)
