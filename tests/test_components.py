"""Tests for connected components and station ID grouping."""

import random
from itertools import pairwise

from hazecast.operators import cleaning
from hazecast.operators.components import connected_components, find_identity_groups
from tests.building import table
from tests.comparing import collect_sorted_rows


def test_chain_star_and_random_components_are_labeled_by_min_node(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(399, node) for node in range(200, 400)]
    random_edges = [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(180)
    ]
    edges = chain_edges + star_edges + random_edges

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_ids_are_linked_by_shared_name_or_non_null_coordinates(spark):
    stations = [
        (5, "A", 37.1),
        (4, "A ", 37.1),
        (4, "B", 37.2),
        (3, "C", 37.2),
        (6, "a", 37.3),
        (7, "lost", None),
        (8, "lost", None),
        (9, "also lost", None),
        (1, None, 37.1),
    ]
    readings = [
        {"location_id": location_id, "location": name, "lat": lat}
        for location_id, name, lat in stations * 2
    ]
    named_readings = cleaning.filter_named_readings(table(spark, "readings", readings))
    assert collect_sorted_rows(
        find_identity_groups(
            named_readings, cleaning.compute_station_centroids(named_readings)
        )
    ) == [
        (3, 3, 3, 3),
        (4, 3, 3, 3),
        (5, 3, 3, 3),
        (6, 6, 1, 1),
        (7, 7, 2, 1),
        (8, 7, 2, 1),
        (9, 9, 1, 1),
    ]
