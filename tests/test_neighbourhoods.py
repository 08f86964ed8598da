"""Tests for nearest-neighbour search and connected components, checked against brute-force results."""

import random

import pytest

from plumehouse.operators.components import with_components
from plumehouse.operators.nearest import QUERY, TARGET, find_nearest_targets
from plumehouse.plans.network.neighbours import group_sites_by_proximity
from tests.builders import make_reading
from tests.support import haversine_km, collect_sorted_rows


def generate_positions(rng, count):
    """Generate `count` positions per region: a dense cluster, the antimeridian and the North Pole."""
    dense_cluster = [
        (40 + rng.gauss(0, 0.02), -100 + rng.gauss(0, 0.02)) for _ in range(count)
    ]
    antimeridian = [
        (rng.uniform(-0.5, 0.5), rng.choice((-1, 1)) * rng.uniform(179.5, 180))
        for _ in range(count)
    ]
    pole = [(rng.uniform(89.4, 90), rng.uniform(-180, 180)) for _ in range(count)]
    return dense_cluster + antimeridian + pole


@pytest.mark.parametrize("targets_per_cube", [1000, 20])
def test_nearest_targets_match_brute_force_with_and_without_cube_subdivision(
    spark, targets_per_cube
):
    rng = random.Random(4)
    queries = [*generate_positions(rng, 15), (-50.0, 10.0)]
    targets = generate_positions(rng, 60)
    expected = [
        (*query, *target)
        for query in queries
        for target in sorted(targets, key=lambda target: haversine_km(query, target))[
            :3
        ]
        if haversine_km(query, target) <= 20
    ]

    input_dfs = spark.createDataFrame(queries, QUERY), spark.createDataFrame(
        targets, TARGET
    )
    nearest_df = find_nearest_targets(
        *input_dfs, radius_km=20, k=3, targets_per_cube=targets_per_cube
    )

    assert collect_sorted_rows(nearest_df, *QUERY, *TARGET) == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [1000, 60])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, edges_per_task
):
    node_ids = random.Random(5).sample(range(10_000), 300)
    chain = node_ids[:180]
    star = node_ids[180:290]
    isolated = node_ids[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(chain[1:], chain),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, *zip(isolated))
        for node in component
    ]

    nodes_df = spark.createDataFrame(zip(node_ids), ["node"])
    edges_df = spark.createDataFrame(edges, ["node", "other"])

    assert collect_sorted_rows(
        with_components(nodes_df, edges_df, edges_per_task)
    ) == sorted(expected)


def test_nearby_sites_are_grouped_transitively(dataset):
    sites_890m_apart = [
        make_reading(site_num=50 - step, latitude=40 + 0.008 * step)
        for step in range(30)
    ]
    isolated_site = make_reading(site_num=1, latitude=39.99)

    groups_df = group_sites_by_proximity(
        dataset([*sites_890m_apart, isolated_site]).readings()
    )

    assert set(collect_sorted_rows(groups_df, "lead_site_num", "group_size")) == {
        (21, 30),
        (1, 1),
    }
