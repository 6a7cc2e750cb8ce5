from __future__ import annotations

import random

import pytest

from adswing.relational import components
from tests.builders import make_df, values


def reference_component_roots(edges):
    neighbours = {}
    for src, dst in edges:
        neighbours.setdefault(src, set()).add(dst)
        neighbours.setdefault(dst, set()).add(src)
    roots = {}
    for start in sorted(neighbours):
        frontier = {start} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - roots.keys()
    return sorted((node, root) for node, root in roots.items() if node != root)


@pytest.mark.parametrize("unshuffled_bytes", [0, components.UNSHUFFLED_BYTES])
def test_converges_in_few_iterations_on_path_star_and_random_graphs(
    spark, monkeypatch, unshuffled_bytes
):
    monkeypatch.setattr(components, "UNSHUFFLED_BYTES", unshuffled_bytes)
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(250)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    materialize_calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )

    components_df = components.connected_components(
        make_df(spark, "one int, other int", edges)
    )

    assert values(components_df) == reference_component_roots(edges)
    assert len(materialize_calls) <= 10


def test_no_edges(spark):
    assert (
        values(
            components.connected_components(
                make_df(spark, "one string, other string", [])
            )
        )
        == []
    )
