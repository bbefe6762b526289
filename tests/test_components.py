from __future__ import annotations

from itertools import pairwise

from starmart.operators.components import connected_components
from tests.builders import create_dataframe, rows_of


def test_finds_components_for_chains_stars_cycles_and_isolated_vertices(spark):
    chain = list(range(300))
    star = list(range(1000, 1200))
    cycle = [-5, -4, -3, 2**62]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        (7000, 7000),
    ]
    expected = [chain, star, cycle, [7000], [8000]]
    vertices_df = create_dataframe(
        spark, "id bigint", [[vertex] for component in expected for vertex in component]
    )

    vertices_by_component = {}
    for vertex, component in rows_of(
        connected_components(
            vertices_df, "id", create_dataframe(spark, "x bigint, y bigint", edges)
        )
    ):
        vertices_by_component.setdefault(component, []).append(vertex)
    assert sorted(vertices_by_component.values()) == sorted(expected)
