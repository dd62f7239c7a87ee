import random
from itertools import pairwise

import pytest

from galley.operators.components import connected_components
from galley.session import create_literal_df
from tests.comparing import assert_same_rows, rows

_RNG = random.Random(3)
GRAPHS = {
    "long_chain": list(pairwise(_RNG.sample(range(400), 400))),
    "star": [(999, leaf) for leaf in range(300)],
    "random_with_loops_and_repeats": [
        (_RNG.randrange(200), _RNG.randrange(200)) for _ in range(120)
    ]
    * 2
    + [(5, 5)],
    "empty": [],
}


def reference_components(edges: list[tuple]) -> dict:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("name", GRAPHS)
def test_nodes_map_to_minimum_id_in_component(spark, name):
    edges = [(f"N{a}", f"N{b}") for a, b in GRAPHS[name]]
    result = connected_components(create_literal_df(spark, edges, "a string, b string"))
    assert_same_rows(
        rows(result),
        [
            (node, root)
            for node, root in reference_components(edges).items()
            if node != root
        ],
    )
