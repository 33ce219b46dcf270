import random
from itertools import pairwise

import pytest

from tests.support import rows
from textgate.operators.components import LINKS_PER_BLOCK, connected_components
from textgate.sources.tables import create_local_df


def reference_components(edges):
    root = {node: node for edge in edges for node in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return sorted(
        (node, min_node) for node, min_node in root.items() if node != min_node
    )


@pytest.mark.parametrize(
    "block_links",
    [LINKS_PER_BLOCK, 16, 1],
    ids=["one block", "many blocks", "star steps only"],
)
def test_components_match_reference_on_path_star_and_random_graphs(spark, block_links):
    rng = random.Random(11)
    path_edges = list(pairwise(rng.sample(range(-60, 60), 120)))
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(170)
    ]
    edges = [*path_edges, *star_edges, *random_edges, (9000, 9000), (2**62, 2**62 + 1)]
    df = create_local_df(spark, edges, "node bigint, parent bigint")
    assert rows(
        connected_components(df, block_links=block_links)
    ) == reference_components(edges)
