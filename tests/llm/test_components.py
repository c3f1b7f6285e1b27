import random

import pytest

from ledgersift.llm.components import connected_components
from tests.comparing import collect_rows
from tests.llm.corpora import make_df, reference_components


@pytest.mark.parametrize("task_links", [300, 1_000_000])
def test_chains_stars_and_pairs_match_union_find(spark, task_links):
    rng = random.Random(1)
    chain = rng.sample(range(-5000, 0), 1200)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 1900)),
        *((rng.randrange(500), rng.randrange(500)) for _ in range(300)),
        (7000, 7001),
        (7001, 7000),
        (8000, 8000),
    ]
    components = connected_components(
        make_df(spark, edges, "a long, b long").select("a", "b"), task_links
    )
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    assert sorted(collect_rows(components.rows)) == sorted(
        reference_components(
            {n for edge in non_loop_edges for n in edge}, non_loop_edges
        ).items()
    )
