import random

import pytest

from tests.building import create_df
from tests.comparing import rows
from tests.llm.plainly import reference_components
from tramlake.llm.components import connected_components
from tramlake.llm.storage import workspace

RNG = random.Random(1)
CHAIN_EDGES = [(node, node + 1) for node in range(200)]
STAR_EDGES = [(1000, node) for node in range(1001, 1100)]
RANDOM_EDGES = [
    (RNG.randrange(2000, 2150), RNG.randrange(2000, 2150)) for _ in range(100)
]
EDGES = CHAIN_EDGES + STAR_EDGES + RANDOM_EDGES + [(-5, -5), (3, 4), (3, 4)]


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_components_match_reference_in_single_or_multiple_passes(spark, links_per_task):
    expected = reference_components({node for edge in EDGES for node in edge}, EDGES)
    with workspace(spark, "test") as materialize:
        assert (
            rows(
                connected_components(
                    create_df("a bigint, b bigint", EDGES), materialize, links_per_task
                )
            )
            == expected
        )
