from __future__ import annotations

import random

import pytest

from changeloom.llm.components import LINK_SCHEMA, connected_components
from changeloom.llm.frames import TempTables
from tests.llm.corpus import reference_components
from tests.support import assert_rows_equal, make_df, settings

SHUFFLED_IDS = random.Random(0).sample(range(-300, 300), 600)


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(4, 4), (2, 1), (2, 1), (1, 2)],
        list(zip(SHUFFLED_IDS, SHUFFLED_IDS[1:], strict=False)),
        [(1000, node) for node in range(500)]
        + [(node, node + 1) for node in range(2000, 2100, 3)],
    ],
    ids=["none", "repeats", "chain", "star"],
)
@pytest.mark.parametrize("links_per_task", [100, 1000])
def test_components_match_brute_force_regardless_of_task_count(
    spark, links, links_per_task
):
    root_by_node = reference_components(
        {node for link in links for node in link}, links
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), TempTables(spark) as temp_tables:
        links_df = temp_tables.store(make_df(spark, LINK_SCHEMA, links).repartition(7))
        result_df = connected_components(links_df, temp_tables, links_per_task)
        assert_rows_equal(
            result_df,
            [(node, root) for node, root in root_by_node.items() if node != root],
        )
    assert not temp_tables.exists()
