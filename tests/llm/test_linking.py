from __future__ import annotations

from pyspark.sql import functions as F

from changeloom.llm import linking
from changeloom.llm.frames import TempTables
from changeloom.llm.line_dedup import EditSimilarity
from changeloom.llm.neighborhoods import to_tiles
from tests.llm.corpus import random_text
from tests.support import assert_rows_equal


def test_blocks_of_one_neighborhood_are_distributed_across_passes(spark, monkeypatch):
    text = random_text(0, 100)
    block_id = F.col("id") % 200
    bytes_per_pass = []
    df = spark.range(400).withColumns({"text": F.lit(text), "size": F.lit(len(text))})
    members_df = df.selectExpr("id", "size", "0L AS hub", "id AS component")
    max_bytes_per_pass = 300 * len(text)

    def spy_to_tiles(*args):
        tiles_df = to_tiles(*args)
        bytes_per_pass.append(tiles_df.count() * len(text))
        return tiles_df

    monkeypatch.setattr(linking, "to_tiles", spy_to_tiles)
    with TempTables(spark) as temp_tables:
        links_df = linking._link_in_passes(
            members_df,
            block_id,
            F.array(block_id),
            df.drop("size"),
            EditSimilarity(),
            max_bytes_per_pass,
            temp_tables,
        )
        assert_rows_equal(links_df, [(i, i - 200) for i in range(200, 400)])
    assert sum(bytes_per_pass) == 400 * len(text)
    assert max(bytes_per_pass) <= max_bytes_per_pass
