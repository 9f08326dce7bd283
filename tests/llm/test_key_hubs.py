from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from changeloom.llm.frames import TempTables
from changeloom.llm.key_hubs import _partition_keys, with_key_hubs
from changeloom.llm.ragged import RaggedArray
from changeloom.llm.shared_keys import pack_key_matrix
from tests.support import assert_rows_equal


def test_hub_is_min_id_per_key_even_if_key_is_hot_in_only_some_tasks(spark):
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(-(1 << 63), 1 << 63, 18_000), size=(3000, 3))
    keys[::3, 0], keys[[5, *range(2500, 3000)], 1] = 7, -7
    table = pa.table(
        {"id": range(3000), "copies": [1] * 3000, "content": pack_key_matrix(keys)}
    )
    ids_by_key = defaultdict(set)
    hubs_by_id = defaultdict(set, {item_id: set() for item_id in range(500)})
    for item_id, item_keys in enumerate(keys.tolist()):
        for key in item_keys:
            ids_by_key[key].add(item_id)
    for group in (group for group in ids_by_key.values() if len(group) > 1):
        for item_id in group:
            hubs_by_id[item_id].add(min(group))

    def unpack_keys(content: pa.Array) -> RaggedArray:
        packed = RaggedArray.of_texts(content)
        return RaggedArray(packed.values.view(np.uint64), packed.offsets // 8)

    first_df, second_df, duplicates_df = map(
        spark.createDataFrame, (table[:2000], table[2000:], table[:500])
    )
    with TempTables(spark) as temp_tables:
        result_df = with_key_hubs(
            first_df.union(second_df).union(duplicates_df),
            unpack_keys,
            keys.size,
            temp_tables,
        )
        assert_rows_equal(
            result_df,
            [
                (item_id, 1 + (item_id < 500), sorted(hubs))
                for item_id, hubs in hubs_by_id.items()
            ],
        )


def test_shuffle_payload_is_twelve_bytes_per_key_id_pair():
    keys = np.random.default_rng(1).integers(0, 1 << 62, size=(1000, 5))
    batch = pa.record_batch({"id": range(1000), "content": pack_key_matrix(keys)})
    ragged_keys = RaggedArray(keys.ravel().view(np.uint64), np.arange(1001) * 5)
    partitioned = pa.concat_batches(
        _partition_keys(iter([batch]), lambda _: ragged_keys, portion=0, ranges=7)
    )
    assert RaggedArray.of_texts(partitioned["pairs"]).sizes.sum() == 12 * keys.size
