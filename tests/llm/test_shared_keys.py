from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from changeloom.llm.shared_keys import pack_key_matrix, find_shared_keys
from tests.support import assert_rows_equal


def test_finds_exactly_the_items_that_share_a_key(spark):
    keys = np.random.default_rng(0).integers(-9000, 9000, size=(3000, 3))
    keys[::3, 0] = 7
    items_df = spark.createDataFrame(
        pa.table({"id": range(3000), "keys": pack_key_matrix(keys)})
    )
    pairs = {
        (item_id, key)
        for item_id, item_keys in enumerate(keys.tolist())
        for key in item_keys
    }
    key_counts = Counter(key for _, key in pairs)
    result_df = find_shared_keys(
        items_df.union(items_df.limit(500)).repartition(5), keys_each=3
    )
    assert_rows_equal(
        result_df.distinct(),
        [(item_id, key) for item_id, key in pairs if key_counts[key] > 1],
    )
