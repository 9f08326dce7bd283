from __future__ import annotations

import re
from pathlib import Path


def test_corpus_example_runs(spark, smallest_tables):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    [example] = re.findall(r"```python corpus\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data": smallest_tables}
    exec(example, namespace)
    assert max(len(row.ids) for row in namespace["sequences"].collect()) == 4 * 2048
