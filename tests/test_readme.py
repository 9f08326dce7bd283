"""Run the README's Python examples in order."""

from __future__ import annotations

import re
from pathlib import Path


def test_readme_examples_run(spark, smallest_tables, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {"spark": spark, "data": smallest_tables, "out": str(tmp_path)}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert not any(
        namespace[df_name].isEmpty() for df_name in ("orders", "faults", "newest")
    )
