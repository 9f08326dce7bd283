"""Synthetic text generators and brute-force reference implementations for operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    """TEXT Doc_ID id component hubs size score spans kept digest text_hash line part
    verdict shard c0 c1 toxic document scope a.b""".split()
)


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Build a DataFrame from ``texts``, using each index as the ID unless the entry is an (id, text) tuple."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.lit(name).alias(name) for name in CLASHING_COLUMNS], "*")


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(random.Random(seed), count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) or 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_jvm_only(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|InArrow", plan)
