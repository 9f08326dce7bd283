"""Convert chat logs to training text using only built-in Spark functions.

A service that logs the full conversation on every request stores many increasingly long prefixes
of each conversation. Only the longest version is kept for training.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.frames import TempTables, select_by_name, sanitize_text, store
from changeloom.llm.spans import cumulative_sum
from changeloom.operators.grouping import join_lookup

# A segment (the "stretch" column) covers a bounded range of turn numbers in one conversation.
_STRETCH = ["conv_id", "stretch"]
_ORDER = ["turn", "role", "digest"]
_HASH_COLUMNS = ["low", "high"]
_HEADER_COLUMNS = ["conv_id", "part", "n_turns", "n_copies"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.
    The training targets are the text and closing marker of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so a message cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) that is
    not a prefix of a longer one. Identical conversations are deduplicated, keeping the lowest id.

    Conversations are compared by their ordered roles and texts, ignoring turn numbers. Returns
    ``conv_id``, ``part``, the conversation's ``n_turns`` and ``n_copies``, the rendered ``text``,
    and its ``trained_spans`` (``start`` and exclusive ``end``, in code points). A conversation of
    up to ``turns_per_part`` turns produces a single row with part 0. Longer ones are split into
    parts of roughly that many turns to bound memory use per task.

    Roles are trimmed and lowercased; null or blank roles become ``unknown``. Null text is treated
    as empty, and long text is not truncated. Null turn numbers sort first. Duplicate rows count
    once, and ties on turn number are broken by role and then by a hash of the text. Rows with a
    null ``conv_id`` are dropped. Other columns are ignored, and empty input gives empty output.
    """
    role = F.coalesce(F.nullif(F.lower(F.trim("role")), F.lit("")), F.lit("unknown"))
    turn = F.col("turn").cast("long")
    normalized = (
        select_by_name(turns, "conv_id", "turn", "role", "text")
        .where("conv_id IS NOT NULL")
        .withColumns({"turn": turn, "role": role, "text": sanitize_text(F.col("text"))})
        .withColumn("stretch", F.expr(f"greatest(turn, 0) DIV {int(turns_per_part)}"))
        .withColumn("digest", F.unhex(F.md5("text")))
    )
    with TempTables(turns.sparkSession) as temp_tables:
        maximal_segments = store(
            _find_maximal_segments(normalized.drop("text").distinct(), temp_tables)
        )

    distinct_turns = F.collect_set(F.struct("turn", "role", "text")).alias("turns")
    segments = (
        normalized.groupBy(*_STRETCH)
        .agg(distinct_turns)
        .join(maximal_segments, _STRETCH)
    )
    segments = segments.withColumn("part", F.expr(f"first DIV {int(turns_per_part)}"))
    is_complete = F.size("turns") == F.col("n_turns")
    merged_turns = F.flatten(F.collect_list("turns")).alias("turns")
    parts = segments.where(~is_complete).groupBy(*_HEADER_COLUMNS).agg(merged_turns)
    return _render_parts(
        segments.where(is_complete).select(*parts.columns).union(parts), template
    )


def _add_prefix_aggregates(
    turns: DataFrame,
    agg_fn: Callable[[str], Column],
    combine: Callable,
    columns: list[str],
) -> DataFrame:
    """Add ``<name>_before`` for each column: ``agg_fn`` over the conversation's preceding turns.
    The running aggregate within a segment is combined with the totals of earlier segments.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    segment_window = preceding.partitionBy(*_STRETCH).orderBy(*_ORDER)
    conv_window = preceding.partitionBy("conv_id").orderBy("stretch")
    totals = turns.groupBy(*_STRETCH).agg(
        *[agg_fn(name).alias(name) for name in columns]
    )
    offsets = F.struct(
        *[agg_fn(name).over(conv_window).alias(name) for name in columns]
    ).alias("carried")
    prefix_columns = {
        f"{name}_before": combine(
            F.zeroifnull(agg_fn(name).over(segment_window)),
            F.zeroifnull(F.col("carried")[name]),
        )
        for name in columns
    }
    joined = turns.join(totals.select(*_STRETCH, offsets), _STRETCH)
    return joined.withColumns(prefix_columns).drop("carried")


def _find_maximal_segments(turns: DataFrame, steps: TempTables) -> DataFrame:
    """Return the segments to keep, with their ``first`` position, ``n_turns`` and ``n_copies``.

    Prefixes are matched by a 128-bit rolling hash that XORs in a hash of each turn and its position.
    """
    indexed = _add_prefix_aggregates(
        turns.withColumn("one", F.lit(1)), F.sum, Column.__add__, ["one"]
    )
    hashes = {
        name: F.xxhash64(F.lit(name), "one_before", "role", "digest")
        for name in _HASH_COLUMNS
    }
    hashed = steps.store(indexed.withColumns(hashes))
    prefix_hashes = _add_prefix_aggregates(
        hashed, F.bit_xor, Column.bitwiseXOR, _HASH_COLUMNS
    )
    prefixes = prefix_hashes.select("one_before", "low_before", "high_before").toDF(
        "n_turns", *_HASH_COLUMNS
    )

    conversation_hashes = hashed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        *[F.bit_xor(name).alias(name) for name in _HASH_COLUMNS],
    )
    deduped = conversation_hashes.groupBy(*prefixes.columns).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal = deduped.join(prefixes.distinct(), prefixes.columns, "left_anti").drop(
        *_HASH_COLUMNS
    )
    segments = hashed.groupBy(*_STRETCH).agg(F.min("one_before").alias("first"))
    return join_lookup(segments, maximal, ["conv_id"], "inner")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), template.defused(turn.role), F.lit("\n")
        )
        return F.struct(
            turn.turn.alias("turn"),
            turn.role.alias("role"),
            F.md5(turn.text).alias("digest"),
            header.alias("header"),
            F.concat(template.defused(turn.text), F.lit(template.closing)).alias(
                "body"
            ),
        )

    def get_trained_span(turn: Column, end: Column) -> Column:
        span = F.struct(
            (end - 1 - F.length(turn.body)).alias("start"), (end - 1).alias("end")
        )
        return F.when(turn.role == template.trained_role, span)

    sorted_parts = parts.withColumn(
        "turns", F.sort_array(F.transform("turns", render_turn))
    )
    texts = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, F.lit("\n"))
    )
    end_offsets = cumulative_sum(F.transform(texts, lambda text: F.length(text)))
    return sorted_parts.select(
        *_HEADER_COLUMNS,
        F.array_join(texts, "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, get_trained_span)).alias(
            "trained_spans"
        ),
    )
