"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns, and
columns other than ``doc_id``, ``text``, ``lang`` and ``n_chars`` pass through unchanged.
Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.decontamination import find_contamination, add_long_lines
from changeloom.llm.frames import (
    TempTables,
    with_positional_names,
    get_positional_column,
)
from changeloom.llm.jobs import packing_plan, table
from changeloom.llm.language_id import predict_language, train_language_model
from changeloom.llm.line_dedup import REMOVED_LINES, remove_repeated_lines
from changeloom.llm.near_dedup import group_near_duplicates

# Keep texts that mix known languages unless the top language's margin is below this threshold.
MIN_LANGUAGE_LEAD = 0.1


def _restore_column_names(rows: DataFrame, docs: DataFrame, **overrides) -> DataFrame:
    """Restore the original column names on ``rows`` from ``with_positional_names(docs)``."""
    return rows.select(
        *[
            overrides.get(name, F.col(f"c{i}")).alias(name)
            for i, name in enumerate(docs.columns)
        ]
    )


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    is_rejected = get_positional_column(docs, "doc_id").eqNullSafe(F.col("doc_id"))
    rejected_ids = rejected.select("doc_id").distinct()
    return _restore_column_names(
        with_positional_names(docs).join(rejected_ids, is_rejected, "left_anti"), docs
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, including null and letterless texts, and fill in
    missing ``lang`` values. If no document has a language label, keep all that contain a letter.
    """
    model = train_language_model(docs)
    text = get_positional_column(docs, "text")
    if not model.languages:
        return _restore_column_names(
            with_positional_names(docs).where(text.rlike(r"\p{L}")), docs
        )
    predictions_df = with_positional_names(docs).withColumn(
        "verdict", predict_language(text, model, MIN_LANGUAGE_LEAD)
    )
    lang = F.coalesce(get_positional_column(docs, "lang"), "verdict.lang_pred")
    return _restore_column_names(
        predictions_df.where("NOT verdict.ambiguous"), docs, lang=lang
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``. Documents
    left with no words are dropped; those that had none to begin with are kept."""
    input_cols = {
        name: get_positional_column(docs, name) for name in ("doc_id", "text")
    }
    deduplicated_df = remove_repeated_lines(
        with_positional_names(docs).withColumns(input_cols)
    )
    filtered_df = deduplicated_df.where(
        (F.size(REMOVED_LINES) == 0) | F.col("text").rlike(r"[\p{L}\p{N}]")
    )
    return _restore_column_names(
        filtered_df, docs, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group of documents sharing 80% of their five-word shingles. Rows
    with a null ID or no words are kept, as are all rows that share a retained ID."""
    return _drop_rejected(docs, group_near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` item, or a long line of one, since line deduplication
    may have removed its other lines. Rows sharing an ID, including a null ID, are dropped together.
    """
    return _drop_rejected(
        docs,
        find_contamination(docs, add_long_lines(table(spark, sf_dir, "benchmark"))),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null text counts as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is materialized, then deleted
    once the next stage's output has been written."""
    docs = table(spark, sf_dir, "documents")
    current_tables = None
    for _, stage in STAGES:
        previous_tables = current_tables
        current_tables = TempTables(spark)
        docs = current_tables.store(stage(spark, docs, sf_dir))
        if previous_tables is not None:
            previous_tables.discard()
    return docs
