"""Jobs that run each corpus operator on a full table at ``<data_dir>/<name>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` marks some
documents as ``toxic``. ``benchmark`` contains test items, ``embeddings`` contains labelled vectors,
and ``conversations`` has one row per logged turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.chat import format_conversations
from changeloom.llm.decontamination import flag_contaminated
from changeloom.llm.embedding_dedup import group_similar_embeddings
from changeloom.llm.language_id import identify_languages, train_language_model
from changeloom.llm.line_dedup import remove_repeated_lines
from changeloom.llm.near_dedup import Jaccard, group_near_duplicates
from changeloom.llm.packing import pack_pieces
from changeloom.llm.personal_data import HIGH_CONFIDENCE_KINDS, find_personal_data
from changeloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from changeloom.llm.spans import format_spans, filter_by_kind
from changeloom.llm.tokens import tokenize_into_pieces
from changeloom.llm.toxicity import score_toxicity, train_toxicity_model

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _build_span_report(scanned_docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the spans of ``kinds``, plus a list of all spans. The report
    locates sensitive values without exposing them."""
    spans = F.col("spans")
    return scanned_docs.select(
        "doc_id",
        *[
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "toxic_clauses",
        "pattern",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, within its label at a cosine threshold of 0.98."""
    return group_similar_embeddings(
        table(spark, data_dir, "embeddings"), min_cosine=0.98, within="label"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items contained in each document."""
    docs = table(spark, data_dir, "documents")
    items = table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, items)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials and other high-entropy strings in each document."""
    return _build_span_report(
        find_secrets(table(spark, data_dir, "documents")), PATTERN_KINDS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, along with their line numbers."""
    return remove_repeated_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document: addresses and phone, card, account or identity numbers."""
    return _build_span_report(
        find_personal_data(table(spark, data_dir, "documents")), HIGH_CONFIDENCE_KINDS
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed position of each piece of ``docs``, with a checksum instead of token ids."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return packing_plan(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = table(spark, data_dir, "documents")
    return group_near_duplicates(docs, Jaccard(shingle_words=4, percent=80))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    return identify_languages(docs, train_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping duplicates and prefixes of longer ones."""
    return format_conversations(table(spark, data_dir, "conversations"))
