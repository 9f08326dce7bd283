"""Batch jobs for the products table and its typed changelog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.columns import ascii_upper
from changeloom.jobs import inputs
from changeloom.jobs.inputs import PRODUCT_COLUMNS, PRODUCT_KEY, PRODUCT_VALUE_COLUMNS
from changeloom.jobs.outputs import publish
from changeloom.operators import apply, changelog, encode, history
from changeloom.operators.changelog import DELETE, OP, SEQ, UPSERT
from changeloom.plans.catalog import TableName
from changeloom.sources.startup import after_snapshot

SNAPSHOT_DAY = date(2025, 3, 17)
REPORTING_DAYS = [
    date(2025, 3, 10),
    date(2025, 3, 17),
    date(2025, 3, 24),
    date(2025, 3, 31),
]


def _seq_and_op_columns() -> list[Column]:
    return [F.col(SEQ).alias("seq"), F.col(OP).alias("change_op")]


def apply_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the changelog to the products table and write the resulting state."""
    products = inputs.table(spark, data_dir, "products")
    state = apply.apply_changelog(
        products, inputs.read_product_changelog(spark, data_dir), PRODUCT_KEY
    )
    return publish(state, work_dir, "products")


def normalize_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalize row kinds to upserts and deletes in the target schema; quarantine null-key rows."""
    changes = inputs.read_product_changelog(spark, data_dir, keep_null_keys=True)
    valid_changes, null_key_changes = changelog.split_null_keys(changes, PRODUCT_KEY)
    publish(null_key_changes, work_dir, "set_aside")
    target_schema = inputs.table(spark, data_dir, "products").schema
    projected = changelog.deduplicate_by_position(
        changelog.project_to_target(valid_changes, target_schema)
    )
    return projected.select(*_seq_and_op_columns(), *target_schema.names)


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink the changelog to each product's last change, deletes included."""
    latest = changelog.compact_changes(
        inputs.read_product_changelog(spark, data_dir), PRODUCT_KEY
    )
    return latest.select(*PRODUCT_KEY, *_seq_and_op_columns(), *PRODUCT_VALUE_COLUMNS)


def compact_by_computed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact by the manually entered SKU, trimmed and uppercased; keep all rows with a blank SKU."""
    changes = inputs.read_product_changelog(spark, data_dir, keep_null_keys=True)
    normalized_sku = F.nullif(ascii_upper(F.trim("sku")), F.lit(""))
    seq, op = _seq_and_op_columns()
    latest = changelog.compact_by_computed_keys(
        changes.select(SEQ, OP, "product_id", "sku", "stock"),
        {"compaction_key": normalized_sku},
    )
    return latest.select(seq, "compaction_key", op, "product_id", "sku", "stock")


def upsert_column_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only weight and stock; new products get the default name 'unnamed'."""
    partial_changes = inputs.read_product_changelog(spark, data_dir).select(
        SEQ, OP, "product_id", "weight", "stock"
    )
    products = inputs.table(spark, data_dir, "products")
    return apply.upsert(
        products, partial_changes, PRODUCT_KEY, defaults={"product_name": "unnamed"}
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each upserted product-category pair into the link table if it is not already present."""
    products = inputs.table(spark, data_dir, "products")
    product_categories = products.select("product_id", "category").dropna()
    upserts = changelog.drop_deletes(inputs.read_product_changelog(spark, data_dir))
    return apply.insert_ignore(product_categories, upserts, added_as="added")


def append_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all inserts to a copy of products with no primary key, without deduplicating."""
    inserts, _ = changelog.split_inserts(
        inputs.table(spark, data_dir, "product_changes")
    )
    return apply.append_rows(inputs.table(spark, data_dir, "products"), inserts)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every product that has a delete in the changelog, even if it is later reinserted."""
    deletes = inputs.table(spark, data_dir, "product_changes").where(
        F.col("row_kind") == "DELETE"
    )
    return apply.delete_by_key(
        inputs.table(spark, data_dir, "products"), deletes, PRODUCT_KEY
    )


def apply_ignoring_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product archive by applying only upserts, so deleted keys keep their last values."""
    upserts = changelog.drop_deletes(inputs.read_product_changelog(spark, data_dir))
    products = inputs.table(spark, data_dir, "products")
    return apply.apply_changelog(products, upserts, PRODUCT_KEY, seq_as="last_seq")


def apply_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changelog with before-images as deletes, so one with no after-image removes its row."""
    changes = inputs.read_product_changelog(spark, data_dir, retract=True)
    return apply.apply_changelog(
        inputs.table(spark, data_dir, "products"), changes, PRODUCT_KEY
    )


def partial_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changelog as partial updates, where nulls do not overwrite existing values."""
    changes = inputs.read_product_changelog(spark, data_dir)
    return apply.partial_update(
        inputs.table(spark, data_dir, "products"), changes, PRODUCT_KEY
    )


def map_events_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest activity from application events, treating errors as deletes."""

    def to_user_changes(events: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        op = F.when(event_type.isin("signup", "click", "purchase"), UPSERT).when(
            event_type == "error", DELETE
        )
        return events.select(
            "user_id",
            F.struct("event_id", "ts", "event_type", "value").alias(SEQ),
            F.when(F.col("user_id").isNotNull(), op).alias(OP),
        )

    changes = changelog.to_changelog(
        inputs.table(spark, data_dir, "events"), to_user_changes
    )
    latest_events = apply.get_live_rows(changes, ["user_id"]).select(
        "user_id", f"{SEQ}.*"
    )
    return latest_events.select("user_id", "event_id", "event_type", "ts", "value")


def apply_write_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table keyed by SKU, uppercasing the SKU and converting weight to grams on write."""
    raw_changes = inputs.table(spark, data_dir, "product_changes")
    expressions = {
        "sku": ascii_upper(F.col("sku")),
        "weight_g": (F.col("weight") * 1000).cast("decimal(20,7)"),
    }
    changes = changelog.normalize_changelog(raw_changes, ["sku"])
    transformed = changelog.with_write_expressions(changes, expressions)
    live_rows = apply.get_live_rows(
        transformed.select(SEQ, OP, "sku", "product_id", "weight_g"), ["sku"]
    )
    return live_rows.select(
        "sku", "product_id", "weight_g", F.col(SEQ).alias("last_seq")
    )


def snapshot_then_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat products as a snapshot at the start of ``SNAPSHOT_DAY`` and apply subsequent changes."""
    raw_changes = inputs.table(spark, data_dir, "product_changes")
    first_seq = (
        raw_changes.where(F.col("logged_at") >= SNAPSHOT_DAY)
        .agg(F.min("seq"))
        .first()[0]
    )
    changes = after_snapshot(inputs.read_product_changelog(spark, data_dir), first_seq)
    products = inputs.table(spark, data_dir, "products")
    state = apply.apply_changelog(products, changes, PRODUCT_KEY, seq_as="last_seq")
    origin = F.when(F.col("last_seq").isNull(), "snapshot").otherwise("log")
    return state.select(*PRODUCT_COLUMNS, origin.alias("origin"), "last_seq")


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of products at the start of each day in ``REPORTING_DAYS``."""
    snapshots = history.table_as_of(
        inputs.table(spark, data_dir, "products"),
        inputs.read_product_changelog(spark, data_dir),
        PRODUCT_KEY,
        clock="logged_at",
        instants=[F.lit(day) for day in REPORTING_DAYS],
    )
    return snapshots.withColumnRenamed(SEQ, "last_seq")


def change_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version with its validity interval in log positions (SCD Type 2)."""
    changes = inputs.read_product_changelog(spark, data_dir)
    return history.build_row_versions(
        inputs.table(spark, data_dir, "products"), changes, PRODUCT_KEY
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of writes that brings the products table up to date with its changelog."""
    changes = inputs.read_product_changelog(spark, data_dir)
    return apply.compute_net_changes(
        inputs.table(spark, data_dir, "products"), changes, PRODUCT_KEY
    )


def changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes that are inconsistent with a product's prior state, indicating lost changes."""
    raw_changes = inputs.table(spark, data_dir, "product_changes")
    return history.audit_changelog(
        inputs.table(spark, data_dir, "products"), raw_changes, PRODUCT_KEY
    )


def encode_envelopes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Encode the changelog as JSON change envelopes and quarantine null-key rows."""
    envelopes, null_key_changes = encode.encode_envelopes(
        inputs.table(spark, data_dir, "product_changes"),
        TableName("catalog", "products"),
        PRODUCT_KEY,
        PRODUCT_COLUMNS,
        clock="logged_at",
    )
    publish(null_key_changes, work_dir, "set_aside")
    return envelopes
