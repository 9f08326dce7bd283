"""Bulk-load jobs for product deliveries. The target tracks the source line of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType

from changeloom.jobs import inputs
from changeloom.jobs.inputs import PRODUCT_COLUMNS, PRODUCT_KEY
from changeloom.jobs.outputs import publish, resolve_work_dir
from changeloom.operators.changelog import REASON, normalize_changelog
from changeloom.operators.partitioning import even_ranges
from changeloom.operators.validation import ColumnRule, split_rejects
from changeloom.sinks import bulk
from changeloom.sinks.bulk import LoadOptions, LoadResult
from changeloom.sinks.keyed_table import KeyedTable
from changeloom.sources.files import READABLE_LINE_RULE, read_csv
from changeloom.streaming.runner import StreamOptions
from changeloom.streaming.tables import stream_upserts

PRODUCT_RULES = [
    ColumnRule("product_id", LongType(), required=True, label="id"),
    ColumnRule(
        "product_name", StringType(), required=True, max_length=255, label="name"
    ),
    ColumnRule("description", StringType(), max_length=512),
    ColumnRule("weight", DecimalType(20, 10), source="weight_text"),
    ColumnRule("category", StringType()),
    ColumnRule("stock", IntegerType()),
]
BAD_ROWS_PER_DELIVERY = 2
ROWS_PER_PARTITION, MIN_PARTITIONS = 50_000_000, 8


def _seed_products_table(
    spark: SparkSession, data_dir: str, work: str, **properties
) -> KeyedTable:
    lineage_columns = dict.fromkeys(["load_id", "line_no"], F.lit(None).cast("long"))
    products = inputs.table(spark, data_dir, "products").withColumns(lineage_columns)
    return KeyedTable(spark, f"{work}/products").seed(
        products, PRODUCT_KEY, **properties
    )


def _load_deliveries(
    target: KeyedTable,
    data_dir: str,
    work: str,
    name: str | None = None,
    **options: str,
) -> LoadResult | None:
    """Load all deliveries in a single bulk load, with no limit on invalid rows."""
    return bulk.bulk_load(
        target,
        inputs.table(target.spark, data_dir, "product_loads"),
        PRODUCT_RULES,
        "line_no",
        LoadOptions(max_error_rows=None, **options),
        rejects_path=f"{work}/rejected",
        name=name,
    )


def bulk_load_replace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the last valid input line for each product."""
    work = resolve_work_dir(spark, work_dir)
    target = _seed_products_table(spark, data_dir, work)
    _load_deliveries(target, data_dir, work, policy=bulk.REPLACE)
    return target.read().drop("load_id")


def bulk_load_ignore(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the first valid input line for each new product, leaving existing rows unchanged."""
    work = resolve_work_dir(spark, work_dir)
    target = _seed_products_table(spark, data_dir, work)
    _load_deliveries(target, data_dir, work, policy=bulk.IGNORE)
    return target.read().drop("load_id")


def bulk_load_stop_on_dup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only if no key is duplicated or already in the target; return the conflicting keys."""
    work = resolve_work_dir(spark, work_dir)
    target = _seed_products_table(spark, data_dir, work)
    try:
        _load_deliveries(target, data_dir, work, policy=bulk.STOP_ON_DUP)
    except bulk.DuplicateKeys as exc:
        duplicates = exc.evidence
    else:
        empty_df = target.read().where(F.lit(False))
        duplicates = bulk.find_duplicates(
            empty_df, empty_df, PRODUCT_KEY, F.col("line_no")
        )
    return duplicates.withColumnsRenamed(
        {"first": "first_line_no", "last": "last_line_no"}
    )


def bulk_load_error_budget(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each delivery separately, rejecting it entirely if it has too many invalid rows."""
    work = resolve_work_dir(spark, work_dir)
    target = _seed_products_table(spark, data_dir, work)
    bulk.load_deliveries(
        target,
        inputs.table(spark, data_dir, "product_loads"),
        PRODUCT_RULES,
        delivery="load_id",
        order="line_no",
        options=LoadOptions(max_error_rows=BAD_ROWS_PER_DELIVERY),
        rejects_path=f"{work}/rejected",
        report_path=f"{work}/deliveries",
    )
    return target.read()


def bulk_load_inc(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new products without rewriting existing files, and return the inserted rows."""
    work = resolve_work_dir(spark, work_dir)
    target = _seed_products_table(spark, data_dir, work)
    inserted = _load_deliveries(
        target, data_dir, work, method=bulk.INC, policy=bulk.IGNORE
    ).written
    dropped_count = (F.col(bulk.LOAD_ROWS) - 1).alias("dropped_rows")
    return inserted.select(*PRODUCT_COLUMNS, "line_no", dropped_count)


def bulk_load_inc_replace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert products into only the affected id-range partitions, and return the written rows."""
    work = resolve_work_dir(spark, work_dir)
    products = inputs.table(spark, data_dir, "products")
    id_ranges = even_ranges(products, "product_id", ROWS_PER_PARTITION, MIN_PARTITIONS)
    target = _seed_products_table(spark, data_dir, work, partition_by=id_ranges)
    result = _load_deliveries(
        target, data_dir, work, method=bulk.INC_REPLACE, policy=bulk.STOP_ON_DUP
    )
    replaced = F.col(bulk.REPLACED).alias("replaced")
    return result.written.select(*PRODUCT_COLUMNS, "line_no", replaced)


def load_csv_deliveries(
    spark: SparkSession, csv_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV deliveries into a new products table, rejecting malformed lines."""
    work = resolve_work_dir(spark, work_dir)
    schema = StructType.fromDDL(f"{inputs.SCHEMAS['products']}, line_no bigint")
    target = KeyedTable(spark, f"{work}/products").create(schema, PRODUCT_KEY)
    bulk.bulk_load(
        target,
        read_csv(spark, csv_dir, inputs.SCHEMAS["product_loads"]),
        [READABLE_LINE_RULE, *PRODUCT_RULES],
        "line_no",
        LoadOptions(max_error_rows=None),
        rejects_path=f"{work}/rejected",
    )
    return target.read()


def bulk_load_then_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate the table with a one-time bulk load, then stream upserts from the changelog."""
    work = resolve_work_dir(spark, work_dir)
    target = _seed_products_table(spark, data_dir, work)
    _load_deliveries(target, data_dir, work, name="migration", policy=bulk.REPLACE)
    stream_df = inputs.log(spark, data_dir, "product_changes").stream()
    stream_upserts(
        normalize_changelog(stream_df, PRODUCT_KEY),
        target,
        StreamOptions(f"{work}/stream"),
    )
    origin = (
        F.when(F.col("last_seq").isNotNull(), "log")
        .when(F.col("line_no").isNotNull(), "load")
        .otherwise("stored")
    )
    return target.read(seq_as="last_seq").select(
        *PRODUCT_COLUMNS, origin.alias("origin")
    )


def split_load_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate deliveries without loading them: write the typed valid rows and return rejects."""
    valid_df, rejected_df = split_rejects(
        inputs.table(spark, data_dir, "product_loads"), PRODUCT_RULES
    )
    publish(valid_df, work_dir, "accepted")
    reasons = F.col(REASON).alias("reasons")
    return rejected_df.select(
        "line_no", "load_id", "product_id", "weight_text", reasons
    )
