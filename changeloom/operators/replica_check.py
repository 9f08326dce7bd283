"""Row-level reconciliation of a replica warehouse with its source, using only the stored tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from changeloom.functions.columns import quoted_col, union_all
from changeloom.operators.capture import reindex_by_table
from changeloom.operators.changelog import OP, SEQ
from changeloom.plans.catalog import TableName
from changeloom.plans.routing import DB, TABLE, Routing
from changeloom.plans.source_types import Binary, DateTime, SourceType, Timestamp
from changeloom.plans.stored_columns import SOURCE_NAME
from changeloom.sinks.warehouse import Warehouse
from changeloom.workspace import materialize, create_metadata_df

_ROWS_SCHEMA = (
    f"{DB} string, {TABLE} string, key array<string>, fields map<string,string>"
)
_RENDERERS = {
    BinaryType: Binary(),
    TimestampNTZType: DateTime(),
    TimestampType: Timestamp(),
}


class ComparisonResult(NamedTuple):
    """Row-level mismatches and a per-table summary.

    ``findings`` has one row per table and ``row_key`` that is ``missing`` from the replica,
    ``extra`` in it, or ``different`` (see ``differing_columns``). ``tables`` has the source and
    replica row counts, the number of findings and an ``agrees`` flag for each table.
    """

    findings: DataFrame
    tables: DataFrame


def compare_warehouses(
    source: Warehouse, replica: Warehouse, selection: Routing | None = None
) -> ComparisonResult:
    """Compare tables with the same name, treating a table missing from one side as empty.

    Comparison is null-safe, and strings must match exactly. Tables without a primary key are
    joined on log position. All tables are compared in a single join.
    """
    table_names = (selection or Routing()).selected(
        source.spark, {*source.names(), *replica.names()}
    )
    source_fields = F.col("ours")
    replica_fields = F.col("theirs")
    source_df = _rows(source, table_names).withColumnRenamed("fields", "ours")
    replica_df = _rows(replica, table_names).withColumnRenamed("fields", "theirs")
    joined_df = source_df.join(replica_df, [DB, TABLE, "key"], "full")
    all_columns = F.array_union(F.map_keys(source_fields), F.map_keys(replica_fields))
    mismatches = F.filter(
        all_columns, lambda name: ~source_fields[name].eqNullSafe(replica_fields[name])
    )
    differing_columns = F.col("differing_columns")
    finding = (
        F.when(replica_fields.isNull(), "missing")
        .when(source_fields.isNull(), "extra")
        .when(F.size(differing_columns) > 0, "different")
    )
    # Matching rows are only counted, so the materialized data is about the size of the findings.
    counts_df = materialize(
        joined_df.withColumn("differing_columns", F.sort_array(mismatches))
        .groupBy(
            DB,
            TABLE,
            F.when(finding.isNotNull(), F.col("key")).alias("key"),
            finding.alias("finding"),
            F.array_join(differing_columns, ",").alias("differing_columns"),
        )
        .agg(
            F.count(source_fields).alias("source_rows"),
            F.count(replica_fields).alias("replica_rows"),
        )
    )
    findings_df = counts_df.where("finding IS NOT NULL").select(
        DB,
        TABLE,
        F.concat_ws("|", "key").alias("row_key"),
        "finding",
        differing_columns,
    )
    totals_df = counts_df.groupBy(DB, TABLE).agg(
        *[F.sum(name).alias(name) for name in ("source_rows", "replica_rows")],
        F.count("finding").alias("findings"),
    )
    summary_df = reindex_by_table(totals_df, table_names).fillna(0)
    return ComparisonResult(
        findings_df, summary_df.withColumn("agrees", F.col("findings") == 0)
    )


def _rows(warehouse: Warehouse, table_names: Iterable[TableName]) -> DataFrame:
    """Union the tables' live rows into a common schema, with values as canonical strings."""
    normalized_dfs = [create_metadata_df(warehouse.spark, [], _ROWS_SCHEMA)]
    for name in table_names:
        table = warehouse.table(name)
        if table.exists() and table.layers:
            schema = table.schema
            # If a value is stored in two columns, the later one is more precise and takes priority.
            data_fields = [field for field in schema if field.name not in (SEQ, OP)]
            text_cols = {
                field.metadata.get(SOURCE_NAME, field.name): _render_as_text(field)
                for field in data_fields
            }
            map_args = [
                arg
                for col_name, text in text_cols.items()
                for arg in (F.lit(col_name), text)
            ]
            key = F.array(
                *[_render_as_text(schema[key_name]) for key_name in table.keys]
            )
            df = table.read(seq_as=SEQ).select(
                *map(F.lit, name), key, F.create_map(*map_args)
            )
            normalized_dfs.append(df.toDF(*normalized_dfs[0].columns))
    return union_all(normalized_dfs)


def _render_as_text(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Normalize -0.0 to 0.0 so that they compare equal as strings.
        value = value + F.lit(0).cast(field.dataType)
    return _RENDERERS.get(type(field.dataType), SourceType()).render(value)
