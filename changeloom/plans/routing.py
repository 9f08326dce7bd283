"""Rules for selecting source tables and mapping them to target names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import quoted_col, case_when, regexp_full_match
from changeloom.plans.catalog import TableName
from changeloom.workspace import create_metadata_df

DB, TABLE = "db_name", "table_name"
TARGET_DB = "target_db"
TARGET_TABLE = "target_table"


@dataclass(frozen=True)
class Routing:
    """Table selection, renaming and merging rules for both catalogs and event streams.

    All patterns are case-sensitive Java regular expressions that must match the full name.
    Exclusion takes precedence over inclusion. A table matching ``merge_patterns[n]`` is routed to
    ``merge_targets[n]``, using the last match; any other table gets the prefix and suffix. Targets
    stay in their source's database unless ``target_database`` is set.
    """

    databases: str | None = None
    including: str | None = None
    excluding: str | None = None
    target_database: str | None = None
    prefix: str = ""
    suffix: str = ""
    merge_patterns: Sequence[str] = ()
    merge_targets: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.merge_patterns, str) or isinstance(self.merge_targets, str):
            raise ValueError("merge patterns and targets must be lists")
        if len(self.merge_patterns) != len(self.merge_targets):
            raise ValueError("every merge pattern needs exactly one target")

    def selects(self, database: Column, table: Column) -> Column:
        is_selected = database.isNotNull() & table.isNotNull()
        if self.databases is not None:
            is_selected &= regexp_full_match(database, self.databases)
        if self.including is not None:
            is_selected &= regexp_full_match(table, self.including)
        if self.excluding is not None:
            is_selected &= ~regexp_full_match(table, self.excluding)
        return is_selected

    def target_db(self, database: Column) -> Column:
        return database if self.target_database is None else F.lit(self.target_database)

    def target_table(self, table: Column) -> Column:
        rules = zip(
            reversed(self.merge_patterns), reversed(self.merge_targets), strict=True
        )
        merge_cases = [
            (regexp_full_match(table, pattern), target) for pattern, target in rules
        ]
        return case_when(
            merge_cases, F.concat(F.lit(self.prefix), table, F.lit(self.suffix))
        )

    def filter_tables(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``db_name`` and ``table_name`` are selected."""
        return df.where(self.selects(quoted_col(DB), quoted_col(TABLE)))

    def selected(
        self, spark: SparkSession, names: Iterable[TableName]
    ) -> list[TableName]:
        """Return the ``names`` that match the selection rules, sorted."""
        records = ({DB: name.database, TABLE: name.table} for name in names)
        names_df = create_metadata_df(spark, records, f"{DB} string, {TABLE} string")
        return sorted(TableName(*row) for row in self.filter_tables(names_df).collect())

    def route(self, df: DataFrame) -> DataFrame:
        """Keep the selected rows and add their ``target_db`` and ``target_table``."""
        return self.filter_tables(df).withColumns(
            {
                TARGET_DB: self.target_db(quoted_col(DB)),
                TARGET_TABLE: self.target_table(quoted_col(TABLE)),
            }
        )
