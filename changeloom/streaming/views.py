"""Materialized views maintained incrementally through the upsert sink.

Spark's built-in streaming aggregations and joins only accept inserts. These views accept
changelogs: each batch finds the affected view rows and merges only those. Partition large tables,
e.g. with ``partitioning.hash_buckets``, so that a batch reads only the partitions of its own keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from changeloom.functions.columns import (
    all_not_null,
    quoted_col,
    columns,
    columns_except,
)
from changeloom.operators.changelog import (
    DELETE,
    OP,
    SEQ,
    UPSERT,
    compact_changes,
    drop_deletes,
    log_order,
    project_to_target,
)
from changeloom.operators.grouping import join_lookup
from changeloom.sinks.fan_out import run_concurrently
from changeloom.sinks.keyed_table import KeyedTable
from changeloom.sinks.tables import Batch
from changeloom.workspace import computed_once


class SummaryView:
    """Row counts and exact sums per group of a keyed table. Rows with a null group key are ignored.

    Each change retracts the old row from its group and adds the new row to its group. The summary
    is committed before the source, so a batch retried after a failure either still sees the old
    rows or finds that the summary has already been updated.
    """

    def __init__(
        self,
        source: KeyedTable,
        summary: KeyedTable,
        group_cols: Sequence[str],
        count_alias: str,
        sums: Mapping[str, str],
    ):
        self._source, self._summary = source, summary
        self._groups = list(group_cols)
        self._count = count_alias
        self._sums = dict(sums)
        snapshot_df = source.read().withColumn("_sign", F.lit(1))
        summary.seed(self._totals(self._contributions(snapshot_df)), group_cols)

    def write(self, changes: DataFrame, batch: Batch) -> None:
        """Apply a batch of the source's changelog to the summary and then to the source."""
        source = self._source
        if source.has_applied(batch):
            return
        compacted_df = compact_changes(
            project_to_target(changes, source.schema), source.keys
        )
        with computed_once(compacted_df) as latest_df:
            if not self._summary.has_applied(batch):
                self._add(
                    self._totals(self._contributions(self._replaced_rows(latest_df))),
                    batch,
                )
            source.merge(latest_df, batch, compacted=True)

    def read(self) -> DataFrame:
        return self._summary.read().select(
            *columns([*self._groups, self._count, *self._sums])
        )

    def _replaced_rows(self, latest_df: DataFrame) -> DataFrame:
        """Return the added (``_sign`` 1) and retracted (-1) rows, ignoring stale changes."""
        keys = self._source.keys
        required_cols = columns(dict.fromkeys([*self._groups, *self._sums.values()]))

        def to_signed_struct(rows: DataFrame, sign: int, alias: str) -> DataFrame:
            row_struct = F.struct(
                log_order().alias("_at"), F.lit(sign).alias("_sign"), *required_cols
            )
            return rows.select(*columns(keys), row_struct.alias(alias))

        stored_df = to_signed_struct(self._source.state_of(latest_df), -1, "_old")
        joined_df = to_signed_struct(latest_df, 1, "_new").join(stored_df, keys, "left")
        newer_df = joined_df.where(
            F.col("_old").isNull() | (F.col("_new._at") > F.col("_old._at"))
        )
        return newer_df.select(F.inline(F.array("_old", "_new"))).where(
            F.col("_at")[OP] == UPSERT
        )

    def _add(self, deltas_df: DataFrame, batch: Batch) -> None:
        summary = self._summary
        with computed_once(deltas_df) as materialized_deltas_df:
            stored_df = drop_deletes(summary.state_of(materialized_deltas_df)).drop(
                SEQ, OP
            )
            totals_df = self._totals(stored_df.unionByName(materialized_deltas_df))
            op = F.when(quoted_col(self._count) > 0, UPSERT).otherwise(DELETE)
            seq = F.lit(summary.version_number)
            summary.merge(
                totals_df.withColumns({SEQ: seq, OP: op}), batch, compacted=True
            )

    def _contributions(self, rows: DataFrame) -> DataFrame:
        """Return signed measures, with a non-null count per sum to distinguish 0 from null."""
        sign = F.col("_sign").cast("long")
        measures = [sign.alias(self._count)]
        for name, source_col in self._sums.items():
            value = quoted_col(source_col).cast(
                _exact_sum_type(rows.schema[source_col])
            )
            measures.append(F.when(sign > 0, value).otherwise(-value).alias(name))
            measures.append(
                (value.isNotNull().cast("long") * sign).alias(f"_{name}_values")
            )
        return rows.where(all_not_null(self._groups)).select(
            *columns(self._groups), *measures
        )

    def _totals(self, contributions_df: DataFrame) -> DataFrame:
        measures = [
            name for name in contributions_df.columns if name not in self._groups
        ]

        def sum_measure(name: str) -> Column:
            has_values = (
                F.sum(quoted_col(f"_{name}_values")) != 0
                if name in self._sums
                else None
            )
            total = F.sum(quoted_col(name))
            return (
                total
                if has_values is None
                else F.when(has_values | (total != 0), total)
            )

        grouped = contributions_df.groupBy(*columns(self._groups))
        return grouped.agg(*[sum_measure(name).alias(name) for name in measures])


def _exact_sum_type(field: StructField) -> DataType:
    match field.dataType:
        case IntegralType():
            return LongType()
        case DecimalType(scale=scale):
            return DecimalType(38, scale)
    raise TypeError(
        f"a sum of {field.name} cannot be taken back exactly; cast it to a decimal"
    )


class JoinView:
    """An incrementally maintained left join of a keyed table with a lookup table.

    ``join_keys`` maps each key column of ``lookup`` to its foreign key column in ``rows``. A
    change on either side rewrites the affected rows of ``target``. If ``lookup`` is partitioned, a
    reverse index under ``target``, with the same partitioning, lists the rows referencing each key.
    """

    def __init__(
        self,
        rows: KeyedTable,
        lookup: KeyedTable,
        target: KeyedTable,
        join_keys: Mapping[str, str],
    ):
        if sorted(join_keys) != sorted(lookup.keys):
            raise ValueError(f"the join must use exactly the key {lookup.keys}")
        self._rows = rows
        self._lookup = lookup
        self._target = target
        self._on = dict(join_keys)
        row_fields = [field for field in rows.schema if field.name not in (SEQ, OP)]
        lookup_fields = [
            field for field in lookup.schema if field.name not in (SEQ, OP, *join_keys)
        ]
        if duplicate_cols := {field.name for field in row_fields} & {
            field.name for field in lookup_fields
        }:
            raise ValueError(
                f"both tables have the column {', '.join(sorted(duplicate_cols))}"
            )
        target.create(StructType(row_fields + lookup_fields).toNullable(), rows.keys)
        self._referrers = None
        if partition_by := lookup.properties.get("partition_by"):
            references_df = self._references(rows.read())
            self._referrers = KeyedTable(
                target.spark, (target.location / "referrers").path
            )
            self._referrers.seed(
                references_df, references_df.columns, partition_by=partition_by
            )
        if rows.layers and not target.layers:
            target.replace(self._widen(rows.read()))

    def write(
        self, row_changes: DataFrame, lookup_changes: DataFrame, batch: Batch
    ) -> None:
        """Merge one batch into both input tables, and then into the target."""
        if self._target.has_applied(batch):
            return
        sides = [(self._rows, row_changes), (self._lookup, lookup_changes)]
        run_concurrently(
            self._target.spark, lambda side: side[0].merge(side[1], batch), sides
        )
        merged_df = self._rows.last_merged()
        if self._referrers is not None:
            references_df = self._references(drop_deletes(merged_df))
            self._referrers.merge(references_df.withColumn(OP, F.lit(UPSERT)), batch)
        affected_keys_df = merged_df.select(*columns(self._rows.keys)).union(
            self._referring()
        )
        seq = F.lit(self._target.version_number)
        with computed_once(self._rows.state_of(affected_keys_df)) as affected_df:
            enriched_df = self._widen(affected_df).withColumn(SEQ, seq)
            self._target.merge(enriched_df, batch, compacted=True)

    def read(self) -> DataFrame:
        return self._target.read()

    def _references(self, rows: DataFrame) -> DataFrame:
        """Return each row's foreign key to ``lookup``, followed by its primary key."""
        schema = self._lookup.schema
        foreign_keys = [
            quoted_col(name).cast(schema[key].dataType)
            for key, name in self._on.items()
        ]
        row_key_names = [f"_row_key_{i}" for i in range(len(self._rows.keys))]
        return rows.select(*foreign_keys, *columns(self._rows.keys)).toDF(
            *self._on, *row_key_names
        )

    def _referring(self) -> DataFrame:
        """Return the keys of rows that reference a key changed by the last ``lookup`` merge. Stale
        references may be included, which only causes a redundant rewrite."""
        changed_keys_df = self._lookup.last_merged().select(*columns(self._on))
        if self._referrers is None:
            references_df = self._references(self._rows.scan())
        else:
            references_df = self._referrers.scan(
                partitions=self._lookup.partitions_of(changed_keys_df)
            )
        matched_df = join_lookup(
            references_df, changed_keys_df, list(self._on), "left_semi"
        )
        return matched_df.select(*columns_except(matched_df, *self._on, SEQ, OP))

    def _widen(self, rows: DataFrame) -> DataFrame:
        lookup_keys_df = rows.select(
            *[quoted_col(name).alias(key) for key, name in self._on.items()]
        )
        lookup_df = drop_deletes(self._lookup.state_of(lookup_keys_df)).drop(SEQ, OP)
        return join_lookup(
            rows, lookup_df.withColumnsRenamed(self._on), list(self._on.values())
        )
