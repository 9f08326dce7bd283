"""Storage for wide-column tables."""

from __future__ import annotations

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.operators.cell_state import (
    ALL_VERSIONS,
    DELETE_SCOPES,
    resolve_live_cells,
    filter_after_column_delete,
)
from changeloom.operators.cells import CELL, CELL_COLUMNS, CELL_SCHEMA, FAMILY, VERSION
from changeloom.operators.changelog import OP, SEQ
from changeloom.sinks.keyed_table import KeyedTable
from changeloom.sinks.tables import Batch


class _MutationTable(KeyedTable):
    def _still_needed(self, rows: DataFrame) -> DataFrame:
        """Drop cells removed by an all-versions delete, keeping its tombstone to mask late puts."""
        if self.properties["delete_scope"] != ALL_VERSIONS:
            return rows
        return filter_after_column_delete(rows).unionByName(
            rows.where(F.col(VERSION).isNull())
        )


class CellTable:
    """A table of versioned cells, partitioned by column family, that accepts out-of-order mutations.

    It retains the latest put or tombstone per version and the latest tombstone per column, so that
    a late put is still masked by a delete that arrived before it. When deletes remove only the
    latest version, a late mutation can change which version each later delete applies to, so all
    mutations are retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, delete_scope: str = ALL_VERSIONS
    ):
        if delete_scope not in DELETE_SCOPES:
            raise ValueError(
                f"unknown delete scope {delete_scope!r}; use one of {DELETE_SCOPES}"
            )
        keys = (
            [*CELL, VERSION]
            if delete_scope == ALL_VERSIONS
            else [*CELL, VERSION, SEQ, OP]
        )
        self.mutations = _MutationTable(spark, path).create(
            StructType.fromDDL(CELL_SCHEMA),
            keys,
            partition_by=FAMILY,
            delete_scope=delete_scope,
        )
        self.delete_scope = self.mutations.properties["delete_scope"]
        if self.delete_scope != delete_scope:
            raise ValueError(
                f"the table at {path} has delete scope {self.delete_scope!r}"
            )

    def seed(self, cells: DataFrame) -> Self:
        """Initialize the table with ``cells``, unless it has already been seeded."""
        self.mutations.seed(cells.select(*CELL_COLUMNS), self.mutations.keys)
        return self

    def merge(self, mutations: DataFrame, batch: Batch | None = None) -> None:
        """Write puts and tombstones in a single commit."""
        self.mutations.merge(mutations, batch)

    def compact(self) -> None:
        """Compact the table into a single layer, purging deleted versions."""
        self.mutations.compact()

    def read(self, families: Collection[str] | None = None) -> DataFrame:
        """Return each live cell version with its put's ``_seq``, optionally filtered by family."""
        return resolve_live_cells(
            self.mutations.scan(partitions=families), self.delete_scope
        )
