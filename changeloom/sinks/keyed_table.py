"""A primary-key table that supports merging out-of-order changes."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from changeloom.functions.columns import all_of, quoted_col, columns
from changeloom.locations import ScratchDirectory
from changeloom.operators.changelog import (
    OP,
    SEQ,
    UPSERT,
    drop_deletes,
    log_order,
    project_to_target,
)
from changeloom.operators.grouping import last_per_key
from changeloom.sinks.tables import Batch, Layer, StoredTable, count_layers_to_compact
from changeloom.workspace import collect_metadata

# Tiebreaker column that ranks a bulk-loaded row above the row whose log position it inherited.
LOAD_NO = "_load_no"

# Minimum number of similarly sized layers that triggers compaction during a merge.
COMPACTION_MIN_LAYERS = 4

# Recent layers are considered small up to this fraction of the oldest layer's size.
_SMALL_FRACTION = 0.05


def with_log_columns(
    schema: StructType, seq_type: DataType | None = None
) -> StructType:
    """Return ``schema`` with columns for the log position and operation of each key's last change."""
    data_fields = [field for field in schema if field.name not in (SEQ, OP)]
    seq_type = seq_type or (schema[SEQ].dataType if SEQ in schema.names else LongType())
    return StructType(
        [*data_fields, StructField(SEQ, seq_type), StructField(OP, StringType())]
    )


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the latest change per key and hides tombstones on read.

    A late or duplicate change therefore never overwrites a newer one or resurrects a deleted row.
    A merge writes only its own changes and occasionally compacts recent layers of similar size, so
    its cost scales with the batch rather than the table, and the number of layers stays
    logarithmic. A read deduplicates across layers in one shuffle. If the recent layers are small,
    the base layer is only joined against their keys, and after ``compact`` a read is a plain scan.
    """

    def create(
        self, schema: StructType, keys: Sequence[str] = (), **properties
    ) -> Self:
        """Create the table if it does not exist. ``partition_by`` may only use key columns."""
        if not keys:
            raise ValueError("a table that takes updates and deletes needs a key")
        storage_schema = with_log_columns(schema)
        if unknown_keys := [key for key in keys if key not in storage_schema.names]:
            raise ValueError(f"unknown key column: {', '.join(unknown_keys)}")
        return super().create(storage_schema, keys=list(keys), **properties)

    def seed(self, rows: DataFrame, keys: Sequence[str], **properties) -> Self:
        """Initialize the table with ``rows``, which must be unique by key, unless already seeded."""
        seed_batch = Batch("seed")
        if not self.create(rows.schema, keys, **properties).has_applied(seed_batch):
            if self.layers:
                raise ValueError(
                    f"the table at {self.location.path} already holds other rows"
                )
            self.replace(rows, seed_batch)
        return self

    @property
    def keys(self) -> list[str]:
        return self.properties["keys"]

    def merge(
        self, changes: DataFrame, batch: Batch | None = None, *, compacted: bool = False
    ) -> None:
        """Apply a changelog in a single commit. Set ``compacted`` only if it is unique by key."""
        if self.has_applied(batch):
            return
        rows = project_to_target(changes, self.schema)
        layers = self.layers
        retained_layers = layers[
            : len(layers) - count_layers_to_compact(layers, COMPACTION_MIN_LAYERS)
        ]
        if layers_to_compact := layers[len(retained_layers) :]:
            rows = rows.unionByName(
                self._records(layers_to_compact), allowMissingColumns=True
            )
            rows = self._reduce(self._still_needed(rows))
        elif not compacted:
            rows = self._reduce(rows)
        layer = self.stage(rows)
        property_updates = {
            "has_changes": True,
            "merged_nothing": layer.subfolders == [],
        }
        self.commit(
            [*retained_layers, layer],
            batch,
            replacing=layers,
            overlapping=bool(retained_layers),
            **property_updates,
        )

    def adopt(
        self, scratch: ScratchDirectory, name: str, batch: Batch | None = None
    ) -> None:
        """Merge compacted changes already staged in ``scratch``, without running a Spark job.
        The files must match the storage schema, and the table must be unpartitioned."""
        if not self.has_applied(batch):
            layer = Layer(uuid.uuid4().hex, (scratch / name).size())
            scratch.hand_over(name, self.location / "data" / layer.folder)
            self._add(layer, batch, overlapping=True, has_changes=True)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        raise TypeError("a keyed table takes changes through merge")

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        super().replace(rows.withColumn(OP, F.lit(UPSERT)), batch)

    def state(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the latest change per key, including tombstones, with ``_seq`` and ``_op``."""
        base_layers = self.layers[:1]
        delta_layers = self.layers[1:]
        if (
            not self._overlaps
            or sum(layer.size for layer in delta_layers)
            > _SMALL_FRACTION * base_layers[0].size
        ):
            return self._resolve(self._records(partitions=partitions))
        base_df = self._records(base_layers, partitions)
        delta_df = self._records(delta_layers, partitions)
        matched_df = self._matching(base_df, delta_df, "left_semi")
        unmatched_df = self._matching(base_df, delta_df, "left_anti").drop(LOAD_NO)
        return self._resolve(delta_df.unionByName(matched_df)).unionByName(unmatched_df)

    def state_of(self, keys: DataFrame) -> DataFrame:
        """Return ``state`` for the given keys, reading only the partitions that contain them."""
        stored_df = self._records(partitions=self.partitions_of(keys))
        return self._resolve(self._matching(stored_df, keys, "left_semi"))

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partition values for the keys in ``rows``, or None if unpartitioned."""
        partition_col = self.partition_of()
        if partition_col is None:
            return None
        key_schema = StructType([self.schema[key] for key in self.keys])
        values_df = (
            project_to_target(rows, key_schema)
            .select(partition_col.alias("value"))
            .distinct()
        )
        return {record["value"] for record in collect_metadata(values_df, "partitions")}

    def last_merged(self) -> DataFrame:
        """Return the last merge's output: one row per merged key, plus any keys it compacted."""
        return self.scan(
            [] if self.properties.get("merged_nothing") else self.layers[-1:]
        )

    def read(
        self, partitions: Collection[str] | None = None, *, seq_as: str | None = None
    ) -> DataFrame:
        """Return the live rows. ``seq_as`` names a column for each row's latest log position."""
        live_df = drop_deletes(self.state(partitions)).drop(OP)
        return live_df.withColumnRenamed(SEQ, seq_as) if seq_as else live_df.drop(SEQ)

    def compact(self, purge_deletes_before: object = None) -> None:
        """Compact the table into a single layer.

        To purge old tombstones, pass a log position below which no more changes can arrive.
        """
        layers = self.layers
        rows = self._still_needed(self.state())
        if purge_deletes_before is not None:
            rows = rows.where(
                (F.col(OP) == UPSERT) | (F.col(SEQ) >= purge_deletes_before)
            )
        self.commit([self.stage(rows)], replacing=layers, overlapping=False)

    def _still_needed(self, rows: DataFrame) -> DataFrame:
        """Filter the rows being compacted to those that can still affect a read."""
        return rows

    def _rewritten(self, layers: Sequence[Layer]) -> Layer:
        return self.stage(self._reduce(self._still_needed(self._records(layers))))

    def _records(
        self,
        layers: Sequence[Layer] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Scan the layers, including every ordering column needed to deduplicate by key."""
        has_ranked_loads = self.properties.get("has_ranked_loads", False)
        return self.scan(
            layers,
            partitions,
            self.schema.add(LOAD_NO, "long") if has_ranked_loads else None,
        )

    def _reduce(self, rows: DataFrame) -> DataFrame:
        order = F.struct(SEQ, OP, LOAD_NO) if LOAD_NO in rows.columns else log_order()
        return last_per_key(rows, self.keys, order)

    def _matching(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Semi or anti join on the key, using null-safe equality to match ``groupBy`` semantics."""
        aliases = {key: f"_wanted_{i}" for i, key in enumerate(self.keys)}
        keys_df = other_df.select(*columns(aliases)).toDF(*aliases.values()).distinct()
        join_condition = all_of(
            quoted_col(key).eqNullSafe(quoted_col(alias))
            for key, alias in aliases.items()
        )
        return rows.join(keys_df, join_condition, how)

    @property
    def _overlaps(self) -> bool:
        """Whether a key may occur in more than one layer."""
        return len(self.layers) > 1 and self.properties.get("overlapping", False)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return (self._reduce(rows) if self._overlaps else rows).drop(LOAD_NO)
