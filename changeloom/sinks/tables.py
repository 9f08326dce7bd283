"""Parquet tables with atomic, idempotent commits.

Plain Parquet folders cannot be updated, and readers may see partial writes. Each write therefore
goes to a new folder, a *layer*, and becomes visible when a small manifest listing the table's
layers is published. The manifest also records each writer's last batch, so replaying a batch is
a no-op. Files are never modified in place or deleted, so readers need no coordination.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from changeloom.functions.columns import columns
from changeloom.locations import Location, VersionedDocument
from changeloom.operators.changelog import (
    SEQ,
    deduplicate_by_position,
    project_to_target,
)
from changeloom.sinks.fan_out import repartition_for_write

_PARTITION_PREFIX = "part_"
_EMPTY_VERSION = {"schema": None, "properties": {}, "progress": {}, "layers": []}

# Number of similarly sized layers that triggers compaction before another layer is added.
LAYER_COUNT_THRESHOLD = 16


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits first. Nothing was changed, and the write can be retried."""


class Batch(NamedTuple):
    """Identifies a write for idempotency. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0

    def part(self, name: str) -> Batch:
        """Return the ID for one of several writes that this batch makes to the same table."""
        return Batch(f"{self.writer}/{name}", self.number)


class Layer(NamedTuple):
    """A folder of data files and its size in bytes.

    In a partitioned table, ``subfolders`` lists the partitions still in use. ``last_seq``, if
    known, is an upper bound on the log positions in the layer.
    """

    folder: str
    size: int
    subfolders: Sequence[str] | None = None
    last_seq: int | None = None

    def keeping(self, wanted: Callable[[str], bool]) -> Layer:
        """Return the layer pruned to the partitions whose value satisfies ``wanted``."""
        if self.subfolders is None:
            return self
        retained_subfolders = [
            name for name in self.subfolders if wanted(unquote(name.partition("=")[2]))
        ]
        size = self.size * len(retained_subfolders) // max(len(self.subfolders), 1)
        return self._replace(size=size, subfolders=retained_subfolders)


def count_layers_to_compact(layers: Sequence[Layer], min_layers: int) -> int:
    """Return how many of the newest layers to compact, or 0 if fewer than ``min_layers`` qualify.

    Layers are selected newest first, while each is at most twice the total size of all newer ones.
    """
    count = total_size = 0
    for layer in reversed(layers):
        if count and layer.size > 2 * total_size:
            break
        count = count + 1
        total_size = total_size + layer.size
    return count if count >= min_layers else 0


class StoredTable:
    """A table without a primary key. Rows are appended without deduplication."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._document = VersionedDocument(self.location / "versions")
        self._lock = threading.RLock()

    def exists(self) -> bool:
        return self._current()["schema"] is not None

    @property
    def schema(self) -> StructType:
        """The storage schema, including nullability, defaults and comments."""
        return StructType.fromJson(self._version()["schema"])

    @property
    def properties(self) -> dict[str, Any]:
        return dict(self._version()["properties"])

    @property
    def layers(self) -> list[Layer]:
        """The layers that make up the table, oldest first."""
        return [Layer(*layer) for layer in self._version()["layers"]]

    @property
    def version_number(self) -> int:
        """The current table version, which increases with every commit."""
        self._version()
        return self._document.number

    def create(
        self, schema: StructType, *, partition_by: str | None = None, **properties
    ) -> Self:
        """Create an empty table if it does not exist. ``partition_by`` is a SQL expression."""
        with self._lock:
            if not self.exists():
                self.commit([], schema=schema, partition_by=partition_by, **properties)
        return self

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return _is_batch_committed(self._current(), batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` as a new layer."""
        if not self.has_applied(batch):
            self._add(self.stage(self._fitted(rows)), batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if not self.has_applied(batch):
            self.commit([self.stage(self._fitted(rows))], batch)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partition values."""
        return self.scan(partitions=partitions)

    def compact(self) -> None:
        """Compact the table into a single layer to speed up reads."""
        layers = self.layers
        self.commit([self._rewritten(layers)], replacing=layers)

    def fold(self) -> None:
        """Compact the newest layers into one if enough of them are of similar size.

        Running this before every append keeps the number of layers logarithmic.
        """
        with self._lock:
            layers = self.layers
            if count := count_layers_to_compact(layers, LAYER_COUNT_THRESHOLD):
                self.commit(
                    [*layers[:-count], self._rewritten(layers[-count:])],
                    replacing=layers,
                )

    def truncate(self, batch: Batch | None = None) -> None:
        """Remove all rows and keep the table definition."""
        self.commit([], batch)

    def drop(self) -> None:
        """Drop the table so that it can be recreated. Its files remain as unused folders."""
        with self._lock:
            if self.exists():
                self._document.publish(
                    {**_EMPTY_VERSION, "progress": self._version()["progress"]}
                )

    def unused_folders(self) -> list[str]:
        """Return the folders that the manifest does not reference, for a retention job to delete.

        They are safe to delete once no write is in progress and no older read is still running.
        """
        referenced_folders = (
            {layer.folder for layer in self.layers} if self.exists() else set()
        )
        data_dir = self.location / "data"
        return [
            (data_dir / name).path
            for name in data_dir.names()
            if name not in referenced_folders
        ]

    def partition_of(self) -> Column | None:
        """Return the partition value as a string column, or None if the table is unpartitioned."""
        expression = self.properties.get("partition_by")
        if expression is None:
            return None
        return F.coalesce(
            F.nullif(F.expr(expression).cast("string"), F.lit("")), F.lit("none")
        )

    def stage(self, rows: DataFrame, partition_count: int = 1) -> Layer:
        """Write rows in parallel to a new layer, which is invisible to readers until committed.

        Pass ``partition_count`` when the rows span many partitions, to avoid many small files.
        """
        name = uuid.uuid4().hex
        folder = self.location / "data" / name
        partition_col = self.partition_of()
        if partition_col is None:
            rows.write.parquet(folder.path)
            return Layer(name, folder.size())
        partitioned_df = repartition_for_write(
            rows.withColumn(_PARTITION_PREFIX, partition_col),
            [_PARTITION_PREFIX],
            partition_count,
        )
        partitioned_df.write.partitionBy(_PARTITION_PREFIX).parquet(folder.path)
        subfolders = [
            child
            for child in folder.names()
            if child.startswith(f"{_PARTITION_PREFIX}=")
        ]
        return Layer(name, folder.size(), subfolders)

    def commit(
        self,
        layers: Sequence[Layer],
        batch: Batch | None = None,
        *,
        replacing: Sequence[Layer] | None = None,
        schema: StructType | None = None,
        **properties: Any,
    ) -> None:
        """Atomically publish ``layers`` as the table's content, along with the given metadata.

        ``replacing`` is the snapshot they were derived from. If it is no longer current, this
        raises ``ConcurrentCommitError`` rather than overwriting the other commit.
        """
        with self._lock:
            previous = self._document.read() or _EMPTY_VERSION
            if _is_batch_committed(previous, batch):
                return
            if replacing is not None and previous["layers"] != list(
                map(list, replacing)
            ):
                raise ConcurrentCommitError(
                    f"the table at {self.location.path} has changed meanwhile"
                )
            self._document.publish(
                {
                    "schema": (
                        previous["schema"] if schema is None else schema.jsonValue()
                    ),
                    "properties": {**previous["properties"], **properties},
                    "progress": {
                        **previous["progress"],
                        **(dict([batch]) if batch else {}),
                    },
                    "layers": [layer for layer in layers if layer.subfolders != []],
                }
            )

    def scan(
        self,
        layers: Sequence[Layer] | None = None,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given layers (all by default) exactly as they are stored."""
        paths = []
        for layer in self.layers if layers is None else layers:
            pruned_layer = (
                layer if partitions is None else layer.keeping(partitions.__contains__)
            )
            folder = self.location / "data" / layer.folder
            subfolders = (
                [""] if pruned_layer.subfolders is None else pruned_layer.subfolders
            )
            paths += [(folder / name).path for name in subfolders]
        schema = schema or self.schema
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).where(F.lit(False)).select(*null_cols)
        return self.spark.read.schema(schema).parquet(*paths)

    def _rewritten(self, layers: Sequence[Layer]) -> Layer:
        return self.stage(self.scan(layers))

    def _add(self, layer: Layer, batch: Batch | None, **properties: Any) -> None:
        with self._lock:
            self.fold()
            layers = self.layers
            self.commit([*layers, layer], batch, replacing=layers, **properties)

    def _fitted(self, rows: DataFrame) -> DataFrame:
        schema = self.schema
        return project_to_target(rows, schema).select(*columns(schema.names))

    def _current(self) -> Mapping[str, Any]:
        with self._lock:
            return self._document.read() or _EMPTY_VERSION

    def _version(self) -> Mapping[str, Any]:
        """Return the current manifest, raising ``FileNotFoundError`` if the table does not exist."""
        version = self._current()
        if version["schema"] is None:
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        return version


def _is_batch_committed(version: Mapping[str, Any], batch: Batch | None) -> bool:
    return (
        batch is not None and version["progress"].get(batch.writer, -1) >= batch.number
    )


class Journal(StoredTable):
    """An append-only table that deduplicates redelivered rows by log position."""

    def record(
        self, rows: DataFrame, batch: Batch | None = None, order_by: Sequence[str] = ()
    ) -> None:
        """Append rows with an unseen ``_seq``, sorted by ``order_by``, creating the table if needed.

        Integer positions are compared only with stored positions in the batch's range, so the cost
        of a batch does not grow with the journal.
        """
        if self.create(rows.schema).has_applied(batch):
            return
        new_df, layers, in_range, max_seq = (
            deduplicate_by_position(rows),
            self.layers,
            F.lit(True),
            None,
        )
        if layers and isinstance(rows.schema[SEQ].dataType, IntegralType):
            min_seq, max_seq = rows.agg(F.min(SEQ), F.max(SEQ)).first()
            if min_seq is None:
                return
            layers = [
                existing
                for existing in layers
                if existing.last_seq is None or existing.last_seq >= min_seq
            ]
            in_range = F.col(SEQ).between(min_seq, max_seq)
        if layers:
            new_df = new_df.join(
                self.scan(layers).where(in_range).select(SEQ), SEQ, "left_anti"
            )
        layer = self.stage(
            self._fitted(new_df.orderBy(*columns(order_by)) if order_by else new_df)
        )
        self._add(layer._replace(last_seq=max_seq), batch)

    def _rewritten(self, layers: Sequence[Layer]) -> Layer:
        layer = super()._rewritten(layers)
        if not isinstance(self.schema[SEQ].dataType, IntegralType):
            return layer
        return layer._replace(last_seq=self.scan([layer]).agg(F.max(SEQ)).first()[0])
