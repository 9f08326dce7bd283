"""Write a stream to a sink in micro-batches, resuming from the checkpoint after a restart.

Spark replays a batch until it is committed, so sinks get at-least-once delivery. Every attempt
carries the same ``Batch``, which stored tables use to provide exactly-once writes.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeloom.locations import Location, VersionedDocument
from changeloom.sinks.tables import Batch

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query. Batch size is configured on the source.

    ``checkpoint``
        Checkpoint directory on shared storage. Reuse it to resume the stream.
    ``interval``
        Trigger interval, such as ``"1 second"``; the stream then runs until it is stopped.
        If None, the stream processes all currently available data and terminates.
    ``max_retries``
        Maximum number of times a failed batch is retried before the stream fails.
    ``on_flush``
        Callback invoked after each batch is written and before it is checkpointed.
    """

    checkpoint: str
    interval: str | None = None
    max_retries: int = 3
    name: str | None = None
    on_flush: Callable[[Batch], None] | None = None


def run_stream(
    stream_df: DataFrame, sink: Sink, options: StreamOptions
) -> StreamingQuery:
    """Start the streaming query. Without an interval, block until all available data is written."""
    # Batch IDs restart from 0 with a new checkpoint, so each checkpoint needs its own writer ID.
    writer_metadata = get_or_init_checkpoint_value(
        stream_df.sparkSession, options, "writer", lambda: {"id": uuid.uuid4().hex}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(writer_metadata["id"], batch_id)
        for attempt in range(options.max_retries + 1):
            try:
                sink(batch_df, batch)
                break
            except Exception as error:
                if attempt == options.max_retries:
                    raise
                log.warning("batch %d failed and is offered again: %s", batch_id, error)
                time.sleep(attempt)
        if options.on_flush is not None:
            options.on_flush(batch)

    writer = stream_df.writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", f"{options.checkpoint}/progress")
    if options.name is not None:
        writer = writer.queryName(options.name)
    if options.interval is not None:
        return writer.trigger(processingTime=options.interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def close_stream(query: StreamingQuery) -> None:
    """Process all pending data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def get_checkpoint_document(
    spark: SparkSession, options: StreamOptions, name: str
) -> VersionedDocument:
    """Return a versioned document stored in the stream's checkpoint directory."""
    return VersionedDocument(Location(spark, options.checkpoint) / name)


def get_or_init_checkpoint_value(
    spark: SparkSession,
    options: StreamOptions,
    name: str,
    initializer: Callable[[], dict[str, Any]],
) -> dict[str, Any]:
    """Return the checkpointed value, calling ``initializer`` to create it on the first run."""
    document = get_checkpoint_document(spark, options, name)
    if document.read() is None:
        document.publish(initializer())
    return document.read()
