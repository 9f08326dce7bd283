"""Streaming writes to a single keyed, append-only, wide-column or full-history table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changeloom.operators.changelog import SEQ, split_inserts
from changeloom.sinks.cell_table import CellTable
from changeloom.sinks.keyed_table import KeyedTable
from changeloom.sinks.tables import Batch, Journal, StoredTable
from changeloom.sources.envelopes import parse_data_events
from changeloom.sources.files import LogSource
from changeloom.sources.startup import LATEST, StartPoint
from changeloom.streaming.runner import (
    StreamOptions,
    get_or_init_checkpoint_value,
    run_stream,
)


def stream_upserts(
    changes: DataFrame, target: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert changes into a keyed table. The query is stateless and never drops late changes."""
    return run_stream(changes, target.merge, options)


def stream_cells(
    mutations: DataFrame, target: CellTable, options: StreamOptions
) -> StreamingQuery:
    """Merge a stream of cell mutations into a wide-column table."""
    return run_stream(mutations, target.merge, options)


def stream_appends(
    stream_df: DataFrame,
    target: StoredTable,
    dead_letter_table: StoredTable,
    options: StreamOptions,
    kind_col: str = "row_kind",
) -> StreamingQuery:
    """Append inserts to a keyless table and route other row kinds to ``dead_letter_table``.

    Duplicate input rows are preserved in the target, but retrying a batch is idempotent.
    """
    dead_letter_table.create(split_inserts(stream_df, kind_col).rejected.schema)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        inserts_df, rejected_df = split_inserts(batch_df, kind_col)
        dead_letter_table.append(rejected_df, batch)
        target.append(inserts_df, batch)

    return run_stream(stream_df, append_batch, options)


def stream_history(
    changes: DataFrame, history: Journal, keys: Sequence[str], options: StreamOptions
) -> StreamingQuery:
    """Append every change without compaction, sorting each batch by key and log position."""
    history.create(changes.schema)
    return run_stream(
        changes,
        lambda batch_df, batch: history.record(batch_df, batch, [*keys, SEQ]),
        options,
    )


def replay_events(
    source: LogSource,
    start: StartPoint,
    project: Callable[[DataFrame], DataFrame],
    journal: Journal,
    options: StreamOptions,
) -> StreamingQuery:
    """Append CDC data events from ``start`` onward to the journal, transformed by ``project``."""
    stream_df = source.stream()
    start_position = get_or_init_checkpoint_value(
        stream_df.sparkSession, options, "start", lambda: start.pin(source)
    )
    journal.create(project(parse_data_events(stream_df)).schema)

    def record_batch(batch_df: DataFrame, batch: Batch) -> None:
        events = start.select(
            parse_data_events(start.trim_log(batch_df, start_position)), start_position
        )
        journal.record(project(events), batch)

    return run_stream(stream_df, record_batch, options)


def replay_new_rows(
    source: LogSource, journal: Journal, options: StreamOptions
) -> StreamingQuery:
    """Append the rows of any log that follow its latest position as of the stream's first run.

    That position is stored in the journal's ``start_seq`` property.
    """
    start = StartPoint(LATEST)
    stream_df = source.stream()
    start_position = get_or_init_checkpoint_value(
        stream_df.sparkSession, options, "start", lambda: start.pin(source)
    )
    new_rows_df = start.trim_log(stream_df, start_position).withColumnRenamed(
        "seq", SEQ
    )
    return run_stream(
        new_rows_df,
        journal.create(new_rows_df.schema, **start_position).record,
        options,
    )
