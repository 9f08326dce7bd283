"""Replicate a stream of row changes and DDL statements to a SQL database."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeloom.locations import Location, VersionedDocument
from changeloom.operators.changelog import OP, SEQ
from changeloom.operators.decode import build_typed_columns
from changeloom.plans.catalog import Catalog, TableName
from changeloom.plans.layouts import build_identity_layouts
from changeloom.plans.schema_history import (
    evolve_catalog,
    parse_schema_events,
    collect_schema_records,
)
from changeloom.sinks.database import DatabaseSink
from changeloom.sinks.tables import Batch
from changeloom.sources.database import Database
from changeloom.sources.envelopes import parse_data_events
from changeloom.streaming.dispatch import dispatch
from changeloom.streaming.runner import StreamOptions, run_stream


class EvolvingDatabase:
    """Executes each schema event's ``ddl`` in the database after writing all preceding rows.

    DDL is executed verbatim, so the log must be trusted and use the database's dialect. The tables
    in ``catalog`` must already exist, and batches must arrive in log order. Executed statements
    are recorded at ``history_path``; a statement is re-executed only if the job fails between
    executing and recording it.
    """

    def __init__(
        self,
        catalog: Catalog,
        database: Database,
        history_path: str,
        **sink_options: int,
    ):
        self._catalog = catalog
        self._database = database
        self._sink_options = sink_options
        self._history = VersionedDocument(Location(database.spark, history_path))

    def follow(self, log_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Apply a streaming ``union_with_schema_events`` log, which must have a ``ddl`` column."""
        return run_stream(log_df, self.write, options)

    def write(self, log_df: DataFrame, batch: Batch | None = None) -> None:
        """Apply one batch, resuming from the last DDL statement reached by a previous attempt."""
        executed_seqs = {record["seq"] for record in self._progress()["events"]}
        records_by_seq = {
            record["seq"]: record for record in collect_schema_records(log_df, "ddl")
        }
        for seq in sorted(records_by_seq.keys() - executed_seqs):
            self._write_rows(log_df.where(F.col("seq") < seq))
            executed_records = self._progress()["events"]
            self._history.publish({"events": executed_records, "written_before": seq})
            self._database.execute(records_by_seq[seq]["ddl"])
            self._history.publish(
                {
                    "events": [*executed_records, records_by_seq[seq]],
                    "written_before": seq,
                }
            )
        self._write_rows(log_df)

    def _progress(self) -> dict[str, Any]:
        return self._history.read() or {"events": [], "written_before": None}

    def _write_rows(self, log_df: DataFrame) -> None:
        """Write the rows that follow the last DDL statement, using the schema it produced."""
        progress = self._progress()
        tables = evolve_catalog(self._catalog, parse_schema_events(progress["events"]))
        start_seq = progress["written_before"]
        pending_df = (
            log_df if start_seq is None else log_df.where(F.col("seq") >= start_seq)
        )

        def write_table(name: TableName, changes: DataFrame) -> None:
            table = tables[name]
            sink = DatabaseSink.replicating(
                self._database, name, table, **self._sink_options
            )
            sink.write(changes.select(SEQ, OP, *build_typed_columns(table)))

        dispatch(
            parse_data_events(pending_df), build_identity_layouts(tables), write_table
        )
