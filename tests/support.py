"""Test data builders and order-insensitive row assertions."""

from __future__ import annotations

import json
import os
import random
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeloom.plans.catalog import CATALOG_SCHEMA
from changeloom.sources.envelopes import ENVELOPE_LOG_SCHEMA
from changeloom.sources.files import FileLog


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def _normalize_for_comparison(value):
    """Normalize a value. Floats use ``repr`` so that NaN equals NaN and 0.0 differs from -0.0."""
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_for_comparison, value))
    if isinstance(value, bytearray):
        return bytes(value)
    return repr(value) if isinstance(value, float) else value


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_counts = Counter(map(_normalize_for_comparison, actual.collect()))
    expected_counts = Counter(map(_normalize_for_comparison, expected_rows))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        assert actual.columns == result.columns
        assert_rows_equal(actual, result.fetchall())


@cache
def stored(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read the rows of an input Parquet table without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def read_ordered_log(data_dir: str, name: str) -> list[SimpleNamespace]:
    rows_by_seq = {row.seq: row for row in stored(data_dir, name)}
    return [rows_by_seq[seq] for seq in sorted(rows_by_seq)]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_cdc_message(
    op: str, table: str = "shop.items", before=None, after=None, **source
) -> str:
    database, table_name = table.split(".")
    source_metadata = {"db": database, "table": table_name, **source}
    return json.dumps(
        {"before": before, "after": after, "source": source_metadata, "op": op}
    )


def make_envelope_df(spark: SparkSession, *messages: str | None) -> DataFrame:
    """Build an envelope log DataFrame with sequence numbers starting at 1."""
    return make_df(spark, ENVELOPE_LOG_SCHEMA, enumerate(messages, start=1))


def make_catalog_df(spark: SparkSession, tables: Mapping[str, list[dict]]) -> DataFrame:
    """Build a catalog from ``{"db.table": [column, ...]}``; see ``declared`` for the columns."""
    field_names = StructType.fromDDL(CATALOG_SCHEMA).names
    records = [
        dict(zip(field_names, [*table.split("."), ordinal], strict=False)) | column
        for table, columns in tables.items()
        for ordinal, column in enumerate(columns, start=1)
    ]
    return make_df(
        spark,
        CATALOG_SCHEMA,
        [tuple(map(record.get, field_names)) for record in records],
    )


def declared(
    name: str, type_name: str, key_seq: int | None = None, **overrides
) -> dict:
    return (
        dict(column_name=name, type_name=type_name, key_seq=key_seq, is_nullable=True)
        | overrides
    )


class FileStreamSource:
    """A directory-backed test stream that reads each added file as a separate micro-batch."""

    def __init__(self, spark: SparkSession, directory: Path, schema: str):
        directory.mkdir()
        self._folder, self._schema = directory, schema
        self.source = FileLog(spark, str(directory), schema, max_files=1)

    def deliver(self, *batches: Iterable[tuple]) -> None:
        for rows in batches:
            file_index = len(list(self._folder.iterdir()))
            temp_path = self._folder / f"_{file_index}"
            pq.write_table(make_arrow_table(self._schema, rows), temp_path)
            os.utime(temp_path, (file_index + 1, file_index + 1))
            temp_path.rename(self._folder / f"{file_index}.parquet")


def make_schema_event_column(
    name, type_name, old_name=None, key_seq=None, size=None, digits=None
) -> tuple:
    """Build one entry of a schema event's ``new_columns``."""
    return name, type_name, size, digits, key_seq, old_name


def number(value: int) -> bytes:
    """Encode an int as a 4-byte big-endian cell value."""
    return struct.pack(">i", value)


def generate_floats(format_char: str) -> list[float]:
    """Generate every power of two with its adjacent floats, plus random bit patterns."""
    rng = random.Random(1)
    num_bytes = struct.calcsize(format_char)
    fraction_bits = {"f": 23, "d": 52}[format_char]
    powers = range(0, 1 << 8 * num_bytes, 1 << fraction_bits)
    patterns = [
        (power + offset) % (1 << 8 * num_bytes)
        for power in powers
        for offset in (-1, 0, 1)
    ]
    patterns += [rng.getrandbits(8 * num_bytes) for _ in range(500)]
    return [
        struct.unpack(f">{format_char}", bits.to_bytes(num_bytes, "big"))[0]
        for bits in patterns
    ]
