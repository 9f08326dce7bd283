"""Batch and streaming readers for file-based tables and logs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changeloom.locations import Location
from changeloom.operators.validation import ColumnRule

UNREADABLE_LINE = "unreadable_line"

# Validation rule that makes a load count the corrupt records from ``read_csv`` as invalid rows.
READABLE_LINE_RULE = ColumnRule(
    UNREADABLE_LINE, StringType(), forbidden=True, label="line"
)

_MIN_TASK_BYTES = 256 << 10
_MAX_TASK_BYTES = 128 << 20

# RFC 4180, without whitespace trimming. An empty field is null and "" is the empty string.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # If this is unset, the reader drops NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class LogSource(Protocol):
    """A log that supports both batch reads and streaming from the earliest record."""

    def read(self) -> DataFrame: ...

    def stream(self) -> DataFrame: ...


@dataclass(frozen=True)
class FileLog:
    """A log stored in a single file or a growing directory, read with an explicit schema.

    Each micro-batch is limited to ``max_files`` files or, if that is unset, to roughly
    ``max_bytes``. Enable ``spread`` for Parquet rows that are expensive to convert: it
    repartitions them evenly when there are too few files to use every core.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    format: str = "parquet"
    max_files: int | None = None
    max_bytes: int | None = None
    spread: bool = False

    def read(self) -> DataFrame:
        return self._spread(self._stored())

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(self.format).schema(self.schema)
        if self.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        elif self.max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        path = self.path
        if Location(self.spark, path).is_file():
            # The file source requires a directory or a glob, so convert the file name to a glob.
            parent, sep, file_name = path.rpartition("/")
            path = f"{parent}{sep}{{{file_name}}}"
        return self._spread(reader.load(path))

    def _stored(self) -> DataFrame:
        return self.spark.read.format(self.format).schema(self.schema).load(self.path)

    def _spread(self, df: DataFrame) -> DataFrame:
        if not self.spread or self.format != "parquet":
            return df
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = Location(self.spark, self.path).size()
        num_tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
        if (
            num_tasks < 2
            or size_bytes > cores * _MAX_TASK_BYTES
            or len(self._stored().inputFiles()) >= num_tasks
        ):
            return df
        return df.repartition(num_tasks, "_metadata.row_index")


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV files with headers, in a format that round-trips losslessly via ``read_csv``."""
    df.write.options(**{**_CSV_OPTIONS, **options}).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files, validating their headers against ``schema``.

    Records that cannot be parsed or cast are kept, with their raw text in ``unreadable_line``.
    Values may span lines, so Spark reads each file in one task: split large inputs into many files.
    ``options`` are Spark CSV options, such as ``sep``, or ``lineSep`` for CRLF line endings.
    """
    data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    read_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": UNREADABLE_LINE,
        # Any value equal to this sentinel is read as null, so use one that cannot occur in the data.
        "nullValue": uuid.uuid4().hex,
    }
    read_schema = StructType([*data_schema, StructField(UNREADABLE_LINE, StringType())])
    df = (
        spark.read.schema(read_schema)
        .options(**{**_CSV_OPTIONS, **read_options, **options})
        .csv(path)
    )
    # Spark only validates the columns a query uses; this always-true filter prevents column pruning.
    all_columns_filter = (
        F.hash(*[df[name] for name in read_schema.names]).cast("string") != ""
    )
    return df.where(all_columns_filter)
