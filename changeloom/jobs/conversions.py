"""Type conversion jobs, one per target format, run on a table that covers every supported type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.jobs import inputs
from changeloom.jobs.inputs import SCALAR_COLUMNS
from changeloom.operators import convert
from changeloom.operators.encode import to_image_json

ARRAY_COLUMNS = ["ints", "flags", "grid", "deep", "words"]
IMAGE_COLUMNS = [
    *["row_id", "flag", "big", "amount", "caption", "raw_bytes"],
    *["ints", "attrs", "slots", "holder"],
]


def _read_typed_rows(spark: SparkSession, data_dir: str, **sources: str) -> DataFrame:
    """Read ``row_id`` and the columns in ``sources``, which maps output names to source columns."""
    df = inputs.table(spark, data_dir, "typed_rows")
    return df.select(
        "row_id", *[F.col(source).alias(name) for name, source in sources.items()]
    )


def conform_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert epoch values to dates and times, and add the extra formats used by bulk loads."""
    df = _read_typed_rows(
        spark,
        data_dir,
        day_value="epoch_day",
        moment="epoch_ms",
        time_text="day_ms",
        time_as_timestamp="day_ms",
        amount="amount",
        amount_text="amount",
    )
    target_formats = {
        "day_value": "date",
        "moment": "timestamp",
        "time_text": "time_text",
        "time_as_timestamp": "time_as_timestamp",
        "amount_text": "decimal_text",
    }
    return convert.conform_types(df, target_formats)


def normalize_temporals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format dates, times, datetimes and timestamps as the standard strings used in change envelopes."""
    df = _read_typed_rows(
        spark,
        data_dir,
        date_text="epoch_day",
        time_text="day_ms",
        datetime_text="local_at",
        timestamp_text="instant_at",
    )
    typed_df = convert.conform_types(df, {"date_text": "date"})
    return convert.normalize_temporals(
        typed_df, convert.TemporalFormats(), times=["time_text"]
    )


def arrays_to_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize nested arrays as the bracketed literals that target array columns accept."""
    df = _read_typed_rows(
        spark, data_dir, **{f"{name}_text": name for name in ARRAY_COLUMNS}
    )
    return convert.arrays_to_literals(df)


def flatten_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize arrays, maps, structs and timestamps as strings for a scalar-only target."""
    df = _read_typed_rows(
        spark,
        data_dir,
        tags_text="tags",
        attrs_json="attrs",
        holder_json="holder",
        instant_text="instant_at",
    )
    return convert.flatten_for_export(df)


def typed_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row as the JSON row image used in change envelopes."""
    df = inputs.table(spark, data_dir, "typed_rows")
    return df.select("row_id", to_image_json(df, IMAGE_COLUMNS).alias("image_json"))


def encode_cell_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each scalar value as the bytes a wide-column client expects and return them as hex."""
    df = inputs.table(spark, data_dir, "typed_rows").select("row_id", *SCALAR_COLUMNS)
    encoded_df = convert.encode_for_cells(df, keep=["row_id"])
    unpivoted_df = encoded_df.unpivot("row_id", SCALAR_COLUMNS, "column_name", "value")
    return unpivoted_df.select(
        "row_id", "column_name", F.hex("value").alias("value_hex")
    )
