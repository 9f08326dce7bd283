"""Bin-pack document pieces into as few training sequences as possible."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.functions.columns import require_columns
from changeloom.llm.bin_search import SwapSearch, best_fit_decreasing
from changeloom.llm.frames import with_positional_names, store

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 16_384
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``), so
    that each sequence is filled contiguously from 0 to at most ``capacity``.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows. Each shard has the same
    length distribution as the corpus, so packing shards independently wastes only about half a
    sequence per shard.

    Ties in length are broken by ``doc_id`` and ``piece``, and duplicate rows are each packed
    separately. A piece whose length is null, not positive or over ``capacity`` gets nulls. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all other columns pass through. Empty
    input returns an empty DataFrame.
    """
    require_columns(pieces, ["doc_id", "piece", "length"], "input")
    doc_id_col, piece_col, length_col = (
        f"c{pieces.columns.index(name)}" for name in ("doc_id", "piece", "length")
    )
    stored_df = store(with_positional_names(pieces))
    num_shards = stored_df.count() // shard_pieces + 1

    def pack_shard(table: pa.Table) -> pa.Table:
        rows = table.sort_by([(doc_id_col, "ascending"), (piece_col, "ascending")])
        lengths = rows[length_col].fill_null(0).to_numpy()
        is_valid = (lengths > 0) & (lengths <= capacity)
        valid_indices = np.flatnonzero(is_valid)
        sizes = lengths[is_valid].tolist()
        bins = SwapSearch(
            sizes, capacity, best_fit_decreasing(sizes, capacity)
        ).improved()
        sequence_ids, offsets = np.zeros((2, len(rows)), np.int64)
        for bin_index, items in enumerate(bins):
            row_indices = valid_indices[items]
            sequence_ids[row_indices] = bin_index * num_shards
            offsets[row_indices] = (
                np.cumsum(lengths[row_indices]) - lengths[row_indices]
            )
        sequence_ids += rows["shard"][0].as_py()
        for name, values in zip(
            _PLACEMENT_COLUMNS, (sequence_ids, offsets), strict=True
        ):
            rows = rows.append_column(name, pa.array(values, mask=~is_valid))
        return rows.drop_columns("shard")

    # Salt with the file row index: it spreads duplicate rows and is stable across task retries.
    shard_id = F.pmod(
        F.xxhash64(doc_id_col, piece_col, "_metadata.row_index"), F.lit(num_shards)
    ).cast("int")
    sharded_df = stored_df.withColumn("shard", shard_id).repartitionById(
        num_shards, "shard"
    )
    schema = (
        StructType(list(stored_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    passthrough_cols = [
        F.col(f"c{index}").alias(name)
        for index, name in enumerate(pieces.columns)
        if name.lower() not in _PLACEMENT_COLUMNS
    ]
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select(*passthrough_cols, *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence from ``pack_pieces``: its ``sequence_id``, concatenated ``ids``,
    and the ``doc_ids`` and ``offsets`` of its pieces, which can be used to build an attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences_df = (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
