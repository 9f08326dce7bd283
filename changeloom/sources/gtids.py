"""Global transaction ID (GTID) sets, represented as inclusive ranges per server.

A GTID set is a DataFrame of ``server_uuid``, ``first_txn`` and ``last_txn``. Ranges may overlap or
be duplicated, and a reversed range is empty. There are few servers and arbitrarily many ranges, so
to avoid skew this module never joins or groups on the server alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.columns import with_columns_once
from changeloom.operators.ordered import OrderedGroups, max_before, next_value
from changeloom.workspace import collect_metadata, materialize, create_metadata_df

SERVER = "server_uuid"
GTID_SET_SCHEMA = f"{SERVER} string, first_txn bigint, last_txn bigint"

_GTID_PATTERN = r"\A[^:]+:[0-9]{1,18}\z"

# Ranges are grouped by the bit width of their length, rounded up to a multiple of this value.
_BUCKET_BITS = 6


def gtid_set(spark: SparkSession, text: str) -> DataFrame:
    """Parse a MySQL GTID set string such as ``server:1-5:9,other:3-4``."""
    ranges = []
    for entry in filter(None, "".join(text.split()).split(",")):
        server, *intervals = entry.split(":")
        for interval in intervals:
            first, _, last = interval.partition("-")
            ranges.append(
                {
                    SERVER: server,
                    "first_txn": int(first),
                    "last_txn": int(last or first),
                }
            )
    return create_metadata_df(spark, ranges, GTID_SET_SCHEMA)


def parse_gtid(events: DataFrame) -> DataFrame:
    """Replace ``gtid`` with ``server_uuid`` and ``txn_no``; both are null if it is malformed."""
    extracted_df = with_columns_once(
        events, _gtid=F.regexp_extract("gtid", _GTID_PATTERN, 0)
    )
    gtid = F.nullif("_gtid", F.lit(""))
    server = F.substring_index(gtid, ":", 1)
    txn_no = F.substring_index(gtid, ":", -1).cast("long")
    return extracted_df.withColumns({SERVER: server, "txn_no": txn_no}).drop(
        "gtid", "_gtid"
    )


class AppliedTransactions:
    """A GTID set bucketed so that events can be matched against it with equi-joins.

    Ranges are merged and grouped by length. Each group uses buckets wider than its ranges, so a
    range spans at most two buckets and a bucket contains at most a few dozen ranges. An event is
    then compared only with the ranges in its own bucket of each group.
    """

    def __init__(self, applied_ranges: DataFrame):
        ranges = merge_ranges(
            applied_ranges.withColumn("first_txn", F.greatest("first_txn", F.lit(0)))
        )
        length_bits = F.length(F.bin(F.col("last_txn") - F.col("first_txn")))
        bits = (F.ceil(length_bits / _BUCKET_BITS) * _BUCKET_BITS).cast("int")
        bucket_ids = [
            F.call_function("shiftright", bound, bits)
            for bound in ("first_txn", "last_txn")
        ]
        bucket = F.explode(F.array_distinct(F.array(*bucket_ids))).alias("bucket")
        self._buckets = materialize(ranges.select("*", bits.alias("bits"), bucket))
        groups = collect_metadata(
            self._buckets.select("bits").distinct(), "range lengths"
        )
        self._bucket_bits = sorted((group["bits"] for group in groups), reverse=True)

    def exclude(self, events: DataFrame) -> DataFrame:
        """Return the events whose ``gtid`` is not in the set, with the ``parse_gtid`` schema."""
        pending_df = parse_gtid(events)
        txn_no = F.col("txn_no")
        for bits in self._bucket_bits:
            ranges = self._buckets.where(F.col("bits") == bits).withColumnRenamed(
                SERVER, "server"
            )
            join_condition = (
                (F.col(SERVER) == F.col("server"))
                & (F.shiftright(txn_no, bits) == F.col("bucket"))
                & txn_no.between(F.col("first_txn"), F.col("last_txn"))
            )
            pending_df = pending_df.join(ranges, join_condition, "left_anti")
        return pending_df


def add_transactions(applied_ranges: DataFrame, events: DataFrame) -> DataFrame:
    """Add the events' transactions to a GTID set; see ``merge_ranges`` for the output format."""
    return merge_ranges(
        applied_ranges.unionByName(materialize(_to_transaction_ranges(events)))
    )


def _to_transaction_ranges(events: DataFrame) -> DataFrame:
    """Convert the events' GTIDs to ranges, using one bitmap per 64 transaction numbers."""
    parsed_df = parse_gtid(events.select("gtid")).where(F.col(SERVER).isNotNull())
    bitmaps_df = parsed_df.groupBy(
        SERVER, F.expr("txn_no - txn_no % 64").alias("base")
    ).agg(F.expr("bit_or(shiftleft(1L, int(txn_no % 64)))").alias("seen"))

    def find_boundary_bits(shifted_bitmap: Column) -> Column:
        boundary_mask = F.col("seen").bitwiseAND(F.bitwise_not(shifted_bitmap))
        return F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda bit: F.getbit(boundary_mask, bit) == 1,
        )

    starts = find_boundary_bits(F.shiftleft("seen", 1))
    ends = find_boundary_bits(F.shiftrightunsigned("seen", 1))
    runs_df = bitmaps_df.select(
        "*", F.inline(F.arrays_zip(starts, ends)).alias("first", "last")
    )
    return runs_df.selectExpr(
        SERVER, "base + first AS first_txn", "base + last AS last_txn"
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges; ``missing_after`` is the gap to the server's next."""
    first = F.col("first_txn")
    last = F.col("last_txn")
    prev_max_end = F.col("_reach")
    ordered_ranges = OrderedGroups(
        ranges.where(first <= last), [SERVER], ["first_txn", "last_txn"]
    )
    scanned_df = ordered_ranges.scan(
        _reach=max_before(last), _next_first=next_value(first)
    )
    end = F.greatest(prev_max_end, last)
    next_first = F.col("_next_first")

    def has_gap(lower: Column, upper: Column) -> Column:
        return (
            lower.isNull() | upper.isNull() | F.when(upper > lower, upper - 1 > lower)
        )

    flagged_df = scanned_df.withColumns(
        {"_opens": has_gap(prev_max_end, first), "_closes": has_gap(end, next_first)}
    )
    # Only the first and last rows of a merged range are needed, and this filter makes them adjacent.
    end_struct = F.struct(end.alias("end"), next_first.alias("next_first"))
    boundaries_df = ordered_ranges.scan(
        flagged_df.where("_opens OR _closes"), _other_end=next_value(end_struct)
    )
    range_end = F.when(F.col("_closes"), end_struct).otherwise(F.col("_other_end"))
    return boundaries_df.where("_opens").select(
        SERVER,
        first,
        range_end["end"].alias("last_txn"),
        (range_end["next_first"] - 1 - range_end["end"]).alias("missing_after"),
    )
