"""Skew-resistant running aggregates per key.

A window partitioned by key is as slow as its largest key. Here the rows of a hot key are
range-partitioned into consecutive slices, the window runs within each slice, and one partial
aggregate per slice carries the running value across slice boundaries. The boundaries are chosen
by sampling and never affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changeloom.functions.columns import any_of, quoted_col, columns, with_columns_once
from changeloom.workspace import materialize

# Session config key and default for the minimum slice size that justifies a separate task.
MIN_SLICE_ROWS_SETTING = "spark.changeloom.minSliceRows"
MIN_SLICE_ROWS = 20_000

# Approximate cap on slice boundaries, which limits the sample size and the data sent to tasks.
MAX_SLICES = 16_384

SLICE, WHOLE_KEY = "_slice", -1

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over a key's other rows that can be computed per slice and merged."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ignores_copies: bool = True


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` among the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda col, order: F.max_by(col, F.when(col.isNotNull(), order)),
        combine=F.coalesce,
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` among the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda col, window: F.max(col).over(_preceding_rows(window)),
        summarize=lambda col, _: F.max(col),
        combine=F.greatest,
    )


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows, or only those that satisfy ``condition`` if it is given."""
    return RunningAggregate(
        (F.lit(True) if condition is None else condition).cast("long"),
        over=lambda col, window: F.sum(col).over(_preceding_rows(window)),
        summarize=lambda col, _: F.sum(col),
        combine=lambda slice_count, carry: F.zeroifnull(slice_count)
        + F.zeroifnull(carry),
        ignores_copies=False,
    )


def next_value(value: Column) -> RunningAggregate:
    """Return the next row's ``value``, which must never be null; wrap it in a struct if needed."""
    return RunningAggregate(
        value,
        over=lambda col, window: F.lead(col).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


class KeySlicer:
    """Range-partitions the rows of each hot key into slices that are consecutive in ``order``.

    The constructor scans the key and order columns twice, so materialize an expensive input first.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._place = F.struct(F.struct(*columns(keys)).alias("_key"), *columns(order))
        self._cut_count, self.has_hot_copies = 0, False
        spark, row_count = rows.sparkSession, rows.count()
        num_slices = min(
            row_count
            // int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
            MAX_SLICES,
        )
        if num_slices > 1:
            boundaries_df = self._sampled_cuts(rows, row_count, num_slices)
            # Collect the boundaries to pin them: a sample recomputed after executor loss may differ.
            collected = boundaries_df.toArrow()
            self._cuts = (
                spark.createDataFrame(collected, boundaries_df.schema)
                .select("cuts")
                .scalar()
            )
            self._cut_count = collected["count"][0].as_py()
            self.has_hot_copies = collected["distinct"][0].as_py() < self._cut_count

    @property
    def cuts_any_key(self) -> bool:
        return self._cut_count > 0

    @property
    def slice_count(self) -> int:
        """An exclusive upper bound on ``_slice``."""
        return self._cut_count + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, using binary search.

        Rows whose key is not sliced get -1.
        """
        if not self.cuts_any_key:
            return rows.withColumn(SLICE, F.lit(WHOLE_KEY))
        sort_key = F.col("_place")
        slice_idx = F.col("_found")
        search_df = rows.withColumns({"_place": self._place, "_found": F.lit(0)})
        for bit in reversed(range(self._cut_count.bit_length())):
            probe_idx = slice_idx + (1 << bit)
            should_advance = F.get(self._cuts, probe_idx - 1) <= sort_key
            search_df = search_df.withColumn(
                "_found", F.when(should_advance, probe_idx).otherwise(slice_idx)
            )
        boundary_keys = [
            F.get(self._cuts, idx)["_key"] for idx in (slice_idx - 1, slice_idx)
        ]
        is_hot_key = any_of(sort_key["_key"] == key for key in boundary_keys)
        sliced_df = with_columns_once(
            search_df, **{SLICE: F.when(is_hot_key, slice_idx).otherwise(WHOLE_KEY)}
        )
        return sliced_df.drop("_place", "_found")

    def _sampled_cuts(
        self, rows: DataFrame, row_count: int, num_slices: int
    ) -> DataFrame:
        """Sample the slice boundaries of all hot keys.

        Returns one row with the sorted boundaries (``cuts``) and their total and distinct counts
        (``count`` and ``distinct``).
        """
        stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)
        sample_df = rows.select(self._place.alias("place")).sample(
            num_slices * stride / row_count, seed=0
        )
        sorted_samples = F.sort_array(F.collect_list("place"))
        boundaries = F.filter(sorted_samples, lambda _, idx: (idx + 1) % stride == 0)
        return (
            sample_df.groupBy("place._key")
            .agg(boundaries.alias("cuts"))
            .where(F.size("cuts") > 1)
            .agg(F.sort_array(F.flatten(F.collect_list("cuts"))).alias("cuts"))
            .withColumns(
                {"count": F.size("cuts"), "distinct": F.size(F.array_distinct("cuts"))}
            )
        )


class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by ``order``, nulls first.

    The ``rows`` attribute holds the input deduplicated on the key and order columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._position = F.struct(*columns(order))
        self._slicer = KeySlicer(rows, keys, order)
        self._window = Window.partitionBy(*columns(keys), SLICE).orderBy(
            *columns(order)
        )
        if self._slicer.has_hot_copies:
            rows = rows.dropDuplicates([*keys, *order])
        is_duplicate = (
            F.lag(self._position).over(self._window).eqNullSafe(self._position)
        )
        self._with_copies = self._slicer.assign(rows)
        flagged_df = self._with_copies.withColumn("_is_copy", is_duplicate)
        self.rows = flagged_df.where(~F.col("_is_copy")).drop("_is_copy")

    def scan(
        self, rows: DataFrame | None = None, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates to ``self.rows``, or to a filtered result of an earlier scan.

        Chained scans need no extra shuffle unless a key is sliced. In that case they read the
        earlier result twice, so it is materialized. Select output columns after the last scan.
        """
        if rows is not None and self._slicer.cuts_any_key:
            rows = materialize(rows)
        # Partial aggregates unaffected by duplicates are computed on the input, before any shuffle.
        use_raw_input = rows is None and all(
            agg.ignores_copies for agg in aggregates.values()
        )
        rows = self.rows if rows is None else rows
        slice_cols = {
            name: agg.over(agg.value, self._window) for name, agg in aggregates.items()
        }
        windowed_df, carry_cols = rows.withColumns(slice_cols), dict.fromkeys(
            aggregates, F.lit(None)
        )
        if self._slicer.cuts_any_key:
            carry_df = self._carried(
                self._with_copies if use_raw_input else rows, aggregates
            )
            windowed_df = windowed_df.join(carry_df, [*self._keys, SLICE], "left")
            carry_cols = {name: F.col("_carried")[name] for name in aggregates}
        merged_cols = {
            name: agg.combine(quoted_col(name), carry_cols[name])
            for name, agg in aggregates.items()
        }
        return windowed_df.withColumns(merged_cols).drop("_carried")

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice of a hot key, with the values carried from its other slices."""
        partial_aggs = [
            agg.summarize(agg.value, self._position).alias(name)
            for name, agg in aggregates.items()
        ]
        sliced_df = rows.where(F.col(SLICE) != WHOLE_KEY)
        partials_df = sliced_df.groupBy(*columns(self._keys), SLICE).agg(*partial_aggs)
        key_window = Window.partitionBy(*columns(self._keys)).orderBy(SLICE)
        carry_cols = [
            agg.over(quoted_col(name), key_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return partials_df.select(
            *columns(self._keys), SLICE, F.struct(*carry_cols).alias("_carried")
        )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's deduplicated rows from 1 in ``order``, or globally if ``keys`` is empty."""
    keyed_df = rows if keys else rows.withColumn("_all", F.lit(0))
    counted_df = OrderedGroups(keyed_df, keys or ["_all"], order).scan(
        _earlier=count_before()
    )
    return counted_df.select(
        *columns(rows.columns), (F.col("_earlier") + 1).alias(output_col)
    )
