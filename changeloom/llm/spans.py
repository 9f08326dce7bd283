"""Column expressions for text spans. A span has a ``kind``, a ``start`` and an exclusive
``end``, both zero-based code point offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeloom.functions.columns import let


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array column."""
    return _prefix_scan(
        numbers, lambda current, previous: current + F.coalesce(previous, F.lit(0))
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute a prefix scan by stride doubling; appending to an array would take quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda value, index: combine(value, F.get(acc, index - stride))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping match of
    ``pattern``, which must not match the empty string."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            cumulative_sum(segment_lengths),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort ``spans`` by start, then by the position of their kind in ``kinds``."""

    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span.kind)
        return F.struct(span.start, rank, span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format ``spans`` as the string ``kind:start:end,kind:start:end,...``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def redacted(text: Column, spans: Column) -> Column:
    """Replace each of ``spans`` in ``text`` with ``[KIND]``. Spans must be sorted by start.
    Overlapping spans are merged under the label of the first."""

    def mask_spans(running_max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            label = F.format_string("[%s]", F.upper(span.kind))
            gap = F.substring(text, previous_end + 1, span.start - previous_end)
            return F.when(span.start >= previous_end, F.concat(gap, label))

        tail = F.substr(text, F.coalesce(F.array_max(running_max_ends), F.lit(0)) + 1)
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

    return let(_prefix_scan(spans["end"], F.greatest), mask_spans)
