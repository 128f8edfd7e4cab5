"""Column expressions that find, merge and replace any number of spans in a text column.

Spans are arrays of structs. `start` and `end` are zero-based, and `end` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Appending to an array copies it, so prefix scans run in blocks of this many values.
_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the inclusive prefix scan of an array of non-negative integers."""

    def scan(block: Column) -> Column:
        return aggregate(
            block,
            array(lit(0)),
            lambda acc, value: concat(acc, array(combine(element_at(acc, -1), value))),
        )

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(
            starts, lambda start: scan(F.slice(values, start, _BLOCK_SIZE))
        )

    def combine_blocks(blocks: Column) -> Column:
        def apply_prefixes(prefixes: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: transform(
                    F.slice(block, 2, _BLOCK_SIZE),
                    lambda value: combine(prefixes[i], value),
                ),
            )

        return let(
            scan(transform(blocks, lambda block: element_at(block, -1))), apply_prefixes
        )

    return flatten(let(let(values, scan_blocks), combine_blocks))


def find_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column] = isnotnull
) -> Column:
    """Return the leftmost non-overlapping matches. `pattern` must not match the empty string.

    Each match has `value`, `start` and `end` in code points, and `byte_start` and `byte_end`. Only
    values that satisfy `predicate` are kept, as computing offsets costs far more than matching.
    """

    def build_spans(values: Column, positions: Column, gaps: Column) -> Column:
        def get_segment(position: Column, i: Column) -> Column:
            previous = coalesce(get(positions, i - 1), lit(0))
            slices = (
                F.slice(parts, previous + 1, position - previous)
                for parts in (gaps, values)
            )
            return concat_ws("", *slices)

        ends = let(
            transform(positions, get_segment),
            lambda segments: zip_with(
                prefix_scan(transform(segments, lambda segment: length(segment))),
                prefix_scan(transform(segments, lambda segment: octet_length(segment))),
                lambda char_end, byte_end: array(char_end, byte_end),
            ),
        )
        return zip_with(
            transform(positions, lambda position: element_at(values, position)),
            ends,
            lambda value, end: struct(
                (end[0] - length(value)).alias("start"),
                end[0].alias("end"),
                (end[1] - octet_length(value)).alias("byte_start"),
                end[1].alias("byte_end"),
                value.alias("value"),
            ),
        )

    def filter_and_locate(values: Column) -> Column:
        selected = array_compact(
            transform(values, lambda value, i: when(predicate(value), i + 1))
        )
        gaps = split(text, pattern)
        return let(
            selected,
            lambda positions: let(
                gaps, lambda gaps: build_spans(values, positions, gaps)
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), filter_and_locate)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            spans, lambda span, i: (i == 0) | (span.start > get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends, lambda end, i: coalesce(get(spans, i + 1).start, end + 1) > end
        )
        return zip_with(
            first_spans,
            ends,
            lambda span, end: struct(span.start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans),
        lambda spans: let(
            prefix_scan(spans.end, greatest),
            lambda max_ends: merge_sorted(spans, max_ends),
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + (s.end - s.start)
    )


def replace_byte_ranges(
    text: Column, starts: Column, ends: Column, replacements: Column
) -> Column:
    """Replace each byte range in `text` with the corresponding entry of `replacements`.

    Ranges must be sorted by start and may overlap. A range covered by earlier ones is skipped.
    """

    def splice(args: Column) -> Column:
        def slice_gap(prev_end: Column, start: Column) -> Column:
            prev_end = coalesce(prev_end, lit(0))
            return substring(args.raw, prev_end + 1, start - prev_end).cast("string")

        def build_segment(max_end: Column, i: Column) -> Column:
            prev_end = get(args.reach, i - 1)
            replacement = when(max_end == prev_end, "").otherwise(args.fillings[i])
            return concat(slice_gap(prev_end, args.starts[i]), replacement)

        tail = slice_gap(array_max(args.reach), length(args.raw))
        return concat(array_join(transform(args.reach, build_segment), ""), tail)

    splice_args = struct(
        text.cast("binary").alias("raw"),
        starts.alias("starts"),
        prefix_scan(ends, greatest).alias("reach"),
        replacements.alias("fillings"),
    )
    return when(size(starts) > 0, let(splice_args, splice)).otherwise(text)
