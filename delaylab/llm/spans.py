"""Column expressions that find, extract and replace text spans.

Offsets are zero-based code points, and ends are exclusive. Spark finds an offset in a string by
scanning from its start, and appends to an array by copying it. Both are done in blocks here to
avoid quadratic time on long texts with many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUES_PER_BLOCK = 64
_CODE_POINTS_PER_BLOCK = 512

SubstringFn = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside other lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive integer prefix scan. ``combine`` must be associative with identity 0."""

    def scan(items: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(items, F.array(F.lit(0)), accumulate)

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_VALUES_PER_BLOCK))
        return F.transform(
            starts, lambda start: scan(F.slice(values, start, _VALUES_PER_BLOCK))
        )

    def apply_prefix(block: Column, prefix: Column) -> Column:
        return F.transform(
            F.slice(block, 1, F.size(block) - 1), lambda x: combine(prefix, x)
        )

    def merge_blocks(blocks: Column) -> Column:
        prefixes = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(prefixes, 1, F.size(blocks)), apply_prefix)
        )

    return let(let(values, scan_blocks), merge_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost matches, which must be non-empty."""

    def build_spans(values: Column, steps: Column) -> Column:
        ends = F.zip_with(
            exclusive_scan(steps, lambda a, b: a + b), steps, lambda a, b: a + b
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        )
        steps = F.zip_with(
            gaps.otherwise(values), values, lambda a, b: F.length(a) + F.length(b)
        )
        return let(steps, lambda steps: build_spans(values, steps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_substring_fn(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a ``substring(start, end)`` function. Offsets may be out of bounds."""
    size = _CODE_POINTS_PER_BLOCK

    def make_substring_fn(blocks: Column) -> SubstringFn:
        def substring(start: Column, end: Column) -> Column:
            start = F.greatest(start, F.lit(0))
            length = F.greatest(end - start, F.lit(0))
            first_block = (start / size).cast("int") + 1
            n_blocks = (length / size).cast("int") + 2
            covering_blocks = F.slice(blocks, first_block, n_blocks)
            return F.substring(
                F.array_join(covering_blocks, ""), start % size + 1, length
            )

        return substring

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), 0)
    return let(blocks, lambda blocks: body(make_substring_fn(blocks)))


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another and sort by start. For equal ranges, keep the first."""

    def with_sort_key(span: Column, index: Column) -> Column:
        sort_key = F.array(span["start"], -span["end"], index)
        return F.struct(sort_key.alias("order"), span.alias("span"))

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            exclusive_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span["end"] > max_ends[i]
            ),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key))["span"], keep_outermost)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Expects spans from ``drop_nested_spans``."""

    def splice(substring: SubstringFn, spans: Column) -> Column:
        def previous_end(index: Column) -> Column:
            return F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))

        def build_segment(span: Column, index: Column) -> Column:
            return F.concat(
                substring(previous_end(index), span["start"]), span["replacement"]
            )

        suffix = substring(previous_end(F.size(spans)), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return let(
        spans, lambda spans: with_substring_fn(text, lambda fn: splice(fn, spans))
    )
