"""Finding, listing and masking spans of a text with built-in functions alone.

A span is a struct with ``start`` and ``end``, in code points from 0 with the end exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    element_at,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums, maxima or the like of an array, in log2(size) doubling passes."""

    def double_reach(so_far: Column, reach: Column) -> Column:
        return transform(
            so_far,
            lambda own, at: when(at < reach, own).otherwise(
                combine(so_far[at - reach], own)
            ),
        )

    def scan(first: Column) -> Column:
        passes = sequence(lit(0), log2(size(first) + 1).cast("int"))
        reaches = transform(passes, lambda number: F.pow(2.0, number).cast("int"))
        return aggregate(reaches, first, double_reach)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, as spans with their ``value``. None may be empty."""

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(
            size(values) > 0, prefix_scan(steps, lambda left, right: left + right)
        )
        return zip_with(
            values,
            ends.otherwise(array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def format_spans(spans: Column) -> Column:
    """Spans that have a ``kind`` as text: ``kind:start:end``, joined by commas."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def mask_spans(
    text: Column, spans: Column, placeholder: str, start: str = "start"
) -> Column:
    """The text with one placeholder for each stretch that spans cover, from their field ``start``.

    Spans may overlap and come in any order. A text without spans, null included, stays as it is.
    """

    def rewritten(ordered: Column, reach: Column, characters: Column) -> Column:
        def between(first: Column, last: Column) -> Column:
            return array_join(F.slice(characters, first + 1, last - first), "")

        def up_to(span: Column, at: Column) -> Column:
            covered = when(at > 0, reach[at - 1]).otherwise(0)
            gap = between(covered, span["start"])
            return when(span["start"] >= covered, concat(gap, lit(placeholder)))

        tail = between(element_at(reach, -1), size(characters))
        return concat(array_join(transform(ordered, up_to), ""), tail)

    def masked(ordered: Column) -> Column:
        # Slicing an array of characters is direct; substring() would count from the text's start.
        characters = split(make_valid_utf8(text), "")
        changed = let(
            prefix_scan(ordered["end"], greatest),
            lambda reach: let(characters, lambda each: rewritten(ordered, reach, each)),
        )
        return when(size(ordered) > 0, changed).otherwise(text)

    bounds = transform(
        spans, lambda span: struct(span[start].alias("start"), span["end"].alias("end"))
    )
    return let(sort_array(bounds), masked)
