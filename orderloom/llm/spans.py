"""Finding and replacing stretches of text with built-in functions only.

A span is a struct of `start`, `rank`, `end`, `kind` and `value`. Positions count code points from
0 and the end is exclusive. Spans sort by start, then by the rank of their kind.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SpanPattern:
    """A kind of span: the leftmost non-overlapping matches of `regex` that `accepts` passes."""

    kind: str
    regex: str
    accepts: Callable[[Column], Column] | None = None


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all earlier ones, in n log n steps.

    Growing the result in `aggregate` would copy it once per element.
    """

    def double_reach(partial: Column, reach: Column) -> Column:
        def widened(value: Column, index: Column) -> Column:
            return F.when(index < reach, value).otherwise(
                combine(value, partial[index - reach])
            )

        return F.transform(partial, widened)

    def scan(bound: Column) -> Column:
        doublings = F.sequence(F.lit(0), F.log2(F.size(bound) + 1).cast("int"))
        reaches = F.transform(
            doublings, lambda power: F.pow(F.lit(2), power).cast("int")
        )
        return F.aggregate(reaches, bound, double_reach)

    return bind(values, scan)


def make_span(
    start: Column, rank: int, end: Column, kind: Column, value: Column
) -> Column:
    fields = {
        "start": start,
        "rank": F.lit(rank),
        "end": end,
        "kind": kind,
        "value": value,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def find_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """The sorted spans of all patterns in a text; a kind's rank is its place among them."""
    found = (
        _find_pattern_spans(text, pattern, rank)
        for rank, pattern in enumerate(patterns)
    )
    return F.sort_array(F.concat(*found))


def _find_pattern_spans(text: Column, pattern: SpanPattern, rank: int) -> Column:
    def located(values: Column) -> Column:
        # Gaps and matches alternate, so their summed lengths are the ends of the matches.
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values,
            prefix_scan(steps, operator.add),
            lambda value, end: make_span(
                end - F.length(value), rank, end, F.lit(pattern.kind), value
            ),
        )
        if pattern.accepts:
            spans = F.filter(spans, lambda found: pattern.accepts(found["value"]))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern.regex), 0), located)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda found: found["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """The spans as comma-joined `kind:start:end`, which discloses none of their text."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each of its sorted spans replaced; of overlapping ones, the first stands in."""

    def rewritten(characters: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def piece(found: Column, index: Column) -> Column:
            done = F.coalesce(F.get(reached, index - 1), F.lit(0))
            start = found["start"]
            return F.when(
                start >= done, F.concat(between(done, start), replacement(found))
            )

        rest = between(F.element_at(reached, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    furthest = prefix_scan(spans["end"], F.greatest)
    edited = bind(
        F.split(text, ""), lambda chars: bind(furthest, lambda r: rewritten(chars, r))
    )
    return F.when(F.size(spans) > 0, edited).otherwise(text)
