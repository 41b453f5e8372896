"""Column expressions to find, sort, format and redact text spans.

A span is a struct of `kind`, `start` and `end`. Offsets are zero-based code point indices, and `end` is exclusive.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    concat,
    format_string,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from opsloom.llm.arrays import let, running


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as structs of `start`, `end` and `value`.

    If `context` is set, each struct also has that many characters `before` and `after`, up to the adjacent match.
    Spark's regex functions do not return offsets, so they are computed as a running sum of match and gap lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            fields = {"start": end - length(values[i]), "end": end, "value": values[i]}
            if context:
                fields |= {
                    "before": right(gaps[i], lit(context)),
                    "after": left(gaps[i + 1], lit(context)),
                }
            return struct(*(value.alias(name) for name, value in fields.items()))

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(running(segment_lengths, operator.add), build_match)

    def matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), matches_or_empty)


def span(kind: Column, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def as_spans(matches: Column, kind: str) -> Column:
    """Convert matches to spans of the given kind."""
    return transform(matches, lambda match: span(lit(kind), match.start, match.end))


def merge_sorted_spans(*spans: Column) -> Column:
    """Merge span arrays into one array sorted by start. Spans with the same start keep their input order."""
    indexed_spans = transform(
        concat(*spans),
        lambda s, i: struct(s.start.alias("start"), i.alias("given"), s.alias("span")),
    )
    return transform(sort_array(indexed_spans), lambda entry: entry.span)


def add_uncovered_spans(base: Column, added: Column) -> Column:
    """Return all `base` spans plus the `added` spans not contained in another span, sorted by start."""

    def tag_spans(spans: Column, always_keep: bool) -> Column:
        return transform(spans, lambda s: s.withField("stays", lit(always_keep)))

    merged_spans = _with_running_max_end(
        merge_sorted_spans(tag_spans(base, True), tag_spans(added, False))
    )
    filtered_spans = F.filter(merged_spans, lambda s: s.stays | (s.end > s.reach))
    return transform(filtered_spans, lambda s: span(s.kind, s.start, s.end))


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return array_join(
        transform(spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)),
        ",",
    )


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span in the text with `placeholder`. Spans must be sorted; overlapping spans are replaced as one."""

    def redact(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        leading_spans = F.filter(
            _with_running_max_end(spans), lambda s: s.start >= s.reach
        )
        unredacted_parts = transform(
            leading_spans, lambda s: substring(s.reach, s.start)
        )
        last_end = array_max(transform(spans, lambda s: s.end))
        return array_join(
            concat(unredacted_parts, array(substring(last_end, size(characters)))),
            placeholder,
        )

    return when(size(spans) > 0, let(split(text, ""), redact)).otherwise(text)


def _with_running_max_end(spans: Column) -> Column:
    """Add a `reach` field to sorted spans: the maximum `end` of all preceding spans."""

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = running(transform(sorted_spans, lambda s: s.end), greatest)
        previous_max_ends = F.slice(
            concat(array(lit(0)), max_ends), 1, size(sorted_spans)
        )
        return zip_with(
            sorted_spans,
            previous_max_ends,
            lambda s, max_end: s.withField("reach", max_end),
        )

    return let(spans, add_max_end)
