"""Column expressions to find and replace text spans. Offsets are 0-based and count code points."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 32

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string, before: string>>"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(
    values: Column, size: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of `size` non-negative integers in log(size) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc,
            lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0))),
        )

    max_power = F.log2(F.greatest(size, F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), max_power), values, scan_step)


def find_matches_with_offsets(text: Column, pattern: str, prefilter: Column) -> Column:
    """Find leftmost non-overlapping matches, with `start`, `end`, `value` and the context `before`.

    Spark returns matches without offsets, so these are computed from the cumulative lengths of the
    matches and the gaps between them. Texts that fail `prefilter` are assumed to have no match.
    """
    no_matches = F.array().cast(_MATCHES_SCHEMA)

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARACTERS))
            return F.struct(end - F.length(values[i]), end, values[i], before)

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, F.size(values), add), build_match).cast(
            _MATCHES_SCHEMA
        )

    def add_offsets_if_matched(values: Column) -> Column:
        with_offsets = bind(
            F.split(text, pattern), lambda gaps: add_offsets(values, gaps)
        )
        return F.when(F.size(values) > 0, with_offsets).otherwise(no_matches)

    matches = bind(
        F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets_if_matched
    )
    return F.when(prefilter, matches).otherwise(no_matches)


def with_covered_offset(spans: Column) -> Column:
    """Add `covered`, the maximum end offset of all preceding spans, to spans sorted by start."""

    def annotate(max_ends: Column) -> Column:
        return F.transform(
            spans,
            lambda span, i: span.withField(
                "covered", F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            ),
        )

    return bind(prefix_scan(spans["end"], F.size(spans), F.greatest), annotate)


def masked(text: Column, spans: Column) -> Column:
    """Replace each span from `with_covered_offset` with a tag for its kind, such as [EMAIL]."""

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def render_segment(span: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat(slice_text(span["covered"], span["start"]), tag)

        uncovered_spans = F.filter(spans, lambda span: span["end"] > span["covered"])
        tail = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(
            F.array_join(F.transform(uncovered_spans, render_segment), ""), tail
        )

    return F.when(F.size(spans) > 0, bind(F.split(text, ""), redact)).otherwise(text)
