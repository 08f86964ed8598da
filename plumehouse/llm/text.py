"""Column expressions for working with text, words and word spans.

A span is a struct of zero-based word offsets, from `start` (inclusive) to `end` (exclusive).
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    zip_with,
)

from plumehouse.functions.values import let

WHITE_SPACE = r"\x20\x09-\x0D"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split `text` into words. `separators` is the body of a regex character class, without the brackets."""
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def word_count(text: Column, separators: str = WHITE_SPACE) -> Column:
    return size(extract_words(text, separators)).cast("bigint")


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: Column | str) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in ascending order.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(bounds, merge)


def count_span_words(spans: Column) -> Column:
    """Count the words covered by `spans`, which must already be merged."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def cut_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words in already merged `spans` and their trailing separators, leaving the rest unchanged."""

    def drop_covered_words(tokens: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(size(tokens)))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    tokens = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    result = concat(
        regexp_extract(text, f"^[{separators}]*", 0),
        array_join(let(tokens, drop_covered_words), ""),
    )
    return when(size(spans) > 0, result).otherwise(text)
