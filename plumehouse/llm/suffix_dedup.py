"""Exact substring deduplication using a sparse, word-level suffix array.

1. Suffixes are sampled at minimisers (about one in eighteen), then filtered to those whose seed occurs more than once.
2. They are range-partitioned and sorted, each with enough context on either side to verify a match. A passage shared
   by most documents is spread over many partitions, so it does not cause task skew.
3. Adjacent suffixes are compared word by word, and their matches are extended to the right and left.
4. Where equal suffixes cross a batch boundary, a second pass compares the earliest occurrence from each batch.

The result is exact: a word is repeated if it is part of `min_words` consecutive words that also occur elsewhere, in the
same document or another, and is removed if they occur earlier. Occurrences are ordered by id (nulls first), then text
hash, then position. Words are split on ASCII whitespace and compared exactly.

Null, empty and short texts produce no matches. Rows with the same id and text are treated as one document and do not
count as repeats of each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    spark_partition_id,
    struct,
    when,
)

from plumehouse.llm.batches import (
    Columns,
    derive_columns,
    map_batches,
    slice_batches,
    split_words,
    texts_of,
    to_utf8,
)
from plumehouse.llm.documents import (
    KEY,
    keyed_texts,
    join_findings,
    remove_document_spans,
)
from plumehouse.llm.sparse_suffixes import Minimisers
from plumehouse.llm.text import (
    cut_spans,
    merge_spans,
    spans_or_empty,
    span,
    count_span_words,
)
from plumehouse.operators.joins import join_null_safe, join_skew_aware
from plumehouse.sources.scratch import materialize

MIN_WORDS = 50

_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int, is_later boolean, open_window binary"


def repeat_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the counts and spans of repeated and removed words in each row, along with its deduplicated `text`."""
    joined = join_findings(docs, find_repeats(docs, min_words), "left")
    joined = joined.withColumns(
        {name: spans_or_empty(name) for name in ("repeated_spans", "removed_spans")}
    )
    return joined.select(
        "doc_id",
        count_span_words(col("repeated_spans")).alias("n_repeated"),
        count_span_words(col("removed_spans")).alias("n_removed"),
        "repeated_spans",
        "removed_spans",
        cut_spans(col("text"), col("removed_spans")).alias("text"),
    )


def cut_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove all but the earliest occurrence of each repeated passage from the texts, keeping every row."""
    return remove_document_spans(
        docs, find_repeats(docs, min_words).withColumnRenamed("removed_spans", "spans")
    )


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return a materialized DataFrame of `KEY`, `repeated_spans` and `removed_spans` for documents with repeats."""
    minimisers = Minimisers(min_words, seed_words=max(1, min_words // 3))
    texts = keyed_texts(docs).withColumn("doc_id", col("doc_id").cast("bigint"))
    suffixes = _extract_suffixes(
        join_null_safe(texts, _recurring_seeds(texts, minimisers), KEY), minimisers
    )
    sort_cols = ["suffix", *KEY, "origin"]
    suffix_array = (
        suffixes.withColumn("origin", spark_partition_id())
        .orderBy(*sort_cols)
        .drop("origin")
    )

    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "suffix"):
            yield from _find_suffix_matches(batch, minimisers)

    matches = materialize(map_batches(suffix_array, compare_suffixes, _MATCH_SCHEMA))
    resolved = matches.filter("open_window IS NULL").unionByName(
        _resolve_open_windows(matches.filter("open_window IS NOT NULL"))
    )
    match_span = span(col("start"), col("end"))
    repeats = resolved.groupBy(*KEY).agg(
        merge_spans(collect_set(match_span)).alias("repeated_spans"),
        merge_spans(collect_set(when(col("is_later"), match_span))).alias(
            "removed_spans"
        ),
    )
    return materialize(repeats)


def _recurring_seeds(texts: DataFrame, minimisers: Minimisers) -> DataFrame:
    """Return each document's minimiser `seeds` that recur in the corpus, omitting documents with none."""

    def extract_seeds(column: pa.Array) -> Columns:
        sorted_seeds = (
            np.sort(minimisers.of(text.split())[1]) for text in to_utf8(column)
        )
        return [
            [
                np.delete(seeds, np.flatnonzero(seeds[2:] == seeds[:-2]))
                for seeds in sorted_seeds
            ]
        ]

    capped_seeds = materialize(
        derive_columns(texts, "text", extract_seeds, "seeds array<bigint>")
    )
    seeds = capped_seeds.select(*KEY, explode("seeds").alias("seed"))
    recurring = seeds.groupBy("seed").count().filter("count > 1")
    candidate_seeds = join_skew_aware(seeds, recurring, ["seed"], "left_semi")
    return candidate_seeds.groupBy(*KEY).agg(collect_set("seed").alias("seeds"))


def _extract_suffixes(texts: DataFrame, minimisers: Minimisers) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            records = [
                (row, *suffix)
                for row, (text, seeds) in enumerate(
                    zip(to_utf8(batch["text"]), batch["seeds"].to_pylist())
                )
                for suffix in minimisers.suffixes(text.split(), set(seeds))
            ]
            if records:
                rows, *contexts, positions = zip(*records)
                yield [
                    *batch.select(KEY).take(list(rows)).columns,
                    *map(texts_of, contexts),
                    positions,
                ]

    schema = "doc_id bigint, text_hash bigint, suffix string, before string, positions array<int>"
    return map_batches(texts, process_partition, schema)


def _find_suffix_matches(
    batch: pa.RecordBatch, minimisers: Minimisers
) -> Iterator[Columns]:
    """Yield the repeated spans in one batch of the suffix array and the unresolved windows at its boundaries."""
    positions = pc.list_element(batch["positions"], 0).to_numpy()
    doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    ranks = _dense_ranks(np.stack([doc_ids, batch["text_hash"].to_numpy(), positions]))
    repeated, later, unresolved = minimisers.compare(
        batch["suffix"], batch["before"], ranks
    )

    def to_columns(
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        is_later: bool,
        digests=None,
    ) -> Columns:
        keys = batch.select(KEY).take(rows).columns
        return [
            *keys,
            starts,
            ends,
            np.full(len(rows), is_later),
            digests or [None] * len(rows),
        ]

    for mask, is_later in ((repeated & ~later, False), (later, True)):
        rows, run_bounds = np.nonzero(
            np.diff(mask, axis=1, prepend=False, append=False)
        )
        rows, min_left, max_left = rows[::2], run_bounds[::2], run_bounds[1::2] - 1
        yield to_columns(
            rows,
            positions[rows] - max_left,
            positions[rows] - min_left + minimisers.window_words,
            is_later,
        )

    rows = np.flatnonzero(pc.list_value_length(batch["positions"]).to_numpy() > 1)
    intra_doc_repeats = batch.take(rows)
    left_lengths, right_lengths = (
        split_words(intra_doc_repeats[name])[1] for name in ("before", "suffix")
    )
    for bounds, is_later in (((0, 1), False), ((1, None), True)):
        occurrences = pc.list_slice(intra_doc_repeats["positions"], *bounds)
        parents = occurrences.value_parent_indices().to_numpy()
        pos = occurrences.flatten().to_numpy()
        yield to_columns(
            rows[parents],
            pos - left_lengths[parents],
            pos + right_lengths[parents],
            is_later,
        )

    boundary_rows = np.flatnonzero(unresolved.any(axis=1))
    boundary = batch.take(boundary_rows)
    digests = [
        digest
        for suffix, left_context, row in zip(
            to_utf8(boundary["suffix"]), to_utf8(boundary["before"]), boundary_rows
        )
        for digest in minimisers.window_digests(
            suffix, left_context, np.flatnonzero(unresolved[row])
        )
    ]
    rows, offsets = np.nonzero(unresolved)
    yield to_columns(
        rows,
        positions[rows] - offsets,
        positions[rows] - offsets + minimisers.window_words,
        False,
        digests,
    )


def _resolve_open_windows(unresolved: DataFrame) -> DataFrame:
    """Return the unresolved windows that occur at multiple locations. A batch emits at most one location per window."""
    location = struct(*KEY, "start")
    window_spec = Window.partitionBy("open_window")
    first = F.min(location).over(window_spec)
    last = F.max(location).over(window_spec)
    flagged = unresolved.distinct().withColumns(
        {"is_later": location != first, "recurs": first != last}
    )
    return flagged.filter("recurs").drop("recurs")


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the dense rank of each column of `keys` in lexicographic order. Equal columns share a rank."""
    order = np.lexsort(keys[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    )
    return ranks
