"""Helpers for joining per-document results back to the documents.

Operators work on narrow rows that identify a document by `KEY`: its id and a hash of its text. The hash distinguishes
rows with duplicate or null ids. Texts are not shuffled when the results are small enough to broadcast, and
are shuffled once otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from plumehouse.llm.text import WHITE_SPACE, cut_spans
from plumehouse.operators.joins import broadcast_if_small, join_null_safe
from plumehouse.sources.scratch import materialize

KEY = ("doc_id", "text_hash")


def keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `KEY`, `text` and `extra_cols`, replacing null text with an empty string."""
    return docs.select(
        "doc_id",
        xxhash64(_text_or_empty()).alias("text_hash"),
        _text_or_empty().alias("text"),
        *extra_cols
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join documents to the materialized `findings`, nesting the original document columns in the `row` struct."""
    keyed_docs = keyed_texts(docs, *also_on, struct("*").alias("row"))
    return join_null_safe(
        keyed_docs, broadcast_if_small(findings), [*KEY, *also_on], how
    )


def drop_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialized `excluded_keys` on `KEY`."""
    return join_findings(docs, excluded_keys.select(*KEY), "left_anti").select("row.*")


def remove_document_spans(
    docs: DataFrame, findings: DataFrame, separators: str = WHITE_SPACE
) -> DataFrame:
    """Return all rows of `docs`, removing from each text the `spans` for its `KEY` in the materialized `findings`."""
    joined = join_findings(docs, findings.select(*KEY, "spans"), "left")
    cleaned_text = cut_spans(col("row.text"), col("spans"), separators)
    return joined.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def deduplicate_by_group(
    docs: DataFrame, members: DataFrame, keep_largest_id: bool = False
) -> DataFrame:
    """Keep exactly one row per `group`. `members` holds the `KEY` and `group` of every row that belongs to a group.

    Keep the smallest id, or the largest if `keep_largest_id` is set. Null ids rank last; ties are broken by text hash.
    """
    id_rank = bitwise_not("doc_id") if keep_largest_id else col("doc_id")
    sort_key = struct(col("doc_id").isNull(), id_rank, "text_hash")
    key_counts = (
        members.groupBy("group", *KEY)
        .agg(count("*").alias("copies"))
        .withColumn("order", sort_key)
    )
    group_stats = key_counts.groupBy("group").agg(
        F.min("order").alias("first"), F.sum("copies").alias("size")
    )
    flagged_keys = join_null_safe(key_counts, group_stats.filter("size > 1"), ["group"])
    flagged_keys = flagged_keys.select(
        *KEY, "copies", (col("order") == col("first")).alias("stays")
    )
    duplicate_keys = materialize(flagged_keys.filter("NOT stays OR copies > 1"))
    unique_docs = drop_documents(docs, duplicate_keys)
    keys_to_restore = duplicate_keys.filter("stays").select(*KEY)
    if keys_to_restore.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_findings(docs, keys_to_restore, "left_semi")
        .dropDuplicates(list(KEY))
        .select("row.*")
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
