"""Exact deduplication, with built-in functions only.

Documents are grouped by a 128-bit hash of their text. Only those that share a hash are read again and compared byte
for byte, so a collision never merges different texts. Copies are counted within each task before they are shuffled,
and a group of any size is split when it meets its count.

Null and empty texts are equal. A repeated row is one more copy. A null id stays only in a group without another.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, substring, unhex

from plumehouse.llm.documents import KEY, keyed_texts, deduplicate_by_group
from plumehouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_skew_aware,
)
from plumehouse.sources.scratch import materialize

HASH_BYTES = 16

Normaliser = Callable[[Column], Column]


def group_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    largest_id: bool = False,
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """For each row of `docs`: `KEY`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal if they are after `normalise`. `keep_id` is their smallest id, or their largest, and `kept`
    marks the rows that have it. The first `hash_bytes` of the SHA-256 are the hash that is grouped by.
    """

    def hashed(texts: DataFrame) -> DataFrame:
        normalised = (
            texts.withColumn("text", normalise(col("text"))) if normalise else texts
        )
        digests = normalised.withColumn("text_sha256", sha2("text", 256))
        return digests.withColumn(
            "content_hash", unhex(substring("text_sha256", 1, 2 * hash_bytes))
        )

    hashes = materialize(hashed(keyed_texts(docs)).drop("text"))
    shared = hashes.groupBy("content_hash").count().filter("count > 1")
    suspects = materialize(
        join_skew_aware(hashes, shared, ["content_hash"], "left_semi")
        .select(*KEY)
        .distinct()
    )
    suspects = broadcast_if_small(suspects)

    alone = join_null_safe(hashes, suspects, KEY, "left_anti")
    alone = alone.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )

    compared = materialize(
        hashed(join_null_safe(keyed_texts(docs), suspects, KEY, "left_semi"))
    )
    keep_id = F.max("doc_id") if largest_id else F.min("doc_id")
    groups = compared.groupBy("content_hash", "text").agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )
    grouped = join_skew_aware(compared, groups, ["content_hash", "text"]).drop("text")

    kept = col("doc_id").eqNullSafe(col("keep_id"))
    return alone.unionByName(grouped).select(
        *KEY, "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, largest_id: bool = False
) -> DataFrame:
    """Exactly one row of `docs` for each text, unchanged."""
    copies = group_exact_duplicates(docs, normalise, largest_id).filter(
        "group_size > 1"
    )
    members = materialize(
        copies.select(*KEY, struct("text_sha256", "keep_id").alias("group"))
    )
    return deduplicate_by_group(docs, members, largest_id)
