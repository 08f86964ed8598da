"""Queries that apply the operators to a data directory's tables: `documents`, `labels`, `benchmark` and `pages`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from plumehouse.errors import InputError
from plumehouse.llm.decontamination import contamination_report
from plumehouse.llm.exact_dedup import group_exact_duplicates
from plumehouse.llm.html_extraction import extract_main_text
from plumehouse.llm.language_model import score_corpus
from plumehouse.llm.mixing import plan_mix, round_robin_weights
from plumehouse.llm.quality import (
    THRESHOLD,
    QualityModel,
    score_quality,
    train_quality_model,
)
from plumehouse.llm.simhash import near_duplicate_groups
from plumehouse.llm.suffix_dedup import repeat_report
from plumehouse.llm.text import ascii_lower
from plumehouse.llm.token_shards import write_token_shards
from plumehouse.sources.scratch import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items they match."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding out the labels of one document in five."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_model_from_dir(docs, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, ignoring ASCII case. The largest id is the one to keep."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), ascii_lower, largest_id=True
    ).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, round_robin_weights(docs)).report()


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars"), "path"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles, and group fingerprints linked within Hamming distance 4."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages of 50 or more words, and its text without those seen earlier."""
    return repeat_report(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and summarise each document."""
    return round_trip_tokens(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a unigram baseline.

    Both are trained on nine documents in ten.
    """
    return score_corpus(
        read_table(spark, data_dir, "documents"), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Flag one `doc_id` in `n_folds`, using CRC32 so other tools can reproduce the split. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def train_quality_model_from_dir(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on `docs` with the labels in `data_dir`, excluding held-out documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))


def round_trip_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, by default to scratch space, and read back each document's offset, length and checksum."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    path = path or new_folder(docs.sparkSession, "tokens")
    shards = write_token_shards(
        docs, path, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
