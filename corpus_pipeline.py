"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Each result is materialized in the shared scratch directory and read back as the
next stage's input, so losing an executor never recomputes an earlier stage.

All stages except the last return complete input rows, including any extra columns. Null texts are treated as empty,
null ids and sources are ordinary values, and empty input produces empty output. Each stage documents how it handles
duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from plumehouse.llm.decontamination import drop_contaminated
from plumehouse.llm.mixing import plan_mix, round_robin_weights
from plumehouse.llm.quality import drop_low_quality
from plumehouse.llm.queries import (
    train_quality_model_from_dir,
    read_table,
    round_trip_tokens,
)
from plumehouse.llm.simhash import drop_near_duplicates
from plumehouse.session import build_session
from plumehouse.sources.scratch import materialize, scratch_scope

TOKENS_SETTING = "spark.plumehouse.tokenFolder"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs, train_quality_model_from_dir(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per group of near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose words are at least 5% benchmark text. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's word count with round-robin source weights 1, 2, 3, emitting a row up to three times.

    Duplicate rows are sampled together. The mix order is not preserved because the token files are sorted by id.
    """
    return plan_mix(docs, round_robin_weights(docs)).documents(docs, in_order=False)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token shards and return its position, length and checksum.

    Shards are written to the new directory configured in `TOKENS_SETTING`, or to scratch space if it is unset.
    """
    return round_trip_tokens(docs, spark.conf.get(TOKENS_SETTING, None))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="new folder for the shards and their documents",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    args = parser.parse_args()
    spark = build_session(args.local, {TOKENS_SETTING: args.out})
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(f"{args.out}/documents")


if __name__ == "__main__":
    main()
