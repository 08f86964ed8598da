"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Each source is a queue of its documents, shuffled anew for every epoch. A document's virtual finish time is the
words of its source up to and including it, divided by the source's target. All queues are sorted together by that
time and cut at the budget, so every beginning of the mix has the target proportions as well. Running totals are
taken over sorted ranges; no source has to fit one task.

Sizes count words between ASCII white space. A document without words is never taken. The null source is a source.
Rows that agree in id, text and source are taken together. Ties in time go by a hash of the seed and the document, so
the mix does not depend on how rows are stored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnan,
    least,
    lit,
    sequence,
    xxhash64,
)

from plumehouse.llm.documents import KEY, keyed_texts, join_findings
from plumehouse.llm.text import word_count
from plumehouse.operators.joins import broadcast_if_small, join_null_safe
from plumehouse.operators.numbering import with_running_totals
from plumehouse.sources.scratch import materialize

MAX_EPOCHS = 3

_DOCUMENT_COLUMNS = (*KEY, "source")


@dataclass(frozen=True)
class MixPlan:
    """What a mix takes from the documents that it was planned for."""

    sizes: DataFrame
    """One row per input row: `KEY`, `source` and `size`."""
    targets: DataFrame
    """One row per source: `source_size` and `target`, in words."""
    queue: DataFrame
    """One row each time a document is taken; `position` is the words of the mix up to and including it."""

    def report(self) -> DataFrame:
        """For each input row: `size`, its source's `source_size` and `target`, and the words `taken` of it."""
        copies = self.queue.groupBy(*_DOCUMENT_COLUMNS).agg(count("*").alias("copies"))
        counted = join_null_safe(self.sizes, copies, _DOCUMENT_COLUMNS, "left").fillna(
            0, ["copies"]
        )
        described = join_null_safe(counted, self.targets, ["source"])
        taken = (col("size") * col("copies")).alias("taken")
        return described.select(
            "doc_id", "size", "source_size", "target", taken, "copies", "source"
        )

    def documents(self, docs: DataFrame, in_order: bool = True) -> DataFrame:
        """Each row of `docs` as often as it is taken. Leaving them out of order saves a shuffle of the texts."""
        taken = join_findings(docs, self.queue, "inner", also_on=["source"])
        return (taken.orderBy("position") if in_order else taken).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Share `budget` words, by default as many as there are, among the sources by `weights` (`source`, `weight`).

    No document is taken more than `max_epochs` times; what a source cannot supply is shared among the others.
    A source without a positive weight is left out, and the weights of a source that is listed twice add up.
    """
    texts = keyed_texts(docs, "source")
    sizes = materialize(
        texts.select(*_DOCUMENT_COLUMNS, word_count(col("text")).alias("size"))
    )
    weight = col("weight").cast("double")
    positive = (
        weights.filter((weight > 0) & ~isnan(weight))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(join_null_safe(sources, positive, ["source"], "left"))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    supply = col("source_size") * max_epochs
    share = coalesce("weight", lit(0.0)) * _words_per_weight(
        sources, budget, max_epochs
    )
    targets = broadcast_if_small(
        sources.select("source", "source_size", least(supply, share).alias("target"))
    )
    return MixPlan(
        sizes, targets, _fair_queue(sizes, targets, budget, max_epochs, seed)
    )


def round_robin_weights(docs: DataFrame, highest: int = 3) -> DataFrame:
    """The weights 1 to `highest` in turn, for the sources in code point order with the null source last."""
    sources = docs.select("source").distinct()
    numbered = with_running_totals(
        sources, {"place": lit(1)}, [col("source").asc_nulls_last()]
    )
    return numbered.select("source", ((col("place") - 1) % highest + 1).alias("weight"))


def _words_per_weight(sources: DataFrame, budget: int, max_epochs: int) -> float:
    """The words per unit of weight at which the targets, each stopped at its source's supply, fill the budget.

    Sources run dry in the order of supply per weight. Supposing that any number of them do and that the others
    share the rest never overstates this level, and the right number gives it, so it is the greatest of these.
    """
    weighted = sources.dropna(subset=["weight"]).withColumn(
        "supply", col("source_size") * max_epochs
    )
    total_supply = weighted.agg(F.sum("supply")).first()[0] or 0
    lasting_first = [(col("supply") / col("weight")).desc(), "source"]
    totals = {"lasting_supply": col("supply"), "lasting_weight": col("weight")}
    level = (col("lasting_supply") + (budget - total_supply)) / col("lasting_weight")
    return (
        with_running_totals(weighted, totals, lasting_first)
        .agg(F.max(level))
        .first()[0]
        or 0.0
    )


def _fair_queue(
    sizes: DataFrame, targets: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    documents = (
        sizes.filter("size > 0")
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sum("size").alias("words"))
    )
    wanted = join_null_safe(documents, targets, ["source"]).filter("target > 0")
    # One epoch more than the target calls for, as the cut can fall a little beyond it.
    epochs = least(ceil(col("target") / col("source_size")) + 1, lit(max_epochs))
    entries = wanted.select(
        *_DOCUMENT_COLUMNS,
        "words",
        "target",
        explode(sequence(lit(1), epochs)).alias("epoch")
    )
    entries = entries.withColumn(
        "draw", xxhash64(lit(seed), "epoch", *_DOCUMENT_COLUMNS)
    )
    shuffled = ["epoch", "draw", *KEY]
    queued = with_running_totals(
        entries, {"source_words": col("words")}, shuffled, per=["source"]
    )
    timed = queued.withColumn("finish", col("source_words") / col("target"))
    merged = with_running_totals(
        timed, {"position": col("words")}, ["finish", "draw", "source"]
    )
    return merged.filter(col("position") <= budget).select(
        *_DOCUMENT_COLUMNS, "position"
    )
