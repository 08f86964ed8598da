"""A quality classifier built from a small set of weighted rules over document-level text statistics.

The rules are fitted to a bounded sample of labelled documents and compiled into one column expression, so scoring is
a scan with no shuffle or Python UDF. Scores depend only on the text.

Empty or null text has all statistics equal to 0 and is scored normally. Training ignores null labels, conflicting
labels for the same id, and labels with a null id. Unless both classes are present, the model has no rules and gives
every text the same score, which is 0.5 if there are no examples at all.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    col,
    exp,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from plumehouse.llm import rule_fit
from plumehouse.llm.documents import KEY, keyed_texts
from plumehouse.llm.text import extract_words

MAX_EXAMPLES = 20_000
THRESHOLD = 0.3

_CHUNK_WORDS = 100
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
    "stops": r"[.,;:?]",
    "symbols": r"[!#$%&*+/<=>@\[\\\]^_`{|}~\x{FFFD}]",
}

STATISTICS = {
    "words": "n_words",
    "word_length": "n_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capital_share": "capitals / greatest(n_chars, 1)",
    "digit_share": "digits / greatest(n_chars, 1)",
    "stops_per_word": "stops / greatest(n_words, 1)",
    "symbols_per_word": "symbols / greatest(n_words, 1)",
    "distinct_word_share": "distinct_words / greatest(n_words, 1)",
    "distinct_line_share": "distinct_lines / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble whose log odds of good quality are `intercept` plus the weights of the matching rules."""

    intercept: float
    rules: dict[rule_fit.Rule, float]

    def probability(self) -> Column:
        """Return the score as an expression over the `STATISTICS` columns."""
        terms = [
            when(_compile_rule(rule), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def describe(self) -> list[str]:
        """Format the rules as text, in descending order of absolute weight."""
        names = list(STATISTICS)
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{names[i]} {'>' if is_above else '<='} {cutoff:.4g}"
                for i, is_above, cutoff in rule
            )
            for rule, weight in sorted(
                self.rules.items(), key=lambda entry: -abs(entry[1])
            )
        ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit rules to `labels` (`doc_id`, `quality` 0 or 1), using at most `max_examples` rows sampled by hash."""
    features, targets = _sample_training_examples(docs, labels, max_examples, seed)
    candidates = (
        rule_fit.generate_candidate_rules(features, targets, n_trees, max_depth, seed)
        if len(set(targets)) == 2
        else []
    )
    rules = rule_fit.deduplicate_rules(candidates, features)
    if not rules:
        return QualityModel(rule_fit.prior_logit(targets), {})
    matches = np.column_stack(
        [rule_fit.evaluate_rule(rule, features) for rule in rules]
    )
    intercept, weights = rule_fit.fit_lasso(matches, targets, penalty)
    return QualityModel(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the `doc_id` and a `score` between 0 and 1 for each row of `docs`."""
    return with_statistics(keyed_texts(docs)).select(
        "doc_id", model.probability().alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, unchanged."""
    features = with_statistics(keyed_texts(docs, struct("*").alias("row")))
    # Filter with explode: predicate pushdown would make a plain filter recompute the statistics for every condition.
    quality_filter = explode(when(model.probability() >= threshold, array(lit(True))))
    return features.select("row", quality_filter).select("row.*")


def with_statistics(texts: DataFrame) -> DataFrame:
    """Replace `text` with the `STATISTICS` columns."""
    other_columns = [name for name in texts.columns if name != "text"]
    text = col("text")
    tokenized = texts.withColumns(
        {
            "word_list": extract_words(text),
            "line_list": array_remove(split(text, "\n"), ""),
        }
    )
    counts = tokenized.select(
        *other_columns,
        length(text).alias("n_chars"),
        size("word_list").alias("n_words"),
        size("line_list").alias("n_lines"),
        _count_distinct_by_chunk(col("word_list")).alias("distinct_words"),
        size(array_distinct("line_list")).alias("distinct_lines"),
        *(
            regexp_count(text, lit(pattern)).alias(name)
            for name, pattern in _CHARACTER_CLASSES.items()
        ),
    )
    return counts.select(
        *other_columns,
        *(expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()),
    )


def _count_distinct_by_chunk(words: Column) -> Column:
    """Sum the distinct word counts of each chunk. A count over the whole text would be biased against long texts."""

    def add_chunk_count(acc: Column, offset: Column) -> Column:
        return acc + size(array_distinct(F.slice(words, offset + 1, _CHUNK_WORDS)))

    return aggregate(
        sequence(lit(0), size(words), lit(_CHUNK_WORDS)), lit(0), add_chunk_count
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample_key = xxhash64(lit(seed), "doc_id")
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    sample = broadcast(consistent_labels.orderBy(sample_key).limit(max_examples))
    examples = with_statistics(keyed_texts(docs).join(sample, "doc_id")).distinct()
    table = examples.orderBy(sample_key, *KEY).limit(max_examples).toArrow()
    return (
        np.column_stack([table[name].to_numpy() for name in STATISTICS]),
        table["label"].to_numpy(),
    )


def _compile_rule(rule: rule_fit.Rule) -> Column:
    columns = [col(name) for name in STATISTICS]
    return reduce(
        and_,
        (
            columns[i] > cutoff if is_above else columns[i] <= cutoff
            for i, is_above, cutoff in rule
        ),
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
