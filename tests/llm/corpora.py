"""Builders and helpers for small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row text_hash words spans group order copies position size count score start n_words fingerprint word_list "
    "codes held_out seeds origin _range _right_doc_id"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()

Document = tuple[int | None, str | None, str | None]


def generate_text(num_words: int, seed: object) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng, sentences = random.Random(str(seed)), []
    while num_words:
        length = min(num_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty and long texts, unusual characters, ties, and duplicate rows and IDs."""
    shared_text = generate_text(70, "shared")
    return [
        (901, None, "web"),
        (902, "", None),
        (903, " \t\r\n\x0b\x0c", "web"),
        (904, generate_text(60_000, "long"), "books"),
        (905, "ÉCOLE École école İ \u212a a\u00a0b\u2003c\x1cd\x00e \U0001f600", ""),
        (906, shared_text, "web"),
        (906, shared_text, "web"),
        (907, shared_text.upper(), "books"),
        (908, generate_text(30, "one id"), "web"),
        (908, generate_text(31, "two texts"), "web"),
        (None, shared_text, None),
        (None, generate_text(20, "no id"), "web"),
        (-(2**62), "Word", "web"),
        (2**62, "word", "Web"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame of up to three partitions, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(
        list(rows), "doc_id bigint, text string, source string"
    ).coalesce(3)
    return docs.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMNS}
    ).checkpoint()


def documents_in(result: DataFrame) -> Counter:
    """Collect an operator's output documents as a multiset, asserting that the extra columns are unchanged."""
    assert result.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = result.collect()
    assert all(
        row[3:] == tuple(f"my {name}" for name in CONFLICTING_COLUMNS) for row in rows
    )
    return Counter(row[:3] for row in rows)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
