"""Finding and removing benchmark text in training documents, with built-in functions only.

Words are runs of letters, digits and characters beyond ASCII, with A to Z lower-cased. A window is a fixed number of
consecutive words of a benchmark item, or the whole of a shorter item. The hashes of all windows are broadcast and
probed at every word of every document as it is scanned. A hit is then compared with the window's own words, so a
hash collision cannot flag a document. Only hits are shuffled.

A null or wordless item has no window. An item with a null id hits words but is not listed. Rows that share an
`item_id` are one item. Documents follow the rules of the package.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plumehouse.functions.values import let
from plumehouse.llm.documents import (
    KEY,
    keyed_texts,
    drop_documents,
    remove_document_spans,
)
from plumehouse.llm.text import (
    ascii_lower,
    merge_spans,
    spans_or_empty,
    span,
    word_count,
    count_span_words,
    extract_words,
)
from plumehouse.operators.joins import (
    broadcast_limit,
    join_null_safe,
    total_bytes,
    union_all,
)
from plumehouse.sources.scratch import materialize

WINDOW_WORDS = 13
WORDS_PER_HIT = 20

# All of ASCII but its letters and digits. Java looks single characters up in one table, but tries ranges one by one.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())

_BLOCK_WORDS = 256


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """For each row of `docs`: `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated`.

    A word is hit if it lies in an occurrence of a window, and a document is contaminated if at least one word in
    `words_per_hit` is. `item_ids` are those of the items that occur, as sorted strings.
    """
    sizes = keyed_texts(docs).select(
        *KEY, word_count(col("text"), SEPARATORS).alias("n_words")
    )
    overlaps = find_overlaps(docs, benchmark, window_words).drop("n_words")
    report = join_null_safe(sizes, overlaps, KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        spans_or_empty("spans").alias("spans"),
    )
    return report.withColumn("contaminated", _is_contaminated(words_per_hit))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """The rows of `docs` that are not contaminated, unchanged."""
    return drop_documents(
        docs,
        find_overlaps(docs, benchmark, window_words).filter(
            _is_contaminated(words_per_hit)
        ),
    )


def cut_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows of `docs`, with every hit word cut from the text."""
    return remove_document_spans(
        docs, find_overlaps(docs, benchmark, window_words), SEPARATORS
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """A stored table of the documents with a hit: `KEY`, `n_words`, `item_ids`, `spans` and `n_hit`.

    Windows that are too many for one broadcast are dealt into shares that fit, and the documents scanned for each.
    """
    windows = materialize(_benchmark_windows(benchmark, window_words))
    size, shortest = windows.agg(total_bytes(windows), F.min("length")).first()
    shares = max(1, math.ceil(size / max(1, broadcast_limit(windows))))
    blocks = _word_blocks(docs, window_words)
    share = pmod(xxhash64("passage"), lit(shares))
    hits = union_all(
        materialize(
            _find_occurrences(
                blocks,
                windows.filter(share == number),
                shortest or window_words,
                window_words,
            )
        )
        for number in range(shares)
    )
    overlaps = hits.groupBy(*KEY, "n_words").agg(
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        merge_spans(collect_set("span")).alias("spans"),
    )
    return materialize(overlaps.withColumn("n_hit", count_span_words(col("spans"))))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window once: its `passage`, its `length` in words and the `item_ids` that hold it."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize(col("text")).alias("words")
    )
    length = least(F.size("words"), lit(window_words))
    starts = items.select(
        "*",
        length.alias("length"),
        _explode_start_offsets(F.size("words") - greatest(length, lit(1))),
    )
    return starts.groupBy(_window_text().alias("passage"), "length").agg(
        collect_set("item_id").alias("item_ids")
    )


def _word_blocks(docs: DataFrame, window_words: int) -> DataFrame:
    """Each document's `words` in overlapping blocks, so that a row for one word never carries a whole long text."""

    def cut(words: Column) -> Column:
        def block(first: Column) -> Column:
            part = F.slice(words, first + 1, _BLOCK_WORDS + window_words - 1)
            return struct(
                F.size(words).alias("n_words"),
                first.alias("first"),
                part.alias("words"),
            )

        return transform(sequence(lit(0), F.size(words), lit(_BLOCK_WORDS)), block)

    return keyed_texts(docs).select(*KEY, inline(let(_tokenize(col("text")), cut)))


def _find_occurrences(
    blocks: DataFrame, windows: DataFrame, shortest: int, window_words: int
) -> DataFrame:
    """Every occurrence of a window. Short items are probed by the first words that all of them have."""
    probes = {window_words: windows.filter(col("length") == window_words)}
    if shortest < window_words:
        probes[shortest] = windows.filter(col("length") < window_words)
    places = blocks.select(
        "*", _explode_start_offsets(least(F.size("words"), lit(_BLOCK_WORDS)) - 1)
    )
    for lead, probed in probes.items():
        lead_hash = _hash_of(split("passage", " "), lit(0), lead).alias("lead_hash")
        hash_set = probed.groupBy(lead_hash).agg(
            collect_set("length").alias(f"lengths_{lead}")
        )
        places = places.withColumn(
            "lead_hash", _hash_of(col("words"), col("start"), lead)
        )
        places = places.join(broadcast(hash_set), "lead_hash", "left")
    found = [f"lengths_{lead}" for lead in probes]
    candidates = places.filter(coalesce(*found).isNotNull())
    candidates = candidates.withColumn(
        "length", explode(concat(*(coalesce(name, array()) for name in found)))
    )
    verified = candidates.withColumn("passage", _window_text()).join(
        broadcast(windows), ["passage", "length"]
    )
    start = col("first") + col("start")
    return verified.select(
        *KEY, "n_words", span(start, start + col("length")).alias("span"), "item_ids"
    )


def _tokenize(text: Column) -> Column:
    return extract_words(ascii_lower(text), SEPARATORS)


def _explode_start_offsets(last: Column) -> Column:
    return explode(when(last >= 0, sequence(lit(0), last))).alias("start")


def _hash_of(words: Column, start: Column, count: int) -> Column:
    return xxhash64(*(get(words, start + offset) for offset in range(count)))


def _window_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start") + 1, col("length")))


def _is_contaminated(words_per_hit: int) -> Column:
    return (col("n_hit") > 0) & (col("n_hit") * words_per_hit >= col("n_words"))
