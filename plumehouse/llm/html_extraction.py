"""Main text extraction from web pages by per-host majority vote.

Each page scores its containers and votes for the best one, identified by its path of tags and classes. A path wins on
a host if it scores highest on most of the pages that contain it. Each page's text is then extracted from the
top-ranked winning path it contains, so a short article next to a long sidebar is still found. A page with no winning
path falls back to its own best container. Only partially aggregated vote counts are shuffled by host.

Within the selected container, an ambiguously named or link-heavy element is dropped as boilerplate if it recurs on
most of the host's distinct pages with that container. Otherwise it is retained and its page is reparsed. When there
are too few pages to decide, link lists and elements whose names only suggest boilerplate are dropped, and the rest
are retained.

A null or empty page, or one without an article, yields empty text. Pages whose URL is null or has no host do not
vote. A duplicate row votes and is returned once per occurrence. Ties go to the lexicographically greater path.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from plumehouse.functions.values import let
from plumehouse.llm.batches import (
    Columns,
    derive_columns,
    map_batches,
    slice_batches,
    to_utf8,
)
from plumehouse.llm.page_outline import build_outline, build_outline_with_ambiguities
from plumehouse.llm.text import merge_spans
from plumehouse.operators.joins import broadcast_if_small, join_skew_aware
from plumehouse.sources.scratch import materialize

MIN_VOTES = 2
MIN_HOST_SHARE = 0.01

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_OUTLINE_SCHEMA = "blocks array<string>, containers array<struct<path:string,start:int,end:int,score:double>>"
_AMBIGUOUS_ELEMENTS_SCHEMA = (
    "doubts array<struct<mark:string,is_likely:boolean>>, doubted_html binary"
)


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_host_share: float = MIN_HOST_SHARE
) -> DataFrame:
    """Return the main `text` and its container `path` for each row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    To win, a path needs at least `min_votes` votes and `min_host_share` of the votes for all of its host's winners.
    """

    def parse_pages(column: pa.Array) -> Columns:
        sources = to_utf8(column)
        blocks, containers, ambiguities = zip(
            *(
                build_outline_with_ambiguities(page.decode(errors="replace"))
                for page in sources
            )
        )
        return [
            blocks,
            containers,
            ambiguities,
            [
                page if elements else None
                for page, elements in zip(sources, ambiguities)
            ],
        ]

    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    raw = pages.select(
        "page_id", "url", host.alias("host"), coalesce("html", lit("")).alias("html")
    )
    outlines = derive_columns(
        raw, "html", parse_pages, f"{_OUTLINE_SCHEMA}, {_AMBIGUOUS_ELEMENTS_SCHEMA}"
    )
    outlines = materialize(
        outlines.withColumns(
            {"own_path": _best_path(), "row": monotonically_increasing_id()}
        )
    )
    top_paths = broadcast_if_small(
        materialize(_top_paths_by_host(outlines, min_votes, min_host_share))
    )
    matches = F.filter("winners", lambda path: array_contains("containers.path", path))
    selected = outlines.join(top_paths, "host", "left").withColumn(
        "path", coalesce(get(matches, 0), "own_path")
    )
    if not outlines.filter("doubted_html IS NOT NULL").isEmpty():
        selected = _restore_retained_elements(
            selected, materialize(_find_retained_signatures(selected, min_votes))
        )
    return selected.select(
        "page_id", "url", let(col("path"), _text_at).alias("text"), "path"
    )


def _best_path() -> Column:
    scored_paths = transform(
        "containers",
        lambda c: struct(c["score"].alias("score"), c["path"].alias("path")),
    )
    return array_max(scored_paths)["path"]


def _top_paths_by_host(
    outlines: DataFrame, min_votes: int, min_host_share: float
) -> DataFrame:
    """Return up to 1 / `min_host_share` winning paths per host as `winners`, in descending order of support."""
    voters = outlines.filter(
        col("host").isNotNull() & (array_max("containers.score") > 0)
    )
    page_paths = voters.select(
        "host", "own_path", explode(array_distinct("containers.path")).alias("path")
    )
    votes = count_if(col("path") == col("own_path")).alias("votes")
    counts = page_paths.groupBy("host", "path").agg(votes, count("*").alias("pages"))
    counts = counts.filter(
        (col("votes") >= min_votes) & (2 * col("votes") > col("pages"))
    )
    totals = counts.groupBy("host").agg(F.sum("votes").alias("host_votes"))
    winners = join_skew_aware(counts, totals, ["host"]).filter(
        col("votes") >= min_host_share * col("host_votes")
    )
    sort_key = struct(
        (col("votes") / (col("pages") + 2)).alias("support"), "votes", "path"
    )
    return winners.groupBy("host").agg(
        sort_array(collect_list(sort_key), asc=False)["path"].alias("winners")
    )


def _find_retained_signatures(selected: DataFrame, min_votes: int) -> DataFrame:
    """Return the signatures of ambiguous elements to retain (`spared`) for each `row` that has any.

    Duplicate pages count as a single vote.
    """
    layout_key = ["host", "path"]
    pages = selected.select(
        "row", *layout_key, "doubts", xxhash64("blocks", "doubts").alias("content")
    )
    elements = pages.select("row", *layout_key, "content", inline("doubts"))
    page_counts = pages.groupBy(*layout_key).agg(
        count_distinct("content").alias("pages")
    )
    votes = elements.groupBy(*layout_key, "mark").agg(
        count_distinct("content").alias("votes")
    )
    votes = join_skew_aware(
        votes, page_counts.filter(col("pages") >= max(2, min_votes)), layout_key
    )
    recurs = (col("votes") >= min_votes) & (2 * col("votes") > col("pages"))
    retained = join_skew_aware(elements, votes, [*layout_key, "mark"], "left").filter(
        ~coalesce(recurs, "is_likely")
    )
    return retained.groupBy("row").agg(collect_set("mark").alias("spared"))


def _restore_retained_elements(selected: DataFrame, retained: DataFrame) -> DataFrame:
    """Reparse pages with `retained` elements to add those back to their outlines, passing other pages through."""

    def reparse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "doubted_html"):
            pages = zip(to_utf8(batch["doubted_html"]), batch["spared"].to_pylist())
            outlines = (
                build_outline(page.decode(errors="replace"), set(signatures))
                for page, signatures in pages
            )
            yield [*batch.select(passthrough_cols).columns, *zip(*outlines)]

    passthrough_cols = ["page_id", "url", "path"]
    retained = broadcast_if_small(retained)
    unchanged = selected.join(retained, "row", "left_anti").select(
        *passthrough_cols, "blocks", "containers"
    )
    to_reparse = selected.join(retained, "row").select(
        *passthrough_cols, "doubted_html", "spared"
    )
    return unchanged.union(map_batches(to_reparse, reparse_pages, unchanged.schema))


def _text_at(path: Column) -> Column:
    spans = merge_spans(F.filter("containers", lambda c: c["path"] == path))
    blocks = transform(
        spans,
        lambda span: F.slice("blocks", span["start"] + 1, span["end"] - span["start"]),
    )
    return array_join(flatten(blocks), "\n")
