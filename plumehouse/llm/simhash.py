"""Near-duplicate detection with SimHash.

A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the document's word shingles.
Fingerprints within a maximum Hamming distance share an edge, and the connected components are the duplicate groups.
The search is exact:

1. Fingerprints are deduplicated first, so exact copies add no comparisons.
2. The 64 bits are split into more blocks than the maximum distance, so matching fingerprints are identical in some
   blocks (Manku, Jain and Das Sarma, 2007). Each combination of blocks hash-partitions the fingerprints into cells.
3. Cells are split into tiles of bounded size. Each tile is compared using bit slicing and emits only the edges needed
   to connect its matches.
4. This first pass connects most of any large cluster of near duplicates, and edges within a component are redundant.
   So in a multi-tile cell, only the fingerprints outside the largest component are then compared with all the others.

Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is treated as one shingle. A
null or blank text has fingerprint 0 and is matched like any other. A group's id is null only if all its ids are null.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from plumehouse.llm.batches import Columns, derive_columns, map_batches, to_utf8
from plumehouse.llm.bit_planes import find_spanning_edges
from plumehouse.llm.documents import KEY, keyed_texts, deduplicate_by_group
from plumehouse.operators.components import with_components
from plumehouse.operators.joins import apply_join_hint, join_skew_aware, total_bytes
from plumehouse.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 2048

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_CELLS_PER_TILE = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, signed `fingerprint` and `component_id` (the smallest id in its group)."""
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_skew_aware(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the row with the smallest id unchanged."""
    return deduplicate_by_group(docs, _assign_groups(docs, shingle_words, max_distance))


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `KEY` columns and SimHash `fingerprint` of each row."""

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return [[_compute_fingerprint(text, shingle_words) for text in to_utf8(texts)]]

    return derive_columns(
        keyed_texts(docs), "text", fingerprint_batch, "fingerprint bigint"
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Map each distinct `fingerprint` to its `group`, the smallest fingerprint in its connected component."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    nodes = materialize(df.select(col("fingerprint").alias("node")).distinct())
    cell_expr = explode(_assign_cells(nodes.count(), max_distance, tile_size))
    node_cells = nodes.withColumn("cell", cell_expr)
    tile_counts = (
        node_cells.groupBy("cell")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    hot_cells, [size_bytes] = materialize_with_metrics(
        tile_counts, total_bytes(tile_counts)
    )
    hot_cells = apply_join_hint(hot_cells, size_bytes)

    tiles = (
        node_cells.join(hot_cells, "cell", "left")
        .fillna(1, ["tiles"])
        .groupBy("cell", _assign_tile("tiles"))
    )
    groups = with_components(
        nodes,
        _find_matching_edges(
            tiles.agg(array(collect_list("node")).alias("meeting")), max_distance
        ),
    )
    if size_bytes:
        groups = materialize(groups)
        hot_cell_nodes = groups.withColumn("cell", cell_expr).join(
            hot_cells, "cell", "left_semi"
        )
        extra_edges = _find_matching_edges(
            candidate_tile_pairs(hot_cell_nodes, tile_size), max_distance
        )
        groups = with_components(
            nodes, extra_edges.union(groups.select("node", "component"))
        )
    return groups.selectExpr("node AS fingerprint", "component AS group")


def candidate_tile_pairs(nodes: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return the tile comparisons that could still merge components, each as a `meeting` array of one or two tiles.

    `nodes` has the columns `node`, `component` and `cell`. A cell's largest component goes into `settled` tiles, which
    are never compared with each other. The remaining nodes go into `open` tiles, which are numbered first and are
    compared with every tile in the cell, including themselves.
    """
    largest = F.max(struct("count", "component"))
    component_sizes = nodes.groupBy("cell", "component").count()
    layouts = component_sizes.groupBy("cell").agg(
        largest["component"].alias("largest"),
        ceil(largest["count"] / tile_size).alias("settled"),
        ceil((F.sum("count") - largest["count"]) / tile_size).alias("open"),
    )
    in_largest = col("component") == col("largest")
    tile = (
        when(in_largest, col("open") + _assign_tile("settled"))
        .otherwise(_assign_tile("open"))
        .alias("tile")
    )
    by_tile = join_skew_aware(nodes, layouts.filter("open > 0"), ["cell"]).groupBy(
        "cell", "open", "settled", tile
    )
    tiles = by_tile.agg(collect_list("node").alias("members"))
    replicated = tiles.withColumn(
        "partner", expr("explode(sequence(0L, open + IF(tile < open, settled, 0) - 1))")
    )
    pairs = replicated.groupBy(
        "cell", least("tile", "partner"), greatest("tile", "partner")
    )
    return pairs.agg(collect_list("members").alias("meeting")).select("meeting")


def block_masks(
    max_distance: int, num_fingerprints: int, tile_size: int = TILE_SIZE
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    Requiring more matching blocks produces more masks, but each is more selective. This uses the fewest blocks that
    split `num_fingerprints` uniformly distributed fingerprints into tile-sized buckets. The choice affects only
    performance, not which fingerprints match.
    """
    matching_blocks = 1
    while num_fingerprints > tile_size * 2 ** (
        64 * matching_blocks // (matching_blocks + max_distance)
    ):
        matching_blocks += 1
    num_blocks = matching_blocks + max_distance
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(block_bits, matching_blocks)
    ]


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    grouped = join_skew_aware(
        fingerprints, group_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    return materialize(grouped.select(*KEY, "fingerprint", "group"))


def _assign_cells(num_nodes: int, max_distance: int, tile_size: int) -> Column:
    """Return an array of cell ids for each `node`, one per mask. Sparse buckets are hashed into shared cells."""
    num_cells = max(1, math.ceil(num_nodes * _CELLS_PER_TILE / tile_size))
    cell_ids = (
        pmod(xxhash64(col("node").bitwiseAND(mask)), lit(num_cells))
        + mask_index * num_cells
        for mask_index, mask in enumerate(
            block_masks(max_distance, num_nodes, tile_size)
        )
    )
    return array(*cell_ids)


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("node", "cell"), col(tile_count_col))


def _find_matching_edges(comparisons: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting the matches in each `meeting`, either within a single tile or between two tiles."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for tiles in batch["meeting"]:
                left, *right = (tile.values.to_numpy() for tile in tiles.values)
                edges = find_spanning_edges(
                    left, right[0] if right else None, max_distance
                )
                if edges[0].size:
                    yield edges

    return map_batches(
        comparisons.select("meeting"), compare_tiles, "node bigint, other bigint"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
