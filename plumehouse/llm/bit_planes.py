"""Bit-sliced Hamming distance search over 64-bit fingerprints within a single task.

Fingerprints are transposed into bit planes: word w of plane b holds bit b of 64 fingerprints. One XOR then compares
a query bit with a block of 64 fingerprints, and the 64 distances accumulate in counters that are also bit-sliced.
"""

from collections.abc import Iterator

import numpy as np

_ALL_ONES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 8192


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray | None, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of the pairs within `radius`.

    Pairs are taken between `left` and `right`, or within `left` if `right` is None.
    """
    fingerprints = left if right is None else np.concatenate([left, right])
    root = np.arange(len(fingerprints))
    for left_idx, right_idx in find_close_pairs(left, right, radius):
        edges = root[
            np.stack([left_idx, right_idx if right is None else right_idx + len(left)])
        ]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            edges = root[edges]
    has_parent = root != np.arange(len(fingerprints))
    return fingerprints[has_parent], fingerprints[root[has_parent]]


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within Hamming distance `radius`. A self-join yields each pair once."""
    targets = left if right is None else right
    planes = _to_bit_planes(targets)
    query_bits = _unpack_bits(left).T.astype(np.uint64) * _ALL_ONES
    batch_size = max(1, _BLOCKS_PER_BATCH // max(1, planes.shape[1]))
    for start in range(0, len(left), batch_size):
        queries, blocks = np.indices(
            (min(batch_size, len(left) - start), planes.shape[1])
        ).reshape(2, -1)
        queries += start
        if right is None:
            queries, blocks = (
                queries[blocks * 64 < queries],
                blocks[blocks * 64 < queries],
            )
        lanes = (queries if right is None else len(targets)) - blocks * 64
        unused_mask = np.where(
            lanes < 64, _ALL_ONES << np.minimum(lanes, 63).astype(np.uint64), 0
        )
        queries, blocks, reject_mask = _count_differences(
            planes, query_bits, queries, blocks, unused_mask, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(~reject_mask))
        yield queries[rows], blocks[rows] * 64 + lanes


def _count_differences(
    planes: np.ndarray,
    query_bits: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    reject_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, block) pairs with at least one lane within `radius`, and the mask of their rejected lanes.

    Counters are initialized to overflow as soon as the distance exceeds `radius`. A carry-save adder adds two planes
    at a time into the least significant bit, and a block is pruned once all its lanes have overflowed.
    """
    counter_width = max(1, radius.bit_length())
    initial_count = 2**counter_width - 1 - radius
    digits = [
        np.full(len(queries), _ALL_ONES * (initial_count >> position & 1))
        for position in range(counter_width)
    ]
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ query_bits[plane][queries]
            for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | digits[0] & partial_sum
        digits[0] ^= partial_sum
        for position in range(1, counter_width):
            digits[position], carry = digits[position] ^ carry, digits[position] & carry
        reject_mask = reject_mask | carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(reject_mask != _ALL_ONES)
            queries, blocks, reject_mask, *digits = (
                array[active] for array in (queries, blocks, reject_mask, *digits)
            )
            if not active.size:
                break
    return queries, blocks, reject_mask


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, (0, -len(values) % 64))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
