"""Per-task routines for suffix-array deduplication: sampling suffixes and comparing them after sorting.

A window is a run of consecutive words of the minimum match length, and a seed is a short word n-gram. A window's
minimiser is its leftmost seed with the lowest hash. Since this depends only on the window's words, equal windows have
their minimiser at the same offset, so the suffixes starting at minimisers are enough to find all duplicate windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from plumehouse.llm.batches import positions_within_runs, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Minimisers:
    """Minimiser sampling over windows of `window_words` words, using seeds of `seed_words` words."""

    window_words: int
    seed_words: int

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the minimiser positions, their seed hashes, and the boundaries of the window ranges they cover."""
        if len(words) < self.window_words:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        seeds = _sliding_reduce(
            hashes,
            self.seed_words,
            lambda left, right: (left ^ left >> 29) * _HASH_MULTIPLIER + right,
        )
        sort_keys = seeds & ~_LOW_32_BITS_MASK | np.arange(len(seeds), dtype=np.uint64)
        argmins = (
            _sliding_reduce(
                sort_keys, self.window_words - self.seed_words + 1, np.minimum
            )
            & _LOW_32_BITS_MASK
        ).view(np.int64)
        bounds = np.concatenate(
            [[0], np.flatnonzero(argmins[1:] != argmins[:-1]) + 1, [len(argmins)]]
        )
        positions = argmins[bounds[:-1]]
        return positions, seeds[positions].view(np.int64), bounds

    def suffixes(
        self, words: list[bytes], target_seeds: set[int]
    ) -> Iterator[tuple[bytes, bytes, list[int]]]:
        """Yield the suffix, left context and positions of each minimiser whose seed is in `target_seeds`.

        Both sides are truncated to the minimiser's windows. Minimisers with the same suffix and left context are
        merged, so a text that repeats one word yields a single suffix. Every word of a suffix has a trailing space,
        which keeps suffixes with the same leading words adjacent when sorted.
        """
        positions, seeds, bounds = self.of(words)
        positions_by_context: dict[tuple[bytes, bytes], list[int]] = {}
        for position, seed, (start, end) in zip(
            positions.tolist(), seeds.tolist(), pairwise(bounds.tolist())
        ):
            if seed in target_seeds:
                suffix = b" ".join(words[position : end - 1 + self.window_words]) + b" "
                positions_by_context.setdefault(
                    (suffix, b" ".join(words[start:position])), []
                ).append(position)
        return (
            (*context, occurrences)
            for context, occurrences in positions_by_context.items()
        )

    def compare(
        self, suffixes: pa.Array, left_contexts: pa.Array, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find duplicate windows in a batch of sorted suffixes by extending matches to the right and left.

        Returns three boolean masks with one row per suffix and one column per left offset in words: windows that also
        occur with a different rank, windows that also occur with a lower rank, and unresolved windows that could
        still do so outside this batch.
        """
        right, right_lengths = _word_matrix(suffixes, self.window_words, from_end=False)
        left, left_lengths = _word_matrix(
            left_contexts, self.window_words - self.seed_words, from_end=True
        )
        word_matches = (right[1:] == right[:-1]) & (right[1:] > 0)
        common_prefix_lengths = np.concatenate(
            [[0], np.logical_and.accumulate(word_matches, axis=1).sum(axis=1)]
        )
        exists, repeated, later = np.zeros((3, len(ranks), left.shape[1] + 1), bool)
        left_class = np.zeros(len(ranks), np.int64)
        for offset in range(left.shape[1] + 1):
            if offset:
                left_class = np.unique(
                    left_class << 32 | left[:, offset - 1], return_inverse=True
                )[1]
            right_class = np.cumsum(common_prefix_lengths < self.window_words - offset)
            rows = np.flatnonzero(
                (left_lengths >= offset) & (right_lengths >= self.window_words - offset)
            )
            window_ids = np.unique(
                right_class[rows] << 32 | left_class[rows], return_inverse=True
            )[1]
            min_ranks = np.full(len(rows), len(ranks))
            np.minimum.at(min_ranks, window_ids, ranks[rows])
            is_later = ranks[rows] > min_ranks[window_ids]
            exists[rows, offset], later[rows, offset] = True, is_later
            repeated[rows, offset] = np.bincount(window_ids, is_later)[window_ids] > 0
        seed_class = np.cumsum(common_prefix_lengths < self.seed_words)
        at_boundary = (seed_class == seed_class[0]) | (seed_class == seed_class[-1])
        return repeated, later, exists & ~later & at_boundary[:, None]

    def window_digests(
        self, suffix: bytes, left_context: bytes, left_offsets: np.ndarray
    ) -> list[bytes]:
        """Return a 128-bit hash for each window starting `left_offsets` words before the suffix."""
        words = left_context.split()
        starts = len(words) - left_offsets
        words += suffix.split()
        return [
            xxhash.xxh3_128_digest(b" ".join(words[pos : pos + self.window_words]))
            for pos in starts.tolist()
        ]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, using repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _word_matrix(
    texts: pa.Array, width: int, from_end: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of dictionary-encoded words, one row per text, and each text's word count."""
    words, lengths = split_words(texts)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    cols = positions_within_runs(lengths)
    matrix = np.zeros((len(lengths), width), np.int32)
    matrix[rows, lengths[rows] - 1 - cols if from_end else cols] = (
        words.dictionary_encode().indices.to_numpy() + 1
    )
    return matrix, lengths
