"""Task-local numerical routines for a hashed maximum-entropy model over batches of tokens.

The model predicts a word with a hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001).
The first two levels select one of `SYMBOLS` symbols. Where words share a symbol, further levels lead through classes
of similar frequency to the word itself. At each level, every context feature is hashed to one row of weights, with a
column per outcome. An outcome's probability is proportional to its prior times the exponential of its summed weights.

Features are built from the context words. The first two levels also use the same features over those words' symbols,
which remain informative after a rare or unknown word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from plumehouse.llm.batches import positions_within_runs

WIDTH = 32
SYMBOLS = WIDTH * WIDTH

# The token lags that make up each feature: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# The first weight rows hold symbol features. Word features follow; their row count is a power of two.
SYMBOL_ROWS = 2**16

# Gradients are summed in fixed point with this unit, so that their total does not depend on how rows are partitioned.
GRADIENT_UNIT = 2.0**-8

_CONTEXT_LENGTH = max(map(max, FEATURES))
# Large enough for a feature to reuse its hot rows while they are still in the CPU cache.
_TOKENS_PER_BATCH = 2**15
_ROWS_IN_CACHE = 2**10
_CACHE_LINE_BYTES = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WIDTH_BITS = WIDTH.bit_length() - 1
_LARGEST_SUM = 2**31 - 1


@dataclass(frozen=True)
class SoftmaxTree:
    """A hierarchical softmax tree with one leaf per code. Outcome o of node n is cell `n * WIDTH + o`.

    Node 0 is the root and the next `WIDTH` nodes are its children, so symbol s is cell `WIDTH + s`.
    """

    symbol_of: np.ndarray
    """The symbol of each code."""
    cell_of: np.ndarray
    """The leaf cell of each code."""
    above: np.ndarray
    """The parent cell of each node below the symbol level."""
    priors: np.ndarray
    """For each node, the prior probability of each outcome."""
    ladders: np.ndarray
    """For each node, the cumulative distribution (CDF) of its priors."""


@dataclass(frozen=True)
class TokenBatch:
    """A batch of consecutive documents: their concatenated token `codes` and each document's length."""

    codes: np.ndarray
    lengths: np.ndarray

    def steps(
        self, tree: SoftmaxTree
    ) -> Iterator[tuple[slice | np.ndarray, list[np.ndarray], np.ndarray]]:
        """Yield token indices, context hashes and target cells for each step of the tokens' tree paths, in chunks."""
        positions = positions_within_runs(self.lengths)
        symbols = tree.symbol_of.take(self.codes)
        padded = [
            np.pad(values, (_CONTEXT_LENGTH, 0)) for values in (self.codes, symbols)
        ]
        for start in range(0, len(positions), _TOKENS_PER_BATCH):
            part = slice(start, min(start + _TOKENS_PER_BATCH, len(positions)))
            word_contexts, symbol_contexts = (
                _hash_contexts(values, positions, part) for values in padded
            )
            target_symbols = symbols[part].astype(np.int64)
            for cells in (target_symbols >> _WIDTH_BITS, target_symbols + WIDTH):
                yield part, word_contexts + symbol_contexts, cells
            idx, cells = np.arange(start, part.stop), tree.cell_of.take(
                self.codes[part]
            )
            while (active := np.flatnonzero(cells >= WIDTH + SYMBOLS)).size:
                idx, cells, *word_contexts = (
                    arr.take(active, mode="clip")
                    for arr in (idx, cells, *word_contexts)
                )
                yield idx, word_contexts, cells.astype(np.int64)
                cells = tree.above.take(cells >> _WIDTH_BITS)


def build_tree(symbol_of: np.ndarray, masses: np.ndarray) -> SoftmaxTree:
    """Build the softmax tree from each code's symbol and mass. Codes sharing a symbol form a Huffman tree below it."""
    table = np.maximum(np.bincount(symbol_of, masses, SYMBOLS), 1e-12).reshape(
        WIDTH, WIDTH
    )
    priors = [_normalise_rows(np.vstack([table.sum(axis=1), table]))]
    n_nodes = 1 + WIDTH
    n_codes = len(masses)
    # The cells of all codes, then of all nodes, then a dummy slot for the padding in a symbol's lowest-mass node.
    cells = np.zeros(
        n_codes + n_nodes + n_codes // (WIDTH - 1) + SYMBOLS + 1, np.uint32
    )
    codes_by_symbol = np.split(
        np.argsort(symbol_of, kind="stable"), np.cumsum(np.bincount(symbol_of))[:-1]
    )
    for symbol, members in enumerate(codes_by_symbol):
        n_padding = (1 - len(members)) % (WIDTH - 1) if len(members) else 0
        members, mass = np.append(np.full(n_padding, -1), members), np.append(
            np.zeros(n_padding), masses[members]
        )
        while len(members) > 1:
            order = np.argsort(mass, kind="stable")
            members, mass = members[order], mass[order]
            n_merged = (
                np.searchsorted(mass, mass[:WIDTH].sum(), "right") // WIDTH * WIDTH
            )
            child_masses = mass[:n_merged].reshape(-1, WIDTH)
            cells[members[:n_merged]] = n_nodes * WIDTH + np.arange(n_merged)
            members = np.append(
                members[n_merged:], n_codes + n_nodes + np.arange(len(child_masses))
            )
            mass = np.append(mass[n_merged:], child_masses.sum(axis=1))
            priors.append(_normalise_rows(child_masses))
            n_nodes += len(child_masses)
        cells[members] = WIDTH + symbol
    priors = np.vstack(priors)
    return SoftmaxTree(
        symbol_of,
        cells[:n_codes],
        cells[n_codes : n_codes + n_nodes],
        priors,
        np.cumsum(priors, axis=1),
    )


def log10_probabilities(
    tokens: TokenBatch, factors: np.ndarray, tree: SoftmaxTree
) -> np.ndarray:
    """Return the exactly normalised log10 probability of each token. `factors` are the exponentiated weights."""
    log_probs = np.zeros(len(tokens.codes))
    tables = _split_by_feature(factors)
    buffers = _aligned_zeros((2, _ROWS_IN_CACHE, WIDTH), tree.priors.dtype)
    offsets = np.arange(_ROWS_IN_CACHE) * WIDTH
    for idx, contexts, cells in tokens.steps(tree):
        nodes, outcomes = cells >> _WIDTH_BITS, cells & (WIDTH - 1)
        rows = [
            _wrap_indices(context + nodes, len(table))
            for context, table in zip(contexts, tables)
        ]
        target_odds, totals = np.empty((2, len(cells)))
        for start in range(0, len(cells), _ROWS_IN_CACHE):
            part = slice(start, start + _ROWS_IN_CACHE)
            odds, gathered = buffers[:, : len(cells) - start]
            tree.priors.take(nodes[part], 0, odds, "clip")
            for table, feature_rows in zip(tables, rows):
                odds *= table.take(feature_rows[part], 0, gathered, "clip")
            target_odds[part], totals[part] = odds.take(
                offsets[: len(odds)] + outcomes[part]
            ), np.einsum("ij->i", odds)
        log_probs[idx] += np.log10(target_odds / totals)
    return log_probs


def gradient_sums(
    batches: Iterable[tuple[TokenBatch, np.ndarray]],
    weights: np.ndarray,
    tree: SoftmaxTree,
) -> Iterator[np.ndarray]:
    """Yield each weight's curvature and gradient as two columns, summed over batches of (tokens, document seeds).

    The sums are 32-bit. They are flushed before any can overflow, and the same array is then zeroed and reused.
    """
    sums = _aligned_zeros((weights.size, 2), np.dtype("<i4"))
    headroom = _LARGEST_SUM
    tables = [
        table.ravel()
        for table in _split_by_feature(sums.view("<i8").reshape(weights.shape))
    ]
    weight_tables = _split_by_feature(weights) if weights.any() else []
    for tokens, seeds in batches:
        for contexts, pairs in _sample_softmax_terms(tokens, seeds, tree):
            indices = [
                _wrap_indices((row << _WIDTH_BITS) + pairs, len(table))
                for row, table in zip(contexts, tables)
            ]
            margin = np.zeros(pairs.shape[1], weights.dtype)
            for table, feature_indices in zip(weight_tables, indices):
                margin += np.subtract(*table.take(feature_indices, mode="clip"))
            error = (1 - np.tanh(margin / 2)) / 2
            grad, curvature = (
                np.rint(term / GRADIENT_UNIT).astype(np.int64)
                for term in (error, error * (1 - error))
            )
            max_increase = len(indices) * int(grad.sum())
            if max_increase > headroom:
                headroom = _LARGEST_SUM - max(int(sums.max()), -int(sums.min()))
                if headroom < _LARGEST_SUM // 2:
                    yield sums
                    sums[:], headroom = 0, _LARGEST_SUM
            headroom -= max_increase
            updates = np.concatenate(
                [curvature + (grad << 32), curvature - (grad << 32)]
            )
            for table, feature_indices in zip(tables, indices):
                np.add.at(table, feature_indices.ravel(), updates)
    yield sums


def _sample_softmax_terms(
    tokens: TokenBatch, seeds: np.ndarray, tree: SoftmaxTree
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield the sampled softmax likelihood terms: their contexts, and the target and negative cells as two rows.

    Each target is paired with one negative sampled from the prior, using a hash of the document seed and token
    position. This has the same optimum as the full softmax but touches only two weights per row. The negative's
    gradient is the opposite of the target's, so a sample equal to its target contributes nothing.
    """
    states = np.repeat(seeds.view(np.uint64), tokens.lengths) + positions_within_runs(
        tokens.lengths
    ).view(np.uint64)
    for idx, contexts, cells in tokens.steps(tree):
        states[idx] = random_bits = _mix_bits(_mix_bits(states[idx]))
        uniform, negatives = (random_bits >> 40).astype(np.int32).astype(
            np.float32
        ) / 2**24, cells & -WIDTH
        for bit in reversed(range(_WIDTH_BITS)):
            negatives += (
                tree.ladders.ravel()[2**bit - 1 :].take(negatives, mode="clip")
                <= uniform
            ).view(np.int8) * 2**bit
        valid_idx = np.flatnonzero(negatives != cells)
        cells, negatives, *contexts = (
            arr.take(valid_idx, mode="clip") for arr in (cells, negatives, *contexts)
        )
        yield contexts, np.stack([cells, negatives])


def _hash_contexts(
    padded: np.ndarray, positions: np.ndarray, part: slice
) -> list[np.ndarray]:
    """Return the context hash of each feature for each token in `part`."""
    values = padded[part.start : part.stop + _CONTEXT_LENGTH].astype(np.uint64) + 1
    contexts = []
    near_doc_start = np.flatnonzero(positions[part] < _CONTEXT_LENGTH)
    values_by_lag = {
        lag: values[_CONTEXT_LENGTH - lag : -lag].copy()
        for lag in range(1, _CONTEXT_LENGTH + 1)
    }
    for lag, lagged in values_by_lag.items():
        lagged[near_doc_start[positions[part][near_doc_start] < lag]] = 0
    for feature_id, feature in enumerate(FEATURES):
        context = np.uint64((feature_id + 1) << 32)
        for lag in feature:
            context = _mix_bits(context + values_by_lag[lag])
        contexts.append((context >> 33).view(np.int64))
    return contexts


def _split_by_feature(table: np.ndarray) -> list[np.ndarray]:
    """Return a view of `table` per word feature, then per symbol feature. Rows are indexed by context plus node."""
    return [table[SYMBOL_ROWS:]] * len(FEATURES) + [table[:SYMBOL_ROWS]] * len(FEATURES)


def _wrap_indices(indices: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_and(indices, size - 1, out=indices)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that no row spans more cache lines than necessary."""
    raw = np.zeros(np.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, raw, -raw.ctypes.data % _CACHE_LINE_BYTES)


def _normalise_rows(masses: np.ndarray) -> np.ndarray:
    return (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 29
    return values
