"""A Huffman-shaped wavelet matrix: a compressed id sequence that supports access, rank and select without decoding.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Plane d holds bit d of every id's code, with ids
stably sorted by their earlier bits. Frequent ids have short codes, chosen so that they sort last when their code ends
and are omitted from the next plane. Total size is therefore about the ids' entropy, plus an eighth for rank counts.
"""

import heapq
from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64


@dataclass(frozen=True)
class WaveletMatrix:
    symbols: np.ndarray
    """The distinct ids, sorted by code length and then by value."""
    counts: np.ndarray
    """The number of occurrences of each symbol."""
    depths: np.ndarray
    """The code length of each symbol."""
    planes: np.ndarray
    """All bit planes as 64-bit words; each plane starts on a block boundary."""
    ones_before: np.ndarray
    """The cumulative count of set bits before each block, followed by the total."""

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Encode a non-empty sequence of non-negative ids."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        depths = _code_lengths(counts[symbols])
        order = np.argsort(depths, kind="stable")
        symbols, depths = symbols[order], depths[order]
        code_by_id = np.zeros(len(counts), np.min_scalar_type(2 ** int(depths[-1]) - 1))
        code_by_id[symbols] = _assign_codes(depths)
        codes, planes = code_by_id.take(ids), []
        for level, size in enumerate(_plane_sizes(counts[symbols], depths)[:-1]):
            codes = codes[:size]
            bits = codes & (1 << level) != 0
            plane = np.packbits(bits, bitorder="little")
            planes.append(
                np.pad(plane, (0, _block_count(size) * _BLOCK_BITS // 8 - len(plane)))
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        words = np.frombuffer(b"".join(planes), "<u8")
        popcounts = (
            np.bitwise_count(words)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )
        return cls(
            symbols,
            counts[symbols],
            depths,
            words,
            np.concatenate([[0], np.cumsum(popcounts)]),
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        symbols = self.symbols.astype(np.min_scalar_type(self.symbols.max()))
        ids = symbols[:0]
        for level, plane in reversed(list(enumerate(self._levels()))):
            is_leaf = self.depths == level + 1
            sorted_ids = np.concatenate(
                [ids, np.repeat(symbols[is_leaf], self.counts[is_leaf])]
            )
            bits = plane.unpack()
            ids = np.empty_like(sorted_ids)
            ids[np.flatnonzero(~bits)], ids[np.flatnonzero(bits)] = np.split(
                sorted_ids, [plane.zeros]
            )
        return ids if len(symbols) > 1 else np.repeat(symbols, self.counts)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.full(len(positions), self.symbols[0])
        pending = np.arange(len(positions))
        next_sizes = _plane_sizes(self.counts, self.depths)[1:]
        for level, (plane, next_size) in enumerate(zip(self._levels(), next_sizes)):
            positions = plane.down(plane.bits_at(positions), positions)
            is_leaf = self.depths == level + 1
            is_resolved = positions >= next_size
            leaves = np.searchsorted(
                np.cumsum(self.counts[is_leaf]),
                positions[is_resolved] - next_size,
                side="right",
            )
            ids[pending[is_resolved]] = self.symbols[is_leaf][leaves]
            positions = positions[~is_resolved]
            pending = pending[~is_resolved]
        return ids

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbol` before each position."""
        if symbol not in self.symbols:
            return np.zeros(len(positions), np.int64)
        positions = np.concatenate([[0], positions])
        for plane, bit in self._path(symbol):
            positions = plane.down(bit, positions)
        return positions[1:] - positions[0]

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `symbol` with the given 0-based ranks."""
        path = self._path(symbol)
        start = np.zeros(1, np.int64)
        for plane, bit in path:
            start = plane.down(bit, start)
        positions = start + ranks
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _path(self, symbol: int) -> list[tuple["_Plane", int]]:
        (index,) = np.flatnonzero(self.symbols == symbol)
        code = int(_assign_codes(self.depths)[index])
        return [
            (plane, code >> level & 1)
            for level, plane in enumerate(self._levels()[: self.depths[index]])
        ]

    def _levels(self) -> list["_Plane"]:
        blocks = self.planes.reshape(-1, _BLOCK_WORDS)
        levels = []
        start = 0
        for size in _plane_sizes(self.counts, self.depths)[:-1]:
            end = start + _block_count(size)
            levels.append(
                _Plane(
                    size,
                    blocks[start:end],
                    self.ones_before[start : end + 1] - self.ones_before[start],
                )
            )
            start = end
        return levels


@dataclass(frozen=True)
class _Plane:
    size: int
    blocks: np.ndarray
    ones_before: np.ndarray

    @property
    def zeros(self) -> int:
        return self.size - int(self.ones_before[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.ravel()[positions // 64] >> (positions % 64).astype(np.uint64)
            & 1
        )

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        ones = self.ones_before[block] + np.bitwise_count(
            self.blocks[block] << 64 - prefix_bits
        ).sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        block_ranks = (
            self.ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        positions = _BLOCK_BITS * (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        )
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def down(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit to their positions after the stable sort by this plane."""
        return self.rank(bit, positions) + np.where(bit, self.zeros, 0)


def _block_count(num_bits: int) -> int:
    """Return the number of blocks in a plane, including padding for a rank query at its end."""
    return num_bits // _BLOCK_BITS + 1


def _plane_sizes(counts: np.ndarray, depths: np.ndarray) -> list[int]:
    """Return the number of bits in each plane, followed by a trailing 0."""
    return [int(counts[depths > level].sum()) for level in range(depths[-1] + 1)]


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths from symbol counts."""
    heap = sorted(zip(counts.tolist(), range(len(counts))))
    parents = [0] * (2 * len(counts) - 1)
    for node in range(len(counts), len(parents)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = node
        heapq.heappush(heap, (left_count + right_count, node))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(counts)])


def _assign_codes(depths: np.ndarray) -> np.ndarray:
    """Assign codes of the given ascending lengths, lowest bit first. Leaves take the largest codes of their level."""
    nodes, codes = np.zeros(1, np.int64), []
    for level, num_leaves in enumerate(np.bincount(depths)):
        nodes, leaves = np.split(nodes, [len(nodes) - num_leaves])
        codes.append(leaves)
        nodes = np.concatenate([nodes, nodes | 1 << level])
    return np.concatenate(codes)
