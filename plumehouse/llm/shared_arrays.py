"""Share large read-only arrays across concurrent tasks, with one copy per executor.

Normally, every Python worker unpickles a broadcast into its own memory. Here the first worker writes the arrays to a
temporary file instead, and concurrent workers memory-map that file. Spark also stores the broadcast on disk on every
node, so the arrays are compressed before broadcasting.
"""

import fcntl
import mmap
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext

_VALUES_PER_CHUNK = 2**17
_CHUNKS_PER_WRITE = 16

Chunk = tuple[tuple[int, int], bytes]


class SharedArrays:
    """A snapshot of named arrays, taken at construction. Tasks read them through `mapped`."""

    def __init__(self, context: SparkContext, **arrays: np.ndarray) -> None:
        self._file_name = f"plumehouse-{uuid.uuid4().hex}"
        self._places = {}
        self._size = 0
        for name, array in arrays.items():
            self._places[name] = {
                "shape": array.shape,
                "dtype": array.dtype,
                "offset": self._size,
            }
            self._size += (array.nbytes // mmap.PAGESIZE + 1) * mmap.PAGESIZE
        chunks_by_name = {
            name: list(_serialize_chunks(array))
            for name, array in arrays.items()
            if array.any()
        }
        self._sent = context.broadcast(chunks_by_name)
        # Each worker caches its mmap in its own copy of this dict, so only one that writes the file loads the arrays.
        self._held = context.broadcast({})

    @contextmanager
    def mapped(self) -> Iterator[dict[str, np.ndarray]]:
        """Yield the arrays by name. The backing file is unlinked on exit and freed once the last worker unmaps it."""
        cache = self._held.value
        path = Path(tempfile.gettempdir(), self._file_name)
        try:
            if "mapping" not in cache:
                cache["mapping"] = self._map(path)
            yield {
                name: np.ndarray(buffer=cache["mapping"], **layout)
                for name, layout in self._places.items()
            }
        finally:
            path.unlink(missing_ok=True)

    def destroy(self) -> None:
        self._sent.destroy()
        self._held.destroy()

    def _map(self, path: Path) -> mmap.mmap:
        """Memory-map the backing file, writing it first if needed.

        Only a complete file has the full size, so a partial file left by a failed worker is rewritten.
        """
        path.touch(mode=0o600)
        with path.open("a+b") as file:
            fcntl.lockf(file, fcntl.LOCK_EX)
            if is_incomplete := file.seek(0, 2) < self._size:
                for name, chunks in self._sent.value.items():
                    file.truncate(self._places[name]["offset"])
                    for start in range(0, len(chunks), _CHUNKS_PER_WRITE):
                        file.write(
                            _deserialize_chunks(
                                chunks[start : start + _CHUNKS_PER_WRITE]
                            )
                        )
                file.truncate(self._size)
            mapping = mmap.mmap(file.fileno(), self._size, access=mmap.ACCESS_READ)
        if is_incomplete:
            self._sent.value.clear()
        return mapping


def _serialize_chunks(array: np.ndarray) -> Iterator[Chunk]:
    """Yield compressed chunks, split into byte planes because the high-order bytes are similar and compress well."""
    value_bytes = np.ascontiguousarray(array).reshape(-1, 1).view(np.uint8)
    for start in range(0, len(value_bytes), _VALUES_PER_CHUNK):
        planes = value_bytes[start : start + _VALUES_PER_CHUNK].T
        yield planes.shape, pa.compress(planes.ravel(), "zstd", asbytes=True)


def _deserialize_chunks(chunks: list[Chunk]) -> np.ndarray:
    shapes = [shape for shape, _ in chunks]
    value_bytes = np.empty((sum(count for _, count in shapes), shapes[0][0]), np.uint8)
    for start, ((width, count), compressed) in zip(
        range(0, len(value_bytes), _VALUES_PER_CHUNK), chunks, strict=True
    ):
        planes = np.frombuffer(
            pa.decompress(compressed, width * count, "zstd", asbytes=True), np.uint8
        )
        np.stack(
            planes.reshape(width, count), axis=1, out=value_bytes[start : start + count]
        )
    return value_bytes
