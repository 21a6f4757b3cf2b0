"""Arrays and priority queues that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these are stored in the executor's local directory and belong to one
task attempt. They are anonymous, so they are deleted when the attempt ends, and a retry on another
machine starts from scratch.
"""

import mmap
import os
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from typing import IO

import numpy as np
import numpy.typing as npt


def spill_file(memory_bytes: int) -> IO[bytes]:
    """Create a temporary file that stays in memory until it exceeds ``memory_bytes``."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    return tempfile.SpooledTemporaryFile(max(memory_bytes, 1), dir=spill_dir or None)


def memory_map(file: IO[bytes], dtype: npt.DTypeLike) -> np.ndarray:
    """Memory-map a non-empty file as an array that remains valid after the file is closed."""
    descriptor = file.fileno()
    file.flush()
    return np.frombuffer(mmap.mmap(descriptor, 0), dtype)


def allocate_zeros(length: int, dtype: npt.DTypeLike, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by disk if it exceeds ``memory_bytes``."""
    size = length * np.dtype(dtype).itemsize
    if size <= memory_bytes:
        return np.zeros(length, dtype)
    with spill_file(memory_bytes) as file:
        file.truncate(size)
        return memory_map(file, dtype)


class SpillingQueue:
    """A priority queue of integer tuples whose first field is a unique priority.

    Priorities are grouped into pages of ``page_size``. Tuples are pushed in bulk and popped a page
    at a time, lowest first; nothing may be pushed to a page that has been popped. When the buffered
    data exceeds ``memory_bytes``, each page's tuples are appended to a spill file as one contiguous
    block. Each tuple is therefore written and read at most once.
    """

    def __init__(
        self, n_fields: int, dtype: npt.DTypeLike, page_size: int, memory_bytes: int
    ):
        self._fields = n_fields
        self._dtype = dtype
        self._page_size = page_size
        self._memory_bytes = memory_bytes
        self._file = spill_file(0)
        self._waiting: dict[int, bytearray] = defaultdict(bytearray)
        self._waiting_bytes = 0
        self._extents: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def push(self, *fields: np.ndarray) -> None:
        """Push tuples as one array per field. Fastest in ascending or descending priority order."""
        if not len(fields[0]):
            return
        tuples = np.stack(fields, axis=1, dtype=self._dtype)
        pages = fields[0] // self._page_size
        bounds = [0, *(np.flatnonzero(np.diff(pages)) + 1).tolist(), len(pages)]
        for page, start, stop in zip(pages[bounds[:-1]].tolist(), bounds, bounds[1:]):
            self._waiting[page] += tuples[start:stop].data
        self._waiting_bytes += tuples.nbytes
        if self._waiting_bytes > self._memory_bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each page's number and field arrays in priority order until the queue is empty."""
        with self._file:
            page = 0
            while self._waiting or self._extents:
                if page in self._waiting or page in self._extents:
                    yield page, self._pop(page)
                page += 1

    def _pop(self, page: int) -> np.ndarray:
        buffer = self._waiting.pop(page, bytearray())
        self._waiting_bytes -= len(buffer)
        for offset, size in self._extents.pop(page, ()):
            self._file.seek(offset)
            buffer += self._file.read(size)
        tuples = np.frombuffer(buffer, self._dtype).reshape(-1, self._fields)
        row_indices = np.full(self._page_size, -1)
        row_indices[tuples[:, 0] - page * self._page_size] = np.arange(len(tuples))
        return tuples.take(row_indices[row_indices >= 0], axis=0).T.astype(
            np.int64, order="C"
        )

    def _spill(self) -> None:
        self._file.seek(0, os.SEEK_END)
        for page, buffer in self._waiting.items():
            self._extents[page].append((self._file.tell(), len(buffer)))
            self._file.write(buffer)
        self._waiting.clear()
        self._waiting_bytes = 0
