"""Task-local arrays and a priority queue that spill to disk when they exceed a memory limit.

Spill files are written to a directory in the job's shared scratch space. Each file belongs to a
single task attempt, so a task that is retried on another executor simply starts over.
"""

import uuid
import weakref
from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyarrow import fs

_ABSENT = -1


class SpillStore:
    """Array storage that spills arrays of more than ``capacity`` items to disk."""

    def __init__(self, folder: str, capacity: int):
        self._folder = folder
        self.capacity = capacity
        self.batch = min(capacity, 2**15)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._folder)

    def _new_file(self) -> tuple[fs.FileSystem, str]:
        filesystem, folder = self._location
        return filesystem, f"{folder}/spill-{uuid.uuid4().hex}"

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it exceeds capacity and the folder is local."""
        if length <= self.capacity or not isinstance(
            self._location[0], fs.LocalFileSystem
        ):
            return np.zeros(length, dtype)
        filesystem, path = self._new_file()
        mapped = np.memmap(path, dtype, "w+", shape=int(length))
        weakref.finalize(mapped, filesystem.delete_file, path)
        return mapped.view(np.ndarray)

    def write(self, values: np.ndarray) -> "Run":
        """Write an array to a new spill file."""
        return Run(values, *self._new_file())


class Run:
    """A write-once, file-backed array read by slice. The file is deleted on garbage collection."""

    def __init__(self, values: np.ndarray, filesystem: fs.FileSystem, path: str):
        self._system, self._path = filesystem, path
        self._dtype = values.dtype
        self._length = len(values)
        with filesystem.open_output_stream(path) as stream:
            stream.write(values.view(np.uint8))
        weakref.finalize(self, filesystem.delete_file, path)

    def __getitem__(self, key: slice) -> np.ndarray:
        start, stop, _ = (
            index * self._dtype.itemsize for index in key.indices(self._length)
        )
        with self._system.open_input_file(self._path) as stream:
            return np.frombuffer(stream.read_at(stop - start, start), self._dtype)


class SuffixQueue:
    """A monotone priority queue of suffix tuples: rank, position and longest common prefix (LCP).

    Every rank below ``size`` is pushed exactly once. The block of ranks being popped is held in
    memory. Tuples for later blocks are buffered and spilled as runs sorted by block, and each is
    read back once, when its block is loaded.
    """

    def __init__(self, size: int, dtype: type, spill_store: SpillStore):
        self._size, self._spill = size, spill_store
        self._tuple = np.dtype([(name, dtype) for name in ("rank", "position", "lcp")])
        self._block = min(size, spill_store.capacity)
        self._start = 0
        self._positions = np.full(self._block + 1, _ABSENT, dtype)
        self._lcps = np.zeros(self._block, dtype)
        self._buffer = np.empty(min(size - self._block, self._block) + 1, self._tuple)
        self._buffered = 0
        self._runs: list[tuple[Run, np.ndarray]] = []

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Add tuples whose ranks have not been popped yet."""
        if self._start + self._block < self._size:
            is_deferred = ranks >= self._start + self._block
            deferred = is_deferred.nonzero()[0]
            current = (~is_deferred).nonzero()[0]
            self._defer(ranks[deferred], positions[deferred], lcps[deferred])
            ranks = ranks[current]
            positions = positions[current]
            lcps = lcps[current]
        slots = ranks - self._start
        self._positions[slots], self._lcps[slots] = positions, lcps

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop batches of positions and LCP lengths, each stopping before the first missing rank."""
        for self._start in range(0, self._size, self._block):
            if self._start:
                self._load_block()
            slot, count = 0, 0
            while slot < min(self._block, self._size - self._start):
                lookahead = self._positions[
                    slot : slot + min(4 * count + 4096, self._spill.batch)
                ]
                is_absent = lookahead == _ABSENT
                if is_absent[0]:
                    raise LookupError(f"rank {self._start + slot} was never pushed")
                count = int(is_absent.argmax()) or len(lookahead)
                yield lookahead[:count].astype(np.int64), self._lcps[
                    slot : slot + count
                ].copy()
                slot += count
        self._runs.clear()

    def _defer(self, *columns: np.ndarray) -> None:
        while count := min(len(columns[0]), len(self._buffer) - self._buffered):
            for name, values in zip(self._tuple.names, columns):
                self._buffer[name][self._buffered : self._buffered + count] = values[
                    :count
                ]
            self._buffered += count
            columns = [values[count:] for values in columns]
            if self._buffered == len(self._buffer):
                self._write_run()

    def _write_run(self) -> None:
        tuples = self._buffer[: self._buffered]
        blocks = tuples["rank"] // self._block
        order = blocks.argsort(kind="stable")
        offsets = blocks[order].searchsorted(np.arange(self._size // self._block + 2))
        self._runs.append((self._spill.write(tuples.take(order)), offsets))
        self._buffered = 0

    def _load_block(self) -> None:
        if self._buffered:
            self._write_run()
        self._positions.fill(_ABSENT)
        block = self._start // self._block
        for run, offsets in self._runs:
            tuples = run[offsets[block] : offsets[block + 1]]
            slots = tuples["rank"] - self._start
            self._positions[slots], self._lcps[slots] = (
                tuples["position"],
                tuples["lcp"],
            )
