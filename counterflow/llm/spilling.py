"""Arrays and a priority queue that spill to the executor's local disk when they exceed a task's memory budget.

Spill files are anonymous temporary files, so they are private to the task and cleaned up when it ends.
"""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from counterflow.llm import arrays

_PAGES_PER_BLOCK = 64
_BLOCKS_PER_RUN = 16
_PEEKS_PER_FRONT = 6


@dataclass(frozen=True)
class MemoryBudget:
    """Memory limits: arrays larger than `array_bytes` spill to disk, and items are processed in batches of `block`."""

    array_bytes: int = 2**24
    block: int = 2**14

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        if length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        ) as file:
            return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)

    def blocks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class SpillableArray:
    """A growable array that spills to disk when it exceeds the memory budget."""

    def __init__(self, dtype: type, budget: MemoryBudget):
        self._budget = budget
        self._room = budget.zeros(0, dtype)
        self.values = self._room

    def append(self, values: np.ndarray) -> None:
        old_size = len(self.values)
        new_size = len(self.values) + len(values)
        if new_size > len(self._room):
            self._room = self._budget.zeros(2 * new_size, self._room.dtype)
            self._room[:old_size] = self.values
        self._room[old_size:new_size] = values
        self.values = self._room[:new_size]


class SpillingQueue:
    """A batched priority queue. Each batch is a (2, n) int64 array: non-negative keys in row 0, payloads in row 1.

    Only the smallest entries are kept in the in-memory front buffer. The rest are stored as spillable sorted runs,
    and the last key of each page in a run determines which pages to read when refilling the buffer.
    """

    def __init__(self, budget: MemoryBudget):
        self._block = budget.block
        self._page = max(1, budget.block // _PAGES_PER_BLOCK)
        self._keys = SpillableArray(np.int64, budget)
        self._payloads = SpillableArray(np.int64, budget)
        self._runs = self._front = np.zeros((2, 0), np.int64)
        self._horizon = -1
        self._unsorted: list[np.ndarray] = []
        self._n_unsorted = 0

    def push(self, entries: np.ndarray) -> None:
        front_mask = entries[0] <= self._horizon
        if front_mask.any():
            self._front = _merge_sorted_runs(
                [self._front, entries.compress(front_mask, axis=1)]
            )
            entries = entries.compress(~front_mask, axis=1)
        self._unsorted.append(entries)
        self._n_unsorted += entries.shape[1]
        if self._n_unsorted >= _BLOCKS_PER_RUN * self._block:
            self._write_run()

    def peek(self, n: int) -> np.ndarray:
        """Return up to `n` of the smallest entries in key order. The result is empty only if the queue is empty."""
        if not self._front.size:
            self._write_run()
            # Every push into the front buffer copies it, so limit its size to a small multiple of `n`.
            self._read_front(
                min(1 + _PEEKS_PER_FRONT * n // self._page, _PAGES_PER_BLOCK)
            )
        return self._front[:, :n]

    def drop(self, n: int) -> None:
        self._front = self._front[:, n:]

    def drain(self) -> Iterator[np.ndarray]:
        while (entries := self.peek(self._block)).size:
            self.drop(self._block)
            yield entries

    def _write_run(self) -> None:
        if self._n_unsorted:
            start = len(self._keys.values)
            keys, payloads = _merge_sorted_runs(self._unsorted)
            self._keys.append(keys)
            self._payloads.append(payloads)
            self._runs = np.hstack([self._runs, [[start], [start + len(keys)]]])
        self._unsorted, self._n_unsorted = [], 0

    def _read_front(self, max_pages: int) -> None:
        if not self._runs.size:
            return
        (starts, ends), keys = self._runs, self._keys.values
        n_pages = np.minimum(-((starts - ends) // self._page), max_pages)
        run_ids = np.repeat(np.arange(len(starts)), n_pages)
        last_keys = keys[
            np.minimum(
                starts[run_ids] + self._page * arrays.concat_ranges(1, n_pages),
                ends[run_ids],
            )
            - 1
        ]
        selected = np.argsort(last_keys, kind="stable")[:max_pages]
        self._horizon = last_keys[selected[-1]]

        # Read one extra page per run, since it may also contain keys at or below the cutoff.
        n_read = np.minimum(
            (np.bincount(run_ids[selected], minlength=len(starts)) + 1) * self._page,
            ends - starts,
        )
        indices = arrays.concat_ranges(starts, n_read)
        front_mask = keys[indices] <= self._horizon
        indices = indices[front_mask]
        self._front = _merge_sorted_runs(
            [np.stack([keys[indices], self._payloads.values[indices]])]
        )
        starts = starts + arrays.count_per_segment(
            front_mask, arrays.lengths_to_bounds(n_read)
        )
        self._runs = np.stack([starts, ends])[:, starts < ends]


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(runs, axis=1)
    return entries.take(np.argsort(entries[0], kind="stable"), axis=1)
