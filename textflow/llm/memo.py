"""What Python workers keep in memory from one batch or task to the next, and when they let go of it."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Collection, Iterable, Iterator
from sys import getsizeof

import pyarrow as pa

#: What a key takes in the table besides itself and its value, in bytes.
ENTRY = 110


class Memo(dict):
    """Values by key. ``learn`` adds the keys that are new; then they can be looked up.

    Corpora repeat their words, so encoders look most of them up here. The table holds about
    ``limit`` bytes, and what one call adds. When it is full, it goes back to the keys that
    came first, which are the frequent ones for the most part. Keys of over ``longest``
    characters, as texts without spaces make them, seldom come again: they stay for one
    call only.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 64_000_000, longest: int = 48):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.size, self.passing = 0, []

    def learn(self, keys: set) -> None:
        for key in self.passing:
            del self[key]
        if self.size > self.limit:
            for key in list(self)[len(self) * 2 // 3:]:
                del self[key]
            self.size = self._bytes(self)
        new = [key for key in keys if key not in self]
        self.passing = [key for key in new if len(key) > self.longest]
        self.update(zip(new, self.compute(new)))
        self.size += self._bytes(new) - self._bytes(self.passing)

    def _bytes(self, keys: Collection) -> int:
        return ENTRY * len(keys) + sum(map(getsizeof, keys)) + sum(map(getsizeof, map(self.__getitem__, keys)))


_kept: dict = {}


def kept(key: object, make: Callable[[], object]) -> object:
    """The object that ``make`` returns, made once in a Python worker for all tasks of a stage.

    Only the last one is kept, until a task of another kind begins (see ``lean``).
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
        _trim()  # building takes more than what is built
    return _kept[key]


def lean(run: Callable[[Iterator], Iterator], keeps: bool = False) -> Callable[[Iterator], Iterator]:
    """``run`` for the batches of a task, in a worker that holds nothing from other stages.

    Workers live on from stage to stage, and so would encoders that only one stage needs and
    buffers that Arrow keeps for later. ``keeps`` is for tasks that use ``kept`` themselves.
    """

    def task(batches: Iterator) -> Iterator:
        if not keeps:
            _kept.clear()
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        _trim()

    return task


def _trim() -> None:
    """Give freed memory back to the system, where the C library has a call for it."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
