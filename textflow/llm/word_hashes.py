"""Hashes of words and of runs of words, computed over whole Arrow columns.

A word is a run of bytes other than ASCII white space, so the UTF-8 bytes of a column
can be cut into words without decoding them. Hashes are 64-bit polynomials over the
bytes (or words) of a run, taken as differences of running sums, so each byte is
visited once whatever the number of runs that cover it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text is taken alone.
CHUNK_BYTES = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64), 7)
    if fold_case:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base modulo 2**64, and their inverses."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        for name, base in (("up", _ODD), ("down", inverse)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs have equal hashes."""
    up, down = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive rows: hashes in order, and each row's first word."""

    row: int  # of the first text in its batch
    hashes: np.ndarray
    first: np.ndarray  # one entry more than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, k: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words inside one text, and each text's first run.

        With ``whole``, a text of one to ``k - 1`` words counts as one run.
        """
        counts = self.counts
        n = np.maximum(counts - k + 1, np.minimum(counts, 1) if whole else 0)
        first = np.concatenate([[0], np.cumsum(n)])
        starts = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], n)
        ends = np.minimum(starts + k, np.repeat(self.first[1:], n))
        return run_hashes(self.hashes, starts, ends), first


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and the offset of each text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), at.astype(np.int64)


def words_of(column: pa.Array, fold_case: bool = False, chunk: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a string column, in pieces of about ``chunk`` bytes of whole texts."""
    data, offsets = text_buffers(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1)
        at = offsets[row: stop + 1] - offsets[row]
        piece = data[offsets[row]: offsets[stop]]
        solid = ~((piece == 32) | ((piece >= 9) & (piece <= 13)))
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        # A text's first and last byte also bound words.
        filled = np.flatnonzero(np.diff(at))
        opens[at[filled]] = solid[at[filled]]
        closes[at[filled + 1] - 1] = solid[at[filled + 1] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes = run_hashes(_byte_values(fold_case)[piece], starts, ends)
        yield Words(row, hashes, np.searchsorted(starts, at))
        row = stop
