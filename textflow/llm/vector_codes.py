"""Compressing vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are learned by moving every entry to the middle of the parts nearest to it,
several times over. So that this doesn't compare each part with each entry, the parts are
kept in trees of balls. A tree is built from the middle out: anchors are placed one by one at
the part that is farthest from all earlier ones and take over what is nearer to them; then
they are merged upwards into larger balls, and cut downwards into smaller ones. Every ball
knows the sum and number of its parts. An entry that can't be the nearest for any place in a
ball leaves the list that the ball hands down to the balls inside. Once one entry is left,
the ball is its as a whole, and its sum counts without a look at its parts.

Vectors are whole numbers here, so sums are exact and don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.session import stored

#: Vectors whose trees are built together, and parts that a ball may hold uncut.
BLOCK, LEAF = 4096, 128
#: Components become whole multiples of 1 / SCALE. Beyond LARGEST of them, squared distances
#: could leave the range of exact numbers.
SCALE, LARGEST = 4096, 1 << 22
#: More than squared distances to the middle of a ball can be off.
ROUNDING = 8


class Balls(NamedTuple):
    """A tree: each ball's parts are those from ``start`` to ``stop`` in the tree's order."""

    start: np.ndarray
    stop: np.ndarray
    inner: np.ndarray  # the first of the two balls inside; the second is the next one; -1: none
    radius: np.ndarray
    total: np.ndarray  # sum of the parts


def _lengths(points: np.ndarray) -> np.ndarray:
    return np.sqrt((points * points).sum(axis=-1))


def _anchors(points: np.ndarray, n: int) -> np.ndarray:
    """The anchor, of at most ``n``, that each point belongs to."""
    owner = np.zeros(len(points), np.int64)
    away = _lengths(points - points[0])
    places = [points[0]]
    while len(places) < n:
        far = int(away.argmax())
        if not away[far]:
            break  # what is left are repeats
        new = points[far]
        # A point nearer to its anchor than half the way to the new one can't change hands.
        gaps = _lengths(np.array(places) - new)
        unsure = np.flatnonzero(2 * away > gaps[owner])
        to_new = _lengths(points[unsure] - new)
        closer = to_new < away[unsure]
        moved = unsure[closer]
        owner[moved], away[moved] = len(places), to_new[closer]
        places.append(new)
    return owner


def build_tree(points: np.ndarray) -> tuple[np.ndarray, Balls]:
    """The order of the points in the tree, and its balls, the whole first."""
    order, ends, start, stop, inner = [], [0], [], [], []

    def ball() -> int:
        for column in (start, stop, inner):
            column.append(-1)
        return len(start) - 1

    def fill(place: int, members: np.ndarray) -> None:
        start[place] = ends[-1]
        if len(members) > LEAF:
            groups = _anchors(points[members], min(-(-len(members) // LEAF), int(len(members) ** 0.5)))
            if groups.any():
                merge(place, [members[groups == i] for i in np.unique(groups)])
                return
        order.append(members)
        ends.append(ends[-1] + len(members))
        stop[place] = ends[-1]

    def merge(place: int, groups: list[np.ndarray]) -> None:
        """Join the two balls with the smallest common ball until one is left; then place them."""
        middles = np.array([points[group].mean(axis=0) for group in groups])
        radii = np.array([_lengths(points[group] - middle).max() for group, middle in zip(groups, middles)])
        sizes = np.array([len(group) for group in groups], float)
        parts: list = list(groups)
        apart = _lengths(middles[:, None] - middles[None]) + radii[:, None] + radii[None]
        np.fill_diagonal(apart, np.inf)
        for _ in range(len(groups) - 1):
            a, b = divmod(int(apart.argmin()), len(groups))
            both = sizes[a] + sizes[b]
            middle = (middles[a] * sizes[a] + middles[b] * sizes[b]) / both
            radii[a] = max(_lengths(middles[a] - middle) + radii[a], _lengths(middles[b] - middle) + radii[b])
            middles[a], sizes[a], parts[a] = middle, both, (parts[a], parts[b])
            apart[b] = apart[:, b] = np.inf
            open_balls = np.isfinite(apart[a])
            apart[a, open_balls] = _lengths(middles[open_balls] - middle) + radii[open_balls] + radii[a]
            apart[open_balls, a] = apart[a, open_balls]
            top = a
        waiting = [(place, parts[top], False)]
        while waiting:
            at, part, placed = waiting.pop()
            if placed:
                stop[at] = ends[-1]
            elif isinstance(part, tuple):
                start[at] = ends[-1]
                inner[at] = ball()
                ball()
                waiting += [(at, part, True), (inner[at] + 1, part[1], False), (inner[at], part[0], False)]
            else:
                fill(at, part)

    fill(ball(), np.arange(len(points)))
    places = np.concatenate(order)
    columns = [np.array(column, np.int64) for column in (start, stop, inner)]
    ordered = points[places]
    sums = np.concatenate([np.zeros((1, points.shape[1])), ordered.cumsum(axis=0)])
    total = sums[columns[1]] - sums[columns[0]]
    middles = total / (columns[1] - columns[0])[:, None]
    radius = np.array([_lengths(ordered[a:b] - middle).max() for a, b, middle in zip(*columns[:2], middles)])
    return places, Balls(*columns, radius, total)


def _owners(points: np.ndarray, balls: Balls, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Balls that belong to one entry as a whole, and the nearest entry of each point.

    The first is an array of (ball, entry). Ties go to the entry that comes first.
    """
    k = len(entries)
    length = (entries * entries).sum(axis=1)
    gaps = _lengths(entries[:, None] - entries[None])
    twin = np.array([(gaps[i, :i] == 0).any() for i in range(k)])  # an equal entry comes first
    frontier, open_entries = np.zeros(1, np.int64), ~twin[None]
    owned, leaves, lists = [], [], []
    while len(frontier):
        size = balls.stop[frontier] - balls.start[frontier]
        middle = balls.total[frontier] / size[:, None]
        # Squared distance from the ball's middle to each entry, less what all have in common.
        value = np.where(open_entries, length - 2 * middle @ entries.T, np.inf)
        nearest = value.argmin(axis=1)
        lead = value - value[np.arange(len(frontier)), nearest][:, None]
        reach = 2 * balls.radius[frontier][:, None] * gaps[nearest]
        open_entries = open_entries & (lead <= reach * (1 + 1e-9) + ROUNDING)
        alone = open_entries.sum(axis=1) == 1
        owned.append(np.stack([frontier[alone], nearest[alone]], axis=1))
        inner = balls.inner[frontier]
        last = ~alone & (inner < 0)
        leaves.append(frontier[last])
        lists.append(open_entries[last])
        further = ~alone & (inner >= 0)
        frontier = np.concatenate([inner[further], inner[further] + 1])
        open_entries = np.concatenate([open_entries[further]] * 2)
    whole, cut, lists = np.concatenate(owned), np.concatenate(leaves), np.concatenate(lists)
    found = np.full(len(points), -1, np.int64)
    if len(cut):
        size = balls.stop[cut] - balls.start[cut]
        at = np.repeat(balls.start[cut] - (size.cumsum() - size), size) + np.arange(size.sum())
        value = length - 2 * points[at] @ entries.T
        found[at] = np.where(np.repeat(lists, size, axis=0), value, np.inf).argmin(axis=1)
    return whole, found


def _whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; those shorter than ``width`` end in zeros."""
    size = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"vector components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    rows = np.zeros((len(size), width))
    rows[np.arange(width)[None] < size[:, None]] = flat
    return rows


def _read(block: pa.Buffer, n: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, Balls]]:
    """Order, points and balls of each part, from what ``_write`` gave."""
    at = 0

    def take(kind: type, *shape: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(block, kind, int(np.prod(shape)), at)
        at += values.nbytes
        return values.reshape(shape)

    while at < len(block):
        balls = int(take(np.int32, 1)[0])
        order, points = take(np.int32, n), take(np.int32, n, width).astype(np.float64)
        places = take(np.int32, 3, balls).astype(np.int64)
        yield order, points, Balls(*places, take(np.float64, balls), take(np.float64, balls, width))


def _write(parts: list[tuple[np.ndarray, np.ndarray, Balls]]) -> bytes:
    out = []
    for order, points, balls in parts:
        out += [np.array([len(balls.start)], np.int32), order.astype(np.int32), points.astype(np.int32),
                np.array(balls[:3], np.int32), balls.radius, balls.total]
    return b"".join(column.tobytes() for column in out)


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


class CodedVectors(NamedTuple):
    """Rows ``vec_id``, ``label``, ``code`` (hex) and ``error``, and the codebooks: part, entry, component."""

    rows: DataFrame
    codebooks: np.ndarray


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> CodedVectors:
    """Codes of all vectors under codebooks learned from all of them.

    Takes ``vec_id``, ``embedding`` and ``label``. Vectors that are null or hold a component that
    is null or not finite are left out. A vector shorter than others counts as ending in
    zeros, and so do all if ``parts`` doesn't divide their length. The codebooks begin with the
    vectors of the smallest ids; if there are fewer than ``entries``, so are the codebooks'
    entries. An entry that is nearest to no part stays where it is.
    """
    rows = vectors.select("vec_id", "embedding", "label").where(is_usable(F.col("embedding")))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // parts)
    label_type = rows.schema["label"].dataType.simpleString()
    id_type = rows.schema["vec_id"].dataType.simpleString()
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    start = _whole_numbers(first["embedding"].combine_chunks(), parts * width)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                numbers = _whole_numbers(batch.column("embedding"), parts * width)
                trees = []
                for part in range(parts):
                    own = numbers[:, part * width: (part + 1) * width]
                    order, balls = build_tree(own)
                    trees.append((order, own[order], balls))
                ends = pa.array([0, batch.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, batch.column("vec_id")), pa.ListArray.from_arrays(ends, batch.column("label")),
                     pa.array([_write(trees)], pa.binary())], ["ids", "labels", "trees"])

    blocks = stored(rows.mapInArrow(grow, f"ids array<{id_type}>, labels array<{label_type}>, trees binary"), "vector-trees")

    def sums(books: np.ndarray):
        """Number and sum of the parts nearest to each entry, from all blocks of a task."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((parts, books.shape[1], width + 1), np.int64)
            for batch in batches:
                for n, block in zip(batch.column("n").to_pylist(), batch.column("trees")):
                    for own, book, (_, points, balls) in zip(found, books, _read(block.as_buffer(), n, width)):
                        whole, nearest = _owners(points, balls, book)
                        ball, entry = whole.T
                        size = balls.stop[ball] - balls.start[ball]
                        np.add.at(own, entry, np.column_stack([size, balls.total[ball]]).astype(np.int64))
                        at = np.flatnonzero(nearest >= 0)
                        np.add.at(own, nearest[at], np.column_stack([np.ones(len(at)), points[at]]).astype(np.int64))
            cells = np.arange(found.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(found.reshape(-1))], ["cell", "total"])

        return run

    trees = blocks.select(F.size("ids").alias("n"), "trees")
    for _ in range(rounds if books.shape[1] else 0):
        totals = np.zeros((parts, books.shape[1], width + 1), np.int64)
        # One row for each component of the codebooks.
        for cell, total in trees.mapInArrow(sums(books), "cell int, total long").groupBy("cell").agg(F.sum("total")).collect():
            totals.reshape(-1)[cell] = total
        count = totals[..., :1]
        books = np.where(count > 0, totals[..., 1:] // np.maximum(count, 1), books).astype(np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, block in zip(*(batch.column(name) for name in ("ids", "labels", "trees"))):
                n = len(ids.values)
                codes, error = np.zeros((n, parts), np.uint8 if entries <= 256 else np.uint16), np.zeros(n)
                for part, (order, points, balls) in enumerate(_read(block.as_buffer(), n, width)):
                    whole, nearest = _owners(points, balls, books[part])
                    for ball, entry in whole.tolist():
                        nearest[balls.start[ball]: balls.stop[ball]] = entry
                    codes[order, part] = nearest
                    error[order] += ((points - books[part][nearest]) ** 2).sum(axis=1)
                digits = codes.astype(codes.dtype.newbyteorder(">")).tobytes().hex()
                step = len(digits) // n
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([digits[i: i + step] for i in range(0, len(digits), step)]),
                     pa.array(error.astype(np.int64))], ["vec_id", "label", "code", "error"])

    coded = blocks.mapInArrow(assign, f"vec_id {id_type}, label {label_type}, code string, error long")
    return CodedVectors(stored(coded, "vector-codes"), books.astype(np.int64))


def codebooks_sha256(codebooks: np.ndarray) -> str:
    """A digest of all components by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def with_label_errors(rows: DataFrame) -> DataFrame:
    """Rows of ``compress`` with ``label_error``: the error summed over equal labels, null being one of them."""
    totals = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("same"))).drop("same")
