"""Grouping vectors that point in nearly the same direction.

Two vectors are linked if their cosine is at least ``similarity``. To find links without
comparing all pairs, the sphere is covered with caps around random directions, and only
vectors that share a cap are compared.

A direction is put together from one entry of each of several short random codebooks. So
there are far more directions than entries, and those near a vector are listed without
looking at the others: entries are added part by part, and a beginning that can't come near
enough is left. There are as many directions as keep the caps about equally full at any
number of vectors; how wide the caps must be to miss no more than ``MISSED`` of the pairs that
are just similar enough is measured on random pairs.

Vectors travel to the caps in short: one byte for each component, and how far off that can
be. That decides nearly all pairs; the others are checked on the full vectors. A pair counts
in the first cap that both share. A task tells how many links each of its vectors has and
which are connected, but never lists the pairs, so a large group makes few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import key_runs
from textflow.llm.memo import lean
from textflow.llm.vector_codes import is_usable
from textflow.operators.components import smallest_reachable
from textflow.session import stored

#: Sets of directions, one after another in use, so that few copies of a vector exist at a time.
SETS = 8
#: Vectors that share a cap by chance, about, and caps that each vector is in, about.
CAP, CAPS_EACH = 512, 16
#: Share of the pairs just similar enough that may be missed.
MISSED = 0.005
#: Members of a cap that are compared in one task; larger ones are cut into blocks.
BLOCK = 2048
#: Entries of a codebook at most; beyond, directions have more parts.
ENTRIES = 1024

_SHORT = "row long, vec_id {id}, same binary, short binary, scale double, off double, caps array<int>"


class Directions:
    """Sets of random directions, and the caps around them."""

    def __init__(self, width: int, vectors: int, similarity: float):
        wanted = min(max(vectors, 1) * CAPS_EACH / CAP / SETS, (2**31 - 1) / SETS)
        parts = 2
        while wanted ** (1 / parts) > ENTRIES:
            parts += 1
        parts = min(parts, width)
        self.entries = max(1, int(wanted ** (1 / parts)))
        self.per_set = self.entries**parts
        random = np.random.default_rng(7)
        self.turn = np.linalg.qr(random.normal(size=(width, width)))[0].astype(np.float32)
        self.sets = []
        for _ in range(SETS):
            places = np.array_split(random.permutation(width), parts)
            books = [random.normal(size=(len(own), self.entries)) for own in places]
            self.sets.append([(own, (book / np.linalg.norm(book, axis=0)).astype(np.float32)) for own, book in zip(places, books)])
        # The only cap of a set holds all vectors.
        self.edge = self._edge(width, similarity, random) if self.entries > 1 else -float(width)

    def _edge(self, width: int, similarity: float, random: np.random.Generator) -> float:
        """The edge that misses MISSED of random pairs: where their best common cap just reaches both."""
        one, other = random.normal(size=(2, 4000, width))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (one * other).sum(axis=1, keepdims=True) * one
        other *= np.sqrt(1 - similarity**2) / np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-30)
        pairs = np.concatenate([one, similarity * one + other]).astype(np.float32)
        low = high = float(np.sqrt(len(self.sets[0])))
        while low > -high and len(self.caps_near(pairs[:200], low)[0]) < 200 * 12 * CAPS_EACH:
            low -= 0.02
        row, cap, score = self.caps_near(pairs, low)
        order = np.lexsort((cap, row % len(one)))
        row, cap, score = row[order] % len(one), cap[order], score[order]
        shared = np.flatnonzero((row[1:] == row[:-1]) & (cap[1:] == cap[:-1]))
        best = np.full(len(one), low)
        np.maximum.at(best, row[shared], np.minimum(score[shared], score[shared + 1]))
        return float(np.quantile(best, MISSED))

    def caps_near(self, vectors: np.ndarray, edge: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The caps that each unit vector is in: rows, the caps' numbers and how near they are, sorted."""
        rows, caps, scores = [], [], []
        for number, books in enumerate(self.sets):
            near = [vectors[:, own] @ book for own, book in books]
            most = [score.max(axis=1) for score in near]
            row, cap = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            reached = np.zeros(len(vectors), np.float32)
            for part, score in enumerate(near):
                to_come = sum(most[part + 1:], np.zeros(len(vectors), np.float32))
                # Beginnings that no end can bring near enough are left.
                open_rows = np.flatnonzero(reached + most[part][row] >= edge - to_come[row])
                row, cap, reached = row[open_rows], cap[open_rows], reached[open_rows]
                sums = reached[:, None] + score[row]
                at, entry = np.nonzero(sums >= (edge - to_come[row])[:, None])
                row, cap, reached = row[at], cap[at] * self.entries + entry, sums[at, entry]
            rows.append(row)
            caps.append(cap + number * self.per_set)
            scores.append(reached)
        row, cap, score = map(np.concatenate, (rows, caps, scores))
        order = np.lexsort((cap, row))
        return row[order], cap[order], score[order]


def unit_vectors(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors with length 1, in double precision, and which of them have a direction."""
    size = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(size), width))
    rows[np.arange(width)[None] < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    largest = np.abs(rows).max(axis=1, initial=0, keepdims=True)
    rows /= np.where(largest > 0, largest, 1)  # so that no square is too large or small
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30), largest[:, 0] > 0


def _describe(directions: Directions, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                batch = whole.slice(start, 4096)
                vectors, real = unit_vectors(batch.column("embedding"), width)
                batch, vectors = batch.filter(pa.array(real)), vectors[real]
                if not len(vectors):
                    continue
                same = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in vectors + 0.0]
                turned = vectors.astype(np.float32) @ directions.turn
                scale = np.abs(turned).max(axis=1, keepdims=True) / 127
                short = np.rint(turned / scale).astype(np.int8)
                off = np.linalg.norm(turned - short * scale, axis=1) + 1e-5
                row, cap, _ = directions.caps_near(turned, directions.edge)
                ends = np.searchsorted(row, np.arange(len(vectors) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("vec_id"), pa.array(same, pa.binary()),
                     pa.array([x.tobytes() for x in short], pa.binary()), pa.array(scale[:, 0].astype(np.float64)),
                     pa.array(off.astype(np.float64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(cap.astype(np.int32)))],
                    ["row", "vec_id", "same", "short", "scale", "off", "caps"])

    return run


def _links(similarity: float):
    """Members of caps to links: rows (a, b, n): a has n links here and is connected with b; or,
    without n, the pair is to be checked."""

    def links_of(cap: pa.Table) -> list[np.ndarray]:
        ids, copies = cap["row"].to_numpy(), cap["copies"].to_numpy()
        n, side, cross = len(ids), cap["side"].to_numpy(), cap["cross"][0].as_py()
        short = np.frombuffer(b"".join(cap["short"].to_pylist()), np.int8).reshape(n, -1)
        vectors = short.astype(np.float32) * cap["scale"].to_numpy().astype(np.float32)[:, None]
        off = cap["off"].to_numpy()
        cosine = vectors @ vectors.T
        a, b = np.nonzero(cosine >= similarity - 2.1 * off.max() - off.max() ** 2)
        a, b = (x[a < b] for x in (a, b))
        if cross:
            a, b = (x[side[a] != side[b]] for x in (a, b))
        if not len(a):
            return []
        # Only pairs that share no earlier cap count here.
        some, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        earlier = cap["earlier"].combine_chunks().take(pa.array(some))
        caps, column = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
        held = np.zeros((len(some), len(caps)), np.float32)
        held[np.repeat(np.arange(len(some)), np.diff(earlier.offsets.to_numpy())), column] = 1
        left, right = place[:len(a)], place[len(a):]
        fresh = (held @ held.T)[left, right] == 0
        a, b, left, right = a[fresh], b[fresh], left[fresh], right[fresh]
        value, doubt = cosine[a, b], off[a] + off[b] + 1.1 * off[a] * off[b] + 1e-5
        sure, open_pair = value - doubt >= similarity, np.abs(value - similarity) < doubt
        found = [np.stack([ids[a[open_pair]], ids[b[open_pair]], np.full(open_pair.sum(), -1)])]
        a, b, left, right = a[sure], b[sure], left[sure], right[sure]
        links = np.bincount(left, copies[b], len(some)) + np.bincount(right, copies[a], len(some))
        group = np.arange(len(some))
        while True:  # every member takes the smallest number among its neighbours
            before = group.copy()
            np.minimum.at(group, left, group[right])
            np.minimum.at(group, right, group[left])
            group = group[group]
            if (group == before).all():
                break
        linked = np.flatnonzero(links)
        found.append(np.stack([ids[some[linked]], ids[some[group[linked]]], links[linked].astype(np.int64)]))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, "cap"):
            keys = table["cap"].to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            found: list[np.ndarray] = []
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if stop - start > 1:
                    found += links_of(table.slice(start, stop - start))
            if found:
                a, b, n = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])

    return run


def _members(classes: DataFrame, large: DataFrame, first: int, last: int) -> DataFrame:
    """Vectors with each of their caps from ``first`` to ``last``; large caps in pairs of blocks."""
    members = classes.select("*", F.posexplode("caps").alias("at", "key")).where(F.col("key").between(first, last))
    members = members.withColumn("earlier", F.slice("caps", F.lit(1), F.col("at"))).join(large, "key", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    side = F.pmod(F.xxhash64("row"), blocks).cast("int")
    return members.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "row", "copies", "short", "scale", "off", "earlier", "side", (F.col("side") != F.col("other")).alias("cross"),
        F.when(blocks == 1, F.col("key").cast("long")).otherwise(
            F.xxhash64("key", F.least("side", "other"), F.greatest("side", "other"))).alias("cap"))


def _check(similarity: float, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (unit_vectors(batch.column(name), width)[0] for name in ("vector_a", "vector_b"))
            yield batch.select(["a", "b"]).filter(pa.array((one * other).sum(axis=1) >= similarity))

    return run


def group_near_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """The group of each vector and its number of links: one row per input row.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links`` (other vectors linked with
    it), ``component_id`` (the smallest id reachable by links, its own included) and ``kept``
    (whether it is its own). Vectors that are null, zero or hold a component that is null or not
    finite are linked with nothing. A shorter vector counts as ending in zeros. Rows that
    repeat an id are vectors of their own; a null id comes after all others.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    spark = vectors.sparkSession
    rows = stored(vectors.select("vec_id", F.when(is_usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    real = rows.where("embedding is not null")
    n, width = real.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    width = max(width or 1, 2)
    directions = Directions(width, n, similarity)
    short = stored(real.mapInArrow(lean(_describe(directions, width)), _SHORT.format(id=id_type)), "short-vectors")

    # Equal vectors go on as one.
    leaders = stored(short.groupBy("same").agg(F.min("row").alias("leader"), F.count(F.lit(1)).alias("copies")), "equal-vectors")
    single = short.join(leaders.select(F.col("leader").alias("row"), "copies"), "row")
    classes = stored(single.select("row", "copies", "short", "scale", "off", "caps"), "vector-classes")
    large = stored(classes.select(F.explode("caps").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > BLOCK).select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "large-caps")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = []
    for number in range(SETS):
        first = number * directions.per_set
        members = _members(classes, large, first, first + directions.per_set - 1)
        found.append(stored(members.repartition(partitions, "cap").sortWithinPartitions("cap").mapInArrow(
            lean(_links(similarity)), "a long, b long, n long"), "vector-links"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)

    open_pairs = links.where("n < 0").select("a", "b")
    one = real.select(F.col("row").alias("a"), F.col("embedding").alias("vector_a"))
    other = real.select(F.col("row").alias("b"), F.col("embedding").alias("vector_b"))
    checked = stored(open_pairs.join(one, "a").join(other, "b").mapInArrow(_check(similarity, width), "a long, b long"), "checked-links")
    both = checked.unionByName(checked.select(F.col("b").alias("a"), F.col("a").alias("b")))
    weighed = both.join(classes.select(F.col("row").alias("b"), F.col("copies").alias("n")), "b").select("a", "b", "n")
    links = links.where("n > 0").unionByName(weighed)

    groups = smallest_reachable(links.select("a", "b")).withColumnRenamed("node", "leader")
    counts = links.groupBy(F.col("a").alias("leader")).agg(F.sum("n").alias("n"))
    # By row; then each group takes its smallest id.
    grouped = leaders.join(counts, "leader", "left").join(groups, "leader", "left").select(
        "same", F.coalesce("component", "leader").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = stored(short.select("row", "vec_id", "same").join(grouped, "same").drop("same"), "vector-groups")
    smallest = members.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    linked = members.where("n_links > 0").join(smallest, "component").select("row", "n_links", "smallest")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return rows.select("row", "vec_id").join(linked, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
