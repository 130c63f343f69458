"""Grouping documents that are nearly the same, by the share of shingles they have in common.

A document is the set of its shingles (runs of words, ASCII letters in lower case). Two
documents are linked if the intersection of their sets is at least ``similarity`` of the
union, and the links' connected components are the groups.

1. Documents with equal sets form one class, and go on as one.
2. Classes that agree in all MinHash values of a band meet in that band's bucket.
3. In a bucket, pairs are judged by odd sketches: the shingles that are smallest in their
   part of the hash range flip one bit each in a parity bitmap. Two bitmaps differ in
   about as many bits as their samples in shingles, which is precise for similar sets.
   Pairs that the sketches rule out go no further; of pairs certain to be linked, only
   enough to connect them do. So a group of many copies makes few pairs.
4. Every pair left is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import key_runs, text_of
from textflow.llm.memo import lean
from textflow.llm.word_hashes import mix, words_of
from textflow.operators.components import smallest_reachable
from textflow.session import stored

#: A pair with similarity 0.8 shares a band with a probability above 0.99999.
BANDS, ROWS = 24, 4
#: Parts of the hash range that are sampled for the sketch, and the bits of a sketch.
PARTS, BITS = 4096, 2048
#: Members of a bucket that are compared in one task; larger buckets are cut into blocks.
BLOCK = 4000
#: Pieces in which equal sets are counted before they meet.
SHARES = 256

_LAST = np.iinfo(np.int64).max
_SETS = "doc_id long, n_shingles long, set_key binary, bands binary, sketch binary, sampled int"


def _multipliers() -> np.ndarray:
    return mix(np.arange(BANDS * ROWS, dtype=np.uint64), 11) | np.uint64(1)


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text, and where each text's begin."""
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    filled = first[:-1][np.diff(first) > 0]
    new[filled] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def _describe_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        for batch in batches:
            ids = batch.column("doc_id")
            for words in words_of(batch.column("text"), fold_case=True):
                sets, first = _distinct(*words.windows(shingle_words, whole=True))
                sizes = np.diff(first)
                n, full = len(sizes), np.flatnonzero(sizes)
                bands = np.zeros((n, BANDS), np.uint64)
                keys = np.zeros((n, 2), np.uint64)
                sketches = np.zeros((n, BITS // 64), np.uint64)
                sampled = np.zeros(n, np.int32)
                if len(full):
                    starts = first[full]
                    for i, factor in enumerate(multipliers):
                        least = np.minimum.reduceat((sets ^ (factor >> np.uint64(7))) * factor, starts)
                        bands[full, i // ROWS] = mix(bands[full, i // ROWS] ^ least, i // ROWS)
                    for i in range(2):
                        keys[full, i] = np.add.reduceat(mix(sets, 21 + i), starts)
                    part = (sets >> np.uint64(64 - PARTS.bit_length() + 1)).astype(np.int64)
                    chosen = np.ones(len(sets), bool)
                    chosen[1:] = part[1:] != part[:-1]
                    chosen[starts] = True
                    text = np.repeat(np.arange(n), sizes)[chosen]
                    bit = mix(sets[chosen], 31) % np.uint64(BITS)
                    np.bitwise_xor.at(sketches.reshape(-1), text * (BITS // 64) + (bit >> np.uint64(6)).astype(np.int64),
                                      np.uint64(1) << (bit & np.uint64(63)))
                    sampled = np.bincount(text, minlength=n).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(words.row, n), pa.array(sizes.astype(np.int64)), _rows(keys), _rows(bands),
                     _rows(sketches), pa.array(sampled)],
                    ["doc_id", "n_shingles", "set_key", "bands", "sketch", "sampled"])

    return run


def _rows(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as a binary value."""
    width = values.shape[1] * values.itemsize
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())])
    return fixed.cast(pa.binary())


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint64).reshape(len(values), -1)


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _candidates(similarity: float):
    """Buckets to pairs that may be linked."""
    apart = (1 - similarity) / (1 + similarity)  # most of both sets that may differ

    def samples_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Most of both samples that is expected to differ in a linked pair, from the sets' sizes.

        A part's samples are equal if the smallest shingle of the union is in both sets. So this
        is ``apart`` while each shingle has a part for itself, and 1 - similarity in large sets.
        """
        union = (one + other) / (1 + similarity)
        return 1 + 2 * similarity * np.expm1(-union / PARTS) / -(np.expm1(-one / PARTS) + np.expm1(-other / PARTS))

    def pairs_of(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = bucket["class"].to_numpy()
        n, band = len(ids), int(bucket["band"][0].as_py())
        side, cross = bucket["side"].to_numpy(), bool(bucket["cross"][0].as_py())
        sketches, bands = _matrix(bucket["sketch"]), _matrix(bucket["bands"])
        sampled, sizes = bucket["sampled"].to_numpy().astype(float), bucket["n_shingles"].to_numpy().astype(float)
        found, sure_pairs = [], []
        step = max(1, 400_000 // n)
        for start in range(0, n - 1, step):
            rows = np.arange(start, min(start + step, n))
            differ = np.zeros((len(rows), n), np.int64)
            for word in range(sketches.shape[1]):
                differ += np.bitwise_count(sketches[rows, word, None] ^ sketches[None, :, word])
            # Undo that two differing shingles can hit one bit.
            gap = -BITS / 2 * np.log1p(-2 * np.minimum(differ, 0.49 * BITS) / BITS)
            both = sampled[rows, None] + sampled[None, :]
            missing = 1 - both / (sizes[rows, None] + sizes[None, :])
            error = np.exp(2 * gap / BITS) * np.sqrt(np.minimum(2 * gap**2 / BITS, BITS / 4) + gap * missing + 0.25)
            most = samples_apart(sizes[rows, None], sizes[None, :]) * both
            near = (gap - 4 * error <= most) & (np.arange(n)[None, :] > rows[:, None])
            if cross:
                near &= side[rows, None] != side[None, :]
            i, j = np.nonzero(near)
            certain = (gap + 5 * error <= apart * both)[i, j]
            i = rows[i]
            # A pair that met in an earlier band was judged there.
            fresh = ~(bands[i, :band] == bands[j, :band]).any(axis=1)
            found.append((i[fresh & ~certain], j[fresh & ~certain]))
            sure_pairs.append((i[fresh & certain], j[fresh & certain]))
        parent, kept = np.arange(n), []
        for i, j in sure_pairs:
            for a, b in zip(i.tolist(), j.tolist()):
                a_root, b_root = _root(parent, a), _root(parent, b)
                if a_root != b_root:
                    parent[b_root] = a_root
                    kept.append((a, b))
        roots = np.array([_root(parent, i) for i in range(n)])
        i, j = (np.concatenate(x) for x in zip(*found))
        open_pairs = roots[i] != roots[j]
        left, right = np.array(kept, np.int64).reshape(-1, 2).T
        return ids[np.concatenate([left, i[open_pairs]])], ids[np.concatenate([right, j[open_pairs]])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, "bucket"):
            keys = table["bucket"].to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            lefts, rights = [], []
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if stop - start > 1:
                    left, right = pairs_of(table.slice(start, stop - start))
                    lefts.append(left)
                    rights.append(right)
            if lefts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(lefts)), pa.array(np.concatenate(rights))], ["a", "b"])

    return run


def candidate_pairs(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that share a band and whose sketches allow a link.

    Pairs that follow from others are left out where the sketches are certain of all.
    """
    keys = classes.select("class", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring(F.col("bands"), i * 8 + 1, F.lit(8))
    )).alias("band", "key"))
    keys = keys.select("class", "band", F.xxhash64("band", "key").alias("key"))
    busy = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    side = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    placed = (
        keys.join(busy, "key").withColumn("blocks", blocks).withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("class", "band", "side", (F.col("side") != F.col("other")).alias("cross"),
                F.xxhash64("key", F.least("side", "other"), F.greatest("side", "other")).alias("bucket"))
    )
    partitions = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = placed.join(classes.select("class", "n_shingles", "sampled", "bands", "sketch"), "class")
    return members.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(
        lean(_candidates(similarity)), "a long, b long")


def _confirm(shingle_words: int, percent: int):
    def sets(column: pa.Array) -> list[np.ndarray]:
        found = []
        for words in words_of(column, fold_case=True):
            hashes, first = _distinct(*words.windows(shingle_words, whole=True))
            found += np.split(hashes, first[1:-1])
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def group_near_copies(documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The group of near copies that each document belongs to: one row per input row.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and
    ``kept`` (whether it is the document's own). A text of fewer than ``shingle_words`` words
    is one shingle; a text without words, or null, is linked with nothing. ``similarity``
    counts in whole hundredths. A null id counts as larger than all others. Rows that
    repeat an id are taken for one document.
    """
    percent = round(100 * similarity)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    texts = documents.select(doc_id.alias("doc_id"), text_of().alias("text"))
    sets = stored(texts.mapInArrow(lean(_describe_sets(shingle_words)), _SETS).withColumn(
        "share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")), "shingle-sets")
    full = sets.where("n_shingles > 0")
    shares = full.groupBy("set_key", "share").agg(F.min("doc_id").alias("class"))
    leaders = stored(shares.groupBy("set_key").agg(F.min("class").alias("class")), "equal-sets")
    classes = full.join(leaders, (full["doc_id"] == leaders["class"]) & (full["set_key"] == leaders["set_key"])).select(
        "class", "n_shingles", "sampled", "bands", "sketch").dropDuplicates(["class"])
    pairs = stored(candidate_pairs(classes, percent / 100), "near-pairs")

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    links = pairs.join(one, "a").join(other, "b").mapInArrow(lean(_confirm(shingle_words, percent)), "b long, a long")
    groups = smallest_reachable(links).withColumnRenamed("node", "class")
    found = shares.drop("class").join(leaders.join(groups, "class", "left"), "set_key").select(
        "set_key", "share", F.coalesce("component", "class").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sets.join(found, ["set_key", "share"], "left").select(
        F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "n_shingles",
        F.nullif(component, F.lit(_LAST)).alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays."""
    kept = group_near_copies(documents, similarity, shingle_words).where("kept").select(
        F.coalesce(F.col("doc_id"), F.lit(_LAST)).alias("_id")).distinct()
    rows = documents.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)))
    return rows.join(kept, "_id", "left_semi").drop("_id")
