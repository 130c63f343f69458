"""Finding documents with equal texts, over an index of digests that can be kept.

The index maps the digest of every live text to the document that stands for it. It is
divided into buckets by digest. A bucket holds its digests (the content) and a cuckoo
filter over them. A digest that the filter lacks is new and is added without a search;
one that it may hold is verified against the content, so false positives cost a search
and never a document. Digests can be deleted again. A filter that overflows is made
twice as large and filled from the stored digests.

An update reads the changes of one bucket and that bucket's row, so index and changes
meet in one shuffle and a task holds one bucket at a time.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import text_of
from textflow.llm.memo import lean
from textflow.session import stored

#: Digests that a bucket is planned for; more make its filter grow.
BUCKET_DIGESTS = 20_000
#: Pieces that the copies of one text are counted in before they meet.
SHARES = 256

_INDEX = "bucket int, slots binary, digests binary, keepers binary, copies binary"
_LAST = np.iinfo(np.int64).max


class CuckooFilter:
    """A set of 64-bit keys that may report keys it lacks, but never misses one it has.

    A key leaves a 16-bit fingerprint in one of two buckets of four slots. Either bucket
    follows from the other and the fingerprint, so a fingerprint can be moved, and
    deleted, without its key.
    """

    SLOTS = 4
    MOVES = 200

    def __init__(self, buckets: int = 64, slots: bytes = b""):
        self.slots = array("H", slots or bytes(2 * self.SLOTS * buckets))
        self.mask = len(self.slots) // self.SLOTS - 1

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        first = key & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, bucket: int, mark: int) -> int:
        start = bucket * self.SLOTS
        four = self.slots[start: start + self.SLOTS]
        return start + four.index(mark) if mark in four else -1

    def __contains__(self, key: int) -> bool:
        mark, one, two = self._places(key)
        return self._slot(one, mark) >= 0 or self._slot(two, mark) >= 0

    def add(self, key: int) -> bool:
        """Add a key; False if no slot could be freed, and the filter must grow."""
        mark, one, two = self._places(key)
        for bucket in (one, two):
            if (slot := self._slot(bucket, 0)) >= 0:
                self.slots[slot] = mark
                return True
        chance, bucket = random.Random(key), one
        for _ in range(self.MOVES):
            slot = bucket * self.SLOTS + chance.randrange(self.SLOTS)
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self._other(bucket, mark)
            if (slot := self._slot(bucket, 0)) >= 0:
                self.slots[slot] = mark
                return True
        return False

    def discard(self, key: int) -> None:
        """Delete a key that was added."""
        mark, one, two = self._places(key)
        slot = max(self._slot(one, mark), self._slot(two, mark))
        if slot >= 0:
            self.slots[slot] = 0


class Bucket:
    """One bucket of the index: the live digests, and the filter over them."""

    def __init__(self, row: pd.DataFrame | None = None):
        self.content: dict[bytes, list[int]] = {}
        self.filter = CuckooFilter()
        if row is not None and len(row):
            packed = row.iloc[0]
            self.filter = CuckooFilter(slots=packed["slots"])
            keepers, copies = (np.frombuffer(packed[c], np.int64).tolist() for c in ("keepers", "copies"))
            every = packed["digests"]
            self.content = {every[32 * i: 32 * i + 32]: [k, n] for i, (k, n) in enumerate(zip(keepers, copies))}

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[8:16], "little")

    def add(self, digest: bytes, keeper: int, copies: int) -> None:
        key = self._key(digest)
        if key in self.filter and (entry := self.content.get(digest)):
            entry[0] = min(entry[0], keeper)
            entry[1] += copies
            return
        self.content[digest] = [keeper, copies]
        if not self.filter.add(key):
            self._grow()

    def discard(self, digest: bytes) -> None:
        key = self._key(digest)
        if key in self.filter and self.content.pop(digest, None):
            self.filter.discard(key)

    def _grow(self) -> None:
        size = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(size)
            if all(self.filter.add(self._key(digest)) for digest in self.content):
                return
            size *= 2

    def row(self, bucket: int) -> pd.DataFrame:
        entries = np.array(list(self.content.values()), np.int64).reshape(-1, 2)
        return pd.DataFrame([{
            "bucket": bucket, "slots": self.filter.slots.tobytes(), "digests": b"".join(self.content),
            "keepers": entries[:, 0].tobytes(), "copies": entries[:, 1].tobytes(),
        }])


def _update(changes: pd.DataFrame, stored_row: pd.DataFrame) -> pd.DataFrame:
    bucket = Bucket(stored_row)
    for digest, keeper, copies in zip(changes["digest"], changes["keeper"].tolist(), changes["copies"].tolist()):
        if copies > 0:
            bucket.add(bytes(digest), keeper, copies)
        else:
            bucket.discard(bytes(digest))
    number = (changes if len(changes) else stored_row)["bucket"].iloc[0]
    return bucket.row(int(number))


def empty_index(spark) -> DataFrame:
    """An index without digests."""
    return spark.createDataFrame([], _INDEX)


def update_index(index: DataFrame, changes: DataFrame, buckets: int) -> DataFrame:
    """The index after ``changes``: rows of ``digest`` (32 bytes), ``keeper``, ``copies``.

    A change with ``copies`` of 0 or less deletes its digest. ``buckets`` must stay the
    same during the life of an index; its filters grow with their buckets.
    """
    number = F.pmod(F.hash("digest"), F.lit(buckets)).cast("int")
    placed = changes.select("digest", "keeper", "copies", number.alias("bucket"))
    return placed.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(_update, _INDEX)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keepers = np.frombuffer(row["keepers"], np.int64)
            digests = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(32), len(keepers), [None, pa.py_buffer(row["digests"])])
            yield pa.RecordBatch.from_arrays(
                [digests.cast(pa.binary()), pa.array(keepers), pa.array(np.frombuffer(row["copies"], np.int64))],
                ["digest", "keeper", "copies"])


def live_digests(index: DataFrame) -> DataFrame:
    """The content of an index: ``digest``, ``keeper`` and ``copies``."""
    return index.mapInArrow(lean(_unpack), "digest binary, keeper long, copies long")


def text_digest(column: str = "text") -> Column:
    """SHA-256, in hex, of a text whose runs of ASCII white space are single spaces."""
    return F.sha2(F.regexp_replace(text_of(column), r"[\x20\x09-\x0D]+", " "), 256)


def find_copies(documents: DataFrame) -> DataFrame:
    """Which document stands for each text: one row per input row.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. The
    smallest id of equal texts stays. Null texts equal the empty text; a null id counts
    as larger than all others. Of rows that repeat an id and a text, one is kept.

    Copies are counted in shares, by document, before they meet in the index, and join
    their group by share too: a text that fills a third of the table is spread over
    ``SHARES`` keys.
    """
    spark = documents.sparkSession
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    rows = stored(
        documents.select(doc_id.alias("doc_id"), text_digest().alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")),
        "text-digests")
    shares = rows.groupBy("text_sha256", "share").agg(
        F.min(F.struct("doc_id", "row")).alias("least"), F.count(F.lit(1)).alias("copies"))
    changes = shares.select(
        F.unhex("text_sha256").alias("digest"), F.col("least.doc_id").alias("keeper"), "copies")
    buckets = max(1, -(-rows.count() // BUCKET_DIGESTS))
    groups = live_digests(update_index(empty_index(spark), changes, buckets)).select(
        F.lower(F.hex("digest")).alias("text_sha256"), F.col("keeper").alias("keep_id"),
        F.col("copies").alias("group_size"))
    found = shares.join(groups, "text_sha256").select(
        "text_sha256", "share", "keep_id", "group_size", F.col("least.row").alias("least_row"))
    kept = (F.col("doc_id") == F.col("keep_id")) & (F.col("row") == F.col("least_row"))
    return rows.join(found, ["text_sha256", "share"]).select(
        F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), F.nullif("keep_id", F.lit(_LAST)).alias("keep_id"),
        "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts, the one with the smallest id stays."""
    kept = find_copies(documents).where("kept").select(
        F.coalesce(F.col("doc_id"), F.lit(_LAST)).alias("_id"), F.col("text_sha256").alias("_digest"))
    rows = documents.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "_digest": text_digest()})
    return rows.join(kept, ["_id", "_digest"], "left_semi").dropDuplicates(["_id", "_digest"]).drop("_id", "_digest")
