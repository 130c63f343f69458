"""Token ids of a corpus in compact files, and reading them back.

The ids of all documents, in ascending order of ``doc_id``, are written in one canonical
Huffman code that is made from their counts in the whole corpus, with no code longer than
``MAX_BITS``. A file is a Parquet table whose rows are independent blocks: the code words
of whole documents one after another, the documents' ids and lengths, and the bit offset
of every ``STRIDE``-th token. A reader needs no other block, and can start at any of those
offsets; this one decodes from all of them side by side, with one table look-up a token.
The lengths of the codes, from which they follow, lie in a small table beside the blocks.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.common import text_of
from textflow.llm.memo import Memo, kept, lean
from textflow.session import new_run_dir, stored

MAX_BITS = 20
STRIDE = 128
BLOCK_TOKENS = 500_000
#: A space that doesn't part two words, or a NUL.
IRREGULAR = re.compile(r" (?:\s|\Z)|\0").search
_LAST = np.iinfo(np.int64).max
_BLOCK = "part int, at long, doc_ids binary, sizes binary, bits binary, offsets binary, n_tokens long"


@cache
def byte_letters() -> dict[int, str]:
    """The letter for each byte in a byte-level vocabulary: visible Latin-1 characters stand for
    themselves, all others take the code points from 256 on in turn."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class TextEncoder:
    """Ids of texts under a tokenizer that splits texts before spaces and after words.

    The tokenizer sees each distinct part of the texts once. A text is cut before a space
    only if a character that is not white space follows, and before a punctuation mark only
    if a letter is in front; there the tokenizer's own first step cuts too, whatever stands
    around, so the ids are those of the whole text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = np.array([end_id], np.uint32).tobytes()
        self.parts = Memo(self._ask, 200_000_000)

    def _ask(self, keys: list[str]) -> list[bytes]:
        # The tokenizer's first step leaves a plain word with its space whole, so such words
        # go straight to its model, spelled in the letters that stand for bytes there.
        merge, letters = self.tokenizer.model.tokenize, byte_letters()
        space, found = letters[ord(" ")], {}
        for key in keys:
            if key.isalpha():
                word = key if key.isascii() else key.encode().decode("latin-1").translate(letters)
                found[key] = array("I", [token.id for token in merge(space + word)]).tobytes()
        other = [key for key in keys if key not in found]
        for start in range(0, len(other), 2000):
            some = other[start: start + 2000]
            texts = [key[1:] if key[:1] == "\0" else " " + key for key in some]
            for key, x in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[key] = np.array(x.ids, np.uint32).tobytes()
        return [found[key] for key in keys]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, and the end id.

        A part is known by what follows the space that begins it, or as it is after a NUL.
        Arrow splits the texts and puts the parts' ids in a row, so Python handles each
        distinct part once a call.
        """
        odd = {i: ["\0" + part for part in re.split(r"(?= \S)", text)] for i, text in enumerate(texts) if IRREGULAR(text)}
        marked = pa.array(["\0" if i in odd else "\0" + text for i, text in enumerate(texts)], pa.large_string())
        parts = pc.split_pattern(pc.replace_substring_regex(marked, r"(\pL)([.,;:!?])", "\\1 \0\\2"), " ")
        places = parts.flatten().dictionary_encode()
        keys = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.parts.learn({*keys}.union(*odd.values()))
        flat = pa.array(map(self.parts.__getitem__, keys), pa.large_binary()).take(places.indices)
        _, offsets, data = flat.buffers()
        ends = np.frombuffer(offsets, np.int64)[parts.offsets.to_numpy()].tolist()
        found = [self._ended(data[a:b]) for a, b in zip(ends, ends[1:])]
        for i, own in odd.items():
            found[i] = self._ended(b"".join(map(self.parts.__getitem__, own)))
        return found

    def _ended(self, ids: bytes | pa.Buffer) -> np.ndarray:
        return np.frombuffer(b"".join((ids, self.end)), np.uint32)


def limited_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Code lengths of at most ``most`` bits with the smallest total for these counts.

    Coins are packed and merged: a symbol has a coin of its count for each length, two
    cheapest coins of one length make a coin of the next shorter one, and a symbol's code
    is as long as the number of its coins among the cheapest ``2 n - 2`` at the end.
    """
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    order = symbols[np.argsort(counts[symbols], kind="stable")]
    single = counts[order].astype(np.int64)
    n, levels, coins = len(order), [], single
    levels.append(np.ones(n, bool))
    for _ in range(most - 1):
        pairs = coins[: len(coins) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        place = np.argsort(both, kind="stable")
        coins = both[place]
        levels.append(place < n)
    taken, found = 2 * n - 2, np.zeros(n, np.int64)
    for own in reversed(levels):
        singles = int(own[:taken].sum())
        found[:singles] += 1
        taken = 2 * (taken - singles)
    lengths[order] = found
    return lengths


@dataclass
class Code:
    """A canonical prefix code: codes count up by length, then by symbol."""

    lengths: np.ndarray

    def __post_init__(self):
        symbols = np.flatnonzero(self.lengths)
        order = symbols[np.lexsort((symbols, self.lengths[symbols]))]
        size = self.lengths[order]
        room = np.int64(1) << (MAX_BITS - size)  # share of all MAX_BITS-bit words
        first = np.cumsum(room) - room
        self.words = np.zeros(len(self.lengths), np.int64)
        self.words[order] = first >> (MAX_BITS - size)
        self.symbol_of = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbol_of[: room.sum()] = np.repeat(order, room)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code words of ``ids`` one after another, and each word's bit offset."""
        size = self.lengths[ids]
        offsets = np.cumsum(size)
        offsets -= size
        out = np.zeros((int(offsets[-1] + size[-1]) >> 3) + 8, np.uint8)
        # A code with its shift fits in 32 bits from the byte where it begins; codes that
        # begin in one byte share no bits, so they can be added up.
        place = offsets >> 3
        value = self.words[ids] << (32 - size - (offsets & 7))
        first = np.flatnonzero(np.diff(place, prepend=-1))
        value, place = np.add.reduceat(value, first), place[first]
        for byte in range(4):
            out[place + byte] += ((value >> (24 - 8 * byte)) & 255).astype(np.uint8)
        return out.tobytes(), offsets

    def unpack(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids behind ``bits``, decoded from all ``offsets`` side by side."""
        data = np.frombuffer(bits, np.uint8).astype(np.uint32)
        words = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at, found = offsets.astype(np.int64), np.empty((STRIDE, len(offsets)), np.uint32)
        for step in range(STRIDE):
            if step == (n - 1) % STRIDE + 1:
                at = at[:-1]  # the last run of tokens is shorter
            look = (words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
            ids = self.symbol_of[look]
            found[step, : len(at)] = ids
            at = at + self.lengths[ids]
        return found.T.reshape(-1)[:n]


def _tokenized(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Ids of all texts in order: rows ``part``, ``at`` (place in the part), ``doc_id``, ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at = kept((tokenizer_json, end_id), lambda: TextEncoder(tokenizer_json, end_id)), 0
        for batch in batches:
            # Texts of about two million bytes at a time: they repeat most of their words.
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // 2_000_000
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                rows = batch.slice(start, stop - start)
                # High and low halves stand apart, as they compress better so.
                ids = [x.astype("<u4").view(np.uint8).reshape(-1, 4).T[:3].tobytes()
                       for x in encoder.encode(rows.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.arange(at, at + len(ids))), pa.array(ids, pa.binary())],
                    ["doc_id", "at", "ids"])
                at += len(ids)

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), text_of().alias("text"))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    return in_order.mapInArrow(lean(run, keeps=True), "doc_id long, at long, ids binary").withColumn("part", F.spark_partition_id())


def _ids(planes: bytes) -> np.ndarray:
    bytes_of = np.frombuffer(planes, np.uint8).reshape(3, -1).astype(np.uint32)
    return bytes_of[0] | (bytes_of[1] << 8) | (bytes_of[2] << 16)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        texts = [_ids(planes.as_buffer()) for planes in batch.column("ids")]
        for start in range(0, len(texts), 500):
            counts = np.bincount(np.concatenate(texts[start: start + 500]))
            if len(counts) > len(total):
                total, counts = counts, total
            total[: len(counts)] += counts
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def _write_blocks(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        part, first, docs, texts, size = -1, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            bits, offsets = code.pack(ids)
            return pa.RecordBatch.from_pydict({
                "part": [part], "at": [first], "doc_ids": [np.array(docs, np.int64).tobytes()],
                "sizes": [np.array([len(x) for x in texts], np.int64).tobytes()], "bits": [bits],
                "offsets": [offsets[::STRIDE].astype(np.uint32).tobytes()], "n_tokens": [len(ids)],
            }, pa.schema([("part", pa.int32()), ("at", pa.int64()), ("doc_ids", pa.binary()), ("sizes", pa.binary()),
                          ("bits", pa.binary()), ("offsets", pa.binary()), ("n_tokens", pa.int64())]))

        expected = -1
        for batch in batches:
            columns = (batch.column(c) for c in ("part", "at", "doc_id", "ids"))
            for p, at, doc, planes in zip(*columns):
                p, at = p.as_py(), at.as_py()
                if docs and (p != part or at != expected or size >= BLOCK_TOKENS):
                    yield block()
                    docs, texts, size = [], [], 0
                if not docs:
                    part, first = p, at
                expected = at + 1
                docs.append(doc.as_py())
                texts.append(_ids(planes.as_buffer()))
                size += len(texts[-1])
        if docs:
            yield block()

    return run


def write_ids(documents: DataFrame, tokenizer_json: str, end_id: int, path: str | None = None) -> str:
    """Write the ids of all texts, each followed by ``end_id``; returns the files' folder.

    Takes ``doc_id`` and ``text``; null texts count as empty. A null id comes last.
    Without a ``path``, a new folder in the session's shared folder is taken.
    """
    spark = documents.sparkSession
    path = path or new_run_dir(spark, "token-ids")
    tokens = stored(_tokenized(documents, tokenizer_json, end_id), "tokenized")
    counts = tokens.select("ids").mapInArrow(lean(_count_ids, keeps=True), "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    table = np.zeros(max((row[0] for row in counts), default=0) + 1, np.int64)  # a row for each id of the vocabulary
    for token, n in counts:
        table[token] = n
    lengths = limited_lengths(table)
    spark.createDataFrame([(lengths.astype(np.uint8).tobytes(),)], "lengths binary").write.parquet(f"{path}/code")
    tokens.select("part", "at", "doc_id", "ids").mapInArrow(lean(_write_blocks(lengths)), _BLOCK).write.option(
        "compression", "none").parquet(f"{path}/blocks")
    return path


def read_ids(spark, path: str) -> DataFrame:
    """Decode files of ``write_ids``: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (32-bit, little-endian).

    ``start`` is the number of ids of all documents before. Only the blocks' sizes are
    added up for it, first by part and then inside each part.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], np.uint8).astype(np.int64)
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "at", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("at")), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "at", (F.col("inside") + F.col("part_start")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("doc_ids", "sizes", "bits", "offsets")}
                n, start = batch.column("n_tokens")[i].as_py(), batch.column("start")[i].as_py()
                ids = code.unpack(row["bits"].as_buffer(), np.frombuffer(row["offsets"].as_buffer(), np.uint32), n)
                size = np.frombuffer(row["sizes"].as_buffer(), np.int64)
                ends = np.cumsum(size)
                flat = ids.astype("<u4").tobytes()
                texts = [flat[4 * (b - k): 4 * b] for b, k in zip(ends.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"].as_buffer(), np.int64)), pa.array(start + ends - size),
                     pa.array(size), pa.array(texts, pa.binary()),
                     pa.array([zlib.crc32(text) for text in texts], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    decoded = blocks.join(starts, ["part", "at"]).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
    return decoded.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))
