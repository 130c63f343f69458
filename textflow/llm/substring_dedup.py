"""Removing passages that an earlier document already holds.

All phrases (runs of ``phrase_words`` words) of the corpus are indexed by their hash, in
blocks by content. A phrase that also occurs in a document with a smaller id is a repeat.
Each phrase is looked up by itself, so a passage may change its source on the way.
Neighbouring repeats are joined, and the words they cover are the duplicate spans.

Phrases travel in short runs. Those that share their smallest inner ``SEED_WORDS``-word
hash stand side by side in a text, and equal phrases have equal seeds wherever they
occur, so one seed's phrases can share a record and go to the block the seed names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import key_runs, text_of
from textflow.llm.memo import lean
from textflow.llm.word_hashes import Words, mix, words_of
from textflow.session import stored

SEED_WORDS = 5
_RUNS = "block int, docs binary, texts binary, firsts binary, lengths binary, phrases binary, known binary"
_SPANS = "doc_id long, text_hash int, first int, words int"
_LAST = np.iinfo(np.int64).max


def _seeds(words: Words, phrase_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each phrase, the smallest seed hash inside it, and the text it belongs to."""
    k = min(SEED_WORDS, phrase_words)
    hashes, first = words.windows(k)
    n = np.maximum(words.counts - phrase_words + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) + (first[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]))[text]
    least = hashes[at]
    for shift in range(1, phrase_words - k + 1):
        np.minimum(least, hashes[at + shift], out=least)
    return least, text


def _phrase_runs(phrase_words: int, blocks: int):
    """Documents to runs of phrases, one row for each batch and index block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            checks = batch.column("text_hash").to_numpy(zero_copy_only=False)
            for words in words_of(batch.column("text")):
                phrases, _ = words.windows(phrase_words)
                if not len(phrases):
                    continue
                seeds, text = _seeds(words, phrase_words)
                new = np.flatnonzero(np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])]))
                lengths = np.diff(np.append(new, len(phrases)))
                owner, seed = text[new], seeds[new]
                doc = ids[words.row + owner]
                n = np.maximum(words.counts - phrase_words + 1, 0)
                place = new - np.concatenate([[0], np.cumsum(n)[:-1]])[owner]

                # Of equal runs in this batch only that of the smallest document travels;
                # the others are known to repeat it. A hot passage so costs a record a batch.
                whole = np.add.reduceat(phrases * (2 * (np.arange(len(phrases)) - np.repeat(new, lengths)) + 1)
                                        .astype(np.uint64), new)
                order = np.lexsort((doc, whole))
                head = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
                least = doc[order][np.flatnonzero(head)][np.cumsum(head) - 1]
                repeats = np.zeros(len(new), bool)
                repeats[order] = doc[order] > least

                block = (mix(seed, 3) % np.uint64(blocks)).astype(np.int32)
                order = np.lexsort((place, owner, block))
                cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
                out = {name: [] for name in ("block", "docs", "texts", "firsts", "lengths", "phrases", "known")}
                for part in np.split(order, cuts[1:]):
                    known = repeats[part]
                    sent = part[~known]
                    size = lengths[sent]
                    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    rows = np.concatenate([sent, part[known]])
                    out["block"].append(int(block[part[0]]))
                    out["docs"].append(_planes(doc[rows]))
                    out["texts"].append(checks[words.row + owner[rows]].astype(np.int32).tobytes())
                    out["firsts"].append(_planes(place[rows].astype(np.int32)))
                    out["lengths"].append(_planes(lengths[rows].astype(np.int32)))
                    out["phrases"].append(phrases[np.repeat(new[sent], size) + within].tobytes())
                    out["known"].append(np.array([len(sent)], np.int32).tobytes())
                yield pa.RecordBatch.from_pydict(
                    out, pa.schema([("block", pa.int32()), *((x, pa.binary()) for x in list(out)[1:])]))

    return run


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte of equal weight, which the shuffle's compression likes."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _repeated_spans(phrase_words: int):
    """Blocks of the index to the repeated spans found in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, "block"):
            sent: list[tuple] = []
            phrases = []
            spans = []
            for row in block.select(["docs", "texts", "firsts", "lengths", "phrases", "known"]).to_pylist():
                n = int(np.frombuffer(row["known"], np.int32)[0])
                doc, check = _from_planes(row["docs"], np.int64), np.frombuffer(row["texts"], np.int32)
                first, length = _from_planes(row["firsts"], np.int32), _from_planes(row["lengths"], np.int32)
                sent.append((doc[:n], check[:n], first[:n], length[:n]))
                spans.append((doc[n:], check[n:], first[n:], length[n:] + phrase_words - 1))
                phrases.append(np.frombuffer(row["phrases"], np.uint64))
            doc, check, first, length = (np.concatenate(x) for x in zip(*sent))
            if len(doc):
                hashes = np.concatenate(phrases)
                holder = np.repeat(doc, length)
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
                least = np.minimum.reduceat(holder[order], heads)
                earlier = np.empty(len(hashes), bool)
                earlier[order] = holder[order] > np.repeat(least, np.diff(np.append(heads, len(ranked))))
                run_of = np.repeat(np.arange(len(doc)), length)
                at = np.arange(len(hashes)) - np.repeat(np.cumsum(length) - length, length) + first[run_of]
                # Neighbouring phrases of a run make one span.
                hit = np.flatnonzero(earlier)
                if len(hit):
                    new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(run_of[hit]) > 0)])
                    opens = np.flatnonzero(new)
                    size = np.diff(np.append(opens, len(hit)))
                    runs = run_of[hit[opens]]
                    spans.append((doc[runs], check[runs], at[hit[opens]], size + phrase_words - 1))
            doc, check, first, length = (np.concatenate(x) for x in zip(*spans))
            if len(doc):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(check), pa.array(first.astype(np.int32)), pa.array(length.astype(np.int32))],
                    ["doc_id", "text_hash", "first", "words"])

    return run


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), text_of().alias("text")
    ).withColumn("text_hash", F.hash("text"))


def repeated_spans(documents: DataFrame, phrase_words: int = 13) -> DataFrame:
    """Spans of words that also occur in a document with a smaller id.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``text_hash`` (which tells rows apart that share an id), ``first`` (the span's first
    word, from 0) and ``words``. Spans of a document may overlap. A null id counts as
    larger than all others; null, empty and short texts have no spans.

    The index has several blocks for each shuffle partition, and a task holds one block
    at a time.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = _keyed(documents).mapInArrow(lean(_phrase_runs(phrase_words, max(1024, 8 * partitions))), _RUNS)
    blocks = runs.repartition(partitions, "block").sortWithinPartitions("block")
    return blocks.mapInArrow(lean(_repeated_spans(phrase_words)), _SPANS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed, digests = [], [], [], []
        spans = batch.column("spans")
        for i, text in enumerate(batch.column("text")):
            words = text.as_buffer().to_pybytes().split() if text.as_buffer() else []
            n = len(words)
            found = spans[i].values
            if found is not None and len(found):
                first = found.field("first").to_numpy()
                edge = np.bincount(first, minlength=n + 1) - np.bincount(
                    first + found.field("words").to_numpy(), minlength=n + 1)
                words = [words[j] for j in np.flatnonzero(np.cumsum(edge)[:n] == 0)]
            kept = b" ".join(words)
            texts.append(kept)
            counts.append(n)
            removed.append(n - len(words))
            digests.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(digests)],
            ["doc_id", "kept_text", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(documents: DataFrame, phrase_words: int = 13) -> DataFrame:
    """Each document without the words that repeat an earlier document.

    Returns one row per input row: ``doc_id``, ``kept_text`` (the words that stay, joined
    by one space), ``n_words``, ``n_removed`` and ``kept_sha256``. Null texts count as
    empty; a null id stays null. See ``repeated_spans`` for what is removed.
    """
    spans = stored(repeated_spans(documents, phrase_words), "repeated-spans")
    found = spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "words")).alias("spans"))
    rows = _keyed(documents).join(found, ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
    cut = rows.mapInArrow(lean(_cut), "doc_id long, kept_text string, n_words long, n_removed long, kept_sha256 string")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))
