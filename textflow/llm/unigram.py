"""Encoding texts into the pieces that are likeliest together, and decoding them again.

Every piece has a log score, and a Viterbi search finds the cut of a text with the
highest sum. Pieces that begin at a place are found in one walk through a double-array
trie: two integer arrays, where a node's child for a byte lies at its base plus the byte
and is real if that entry names the node as its parent. Spaces are part of the pieces,
as a marker; characters without a piece are spelled in bytes. So decoding gives back the
text exactly.

No piece holds a marker after another character, so each word with the spaces before it
is searched by itself, and repeated ones are looked up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from textflow.llm.common import text_of
from textflow.llm.memo import Memo, kept, lean

MARKER = "▁"
#: How much less likely than the rarest piece a character without a piece is.
UNKNOWN_PENALTY = 10.0


class DoubleArrayTrie:
    """Byte strings to numbers, for finding all stored prefixes of a text.

    From node ``s``, byte ``c`` leads to ``base[s] + c``, if that entry's parent is ``s``.
    ``value`` has the number of the string that ends at a node, or -1.
    """

    def __init__(self, values: dict[bytes, int]):
        tree: dict = {}
        for key, value in values.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        size = 4 * sum(map(len, values)) + 1024
        self.base, self.parent, self.value = [0] * size, [-1] * size, [-1] * size
        self.parent[0] = -2
        # Nodes with several children look for room from ever later places on; those with
        # one child fill the gaps.
        free, ahead, waiting = 256, 256, [(0, tree)]
        while waiting:
            place, node = waiting.pop()
            self.value[place] = node.get(-1, -1)
            letters = sorted(byte for byte in node if byte >= 0)
            if not letters:
                self.base[place] = 0  # no entry below 256 has this node as its parent
                continue
            if len(letters) == 1:
                base = free - letters[0]
            else:
                base = ahead
            while any(self.parent[base + byte] != -1 for byte in letters):
                base += 1
            if len(letters) == 1:
                free = base + letters[0] + 1
            else:
                ahead = base
            while base + 1024 > len(self.parent):
                for column, empty in ((self.base, 0), (self.parent, -1), (self.value, -1)):
                    column += [empty] * len(column)
            self.base[place] = base
            for byte in letters:
                self.parent[base + byte] = place
                waiting.append((base + byte, node[byte]))
        self.base, self.parent, self.value = (np.array(x, np.int32) for x in (self.base, self.parent, self.value))


@dataclass
class UnigramModel:
    """Pieces with log scores. ``pieces`` has the bytes of each id, empty for controls."""

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]  # the id that stands for each single byte

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Read a SentencePiece file.

        Files of the merging kind have no log scores but the order in which pieces were
        merged, most frequent first; a piece's probability then follows Zipf's law.
        """
        file = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        special = {i for i in ids if file.is_control(i) or file.is_unknown(i) or file.is_unused(i)}
        byte_ids = [file.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        raw = [file.get_score(i) for i in ids]
        normal = [i for i in ids if i not in special and not file.is_byte(i)]
        merged = all(raw[i] == round(raw[i]) for i in normal)
        scores = [-math.log(2 - raw[i]) if merged and raw[i] <= 0 else raw[i] for i in ids]
        known = set(normal)
        pieces = [file.id_to_piece(i).encode() if i in known else b"" for i in ids]
        return cls(pieces, scores, byte_ids)

    def encoder(self) -> Encoder:
        return Encoder(self)


class Encoder:
    """Encoding and decoding with one model; made once in each task."""

    #: Words that are searched side by side.
    TOGETHER = 8192

    def __init__(self, model: UnigramModel):
        self.scores = np.array(model.scores)
        self.byte_ids = np.array(model.byte_ids, np.int32)
        stored = {piece: i for i, piece in enumerate(model.pieces) if piece}
        self.trie = DoubleArrayTrie(stored)
        self.unknown = min((model.scores[i] for i in stored.values()), default=0.0) - UNKNOWN_PENALTY
        self.words = Memo(self.cut_words, 32_000_000)
        self.bytes_of = [piece.decode().replace(MARKER, " ").encode() for piece in model.pieces]
        for byte, i in enumerate(model.byte_ids):
            self.bytes_of[i] = bytes([byte])

    def cut_words(self, words: list[str]) -> list[bytes]:
        """The likeliest pieces of each word with the spaces before it, as 32-bit ids."""
        texts = [word.replace(" ", MARKER).encode() for word in words]
        order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        found = [b""] * len(texts)
        while order:
            # A very long word is searched with few others, as the table has a row for each.
            few = max(1, min(self.TOGETHER, 500_000 // (len(texts[order[-1]]) + 1)))
            part, order = order[-few:], order[:-few]
            for i, ids in zip(part, self._search([texts[i] for i in part])):
                found[i] = ids
        return found

    def _search(self, texts: list[bytes]) -> list[bytes]:
        """Viterbi search over texts of similar length, one place at a time for all."""
        n = np.array([len(text) for text in texts])
        longest, every = int(n.max()), np.arange(len(texts))
        letters = np.frombuffer(b"".join(text.ljust(longest, b"\0") for text in texts), np.uint8)
        letters = letters.reshape(len(texts), longest).astype(np.int32)
        best = np.full((len(texts), longest + 5), -np.inf)
        back = np.zeros(best.shape, np.int32)
        pieces = np.full(best.shape, -1, np.int32)
        best[:, 0] = 0
        for start in range(longest):
            rows = every[(best[:, start] > -np.inf) & (start < n)]
            first = letters[rows, start]
            one = start + 1 + (first >= 192) + (first >= 224) + (first >= 240)
            alone = np.zeros(len(texts), bool)
            alone[rows] = True
            last = np.zeros(len(texts), np.int64)
            last[rows] = one
            unspelled, places, at = rows, np.zeros(len(rows), np.int32), start
            while len(rows) and at < longest:
                children = self.trie.base[places] + letters[rows, at]
                at += 1
                real = (self.trie.parent[children] == places) & (at <= n[rows])
                rows, places = rows[real], children[real]
                values = self.trie.value[places]
                ends = values >= 0
                hit, piece = rows[ends], values[ends]
                alone[hit[last[hit] == at]] = False
                total = best[hit, start] + self.scores[piece]
                better = total > best[hit, at]
                hit = hit[better]
                best[hit, at], back[hit, at], pieces[hit, at] = total[better], start, piece[better]
            # Characters that no piece spells by itself can always be spelled in bytes.
            hit = unspelled[alone[unspelled]]
            total, end = best[hit, start] + self.unknown, last[hit]
            better = total > best[hit, end]
            hit, end = hit[better], end[better]
            best[hit, end], back[hit, end], pieces[hit, end] = total[better], start, -1
        at, steps = n.copy(), []
        while at.any():
            start, piece = back[every, at], pieces[every, at]
            # Bytes are written one by one, from the last.
            spelled = (piece < 0) & (at > 0)
            piece = np.where(spelled, self.byte_ids[letters[every, np.maximum(at - 1, 0)]], piece)
            further = spelled & (at - 1 > start)
            back[every[further], at[further] - 1], pieces[every[further], at[further] - 1] = start[further], -1
            steps.append(np.where(at > 0, piece, -1))
            at = np.where(at > 0, np.where(spelled, at - 1, start), 0)
        table = np.array(steps[::-1], np.int32).T
        real = table >= 0
        flat, ends = table[real].tobytes(), (4 * np.cumsum(real.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. A space is put before it, as before every word."""
        words = [re.findall(r" +[^ ]*", " " + text) if text else [] for text in texts]
        self.words.learn(set().union(*words))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, found)), np.int32) for found in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """The pieces of each text: ``doc_id``, ``pieces``, ``n_pieces`` and ``restored``.

    ``restored`` says that the decoded pieces are the text again; it is false only for
    texts that hold the marker character itself, which comes back as a space. Null and
    empty texts have no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept((tuple(model.pieces), tuple(model.scores)), model.encoder)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            # Parts of a batch, so that the ids of few long texts are held at a time.
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or size < 1_000_000):
                    size += len(texts[stop])
                    stop += 1
                ids = encoder.encode(texts[start:stop])
                same = [encoder.decode(found) == text for found, text in zip(ids, texts[start:stop])]
                sizes = np.array([len(found) for found in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(sizes), pa.array(same)],
                    ["doc_id", "pieces", "n_pieces", "restored"])
                start = stop

    rows = documents.select("doc_id", text_of().alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lean(run, keeps=True), f"doc_id {kind}, pieces array<int>, n_pieces long, restored boolean")
