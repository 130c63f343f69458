"""Counting the word pieces of texts without building them.

A word is cut greedily: the longest piece of the vocabulary that begins it, then the
longest continuation piece that begins the rest, and so on. Done directly, that reads
letters again and again. Here the vocabulary is an automaton: a trie in which each node
also knows where to go on if no child fits, and how many pieces are complete by then. A
word costs one step for each letter, and its pieces are counted on the way.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from textflow.llm.common import text_of
from textflow.llm.memo import Memo

MARKER = "▁"


def piece_vocabulary(path: str) -> tuple[list[str], list[str], bool]:
    """The pieces of a SentencePiece file that begin a word (without their marker), those
    that continue one, and whether it has a piece for every byte.

    The lone marker begins a word as the empty piece. A marker inside a word was written there.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [p[1:] for p in pieces if p.startswith(MARKER)], pieces, sum(map(model.is_byte, ids)) == 256


class PieceCounter:
    """Greedy longest-match counting over a fixed vocabulary.

    With the empty piece in ``begin``, a word that no other piece begins is that piece and
    continuation pieces. With ``spell_bytes``, a character without a piece counts as its UTF-8 bytes.
    """

    def __init__(self, begin: Iterable[str], inside: Iterable[str], spell_bytes: bool = False):
        # Node 0 begins a word, node 1 continues one.
        self.children: list[dict[str, int]] = [{}, {}]
        self.spell_bytes = spell_bytes
        begin, inside = set(begin), set(inside)
        whole: dict[int, int] = {}  # nodes that end a piece, and how many pieces they stand for
        for root, pieces in ((0, begin), (1, inside)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                    node = self.children[node][letter]
                if piece:
                    whole[node] = 1
        if spell_bytes:
            for letter in set().union(*begin, *inside) - inside:
                node = self.children[1].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                whole[node] = len(letter.encode())
        #: Where to go on when no child fits (-1: the word can't be cut), and pieces done.
        self.fallback, self.done = [-1] * len(self.children), [0] * len(self.children)
        if "" in begin:
            self.fallback[0], self.done[0] = 1, 1
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for letter, node in self.children[parent].items():
                queue.append(node)
                if node in whole:
                    self.fallback[node], self.done[node] = 1, whole[node]
                    continue
                back, done = self.fallback[parent], self.done[parent]
                while back >= 0 and letter not in self.children[back]:
                    done += self.done[back]
                    back = self.fallback[back]
                if back >= 0:
                    self.fallback[node], self.done[node] = self.children[back][letter], done

    def count(self, word: str) -> int:
        """Number of pieces; 1 for a word that the vocabulary can't spell, 0 for none."""
        if not word:
            return 0
        node, n = 0, 0
        children, fallback, done = self.children, self.fallback, self.done
        for letter in word:
            while letter not in children[node]:
                if node == 1 and self.spell_bytes:
                    n += len(letter.encode())
                    break
                n += done[node]
                node = fallback[node]
                if node < 0:
                    return 1
            else:
                node = children[node][letter]
        while node != 1:
            n += done[node]
            node = fallback[node]
            if node < 0:
                return 1
        return n


def count_pieces(documents: DataFrame, counter: PieceCounter) -> DataFrame:
    """Words and pieces of each text: ``doc_id``, ``n_words`` and ``n_pieces``.

    Words are runs of characters other than ASCII white space. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Memo(lambda words: [counter.count(word.decode()) for word in words])
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                pieces.learn(set(words))
                n_words.append(len(words))
                n_pieces.append(sum(map(pieces.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())],
                ["doc_id", "n_words", "n_pieces"])

    rows = documents.select("doc_id", text_of().alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_pieces long")
