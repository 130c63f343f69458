"""Scoring texts for toxicity, also where the words are disguised.

Disguised writing is treated as a noisy channel: the writer meant plain letters, and
digits, symbols, separators and repeated letters came out. Segments that look disguised
become a lattice of what each character may stand for, and a Viterbi search takes the
path that is likeliest under a character model of the corpus. The restored text is then
scored by stems (words, or beginnings of words) whose presence tells toxic texts from
others.

The character model counts every text of the corpus. The stems are learned on the
Spark driver from a bounded sample of labelled texts (``max_labels`` of each class).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import text_of
from textflow.llm.memo import lean
from textflow.llm.word_hashes import text_buffers

#: Letters that digits and symbols stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
_SYMBOLS = re.escape("".join(LOOKALIKES))
_LETTER = r"[^\W\d_]"
_ANY = rf"(?:{_LETTER}|[{_SYMBOLS}])"
#: Three or more single characters set apart by spaces.
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
#: Runs in which something may be disguised, and their parts without separators.
RUN, SOLID = re.compile(rf"(?:{_LETTER}|[{_SYMBOLS}._-])+"), re.compile(rf"{_ANY}+")
#: Short pieces set apart.
PIECES = re.compile(rf"{_ANY}{{1,2}}(?:[._-]{_ANY}{{1,2}}){{2,}}").fullmatch
#: Signs among letters or in place of a last s, and letters repeated three times or more.
DISGUISED = re.compile(
    rf"{_LETTER}[{_SYMBOLS}]+{_LETTER}|[{_SYMBOLS}]{_LETTER}|({_LETTER})\1\1|{_LETTER}\${{1,2}}(?!\$)").search
#: A word with signs in place of its last letters, or with a number behind it.
ENDING = re.compile(rf"{_LETTER}{{3}}[0-9@$€]{{1,2}}\Z").search
#: Letters that are searched together; longer runs are cut.
TOGETHER = 100
#: A quick look for what the patterns above could match.
HAS_SPACED = re.compile(r" \S \S \S(?!\S)").search
LONG_REPEAT = re.compile(r"(.)\1\1").search
PUNCTUATION = ".,;:?!()\"'#%&*"
WORDS = re.compile(rf"{_LETTER}+")
STEM_LENGTHS = (4, 5, 6, 7)

#: Log probabilities of the channel: a look-alike, a sign kept, a repeat or separator dropped.
SWAPPED, KEPT, DROPPED = -1.0, -6.0, -0.5
#: And of a space that the writer meant, among letters set apart.
PARTED = -2.0

#: Character classes of the model: 0 for the end of a word, a to z, and all other letters.
CLASSES = 28


def _class(letter: str) -> int:
    code = ord(letter) - 96
    return code if 0 < code < 27 else 27 if letter.isalpha() else 0


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(256, np.int64)
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[192:256] = 27  # the first byte of a letter outside ASCII
    total = np.zeros(CLASSES**3, np.int64)
    for batch in batches:
        data, offsets = text_buffers(batch.column(0))
        for start in range(int(offsets[0]), int(offsets[-1]), 4_000_000):
            piece = data[start: min(start + 4_000_000, int(offsets[-1]))]
            codes = table[piece[(piece < 128) | (piece >= 192)]]
            if len(codes) > 2:
                total += np.bincount((codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["triple", "n"])


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each character class after the two before it, from all texts."""
    counts = np.zeros(CLASSES**3)
    partial = documents.select(text_of()).mapInArrow(lean(_count_characters), "triple int, n long")
    for triple, n in partial.groupBy("triple").agg(F.sum("n")).collect():  # at most CLASSES ** 3 rows
        counts[triple] = n
    three = counts.reshape(CLASSES, CLASSES, CLASSES)
    two, one = three.sum(0), three.sum((0, 1))
    p1 = (one + 1) / (one.sum() + CLASSES)
    p2 = (two + 20 * p1) / (two.sum(1, keepdims=True) + 20)
    p3 = (three + 5 * p2) / (three.sum(2, keepdims=True) + 5)
    return np.log(p3)


def restore(segment: str, model: list) -> str:
    """The likeliest plain reading of a lower-case segment that looks disguised."""
    letters = re.sub(r"[ ._-]", "", segment)
    parts = (letters[i: i + TOGETHER] for i in range(0, len(letters), TOGETHER))
    return "".join(_likeliest(part, " " in segment, model) for part in parts)


def _likeliest(letters: str, spaced: bool, model: list) -> str:
    # Paths by their last two classes: log probability, and the text read so far.
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for i, sign in enumerate(letters):
        options = [(sign, 0.0 if sign.isalpha() else KEPT)]
        options += [(letter, SWAPPED) for letter in LOOKALIKES.get(sign, "")]
        ahead: dict[tuple[int, int], tuple[float, str]] = {}

        def offer(state: tuple[int, int], score: float, text: str) -> None:
            if score > ahead.get(state, (-math.inf,))[0]:
                ahead[state] = (score, text)

        for (a, b), (score, text) in paths.items():
            for letter, cost in options:
                c = _class(letter)
                offer((b, c), score + cost + model[a][b][c], text + letter)
                if spaced and i:
                    offer((0, c), score + cost + PARTED + model[a][b][0] + model[b][0][c], f"{text} {letter}")
            if i and sign == letters[i - 1]:
                offer((a, b), score + DROPPED, text)
        paths = ahead
    return max(((score + model[a][b][0], text) for (a, b), (score, text) in paths.items()), default=(0, letters))[1]


class Reader(dict):
    """The words that lower-case tokens stand for, once restored; kept for later texts."""

    LIMIT = 300_000

    def __init__(self, characters: np.ndarray):
        super().__init__()
        self.model = characters.tolist()

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= self.LIMIT:
            self.clear()
        core = token.strip(PUNCTUATION)
        plain = core.isalpha() and not LONG_REPEAT(core)
        self[token] = found = self.kept([core] if plain else WORDS.findall(self.plain_token(token)))
        return found

    def kept(self, words: list[str]) -> tuple[str, ...]:
        return tuple(words)

    def plain_token(self, token: str) -> str:
        """A lower-case token with its disguised segments restored."""
        core = token.strip(PUNCTUATION)
        if core.isalpha() and not LONG_REPEAT(core):
            return token
        return RUN.sub(lambda run: self.plain_run(run[0]), token)

    def plain_run(self, run: str) -> str:
        """A run with what is disguised restored; a word with signs at its end is given in both readings."""
        core = run.strip("._-")
        if PIECES(core):
            return run.replace(core, restore(core, self.model))

        def plain(part: re.Match) -> str:
            text = part[0].rstrip("!+|*")
            if DISGUISED(text):
                return restore(text, self.model) + part[0][len(text):]
            return f"{part[0]} {restore(text, self.model)}" if ENDING(text) else part[0]

        return SOLID.sub(plain, run)

    def joined(self, text: str) -> str:
        """A lower-case text in which letters set apart by spaces are words again."""
        if HAS_SPACED(" " + text):
            return SPACED.sub(lambda found: restore(found[0], self.model), text)
        return text

    def plain(self, text: str) -> str:
        """A text in lower case with all that is disguised restored."""
        return re.sub(r"\S+", lambda token: self.plain_token(token[0]), self.joined(text.lower()))

    def words(self, text: str) -> set[str]:
        """The distinct words of a text, restored."""
        return set().union(*map(self.__getitem__, set(self.joined(text.lower()).split())))


@dataclass
class ToxicityModel:
    """Stems with the share of toxic texts among those that hold them."""

    characters: np.ndarray
    stems: dict[str, float] = field(default_factory=dict)
    base: float = 0.0  # share of toxic texts among those without any stem

    def scorer(self) -> Callable[[str], float]:
        """A function from a text to its score between 0 and 1."""
        stems = self.stems
        lengths = sorted({len(stem) for stem in stems if stem[-1] != "$"})

        class Stems(Reader):
            def kept(self, words: list[str]) -> tuple[str, ...]:
                return tuple(
                    f for word in words for f in (word + "$", *(word[:n] for n in lengths if len(word) > n)) if f in stems)

        read = Stems(self.characters)
        return lambda text: 1 - (1 - self.base) * math.prod(1 - stems[stem] for stem in read.words(text))


def _features(words: set[str]) -> set[str]:
    return {word + "$" for word in words} | {word[:n] for n in STEM_LENGTHS for word in words if len(word) > n}


def learn_stems(toxic: list[set[str]], clean: list[set[str]], toxic_share: float) -> tuple[dict[str, float], float]:
    """Stems that together tell the toxic word sets from the clean ones, and the base rate.

    Candidates are those whose link with toxicity is too strong for chance, given their
    number. They are taken one by one, each the one that covers most toxic texts not yet
    covered; then come those that were not needed for these texts but are in more than 2 %
    of them, and may be alone in others. Rarer ones can be the chance words of a text that
    has many near copies.
    """
    toxic = [set(words) for words in {frozenset(words) for words in toxic}]  # copies are no further proof
    counts = Counter(f for words in toxic for f in _features(words))
    tried = len(counts)
    held = {f: n for f, n in counts.items() if n >= 3}
    among_clean = Counter(f for words in clean for f in _features(words) if f in held)
    weight = (1 - toxic_share) / toxic_share * len(toxic) / max(len(clean), 1)

    def share(f: str) -> float:
        """Of the texts with this feature, those that are toxic; one more clean text is assumed."""
        return held[f] / (held[f] + weight * (among_clean[f] + 1))

    def surprise(f: str) -> float:
        """Twice the log likelihood ratio of the feature's counts in both classes."""
        a, b = held[f], among_clean[f]
        p = len(toxic) / (len(toxic) + len(clean))
        return 2 * (a * math.log(a / ((a + b) * p)) + (b * math.log(b / ((a + b) * (1 - p))) if b else 0))

    good = {f for f in held if share(f) > 0.8 and surprise(f) > 2 * math.log(tried)}
    open_texts = [hits for words in toxic if (hits := _features(words) & good)]
    without = len(toxic) - len(open_texts)
    stems: dict[str, float] = {}
    while open_texts:
        left = Counter(f for hits in open_texts for f in hits)
        best = max(left, key=lambda f: (left[f] * (2 * share(f) - 1), len(f), f))
        stems[best] = share(best)
        open_texts = [hits for hits in open_texts if best not in hits]
    for f in sorted(good, key=lambda f: (-surprise(f), -len(f), f)):
        implied = any(f[:n] in stems for n in STEM_LENGTHS) or any(s.startswith(f) for s in stems)
        if held[f] > 0.02 * len(toxic) and not implied:
            stems[f] = share(f)
    clear = sum(not (_features(words) & stems.keys()) for words in clean)
    return stems, min(0.4, (without + 0.5) / (without + 0.5 + weight * (clear + 0.5)))


def fit(documents: DataFrame, labels: DataFrame, max_labels: int = 3_000) -> ToxicityModel:
    """Learn a model from all texts and from labels (``doc_id``, ``toxic``).

    At most ``max_labels`` labels of each class are used, chosen by a hash of the id.
    Labels without a value, and those of texts that are missing, are left out. Without
    toxic labels every text scores the same low value.
    """
    model = ToxicityModel(character_model(documents))
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    totals = dict(known.groupBy("toxic").count().collect())
    if not totals.get(1):
        return model
    order = F.xxhash64("doc_id")
    sample = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(max_labels) for k in (0, 1)]
    chosen = F.broadcast(sample[0].unionByName(sample[1]))  # 2 * max_labels rows at most
    texts = documents.select("doc_id", text_of().alias("text")).join(chosen, "doc_id")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader(model.characters)
        for batch in batches:
            found = [sorted(read.words(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             ["toxic", "words"])

    sets: dict[int, list[set[str]]] = {0: [], 1: []}
    for toxic, found in texts.mapInArrow(lean(words), "toxic int, words array<string>").toLocalIterator():
        sets[toxic].append(set(found))
    model.stems, model.base = learn_stems(sets[1], sets[0], totals[1] / sum(totals.values()))
    return model


def toxicity(model: ToxicityModel, column: str = "text") -> Column:
    """The score of a text column: 0 to 1, higher where toxic is likelier; null is empty."""

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for part in texts:
            yield pd.Series([of(text) for text in part], dtype="float64")

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from lean(scores)(texts)

    return score(text_of(column))
