"""Each operator against a plain version of what it computes, on small rows with odd ones."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from textflow.llm import (
    exact_dedup, html_text, id_files, mixing, near_dedup, quality, substring_dedup, toxicity, unigram, word_pieces,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, copies string"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, and texts that are hardly any."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 120))) for _ in range(60)]
    base = rng.choices(vocabulary, k=200)
    for i in range(12):
        edited = list(base)
        for _ in range(i % 4):
            edited[rng.randrange(200)] = "new"
        texts.append(" ".join(edited))
    texts += [texts[0], texts[1].replace(" ", "\n\t"), " ".join(base[20:60]) + " " + texts[5], " ".join(["same"] * 50)]
    return [*texts, None, None, "", "  \n ", "one", "one two", "A B C D E", "a b c d e", "x\x85y \0 z", "long " * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, t, f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_mix_reaches_targets(documents, texts, nothing):
    mixed = mixing.mix_sources(documents, [3.0, 1.0, 2.0])
    rows = by_id(mixed)
    assert {k: row["size"] for k, row in rows.items()} == {k: len(WORD.findall(t)) for k, t in texts.items()}
    sources = sorted({row.source for row in rows.values()}, key=lambda s: (s is None, s or ""))
    size = {s: sum(r["size"] for r in rows.values() if r.source == s) for s in sources}
    weight = {s: [3.0, 1.0, 2.0][i % 3] for i, s in enumerate(sources)}
    low, high = 0.0, 1e9  # the amount for each unit of weight, by bisection
    for _ in range(200):
        amount = (low + high) / 2
        total = sum(min(2 * size[s], amount * weight[s]) for s in sources)
        low, high = (amount, high) if total < 1.5 * sum(size.values()) else (low, amount)
    for source in sources:
        own = [r for r in rows.values() if r.source == source]
        target = min(2 * size[source], low * weight[source])
        assert own[0].target == pytest.approx(target, rel=1e-6)
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - target) <= max(r["size"] for r in own) / 2 + 1
        assert all(0 <= r["copies"] <= 2 for r in own)
    assert by_id(mixing.mix_sources(documents, [3.0, 1.0, 2.0])) == rows
    assert mixing.emit_copies(mixed).count() == sum(row["copies"] for row in rows.values())
    assert mixing.mix_sources(nothing, [1.0]).count() == 0


def test_exact_copies(documents, texts, nothing):
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t) for k, t in texts.items()}
    groups = Counter(plain.values())
    for k, row in by_id(exact_dedup.find_copies(documents)).items():
        keep = min(i for i, t in plain.items() if t == plain[k])
        digest = hashlib.sha256(plain[k].encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, groups[plain[k]], keep == k, digest)
    twice = exact_dedup.drop_copies(documents.union(documents))
    assert twice.count() == len(groups) and twice.columns == documents.columns
    assert exact_dedup.find_copies(nothing).count() == 0


def test_digest_index_updates(spark):
    digests = [hashlib.sha256(bytes([i // 256, i % 256])).digest() for i in range(3000)]
    changes = "digest binary, keeper long, copies long"
    index = exact_dedup.update_index(
        exact_dedup.empty_index(spark), spark.createDataFrame([(d, i, 1) for i, d in enumerate(digests)], changes), 4)
    gone = [(d, 0, 0) for d in digests[:1000]]
    index = exact_dedup.update_index(index, spark.createDataFrame([*gone, (digests[2000], 7, 2)], changes), 4)
    live = {bytes(row.digest): (row.keeper, row.copies) for row in exact_dedup.live_digests(index).collect()}
    expected = {d: (i, 1) for i, d in enumerate(digests) if i >= 1000}
    assert live == expected | {digests[2000]: (7, 3)}


def test_near_copies(documents, texts, nothing):
    lower = str.maketrans("ABCDE", "abcde")
    sets = {}
    for k, text in texts.items():
        words = WORD.findall(text.translate(lower))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(min(len(words), 1), len(words) - 4))}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    rows = by_id(near_dedup.group_near_copies(documents, 0.85))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in rows.items()} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert near_dedup.drop_near_copies(documents, 0.85).count() == len(set(group.values()))
    assert near_dedup.group_near_copies(nothing).count() == 0


def test_near_copies_of_long_texts(spark):
    rng = random.Random(8)
    rows = []
    for n in (5_000, 10_000, 20_000) * 6:
        words = [f"w{rng.randrange(10**9)}" for _ in range(n + 4)]
        edited = list(words)
        for i in range(int(0.15 * n / 1.85 / 5)):  # each changes five shingles: 0.85 are shared, and hardly more
            edited[10 * i + 5] = "new"
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(edited))]
    groups = by_id(near_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 0.85))
    assert {k: row.component_id for k, row in groups.items()} == {k: k // 2 * 2 for k, _ in rows}


def test_repeated_passages(documents, texts, nothing):
    first = {}
    for k, text in texts.items():
        words = WORD.findall(text)
        for i in range(len(words) - 12):
            phrase = tuple(words[i:i + 13])
            first[phrase] = min(first.get(phrase, k), k)
    for k, row in by_id(substring_dedup.remove_repeats(documents)).items():
        words = WORD.findall(texts[k])
        cut = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < k for j in range(i, i + 13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in cut)
        assert (row.kept_text, row.n_words, row.n_removed) == (kept, len(words), len(cut))
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_quality_figures_and_verdicts(spark, documents, texts, nothing):
    for k, row in by_id(quality.judge(documents)).items():
        words = WORD.findall(texts[k])
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    good = [(i, " ".join(random.Random(i).choices(["alpha", "beta", "gamma", "delta"] * 9 + [f"w{'x' * j}" for j in range(9)], k=60)) + ".")
            for i in range(60)]
    bad = [(100 + i, re.sub(r"(\w)( |$)", r"\1%%%\2", text[:-1])) for i, text in good[:8]]
    judged = by_id(quality.judge(spark.createDataFrame(good + bad, "doc_id long, text string")))
    assert all((row.quality >= 0.5) == (k < 100) for k, row in judged.items())
    assert quality.judge(nothing).count() == 0


def test_toxicity_learns_and_restores(spark, nothing):
    # Made-up texts: neutral syllables, and one mild insult in those labelled toxic.
    rng = random.Random(2)
    plain = ["".join(rng.choices(["ta", "re", "no", "li"], k=3)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(plain, k=30) + ["nitwit"] * (i % 4 == 0))) for i in range(400)]
    documents = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    tests = ["the n1twit said", "n i t w i t", "nnnitwit", "N.I.T.W.I.T", "talino reno", "", None]
    asked = spark.createDataFrame(list(enumerate(tests)), "i int, text string")
    scores = [r.s for r in asked.select("i", toxicity.toxicity(model).alias("s")).orderBy("i").collect()]
    assert [score >= 0.5 for score in scores] == [True] * 4 + [False] * 3
    assert toxicity.fit(nothing, labels).stems == {}


def test_main_text(spark):
    # Made-up pages.
    marked = ("<body><nav><a href=x>Home</a></nav><article><h1>News &amp; more</h1><p>First <b>bo</b>ld\n text<p>Second"
              "<aside>Also read</aside><div class='comments'><p>I agree</p></div></article><footer>Imprint</footer>")
    bare = marked.replace("article", "div").replace("First", "First " + "and more words " * 10)
    pages = spark.createDataFrame(
        [(1, marked), (2, bare), (3, None), (4, ""), (5, "<script>if (a<b) x</script>")], "page_id int, html string")
    shares = html_text.count_marked(pages)
    found = {r.page_id: r.text for r in pages.select("page_id", html_text.page_text(shares).alias("text")).collect()}
    assert found[1] == "News & more\n\nFirst bold text\n\nSecond"
    assert "First and more words" in found[2] and not any(x in found[2] for x in ("Home", "Imprint", "agree", "Also"))
    assert found[3] == found[4] == found[5] == ""


@pytest.fixture(scope="module")
def page_weights(spark, data_root):
    return html_text.count_marked(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def test_main_text_of_unmarked_pages(page_weights):
    # Made-up pages, with another template than those that the weights come from.
    def text(words: int, name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(words))

    blocks = [("div", text(30, "a")), ("div", text(12, "b")), *(("li", text(2, f"c{i}x")) for i in range(40)),
              ("div", text(25, "d")), ("p", "<a href=/x>" + text(9, "e") + "</a> " + text(10, "f")), ("div", text(40, "g"))]
    links = "".join(f"<div><a href=/{i}>Topic {i}</a></div>" for i in range(12))
    article = "".join(f"<{tag}>{content}</{tag}>" for tag, content in blocks)
    plain = [re.sub("<.*?>", "", content) for _, content in blocks]
    page = f"<body><div>{links}</div><div>{article}</div><div>{links}</div></body>"
    assert html_text.main_text(page, page_weights).split("\n\n") == plain


def test_main_text_outside_the_marked_article(page_weights):
    # Made-up pages: one marks only a teaser, the other its article, whose headings are links.
    menu = "".join(f"<div><a href=/{i}>Topic {i}</a></div>" for i in range(12))
    story = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    divs = "".join(f"<div>{text}</div>" for text in story)
    teaser = f"<body><article><a href=/t>Read this too</a></article>{menu}<div>{divs}</div>{menu}"
    assert html_text.main_text(teaser, page_weights).split("\n\n") == story
    marked = f"<body>{menu}<article><h1><a href=/s>Story</a></h1>{divs}<h2><a href=/e>End</a></h2></article>{menu}"
    assert html_text.main_text(marked, page_weights).split("\n\n") == ["Story", *story, "End"]


def test_word_piece_counts(documents, texts, nothing):
    begin, inside = {"a", "ab", "abc", "b", "c", "d", "e", "é", "one"}, {"a", "b", "bc", "bcd", "c", "d", "e", "é", "ede"}

    def greedy(word: str) -> int:
        n, pieces = 0, begin
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            if not size:
                return 1
            word, pieces, n = word[size:], inside, n + 1
        return n

    counter = word_pieces.PieceCounter(begin, inside)
    for k, row in by_id(word_pieces.count_pieces(documents, counter)).items():
        words = WORD.findall(texts[k])
        assert (row.n_words, row.n_pieces) == (len(words), sum(map(greedy, words)))
    assert word_pieces.count_pieces(nothing, counter).count() == 0


def test_word_pieces_spell_every_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    begin, inside, spell_bytes = word_pieces.piece_vocabulary(path)
    counter, known = word_pieces.PieceCounter(begin, inside, spell_bytes), set(inside)

    def greedy(rest: str) -> int:
        n = 0
        while rest:
            size = next((k for k in range(len(rest), 0, -1) if rest[:k] in known), 0)
            n += 1 if size else len(rest[0].encode())
            rest = rest[size or 1:]
        return n

    rng = random.Random(4)
    letters = sorted(set().union(*inside)) + list("0123456789ñßαβ\U0001F9FF\u1200▁") * 50
    words = ["the", "2024", "31415926535", "ñandú", "\U0001F9FF", "a\U0001F9FFb", "x▁y", "▁", *(
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(3000))]
    assert [counter.count(word) for word in words] == [greedy("▁" + word) for word in words]
    assert counter.count("31415926535") > 5 and counter.count("\U0001F9FF") == 5


def test_token_files_round_trip(spark, documents, texts, nothing):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer, before = Tokenizer.from_str(content), 0
    rows = by_id(id_files.read_ids(spark, id_files.write_ids(documents, content, 2)))
    for k in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[k], add_special_tokens=False).ids, 2], "<u4").tobytes()
        row = rows[k]
        assert (row.start, row.n_tokens, bytes(row.ids), row.ids_crc32) == (before, len(ids) // 4, ids, zlib.crc32(ids))
        before += len(ids) // 4
    assert id_files.read_ids(spark, id_files.write_ids(nothing, content, 2)).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(40)] + [0])
    lengths = id_files.limited_lengths(counts)
    assert lengths.max() == id_files.MAX_BITS and lengths[-1] == 0
    assert sum(2.0**-x for x in lengths[:-1]) == 1.0
    assert id_files.limited_lengths(np.array([5, 5, 5, 5])).tolist() == [2, 2, 2, 2]


def test_unigram_pieces(documents, texts, nothing):
    pieces = ["", "▁", "a", "b", "c", "d", "ab", "abc", "▁a", "▁ab", "bcd", "cd", "▁▁"]
    scores = [0.0, -3.0, -4.0, -4.1, -4.2, -4.3, -5.0, -6.5, -3.5, -5.5, -6.0, -5.2, -2.0]
    model = unigram.UnigramModel([p.encode() for p in pieces] + [b""] * 256, scores + [0.0] * 256, list(range(13, 269)))
    known = dict(zip(pieces[1:], scores[1:]))

    def best(word: str) -> float:
        return max((known[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in known),
                   default=0.0 if not word else -math.inf)

    encoder = model.encoder()
    for word in ("abcd", "ab", "abcabc", "dcba", "aabbccdd"):
        ids = encoder.encode([word])[0]
        assert sum(scores[i] for i in ids) == pytest.approx(best("▁" + word))
    rows = by_id(unigram.encode_documents(documents, model))
    assert all(row.restored and len(row.pieces) == row.n_pieces for row in rows.values())
    assert {k for k, row in rows.items() if not row.n_pieces} == {k for k, text in texts.items() if not text}
    assert unigram.encode_documents(nothing, model).count() == 0
