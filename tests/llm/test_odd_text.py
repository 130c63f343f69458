"""Pages and words that are put together in unusual ways. All of them are made up for these tests."""

import random
import time

import numpy as np
import pytest

from textflow.llm import html_text, toxicity
from textflow.llm.memo import Memo

WEIGHTS = html_text.Weights(0.3, -4.0)
ARTICLE = "".join(f"<p>{' '.join(f'{part}{i}' for i in range(40))}</p>" for part in ("one", "two", "three"))
MENU = "<nav><a href='/'>Home</a> <a href='/news'>News</a></nav>"
COMMENTS = f"<div class='comments'><p>{'what a comment ' * 100}</p></div>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>t</title></head><body>{MENU}{ARTICLE}{COMMENTS}</body></html>",
    f"<html><head><title>t</title><meta charset=utf-8><body>{MENU}{ARTICLE}{COMMENTS}",
    f"<div class='has-sidebar'>{MENU}{ARTICLE}<div class='sidebar'><p>see also other things</p></div></div>{COMMENTS}",
    f"<div class='page-sidebar'><div class='social'>{MENU}{ARTICLE}</div></div>{COMMENTS}",
    f"<form id='aspnetForm'>{MENU}{ARTICLE}{COMMENTS}</form>",
    f"{MENU}<article class='social-news'>{ARTICLE}</article>{COMMENTS}",
])
def test_articles_in_wrappers_named_like_asides(page):
    words = html_text.main_text(page, WEIGHTS).split()
    assert words == [f"{part}{i}" for part in ("one", "two", "three") for i in range(40)]


def test_best_run_of_blocks_equals_all_runs():
    rng = random.Random(4)
    for _ in range(50):
        blocks = [(rng.randint(1, 30), rng.random() < 0.5) for _ in range(12)]
        page = "".join(f"<p>{'<a href=x>' if linked else ''}{f'w{i} ' * n}</p>{'</a>' if linked else ''}"
                       for i, (n, linked) in enumerate(blocks))
        scores = [0.3 * n - 4 * linked for n, linked in blocks]
        best = max(sum(scores[a:b]) for a in range(12) for b in range(a, 13))
        found = {int(word[1:]) for word in html_text.main_text(page, WEIGHTS).split()}
        assert found == set(range(min(found, default=0), max(found, default=-1) + 1))
        assert sum(scores[i] for i in found) == pytest.approx(best)


@pytest.mark.parametrize("part", ['<a "', '<a href="x" ', "<b ", '<a ">', "</", "<!", "<script", "<div>", "<p>word "])
def test_pages_are_read_in_linear_time(part):
    begun = time.process_time()
    html_text.main_text(part * 20_000, WEIGHTS)
    assert time.process_time() - begun < 4


def test_words_with_signs_in_place_of_letters():
    # A character model in which all letters are equally likely.
    read = toxicity.Reader(np.full((28, 28, 28), -3.3))
    assert {"nitwi", "nitwit"} <= read.words("You nitwi7!")
    assert "word" in read.words("w.o.r.d") and "plain" in read.words("plain")


@pytest.mark.parametrize("token", ["1" * 100_000, "a1" * 20_000, "a.b" * 30_000 + "zz", "ab7" * 20_000])
def test_long_tokens_are_read_in_linear_time(token):
    begun = time.process_time()
    toxicity.Reader(np.full((28, 28, 28), -3.3)).words(token)
    assert time.process_time() - begun < 4


def test_tables_of_learned_values_are_bounded():
    memo = Memo(lambda keys: [key.encode() for key in keys], limit=1_000_000)
    for i in range(200):
        # Long keys, as texts without spaces make them, and short ones.
        keys = {f"{i} {k} " + "字" * 5_000 for k in range(20)} | {f"{i}.{k}" for k in range(200)}
        memo.learn(keys)
        assert all(memo[key] == key.encode() for key in keys)
        assert memo.size < 1_100_000
    assert len(memo) < 10_000 and sum(len(key) > 48 for key in memo) == 20
