"""Finding the main text of web pages.

A page is a sequence of blocks of text. Words score positive and blocks that are mostly
links, as in menus, negative; the best contiguous run of blocks is the article. One pass
finds it, as the best run that ends at a block either extends the one before or starts anew.
Short blocks without links, such as the items of a list, never count against a run.

The weights come from pages that mark their own article: they say how much likelier a block
is inside such marks than outside. They know a block only by its words and links, not by its
elements, so they hold for pages of other templates. Where a page marks an article, the marked
words count double and their links not against them; but the run decides, as a page may mark
no more than a teaser. Elements that say what they are (menus,
forms, adverts, comments and the like) are left out of the run's text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG_START = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
#: What follows a tag's name: signs, and values in quotes, which may hold any sign.
TAG_REST = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
#: Elements whose content is no markup.
RAW = {name: re.compile(rf"</{name}\s*>", re.I)
       for name in "script style title noscript template textarea iframe svg select".split()}
NAMED = re.compile(r"(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2"
    " h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article.
ASIDE = frozenset("aside button dialog footer form head label menu nav".split())
#: Parts of a class, id or role that say the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices outbrain pagination"
    " popup promo promoted recommended related replies search share sharing sidebar signup skip social sponsor sponsored"
    " subscribe taboola toolbar widget".split())
#: Of these, elements and names that a wrapper around the whole page may have as well.
WRAPPERS = ASIDE_NAMES - frozenset("comment comments consent cookie cookies disqus footer gdpr replies".split()) | {"form"}
#: A name that begins so says what a page has or lacks, not what the element is.
STATES = frozenset("enable has hide is no show with without".split())
#: Elements that stand in a page's head; any other one ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: A wrapper is taken for the page if it holds this many times the text outside of asides.
MOST = 4
#: Wrappers inside wrappers that are opened.
DEPTH = 8
MARKS = frozenset(["article", "main"])
MARK_NAMES = frozenset(["articlebody", "main"])
HREF = re.compile(r"(?:^|\s)href\s*=", re.I)

#: Blocks assumed besides those counted, so that a few pages can't mislead: their number,
#: and the words of each in an article and outside.
ASSUMED, ARTICLE_WORDS, OTHER_WORDS = 10, 20, 2
#: At least this share of an article's blocks, and of others, is taken to be mostly links, and
#: at least this share not: one template's habits say little about another's.
LEAST_SHARE = 0.05


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """The class, id and role values of a tag, whole and in their parts."""
    whole = {name.lower() for found in NAMED.findall(attributes) for name in "".join(found).split()}
    parts = [re.split(r"[-_]+", name) for name in whole]
    return whole, {part for own in parts if own[0] not in STATES for part in own}


class Token(NamedTuple):
    """A tag's name, or a text, and what it is inside of."""

    is_tag: bool
    value: str
    aside: int  # where the outermost aside around it begins, counted from 1; or 0
    marked: bool
    linked: bool


class Block(NamedTuple):
    """A block's text, and how many of its words are in links and in a marked article."""

    text: str
    words: int
    linked: int
    marked: int


class Weights(NamedTuple):
    """What a block's words and links add to the score of a run."""

    word: float
    mostly_links: float

    def score(self, block: Block) -> float:
        if 2 * block.marked > block.words:
            return 2 * self.word * block.words
        return self.word * block.words + self.mostly_links * (2 * block.linked > block.words)


def _scan(page: str) -> Iterator[tuple[int, str, str, str]]:
    """Texts (place, "", "", text) and tags (place, slash, name, attributes) of a page, in one pass.

    Markup that never ends is text, except comments, which then go on to the end.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while at < len(page):
        start = page.find("<", at)
        if start < 0 or start > last and not page.startswith("<!--", start):
            yield at, "", "", page[at:]
            return
        if start > at:
            yield at, "", "", page[at:start]
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = TAG_START.match(page, start)
        if not tag:
            if page[start + 1: start + 2] in ("!", "?", "/"):
                at = page.index(">", start) + 1
            else:
                yield start, "", "", "<"
                at = start + 1
            continue
        rest = TAG_REST.match(page, tag.end()) if quotes else None
        if rest:
            attributes, at = rest[1], rest.end()
        else:  # a quote is open to the end of the page: from here on, quotes mean nothing
            quotes, at = False, page.index(">", start) + 1
            attributes = page[tag.end(): at - 1]
        name = tag[2].lower()
        if name in RAW and not tag[1]:
            end = RAW[name].search(page, at)
            at = end.end() if end else len(page)
        else:
            yield start, tag[1], name, attributes


def _read(page: str, opened: set[int]) -> list[Token]:
    tokens, stack = [], [("", 0, False, False)]
    for place, slash, name, rest in _scan(page):
        if not name:
            tokens.append(Token(False, html.unescape(rest), *stack[-1][1:]))
            continue
        _, aside, marked, linked = stack[-1]
        if slash:  # of the elements around, the next with this name; far out, it is a stray tag
            depth = next((i for i in range(len(stack) - 1, max(len(stack) - 200, 0), -1) if stack[i][0] == name), 0)
            if depth:
                aside, marked, linked = stack[depth][1:]
                del stack[depth:]
        elif name not in EMPTY:
            if name in ("p", "li") and stack[-1][0] == name or stack[-1][0] == "head" and name not in HEAD:
                stack.pop()  # these end where the next one starts
                _, aside, marked, linked = stack[-1]
            whole, parts = _names(rest) if rest else (set(), set())
            marked = marked or name in MARKS or bool(whole & MARK_NAMES)
            if not aside and place + 1 not in opened:
                named = parts & ASIDE_NAMES if name not in ("html", "body", "main") else set()
                if name == "article":
                    named -= WRAPPERS
                if name in ASIDE or name == "header" and not marked or named:
                    aside = place + 1
            linked = linked or name == "a" and bool(HREF.search(rest))
            stack.append((name, aside, marked, linked))
        tokens.append(Token(True, name, aside, marked, linked))
    return tokens


def _may_wrap(page: str, place: int) -> bool:
    """Whether the aside that begins at a place may as well be a wrapper around the page."""
    tag = TAG_START.match(page, place - 1) if place else None
    if not tag:
        return False
    rest = TAG_REST.match(page, tag.end())
    reasons = _names(rest[1] if rest else "")[1] & ASIDE_NAMES | {tag[2].lower()} & ASIDE
    return bool(reasons) and reasons <= WRAPPERS


def read_page(page: str) -> list[Token]:
    """The tags and texts of a page: whether in an aside, in a marked article, in a link.

    Sites also wrap whole pages in elements that are named like asides. So one that holds
    nearly all text is opened, and only what is an aside inside of it counts as such.
    """
    opened: set[int] = set()
    for _ in range(DEPTH):
        tokens = _read(page, opened)
        sizes: dict[int, int] = {0: 0}
        for token in tokens:
            if not token.is_tag and not token.linked:
                sizes[token.aside] = sizes.get(token.aside, 0) + len(token.value.strip())
        wrapper = next((place for place in sorted(sizes, key=lambda place: -sizes[place])
                        if sizes[place] > MOST * sizes[0] and _may_wrap(page, place)), 0)
        if not wrapper:
            break
        opened.add(wrapper)
    return tokens


def blocks_of(tokens: list[Token], texts: list[bool]) -> list[Block]:
    """The blocks that hold words, from the tokens chosen by ``texts``."""
    blocks, parts, words, linked, marked = [], [], 0, 0, 0
    for token, chosen in zip([*tokens, Token(True, "p", False, False, False)], [*texts, False]):
        if not token.is_tag:
            if chosen:
                n = len(token.value.split())
                parts.append(token.value)
                words += n
                linked += n * token.linked
                marked += n * token.marked
        elif token.value in BLOCKS:
            if words:
                blocks.append(Block(" ".join("".join(parts).split()), words, linked, marked))
            parts, words, linked, marked = [], 0, 0, 0
        elif token.value in ("br", "td", "th"):
            parts.append(" ")
    return blocks


def count_marked(pages: DataFrame, column: str = "html") -> Weights:
    """Weights from the blocks inside and outside marked articles, of pages that have one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {True: [0, 0, 0], False: [0, 0, 0]}
        for batch in batches:
            for page in batch.column(0).to_pylist():
                tokens = read_page(page)
                if not any(token.marked for token in tokens):
                    continue
                for inside, total in totals.items():
                    texts = [t.marked and not t.aside if inside else not t.marked for t in tokens]
                    for block in blocks_of(tokens, texts):
                        total[0] += 1
                        total[1] += block.words
                        total[2] += 2 * block.linked > block.words
        yield pa.RecordBatch.from_pydict(
            {"inside": list(totals), **{name: [total[i] for total in totals.values()]
                                        for i, name in enumerate(("blocks", "words", "links"))}})

    partial = pages.select(F.coalesce(F.col(column), F.lit(""))).mapInArrow(
        count, "inside boolean, blocks long, words long, links long")
    totals = {inside: counts for inside, *counts in partial.groupBy("inside").agg(
        F.sum("blocks"), F.sum("words"), F.sum("links")).collect()}  # two rows

    def rates(inside: bool, assumed_words: int) -> tuple[float, float]:
        blocks, words, links = totals.get(inside, (0, 0, 0))
        share = (links + ASSUMED * (not inside)) / (blocks + ASSUMED)
        return (words + ASSUMED * assumed_words) / (blocks + ASSUMED), min(max(share, LEAST_SHARE), 1 - LEAST_SHARE)

    (long, links), (short, other_links) = rates(True, ARTICLE_WORDS), rates(False, OTHER_WORDS)
    long = max(long, 2 * short)
    # Log likelihood ratios, with the number of words in a block distributed geometrically.
    return Weights(math.log(long / (1 + long)) - math.log(short / (1 + short)),
                   math.log((1 + short) / (1 + long)) + min(0.0, math.log(links / other_links)))


def main_text(page: str, weights: Weights) -> str:
    """The article of a page: blocks in page order, with an empty line between them."""
    tokens = read_page(page)
    blocks = blocks_of(tokens, [not token.aside for token in tokens])
    best, best_run, score, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(blocks):
        score += weights.score(block)
        if score <= 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, best_run = score, (start, i + 1)
    return "\n\n".join(block.text for block in blocks[slice(*best_run)])


def page_text(weights: Weights, column: str = "html") -> Column:
    """The main text of an HTML column; empty for null, empty and text-free pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in pages], dtype=object)

    return extract(F.coalesce(F.col(column), F.lit("")))
