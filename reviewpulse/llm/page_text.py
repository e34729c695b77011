"""Main text of web pages as a maximum-scoring subsequence.

A page is a sequence of blocks of text with the tags before each. Words score by the length of their
block, its share of links and whether it stands in an element that marks an article; tags score
negative. One linear scan finds the contiguous region with the largest sum. The weights are log odds
counted on pages that mark their article, both with that mark and without it, so pages without such
an element are scored as well.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that the weights are counted on at most.
LABELLED_PAGES = 2000
#: Elements whose content is never text, and elements that stand beside an article.
RAW = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "object", "canvas")
ASIDE = frozenset("nav header footer aside form button select dialog menu fieldset label option".split())
ARTICLE = frozenset(("article", "main"))
#: Words in class, id and role attributes that name things beside an article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe widget".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Words that make a name tell how a page is laid out, as in "has-sidebar", or what is told, as in "share-story".
LAYOUT = frozenset("has have no not with without hide show is layout wrapper container page story".split())
#: What a region's score counts for if it needs text whose names, and nothing else, speak against it.
NAMED = 0.25
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are often left open, so they never count as parents.
LEFT_OPEN = frozenset("p li h1 h2 h3 h4 h5 h6 tr td th dt dd".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))|<(?P<raw>" + "|".join(RAW) + r")\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*|[^>]*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A block's text and words, how many of these are links, the tags before it, and its part of the page.

    ``aside`` is "tag" or "name" if an element beside an article holds it, by what tells so. An article
    ends the marks of the elements around it; its blocks are then ``wrapped``.
    """

    text: str
    words: int
    links: int
    tags: int
    aside: str
    article: bool
    wrapped: bool

    @property
    def features(self) -> tuple[int, int]:
        """Length class and quarters of linked words."""
        return min(self.words.bit_length(), 7), 4 * self.links // self.words


@dataclass
class Weights:
    """Scores of a word by its place and the features of its block, and of a tag by its place.

    A place is "in" or "out" of the marked article, or "" on a page that marks none.
    """

    words: dict[tuple[str, int, int], float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def score(self, block: Block, place: str) -> float:
        word = self.words.get((place, *block.features))
        if word is None:
            word = 1.0 if place == "in" or not place and block.features[1] <= 1 else -1.0
        return block.words * word + block.tags * self.tags.get(place, -0.01)


def names_aside(attributes: str) -> bool:
    """Whether a class, id or role names a thing beside an article."""
    names = " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)).lower().split()
    return any(words & ASIDE_NAMES and not words & LAYOUT for words in (set(_NAME_WORD.findall(n)) for n in names))


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have words, in order; comments, scripts and the like are left out."""
    open_ = [("", "", False, False)]  # open elements: name, aside, article, wrapped
    found, runs, links, linked, at, tags = [], [], 0, False, 0, 0
    depth = Counter()  # open elements by name

    def close() -> None:
        nonlocal runs, links, tags
        if words := "".join(runs).split():
            found.append(Block(" ".join(words), len(words), min(links, len(words)), tags, *open_[-1][1:]))
            tags = 0
        runs, links = [], 0

    def add(text: str) -> None:
        nonlocal links
        runs.append(html.unescape(text))
        links += len(text.split()) if linked else 0

    # Behind the last ">" there are no tags, only text and perhaps a comment without an end.
    end, unfinished = page.rfind(">") + 1, False
    for token in _TOKEN.finditer(page, 0, end):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        unfinished = token["open_comment"] is not None or token["open_raw"] is not None
        name = (token["name"] or token["raw"] or "!").lower()
        if name == "a":
            linked = not token["end"]
        if name == "br":
            runs.append(" ")
        if not token["name"] or name in INLINE or name == "br":
            continue
        close()
        tags += 1
        if token["end"]:
            while depth[name]:
                last = open_.pop()[0]
                depth[last] -= 1
                if last == name:
                    break
        elif name not in VOID and name not in LEFT_OPEN:
            _, aside, article, wrapped = open_[-1]
            if name in ARTICLE:
                if not article:
                    aside, article, wrapped = "", True, bool(aside)
            elif name in ASIDE and not (name == "header" and article):
                aside = "tag"
            elif name not in ("html", "body") and names_aside(token["rest"]):
                aside = aside or "name"
            open_.append((name, aside, article, wrapped))
            depth[name] += 1
    if not unfinished:
        add(page[at:end] + page[end:].partition("<!--")[0])
    close()
    return found


def places(found: list[Block]) -> list[str]:
    """Where each block stands, see ``Weights``. Articles in elements beside an article count only if there are no others."""
    inside = [b.article and not b.aside and not b.wrapped for b in found]
    if not any(inside):
        inside = [b.article and not b.aside for b in found]
    return ["in" if i else "out" for i in inside] if any(inside) else [""] * len(found)


def fit_weights(pages: Iterable[str]) -> Weights:
    """Log odds of standing in the article, from pages that mark it; pages that don't are not used."""
    words, tags = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for page in pages:
        found = blocks(page)
        for b, place in zip(found, places(found)):
            for seen in (place, "") if place else ():
                words[place == "in"][(seen, *b.features)] += b.words
                tags[place == "in"][seen] += b.tags
    odds = lambda counts, k: math.log((counts[True][k] + 1) / (counts[False][k] + 1))
    # Tags cost little, as a last short line must not be lost. Text in the article never counts against a region, nor does text without links on a page that marks none.
    least = lambda place, links: 0.1 if place == "in" or not place and links <= 1 else -2
    most = lambda place: -0.1 if place == "out" else 2
    return Weights({k: max(least(k[0], k[2]), min(most(k[0]), odds(words, k))) for k in {**words[True], **words[False]}},
                   {k: max(-0.05, min(-0.01, odds(tags, k))) for k in {**tags[True], **tags[False]}})


def best_region(scores: list[float]) -> tuple[float, int, int]:
    """Sum, start and end of the contiguous scores with the largest sum; zeros if no sum is above 0."""
    best, total, start = (0.0, 0, 0), 0.0, 0
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best[0]:
            best = total, start, i + 1
    return best


def main_text(page: str | None, weights: Weights) -> str:
    """The article's blocks in page order, with an empty line between them; empty if the page has no text."""
    found = blocks(page or "")
    where = places(found)

    def region(asides: tuple[str, ...]) -> tuple[float, list[Block]]:
        seen = [(b, place) for b, place in zip(found, where) if b.aside in asides]
        total, start, end = best_region([weights.score(*s) for s in seen])
        # What stands between two parts of a marked article isn't a part of it.
        return total, [b for b, place in seen[start:end] if place != "out"]

    total, article = region(("",))
    if "in" not in where:
        # Names are only evidence: the region may hold what they speak against, at a lower score.
        named, looser = region(("", "name"))
        article = looser if NAMED * named > total else article
    return "\n\n".join(b.text for b in article or [b for b in found if not b.aside] or region(("", "name", "tag"))[1])


def labelled_pages(pages: DataFrame, limit: int = LABELLED_PAGES) -> list[str]:
    """At most ``limit`` different pages that mark their article, chosen by a hash of their id and content."""
    marked = (pages.where(pages["html"].rlike("(?i)<(article|main)[ >]"))
              .select(F.xxhash64(pages["page_id"], pages["html"]).alias("key"), pages["html"].alias("html")))
    # Only keys are sorted; pages are fetched for the chosen ones.
    chosen = marked.select("key").distinct().orderBy("key").limit(limit)
    return [r["html"] for r in marked.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"]).toLocalIterator()]


def extract(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    Weights are fitted on pages of the table that mark their article, unless given. A null or empty
    page, and one without words, has an empty text. Other columns are not read.
    """
    weights = weights or fit_weights(labelled_pages(pages))
    text = F.pandas_udf(lambda s: s.map(lambda page: main_text(page, weights)).astype(str), "string")
    return (pages.select(pages["page_id"], pages["url"], text(F.coalesce(pages["html"], F.lit(""))).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
