"""The main text of web pages, as the maximum-scoring run of a page's words and tags.

A page is read once as a sequence of tags and texts. Tags score below zero. The
words of a text score by the elements around them: above zero where labelled
pages have their article, below zero in menus, adverts, comments and the like.
One linear scan then finds the contiguous run with the highest sum. Passages
inside it that score below zero by themselves, such as an advert between two
paragraphs, are left out. Where an element holds the whole run, the run grows to the
first and last text in it that score above zero: a byline or a closing table has more
tags than words, but belongs to the article.

A name such as "sidebar" or "widget" rules out the words in its element, unless
the element is a wrapper: one around the marked article or around most of the
page's words. <html> and <body> are around everything, so their names say nothing.

Labelled pages are those that mark their article with <article> or <main>. The
weights learnt from them are those of element names, classes and ids, so they
also serve pages without such marks.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments and declarations; elements whose content isn't text; tags; texts.
#: As in browsers, quotes count only after "=", and what is left open lasts until the end. So every character is read once.
_ATTRIBUTES = r"(?>[^>=]+|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(script|style|noscript|template|textarea|svg|iframe|select)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new one of these closes an open one of the same name.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_ARTICLE = frozenset(("article", "main"))
_PAGE = frozenset(("html", "body"))
#: Parts of an article, which don't hold one.
_PARTS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption header".split())
#: Elements nested deeper belong to the one around them. Browsers have such a limit too.
DEEPEST = 256
#: Elements that never hold article text; a form may be a wrapper.
_NEVER = frozenset("head title nav footer aside button dialog".split())
#: Parts of class names, ids and roles that stand for something other than the article.
_OTHER = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: An <article> with one of these names is an entry in a list beside the article.
_ENTRY = frozenset(".comment .comments .related .replies".split())
#: Words that are never article text count little, so that an advert of some length doesn't cut an article in two.
TAG, WORD, NEVER = -0.5, 0.5, -0.5
MOST = 2.0


class Element(NamedTuple):
    """An open element: its number on the page, its features, and whether it rules words out, unless it is a wrapper or in any case."""

    number: int
    features: tuple[str, ...]
    listed: bool
    never: bool


#: The elements around a text, the text, and whether a new block starts.
Node = tuple[tuple[Element, ...], str, bool]


def _features(name: str, attributes: str) -> tuple[str, ...]:
    parts = re.split(r"[^a-z0-9]+", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()) if attributes else ()
    return (name, *(f".{part}" for part in parts if part))


def _is_listed(feature: str) -> bool:
    return feature == "form" or feature[0] == "." and feature[1:] in _OTHER


def _element(number: int, name: str, attributes: str, around: list[tuple[str, Element]]) -> Element:
    if name in _PAGE:
        return Element(number, (), False, False)
    features = _features(name, attributes)
    # The header of an article belongs to it.
    never = name in _NEVER or name == "header" and all(open_name not in _ARTICLE for open_name, _ in around)
    return Element(number, features, any(map(_is_listed, features)), never)


def read_page(page: str) -> Iterator[Node]:
    """Tags and texts in order. Tags have no text. Elements left open are closed with the one around them."""
    around: list[tuple[str, Element]] = []
    path: tuple[Element, ...] | None = ()  # None: to be made anew
    for number, token in enumerate(_TOKEN.finditer(page)):
        _, closing, name, attributes, text = token.groups()
        if text:
            path = tuple(element for _, element in around) if path is None else path
            yield path, html.unescape(text), False
        elif name:
            name = name.lower()
            if closing:
                if any(name == open_name for open_name, _ in around):
                    path = None
                    while around.pop()[0] != name:
                        pass
            elif name not in _VOID:
                if name in _SELF_CLOSING and around and name in (open_names := [n for n, _ in around]):
                    inside = open_names[len(open_names) - open_names[::-1].index(name) :]
                    if all(n in _INLINE for n in inside):
                        del around[len(around) - len(inside) - 1 :]
                        path = None
                if len(around) < DEEPEST:
                    path = None
                    around.append((name, _element(number, name, attributes, around)))
            yield (), "", name not in _INLINE


def _wrappers(nodes: list[Node]) -> tuple[set[Element], set[Element]]:
    """Elements that rule nothing out although their names are listed: those around the marked article, and those around most words."""
    words: Counter[tuple[Element, ...]] = Counter()
    for _, same in groupby(nodes, key=lambda node: id(node[0])):
        same = list(same)
        if n := sum(len(text.split()) for _, text, _ in same):
            words[same[0][0]] += n
    if not any(element.listed or element.never for around in words for element in around):
        return set(), set()

    marked: Counter[tuple[Element, ...]] = Counter()
    for around, n in words.items():
        for at, element in enumerate(around):
            if element.features and element.features[0] in _ARTICLE and not any(e.listed or e.never for e in around[at + 1 :]):
                outer = around[: at + 1]
                # Only <main> can't be in a menu or footer: there, these were left open.
                if element.features[0] == "main" or _ENTRY.isdisjoint(element.features) and not any(e.never for e in outer):
                    marked[outer] += n
    ruling = lambda around: [e for e in around if e.listed or e.never]
    article = set(ruling(min(marked, key=lambda outer: (len(ruling(outer)), -marked[outer])))) if marked else set()

    large: set[Element] = set()
    while True:
        held, total = Counter(), 0
        for around, n in words.items():
            left = [e for e in ruling(around) if e not in article and e not in large]
            if not any(e.never for e in left):
                total += n
                if left:
                    held[left[0]] += n
        element, n = max(held.items(), key=lambda item: item[1], default=(None, 0))
        if 2 * n <= total:
            return article, large
        large.add(element)


def scored_features(page: str) -> Iterator[tuple[tuple[str, ...] | None, str, bool, tuple[Element, ...]]]:
    """Tags and texts in order, with the features to score a text by (None if an element rules it out) and the elements around it."""
    nodes = list(read_page(page))
    article, large = _wrappers(nodes)
    before, features = None, None
    for around, text, block in nodes:
        if around is not before:
            before = around
            ruled_out = any((e.listed or e.never) and e not in article and e not in large for e in around)
            features = None if ruled_out else tuple(f for e in around for f in e.features if e not in article or not _is_listed(f))
        yield features, text, block, around


def _holder(paths: Iterator[tuple[Element, ...]]) -> Element | None:
    """The innermost element around all given texts that can hold an article; None if only the page does."""
    common = list(next(paths, ()))
    for path in paths:
        while common and (len(path) < len(common) or path[len(common) - 1] is not common[-1]):
            common.pop()
    while common and common[-1].features and common[-1].features[0] in _PARTS:
        common.pop()
    return common[-1] if common and common[-1].features else None


def main_text(page: str, weights: dict[str, float]) -> str:
    """The page's article: white space runs become one space, and so do the ends of blocks."""
    nodes, scores, paths = [], [], []
    for features, text, block, around in scored_features(page):
        if text and not text.isspace():
            weight = NEVER if features is None else max(-MOST, min(MOST, WORD + sum(weights.get(f, 0.0) for f in set(features))))
            scores.append(weight * len(text.split()))
        else:
            scores.append(TAG if block else 0.0)  # tags inside a line, such as <b>, are free
        nodes.append((text, block))
        paths.append(around)
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, best_run = total, (start, at + 1)
    if holder := _holder(paths[at] for at in range(*best_run) if scores[at] > 0):
        inside = [at for at, path in enumerate(paths) if scores[at] > 0 and any(e is holder for e in path)]
        best_run = min(best_run[0], inside[0]), max(best_run[1], inside[-1] + 1)
    kept = []
    for (text, block), score in zip(nodes[slice(*best_run)], scores[slice(*best_run)], strict=True):
        kept.append(" " if block else text if score >= 0 else "")
    return " ".join("".join(kept).split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words inside and outside the marked article, by feature; without those that an element rules out anyway."""
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch.column(0).to_pylist():
            for features, text, _, _ in scored_features(page or ""):
                if features is not None and (n := len(text.split())):
                    marked = not _ARTICLE.isdisjoint(features)
                    # Long comments speak against their name, not against the paragraphs in them.
                    listed = () if marked else {*filter(_is_listed, features)}
                    for feature in listed or {*features, ""}:
                        (inside if marked else outside)[feature] += n
        names = list({*inside, *outside})
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside))], ["feature", "inside", "outside"]
        )


def learn_weights(pages: DataFrame, most_pages: int = 2000, most_features: int = 20_000) -> dict[str, float]:
    """Log-odds of a word being in the article, for each element name, class and id around it.

    Learnt from at most `most_pages` pages that mark their article, picked by a
    hash of the page, and kept for the `most_features` most frequent features.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("html").alias("place"))
    last = marked.select("place").orderBy("place").limit(most_pages).agg(F.max("place")).first()[0]
    sample = marked.where(F.col("place") <= F.lit(last)).select("html")
    counts = sample.mapInArrow(_count, "feature string, inside long, outside long").groupBy("feature")
    counts = counts.agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = {r.feature: (r.inside, r.outside) for r in counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "feature").limit(most_features).collect()}
    return log_odds(rows)


def log_odds(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Of (inside, outside) counts by feature, against those of all words (the empty feature); 0 for a feature without counts."""
    all_in, all_out = counts.get("", (0, 0))
    share = (all_in + 1) / (all_in + all_out + 2)
    usual = math.log(share / (1 - share))
    return {
        feature: round(math.log((inside + 10 * share) / (outside + 10 * (1 - share))) - usual, 3)
        for feature, (inside, outside) in counts.items()
        if feature
    }


def _extract(weights: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return run


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): its main text, empty if there is none, and the text's length in code points.

    A null page has no text. Every row gives a row; other columns are ignored.
    """
    extract = _extract(learn_weights(pages))
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
