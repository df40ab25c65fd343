"""Main text of web pages by a conditional random field over the page's blocks of text.

A page becomes a sequence of leaf blocks.  Each block is described by the tags, classes and ids
of the elements around it and by its text (length, links, punctuation).  A linear-chain model
trained on labelled pages marks the article's blocks; neighbouring blocks support each other.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.chain import Chain, Layout, fit

SLOTS = 1 << 14
TRAINING_PAGES = 400

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|title|svg|iframe|textarea)(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
# The values of class, id and role; quoted values of other attributes are passed over.
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))"
                    r"|=\s*(?:\"[^\"]*\"|'[^']*')", re.I)
_WORD = re.compile(r"[a-zA-Z]{2,}")
# Elements that belong to the text around them.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing: they end where the next one of their kind starts.
_SELF_CLOSING = frozenset("p option h1 h2 h3 h4 h5 h6".split())
# The open items that a new item ends, with all that is open inside them, ...
_ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
# ... unless an element other than these is open in between.
_WITHIN_ITEMS = frozenset("address div p".split())
# The open parts of the same table that a new part ends, with all that is open inside them.
_CELLS = ("td", "th")
_SECTIONS = ("thead", "tbody", "tfoot", "tr", *_CELLS)
_TABLE_PARTS = {"td": _CELLS, "th": _CELLS, "tr": ("tr", *_CELLS),
                "thead": _SECTIONS, "tbody": _SECTIONS, "tfoot": _SECTIONS}


class _OpenElements:
    """The elements open at a place in a page, and where those of each tag are."""

    def __init__(self) -> None:
        self.tags = [""]
        self.features: list[frozenset[int]] = [frozenset()]
        self._walls = [0]  # for each: the last element up to it that is not in _WITHIN_ITEMS
        self._places: dict[str, list[int]] = {}

    def _last(self, tag: str) -> int:
        """The place of the innermost open element of a tag, or 0."""
        places = self._places.get(tag)
        return places[-1] if places else 0

    def _cut(self, place: int) -> None:
        for tag in self.tags[place:]:
            self._places[tag].pop()
        del self.tags[place:], self.features[place:], self._walls[place:]

    def close(self, tag: str) -> None:
        """End the innermost open element of a tag, if any, with all that is open inside it."""
        if place := self._last(tag):
            self._cut(place)

    def open(self, tag: str, features: frozenset[int]) -> None:
        """Start an element inside the open ones, after those that it ends."""
        if tag in _SELF_CLOSING and self.tags[-1] == tag:
            self._cut(len(self.tags) - 1)
        elif ended := _ITEMS.get(tag) or _TABLE_PARTS.get(tag):
            wall = self._last("table") if tag in _TABLE_PARTS else 0
            wall = wall or self._walls[-1]
            places = [p for p in map(self._last, ended) if p and p >= wall]
            if places:
                self._cut(min(places))
        around, place = self.features[-1], len(self.tags)
        self._walls.append(self._walls[-1] if tag in _WITHIN_ITEMS else place)
        self._places.setdefault(tag, []).append(place)
        self.tags.append(tag)
        self.features.append(around if features <= around else around | features)


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % (SLOTS - 1) + 1


@lru_cache(maxsize=100_000)
def _named_features(tag: str, names: str) -> frozenset[int]:
    return frozenset(map(_slot, {f"in {tag}", *(f"name {w.lower()}" for w in _WORD.findall(names))}))


def _element_features(tag: str, attributes: str) -> frozenset[int]:
    """Slots of a tag and of the words in its class, id and role."""
    return _named_features(tag, " ".join(map("".join, _NAMES.findall(attributes))).strip() if attributes else "")


def blocks(page: str | None) -> list[tuple[str, tuple[int, ...]]]:
    """(text, feature slots) of each block of text, in page order.

    Character references are decoded and white space becomes single spaces.  Comments, scripts,
    styles and the like hold no text.  Missing end tags and broken markup are tolerated.
    """
    found: list[tuple[str, tuple[int, ...]]] = []
    around = _OpenElements()
    parts: list[str] = []
    linked, in_link, own = 0, False, ""

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, _describe(text, linked, own, around.features[-1])))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    page, at = page or "", 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        closing = bool(m[2] or m[5])
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        if not tag:
            continue
        close_block()
        in_link = False
        if closing:
            own = ""
            around.close(tag)
            continue
        own = tag
        if tag not in _VOID:
            around.open(tag, _element_features(tag, m[4] or m[7] or ""))
    add(page[at:])
    close_block()
    return found


def _describe(text: str, linked: int, own: str, around: frozenset[int]) -> tuple[int, ...]:
    size = len(text)
    names = [f"own {own}", f"size {min(size, 2000).bit_length()}", f"links {min(4 * linked // size, 4)}",
             f"sentence {text[-1] in '.!?:;…'}", "block"]
    return (*map(_slot, names), *sorted(around))


def _table(rows: list[tuple[int, ...]]) -> np.ndarray:
    """Slots of each row, padded with slot 0."""
    width = max(map(len, rows), default=1)
    out = np.zeros((len(rows), width), dtype=np.int32)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


_MAIN = "\x01"  # starts the text of an article's blocks in labelled pages
# Layouts of the labelled pages: elements that hold an article, and everything else on a page.
_ARTICLES = ("article", 'div class="content"', 'div class="post-body"', 'div id="article"', "main",
             'section class="story"', 'div class="entry-content"', 'div itemprop="articleBody" class="text"')
_LINK_LISTS = ("nav", 'div class="menu"', 'div id="navigation"', 'ul class="breadcrumbs"', "aside",
               'div class="related"', 'div class="sidebar"', 'div class="share social"', 'div class="tags"')
_NOTICES = ('div class="ad"', 'div class="advert"', 'div class="sponsored promo"', 'div class="cookie-notice"',
            'div id="banner"', 'aside class="widget"', 'div class="notice alert"', "header",
            'div class="newsletter subscribe"', "form", 'div class="sidebar"', 'div class="popup"')
_COMMENTS = ('div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div id="disqus"')
_ENDS = ("footer", 'div class="footer"', 'div id="footer" class="copyright legal"')


def labelled_page(rng: random.Random) -> str:
    """A made-up page in a random layout, with the article's blocks marked."""
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices("aeinorstldhu", k=rng.randint(2, 9)))
                        for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice((".", ".", ".", "", "?"))

    def inside(opening: str, content: str) -> str:
        return f"<{opening}>{content}</{opening.split()[0]}>"

    def links() -> str:
        return inside(rng.choice(_LINK_LISTS), "".join(
            f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 8))))

    def notice() -> str:
        text = words(3, 40)
        return inside(rng.choice(_NOTICES), inside("p", text) if rng.random() < 0.5 else text)

    def article() -> str:
        out = [f"<h1>{_MAIN}{words(2, 12)}</h1>"]
        for _ in range(rng.randint(1, 12)):
            tag = rng.choice(("p", "p", "p", "p", "p", "h2", "li", "blockquote"))
            link = f' <a href="/">{words(1, 3)}</a>' if rng.random() < 0.2 else ""
            out.append(inside(tag, _MAIN + words(1, rng.choice((3, 20, 120))) + link))
            if rng.random() < 0.08:
                out.append(rng.choice((links, notice))())
        text = inside(rng.choice(_ARTICLES), "".join(out))
        return inside('div class="page wrapper"', text) if rng.random() < 0.3 else text

    def comments() -> str:
        return inside(rng.choice(_COMMENTS), "".join(
            inside('div class="comment"', inside("p", words(2, 60))) for _ in range(rng.randint(1, 5))))

    before = [rng.choice((links, links, notice))() for _ in range(rng.randint(0, 4))]
    after = [rng.choice((links, notice, comments))() for _ in range(rng.randint(0, 3))]
    end = inside(rng.choice(_ENDS), "&copy; " + words(2, 30)) if rng.random() < 0.9 else ""
    return "<html><body>" + "".join([*before, article(), *after, end]) + "</body></html>"


def train(pages: int = TRAINING_PAGES, seed: int = 7) -> Chain:
    """Fit the block model on labelled pages in many layouts."""
    rng = random.Random(seed)
    rows, states, lengths = [], [], []
    for _ in range(pages):
        found = blocks(labelled_page(rng))
        lengths.append(len(found))
        rows += [slots for _, slots in found]
        states += [text.startswith(_MAIN) for text, _ in found]
    return fit(_table(rows), np.arange(len(rows)), np.array(states, dtype=np.int64), np.array(lengths),
               SLOTS, rounds=100)


def _extractor(model: Chain) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                pages = [blocks(page) for page in part.column("html").to_pylist()]
                lengths = np.array([len(p) for p in pages])
                scores = model.emissions(_table([slots for p in pages for _, slots in p]))
                states = iter(model.best_path(scores, Layout(lengths)).tolist())
                texts = [" ".join(text for text, _ in page if next(states)) for page in pages]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"])

    return run


def extract_main_text(pages: DataFrame, model: Chain | None = None) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html; others are ignored).

    text: the article's blocks in page order, joined by spaces; empty if the page has none, or
    if html is null or empty.  Repeated pages give repeated rows.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(_extractor(model or train()), "page_id long, url string, text string")
