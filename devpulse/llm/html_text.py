"""Extract the main text of web pages.

A page is read as a stream of parser events.  Block elements cut it into lines,
and every line gets its text-to-tag ratio: running text has long stretches
between tags, menus and link lists have short ones.  The ratios are smoothed
with a Gaussian along the page, so that a short line among long ones counts with
its neighbours, and lines above the threshold form the content cluster.  The
article is the innermost element that holds the whole cluster, and every line of it
is kept, short ones too, except for furniture: menus, page headers, footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments.  If article
or main elements hold most of the cluster, only lines inside them count.

Furniture is known by its element, or by a class, id or role that consists of such words
alone.  Outside article elements, lines that are little
but links are menus, and the article is the whole part of the page that holds the cluster.

White space inside a line becomes one space and lines are joined by a line
break.  Null and empty pages give an empty text.  Every input row gives one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
FURNITURE = set(
    "aside audio button canvas datalist dialog embed footer form iframe input map menu nav noscript object "
    "script select style svg template textarea title video".split()
)
#: Words that make a class, id or role name furniture.
MARKS = set(
    "ad ads advert adverts advertisement advertising alert alerts banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription widget widgets".split()
)
#: The same for what readers write.
COMMENTS = set("comment comments disqus replies reply respond responses".split())
#: Words that may stand beside them, as in ``site-footer``.  Any other word, as in ``has-sidebar``
#: or ``search-methods``, means that the name says something else.
BESIDE = set(
    "area articles bar block body bottom box btn button buttons container count desktop fixed form global group header icons inner "
    "item items left link links list main message mobile outer overlay page panel policy post posts primary right secondary "
    "section site slot sticky stories text thread toggle top unit wrap wrapper zone".split()
)
#: Words that also head sections of articles, whose ids are named after them.
TOPICS = set("advertising alerts consent cookies login navigation notice notices related search share sharing social".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COPYRIGHT = re.compile(r"\W*(?:\u00a9|\(c\)\s|copyright\b)", re.IGNORECASE)
#: Elements whose text is one article, if they hold the content cluster.
ARTICLES = {"article", "main"}
#: Elements that are parts of an article, never all of it.
PARTS = set("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
#: What an element closes when it starts inside it without an end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LIMITS = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}
_WIDTH = 2.0
#: A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[!/a-zA-Z][^<>]*\Z")


def mark_of(attrs: list[tuple[str, str | None]], in_article: bool) -> str:
    """Whether names of an element mark it as furniture ("mark"), as comments ("comments"), or not ("")."""
    for key, value in attrs:
        if key not in ("class", "id", "role") or not value:
            continue
        for name in value.split():
            words = {word.lower() for word in _WORDS.findall(name)}
            marks = words & MARKS - (TOPICS if key == "id" and in_article else set())
            if words & COMMENTS and words <= COMMENTS | MARKS | BESIDE:
                return "comments"
            if marks and words <= marks | BESIDE:
                return "mark"
    return ""


class PageLines(HTMLParser):
    """Cuts a page into lines: their text, tags, links and enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.ratios: list[float] = []
        self.parents: list[int] = []
        #: Characters within links, and the number of links, per line.
        self.linked: list[tuple[int, int]] = []
        #: All elements that can enclose lines: (tag, enclosing element, mark).
        self.elements: list[tuple[str, int, str]] = [("", -1, "")]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.held: list[str] = []
        self.tags = self.links = self.link_chars = 0
        self.in_link = False

    def end_line(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            self.texts.append(text)
            self.ratios.append(len(text) / max(1, self.tags))
            self.parents.append(self.open[-1][1])
            self.linked.append((self.link_chars, self.links))
        self.held.clear()
        self.tags = self.links = self.link_chars = 0

    def close_to(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        in_article = any(name in ARTICLES for name, *_ in self.open)
        if tag in INLINE:
            self.tags += 1
            if tag == "br":
                self.held.append(" ")
            elif tag == "a":
                self.in_link = True
                self.links += 1
            if tag not in VOID and mark_of(attrs, in_article):
                self.open.append((tag, self.open[-1][1], True))
            return
        self.end_line()
        self.tags = 1
        self.close_to({"p"}, _LIMITS)
        if tag in CLOSES:
            self.close_to(CLOSES[tag], _LIMITS)
        if tag in VOID:
            return
        _, parent, hidden = self.open[-1]
        mark = "" if tag in ("html", "body", "main") else mark_of(attrs, in_article)
        if tag == "article" and mark == "mark":
            mark = ""
        hidden = hidden or tag in FURNITURE or (tag == "header" and not in_article) or any(k == "hidden" for k, _ in attrs)
        if tag not in PARTS or mark:
            self.elements.append((tag, parent, mark))
            parent = len(self.elements) - 1
        self.open.append((tag, parent, hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.in_link = False
            if any(name == tag for name, *_ in self.open[-3:]):
                self.close_to({tag}, _LIMITS)
            return
        self.end_line()
        self.close_to({tag})

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.held.append(data)
            if self.in_link:
                self.link_chars += len("".join(data.split()))


def content_lines(ratios: list[float]) -> np.ndarray:
    """Which lines belong to the content cluster: smoothed ratio above the threshold,
    which is the mean less half a standard deviation."""
    values = np.asarray(ratios)
    reach = np.arange(-int(3 * _WIDTH), int(3 * _WIDTH) + 1)
    kernel = np.exp(-0.5 * (reach / _WIDTH) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[len(reach) // 2 :][: len(values)]
    smooth = np.convolve(values, kernel)[len(reach) // 2 :][: len(values)] / weight
    return smooth >= smooth.mean() - 0.5 * smooth.std()


def _inherited(own: np.ndarray, elements: list[tuple[str, int, str]]) -> np.ndarray:
    """Which elements have the property themselves or from one that encloses them."""
    found = own.copy()
    for i in range(1, len(found)):  # enclosing elements come first
        found[i] |= found[elements[i][1]]
    return found


def _sums(values: np.ndarray, elements: list[tuple[str, int, str]]) -> np.ndarray:
    """Values of the elements with those of everything they enclose."""
    total = values.copy()
    for i in range(len(total) - 1, 0, -1):
        total[elements[i][1]] += total[i]
    return total


def hidden_elements(elements: list[tuple[str, int, str]], sizes: np.ndarray) -> np.ndarray:
    """Which elements are hidden by their names, given the text directly inside each.

    A marked element that holds the page's only article is a wrapper, and so is one with most
    of the text of a page without any article element; only comments can be that long."""
    marked = np.array([mark != "" for *_, mark in elements])
    articles = np.array([tag in ARTICLES and not mark for tag, _, mark in elements])
    if not (articles & ~_inherited(marked, elements)).any():
        wrappers = _sums(articles.astype(int), elements) > 0
        if not articles.any():
            long = _sums(sizes, elements) > 0.5 * sizes.sum()
            wrappers = long & np.array([mark != "comments" for *_, mark in elements])
        marked &= ~wrappers
    return _inherited(marked, elements)


def _menus(page: PageLines, within: np.ndarray) -> np.ndarray:
    """Lines outside articles that are menus or copyright notices without saying so: those of
    elements that hold little but links, and lines of several links at either end."""
    sizes = np.array([len("".join(text.split())) for text in page.texts])
    links, counts = np.array(page.linked).T
    parents = np.array(page.parents)
    free = ~within[parents]
    shares = np.bincount(parents, links, len(within)) / np.maximum(1, np.bincount(parents, sizes, len(within)))
    listed = np.bincount(parents, counts, len(within))
    found = free & (shares[parents] > 0.6) & (listed[parents] > 1)
    found |= free & np.array([_COPYRIGHT.match(text) is not None for text in page.texts])
    prose = np.flatnonzero(~found & (links < 0.6 * sizes))
    if len(prose):
        places = np.arange(len(sizes))
        found |= free & (counts > 1) & (links >= 0.6 * sizes) & ((places < prose[0]) | (places > prose[-1]))
    return np.zeros_like(found) if found.all() else found


def main_text(html: str | None) -> str:
    """The article text of one page."""
    if not html:
        return ""
    page = PageLines()
    page.feed(_CUT_TAG.sub("", html))
    if page.rawdata.startswith("<!--"):  # a comment without an end reaches to the end of the page
        page.rawdata = ""
    page.close()
    page.end_line()
    if not page.texts:
        return ""
    elements, parents = page.elements, np.array(page.parents)
    sizes = np.array([len(text) for text in page.texts])
    articles = np.array([tag in ARTICLES for tag, *_ in elements])
    hidden = hidden_elements(elements, np.bincount(parents, sizes, len(elements)))
    shown = ~hidden[parents] & ~_menus(page, _inherited(np.array([tag == "article" for tag, *_ in elements]), elements))
    if not shown.any():
        return ""
    texts = [text for text, keep in zip(page.texts, shown, strict=True) if keep]
    parents, sizes = parents[shown], sizes[shown]
    within = _inherited(articles, elements)
    cluster = content_lines(np.array(page.ratios)[shown])
    marked = cluster & within[parents]
    if sizes[marked].sum() > 0.5 * sizes[cluster].sum():
        cluster = marked
    else:
        within[:] = True
    held = _sums(np.bincount(parents[cluster], minlength=len(within)), elements)
    whole = np.array([tag not in PARTS for tag, *_ in elements])
    root = int(np.flatnonzero((held == held[0]) & whole)[-1])
    outer = root
    while outer > 0 and elements[outer][0] not in ARTICLES:
        outer = elements[outer][1]
    while not outer and elements[root][1] > 0 and elements[elements[root][1]][0] not in ("html", "body"):
        root = elements[root][1]  # without an article element, all of the page's part that holds the cluster
    inside = np.zeros(len(held), bool)
    inside[outer or root] = True
    inside = _inherited(inside, elements)
    return "\n".join(text for text, parent in zip(texts, parents, strict=True) if inside[parent] and within[parent])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py()) for html in batch["html"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string")
