"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events into blocks: the text
between two block-level tags, with the number of tags it took. The ratios of
text to tags are smoothed with a Gaussian over neighbouring blocks and divided
into two clusters; the upper one marks the content. The main text is every
block of the smallest element that holds all of it, short ones included.

Elements made for menus, footers, forms and the like count as nothing but tags.
Words in a class or identifier are weaker: an element named after a sidebar,
comments or adverts is left out unless it holds the article itself.

Every page gets a row, repeated ones too. A null or empty page has an empty
text. Time and memory grow in proportion to the page, however deeply it nests.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Width of the Gaussian over blocks.
SMOOTHING = 1.0
#: Paragraphs with so much of the content decide alone where it lies; bare text in other boxes is then left out.
PARAGRAPH_SHARE = 2 / 3
#: A box with so many links, and so much of its text in them, is a menu.
MENU_LINKS, MENU_SHARE = 3, 0.6

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
BOXES = frozenset("article main section div td th body ul ol dl table".split())
MARKS = ("article", "main")
BOILERPLATE = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe label math menu nav noscript object script select style svg template textarea title video".split())
# Words in an element's class, identifier or role that tell what it is for.
PURPOSES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice popup promo promotion related respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words beside them in one name: it tells what an element has or how it is set, or names the heading of an article.
STATES = frozenset("closed disabled enabled free has hidden no open with without".split())
HEADINGS, ARTICLE_PARTS = frozenset(("header", "banner", "masthead")), frozenset("article content entry page post story".split())
# Elements that a start tag closes where their end tag was left out, and the elements that bound the search.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})),
}
_PART = re.compile(r"[^a-z]+")
_CUT_OFF = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class Block(NamedTuple):
    text: str
    tags: int
    linked: int
    element: int
    #: Whether the text stands in a box itself, not in a paragraph, heading or item.
    bare: bool


class Element(NamedTuple):
    name: str
    parent: int
    #: Left out for its name, or only if it doesn't hold the article.
    skipped: bool
    doubtful: bool


class PageBlocks(HTMLParser):
    """Collects the blocks of a page and the tree of its boxes, parents first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, False, False)]
        self.headings: list[int] = []
        self._open: list[tuple[str, int]] = [("", 0)]  # name, number of the box that it is or stands in
        self._names: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._linked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed, so they aren't counted."""
        return j

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            name = next((name for name, _ in reversed(self._open) if name not in INLINE), "")
            self.blocks.append(Block(text, max(1, self._tags), self._linked, self._open[-1][1], name in BOXES))
            self._tags = 0
        self._text.clear()
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self._end_paragraph()
            if tag in IMPLIED_ENDS:
                self._end_open(*IMPLIED_ENDS[tag])
        elif tag == "br":
            self._text.append(" ")
        self._tags += 1
        if tag in VOID:
            return
        skipped, doubtful = self._skips(tag), self._is_doubtful(tag, attrs)
        number = self._open[-1][1]
        if skipped or doubtful or tag in BOXES:
            if tag in INLINE:
                self.end_block()
            self.elements.append(Element(tag, number, skipped, doubtful))
            number = len(self.elements) - 1
        if tag == "h1":
            self.headings.append(number)
        self._open.append((tag, number))
        self._names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._tags += 1
        if not self._names[tag]:
            return
        if tag in INLINE:
            # Text marks end within their own block.
            for place in range(len(self._open) - 1, 0, -1):
                if self._open[place][0] == tag:
                    return self._close(place)
                if self._open[place][0] not in INLINE:
                    return
        while self._open[-1][0] != tag:
            self._close(len(self._open) - 1)
        self._close(len(self._open) - 1)

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if self._names["a"]:
            self._linked += len(data)

    def _close(self, place: int) -> None:
        """Close the open elements from a place on."""
        if self._open[place][1] != self._open[place - 1][1] or self._open[-1][1] != self._open[place][1]:
            self.end_block()
        for name, _ in self._open[place:]:
            self._names[name] -= 1
        del self._open[place:]

    def _end_paragraph(self) -> None:
        if self._names["p"]:
            self._end_open({"p"}, None)

    def _end_open(self, names: set[str], bounds: set[str] | None) -> None:
        """Close the innermost open element with one of the names, unless a bound comes first (by default any block)."""
        if not any(self._names[name] for name in names):
            return
        for place in range(len(self._open) - 1, 0, -1):
            name = self._open[place][0]
            if name in names:
                return self._close(place)
            if name in bounds if bounds is not None else name not in INLINE:
                return

    def _in_article(self) -> bool:
        return any(self._names[name] for name in MARKS)

    def _skips(self, tag: str) -> bool:
        return tag in BOILERPLATE or tag == "header" and not self._in_article()

    def _is_doubtful(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        for attribute, value in attrs:
            if value and attribute in ("class", "id", "role"):
                for name in value.lower().split():
                    words = set(_PART.split(name))
                    purposes = words & PURPOSES
                    if purposes <= HEADINGS and (words & ARTICLE_PARTS or self._in_article()):
                        continue
                    if purposes and not words & STATES:
                        return True
        return False


def content_blocks(ratios: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Flags the blocks in the upper of two clusters of smoothed ratios."""
    reach = int(3 * smoothing)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / smoothing) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(50):
        upper = smooth >= threshold
        if upper.all():
            break
        middle = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if abs(middle - threshold) < 1e-6:
            break
        threshold = middle
    return smooth >= threshold


def article_elements(page: PageBlocks) -> set[int]:
    """The elements that hold the article, whatever their classes say.

    The article is the main element and the article element that stand in the
    fewest doubtful elements, the longest if several do. In a doubtful element
    it must hold a first-level heading if the page has any, as comments don't.
    A page without either has it where the first heading and most of the text are.
    """
    elements = page.elements
    skipped, doubts, size = [False] * len(elements), [0] * len(elements), [0] * len(elements)
    for number, element in enumerate(elements):
        skipped[number] = element.skipped or skipped[element.parent]
        doubts[number] = element.doubtful + (doubts[element.parent] if number else 0)
    for block in page.blocks:
        size[block.element] += 0 if skipped[block.element] else len(block.text)
    for number in range(len(elements) - 1, 0, -1):
        size[elements[number].parent] += size[number]
    titled = {0}
    for number in page.headings:
        while number not in titled:
            titled.add(number)
            number = elements[number].parent
    holders: set[int] = set()

    def add_holders(number: int, least: int) -> None:
        while number and number not in holders:
            if size[number] >= least:
                holders.add(number)
            number = elements[number].parent

    for mark in MARKS:
        marked = [n for n, element in enumerate(elements) if element.name == mark and not skipped[n] and size[n]
                  and (not doubts[n] or n in titled or not page.headings)]
        if marked:
            add_holders(min(marked, key=lambda n: (doubts[n], -size[n])), 0)
    if not holders and page.headings:
        add_holders(page.headings[0], size[0] // 2 + 1)
    return holders


def smallest_holder(elements: list[Element], places: list[int]) -> int:
    """The smallest element that holds all the places."""
    count = Counter(places)
    for number in range(len(elements) - 1, 0, -1):
        if count[number] == len(places):
            return number
        count[elements[number].parent] += count[number]
    return 0


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    page = PageBlocks()
    page.feed(_CUT_OFF.sub("", html or ""))
    page.close()
    page.end_block()
    elements, holders = page.elements, article_elements(page)
    skipped, marked = [False] * len(elements), [False] * len(elements)
    for number, element in enumerate(elements):
        skipped[number] = skipped[element.parent] or element.skipped or element.doubtful and number not in holders
        marked[number] = marked[element.parent] or element.name in MARKS
    own = [block for block in page.blocks if not skipped[block.element]]
    if not own:
        return ""
    ratios = np.array([0.0 if skipped[block.element] else len(block.text) / block.tags for block in page.blocks])
    upper = content_blocks(ratios)
    content = [block for block, chosen in zip(page.blocks, upper.tolist(), strict=True) if chosen and not skipped[block.element]] or own

    def length(blocks: list[Block]) -> int:
        return sum(len(block.text) for block in blocks)

    # An article or main element is the author's own mark; paragraphs tell more than bare text in boxes.
    by_author = [block for block in content if marked[block.element]]
    if 2 * length(by_author) >= length(content):
        content = by_author
    else:
        menus = menu_elements(elements, own)
        own = [block for block in own if not menus[block.element]]
        content = [block for block in content if not menus[block.element]] or own
        paragraphs = [block for block in content if not block.bare]
        if length(paragraphs) >= PARAGRAPH_SHARE * length(content):
            content = paragraphs
    region = smallest_holder(elements, [block.element for block in content])
    within = [number == region for number in range(len(elements))]
    for number, element in enumerate(elements):
        within[number] = within[number] or within[element.parent]
    return "\n".join(block.text for block in own if within[block.element])


def menu_elements(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Flags the boxes whose text is mostly links, and all boxes in them."""
    size, linked, links = [0] * len(elements), [0] * len(elements), [0] * len(elements)
    for block in blocks:
        size[block.element] += len(block.text)
        linked[block.element] += min(block.linked, len(block.text))
        links[block.element] += block.linked > 0
    for number in range(len(elements) - 1, 0, -1):
        for total in (size, linked, links):
            total[elements[number].parent] += total[number]
    menus = [False] * len(elements)
    for number, element in enumerate(elements[1:], 1):
        menus[number] = menus[element.parent] or links[number] >= MENU_LINKS and linked[number] >= MENU_SHARE * size[number]
    return menus


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page. A null page has an empty text."""
    rows = pages.select("page_id", "url", "html")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(scan, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint")
