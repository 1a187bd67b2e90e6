"""The main text of web pages, chosen by text and punctuation ratios of tag paths."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import map_chunks, read_table

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Elements without text of their own, whose content isn't markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp", "annotation", "annotation-xml"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a block of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr",
           # formulas
           "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot",
           "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover",
           "semantics"}
# An opening tag of these ends an open element named beside it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_KEEPS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
# Elements that surround an article.
_AROUND = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "head"}
# Names of what surrounds an article.  The first ones can be longer than it.
_FOREIGN_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "comment", "comments", "consent", "cookie", "cookies",
                  "disqus", "newsletter", "popup", "promo", "replies", "sponsor", "sponsored", "subscribe"}
_AROUND_NAMES = _FOREIGN_NAMES | {
    "banner", "breadcrumb", "breadcrumbs", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "notice", "related",
    "search", "share", "sharing", "sidebar", "social", "toolbar", "widget", "contentinfo", "complementary"}
# Words that stand beside those in a name such as 'site-footer'; with other words, as in 'no-sidebar', a name says nothing.
_BESIDE_NAMES = {"area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content",
                 "form", "global", "google", "header", "icons", "inner", "item", "items", "left", "links", "list", "main", "media",
                 "page", "post", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot", "text", "thread",
                 "top", "unit", "widgets", "wp", "wrap", "wrapper"}
# Elements that are part of a text, not what holds an article.
_PARTS = {"ul", "ol", "menu", "li", "dl", "dt", "dd", "blockquote", "table", "thead", "tbody", "tfoot", "tr", "th", "caption",
          "figure", "figcaption", "pre", "p", "details", "summary", "header", "hgroup", "address", "h1", "h2", "h3", "h4", "h5", "h6"}
_HEADING = re.compile("h[1-6]")


@dataclass
class Element:
    """An element of a page; `parent` is its place in the list of all elements, and `path` numbers the names from the root to it."""

    name: str
    parent: int
    path: int
    kind: str = ""
    holds_main: bool = False


@dataclass
class Block:
    """A run of text between block elements, inside the element at place `holder`."""

    holder: int
    around: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Open:
    """The open elements of a page; finds the nearest one with a name without a walk over the others."""

    def __init__(self):
        self.elements = [Element("", -1, 0)]
        self.stack = [0]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.paths: dict[tuple[int, str], int] = {}

    def nearest(self, names: set[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=0)

    def push(self, name: str, kind: str) -> None:
        parent = self.stack[-1]
        path = self.elements[parent].path
        if name not in _INLINE:
            path = self.paths.setdefault((path, name), len(self.paths) + 1)
        self.places[name].append(len(self.stack))
        self.stack.append(len(self.elements))
        self.elements.append(Element(name, parent, path, kind))

    def close(self, place: int) -> None:
        """Close the element at this place of the stack and all inside it; the root stays open."""
        while 0 < place < len(self.stack):
            self.places[self.elements[self.stack.pop()].name].pop()

    def close_before(self, name: str) -> None:
        """Close what the opening tag `name` ends: a paragraph, or the previous item of the same list or row."""
        if name not in _INLINE:
            ends, keeps = _CLOSES.get(name, set()) | {"p"}, _KEEPS.get(name, set())
            while (ended := self.nearest(ends)) > self.nearest(keeps):
                self.close(ended)

    def keep_for_main(self) -> None:
        """What holds a `main` element is no surroundings by its name."""
        for place in reversed(self.stack):
            own = self.elements[place]
            if own.holds_main:
                break
            own.holds_main = True
            own.kind = own.kind if own.kind == "element" else ""


def blocks_of(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks and elements of a page in page order; tolerates missing and misplaced end tags and a page that breaks off."""
    opened = _Open()
    elements, blocks = opened.elements, []
    open_block, at = False, 0

    def text(upto: int) -> None:
        nonlocal open_block
        piece = page[at:upto]
        if not piece:
            return
        if not open_block:
            if not piece.strip():
                return
            blocks.append(Block(opened.stack[-1]))
            open_block = True
        blocks[-1].pieces.append(piece)
        blocks[-1].linked += len(piece) * bool(opened.places["a"])

    tag = _TAG.search(page)
    while tag:
        text(tag.start())
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            pass
        elif name in _RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            if name == "br" and open_block:
                blocks[-1].pieces.append(" ")
            if name not in _INLINE:
                open_block = False
            if tag[1]:
                opened.close(opened.nearest({name}))
            elif name not in _EMPTY and not tag[3].endswith("/"):
                opened.close_before(name)
                if name == "main":
                    opened.keep_for_main()
                opened.push(name, _kind(name, tag[3], opened))
        tag = _TAG.search(page, at)
    text(len(page))
    for b in blocks:
        b.text = " ".join(html.unescape("".join(b.pieces)).split())
    blocks = [b for b in blocks if b.text]
    _mark_surroundings(blocks, elements)
    return blocks, elements


def _mark_surroundings(blocks: list[Block], elements: list[Element]) -> None:
    """Set `around`; an element that holds most of the page's own text outside links is no surroundings, whatever its name."""
    foreign = _inherited([e.kind in ("element", "foreign") for e in elements], elements)
    own = [0] * len(elements)
    for b in blocks:
        if not foreign[b.holder]:
            own[b.holder] += max(0, len(b.text) - b.linked)
    _add_to_parents(own, elements)
    around = _inherited([bool(e.kind) and 2 * inside <= own[0] for e, inside in zip(elements, own)], elements)
    for b in blocks:
        b.around = around[b.holder]


def _inherited(marks: list, elements: list[Element]) -> list:
    """Each element's outermost mark among its own and those of the elements around it."""
    for place in range(1, len(elements)):
        marks[place] = marks[elements[place].parent] or marks[place]
    return marks


def _add_to_parents(sizes: list[float], elements: list[Element]) -> None:
    for place in range(len(elements) - 1, 0, -1):
        sizes[elements[place].parent] += sizes[place]


def _kind(name: str, attributes: str, opened: _Open) -> str:
    """How an element surrounds an article: by its "element", by a "foreign" or other "name", or not at all."""
    if name in _AROUND or name == "header" and not opened.nearest({"article", "main"}):
        return "element"
    if name in ("html", "body", "article", "main") and not opened.nearest({"article"}):
        return ""
    kind = "name" if name == "form" else ""
    for own in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        words = {w for w in re.split("[_-]+", own) if w and not w[0].isdigit()}
        if words & _AROUND_NAMES and words <= _AROUND_NAMES | _BESIDE_NAMES:
            if words & _FOREIGN_NAMES:
                return "foreign"
            kind = "name"
    return kind


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty for a null page or one without an article.

    All text with the same tag path is weighed together: its length for each block,
    times its punctuation for each block, less the text inside links.  A path's
    ratio is smoothed with the paths beside it in page order.  The paths above the
    threshold name the content.  The article is the `article` element that holds most of
    it, with what a `main` element around that has beside other articles; or else the
    smallest element that holds nearly all of the content and the headings before it.
    What surrounds an article by its element or name is no part of it.
    """
    blocks, elements = blocks_of(page or "")
    blocks = [b for b in blocks if not b.around]
    if not blocks:
        return ""
    path = [elements[b.holder].path for b in blocks]
    size: dict[int, float] = defaultdict(float)
    stops: dict[int, float] = defaultdict(float)
    linked: dict[int, float] = defaultdict(float)
    count: dict[int, int] = defaultdict(int)
    for p, b in zip(path, blocks):
        size[p] += len(b.text)
        stops[p] += len(_PUNCTUATION.findall(b.text))
        linked[p] += b.linked
        count[p] += 1
    paths = list(size)
    ratio = [max(0.0, size[p] - linked[p]) / count[p] * (1 + stops[p] / count[p]) for p in paths]
    smooth = [(ratio[max(0, i - 1)] + 2 * ratio[i] + ratio[min(len(ratio) - 1, i + 1)]) / 4 for i in range(len(ratio))]
    threshold = sum(smooth) / len(smooth)
    content = {p for p, s in zip(paths, smooth) if s >= threshold and size[p] > linked[p]}
    if not content:
        return ""
    weight = [max(0, len(b.text) - b.linked) * (p in content) for p, b in zip(path, blocks)]

    articles = _inherited([place * (e.name == "article") for place, e in enumerate(elements)], elements)
    mains = _inherited([place * (e.name == "main") for place, e in enumerate(elements)], elements)
    article = _holding_most(weight, [articles[b.holder] for b in blocks])
    main = mains[article] if article else _holding_most(weight, [mains[b.holder] for b in blocks])
    if article and not main:
        return "\n".join(b.text for b in blocks if articles[b.holder] == article)
    if main:
        inside = [mains[b.holder] == main and (not article or articles[b.holder] in (0, article)) for b in blocks]
    else:
        first, last = _smallest_holder(weight, blocks, elements)
        inside = [first <= i <= last for i in range(len(blocks))]
    return "\n".join(b.text for i, b in enumerate(blocks) if inside[i] and (
        article and articles[b.holder] == article or path[i] in content or 2 * linked[path[i]] < size[path[i]]
        or _HEADING.fullmatch(elements[b.holder].name)))


def _holding_most(weight: list[float], holders: list[int]) -> int:
    """The holder of more than half of the weight, or 0."""
    held: dict[int, float] = defaultdict(float)
    for own, holder in zip(weight, holders):
        held[holder] += own
    best = max(held, key=held.get)
    return best if 2 * held[best] > sum(weight) else 0


def _smallest_holder(weight: list[float], blocks: list[Block], elements: list[Element]) -> tuple[int, int]:
    """The first and last block of the smallest element with 80% of the weight and every heading before it."""
    held, first, last = [0.0] * len(elements), [len(blocks)] * len(elements), [-1] * len(elements)
    for i, b in enumerate(blocks):
        held[b.holder] += weight[i]
        first[b.holder], last[b.holder] = min(first[b.holder], i), i
    _add_to_parents(held, elements)
    heaviest = [0] * len(elements)
    for place in range(len(elements) - 1, 0, -1):
        parent = elements[place].parent
        first[parent], last[parent] = min(first[parent], first[place]), max(last[parent], last[place])
        if not heaviest[parent] or held[place] >= held[heaviest[parent]]:
            heaviest[parent] = place
    headings = [i for i, b in enumerate(blocks) if _HEADING.fullmatch(elements[b.holder].name) and 2 * b.linked < len(b.text)]
    place = 0
    while (inner := heaviest[place]) and held[inner] >= 0.8 * held[0] and (
            bisect_left(headings, first[place]) == bisect_left(headings, first[inner])):
        place = inner
    while elements[place].name in _PARTS or elements[place].name in _INLINE:
        place = elements[place].parent
    return first[place], last[place]


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """`pages` with the main text of each whole page in `text_col` instead of its HTML."""
    kept = pages.select(*(c for c in pages.columns if c not in (html_col, text_col)), F.col(html_col).alias("page source"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "page source"]

    def extract(rows: dict[str, list]) -> dict[str, list]:
        return {c: v for c, v in rows.items() if c != "page source"} | {text_col: list(map(main_text, rows["page source"]))}

    return map_chunks(kept, extract, ", ".join([*fields, f"`{text_col}` string"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
