"""Main text of web pages by composite text density.

The page becomes a tree of elements. An element is dense when it has many
characters per tag and few of them in links. The subtree whose children's
densities add up to most is the core of the article; every other block at least
as dense as the thinnest element on the path from that core to the body belongs
to it as well (Sun, Song and Liao, 2011).
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsegrid.sources.tables import read_table

# Comments, declarations, elements whose content is not markup (none if they close themselves), and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|textarea|title|noscript|iframe|template|svg)(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split())
# Elements that never hold text of an article.
HIDDEN = frozenset("button select head object audio video canvas".split())
# Elements that are never part of an article; forms may wrap a whole page.
ASIDE = frozenset("nav aside footer dialog menu search".split())
# Words in a class, id or role that say the same, such as "site-footer", and words that make
# the name one of a layout instead, such as "with-sidebar".
ASIDE_WORDS = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar"
    r"|complementary|footer|contentinfo|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|share"
    r"|sharing|social|related|recommended|comments?|disqus|replies|search|login|signup|pagination|pager)",
    re.IGNORECASE)
LAYOUT_WORDS = frozenset("has with no without".split())
DEEPEST = 500  # elements nested deeper become siblings, as in browsers
ARTICLE = frozenset(("article", "main"))
HEADS = ARTICLE | {"h1"}  # what an article has and a part beside it lacks
# Elements that a new one of the same kind ends, up to the element that holds them.
ENDED_BY_SAME = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",),
                 "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}


class Element:
    __slots__ = ("tag", "parent", "depth", "children", "hidden", "aside", "plain", "heads", "chars", "tags", "link_chars",
                 "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, hidden: bool = False, aside: bool = False):
        self.tag, self.parent, self.hidden, self.aside = tag, parent, hidden, aside
        self.depth: int = parent.depth + 1 if parent else 0
        self.children: list[Element | str] = []
        self.plain = self.heads = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _names_aside(names: str) -> bool:
    """Whether one of several names has a word for a part beside the article."""
    for name in names.lower().split():
        words = re.split("[-_]+", name)
        if any(map(ASIDE_WORDS.fullmatch, words)) and LAYOUT_WORDS.isdisjoint(words):
            return True
    return False


def _is_aside(tag: str, attributes: str, parent: Element) -> bool:
    if tag in ASIDE or tag == "form":
        return True
    if tag == "header":  # a page header, unless it heads the article
        while parent.parent and parent.tag not in ARTICLE:
            parent = parent.parent
        return parent.tag not in ARTICLE
    return tag != "body" and "=" in attributes and any(
        _names_aside("".join(m)) for m in NAMES.findall(attributes))


def parse(page: str) -> tuple[Element, list[Element]]:
    """The root of the element tree, and all elements, parents first. Parts that
    cannot hold article text are left out; unclosed elements end with their parent."""
    root = Element("html", None)
    at, elements, end = root, [root], 0
    hidden = False  # inside a part that is left out
    for m in MARKUP.finditer(page):
        if not hidden and m.start() > end:
            at.children.append(page[end:m.start()])
        end = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            above = at
            while above.parent and above.tag != tag:
                above = above.parent
            if above.parent:
                at = above.parent
        elif tag in EMPTY:
            if not hidden:
                at.children.append("\n" if tag == "br" else "")
                if tag == "hr":
                    at.children.append(Element(tag, at))
        else:
            if tag in BLOCKS:  # an open paragraph ends here
                above = at
                while above.tag not in BLOCKS and above.parent:
                    above = above.parent
                if above.tag == "p":
                    at = above.parent
            if tag in ENDED_BY_SAME:
                above = at
                while above.parent and above.tag != tag and above.tag not in ENDED_BY_SAME[tag]:
                    above = above.parent
                if above.tag == tag:
                    at = above.parent
            if at.depth == DEEPEST:
                at = at.parent
            new = Element(tag, at, at.hidden or tag in HIDDEN, _is_aside(tag, m[4], at))
            if not new.hidden:
                at.children.append(new)
                elements.append(new)
            at = new
        hidden = at.hidden
    if not hidden and end < len(page):
        at.children.append(page[end:])
    return root, elements


def without_asides(elements: list[Element]) -> list[Element]:
    """``elements`` without those that by tag or name stand beside the article. A form, or
    an element with such a name, may wrap the article after all. It stays if it holds more
    than half of the page's unlinked text and the article's heading, if the page has one."""
    for x in reversed(elements):
        x.heads = (x.tag in HEADS) + sum(c.heads for c in x.children if isinstance(c, Element))
        if x.tag != "a":
            x.plain = sum(len(c.strip()) if isinstance(c, str) else c.plain for c in x.children)
    kept = []
    for x in elements:
        wraps = x.tag not in ASIDE and 2 * x.plain > elements[0].plain and (x.heads > 0 or not elements[0].heads)
        x.aside = x.parent is not None and (x.parent.aside or x.aside and not wraps)
        if not x.aside:
            kept.append(x)
    for x in kept:
        x.children = [c for c in x.children if isinstance(c, str) or not c.aside]
    return kept


def measure(elements: list[Element]) -> None:
    """Fill in each element's density and the sum of its children's densities."""
    for x in reversed(elements):
        for child in x.children:
            if isinstance(child, str):
                x.chars += len(child.strip())
            else:
                x.chars += child.chars
                x.tags += child.tags + 1
                x.link_chars += child.link_chars
                x.link_tags += child.link_tags + (child.tag == "a")
        if x.tag == "a":
            x.link_chars, x.link_tags = x.chars, x.tags
    page = elements[0]
    for x in reversed(elements):
        if x.chars:
            plain = max(x.chars - x.link_chars, 1)
            linked = log(x.chars / plain * x.link_chars + page.link_chars / page.chars * x.chars + e)
            free = x.chars / max(x.link_chars, 1) * max(x.tags, 1) / max(x.link_tags, 1)
            # Characters per tag, weighed by log(free) to the base ``linked``; e - 1
            # keeps that base above 1 on a page without links.
            x.density = x.chars / max(x.tags, 1) * max(log(free), 0.0) / log(linked + e - 1)
        x.total = sum(c.density for c in x.children if isinstance(c, Element))


def _path(x: Element) -> list[Element]:
    path = [x]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def article(elements: list[Element]) -> Element:
    """The smallest element that holds the densest subtree and all blocks as dense as
    the thinnest element on its path to the body; if that is part of an article, all
    of the article."""
    core = max(elements, key=lambda x: (x.total or x.density, x.density))
    path = _path(core)
    on_path = set(map(id, path))
    thinnest = min(x.density for x in path)
    held = path[::-1]
    for x in elements:
        if x.tag in BLOCKS and x.chars and x.density >= thinnest and id(x) not in on_path:
            other = _path(x)[::-1]
            held = [a for a, b in zip(held, other, strict=False) if a is b]
    return next((x for x in reversed(held) if x.tag in ARTICLE), held[-1])


def blocks(x: Element) -> list[str]:
    """The text of an element by block, references decoded and white space joined."""
    found, run = [], []

    def finish() -> None:
        if text := SPACE.sub(" ", html.unescape("".join(run))).strip():
            found.append(text)
        run.clear()

    todo: list[Element | str | None] = [x]  # None ends a block
    while todo:
        part = todo.pop()
        if part is None:
            finish()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag in BLOCKS:
            finish()
            todo.append(None)
            todo.extend(reversed(part.children))
        else:
            todo.extend(reversed(part.children))
    finish()
    return found


def main_text(page: str | None) -> str:
    """The article of a page, its blocks two line breaks apart; empty without text."""
    elements = without_asides(parse(page or "")[1])
    measure(elements)
    return "\n\n".join(blocks(article(elements))) if elements[0].chars else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and its number of code points ``n_chars`` for every row
    of ``pages`` (page_id, url, html). A null page counts as empty."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page) for page in part.column(2).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64())],
                                      names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, root, "pages", ["page_id", "url", "html"]))
