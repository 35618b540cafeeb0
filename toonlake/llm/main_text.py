"""The main text of web pages, from the place where pages of the same host keep it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import text
from toonlake.session import stored
from toonlake.sources.tables import read_table

# Elements whose content is never text of the page.
HIDDEN = "title script style noscript template svg math iframe object select textarea button canvas audio video"
# Elements that hold a page's other parts.
OTHER_PARTS = set("nav header footer aside form dialog menu fieldset".split())
# Words in the class, id or role of elements that hold a page's other parts.
OTHER_WORDS = set(
    """ad ads adbox advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notification popup promo
    promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget
    alert complementary contentinfo""".split()
)
# Words after which a name says what an element has, lacks or is about, not what it is.
ABOUT = set("has have with without no category tag topic".split())
# Words at the end of a name that say nothing about an element's content.
HOLDERS = set(
    """area articles author bar block body bottom box button buttons container content default fixed group holder icons
    info inner item items label law leaderboard left link links list main meta outer posts primary right row secondary
    section signup slot sticky stories text this thread top unit wrap wrapper x""".split()
)
INLINE = set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
# Elements that every page has, written or not.
PAGE = {"html", "head", "body"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks of text, which are not part of the path of the element that holds them.
LEAVES = HEADINGS | set("p li ul ol dl dt dd pre blockquote figure figcaption table thead tbody tfoot tr td th".split())
ARTICLES = {"article", "main"}

# Elements whose end tag may be left out, by the start tags that end them.
ENDED_BY = {
    **dict.fromkeys(
        """address article aside blockquote center details dialog div dl fieldset figcaption figure footer form header
        hr main menu nav ol p pre section summary table ul""".split(),
        {"p"},
    ),
    **dict.fromkeys(HEADINGS, {"p"}),
    "li": {"li", "p"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd", "p"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"tr"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot"}),
}
# Elements out of which a tag does not reach to end another element.
CELLS = {"table", "td", "th", "caption"}
LIMITS = {
    "li": CELLS | {"ul", "ol", "menu"},
    **dict.fromkeys(("dt", "dd"), CELLS | {"dl"}),
    **dict.fromkeys("table thead tbody tfoot tr td th caption".split(), {"table"}),
}

# Share of an article's text that its place holds at least.
NEARLY_ALL = 0.9
# A page's article is read at its own place if the host's place would lose more than this many characters of it.
LONG = 200

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{HIDDEN.replace(' ', '|')})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LINK = re.compile(r"\bhref\s*=", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")


class Element(NamedTuple):
    """An element that holds blocks: the number of the one around it, its tag and its path of tags and classes."""

    parent: int
    tag: str
    path: str


class Block(NamedTuple):
    """A block of text: the number of the element that holds it, its own tag and its characters outside links."""

    place: int
    tag: str
    text: str
    size: int


@dataclass
class Page:
    """Elements in page order, the numbers of those that hold other parts than the article, and all blocks."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "", "")])
    others: set[int] = field(default_factory=set)
    blocks: list[Block] = field(default_factory=list)

    def _covers(self) -> list[int]:
        """For each element, the outermost other part that it is in; 0 if it is in none."""
        covers = [0]
        for number, element in enumerate(self.elements[1:], 1):
            covers.append(covers[element.parent] or (number if number in self.others else 0))
        return covers

    def _article_outside(self, part: int, covers: list[int]) -> bool:
        """Whether the page has an article that is not in ``part``."""
        around, number = {0}, part
        while number:
            around.add(number)
            number = self.elements[number].parent
        if any(e.tag in ARTICLES and not covers[i] and i not in around for i, e in enumerate(self.elements)):
            return True
        seen = [block for block in self.blocks if not covers[block.place]]
        return any(b.tag == "h1" for b in seen) and any(b.size and b.tag not in HEADINGS for b in seen)

    def drop_other_parts(self) -> None:
        """Leave out the blocks of other parts; one that holds most of the text is the article under an odd name."""
        while True:
            covers, sizes = self._covers(), Counter()
            for block in self.blocks:
                sizes[covers[block.place]] += block.size
            part = max(sizes, key=sizes.__getitem__, default=0)
            named = self.elements[part].tag not in OTHER_PARTS - {"form"}
            if not part or not named or 2 * sizes[part] <= sizes.total() or self._article_outside(part, covers):
                break
            self.others.discard(part)
        self.blocks = [block for block in self.blocks if not covers[block.place]]

    def sizes(self) -> dict[str, int]:
        """Characters outside links within each path; in a page of links only, all characters."""
        sizes: dict[str, int] = {}
        links_only = not any(block.size for block in self.blocks)
        for block in self.blocks:
            number, counted = block.place, set()
            while True:
                element = self.elements[number]
                if element.path not in counted:
                    counted.add(element.path)
                    sizes[element.path] = sizes.get(element.path, 0) + (len(block.text) if links_only else block.size)
                if not number:
                    break
                number = element.parent
        return sizes

    def best_path(self) -> str | None:
        """The deepest path that holds nearly all of the article, with its heading."""
        sizes = self.sizes()
        if not sizes:
            return None
        marked = [p for p in sizes if _tag(p) in ARTICLES and 2 * sizes[p] > sizes[""]]
        top = max(marked, key=lambda p: p.count("/"), default="")
        if top:
            return top
        path = max((p for p in sizes if sizes[p] >= NEARLY_ALL * sizes[""]), key=lambda p: (p.count("/"), p))
        titles = [self.elements[block.place].path for block in self.blocks if block.tag == "h1"]
        above = path
        while titles and not any(_within(title, above) for title in titles):
            above = above.rpartition("/")[0]
        return above

    def text(self, path: str | None) -> str:
        """The blocks within ``path``, or within the page's own best path if ``path`` does not hold nearly all of its article."""
        sizes, own = self.sizes(), self.best_path()
        if own is None:
            return ""
        size = sizes.get(path, 0)
        if not size or size < NEARLY_ALL * sizes[own] and size + LONG < sizes[own]:
            path = own
        return "\n".join(block.text for block in self.blocks if _within(self.elements[block.place].path, path))


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def _within(path: str, outer: str) -> bool:
    return path == outer or path.startswith(outer + "/")


def _names_other_part(name: str) -> bool:
    """Whether a class, id or role says that its element is another part of the page, as ``site-footer`` does."""
    words = WORD.findall(name)
    words = words[: next((i for i, word in enumerate(words) if word in ABOUT), len(words))]
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return bool(words) and words[-1] in OTHER_WORDS


def _element(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name with its generalised classes, and whether it holds another part of the page."""
    other = tag in OTHER_PARTS
    classes = ""
    if attributes:
        for kind, *values in NAMES.findall(attributes):
            names = "".join(values).lower().replace("/", " ").split()
            other = other or any(map(_names_other_part, names))
            if kind.lower() == "class":
                classes = "." + ".".join(re.sub(r"\d+", "N", name) for name in names)
    return tag + classes, other


def _opened(stack: list[tuple[str, int]], tags: set[str], limits: set[str]) -> int | None:
    """Where the innermost open element with one of ``tags`` is, unless one of ``limits`` is around the place."""
    for at in range(len(stack) - 1, -1, -1):
        if stack[at][0] in tags:
            return at
        if stack[at][0] in limits:
            return None
    return None


def read_page(source: str) -> Page:
    """Read a page's blocks of text. Parts other than the article, such as menus and comments, are left out."""
    page, parts = Page(), []
    # Open elements, each with the number of the element that held blocks before it.
    stack: list[tuple[str, int]] = []
    place, at, linked, in_link = 0, 0, 0, False

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        if in_link:
            linked += len(piece)

    def finish() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if block:
            page.blocks.append(Block(place, stack[-1][0] if stack else "", block, max(0, len(block) - linked)))
        parts.clear()
        linked = 0

    def close(tags: set[str], limits: set[str]) -> None:
        nonlocal place
        opened = _opened(stack, tags, limits)
        if opened is not None:
            place = stack[opened][1]
            del stack[opened:]

    for token in TOKEN.finditer(source):
        if token.start() > at:
            add(source[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag in VOID:
                parts.append(" ")
            elif tag == "a":
                in_link = not token["end"] and LINK.search(token["attributes"]) is not None
            continue
        finish()
        if token["end"]:
            close(HEADINGS if tag in HEADINGS else {tag}, LIMITS.get(tag, CELLS))
            continue
        for ended in ENDED_BY.get(tag, ()):
            close({ended}, LIMITS.get(ended, CELLS))
        if tag in VOID or tag in PAGE:
            continue
        stack.append((tag, place))
        if tag in LEAVES and not token["attributes"]:
            continue
        name, other = _element(tag, token["attributes"])
        if tag in LEAVES and not other:
            continue
        page.elements.append(Element(place, tag, f"{page.elements[place].path}/{name}"))
        place = len(page.elements) - 1
        if other:
            page.others.add(place)
    add(source[at:])
    finish()
    page.drop_other_parts()
    return page


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [read_page(page.as_py() or "").best_path() for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches, "html"):
        texts = [
            read_page(page or "").text(path)
            for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """The article of each page: ``page_id``, ``url`` and ``text``, with a line for each block.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored, repeated pages stay repeated.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers' comments
    are left out; character references are decoded and white space within a block is one space.
    A null or empty page, and one without an article, has an empty text.

    Each page votes for the path of tags and classes that holds most of its text, numbers in
    names aside. The votes are counted by host, and the winning path is where the texts of all
    pages of that host are read, so that a short article does not lose to a long advert. A page without
    an element at that path is read at its own best path, as is one without a host.
    """
    host = F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn(
        "host", F.nullif(host, F.lit(""))
    )
    votes = (
        pages.where("host is not null")
        .select("host", "html")
        .mapInArrow(_votes, "host string, path string")
        .where("path is not null")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    winners = votes.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best")).select("host", "best.path")
    return (
        pages.join(stored(winners, "host-paths"), "host", "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(_texts, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters of the whole table ``pages``."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
