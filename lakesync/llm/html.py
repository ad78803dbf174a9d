"""Main text of web pages, by consensus on where each host keeps it.

A page is read as blocks of text, each under a path of generalised containers (``body/div.post-#``).
Every page names the container that holds all of its running text and headlines; the pages of a host
vote, and each page is read again through the winning path. A page with more text than that path holds
uses its own container.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.work import columns, stored

# Elements that never hold the article's own text.
SKIPPED_TAGS = frozenset("script style noscript template head nav footer aside button select textarea iframe svg canvas object dialog menu".split())
# Words of a class, id or role that mark the same.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices "
    "newsletter subscribe popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus "
    "respond share sharing social related recommended footer masthead pagination pager login signup".split()
)
# Those that are also everyday words: in a longer name they count only beside words that name a page's structure.
_EVERYDAY = frozenset("ad ads banner comment consent menu notice notices promo recommended related respond share sharing social sponsor".split())
_STRUCTURE = frozenset(
    "a article area bar blog body bottom box btn button buttons center column container content desktop element entry facebook "
    "fixed form google group header holder icon icons inner item items js left link links list main mobile module outer page "
    "pages panel post posts reader region right row section site slot text title tools top unit user widget widgets wrap wrapper".split()
)
# Those that name text of its own kind, which can be longer than a short article.
_OWN_TEXT = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored cookie cookies consent comment comments disqus respond".split())
_CONTAINERS = frozenset("body main article section div table tbody thead tr td th ul ol li dl dt dd blockquote figure details header fieldset center form".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre hr figcaption summary caption address title html".split())
# What may stand in a head; anything else ends a head that the page leaves open.
_HEAD = frozenset("html head title base link meta style script noscript template".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SIBLINGS = frozenset("li dt dd tr td th".split())
_ARTICLE = ("article", "main")
_COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b).{0,200}$", re.IGNORECASE)
_MOST = 0.9
_BROADCAST_HOSTS = 50_000


class _Blocks(HTMLParser):
    """Collects ``(path, text, link characters, marked elements around)`` per block, without skipped tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # tag, path, skipped, marked
        self.marked: list[tuple[tuple[int, ...], bool]] = []  # marked elements around, whether it names its own text
        self.headers: dict[int, str] = {}  # marked headers outside articles, and the path of what they stand in
        self.with_headline: set[int] = set()
        self.with_main: set[int] = set()  # marked elements that hold a main element
        self.with_lead: set[int] = set()  # or an article or headline
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.headline = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1], text, 0 if self.headline else self.linked, self.open[-1][3]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag in _BLOCKS or tag in SKIPPED_TAGS:
            self.end_block()
            self.headline = tag in ("h1", "h2")
        if self.open[-1][0] == "head" and tag not in _HEAD:
            self.open.pop()
        if tag in _VOID:
            return
        _, path, skipped, around = self.open[-1]
        names = set().union(*(_skipped_names(value) for name, value in attrs if name in ("class", "id", "role") and value))
        if tag == "main" and not skipped:
            self.with_main.update(around)
        if (tag == "h1" or tag == "article" and not names) and not skipped:
            self.with_lead.update(mark for mark in around if tag == "h1" or not self.marked[mark][1])
        if tag in ("h1", "h2") and not skipped:
            self.with_headline.update(around)
        loose_header = tag == "header" and not any(x[0] in _ARTICLE for x in self.open)
        named = (bool(names) or tag == "form" or loose_header) and tag not in ("html", "body", *_ARTICLE)
        skip = tag in SKIPPED_TAGS
        if skip or named or tag in _CONTAINERS:
            if tag in _SIBLINGS and self.open[-1][0] == tag:
                self.open.pop()
                _, path, skipped, around = self.open[-1]
            if named:
                if loose_header:
                    self.headers[len(self.marked)] = "" if names or self.open[-1][0] in ("", "html", "body") else path
                self.marked.append((around, not names.isdisjoint(_OWN_TEXT)))
                around = (*around, len(self.marked) - 1)
            classes = next((value for name, value in attrs if name == "class" and value), "")
            step = ".".join([tag, *re.sub(r"\d+", "#", classes.lower()).split()])
            self.open.append((tag, f"{path}/{step}", skipped or skip, around))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in _BLOCKS or tag in SKIPPED_TAGS:
            self.end_block()
            self.headline = False
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.end_block()
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


    def kept(self) -> list[tuple[str, str, int]]:
        """Blocks outside marked elements.

        A marked element around the page's main text is layout, such as ``content-sidebar-wrap`` or a form
        around the whole page: only marked parts inside it are left out. A header belongs to the text if it
        holds a headline and running text stands right beside it.
        """
        inside, direct, beside = Counter(), Counter(), Counter()
        for path, text, linked, marks in self.blocks:
            size = _running(text, linked)
            beside[path, marks] += size
            direct[marks[-1] if marks else None] += size
            for mark in marks:
                inside[mark] += size
        layout: set[int] = set()
        outside = direct[None]
        for mark, (around, own_text) in enumerate(self.marked):
            if mark in self.headers:
                if layout.issuperset(around) and mark in self.with_headline and beside[self.headers[mark], around]:
                    layout.add(mark)
                continue
            size = inside[mark]
            most = size > outside and mark in self.with_lead
            nearly_all = size > 0 and size >= _MOST * (size + outside) and not own_text
            if layout.issuperset(around) and (mark in self.with_main or most or nearly_all):
                layout.add(mark)
                outside += direct[mark]
        return [(path, text, linked) for path, text, linked, marks in self.blocks if layout.issuperset(marks)]


def _running(text: str, linked: int) -> int:
    """Characters of running text in a block; lists of links and copyright lines have none."""
    return 0 if _COPYRIGHT.match(text) else max(0, len(text) - 2 * linked)


def _skipped_names(value: str) -> set[str]:
    """Words of a class, id or role that mark skipped content.

    ``has-sidebar`` and ``no-comments`` have none, nor have ``share-price`` and ``social-history``.
    """
    found: set[str] = set()
    for name in value.lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        if name.startswith(("has-", "no-", "with-", "without-")):
            continue
        known = words & SKIPPED_NAMES
        found |= known if words <= SKIPPED_NAMES | _STRUCTURE else known - _EVERYDAY
    return found


def read_blocks(html: str) -> list[tuple[str, str, int]]:
    """Blocks of a page in order: container path, text, and characters of it inside links (0 for headlines)."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.kept()


def _sizes(blocks: list[tuple[str, str, int]]) -> dict[str, int]:
    """Running text under every path."""
    sizes: dict[str, int] = defaultdict(int)
    for path, text, linked in blocks:
        size = _running(text, linked)
        steps = path.split("/")
        for depth in range(1, len(steps) + 1):
            sizes["/".join(steps[:depth])] += size
    return sizes


def _is_article(path: str) -> bool:
    return path.rpartition("/")[2].split(".")[0] in _ARTICLE


def main_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """Path of the article with most of the page's running text, or else of the innermost container with all of it."""
    if not blocks:
        return None
    sizes = _sizes(blocks)
    articles = [path for path in sizes if _is_article(path) and sizes[path]]
    if articles:
        article = max(articles, key=lambda path: (sizes[path], -len(path)))
        if 2 * sizes[article] >= sizes[""]:
            return article
    running = [path.split("/") for path, text, linked in blocks if _running(text, linked)]
    return "/".join(os.path.commonprefix(running or [path.split("/") for path, _, _ in blocks]))


def main_text(blocks: list[tuple[str, str, int]], host_path: str | None = None) -> list[str]:
    """Texts under the host's path if that holds as much running text as the page's own container, else under the latter.

    Links before the first running text are a menu, unless they stand in an article or beside nearly all text.
    """
    own = main_container(blocks)
    if own is None:
        return []
    sizes = _sizes(blocks)
    container = host_path if host_path in sizes and sizes[host_path] >= sizes[own] else own
    core = max((path for path in sizes if sizes[path] >= _MOST * sizes[""]), key=lambda path: path.count("/"))
    texts, started = [], not sizes[""] or _is_article(container)
    for path, text, linked in blocks:
        if f"{path}/".startswith(f"{container}/"):
            started = started or _running(text, linked) > 0
            if started or f"{path}/".startswith(f"{core}/"):
                texts.append(text)
    return texts


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of every whole page: its blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes one space. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left
    out. A null or empty page, or one without text, gives an empty text. Pages without a host in
    their URL use their own container. A column already called ``out_col`` is replaced; all other
    columns and repeated rows stay.
    """
    pages = pages.drop(out_col)
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/?#:]+)", 1)).alias("host")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [main_container(read_blocks(html.as_py() or "")) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select(host, F.col(html_col).alias("html")).where("host <> ''").mapInArrow(vote, "host string, path string")
    winners = stored(
        votes.where("path is not null")
        .groupBy("host", "path")
        .count()
        .groupBy("host")
        .agg(F.max(F.struct("count", "path"))["path"].alias("path")),
        "host-paths",
    )
    if winners.count() <= _BROADCAST_HOSTS:  # otherwise a shuffled join, whose large hosts Spark splits
        winners = F.broadcast(winners)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column(1), batch.column(2)):
                texts.append("\n".join(main_text(read_blocks(html.as_py() or ""), path.as_py())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "text"])

    packed = pages.select(F.struct("*").alias("page"), host).join(winners, "host", "left")
    schema = columns(page=packed.schema["page"].dataType, text="string")
    found = packed.select("page", F.col(f"page.`{html_col}`").alias("html"), "path").mapInArrow(read, schema)
    return found.select("page.*", F.col("text").alias(out_col))
