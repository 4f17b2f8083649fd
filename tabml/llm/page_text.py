"""Main text of web pages, by removal of what the pages of a site have in common.

Every element of a page is hashed with all it contains.  An element that recurs on many pages of its host belongs to
the site's template and goes, with its text.  What a host's other pages can't tell, because it has few or changes its
adverts all the time, is told by tags and class names.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import fresh_name, saved, text_of
from tabml.session import read_table

#: An element recurs on many pages if on this many at least, and on this share of its host's pages.
MIN_PAGES, MIN_SHARE = 5, 0.01

PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
BLOCKS = PROSE | frozenset("""address article aside body dd details dialog div dl dt fieldset figcaption figure footer form
    header hr html li main menu nav ol section summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACES = frozenset(("br", "td", "th"))
UNSEEN = frozenset("""audio button canvas head iframe label legend noscript object optgroup option script select style svg
    template textarea title video""".split())
#: In these, marks mean nothing but the end of the element.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in "iframe noembed noframes script style textarea title xmp".split()}
#: An open element of the first kind ends where one of the others begins.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
HOLDS = frozenset("ul ol menu dl table".split())
#: Parts of a page that are not its article, by tag and by the words of their class, id or role.
APART = frozenset(("nav", "aside", "footer"))
APART_WORDS = frozenset("comment comments disqus".split())
BESIDE = frozenset(("form", "dialog", "menu"))
BESIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer
    menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar signup social sponsor
    sponsored subscribe widget""".split())
HEADER = frozenset(("header", "masthead"))
SAID, OUTER, NOTHING = APART_WORDS | BESIDE_WORDS, BLOCKS - PROSE, frozenset()
_WORD = re.compile("[a-z]+")
#: A tag, with a slash at an end tag, its name and its attributes; or a comment or another mark without a meaning here.
_MARK = re.compile(r"""<(?:(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)
                       |!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))""", re.I | re.S | re.X)
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_READ = "context long, blocks array<struct<text: string, apart: boolean, within: array<long>>>"


class Element:
    """An open or ended block element: where it stands, and the texts and hashes of what it contains."""
    __slots__ = ("tag", "parent", "zone", "apart", "beside", "parts", "digest")

    def __init__(self, tag: str, parent: Element | None, words: set[str]):
        self.tag, self.parent, self.parts, self.digest = tag, parent, [], None
        outer = parent.zone if parent else 0
        self.zone = max(outer, 2 if tag == "article" else 1 if tag == "main" or "main" in words else 0)
        self.apart = bool(parent and parent.apart or tag in APART or words & APART_WORDS)
        if self.zone > outer or tag in ("html", "body"):  # a frame around the article says nothing about it
            self.beside = False
        else:
            self.beside = bool(parent and parent.beside or tag in BESIDE or words & BESIDE_WORDS
                               or self.zone < 2 and (tag in HEADER or words & HEADER))

    def end(self) -> None:
        if self.parts and self.parent:
            self.digest = xxhash.xxh64_intdigest("\0".join((self.tag, *self.parts)).encode("utf-8", "replace")) - (1 << 63)
            self.parent.parts.append(str(self.digest))

    def template_hashes(self) -> list[int]:
        """Hashes of the elements around a text that may belong to a template: not the article, nor its paragraphs."""
        found, element = [], self
        while element.parent:
            if element.tag not in ("body", "main", "article") and not (element.zone and element.tag in PROSE):
                found.append(element.digest)
            element = element.parent
        return found


class PageReader:
    """Cuts a page into blocks of text, each with the elements around it."""

    def __init__(self):
        self.open = [("html", Element("html", None, set()), False)]
        self.texts, self.blocks = [], []

    def _end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        self.texts.clear()
        if text:
            element = self.open[-1][1]
            element.parts.append(text)
            self.blocks.append((text, element))

    def _close(self, tags: tuple[str, ...], within: frozenset[str] = NOTHING) -> None:
        """End the innermost open element of these tags, and all inside it, unless one of ``within`` lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                if any(t in BLOCKS for t, _, _ in self.open[at:]):
                    self._end_block()
                while len(self.open) > at:
                    tag, element, _ = self.open.pop()
                    if tag in BLOCKS:
                        element.end()
                return
            if tag in within:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in SPACES:
            self.texts.append(" ")
        if tag in ENDS:
            self._close(ENDS[tag], HOLDS)
        if tag in BLOCKS:
            self._close(("p",), OUTER)
            self._end_block()
        if tag in VOID or tag == "html":
            return
        words = {word for values in _NAMES.findall(attributes) for word in _WORD.findall("".join(values).lower())}
        _, element, unseen = self.open[-1]
        if tag in BLOCKS:
            element = Element(tag, element, words)
        elif tag in UNSEEN or words & SAID:
            unseen = True
        self.open.append((tag, element, unseen))

    def _take(self, text: str) -> None:
        if text and not self.open[-1][2]:
            self.texts.append(unescape(text))

    def _feed(self, page: str) -> None:
        at = 0
        while mark := _MARK.search(page, at):
            self._take(page[at:mark.start()])
            at, (slash, tag, attributes) = mark.end(), mark.groups()
            if tag:
                tag = tag.lower()
                if not slash:
                    self._start(tag, attributes)
                    if tag in RAW:
                        at = RAW[tag].search(page, at).start()
                elif tag not in ("html", "body"):
                    self._close((tag,), NOTHING if tag in BLOCKS else BLOCKS)
        self._take(page[at:])

    def read(self, page: str) -> tuple[int, list[tuple[str, bool, list[int]]]]:
        """(hash of the two longest texts, blocks); a block is its text, whether it stands apart, and hashes of what is around it.

        An element around the longest text holds the article itself and has no hash here.
        """
        self._feed(page)
        self._end_block()
        while self.open:
            tag, element, _ = self.open.pop()
            if tag in BLOCKS:
                element.end()
        zone = max((e.zone for _, e in self.blocks if not (e.apart or e.beside)), default=0)
        found = [(text, e.apart or e.beside or e.zone < zone, e.template_hashes()) for text, e in self.blocks]
        longest = sorted((b for b in found if not b[1]), key=lambda b: -len(b[0]))[:2]
        main = set(longest[0][2]) if longest else set()
        context = xxhash.xxh64_intdigest("\0".join(b[0] for b in longest).encode("utf-8", "replace")) - (1 << 63)
        return context, [(text, apart, [h for h in around if h not in main]) for text, apart, around in found]


def _read(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([PageReader().read(page) for page in pages], columns=["context", "blocks"])


def read_pages(html: str) -> Column:
    return F.pandas_udf(_read, _READ)(text_of(html))


def host_of(url: Column) -> Column:
    """The host of an address, in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def site_templates(pages: DataFrame, html: str = "html", url: str = "url", min_pages: int = MIN_PAGES,
                   min_share: float = MIN_SHARE) -> DataFrame:
    """(host, templates): hashes of the elements that recur on many pages of a host.

    Pages with the same two longest texts are copies and count once, so that an article isn't taken for a template because it
    was published often.  As an element must recur on a share of the pages, a host has at most 1 / ``min_share`` times as
    many templates as a page has elements.
    """
    read = pages.select(host_of(F.col(url)).alias("host"), read_pages(html).alias("page")).where("host is not null")
    seen = read.select("host", F.col("page.context").alias("context"), F.explode(F.array_append(
        F.array_distinct(F.flatten("page.blocks.within")), F.lit(None).cast("long"))).alias("element")).distinct()
    counts = saved(seen.groupBy("host", "element").agg(F.count("*").alias("pages")), "site-elements")
    hosts = counts.where("element is null").select("host", F.greatest(
        F.lit(min_pages), F.ceil(F.col("pages") * min_share)).alias("many"))
    return (counts.where(F.col("element").isNotNull() & (F.col("pages") >= min_pages)).join(hosts, "host")
            .where("pages >= many").groupBy("host").agg(F.collect_list("element").alias("templates")))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", out: str = "main_text") -> DataFrame:
    """Add a struct ``out``: the ``text`` of each page's article, and how many ``template_blocks`` recur on its host.

    Character references are decoded and white space within a block becomes one space; blocks are joined by an empty line.
    Null pages are empty, as are pages without text; a page without a host has no template.  Whole pages are read, however
    long; memory follows the longest of a batch.  All columns stay; ``out`` gets underscores while it clashes with one.
    An empty table stays empty.
    """
    host, page, templates = (fresh_name(pages, name) for name in ("host", "page", "templates"))
    known = saved(site_templates(pages, html, url), "site-templates").toDF(host, templates)
    around = F.array_intersect(F.flatten(F.col(page)["blocks"]["within"]), F.coalesce(F.col(templates), F.array().cast("array<long>")))
    read = (pages.withColumn(host, host_of(F.col(url))).join(known, host, "left")
            .withColumn(page, read_pages(html)).withColumn(templates, around))
    own = F.filter(F.col(page)["blocks"], lambda b: ~F.arrays_overlap(b["within"], F.col(templates)))
    text = F.array_join(F.transform(F.filter(own, lambda b: ~b["apart"]), lambda b: b["text"]), "\n\n")
    found = F.struct(text.alias("text"), (F.size(F.col(page)["blocks"]) - F.size(own)).alias("template_blocks"))
    return read.select(*pages.columns, found.alias(fresh_name(pages, out)))


def page_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each of the ``pages``."""
    found = extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "main_text.text", F.char_length("main_text.text").cast("long").alias("n_chars"),
                        "main_text.template_blocks")
