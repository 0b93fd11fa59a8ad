"""Main text of web pages, with the site's template removed.

Two things are taken off a page before its text is read: elements that are part of
the site's template, and elements that are no article text by their kind (menus,
footers, forms, adverts, comments and the like). The former are found by hashing
all element subtrees of a page and counting, per host and in Spark, on how many
different pages each occurs; one that recurs on many is deleted from all. The latter
are what counts can't tell: adverts and comments change from page to page, and a
small host repeats little.

Articles share short lines such as "Yes." without any template. A paragraph within
an article is therefore deleted only if a fair share of the host's pages has it, and
far more of them than of other hosts' pages. Headings within an article always stay.
Copies of a page count once, so an article doesn't become a template by being
copied. A null page or one without article text has an empty text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators.joins import broadcast_if_bounded
from roomcast.session import materialise
from roomcast.sources.tables import table_path

PAGES = 5  # different pages on which a template element occurs, at least
SHARE = 0.02  # of a host's pages that have a template paragraph that stands within articles, at least
TIMES = 10  # as large as the share of other hosts' pages with it, at least
MOST = 0.5  # of a host's pages; what more of them have is a template element whatever other hosts have

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
HEAD = set("base link meta noscript script style template title".split())
DROPPED = set("aside button canvas dialog fieldset footer form head iframe menu nav noscript object select svg template".split())
GROUPS = set("aside center details div dl figure footer form header nav ol section table ul".split())
MAIN = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
LEAVES = set("address blockquote p pre".split())
# A start tag that ends an open element of the given kinds, unless one of the second kind stands between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"), "option": ("option", "select")}
ENDS = {k: (set(a.split()), set(b.split())) for k, (a, b) in ENDS.items()}
NOT_TEXT = set(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
OTHER_ARTICLES = set("comment comments related replies sponsored".split())  # names of article elements that aren't the page's own

_TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|(/?)([a-zA-Z][^\s/>]*)([^>]*)>)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """A page's elements in order, each with its range of events; an event is a tag name or a text."""

    def __init__(self, source: str | None):
        self.events: list[tuple[bool, str]] = []  # (is text, text or tag)
        self.tags, self.first, self.last, self.attributes = [], [], [], []
        self.within, self.around = [], []  # whether an article or main element lies around it, and within it
        self.parts, self.hashes = [], []  # what each element holds, until it ends; then the hash of it all, 0 without text
        self.open: list[int] = []
        self.counts: Counter[str] = Counter()  # of the open elements by tag
        source, at, low = source or "", 0, None
        while m := _TAG.search(source, at):
            self._text(source[at : m.start()])
            at = m.end()
            end, tag, attributes = m.group(1, 2, 3) if m.group(2) else m.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if end:
                self._close({tag}, set())
                continue
            self._start(tag, attributes)
            if tag in RAW:
                low = low if low is not None else source.lower()
                stop = low.find(f"</{tag}", at)
                at = len(source) if stop < 0 else stop
        self._text(source[at:])
        while self.open:
            self._pop()

    def _text(self, text: str) -> None:
        if text and not (self.open and self.tags[self.open[-1]] in RAW):
            text = html.unescape(text)
            self.events.append((True, text))
            if self.open and text.strip():
                self.parts[self.open[-1]].append(text.encode("utf-8", "replace"))

    def _pop(self) -> None:
        i = self.open.pop()
        self.counts[self.tags[i]] -= 1
        self.last[i] = len(self.events)
        if self.parts[i]:
            h = hashlib.blake2b(b"\0".join([self.tags[i].encode("utf-8", "replace"), *self.parts[i]]), digest_size=8).digest()
            self.hashes[i], self.parts[i] = int.from_bytes(h, "big", signed=True), []
            if self.open:
                self.parts[self.open[-1]].append(h)
        if self.open and (self.around[i] or self.tags[i] in MAIN):
            self.around[self.open[-1]] = True

    def _close(self, kinds: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1) if any(self.counts[k] for k in kinds) else ():
            tag = self.tags[self.open[depth]]
            if tag in kinds:
                while len(self.open) > depth:
                    self._pop()
                break
            if tag in within:
                return
        if "br" not in kinds and not kinds <= INLINE:
            self.events.append((False, ""))

    def _start(self, tag: str, attributes: str) -> None:
        if self.open and self.tags[self.open[-1]] == "head" and tag not in HEAD:
            self._pop()
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag not in INLINE and tag not in VOID and tag not in HEAD:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        if tag not in INLINE:
            self.events.append((False, tag))
        if tag not in VOID:
            above = self.open[-1] if self.open else None
            self.within.append(above is not None and (self.within[above] or self.tags[above] in MAIN))
            self.around.append(False)
            self.parts.append([])
            self.hashes.append(0)
            self.open.append(len(self.tags))
            self.counts[tag] += 1
            self.tags.append(tag)
            self.attributes.append(attributes)
            self.first.append(len(self.events))
            self.last.append(-1)

    def main(self, template: frozenset[int] = frozenset()) -> tuple[list[int], list[int]]:
        """(elements that hold the main text, none if the whole page does; elements that are left out).

        `template` has the hashes of the site's template elements.
        """
        off, held, covered = [], {kind: [] for kind in ("article", "main", "body")}, -1
        for i, (tag, attributes) in enumerate(zip(self.tags, self.attributes)):
            if self.first[i] < covered:
                continue
            if self._recurs(i, template) or self._no_text(i, tag, attributes):
                off.append(i)
                covered = self.last[i]
            elif tag in held:
                held[tag].append(i)
        return next(filter(None, held.values()), []), off

    def _recurs(self, i: int, template: frozenset[int]) -> bool:
        return bool(template) and self.hashes[i] in template and self._countable(i)

    def _no_text(self, i: int, tag: str, attributes: str) -> bool:
        if self.around[i] or tag in ("html", "body", "main"):
            return False
        if tag in DROPPED or (tag == "header" and not self.within[i]):
            return True
        if not attributes or tag in INLINE:
            return False
        named = {w.lower() for n in _NAMED.findall(attributes) for w in _PART.findall(n)}
        return bool(named & (OTHER_ARTICLES if tag == "article" else NOT_TEXT) or _HIDDEN.search(attributes))

    def _countable(self, i: int) -> bool:
        tag = self.tags[i]
        return self.hashes[i] != 0 and not self.around[i] and (tag in GROUPS or tag in LEAVES or tag in DROPPED or (tag in HEADINGS and not self.within[i]))

    def text(self, holding: list[int], off: list[int]) -> str:
        keep = bytearray(len(self.events)) if holding else bytearray(b"\1" * len(self.events))
        end = 0
        for i in holding:  # one within another adds nothing
            if self.last[i] > end:
                end = self.last[i]
                keep[self.first[i] : end] = b"\1" * (end - self.first[i])
        for i in off:
            keep[self.first[i] : self.last[i]] = bytes(self.last[i] - self.first[i])
        return " ".join("".join(e[1] if e[0] and k else " " if not e[0] else "" for e, k in zip(self.events, keep)).split())

    def subtrees(self) -> Iterator[tuple[int, bool]]:
        """(hash, whether it is a paragraph within an article) of each element that could belong to a template."""
        for i, tag in enumerate(self.tags):
            if self._countable(i):
                yield self.hashes[i], self.within[i] and tag in LEAVES


def host(url: str) -> F.Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def template_elements(pages: DataFrame) -> DataFrame:
    """(host, digest, elements): for each page that has some, the hashes of its elements that belong to the host's template.

    `pages` has host, html and its digest, which stands for the page.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for site, digest, source in zip(b["host"], b["digest"], b["html"]):
                page = Page(source)
                content = int.from_bytes(hashlib.blake2b(page.text(*page.main()).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                out += {(site, digest, h, content, within) for h, within in page.subtrees()}
            yield pd.DataFrame(out, columns=["host", "digest", "element", "content", "within"])

    kind = "host string, digest binary, element bigint, content bigint, within boolean"
    seen = materialise(pages.where("host <> '' and html is not null").select("host", "digest", "html").mapInPandas(run, kind))
    different = seen.groupBy("host", "element", "content").agg(F.max("within").alias("within"))
    counts = materialise(different.groupBy("host", "element").agg(F.count(F.lit(1)).alias("n"), F.max("within").alias("within")))
    often = counts.where(F.col("n") >= PAGES)

    sizes = materialise(seen.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("size")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    inside = often.where("within").join(counts.groupBy("element").agg(F.sum("n").alias("everywhere")), "element").join(sizes, "host")
    share, others = F.col("n") / F.col("size"), (F.col("everywhere") - F.col("n") + 1) / (total - F.col("size") + 1)
    inside = inside.where((share >= SHARE) & (share >= F.least(TIMES * others, F.lit(MOST))))
    template = materialise(often.where("not within").select("host", "element").union(inside.select("host", "element")))
    # An element of a large host stands on many pages; if the join is not a broadcast, Spark splits such keys.
    return seen.join(broadcast_if_bounded(template), ["host", "element"]).groupBy("host", "digest").agg(F.collect_set("element").alias("elements"))


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and the main `text`."""
    hosted = pages.select("page_id", "url", "html", host("url").alias("host"), F.unhex(F.md5("html")).alias("digest"))
    templates = broadcast_if_bounded(materialise(template_elements(hosted)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = []
            for source, elements in zip(b["html"], b["elements"]):
                page = Page(source)
                texts.append(page.text(*page.main(frozenset() if elements is None else frozenset(elements.tolist()))))
            yield b[["page_id", "url"]].assign(text=texts)

    return hosted.join(templates, ["host", "digest"], "left").select("page_id", "url", "html", "elements").mapInPandas(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return main_text(spark.read.parquet(table_path(folder, "pages"))).withColumn("n_chars", F.length("text").cast("long"))
