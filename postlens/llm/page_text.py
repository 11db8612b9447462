"""Main text of web pages by deducing each site's template.

Pages of one host are built from one template. Text blocks that occur on the
same pages, the same number of times, form an equivalence class; a class that
nearly all pages of a host share belongs to the template, as do the elements
that HTML or their class names mark as menus, adverts, forms and the like. What
the remaining slots hold is the page's own text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.storage import table

MIN_PAGES, MIN_SHARE = 5, 0.8
HOST_SHARES = 64

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>""",
    re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Elements that start a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold a page's own text.
FURNITURE = frozenset("aside button dialog footer label menu nav select".split())
# Words that mark such elements in class names, ids and roles, and layout words that may stand beside them there.
MARKERS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice popup promo
related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
LAYOUT = frozenset("""area article articles bar block body bottom box btn button buttons col column container content entry
footer form global group header icons inner item items js left links list main media modal module news overlay page panel
post posts primary right root row secondary section signup site slot small story stories text thread top unit wrap
wrapper""".split())

# Elements whose end tag may be left out: the start tags that end them, and the elements that such an end never leaves.
_CELLS = ("table", "td", "th", "caption")
_IMPLIED_ENDS = (
    {name: (("p",), (*_CELLS, "button")) for name in BLOCKS - {"body", "tbody", "tfoot", "thead", "tr"}}
    | {"li": (("li", "p"), ("ul", "ol", "menu", *_CELLS))}
    | {name: (("dt", "dd", "p"), ("dl", *_CELLS)) for name in ("dt", "dd")}
    | {name: (("td", "th"), ("tr", "table")) for name in ("td", "th")}
    | {"tr": (("tr",), ("table",))}
    | {name: (("thead", "tbody", "tfoot", "caption"), ("table",)) for name in ("thead", "tbody", "tfoot")})
# Start tags that tell a form around a whole page from one to fill in.
_PAGE_PARTS = frozenset("article h1 main nav".split())


def _marked(attributes: str) -> bool:
    """Whether a class name, id or role says page furniture: 'site-nav' does, 'search-algorithms' and 'has-sidebar' do not."""
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            parts = {part.lower() for part in _PARTS.findall(name)}
            if not MARKERS.isdisjoint(parts) and parts <= MARKERS | LAYOUT:
                return True
    return False


class _OpenElements:
    """The elements open at a place of a page. Every step takes constant time per element, at any depth."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, bool, int]] = []  # name, whether it hides its text, number
        self.places: dict[str, list[int]] = {}
        self.hiding = 0

    def last(self, *names: str) -> int:
        """Place of the innermost open element of these names, or -1."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def start(self, name: str, hides: bool, number: int) -> None:
        self.places.setdefault(name, []).append(len(self.elements))
        self.elements.append((name, hides, number))
        self.hiding += hides

    def end_implied(self, name: str) -> None:
        """End the elements that a start tag of this name ends."""
        ended, walls = _IMPLIED_ENDS.get(name, ((), ()))
        wall = self.last(*walls)
        while (place := self.last(*ended)) > wall:
            self._leave(place)

    def end(self, name: str) -> None:
        """End the innermost element of this name; a block or cell ends all that is open in it."""
        place = self.last(name)
        if place < 0 or name not in _CELLS and place < self.last("td", "th") and name not in ("tr", "tbody", "thead", "tfoot"):
            return
        if name in BLOCKS or name in _CELLS:
            self._leave(place)
        else:
            self.hiding -= self.elements[place][1]
            self.elements[place] = ("", False, 0)
            self.places[name].pop()

    def _leave(self, place: int) -> None:
        while len(self.elements) > place:
            name, hides, _ = self.elements.pop()
            self.hiding -= hides
            if name:
                self.places[name].pop()

    def form(self) -> int:
        """Number of the form around this place, or -1."""
        place = self.last("form")
        return self.elements[place][2] if place >= 0 else -1


def text_blocks(html: str) -> list[str]:
    """Text blocks in page order, without marked elements; only those of articles if the page has any.

    End tags may be left out where HTML allows it, and nesting may be of any depth. Text in forms is left out, unless the
    form surrounds the page's article, or all the text there is.
    """
    blocks: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    around: set[int] = {-1}  # forms that surround a page, and no form
    opened = _OpenElements()
    at = 0

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, opened.last("article", "main") >= 0, opened.form()))
        parts.clear()

    for tag in _MARKUP.finditer(html):
        if not opened.hiding:
            parts.append(html[at: tag.start()])
        at = tag.end()
        ends, name, attributes = (tag[2], tag[3], tag[4]) if tag[3] else (tag[5], tag[6], tag[7])
        if not name:
            continue
        name = name.lower()
        if name in BLOCKS:
            close()
        elif name in ("br", "td", "th") and not opened.hiding:
            parts.append(" ")
        if ends:
            opened.end(name)
            continue
        opened.end_implied(name)
        if name in _PAGE_PARTS and not opened.hiding:
            around.add(opened.form())
        if name not in VOID and name not in ("html", "body") and not attributes.endswith("/"):
            hides = name in FURNITURE or name == "header" and opened.last("article", "main") < 0 or bool(
                attributes) and _marked(attributes)
            opened.start(name, hides, at)
    if not opened.hiding:
        parts.append(html[at:])
    close()
    page = [block for block in blocks if block[2] in around] or blocks
    return [text for text, inside, _ in page if inside] or [text for text, _, _ in page]


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def site_templates(pages: DataFrame) -> DataFrame:
    """Per host, the digests of text blocks that belong to its template.

    Pages with the same text count once, so an article that a site shows under
    many addresses does not pass for template.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(map(_digest, text_blocks(h.as_py() or ""))) for h in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                "host": batch.column("host"), "blocks": pa.array(found, pa.list_(pa.int64())),
                "page": pa.array([_digest(repr(b)) for b in found], pa.int64())})

    own = pages.select("host", "html").mapInArrow(digests, "host string, blocks array<long>, page long")
    distinct = own.dropDuplicates(["host", "page"])
    counted = distinct.select("host", "page", F.explode("blocks").alias("block")).groupBy("host", "page", "block").agg(
        F.count("*").alias("times"))
    # The sum of hashes over (page, times) stands for the vector of a block's occurrences.
    vectors = counted.groupBy("host", "block").agg(
        F.count("*").alias("pages"), F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector"))
    classes = vectors.filter(F.col("pages") >= MIN_PAGES).groupBy("host", "vector", "pages").agg(
        F.collect_list("block").alias("members"))
    hosts = distinct.groupBy("host").agg(F.count("*").alias("all_pages"))
    return classes.join(hosts, "host").filter(F.col("pages") >= MIN_SHARE * F.col("all_pages")).groupBy("host").agg(
        F.flatten(F.collect_list("members")).alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. A null page, or one without text of its own, gives an empty
    string; pages without a host share one template. Repeated rows are
    extracted each. Returns ``page_id, url, text, n_chars``.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, template: pa.Array) -> pa.Array:
        texts = []
        for page, known in zip(html, template):
            known = set(known.as_py() or ())
            blocks = text_blocks(page.as_py() or "")
            texts.append("\n".join(b for b in blocks if not known or _digest(b) not in known))
        return pa.array(texts, pa.string())

    # A large site's pages are dealt over many tasks, each with a copy of its template.
    spread = pages.withColumn("share", F.pmod(F.xxhash64("page_id", "html"), F.lit(HOST_SHARES)).cast("int"))
    templates = site_templates(pages).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    return spread.join(templates, ["host", "share"], "left").select(
        "page_id", "url", extract("html", "template").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every saved page."""
    return main_text(table(spark, tables_dir, "pages"))
