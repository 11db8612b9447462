"""Extraction of posts and follower captions from saved HTML pages.

HTML is the one input Spark's built-in functions cannot read, so this is the
only place where rows go through Python: pages are parsed with the standard
library's ``html.parser`` inside ``mapInPandas`` (Arrow batches, no shuffle,
one pass). Parsing yields raw strings only; every conversion after it (dates,
counts, follower numbers) is a built-in Spark expression.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import captions

# What a marked element of a saved page holds, by its tag and by a class or an attribute.
PARTS = {
    ("div", "feed-shared-update-v2"): "post",
    ("span", "break-words"): "text",
    ("span", "update-components-actor__sub-description"): "age_label",
    ("span", "social-details-social-counts__reactions-count"): "likes",
    ("button", "social-details-social-counts__btn"): "counter",
    ("a", "update-components-actor__meta-link"): "author",
    ("span", "dir=ltr"): "name",
    ("span", "aria-hidden=true"): "visible",
    ("span", "pvs-entity__caption-wrapper"): "caption",
}
# Words that tell which count a counter shows; the first that occurs in its label decides.
COUNTERS = {"comment": "comments", "republication": "shares", "share": "shares"}
MISSING = "N/A"
BATCH_BYTES = 4 << 20

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Element:
    """An element as ranges: of the page's strings, and of the elements that lie inside it."""

    attrs: dict[str, str]
    number: int
    first_string: int
    last: int = 0
    last_string: int = 0


class Page(HTMLParser):
    """The marked parts of a page, found in one pass over its tags.

    Elements are numbered in page order, so what lies inside an element is a
    range of numbers and no tree is needed, however deep the markup is.
    """

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.strings: list[str] = []
        self.parts: dict[str, list[Element]] = defaultdict(list)
        self.count = 0
        self.path: list[tuple[str, Element, set[str]]] = []
        self.on_path: Counter[str] = Counter()
        self.feed(html or "")
        self.close()
        while self.path:
            self._leave()

    def _leave(self) -> str:
        tag, element, _ = self.path.pop()
        self.on_path[tag] -= 1
        element.last, element.last_string = self.count, len(self.strings)
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.count += 1
        values = {name: value or "" for name, value in attrs}
        element = Element(values, self.count, len(self.strings), self.count, len(self.strings))
        marks = [*values.get("class", "").split(), *(f"{name}={value}" for name, value in values.items())]
        holds = {PARTS[tag, mark] for mark in marks if (tag, mark) in PARTS}
        if tag == "span" and self.path and "counter" in self.path[-1][2]:
            holds.add("counter_label")
        for part in holds:
            self.parts[part].append(element)
        if tag not in VOID_ELEMENTS:
            self.path.append((tag, element, holds))
            self.on_path[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.on_path[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.strings.append(data)

    def text(self, element: Element) -> str:
        return "".join(self.strings[element.first_string: element.last_string]).strip()

    def inside(self, holder: Element, part: str) -> list[Element]:
        """The elements of a kind that lie inside ``holder``, in page order."""
        found = self.parts[part]
        low, high = (bisect_right(found, n, key=lambda e: e.number) for n in (holder.number, holder.last))
        return found[low:high]

    def first_text(self, holder: Element, part: str, default: str) -> str:
        return next(map(self.text, self.inside(holder, part)), default)


def _author(page: Page, post: Element) -> dict[str, str]:
    """Profile link and name; the name is the narrowest marked part of the link's text."""
    link = next(iter(page.inside(post, "author")), None)
    if link is None:
        return {"author": MISSING, "author_link": MISSING}
    name = link
    for part in ("name", "visible"):
        narrower = page.inside(name, part)
        if not narrower:
            break
        name = narrower[0]
    return {"author": page.text(name), "author_link": link.attrs.get("href", MISSING)}


def _counts(page: Page, post: Element) -> dict[str, str]:
    """Comments and shares as written on the post's counters; of several for one count, the last."""
    counts = {"comments": "0", "shares": "0"}
    for label in (page.text(e).lower() for e in page.inside(post, "counter_label")):
        kind = next((kind for word, kind in COUNTERS.items() if word in label), None)
        if kind:
            counts[kind] = label.split()[0]
    return counts


def post_blocks(html: str | None) -> list[dict[str, str]]:
    """The raw string fields of every post block of a search-result page, in page order."""
    page = Page(html)
    return [
        {
            **_author(page, post),
            "text": page.first_text(post, "text", MISSING),
            "age_label": page.first_text(post, "age_label", MISSING).partition("•")[0],
            "likes": page.first_text(post, "likes", "0"),
            **_counts(page, post),
        }
        for post in page.parts["post"]
    ]


def follower_caption(html: str | None) -> str | None:
    """Trimmed text of the first follower caption of a profile page, or None."""
    page = Page(html)
    return next(map(page.text, page.parts["caption"]), None)


EXTRACTED_POSTS_DDL = (
    "run string, theme string, captured_at timestamp_ntz, position int, author string, author_link string, "
    "text string, age_label string, likes string, comments string, shares string"
)


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.strip().split(" ")[0] for f in EXTRACTED_POSTS_DDL.split(",")]
    for batch in batches:
        out = []
        for run, theme, captured_at, html in zip(batch["run"], batch["theme"], batch["captured_at"], batch["html"]):
            for position, row in enumerate(post_blocks(html)):
                out.append({"run": run, "theme": theme, "captured_at": captured_at, "position": position, **row})
        frame = pd.DataFrame(out, columns=columns)
        frame["position"] = frame["position"].astype("int32")
        yield frame


def _small_batches(spark: SparkSession) -> None:
    """Have this session send at most about ``BATCH_BYTES`` at a time to Python workers, or less if it is set so.

    A worker holds a batch of pages several times over, so its memory must not grow with the number of pages.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    size = re.match(r"[0-9]+$", spark.conf.get(setting, None) or "")
    if not size or int(size[0]) > BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))


def _spread(pages: DataFrame) -> DataFrame:
    """Spread pages over the cluster's cores when the input has fewer partitions than cores.

    Parsing is CPU-bound Python, so a small input stored as one file would
    otherwise parse on one core; a large input already has many partitions
    and is left as it is (no shuffle of the HTML).
    """
    _small_batches(pages.sparkSession)
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def extract_posts(search_pages: DataFrame) -> DataFrame:
    """One raw string row per post block of every saved search page; repeated pages repeat rows."""
    return _spread(search_pages.select("run", "theme", "captured_at", "html")).mapInPandas(
        _extract_batches, EXTRACTED_POSTS_DDL
    )


def _caption_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {
                "author_link": batch["author_link"],
                "captured_at": batch["captured_at"],
                "caption": [follower_caption(h) for h in batch["html"]],
            }
        )


def profile_captions(profile_pages: DataFrame) -> DataFrame:
    """(author_link, captured_at, caption) per saved profile page; caption null when missing."""
    return _spread(profile_pages.select("author_link", "captured_at", "html")).mapInPandas(
        _caption_batches, "author_link string, captured_at timestamp_ntz, caption string"
    )


def extract_followers(profile_pages: DataFrame) -> DataFrame:
    """Follower count read from every saved profile page (0 when the caption is missing or unreadable)."""
    return profile_captions(profile_pages).select(
        "author_link", "captured_at", captions.follower_count(F.col("caption")).alias("followers")
    )


PAGE_COVERAGE_DDL = (
    "run string, theme string, captured_at timestamp_ntz, blocks int, missing_text int, missing_age_label int, "
    "missing_likes int, missing_author_link int"
)


def _coverage_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for run, theme, captured_at, html in zip(batch["run"], batch["theme"], batch["captured_at"], batch["html"]):
            rows = post_blocks(html)
            out.append({
                "run": run, "theme": theme, "captured_at": captured_at, "blocks": len(rows),
                "missing_text": sum(r["text"] == MISSING for r in rows),
                "missing_age_label": sum(r["age_label"] == MISSING for r in rows),
                "missing_likes": sum(r["likes"] == "0" for r in rows),
                "missing_author_link": sum(r["author_link"] == MISSING for r in rows),
            })
        frame = pd.DataFrame(out, columns=[f.strip().split(" ")[0] for f in PAGE_COVERAGE_DDL.split(",")])
        for column in ("blocks", "missing_text", "missing_age_label", "missing_likes", "missing_author_link"):
            frame[column] = frame[column].astype("int32")
        yield frame


def page_coverage(search_pages: DataFrame) -> DataFrame:
    """Per saved search page: post blocks found and how many lack each field.

    A sudden rise in missing fields points at a change in the page markup.
    ``missing_likes`` counts blocks whose likes read as the default '0'.
    """
    return _spread(search_pages.select("run", "theme", "captured_at", "html")).mapInPandas(
        _coverage_batches, PAGE_COVERAGE_DDL
    )


# Follower caption forms, tested in this order against the caption text.
CAPTION_FORMS = (
    ("relations", r"relation"),
    ("abbreviated", r"[0-9][.,]?[0-9]*\s*[kKmM]\b"),
    ("narrow_space", "[0-9][\u202f\u00a0][0-9]"),
    ("space", r"[0-9] [0-9]"),
    ("comma", r"[0-9],[0-9]"),
    ("plain", r"[0-9]"),
)


def caption_formats(profile_pages: DataFrame) -> DataFrame:
    """Profile pages per follower-caption form (and pages whose count reads as zero), to watch
    how much of the captions the follower parser understands.
    """
    caption = F.col("caption")
    form = F.when(caption.isNull(), F.lit("missing"))
    for name, pattern in CAPTION_FORMS:
        form = form.when(caption.rlike(pattern), F.lit(name))
    form = form.otherwise(F.lit("other"))
    return (
        profile_captions(profile_pages)
        .select(form.alias("form"), captions.follower_count(caption).alias("followers"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("followers") == 0).alias("read_as_zero"))
    )
