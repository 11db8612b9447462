"""Page extraction round trips: pages rendered here from known rows parse back to those rows."""

from __future__ import annotations

import datetime as dt
import html

from pyspark.sql import functions as F

from postlens.plans.collection import raw_rows_from_pages, resolve_dates
from postlens.sources import pages

# Invented posts for the test; names and links are made up.
POSTS = [
    {"author": "Ada Example", "author_link": "https://example.com/in/ada?miniProfileUrn=x%C3%A9",
     "text": "Hello <world> & friends #AI #Défi", "age": "5 min", "likes": "12", "comments": "3", "shares": "1"},
    {"author": "Bo Sample", "author_link": "https://example.com/in/bo", "text": "Second\npost", "age": "3 h",
     "likes": "1 234", "comments": "0", "shares": "2"},
    {"author": None, "author_link": None, "text": None, "age": None, "likes": None, "comments": None,
     "shares": None},
]


def _block(p: dict, nested_name: bool) -> str:
    parts = ['<div class="feed-shared-update-v2 artdeco-card">']
    if p["author_link"] is not None:
        name = html.escape(p["author"])
        inner = (f'<span dir="ltr"><span aria-hidden="true"><!---->{name}<!----></span>'
                 f'<span class="visually-hidden">Voir {name}</span></span>') if nested_name else f" {name} "
        parts.append(f'<a class="update-components-actor__meta-link" href="{html.escape(p["author_link"])}">'
                     f'{inner}</a>')
    if p["age"] is not None:
        parts.append('<span class="update-components-actor__sub-description t-black--light">'
                     f'<span aria-hidden="true">{p["age"]} • <li-icon type="globe"></li-icon></span></span>')
    if p["text"] is not None:
        parts.append(f'<div><span class="break-words"><span dir="ltr">{html.escape(p["text"])}</span></span></div>')
    parts.append('<div class="social-details-social-counts">')
    if p["likes"] is not None:
        parts.append(f'<span class="social-details-social-counts__reactions-count">{p["likes"]}</span>')
    if p["comments"] is not None:
        parts.append(f'<button class="social-details-social-counts__btn"><span>{p["comments"]} commentaires'
                     '</span></button>')
    if p["shares"] is not None:
        parts.append(f'<button class="social-details-social-counts__btn"><span>{p["shares"]} republications'
                     '</span></button><button class="social-details-social-counts__btn"><span>4 reposts</span>'
                     '</button>')
    parts.append("</div></div>")
    return "".join(parts)


def _page(blocks: list[str]) -> str:
    return "<!DOCTYPE html><html><head><title>x</title></head><body><main>" + "".join(blocks) + "</main></body></html>"


def test_blocks_parse_back_to_their_rows(spark):
    page = _page([_block(POSTS[0], True), _block(POSTS[1], False), _block(POSTS[2], True)])
    captured = dt.datetime(2025, 4, 25, 13, 4)
    df = spark.createDataFrame([("r1", "IA", captured, page), ("r1", "IA", captured, page),
                                ("r2", "sport", captured, _page([]))],
                               "run string, theme string, captured_at timestamp_ntz, html string")
    rows = pages.extract_posts(df).orderBy("run", "position").collect()
    assert len(rows) == 6
    assert [r.position for r in rows] == [0, 0, 1, 1, 2, 2]
    first, second, empty = rows[0], rows[2], rows[4]
    assert (first.author, first.author_link, first.text) == (POSTS[0]["author"], POSTS[0]["author_link"],
                                                             POSTS[0]["text"])
    assert (first.age_label, first.likes, first.comments, first.shares) == ("5 min ", "12", "3", "1")
    assert (second.author, second.text, second.likes, second.age_label) == ("Bo Sample", "Second\npost", "1 234", "3 h ")
    assert (empty.author, empty.author_link, empty.text, empty.age_label) == ("N/A", "N/A", "N/A", "N/A")
    assert (empty.likes, empty.comments, empty.shares) == ("0", "0", "0")
    dates = [r.date for r in resolve_dates(pages.extract_posts(df)).orderBy("run", "position").collect()[::2]]
    assert dates == ["2025-04-25 12:59:00", "2025-04-25 10:04:00", "N/A"]


def test_theme_quota_applies_only_when_asked_for(spark):
    page = _page([_block(POSTS[1], False)] * 10)
    df = spark.createDataFrame([("r1", "IA", dt.datetime(2025, 1, 1), page)],
                               "run string, theme string, captured_at timestamp_ntz, html string")
    assert raw_rows_from_pages(df).count() == 10
    assert raw_rows_from_pages(df, within_quota=True).count() == 7


def test_follower_caption_pages(spark):
    def profile(caption):
        body = f'<span class="pvs-entity__caption-wrapper" aria-hidden="true">{caption}</span>' if caption else ""
        return f"<html><body><section>{body}</section></body></html>"

    captions = ["9 517 abonnés", "1,234 followers", "500+ relations", None, "1.2 k abonnés", "2 000 abonnés"]
    df = spark.createDataFrame([(f"l{i}", dt.datetime(2025, 1, 1 + i), profile(c)) for i, c in enumerate(captions)],
                               "author_link string, captured_at timestamp_ntz, html string")
    got = [r.followers for r in pages.extract_followers(df).orderBy("author_link").collect()]
    assert got == [9517, 1234, 0, 0, 0, 2000]
    assert pages.extract_followers(df).where(F.col("followers").isNull()).count() == 0


def test_count_buttons_read_direct_spans_and_last_match_wins():
    block = (
        '<div class="feed-shared-update-v2">'
        '<a class="update-components-actor__meta-link" href="https://example.com/in/x?a=1&amp;b=%C3%A9">'
        '<span dir="ltr">Name &amp; Co</span></a>'
        '<button class="social-details-social-counts__btn"><div><span>9 comments</span></div></button>'
        '<button class="social-details-social-counts__btn"><span>2 Comments</span></button>'
        '<button class="social-details-social-counts__btn"><span>5 commentaires</span></button>'
        '<button class="social-details-social-counts__btn"><span>7 shares</span></button>'
        '</div>'
    )
    (row,) = pages.post_blocks("<html><body>" + block + "</body></html>")
    assert row["author_link"] == "https://example.com/in/x?a=1&b=%C3%A9"
    assert row["author"] == "Name & Co"
    assert (row["comments"], row["shares"], row["likes"], row["text"]) == ("5", "7", "0", "N/A")


def test_nested_blocks_are_each_a_row():
    inner = '<div class="x feed-shared-update-v2"><span class="break-words">inner</span></div>'
    outer = f'<div class="feed-shared-update-v2"><span class="break-words">outer</span>{inner}</div>'
    rows = pages.post_blocks(f"<html><body>{outer}</body></html>")
    assert [r["text"] for r in rows] == ["outer", "inner"]


def test_page_coverage_counts_blocks_and_missing_fields(spark):
    page = _page([_block(POSTS[0], True), _block(POSTS[1], False), _block(POSTS[2], True)])
    df = spark.createDataFrame([("r1", "IA", dt.datetime(2025, 1, 1), page), ("r2", "IA", dt.datetime(2025, 1, 1), _page([]))],
                               "run string, theme string, captured_at timestamp_ntz, html string")
    got = {r.run: tuple(r)[3:] for r in pages.page_coverage(df).collect()}
    assert got == {"r1": (3, 1, 1, 1, 1), "r2": (0, 0, 0, 0, 0)}
    extracted = pages.extract_posts(df)
    assert extracted.count() == sum(v[0] for v in got.values())


def test_caption_formats_classify_each_form(spark):
    def profile(caption):
        body = f'<span class="pvs-entity__caption-wrapper">{caption}</span>' if caption else ""
        return f"<html><body>{body}</body></html>"

    forms = ["42 abonnés", "9\u202f517 abonnés", "1,234 followers", "1.2 k abonnés", "500+ relations", None,
             "2 000 abonnés"]
    df = spark.createDataFrame([(f"l{i}", dt.datetime(2025, 1, 1), profile(c)) for i, c in enumerate(forms)],
                               "author_link string, captured_at timestamp_ntz, html string")
    got = {r.form: (r.pages, r.read_as_zero) for r in pages.caption_formats(df).collect()}
    assert got == {"plain": (1, 0), "narrow_space": (1, 0), "space": (1, 0), "comma": (1, 0),
                   "abbreviated": (1, 1), "relations": (1, 1), "missing": (1, 1)}


def test_deep_markup_is_read():
    block = ('<div class="feed-shared-update-v2"><span class="break-words">' + "<p>" * 1200 + "deep</span>"
             '<span class="social-details-social-counts__reactions-count">4</span></div>')
    (row,) = pages.post_blocks(block)
    assert (row["text"], row["likes"]) == ("deep", "4")
