"""Extraction rules on hand-written pages, one branch or rule at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagesift.operators import pages as P
from pagesift.operators import records as R
from pagesift.profile import Profile

PROFILE = Profile(
    base_url="https://catalog.example.com",
    own_hosts=("catalog.example.com",),
    allowed_hosts=("files.example.net",),
    brand_labels=("Catalog",),
    title_suffix=" - Catalog",
)

FULL_PAGE = """<html><head><meta property="og:image" content="https://img.example.org/c.jpg"></head>
<body><article>
<h1>Red  Fox (2020)</h1><time datetime="2024-01-02">2 Jan</time>
<p><a href="https://catalog.example.com/">Catalog</a>
   <a href="https://catalog.example.com/nature">Nature</a></p>
<p><strong>Movie Name:</strong> Red Fox<br><b>Release Year</b>: 2020<br>
   <strong>Genre:</strong> Drama, Family/Nature<br><strong>Cast:</strong> A One, B Two</p>
<h3>Short synopsis</h3><div><p>A fox goes home.</p></div>
<img src="/uploads/1.jpg"><img src="/uploads/1.jpg"><img src="/uploads/Logo.png">
<div class="stream-player"><iframe data-src="https://video.example.org/12"></iframe></div>
<div class="download-links-div">
  <h3><span>Standard</span></h3>
  <p><a href="https://files.example.net/a">Get 720p [700 MB]</a><a href="#top">Top</a></p>
  <h4>HEVC</h4>
  <p><a href="https://other.example.org/b">4K 1.5 gb</a>
     <a href="https://files.example.net/a">Again</a>
     <a href="https://catalog.example.com/help">Help</a></p>
</div></article></body></html>"""

FULL_HREF = "https://catalog.example.com/12-red-fox.html"


def fetches(spark, pages):
    rows = [(i + 1, url, html, dt.datetime(2026, 3, 1, i)) for i, (url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, fetched_at timestamp")


def items(spark, rows):
    return spark.createDataFrame(
        [(i, href, title, image, date, page) for i, (href, title, image, date, page) in enumerate(rows)],
        "item_pos bigint, href string, title string, image string, date string, page string")


def one(df, col):
    return [r[col] for r in df.collect()][0]


def test_full_page_record(spark):
    f = fetches(spark, [(FULL_HREF, FULL_PAGE)])
    work = R.with_ids(items(spark, [(FULL_HREF, "Listed", None, None, "3")]))
    attached = R.attach_pages(work, f)
    recs = R.records_for(attached, f, PROFILE, F.to_timestamp(F.lit("2026-09-01 00:00:00")))
    r = recs.collect()[0].asDict()
    assert r["id"] == "12-red-fox"
    assert r["href"] == FULL_HREF
    assert r["title"] == "Red Fox (2020)"
    assert r["cover_image"] == "https://img.example.org/c.jpg"
    assert r["date_posted"] == "2024-01-02"
    assert r["page"] == "3"
    assert r["content_type"] == "movie"
    assert r["movie_name"] == "Red Fox"
    assert r["release_year"] == "2020"
    assert r["quality"] == "720p / 4K"
    assert r["genres"] == "Drama|Family|Nature"
    assert r["cast"] == "A One, B Two"
    assert r["synopsis"] == "A fox goes home."
    assert r["categories"] == "Nature"
    assert r["screenshots"] == "https://catalog.example.com/uploads/1.jpg"
    assert r["watch_online"] == "https://video.example.org/12"
    assert r["scraped_at"] == "2026-09-01T00:00:00.000000+00:00"
    assert r["detail_error"] == ""
    for c in ("format", "size", "original_lang", "imdb_rating", "season", "episodes"):
        assert r[c] == ""
    links = [(l["quality_group"], l["resolution"], l["size"], l["label"], l["url"]) for l in r["links"]]
    assert links == [
        ("Standard", "720p", "700MB", "Get 720p [700 MB]", "https://files.example.net/a"),
        ("HEVC", "4K", "1.5gb", "4K 1.5 gb", "https://other.example.org/b"),
    ]


def info_of(spark, html, url="https://catalog.example.com/x"):
    return P.info_field_rows(fetches(spark, [(url, html)]), PROFILE).collect()[0].asDict()


def test_strong_keeps_colon_b_drops_it(spark):
    assert info_of(spark, "<strong>Size</strong>: 1GB")["size"] == ": 1GB"
    assert info_of(spark, "<b>Size</b>: 1GB")["size"] == "1GB"


def test_strong_pass_wins_over_b(spark):
    assert info_of(spark, "<b>Size:</b> 1GB<br><strong>Size:</strong> 2GB")["size"] == "2GB"


def test_whitespace_sibling_hides_value(spark):
    assert info_of(spark, "<strong>Cast:</strong> <i>A</i>")["cast"] == ""


def test_line_fields_when_no_label_name(spark):
    html = "<li>* Show Name: A: B</li><li>Season: 2</li>"
    info = info_of(spark, html)
    assert info["movie_name"] == "A: B"
    assert info["season"] == "2"
    ct = P.content_type_rows(fetches(spark, [("https://catalog.example.com/x", html)]), PROFILE)
    assert one(ct, "content_type") == "series"


def test_line_fields_skipped_when_label_names(spark):
    html = "<b>Movie Name:</b> A<p>Season: 2</p>"
    assert info_of(spark, html)["season"] == ""
    ct = P.content_type_rows(fetches(spark, [("https://catalog.example.com/x", html)]), PROFILE)
    assert one(ct, "content_type") == "movie"


def test_tight_title(spark):
    f = fetches(spark, [("https://catalog.example.com/x", "<h1>Big <i>Red</i> Fox</h1>")])
    assert one(P.title_rows(f, items(spark, []), PROFILE), "title") == "BigRedFox"


def test_empty_h1_falls_back_to_og_title(spark):
    html = '<meta property="og:title" content="T - Catalog"><h1></h1>'
    url = "https://catalog.example.com/x"
    f = fetches(spark, [(url, html)])
    it = items(spark, [(url, "Listed", None, None, None)])
    assert one(P.title_rows(f, it, PROFILE), "title") == "T"


def test_heading_group_then_link(spark):
    html = '<h3>720p</h3><h3><a href="https://other.example.org/x">Get</a></h3>'
    rows = P.extract_link_rows(fetches(spark, [("https://catalog.example.com/x", html)]), PROFILE).collect()
    assert [(r["quality_group"], r["resolution"], r["url"]) for r in rows] == [
        ("720p", "", "https://other.example.org/x")]


def test_allowlisted_tier(spark):
    html = ('<h3><a href="#x">A</a></h3><a href="https://files.example.net/y">B</a>'
            '<a href="https://other.example.org/z">C</a>')
    rows = P.extract_link_rows(fetches(spark, [("https://catalog.example.com/x", html)]), PROFILE).collect()
    assert [(r["quality_group"], r["label"], r["url"]) for r in rows] == [("", "B", "https://files.example.net/y")]


def test_embed_rule_priority(spark):
    html = '<iframe src="/embed/1"></iframe><iframe src="/player/2"></iframe>'
    f = fetches(spark, [("https://catalog.example.com/x", html)])
    assert one(P.embed_rows(f, PROFILE), "watch_online") == "/player/2"


def test_null_and_empty_bodies(spark):
    url_null, url_empty = "https://catalog.example.com/a", "https://catalog.example.com/b.html"
    f = fetches(spark, [(url_null, None), (url_empty, "")])
    work = R.with_ids(items(spark, [(url_null, "T1", None, None, None), (url_empty, "Listed", None, None, None)]))
    recs = R.records_for(R.attach_pages(work, f), f, PROFILE, F.current_timestamp())
    got = {r["id"]: r for r in recs.collect()}
    assert got["a"]["detail_error"] == "fetch_failed"
    assert got["a"]["title"] == "" and got["a"]["content_type"] == "" and got["a"]["links"] == []
    assert got["b"]["detail_error"] == ""
    assert got["b"]["title"] == "Listed"
    assert got["b"]["content_type"] == "movie"


def test_malformed_html_elements(spark):
    # made-up page: unclosed b, a script holding an end tag, a stray end tag
    html = '<p><b>x<script>document.write("</p>")</script>y</p></div><br></br><i>z</i>'
    rows = P.html_element_rows(fetches(spark, [("u", html)])).orderBy("pos").collect()
    assert [(r["tag"], r["pos"], r["end_pos"], r["parent_pos"]) for r in rows] == [
        ("p", 0, 2, None), ("b", 1, 2, 0), ("script", 2, 2, 1), ("br", 3, 3, None), ("i", 4, 4, None)]
    assert rows[0]["text"] == "xy"


def test_inside_law_and_replayed_rows(spark):
    f = fetches(spark, [(FULL_HREF, FULL_PAGE)])
    dup = f.unionByName(f)
    rows = P.html_element_rows(dup)
    assert rows.count() == P.html_element_rows(f).count()
    els = {r["pos"]: r for r in rows.collect()}
    for r in els.values():
        if r["parent_pos"] is not None:
            p = els[r["parent_pos"]]
            assert p["pos"] < r["pos"] <= p["end_pos"]


@pytest.mark.parametrize("html,expected", [
    ('<img src="//cdn.example.org/uploads/a.jpg"><img src="/posts/b.png"><img src="/x/c.png">',
     ["https://cdn.example.org/uploads/a.jpg", "https://catalog.example.com/posts/b.png"]),
    ('<img src="/uploads/avatar.jpg"><img src="/uploads/a.jpg ">', ["https://catalog.example.com/uploads/a.jpg"]),
])
def test_image_list(spark, html, expected):
    f = fetches(spark, [("https://catalog.example.com/x", html)])
    assert one(P.image_rows(f, items(spark, []), PROFILE), "screenshots") == expected
