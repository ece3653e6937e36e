"""Checks of the published catalog and its renewal.  Records and pages are made up for
the tests."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from pagesift.operators import reports as A
from pagesift.operators import tables as T
from pagesift.operators.pages import crawl_frontier
from pagesift.plans import catalog, reextract
from pagesift.plans.versions import Versions
from pagesift.profile import CATALOG
from pagesift.session import table

from .conftest import data_root

SITE = "https://catalog.example.com"


def test_pages_that_are_linked_but_not_listed(spark):
    links = ["/new/#top", "//catalog.example.com/new", f"{SITE}/new?x=1", f"{SITE}/listed/ ", "http://catalogmirror.example.com", "other/page",
             "https://catalog.example.com.evil.example.org/", "https://files.example.net/f", "#top", f" {SITE}/ne\tw"]
    page = "<p>" + "".join(f'<a href="{x}">x</a>' for x in links) + "<a>no href</a></p>"
    fetches = spark.createDataFrame([(4, "p", page), (3, "p", page), (3, "p", page), (7, "q", '<a href="/new">'), (1, "r", None)],
                                    "page_id long, url string, html string")
    items = spark.createDataFrame([("/listed#a",), (None,)], "href string")
    found = crawl_frontier(fetches, items, CATALOG)
    assert sorted(map(tuple, found.collect())) == [
        ("http://catalogmirror.example.com", 1, 3), (f"{SITE}/new", 2, 3), (f"{SITE}/new?x=1", 1, 3)]
    assert crawl_frontier(fetches, items.unionByName(found.select(F.col("url").alias("href"))), CATALOG).collect() == []


def test_frontier_becomes_empty_once_listed(spark):
    root = data_root("odd")
    items, fetches = (table(spark, root, n) for n in ("work_items", "page_fetches"))
    found = catalog.crawl_frontier(spark, root)
    assert found.count() > 0
    assert crawl_frontier(fetches, items.select("href").unionByName(found.select(F.col("url").alias("href"))), CATALOG).count() == 0


def test_missing_episodes(spark):
    records = spark.createDataFrame(
        [("a", "series", " 5\n"), ("b", "series", "999999999"), ("c", "series", "3"), ("d", "series", "0"), ("e", "series", "12 of 13"),
         ("f", "movie", "4"), ("g", "series", None), ("h", "series", "2"), ("i", "series", "1000000000")], "id string, content_type string, episodes string")
    links = spark.createDataFrame(
        [("a", "Episode 03 – 720p"), ("a", "EPISODE 1, episode2 and Episode 2"), ("a", "Episode 77"), ("a", "Episode 00000000000004"),
         ("a", "MyEpisode 5 x_episode 5 5episode 5 Episode: 5"), ("b", "Episode 1"), ("b", "Episode 999999999"), ("b", "Episode 99999999999999999999"),
         ("h", "(Episode 1)Episode 2"), ("zz", "Episode 1"), ("c", None)], "movie_id string, label string")
    got = A.missing_episodes(records, links)
    assert got.dtypes == [("id", "string"), ("episodes", "int"), ("linked", "int"), ("missing", "int"), ("first_missing", "int")]
    assert sorted(map(tuple, got.collect())) == [("a", 5, 4, 1, 5), ("b", 999999999, 2, 999999997, 2), ("c", 3, 0, 3, 1), ("h", 2, 2, 0, None)]


def test_duplicate_titles(spark):
    composed, decomposed = (unicodedata.normalize(form, "Café") for form in ("NFC", "NFD"))
    rows = [("b", f"{composed}: Noir!", "2001", None, "movie"), ("a", f"  {decomposed.upper()} -- noir", " 2001", " ", "movie"),
            ("B", "cafe noir", "2001", None, "movie"), ("s1", "Show", "2001", "1", None), ("s2", "show", "2001", "1 ", None),
            ("s3", "show", "2001", "2", None), ("s4", "show", "2001", "1", "series"), ("n1", "?!", "2001", None, None), ("n2", "...", "2001", None, None),
            ("y1", "year", None, None, None), ("y2", "year", "", None, None), ("z", None, "2001", None, None)]
    got = A.duplicate_titles(spark.createDataFrame(rows, "id string, movie_name string, release_year string, season string, content_type string"))
    assert sorted(map(tuple, got.collect())) == [("a", "a", 2), ("b", "a", 2), ("s1", "s1", 2), ("s2", "s1", 2)]


def test_records_are_extracted_anew(spark, scratch):
    """One record changes, one loses its error, one has no stored page."""
    empty = dict.fromkeys(T.TYPED_RECORD_VALUES)
    records = [{"id": "x", **empty, "href": f"{SITE}/x", "title": "Old", "movie_name": "Fox", "content_type": "movie", "page": 3, "synopsis": "gone"},
               {"id": "y", **empty, "href": f"{SITE}/y", "detail_error": "fetch_failed"},
               {"id": "z", **empty, "href": f"{SITE}/z", "title": "Stays"}]
    records = spark.createDataFrame([tuple(r[c] for c in ("id", *T.TYPED_RECORD_VALUES)) + (None,) for r in records], T.PUBLISHED_RECORDS)
    file = "https://files.example.net/"
    links = spark.createDataFrame([(5, "x", None, None, None, "l", f"{file}keep"), (90, "x", None, None, None, "l", f"{file}left"),
                                   (7, "z", None, None, None, "l", f"{file}z")], T.PUBLISHED_LINKS)
    page = f'<h1>{{}}</h1><p><b>Movie Name</b>: Fox</p><h3><a href="{file}keep">720p</a></h3><h3><a href="{file}{{}}">480p</a></h3>'
    spark.createDataFrame([(1, f"{SITE}/x", page.format("New", "new")), (2, f"{SITE}/y", page.format("Y", "y"))], "page_id long, url string, html string").withColumn(
        "fetched_at", F.to_timestamp(F.lit("2026-02-01"))).write.parquet(f"{scratch}/pages")
    items = spark.createDataFrame([(1, f"{SITE}/x", None, "cover", None, "8")], "item_pos long, href string, title string, image string, date string, page string")
    versions = Versions(spark, f"{scratch}/versions")
    versions.start(records.withColumn("inserted_at", F.to_timestamp(F.lit("2026-01-01"))), links)
    changes = reextract.renew(versions, items, spark.read.parquet(f"{scratch}/pages"), CATALOG, F.current_timestamp())
    got = {r["field"]: (r["same"], r["changed"], r["gained"], r["lost"]) for r in changes.collect()}
    assert len(got) == 20 and all(sum(n) == 2 for n in got.values())
    assert got["title"] == (0, 1, 1, 0) and got["movie_name"] == (1, 0, 1, 0) and got["synopsis"] == (1, 0, 0, 1) and got["links"] == (0, 1, 1, 0)
    assert got["genres"] == (2, 0, 0, 0) and got["cover_image"] == (1, 0, 1, 0)
    assert versions.current() == 2
    new, links = versions.read()
    rows = {r["id"]: r for r in new.collect()}
    assert (rows["x"]["title"], rows["x"]["page"], rows["y"]["detail_error"], rows["y"]["title"], rows["z"]["title"]) == ("New", 8, None, "Y", "Stays")
    assert {str(r["inserted_at"]) for r in rows.values()} == {"2026-01-01 00:00:00"}
    ids = {(r["movie_id"], r["url"].rsplit("/", 1)[1]): r["id"] for r in links.collect()}
    assert set(ids) == {("x", "keep"), ("x", "new"), ("y", "keep"), ("y", "y"), ("z", "z")}
    assert ids["x", "keep"] == 5 and ids["z", "z"] == 7 and min(ids["x", "new"], ids["y", "keep"], ids["y", "y"]) > 90


def test_first_publish_needs_no_published_tables(spark, scratch):
    root = data_root("sf0.001")
    for name in ("chunk_records", "chunk_links"):
        table(spark, root, name).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r["section"], r["name"]): r["count"] for r in catalog.catalog_publish_run(spark, scratch).collect()}
    records = table(spark, root, "chunk_records")
    assert got["table", "records"] == records.where("id != ''").select("id").distinct().count() and got["table", "links"] > 0
