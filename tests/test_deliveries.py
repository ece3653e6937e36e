"""Documents, feeds, archives and takedowns against plain versions over collected rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagesift.functions.text import clean_url, parse_iso_timestamp
from pagesift.operators import tables as T
from pagesift.operators.history import record_sources, unchanged_bodies
from pagesift.operators.pages import unknown_labels
from pagesift.plans import catalog, deliveries
from pagesift.plans.versions import Versions
from pagesift.profile import CATALOG
from pagesift.session import scratch_path, table

from .conftest import data_root
from .test_link_changes import SCHEMA, X, Y, at

FOLDERS = pytest.mark.parametrize("root", [data_root("odd"), data_root("sf0.001")], ids=["odd", "small"])


def rows(spark, root, name, *columns):
    return [tuple(r) for r in table(spark, root, name).select(*columns).collect()]


@FOLDERS
def test_documents_hold_all_links(spark, root):
    links = defaultdict(list)
    for owner, *link in sorted(rows(spark, root, "catalog_links", "movie_id", "id", "quality_group", "resolution", "size", "label", "url"),
                               key=lambda r: r[1]):
        links[owner].append(tuple(link))
    records = table(spark, root, "catalog_records")
    got = deliveries.record_documents(spark, root)
    assert got.columns == [*records.columns, "links"]
    assert {r["id"]: [tuple(x) for x in r["links"]] for r in got.collect()} == {r["id"]: links[r["id"]] for r in records.collect()}
    assert got.drop("links").exceptAll(records).count() == 0


@FOLDERS
def test_sources_of_records(spark, root):
    bodies = defaultdict(set)
    for url, when, page in [tuple(r) for r in table(spark, root, "page_fetches").where("html is not null")
                            .select("url", F.unix_micros("fetched_at"), "page_id").collect()]:
        bodies[url].add((when, page))
    expected = set()
    for chunk, seq, id_, href, when, error in rows(spark, root, "chunk_records", "chunk", "seq", "id", "href",
                                                   F.unix_micros(parse_iso_timestamp("scraped_at")), "detail_error"):
        known = [b for b in bodies[href] if when is not None and b[0] <= when and error not in ("fetch_failed", "skipped_time_limit")]
        expected.add((chunk, seq, id_, *(reversed(max(known)) if known else (None, None))))
    got = deliveries.record_provenance(spark, root).withColumn("fetched_at", F.unix_micros("fetched_at")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_source_at_the_same_time(spark):
    fetches = spark.createDataFrame([(1, X, "", at(1)), (2, X, "a", at(2)), (3, X, "b", at(2)), (4, X, None, at(2)), (5, Y, "c", at(0))], SCHEMA)
    records = spark.createDataFrame([(1, k, "x", url, when, error) for k, (url, when, error) in enumerate([
        (X, "2026-05-01T02:00:00", ""), (X, "2026-05-01T01:59:59", "parse_error: x"), (X, "2026-05-01T00:00:00", ""), (None, "2026-05-01T09:00:00", ""),
        (Y, "never", ""), (Y, None, None), (Y, "2026-05-01T09:00:00", "fetch_failed"), (Y, "2026-05-01T09:00:00", None)])],
        "chunk int, seq int, id string, href string, scraped_at string, detail_error string")
    got = {r["seq"]: r["page_id"] for r in record_sources(records, fetches).collect()}
    assert got == {0: 3, 1: 1, 2: None, 3: None, 4: None, 5: None, 6: None, 7: 5}


@FOLDERS
def test_archive_of_bodies(spark, root):
    shots = defaultdict(set)
    for url, when, page, html in rows(spark, root, "page_fetches", "url", F.unix_micros("fetched_at"), "page_id", "html"):
        if html is not None:
            shots[url].add((when, page, html))
    expected = []
    for url, found in shots.items():
        run = []
        for shot in [*sorted(found), (None, None, None)]:
            if run and shot[2] != run[-1][2]:
                expected.append((run[-1][1], url, run[0][0], run[-1][0], len(run)))
                run = []
            run.append(shot)
    got = deliveries.page_archive_run(spark, root)
    micros = got.select("page_id", "url", F.unix_micros("first_fetched_at"), F.unix_micros("last_fetched_at"), "fetches")
    assert sorted(map(tuple, micros.collect())) == sorted(expected)


def test_returning_body_starts_a_new_run(spark):
    fetches = spark.createDataFrame([(1, X, "a", at(1)), (9, X, "a", at(2)), (9, X, "a", at(2)), (3, X, None, at(3)), (4, X, "a", at(4)), (5, X, "", at(5)),
                                     (6, X, "a", at(6)), (7, Y, "a", at(1))], SCHEMA)
    assert {(r["page_id"], r["fetches"]) for r in unchanged_bodies(fetches).collect()} == {(4, 3), (5, 1), (6, 1), (7, 1)}


def test_unknown_labels(spark):
    fetches = spark.createDataFrame([
        (1, X, "<b>Director:</b> Ann Lee<b>Size:</b> 1GB<p>Studio: North</p>", at(1)), (2, X, "<strong>DIRECTOR</strong> ann lee", at(2)),
        (2, X, "<strong>DIRECTOR</strong> ann lee", at(2)), (3, Y, "<b>director</b> Ann  Lee<b>Note</b> <b></b> x<b>Movie Name</b>: Z<p>Hidden: 1</p>", at(1)),
        (4, Y, None, at(2)), (5, Y, "", at(3))], SCHEMA)
    got = {tuple(r) for r in unknown_labels(fetches, CATALOG).collect()}
    assert got == {("director", 2, 2, 1), ("studio", 1, 1, 1)}


@FOLDERS
def test_labels_are_those_of_the_pairs(spark, root):
    known = {k for k, _ in CATALOG.aliases}
    urls = dict(rows(spark, root, "page_fetches", "page_id", "url"))
    pages = defaultdict(set)
    for pairs in (catalog.labelled_pairs(spark, root), catalog.line_pairs(spark, root)):
        for page, key, value in pairs.select("page_id", catalog.clean_text("key"), catalog.clean_text("value")).collect():
            label = key.lower().rstrip(":")
            if label and value and label not in known:
                pages[label].add((urls[page], value, page))
    expected = {(k, len({u for u, _, _ in v}), len({x for _, x, _ in v}), min(p for *_, p in v)) for k, v in pages.items()}
    assert {tuple(r) for r in deliveries.unknown_labels(spark, root).collect()} == expected


@FOLDERS
def test_feed_leads_from_one_version_to_the_next(spark, root):
    versions = Versions(spark, scratch_path(spark, "feed-test"))
    versions.start(*(table(spark, root, n) for n in ("catalog_records", "catalog_links")))
    old, old_links = ({tuple(r[k] for k in key): r for r in t.collect()} for t, key in zip(versions.read(), (("id",), ("id",))))
    merged = T.dedup_records(table(spark, root, "chunk_records")), T.dedup_links(table(spark, root, "chunk_links"))
    now = catalog.run_ts_col()
    versions.publish(*merged, now, with_feed=True)
    feed, (records, links) = versions.feed().collect(), versions.read()
    by_key = {(r["kind"], r["id"], r["url"]): r for r in feed}
    assert len(by_key) == len(feed) > 0
    for r in records.collect():
        change = by_key.pop(("record", r["id"], None), None)
        before = old.get((r["id"],))
        changed = [c for c in T.TYPED_RECORD_VALUES if before and before[c] != r[c]]
        assert (change and (change["op"], change["changed"])) == (("update", changed) if changed else None if before else ("insert", []))
        assert change is None or change["record"] == r
    pairs = defaultdict(set)
    for r in links.collect():
        before = old_links.get((r["id"],))
        pairs[r["movie_id"], r["url"]] |= {c for c in T.LINK_VALUES if before[c] != r[c]} if before else {"new"}
    for (owner, url), changed in pairs.items():
        change = by_key.pop(("link", owner, url), None)
        expected = ("insert", []) if changed == {"new"} else ("update", [c for c in T.LINK_VALUES if c in changed]) if changed else None
        assert (change and (change["op"], change["changed"])) == expected
    assert not by_key
    versions.publish(*merged, now, with_feed=True)
    assert versions.feed().count() == 0


@FOLDERS
def test_takedown(spark, root):
    address = F.coalesce(clean_url("href"), F.lit(""))
    notice = {h for (h,) in rows(spark, root, "rescrape_targets", address)} - {""}
    records = rows(spark, root, "chunk_records", "id", address, "chunk", "seq")
    published = rows(spark, root, "catalog_records", "id", address)
    ids = {r[0] for r in [*records, *published] if r[1] in notice and r[0]}
    goes = lambda r: r[1] in notice or (r[1] == "" and r[0] in ids)
    places, owners = {r[2:] for r in records if goes(r)}, {r[0] for r in published if goes(r)}
    expected = {"work_items": [h in notice for (h,) in rows(spark, root, "work_items", address)],
                "page_fetches": [h in notice for (h,) in rows(spark, root, "page_fetches", F.coalesce(clean_url("url"), F.lit("")))],
                "chunk_records": list(map(goes, records)), "catalog_records": list(map(goes, published)),
                "chunk_links": [r in places for r in rows(spark, root, "chunk_links", "chunk", "seq")],
                "catalog_links": [r in owners for (r,) in rows(spark, root, "catalog_links", "movie_id")]}
    got = {r["name"]: (r["removed"], r["kept"]) for r in deliveries.takedown_run(spark, root).collect()}
    assert got == {name: (sum(gone), len(gone) - sum(gone)) for name, gone in expected.items()}


def test_second_takedown_removes_nothing(spark):
    names = ("work_items", "page_fetches", "chunk_records", "chunk_links", "catalog_records", "catalog_links")
    notice, old = table(spark, data_root("odd"), "rescrape_targets"), [table(spark, data_root("odd"), n) for n in names]
    once = T.without_titles(notice, *old)
    twice = T.without_titles(notice, *once.values())
    assert [t.count() for t in once.values()] == [t.count() for t in twice.values()]
