"""Links over time: the live table of a stream and the history of snapshots.  The
pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pagesift.operators import records as R
from pagesift.operators.history import link_history
from pagesift.plans import catalog
from pagesift.profile import CATALOG
from pagesift.session import table
from pagesift.streaming.live_links import LiveLinks

from .conftest import data_root
from .helpers import rows_of

SCHEMA = "page_id long, url string, html string, fetched_at timestamp"
X, Y = "https://catalog.example.com/x.html", "https://catalog.example.com/y/x"


def at(hour):
    return dt.datetime(2026, 5, 1) + dt.timedelta(hours=hour)


def body(*names):
    return "".join(f'<h3><a href="https://files.example.net/{n}">{n} 720p</a></h3>' for n in names)


# Arrivals of page x: a late one (5), a failed one (6), a replayed one (3), equal times (7, 8).
ROWS = [(1, X, body("a", "b"), at(1)), (2, Y, body("a"), at(1)), (3, X, body("b", "c"), at(5)), (3, X, body("b", "c"), at(5)),
        (5, X, body("old"), at(2)), (6, X, None, at(9)), (7, Y, body("q"), at(4)), (8, Y, body("a"), at(4))]


def current(live):
    return {(r["page_url"], r["url"].rsplit("/", 1)[1], r["page_id"], r["movie_id"], r["resolution"]) for r in live.read().collect()}


def test_newer_bodies_replace_links(spark, scratch):
    live = LiveLinks(spark, scratch, merge_every=2)
    assert live.read().collect() == []
    expected = [{(X, "a", 1, "x", "720p"), (X, "b", 1, "x", "720p")}, {(Y, "a", 2, "x", "720p")},
                {(X, "b", 3, "x", "720p"), (X, "c", 3, "x", "720p")}, {(Y, "a", 8, "x", "720p")}]
    live.add(spark.createDataFrame(ROWS[:2], SCHEMA), 0, CATALOG)
    assert current(live) == expected[0] | expected[1]
    for number, rows in enumerate((ROWS[2:5], ROWS[4:6], ROWS[6:]), 1):
        batch = spark.createDataFrame(rows, SCHEMA)
        live.add(batch, number, CATALOG)
        before = current(live)
        live.add(batch, number, CATALOG)  # a repeated batch
        assert current(live) == before
    assert current(live) == expected[2] | expected[3]
    live.add(spark.createDataFrame([(9, X, "", at(20))], SCHEMA), 4, CATALOG)  # an empty body clears its page
    assert current(live) == expected[3]


@pytest.mark.parametrize("folder, files", [("odd", 5), ("sf0.001", 3)])
def test_any_order_and_restart_give_the_same_links(spark, scratch, folder, files):
    """The stored pages in shuffled part files, with a restart after the first of them."""
    fetches = table(spark, data_root(folder), "page_fetches")
    parts = fetches.withColumn("part", F.pmod(F.xxhash64("page_id", "html"), F.lit(files)))
    live = LiveLinks(spark, f"{scratch}/live", merge_every=2)
    for some in ("part = 0", "part > 0"):
        parts.where(some).repartition(files).drop("part").write.mode("append").parquet(f"{scratch}/pages")
        stream = spark.readStream.schema(fetches.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/pages")
        live.follow(stream, CATALOG).awaitTermination()
    newest = R.stored_bodies(fetches).select("page_id", F.col("url").alias("page_url"))
    links = catalog.extract_links(spark, data_root(folder)).join(newest, "page_id")
    got = live.read()
    assert rows_of(got) == rows_of(links.select(*got.columns))


def test_runs_of_links(spark):
    rows = [*ROWS, (10, X, body("a", "c"), at(30)), (11, X, "", at(31)), (12, X, body("c"), at(32))]
    got = {(r["first_page_id"], r["url"].rsplit("/", 1)[1], r["first_seen"], r["last_seen"], r["snapshots"], r["gone_at"])
           for r in link_history(spark.createDataFrame(rows, SCHEMA), CATALOG).collect()}
    assert got == {(1, "a", at(1), at(1), 1, at(2)), (1, "b", at(1), at(1), 1, at(2)), (5, "old", at(2), at(2), 1, at(5)),
                   (3, "b", at(5), at(5), 1, at(30)), (3, "c", at(5), at(30), 2, at(31)), (10, "a", at(30), at(30), 1, at(31)),
                   (12, "c", at(32), at(32), 1, None),
                   (2, "a", at(1), at(1), 1, at(4)), (7, "q", at(4), at(4), 1, at(4)), (8, "a", at(4), at(4), 1, None)}


def test_history_of_random_snapshots(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice([X, X, Y]), rng.choice([None, body(*rng.sample("abcd", rng.randint(0, 4)))]), at(rng.randint(0, 40))) for k in range(120)]
    expected = []
    for page in (X, Y):
        shots = sorted((when, k, html) for k, url, html, when in rows if url == page and html is not None)
        for name in "abcd":
            run = []
            for shot in [*shots, (None, None, "")]:
                if f"/{name}\"" in shot[2]:
                    run.append(shot)
                elif run:
                    expected.append((run[0][1], name, page, run[0][0], run[-1][0], len(run), shot[0]))
                    run = []
    got = link_history(spark.createDataFrame(rows, SCHEMA).repartition(3), CATALOG).collect()
    key = lambda r: (r[0], r[1])
    assert sorted(((r[0], r[1].rsplit("/", 1)[1], *r[2:]) for r in got), key=key) == sorted(expected, key=key)


def test_snapshots_add_up_to_links(spark):
    root = data_root("odd")
    assert catalog.link_history(spark, root).agg(F.sum("snapshots")).first()[0] == catalog.extract_links(spark, root).count()


def test_merges_become_rarer_as_batches_add_up():
    live, merges = LiveLinks(None, ""), [-1]
    for batch in range(10_000):
        if live._merge_due(batch, merges[-1]):
            merges.append(batch)
    assert len(merges) < 15
