"""Resumable runs, consolidation, publishing and the manifest reader."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from pagesift.operators import records as R
from pagesift.operators import tables as T
from pagesift.plans.runs import ChunkStore, budgeted_runs, detail_ingest, extraction_run, publish, resume_until_complete
from pagesift.session import table

from .conftest import data_root
from .helpers import rows_of
from .test_extract_pages import FULL_HREF, FULL_PAGE, PROFILE, fetches, items

def ts():
    return F.to_timestamp(F.lit("2026-09-01 00:00:00"))


def _inputs(spark):
    # made-up manifest: one page with a body, one never fetched, one listed twice
    hrefs = [FULL_HREF, "https://catalog.example.com/missing/", "https://catalog.example.com/x.html",
             "https://catalog.example.com/x.html", None]
    it = items(spark, [(h, f"T{i}", None, None, str(i)) for i, h in enumerate(hrefs)])
    f = fetches(spark, [(FULL_HREF, FULL_PAGE), ("https://catalog.example.com/x.html", "<h1>X</h1>")])
    return it, f


def test_run_then_nothing_pending(spark, scratch):
    it, f = _inputs(spark)
    store = ChunkStore(spark, os.path.join(scratch, "store"))
    first = detail_ingest(store, it, f, PROFILE, ts()).first()
    assert (first["pending"], first["ok"], first["err"], first["skip"]) == (4, 3, 1, 0)
    second = detail_ingest(store, it, f, PROFILE, ts()).first()
    assert second["pending"] == 0
    recs = store.records()
    assert recs.count() == 4
    assert sorted(r["seq"] for r in recs.collect()) == [1, 2, 3, 4]
    merged_records, merged_links = store.merged()
    assert merged_records.count() == 3      # x listed twice: earliest row kept
    assert merged_links.count() == 2


def test_stopped_run_is_redone_without_repeats(spark, scratch, monkeypatch):
    it, f = _inputs(spark)
    store = ChunkStore(spark, os.path.join(scratch, "store"))

    def stop(self, run):
        raise RuntimeError("stopped before commit")

    # the first run writes its chunks and ledger lines, then stops
    with monkeypatch.context() as m:
        m.setattr(ChunkStore, "commit", stop)
        try:
            extraction_run(store, R.pending_work(it, store.ledger()), f, PROFILE, ts())
        except RuntimeError:
            pass
    assert store.committed_runs() == []
    assert store.ledger().count() == 0
    again = detail_ingest(store, it, f, PROFILE, ts()).first()
    assert again["pending"] == 4
    assert store.records().count() == 4
    assert store.ledger().count() == 3


def test_budgeted_runs_equal_one_run(spark, scratch):
    it, f = _inputs(spark)
    small = ChunkStore(spark, os.path.join(scratch, "small"))
    report = resume_until_complete(small, it, f, PROFILE, ts(), budget=2).orderBy("run_no").collect()
    assert [(r["run_no"], r["handled"]) for r in report] == [(1, 2), (2, 2)]
    full = ChunkStore(spark, os.path.join(scratch, "full"))
    detail_ingest(full, it, f, PROFILE, ts())
    a = sorted(tuple(r) for r in small.merged()[0].drop("chunk", "seq").collect())
    b = sorted(tuple(r) for r in full.merged()[0].drop("chunk", "seq").collect())
    assert a == b


def test_small_runs_read_the_pages_together(spark, scratch, monkeypatch):
    it, f = _inputs(spark)
    reads, records_for = [], R.records_for
    monkeypatch.setattr(R, "records_for", lambda *args: reads.append(1) or records_for(*args))
    store = ChunkStore(spark, os.path.join(scratch, "store"))
    report = resume_until_complete(store, it, f, PROFILE, ts(), budget=1).orderBy("run_no").collect()
    assert [tuple(r) for r in report] == [(1, 1, 1, 0), (2, 1, 0, 1), (3, 1, 1, 0)]  # x is listed twice and done by then
    assert len(reads) == 1
    assert store.committed_runs() == [1, 2, 3]


def test_runs_leave_out_what_earlier_ones_handle(spark):
    ids = [f"p{k * k % 67 % 40}" for k in range(120)]
    expected, rest = [], list(enumerate(ids))
    while rest:
        expected.append(rest[:7])
        done = {i for _, i in rest[:7]}
        rest = [x for x in rest[7:] if x[1] not in done]
    pending = spark.createDataFrame(list(enumerate(ids)), "item_pos long, id string")
    for most, tries in ((100, 10), (2, 10), (100, 1)):
        rows = sorted(tuple(r) for r in budgeted_runs(pending, 7, most, tries).select("run", "item_pos", "id").collect())
        runs = rows[-1][0] + 1
        assert rows == [(k, *x) for k, run in enumerate(expected[:runs]) for x in run]
        assert runs == len(expected) if most == 100 and tries == 10 else 1 <= runs <= most


def test_ids_with_line_breaks_reach_the_ledger(spark, scratch):
    # made-up manifest whose hrefs end in a line break, so their ids hold one
    hrefs = ["https://catalog.example.com/y.html\n", "https://catalog.example.com/z/\n",
             "https://catalog.example.com/w"]
    it = items(spark, [(h, f"T{i}", None, None, str(i)) for i, h in enumerate(hrefs)])
    f = fetches(spark, [("https://catalog.example.com/w", "<h1>W</h1>")])
    store = ChunkStore(spark, os.path.join(scratch, "store"))
    report = resume_until_complete(store, it, f, PROFILE, ts(), budget=2).orderBy("run_no").collect()
    assert [(r["run_no"], r["handled"]) for r in report] == [(1, 2), (2, 1)]
    assert sorted(r["id"] for r in store.ledger().collect()) == ["\n", "w", "y\n"]


def test_publish_twice_is_stable(spark, scratch):
    it, f = _inputs(spark)
    store = ChunkStore(spark, os.path.join(scratch, "store"))
    detail_ingest(store, it, f, PROFILE, ts())
    mr, ml = store.merged()
    empty_r = spark.createDataFrame([], "id string, href string, title string, cover_image string, "
                                    "date_posted string, page int, content_type string, movie_name string, "
                                    "release_year string, format string, size string, original_lang string, "
                                    "quality string, genres array<string>, cast_list array<string>, "
                                    "imdb_rating string, season string, episodes string, synopsis string, "
                                    "categories array<string>, screenshots array<string>, watch_online string, "
                                    "scraped_at timestamp, detail_error string, inserted_at timestamp")
    empty_l = spark.createDataFrame([], "id bigint, movie_id string, quality_group string, resolution string, "
                                    "size string, label string, url string")
    r1, l1, rep1 = publish(empty_r, empty_l, mr, ml, os.path.join(scratch, "v1"), ts())
    r2, l2, rep2 = publish(r1, l1, mr, ml, os.path.join(scratch, "v2"), ts())
    assert sorted(tuple(r) for r in rep1.collect()) == sorted(tuple(r) for r in rep2.collect())
    assert sorted(tuple(r) for r in l1.collect()) == sorted(tuple(r) for r in l2.collect())
    assert r2.count() == 3


def test_a_run_adds_only_new_keys_to_the_merged_tables(spark, scratch):
    """The merged tables equal a merge of all chunks, and earlier parts aren't written again."""
    it, f = _inputs(spark)
    root = data_root("odd")
    base = [table(spark, root, name) for name in ("chunk_records", "chunk_links")]
    store = ChunkStore(spark, os.path.join(scratch, "store"), *base)
    store.consolidate()
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{store.path}/merged/*/run=*/*.parquet")}
    resume_until_complete(store, it, f, PROFILE, ts(), budget=2)
    assert files and all(os.stat(p).st_mtime_ns == changed for p, changed in files.items())
    for merged, rows, merge in zip(store.merged(), (store.records(), store.links()), (T.dedup_records, T.dedup_links)):
        assert rows_of(merged) == rows_of(merge(rows).select(*merged.columns))
