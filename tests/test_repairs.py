"""Results that must hold on repeated runs, other sessions and odd values."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from pagesift.functions.text import iso_timestamp, parse_iso_timestamp
from pagesift.operators import pages as P
from pagesift.operators import tables as T
from pagesift.plans import catalog
from pagesift.plans.runs import publish

from .conftest import data_root
from .test_extract_pages import PROFILE, fetches

RECORDS = ("id string, href string, title string, cover_image string, date_posted string, page int, content_type string, "
           "movie_name string, release_year string, format string, size string, original_lang string, quality string, "
           "genres array<string>, cast_list array<string>, imdb_rating string, season string, episodes string, synopsis string, "
           "categories array<string>, screenshots array<string>, watch_online string, scraped_at timestamp, detail_error string, "
           "inserted_at timestamp")
LINKS = "id bigint, movie_id string, quality_group string, resolution string, size string, label string, url string"


def chunk_rows(spark, ids):
    blank = {c: "" for c in T.RECORD_COLUMNS}
    schema = ", ".join(f"{c} string" for c in T.RECORD_COLUMNS) + ", chunk int, seq int"
    return spark.createDataFrame([tuple((blank | {"id": i}).values()) + (1, k) for k, i in enumerate(ids, 1)], schema)


def test_publishing_again_changes_nothing(spark, scratch):
    records = chunk_rows(spark, ["a", ""])
    links = spark.createDataFrame([("a", "", "", "", "first", "u", 1, 1, 0), ("a", "", "", "", "second", "u ", 1, 1, 1),
                                   ("a", "", "", "", "", " ", 1, 1, 2), ("gone", "", "", "", "", "v", 1, 1, 3)],
                                  ", ".join(f"{c} string" for c in T.LINK_COLUMNS) + ", chunk int, seq int, link_pos int")
    now, seen = F.lit("2026-09-01 00:00:00").cast("timestamp"), []
    r, k = spark.createDataFrame([], RECORDS), spark.createDataFrame([], LINKS)
    for turn in range(3):
        out = os.path.join(scratch, str(turn))
        r, k, _ = publish(r, k, records, links, out, now)
        seen.append((sorted(map(tuple, r.collect())), sorted(map(tuple, k.collect()))))
    assert seen[0] == seen[1] == seen[2] and [row[5] for row in seen[0][1]] == ["first"]
    rejected = spark.read.parquet(f"{out}/rejected_links").select("link_pos", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(1, "repeated url"), (2, "blank url"), (3, "no record")]
    assert spark.read.parquet(f"{out}/rejected_records").count() == 1


def test_line_pairs_beside_an_unknown_label(spark):
    rows = P.line_pair_rows(fetches(spark, [("https://catalog.example.com/x", "<b>Note</b>: hi<p>Season: 2</p>")]), PROFILE)
    assert [(r["key"], r["value"]) for r in rows.collect()] == [("Season", " 2")]


def test_time_without_offset_is_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        texts = ["2026-03-01T03:04:05", "2026-03-01 03:04", "2026-03-01T03:04:05+01:00", "2026-03-01T03:04:05Z", "2026-03-01"]
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_timestamp(parse_iso_timestamp("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] and r[0][11:19] for r in rows] == ["03:04:05", "03:04:00", "02:04:05", "03:04:05", None]


def test_page_stream_reads_a_folder_of_part_files(spark, scratch):
    for name in ("work_items", "done_ledger", "chunk_records"):
        os.symlink(os.path.join(data_root(), f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    pages = spark.read.parquet(os.path.join(data_root(), "page_fetches.parquet"))
    pages.repartition(3, "url").write.parquet(os.path.join(scratch, "page_fetches.parquet"))
    ids = [{r["id"] for r in catalog.page_stream_ingest(spark, root).select("id").collect()} for root in (scratch, data_root())]
    assert ids[0] == ids[1] and ids[0]
