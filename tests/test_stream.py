"""Stream ingestion emits each pending id once and survives a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pagesift.plans import catalog
from pagesift.streaming.pages import emitted_ids, start_page_stream

from .conftest import data_root
from .helpers import rows_of
from .test_extract_pages import FULL_HREF, FULL_PAGE, PROFILE, items

SCHEMA = "page_id bigint, url string, html string"


def _arrive(spark, folder, name, rows, mode="overwrite"):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode(mode).parquet(os.path.join(folder, name))


def _run(spark, pages_dir, it, ledger, out):
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(pages_dir))
    q = start_page_stream(stream, it, ledger, out, PROFILE, F.to_timestamp(F.lit("2026-09-01 00:00:00")))
    q.awaitTermination()


def test_first_arrival_wins_and_restart_adds_nothing(spark, scratch):
    pages_dir = os.path.join(scratch, "pages")
    out = os.path.join(scratch, "out")
    x = "https://catalog.example.com/x.html"
    done = "https://catalog.example.com/done.html"
    it = items(spark, [(FULL_HREF, "A", None, None, "1"), (x, "X", None, None, None),
                       (x, "X again", None, None, None), (done, "D", None, None, None)])
    ledger = spark.createDataFrame([("done",)], "id string")
    # made-up arrivals: x first fails, then succeeds; the full page arrives twice
    _arrive(spark, pages_dir, "a", [(1, x, None), (2, FULL_HREF, FULL_PAGE), (3, done, "<p>d</p>")])
    _run(spark, pages_dir, it, ledger, out)
    _arrive(spark, pages_dir, "b", [(4, x, "<h1>X</h1>"), (2, FULL_HREF, FULL_PAGE)])
    _run(spark, pages_dir, it, ledger, out)
    got = {r["id"]: (r["page_id"], r["detail_error"]) for r in emitted_ids(spark, out).collect()}
    assert got == {"12-red-fox": (2, ""), "x": (1, "fetch_failed")}
    _run(spark, pages_dir, it, ledger, out)
    assert emitted_ids(spark, out).count() == 2


def test_files_in_any_order_give_the_first_arrivals(spark, scratch, monkeypatch):
    monkeypatch.setattr(catalog._page_stream, "__defaults__", (1,))  # each file is a batch
    root = data_root("odd")
    os.mkdir(f"{scratch}/tables")
    for name in os.listdir(root):
        if name != "page_fetches.parquet":
            os.symlink(f"{root}/{name}", f"{scratch}/tables/{name}")
    spark.read.parquet(f"{root}/page_fetches.parquet").repartition(4, F.xxhash64("page_id", "html")).write.parquet(f"{scratch}/tables/page_fetches.parquet")
    assert rows_of(catalog.page_stream_ingest(spark, f"{scratch}/tables")) == rows_of(catalog.page_stream_ingest(spark, root))


def test_small_files_share_a_batch(spark, scratch):
    for k in range(3):
        _arrive(spark, scratch, "page_fetches.parquet", [(k, f"https://catalog.example.com/{k}.html", "<p>x</p>")], "append")

    def batches(*size):
        found, checkpoint = [], f"{scratch}/checkpoint{len(size)}"
        stream = catalog._page_stream(spark, scratch, *size).writeStream.option("checkpointLocation", checkpoint)
        stream.foreachBatch(lambda batch, number: found.append(batch.count())).trigger(availableNow=True).start().awaitTermination()
        return found

    assert batches() == [3]
    assert batches(1) == [1, 1, 1]
