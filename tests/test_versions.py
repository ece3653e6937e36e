"""Readers get the newest complete version of the catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagesift.operators import tables as T
from pagesift.plans.versions import Versions
from pagesift.session import scratch_path, table

from .conftest import data_root


def test_unfinished_version_is_ignored(spark):
    records, links, new_records, new_links = (
        table(spark, data_root("sf0.001"), n) for n in ("catalog_records", "catalog_links", "chunk_records", "chunk_links"))
    versions = Versions(spark, scratch_path(spark, "versions"))
    assert versions.current() is None and versions.read() is None
    versions.start(records, links)
    assert versions.read()[0].count() == records.count()

    merged = T.dedup_records(new_records), T.dedup_links(new_links)
    now = F.to_timestamp(F.lit("2026-09-01"))
    versions.publish(*merged, now)
    before = [sorted(map(str, t.collect())) for t in versions.read()]
    records.limit(0).write.parquet(f"{versions.folder(3)}/records")  # a publish that stopped halfway
    assert versions.current() == 2
    assert [sorted(map(str, t.collect())) for t in versions.read()] == before

    versions.publish(*merged, now)  # replaces what was left, and changes nothing
    assert versions.current() == 3
    assert [sorted(map(str, t.collect())) for t in versions.read()] == before
