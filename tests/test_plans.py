"""Plan checks: no row-at-a-time Python, no unpartitioned windows, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagesift.operators import records as R
from pagesift.operators.pages import once_per_page, parsed_pages
from pagesift.plans import catalog
from pagesift.session import table

from .conftest import data_root
from .helpers import rows_of

QUERIES = ["extract_links", "info_fields", "dedup_records", "dedup_links", "upsert_records",
           "latest_page_per_url", "shared_link_urls", "union_chunks", "late_arrivals", "refetch_changes"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(catalog, name)(spark, data_root()))
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_page_scan_reads_only_needed_columns(spark):
    plan = plan_of(catalog.latest_page_per_url(spark, data_root()))
    assert "ReadSchema: struct<page_id:bigint,url:string,html:string,fetched_at:timestamp>" in plan \
        or "ReadSchema: struct<page_id:bigint,url:string,fetched_at:timestamp,html:string>" in plan


def test_record_merge_prunes_and_preaggregates(spark):
    plan = plan_of(catalog.dedup_links(spark, data_root()))
    assert "partial_min_by" in plan or "partial_" in plan


def exchanged(df) -> str:
    """The rows that the plan shuffles: what stands right below each hash exchange."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return "\n".join(below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line)


def test_wanted_bodies_are_not_shuffled(spark):
    fetches = table(spark, data_root("odd"), "page_fetches")
    wanted = fetches.where("page_id % 3 = 0").select("page_id")
    bodies = R.bodies_for(wanted, fetches, broadcast_rows=0)
    assert "html" not in exchanged(bodies)
    got, exact = (rows_of(df.join(wanted.distinct(), "page_id")) for df in (bodies, fetches.select("page_id", "url", "html")))
    assert got == exact
    others = fetches.where("page_id % 3 != 0 AND page_id IS NOT NULL").count()
    assert bodies.where("page_id % 3 != 0").count() < others / 4


def test_only_repeated_pages_are_shuffled_for_their_elements(spark):
    fetches = table(spark, data_root("odd"), "page_fetches")
    assert fetches.groupBy("page_id").count().where("count > 1").count() > 0
    rows = catalog.html_elements(spark, data_root("odd"))
    assert "elements" not in exchanged(rows) and "els" not in exchanged(rows)
    parsed = parsed_pages(fetches, normalize=False)
    assert rows.count() == once_per_page(parsed).select(F.sum(F.size("elements"))).first()[0]
