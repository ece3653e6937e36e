"""Work selection and record assembly.

An extraction run pairs manifest items with stored page bodies, extracts each
page once, and turns every item into exactly one flat record (a success or an
error row) plus its download-link rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, clean_url, iso_timestamp, pipe_join, split_list, url_slug
from ..profile import INFO_FIELDS, Profile
from ..session import stored
from . import extract as X
from .html import parse_pages, spread_if_small
from .id_filter import may_be_in
from .pages import final_cover, final_date, final_title, once_per_page
from .tables import LINK_COLUMNS, RECORD_COLUMNS

MANIFEST_FIELDS = ("href", "title", "image", "date", "page")
# A finished link of a record, as carried in the ``links`` array column.
LINK_STRUCT = ("struct<link_pos:int," + ",".join(c + ":string" for c in LINK_COLUMNS[1:]) + ">")
# Pending sets at most this large are broadcast when selecting page bodies.
BROADCAST_ROWS = 2_000_000


# -- work selection ------------------------------------------------------------------

def with_ids(items: DataFrame) -> DataFrame:
    """Items that have an href, with their record id (slug of the raw href)."""
    return items.where(F.col("href").isNotNull()).withColumn("id", url_slug("href"))


def ledger_ids(ledger: DataFrame) -> DataFrame:
    """Distinct finished ids of a ledger (exact comparison, '' included)."""
    return ledger.select("id").distinct()


def pending_work(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest items with an href whose id the ledger has not finished.
    Repeated items stay repeated."""
    return with_ids(items).join(ledger_ids(ledger), "id", "left_anti")


def targeted_work(targets: DataFrame) -> DataFrame:
    """Target-list items with an href; the ledger is not consulted."""
    return with_ids(targets)


def stored_bodies(fetches: DataFrame) -> DataFrame:
    """The current body of each url: its non-NULL html row with the latest
    fetched_at, ties to the largest page_id.  Bodies are not moved: only
    (url, page_id, fetched_at) is aggregated, with a map-side partial step."""
    latest = F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id"))
    return (fetches.where(F.col("html").isNotNull())
            .groupBy("url").agg(latest.alias("b"))
            .select("url", "b.page_id", "b.fetched_at"))


def attach_pages(work: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each work item with the page_id of its stored body and a status:
    'ok' when one exists (an empty body counts), else 'fetch_failed'."""
    bodies = stored_bodies(fetches)
    joined = work.join(bodies, work["href"] == bodies["url"], "left").drop("url", "fetched_at")
    return joined.withColumn("status", F.when(F.col("page_id").isNotNull(), F.lit("ok"))
                             .otherwise(F.lit("fetch_failed")))


def bodies_for(attached: DataFrame, fetches: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Stored bodies of the attached items' page_ids, filtered where they are read, so
    that no body is shuffled.

    A page set of at most ``broadcast_rows`` is broadcast to the page scan.  A larger
    one becomes a filter of fixed size, which lets some other pages pass: join what is
    made of the bodies with the page_ids.  ``fetches`` must be a plain scan."""
    wanted = attached.where(F.col("page_id").isNotNull()).select("page_id").distinct()
    n = wanted.count()
    scan = fetches.select("page_id", "url", "html")
    if n == 0:
        return scan.limit(0)
    if n > broadcast_rows:
        return spread_if_small(may_be_in(scan, wanted, "page_id", n).where("wanted").drop("wanted"), scan)
    return spread_if_small(scan.join(F.broadcast(wanted), "page_id", "left_semi"), scan)


# -- record assembly ---------------------------------------------------------------

def extracted_pages(bodies: DataFrame, profile: Profile) -> DataFrame:
    """Manifest-independent facts of each page body, one row per page_id."""
    return once_per_page(X.page_facts(parse_pages(bodies), profile))


def ok_records(items: DataFrame, facts: DataFrame, profile: Profile, run_ts: Column) -> DataFrame:
    """Flat 24-column records of items whose stored body was extracted.

    ``items`` carries item_pos, id, the manifest fields and page_id."""
    j = items.join(facts.drop("url"), "page_id")
    info = {f: clean_text(f) for f in INFO_FIELDS}
    info["genres"] = pipe_join(split_list(F.col("genres")))
    cols = {
        "id": F.col("id"),
        "href": clean_url("href"),
        "title": final_title(),
        "cover_image": final_cover(),
        "date_posted": final_date(),
        "page": F.coalesce(F.col("page"), F.lit("")),
        "content_type": X.content_type(F.col("href"), F.col("info_type_hint"), profile),
        **info,
        "quality": clean_text("quality"),
        "synopsis": clean_text("synopsis"),
        "categories": pipe_join(F.col("categories")),
        "screenshots": pipe_join(X.screenshots(F.col("image_cands"), F.col("image"))),
        "watch_online": F.col("watch_online"),
        "scraped_at": iso_timestamp(run_ts),
        "detail_error": F.when(F.col("parse_error").isNotNull(), F.col("parse_error")).otherwise(F.lit("")),
    }
    # A body that could not be parsed keeps only the error-record columns.
    failed = F.col("parse_error").isNotNull()
    error_kept = ("id", "href", "page", "scraped_at", "detail_error")
    out = [cols[c] if c in error_kept else F.when(failed, F.lit("")).otherwise(cols[c]) for c in RECORD_COLUMNS]
    links = F.when(failed, F.array().cast(f"array<{LINK_STRUCT}>")).otherwise(F.col("links"))
    keep = [c for c in items.columns if c not in RECORD_COLUMNS and c not in MANIFEST_FIELDS]
    return j.select(*keep, *[c.alias(n) for c, n in zip(out, RECORD_COLUMNS)], links.alias("links"))


def error_records(items: DataFrame, run_ts: Column, code: Column | str = "fetch_failed") -> DataFrame:
    """Flat error records: only id, href, page, scraped_at and detail_error are
    filled; every other column is ''.  Extra item columns pass through."""
    code_col = F.lit(code) if isinstance(code, str) else code
    values = {
        "id": F.col("id"), "href": clean_url("href"), "page": F.coalesce(F.col("page"), F.lit("")),
        "scraped_at": iso_timestamp(run_ts), "detail_error": code_col,
    }
    keep = [c for c in items.columns if c not in RECORD_COLUMNS and c not in MANIFEST_FIELDS]
    empty_links = F.array().cast(f"array<{LINK_STRUCT}>")
    return items.select(*keep, *[values.get(c, F.lit("")).alias(c) for c in RECORD_COLUMNS],
                        empty_links.alias("links"))


def records_for(attached: DataFrame, fetches: DataFrame, profile: Profile, run_ts: Column) -> DataFrame:
    """One flat record per attached item, with its finished link structs."""
    attached = stored(attached, "attached")
    facts = extracted_pages(bodies_for(attached, fetches), profile)
    ok = ok_records(attached.where(F.col("status") == "ok"), facts, profile, run_ts)
    failed = error_records(attached.where(F.col("status") != "ok").drop("status", "page_id"), run_ts)
    ok = ok.drop("page_id", "status")
    return ok.unionByName(failed, allowMissingColumns=True)


def link_rows_of(records: DataFrame) -> DataFrame:
    """Flat link rows of assembled records (movie_id is the record id)."""
    keep = [c for c in records.columns if c not in RECORD_COLUMNS and c != "links"]
    return records.select(*keep, F.col("id").alias("movie_id"), F.inline("links")).select(
        *keep, "link_pos", "movie_id", clean_text("quality_group").alias("quality_group"), "resolution",
        "size", clean_text("label").alias("label"), "url")
