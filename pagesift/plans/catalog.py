"""Named queries over the catalog tables.

Each query takes ``(spark, root)``, where ``root`` is the folder holding the
Parquet tables (``work_items``, ``rescrape_targets``, ``page_fetches``,
``done_ledger``, ``chunk_records``, ``chunk_links``, ``catalog_records``,
``catalog_links``), and returns a DataFrame.  The queries are thin: they read
the tables and call the operators, which do the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (
    absolute_url,
    clean_text,
    clean_url,
    iso_timestamp,
    parse_iso_timestamp,
    pipe_join,
    pipe_to_array,
    safe_int,
    split_list,
    url_slug,
)
from ..operators import pages as P
from ..operators import records as R
from ..operators import reports as A
from ..operators import tables as T
from ..profile import CATALOG, Profile
from ..session import has_table, stored, table
from .runs import ChunkStore
from .versions import Versions

# Default run time of the extraction queries: the end of the tables' time range.
DEFAULT_RUN_TS = "2026-09-01 00:00:00"


def run_ts_col(run_ts: str = DEFAULT_RUN_TS) -> Column:
    return F.to_timestamp(F.lit(run_ts))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table(spark, root, name)


# -- manifest columns ------------------------------------------------------------------

def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Manifest titles as single-line normalized text."""
    return _t(spark, root, "work_items").select("item_pos", clean_text("title").alias("title"))


def clean_hrefs(spark: SparkSession, root: str) -> DataFrame:
    """Manifest hrefs cleaned the way extracted URLs are."""
    return _t(spark, root, "work_items").select("item_pos", clean_url("href").alias("href"))


def manifest_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Record id of every manifest item."""
    return _t(spark, root, "work_items").select("item_pos", "href", url_slug("href").alias("id"))


def absolute_images(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    """Manifest cover images made absolute against the site base URL."""
    return _t(spark, root, "work_items").select(
        "item_pos", absolute_url("image", profile.base_url).alias("image_url"))


def manifest_page_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Listing page numbers as integers (NULL when not an integer)."""
    return _t(spark, root, "work_items").select("item_pos", "page", safe_int("page").alias("page_no"))


# -- flat chunk columns ------------------------------------------------------------------

def record_genre_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre item of each flat record."""
    recs = _t(spark, root, "chunk_records")
    return (recs.select("chunk", "seq", F.posexplode(split_list("genres")).alias("pos", "genre"))
            .select("chunk", "seq", (F.col("pos") + 1).cast("int").alias("item_no"), "genre"))


def chunk_record_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-joined list columns of flat records as arrays."""
    recs = _t(spark, root, "chunk_records")
    return recs.select("chunk", "seq", pipe_to_array("genres").alias("genres"),
                       pipe_to_array("cast").alias("cast_list"),
                       pipe_to_array("categories").alias("categories"),
                       pipe_to_array("screenshots").alias("screenshots"))


def catalog_flat_lists(spark: SparkSession, root: str) -> DataFrame:
    """Published list columns back in their flat pipe-joined form."""
    recs = _t(spark, root, "catalog_records")
    return recs.select("id", pipe_join("genres").alias("genres"), pipe_join("cast_list").alias("cast"),
                       pipe_join("categories").alias("categories"), pipe_join("screenshots").alias("screenshots"))


def link_resolutions(spark: SparkSession, root: str) -> DataFrame:
    from ..functions.text import label_resolution
    links = _t(spark, root, "chunk_links")
    return links.select("chunk", "seq", "link_pos", "label", label_resolution("label").alias("resolution"))


def link_sizes(spark: SparkSession, root: str) -> DataFrame:
    from ..functions.text import label_size
    links = _t(spark, root, "chunk_links")
    return links.select("chunk", "seq", "link_pos", "label", label_size("label").alias("size"))


def scraped_at_parse(spark: SparkSession, root: str) -> DataFrame:
    """Scrape times parsed to instants and rendered back in one UTC form."""
    recs = _t(spark, root, "chunk_records").select("chunk", "seq", parse_iso_timestamp("scraped_at").alias("scraped_at"))
    return recs.select("chunk", "seq", "scraped_at", iso_timestamp("scraped_at").alias("scraped_at_text"))


# -- page extraction -------------------------------------------------------------------

def html_elements(spark: SparkSession, root: str) -> DataFrame:
    return P.html_element_rows(_t(spark, root, "page_fetches"))


def labelled_pairs(spark: SparkSession, root: str) -> DataFrame:
    return P.labelled_pair_rows(_t(spark, root, "page_fetches"))


def line_pairs(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.line_pair_rows(_t(spark, root, "page_fetches"), profile)


def info_fields(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.info_field_rows(_t(spark, root, "page_fetches"), profile)


def section_text(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.section_rows(_t(spark, root, "page_fetches"), profile)


def image_list(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.image_rows(_t(spark, root, "page_fetches"), _t(spark, root, "work_items"), profile)


def embed_url(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.embed_rows(_t(spark, root, "page_fetches"), profile)


def category_links(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.category_rows(_t(spark, root, "page_fetches"), profile)


def title_fallback(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.title_rows(_t(spark, root, "page_fetches"), _t(spark, root, "work_items"), profile)


def cover_fallback(spark: SparkSession, root: str) -> DataFrame:
    return P.cover_rows(_t(spark, root, "page_fetches"), _t(spark, root, "work_items"))


def date_fallback(spark: SparkSession, root: str) -> DataFrame:
    return P.date_rows(_t(spark, root, "page_fetches"), _t(spark, root, "work_items"))


def content_type(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.content_type_rows(_t(spark, root, "page_fetches"), profile)


def container_links(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.container_link_rows(_t(spark, root, "page_fetches"), profile)


def heading_links(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.heading_link_rows(_t(spark, root, "page_fetches"), profile)


def allowlisted_links(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.allowlisted_link_rows(_t(spark, root, "page_fetches"), profile)


def heading_fill(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.heading_fill_rows(_t(spark, root, "page_fetches"), profile)


def link_filter(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.link_filter_rows(_t(spark, root, "page_fetches"), profile)


def link_tier_fallback(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.link_tier_rows(_t(spark, root, "page_fetches"), profile)


def dedup_page_links(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.dedup_page_link_rows(_t(spark, root, "page_fetches"), profile)


def extract_links(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.extract_link_rows(_t(spark, root, "page_fetches"), profile)


def link_history(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    """When each link appeared on its page and when it left, over all stored snapshots."""
    from ..operators.history import link_history as history
    return history(_t(spark, root, "page_fetches"), profile)


def quality_rollup(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    return P.quality_rows(_t(spark, root, "page_fetches"), profile)


# -- work selection and records ------------------------------------------------------------

def pending_work(spark: SparkSession, root: str) -> DataFrame:
    work = R.pending_work(_t(spark, root, "work_items"), _t(spark, root, "done_ledger"))
    return work.select("item_pos", "href", "id")


def targeted_reprocess(spark: SparkSession, root: str) -> DataFrame:
    return R.targeted_work(_t(spark, root, "rescrape_targets")).select("item_pos", "href", "id")


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    work = R.pending_work(_t(spark, root, "work_items"), _t(spark, root, "done_ledger"))
    return R.attach_pages(work, _t(spark, root, "page_fetches")).select("item_pos", "id", "page_id", "status")


def extract_records(spark: SparkSession, root: str, profile: Profile = CATALOG,
                    run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Flat records of pending items with a stored body."""
    fetches = _t(spark, root, "page_fetches")
    work = R.pending_work(_t(spark, root, "work_items"), _t(spark, root, "done_ledger"))
    # Kept: choosing the bodies and assembling the records both read it, and
    # recomputing it would scan the html column again.
    attached = stored(R.attach_pages(work, fetches).where(F.col("status") == "ok"), "attached")
    facts = R.extracted_pages(R.bodies_for(attached, fetches), profile)
    recs = R.ok_records(attached, facts, profile, run_ts_col(run_ts))
    return recs.select("item_pos", *T.RECORD_COLUMNS)


def error_records(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Error records of manifest items whose page has no stored body."""
    fetches = _t(spark, root, "page_fetches")
    items = R.with_ids(_t(spark, root, "work_items"))
    stored = R.stored_bodies(fetches).select(F.col("url").alias("href"))
    missing = items.join(stored, "href", "left_anti")
    ts = run_ts_col(run_ts)
    return missing.select("item_pos", "id", clean_url("href").alias("href"),
                          F.coalesce("page", F.lit("")).alias("page"), ts.alias("scraped_at"),
                          F.lit("fetch_failed").alias("detail_error"))


def chunk_assign(spark: SparkSession, root: str) -> DataFrame:
    work = R.pending_work(_t(spark, root, "work_items"), _t(spark, root, "done_ledger")).select("item_pos")
    start = T.chunk_start(_t(spark, root, "chunk_records"))
    return T.chunk_assign(work, start).select("item_pos", "chunk", "seq")


def ledger_scan(spark: SparkSession, root: str) -> DataFrame:
    return R.ledger_ids(_t(spark, root, "done_ledger"))


# -- chunk tables ----------------------------------------------------------------------

def typed_records(spark: SparkSession, root: str) -> DataFrame:
    return T.typed_records(_t(spark, root, "chunk_records"))


def typed_links(spark: SparkSession, root: str) -> DataFrame:
    return T.typed_links(_t(spark, root, "chunk_links"))


def dedup_records(spark: SparkSession, root: str) -> DataFrame:
    return T.dedup_records(_t(spark, root, "chunk_records")).select(*T.RECORD_COLUMNS, "chunk", "seq")


def dedup_links(spark: SparkSession, root: str) -> DataFrame:
    return T.dedup_links(_t(spark, root, "chunk_links")).select(*T.LINK_COLUMNS, "chunk", "seq", "link_pos")


def union_chunks(spark: SparkSession, root: str) -> DataFrame:
    return T.union_chunks(_t(spark, root, "chunk_records"))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return T.key_violations(_t(spark, root, "chunk_records"), _t(spark, root, "chunk_links"))


def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    links = _t(spark, root, "chunk_links")
    out = T.orphan_links(links, _t(spark, root, "chunk_records"), _t(spark, root, "catalog_records"))
    return out.select("chunk", "seq", "link_pos", "movie_id", "url")


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.outcome_counts(_t(spark, root, "chunk_records"))


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return A.error_breakdown(_t(spark, root, "chunk_records"))


def shared_link_urls(spark: SparkSession, root: str) -> DataFrame:
    return A.shared_link_urls(_t(spark, root, "chunk_links"))


def chunk_health(spark: SparkSession, root: str) -> DataFrame:
    return A.chunk_health(_t(spark, root, "chunk_records"), _t(spark, root, "chunk_links"))


# -- published tables ---------------------------------------------------------------------

def _new_version(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new table version under the shared scratch folder,
    mark it complete, and return it read back."""
    from ..session import scratch_path
    folder = scratch_path(spark, purpose)
    df.write.mode("overwrite").parquet(f"{folder}/table")
    spark.createDataFrame([("complete",)], "state string").write.mode("overwrite").json(f"{folder}/_published")
    return spark.read.parquet(f"{folder}/table")


def upsert_records(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """New record table after upserting the merged chunk records; written as a
    new version, refused when the source breaks the id key."""
    source = T.record_source(_t(spark, root, "chunk_records"))
    if source.groupBy("id").count().where("count > 1").limit(1).count():
        raise ValueError("source records break the id key; nothing was written")
    new = T.upsert_records(_t(spark, root, "catalog_records"), source, run_ts_col(run_ts))
    return _new_version(spark, new, "records")


def upsert_links(spark: SparkSession, root: str) -> DataFrame:
    """New link table after upserting the merged chunk links; existing ids
    kept, new pairs numbered above them; written as a new version."""
    source = T.link_source(_t(spark, root, "chunk_links"))
    return _new_version(spark, T.upsert_links(_t(spark, root, "catalog_links"), source), "links")


def publish_change_summary(spark: SparkSession, root: str) -> DataFrame:
    source = T.record_source(_t(spark, root, "chunk_records"))
    return T.change_summary(_t(spark, root, "catalog_records"), source)


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Remove delisted records and their links; writes both tables as a new
    version and returns (id, links_removed)."""
    records, links, report = T.cascade_delete(_t(spark, root, "catalog_records"),
                                              _t(spark, root, "catalog_links"), _t(spark, root, "work_items"))
    _new_version(spark, records, "delisted-records")
    _new_version(spark, links, "delisted-links")
    return report


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.table_counts(_t(spark, root, "catalog_records"), _t(spark, root, "catalog_links"))


def type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return A.type_breakdown(_t(spark, root, "catalog_records"))


def catalog_verify_report(spark: SparkSession, root: str) -> DataFrame:
    return A.verify_report(_t(spark, root, "catalog_records"), _t(spark, root, "catalog_links"))


def rescrape_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Published records whose last extraction failed, also written as a
    target list (JSON Lines with href, title, image, date, page)."""
    from ..session import scratch_path
    from ..sources.chunks import write_target_list
    recs = _t(spark, root, "catalog_records")
    out = recs.where(F.col("detail_error").isNotNull()).select(
        "id", "href", "title", F.col("cover_image").alias("image"), F.col("date_posted").alias("date"),
        F.col("page").cast("string").alias("page"), F.col("detail_error").alias("reason"))
    write_target_list(out, scratch_path(spark, "targets"))
    return out.select("id", "href", "page", "reason")


def stale_records(spark: SparkSession, root: str) -> DataFrame:
    recs = _t(spark, root, "catalog_records").where(F.col("href").isNotNull() & F.col("scraped_at").isNotNull())
    bodies = R.stored_bodies(_t(spark, root, "page_fetches"))
    j = recs.join(bodies, recs["href"] == bodies["url"])
    return j.where(F.col("fetched_at") > F.col("scraped_at")).select("id", "scraped_at", "page_id", "fetched_at")


def field_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    return A.field_fill_rates(_t(spark, root, "catalog_records"))


def link_host_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return A.link_host_breakdown(_t(spark, root, "catalog_links"))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_counts(_t(spark, root, "catalog_records"))


def records_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.records_by_year(_t(spark, root, "catalog_records"))


def resolution_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.resolution_counts(_t(spark, root, "catalog_links"))


def records_without_links(spark: SparkSession, root: str) -> DataFrame:
    """Published successful records without any published link."""
    return A.records_without_links(_t(spark, root, "catalog_records"), _t(spark, root, "catalog_links"))


def links_per_record(spark: SparkSession, root: str) -> DataFrame:
    """Records per (content type, number of published links)."""
    return A.links_per_record(_t(spark, root, "catalog_records"), _t(spark, root, "catalog_links"))


def missing_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of published series that lack a download link."""
    return A.missing_episodes(_t(spark, root, "catalog_records"), _t(spark, root, "catalog_links"))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Published records that describe one title under several ids."""
    return A.duplicate_titles(_t(spark, root, "catalog_records"))


# -- manifest and fetch history -------------------------------------------------------------

def slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    return A.slug_collisions(_t(spark, root, "work_items"))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return A.coverage_report(_t(spark, root, "work_items"), _t(spark, root, "done_ledger"),
                             _t(spark, root, "page_fetches"), _t(spark, root, "catalog_records"))


def crawl_frontier(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    """Pages of the site that are linked but not listed, also written as manifest items."""
    from ..session import scratch_path
    from ..sources.chunks import write_target_list
    found = stored(P.crawl_frontier(_t(spark, root, "page_fetches"), _t(spark, root, "work_items"), profile), "frontier")
    write_target_list(found.select(F.col("url").alias("href")), scratch_path(spark, "frontier-items"))
    return found


def latest_page_per_url(spark: SparkSession, root: str) -> DataFrame:
    return A.latest_page_per_url(_t(spark, root, "page_fetches"))


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    return A.refetch_changes(_t(spark, root, "page_fetches"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return A.late_arrivals(_t(spark, root, "page_fetches"))


# -- end-to-end runs ------------------------------------------------------------------------
# Each run writes into a fresh folder under the session's shared scratch folder
# (spark.checkpoint.dir) and adopts the given chunk tables and ledger as the
# state that earlier runs left.

def _store(spark: SparkSession, root: str, purpose: str, with_ledger: bool = True) -> ChunkStore:
    from ..session import scratch_path
    return ChunkStore(spark, scratch_path(spark, purpose),
                      base_records=_t(spark, root, "chunk_records"), base_links=_t(spark, root, "chunk_links"),
                      base_ledger=_t(spark, root, "done_ledger") if with_ledger else None)


def detail_ingest_run(spark: SparkSession, root: str, profile: Profile = CATALOG,
                      run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Resumable extraction run over the manifest; returns the run's counts."""
    from .runs import detail_ingest
    store = _store(spark, root, "ingest")
    return detail_ingest(store, _t(spark, root, "work_items"), _t(spark, root, "page_fetches"), profile,
                         run_ts_col(run_ts))


def targeted_reprocess_run(spark: SparkSession, root: str, profile: Profile = CATALOG,
                           run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Extraction run over the target list, ignoring the ledger."""
    from .runs import targeted_reprocess as run_targets
    store = _store(spark, root, "targets")
    report, _ = run_targets(store, _t(spark, root, "rescrape_targets"), _t(spark, root, "page_fetches"),
                            profile, run_ts_col(run_ts))
    return report


def chunk_merge_run(spark: SparkSession, root: str) -> DataFrame:
    """Consolidate all chunks into merged record and link tables."""
    return _store(spark, root, "merge", with_ledger=False).consolidate()


def _publish(spark: SparkSession, root: str, store: ChunkStore, run_ts: str) -> DataFrame:
    """Publish the store's merged rows as the version that follows the published tables."""
    versions = Versions(spark, f"{store.path}/published")
    if has_table(spark, root, "catalog_records"):
        versions.start(_t(spark, root, "catalog_records"), _t(spark, root, "catalog_links"))
    return versions.publish(*store.merged(), run_ts_col(run_ts))


def catalog_publish_run(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Type, check and upsert merged chunk rows into a new published version.  Without
    published tables they are the first version."""
    store = _store(spark, root, "publish", with_ledger=False)
    store.consolidate()
    return _publish(spark, root, store, run_ts)


def resume_until_complete(spark: SparkSession, root: str, profile: Profile = CATALOG,
                          run_ts: str = DEFAULT_RUN_TS, budget: int = 2000) -> DataFrame:
    """Budget-limited runs repeated until no manifest item is pending."""
    from .runs import resume_until_complete as resume
    store = _store(spark, root, "resume")
    return resume(store, _t(spark, root, "work_items"), _t(spark, root, "page_fetches"), profile,
                  run_ts_col(run_ts), budget)


def ingest_and_publish(spark: SparkSession, root: str, profile: Profile = CATALOG,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Nightly job: extract pending pages, consolidate, publish; returns the
    verification report of the new published tables."""
    from .runs import detail_ingest
    store = _store(spark, root, "nightly")
    detail_ingest(store, _t(spark, root, "work_items"), _t(spark, root, "page_fetches"), profile,
                  run_ts_col(run_ts))
    return _publish(spark, root, store, run_ts)


def ledger_append(spark: SparkSession, root: str, profile: Profile = CATALOG,
                  run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Run every pending item and return the ledger lines the run appended."""
    from .runs import extraction_run
    store = _store(spark, root, "ledger")
    work = stored(R.pending_work(_t(spark, root, "work_items"), store.ledger()), "pending")
    extraction_run(store, work, _t(spark, root, "page_fetches"), profile, run_ts_col(run_ts))
    return work.select("item_pos", "id")


def manifest_scan(spark: SparkSession, root: str) -> DataFrame:
    """Usable manifest items (href present after cleaning), fields as stored.
    The others are written with a reason to the shared scratch folder."""
    from ..session import scratch_path
    from ..sources.chunks import validate_manifest
    good, bad = validate_manifest(_t(spark, root, "work_items"))
    bad.write.parquet(scratch_path(spark, "rejected-items"))
    return good


def csv_chunk_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the chunk tables as chunk CSV files; report rows per chunk."""
    from ..session import scratch_path
    from ..sources.chunks import chunk_report, export_csv_chunks, scan_csv_chunks
    folder = scratch_path(spark, "csv")
    export_csv_chunks(_t(spark, root, "chunk_records"), T.RECORD_COLUMNS, ["seq"], f"{folder}/records")
    export_csv_chunks(_t(spark, root, "chunk_links"), T.LINK_COLUMNS, ["seq", "link_pos"], f"{folder}/links")
    return chunk_report(scan_csv_chunks(spark, T.RECORD_COLUMNS, f"{folder}/records"),
                        scan_csv_chunks(spark, T.LINK_COLUMNS, f"{folder}/links"))


def _page_stream(spark: SparkSession, root: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """The stored pages as a stream, in batches of at most ``batch_bytes`` of files, or one
    larger file: a batch has its own fixed cost, however few pages its files hold."""
    # As a pattern, the path may name one file as well as a folder of part files.
    return (spark.readStream.schema(_t(spark, root, "page_fetches").schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{root.rstrip('/')}/page_fetches.parque[t]"))


def live_links_stream(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    """Follow the stored pages as a stream and return the link table it leaves: the
    links of each page's current body."""
    from ..session import scratch_path
    from ..streaming.live_links import LiveLinks
    live = LiveLinks(spark, scratch_path(spark, "live-links"))
    live.follow(_page_stream(spark, root), profile).awaitTermination()
    return live.read()


def page_stream_ingest(spark: SparkSession, root: str, profile: Profile = CATALOG,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Read stored pages as a stream and emit each pending record id once;
    returns everything emitted once the available pages are processed."""
    from ..session import scratch_path
    from ..streaming.pages import emitted_ids, start_page_stream
    path = scratch_path(spark, "stream")
    stream = _page_stream(spark, root)
    last = _t(spark, root, "chunk_records").agg(F.max("chunk")).first()[0] or 0
    query = start_page_stream(stream.select("page_id", "url", "html"), _t(spark, root, "work_items"),
                              _t(spark, root, "done_ledger"), path, profile, run_ts_col(run_ts), after_chunk=last,
                              stored_pages=_t(spark, root, "page_fetches"))
    query.awaitTermination()
    return emitted_ids(spark, path)
