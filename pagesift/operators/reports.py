"""Counts and quality reports over chunk, page and published tables.

All are grouped aggregations with map-side partial aggregation, so a hot key
(one content type, one file host, one URL) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import nfc, strip, url_slug
from .ordinal import with_ordinal, with_prefix_max
from .tables import CHUNK_SIZE, RECORD_COLUMNS


def table_counts(records: DataFrame, links: DataFrame) -> DataFrame:
    r = records.agg(F.count("*").alias("row_count")).select(F.lit("records").alias("table_name"), "row_count")
    lk = links.agg(F.count("*").alias("row_count")).select(F.lit("links").alias("table_name"), "row_count")
    return r.unionByName(lk)


def type_breakdown(records: DataFrame) -> DataFrame:
    """Records per content type, NULL shown as 'unknown', largest first."""
    return (records.groupBy(F.coalesce("content_type", F.lit("unknown")).alias("content_type"))
            .agg(F.count("*").alias("count"))
            .orderBy(F.desc("count"), F.asc("content_type")))


def verify_report(records: DataFrame, links: DataFrame) -> DataFrame:
    """(section, name, count): table sizes, then records per content type."""
    tables = table_counts(records, links).select(
        F.lit("table").alias("section"), F.col("table_name").alias("name"), F.col("row_count").alias("count"))
    types = type_breakdown(records).select(
        F.lit("content_type").alias("section"), F.col("content_type").alias("name"), "count")
    return tables.unionByName(types)


def outcome_counts(records: DataFrame, error: str = "detail_error") -> DataFrame:
    """ok / skip / err / cut / total over flat records, as a run reports them."""
    e = F.col(error)
    return records.agg(
        F.count_if(e == "").alias("ok"),
        F.count_if(e.contains("skipped")).alias("skip"),
        F.count_if((e != "") & ~e.contains("skipped")).alias("err"),
        F.count_if(e.isNull()).alias("cut"),
        F.count("*").alias("total"),
    )


def error_breakdown(records: DataFrame) -> DataFrame:
    """Failed rows per error code (text before the first ':', stripped)."""
    failed = records.where(F.col("detail_error").isNotNull() & (F.col("detail_error") != ""))
    code = strip(F.substring_index("detail_error", ":", 1))
    return failed.groupBy(code.alias("code")).agg(
        F.count("*").alias("rows"), F.count_distinct("id").alias("ids"))


FILL_FIELDS_TEXT = ("title", "cover_image", "date_posted", "movie_name", "release_year", "quality",
                    "synopsis", "watch_online")
FILL_FIELDS_LIST = ("genres", "screenshots")


def field_fill_rates(records: DataFrame) -> DataFrame:
    """Share of successful records with each main field filled, per type."""
    ok = records.where(F.col("detail_error").isNull()).withColumn(
        "content_type", F.coalesce("content_type", F.lit("unknown")))
    filled = [F.count_if(F.col(c).isNotNull() & (F.col(c) != "")).alias(c) for c in FILL_FIELDS_TEXT]
    filled += [F.count_if(F.coalesce(F.size(c), F.lit(0)) > 0).alias(c) for c in FILL_FIELDS_LIST]
    per_type = ok.groupBy("content_type").agg(F.count("*").alias("total"), *filled)
    fields = FILL_FIELDS_TEXT + FILL_FIELDS_LIST
    stacked = per_type.select(
        "content_type", "total",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])).alias("f"))
    return stacked.select("content_type", "f.field", "f.filled", "total",
                          (F.col("f.filled") / F.col("total")).cast("double").alias("rate"))


def link_host_breakdown(links: DataFrame) -> DataFrame:
    """Links and distinct records per lower-cased URL host."""
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    return (links.where(F.col("url").isNotNull()).groupBy(host.alias("host"))
            .agg(F.count("*").alias("links"), F.count_distinct("movie_id").alias("records")))


def genre_counts(records: DataFrame) -> DataFrame:
    genres = F.array_distinct(F.filter(F.coalesce("genres", F.array().cast("array<string>")), lambda g: g.isNotNull()))
    return (records.select(F.explode(genres).alias("genre")).groupBy("genre")
            .agg(F.count("*").alias("records")))


def records_by_year(records: DataFrame) -> DataFrame:
    return (records.groupBy(strip("release_year").alias("release_year"),
                            F.coalesce("content_type", F.lit("unknown")).alias("content_type"))
            .agg(F.count("*").alias("records")))


def resolution_counts(links: DataFrame) -> DataFrame:
    return (links.groupBy(F.coalesce("resolution", F.lit("none")).alias("resolution"))
            .agg(F.count("*").alias("links")))


def shared_link_urls(flat_links: DataFrame) -> DataFrame:
    """URLs used by two or more records, with the record the URL merge keeps."""
    kept = F.min_by("movie_id", F.struct("chunk", "seq", "link_pos"))
    return (flat_links.where(F.col("url").isNotNull() & (F.col("url") != ""))
            .groupBy("url").agg(F.count_distinct("movie_id").alias("records"), F.count("*").alias("rows"),
                                kept.alias("kept_movie_id"))
            .where(F.col("records") >= 2))


def records_without_links(records: DataFrame, links: DataFrame) -> DataFrame:
    """Successful records that own no link row: pages in which the link rules
    found nothing.  Link owners are reduced to distinct ids before the join, so
    a record with very many links costs one partial row per task."""
    owners = links.select(F.col("movie_id").alias("id")).distinct()
    ok = records.where(F.col("detail_error").isNull())
    return ok.join(owners, "id", "left_anti").select(
        "id", "href", F.coalesce("content_type", F.lit("unknown")).alias("content_type"))


def links_per_record(records: DataFrame, links: DataFrame) -> DataFrame:
    """Distribution of download links per successful record: how many records
    of each content type have n links (0 included)."""
    per_record = links.groupBy(F.col("movie_id").alias("id")).agg(F.count("*").alias("n"))
    ok = records.where(F.col("detail_error").isNull()).select(
        "id", F.coalesce("content_type", F.lit("unknown")).alias("content_type"))
    counted = ok.join(per_record, "id", "left").select(
        "content_type", F.coalesce("n", F.lit(0).cast("long")).alias("links"))
    return counted.groupBy("content_type", "links").agg(F.count("*").alias("records"))


def chunk_health(flat_records: DataFrame, flat_links: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Per chunk: record, link, failed and cut-short rows, and oversize flag."""
    any_null = F.lit(False)
    for c in RECORD_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    rec = flat_records.groupBy("chunk").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("detail_error").isNotNull() & (F.col("detail_error") != "")).alias("failed"),
        F.count_if(any_null).alias("cut"))
    lnk = flat_links.groupBy("chunk").agg(F.count("*").alias("links"))
    j = rec.join(lnk, "chunk", "full_outer")
    zero = F.lit(0).cast("long")
    return j.select(
        "chunk", F.coalesce("records", zero).alias("records"), F.coalesce("links", zero).alias("links"),
        F.coalesce("failed", zero).alias("failed"), F.coalesce("cut", zero).alias("cut"),
        (F.coalesce("records", zero) > size).alias("oversize"))


def coverage_report(items: DataFrame, ledger: DataFrame, fetches: DataFrame, records: DataFrame) -> DataFrame:
    """How far the manifest has got: listed, finished, fetched, published ids."""
    with_href = items.where(F.col("href").isNotNull())
    ids = with_href.select(url_slug("href").alias("id")).distinct()
    done = ids.join(ledger.select("id").distinct(), "id", "left_semi")
    fetched_urls = fetches.where(F.col("html").isNotNull()).select(F.col("url").alias("href")).distinct()
    fetched = (with_href.join(fetched_urls, "href", "left_semi")
               .select(url_slug("href").alias("id")).distinct())
    published = ids.join(records.select("id").distinct(), "id", "left_semi")
    # One aggregate over tagged rows gives every count in a single row.
    tagged = (items.select(F.when(F.col("href").isNull(), "no_href").otherwise("item").alias("kind"))
              .unionByName(ids.select(F.lit("id").alias("kind")))
              .unionByName(done.select(F.lit("done").alias("kind")))
              .unionByName(fetched.select(F.lit("fetched").alias("kind")))
              .unionByName(published.select(F.lit("published").alias("kind"))))
    k = F.col("kind")
    return tagged.agg(
        F.count_if(k.isin("item", "no_href")).alias("items"), F.count_if(k == "no_href").alias("no_href"),
        F.count_if(k == "id").alias("ids"), F.count_if(k == "done").alias("done"),
        F.count_if(k == "fetched").alias("fetched"), F.count_if(k == "published").alias("published"))


def slug_collisions(items: DataFrame) -> DataFrame:
    """Record ids reached from two or more distinct cleaned hrefs."""
    from ..functions.text import clean_url
    rows = items.where(F.col("href").isNotNull()).select(url_slug("href").alias("id"), clean_url("href").alias("h"))
    return (rows.groupBy("id").agg(F.array_sort(F.collect_set("h")).alias("hrefs"), F.count("*").alias("items"))
            .where(F.size("hrefs") >= 2))


# -- fetch history ------------------------------------------------------------------

def distinct_fetch_meta(fetches: DataFrame) -> DataFrame:
    """One compact row per page_id: url, fetched_at and whether html is NULL."""
    return (fetches.select("page_id", "url", "fetched_at", F.col("html").isNull().alias("failed"))
            .dropDuplicates(["page_id"]))


def latest_page_per_url(fetches: DataFrame) -> DataFrame:
    """Current body, snapshot count and failure count of each URL."""
    meta = distinct_fetch_meta(fetches)
    stored = F.max_by(F.struct("page_id", "fetched_at"),
                      F.when(~F.col("failed"), F.struct("fetched_at", "page_id")))
    agg = meta.groupBy("url").agg(
        F.count("*").alias("snapshots"), F.count_if("failed").alias("failed"), stored.alias("b"))
    return agg.select("url", F.col("b.page_id").alias("page_id"), F.col("b.fetched_at").alias("fetched_at"),
                      F.col("snapshots").cast("long"), F.col("failed").cast("long"))


def refetch_changes(fetches: DataFrame) -> DataFrame:
    """Per URL with two or more bodies: snapshots and how many consecutive
    pairs differ.  Bodies are compared by their SHA-256 digests; consecutive
    snapshots are found by a global ordinal, so a hot URL spreads over tasks."""
    bodies = (fetches.where(F.col("html").isNotNull())
              .select("page_id", "url", "fetched_at",
                      F.sha2("html", 256).alias("digest"))
              .dropDuplicates(["page_id"]))
    numbered = with_ordinal(bodies, ["url", "fetched_at", "page_id"], "k")
    prev = numbered.select(F.col("url").alias("p_url"), (F.col("k") + 1).alias("k"),
                           F.col("digest").alias("p_digest"))
    paired = numbered.join(prev, "k", "left")
    differs = (F.col("p_url") == F.col("url")) & (F.col("digest") != F.col("p_digest"))
    return (paired.groupBy("url").agg(F.count("*").alias("snapshots"), F.count_if(differs).alias("changed"))
            .where(F.col("snapshots") >= 2))


def late_arrivals(fetches: DataFrame) -> DataFrame:
    """Fetch rows that arrive (by page_id) after a row fetched later, with the
    lag behind the latest earlier fetch in whole seconds."""
    meta = distinct_fetch_meta(fetches).drop("failed")
    scanned = with_prefix_max(meta, "page_id", "fetched_at", "_seen")
    lag = F.floor((F.unix_micros("_seen") - F.unix_micros("fetched_at")) / 1_000_000).cast("long")
    return (scanned.where(F.col("_seen") > F.col("fetched_at"))
            .select("page_id", "url", "fetched_at", lag.alias("lag_seconds")))


def links_of_records(records: DataFrame, links: DataFrame) -> DataFrame:
    """id, content_type and the number of distinct link URLs of each record."""
    counts = links.groupBy(F.col("movie_id").alias("id")).agg(F.countDistinct("url").alias("links"))
    return records.join(counts, "id", "left").select("id", "content_type", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))


# An episode number in a link label: the word, then white space of any kind, then digits.
EPISODE = r"(?i)(?<![\p{L}\p{Nd}_])episode[\s\x1c-\x1f\x85\p{Z}]*0*([0-9]+)"


def missing_episodes(records: DataFrame, links: DataFrame) -> DataFrame:
    """For each series that states its number of episodes: how many have a link, how
    many lack one, and the first that does.

    The first gap is 1 or follows a linked number, so only these are looked at, however
    many episodes there are."""
    stated = strip("episodes")
    series = (records.where((F.col("content_type") == "series") & stated.rlike(r"^[0-9]{1,9}\z"))
              .select("id", stated.try_cast("int").alias("episodes")).where("episodes >= 1"))
    digits = F.explode(F.regexp_extract_all("label", F.lit(EPISODE), F.lit(1))).alias("digits")
    numbers = (links.select(F.col("movie_id").alias("id"), digits).where(F.length("digits") <= 9)
               .select("id", F.col("digits").cast("int").alias("n")).where("n >= 1").distinct().join(series, "id"))
    looked_at = (numbers.select("id", "episodes", "n", F.lit(True).alias("linked"))
                 .unionByName(numbers.select("id", "episodes", (F.col("n") + 1).alias("n"), F.lit(False).alias("linked")))
                 .unionByName(series.select("id", "episodes", F.lit(1).alias("n"), F.lit(False).alias("linked")))
                 .where("n <= episodes").groupBy("id", "episodes", "n").agg(F.max("linked").alias("linked")))
    linked = F.count_if("linked").cast("int")
    return looked_at.groupBy("id", "episodes").agg(
        linked.alias("linked"), (F.col("episodes") - linked).alias("missing"),
        F.min(F.when(~F.col("linked"), F.col("n"))).alias("first_missing"))


def duplicate_titles(records: DataFrame) -> DataFrame:
    """Records that share name, year, season and content type with others: id, the
    smallest id among them and their number.  Case, punctuation and the composed or
    decomposed form of accents don't count in a name."""
    text = lambda name: F.coalesce(strip(name), F.lit(""))
    name = F.trim(F.regexp_replace(nfc(F.lower("movie_name")), r"[^\p{L}\p{M}\p{N}]+", " "))
    keyed = (records.select("id", name.alias("name"), text("release_year").alias("year"), text("season").alias("season"), "content_type")
             .where("name != '' AND year != ''").select("id", F.struct("name", "year", "season", "content_type").alias("title")))
    shared = keyed.groupBy("title").agg(F.min("id").alias("group_id"), F.count("*").alias("records")).where("records > 1")
    return keyed.join(shared, "title").select("id", "group_id", "records")
