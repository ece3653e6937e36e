"""Record and link table operators: typing, merging, keys and upserts.

Flat rows (all strings, '' for missing) come from chunk files; typed rows use
NULL, integers, arrays and timestamps.  "First row wins" merges are
aggregations with ``min_by`` rather than windows, so a hot key (one record id
or one site-wide URL holding a large share of rows) is reduced map-side
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_url, parse_iso_timestamp, pipe_to_array, safe_int, strip, url_slug
from ..session import stored
from .id_filter import may_be_in
from .ordinal import with_ordinal

# Flat record columns, in chunk-file order.
RECORD_COLUMNS: tuple[str, ...] = (
    "id", "href", "title", "cover_image", "date_posted", "page", "content_type",
    "movie_name", "release_year", "format", "size", "original_lang", "quality",
    "genres", "cast", "imdb_rating", "season", "episodes", "synopsis", "categories",
    "screenshots", "watch_online", "scraped_at", "detail_error",
)
# Flat link columns, in chunk-file order.
LINK_COLUMNS: tuple[str, ...] = ("movie_id", "quality_group", "resolution", "size", "label", "url")
# Flat list columns and their typed names.
LIST_COLUMNS: dict[str, str] = {"genres": "genres", "cast": "cast_list", "categories": "categories",
                                "screenshots": "screenshots"}
# Typed record columns after id, in table order (the 23 loaded columns).
TYPED_RECORD_VALUES: tuple[str, ...] = (
    "href", "title", "cover_image", "date_posted", "page", "content_type", "movie_name",
    "release_year", "format", "size", "original_lang", "quality", "genres", "cast_list",
    "imdb_rating", "season", "episodes", "synopsis", "categories", "screenshots",
    "watch_online", "scraped_at", "detail_error",
)
LINK_VALUES: tuple[str, ...] = ("quality_group", "resolution", "size", "label")
CHUNK_SIZE = 2000
# Schemas of the two published tables.
_TYPES = {"page": "int", "scraped_at": "timestamp"} | dict.fromkeys(LIST_COLUMNS.values(), "array<string>")
PUBLISHED_RECORDS = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in ("id", *TYPED_RECORD_VALUES)) + ", inserted_at timestamp"
PUBLISHED_LINKS = "id bigint, movie_id string, " + ", ".join(f"{c} string" for c in (*LINK_VALUES, "url"))


def _blank_to_null(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


# -- typing ---------------------------------------------------------------------

def typed_records(flat: DataFrame) -> DataFrame:
    """Type flat record rows for loading; extra columns (chunk, seq) pass first."""
    extra = [c for c in flat.columns if c not in RECORD_COLUMNS]
    cols: list[Column] = [F.col(c) for c in extra] + [F.col("id")]
    for c in RECORD_COLUMNS[1:]:
        if c == "page":
            cols.append(safe_int("page").alias("page"))
        elif c in LIST_COLUMNS:
            cols.append(pipe_to_array(c).alias(LIST_COLUMNS[c]))
        elif c == "scraped_at":
            cols.append(parse_iso_timestamp("scraped_at").alias("scraped_at"))
        else:
            cols.append(_blank_to_null(c).alias(c))
    return flat.select(*cols)


def typed_links(flat: DataFrame) -> DataFrame:
    """Drop rows with a blank URL, strip URLs, '' to NULL in descriptive columns."""
    extra = [c for c in flat.columns if c not in LINK_COLUMNS]
    url = strip(F.col("url"))
    return (flat.where(F.coalesce(url, F.lit("")) != "")
            .select(*extra, "movie_id", *[_blank_to_null(c).alias(c) for c in LINK_VALUES], url.alias("url")))


# -- merges ---------------------------------------------------------------------

def first_per_key(df: DataFrame, key: str, order: list[str], keep_blank: Column) -> DataFrame:
    """First row (by ``order``) of each ``key``; rows where ``keep_blank`` holds
    are all kept.  A map-side partial aggregate makes hot keys cheap."""
    cols = df.columns
    keyed = df.where(~keep_blank)
    best = F.min_by(F.struct(*cols), F.struct(*order))
    merged = keyed.groupBy(key).agg(best.alias("_r")).select("_r.*")
    return merged.unionByName(df.where(keep_blank))


def dedup_records(flat: DataFrame) -> DataFrame:
    """Earliest row (by chunk, seq) per non-empty id; every '' id row is kept."""
    return first_per_key(flat, "id", ["chunk", "seq"], F.col("id") == "")


def dedup_links(flat: DataFrame) -> DataFrame:
    """Earliest row (by chunk, seq, link_pos) per non-empty URL across all
    records; rows with '' or NULL url are all kept."""
    return first_per_key(flat, "url", ["chunk", "seq", "link_pos"], F.coalesce(F.col("url"), F.lit("")) == "")


def union_chunks(flat: DataFrame) -> DataFrame:
    """All chunk rows numbered by (chunk, seq) in numeric order."""
    return with_ordinal(flat.select("id", "chunk", "seq"), ["chunk", "seq"], "row_no")


# -- keys -------------------------------------------------------------------------

def record_source(flat_records: DataFrame) -> DataFrame:
    """Merged, typed records ready to publish: '' ids set aside."""
    return typed_records(dedup_records(flat_records)).where(F.col("id") != "").drop("chunk", "seq")


def unique_links(typed: DataFrame) -> DataFrame:
    """The earliest row for each (movie_id, url): URLs that differ in padding
    alone become equal when they are typed."""
    first = F.min_by(F.struct(*typed.columns), F.struct("chunk", "seq", "link_pos"))
    return typed.groupBy("movie_id", "url").agg(first.alias("_r")).select("_r.*")


def link_source(flat_links: DataFrame) -> DataFrame:
    """Merged, typed links ready to publish: blank URLs dropped, one row for each
    (movie_id, url)."""
    return unique_links(typed_links(dedup_links(flat_links))).drop("chunk", "seq", "link_pos")


def key_violations(flat_records: DataFrame, flat_links: DataFrame) -> DataFrame:
    """Keys that would break the record primary key or the link unique key."""
    rec = (dedup_records(flat_records).groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1")
           .select(F.lit("record").alias("kind"), "id", F.lit(None).cast("string").alias("url"), "rows"))
    lnk = (typed_links(dedup_links(flat_links)).groupBy("movie_id", "url").agg(F.count("*").alias("rows"))
           .where("rows > 1").select(F.lit("link").alias("kind"), F.col("movie_id").alias("id"), "url", "rows"))
    return rec.unionByName(lnk)


def orphan_links(flat_links: DataFrame, *record_tables: DataFrame) -> DataFrame:
    """Link rows whose movie_id is NULL, '' or no id of the record tables."""
    ids = None
    for t in record_tables:
        part = t.select("id")
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.where(F.col("id") != "").distinct()
    blank = F.coalesce(F.col("movie_id"), F.lit("")) == ""
    unknown = flat_links.where(~blank).join(ids, flat_links["movie_id"] == ids["id"], "left_anti")
    return unknown.unionByName(flat_links.where(blank))


# -- upserts ----------------------------------------------------------------------

def upsert_records(target: DataFrame, source: DataFrame, run_ts: Column) -> DataFrame:
    """New record table: ids only in ``target`` unchanged; ids in ``source`` take
    all 23 loaded columns from it (NULLs too) and keep their first insert
    time, or ``run_ts`` when new.  One full outer join on id."""
    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, F.col("t.id") == F.col("s.id"), "full_outer")
    in_source = F.col("s.id").isNotNull()
    cols = [F.coalesce(F.col("s.id"), F.col("t.id")).alias("id")]
    for c in TYPED_RECORD_VALUES:
        cols.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    cols.append(F.when(in_source, F.coalesce(F.col("t.inserted_at"), run_ts))
                .otherwise(F.col("t.inserted_at")).alias("inserted_at"))
    return joined.select(*cols)


def upsert_links(target: DataFrame, source: DataFrame) -> DataFrame:
    """New link table keyed (movie_id, url): pairs only in ``target`` unchanged;
    pairs in both keep their id and take the source's descriptive values; new
    pairs get distinct ids above the current maximum (gaps allowed)."""
    top = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).collect()[0]["top"]
    t = target.alias("t")
    s = source.select("movie_id", "url", *LINK_VALUES).alias("s")
    cond = (F.col("t.movie_id") == F.col("s.movie_id")) & (F.col("t.url") == F.col("s.url"))
    joined = t.join(s, cond, "full_outer")
    in_source = F.col("s.url").isNotNull()
    fresh = F.lit(top).cast("long") + 1 + F.monotonically_increasing_id()
    cols = [F.coalesce(F.col("t.id"), fresh).alias("id"),
            F.coalesce(F.col("s.movie_id"), F.col("t.movie_id")).alias("movie_id")]
    for c in LINK_VALUES:
        cols.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    cols.append(F.coalesce(F.col("s.url"), F.col("t.url")).alias("url"))
    return joined.select(*cols)


def replace_links(target: DataFrame, source: DataFrame, owners: DataFrame) -> DataFrame:
    """New link table in which the records of ``owners`` (movie_id) have the links of
    ``source`` and no others.  Links that stay keep their id, and an id once given to a
    link that goes isn't given to a new one."""
    key = ["movie_id", "url"]
    gone = target.join(owners, "movie_id", "left_semi").select(*key).join(source.select(*key), key, "left_anti")
    return upsert_links(target, source).join(gone, key, "left_anti").select(*target.columns)


def change_summary(target: DataFrame, source: DataFrame) -> DataFrame:
    """Counts of what an upsert of ``source`` into ``target`` would change."""
    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, F.col("t.id") == F.col("s.id"), "full_outer")
    same = F.lit(True)
    for c in TYPED_RECORD_VALUES:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    in_s, in_t = F.col("s.id").isNotNull(), F.col("t.id").isNotNull()
    return joined.agg(
        F.count_if(in_s & ~in_t).alias("inserted"),
        F.count_if(in_s & in_t & ~same).alias("updated"),
        F.count_if(in_s & in_t & same).alias("unchanged"),
        F.count_if(in_t & ~in_s).alias("untouched"),
    )


def published_changes(old: DataFrame, new: DataFrame, old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """One row for each record, and each pair of movie_id and url, that is new or has other
    values than before: kind, id, url, op ('insert' or 'update'), the names of the
    ``changed`` columns, and the new row in ``record`` or ``link``.  Of a pair stored
    several times, a column has changed if it has in any of its rows."""
    def changes(before: DataFrame, after: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        rows = after.select("id", F.struct(*after.columns).alias("now")).join(
            before.select("id", F.struct(*before.columns).alias("was")), "id", "left")
        differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}")), F.lit(c)) for c in columns]
        is_new = F.col("was").isNull()
        return rows.select("now", F.when(is_new, "insert").otherwise("update").alias("op"),
                           F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed")
                           ).where("op = 'insert' OR size(changed) > 0")

    records = changes(old, new, TYPED_RECORD_VALUES).select(
        F.lit("record").alias("kind"), "now.id", F.lit(None).cast("string").alias("url"), "op", "changed", F.col("now").alias("record"))
    in_order = F.array(*map(F.lit, LINK_VALUES))
    links = (changes(old_links, new_links, LINK_VALUES).groupBy("now.movie_id", "now.url")
             .agg(F.max("op").alias("op"), F.array_intersect(in_order, F.flatten(F.collect_set("changed"))).alias("changed"),
                  F.min_by("now", "now.id").alias("link"))
             .select(F.lit("link").alias("kind"), F.col("movie_id").alias("id"), "url", "op", "changed", "link"))
    return records.unionByName(links, allowMissingColumns=True)


def without_titles(notice: DataFrame, items: DataFrame, fetches: DataFrame, flat_records: DataFrame, flat_links: DataFrame,
                   records: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    """The six tables without the titles whose addresses ``notice`` (href) lists.

    A record goes if its href is listed, or if it has none but shares its id with a record
    row whose href is.  Its links go with it."""
    address = lambda name: F.coalesce(clean_url(name), F.lit(""))
    listed = stored(notice.select(address("href").alias("_address")).where("_address != ''").distinct(), "notice")
    count = listed.count()

    def unlisted(df: DataFrame, name: str) -> DataFrame:
        """Most rows pass a filter of fixed size; only those it can't tell are joined."""
        marked = may_be_in(df.withColumn("_address", address(name)), listed, "_address", count, "_maybe")
        rest = marked.where("_maybe").join(listed, "_address", "left_anti")
        return marked.where("NOT _maybe").unionByName(rest.select(*marked.columns)).select(*df.columns)

    rows = [df.select("id", address("href").alias("_address")) for df in (flat_records, records)]
    ids = stored(rows[0].unionByName(rows[1]).join(listed, "_address", "left_semi").where("id != ''").select("id").distinct(), "notice-ids")

    def kept(df: DataFrame) -> DataFrame:
        bare = address("href") == ""
        return unlisted(df.where(~bare), "href").unionByName(df.where(bare).join(ids, "id", "left_anti").select(*df.columns))

    new_flat, new_records = stored(kept(flat_records), "kept-chunk-records"), stored(kept(records), "kept-records")
    gone = flat_records.select("chunk", "seq").join(new_flat.select("chunk", "seq"), ["chunk", "seq"], "left_anti")
    gone_ids = records.select("id").join(new_records.select("id"), "id", "left_anti").withColumnRenamed("id", "movie_id")
    return {"work_items": unlisted(items, "href"), "page_fetches": unlisted(fetches, "url"), "chunk_records": new_flat,
            "chunk_links": flat_links.join(gone, ["chunk", "seq"], "left_anti").select(*flat_links.columns),
            "catalog_records": new_records, "catalog_links": links.join(gone_ids, "movie_id", "left_anti").select(*links.columns)}


def cascade_delete(records: DataFrame, links: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove records whose id no manifest href maps to, with all their links.

    Returns (kept records, kept links, report of (id, links_removed))."""
    listed = items.where(F.col("href").isNotNull()).select(url_slug("href").alias("id")).distinct()
    delisted = records.select("id").join(listed, "id", "left_anti")
    kept_records = records.join(delisted, "id", "left_anti")
    kept_links = links.join(delisted.withColumnRenamed("id", "movie_id"), "movie_id", "left_anti")
    per_record = links.groupBy("movie_id").agg(F.count("*").alias("links_removed"))
    report = (delisted.join(per_record, delisted["id"] == per_record["movie_id"], "left")
              .select("id", F.coalesce("links_removed", F.lit(0)).cast("long").alias("links_removed")))
    return kept_records, kept_links, report


def nested_links(records: DataFrame, links: DataFrame) -> DataFrame:
    """Each record with its links in one column ``links``, by ascending id; [] without any."""
    link = F.struct(*[c for c in ("id", *LINK_VALUES, "url")])
    own = links.groupBy(F.col("movie_id").alias("_owner")).agg(F.sort_array(F.collect_list(link)).alias("links"))
    return records.join(own, records["id"] == own["_owner"], "left").select(
        *[records[c] for c in records.columns], F.coalesce("links", F.array().cast(own.schema["links"].dataType)).alias("links"))


# -- chunk numbering ----------------------------------------------------------------

def chunk_start(chunk_records: DataFrame, size: int = CHUNK_SIZE) -> tuple[int, int]:
    """(s, f): the chunk new records continue and the rows it already holds."""
    last = (chunk_records.groupBy("chunk").agg(F.count("*").alias("n"))
            .orderBy(F.desc("chunk")).limit(1).collect())
    if not last:
        return 1, 0
    chunk, n = last[0]["chunk"], last[0]["n"]
    return (chunk, n) if n < size else (chunk + 1, 0)


def chunk_assign(pending: DataFrame, start: tuple[int, int], size: int = CHUNK_SIZE,
                 order: list[str] | None = None) -> DataFrame:
    """Number the chunk and seq of each pending item in ``order`` (item_pos)."""
    s, f = start
    numbered = with_ordinal(pending, order or ["item_pos"], "_k")
    slot = F.lit(f) + F.col("_k") - 1
    return numbered.withColumns({
        "chunk": (F.lit(s) + F.floor(slot / size)).cast("int"),
        "seq": (slot % size + 1).cast("int"),
    }).drop("_k")
