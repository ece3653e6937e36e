"""Renewal of the published catalog after the extraction rules have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators import records as R
from ..operators import tables as T
from ..operators.pages import first_manifest_items
from ..profile import CATALOG, Profile
from ..session import scratch_path, stored, table
from .catalog import DEFAULT_RUN_TS, run_ts_col
from .versions import Versions

#: The fields whose values are compared, besides the links.
FIELDS = [c for c in T.TYPED_RECORD_VALUES if c not in ("href", "page", "scraped_at", "detail_error")]


def extracted_anew(records: DataFrame, items: DataFrame, fetches: DataFrame, profile: Profile, run_ts: Column) -> DataFrame:
    """Flat records with their link structs, read once more from the stored body of
    each published record that has one.  Manifest fields come from the first item that
    lists the page; a record that none lists keeps its listing page."""
    bodies = R.stored_bodies(fetches).select(F.col("url").alias("href"), "page_id")
    first = first_manifest_items(items).withColumnRenamed("_href", "href")
    work = (records.select("id", "href", F.col("page").cast("string").alias("own_page")).join(bodies, "href").join(first, "href", "left")
            .withColumn("page", F.coalesce("page", "own_page")).drop("own_page"))
    work = stored(work, "reextract-work")
    facts = R.extracted_pages(R.bodies_for(work, fetches), profile)
    return R.ok_records(work, facts, profile, run_ts).drop("page_id")


def field_changes(old: DataFrame, new: DataFrame, old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """For each field, how many of the records in ``new`` have the same value as before,
    another one, one where there was none, and none where there was one.  NULL, '' and an
    empty list are no value; links compare as sets of URLs."""
    def empty(value: Column, name: str) -> Column:
        return F.coalesce(F.size(value) == 0 if name in T.LIST_COLUMNS.values() else value == "", F.lit(True))

    key = ["movie_id", "url"]
    pairs = (old_links.where(strip("url") != "").select(*key).distinct().withColumn("before", F.lit(1))
             .join(new_links.select(*key).distinct().withColumn("after", F.lit(1)), key, "full_outer")
             .groupBy(F.col("movie_id").alias("id")).agg(F.count("before").alias("before"), F.count("after").alias("after"),
                                                         F.count_if(F.col("before").isNotNull() & F.col("after").isNotNull()).alias("both")))
    joined = new.alias("n").join(old.alias("o"), "id").join(pairs, "id", "left")
    states = []
    for name in FIELDS:
        was, now = F.col(f"o.{name}"), F.col(f"n.{name}")
        states.append((name, empty(was, name), empty(now, name), was.eqNullSafe(now)))
    count = lambda name: F.coalesce(name, F.lit(0))
    states.append(("links", count("before") == 0, count("after") == 0, (count("before") == count("both")) & (count("after") == count("both"))))
    rows = F.array(*[F.struct(F.lit(name).alias("field"), F.when(was & now | same, "same").when(was, "gained").when(now, "lost")
                              .otherwise("changed").alias("state")) for name, was, now, same in states])
    kinds = ("same", "changed", "gained", "lost")
    return joined.select(F.inline(rows)).groupBy("field").agg(*[F.count_if(F.col("state") == k).alias(k) for k in kinds])


def renew(versions: Versions, items: DataFrame, fetches: DataFrame, profile: Profile, run_ts: Column) -> DataFrame:
    """Extract every record of the current version anew from its stored page, publish
    both rebuilt tables as the next version, and return what changed in each field.

    A record that was extracted takes all its values from its page, an earlier error
    goes, and its links are replaced; records without a stored body stay as they are.
    The time of the first insert and the ids of links that stay are kept."""
    old, old_links = versions.read()
    flat = stored(extracted_anew(old, items, fetches, profile, run_ts), "reextracted")
    new = T.typed_records(flat.select(*T.RECORD_COLUMNS))
    new_links = T.typed_links(R.link_rows_of(flat.select("id", "links")).drop("link_pos"))
    versions.write(T.upsert_records(old, new, run_ts), T.replace_links(old_links, new_links, new.select(F.col("id").alias("movie_id"))))
    return field_changes(old, new, old_links, new_links)


def catalog_reextract_run(spark: SparkSession, root: str, profile: Profile = CATALOG, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Renew the published catalog from the stored pages; the counts of changes by field."""
    versions = Versions(spark, scratch_path(spark, "renewed"))
    versions.start(table(spark, root, "catalog_records"), table(spark, root, "catalog_links"))
    return renew(versions, table(spark, root, "work_items"), table(spark, root, "page_fetches"), profile, run_ts_col(run_ts))
