"""How the links of a page came and went over its stored snapshots.

Snapshots are numbered over the whole table, so those of one page follow each other.
Links are then numbered as well, by page, link and snapshot: along an unbroken run
both numbers rise together and their difference stays the same.  Runs are
therefore plain groups, added up where the rows are, and a page that holds a large
share of all snapshots is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_iso_timestamp
from ..profile import Profile
from .ordinal import with_ordinal
from .pages import once_per_page, page_links


def snapshots(fetches: DataFrame) -> DataFrame:
    """Each stored body once: page_url, page_id, fetched_at, its number ``n`` by page
    and time, and ``next_at``, when the page's next body was fetched."""
    bodies = once_per_page(fetches.where(F.col("html").isNotNull()).select(F.col("url").alias("page_url"), "fetched_at", "page_id"))
    numbered = with_ordinal(bodies, ["page_url", "fetched_at", "page_id"], "n")
    following = numbered.select("page_url", (F.col("n") - 1).alias("n"), F.col("fetched_at").alias("next_at"))
    return numbered.join(following, ["page_url", "n"], "left")


def link_history(fetches: DataFrame, profile: Profile) -> DataFrame:
    """One row per page, link and unbroken run of consecutive snapshots that hold the link."""
    links = page_links(fetches, profile).select("page_id", F.explode("links.url").alias("url")).join(snapshots(fetches), "page_id")
    ordered = with_ordinal(links, ["page_url", "url", "n"], "k")
    return (ordered.groupBy("page_url", "url", (F.col("k") - F.col("n")).alias("run"))
            .agg(F.min_by("page_id", "n").alias("first_page_id"), F.min_by("fetched_at", "n").alias("first_seen"),
                 F.max_by("fetched_at", "n").alias("last_seen"), F.count("*").alias("snapshots"), F.max_by("next_at", "n").alias("gone_at"))
            .select("first_page_id", "url", "page_url", "first_seen", "last_seen", "snapshots", "gone_at"))


def unchanged_bodies(fetches: DataFrame) -> DataFrame:
    """One row per page and unbroken run of fetches with the same body: url, the page_id
    of the last fetch, the times of the first and the last one, and how many there are.

    Failed fetches break no run.  Bodies are compared by their SHA-256 digests, so none
    is shuffled."""
    bodies = once_per_page(fetches.where(F.col("html").isNotNull()).select("url", "fetched_at", "page_id", F.sha2("html", 256).alias("digest")))
    numbered = with_ordinal(bodies, ["url", "fetched_at", "page_id"], "n")
    ordered = with_ordinal(numbered, ["url", "digest", "n"], "k")
    return (ordered.groupBy("url", "digest", (F.col("k") - F.col("n")).alias("run"))
            .agg(F.max_by("page_id", "n").alias("page_id"), F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"), F.count("*").alias("fetches"))
            .select("page_id", "url", "first_fetched_at", "last_fetched_at", "fetches"))


def record_sources(flat_records: DataFrame, fetches: DataFrame) -> DataFrame:
    """chunk, seq and id of each flat record row, with page_id and fetched_at of the body
    that was current when it was extracted; NULL for records that were read from none.

    Records and bodies are numbered together, by page and time, and each kind alone.  The
    difference of a record's two numbers is the number of the last body before it, so a
    page with very many of both needs neither a range join nor a task of its own."""
    bodies = once_per_page(fetches.where(F.col("html").isNotNull() & F.col("url").isNotNull()).select("url", F.col("fetched_at").alias("at"), "page_id"))
    unread = F.coalesce(F.col("detail_error").isin("fetch_failed", "skipped_time_limit"), F.lit(False))
    place = ["chunk", "seq"]
    rows = flat_records.select(*place, "id", F.when(~unread, F.col("href")).alias("url"), parse_iso_timestamp("scraped_at").alias("at")).dropDuplicates(place)
    dated = rows.where("url IS NOT NULL AND at IS NOT NULL").select("url", "at", *place)

    # A body fetched at the very time of a record comes before it.
    both = (bodies.select("url", "at", F.lit(0).alias("kind"), F.col("page_id").alias("a"), F.lit(0).alias("b"))
            .unionByName(dated.select("url", "at", F.lit(1).alias("kind"), F.col("chunk").cast("long").alias("a"), F.col("seq").alias("b"))))
    among_all = with_ordinal(both, ["url", "at", "kind", "a", "b"], "k").where("kind = 1").select(F.col("a").cast("int").alias("chunk"), F.col("b").alias("seq"), "k")
    among_records = with_ordinal(dated, ["url", "at", *place], "r")
    last = among_records.join(among_all, place).select(*place, "url", (F.col("k") - F.col("r")).alias("n"))
    found = last.join(with_ordinal(bodies, ["url", "at", "page_id"], "n"), ["n", "url"]).select(*place, "page_id", F.col("at").alias("fetched_at"))
    return rows.join(found, place, "left").select(*place, "id", "page_id", "fetched_at")
