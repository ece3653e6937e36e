"""Page-level operators: one parse per fetched row, compact rows out.

Stored pages are parsed where they are read (no shuffle of HTML bodies).
Replayed fetch rows are copies, so their compact results are deduplicated by
``page_id`` after extraction; only small per-page values cross the network.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import absolute_url, clean_text, clean_url, nfc_array, url_slug
from ..profile import INFO_FIELDS, Profile
from . import extract as X
from .html import parse_pages, spread_if_small
from .id_filter import may_be_in


def parsed_pages(fetches: DataFrame, normalize: bool = True) -> DataFrame:
    """Parse every fetched row with a body: page_id, url, nodes, elements."""
    scan = fetches.where(F.col("html").isNotNull()).select("page_id", "url", "html")
    return parse_pages(spread_if_small(scan, scan), normalize=normalize)


def parsed_once(fetches: DataFrame, normalize: bool = True) -> DataFrame:
    """Parse every distinct page with a body once.  Only pages that were stored more
    than once are brought together, so use this where the results are about as large
    as the pages; otherwise :func:`once_per_page` on the results is cheaper."""
    copies = fetches.groupBy("page_id").count().where("count > 1").select("page_id")
    scan = fetches.where(F.col("html").isNotNull()).select("page_id", "url", "html")
    marked = may_be_in(scan, copies, "page_id", copies.count(), "repeated")
    single = spread_if_small(marked.where(~F.col("repeated")).drop("repeated"), scan)
    repeated = once_per_page(marked.where("repeated").drop("repeated"))
    return parse_pages(single, normalize=normalize).unionByName(parse_pages(repeated, normalize=normalize))


def once_per_page(df: DataFrame) -> DataFrame:
    """Keep one row per page_id (replayed fetches give identical rows)."""
    return df.dropDuplicates(["page_id"])


def first_manifest_items(items: DataFrame) -> DataFrame:
    """The manifest item with the smallest item_pos for each exact href."""
    m = F.min_by(F.struct("item_pos", "title", "image", "date", "page"), F.col("item_pos"))
    return (items.where(F.col("href").isNotNull()).groupBy("href").agg(m.alias("m"))
            .select(F.col("href").alias("_href"), "m.title", "m.image", "m.date", "m.page"))


def with_manifest(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Attach each page's first manifest item (NULL fields when none)."""
    first = first_manifest_items(items)
    return pages.join(first, pages["url"] == first["_href"], "left").drop("_href")


# -- element table --------------------------------------------------------------

def html_element_rows(fetches: DataFrame) -> DataFrame:
    """One row per element of every distinct page, with its raw text."""
    parsed = parsed_once(fetches, normalize=False)
    rows = parsed.select("page_id", F.transform("elements", lambda e: F.struct(
        e["pos"].alias("pos"), e["end_pos"].alias("end_pos"), e["parent_pos"].alias("parent_pos"),
        e["tag"].alias("tag"), e["attrs"].alias("attrs"), X.raw_text(e).alias("text"))).alias("els"))
    return (rows.select("page_id", F.inline("els"))
            .select("page_id", "pos", "end_pos", "parent_pos", "tag", "attrs", "text"))


# -- pages that link to each other ----------------------------------------------

def site_url(href: Column, profile: Profile) -> Column:
    """The one form under which a page of the site is known: cleaned, absolute, and
    without fragment and trailing slashes or white space; NULL for other sites."""
    url = absolute_url(clean_url(href), profile.base_url)
    hosts = "|".join(map(re.escape, profile.own_hosts))
    page = F.regexp_replace(F.substring_index(url, "#", 1), r"(?U)[/\s\x1c-\x1f]+\z", "")
    return F.when(url.rlike(rf"^https?://({hosts})([/?#]|\z)"), page)


def crawl_frontier(fetches: DataFrame, items: DataFrame, profile: Profile) -> DataFrame:
    """Pages of the site that stored pages link to and the manifest doesn't list: url,
    how many pages link to it and the smallest page_id that does.

    Each page sends every URL once, and links are counted per page first, so a menu
    entry on all pages is no burden to one task."""
    anchors = F.filter("elements", lambda e: (e["tag"] == "a") & X.has_attr(e, "href"))
    targets = F.array_distinct(F.transform(anchors, lambda a: site_url(X.attr(a, "href"), profile)))
    links = parsed_pages(fetches, normalize=False).select("page_id", F.col("url").alias("page_url"), F.explode(targets).alias("url"))
    per_page = links.where("url is not null").groupBy("url", "page_url").agg(F.min("page_id").alias("page_id"))
    found = per_page.groupBy("url").agg(F.count("*").alias("pages"), F.min("page_id").alias("first_page_id"))
    return found.join(items.select(site_url(F.col("href"), profile).alias("url")).distinct(), "url", "left_anti")


# -- labelled fields ------------------------------------------------------------

def labelled_pair_rows(fetches: DataFrame) -> DataFrame:
    parsed = parsed_pages(fetches, normalize=False)
    rows = parsed.select("page_id", X.labelled_pairs().alias("pairs"))
    return once_per_page(rows).select("page_id", F.inline("pairs")).select("page_id", "pass", "pos", "key", "value")


def line_pair_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    parsed = parsed_pages(fetches, normalize=False)
    named = F.exists(X.labelled_pairs(), lambda c: (X.field_of(c["key"], profile) == "movie_name")
                     & (c["value"] != ""))
    rows = parsed.where(~F.coalesce(named, F.lit(False))).select("page_id", X.line_pairs().alias("lines"))
    return once_per_page(rows).select("page_id", F.inline("lines")).select("page_id", "pos", "line_no", "key", "value")


def unknown_labels(fetches: DataFrame, profile: Profile) -> DataFrame:
    """Labels with a value that the profile's aliases don't name: on how many pages each
    occurs, with how many different values, and the smallest page_id that has it."""
    pairs = F.transform(X.labelled_pairs(), lambda c: F.struct(c["key"], c["value"]))
    lines = F.transform(X.line_pairs(), lambda c: F.struct(c["key"], c["value"]))
    named = F.exists("pairs", lambda c: (X.field_of(c["key"], profile) == "movie_name") & (c["value"] != ""))
    staged = parsed_pages(fetches, normalize=False).select("page_id", "url", pairs.alias("pairs"), lines.alias("lines"))
    found = staged.select("page_id", "url", F.inline(F.when(F.coalesce(named, F.lit(False)), F.col("pairs")).otherwise(F.concat("pairs", "lines"))))
    label = F.regexp_replace(F.lower(clean_text("key")), r":+\z", "")
    cleaned = found.select("page_id", "url", label.alias("label"), clean_text("value").alias("value"))
    return (cleaned.where((F.col("label") != "") & (F.col("value") != "") & ~F.col("label").isin([k for k, _ in profile.aliases]))
            .groupBy("label").agg(F.count_distinct("url").alias("pages"), F.count_distinct("value").alias("values"),
                                  F.min("page_id").alias("first_page_id")))


def info_field_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    info = X.with_info(parsed_pages(fetches), profile)
    out = info.select("page_id", *[clean_text(f).alias(f) for f in INFO_FIELDS])
    return once_per_page(out)


# -- single-value rules -----------------------------------------------------------

def page_values(fetches: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Evaluate per-page rule columns on every distinct parsed page."""
    return once_per_page(parsed_pages(fetches).select("page_id", "url", *[c.alias(n) for n, c in columns.items()]))


def content_type_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    info = X.with_info(parsed_pages(fetches), profile)
    out = info.select("page_id", X.content_type(F.col("url"), F.col("info_type_hint"), profile).alias("content_type"))
    return once_per_page(out)


def title_rows(fetches: DataFrame, items: DataFrame, profile: Profile) -> DataFrame:
    h1 = X.first_h1()
    pages = page_values(fetches, {
        "h1_present": h1.isNotNull(),
        "h1_title": X.clean_spaces(X.tight_text(h1)),
        "og_title": X.og_title(profile),
    })
    return with_manifest(pages, items).select("page_id", final_title().alias("title"))


def final_title() -> Column:
    """h1 title if the page has an h1, else the manifest title; if empty, og:title."""
    chosen = F.when(F.col("h1_present"), clean_text("h1_title")).otherwise(clean_text("title"))
    return F.when(chosen != "", chosen).otherwise(clean_text(F.coalesce("og_title", F.lit(""))))


def final_cover() -> Column:
    own = clean_url("image")
    return F.when(own != "", own).otherwise(F.coalesce("og_image", F.lit("")))


def final_date() -> Column:
    own = clean_text("date")
    return F.when(own != "", own).otherwise(clean_text(F.coalesce("date_element", F.lit(""))))


def cover_rows(fetches: DataFrame, items: DataFrame) -> DataFrame:
    og = X.meta_content("og:image")
    pages = page_values(fetches, {"og_image": F.when(og.isNotNull(), clean_url(X.strip(og)))})
    return with_manifest(pages, items).select("page_id", final_cover().alias("cover_image"))


def date_rows(fetches: DataFrame, items: DataFrame) -> DataFrame:
    pages = page_values(fetches, {"date_element": X.date_element()})
    return with_manifest(pages, items).select("page_id", final_date().alias("date_posted"))


def image_rows(fetches: DataFrame, items: DataFrame, profile: Profile) -> DataFrame:
    pages = page_values(fetches, {"image_cands": F.coalesce(X.image_candidates(profile), X._empty("string"))})
    return with_manifest(pages, items).select(
        "page_id", X.screenshots(F.col("image_cands"), F.col("image")).alias("screenshots"))


def section_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    out = page_values(fetches, {"synopsis": X.section_text(profile)})
    return out.select("page_id", clean_text("synopsis").alias("synopsis"))


def embed_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    return page_values(fetches, {"watch_online": X.embed_url(profile)}).select("page_id", "watch_online")


def category_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    out = page_values(fetches, {"categories": X.category_links(profile)})
    cats = F.array_distinct(F.transform(nfc_array(F.col("categories")), X.clean_spaces))
    return out.select("page_id", cats.alias("categories"))


# -- link candidates --------------------------------------------------------------

def _candidate_rows(fetches: DataFrame, col: Column) -> DataFrame:
    rows = once_per_page(parsed_pages(fetches).select("page_id", col.alias("c")))
    return (rows.select("page_id", F.posexplode("c").alias("ordinal", "c"))
            .select("page_id", "ordinal", F.col("c.href").alias("href"), clean_text("c.label").alias("label"),
                    clean_text("c.quality_group").alias("quality_group")))


def container_link_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    return _candidate_rows(fetches, X.container_candidates(profile)).drop("quality_group")


def heading_link_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    return _candidate_rows(fetches, X.heading_candidates(profile)).drop("quality_group")


def allowlisted_link_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    return _candidate_rows(fetches, X.allowlisted_candidates(profile)).drop("quality_group")


def heading_fill_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    def groups(tier: int, candidates: Column) -> Column:
        return F.transform(candidates, lambda c, i: F.struct(F.lit(tier).alias("tier"), i.alias("ordinal"), c["quality_group"].alias("quality_group")))

    both = F.concat(groups(1, X.container_candidates(profile)), groups(2, X.heading_candidates(profile)))
    rows = once_per_page(parsed_pages(fetches).select("page_id", both.alias("both")))
    return rows.select("page_id", F.inline("both")).withColumn("quality_group", clean_text("quality_group"))


def link_filter_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    anchors = F.filter(F.col("elements"), lambda e: (e["tag"] == "a") & X.has_attr(e, "href"))
    urls = F.transform(anchors, lambda a: clean_url(X.attr(a, "href")))
    rows = once_per_page(parsed_pages(fetches).select("page_id", urls.alias("u")))
    return (rows.select("page_id", F.posexplode("u").alias("ordinal", "url"))
            .select("page_id", "ordinal", "url", X.link_accepted(F.col("url"), profile).alias("accepted")))


def links_of(parsed: DataFrame, profile: Profile) -> DataFrame:
    """``parsed`` pages with link_tier and the finished link structs, without their elements."""
    return X.with_links(parsed, profile).drop("nodes", "elements")


def page_links(fetches: DataFrame, profile: Profile) -> DataFrame:
    """Per distinct page: url, link_tier and the finished link structs."""
    return once_per_page(links_of(parsed_pages(fetches), profile).select("page_id", "url", "link_tier", "links"))


def link_rows(pages: DataFrame) -> DataFrame:
    """One row per link of ``pages`` (with url and links), its text cleaned; other columns pass first."""
    keep = [c for c in pages.columns if c not in ("url", "links")]
    return (pages.select(*keep, F.col("url").alias("page_url"), F.inline("links"))
            .select(*keep, "page_url", "link_pos", url_slug("page_url").alias("movie_id"),
                    clean_text("quality_group").alias("quality_group"), "resolution", "size", clean_text("label").alias("label"), "url"))


def link_tier_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    return page_links(fetches, profile).select("page_id", F.col("link_tier").alias("tier"))


def dedup_page_link_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    pages = page_links(fetches, profile)
    return (pages.select("page_id", F.inline("links"))
            .select("page_id", "link_pos", "url", clean_text("label").alias("label"),
                    clean_text("quality_group").alias("quality_group")))


def extract_link_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    return link_rows(page_links(fetches, profile)).drop("link_tier", "page_url")


def quality_rows(fetches: DataFrame, profile: Profile) -> DataFrame:
    info = X.with_info(parsed_pages(fetches), profile).select("page_id", "nodes", "elements", "quality")
    linked = X.with_links(info, profile, wanted=F.col("quality") == "")  # links only count where none is stated
    out = linked.select("page_id", X.rolled_quality(F.col("quality"), F.col("links")).alias("quality"))
    return once_per_page(out).select("page_id", clean_text("quality").alias("quality"))
