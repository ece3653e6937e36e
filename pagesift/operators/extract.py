"""Page extraction rules as Spark expressions over parsed element arrays.

Input is the output of :func:`pagesift.operators.html.parse_pages`: per page a
``nodes`` array (text nodes) and an ``elements`` array (pre-order structs).
Every rule below is a Column built from higher-order array functions, so a
page is extracted inside the task that parsed it, with no shuffle.

Two facts keep the rules linear in the page size:

* the descendants of an element are the contiguous slice
  ``elements[pos + 1 .. end_pos]`` of the pre-order array, and
* order-dependent walks (the quality group in force, the scope an element sits
  in, first occurrence of a URL) are folds with ``aggregate``.

Text renderings of an element (all read from ``nodes``):

raw      its text nodes joined as they are
tight    each node stripped, joined with nothing
spaced   each node stripped, blanks dropped, joined with one space
lines    nodes joined with newlines, split into lines
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    LINE_BREAK,
    absolute_url,
    clean_spaces,
    clean_url,
    label_resolution,
    label_size,
    strip,
)
from ..profile import INFO_FIELDS, Profile



# -- element helpers --------------------------------------------------------

def node_slice(e: Column, which: str = "t") -> Column:
    lo, hi = e[f"{which}0"], e[f"{which}1"]
    return F.slice(F.col("nodes"), lo + 1, hi - lo)


def raw_text(e: Column) -> Column:
    return F.array_join(node_slice(e), "")


def tight_text(e: Column) -> Column:
    return F.array_join(F.transform(node_slice(e), strip), "")


def spaced_text(e: Column) -> Column:
    return F.array_join(F.filter(F.transform(node_slice(e), strip), lambda x: x != ""), " ")


def sibling_text(e: Column) -> Column:
    return F.array_join(node_slice(e, "s"), "")


def attr(e: Column, name: str) -> Column:
    return F.try_element_at(e["attrs"], F.lit(name))


def has_attr(e: Column, name: str) -> Column:
    return F.map_contains_key(e["attrs"], F.lit(name))


def has_class(e: Column, cls: str) -> Column:
    return F.array_contains(e["classes"], cls)


def descendants(e: Column) -> Column:
    """Elements inside ``e``: a slice of the pre-order array."""
    return F.slice(F.col("elements"), e["pos"] + 2, e["end_pos"] - e["pos"])


def first(arr: Column) -> Column:
    return F.get(arr, 0)


def contains_any(c: Column, needles: tuple[str, ...]) -> Column:
    if not needles:
        return F.lit(False)
    out = c.contains(needles[0])
    for n in needles[1:]:
        out = out | c.contains(n)
    return out


def _empty(ddl: str) -> Column:
    return F.array().cast(f"array<{ddl}>")


# -- labelled fields ----------------------------------------------------------

PAIR = "struct<pass:int,pos:int,key:string,value:string>"
LINE = "struct<pos:int,line_no:int,key:string,value:string>"


def labelled_pairs() -> Column:
    """strong (pass 1) and b (pass 2) labels with a next sibling, each with its
    tight text minus trailing ':' as key and the stripped sibling text as value
    (b also drops leading ':').  Sorted by (pass, pos)."""
    cands = F.filter(F.col("elements"), lambda e: e["tag"].isin("strong", "b") & e["s0"].isNotNull())

    def pair(e):
        is_b = e["tag"] == "b"
        value = strip(sibling_text(e))
        value = F.when(is_b, strip(F.regexp_replace(value, r"^:+", ""))).otherwise(value)
        return F.struct(
            F.when(is_b, F.lit(2)).otherwise(F.lit(1)).alias("pass"),
            e["pos"].alias("pos"),
            F.regexp_replace(tight_text(e), r":+\z", "").alias("key"),
            value.alias("value"),
        )

    return F.array_sort(F.transform(cands, pair))


def line_pairs() -> Column:
    """'Key: value' lines of every p and li element, in document order."""
    blocks = F.filter(F.col("elements"), lambda e: e["tag"].isin("p", "li"))

    def lines_of(e):
        lines = F.split(F.array_join(node_slice(e), "\n"), LINE_BREAK)

        def one(line, i):
            s = strip(F.regexp_replace(strip(line), r"^[*\x{1F449}]+", ""))
            return F.struct(e["pos"].alias("pos"), i.alias("line_no"), s.alias("line"))

        return F.filter(F.transform(lines, one), lambda x: x["line"].contains(":"))

    return F.transform(
        F.flatten(F.transform(blocks, lines_of)),
        lambda x: F.struct(
            x["pos"].alias("pos"),
            x["line_no"].alias("line_no"),
            F.substring_index(x["line"], ":", 1).alias("key"),
            F.regexp_extract(x["line"], r"(?s)^[^:]*:(.*)\z", 1).alias("value"),
        ),
    )


def _alias_map(profile: Profile) -> Column:
    return F.create_map(*[F.lit(x) for pair in profile.aliases for x in pair])


def field_of(key: Column, profile: Profile) -> Column:
    """Record field named by a raw label, or NULL."""
    k = F.regexp_replace(F.lower(clean_spaces(key)), r":+\z", "")
    return F.try_element_at(_alias_map(profile), k)


def with_info(parsed: DataFrame, profile: Profile) -> DataFrame:
    """Add ``_cands`` (labelled fields, with line fields only when no label gave
    a name) and the eleven info field columns plus ``info_type_hint``."""
    aliases = _alias_map(profile)

    def fld(key):
        return F.try_element_at(aliases, F.regexp_replace(F.lower(clean_spaces(key)), r":+\z", ""))

    staged = parsed.withColumn("_pairs", labelled_pairs())
    has_name = F.exists("_pairs", lambda c: (fld(c["key"]) == "movie_name") & (c["value"] != ""))
    cand = "struct<field:string,value:string>"
    from_pairs = F.transform("_pairs", lambda c: F.struct(fld(c["key"]).alias("field"), c["value"].alias("value")))
    from_lines = F.transform(line_pairs(), lambda c: F.struct(fld(c["key"]).alias("field"), c["value"].alias("value")))
    cands = F.filter(
        F.concat(from_pairs.cast(f"array<{cand}>"),
                 F.when(has_name, _empty(cand)).otherwise(from_lines.cast(f"array<{cand}>"))),
        lambda c: c["field"].isNotNull() & (c["value"] != ""),
    )
    staged = staged.withColumn("_cands", F.when(F.col("elements").isNotNull(), cands))
    def field_value(name):
        match = first(F.filter("_cands", lambda c: c["field"] == name))
        return clean_spaces(F.coalesce(match["value"], F.lit("")))

    cols = {f: field_value(f) for f in INFO_FIELDS}
    cols["info_type_hint"] = F.coalesce(
        F.exists("_cands", lambda c: c["field"].isin(*profile.type_fields)), F.lit(False))
    return staged.withColumns(cols).drop("_pairs")


def content_type(url: Column, type_hint: Column, profile: Profile) -> Column:
    series, movie = profile.type_labels
    return F.when(type_hint | F.lower(F.coalesce(url, F.lit(""))).contains(profile.type_url_word),
                  F.lit(series)).otherwise(F.lit(movie))


# -- single-value rules -------------------------------------------------------

def section_text(profile: Profile) -> Column:
    """Tight text of the first p after the first h3 naming the section keyword."""
    h3 = first(F.filter(F.col("elements"), lambda e: (e["tag"] == "h3")
                        & F.upper(raw_text(e)).contains(profile.section_keyword)))
    after = F.slice(F.col("elements"), h3["pos"] + 2, F.size(F.col("elements")))
    p = first(F.filter(after, lambda e: e["tag"] == "p"))
    return clean_spaces(F.coalesce(tight_text(p), F.lit("")))


def image_candidates(profile: Profile) -> Column:
    """Absolute img src values that pass the decoration and path tests, in
    document order; the manifest-cover test and cleaning come later."""
    srcs = F.transform(F.filter(F.col("elements"), lambda e: e["tag"] == "img"),
                       lambda e: absolute_url(F.coalesce(attr(e, "src"), F.lit("")), profile.base_url))
    return F.filter(srcs, lambda s: (s != "")
                    & ~contains_any(F.lower(s), profile.image_skip_words)
                    & contains_any(s, profile.image_path_words))


def screenshots(cands: Column, cover: Column) -> Column:
    """Final screenshot list of an item: drop its manifest cover, clean, dedup."""
    kept = F.filter(cands, lambda s: ~s.eqNullSafe(cover))
    return F.array_distinct(F.transform(kept, clean_url))


def _first_iframe_in(pred) -> Column:
    scopes = F.filter(F.col("elements"), pred)
    return first(F.flatten(F.transform(scopes, lambda s: F.filter(descendants(s), lambda e: e["tag"] == "iframe"))))


def embed_url(profile: Profile) -> Column:
    """Player URL by the embed rules in priority order, cleaned as a URL."""
    def by_id(ident):
        return _first_iframe_in(lambda e: attr(e, "id") == ident)

    def by_class(cls):
        return _first_iframe_in(lambda e: has_class(e, cls))

    def by_src(word):
        return first(F.filter(F.col("elements"), lambda e: (e["tag"] == "iframe")
                              & F.coalesce(attr(e, "src").contains(word), F.lit(False))))

    rules = ([by_id(i) for i in profile.embed_ids] + [by_class(c) for c in profile.embed_classes]
             + [by_src(w) for w in profile.embed_src_words])
    values = [F.coalesce(F.nullif(attr(r, "src"), F.lit("")), F.nullif(attr(r, "data-src"), F.lit("")))
              for r in rules]
    return clean_url(F.coalesce(*values))


def _in_category_scope(e: Column, profile: Profile) -> Column:
    conds = []
    for tag, cls in profile.category_scopes:
        c = F.lit(True) if tag == "*" else (e["tag"] == tag)
        if cls is not None:
            c = c & has_class(e, cls)
        conds.append(c)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def category_links(profile: Profile) -> Column:
    """Texts of own-host anchors in the first scoped paragraph that has any."""
    # Walk the page once: a p lies in a scope when an earlier scope element
    # reaches past it (pre-order intervals are nested or disjoint).
    init = F.struct(F.lit(-1).alias("reach"), _empty("int").alias("ps"))
    walk = F.aggregate(
        F.col("elements"), init,
        lambda acc, e: F.struct(
            F.when(_in_category_scope(e, profile), F.greatest(acc["reach"], e["end_pos"]))
            .otherwise(acc["reach"]).alias("reach"),
            F.when((e["tag"] == "p") & (e["pos"] <= acc["reach"]),
                   F.concat(acc["ps"], F.array(e["pos"]))).otherwise(acc["ps"]).alias("ps"),
        ),
    )

    def texts_of(p_pos):
        p = F.get(F.col("elements"), p_pos)
        anchors = F.filter(descendants(p), lambda a: (a["tag"] == "a") & has_attr(a, "href")
                           & contains_any(attr(a, "href"), profile.own_hosts))
        texts = F.transform(anchors, lambda a: clean_spaces(tight_text(a)))
        return F.filter(texts, lambda t: (t != "") & ~t.isin(*profile.brand_labels)
                        if profile.brand_labels else t != "")

    per_p = F.transform(walk["ps"], texts_of)
    return F.array_distinct(F.coalesce(first(F.filter(per_p, lambda t: F.size(t) > 0)), _empty("string")))


def first_h1() -> Column:
    return first(F.filter(F.col("elements"), lambda e: e["tag"] == "h1"))


def meta_content(prop: str) -> Column:
    m = first(F.filter(F.col("elements"), lambda e: (e["tag"] == "meta") & (attr(e, "property") == prop)))
    return F.when(m.isNotNull(), F.coalesce(attr(m, "content"), F.lit("")))


def og_title(profile: Profile) -> Column:
    """og:title content with the site suffix removed, cleaned; NULL without meta."""
    content = meta_content("og:title")
    if profile.title_suffix:
        content = F.replace(content, F.lit(profile.title_suffix), F.lit(""))
    return F.when(content.isNotNull(), clean_spaces(strip(content)))


def date_element() -> Column:
    """datetime attribute, else tight text, of the first time element, span
    inside a '.date-time' element or '.post-date' element; NULL if none."""
    direct = first(F.filter(F.col("elements"), lambda e: (e["tag"] == "time") | has_class(e, "post-date")))
    spans = first(F.flatten(F.transform(
        F.filter(F.col("elements"), lambda e: has_class(e, "date-time")),
        lambda s: F.filter(descendants(s), lambda e: e["tag"] == "span"))))
    pos = F.least(direct["pos"], spans["pos"])
    e = F.get(F.col("elements"), pos)
    return F.when(e.isNotNull(), clean_spaces(F.coalesce(F.nullif(attr(e, "datetime"), F.lit("")), tight_text(e))))


# -- download links -----------------------------------------------------------

CANDIDATE = "struct<href:string,label:string,quality_group:string>"


def _candidate(a: Column, group: Column) -> Column:
    return F.struct(
        F.coalesce(attr(a, "href"), F.lit("")).alias("href"),
        clean_spaces(spaced_text(a)).alias("label"),
        group.alias("quality_group"),
    )


def container_candidates(profile: Profile) -> Column:
    """Tier 1: walk h3/h4/p/li inside the first link container, tracking the
    quality group set by headings."""
    box = first(F.filter(F.col("elements"), lambda e: has_class(e, profile.link_container_class)))
    blocks = F.filter(descendants(box), lambda e: e["tag"].isin("h3", "h4", "p", "li"))
    heading = profile.heading_pattern
    init = F.struct(F.lit("").alias("grp"), _empty(CANDIDATE).alias("out"))

    def step(acc, b):
        inner = descendants(b)
        a = first(F.filter(inner, lambda x: x["tag"] == "a"))
        span = first(F.filter(inner, lambda x: x["tag"] == "span"))
        is_heading = b["tag"].isin("h3", "h4")
        anchors = F.filter(inner, lambda x: (x["tag"] == "a") & has_attr(x, "href"))
        grp = (
            F.when(is_heading & a.isNull() & span.isNotNull(), clean_spaces(tight_text(span)))
            .when(is_heading & a.isNull() & raw_text(b).rlike(heading), clean_spaces(tight_text(b)))
            .otherwise(acc["grp"])
        )
        out = (
            F.when(is_heading & a.isNotNull(), F.concat(acc["out"], F.array(_candidate(a, acc["grp"]))))
            .when(~is_heading, F.concat(acc["out"], F.transform(anchors, lambda x: _candidate(x, acc["grp"]))))
            .otherwise(acc["out"])
        )
        return F.struct(grp.alias("grp"), out.alias("out"))

    return F.coalesce(F.aggregate(blocks, init, step)["out"], _empty(CANDIDATE))


def heading_candidates(profile: Profile) -> Column:
    """Tier 2: the first a[href] of every h3; other h3s naming a quality set the group."""
    heading = profile.heading_pattern
    init = F.struct(F.lit("").alias("grp"), _empty(CANDIDATE).alias("out"))

    def step(acc, h):
        a = first(F.filter(descendants(h), lambda x: (x["tag"] == "a") & has_attr(x, "href")))
        text = tight_text(h)
        return F.struct(
            F.when(a.isNull() & text.rlike(heading), clean_spaces(text)).otherwise(acc["grp"]).alias("grp"),
            F.when(a.isNotNull(), F.concat(acc["out"], F.array(_candidate(a, acc["grp"]))))
            .otherwise(acc["out"]).alias("out"),
        )

    h3s = F.filter(F.col("elements"), lambda e: e["tag"] == "h3")
    return F.coalesce(F.aggregate(h3s, init, step)["out"], _empty(CANDIDATE))


def allowlisted_candidates(profile: Profile) -> Column:
    """Tier 3: every a[href] whose raw href names an allowed file host."""
    anchors = F.filter(F.col("elements"), lambda e: (e["tag"] == "a") & has_attr(e, "href")
                       & contains_any(attr(e, "href"), profile.allowed_hosts))
    return F.coalesce(F.transform(anchors, lambda a: _candidate(a, F.lit(""))), _empty(CANDIDATE))


def link_accepted(url: Column, profile: Profile) -> Column:
    """Download-link test on a cleaned URL: not empty or '#...', and an allowed
    host, or an http URL naming no own host.  Case-sensitive substrings."""
    return (
        (url != "") & ~url.startswith("#")
        & (contains_any(url, profile.allowed_hosts)
           | (url.startswith("http") & ~contains_any(url, profile.own_hosts)))
    )


LINK = "struct<url:string,label:string,quality_group:string>"


def accepted_links(cands: Column, profile: Profile) -> Column:
    """Candidates whose cleaned URL passes the download-link test."""
    return F.filter(F.transform(cands, lambda c: F.struct(
        clean_url(c["href"]).alias("url"), c["label"].alias("label"),
        c["quality_group"].alias("quality_group"))),
        lambda c: link_accepted(c["url"], profile))


def with_links(df: DataFrame, profile: Profile, wanted: Column | None = None) -> DataFrame:
    """Add ``link_tier`` (the first tier with an accepted candidate) and
    ``links`` (its accepted candidates, first occurrence of each URL kept, as
    finished link structs).  The accepted lists are staged as columns so each
    is computed once, and a tier is only searched on pages where those before it
    gave nothing.  Pages that aren't ``wanted`` get no links."""
    tiers = {"_a1": container_candidates, "_a2": heading_candidates, "_a3": allowlisted_candidates}
    open_still = F.lit(True) if wanted is None else wanted
    for name, candidates in tiers.items():
        df = df.withColumn(name, F.when(open_still, accepted_links(candidates(profile), profile)).otherwise(_empty(LINK)))
        open_still = open_still & (F.size(name) == 0)
    a1, a2, a3 = F.col("_a1"), F.col("_a2"), F.col("_a3")
    tier = (F.when(F.size(a1) > 0, F.lit(1)).when(F.size(a2) > 0, F.lit(2))
            .when(F.size(a3) > 0, F.lit(3)))
    chosen = F.when(F.size(a1) > 0, a1).when(F.size(a2) > 0, a2).when(F.size(a3) > 0, a3)
    dedup = F.aggregate(
        chosen, _empty(LINK),
        lambda acc, c: F.when(F.exists(acc, lambda x: x["url"] == c["url"]), acc)
        .otherwise(F.concat(acc, F.array(c))),
    )
    return (df.withColumns({"link_tier": tier, "links": link_rows(F.coalesce(dedup, _empty(LINK)))})
            .drop("_a1", "_a2", "_a3"))


def link_rows(links: Column) -> Column:
    """Finished link structs with position, resolution and size from the label."""
    return F.transform(links, lambda c, i: F.struct(
        i.alias("link_pos"),
        c["quality_group"].alias("quality_group"),
        label_resolution(c["label"]).alias("resolution"),
        label_size(c["label"]).alias("size"),
        c["label"].alias("label"),
        c["url"].alias("url"),
    ))


def rolled_quality(stated: Column, links: Column) -> Column:
    """Stated quality, else the page's distinct link resolutions, largest
    number first (4K counts as 4), ties by token, joined with ' / '."""
    res = F.array_distinct(F.filter(F.transform(links, lambda l: l["resolution"]), lambda r: r != ""))
    ranked = F.array_sort(F.transform(res, lambda r: F.struct(
        (-F.coalesce(F.regexp_replace(r, r"\D", "").try_cast("int"), F.lit(0))).alias("k"),
        r.alias("r"))))
    rolled = F.array_join(F.transform(ranked, lambda x: x["r"]), " / ")
    return clean_spaces(F.when(stated != "", stated).otherwise(F.coalesce(rolled, F.lit(""))))


# -- whole page ---------------------------------------------------------------

def page_facts(parsed: DataFrame, profile: Profile) -> DataFrame:
    """Every manifest-independent fact of each parsed page, in one pass.

    Adds: the eleven info fields, info_type_hint, h1_present, h1_title,
    og_title, og_image, date_element, image_cands, synopsis, watch_online,
    categories, link_tier, links (finished link structs) and quality; drops
    ``nodes`` and ``elements``.
    """
    df = with_info(parsed, profile)
    h1 = first_h1()
    df = df.withColumns({
        "h1_present": h1.isNotNull(),
        "h1_title": F.when(h1.isNotNull(), clean_spaces(tight_text(h1))),
        "og_title": og_title(profile),
        "og_image": F.when(meta_content("og:image").isNotNull(), clean_url(strip(meta_content("og:image")))),
        "date_element": date_element(),
        "image_cands": F.coalesce(image_candidates(profile), _empty("string")),
        "synopsis": section_text(profile),
        "watch_online": embed_url(profile),
        "categories": F.coalesce(category_links(profile), _empty("string")),
    })
    df = with_links(df, profile)
    df = df.withColumn("quality", rolled_quality(F.col("quality"), F.col("links")))
    return df.drop("nodes", "elements", "_cands")
