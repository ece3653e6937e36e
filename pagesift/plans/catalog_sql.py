"""Reference SQL (DuckDB dialect) stating what several catalog queries return.

Each constant is an independent statement of a query's result over the same
Parquet tables registered as views under their names.  The tests run both and
compare them; the SQL shares no code with the Spark jobs.  Extraction queries
that need an HTML parser have no SQL statement and are tested on pages.
"""

# Python's str.strip() whitespace as an RE2 class: Unicode separators, ASCII
# controls \t-\r, the information separators and NEL.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\pZ]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean_url(x: str) -> str:
    return _strip(f"regexp_replace(coalesce({x}, ''), '[\\x00-\\x1f\\x7f]', '', 'g')")


def _slug(x: str) -> str:
    last = f"regexp_extract(regexp_replace({x}, '/+$', ''), '[^/]*$')"
    return f"regexp_replace({last}, '\\.html?(\\n?)$', '\\1')"


CLEAN_HREFS_SQL = f"SELECT item_pos, {_clean_url('href')} AS href FROM work_items"

MANIFEST_SLUGS_SQL = f"SELECT item_pos, href, {_slug('href')} AS id FROM work_items"

ABSOLUTE_IMAGES_SQL = """
SELECT item_pos,
       CASE WHEN image IS NULL OR image = '' THEN ''
            WHEN starts_with(image, 'http') THEN image
            WHEN starts_with(image, '//') THEN 'https:' || image
            WHEN starts_with(image, '/') THEN 'https://catalog.example.com' || image
            ELSE image END AS image_url
FROM work_items
"""

MANIFEST_PAGE_NUMBERS_SQL = f"""
SELECT item_pos, page,
       CASE WHEN regexp_full_match({_strip('page')}, '[+-]?[0-9]+')
            THEN TRY_CAST({_strip('page')} AS INTEGER) END AS page_no
FROM work_items
"""


def _pipe_array(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), '|'), lambda p: {_strip('p')}), "
            f"lambda p: p <> '')")


CHUNK_RECORD_ARRAYS_SQL = f"""
SELECT chunk, seq, {_pipe_array('genres')} AS genres, {_pipe_array('"cast"')} AS cast_list,
       {_pipe_array('categories')} AS categories, {_pipe_array('screenshots')} AS screenshots
FROM chunk_records
"""

TYPED_LINKS_SQL = f"""
SELECT chunk, seq, link_pos, movie_id, nullif(quality_group, '') AS quality_group,
       nullif(resolution, '') AS resolution, nullif(size, '') AS size, nullif(label, '') AS label,
       {_strip('url')} AS url
FROM chunk_links
WHERE coalesce({_strip('url')}, '') <> ''
"""

DEDUP_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY chunk, seq) AS rn FROM chunk_records
) WHERE rn = 1 OR id = ''
"""

DEDUP_LINKS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY chunk, seq, link_pos) AS rn FROM chunk_links
) WHERE rn = 1 OR coalesce(url, '') = ''
"""

UNION_CHUNKS_SQL = """
SELECT id, chunk, seq, row_number() OVER (ORDER BY chunk, seq) AS row_no FROM chunk_records
"""

PENDING_WORK_SQL = f"""
SELECT item_pos, href, {_slug('href')} AS id FROM work_items
WHERE href IS NOT NULL AND {_slug('href')} NOT IN (SELECT id FROM done_ledger)
"""

TARGETED_REPROCESS_SQL = f"""
SELECT item_pos, href, {_slug('href')} AS id FROM rescrape_targets WHERE href IS NOT NULL
"""

_STORED_BODIES = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at
FROM page_fetches WHERE html IS NOT NULL GROUP BY url
"""

ATTACH_PAGES_SQL = f"""
WITH pending AS ({PENDING_WORK_SQL}), stored AS ({_STORED_BODIES})
SELECT p.item_pos, p.id, s.page_id,
       CASE WHEN s.page_id IS NULL THEN 'fetch_failed' ELSE 'ok' END AS status
FROM pending p LEFT JOIN stored s ON p.href = s.url
"""

ERROR_RECORDS_SQL = f"""
WITH stored AS ({_STORED_BODIES})
SELECT item_pos, {_slug('href')} AS id, {_clean_url('href')} AS href, coalesce(page, '') AS page,
       TIMESTAMPTZ '2026-09-01 00:00:00+00' AS scraped_at, 'fetch_failed' AS detail_error
FROM work_items WHERE href IS NOT NULL AND href NOT IN (SELECT url FROM stored)
"""

CHUNK_ASSIGN_SQL = f"""
WITH pending AS ({PENDING_WORK_SQL}),
last AS (SELECT chunk, count(*) AS n FROM chunk_records GROUP BY chunk ORDER BY chunk DESC LIMIT 1),
start AS (
  SELECT coalesce((SELECT CASE WHEN n < 2000 THEN chunk ELSE chunk + 1 END FROM last), 1) AS s,
         coalesce((SELECT CASE WHEN n < 2000 THEN n ELSE 0 END FROM last), 0) AS f),
k AS (SELECT item_pos, row_number() OVER (ORDER BY item_pos) AS k FROM pending)
SELECT item_pos, CAST(s + (f + k - 1) // 2000 AS INTEGER) AS chunk,
       CAST((f + k - 1) % 2000 + 1 AS INTEGER) AS seq
FROM k, start
"""

LEDGER_SCAN_SQL = "SELECT DISTINCT id FROM done_ledger"

TABLE_COUNTS_SQL = """
SELECT 'records' AS table_name, count(*) AS row_count FROM catalog_records
UNION ALL SELECT 'links', count(*) FROM catalog_links
"""

TYPE_BREAKDOWN_SQL = """
SELECT coalesce(content_type, 'unknown') AS content_type, count(*) AS count
FROM catalog_records GROUP BY 1 ORDER BY count DESC, content_type
"""

CATALOG_VERIFY_REPORT_SQL = """
SELECT 'table' AS section, 'records' AS name, count(*) AS count FROM catalog_records
UNION ALL SELECT 'table', 'links', count(*) FROM catalog_links
UNION ALL SELECT 'content_type', coalesce(content_type, 'unknown'), count(*) FROM catalog_records GROUP BY 2
"""

OUTCOME_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE detail_error = '') AS ok,
       count(*) FILTER (WHERE contains(detail_error, 'skipped')) AS skip,
       count(*) FILTER (WHERE detail_error <> '' AND NOT contains(detail_error, 'skipped')) AS err,
       count(*) FILTER (WHERE detail_error IS NULL) AS cut,
       count(*) AS total
FROM chunk_records
"""

ERROR_BREAKDOWN_SQL = f"""
SELECT {_strip("split_part(detail_error, ':', 1)")} AS code, count(*) AS rows, count(DISTINCT id) AS ids
FROM chunk_records WHERE detail_error IS NOT NULL AND detail_error <> '' GROUP BY 1
"""

RESCRAPE_CANDIDATES_SQL = """
SELECT id, href, CAST(page AS VARCHAR) AS page, detail_error AS reason
FROM catalog_records WHERE detail_error IS NOT NULL
"""

STALE_RECORDS_SQL = f"""
WITH stored AS ({_STORED_BODIES})
SELECT r.id, r.scraped_at, s.page_id, s.fetched_at
FROM catalog_records r JOIN stored s ON r.href = s.url
WHERE r.scraped_at IS NOT NULL AND s.fetched_at > r.scraped_at
"""

FIELD_FILL_RATES_SQL = """
WITH ok AS (SELECT *, coalesce(content_type, 'unknown') AS ct FROM catalog_records WHERE detail_error IS NULL),
f AS (
  SELECT ct, 'title' AS field, (title IS NOT NULL AND title <> '')::INT AS v FROM ok
  UNION ALL SELECT ct, 'cover_image', (cover_image IS NOT NULL AND cover_image <> '')::INT FROM ok
  UNION ALL SELECT ct, 'date_posted', (date_posted IS NOT NULL AND date_posted <> '')::INT FROM ok
  UNION ALL SELECT ct, 'movie_name', (movie_name IS NOT NULL AND movie_name <> '')::INT FROM ok
  UNION ALL SELECT ct, 'release_year', (release_year IS NOT NULL AND release_year <> '')::INT FROM ok
  UNION ALL SELECT ct, 'quality', (quality IS NOT NULL AND quality <> '')::INT FROM ok
  UNION ALL SELECT ct, 'synopsis', (synopsis IS NOT NULL AND synopsis <> '')::INT FROM ok
  UNION ALL SELECT ct, 'watch_online', (watch_online IS NOT NULL AND watch_online <> '')::INT FROM ok
  UNION ALL SELECT ct, 'genres', (coalesce(len(genres), 0) > 0)::INT FROM ok
  UNION ALL SELECT ct, 'screenshots', (coalesce(len(screenshots), 0) > 0)::INT FROM ok)
SELECT ct AS content_type, field, sum(v)::BIGINT AS filled, count(*) AS total,
       sum(v)::DOUBLE / count(*) AS rate
FROM f GROUP BY ct, field
"""

LINK_HOST_BREAKDOWN_SQL = """
SELECT lower(coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')) AS host,
       count(*) AS links, count(DISTINCT movie_id) AS records
FROM catalog_links WHERE url IS NOT NULL GROUP BY 1
"""

GENRE_COUNTS_SQL = """
SELECT genre, count(*) AS records FROM (
  SELECT DISTINCT id, unnest(genres) AS genre FROM catalog_records
) WHERE genre IS NOT NULL GROUP BY genre
"""

RECORDS_BY_YEAR_SQL = f"""
SELECT {_strip('release_year')} AS release_year, coalesce(content_type, 'unknown') AS content_type,
       count(*) AS records
FROM catalog_records GROUP BY 1, 2
"""

RESOLUTION_COUNTS_SQL = """
SELECT coalesce(resolution, 'none') AS resolution, count(*) AS links FROM catalog_links GROUP BY 1
"""

SHARED_LINK_URLS_SQL = """
SELECT url, count(DISTINCT movie_id) AS records, count(*) AS rows,
       arg_min(movie_id, (chunk, seq, link_pos)) AS kept_movie_id
FROM chunk_links WHERE url IS NOT NULL AND url <> ''
GROUP BY url HAVING count(DISTINCT movie_id) >= 2
"""

CHUNK_HEALTH_SQL = """
WITH r AS (
  SELECT chunk, count(*) AS records,
         count(*) FILTER (WHERE detail_error IS NOT NULL AND detail_error <> '') AS failed,
         count(*) FILTER (WHERE id IS NULL OR href IS NULL OR title IS NULL OR cover_image IS NULL
           OR date_posted IS NULL OR page IS NULL OR content_type IS NULL OR movie_name IS NULL
           OR release_year IS NULL OR format IS NULL OR size IS NULL OR original_lang IS NULL
           OR quality IS NULL OR genres IS NULL OR "cast" IS NULL OR imdb_rating IS NULL OR season IS NULL
           OR episodes IS NULL OR synopsis IS NULL OR categories IS NULL OR screenshots IS NULL
           OR watch_online IS NULL OR scraped_at IS NULL OR detail_error IS NULL) AS cut
  FROM chunk_records GROUP BY chunk),
l AS (SELECT chunk, count(*) AS links FROM chunk_links GROUP BY chunk)
SELECT coalesce(r.chunk, l.chunk) AS chunk, coalesce(records, 0) AS records, coalesce(links, 0) AS links,
       coalesce(failed, 0) AS failed, coalesce(cut, 0) AS cut, coalesce(records, 0) > 2000 AS oversize
FROM r FULL OUTER JOIN l ON r.chunk = l.chunk
"""

COVERAGE_REPORT_SQL = f"""
WITH ids AS (SELECT DISTINCT {_slug('href')} AS id FROM work_items WHERE href IS NOT NULL),
fetched AS (
  SELECT DISTINCT {_slug('w.href')} AS id FROM work_items w
  WHERE w.href IN (SELECT url FROM page_fetches WHERE html IS NOT NULL))
SELECT (SELECT count(*) FROM work_items) AS items,
       (SELECT count(*) FROM work_items WHERE href IS NULL) AS no_href,
       (SELECT count(*) FROM ids) AS ids,
       (SELECT count(*) FROM ids WHERE id IN (SELECT id FROM done_ledger)) AS done,
       (SELECT count(*) FROM fetched) AS fetched,
       (SELECT count(*) FROM ids WHERE id IN (SELECT id FROM catalog_records)) AS published
"""

LATEST_PAGE_PER_URL_SQL = """
WITH d AS (SELECT DISTINCT page_id, url, fetched_at, html IS NULL AS failed FROM page_fetches)
SELECT url,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE NOT failed) AS page_id,
       max(fetched_at) FILTER (WHERE NOT failed) AS fetched_at,
       count(*) AS snapshots, count(*) FILTER (WHERE failed) AS failed
FROM d GROUP BY url
"""

REFETCH_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT page_id, url, fetched_at, html FROM page_fetches WHERE html IS NOT NULL),
o AS (SELECT url, html, lag(html) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS rn FROM d)
SELECT url, count(*) AS snapshots, count(*) FILTER (WHERE rn > 1 AND html IS DISTINCT FROM prev) AS changed
FROM o GROUP BY url HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT page_id, url, fetched_at FROM page_fetches),
m AS (SELECT *, max(fetched_at) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM d)
SELECT page_id, url, fetched_at,
       CAST(floor((epoch_us(seen) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM m WHERE seen > fetched_at
"""

SLUG_COLLISIONS_SQL = f"""
SELECT {_slug('href')} AS id, list_sort(list_distinct(list({_clean_url('href')}))) AS hrefs, count(*) AS items
FROM work_items WHERE href IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT {_clean_url('href')}) >= 2
"""

ORPHAN_LINKS_SQL = """
SELECT chunk, seq, link_pos, movie_id, url FROM chunk_links
WHERE coalesce(movie_id, '') = ''
   OR (movie_id NOT IN (SELECT id FROM chunk_records WHERE id IS NOT NULL)
       AND movie_id NOT IN (SELECT id FROM catalog_records))
"""

CASCADE_DELETE_SQL = f"""
WITH listed AS (SELECT DISTINCT {_slug('href')} AS id FROM work_items WHERE href IS NOT NULL)
SELECT r.id, (SELECT count(*) FROM catalog_links l WHERE l.movie_id = r.id) AS links_removed
FROM catalog_records r WHERE r.id NOT IN (SELECT id FROM listed)
"""

PAGE_STREAM_INGEST_SQL = f"""
WITH pending AS ({PENDING_WORK_SQL}),
hits AS (
  SELECT DISTINCT p.id, f.page_id, f.url, f.html IS NULL AS failed
  FROM page_fetches f JOIN (SELECT DISTINCT href, id FROM pending) p ON f.url = p.href)
SELECT id, arg_min(page_id, page_id) AS page_id, arg_min(url, page_id) AS url,
       CASE WHEN arg_min(failed, page_id) THEN 'fetch_failed' ELSE '' END AS detail_error
FROM hits GROUP BY id
"""

RECORDS_WITHOUT_LINKS_SQL = """
SELECT r.id, r.href, coalesce(r.content_type, 'unknown') AS content_type
FROM catalog_records r
WHERE r.detail_error IS NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_links l WHERE l.movie_id = r.id)
"""

LINKS_PER_RECORD_SQL = """
SELECT coalesce(r.content_type, 'unknown') AS content_type, coalesce(l.n, 0) AS links, count(*) AS records
FROM catalog_records r
LEFT JOIN (SELECT movie_id, count(*) AS n FROM catalog_links GROUP BY movie_id) l ON l.movie_id = r.id
WHERE r.detail_error IS NULL
GROUP BY 1, 2
"""

LOAD_REJECTS_RUN_SQL = f"""
WITH records AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY chunk, seq) AS nth FROM chunk_records),
named AS (SELECT *, {_strip('url')} AS bare, row_number() OVER (PARTITION BY url ORDER BY chunk, seq, link_pos) AS nth
          FROM chunk_links),
judged AS (
  SELECT *, CASE WHEN coalesce(bare, '') = '' THEN 'blank_url' WHEN nth > 1 THEN 'repeated_url'
                 WHEN movie_id = '' OR movie_id NOT IN (SELECT id FROM chunk_records UNION SELECT id FROM catalog_records)
                 THEN 'orphan' END AS reason
  FROM named),
paired AS (SELECT *, row_number() OVER (PARTITION BY movie_id, bare ORDER BY chunk, seq, link_pos) AS pair
           FROM judged WHERE reason IS NULL)
SELECT 'item' AS kind, item_pos, NULL AS chunk, NULL AS seq, NULL AS link_pos, 'no_href' AS reason
FROM work_items WHERE {_clean_url('href')} = ''
UNION ALL
SELECT 'record', NULL, chunk, seq, NULL, CASE WHEN id = '' THEN 'empty_id' ELSE 'repeated_id' END
FROM records WHERE id = '' OR nth > 1
UNION ALL SELECT 'link', NULL, chunk, seq, link_pos, reason FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT 'link', NULL, chunk, seq, link_pos, 'repeated_pair' FROM paired WHERE pair > 1
"""

LEDGER_REPAIR_RUN_SQL = f"""
WITH logged AS (SELECT DISTINCT id FROM done_ledger WHERE id <> ''),
extracted AS (SELECT DISTINCT id FROM chunk_records WHERE id <> ''),
apart AS (
  SELECT id, 'lost' AS state FROM logged
  WHERE id NOT IN (SELECT id FROM extracted) AND id NOT IN (SELECT id FROM catalog_records)
  UNION ALL
  SELECT id, 'unlogged' FROM extracted WHERE id NOT IN (SELECT id FROM logged))
SELECT id, state, id IN (SELECT {_slug('href')} FROM work_items WHERE href IS NOT NULL) AS listed FROM apart
"""

PUBLISH_RECOVERED_RUN_SQL = f"""
WITH firsts AS (SELECT * FROM chunk_records WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY chunk, seq) = 1),
redos AS (SELECT * FROM chunk_records WHERE id <> '' AND detail_error = ''
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY chunk DESC, seq DESC) = 1)
SELECT f.id, f.detail_error AS error, r.chunk, r.seq,
       (SELECT count(DISTINCT {_strip('l.url')}) FROM chunk_links l
        WHERE l.chunk = r.chunk AND l.seq = r.seq AND {_strip('l.url')} <> '') AS links
FROM firsts f JOIN redos r USING (id) WHERE f.detail_error IS DISTINCT FROM ''
"""
