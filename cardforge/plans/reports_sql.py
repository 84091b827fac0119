"""Reference SQL (DuckDB dialect) for market history, page and progress
reports.  Each constant states what the job of the same name returns."""

from __future__ import annotations

from cardforge.operators.merge_sql import POPULATION_STATS_SQL, key_sql

_LATEST = """SELECT * FROM market_rows
QUALIFY row_number() OVER (PARTITION BY pricecharting_id ORDER BY batch_id DESC, row_seq DESC) = 1"""

UPSERT_BY_ID_SQL = """SELECT pricecharting_id, data_source, card_name, full_name, set_slug, set_name, card_number, card_url,
  is_first_edition, is_shadowless, price_ungraded, price_graded, price_sealed, batch_id, row_seq FROM (""" + _LATEST + ")"

TOP_CARDS_BY_SET_SQL = f"""SELECT set_slug, CAST(rank AS INTEGER) AS rank, pricecharting_id, card_name, price_ungraded FROM (
  SELECT *, row_number() OVER (PARTITION BY set_slug ORDER BY price_ungraded DESC, pricecharting_id) AS rank
  FROM ({_LATEST}) WHERE pricecharting_id <> '' AND price_ungraded IS NOT NULL) WHERE rank <= 10"""

PRICE_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM market_rows WHERE pricecharting_id <> '' AND price_ungraded IS NOT NULL)
SELECT pricecharting_id, CAST(count(*) AS BIGINT) AS observations,
  arg_min_null(price_ungraded, row_seq) AS first_price, arg_max_null(price_ungraded, row_seq) AS last_price,
  CASE WHEN arg_min_null(price_ungraded, row_seq) = 0 THEN NULL
       ELSE (arg_max_null(price_ungraded, row_seq) - arg_min_null(price_ungraded, row_seq)) * 100.0 / arg_min_null(price_ungraded, row_seq) END
    AS change_pct,
  min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM m GROUP BY pricecharting_id"""

_CAT_KEY = key_sql("name", "set_name", "number")
_MK_KEY = key_sql("card_name", "set_name", "card_number")

CATALOG_MARKET_GAP_SQL = f"""
WITH c AS (SELECT {_CAT_KEY} AS card_key, arg_min_null(tcgplayer_price_market, row_seq) AS catalog_price
           FROM catalog_cards WHERE {_CAT_KEY} IS NOT NULL GROUP BY 1),
m AS (SELECT {_MK_KEY} AS card_key,
        arg_max_null(price_ungraded, row_seq) FILTER (WHERE price_ungraded IS NOT NULL) AS market_price
      FROM market_rows WHERE {_MK_KEY} IS NOT NULL GROUP BY 1)
SELECT c.card_key, c.catalog_price, m.market_price,
  CASE WHEN m.market_price <> 0 THEN c.catalog_price / m.market_price END AS ratio
FROM c JOIN m ON c.card_key = m.card_key"""

GEM_RATE_BY_SET_SQL = f"""SELECT set_name, CAST(count(*) AS BIGINT) AS cards, CAST(sum(total_graded) AS BIGINT) AS total_graded,
  CAST(sum(psa_10_count) AS BIGINT) AS psa_10_count,
  CASE WHEN sum(total_graded) = 0 THEN NULL ELSE sum(psa_10_count) * 100.0 / sum(total_graded) END AS gem_pct
FROM ({POPULATION_STATS_SQL}) WHERE set_name IS NOT NULL GROUP BY set_name"""

SLICE_BY_OFFSET_SQL = """SELECT pos, row_seq, pricecharting_id, set_slug FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(s.list_seq, 2147483647), m.row_seq) AS BIGINT) AS pos,
    m.row_seq, m.pricecharting_id, m.set_slug
  FROM market_rows m LEFT JOIN card_sets s ON m.set_slug = s.set_slug) WHERE pos > 1000 AND pos <= 1100"""

RAW_INVENTORY_SQL = """SELECT 'market_rows' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM market_rows
UNION ALL SELECT 'catalog_cards', count(*) FROM catalog_cards
UNION ALL SELECT 'gallery_cards', count(*) FROM gallery_cards
UNION ALL SELECT 'article_cards', count(*) FROM article_cards
UNION ALL SELECT 'grade_rows', count(*) FROM grade_rows
UNION ALL SELECT 'sold_listings', count(*) FROM sold_listings"""

APPROX_DISTINCT_ROWS_SQL = """SELECT set_slug, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT pricecharting_id) AS BIGINT) AS exact_products FROM market_rows GROUP BY set_slug"""

USABLE_PAGES_SQL = """SELECT page_id, source, work_key, http_status, fetched_at FROM landed_pages
WHERE body IS NOT NULL AND http_status IS NOT NULL AND http_status < 400
  AND NOT (source = 'population' AND contains(lower(body), 'temporarily unavailable'))"""

PAGE_FAILURE_REPORT_SQL = """SELECT source, CAST(count(*) AS BIGINT) AS pages,
  CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE http_status >= 400 AND http_status < 500) AS BIGINT) AS client_errors,
  CAST(count(*) FILTER (WHERE http_status >= 500) AS BIGINT) AS server_errors,
  CAST(count(*) FILTER (WHERE source = 'population' AND http_status < 400
       AND contains(lower(body), 'temporarily unavailable')) AS BIGINT) AS unavailable,
  CAST(count(*) FILTER (WHERE body IS NOT NULL AND http_status < 400
       AND NOT (source = 'population' AND contains(lower(body), 'temporarily unavailable'))) AS BIGINT) AS usable,
  CAST(count(*) - count(DISTINCT url) AS BIGINT) AS refetched
FROM landed_pages GROUP BY source"""

INGEST_OUTCOMES_SQL = """SELECT run_id, source,
  CASE
    WHEN success AND record_count > 0 THEN '✓ ' || record_count || ' records'
    WHEN success AND file_exists THEN '✓ Already up to date'
    WHEN success THEN '⚠ No data (source unavailable)'
    WHEN error_type = 'ConnectionError' THEN '✗ Connection failed'
    WHEN error_type IN ('TimeoutError', 'Timeout') THEN '✗ Timed out'
    WHEN contains(coalesce(error_message, ''), '404') THEN '✗ 404 - endpoint changed'
    WHEN contains(coalesce(error_message, ''), '403') OR contains(lower(coalesce(error_message, '')), 'blocked') THEN '✗ Access denied'
    WHEN contains(lower(coalesce(error_message, '')), 'timeout') THEN '✗ Timed out'
    WHEN contains(lower(coalesce(error_message, '')), 'maintenance') THEN '✗ Under maintenance'
    ELSE '✗ ' || substr(coalesce(error_message, ''), 1, 40)
  END AS label,
  coalesce(success AND (record_count > 0 OR file_exists), false) AS ok
FROM run_log"""

BUDGET_CUTOFF_SQL = """SELECT run_id, CAST(started_at AS DATE) AS day,
  coalesce(sum(record_count) OVER (PARTITION BY CAST(started_at AS DATE) ORDER BY started_at, run_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 500 AS admitted
FROM run_log"""

_LIVE = """
WITH g AS (SELECT max(event_id) AS gr FROM crawl_events WHERE kind = 'reset' AND source IS NULL),
r AS (SELECT source, max(event_id) FILTER (WHERE kind = 'reset') AS sr FROM crawl_events WHERE source IS NOT NULL GROUP BY source),
live AS (
  SELECT e.* FROM crawl_events e JOIN r USING (source), g
  WHERE e.event_id > greatest(coalesce(r.sr, -1), coalesce(g.gr, -1)) AND e.kind <> 'reset'
)"""

FOLD_PROGRESS_SQL = _LIVE + """,
lo AS (SELECT source, max(event_id) AS lo_id FROM live WHERE kind = 'set_offset' GROUP BY source),
agg AS (
  SELECT l.source,
    coalesce(arg_max_null(l.offset_value, l.event_id) FILTER (WHERE l.kind = 'set_offset'), 0) AS off,
    coalesce(sum(coalesce(l.records_added, 0)) FILTER (WHERE l.kind = 'update' AND l.event_id > coalesce(lo.lo_id, -1)), 0) AS added,
    arg_max_null(l.last_record_id, l.event_id) FILTER (WHERE l.kind = 'update' AND l.last_record_id IS NOT NULL AND l.last_record_id <> '') AS last_record_id,
    coalesce(arg_max_null(l.last_page, l.event_id) FILTER (WHERE l.kind = 'update' AND l.last_page IS NOT NULL), 0) AS last_page,
    count(DISTINCT l.completed_set) FILTER (WHERE l.kind = 'update' AND l.completed_set <> '') AS n_completed_sets,
    arg_max_null(l.event_time, l.event_id) AS last_run
  FROM live l LEFT JOIN lo USING (source) GROUP BY l.source
),
ids AS (SELECT source, count(DISTINCT id) AS n_seen_ids FROM (
  SELECT source, unnest(seen_ids) AS id FROM live WHERE kind = 'update') WHERE id IS NOT NULL GROUP BY source)
SELECT a.source, CAST(a.off + a.added AS BIGINT) AS total_records, CAST(a.off AS BIGINT) AS "offset",
  a.last_record_id, CAST(a.last_page AS BIGINT) AS last_page, CAST(a.n_completed_sets AS BIGINT) AS n_completed_sets,
  CAST(coalesce(i.n_seen_ids, 0) AS BIGINT) AS n_seen_ids, a.last_run
FROM agg a LEFT JOIN ids i USING (source)"""

PROGRESS_REPORT_SQL = f"""SELECT source, total_records,
  CASE WHEN last_run IS NULL THEN 'never' ELSE strftime(last_run, '%Y-%m-%dT%H:%M') END AS last_run_text,
  "offset" + 1 AS next_from, "offset" + 100 AS next_to FROM ({FOLD_PROGRESS_SQL})"""

SKIP_SEEN_IDS_SQL = _LIVE + """,
seen AS (SELECT DISTINCT source, unnest(seen_ids) AS id FROM live WHERE kind = 'update')
SELECT q.query_id, q.source, q.search_query FROM search_queue q
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.source = q.source AND s.id = q.search_query)"""

SKIP_COMPLETED_SETS_SQL = _LIVE + """,
done AS (SELECT DISTINCT source, completed_set FROM live WHERE kind = 'update' AND completed_set <> '')
SELECT p.page_id, p.source, p.work_key FROM landed_pages p
WHERE p.source IN ('gallery', 'articles') AND p.body IS NOT NULL AND p.http_status < 400
  AND NOT EXISTS (SELECT 1 FROM done d WHERE d.source = p.source AND d.completed_set = p.work_key)"""

SOURCE_RUN_TOTALS_SQL = """WITH runs AS (
  SELECT *, coalesce(success AND (record_count > 0 OR file_exists), false) AS ok FROM run_log)
SELECT source, count(*) AS runs, count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures,
  CAST(coalesce(sum(record_count) FILTER (WHERE ok), 0) AS BIGINT) AS records, max(started_at) FILTER (WHERE ok) AS last_success
FROM runs GROUP BY GROUPING SETS ((source), ())"""

STALE_PAGES_SQL = """WITH pages AS (
  SELECT *, coalesce(body IS NOT NULL AND http_status < 400
    AND NOT (source = 'population' AND contains(lower(body), 'temporarily unavailable')), false) AS usable FROM landed_pages)
SELECT source, work_key, max(fetched_at) FILTER (WHERE usable) AS last_usable_at,
  first(url ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS url
FROM pages GROUP BY source, work_key
HAVING last_usable_at IS NULL OR last_usable_at < TIMESTAMP '2026-10-03'"""

PRICE_HISTORY_BY_SET_SQL = """WITH latest AS (
  SELECT set_slug, CAST(date_trunc('month', scraped_at) AS DATE) AS month, arg_max(price_ungraded, row_seq) AS price
  FROM market_rows WHERE pricecharting_id <> '' AND price_ungraded IS NOT NULL
  GROUP BY set_slug, month, pricecharting_id)
SELECT set_slug, month, count(*) AS products, quantile_cont(price, 0.5) AS median_price,
  quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS price_spread
FROM latest GROUP BY set_slug, month"""
