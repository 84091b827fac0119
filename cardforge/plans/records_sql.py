"""Reference SQL (DuckDB dialect) for the record-level jobs.

Each constant states over plain views named like the tables what the job of
the same name returns; tests compare the jobs with them.
"""

from __future__ import annotations

from cardforge.operators.merge_sql import (
    POPULATION_STATS_SQL, SOLD_PRICE_STATS_SQL, SOLD_ROWS_SQL, _clean, clean_price_sql,
    first_listed_sql, key_sql, lenient_date_sql, lenient_number_sql,
)
from cardforge import schemas

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

READ_RAW_TABLE_SQL = "SELECT " + ", ".join(
    (f"{_clean(n, n == 'number')} AS {n}" if t == schemas.S else n) for n, t in schemas.CATALOG_FIELDS
) + ", row_seq FROM catalog_cards"

CLEAN_PRICES_SQL = f"SELECT row_seq, price_text, {clean_price_sql('price_text')} AS price FROM sold_listings"

SPLIT_LISTING_TITLE_SQL = f"""
SELECT DISTINCT row_seq,
  {_STRIP.format(x="regexp_replace(regexp_replace(full_name, '\\s*\\[.*?\\]\\s*', ' ', 'g'), '\\s*#[0-9]+\\s*$', '')")} AS card_name,
  nullif(regexp_extract(full_name, '#([0-9]+)', 1), '') AS card_number,
  coalesce(contains(full_name, '[1st Edition]'), false) AS is_first_edition,
  coalesce(contains(full_name, '[Shadowless]'), false) AS is_shadowless
FROM market_rows"""

RESOLVE_LINKS_SQL = "SELECT row_seq, replace(image_url, '.thumb.png', '.png') AS image_url, card_url FROM gallery_cards"

FLATTEN_LISTS_SQL = f"""SELECT row_seq, {first_listed_sql('types')} AS pokemon_type,
  {first_listed_sql('subtypes')} AS subtype, {first_listed_sql('nationalPokedexNumbers')} AS national_pokedex_number
FROM catalog_cards"""

COERCE_TYPES_SQL = f"""SELECT row_seq, {lenient_number_sql('hp')} AS hp,
  CAST(year({lenient_date_sql('set_release_date')}) AS INTEGER) AS release_year FROM catalog_cards"""

KEYWORD_FLAGS_SQL = """SELECT row_seq, coalesce(contains(lower(rarity), 'holo'), false) AS is_holographic,
  coalesce(contains(lower(subtypes), 'reverse'), false) AS is_reverse_holo FROM catalog_cards"""

ADD_CARD_KEY_SQL = f"SELECT row_seq, {key_sql('name', 'set_name', 'number')} AS card_key FROM catalog_cards"

VALID_LISTINGS_SQL = f"""SELECT row_seq, search_query, substr(listing_title, 1, 100) AS listing_title,
  {clean_price_sql('price_text')} AS sold_price, data_source FROM sold_listings
WHERE {clean_price_sql('price_text')} > 0"""

FIRST_N_PER_GROUP_SQL = """SELECT row_seq, search_query, data_source, item_pos, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY search_query, data_source ORDER BY item_pos, row_seq) AS rank
  FROM sold_listings) WHERE rank <= 5"""

FALLBACK_SOURCE_SQL = SOLD_ROWS_SQL

GRADE_TOTALS_SQL = """
WITH cells AS (
  SELECT g.row_seq, u.i AS grade, replace(u.v, ',', '') AS v
  FROM grade_rows g, LATERAL (SELECT unnest(g.cells) AS v, generate_subscripts(g.cells, 1) AS i) u
), counted AS (SELECT row_seq, grade, CAST(v AS BIGINT) AS n FROM cells WHERE regexp_full_match(v, '[0-9]+'))
SELECT g.row_seq, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS total,
  CAST(coalesce(sum(c.n) FILTER (WHERE c.grade = 10), 0) AS BIGINT) AS grade_10,
  CAST(coalesce(sum(c.n) FILTER (WHERE c.grade = 9), 0) AS BIGINT) AS grade_9,
  CAST(coalesce(sum(c.n) FILTER (WHERE c.grade = 8), 0) AS BIGINT) AS grade_8,
  CAST(coalesce(sum(c.n) FILTER (WHERE c.grade = 7), 0) AS BIGINT) AS grade_7,
  CAST(count(c.n) AS INTEGER) AS n_grades
FROM grade_rows g LEFT JOIN counted c ON c.row_seq = g.row_seq GROUP BY g.row_seq"""

_CAT_KEY = key_sql("name", "set_name", "number")
_CAT_KEY_C = key_sql("c.name", "c.set_name", "c.number")
_MK_KEY = key_sql("card_name", "set_name", "card_number")

NEW_KEYS_ONLY_SQL = f"""SELECT DISTINCT row_seq, pricecharting_id, {_MK_KEY} AS card_key FROM market_rows
WHERE {_MK_KEY} IS NULL OR {_MK_KEY} NOT IN (SELECT {_CAT_KEY} FROM catalog_cards WHERE {_CAT_KEY} IS NOT NULL)"""

BACKFILL_PRICES_SQL = f"""
WITH mk AS (
  SELECT {_MK_KEY} AS card_key, * FROM market_rows
  QUALIFY row_number() OVER (PARTITION BY {_MK_KEY} ORDER BY row_seq) = 1
)
SELECT c.row_seq, {_CAT_KEY_C} AS card_key, m.price_ungraded AS pc_price_ungraded, m.price_graded AS pc_price_graded,
  m.price_sealed AS pc_price_complete, m.is_first_edition AS pc_first_edition, m.is_shadowless AS pc_shadowless
FROM catalog_cards c LEFT JOIN mk m ON {_CAT_KEY_C} = m.card_key AND m.card_key IS NOT NULL"""

ENRICH_IMAGES_SQL = f"""
WITH g AS (SELECT {_MK_KEY} AS card_key, image_url FROM gallery_cards
  QUALIFY row_number() OVER (PARTITION BY {_MK_KEY} ORDER BY row_seq) = 1),
a AS (SELECT {_MK_KEY} AS card_key, image_url, card_url FROM article_cards
  QUALIFY row_number() OVER (PARTITION BY {_MK_KEY} ORDER BY row_seq) = 1)
SELECT c.row_seq, {_CAT_KEY_C} AS card_key, g.image_url AS pokellector_image, a.image_url AS pkmncards_image,
  a.card_url AS pkmncards_url
FROM catalog_cards c LEFT JOIN g ON {_CAT_KEY_C} = g.card_key LEFT JOIN a ON {_CAT_KEY_C} = a.card_key"""

_STATS = f"""stats AS (
  SELECT coalesce(p.card_key, s.card_key) AS card_key,
    CASE WHEN p.card_key IS NOT NULL THEN p.card_name ELSE s.card_name END AS card_name,
    CASE WHEN p.card_key IS NOT NULL THEN p.set_name ELSE s.set_name END AS set_name,
    CASE WHEN p.card_key IS NOT NULL THEN p.card_number ELSE s.card_number END AS card_number,
    p.total_graded, p.psa_10_count, p.psa_9_count, p.psa_10_pct,
    s.avg_sold_price, s.min_sold_price, s.max_sold_price, s.num_sales,
    p.card_key IS NOT NULL AS from_population, s.card_key IS NOT NULL AS from_sold
  FROM ({POPULATION_STATS_SQL}) p FULL OUTER JOIN ({SOLD_PRICE_STATS_SQL}) s ON p.card_key = s.card_key)"""

_STAT_COLS = "total_graded, psa_10_count, psa_9_count, psa_10_pct, avg_sold_price, min_sold_price, max_sold_price, num_sales"

ATTACH_STATS_SQL = f"""
WITH {_STATS},
cat AS (SELECT row_seq, {_CAT_KEY} AS card_key, name AS card_name, set_name, number AS card_number FROM catalog_cards)
SELECT c.row_seq, c.card_key, c.card_name, c.set_name, c.card_number, {', '.join('st.' + x.strip() for x in _STAT_COLS.split(','))}
FROM cat c LEFT JOIN stats st ON c.card_key = st.card_key
UNION ALL
SELECT CAST(NULL AS BIGINT), card_key, card_name, set_name, card_number, {_STAT_COLS} FROM stats
WHERE card_key NOT IN (SELECT card_key FROM cat WHERE card_key IS NOT NULL)"""

KEY_OVERLAP_SQL = f"""
WITH ck AS (SELECT DISTINCT {_CAT_KEY} AS k FROM catalog_cards WHERE {_CAT_KEY} IS NOT NULL),
mk AS (SELECT {_MK_KEY} AS k FROM market_rows)
SELECT CAST(count(DISTINCT mk.k) FILTER (WHERE mk.k IN (SELECT k FROM ck)) AS BIGINT) AS shared_keys,
  CAST(count(DISTINCT mk.k) FILTER (WHERE mk.k NOT IN (SELECT k FROM ck)) AS BIGINT) AS market_only_keys,
  CAST(count(*) FILTER (WHERE mk.k IS NULL OR mk.k NOT IN (SELECT k FROM ck)) AS BIGINT) AS new_key_rows
FROM mk"""

DEDUP_FIRST_SQL = """SELECT pricecharting_id, data_source, card_name, full_name, set_slug, set_name, card_number, card_url,
  is_first_edition, is_shadowless, price_ungraded, price_graded, price_sealed, row_seq FROM market_rows
QUALIFY row_number() OVER (PARTITION BY card_name, set_name, card_number ORDER BY row_seq) = 1"""

ORPHAN_STATS_KEYS_SQL = f"""
WITH {_STATS}
SELECT card_key, card_name, set_name, card_number, from_population, from_sold FROM stats
WHERE card_key NOT IN (SELECT {_CAT_KEY} FROM catalog_cards WHERE {_CAT_KEY} IS NOT NULL)
  AND card_key NOT IN (SELECT {_MK_KEY} FROM market_rows WHERE {_MK_KEY} IS NOT NULL)"""

SOURCE_COVERAGE_SQL = f"""
WITH tagged AS (
  SELECT {_CAT_KEY} AS k, 'catalog' AS s FROM catalog_cards
  UNION ALL SELECT {_MK_KEY}, 'market' FROM market_rows
  UNION ALL SELECT {_MK_KEY}, 'gallery' FROM gallery_cards
  UNION ALL SELECT {_MK_KEY}, 'articles' FROM article_cards
  UNION ALL SELECT card_key, 'population' FROM ({POPULATION_STATS_SQL})
  UNION ALL SELECT card_key, 'sold' FROM ({SOLD_PRICE_STATS_SQL})
)
SELECT k AS card_key, bool_or(s = 'catalog') AS in_catalog, bool_or(s = 'market') AS in_market,
  bool_or(s = 'gallery') AS in_gallery, bool_or(s = 'articles') AS in_articles,
  bool_or(s = 'population') AS in_population, bool_or(s = 'sold') AS in_sold,
  CAST(count(DISTINCT s) AS INTEGER) AS n_sources
FROM tagged WHERE k IS NOT NULL GROUP BY k"""
