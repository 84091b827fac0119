"""Reference SQL (DuckDB dialect) for the merged card table and its products.

These statements state, over plain views named like the tables, what the
merge, the star tables, the features and their reports return.  Tests run
them in DuckDB and compare with the Spark jobs.  They use window functions
freely because they only serve as a statement of the result on small data.
"""

from __future__ import annotations

from cardforge import schemas
from cardforge.functions.cleaning import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def key_sql(name: str, set_name: str, number: str) -> str:
    num = f"CASE WHEN {number} IS NULL THEN 'nan' ELSE regexp_replace({_strip(number)}, '\\.0$', '') END"
    return f"(lower({_strip(name)}) || '|' || lower({_strip(set_name)}) || '|' || {num})"


def _clean(col: str, number: bool = False) -> str:
    c = f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"
    if number:
        c = f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN regexp_replace({c}, '^0+([0-9])', '\\1') ELSE {c} END)"
    return c


def _clean_select(table: str, where: str | None = None) -> str:
    fields = schemas.RAW_TABLE_FIELDS[table]
    number = schemas.CARD_NUMBER_COLUMN.get(table)
    cols = []
    for n, t in fields:
        cols.append(f"{_clean(n, n == number)} AS {n}" if t == schemas.S else n)
    w = f" WHERE {where}" if where else ""
    return f"SELECT {', '.join(cols)}, row_seq FROM {table}{w}"


def lenient_date_sql(x: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN try_strptime({x}, '%Y/%m/%d')::DATE END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d')::DATE END)")


def exact_mean_sql(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(32,6))) AS DOUBLE) / count({x})"


def first_listed_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE split_part({x}, ',', 1) END"


def lenient_number_sql(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END"


def clean_price_sql(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9.]', '', 'g')"
    return f"CASE WHEN regexp_full_match({d}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({d} AS DOUBLE) END"


POPULATION_STATS_SQL = f"""
WITH q AS (
  SELECT search_query, card_name, set_name, card_number, query_id FROM (
    SELECT *, row_number() OVER (PARTITION BY search_query ORDER BY query_id) AS rn
    FROM search_queue WHERE source = 'population') WHERE rn = 1
), cells AS (
  SELECT g.row_seq, g.search_query, u.i AS grade, replace(u.v, ',', '') AS v
  FROM grade_rows g, LATERAL (SELECT unnest(g.cells) AS v, generate_subscripts(g.cells, 1) AS i) u
), counted AS (
  SELECT row_seq, search_query, grade, CAST(v AS BIGINT) AS n FROM cells WHERE regexp_full_match(v, '[0-9]+')
), totals AS (
  SELECT g.row_seq, g.search_query,
    coalesce(sum(c.n), 0) AS total,
    coalesce(sum(c.n) FILTER (WHERE c.grade = 10), 0) AS g10,
    coalesce(sum(c.n) FILTER (WHERE c.grade = 9), 0) AS g9
  FROM grade_rows g LEFT JOIN counted c ON c.row_seq = g.row_seq
  GROUP BY g.row_seq, g.search_query
), keyed AS (
  SELECT t.*, q.card_name, q.set_name, q.card_number, q.query_id,
    {key_sql('q.card_name', 'q.set_name', 'q.card_number')} AS card_key
  FROM totals t JOIN q USING (search_query)
)
SELECT card_key,
  arg_min_null(card_name, query_id) AS card_name, arg_min_null(set_name, query_id) AS set_name,
  arg_min_null(card_number, query_id) AS card_number,
  CAST(sum(total) AS BIGINT) AS total_graded, CAST(sum(g10) AS BIGINT) AS psa_10_count,
  CAST(sum(g9) AS BIGINT) AS psa_9_count,
  CASE WHEN sum(total) = 0 THEN NULL ELSE round(sum(g10) * 100.0 / sum(total), 2) END AS psa_10_pct
FROM keyed WHERE card_key IS NOT NULL GROUP BY card_key
"""

SOLD_ROWS_SQL = f"""
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY search_query, data_source ORDER BY item_pos, row_seq) AS rank
    FROM sold_listings) WHERE rank <= 5
), valid AS (
  SELECT row_seq, search_query, substr(listing_title, 1, 100) AS listing_title,
    {clean_price_sql('price_text')} AS sold_price, data_source
  FROM firsts WHERE {clean_price_sql('price_text')} > 0
), has_sold AS (
  SELECT DISTINCT search_query FROM valid WHERE data_source = 'SOLD_LISTINGS'
)
SELECT row_seq, search_query, listing_title, sold_price, data_source FROM valid WHERE data_source = 'SOLD_LISTINGS'
UNION ALL
SELECT row_seq, search_query, coalesce(listing_title, search_query), sold_price, data_source FROM valid
WHERE data_source = 'PRICE_ESTIMATES' AND search_query NOT IN (SELECT search_query FROM has_sold)
"""

SOLD_PRICE_STATS_SQL = f"""
WITH q AS (
  SELECT search_query, card_name, set_name, card_number, query_id FROM (
    SELECT *, row_number() OVER (PARTITION BY search_query ORDER BY query_id) AS rn
    FROM search_queue WHERE source = 'sold') WHERE rn = 1
), rows AS ({SOLD_ROWS_SQL}),
keyed AS (
  SELECT r.sold_price, q.card_name, q.set_name, q.card_number, q.query_id,
    {key_sql('q.card_name', 'q.set_name', 'q.card_number')} AS card_key
  FROM rows r JOIN q USING (search_query)
)
SELECT card_key,
  arg_min_null(card_name, query_id) AS card_name, arg_min_null(set_name, query_id) AS set_name,
  arg_min_null(card_number, query_id) AS card_number,
  {exact_mean_sql('sold_price')} AS avg_sold_price, min(sold_price) AS min_sold_price,
  max(sold_price) AS max_sold_price, CAST(count(*) AS BIGINT) AS num_sales
FROM keyed WHERE card_key IS NOT NULL GROUP BY card_key
"""

_COMMON = [n for n, _ in schemas.COMMON_FIELDS]


def merged_sql(market_where: str | None = None) -> str:
    """The merged card table with ord, for tables where all six sources exist."""
    cat_cols = {
        "card_id": "id", "data_source": "data_source", "card_name": "name", "set_name": "set_name",
        "set_code": "set_id", "card_number": "number", "rarity": "rarity", "series": "set_series",
        "release_date": "set_release_date", "artist": "artist", "supertype": "supertype",
        "subtypes": "subtypes", "hp": "hp", "types": "types", "evolves_from": "evolvesFrom",
        "national_dex": "nationalPokedexNumbers", "tcgplayer_price_low": "tcgplayer_price_low",
        "tcgplayer_price_mid": "tcgplayer_price_mid", "tcgplayer_price_high": "tcgplayer_price_high",
        "tcgplayer_price_market": "tcgplayer_price_market", "tcgplayer_updated_at": "tcgplayer_updated_at",
        "image_small": "image_small", "image_large": "image_large",
    }
    mk_cols = {
        "card_id": "pricecharting_id", "data_source": "data_source", "card_name": "card_name",
        "set_name": "set_name", "set_code": "set_slug", "card_number": "card_number",
        "supertype": "'Pokémon'", "tcgplayer_price_mid": "price_ungraded",
        "tcgplayer_price_high": "price_graded", "tcgplayer_price_market": "price_ungraded",
    }
    types = dict(schemas.MERGED_FIELDS)

    def typed(expr: str | None, name: str) -> str:
        t = {schemas.S: "VARCHAR", schemas.D: "DOUBLE", schemas.B: "BOOLEAN", schemas.L: "BIGINT"}[types[name]]
        return f"CAST({expr if expr else 'NULL'} AS {t}) AS {name}"

    cat_select = ", ".join(typed(cat_cols[n], n) for n in _COMMON)
    mk_select = ", ".join(typed(mk_cols.get(n), n) for n in _COMMON)
    stat_cols = [n for n, _ in schemas.STAT_FIELDS]
    merged_cols = [n for n, _ in schemas.MERGED_FIELDS]
    return f"""
WITH cat AS ({_clean_select('catalog_cards')}),
mk_raw AS ({_clean_select('market_rows', market_where)}),
mk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_seq) AS _r FROM mk_raw) WHERE _r = 1),
gal AS ({_clean_select('gallery_cards')}),
art AS ({_clean_select('article_cards')}),
base AS (SELECT {cat_select}, row_seq, {key_sql('name', 'set_name', 'number')} AS card_key FROM cat),
mkk AS (SELECT *, {key_sql('card_name', 'set_name', 'card_number')} AS card_key FROM mk),
first_mk AS (
  SELECT card_key, price_ungraded, price_graded, price_sealed, is_first_edition, is_shadowless FROM (
    SELECT *, row_number() OVER (PARTITION BY card_key ORDER BY row_seq) AS rn FROM mkk WHERE card_key IS NOT NULL)
  WHERE rn = 1
),
base_priced AS (
  SELECT b.*, f.price_ungraded AS pc_price_ungraded, f.price_graded AS pc_price_graded,
    f.price_sealed AS pc_price_complete, f.is_first_edition AS pc_first_edition,
    f.is_shadowless AS pc_shadowless, 1 AS _seg, b.row_seq AS _seq
  FROM base b LEFT JOIN first_mk f ON b.card_key = f.card_key
),
appended AS (
  SELECT {mk_select}, row_seq, card_key,
    price_ungraded AS pc_price_ungraded, price_graded AS pc_price_graded, price_sealed AS pc_price_complete,
    is_first_edition AS pc_first_edition, is_shadowless AS pc_shadowless, 2 AS _seg, row_seq AS _seq
  FROM mkk WHERE card_key IS NULL OR card_key NOT IN (SELECT card_key FROM base WHERE card_key IS NOT NULL)
),
cards AS (SELECT * FROM base_priced UNION ALL BY NAME SELECT * FROM appended),
gal_first AS (
  SELECT card_key, image_url AS pokellector_image FROM (
    SELECT *, {key_sql('card_name', 'set_name', 'card_number')} AS card_key FROM gal)
  QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY row_seq) = 1 AND card_key IS NOT NULL
),
art_first AS (
  SELECT card_key, image_url AS pkmncards_image, card_url AS pkmncards_url FROM (
    SELECT *, {key_sql('card_name', 'set_name', 'card_number')} AS card_key FROM art)
  QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY row_seq) = 1 AND card_key IS NOT NULL
),
pop AS ({POPULATION_STATS_SQL}),
sold AS ({SOLD_PRICE_STATS_SQL}),
stats AS (
  SELECT coalesce(p.card_key, s.card_key) AS card_key,
    CASE WHEN p.card_key IS NOT NULL THEN p.card_name ELSE s.card_name END AS card_name,
    CASE WHEN p.card_key IS NOT NULL THEN p.set_name ELSE s.set_name END AS set_name,
    CASE WHEN p.card_key IS NOT NULL THEN p.card_number ELSE s.card_number END AS card_number,
    p.total_graded, p.psa_10_count, p.psa_9_count, p.psa_10_pct,
    s.avg_sold_price, s.min_sold_price, s.max_sold_price, s.num_sales
  FROM pop p FULL OUTER JOIN sold s ON p.card_key = s.card_key
),
enriched AS (
  SELECT c.*, g.pokellector_image, a.pkmncards_image, a.pkmncards_url,
    {', '.join('st.' + s for s in stat_cols)}
  FROM cards c LEFT JOIN gal_first g ON c.card_key = g.card_key
  LEFT JOIN art_first a ON c.card_key = a.card_key
  LEFT JOIN stats st ON c.card_key = st.card_key
),
orphans AS (
  SELECT st.*, 3 AS _seg, CAST(NULL AS BIGINT) AS _seq FROM stats st
  WHERE st.card_key NOT IN (SELECT card_key FROM cards WHERE card_key IS NOT NULL)
),
allrows AS (
  SELECT {', '.join(merged_cols)}, card_key, _seg, _seq FROM enriched
  UNION ALL BY NAME
  SELECT * FROM orphans
),
dedup AS (
  SELECT * FROM allrows
  QUALIFY row_number() OVER (PARTITION BY card_name, set_name, card_number ORDER BY _seg, _seq NULLS FIRST, card_key) = 1
)
SELECT {', '.join(typed(n, n) for n in merged_cols)}, card_key,
  CAST(row_number() OVER (ORDER BY _seg, _seq NULLS FIRST, card_key) AS BIGINT) AS ord
FROM dedup
"""


MERGE_SOURCES_SQL = merged_sql()


def _master_sql(m: str = "m") -> list[str]:
    return [
        f"{m}.card_id", f"{m}.data_source", f"{m}.card_name", f"{m}.set_name", f"{m}.set_code",
        f"{m}.card_number", f"{m}.rarity AS rarity_symbol", "'EN' AS language", f"{m}.series",
        f"CAST(year({lenient_date_sql(m + '.release_date')}) AS INTEGER) AS release_year",
        f"{m}.release_date", f"{m}.artist",
        f"{first_listed_sql(m + '.national_dex')} AS national_pokedex_number",
    ]


def _attributes_sql(m: str = "m") -> list[str]:
    return [
        f"{m}.supertype AS card_type", f"{first_listed_sql(m + '.types')} AS pokemon_type",
        f"{lenient_number_sql(m + '.hp')} AS hp", f"{m}.supertype",
        f"{first_listed_sql(m + '.subtypes')} AS subtype",
        f"{m}.pc_first_edition AS is_first_edition", f"{m}.pc_shadowless AS is_shadowless",
        f"coalesce(contains(lower({m}.rarity), 'holo'), false) AS is_holographic",
        f"coalesce(contains(lower({m}.subtypes), 'reverse'), false) AS is_reverse_holo",
        "false AS is_error_card", f"{m}.subtypes AS variant_type", f"{m}.evolves_from",
    ]


def _pricing_sql(m: str = "m") -> list[str]:
    return [
        f"{m}.tcgplayer_price_low AS tcgplayer_low", f"{m}.tcgplayer_price_mid AS tcgplayer_mid",
        f"{m}.tcgplayer_price_high AS tcgplayer_high", f"{m}.tcgplayer_price_market AS tcgplayer_market",
        f"{m}.pc_price_ungraded AS price_ungraded", f"{m}.pc_price_graded AS price_graded",
        f"{m}.pc_price_complete AS price_complete", f"{m}.avg_sold_price", f"{m}.min_sold_price",
        f"{m}.max_sold_price", f"{m}.num_sales", f"{m}.total_graded", f"{m}.psa_10_count",
        f"{m}.psa_9_count", f"{m}.psa_10_pct", f"{m}.tcgplayer_price_market AS market_price",
        f"{m}.tcgplayer_updated_at AS last_updated",
    ]


CARD_MASTER_SQL = f"WITH m AS ({MERGE_SOURCES_SQL}) SELECT {', '.join(_master_sql())}, m.ord FROM m"
CARD_ATTRIBUTES_SQL = f"WITH m AS ({MERGE_SOURCES_SQL}) SELECT m.card_id, {', '.join(_attributes_sql())}, m.ord FROM m"
CARD_PRICING_SQL = f"WITH m AS ({MERGE_SOURCES_SQL}) SELECT m.card_id, {', '.join(_pricing_sql())}, m.ord FROM m"
MARKET_PRICE_SQL = f"""WITH m AS ({MERGE_SOURCES_SQL})
SELECT ord, tcgplayer_price_market AS market_price,
  coalesce(tcgplayer_price_market, pc_price_ungraded, avg_sold_price) AS market_price_row FROM m"""
DAYS_SINCE_RELEASE_SQL = f"""WITH m AS ({MERGE_SOURCES_SQL})
SELECT ord, release_date, CAST(date_diff('day', {lenient_date_sql('release_date')}, DATE '2027-01-01') AS INTEGER)
  AS days_since_release FROM m"""


def features_sql(market_where: str | None = None) -> str:
    base = ", ".join(_master_sql() + _attributes_sql() + _pricing_sql())
    scored = [n for n, _ in schemas.MASTER_FIELDS + schemas.ATTRIBUTE_FIELDS[1:] + schemas.PRICING_FIELDS[1:]]
    dtypes = dict(schemas.MASTER_FIELDS + schemas.ATTRIBUTE_FIELDS + schemas.PRICING_FIELDS)
    cells = []
    for n in scored:
        if dtypes[n] == schemas.D:
            cells.append(f"(CASE WHEN {n} IS NOT NULL AND NOT isnan({n}) THEN 1 ELSE 0 END)")
        else:
            cells.append(f"(CASE WHEN {n} IS NOT NULL THEN 1 ELSE 0 END)")
    cells.append("(CASE WHEN days_since_release IS NOT NULL THEN 1 ELSE 0 END)")
    return f"""WITH m AS ({merged_sql(market_where)}),
f AS (SELECT {base},
  CAST(date_diff('day', {lenient_date_sql('m.release_date')}, DATE '2027-01-01') AS INTEGER) AS days_since_release,
  m.ord FROM m)
SELECT {', '.join(scored)}, days_since_release,
  round(({' + '.join(cells)}) * 100.0 / 43, 2) AS completeness_score, ord FROM f"""


BUILD_FEATURES_SQL = features_sql()
COMPLETENESS_SCORE_SQL = f"SELECT ord, completeness_score FROM ({BUILD_FEATURES_SQL})"
DATASET_STATS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_cards, CAST(count(price_ungraded) AS BIGINT) AS with_price,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(price_ungraded) * 100.0 / count(*) END AS price_pct,
  CAST(count(DISTINCT set_name) AS BIGINT) AS sets FROM ({BUILD_FEATURES_SQL})"""
CARDS_BY_SET_SQL = f"""SELECT set_name, CAST(count(*) AS BIGINT) AS cards FROM ({BUILD_FEATURES_SQL})
WHERE set_name IS NOT NULL GROUP BY set_name ORDER BY cards DESC, set_name"""
SET_PRICE_SUMMARY_SQL = f"""SELECT set_name, CAST(count(*) AS BIGINT) AS cards, CAST(count(price_ungraded) AS BIGINT) AS priced,
  {exact_mean_sql('completeness_score')} AS avg_completeness FROM ({BUILD_FEATURES_SQL}) WHERE set_name IS NOT NULL GROUP BY set_name"""
FEATURE_QUALITY_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows, {exact_mean_sql('completeness_score')} AS mean_completeness,
  CAST(count(*) FILTER (WHERE price_ungraded IS NOT NULL OR price_graded IS NOT NULL OR price_complete IS NOT NULL
    OR avg_sold_price IS NOT NULL OR min_sold_price IS NOT NULL OR max_sold_price IS NOT NULL
    OR market_price IS NOT NULL) AS BIGINT) AS priced_rows FROM ({BUILD_FEATURES_SQL})"""
DASHBOARD_SUMMARY_SQL = f"""SELECT d.*, (SELECT CAST(count(*) AS BIGINT) FROM market_rows) AS market_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM catalog_cards) AS catalog_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM gallery_cards) AS gallery_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM article_cards) AS article_rows
FROM ({DATASET_STATS_SQL}) d"""
GROWTH_REPORT_SQL = f"""SELECT b.n AS before_rows, a.n AS after_rows, a.n - b.n AS added FROM
  (SELECT CAST(count(*) AS BIGINT) AS n FROM ({features_sql("scraped_at < TIMESTAMP '2026-07-01 00:00:00'")})) b,
  (SELECT CAST(count(*) AS BIGINT) AS n FROM ({BUILD_FEATURES_SQL})) a"""
