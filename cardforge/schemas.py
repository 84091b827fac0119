"""Declared layouts of the raw and derived card tables.

Every table is typed up front; reads select columns by name, so storage
column order never matters.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B, L, I = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.IntegerType()


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Market records: one per price-list row.
MARKET_FIELDS = [
    ("pricecharting_id", S), ("data_source", S), ("card_name", S), ("full_name", S),
    ("set_slug", S), ("set_name", S), ("card_number", S), ("card_url", S),
    ("is_first_edition", B), ("is_shadowless", B),
    ("price_ungraded", D), ("price_graded", D), ("price_sealed", D),
]
MARKET_COLUMNS = [n for n, _ in MARKET_FIELDS]

# Catalog API cards flattened to 24 columns.
CATALOG_FIELDS = [
    ("id", S), ("data_source", S), ("name", S), ("supertype", S), ("subtypes", S),
    ("hp", S), ("types", S), ("evolvesFrom", S), ("set_id", S), ("set_name", S),
    ("set_series", S), ("set_release_date", S), ("number", S), ("artist", S),
    ("rarity", S), ("nationalPokedexNumbers", S), ("tcgplayer_url", S),
    ("tcgplayer_price_low", D), ("tcgplayer_price_mid", D), ("tcgplayer_price_high", D),
    ("tcgplayer_price_market", D), ("tcgplayer_updated_at", S),
    ("image_small", S), ("image_large", S),
]
CATALOG_COLUMNS = [n for n, _ in CATALOG_FIELDS]

GALLERY_FIELDS = [
    ("card_id", S), ("data_source", S), ("card_name", S), ("card_number", S),
    ("set_name", S), ("set_slug", S), ("image_url", S), ("card_url", S),
]
GALLERY_COLUMNS = [n for n, _ in GALLERY_FIELDS]

ARTICLE_FIELDS = [
    ("card_id", S), ("data_source", S), ("card_name", S), ("card_number", S),
    ("set_name", S), ("set_code", S), ("image_url", S), ("card_url", S),
]
ARTICLE_COLUMNS = [n for n, _ in ARTICLE_FIELDS]

# The common card layout that every source is adapted into (23 columns).
COMMON_FIELDS = [
    ("card_id", S), ("data_source", S), ("card_name", S), ("set_name", S),
    ("set_code", S), ("card_number", S), ("rarity", S), ("series", S),
    ("release_date", S), ("artist", S), ("supertype", S), ("subtypes", S),
    ("hp", S), ("types", S), ("evolves_from", S), ("national_dex", S),
    ("tcgplayer_price_low", D), ("tcgplayer_price_mid", D), ("tcgplayer_price_high", D),
    ("tcgplayer_price_market", D), ("tcgplayer_updated_at", S),
    ("image_small", S), ("image_large", S),
]
COMMON_COLUMNS = [n for n, _ in COMMON_FIELDS]

# Market-only price and variant columns.
MARKET_EXTRA_FIELDS = [
    ("pc_price_ungraded", D), ("pc_price_graded", D), ("pc_price_complete", D),
    ("pc_first_edition", B), ("pc_shadowless", B),
]
MARKET_EXTRA_COLUMNS = [n for n, _ in MARKET_EXTRA_FIELDS]

IMAGE_FIELDS = [("pokellector_image", S), ("pkmncards_image", S), ("pkmncards_url", S)]

POPULATION_STAT_FIELDS = [
    ("total_graded", L), ("psa_10_count", L), ("psa_9_count", L), ("psa_10_pct", D),
]
SOLD_STAT_FIELDS = [
    ("avg_sold_price", D), ("min_sold_price", D), ("max_sold_price", D), ("num_sales", L),
]
STAT_FIELDS = POPULATION_STAT_FIELDS + SOLD_STAT_FIELDS

# The merged card table: common layout, market extras, images, statistics.
MERGED_FIELDS = COMMON_FIELDS + MARKET_EXTRA_FIELDS + IMAGE_FIELDS + STAT_FIELDS

# Star tables.
MASTER_FIELDS = [
    ("card_id", S), ("data_source", S), ("card_name", S), ("set_name", S),
    ("set_code", S), ("card_number", S), ("rarity_symbol", S), ("language", S),
    ("series", S), ("release_year", I), ("release_date", S), ("artist", S),
    ("national_pokedex_number", S),
]
ATTRIBUTE_FIELDS = [
    ("card_id", S), ("card_type", S), ("pokemon_type", S), ("hp", D),
    ("supertype", S), ("subtype", S), ("is_first_edition", B), ("is_shadowless", B),
    ("is_holographic", B), ("is_reverse_holo", B), ("is_error_card", B),
    ("variant_type", S), ("evolves_from", S),
]
PRICING_FIELDS = [
    ("card_id", S), ("tcgplayer_low", D), ("tcgplayer_mid", D), ("tcgplayer_high", D),
    ("tcgplayer_market", D), ("price_ungraded", D), ("price_graded", D),
    ("price_complete", D), ("avg_sold_price", D), ("min_sold_price", D),
    ("max_sold_price", D), ("num_sales", L), ("total_graded", L), ("psa_10_count", L),
    ("psa_9_count", L), ("psa_10_pct", D), ("market_price", D), ("last_updated", S),
]

MASTER_COLUMNS = [n for n, _ in MASTER_FIELDS]
ATTRIBUTE_COLUMNS = [n for n, _ in ATTRIBUTE_FIELDS]
PRICING_COLUMNS = [n for n, _ in PRICING_FIELDS]

# The 42 joined feature columns (pricing and attributes lose their card_id);
# days_since_release and completeness_score follow.
FEATURE_BASE_COLUMNS = MASTER_COLUMNS + ATTRIBUTE_COLUMNS[1:] + PRICING_COLUMNS[1:]
FEATURE_COLUMNS = FEATURE_BASE_COLUMNS + ["days_since_release", "completeness_score"]

# Columns of the population rows as extracted from a page and as stored.
POPULATION_ROW_FIELDS = [
    ("search_query", S), ("row_pos", I), ("card_name", S),
    ("cells", T.ArrayType(S)), ("data_source", S),
]
SOLD_LISTING_FIELDS = [
    ("search_query", S), ("item_pos", I), ("card_name", S), ("set_name", S),
    ("listing_title", S), ("price_text", S), ("data_source", S),
]

# Progress events: the crawl bookkeeping as an append-only log.
CRAWL_EVENT_SCHEMA = struct([
    ("event_id", L), ("source", S), ("kind", S), ("event_time", T.TimestampNTZType()),
    ("records_added", L), ("offset_value", L), ("last_record_id", S),
    ("last_page", L), ("completed_set", S), ("seen_ids", T.ArrayType(S)),
])

RAW_TABLE_FIELDS = {
    "market_rows": MARKET_FIELDS,
    "catalog_cards": CATALOG_FIELDS,
    "gallery_cards": GALLERY_FIELDS,
    "article_cards": ARTICLE_FIELDS,
    "grade_rows": POPULATION_ROW_FIELDS,
    "sold_listings": SOLD_LISTING_FIELDS,
}

# Which column holds the printed card number in each raw table.
CARD_NUMBER_COLUMN = {
    "market_rows": "card_number",
    "catalog_cards": "number",
    "gallery_cards": "card_number",
    "article_cards": "card_number",
}
