"""Record-level jobs over single source tables: cleaning, adapters, keys,
listings and per-key statistics.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.functions import cleaning as C
from cardforge.operators import adapters, stats
from cardforge.operators.ordering import first_per_group
from cardforge.operators.reconcile import backfill_prices as backfill_operator
from cardforge.operators.reconcile import distinct_keys, first_images, with_key
from cardforge.sources.tables import clean_raw, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _empty(spark: SparkSession, fields) -> DataFrame:
    return spark.createDataFrame([], schemas.struct(fields))


def read_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table read by column name with missing-value tokens as
    nulls and all-digit card numbers in canonical form."""
    from cardforge.sources.tables import table_exists
    if not table_exists(spark, tables_dir, "catalog_cards"):
        return _empty(spark, schemas.CATALOG_FIELDS + [("row_seq", schemas.L)])
    return clean_raw(_t(spark, tables_dir, "catalog_cards"), "catalog_cards")


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text listing prices as numbers (digits and dots only)."""
    return _t(spark, tables_dir, "sold_listings").select("row_seq", "price_text", C.clean_price("price_text").alias("price"))


def split_listing_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market titles split into name, number and variant flags."""
    m = _t(spark, tables_dir, "market_rows").select("row_seq", "full_name").dropDuplicates(["row_seq"])
    return m.select(
        "row_seq", C.listing_name("full_name").alias("card_name"),
        C.listing_number("full_name").alias("card_number"),
        C.listing_flag("full_name", "[1st Edition]").alias("is_first_edition"),
        C.listing_flag("full_name", "[Shadowless]").alias("is_shadowless"),
    )


def slug_to_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display set names derived from set slugs."""
    return _t(spark, tables_dir, "card_sets").select("set_slug", C.slug_name("set_slug").alias("slug_name"))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gallery image links normalized to full-size images."""
    return _t(spark, tables_dir, "gallery_cards").select(
        "row_seq", C.full_size_image("image_url").alias("image_url"), "card_url")


def flatten_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First element of the comma-joined list columns of catalog cards."""
    return _t(spark, tables_dir, "catalog_cards").select(
        "row_seq", C.first_listed("types").alias("pokemon_type"),
        C.first_listed("subtypes").alias("subtype"),
        C.first_listed("nationalPokedexNumbers").alias("national_pokedex_number"),
    )


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit points as numbers and release dates as years, bad input as null."""
    return _t(spark, tables_dir, "catalog_cards").select(
        "row_seq", C.lenient_number("hp").alias("hp"), C.release_year("set_release_date").alias("release_year"))


def keyword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holographic (rarity) and reverse-holo (subtypes) flags."""
    return _t(spark, tables_dir, "catalog_cards").select(
        "row_seq", C.contains_word("rarity", "holo").alias("is_holographic"),
        C.contains_word("subtypes", "reverse").alias("is_reverse_holo"))


def add_card_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical cross-source card key of each catalog card."""
    return _t(spark, tables_dir, "catalog_cards").select(
        "row_seq", C.card_key("name", "set_name", "number").alias("card_key"))


def adapt_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog cards in the common card layout."""
    return adapters.adapt_catalog(_t(spark, tables_dir, "catalog_cards"))


def adapt_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market records in the common layout plus market-only columns."""
    return adapters.adapt_market(_t(spark, tables_dir, "market_rows"))


def adapt_gallery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gallery records in the common layout, usable as base source."""
    return adapters.adapt_gallery(_t(spark, tables_dir, "gallery_cards"))


def adapt_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article records in the common layout, usable as base source."""
    return adapters.adapt_articles(_t(spark, tables_dir, "article_cards"))


def valid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing candidates with a positive price, titles cut to 100 characters."""
    v = stats.valid_listings(_t(spark, tables_dir, "sold_listings"))
    return v.select("row_seq", "search_query", "listing_title", "sold_price", "data_source")


def first_n_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five listing candidates per search and site."""
    f = stats.first_candidates(_t(spark, tables_dir, "sold_listings"))
    return f.select("row_seq", "search_query", "data_source", "item_pos", F.col("rank").cast("int"))


def fallback_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search, sold listings, or estimates when no valid sold row exists."""
    rows = stats.sold_rows(_t(spark, tables_dir, "sold_listings"))
    return rows.select("row_seq", "search_query", "listing_title", "sold_price", "data_source")


def grade_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade counts, total and grades 10 to 7 per population row."""
    g = stats.grade_totals(_t(spark, tables_dir, "grade_rows"))
    return g.select("row_seq", "total", "grade_10", "grade_9", "grade_8", "grade_7", "n_grades")


def population_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded population per card key with identity from the work list."""
    return stats.population_stats(_t(spark, tables_dir, "grade_rows"), _t(spark, tables_dir, "search_queue"))


def sold_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold price statistics per card key with identity from the work list."""
    return stats.sold_price_stats(_t(spark, tables_dir, "sold_listings"), _t(spark, tables_dir, "search_queue"))


def _catalog_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_key(_t(spark, tables_dir, "catalog_cards"), "name", "set_name", "number")


def _market_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_key(_t(spark, tables_dir, "market_rows"))


def new_keys_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows whose card key the catalog lacks (null keys included)."""
    m = _market_keyed(spark, tables_dir).dropDuplicates(["row_seq"])
    out = m.join(distinct_keys(_catalog_keyed(spark, tables_dir)), "card_key", "left_anti")
    return out.select("row_seq", "pricecharting_id", "card_key")


def backfill_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog cards with the prices and flags of the first market row of their key."""
    out = backfill_operator(_catalog_keyed(spark, tables_dir), _market_keyed(spark, tables_dir))
    return out.select("row_seq", "card_key", *schemas.MARKET_EXTRA_COLUMNS)


def enrich_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog cards with the first gallery and article images of their key."""
    g = with_key(_t(spark, tables_dir, "gallery_cards"))
    a = with_key(_t(spark, tables_dir, "article_cards"))
    out = _catalog_keyed(spark, tables_dir).select("row_seq", "card_key")
    for right in first_images(g, a).values():
        out = out.join(right, "card_key", "left")
    return out.select("row_seq", "card_key", "pokellector_image", "pkmncards_image", "pkmncards_url")


def _stats_pair(spark: SparkSession, tables_dir: str):
    queue = _t(spark, tables_dir, "search_queue")
    pop = stats.population_stats(_t(spark, tables_dir, "grade_rows"), queue)
    sold = stats.sold_price_stats(_t(spark, tables_dir, "sold_listings"), queue)
    return pop, sold


def attach_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog cards full-outer-joined with both statistics by card key."""
    pop, sold = _stats_pair(spark, tables_dir)
    st = stats.combined_stats(pop, sold)
    stat_cols = [n for n, _ in schemas.STAT_FIELDS]
    cat = _catalog_keyed(spark, tables_dir).select(
        "row_seq", "card_key", F.col("name").alias("card_name"), "set_name", F.col("number").alias("card_number"))
    matched = cat.join(st.select("card_key", *stat_cols), "card_key", "left")
    orphans = st.join(distinct_keys(cat), "card_key", "left_anti").withColumn("row_seq", F.lit(None).cast("long"))
    cols = ["row_seq", "card_key", "card_name", "set_name", "card_number", *stat_cols]
    return matched.select(*cols).unionByName(orphans.select(*cols))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adapted catalog rows then adapted market rows, aligned by name; repeated rows stay."""
    cat = adapters.adapt_catalog(_t(spark, tables_dir, "catalog_cards")).withColumn("source_rank", F.lit(1))
    mk = adapters.adapt_market(_t(spark, tables_dir, "market_rows"), distinct_rows=False).withColumn("source_rank", F.lit(2))
    out = cat.unionByName(mk, allowMissingColumns=True)
    cols = schemas.COMMON_COLUMNS + schemas.MARKET_EXTRA_COLUMNS
    return out.select(*cols, "source_rank", "row_seq")


def key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared card keys, market-only keys and market rows bringing new keys.

    One aggregate over the market rows tagged with whether the catalog has
    their key (a left join against the distinct catalog keys)."""
    cat_keys = distinct_keys(_catalog_keyed(spark, tables_dir)).withColumn("_in_cat", F.lit(True))
    m = _market_keyed(spark, tables_dir).select("card_key").join(cat_keys, "card_key", "left")
    in_cat = F.coalesce(F.col("_in_cat"), F.lit(False))
    return m.agg(
        F.count_distinct(F.when(in_cat, F.col("card_key"))).cast("bigint").alias("shared_keys"),
        F.count_distinct(F.when(~in_cat, F.col("card_key"))).cast("bigint").alias("market_only_keys"),
        F.count_if(~in_cat).cast("bigint").alias("new_key_rows"),
    )


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first market row per raw (name, set, number), nulls equal."""
    m = _t(spark, tables_dir, "market_rows")
    keys = ["card_name", "set_name", "card_number"]
    rest = [c for c in schemas.MARKET_COLUMNS if c not in keys] + ["row_seq"]
    out = first_per_group(m, keys, ["row_seq"], rest)
    return out.select(*schemas.MARKET_COLUMNS, "row_seq")
