"""Star tables and features derived from the merged card table.

card_master (identity), card_attributes and card_pricing are three row-wise
projections of the same merged rows; ``ord`` ties them together.  Inside one
plan the feature table is a single projection of the merged table; stored
star tables are joined back on ``ord``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.functions.cleaning import (
    contains_word, first_listed, lenient_date, lenient_number, release_year,
)

DEFAULT_AS_OF = dt.date(2027, 1, 1)


def _c(df: DataFrame, name: str, dtype) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def master_columns(df: DataFrame) -> list[Column]:
    return [
        _c(df, "card_id", "string").alias("card_id"),
        _c(df, "data_source", "string").alias("data_source"),
        _c(df, "card_name", "string").alias("card_name"),
        _c(df, "set_name", "string").alias("set_name"),
        _c(df, "set_code", "string").alias("set_code"),
        _c(df, "card_number", "string").alias("card_number"),
        _c(df, "rarity", "string").alias("rarity_symbol"),
        F.lit("EN").alias("language"),
        _c(df, "series", "string").alias("series"),
        release_year(_c(df, "release_date", "string")).alias("release_year"),
        _c(df, "release_date", "string").alias("release_date"),
        _c(df, "artist", "string").alias("artist"),
        first_listed(_c(df, "national_dex", "string")).alias("national_pokedex_number"),
    ]


def attribute_columns(df: DataFrame) -> list[Column]:
    subtypes = _c(df, "subtypes", "string")
    return [
        _c(df, "card_id", "string").alias("card_id"),
        _c(df, "supertype", "string").alias("card_type"),
        first_listed(_c(df, "types", "string")).alias("pokemon_type"),
        lenient_number(_c(df, "hp", "string")).alias("hp"),
        _c(df, "supertype", "string").alias("supertype"),
        first_listed(subtypes).alias("subtype"),
        _c(df, "pc_first_edition", "boolean").alias("is_first_edition"),
        _c(df, "pc_shadowless", "boolean").alias("is_shadowless"),
        contains_word(_c(df, "rarity", "string"), "holo").alias("is_holographic"),
        contains_word(subtypes, "reverse").alias("is_reverse_holo"),
        F.lit(False).alias("is_error_card"),
        subtypes.alias("variant_type"),
        _c(df, "evolves_from", "string").alias("evolves_from"),
    ]


def market_price_column(df: DataFrame) -> Column:
    """Best available price by the column rule: the first of the catalog
    market price, the ungraded market price and the average sold price that
    exists as a column, taken whole (nulls included)."""
    for name in ("tcgplayer_price_market", "pc_price_ungraded", "avg_sold_price"):
        if name in df.columns:
            return F.col(name).cast("double")
    return F.lit(None).cast("double")


def market_price_row(df: DataFrame) -> Column:
    """Best available price by the row rule: first non-null value per row."""
    return F.coalesce(*[_c(df, n, "double") for n in ("tcgplayer_price_market", "pc_price_ungraded", "avg_sold_price")])


def pricing_columns(df: DataFrame) -> list[Column]:
    pairs = [
        ("tcgplayer_price_low", "tcgplayer_low", "double"), ("tcgplayer_price_mid", "tcgplayer_mid", "double"),
        ("tcgplayer_price_high", "tcgplayer_high", "double"), ("tcgplayer_price_market", "tcgplayer_market", "double"),
        ("pc_price_ungraded", "price_ungraded", "double"), ("pc_price_graded", "price_graded", "double"),
        ("pc_price_complete", "price_complete", "double"), ("avg_sold_price", "avg_sold_price", "double"),
        ("min_sold_price", "min_sold_price", "double"), ("max_sold_price", "max_sold_price", "double"),
        ("num_sales", "num_sales", "bigint"), ("total_graded", "total_graded", "bigint"),
        ("psa_10_count", "psa_10_count", "bigint"), ("psa_9_count", "psa_9_count", "bigint"),
        ("psa_10_pct", "psa_10_pct", "double"),
    ]
    return [
        _c(df, "card_id", "string").alias("card_id"),
        *[_c(df, src, t).alias(dst) for src, dst, t in pairs],
        market_price_column(df).alias("market_price"),
        _c(df, "tcgplayer_updated_at", "string").alias("last_updated"),
    ]


def card_master(merged: DataFrame) -> DataFrame:
    return merged.select(*master_columns(merged), "ord")


def card_attributes(merged: DataFrame) -> DataFrame:
    return merged.select(*attribute_columns(merged), "ord")


def card_pricing(merged: DataFrame) -> DataFrame:
    return merged.select(*pricing_columns(merged), "ord")


def days_since(release_date: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Whole days from the release date to ``as_of``; null without a date."""
    return F.datediff(F.lit(as_of), lenient_date(release_date)).cast("int")


def present(c: Column, dtype) -> Column:
    """1 when a cell holds a value (false and '' count; NaN does not)."""
    ok = c.isNotNull()
    if isinstance(dtype, (type(schemas.D),)):
        ok = ok & ~F.isnan(c)
    return ok.cast("int")


SCORED_FIELDS = schemas.MASTER_FIELDS + schemas.ATTRIBUTE_FIELDS[1:] + schemas.PRICING_FIELDS[1:] + [
    ("days_since_release", schemas.I)]


def completeness(cols: dict[str, Column] | None = None) -> Column:
    """Percentage of the 43 scored feature cells that hold a value, rounded
    half up to 2 places."""
    cells = [present(F.col(n) if cols is None else cols[n], t) for n, t in SCORED_FIELDS]
    filled = cells[0]
    for c in cells[1:]:
        filled = filled + c
    return F.round(filled * 100.0 / len(SCORED_FIELDS), 2)


def features_from_merged(merged: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The 44-column feature table (plus ord) as one projection."""
    master = master_columns(merged)
    attrs = attribute_columns(merged)[1:]
    pricing = pricing_columns(merged)[1:]
    base = merged.select(*master, *attrs, *pricing, "ord")
    base = base.withColumn("days_since_release", days_since(F.col("release_date"), as_of))
    base = base.withColumn("completeness_score", completeness())
    return base.select(*schemas.FEATURE_COLUMNS, "ord")


def features_from_star(master: DataFrame, attributes: DataFrame, pricing: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Join stored star tables by position (ord), never by card_id."""
    joined = master.join(attributes.drop("card_id"), "ord", "left").join(pricing.drop("card_id"), "ord", "left")
    joined = joined.withColumn("days_since_release", days_since(F.col("release_date"), as_of))
    joined = joined.withColumn("completeness_score", completeness())
    return joined.select(*schemas.FEATURE_COLUMNS, "ord")
