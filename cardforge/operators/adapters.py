"""Adapters from each source's records to the common card layout.

Every source can serve as the base of the merge, so each has a mapping to
the same 23 columns; the market keeps five price and variant columns of its
own, and the image sources keep their image columns.  Each adapter is one
SQL projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardforge import schemas
from cardforge.functions.cleaning import quoted, sql_literal

POKEMON = "Pokémon"  # supertype given to sources that carry none


def _layout(df: DataFrame, values: dict[str, str], fields, keep) -> DataFrame:
    """Project ``fields`` in order from SQL ``values`` (typed null where a
    field has none), plus the ``keep`` columns that exist."""
    cols = [f"CAST({values.get(n, 'NULL')} AS {t.simpleString()}) AS {quoted(n)}" for n, t in fields]
    return df.selectExpr(*cols, *[quoted(c) for c in keep if c in df.columns])


def _same(names) -> dict[str, str]:
    return {n: quoted(n) for n in names}


def adapt_catalog(df: DataFrame, keep: list[str] = ("row_seq",)) -> DataFrame:
    """Rename catalog cards into the common layout; tcgplayer_url is dropped."""
    v = _same(n for n in schemas.COMMON_COLUMNS if n in df.columns)
    v.update({
        "card_id": "id", "card_name": "name", "set_code": "set_id", "card_number": "number",
        "series": "set_series", "release_date": "set_release_date", "evolves_from": "evolvesFrom",
        "national_dex": "nationalPokedexNumbers",
    })
    return _layout(df, v, schemas.COMMON_FIELDS, keep)


def adapt_market(df: DataFrame, keep: list[str] = ("row_seq",), distinct_rows: bool = True) -> DataFrame:
    """Market records in the common layout plus the five pc_* columns.

    The ungraded price also fills the mid and market price, the graded price
    the high price.  Exact repeats (same ``row_seq``) collapse to one row.
    """
    if distinct_rows and "row_seq" in df.columns:
        df = df.dropDuplicates(["row_seq"])
    v = {
        "card_id": "pricecharting_id", "data_source": "data_source", "card_name": "card_name",
        "set_name": "set_name", "set_code": "set_slug", "card_number": "card_number",
        "supertype": sql_literal(POKEMON),
        "tcgplayer_price_mid": "price_ungraded", "tcgplayer_price_high": "price_graded",
        "tcgplayer_price_market": "price_ungraded",
        "pc_price_ungraded": "price_ungraded", "pc_price_graded": "price_graded",
        "pc_price_complete": "price_sealed", "pc_first_edition": "is_first_edition",
        "pc_shadowless": "is_shadowless",
    }
    return _layout(df, v, schemas.COMMON_FIELDS + schemas.MARKET_EXTRA_FIELDS, keep)


def adapt_gallery(df: DataFrame, keep: list[str] = ("row_seq",)) -> DataFrame:
    """Gallery records as a base source: the image fills both sizes."""
    v = {
        "card_id": "card_id", "data_source": "data_source", "card_name": "card_name",
        "set_name": "set_name", "set_code": "set_slug", "card_number": "card_number",
        "supertype": sql_literal(POKEMON), "image_small": "image_url", "image_large": "image_url",
        "pokellector_image": "image_url",
    }
    return _layout(df, v, schemas.COMMON_FIELDS + [("pokellector_image", schemas.S)], keep)


def adapt_articles(df: DataFrame, keep: list[str] = ("row_seq",)) -> DataFrame:
    """Article records as a base source, with their image and page link."""
    v = {
        "card_id": "card_id", "data_source": "data_source", "card_name": "card_name",
        "set_name": "set_name", "set_code": "set_code", "card_number": "card_number",
        "supertype": sql_literal(POKEMON), "image_small": "image_url", "image_large": "image_url",
        "pkmncards_image": "image_url", "pkmncards_url": "card_url",
    }
    fields = schemas.COMMON_FIELDS + [("pkmncards_image", schemas.S), ("pkmncards_url", schemas.S)]
    return _layout(df, v, fields, keep)
