"""Extraction jobs: fetched pages in, source records out.

Pages are rows of a table (``page_id``, ``source``, ``url``, ``work_key``,
``http_status``, ``fetched_at``, ``body``).  Unusable pages are dropped and
columns pruned before any Python runs; the HTML is then walked inside
Arrow-batched ``mapInArrow`` tasks that only locate elements, and every
number, name and link is derived afterwards with Spark expressions.
Catalog pages are JSON and never leave the JVM (``from_json``).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardforge import schemas, sites
from cardforge.functions import cleaning as C
from cardforge.functions import html as _html
from cardforge.functions import page_fields as _fields

# Executors need the page helpers whatever their working directory; shipping
# them by value inside the task closure avoids depending on an install.
cloudpickle.register_pickle_by_value(sys.modules[_html.__name__])
cloudpickle.register_pickle_by_value(sys.modules[_fields.__name__])

S, D, B, L, I = schemas.S, schemas.D, schemas.B, schemas.L, schemas.I


def unavailable(body: str | Column = "body") -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce(F.lower(body).contains("temporarily unavailable"), F.lit(False))


def is_usable() -> Column:
    """Whether a page was fetched successfully with content; population pages
    that say the service is temporarily unavailable are not usable."""
    ok = F.col("body").isNotNull() & F.col("http_status").isNotNull() & (F.col("http_status") < 400)
    return ok & ~((F.col("source") == "population") & unavailable())


def usable_pages(pages: DataFrame, source: str | None = None) -> DataFrame:
    """The usable pages, of one source or all."""
    ok = is_usable()
    if source is not None:
        ok = ok & (F.col("source") == source)
    return pages.filter(ok)


def pick_records(pages: DataFrame, picker, keys: list[str], fields: list[tuple]) -> DataFrame:
    """Run a per-page picker (body -> list of tuples matching ``fields``)
    over the pages in Arrow batches; each output row starts with ``keys``.
    Select and filter pages before calling: the picker is opaque to the
    optimizer.  Pages are dealt out by their first key before they are
    parsed; adaptive execution picks the number of partitions."""
    schema = T.StructType([T.StructField(k, pages.schema[k].dataType, True) for k in keys] +
                          [T.StructField(n, t, True) for n, t in fields])
    mapper = _fields.arrow_mapper(picker, keys, to_arrow_schema(schema))
    return pages.select(*keys, "body").repartition(keys[0]).mapInArrow(mapper, schema)


def _pick(pages: DataFrame, picker: str, keys: list[str], fields: list[tuple]) -> DataFrame:
    return pick_records(pages, getattr(_fields, picker), keys, fields)


PAGE_KEYS = ["page_id", "work_key", "fetched_at"]


def url_last_segment(url: str | Column = "url") -> Column:
    """The last path segment of a URL (query and fragment ignored)."""
    url = F.col(url) if isinstance(url, str) else url
    path = F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"/+$", "")
    return F.substring_index(path, "/", -1)


def market_records(pages: DataFrame, slug_from_url: bool = False) -> DataFrame:
    """Market records of usable market pages: page_id, pos, 13 columns (and
    the page's work_key and fetched_at for ordering).  The set slug is the
    page's work key, or the last segment of its URL."""
    usable = usable_pages(pages, "market")
    if slug_from_url:
        usable = usable.withColumn("work_key", url_last_segment("url"))
    raw = _pick(usable, "market_rows", PAGE_KEYS, [
        ("pos", I), ("pricecharting_id", S), ("full_name", S), ("href", S),
        ("ungraded", S), ("graded", S), ("sealed", S)])
    return raw.select(
        "page_id", "pos", "pricecharting_id", F.lit("MARKET").alias("data_source"),
        C.listing_name("full_name").alias("card_name"), "full_name",
        F.col("work_key").alias("set_slug"), C.slug_name("work_key").alias("set_name"),
        C.listing_number("full_name").alias("card_number"),
        F.when(F.coalesce(F.col("href"), F.lit("")) != "",
               F.concat(F.lit(sites.MARKET_BASE), F.col("href"))).alias("card_url"),
        C.listing_flag("full_name", "[1st Edition]").alias("is_first_edition"),
        C.listing_flag("full_name", "[Shadowless]").alias("is_shadowless"),
        C.clean_price("ungraded").alias("price_ungraded"),
        C.clean_price("graded").alias("price_graded"),
        C.clean_price("sealed").alias("price_sealed"),
        "work_key", "fetched_at",
    )


EXTRACT_PRICE_COLUMNS = ["page_id", "pos"] + schemas.MARKET_COLUMNS


def split_captions(df: DataFrame, caption: str = "caption", slug: str = "set_slug") -> DataFrame:
    """Rows whose caption reads '#4 - Name', with number, name and card id
    (slug-number); other rows are dropped."""
    ok = F.coalesce(F.col(caption).rlike(C.CAPTION_PATTERN), F.lit(False))
    out = df.filter(ok)
    num = F.regexp_extract(caption, C.CAPTION_PATTERN, 1)
    return out.withColumns({
        "card_number": num,
        "card_name": F.regexp_extract(caption, C.CAPTION_PATTERN, 2),
        "card_id": F.concat(F.col(slug), F.lit("-"), num),
    })


def gallery_records(pages: DataFrame) -> DataFrame:
    """Gallery records of usable gallery pages: page_id, pos, 8 columns."""
    raw = _pick(usable_pages(pages, "gallery"), "gallery_cards", PAGE_KEYS, [
        ("pos", I), ("caption", S), ("data_src", S), ("src", S), ("has_img", B), ("anchor_href", S)])
    raw = raw.withColumn("set_slug", F.col("work_key"))
    cards = split_captions(raw)
    image = F.coalesce(F.nullif(F.col("data_src"), F.lit("")), F.col("src"))
    return cards.select(
        "page_id", "pos", "card_id", F.lit("GALLERY").alias("data_source"), "card_name", "card_number",
        F.replace(F.col("set_slug"), F.lit("-"), F.lit(" ")).alias("set_name"), "set_slug",
        C.full_size_image(image).alias("image_url"),
        F.when(F.col("anchor_href").isNotNull(), F.concat(F.lit(sites.GALLERY_BASE), F.col("anchor_href"))).alias("card_url"),
        "work_key", "fetched_at",
    )


def split_citations(df: DataFrame, title: str = "title") -> DataFrame:
    """Rows whose link title reads 'Name · Set (CODE) #4', with name, code,
    number and card id (lower(code)-number); other rows are dropped."""
    ok = F.coalesce(F.col(title).rlike(C.CITATION_PATTERN), F.lit(False))
    out = df.filter(ok)
    code = F.regexp_extract(title, C.CITATION_PATTERN, 3)
    num = F.regexp_extract(title, C.CITATION_PATTERN, 4)
    return out.withColumns({
        "card_name": C.strip(F.regexp_extract(title, C.CITATION_PATTERN, 1)),
        "set_code": code,
        "card_number": num,
        "card_id": F.concat(F.lower(code), F.lit("-"), num),
    })


def article_records(pages: DataFrame, card_sets: DataFrame) -> DataFrame:
    """Article records of usable article pages: page_id, pos, 8 columns; the
    set name comes from the set work list by code."""
    raw = _pick(usable_pages(pages, "articles"), "article_cards", PAGE_KEYS, [
        ("pos", I), ("title", S), ("href", S), ("image", S)])
    cards = split_citations(raw)
    names = first_set_name_by_code(card_sets)
    cards = cards.join(names, cards["work_key"] == names["_code"], "left")
    return cards.select(
        "page_id", "pos", "card_id", F.lit("ARTICLES").alias("data_source"), "card_name", "card_number",
        F.col("_set_name").alias("set_name"), "set_code", F.col("image").alias("image_url"),
        F.col("href").alias("card_url"), "work_key", "fetched_at",
    )


def first_set_name_by_code(card_sets: DataFrame) -> DataFrame:
    """One set name per set code (the first in work-list order)."""
    return card_sets.groupBy(F.col("set_code").alias("_code")).agg(
        F.min_by("set_name", "list_seq").alias("_set_name"))


def population_rows(pages: DataFrame) -> DataFrame:
    """Population table rows of usable population pages."""
    raw = _pick(usable_pages(pages, "population"), "population_table", PAGE_KEYS, [
        ("row_pos", I), ("card_name", S), ("cells", T.ArrayType(S))])
    return raw.select("page_id", "row_pos", F.col("work_key").alias("search_query"), "card_name", "cells",
                      F.lit("GRADING").alias("data_source"), "fetched_at")


def _listing_rows(pages: DataFrame, source: str, picker: str, tag: str, default_title: bool) -> DataFrame:
    raw = _pick(usable_pages(pages, source), picker, PAGE_KEYS, [
        ("item_pos", I), ("title", S), ("price_text", S)])
    title = F.coalesce(F.col("title"), F.col("work_key")) if default_title else F.col("title")
    out = raw.select("page_id", "item_pos", F.col("work_key").alias("search_query"),
                     F.substring(title, 1, 100).alias("listing_title"),
                     C.clean_price("price_text").alias("sold_price"), F.lit(tag).alias("data_source"),
                     "fetched_at")
    return out.filter(F.col("sold_price") > 0)


def sold_listing_rows(pages: DataFrame) -> DataFrame:
    """Valid sold listings (first five items per page, price above 0)."""
    return _listing_rows(pages, "sold", "sold_items", "SOLD_LISTINGS", False)


def estimate_rows(pages: DataFrame) -> DataFrame:
    """Valid price estimates (first five items per page, price above 0)."""
    return _listing_rows(pages, "estimates", "estimate_items", "PRICE_ESTIMATES", True)


# Catalog API page: a list of cards with nested set, images and prices.
_PRICE = T.StructType([T.StructField(n, D) for n in ("low", "mid", "high", "market")])
CATALOG_PAGE_SCHEMA = T.StructType([
    T.StructField("totalCount", L), T.StructField("pageSize", L),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("id", S), T.StructField("name", S), T.StructField("supertype", S),
        T.StructField("subtypes", T.ArrayType(S)), T.StructField("hp", S),
        T.StructField("types", T.ArrayType(S)), T.StructField("evolvesFrom", S),
        T.StructField("number", S), T.StructField("artist", S), T.StructField("rarity", S),
        T.StructField("nationalPokedexNumbers", T.ArrayType(L)),
        T.StructField("set", T.StructType([T.StructField(n, S) for n in ("id", "name", "series", "releaseDate")])),
        T.StructField("images", T.StructType([T.StructField("small", S), T.StructField("large", S)])),
        T.StructField("tcgplayer", T.StructType([
            T.StructField("url", S), T.StructField("updatedAt", S),
            T.StructField("prices", T.MapType(S, _PRICE)),
        ])),
    ]))),
])

# Price variants in order of preference; the first present key wins even
# when its entry is empty.
PRICE_VARIANTS = ["normal", "holofoil", "reverseHolofoil", "1stEditionHolofoil"]


def catalog_cards_json(pages: DataFrame) -> DataFrame:
    """One row per card of usable catalog pages: page_id, pos, card struct,
    page number (work_key) and fetched_at; also the page's totalCount."""
    parsed = usable_pages(pages, "catalog").select(
        "page_id", "work_key", "fetched_at", F.from_json("body", CATALOG_PAGE_SCHEMA).alias("_page"))
    return parsed.select(
        "page_id", "work_key", "fetched_at", F.col("_page.totalCount").alias("total_count"),
        F.posexplode(F.col("_page.data")).alias("_i", "card"),
    ).withColumn("pos", (F.col("_i") + 1).cast("int")).drop("_i")


def price_variant(prices: Column) -> Column:
    """Name of the first variant key present in the prices map."""
    out = F.lit(None).cast("string")
    for v in reversed(PRICE_VARIANTS):
        out = F.when(F.coalesce(F.map_contains_key(prices, F.lit(v)), F.lit(False)), F.lit(v)).otherwise(out)
    return out


def _joined(arr: Column) -> Column:
    return F.array_join(F.coalesce(arr.cast("array<string>"), F.array().cast("array<string>")), ",")


def flatten_catalog(cards: DataFrame) -> DataFrame:
    """Flatten card structs into the 24 catalog columns plus page_id and pos."""
    c = F.col("card")
    prices = c["tcgplayer"]["prices"]
    entry = F.try_element_at(prices, price_variant(prices))
    return cards.select(
        "page_id", "pos",
        c["id"].alias("id"), F.lit("CATALOG_API").alias("data_source"), c["name"].alias("name"),
        c["supertype"].alias("supertype"), _joined(c["subtypes"]).alias("subtypes"), c["hp"].alias("hp"),
        _joined(c["types"]).alias("types"), c["evolvesFrom"].alias("evolvesFrom"),
        c["set"]["id"].alias("set_id"), c["set"]["name"].alias("set_name"),
        c["set"]["series"].alias("set_series"), c["set"]["releaseDate"].alias("set_release_date"),
        c["number"].alias("number"), c["artist"].alias("artist"), c["rarity"].alias("rarity"),
        _joined(c["nationalPokedexNumbers"]).alias("nationalPokedexNumbers"),
        c["tcgplayer"]["url"].alias("tcgplayer_url"),
        entry["low"].alias("tcgplayer_price_low"), entry["mid"].alias("tcgplayer_price_mid"),
        entry["high"].alias("tcgplayer_price_high"), entry["market"].alias("tcgplayer_price_market"),
        c["tcgplayer"]["updatedAt"].alias("tcgplayer_updated_at"),
        c["images"]["small"].alias("image_small"), c["images"]["large"].alias("image_large"),
        "work_key", "fetched_at", "total_count",
    )
