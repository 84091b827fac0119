"""Reconciling the six sources on the canonical card key.

The merge starts from a base source (catalog, else market, else gallery,
else articles), appends market cards whose key the base lacks, backfills
market prices onto base cards, attaches images, then statistics, and keeps
the first row per raw identity.  Every "first" is explicit: cards are
ordered by (segment, row_seq) and unmatched statistics by key.

Joins are equi-joins on ``card_key``.  Right sides are reduced to one row
per key first (an aggregate with map-side partial aggregation, so a hot key
is reduced before the shuffle), so no join multiplies rows; the left sides
are reduced to one row per identity before they meet images and statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.functions.cleaning import card_key, quoted
from cardforge.operators import adapters
from cardforge.operators.ordering import first_per_group, with_position
from cardforge.operators.stats import combined_stats

PC_COLUMNS = schemas.MARKET_EXTRA_COLUMNS
STAT_COLUMNS = [n for n, _ in schemas.STAT_FIELDS]
MERGED_COLUMNS = [n for n, _ in schemas.MERGED_FIELDS]


def with_key(df: DataFrame, name: str = "card_name", set_name: str = "set_name",
             number: str = "card_number", out: str = "card_key") -> DataFrame:
    return df.withColumn(out, card_key(name, set_name, number))


def distinct_keys(df: DataFrame, key: str = "card_key") -> DataFrame:
    return df.filter(F.col(key).isNotNull()).select(key).distinct()


def first_market_prices(market_keyed: DataFrame) -> DataFrame:
    """Per key, the five pc_* values of the market row with the lowest row_seq."""
    m = market_keyed.filter(F.col("card_key").isNotNull()).select(
        "card_key", "row_seq",
        F.col("price_ungraded").alias("pc_price_ungraded"),
        F.col("price_graded").alias("pc_price_graded"),
        F.col("price_sealed").alias("pc_price_complete"),
        F.col("is_first_edition").alias("pc_first_edition"),
        F.col("is_shadowless").alias("pc_shadowless"),
    )
    return first_per_group(m, ["card_key"], ["row_seq"], PC_COLUMNS)


def new_keys_only(market_keyed: DataFrame, base_keyed: DataFrame) -> DataFrame:
    """Market rows whose key is null or missing from the base; repeats stay."""
    return market_keyed.join(distinct_keys(base_keyed), "card_key", "left_anti")


def backfill_prices(base_keyed: DataFrame, market_keyed: DataFrame) -> DataFrame:
    """Base rows get the pc_* values of the first market row of their key;
    values already present win."""
    return fill_prices(base_keyed, first_market_prices(market_keyed))


def fill_prices(base_keyed: DataFrame, first: DataFrame) -> DataFrame:
    """Base rows take the pc_* values they lack from ``first``, which has one
    row per key."""
    renamed = first.select("card_key", *[F.col(c).alias(f"_new_{c}") for c in PC_COLUMNS])
    joined = base_keyed.join(renamed, "card_key", "left")
    for c in PC_COLUMNS:
        if c in base_keyed.columns:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_new_{c}")))
        else:
            joined = joined.withColumn(c, F.col(f"_new_{c}"))
    return joined.drop(*[f"_new_{c}" for c in PC_COLUMNS])


def first_images(gallery_keyed: DataFrame | None, articles_keyed: DataFrame | None) -> dict[str, DataFrame]:
    """Per key, the image of the first gallery row and the image and link of
    the first article row."""
    out = {}
    if gallery_keyed is not None:
        g = gallery_keyed.filter(F.col("card_key").isNotNull()).select(
            "card_key", "row_seq", F.col("image_url").alias("pokellector_image"))
        out["gallery"] = first_per_group(g, ["card_key"], ["row_seq"], ["pokellector_image"])
    if articles_keyed is not None:
        a = articles_keyed.filter(F.col("card_key").isNotNull()).select(
            "card_key", "row_seq", F.col("image_url").alias("pkmncards_image"),
            F.col("card_url").alias("pkmncards_url"))
        out["articles"] = first_per_group(a, ["card_key"], ["row_seq"], ["pkmncards_image", "pkmncards_url"])
    return out


@dataclass
class Sources:
    """Cleaned raw tables of the sources that are present (None if absent)."""
    catalog: DataFrame | None = None
    market: DataFrame | None = None
    gallery: DataFrame | None = None
    articles: DataFrame | None = None
    population: DataFrame | None = None  # population_stats output
    sold: DataFrame | None = None  # sold_price_stats output
    extra: list[DataFrame] | None = None  # user-defined sources, adapted to the common layout


def _pad(df: DataFrame, fields) -> DataFrame:
    """Select ``fields`` in order, typed nulls for absent columns, keeping
    helper columns (card_key, _seg, _seq); one SQL projection."""
    cols = [f"CAST({quoted(n) if n in df.columns else 'NULL'} AS {t.simpleString()}) AS {quoted(n)}"
            for n, t in fields]
    helpers = [quoted(c) for c in ("card_key", "_seg", "_seq") if c in df.columns]
    return df.selectExpr(*cols, *helpers)


IDENTITY = ["card_name", "set_name", "card_number"]
ORDER = ["_seg", "_seq", "card_key"]
STATS_SEGMENT = 1_000_000  # unmatched statistics come after every card source


def cards_extra_fields(cards: DataFrame) -> list[tuple]:
    """Image columns a gallery or article base already carries."""
    return [(c, schemas.S) for c in ("pokellector_image", "pkmncards_image", "pkmncards_url") if c in cards.columns]


def first_per_identity(df: DataFrame, order) -> DataFrame:
    """Keep the first row per raw (card_name, set_name, card_number), nulls
    equal, in ``order``.

    The identity is read from the row kept, not from the grouping.  A filter
    on the card key then stays above the aggregate, so the key is not worked
    out for every raw row, and all uses of the result share one shuffle."""
    groups = {c: f"_of_{c}" for c in IDENTITY}
    grouped = df.withColumns({g: F.col(c) for c, g in groups.items()})
    return first_per_group(grouped, list(groups.values()), order, df.columns).select(*df.columns)


def merged_cards(src: Sources, images: bool = True) -> DataFrame:
    """The merged card table before positions: MERGED_FIELDS + card_key and
    the order helpers _seg (1 base, 2 appended market, 3 and up user-defined
    sources, then unmatched statistics) and _seq (row_seq; null for
    statistics rows).

    The card key is a function of the raw identity (name, set, number), so
    keeping the first row per identity commutes with every by-key step.  It
    is therefore applied early: market rows are reduced to their first row
    per identity before anything else (the first row per key is the first
    of those), and card rows are reduced before images and statistics are
    attached.  After that no card key is hot, and the statistics attach with
    one full outer join instead of a join plus an anti-join that would read
    the card rows twice.
    """
    base_fields = schemas.COMMON_FIELDS + schemas.MARKET_EXTRA_FIELDS + [("row_seq", schemas.L)]
    # The common layout has no place for these long texts, so they need not be sorted and shuffled.
    market_rows = src.market.drop("full_name", "card_url") if src.market is not None else None
    if src.catalog is not None:
        base = with_key(adapters.adapt_catalog(src.catalog))
        if src.market is not None:
            market = with_key(first_per_identity(market_rows, ["row_seq"]))
            appended = new_keys_only(with_key(adapters.adapt_market(market, distinct_rows=False)), base)
            base = backfill_prices(base, market)
            cards = _pad(base.withColumns({"_seg": F.lit(1), "_seq": F.col("row_seq")}), base_fields).unionByName(
                _pad(appended.withColumns({"_seg": F.lit(2), "_seq": F.col("row_seq")}), base_fields))
        else:
            cards = _pad(base.withColumns({"_seg": F.lit(1), "_seq": F.col("row_seq")}), base_fields)
        gallery, articles = src.gallery, src.articles
    elif src.market is not None:
        base = with_key(adapters.adapt_market(first_per_identity(market_rows, ["row_seq"]), distinct_rows=False))
        cards = _pad(base.withColumns({"_seg": F.lit(1), "_seq": F.col("row_seq")}), base_fields)
        gallery, articles = src.gallery, src.articles
    elif src.gallery is not None:
        base = with_key(adapters.adapt_gallery(src.gallery))
        cards = _pad(base.withColumns({"_seg": F.lit(1), "_seq": F.col("row_seq")}),
                     base_fields + [("pokellector_image", schemas.S)])
        gallery, articles = None, src.articles
    elif src.articles is not None:
        base = with_key(adapters.adapt_articles(src.articles))
        cards = _pad(base.withColumns({"_seg": F.lit(1), "_seq": F.col("row_seq")}),
                     base_fields + [("pkmncards_image", schemas.S), ("pkmncards_url", schemas.S)])
        gallery, articles = None, None
    else:
        raise ValueError("no base source: catalog, market, gallery and articles are all absent")

    # User-defined sources follow the market.  Each fills in prices that
    # earlier cards lack, and adds cards whose key no earlier source has.
    for rank, extra in enumerate(src.extra or [], start=3):
        extra_keyed = with_key(extra)
        fresh = new_keys_only(extra_keyed, cards).withColumns({"_seg": F.lit(rank), "_seq": F.col("row_seq")})
        first = first_per_group(extra_keyed.filter(F.col("card_key").isNotNull()), ["card_key"], ["row_seq"], PC_COLUMNS)
        cards = fill_prices(cards, first).unionByName(_pad(fresh, base_fields + [f for f in cards_extra_fields(cards)]))
    cards = first_per_identity(cards, ["_seg", "_seq"])
    # Image columns feed no star table or feature, so callers that only
    # need those skip the two image joins.
    g = with_key(gallery) if gallery is not None and images else None
    a = with_key(articles) if articles is not None and images else None
    for right in first_images(g, a).values():
        cards = cards.join(right, "card_key", "left")

    stats = combined_stats(src.population, src.sold)
    if stats is not None:
        # Both sides hold about one row per key here; null keys never match.
        cards = cards.withColumn("_card", F.lit(True)).join(
            stats.withColumnsRenamed({c: f"_st_{c}" for c in IDENTITY}), "card_key", "full")
        is_card = F.col("_card").isNotNull()
        cards = cards.withColumns({
            **{c: F.when(is_card, F.col(c)).otherwise(F.col(f"_st_{c}")) for c in IDENTITY},
            "_seg": F.when(is_card, F.col("_seg")).otherwise(F.lit(STATS_SEGMENT)),
        })
    return _pad(cards, schemas.MERGED_FIELDS)


def merge_sources(src: Sources, images: bool = True) -> DataFrame:
    """The merged card table with ``ord``, its 1-based position.  With
    ``images`` false the image columns stay null (star tables and features
    do not use them)."""
    positioned = with_position(merged_cards(src, images), ORDER, "ord")
    return positioned.select(*MERGED_COLUMNS, "card_key", "ord")
