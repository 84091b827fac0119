"""Card jobs over a folder of tables: merge, star tables, features, reports.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
The folder holds one Parquet table per name (see ``sources.tables``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge.operators import reports, star
from cardforge.operators.reconcile import Sources, merge_sources as merge_operator
from cardforge.operators.reconcile import merged_cards as merge_unpositioned
from cardforge.operators.stats import population_stats as population_operator
from cardforge.operators.stats import sold_price_stats as sold_operator
from cardforge.sources.tables import clean_raw, nonempty_tables, read_optional

AS_OF = star.DEFAULT_AS_OF
GROWTH_CUTOFF = "2026-07-01 00:00:00"  # start of the latest half-year, wall-clock time as stored


def _present(df: DataFrame | None) -> DataFrame | None:
    return None if df is None or df.isEmpty() else df


def load_sources(
    spark: SparkSession,
    tables_dir: str,
    market_filter: Callable[[DataFrame], DataFrame] | None = None,
    market: DataFrame | None = None,
    extra: list[DataFrame] | None = None,
    tables: dict[str, DataFrame] | None = None,
) -> Sources:
    """Read the sources that are present, cleaned as raw tables, and the two
    statistics tables derived from population rows, sold listings and the
    search work list.  ``market`` replaces the stored market table, and
    ``tables`` replaces tables of the folder by name (None: an absent one);
    ``extra`` adds user-defined sources already adapted to the common card
    layout (see ``operators.custom``)."""
    # Only the card sources need an emptiness probe (an empty one must not
    # become the base); empty statistics inputs merge like absent ones.
    names = ["catalog_cards", "market_rows", "gallery_cards", "article_cards"]
    tables = tables or {}
    frames = {name: df for name, df in tables.items() if name in names and df is not None}
    present = nonempty_tables(spark, tables_dir, [n for n in names if tables.get(n, True) is not None], frames)
    raw = {}
    for name in names:
        df = None
        if name == "market_rows" and market is not None:
            df = market
        elif name in present:
            df = frames[name]
        if name == "market_rows" and df is not None and (market is not None or market_filter is not None):
            df = market_filter(df) if market_filter is not None else df
            df = _present(df)
        raw[name] = clean_raw(df, name) if df is not None else None
    queue, grades, listings = (
        tables[name] if name in tables else read_optional(spark, tables_dir, name)
        for name in ("search_queue", "grade_rows", "sold_listings"))
    pop = population_operator(grades, queue) if grades is not None and queue is not None else None
    sold = sold_operator(listings, queue) if listings is not None and queue is not None else None
    return Sources(
        catalog=raw["catalog_cards"], market=raw["market_rows"], gallery=raw["gallery_cards"],
        articles=raw["article_cards"], population=pop, sold=sold, extra=extra,
    )


def merged_table(spark: SparkSession, tables_dir: str, images: bool = True, **kw) -> DataFrame:
    return merge_operator(load_sources(spark, tables_dir, **kw), images)


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six sources reconciled on the card key into one merged card table,
    with prices, images and statistics; ``ord`` is the 1-based position."""
    return merged_table(spark, tables_dir)


def card_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 card identity columns of each merged row."""
    return star.card_master(merged_table(spark, tables_dir, images=False))


def card_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 card attribute columns of each merged row."""
    return star.card_attributes(merged_table(spark, tables_dir, images=False))


def card_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 pricing columns of each merged row."""
    return star.card_pricing(merged_table(spark, tables_dir, images=False))


def market_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best available market price per merged row, by column and by row."""
    merged = merged_table(spark, tables_dir, images=False)
    return merged.select(
        "ord", star.market_price_column(merged).alias("market_price"),
        star.market_price_row(merged).alias("market_price_row"),
    )


def days_since_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card age in whole days from release to a fixed as-of date."""
    merged = merged_table(spark, tables_dir, images=False)
    return merged.select("ord", "release_date", star.days_since(F.col("release_date"), AS_OF).alias("days_since_release"))


def feature_table(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return star.features_from_merged(merged_table(spark, tables_dir, images=False, **kw), AS_OF)


def feature_rows(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The feature rows without their positions, for aggregate reports:
    no sort and no numbering pass are needed when order does not matter."""
    merged = merge_unpositioned(load_sources(spark, tables_dir, **kw), images=False)
    return star.features_from_merged(merged.withColumn("ord", F.lit(None).cast("long")), AS_OF)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44-column feature table (plus ord), computed in one plan."""
    return feature_table(spark, tables_dir)


def completeness_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the 43 scored feature cells that hold a value, per row."""
    return feature_table(spark, tables_dir).select("ord", "completeness_score")


def dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of the feature table."""
    return reports.dataset_stats(feature_rows(spark, tables_dir))


def cards_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows per set, largest first."""
    return reports.cards_by_set(feature_rows(spark, tables_dir))


def set_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: cards, priced cards and mean completeness."""
    return reports.set_price_summary(feature_rows(spark, tables_dir))


def feature_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table size, mean completeness and priced rows."""
    return reports.feature_quality(feature_rows(spark, tables_dir))


def _tagged_counts(spark: SparkSession, tables_dir: str, names: dict[str, str]) -> dict[str, DataFrame]:
    out = {}
    for table, alias in names.items():
        df = read_optional(spark, tables_dir, table)
        if df is not None:
            out[alias] = df.select(F.lit(alias).alias("_t"))
    return out


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row dashboard: feature headline counts and raw rows per source.

    One global aggregate over the feature rows and the raw tables stacked
    with a tag column, so no single-row joins are needed."""
    names = {"market_rows": "market_rows", "catalog_cards": "catalog_rows",
             "gallery_cards": "gallery_rows", "article_cards": "article_rows"}
    feats = feature_rows(spark, tables_dir).select(F.lit("features").alias("_t"), "price_ungraded", "set_name")
    stacked = feats
    for alias, df in _tagged_counts(spark, tables_dir, names).items():
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    is_f = F.col("_t") == "features"
    agg = stacked.agg(
        F.count_if(is_f).alias("total_cards"),
        F.count(F.when(is_f, F.col("price_ungraded"))).alias("with_price"),
        F.count_distinct(F.when(is_f, F.col("set_name"))).alias("sets"),
        *[F.count_if(F.col("_t") == alias).alias(alias) for alias in names.values()],
    )
    pct = F.try_divide(F.col("with_price") * 100.0, F.nullif(F.col("total_cards"), F.lit(0)))
    return agg.select(
        F.col("total_cards").cast("bigint"), F.col("with_price").cast("bigint"),
        pct.cast("double").alias("price_pct"), F.col("sets").cast("bigint"),
        *[F.col(a).cast("bigint") for a in names.values()],
    )


def growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows before and after the latest half-year of market data."""
    before = feature_rows(spark, tables_dir, market_filter=lambda m: m.filter(F.col("scraped_at") < F.lit(GROWTH_CUTOFF).cast("timestamp_ntz")))
    after = feature_rows(spark, tables_dir)
    stacked = before.select(F.lit(0).alias("_after")).unionByName(after.select(F.lit(1).alias("_after")))
    agg = stacked.agg(
        F.count_if(F.col("_after") == 0).cast("bigint").alias("before_rows"),
        F.count_if(F.col("_after") == 1).cast("bigint").alias("after_rows"),
    )
    return agg.select("before_rows", "after_rows", (F.col("after_rows") - F.col("before_rows")).alias("added"))
