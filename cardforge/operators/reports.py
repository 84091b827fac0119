"""Reports over the feature table and the raw tables.

Each report is one aggregation; single-row reports are global aggregates
(partial aggregation on every partition, one tiny final merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardforge.functions.cleaning import exact_mean

PRICE_COLUMNS = [
    "price_ungraded", "price_graded", "price_complete", "avg_sold_price",
    "min_sold_price", "max_sold_price", "market_price",
]


def dataset_stats(features: DataFrame) -> DataFrame:
    """Cards, cards with an ungraded price, their share and distinct sets."""
    agg = features.agg(
        F.count(F.lit(1)).alias("total_cards"),
        F.count("price_ungraded").alias("with_price"),
        F.count_distinct("set_name").alias("sets"),
    )
    pct = F.try_divide(F.col("with_price") * 100.0, F.nullif(F.col("total_cards"), F.lit(0)))
    return agg.select(
        F.col("total_cards").cast("bigint"), F.col("with_price").cast("bigint"),
        pct.cast("double").alias("price_pct"), F.col("sets").cast("bigint"),
    )


def cards_by_set(features: DataFrame) -> DataFrame:
    """Feature rows per non-null set, largest first, then by name."""
    agg = features.filter(F.col("set_name").isNotNull()).groupBy("set_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"))
    return agg.orderBy(F.desc("cards"), F.asc("set_name"))


def set_price_summary(features: DataFrame) -> DataFrame:
    """Per set: cards, cards with an ungraded price, mean completeness."""
    return features.filter(F.col("set_name").isNotNull()).groupBy("set_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.count("price_ungraded").cast("bigint").alias("priced"),
        exact_mean("completeness_score").alias("avg_completeness"),
    )


def feature_quality(features: DataFrame) -> DataFrame:
    """Rows, mean completeness, and rows with any price column filled."""
    any_price = F.lit(False)
    for c in PRICE_COLUMNS:
        any_price = any_price | F.col(c).isNotNull()
    return features.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        exact_mean("completeness_score").alias("mean_completeness"),
        F.count_if(any_price).cast("bigint").alias("priced_rows"),
    )
