"""Price learning: a training table for forecasts, and a model of ungraded prices.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardforge.plans.ingest import build_features
from cardforge.plans.market import price_history_by_set
from cardforge.plans.reports_sql import PRICE_HISTORY_BY_SET_SQL
from cardforge.sources.tables import read_table


def price_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and month: what was known before the month, and the price that followed.

    Rows are first reduced to one per product and month, so the running
    figures go over a product's months, however often it was crawled."""
    rows = read_table(spark, tables_dir, "market_rows").filter("pricecharting_id <> '' AND price_ungraded IS NOT NULL")
    rows = rows.select("pricecharting_id", "row_seq", "price_ungraded", "set_slug",
                       F.col("scraped_at").cast("timestamp_ntz").alias("scraped_at")).dropDuplicates(["row_seq"])
    months = rows.groupBy("pricecharting_id", F.trunc(F.to_date("scraped_at"), "month").alias("month")).agg(
        F.max(F.struct("row_seq", "price_ungraded", "scraped_at", "set_slug")).alias("latest"),
        F.count(F.lit(1)).alias("n"), F.min("price_ungraded").alias("low"), F.max("price_ungraded").alias("high"))
    before = Window.partitionBy("pricecharting_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.select(
        "pricecharting_id", "month", F.col("latest.price_ungraded").alias("label_price"), F.max("latest").over(before).alias("last"),
        F.sum("n").over(before).alias("observations"), F.min("low").over(before).alias("min_price"),
        F.max("high").over(before).alias("max_price")).filter("last IS NOT NULL")
    medians = price_history_by_set(spark, tables_dir).select(
        "set_slug", F.add_months("month", 1).alias("month"), F.col("median_price").alias("set_median"))
    return known.withColumn("set_slug", F.col("last.set_slug")).join(medians, ["set_slug", "month"], "left").select(
        "pricecharting_id", "month", F.col("last.price_ungraded").alias("last_price"),
        F.expr("CAST(extract(DAY FROM CAST(month AS TIMESTAMP_NTZ) - last.scraped_at) AS INT)").alias("days_since_seen"),
        "observations", "min_price", "max_price", "set_median", "label_price")


PRICE_TRAINING_SET_SQL = f"""WITH seen AS (
  SELECT DISTINCT row_seq, pricecharting_id, price_ungraded AS price, set_slug, scraped_at,
    CAST(date_trunc('month', scraped_at) AS DATE) AS month
  FROM market_rows WHERE pricecharting_id <> '' AND price_ungraded IS NOT NULL),
labels AS (SELECT pricecharting_id, month, arg_max(price, row_seq) AS label_price FROM seen GROUP BY ALL),
known AS (
  SELECT l.pricecharting_id, l.month, l.label_price, arg_max(s.price, s.row_seq) AS last_price,
    arg_max(s.scraped_at, s.row_seq) AS last_seen, arg_max(s.set_slug, s.row_seq) AS set_slug,
    count(*) AS observations, min(s.price) AS min_price, max(s.price) AS max_price
  FROM labels l JOIN seen s ON s.pricecharting_id = l.pricecharting_id AND s.scraped_at < l.month GROUP BY ALL)
SELECT k.pricecharting_id, k.month, last_price,
  CAST(floor(date_diff('microsecond', last_seen, CAST(k.month AS TIMESTAMP)) / 86400e6) AS INTEGER) AS days_since_seen,
  observations, min_price, max_price, h.median_price AS set_median, label_price
FROM known k LEFT JOIN ({PRICE_HISTORY_BY_SET_SQL}) h ON h.set_slug = k.set_slug AND h.month = k.month - INTERVAL 1 MONTH"""


# Prices enter the model as logarithms; a market card's own ungraded price is also its catalog mid and market price.
OWN_PRICES = ["price_graded", "price_complete", "avg_sold_price", "min_sold_price", "max_sold_price", "tcgplayer_low", "tcgplayer_high"]
COPIED_PRICES = ["tcgplayer_mid", "tcgplayer_market"]
FIGURES = ["total_graded", "psa_10_pct", "num_sales", "hp", "release_year"]
FLAGS = ["is_first_edition", "is_shadowless", "is_holographic", "is_reverse_holo"]
MISSING = -10.0


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted ungraded price for every card of the feature table."""
    return predict_prices(build_features(spark, tables_dir))


def predict_prices(features: DataFrame) -> DataFrame:
    """Boosted trees on the other figures of a card, fitted to the logarithm of its ungraded price.

    Every fifth card is held out of the fit.  No prediction depends on the
    card's own ungraded price.  Without a single price to learn from, all
    predictions are 1."""
    def log_price(price):
        return F.when(price > 0, F.log(price))

    own = F.coalesce(F.col("data_source") == "MARKET", F.lit(False))
    inputs = {c: log_price(F.col(c)) for c in OWN_PRICES} | {c: F.when(~own, log_price(F.col(c))) for c in COPIED_PRICES}
    inputs |= {c: F.col(c) for c in FIGURES + FLAGS}
    rows = features.select(
        "ord", "price_ungraded", (F.col("ord") % 5 == 0).alias("held_out"), log_price(F.col("price_ungraded")).alias("label"),
        *[F.coalesce(x.cast("double"), F.lit(MISSING)).alias(f"x_{c}") for c, x in inputs.items()])
    rows = VectorAssembler(inputCols=[f"x_{c}" for c in inputs], outputCol="inputs").transform(rows)
    known = rows.filter("NOT held_out AND label IS NOT NULL")
    if known.isEmpty():
        return rows.select("ord", "price_ungraded", "held_out", F.lit(1.0).alias("predicted_price"))
    model = GBTRegressor(featuresCol="inputs", labelCol="label", predictionCol="fitted", maxIter=30, maxDepth=4, stepSize=0.2, seed=7)
    return model.fit(known).transform(rows).select("ord", "price_ungraded", "held_out", F.exp("fitted").alias("predicted_price"))
