"""Predicted prices on made-up cards whose graded price is four times the ungraded one."""

from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.plans.forecasts import predict_prices


def features(spark, held_out_factor=1.0):
    price = (F.lit(1.0) + F.col("id") % 40) * F.when(F.col("id") % 5 == 0, held_out_factor).otherwise(1.0)
    known = {"ord": F.col("id"), "data_source": F.lit("MARKET"), "price_ungraded": F.when(F.col("id") % 7 > 0, price),
             "tcgplayer_mid": price, "tcgplayer_market": price, "price_graded": 4.0 * (1 + F.col("id") % 40)}
    types = dict(schemas.MASTER_FIELDS + schemas.ATTRIBUTE_FIELDS + schemas.PRICING_FIELDS)
    return spark.range(1, 400).select(
        *[known.get(c, F.lit(None).cast(types.get(c, schemas.L))).alias(c) for c in [*types, "ord"]])


def test_held_out_prices_are_predicted_and_not_used(spark):
    rows = predict_prices(features(spark)).orderBy("ord").collect()
    errors = sorted(abs(r["predicted_price"] / r["price_ungraded"] - 1) for r in rows if r["held_out"] and r["price_ungraded"])
    assert len(rows) == 399 and all(r["predicted_price"] > 0 for r in rows) and errors[len(errors) // 2] < 0.1
    changed = predict_prices(features(spark, 50.0)).orderBy("ord").collect()
    assert [r["predicted_price"] for r in changed] == [r["predicted_price"] for r in rows]


def test_no_price_to_learn_from(spark):
    blank = features(spark).withColumn("price_ungraded", F.lit(None).cast("double"))
    assert {r["predicted_price"] for r in predict_prices(blank).collect()} == {1.0}
