"""Graded-population and sold-price statistics per card key.

Population rows and sold listings carry only a search text; card identity
comes from the search work list (the queued row with the lowest id for that
text).  Listings are limited to the first five per search and site before
validation, and estimates count only for searches with no valid sold row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardforge.functions.cleaning import card_key, clean_price, exact_mean
from cardforge.operators.ordering import first_per_group, top_n_per_group

SOLD = "SOLD_LISTINGS"
ESTIMATES = "PRICE_ESTIMATES"
TITLE_LIMIT = 100
ITEMS_PER_SEARCH = 5


def grade_totals(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Add grade counts from a population row's cells.

    Cell i (1-based) is grade i when, without commas, it is all ASCII digits;
    other cells are skipped, whatever the header says.  Adds ``total``,
    ``grade_10`` .. ``grade_7`` (0 when not counted), ``n_grades`` and the
    ``grades`` map.
    """
    # Cell i (1-based) counts as grade i when it is digits once commas go.
    counted = (f"filter(transform(coalesce({cells}, array()), (x, i) -> "
               f"named_struct('k', i + 1, 'v', regexp_replace(x, ',', ''))), "
               f"s -> s.v RLIKE '^[0-9]+\\\\z' AND try_cast(s.v AS BIGINT) IS NOT NULL)")
    grades = f"map_from_entries(transform({counted}, s -> named_struct('k', s.k, 'n', CAST(s.v AS BIGINT))))"
    out = rows.withColumn("_grades", F.expr(grades))
    out = out.withColumns({
        "total": F.expr("aggregate(map_values(_grades), CAST(0 AS BIGINT), (acc, n) -> acc + n)"),
        **{f"grade_{g}": F.expr(f"coalesce(try_element_at(_grades, {g}), CAST(0 AS BIGINT))") for g in (10, 9, 8, 7)},
        "n_grades": F.expr("CAST(size(_grades) AS INT)"),
    })
    return out.withColumnRenamed("_grades", "grades")


def queue_identity(queue: DataFrame, source: str) -> DataFrame:
    """Per search text of one source: the queued row with the lowest id."""
    q = queue.filter(F.col("source") == source)
    return first_per_group(q, ["search_query"], ["query_id"], ["query_id", "card_name", "set_name", "card_number"])


def population_stats(grade_rows: DataFrame, queue: DataFrame) -> DataFrame:
    """Graded population per card key: totals, 10s, 9s and the share of 10s.

    Rows whose grades are counted already (a column ``total``) are taken as they are."""
    counted = grade_rows if "total" in grade_rows.columns else grade_totals(grade_rows)
    # Summed per search first, so a search with many rows is small before the join.
    totals = counted.groupBy("search_query").agg(
        *[F.sum(c).alias(c) for c in ("total", "grade_10", "grade_9")])
    rows = totals.join(queue_identity(queue, "population"), "search_query")
    rows = rows.withColumn("card_key", card_key("card_name", "set_name", "card_number"))
    rows = rows.filter(F.col("card_key").isNotNull())
    agg = rows.groupBy("card_key").agg(
        F.sum("total").alias("total_graded"),
        F.sum("grade_10").alias("psa_10_count"),
        F.sum("grade_9").alias("psa_9_count"),
        F.min_by(F.struct("card_name", "set_name", "card_number"), F.col("query_id")).alias("_id"),
    )
    pct = F.when(F.col("total_graded") == 0, F.lit(None).cast("double")).otherwise(
        F.round(F.col("psa_10_count") * 100.0 / F.col("total_graded"), 2)
    )
    return agg.select(
        "card_key", "_id.card_name", "_id.set_name", "_id.card_number",
        F.col("total_graded").cast("bigint").alias("total_graded"),
        F.col("psa_10_count").cast("bigint").alias("psa_10_count"),
        F.col("psa_9_count").cast("bigint").alias("psa_9_count"),
        pct.alias("psa_10_pct"),
    )


def first_candidates(listings: DataFrame, n: int = ITEMS_PER_SEARCH) -> DataFrame:
    """The first ``n`` candidates per (search, site) in page order, before
    any validation, so invalid items use up places."""
    return top_n_per_group(listings, ["search_query", "data_source"], ["item_pos", "row_seq"], n)


def valid_listings(listings: DataFrame) -> DataFrame:
    """Candidates priced above 0, with titles cut to 100 characters.

    A ``sold_price`` that a candidate has already wins over its price text."""
    price = clean_price("price_text")
    if "sold_price" in listings.columns:
        price = F.coalesce("sold_price", price)
    priced = listings.withColumn("sold_price", price)
    priced = priced.filter(F.col("sold_price") > 0)
    return priced.withColumn("listing_title", F.substring("listing_title", 1, TITLE_LIMIT))


def fallback_source(valid: DataFrame) -> DataFrame:
    """Per search: its sold-listing rows if it has any, else its estimates,
    whose missing titles become the search text.

    Takes listings already cut to a few per search and site, so that no
    search is large; they are read once."""
    is_sold = F.col("data_source") == SOLD
    has_sold = F.max(is_sold).over(Window.partitionBy("search_query"))
    kept = valid.filter(F.col("data_source").isin(SOLD, ESTIMATES)).withColumn("_has_sold", has_sold)
    kept = kept.filter(is_sold | ~F.col("_has_sold") | F.col("search_query").isNull()).drop("_has_sold")
    return kept.withColumn("listing_title", F.when(is_sold, F.col("listing_title")).otherwise(
        F.coalesce("listing_title", "search_query")))


def sold_rows(listings: DataFrame) -> DataFrame:
    """Listing candidates to the sold rows that count: first five, valid,
    estimates only as a fallback."""
    return fallback_source(valid_listings(first_candidates(listings)))


def sold_price_stats(listings: DataFrame, queue: DataFrame) -> DataFrame:
    """Average, lowest and highest sold price and number of sales per key."""
    return price_stats(sold_rows(listings), queue)


def price_stats(sold: DataFrame, queue: DataFrame) -> DataFrame:
    """The same figures from sold rows that already have their price."""
    rows = sold.select("search_query", "sold_price").join(queue_identity(queue, "sold"), "search_query")
    rows = rows.withColumn("card_key", card_key("card_name", "set_name", "card_number"))
    rows = rows.filter(F.col("card_key").isNotNull())
    agg = rows.groupBy("card_key").agg(
        exact_mean("sold_price").alias("avg_sold_price"),
        F.min("sold_price").alias("min_sold_price"),
        F.max("sold_price").alias("max_sold_price"),
        F.count(F.lit(1)).alias("num_sales"),
        F.min_by(F.struct("card_name", "set_name", "card_number"), F.col("query_id")).alias("_id"),
    )
    return agg.select(
        "card_key", "_id.card_name", "_id.set_name", "_id.card_number",
        "avg_sold_price", "min_sold_price", "max_sold_price",
        F.col("num_sales").cast("bigint").alias("num_sales"),
    )


def combined_stats(pop: DataFrame | None, sold: DataFrame | None) -> DataFrame | None:
    """Both statistics per key in one row; identity from population first."""
    if pop is None and sold is None:
        return None
    stat_cols = ["total_graded", "psa_10_count", "psa_9_count", "psa_10_pct",
                 "avg_sold_price", "min_sold_price", "max_sold_price", "num_sales"]
    types = {"total_graded": "bigint", "psa_10_count": "bigint", "psa_9_count": "bigint",
             "psa_10_pct": "double", "avg_sold_price": "double", "min_sold_price": "double",
             "max_sold_price": "double", "num_sales": "bigint"}

    def pad(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            "card_key", F.struct("card_name", "set_name", "card_number").alias(f"_id_{tag}"),
            *[(F.col(c) if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in stat_cols],
        )

    if pop is None:
        s = pad(sold, "s")
        return s.select("card_key", "_id_s.*", *stat_cols)
    if sold is None:
        p = pad(pop, "p")
        return p.select("card_key", "_id_p.*", *stat_cols)
    p = pad(pop, "p").select("card_key", "_id_p", *stat_cols[:4])
    s = pad(sold, "s").select("card_key", "_id_s", *stat_cols[4:])
    both = p.join(s, "card_key", "full")  # both sides have one row per key
    ident = F.coalesce("_id_p", "_id_s")
    return both.select(
        "card_key", ident["card_name"].alias("card_name"), ident["set_name"].alias("set_name"),
        ident["card_number"].alias("card_number"), *stat_cols,
    )
