"""Every table computed again from the fetched pages, as after a change to the page parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge.operators import extract as X
from cardforge.operators import star
from cardforge.operators.reconcile import Sources, merge_sources
from cardforge.operators.stats import population_stats, price_stats
from cardforge.plans.ingest import number_after, write_star_tables
from cardforge.session import fresh_workspace
from cardforge.sources.store import TableStore
from cardforge.sources.tables import clean_raw, read_table


def newest_pages(pages: DataFrame) -> DataFrame:
    """Per source and work key, the usable page fetched last (then the highest page_id)."""
    newest = X.usable_pages(pages).groupBy("source", "work_key").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_last"))
    return pages.join(newest.select(F.col("_last.page_id").alias("page_id")), "page_id", "left_semi")


def rebuild_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the newest page of each work key, write the record tables, the star
    tables and the feature table, and return the last.

    Stored records and progress play no part.  A source whose pages hold no
    record counts as absent."""
    store = TableStore(spark, fresh_workspace(spark, "rebuild"))
    pages = newest_pages(read_table(spark, tables_dir, "landed_pages"))
    card_sets, queue = read_table(spark, tables_dir, "card_sets"), read_table(spark, tables_dir, "search_queue")
    records = {
        "market_rows": X.market_records(pages),
        "catalog_cards": X.flatten_catalog(X.catalog_cards_json(pages)),
        "gallery_cards": X.gallery_records(pages),
        "article_cards": X.article_records(pages, card_sets),
    }
    cards = {}
    for table, rows in records.items():
        store.write_snapshot(table, number_after(rows, ["page_id", "pos"], None))
        stored = store.read(table)
        cards[table] = None if stored.isEmpty() else clean_raw(stored, table)
    store.write_snapshot("grade_rows", X.population_rows(pages))
    store.write_snapshot("sold_listings", X.sold_listing_rows(pages))
    sold = store.read("sold_listings")
    estimates = X.estimate_rows(pages).join(sold.select("search_query").distinct(), "search_query", "left_anti")
    store.write_snapshot("price_estimates", estimates)
    merged = merge_sources(Sources(
        catalog=cards["catalog_cards"], market=cards["market_rows"], gallery=cards["gallery_cards"],
        articles=cards["article_cards"], population=population_stats(store.read("grade_rows"), queue),
        sold=price_stats(sold.unionByName(store.read("price_estimates")), queue)), images=False)
    write_star_tables(store, merged)
    store.write_snapshot("features", star.features_from_star(
        store.read("card_master"), store.read("card_attributes"), store.read("card_pricing")))
    return store.read("features")
