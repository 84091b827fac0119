"""A dealer's stock list as a further source of the merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.operators.custom import CustomSource, ingest_feed_batch
from cardforge.operators.reconcile import merge_sources
from cardforge.plans.cards import load_sources
from cardforge.plans.ingest import seeded_store
from cardforge.sources.tables import read_table

# Rows of the stock list that one batch covers.
BATCH = 1_000_000


def dealer_source() -> CustomSource:
    """The stock list's columns and their places in the common card layout."""
    return CustomSource(
        name="dealer",
        picker=None,
        fields=[("sku", schemas.S), ("title", schemas.S), ("expansion", schemas.S), ("collector_no", schemas.S),
                ("asking_price", schemas.D), ("graded_price", schemas.D)],
        id_column="sku",
        mapping={"card_id": "sku", "data_source": F.lit("DEALER"), "card_name": "title", "set_name": "expansion",
                 "card_number": "collector_no", "pc_price_ungraded": "asking_price", "pc_price_graded": "graded_price"},
    )


def merge_with_dealer(spark: SparkSession, tables_dir: str, batch: int = BATCH) -> DataFrame:
    """The merged card table with the dealer's cards and prices.

    The stock list is taken in batches from the source's recorded offset on.
    Its cards follow the market's, and its prices fill in missing ones."""
    store, source = seeded_store(spark, tables_dir, "dealer"), dealer_source()
    feed = read_table(spark, tables_dir, "dealer_cards")
    while ingest_feed_batch(store, feed, source, batch):
        pass
    stock = store.read(source.name)
    return merge_sources(load_sources(spark, tables_dir, extra=[source.adapt(stock)] if stock is not None else None))
