"""A user-defined source over pages written here (made up for the test)."""

import datetime as dt

from cardforge import schemas
from cardforge.functions import html as H
from cardforge.operators.custom import CustomSource, ingest_custom_batch
from cardforge.plans import cards, dealer
from cardforge.session import fresh_workspace
from cardforge.sources.store import TableStore

from pyspark.sql import functions as F


def shop_cards(body):
    out = []
    for pos, li in enumerate(H.find_all(H.parse(body), "li", "item"), start=1):
        out.append((pos, li.get("data-sku"), H.text(H.find(li, "span", "name")), li.get("data-no")))
    return out


def shop_source():
    return CustomSource(
        name="shop",
        picker=shop_cards,
        fields=[("pos", schemas.I), ("sku", schemas.S), ("name", schemas.S), ("number", schemas.S)],
        id_column="sku",
        mapping={"card_id": "sku", "data_source": F.lit("SHOP"), "card_name": "name",
             "set_name": F.lit("Base Set"), "card_number": "number"},
    )


def page(ids):
    items = "".join(f'<li class="item" data-sku="s{i}" data-no="{i}"><span class="name">Card {i}</span></li>' for i in ids)
    return f"<ul>{items}</ul>"


def test_custom_source_ingests_and_merges(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, "shop", "u1", "k1", 200, t0, page(range(0, 6))),
            (2, "shop", "u2", "k2", 200, t0 + dt.timedelta(hours=1), page(range(6, 10))),
            (3, "shop", "u3", "k3", 500, t0, "<p>error</p>")]
    pages = spark.createDataFrame(rows, "page_id long, source string, url string, work_key string, "
                                        "http_status int, fetched_at timestamp, body string")
    SHOP = shop_source()
    store = TableStore(spark, fresh_workspace(spark, "test-custom"))
    assert ingest_custom_batch(store, pages, SHOP, 0, 4) == 4
    assert ingest_custom_batch(store, pages, SHOP, 4, 4) == 4
    assert ingest_custom_batch(store, pages, SHOP, 8, 4) == 2
    assert ingest_custom_batch(store, pages, SHOP, 10, 4) == 0
    table = store.read("shop")
    assert sorted(r["sku"] for r in table.collect()) == [f"s{i}" for i in range(10)]

    folder = fresh_workspace(spark, "test-custom-tables")
    market = [("m1", "MARKET", "Card 1", "Card 1 #1", "pokemon-base-set", "Base Set", "1", None, False, False,
               5.0, None, None, 1, 0, t0)]
    spark.createDataFrame(market, schemas.struct(schemas.MARKET_FIELDS + [
        ("batch_id", schemas.L), ("row_seq", schemas.L), ("scraped_at", schemas.T.TimestampType())])) \
        .write.parquet(f"{folder}/market_rows.parquet")
    from cardforge.operators.reconcile import merge_sources
    merged = merge_sources(cards.load_sources(spark, folder, extra=[SHOP.adapt(table)])).orderBy("ord").collect()
    assert [r["card_id"] for r in merged] == ["m1"] + [f"s{i}" for i in range(10) if i != 1]
    assert [r["ord"] for r in merged] == list(range(1, 11))


def test_dealer_fills_missing_prices_and_adds_cards(spark):
    """Made-up stock: the first row of a key gives its prices, the last row of a sku stays."""
    folder = fresh_workspace(spark, "test-dealer")
    market = [("m1", "MARKET", "Card 1", "Card 1 #1", "pokemon-base-set", "Base Set", "1", None, False, False,
               None, None, 20.0, 1, 0, dt.datetime(2026, 1, 1))]
    spark.createDataFrame(market, schemas.struct(schemas.MARKET_FIELDS + [
        ("batch_id", schemas.L), ("row_seq", schemas.L), ("scraped_at", schemas.T.TimestampType())])) \
        .write.parquet(f"{folder}/market_rows.parquet")
    stock = [("a", "CARD 1 ", "base set", "001", None, 9.0, 0), ("b", "Card 1", "Base Set", "1", 7.0, 8.0, 1),
             ("c", "Card 2", "Base Set", "N/A", 3.0, None, 2), ("c", "Card 2", "Base Set", "N/A", 4.0, None, 3)]
    spark.createDataFrame(stock, "sku string, title string, expansion string, collector_no string, asking_price double, "
                                 "graded_price double, row_seq long").write.parquet(f"{folder}/dealer_cards.parquet")
    for batch in (1, 3, 100):
        rows = dealer.merge_with_dealer(spark, folder, batch).orderBy("ord").collect()
        assert [(r["card_id"], r["data_source"], r["card_number"], r["pc_price_ungraded"], r["pc_price_graded"], r["pc_price_complete"])
                for r in rows] == [("m1", "MARKET", "1", None, 9.0, 20.0), ("c", "DEALER", None, 4.0, None, None)]
