"""Whole jobs over small table folders written here (all rows made up)."""

import datetime as dt

import pytest

from cardforge import schemas
from cardforge.operators import progress as P
from cardforge.plans import cards, ingest
from cardforge.session import fresh_workspace
from cardforge.sources.store import TableStore

MARKET_EXTRA = [("batch_id", schemas.L), ("row_seq", schemas.L), ("scraped_at", schemas.T.TimestampType())]
T0 = dt.datetime(2026, 1, 1)


def write(spark, folder, name, rows, fields):
    spark.createDataFrame(rows, schemas.struct(fields)).write.parquet(f"{folder}/{name}.parquet")


def market_row(i, name, number, ungraded=None, graded=None, sealed=None, first=False, shadowless=False,
               full=None, set_name="Base Set"):
    return (f"{1000 + i}", "MARKET", name, full or f"{name} #{number}", "pokemon-base-set", set_name, number,
            None, first, shadowless, ungraded, graded, sealed, 1, i, T0)


def catalog_row(i, name, number, market=None, release="2000/01/09"):
    return (f"bs-{number}", "CATALOG_API", name, "Pokémon", "Basic", "60", "Fire", None, "bs", "Base Set", "Base",
            release, number, "Ann", "Rare", "6", "u", None, None, None, market, "2026/01/01", "s", "l", 1, i)


@pytest.fixture()
def folder(spark):
    return fresh_workspace(spark, "test-tables")


def test_market_only_completeness(spark, folder):
    write(spark, folder, "market_rows", [
        market_row(0, "Ember Fox", "1"),
        market_row(1, "Tide Owl", "2", ungraded=10.0, graded=50.0),
        market_row(2, "Moss Cat", "3", ungraded=10.0, graded=50.0, sealed=70.0),
    ], schemas.MARKET_FIELDS + MARKET_EXTRA)
    got = {r["card_name"]: r["completeness_score"] for r in cards.build_features(spark, folder).collect()}
    assert got == {"Ember Fox": 32.56, "Tide Owl": 46.51, "Moss Cat": 48.84}


def test_backfill_and_market_price_rules(spark, folder):
    cat_fields = schemas.CATALOG_FIELDS + [("page_no", schemas.L), ("row_seq", schemas.L)]
    write(spark, folder, "catalog_cards", [catalog_row(0, "Ember Fox", "4")], cat_fields)
    write(spark, folder, "market_rows", [market_row(0, "ember fox ", "4.0", ungraded=12.0),
                                         market_row(1, "Ember Fox", "4", ungraded=99.0)],
          schemas.MARKET_FIELDS + MARKET_EXTRA)
    merged = {r["card_id"]: r for r in cards.merge_sources(spark, folder).collect()}
    assert merged["bs-4"]["pc_price_ungraded"] == 12.0
    assert len(merged) == 1  # both market rows share the catalog card's key
    prices = cards.market_price(spark, folder).collect()
    assert [(r["market_price"], r["market_price_row"]) for r in prices] == [(None, 12.0)]


def test_first_printing_wins_and_numbers_are_canonical(spark, folder):
    write(spark, folder, "market_rows", [
        market_row(0, "Ember Fox", "004", ungraded=1.0, full="Ember Fox #4"),
        market_row(1, "Ember Fox", "4", ungraded=5.0, first=True, full="Ember Fox [1st Edition] #4"),
        market_row(2, "Ember Fox", "4", ungraded=3.0, shadowless=True, full="Ember Fox [Shadowless] #4"),
        market_row(3, None, "9", ungraded=2.0),
        market_row(4, None, "9", ungraded=4.0),
    ], schemas.MARKET_FIELDS + MARKET_EXTRA)
    rows = cards.merge_sources(spark, folder).orderBy("ord").collect()
    assert [(r["card_name"], r["card_number"], r["pc_price_ungraded"], r["ord"]) for r in rows] == [
        ("Ember Fox", "4", 1.0, 1), (None, "9", 2.0, 2)]


def test_merge_reads_the_market_once(spark, folder):
    write(spark, folder, "catalog_cards", [catalog_row(0, "Ember Fox", "4")],
          schemas.CATALOG_FIELDS + [("page_no", schemas.L), ("row_seq", schemas.L)])
    write(spark, folder, "market_rows", [market_row(0, "Ember Fox", "4", ungraded=12.0), market_row(1, "Tide Owl", "2")],
          schemas.MARKET_FIELDS + MARKET_EXTRA)
    merged = cards.merge_unpositioned(cards.load_sources(spark, folder), images=False)
    assert len(merged.collect()) == 2
    final = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in final.split("\n") if "FileScan parquet" in line and "pricecharting_id" in line]
    assert len(scans) == 1 and "ReusedExchange" in final


def test_no_base_source_fails(spark, folder):
    write(spark, folder, "search_queue", [(1, "sold", "q", "A", "B", "1", T0)],
          [("query_id", schemas.L), ("source", schemas.S), ("search_query", schemas.S), ("card_name", schemas.S),
           ("set_name", schemas.S), ("card_number", schemas.S), ("queued_at", schemas.T.TimestampType())])
    with pytest.raises(ValueError):
        cards.merge_sources(spark, folder)


def price_page(ids):
    """A made-up price list; paging only needs the ids to differ."""
    cells = '<td class="title" title="pc_{0}"><a href="/item/{0}">Lantern Moth</a></td><td class="used_price"><span class="js-price">$2.40</span></td>'
    return "<table>" + "".join(f"<tr>{cells.format(i)}</tr>" for i in ids) + "</table>"


def write_price_pages(spark, folder):
    """200 listed cards on two pages of made-up price lists."""
    pages = [(1, "market", "https://prices.example.test/console/pokemon-base-set", "pokemon-base-set", 200, T0,
              price_page(range(0, 120))),
             (2, "market", "https://prices.example.test/console/pokemon-jungle", "pokemon-jungle", 200, T0,
              price_page(range(120, 200)))]
    page_fields = [("page_id", schemas.L), ("source", schemas.S), ("url", schemas.S), ("work_key", schemas.S),
                   ("http_status", schemas.I), ("fetched_at", schemas.T.TimestampType()), ("body", schemas.S)]
    write(spark, folder, "landed_pages", pages, page_fields)
    write(spark, folder, "card_sets", [("pokemon-base-set", "Base Set", "BS", "Base", None, 102, 1),
                                       ("pokemon-jungle", "Jungle", "JU", "Base", None, 64, 2)],
          [("set_slug", schemas.S), ("set_name", schemas.S), ("set_code", schemas.S), ("series", schemas.S),
           ("release_date", schemas.S), ("printed_total", schemas.I), ("list_seq", schemas.I)])


def test_market_paging_through_the_store(spark, folder):
    """Two batches of 50 from 200 listed cards: 100 rows and offset 100; a
    batch replayed after a stop between data and progress changes nothing."""
    write_price_pages(spark, folder)
    store = TableStore(spark, fresh_workspace(spark, "test-paging"))
    positioned = ingest.positioned_market_records(spark.read.parquet(f"{folder}/landed_pages.parquet"),
                                                  spark.read.parquet(f"{folder}/card_sets.parquet"))
    assert ingest.ingest_market_slice(store, positioned, ingest.market_offset(store), 50) == 50
    assert ingest.ingest_market_slice(store, positioned, ingest.market_offset(store), 50) == 50
    assert ingest.market_offset(store) == 100
    table = ingest.current_market(store)
    assert table.count() == 100
    assert sorted(int(r[0][3:]) for r in table.select("pricecharting_id").collect()) == list(range(100))
    # Replay the second batch as if its progress event had been lost.
    ingest.ingest_market_slice(store, positioned, 50, 50)
    assert ingest.current_market(store).count() == 100
    state = {r["source"]: r for r in P.fold_progress(store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)).collect()}
    assert state["market"]["offset"] == 100 and state["market"]["total_records"] == 100
    # Draining takes the rest and then nothing.
    while ingest.ingest_market_slice(store, positioned, ingest.market_offset(store), 50):
        pass
    assert ingest.market_offset(store) == 200 and ingest.current_market(store).count() == 200


def test_draining_shares_writes_between_batches(spark, folder, monkeypatch):
    """Batches written together leave the same table and progress as batches written one by one."""
    write_price_pages(spark, folder)
    stores = []

    def seeded(*_):
        stores.append(TableStore(spark, fresh_workspace(spark, "test-draining")))
        return stores[-1]

    monkeypatch.setattr(ingest, "seeded_store", seeded)
    assert [tuple(r) for r in ingest.drain_backlog(spark, folder, limit=30).collect()] == [(7, 200, 200)]
    together = stores[0]
    assert together.parted("market").versions() == [1]

    single = seeded()
    positioned = ingest.positioned_market_records(spark.read.parquet(f"{folder}/landed_pages.parquet"),
                                                  spark.read.parquet(f"{folder}/card_sets.parquet"))
    while ingest.ingest_market_slice(single, positioned, ingest.market_offset(single), 30):
        pass
    for store in stores:
        events = store.read_log("crawl_events").orderBy("event_id").select("event_id", "kind", "offset_value").collect()
        assert [tuple(r) for r in events] == [(i, "set_offset", min(30 * i + 30, 200)) for i in range(7)]
    columns = ["pricecharting_id", "row_seq", "batch_id", "card_name", "price_ungraded"]
    tables = [sorted(map(tuple, store.read("market").select(*columns).collect())) for store in stores]
    assert tables[0] == tables[1] and len(tables[0]) == 200
