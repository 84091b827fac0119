"""Tables in parts, and market batches that parse only the pages they need."""

import datetime as dt

from pyspark.sql import functions as F

from cardforge.operators import extract as X
from cardforge.plans import ingest
from cardforge.session import fresh_workspace
from cardforge.sources.parts import PartedTable
from cardforge.sources.store import TableStore


def contents(frame):
    return {r["id"]: r["value"] for r in frame.collect()}


def test_an_upsert_writes_only_the_parts_it_changes(spark):
    table = PartedTable(spark, fresh_workspace(spark, "parts-test"), "id", ["seq"])
    rows = spark.createDataFrame([(str(i), i, 0) for i in range(200)], "id string, value int, seq int")
    assert table.read() is None and table.prune(1) == 0
    table.upsert(rows, parts=8)
    batch = spark.createDataFrame([("7", 70, 1), ("7", 71, 2)], rows.schema)
    assert len(table.upsert(batch)) == 1 and table.upsert(batch.limit(0)) == []
    assert sum(a != b for a, b in zip(table.folders(1).values(), table.folders(2).values())) == 1
    table.upsert(batch.withColumn("value", batch.value + 1))
    want = {str(i): i for i in range(200)}
    assert contents(table.read(1)) == want and contents(table.read()) == want | {"7": 72}
    # Another object has made none of these folders and removes none.
    assert PartedTable(spark, table.root, "id", ["seq"]).prune(1) == 0
    assert table.prune(2) > 0 and table.versions() == [2, 3] and table.prune(2) == 0
    assert contents(table.read(2)) == want | {"7": 71} and contents(table.read(3)) == want | {"7": 72}


def price_page(ids):
    """A made-up price list."""
    cells = '<td class="title" title="item{0}"><a href="/item/{0}">Moss Drake #{0}</a></td><td class="used_price"><span class="js-price">$1.00</span></td>'
    return "<table>" + "".join(f"<tr>{cells.format(i)}</tr>" for i in ids) + "</table>"


def test_a_second_batch_parses_only_its_own_page(spark, monkeypatch):
    start = dt.datetime(2026, 1, 1)
    pages = spark.createDataFrame(
        [(n, "market", "https://shop.example/console/pokemon-base", "pokemon-base", 200, start + dt.timedelta(days=n), price_page(range(n * 10, n * 10 + 4))) for n in range(5)],
        "page_id long, source string, url string, work_key string, http_status int, fetched_at timestamp_ntz, body string")
    sets = spark.createDataFrame([("pokemon-base", 1)], "set_slug string, list_seq int")
    parsed, parse = [], X.market_records

    def counted(some, **options):
        parsed.append(some.count())
        return parse(some, **options)

    monkeypatch.setattr(X, "market_records", counted)
    total = parse(pages, slug_from_url=True).count()
    store = TableStore(spark, fresh_workspace(spark, "places-test"))
    taken = [ingest.ingest_next_market_records(store, pages, sets, total // 5) for _ in range(6)]
    assert total > 0 and taken == [total // 5] * 5 + [0]
    # Every page once to count its records, then one page a batch.
    assert parsed == [5, 1, 1, 1, 1, 1, 0]
    assert store.read("market").count() == total


def test_a_whole_run_parses_each_page_once(spark, monkeypatch):
    start = dt.datetime(2026, 1, 1)
    cards = '{"data": [{"id": "ju-1", "name": "Moss Drake"}, {"id": "ju-2", "name": "Fern Drake"}]}'  # made up for the test
    url = "https://shop.example/console/pokemon-base"
    pages = spark.createDataFrame(
        [(1, "market", url, "pokemon-base", 200, start, price_page(range(4))), (2, "catalog", url, "1", 200, start, cards)],
        "page_id long, source string, url string, work_key string, http_status int, fetched_at timestamp_ntz, body string")
    sets = spark.createDataFrame([("pokemon-base", 1)], "set_slug string, list_seq int")
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(page_id):
        made.add(1)
        return page_id

    for name in ("market_records", "flatten_catalog"):
        monkeypatch.setattr(X, name, lambda *a, _parse=getattr(X, name), **k: _parse(*a, **k).withColumn("page_id", counted("page_id")))
    ranks = [r["_rank"] for r in ingest.positioned_market_records(pages, sets).collect()]
    assert sorted(ranks) == [1, 2, 3, 4] and made.value == 4
    store = TableStore(spark, fresh_workspace(spark, "once-test"))
    assert ingest.ingest_catalog_into(store, pages).count() == 2 and made.value == 4 + 2
