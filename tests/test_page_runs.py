"""Whole runs over made-up pages: refreshes in a row, and tables built from pages alone."""

import datetime as dt

import pytest

from cardforge import schemas
from cardforge.plans import ingest, rebuild
from cardforge.session import fresh_workspace
from test_merge_cases import T0, price_page, write

PAGE_FIELDS = [("page_id", schemas.L), ("source", schemas.S), ("url", schemas.S), ("work_key", schemas.S),
               ("http_status", schemas.I), ("fetched_at", schemas.T.TimestampType()), ("body", schemas.S)]
SET_FIELDS = [("set_slug", schemas.S), ("set_name", schemas.S), ("set_code", schemas.S), ("series", schemas.S),
              ("release_date", schemas.S), ("printed_total", schemas.I), ("list_seq", schemas.I)]
QUEUE_FIELDS = [("query_id", schemas.L), ("source", schemas.S), ("search_query", schemas.S), ("card_name", schemas.S),
                ("set_name", schemas.S), ("card_number", schemas.S), ("queued_at", schemas.T.TimestampType())]


def page(page_id, ids, slug="pokemon-jungle", status=200, hours=0):
    return (page_id, "market", f"https://prices.example.test/console/{slug}", slug, status, T0 + dt.timedelta(hours=hours), price_page(ids))


@pytest.fixture()
def tables(spark):
    def build(pages):
        folder = fresh_workspace(spark, "test-pages")
        write(spark, folder, "landed_pages", pages, PAGE_FIELDS)
        write(spark, folder, "card_sets", [("pokemon-jungle", "Jungle", "JU", "Base", None, 64, 1)], SET_FIELDS)
        write(spark, folder, "search_queue", [], QUEUE_FIELDS)
        return folder
    return build


def test_refreshes_continue_from_each_other(spark, tables):
    rows = [tuple(r)[:3] for r in ingest.refresh_series(spark, tables([page(1, range(130))])).collect()]
    assert rows == [(1, 100, 100), (2, 30, 130), (3, 0, 130)]


def test_rebuild_reads_only_the_newest_usable_page(spark, tables):
    newest = page(5, range(3), hours=2)
    others = [page(9, range(40, 60)), page(4, range(70, 80), hours=2), page(10, range(90, 99), status=500, hours=9)]
    alone, among = (sorted(map(str, rebuild.rebuild_from_pages(spark, tables(p)).collect())) for p in ([newest], [newest, *others]))
    assert alone == among and len(alone) == 1 and "'pc_0'" in alone[0]
