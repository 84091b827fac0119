"""Small rules that the given tables do not exercise; all values are made up."""

import json

from cardforge import schemas
from cardforge.functions import cleaning as C
from cardforge.plans import records
from cardforge.plans.progress import catalog_pages_to_read


def test_no_break_spaces_are_white_space(spark):
    df = spark.createDataFrame([(" Ember Fox [Shadowless] #4", "Ember Fox ", " Base")], "full string, name string, set_name string")
    row = df.select(C.listing_name("full").alias("listed"), C.card_key("name", "set_name", C.F.lit("4.0")).alias("key")).first()
    assert (row["listed"], row["key"]) == ("Ember Fox", "ember fox|base|4")


def test_union_keeps_repeated_rows(spark, sf001):
    parts = [spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in ("catalog_cards", "market_rows")]
    assert records.union_sources(spark, sf001).count() == sum(parts)


def test_slugs_become_names(spark):
    slugs = {"pokemon-base-set-2": "Base Set 2", "pokemon-amber-comet": "Amber Comet"}
    df = spark.createDataFrame([(s,) for s in slugs], "slug string")
    assert {r[0]: r[1] for r in df.select("slug", C.slug_name("slug")).collect()} == slugs


def test_catalog_walk_follows_the_size_of_its_pages(spark):
    def page(number, size):
        body = json.dumps({"totalCount": 5, "pageSize": size, "data": [{"id": f"x{number}"}]})
        return (number, "catalog", str(number), 200, body)

    events = spark.createDataFrame([], schemas.CRAWL_EVENT_SCHEMA)
    fields = "page_id long, source string, work_key string, http_status int, body string"
    for size, last in ((2, 3), (5, 1), (1, 4)):
        pages = spark.createDataFrame([page(n, size) for n in range(1, 5)], fields)
        assert sorted(r["page_no"] for r in catalog_pages_to_read(pages, events).collect()) == list(range(1, last + 1))
