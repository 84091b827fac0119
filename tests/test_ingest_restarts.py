"""Second runs of the ingestion jobs against the same store repeat nothing:
catalog pages resume at the last page without duplicating ids, completed
sets are skipped, searched queries are not searched again."""

from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.operators import extract as X
from cardforge.operators import progress as P
from cardforge.plans import ingest, recrawl
from cardforge.session import fresh_workspace
from cardforge.sources.store import TableStore
from cardforge.sources.tables import table_path


def store_for(spark, folder, label, **seeds):
    return TableStore(spark, fresh_workspace(spark, label), {k: table_path(folder, v) for k, v in seeds.items()})


def state(store, source):
    log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
    return P.fold_progress(log).filter(F.col("source") == source).first()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalog_resume_without_duplicates(spark, sf001):
    store = store_for(spark, sf001, "restart-catalog", catalog="catalog_cards")
    pages = spark.read.parquet(table_path(sf001, "landed_pages"))
    first = rows(ingest.ingest_catalog_into(store, pages))
    s1 = state(store, "catalog")
    assert s1["last_page"] > 1 and s1["n_seen_ids"] > 0
    second = rows(ingest.ingest_catalog_into(store, pages))
    assert first == second
    s2 = state(store, "catalog")
    assert (s2["last_page"], s2["n_seen_ids"], s2["total_records"]) == (s1["last_page"], s1["n_seen_ids"], s1["total_records"])
    ids = [r[0] for r in second if r[0] is not None]
    assert len(ids) == len(set(ids))


def test_completed_sets_are_skipped(spark, sf001):
    store = store_for(spark, sf001, "restart-gallery", gallery="gallery_cards")
    pages = spark.read.parquet(table_path(sf001, "landed_pages"))
    first = rows(ingest.ingest_sets_into(store, pages, "gallery", "gallery", X.gallery_records))
    done = state(store, "gallery")["n_completed_sets"]
    assert done > 0
    events_before = store.read_log("crawl_events").count()
    second = rows(ingest.ingest_sets_into(store, pages, "gallery", "gallery", X.gallery_records))
    assert first == second
    assert store.read_log("crawl_events").count() == events_before


def test_searched_queries_are_not_repeated(spark, sf001):
    store = store_for(spark, sf001, "restart-searches")
    pages = spark.read.parquet(table_path(sf001, "landed_pages"))
    queue = spark.read.parquet(table_path(sf001, "search_queue"))
    pop = ingest.ingest_population_into(store, pages, queue).count()
    sold = ingest.ingest_sold_into(store, pages, queue).count()
    marked = state(store, "population")["n_seen_ids"]
    expected = queue.filter("source = 'population'").select("search_query").distinct().count()
    assert marked == expected
    assert ingest.ingest_population_into(store, pages, queue).count() == pop
    assert ingest.ingest_sold_into(store, pages, queue).count() == sold


def test_reset_twice_equals_once(spark, sf001):
    from cardforge.plans import progress

    once = rows(progress.reset_progress(spark, sf001))
    assert "market" not in {r[0] for r in once}
    store = store_for(spark, sf001, "reset-twice", crawl_events="crawl_events")
    for _ in range(2):
        log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
        store.append_log("crawl_events", P.new_events(spark, [
            {"source": "market", "kind": "reset", "event_time": None}], log))
    twice = rows(P.fold_progress(store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)))
    assert twice == once


def test_empty_market_batch_changes_nothing(spark, sf001):
    store = store_for(spark, sf001, "empty-batch", market="market_rows", crawl_events="crawl_events")
    positioned = ingest.positioned_market_records(spark.read.parquet(table_path(sf001, "landed_pages")),
                                                  spark.read.parquet(table_path(sf001, "card_sets")))
    offset = ingest.market_offset(store)
    total = positioned.count()
    assert offset >= total  # the stored offset is past every extractable record
    assert ingest.ingest_market_slice(store, positioned, offset, 100) == 0
    assert store.latest_version("market") is None and store.latest_version("crawl_events") is None
    assert ingest.market_offset(store) == offset


def test_a_stop_between_data_and_progress_repeats_nothing(spark, sf001, monkeypatch):
    pages = spark.read.parquet(table_path(sf001, "landed_pages"))
    queue = spark.read.parquet(table_path(sf001, "search_queue"))
    for ingest_into, table in ((ingest.ingest_population_into, "population"), (ingest.ingest_sold_into, "sold")):
        store = store_for(spark, sf001, f"stopped-{table}")
        with monkeypatch.context() as stopped:
            stopped.setattr(ingest, "_mark_searched", lambda *a: None)
            first = rows(ingest_into(store, pages, queue))
        assert first and rows(ingest_into(store, pages, queue)) == first


def test_resume_runs_the_sources_and_refresh_continues(spark, sf001):
    store = ingest.seeded_store(spark, sf001, "resume-test")
    before = store.read("gallery").count()
    totals = {s: state(store, s)["total_records"] for s in ("market", "gallery")}
    ran = {r["source"]: r for r in recrawl.resume_run(spark, sf001, store=store).collect()}
    assert list(ran)[0] == "market" and ran["gallery"]["records_added"] > 0
    assert store.read("gallery").count() > 0 and before > 0
    assert state(store, "market")["total_records"] == totals["market"] + ran["market"]["records_added"]
    assert state(store, "gallery")["total_records"] == totals["gallery"] + ran["gallery"]["records_added"]
    features = ingest.run_full_refresh(spark, sf001, store=store)
    growth = store.read("growth").first()
    # No market record is left to take, so the second table is as large as the first.
    assert growth["before_rows"] == growth["after_rows"] == features.count() > 0
