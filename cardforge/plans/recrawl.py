"""Runs of all six sources into one store, resumed or from their first page on, and the features of all it took in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.operators import extract as X
from cardforge.operators import progress as P
from cardforge.operators import star
from cardforge.plans import cards as card_jobs
from cardforge.plans import ingest
from cardforge.sources.store import TableStore
from cardforge.sources.tables import read_table

RECORD_BUDGET = 50


def write_features(store: TableStore, tables_dir: str) -> DataFrame:
    """Merge everything the store has taken in, write the star tables and the feature table, and return the latter."""
    ingest.write_star_tables(store, card_jobs.merged_table(store.spark, tables_dir, images=False, tables=ingest.gathered_tables(store, tables_dir)))
    store.write_snapshot("features", star.features_from_star(
        store.read("card_master"), store.read("card_attributes"), store.read("card_pricing"), card_jobs.AS_OF))
    return store.read("features")


def source_runs(store: TableStore, tables_dir: str, limit: int | None) -> dict[str, Callable[[], int]]:
    """The ingestion of each source in running order; each returns how many records it added.

    Of market records at most ``limit`` are taken, or all that are left."""
    spark = store.spark
    landed, card_sets = read_table(spark, tables_dir, "landed_pages"), read_table(spark, tables_dir, "card_sets")
    queue = read_table(spark, tables_dir, "search_queue")

    def market() -> int:
        if limit is not None:
            return ingest.ingest_next_market_records(store, landed, card_sets, limit)
        records = ingest.positioned_market_records(landed, card_sets)
        return ingest.ingest_market_slice(store, records, ingest.market_offset(store), records.count())

    def recorded(source: str, run) -> int:
        """Records that the run's own progress events report."""
        start = P.next_event_id(store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA))
        run()
        log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
        if log is None:
            return 0
        new = log.filter((F.col("source") == source) & (F.col("event_id") >= start))
        return int(new.agg(F.sum("records_added")).first()[0] or 0)

    def appended(table: str, run) -> int:
        before = store.read_log(table)
        return -(before.count() if before is not None else 0) + run().count()

    return {
        "market": market,
        "catalog": lambda: recorded("catalog", lambda: ingest.ingest_catalog_into(store, landed)),
        "gallery": lambda: recorded("gallery", lambda: ingest.ingest_sets_into(store, landed, "gallery", "gallery", X.gallery_records)),
        "articles": lambda: recorded("articles", lambda: ingest.ingest_sets_into(
            store, landed, "articles", "articles", lambda p: X.article_records(p, card_sets))),
        "population": lambda: appended("population", lambda: ingest.ingest_population_into(store, landed, queue)),
        "sold": lambda: appended("sold", lambda: ingest.ingest_sold_into(store, landed, queue)),
    }


def resume_run(spark: SparkSession, tables_dir: str, budget: int = RECORD_BUDGET,
               store: TableStore | None = None, limit: int = ingest.MARKET_LIMIT) -> DataFrame:
    """Run each source's own ingestion once more from its stored progress.

    Sources come in a fixed order; one is admitted while those before it added
    fewer than ``budget`` records together, and then runs whole.  Returns what
    each admitted source added and its offset before and after.  The star and
    feature tables are rebuilt from everything the store has then."""
    store = store or ingest.seeded_store(spark, tables_dir, "resume")

    def offset(source: str) -> int:
        log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
        row = P.fold_progress(log).filter(F.col("source") == source).first() if log is not None else None
        return int(row["offset"] or 0) if row is not None else 0

    admitted, total = [], 0
    for source, run in source_runs(store, tables_dir, limit).items():
        if total >= budget:
            break
        old = offset(source)
        added = run()
        admitted.append((source, added, old, offset(source)))
        total += added
    write_features(store, tables_dir)
    return spark.createDataFrame(admitted, "source string, records_added bigint, old_offset bigint, new_offset bigint")


def recrawl_all_sources(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Read the pages of all six sources from the first to the last and build the features of what is known then.

    Progress starts anew, and stored records stay unless the pages have a later one.  A source that fails,
    or whose pages hold no record, keeps its stored records; how each source fared is in the run log."""
    store = store or ingest.seeded_store(spark, tables_dir, "recrawl")
    log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
    store.append_log("crawl_events", P.new_events(spark, [{"kind": "reset", "event_time": ingest.now()}], log))
    ingest.record_runs(store, [ingest.attempt(source, run) for source, run in source_runs(store, tables_dir, None).items()])
    return write_features(store, tables_dir)
