"""Incremental ingestion: landed pages into source tables, with progress.

Every job works against a ``TableStore``: source tables are versioned
snapshots and progress is an append-only event log.  A job reads the
current versions, writes the next version of the tables it changes, and
only then appends the progress events that describe the change, so a stop
between the two repeats work on restart instead of losing it; replaying a
batch gives the same table.

The ``(spark, tables_dir)`` job functions start from a store seeded with the
folder's tables and write into a fresh folder under the checkpoint folder,
so the given tables are never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.operators import extract as X
from cardforge.operators import progress as P
from cardforge.operators import reports, star
from cardforge.operators.ordering import first_per_group, running_total_before, with_position
from cardforge.operators.stats import grade_totals
from cardforge.operators.upsert import upsert
from cardforge.plans import cards as card_jobs
from cardforge.session import fresh_workspace
from cardforge.sources.store import TableStore
from cardforge.sources.tables import read_optional, read_table, table_path

MARKET_LIMIT = 100
KEPT_VERSIONS = 3  # of a market table that many batches in a row go into
WRITTEN_AT_ONCE = 100_000  # records that consecutive market batches may share a write for, or as many as the table has
UNKNOWN_SET = 2**31 - 1
STORE_TABLES = {
    "market": "market_rows", "catalog": "catalog_cards", "gallery": "gallery_cards",
    "articles": "article_cards", "crawl_events": "crawl_events", "run_log": "run_log",
}


def seeded_store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    """A store in a fresh folder whose tables start as the folder's tables."""
    seeds = {k: table_path(tables_dir, v) for k, v in STORE_TABLES.items()}
    return TableStore(spark, fresh_workspace(spark, label), seeds)


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def number_after(rows: DataFrame, order: list, stored: DataFrame | None) -> DataFrame:
    """Give new rows ``row_seq`` values after the stored table's, in
    ``order``, so later upserts can rank stored rows by row_seq."""
    top = stored.agg(F.max("row_seq")).first()[0] if stored is not None and "row_seq" in stored.columns else None
    base = 0 if top is None else top + 1
    positioned = with_position(rows, order, "_n")
    return positioned.withColumn("row_seq", (F.col("_n") - 1 + base).cast("bigint")).drop("_n")


def _state(store: TableStore, source: str):
    log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
    if log is None:
        return None, None
    row = P.fold_progress(log).filter(F.col("source") == source).first()
    return log, row


# -- market -----------------------------------------------------------------

def positioned_market_records(pages: DataFrame, card_sets: DataFrame) -> DataFrame:
    """Every extractable market record with its 1-based position in crawl
    order: set work-list position (unknown sets last), fetch time, page, and
    position on the page.  Checkpointed before they are sorted, because a
    sort reads its input twice, so pages are parsed once."""
    recs = X.market_records(pages, slug_from_url=True).checkpoint()
    seqs = card_sets.select(F.col("set_slug").alias("_slug"), "list_seq")
    recs = recs.join(seqs, recs["set_slug"] == seqs["_slug"], "left").drop("_slug")
    recs = recs.withColumn("_g", F.coalesce(F.col("list_seq"), F.lit(UNKNOWN_SET)))
    return with_position(recs, ["_g", "fetched_at", "page_id", "pos"], "_rank")


def market_page_places(store: TableStore, pages: DataFrame, card_sets: DataFrame) -> DataFrame:
    """Usable market pages in crawl order: how many records each has, and how many lie before it.

    The counts are kept in the store, so only pages that it has not seen are parsed."""
    usable = X.usable_pages(pages, "market").select("page_id", "fetched_at", X.url_last_segment("url").alias("set_slug"))
    known = store.read_log("market_pages")
    unseen = usable if known is None else usable.join(known, "page_id", "left_anti")
    if not unseen.isEmpty():
        found = X.market_records(pages.join(unseen.select("page_id"), "page_id", "left_semi"), slug_from_url=True)
        counts = found.groupBy("page_id").agg(F.count(F.lit(1)).alias("records"))
        store.append_log("market_pages", unseen.select("page_id").join(counts, "page_id", "left").fillna(0, "records"))
        known = store.read_log("market_pages")
    elif known is None:
        return usable.select("page_id", F.lit(0).cast("bigint").alias("records"), F.lit(0).cast("bigint").alias("before"))
    placed = usable.join(known, "page_id").join(card_sets.select("set_slug", "list_seq"), "set_slug", "left")
    placed = placed.select("page_id", "fetched_at", "records", F.coalesce("list_seq", F.lit(UNKNOWN_SET)).alias("_g"), F.lit(0).alias("_all"))
    return running_total_before(placed, ["_all"], ["_g", "fetched_at", "page_id"], "records").select("page_id", "records", "before")


def market_records_between(store: TableStore, pages: DataFrame, card_sets: DataFrame, offset: int, limit: int) -> DataFrame:
    """The market records at positions ``offset+1`` to ``offset+limit`` of the crawl order; only the pages
    that hold them are parsed.  Checkpointed."""
    places = market_page_places(store, pages, card_sets)
    held = places.filter((F.col("before") < offset + limit) & (F.col("before") + F.col("records") > offset)).checkpoint()
    recs = X.market_records(pages.join(held.select("page_id"), "page_id", "left_semi"), slug_from_url=True).join(held, "page_id")
    on_page = Window.partitionBy("page_id").orderBy("pos")
    ranked = recs.withColumn("_rank", (F.col("before") + F.row_number().over(on_page)).cast("bigint"))
    return ranked.filter((F.col("_rank") > offset) & (F.col("_rank") <= offset + limit)).checkpoint()


def ingest_next_market_records(store: TableStore, pages: DataFrame, card_sets: DataFrame, limit: int) -> int:
    """Take the next ``limit`` market records after the stored offset; returns the number taken."""
    offset = market_offset(store)
    return ingest_market_slice(store, market_records_between(store, pages, card_sets, offset, limit), offset, limit)


def ingest_market_slice(store: TableStore, positioned: DataFrame, offset: int, limit: int, batches: int = 1) -> int:
    """Upsert records ``offset+1 .. offset+limit`` into the market table and
    move the market offset; returns the number of rows taken (0 writes
    nothing).

    With ``batches``, so many batches of ``limit`` records follow each other
    in one write.  Each keeps its own batch id and progress event, and the
    table is as if they had been written one by one."""
    spark = store.spark
    batch = positioned.filter((F.col("_rank") > offset) & (F.col("_rank") <= offset + limit * batches))
    taken = batch.count()
    if taken == 0:
        return 0
    stored = store.read("market")
    top = stored.agg(F.max("row_seq"), F.max("batch_id")).first() if stored is not None else (None, None)
    seq0 = (top[0] + 1) if top[0] is not None else 0
    batch_id = (top[1] + 1) if top[1] is not None else 0
    new_rows = batch.select(
        *schemas.MARKET_COLUMNS, F.expr(f"{batch_id} + (_rank - {offset + 1}) div {limit}").cast("bigint").alias("batch_id"),
        (F.col("_rank") - offset - 1 + seq0).cast("bigint").alias("row_seq"),
        F.col("fetched_at").alias("scraped_at"))
    store.upsert("market", new_rows, "pricecharting_id", ["row_seq"])
    log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
    reached = [*range(offset + limit, offset + taken, limit), offset + taken]
    events = P.new_events(spark, [{"source": "market", "kind": "set_offset", "offset_value": end, "event_time": now()}
                                  for end in reached], log)
    store.append_log("crawl_events", events)
    return taken


def market_offset(store: TableStore) -> int:
    _, row = _state(store, "market")
    return int(row["offset"]) if row is not None else 0


def ingest_market_batch(spark: SparkSession, tables_dir: str, limit: int = MARKET_LIMIT) -> DataFrame:
    """Take the next slice of market records from landed market pages, upsert
    it into the market table and advance the market offset."""
    store = seeded_store(spark, tables_dir, "ingest-market")
    ingest_next_market_records(store, read_table(spark, tables_dir, "landed_pages"), read_table(spark, tables_dir, "card_sets"), limit)
    return current_market(store)


def latest_market(store: TableStore) -> DataFrame:
    """The market table with its row order, one row per id (the stored table
    may still hold several rows of an id before its first upsert); no rows
    before the first record is taken."""
    if store.read("market") is None:
        return store.spark.createDataFrame([], schemas.struct(schemas.MARKET_FIELDS + [("row_seq", schemas.L)]))
    cols = schemas.MARKET_COLUMNS + ["batch_id", "row_seq", "scraped_at"]
    kept = store.parted("market").read()
    if kept is not None:  # An upsert has left one row per id.
        return kept.select(*cols)
    return upsert(None, store.read("market").select(*cols), "pricecharting_id", cols, ["row_seq"], ["row_seq"])


def current_market(store: TableStore) -> DataFrame:
    """The market table's record columns, one row per id."""
    return latest_market(store).select(*schemas.MARKET_COLUMNS)


def drain_backlog(spark: SparkSession, tables_dir: str, limit: int = MARKET_LIMIT) -> DataFrame:
    """Repeat market batches until one takes no row, then report the number
    of batches, the final offset and the market table's size.

    Each write takes in about as many records as the table has, so the cost
    grows with the backlog and not with its square.  A stopped run resumes
    after the last write."""
    store = seeded_store(spark, tables_dir, "drain")
    positioned = positioned_market_records(read_table(spark, tables_dir, "landed_pages"),
                                           read_table(spark, tables_dir, "card_sets"))
    offset = market_offset(store)
    iterations = 0
    while True:
        stored = store.read("market")
        size = max(WRITTEN_AT_ONCE, stored.count() if stored is not None else 0)
        taken = ingest_market_slice(store, positioned, offset, limit, max(1, size // limit))
        if taken == 0:
            break
        iterations += -(-taken // limit)
        offset += taken
        store.parted("market").prune(KEPT_VERSIONS)
    rows = current_market(store).agg(F.count(F.lit(1)).cast("bigint").alias("table_rows"))
    return rows.select(F.lit(iterations).cast("bigint").alias("iterations"),
                       F.lit(offset).cast("bigint").alias("final_offset"), "table_rows")


# -- catalog ----------------------------------------------------------------

def ingest_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten landed catalog pages from the last recorded page on, skip ids
    already seen, upsert into the catalog table and record progress."""
    store = seeded_store(spark, tables_dir, "ingest-catalog")
    return ingest_catalog_into(store, read_table(spark, tables_dir, "landed_pages"))


def ingest_catalog_into(store: TableStore, pages: DataFrame) -> DataFrame:
    """The catalog ingestion against a store; returns the catalog table."""
    log, row = _state(store, "catalog")
    start = max(1, int(row["last_page"]) if row is not None else 0)
    flat = X.flatten_catalog(X.catalog_cards_json(pages)).withColumn("page_no", F.col("work_key").cast("bigint"))
    flat = flat.filter(F.col("page_no") >= start)
    if log is not None:
        seen = P.seen_ids(log, "catalog").select(F.col("seen_id").alias("id"), F.lit(True).alias("_seen"))
        flat = flat.join(seen, "id", "left")
    else:
        flat = flat.withColumn("_seen", F.lit(None).cast("boolean"))
    # Seen cards are kept until their pages are recorded, so pages are parsed once.
    flat = flat.checkpoint(eager=True)
    fresh = flat.filter(F.col("_seen").isNull())

    cols = schemas.CATALOG_COLUMNS
    stored = store.read("catalog")
    stored_rows = stored.select(*cols, "row_seq") if stored is not None else None
    new_rows = number_after(fresh.select(*cols, "page_no", "fetched_at", "page_id", "pos"),
                            ["page_no", "fetched_at", "page_id", "pos"], stored).select(*cols, "row_seq")
    keyed_new = new_rows.filter(F.col("id").isNotNull())
    keyed_old = stored_rows.filter(F.col("id").isNotNull()) if stored_rows is not None else None
    table = upsert(keyed_old, keyed_new, "id", cols + ["row_seq"], ["row_seq"], ["row_seq"])
    nulls = new_rows.filter(F.col("id").isNull())
    if stored_rows is not None:
        nulls = stored_rows.filter(F.col("id").isNull()).unionByName(nulls)
    store.write_snapshot("catalog", table.unionByName(nulls))

    # One update event per page read: its new records, their ids, its number.
    per_page = flat.select("page_id", "page_no", "fetched_at").distinct().join(
        fresh.groupBy("page_id").agg(F.count(F.lit(1)).alias("records_added"),
                                     F.collect_list("id").alias("seen_ids")), "page_id", "left")
    per_page = per_page.select(
        F.lit("catalog").alias("source"), F.lit("update").alias("kind"),
        F.coalesce("records_added", F.lit(0)).alias("records_added"),
        F.col("page_no").alias("last_page"),
        F.coalesce("seen_ids", F.array().cast("array<string>")).alias("seen_ids"),
        "page_id", "fetched_at").checkpoint()
    if not per_page.isEmpty():
        store.append_log("crawl_events", P.as_events(per_page, ["last_page", "fetched_at", "page_id"], log, now()))
    return store.read("catalog").select(*cols)


# -- gallery and articles ---------------------------------------------------

def ingest_sets_into(store: TableStore, pages: DataFrame, source: str, table: str, records) -> DataFrame:
    """Gallery or article ingestion against a store: pages of sets not yet
    completed, upserted by card id; sets that gave rows are recorded as
    completed.  Returns the source's table."""
    log, _ = _state(store, source)
    if log is not None:
        done = P.completed_sets(log, source).select("work_key")
        pages = pages.join(done.withColumn("_done", F.lit(True)), "work_key", "left").filter(
            (F.col("source") != source) | F.col("_done").isNull()).drop("_done")
    recs = records(pages).checkpoint(eager=True)
    cols = schemas.GALLERY_COLUMNS if source == "gallery" else schemas.ARTICLE_COLUMNS
    stored = store.read(table)
    stored_rows = stored.select(*cols, "row_seq") if stored is not None else None
    new_rows = number_after(recs, ["fetched_at", "page_id", "pos"], stored).select(*cols, "row_seq")
    store.write_snapshot(table, upsert(stored_rows, new_rows, "card_id", cols + ["row_seq"], ["row_seq"], ["row_seq"]))
    done_now = recs.groupBy("work_key").agg(F.count(F.lit(1)).alias("records_added"),
                                            F.min("fetched_at").alias("_first"))
    events = done_now.select(F.lit(source).alias("source"), F.lit("update").alias("kind"), "records_added",
                             F.col("work_key").alias("completed_set"), "_first")
    if not events.isEmpty():
        store.append_log("crawl_events", P.as_events(events, ["_first", "completed_set"], log, now()))
    return store.read(table).select(*cols)


def ingest_gallery_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gallery cards of sets not yet completed, upserted; sets that gave rows
    are recorded as completed."""
    store = seeded_store(spark, tables_dir, "ingest-gallery")
    return ingest_sets_into(store, read_table(spark, tables_dir, "landed_pages"), "gallery", "gallery", X.gallery_records)


def ingest_article_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article cards of sets not yet completed, upserted; sets that gave rows
    are recorded as completed."""
    card_sets = read_table(spark, tables_dir, "card_sets")
    store = seeded_store(spark, tables_dir, "ingest-articles")
    return ingest_sets_into(store, read_table(spark, tables_dir, "landed_pages"), "articles", "articles",
                            lambda p: X.article_records(p, card_sets))


# -- population and sold searches -------------------------------------------

def _pending_queries(store: TableStore, queue: DataFrame, source: str):
    log, _ = _state(store, source)
    q = queue.filter(F.col("source") == source)
    if log is not None:
        seen = P.seen_ids(log, source).select(F.col("seen_id").alias("search_query"))
        q = q.join(seen, "search_query", "left_anti")
    ident = q.groupBy("search_query").agg(
        F.min_by(F.struct("card_name", "set_name", "card_number"), "query_id").alias("_id"),
        F.min("query_id").alias("query_id"))
    return log, ident


def _pages_of(pages: DataFrame, pending: DataFrame) -> DataFrame:
    """The pages of pending searches, chosen before any page is parsed."""
    return pages.join(pending.select(F.col("search_query").alias("work_key")), "work_key", "left_semi")


def _append_new(store: TableStore, table: str, rows: DataFrame, position: str) -> None:
    """Append rows whose search, page and position the table has not yet, so
    a run repeated after a stop before its progress adds nothing twice."""
    stored = store.read_log(table)
    key = ["search_query", "page_id", position]
    store.append_log(table, rows if stored is None else rows.join(stored.select(*key), key, "left_anti").select(*rows.columns))


def _mark_searched(store: TableStore, log, queries: DataFrame, source: str) -> None:
    events = queries.select(F.lit(source).alias("source"), F.lit("update").alias("kind"),
                            F.array("search_query").alias("seen_ids"), "query_id")
    if not events.isEmpty():
        store.append_log("crawl_events", P.as_events(events, ["query_id"], log, now()))


def ingest_population_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population pages of queued searches not yet done, as graded-count
    rows appended to the population table; every processed search is
    recorded as seen."""
    store = seeded_store(spark, tables_dir, "ingest-population")
    return ingest_population_into(store, read_table(spark, tables_dir, "landed_pages"),
                                  read_table(spark, tables_dir, "search_queue"))


def ingest_population_into(store: TableStore, pages: DataFrame, queue: DataFrame) -> DataFrame:
    """Population ingestion against a store; returns the population table."""
    log, pending = _pending_queries(store, queue, "population")
    pending = pending.checkpoint(eager=True)
    rows = X.population_rows(_pages_of(pages, pending))
    counted = grade_totals(rows).select(
        "search_query", "page_id", "row_pos", "card_name",
        F.col("total").alias("psa_population_total"), F.col("grade_10").alias("psa_population_grade_10"),
        F.col("grade_9").alias("psa_population_grade_9"), F.col("grade_8").alias("psa_population_grade_8"),
        F.col("grade_7").alias("psa_population_grade_7"), "data_source")
    _append_new(store, "population", counted, "row_pos")
    _mark_searched(store, log, pending, "population")
    return store.read_log("population")


def ingest_sold_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold-listing pages of queued searches not yet done (estimates only
    for searches with no valid sold row), appended as sold prices; every
    processed search is recorded as seen."""
    store = seeded_store(spark, tables_dir, "ingest-sold")
    return ingest_sold_into(store, read_table(spark, tables_dir, "landed_pages"),
                            read_table(spark, tables_dir, "search_queue"))


def ingest_sold_into(store: TableStore, pages: DataFrame, queue: DataFrame) -> DataFrame:
    """Sold-listing ingestion against a store; returns the sold table."""
    log, pending = _pending_queries(store, queue, "sold")
    pending = pending.checkpoint(eager=True)
    wanted = _pages_of(pages, pending)
    sold = X.sold_listing_rows(wanted).checkpoint(eager=True)
    has_sold = sold.select("search_query").distinct()
    est = X.estimate_rows(wanted).join(has_sold, "search_query", "left_anti")
    rows = sold.unionByName(est).join(pending, "search_query").select(
        "search_query", "page_id", "item_pos", F.col("_id.card_name").alias("card_name"),
        F.col("_id.set_name").alias("set_name"), "listing_title", "sold_price", "data_source")
    _append_new(store, "sold", rows, "item_pos")
    _mark_searched(store, log, pending, "sold")
    return store.read_log("sold")


def latest_by_place(stored: DataFrame | None, taken: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The last whole record of each place on a result page: later fetches beat earlier ones, and all beat
    stored rows.  Records with a null in ``key`` all stay, and ``row_seq`` keeps that order."""
    rows = taken.select(*columns, F.struct(F.lit(1).alias("taken"), F.col("page_id").alias("page")).alias("_order"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns, F.struct(F.lit(0).alias("taken"), F.col("row_seq").alias("page")).alias("_order")))
    whole = " AND ".join(f"{c} IS NOT NULL" for c in key)
    kept = first_per_group(rows.filter(whole), key, ["_order"], [*columns, "_order"], last=True).unionByName(rows.filter(f"NOT ({whole})"))
    # New records follow all stored ones.
    return kept.withColumn("row_seq", F.col("_order.taken") * F.lit(1 << 62) + F.col("_order.page")).drop("_order")


def gathered_tables(store: TableStore, tables_dir: str) -> dict[str, DataFrame]:
    """The record tables with everything that ingestion has added to them, by table name.

    A table that it has not touched is left out, or is as the store was given it."""
    spark = store.spark
    tables = {"catalog_cards": store.read("catalog"), "gallery_cards": store.read("gallery"), "article_cards": store.read("articles"),
              "market_rows": latest_market(store)}
    searched, found = store.read_log("population"), store.read_log("sold")
    if searched is not None:
        grades = read_optional(spark, tables_dir, "grade_rows")
        names = {"psa_population_total": "total", **{f"psa_population_grade_{g}": f"grade_{g}" for g in (10, 9, 8, 7)}}
        tables["grade_rows"] = latest_by_place(
            grade_totals(grades) if grades is not None else None, searched.withColumnsRenamed(names),
            ["search_query", "row_pos"], ["search_query", "row_pos", *names.values()])
    if found is not None:
        listings = read_optional(spark, tables_dir, "sold_listings")
        tables["sold_listings"] = latest_by_place(
            listings.withColumn("sold_price", F.lit(None).cast("double")) if listings is not None else None,
            found.withColumn("price_text", F.lit(None).cast("string")),
            ["search_query", "data_source", "item_pos"],
            ["search_query", "data_source", "item_pos", "listing_title", "price_text", "sold_price"])
    return {name: df for name, df in tables.items() if df is not None}


# -- star tables, features and whole runs -----------------------------------

def write_star_tables(store: TableStore, merged: DataFrame) -> None:
    """Write card_master, card_attributes and card_pricing from one merged
    table, so all three hold the same rows in the same order (ord)."""
    store.write_snapshot("card_master", star.card_master(merged))
    store.write_snapshot("card_attributes", star.card_attributes(merged))
    store.write_snapshot("card_pricing", star.card_pricing(merged))


def normalize_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the present sources and write the three star tables; returns
    card_master as written."""
    store = TableStore(spark, fresh_workspace(spark, "normalize"))
    write_star_tables(store, card_jobs.merged_table(spark, tables_dir, images=False))
    return store.read("card_master")


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table and its quality report (rows, mean
    completeness, priced rows); return the feature table as written."""
    store = TableStore(spark, fresh_workspace(spark, "features"))
    store.write_snapshot("features", card_jobs.feature_table(spark, tables_dir))
    store.write_snapshot("feature_quality", reports.feature_quality(store.read("features")))
    return store.read("features")


def run_full_refresh(spark: SparkSession, tables_dir: str, skip_ingest: bool = False,
                     store: TableStore | None = None, positioned: DataFrame | None = None,
                     limit: int = MARKET_LIMIT) -> DataFrame:
    """Ingest the next market batch of ``limit`` records (unless skipped), merge, write the star
    tables and the feature table, and report; returns the feature table.

    Given the store of an earlier run, it continues from that run's market
    table and offset and reports growth against that run's feature table.
    Given ``positioned`` market records, it parses no page."""
    store = store or seeded_store(spark, tables_dir, "refresh")
    runs = []
    if not skip_ingest:
        def take() -> int:
            if positioned is not None:
                return ingest_market_slice(store, positioned, market_offset(store), limit)
            return ingest_next_market_records(
                store, read_table(spark, tables_dir, "landed_pages"), read_table(spark, tables_dir, "card_sets"), limit)

        runs.append(attempt("market", take))
    merged = card_jobs.merged_table(spark, tables_dir, images=False, tables=None if skip_ingest else gathered_tables(store, tables_dir))
    write_star_tables(store, merged)
    features = star.features_from_star(store.read("card_master"), store.read("card_attributes"),
                                       store.read("card_pricing"), card_jobs.AS_OF)
    previous = store.read("features")
    store.write_snapshot("features", features)
    current = store.read("features")
    store.write_snapshot("feature_quality", reports.feature_quality(current))
    store.write_snapshot("growth", growth(previous, current))
    if runs:
        record_runs(store, runs)
    return current


def refresh_series(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """A crawl from nothing, refreshed several times in a row.

    The market table, progress and feature table start empty and pass from run
    to run; market pages are parsed once for all of them.  Returns per run the
    records it took, the offset it reached, and the feature rows before and after."""
    store = TableStore(spark, fresh_workspace(spark, "series"))
    positioned = positioned_market_records(read_table(spark, tables_dir, "landed_pages"),
                                           read_table(spark, tables_dir, "card_sets"))
    rows, offset = [], 0
    for run_no in range(1, runs + 1):
        run_full_refresh(spark, tables_dir, store=store, positioned=positioned)
        reached = market_offset(store)
        rows.append((run_no, reached - offset, reached, *store.read("growth").select("before_rows", "after_rows", "added").first()))
        offset = reached
    return spark.createDataFrame(rows, "run_no int, records_taken bigint, new_offset bigint, before_rows bigint, "
                                       "after_rows bigint, added bigint")


def growth(previous: DataFrame | None, current: DataFrame) -> DataFrame:
    """Feature rows before and after a run and the difference (one row)."""
    before = previous.select(F.lit(0).alias("_after")) if previous is not None else None
    now = current.select(F.lit(1).alias("_after"))
    stacked = now if before is None else before.unionByName(now)
    agg = stacked.agg(F.count_if(F.col("_after") == 0).cast("bigint").alias("before_rows"),
                      F.count_if(F.col("_after") == 1).cast("bigint").alias("after_rows"))
    return agg.withColumn("added", F.col("after_rows") - F.col("before_rows"))


def attempt(source: str, run: Callable[[], int]) -> tuple:
    """Run one source and describe how it went: source, start, end, success, records, error type and message.

    A failing source is recorded, and the run goes on."""
    started = now()
    try:
        taken = run()
        return source, started, now(), True, taken, None, None
    except Exception as exc:
        return source, started, now(), False, 0, type(exc).__name__, str(exc)


def record_runs(store: TableStore, runs: list[tuple]) -> None:
    """Append one run-log row per source run of this job."""
    spark = store.spark
    log = store.read_log("run_log")
    top = log.agg(F.max("run_id")).first()[0] if log is not None else None
    base = 0 if top is None else top + 1
    rows = [(base + i, source, start, end, ok, n, True, error, message)
            for i, (source, start, end, ok, n, error, message) in enumerate(runs)]
    schema = "run_id bigint, source string, started_at timestamp_ntz, finished_at timestamp_ntz, success boolean, " \
             "record_count bigint, file_exists boolean, error_type string, error_message string"
    store.append_log("run_log", spark.createDataFrame(rows, schema))
