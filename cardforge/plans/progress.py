"""Crawl progress jobs over the progress event log and the run log.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.operators import extract as X
from cardforge.operators import progress as P
from cardforge.operators.ordering import running_total_before
from cardforge.session import fresh_workspace
from cardforge.sources.store import TableStore
from cardforge.sources.tables import read_table, table_path

REPORT_LIMIT = 100
DAILY_BUDGET = 500
RESUME_BUDGET = 50
RESUME_ORDER = ["market", "catalog", "gallery", "articles", "population", "sold"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_events")


def fold_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current crawl state of each source, folded from the event log."""
    return P.fold_progress(_events(spark, tables_dir))


def reset_progress(spark: SparkSession, tables_dir: str, source: str = "market") -> DataFrame:
    """Forget one source's progress: append a reset event to the log (in a
    fresh store seeded with the given log) and return the folded state."""
    store = TableStore(spark, fresh_workspace(spark, "progress"),
                       seeds={"crawl_events": table_path(tables_dir, "crawl_events")})
    log = store.read_log("crawl_events")
    event = P.new_events(spark, [{"source": source, "kind": "reset", "event_time": _now()}], log)
    store.append_log("crawl_events", event)
    return P.fold_progress(store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA))


def _now():
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: records, last run to the minute and the next record range."""
    return P.progress_report(P.fold_progress(_events(spark, tables_dir)), REPORT_LIMIT)


def skip_seen_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued searches that their source has not processed yet."""
    queue = read_table(spark, tables_dir, "search_queue")
    seen = P.seen_ids(_events(spark, tables_dir))
    out = queue.join(seen, (queue["source"] == seen["source"]) & (queue["search_query"] == seen["seen_id"]), "left_anti")
    return out.select("query_id", "source", "search_query")


def skip_completed_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable gallery and article pages of sets their source has not completed."""
    pages = X.usable_pages(read_table(spark, tables_dir, "landed_pages"))
    pages = pages.filter(F.col("source").isin("gallery", "articles"))
    done = P.completed_sets(_events(spark, tables_dir))
    out = pages.join(done, ["source", "work_key"], "left_anti")
    return out.select("page_id", "source", "work_key")


def catalog_pages_to_read(pages: DataFrame, events: DataFrame) -> DataFrame:
    """Usable catalog pages a resumed crawl reads.

    The walk starts at max(1, last recorded page) and goes up one page
    number at a time; it stops before a number with no usable page or with
    no cards, and stops after the page whose number times its own page size
    reaches the listing's total count.  Instead of walking, the last page
    read is the smallest of those stopping points, found with one aggregate
    over a summary with one row per page number; repeated fetches of an
    included number are all returned."""
    state = P.fold_progress(events).filter(F.col("source") == "catalog").select("last_page").first()
    start = max(1, (state["last_page"] if state is not None else 0) or 0)
    parsed = X.usable_pages(pages, "catalog").select(
        "page_id", F.col("work_key").cast("bigint").alias("page_no"),
        F.from_json("body", X.CATALOG_PAGE_SCHEMA).alias("_p"))
    per_page = parsed.select("page_id", "page_no", F.coalesce(F.size("_p.data"), F.lit(0)).alias("_n"),
                             F.col("_p.totalCount").alias("_total"), F.col("_p.pageSize").alias("_size")).filter(F.col("page_no") >= start)
    per_no = per_page.groupBy("page_no").agg(
        F.max(F.col("_n") > 0).alias("_cards"), F.max(F.col("page_no") * F.col("_size") >= F.col("_total")).alias("_last"))
    nxt = per_no.select((F.col("page_no") - 1).alias("page_no")).withColumn("_next", F.lit(True))
    walk = per_no.join(nxt, "page_no", "left")
    candidate = F.least(
        F.when(~F.col("_cards"), F.col("page_no") - 1),
        F.when(F.col("_cards") & F.col("_last"), F.col("page_no")),
        F.when(F.col("_next").isNull(), F.col("page_no")),
    )
    bounds = walk.agg(F.min(candidate).alias("_end"), F.min("page_no").alias("_first")).first()
    if bounds is None or bounds["_first"] is None or bounds["_first"] != start or bounds["_end"] is None:
        return per_page.limit(0).select("page_id", "page_no")
    chosen = per_page.filter(F.col("page_no") <= bounds["_end"])
    return chosen.select("page_id", "page_no")


def resume_from_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog pages a resumed catalog crawl reads."""
    return catalog_pages_to_read(read_table(spark, tables_dir, "landed_pages"), _events(spark, tables_dir))


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label and ok flag for each source run."""
    return outcome_labels(read_table(spark, tables_dir, "run_log"))


def outcome_labels(runs: DataFrame) -> DataFrame:
    n = F.col("record_count")
    msg = F.coalesce(F.col("error_message"), F.lit(""))
    low = F.lower(msg)
    et = F.col("error_type")
    label = (
        F.when(F.col("success") & (n > 0), F.concat(F.lit("✓ "), n.cast("string"), F.lit(" records")))
        .when(F.col("success") & F.col("file_exists"), F.lit("✓ Already up to date"))
        .when(F.col("success"), F.lit("⚠ No data (source unavailable)"))
        .when(et == "ConnectionError", F.lit("✗ Connection failed"))
        .when(et.isin("TimeoutError", "Timeout"), F.lit("✗ Timed out"))
        .when(msg.contains("404"), F.lit("✗ 404 - endpoint changed"))
        .when(msg.contains("403") | low.contains("blocked"), F.lit("✗ Access denied"))
        .when(low.contains("timeout"), F.lit("✗ Timed out"))
        .when(low.contains("maintenance"), F.lit("✗ Under maintenance"))
        .otherwise(F.concat(F.lit("✗ "), F.substring(msg, 1, 40)))
    )
    return runs.select("run_id", "source", label.alias("label"), run_ok().alias("ok"))


def run_ok():
    """Whether a run brought records or found its file up to date."""
    ok = F.col("success") & ((F.col("record_count") > 0) | F.col("file_exists"))
    return F.coalesce(ok, F.lit(False))


def source_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, successes, failures and records of each source, and of all
    sources together in the row whose source is null."""
    runs = read_table(spark, tables_dir, "run_log").withColumn("ok", run_ok())
    totals = [
        F.count(F.lit(1)).alias("runs"),
        F.count_if("ok").alias("successes"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("record_count"))), F.lit(0)).cast("bigint").alias("records"),
        F.max(F.when(F.col("ok"), F.col("started_at"))).alias("last_success"),
    ]
    by_source = runs.groupBy("source").agg(*totals)
    return by_source.unionByName(runs.agg(*totals).withColumn("source", F.lit(None).cast("string")))


def budget_cutoff(spark: SparkSession, tables_dir: str, budget: int = DAILY_BUDGET) -> DataFrame:
    """Admit runs of each UTC day in order until their records reach the
    budget; the run that crosses it is still admitted."""
    runs = read_table(spark, tables_dir, "run_log").select(
        "run_id", "started_at", F.coalesce("record_count", F.lit(0)).alias("record_count"),
        F.to_date("started_at").alias("day"))
    summed = running_total_before(runs, ["day"], ["started_at", "run_id"], "record_count")
    return summed.select("run_id", "day", (F.col("before") < budget).alias("admitted"))
