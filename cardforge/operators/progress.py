"""Crawl progress kept as an append-only event log.

Event kinds: ``update`` (records added, last record id, last page, a
completed set, seen ids), ``set_offset`` (moves the record cursor and sets
the record total to it) and ``reset`` (forgets a source, or every source
when the source is null).  The log is ordered by ``event_id``; event times
can be late and never decide the order.

The fold is a few aggregations over the log, never a per-event loop: the
first finds, per source, the last reset and the last offset event; the
others sum, count and pick the latest values after them.  All aggregate
partially before a shuffle, so one busy source does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardforge import schemas


def live_events(events: DataFrame) -> DataFrame:
    """Events of each source that come after its last reset, tagged with the
    id of the source's last offset event.

    One aggregate finds both ids; its result has one row per source, so it is
    broadcast and the log itself is not shuffled."""
    def last(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("event_id")))

    marks = events.groupBy("source").agg(last("reset").alias("_reset"), last("set_offset").alias("_last_offset_id"))
    # A reset without a source holds for every source.
    marks = marks.agg(F.max(F.when(F.col("source").isNull(), F.col("_reset"))).alias("_all"),
                      F.collect_list(F.struct("source", "_reset", "_last_offset_id")).alias("_marks"))
    marks = marks.select("_all", F.inline("_marks")).select(
        "source", "_last_offset_id", F.coalesce(F.greatest("_reset", "_all"), F.lit(-1)).alias("_cut"))
    live = events.filter(F.col("source").isNotNull() & (F.col("kind") != "reset")).join(F.broadcast(marks), "source")
    return live.filter(F.col("event_id") > F.col("_cut")).withColumn(
        "_last_offset_id", F.when(F.col("_last_offset_id") > F.col("_cut"), F.col("_last_offset_id"))).drop("_cut")


def fold_progress(events: DataFrame) -> DataFrame:
    """Current crawl state per source with an event after its last reset."""
    live = live_events(events)
    is_update = F.col("kind") == "update"
    after_offset = F.col("event_id") > F.coalesce(F.col("_last_offset_id"), F.lit(-1))
    rid = F.when(is_update & F.col("last_record_id").isNotNull() & (F.col("last_record_id") != ""),
                 F.col("event_id"))
    page = F.when(is_update & F.col("last_page").isNotNull(), F.col("event_id"))
    state = live.groupBy("source").agg(
        F.max_by("offset_value", F.when(F.col("kind") == "set_offset", F.col("event_id"))).alias("_offset"),
        F.sum(F.when(is_update & after_offset, F.coalesce("records_added", F.lit(0)))).alias("_added"),
        F.max_by("last_record_id", rid).alias("last_record_id"),
        F.max_by("last_page", page).alias("_page"),
        F.max_by("event_time", F.col("event_id")).alias("last_run"),
    )
    # Completed sets and seen ids are counted together, each distinct value once.
    done = live.filter(is_update).select("source", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("is_set"), F.nullif("completed_set", F.lit("")).alias("value"))),
        F.transform(F.coalesce("seen_ids", F.array().cast("array<string>")),
                    lambda i: F.struct(F.lit(False).alias("is_set"), i.alias("value"))))).alias("_d"))
    done = done.select("source", "_d.*").filter(F.col("value").isNotNull()).distinct().groupBy("source").agg(
        F.count_if("is_set").alias("n_completed_sets"), F.count_if(~F.col("is_set")).alias("n_seen_ids"))
    out = state.join(F.broadcast(done), "source", "left")
    offset = F.coalesce(F.col("_offset"), F.lit(0)).cast("bigint")
    return out.select(
        "source",
        (offset + F.coalesce(F.col("_added"), F.lit(0))).cast("bigint").alias("total_records"),
        offset.alias("offset"),
        "last_record_id",
        F.coalesce(F.col("_page"), F.lit(0)).cast("bigint").alias("last_page"),
        F.coalesce(F.col("n_completed_sets"), F.lit(0)).cast("bigint").alias("n_completed_sets"),
        F.coalesce(F.col("n_seen_ids"), F.lit(0)).cast("bigint").alias("n_seen_ids"),
        F.col("last_run"),
    )


def completed_sets(events: DataFrame, source: str | None = None) -> DataFrame:
    """(source, set) pairs recorded as completed after each source's last reset."""
    live = live_events(events).filter(
        (F.col("kind") == "update") & F.col("completed_set").isNotNull() & (F.col("completed_set") != ""))
    if source is not None:
        live = live.filter(F.col("source") == source)
    return live.select("source", F.col("completed_set").alias("work_key")).distinct()


def seen_ids(events: DataFrame, source: str | None = None) -> DataFrame:
    """(source, id) pairs recorded as processed after each source's last reset."""
    live = live_events(events).filter(F.col("kind") == "update")
    if source is not None:
        live = live.filter(F.col("source") == source)
    ids = live.select("source", F.explode("seen_ids").alias("seen_id")).filter(F.col("seen_id").isNotNull())
    return ids.distinct()


def progress_report(state: DataFrame, limit: int = 100) -> DataFrame:
    """Per source: records, last run to the minute or 'never', next range."""
    last = F.when(F.col("last_run").isNull(), F.lit("never")).otherwise(
        F.date_format("last_run", "yyyy-MM-dd'T'HH:mm"))
    return state.select(
        "source", "total_records", last.alias("last_run_text"),
        (F.col("offset") + 1).cast("bigint").alias("next_from"),
        (F.col("offset") + limit).cast("bigint").alias("next_to"),
    )


def new_events(spark, rows: list[dict], first_id_from: DataFrame | None) -> DataFrame:
    """Build progress events numbered after the highest id of an existing log.

    ``rows`` hold a few events per job run (never data-sized), so they are
    created on the driver; ids continue the log's numbering."""
    base = 0
    if first_id_from is not None:
        top = first_id_from.agg(F.max("event_id")).first()[0]
        base = (top + 1) if top is not None else 0
    full = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in schemas.CRAWL_EVENT_SCHEMA.fields}
        rec.update(r)
        rec["event_id"] = base + i
        if rec.get("seen_ids") is None:
            rec["seen_ids"] = []
        full.append(rec)
    return spark.createDataFrame(full, schemas.CRAWL_EVENT_SCHEMA)


def next_event_id(log: DataFrame | None) -> int:
    """The id after the highest id of the log (0 for an empty log)."""
    if log is None:
        return 0
    top = log.agg(F.max("event_id")).first()[0]
    return 0 if top is None else top + 1


def as_events(df: DataFrame, order, log: DataFrame | None, event_time) -> DataFrame:
    """Turn rows holding event fields into log rows numbered after the log's
    highest id, in ``order``.  Missing fields are null; seen_ids defaults to
    an empty list."""
    from cardforge.operators.ordering import with_position
    base = next_event_id(log)
    cols = {}
    for f in schemas.CRAWL_EVENT_SCHEMA.fields:
        if f.name == "event_id":
            continue
        if f.name in df.columns:
            cols[f.name] = F.col(f.name).cast(f.dataType)
        elif f.name == "seen_ids":
            cols[f.name] = F.array().cast(f.dataType)
        elif f.name == "event_time":
            cols[f.name] = F.lit(event_time).cast(f.dataType)
        else:
            cols[f.name] = F.lit(None).cast(f.dataType)
    positioned = with_position(df, order, "_n")
    out = positioned.select(((F.col("_n") - 1) + F.lit(base)).cast("bigint").alias("event_id"),
                            *[c.alias(n) for n, c in cols.items()])
    return out.select(*[f.name for f in schemas.CRAWL_EVENT_SCHEMA.fields])
