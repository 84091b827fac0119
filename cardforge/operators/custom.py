"""User-defined record sources.

A source is described by its fields, the record id, and a mapping from the
common card layout to expressions over those fields.  Its records come from
landed pages, through a page picker (the same kind of function the built-in
sources use: page body in, raw field tuples out), or from a feed table.
With that, a source gets what the built-in ones get: resumable batches with
upserts and progress, and a place in the merge after the market, where it
adds cards whose key no earlier source has and fills in missing prices.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.functions.cleaning import canonical_number, null_tokens
from cardforge.operators import extract as X
from cardforge.operators import progress as P
from cardforge.operators.ordering import with_position
from cardforge.operators.upsert import upsert
from cardforge.sources.store import TableStore


@dataclass
class CustomSource:
    name: str  # the pages' ``source`` value, the progress source and the table name
    picker: Callable[[str], list[tuple]] | None  # None for a source fed by a table
    fields: list[tuple]  # (name, Spark type) of each record, in order
    id_column: str
    mapping: dict[str, Column | str] = field(default_factory=dict)  # common column -> expression

    def __post_init__(self):
        # Ship the picker's module with the tasks, so executors need not be
        # able to import the user's code.
        module = sys.modules.get(getattr(self.picker, "__module__", ""), None)
        if module is not None and module.__name__ != "__main__" and hasattr(module, "__file__"):
            cloudpickle.register_pickle_by_value(module)

    def records(self, pages: DataFrame) -> DataFrame:
        """Records of the source's usable pages with page_id, fetched_at and
        the picker's fields."""
        usable = X.usable_pages(pages, self.name)
        return X.pick_records(usable, self.picker, ["page_id", "fetched_at"], self.fields)

    def adapt(self, records: DataFrame) -> DataFrame:
        """Records in the common card layout with the market's price columns
        (plus row_seq when present), cleaned like the built-in sources:
        missing-value texts are null, all-digit numbers lose leading zeros."""
        cols = []
        for n, t in schemas.COMMON_FIELDS + schemas.MARKET_EXTRA_FIELDS:
            expr = self.mapping.get(n)
            expr = F.col(expr) if isinstance(expr, str) else expr
            value = F.lit(None).cast(t) if expr is None else expr.cast(t)
            if expr is not None and t == schemas.S:
                value = null_tokens(value)
            cols.append((canonical_number(value) if n == "card_number" else value).alias(n))
        keep = [F.col("row_seq")] if "row_seq" in records.columns else []
        return records.select(*cols, *keep)


def ingest_custom_batch(store: TableStore, pages: DataFrame, source: CustomSource, offset: int, limit: int) -> int:
    """Upsert records ``offset+1 .. offset+limit`` of the source (in fetch
    order: fetched_at, page_id, position on the page) into its table, then
    move its offset; returns the number taken."""
    recs = source.records(pages)
    order = ["fetched_at", "page_id"] + [n for n, _ in source.fields[:1]]
    positioned = with_position(recs, order, "_rank")
    batch = positioned.filter((F.col("_rank") > offset) & (F.col("_rank") <= offset + limit))
    taken = batch.count()
    if taken == 0:
        return 0
    cols = [n for n, _ in source.fields]
    stored = store.read(source.name)
    seq0 = 0
    if stored is not None:
        top = stored.agg(F.max("row_seq")).first()[0]
        seq0 = 0 if top is None else top + 1
    new_rows = batch.select(*cols, (F.col("_rank") - offset - 1 + seq0).cast("bigint").alias("row_seq"))
    table = upsert(stored.select(*cols, "row_seq") if stored is not None else None, new_rows,
                   source.id_column, cols + ["row_seq"], ["row_seq"], ["row_seq"])
    store.write_snapshot(source.name, table)
    log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.append_log("crawl_events", P.new_events(store.spark, [
        {"source": source.name, "kind": "set_offset", "offset_value": offset + taken, "event_time": now}], log))
    return taken


def ingest_feed_batch(store: TableStore, feed: DataFrame, source: CustomSource, limit: int) -> int:
    """Upsert the next rows of a feed table into the source's table, then
    move its offset; returns the number taken.

    The offset is the ``row_seq`` to go on from, so a batch is a range of the
    feed and needs no sort.  Of rows with one id, the one with the highest
    ``row_seq`` stays, whatever the batches."""
    log = store.read_log("crawl_events", schemas.CRAWL_EVENT_SCHEMA)
    state = P.fold_progress(log).filter(F.col("source") == source.name).first() if log is not None else None
    waiting = feed.filter(F.col("row_seq") >= (state["offset"] if state is not None else 0))
    start = waiting.agg(F.min("row_seq")).first()[0]
    if start is None:
        return 0
    batch = waiting.filter(F.col("row_seq") < start + limit)
    taken, last = batch.agg(F.count(F.lit(1)), F.max("row_seq")).first()
    cols = [n for n, _ in source.fields] + ["row_seq"]
    stored = store.read(source.name)
    store.write_snapshot(source.name, upsert(None if stored is None else stored.select(*cols), batch.select(*cols),
                                             source.id_column, cols, ["row_seq"], ["row_seq"]))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.append_log("crawl_events", P.new_events(store.spark, [
        {"source": source.name, "kind": "set_offset", "offset_value": last + 1, "event_time": now}], log))
    return taken
