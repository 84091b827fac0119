"""Progress log scenarios, snapshots, upserts, slicing and CSV round trips,
on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.operators import progress as P
from cardforge.operators.ordering import slice_in_order, with_position
from cardforge.operators.upsert import upsert
from cardforge.session import fresh_workspace
from cardforge.sources.csv_io import read_csv, write_csv
from cardforge.sources.store import TableStore

T0 = dt.datetime(2026, 1, 1, 12, 30, 45)


def log(spark, events):
    rows = []
    for i, e in enumerate(events):
        rec = {f.name: None for f in schemas.CRAWL_EVENT_SCHEMA.fields}
        rec.update({"event_id": i, "event_time": T0 + dt.timedelta(minutes=i), "seen_ids": []})
        rec.update(e)
        rows.append(rec)
    return spark.createDataFrame(rows, schemas.CRAWL_EVENT_SCHEMA)


def state(df):
    return {r["source"]: r.asDict() for r in P.fold_progress(df).collect()}


def test_offset_sets_total_and_updates_add(spark):
    s = state(log(spark, [
        {"source": "market", "kind": "update", "records_added": 5, "last_record_id": "a", "last_page": 2},
        {"source": "market", "kind": "set_offset", "offset_value": 100},
        {"source": "market", "kind": "update", "records_added": 7, "last_record_id": "", "seen_ids": ["x", "y", "x"]},
        {"source": "gallery", "kind": "update", "completed_set": "S1"},
        {"source": "gallery", "kind": "update", "completed_set": "S1"},
    ]))
    assert (s["market"]["offset"], s["market"]["total_records"]) == (100, 107)
    assert (s["market"]["last_record_id"], s["market"]["last_page"], s["market"]["n_seen_ids"]) == ("a", 2, 2)
    assert s["gallery"]["n_completed_sets"] == 1 and s["gallery"]["offset"] == 0
    assert s["market"]["last_run"] == T0 + dt.timedelta(minutes=2)


def test_resets_clear_one_or_all(spark):
    events = [{"source": "market", "kind": "set_offset", "offset_value": 100},
              {"source": "catalog", "kind": "set_offset", "offset_value": 50},
              {"source": "market", "kind": "reset"}]
    assert set(state(log(spark, events))) == {"catalog"}
    assert state(log(spark, events + [{"source": None, "kind": "reset"}])) == {}
    after = events + [{"source": None, "kind": "reset"}, {"source": "market", "kind": "set_offset", "offset_value": 3}]
    assert state(log(spark, after))["market"]["offset"] == 3


def test_event_id_decides_not_time(spark):
    df = log(spark, [{"source": "market", "kind": "set_offset", "offset_value": 10},
                     {"source": "market", "kind": "set_offset", "offset_value": 20}])
    df = df.withColumn("event_time", F.when(F.col("event_id") == 1, F.lit(T0 - dt.timedelta(days=3))).otherwise(F.col("event_time")))
    assert state(df)["market"]["offset"] == 20


def test_progress_report_text(spark):
    rep = {r["source"]: r for r in P.progress_report(P.fold_progress(log(spark, [
        {"source": "market", "kind": "set_offset", "offset_value": 100}])), 100).collect()}
    assert (rep["market"]["last_run_text"], rep["market"]["next_from"], rep["market"]["next_to"]) == ("2026-01-01T12:30", 101, 200)


def prices(spark, batch, **by_id):
    """A batch of made-up products that differ only in id and price."""
    blank = dict.fromkeys(n for n, _ in schemas.MARKET_FIELDS)
    rows = [tuple((blank | {"pricecharting_id": k, "price_ungraded": v}).values()) + (batch, 100 * batch + i)
            for i, (k, v) in enumerate(by_id.items())]
    return spark.createDataFrame(rows, schemas.struct(schemas.MARKET_FIELDS + [("batch_id", schemas.L), ("row_seq", schemas.L)]))


def test_upsert_appends_replaces_and_repeats_without_change(spark):
    cols = schemas.MARKET_COLUMNS + ["batch_id", "row_seq"]

    def put(stored, batch):
        return upsert(stored, batch, "pricecharting_id", cols, ["row_seq"], ["row_seq"])

    def held(table):
        return {r["pricecharting_id"]: r["price_ungraded"] for r in table.collect()}

    stored = put(put(None, prices(spark, 1, moth=3.5, heron=0.25)), prices(spark, 2, heron=0.75, newt=8.0))
    assert held(stored) == {"moth": 3.5, "heron": 0.75, "newt": 8.0} and stored.count() == 3
    again = put(stored, prices(spark, 2, heron=0.75, newt=8.0))
    assert sorted(map(str, again.collect())) == sorted(map(str, stored.collect()))


def test_snapshots_never_overwrite(spark):
    store = TableStore(spark, fresh_workspace(spark, "test-store"))
    v1 = store.write_snapshot("t", spark.range(3))
    v2 = store.write_snapshot("t", store.read("t").withColumn("id", F.col("id") + 10))
    assert (v1, v2) == (1, 2)
    assert sorted(r[0] for r in store.read("t").collect()) == [10, 11, 12]
    assert sorted(r[0] for r in spark.read.parquet(store.version_path("t", 1)).collect()) == [0, 1, 2]


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = with_position(df.repartition(13), ["k"], "pos").collect()
    assert sorted((r["pos"], r["k"]) for r in got) == [(i + 1, i) for i in range(5000)]


@pytest.mark.parametrize("limit", [10, 25, 333])
def test_slices_tile_the_order(spark, limit):
    df = spark.range(0, 1000).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("grp"))
    seen = []
    offset = 0
    while True:
        part = slice_in_order(df, "grp", ["seq"], offset, limit).collect()
        if not part:
            break
        seen.extend(sorted(r["pos"] for r in part))
        offset += len(part)
    assert seen == list(range(1, 1001))


def test_csv_round_trip(spark):
    # Made-up rows with commas, quotes, line breaks, empty text and nulls.
    rows = [("a,b", 'say "hi"', "line\nbreak", ["x"]), ("", None, "é", []), (" edge\t", "x", "y ", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, cells array<string>")
    path = fresh_workspace(spark, "test-csv") + "/out"
    write_csv(df, path, mode="overwrite")
    cols = write_csv(df, path, mode="overwrite")
    assert cols == ["a", "b", "c"]
    back = sorted((tuple(r) for r in read_csv(spark, path, cols).collect()), key=str)
    assert back == sorted([("a,b", 'say "hi"', "line\nbreak"), (None, None, "é"), (" edge\t", "x", "y ")], key=str)


def test_running_total_splits_a_hot_group(spark):
    from cardforge.operators.ordering import running_total_before

    # One group holds most rows; totals must still run across partitions.
    df = spark.range(0, 3000).select(F.when(F.col("id") < 2500, "hot").otherwise(F.concat(F.lit("g"), (F.col("id") % 5).cast("string"))).alias("g"),
                                     F.col("id").alias("o"), (F.col("id") % 3).alias("v"))
    got = {r["o"]: r["before"] for r in running_total_before(df.repartition(7), ["g"], ["o"], "v").collect()}
    import collections
    acc = collections.defaultdict(int)
    for r in sorted(df.collect(), key=lambda r: r["o"]):
        assert got[r["o"]] == acc[r["g"]]
        acc[r["g"]] += r["v"]


def test_budget_admits_until_crossing(spark):
    from cardforge.operators.ordering import running_total_before

    rows = [(i, T0 + dt.timedelta(minutes=i), n) for i, n in enumerate([30, 0, 40, 10])]
    df = spark.createDataFrame(rows, "run_id long, started_at timestamp, record_count long").withColumn("day", F.to_date("started_at"))
    got = running_total_before(df, ["day"], ["started_at", "run_id"], "record_count").orderBy("run_id")
    assert [r["before"] < 50 for r in got.collect()] == [True, True, True, False]


def test_keyed_appends_happen_once(spark):
    import os

    root = fresh_workspace(spark, "test-keyed")
    store = TableStore(spark, root)
    store.append_log("log", spark.range(0, 3), batch_key=0)
    store.append_log("log", spark.range(0, 3), batch_key=0)  # a replayed batch
    # An attempt for batch 1 that stopped before committing leaves a folder
    # without its completion mark; the next attempt writes beside it.
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(f"{local}/log/v=000002")
    store.append_log("log", spark.range(10, 12), batch_key=1)
    assert sorted(r[0] for r in store.read_log("log").collect()) == [0, 1, 2, 10, 11]
