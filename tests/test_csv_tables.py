"""Raw CSV files as sources: columns by name, lenient values, and lines that do not fit."""

import datetime as dt

from pyspark.sql import types as T

from cardforge import schemas
from cardforge.plans import cards
from cardforge.plans.csv_files import features_from_csv
from cardforge.sources import csv_io
from cardforge.sources.csv_io import read_typed_csv

FIELDS = [("name", schemas.S), ("price", schemas.D), ("rare", schemas.B), ("n", schemas.L), ("at", T.TimestampNTZType()), ("absent", schemas.S)]


def test_values_are_read_by_name_and_leniently(spark, tmp_path):
    # Made up for this test, with cells that are odd on purpose.
    (tmp_path / "t.csv").write_text(
        'n,extra,name,rare,price,at\n'
        '7,x," a ""b"" \\ , \nc ",True,1.5,2026-01-02 03:04:05\n'
        'x7,x,004,maybe,cheap,soon\n'
        ',x,N/A,,,\n'
        '1,x,too,true,2,2026-01-02,many,cells\n', encoding="utf-8")
    rows, unfit = read_typed_csv(spark, str(tmp_path / "t.csv"), FIELDS)
    assert [tuple(r) for r in rows.collect()] == [
        (' a "b" \\ , \nc ', 1.5, True, 7, dt.datetime(2026, 1, 2, 3, 4, 5), None),
        ("004", None, None, None, None, None),
        (None, None, None, None, None, None),
    ]
    assert [r["line"] for r in unfit.collect()] == ["1,x,too,true,2,2026-01-02,many,cells"]


def test_missing_and_empty_files_are_absent(spark, tmp_path):
    (tmp_path / "head.csv").write_text("name,price\n")
    assert read_typed_csv(spark, str(tmp_path / "none.csv"), FIELDS) is None
    assert read_typed_csv(spark, str(tmp_path / "head.csv"), FIELDS) is None


def test_features_from_csv_equal_those_from_parquet(spark, tmp_path):
    market = [(str(i), "MARKET", f"Mon {i % 3}", f"Mon #{i}", "pokemon-base", "Base", str(i), None, False, i == 2, 1.25 * i, None, None, i) for i in range(5)]
    fields = [*schemas.MARKET_FIELDS, ("row_seq", schemas.L)]
    table = spark.createDataFrame(market, schemas.struct(fields))
    table.select(*reversed(table.columns)).write.option("header", True).csv(f"{tmp_path}/market_rows.csv")
    table.write.parquet(f"{tmp_path}/market_rows.parquet")
    queue = spark.createDataFrame([], "query_id long, source string, search_query string, card_name string, set_name string, card_number string")
    got = features_from_csv(spark, str(tmp_path), queue)
    want = cards.build_features(spark, str(tmp_path)).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.count() == 5


def test_large_tables_are_written_as_several_files(spark, tmp_path):
    rows = spark.range(0, 2 * csv_io.FILE_ROWS + 1, 1, 1).selectExpr("id AS n", "'a\\nb' AS name")
    csv_io.write_csv(rows, f"{tmp_path}/t.csv")
    assert len(list((tmp_path / "t.csv").glob("*.csv"))) == 3
    back, unfit = read_typed_csv(spark, f"{tmp_path}/t.csv", [("n", schemas.L), ("name", schemas.S)])
    assert back.distinct().count() == back.filter("name = 'a\\nb'").count() == rows.count() and unfit.isEmpty()
