"""Features from a folder of raw CSV files, written as CSV files again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardforge import schemas
from cardforge.operators import star
from cardforge.plans import cards as card_jobs
from cardforge.plans.ingest import write_star_tables
from cardforge.session import fresh_workspace
from cardforge.sources.csv_io import read_typed_csv, write_csv
from cardforge.sources.store import TableStore

# Population rows come with their grades counted.
COUNTED_GRADE_FIELDS = [("search_query", schemas.S), ("row_pos", schemas.I), ("card_name", schemas.S), ("data_source", schemas.S)] + [
    (name, schemas.L) for name in ("total", "grade_10", "grade_9", "grade_8", "grade_7")]
CSV_FIELDS = {**schemas.RAW_TABLE_FIELDS, "grade_rows": COUNTED_GRADE_FIELDS}
FEATURE_FIELDS = schemas.MASTER_FIELDS + schemas.ATTRIBUTE_FIELDS[1:] + schemas.PRICING_FIELDS[1:] + [
    ("days_since_release", schemas.I), ("completeness_score", schemas.D), ("ord", schemas.L)]


def read_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The record tables of a folder of ``<table>.csv`` files; a missing or empty one is left out."""
    tables = {}
    for name, fields in CSV_FIELDS.items():
        found = read_typed_csv(spark, f"{folder}/{name}.csv", [*fields, ("row_seq", schemas.L)])
        if found is not None:
            tables[name] = found[0]
    return tables


def features_from_csv(spark: SparkSession, folder: str, queue: DataFrame) -> DataFrame:
    """Merge the folder's raw CSV files and write the star tables and the feature table as headed CSV files.

    Returns the feature table as read back.  ``queue`` is the search work list, which names the cards that
    population and sold records belong to.  The CSV files lie in a new folder under the checkpoint folder."""
    store = TableStore(spark, fresh_workspace(spark, "csv-features"))
    sources = {**dict.fromkeys(CSV_FIELDS), **read_csv_tables(spark, folder), "search_queue": queue}
    write_star_tables(store, card_jobs.merged_table(spark, folder, images=False, tables=sources))
    tables = {name: store.read(name) for name in ("card_master", "card_attributes", "card_pricing")}
    tables["features"] = star.features_from_star(*tables.values(), card_jobs.AS_OF)
    for name, table in tables.items():
        write_csv(table, f"{store.root}/{name}.csv", mode="overwrite")
    return read_typed_csv(spark, f"{store.root}/features.csv", FEATURE_FIELDS)[0]
