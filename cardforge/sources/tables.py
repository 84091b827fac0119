"""Reading the raw card tables of a folder.

Tables are Parquet directories or files named ``<table>.parquet`` inside a
folder.  Reads select columns by name; a missing table means an absent
source, which callers decide on before building a plan (it changes the
schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.functions.cleaning import canonical_number_sql, null_tokens_sql, quoted
from cardforge.sources import fs


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + f"/{name}.parquet"


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return fs.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or None when it is missing."""
    if not table_exists(spark, folder, name):
        return None
    return read_table(spark, folder, name)


def clean_raw(df: DataFrame, table: str) -> DataFrame:
    """Apply the raw-table read rules to a source table.

    Columns are taken by name in the declared layout (plus ``row_seq`` when
    present).  String cells equal to a missing-value token become null, and
    all-digit card numbers lose their leading zeros.  Doubles and booleans
    pass through.  Rows are kept as they are, repeats included.  The layout
    is one SQL projection, so building it costs one call however wide the
    table is.
    """
    fields = schemas.RAW_TABLE_FIELDS[table]
    number_col = schemas.CARD_NUMBER_COLUMN.get(table)
    exprs = []
    for name, dtype in fields:
        sql_type = dtype.simpleString()
        src = f"CAST({quoted(name)} AS {sql_type})" if name in df.columns else f"CAST(NULL AS {sql_type})"
        if dtype == schemas.S:
            src = null_tokens_sql(src)
            if name == number_col:
                src = canonical_number_sql(f"({src})")
        exprs.append(f"{src} AS {quoted(name)}")
    extras = [quoted(c) for c in ("row_seq",) if c in df.columns]
    return df.selectExpr(*exprs, *extras)


def nonempty_tables(spark: SparkSession, folder: str, names: list[str],
                    frames: dict[str, DataFrame] | None = None) -> set[str]:
    """Names of the tables that exist and hold at least one row, found with
    one small job (a one-row limit per table) instead of one job per table.
    Tables read on the way are left in ``frames`` for reuse."""
    frames = {} if frames is None else frames
    for n in names:
        if n not in frames and table_exists(spark, folder, n):
            frames[n] = read_table(spark, folder, n)
    probes = [frames[n].select(F.lit(n).alias("t")).limit(1) for n in names if n in frames]
    if not probes:
        return set()
    stacked = probes[0]
    for p in probes[1:]:
        stacked = stacked.unionByName(p)
    return {r["t"] for r in stacked.collect()}


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """Read a raw source table with its declared layout and cleaning.

    A table that is missing or has no rows counts as an absent source and
    gives None.
    """
    df = read_optional(spark, folder, table)
    if df is None or df.isEmpty():
        return None
    return clean_raw(df, table)
