"""CSV exchange: write a table as UTF-8 CSV with a header and read it back.

Columns that CSV cannot hold (arrays, maps, structs, binary) are dropped.
Values are quoted where needed with doubled quotes, so commas, quotes and
line breaks survive; null and empty text are both written as an empty field
and read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.functions.cleaning import null_tokens_sql, quoted
from cardforge.session import fresh_workspace
from cardforge.sources import fs

# A file with line breaks in its cells is parsed by one task, so a large table is written as several files.
FILE_ROWS = 100_000

_LINE = "_line_that_does_not_fit"
_NOT_CSV = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def csv_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, _NOT_CSV)]


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> list[str]:
    """Write ``df`` as headed CSV; returns the columns written."""
    cols = csv_columns(df)
    (df.select(*cols).write.mode(mode)
       .option("header", True).option("encoding", "UTF-8")
       .option("quote", '"').option("escape", '"').option("emptyValue", "").option("maxRecordsPerFile", FILE_ROWS)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return cols


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headed CSV with every column as text, bound by header name."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.option("header", True).option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("enforceSchema", False).schema(schema).csv(path))


def read_typed_csv(spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]]) -> tuple[DataFrame, DataFrame] | None:
    """A headed CSV file or folder as typed rows, and the lines that do not fit the header (column ``line``).

    Columns are found by name, in any order; those not in ``fields`` are left out, and those not in the
    file are null.  Missing-value tokens become null, and so does a number, flag or time that cannot be
    read as one; other text stays as it is.  A missing file, or one without rows, gives None.  Cells may
    hold line breaks, so a file is parsed by one task, once, into a Parquet copy: give large tables as
    folders of several files, all with the same header.
    """
    if not fs.exists(spark, path):
        return None
    options = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": True, "enforceSchema": False}
    reader = spark.read.options(**options)
    names = reader.csv(path).columns
    text = T.StructType([T.StructField(n, T.StringType()) for n in [*names, _LINE]])
    if not names:
        return None
    copy = fresh_workspace(spark, "csv") + "/rows"
    reader.option("columnNameOfCorruptRecord", _LINE).schema(text).csv(path).write.parquet(copy)
    rows = spark.read.schema(text).parquet(copy)
    fits = rows.filter(F.col(_LINE).isNull())
    if fits.isEmpty():
        return None
    typed = []
    for name, kind in fields:
        cell = null_tokens_sql(quoted(name)) if name in names else "NULL"
        typed.append(f"{cell if kind == T.StringType() else f'try_cast({cell} AS {kind.simpleString()})'} AS {quoted(name)}")
    return fits.selectExpr(*typed), rows.filter(F.col(_LINE).isNotNull()).select(*names, F.col(_LINE).alias("line"))
