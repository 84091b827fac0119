"""A table in parts, of which an upsert writes only those that it changes.

Rows go to a part by a hash of their id.  Each part of each write has a folder of its own, and a version is
a small list of the folders that make it up.  Versions share the folders of unchanged parts, so a small
batch costs as much as the parts it touches, and every version stays readable as it was until it is pruned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge.operators.upsert import upsert
from cardforge.sources import fs

_LIST = "part int, folder string, parts int"

# A part holds about this many rows of the table's first version.
PART_ROWS = 250_000


class PartedTable:
    """The latest row per id in a folder.  ``order`` ranks the rows of a batch that share an id."""

    def __init__(self, spark: SparkSession, root: str, id_column: str, order: Sequence[str]):
        self.spark, self.root, self.id_column, self.order = spark, root, id_column, list(order)
        self.made: set[str] = set()

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        names = [n for n in fs.list_dirs(self.spark, f"{self.root}/versions") if fs.exists(self.spark, f"{self.root}/versions/{n}/_SUCCESS")]
        return sorted(map(int, names))

    def folders(self, version: int) -> dict[int, str]:
        """The folder of each part that has rows in a version."""
        rows = self.spark.read.schema(_LIST).parquet(f"{self.root}/versions/{version}").collect()
        return {r["part"]: r["folder"] for r in rows}

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version, of the latest by default; None before the first."""
        known = self.versions()
        if not known:
            return None
        return self._rows(self.folders(known[-1] if version is None else version).values())

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in sorted(folders)])

    def upsert(self, batch: DataFrame, base: DataFrame | None = None, version: int | None = None, parts: int | None = None) -> list[int]:
        """Write a version in which the batch's rows replace those with the same id; returns the parts written.

        Only the parts with ids of the batch are read and written.  The first version starts from ``base``, if
        given, and fixes the number of parts.  An empty batch writes nothing.  Data comes before the list that
        names it, so a stop in between leaves the latest version as it was."""
        known = self.versions()
        latest = known[-1] if known else 0
        version = latest + 1 if version is None else version
        if version <= latest:
            raise ValueError(f"version {version} is not after {latest}")
        columns, folders = batch.columns, {}
        if known:
            listed = self.spark.read.schema(_LIST).parquet(f"{self.root}/versions/{latest}").collect()
            parts, folders = listed[0]["parts"], {r["part"]: r["folder"] for r in listed}
        elif parts is None:
            parts = 1 + (base if base is not None else batch).count() // PART_ROWS
        part = F.pmod(F.xxhash64(self.id_column), F.lit(parts)).cast("int")
        touched = [r[0] for r in batch.select(part.alias("part")).distinct().collect()]
        if not touched:
            return []
        old = [folders[p] for p in touched if p in folders]
        stored = self._rows(old).select(*columns) if old else None
        if not known and base is not None:
            stored = base.select(*columns)
        table = upsert(stored, batch, self.id_column, columns, self.order, self.order).withColumn("part", part)
        # A stopped write may have left data of this version, which no list names.
        tries = sum(n.split(".")[0] == str(version) for n in fs.list_dirs(self.spark, f"{self.root}/data"))
        data = f"data/{version}.{tries}"
        self.made |= {data, f"versions/{version}"}
        (table.repartition("part") if parts > 1 else table).write.partitionBy("part").parquet(f"{self.root}/{data}")
        written = [int(name.split("=")[1]) for name in fs.list_dirs(self.spark, f"{self.root}/{data}") if "=" in name]
        folders |= {p: f"{data}/part={p}" for p in written}
        rows = [(p, folder, parts) for p, folder in sorted(folders.items())]
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.parquet(f"{self.root}/versions/{version}")
        return sorted(written)

    def prune(self, keep: int) -> int:
        """Remove all but the newest ``keep`` versions (at least one) and the data that only they need; returns
        how many folders went.

        Only what this object has written is removed.  Versions go before their data, so those that remain are
        readable at any time, and a later call removes what a stopped one has left."""
        known = self.versions()
        kept = known[-max(1, keep):]
        needed = {folder for v in kept for folder in self.folders(v).values()}
        old = [f"versions/{v}" for v in known if v not in kept]
        for write in fs.list_dirs(self.spark, f"{self.root}/data"):
            parts = [f"data/{write}/{name}" for name in fs.list_dirs(self.spark, f"{self.root}/data/{write}")]
            idle = [p for p in parts if p not in needed]
            old += [f"data/{write}"] if len(idle) == len(parts) else idle
        old = [f for f in old if f in self.made or f.rsplit("/", 1)[0] in self.made]
        for folder in old:
            fs.delete(self.spark, f"{self.root}/{folder}")
        return len(old)
