"""Versioned table snapshots and an append-only progress log.

There is no table format with transactions here, and overwriting a Parquet
path that the same plan reads destroys the table.  So every write goes to a
new folder ``<root>/<table>/v=<n>``; Spark's commit protocol writes
``_SUCCESS`` last, and readers take the highest complete version.  A failed
or retried write leaves an incomplete folder that readers skip and the next
write steps over.

A store may be seeded with existing tables (for instance a folder of raw
tables): a table with no snapshot yet reads from its seed.

The progress log is a table of the same kind whose versions are appended
segments; reading it unions every complete segment with the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge.sources import fs
from cardforge.sources.parts import PartedTable

_MARK = "_SUCCESS"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._parted: dict[str, PartedTable] = {}

    # -- versions ---------------------------------------------------------
    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _attempts(self, table: str) -> list[tuple[int, int, bool]]:
        """(version, attempt, complete) of every folder of the table.  A
        version folder is ``v=<n>``, or ``v=<n>.<k>`` for the k-th attempt
        at a keyed append."""
        out = []
        for name in fs.list_dirs(self.spark, self._table_dir(table)):
            if name.startswith("v="):
                n, _, k = name[2:].partition(".")
                done = fs.exists(self.spark, f"{self._table_dir(table)}/{name}/{_MARK}")
                out.append((int(n), int(k or 0), done))
        return sorted(out)

    def _versions(self, table: str) -> list[tuple[int, bool]]:
        """Per version: whether one of its attempts is complete."""
        seen: dict[int, bool] = {}
        for n, _, done in self._attempts(table):
            seen[n] = seen.get(n, False) or done
        return sorted(seen.items())

    def _complete_paths(self, table: str) -> list[str]:
        """One complete folder per version (its first complete attempt)."""
        chosen: dict[int, str] = {}
        for n, k, done in self._attempts(table):
            if done and n not in chosen:
                chosen[n] = self.version_path(table, n, k)
        return [chosen[n] for n in sorted(chosen)]

    def latest_version(self, table: str) -> int | None:
        complete = [n for n, done in self._versions(table) if done]
        return complete[-1] if complete else None

    def version_path(self, table: str, version: int, attempt: int = 0) -> str:
        suffix = f".{attempt}" if attempt else ""
        return f"{self._table_dir(table)}/v={version:06d}{suffix}"

    def has(self, table: str) -> bool:
        return self.latest_version(table) is not None or table in self.seeds

    # -- snapshots --------------------------------------------------------
    def read(self, table: str) -> DataFrame | None:
        """The latest complete snapshot, else the seed, else None; a table
        kept in parts is read from those."""
        parted = self.parted(table).read() if fs.exists(self.spark, self._parts_dir(table)) else None
        if parted is not None:
            return parted
        paths = self._complete_paths(table)
        if paths:
            return self.spark.read.parquet(paths[-1])
        seed = self.seeds.get(table)
        if seed is not None and fs.exists(self.spark, seed):
            return self.spark.read.parquet(seed)
        return None

    def write_snapshot(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        The new folder never equals one that exists, complete or not, so a
        plan that reads the current version can safely produce the next.
        ``partition_by`` lays the version out in folders by those columns,
        so readers filtering on them skip the other folders."""
        versions = self._versions(table)
        nxt = (versions[-1][0] + 1) if versions else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(table, nxt))
        return nxt

    # -- upserts ----------------------------------------------------------
    def _parts_dir(self, table: str) -> str:
        return f"{self._table_dir(table)}/parts"

    def parted(self, table: str, id_column: str = "", order: Sequence[str] = ()) -> PartedTable:
        """The table's form in parts, of which ``upsert`` writes only those that change."""
        if table not in self._parted or id_column:
            known = self._parted.get(table)
            self._parted[table] = PartedTable(self.spark, self._parts_dir(table), id_column, order)
            self._parted[table].made |= known.made if known else set()
        return self._parted[table]

    def upsert(self, table: str, batch: DataFrame, id_column: str, order: Sequence[str]) -> None:
        """Replace the stored rows that share an id with the batch; from then on the table is kept in parts."""
        self.parted(table, id_column, order).upsert(batch, base=self.read(table))

    # -- append-only logs -------------------------------------------------
    def read_log(self, table: str, schema=None) -> DataFrame | None:
        """Seed plus every complete appended segment, as one table."""
        parts = []
        seed = self.seeds.get(table)
        if seed is not None and fs.exists(self.spark, seed):
            parts.append(self.spark.read.parquet(seed))
        paths = self._complete_paths(table)
        if paths:
            # The table folder as base path: segments laid out by a column
            # read back with it, and the version folder becomes a column "v"
            # that is dropped.
            seg = self.spark.read.option("basePath", self._table_dir(table)).parquet(*paths).drop("v")
            if schema is not None:
                seg = seg.select(*[(F.col(f.name) if f.name in seg.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])
            parts.append(seg)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p.select(*[F.col(c).cast(t) for c, t in out.dtypes]), allowMissingColumns=True)
        return out

    def append_log(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                   batch_key: int | None = None) -> int:
        """Append ``df`` as a new complete segment.

        With ``batch_key`` (a micro-batch id) the append happens once per
        key: the segment is version ``batch_key + 1``; if a complete attempt
        exists the call does nothing, and a crashed attempt is left for
        readers to skip while the next attempt gets its own folder."""
        if batch_key is None:
            return self.write_snapshot(table, df, partition_by)
        n = batch_key + 1
        tries = [(k, done) for v, k, done in self._attempts(table) if v == n]
        if any(done for _, done in tries):
            return n
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(table, n, len(tries)))
        return n
