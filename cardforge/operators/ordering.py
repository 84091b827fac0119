"""Order-dependent building blocks: first row per group, top-N, positions.

Spark has no implicit row order, so every "first", "last" or "position" is
stated against explicit order columns.

- ``first_per_group`` is an aggregate (``min_by`` over a struct).  Partial
  aggregation runs before the shuffle, so a group holding a large share of
  the rows is reduced on the map side instead of landing in one task.
- ``top_n_per_group`` is ``row_number() <= n``; Spark plans it with a
  per-partition group limit before the shuffle, which bounds hot groups the
  same way.
- ``with_position`` numbers rows 1..N in a total order without a
  single-partition window: it range-sorts, cuts lineage with a reliable
  checkpoint, counts rows per partition, and adds each partition's running
  offset (one number per partition, summed on the driver).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardforge.functions.cleaning import quoted
from cardforge.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
    last: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` (nulls group together): the row that
    comes first (or last) in ``order``.  Returns ``keys`` + ``columns``."""
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    pick = "max_by" if last else "min_by"
    if all(isinstance(o, str) for o in order):
        # One SQL expression instead of a call per column.
        values = ", ".join(quoted(c) for c in columns)
        ordering = ", ".join(quoted(o) for o in order)
        agg = df.groupBy(*keys).agg(F.expr(f"{pick}(struct({values}), struct({ordering}))").alias("_pick"))
    else:
        ordering = F.struct(*_cols(order))
        fn = F.max_by if last else F.min_by
        agg = df.groupBy(*keys).agg(fn(F.struct(*[F.col(c) for c in columns]), ordering).alias("_pick"))
    return agg.selectExpr(*[quoted(k) for k in keys], *[f"_pick.{quoted(c)} AS {quoted(c)}" for c in columns])


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "ord") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    The order must be total for the numbering to be reproducible.  The sorted
    rows are checkpointed to the shared checkpoint folder, which fixes their
    partitioning and also serves as the materialization that later stages
    (star tables, features) read from.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*_cols(order)).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # One count per partition: the result is bounded by the partition count,
    # so the running offsets are summed on the driver and shipped back as a
    # literal array indexed by partition.
    counts = dict(tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts, running = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        starts.append(running)
        running += counts.get(pid, 0)
    start = F.element_at(F.array(*[F.lit(v).cast("long") for v in starts]), (F.col("_pid") + 1).cast("int")) \
        if starts else F.lit(0).cast("long")
    out = tagged.withColumn(name, (start + F.col("_local") + 1).cast("long"))
    return out.drop("_mid", "_pid", "_local")


def slice_in_order(
    df: DataFrame,
    group: str,
    within: Sequence[str | Column],
    offset: int,
    limit: int,
    name: str = "pos",
) -> DataFrame:
    """Rows at positions ``offset+1 .. offset+limit`` of the order
    (``group``, ``within``), numbered with their position in the whole order.

    ``group`` is a coarse, non-null sort key with few values (a work-list
    position).  Rows are counted per group (an aggregate whose result is
    bounded by the number of groups), only the groups that overlap the
    requested range are sorted, and positions continue from the rows of the
    groups before them.
    """
    counts = sorted((r[0], r[1]) for r in df.groupBy(group).count().collect())
    start, picked, base = 0, [], None
    for g, n in counts:
        if start < offset + limit and start + n > offset:
            picked.append(g)
            base = start if base is None else base
        start += n
    if not picked:
        return df.limit(0).withColumn(name, F.lit(None).cast("long"))
    subset = df.filter(F.col(group).isin(picked))
    positioned = with_position(subset, [F.col(group), *_cols(within)], name)
    positioned = positioned.withColumn(name, F.col(name) + F.lit(base).cast("long"))
    return positioned.filter((F.col(name) > offset) & (F.col(name) <= offset + limit))


def running_total_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    name: str = "before",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same
    group in ``order`` (0 for the first row).

    A group may be larger than one task can sort, so rows are range-sorted
    by (group, order) across partitions, which splits a hot group, and cut
    from their lineage with a reliable checkpoint.  Running sums are taken
    within each (partition, group) piece, and each piece adds the totals of
    the same group's pieces in earlier partitions, from a table with one row
    per piece.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g) for g in group]
    ordered = df.orderBy(*keys, *_cols(order)).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    piece = Window.partitionBy("_pid", *group).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_local", F.coalesce(F.sum(value).over(piece), F.lit(0)))
    totals = tagged.groupBy("_pid", *group).agg(F.sum(value).alias("_piece"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, F.coalesce(F.sum("_piece").over(earlier), F.lit(0)).alias("_carry"))
    joined = tagged.join(offsets, ["_pid", *group])
    return joined.withColumn(name, F.col("_carry") + F.col("_local")).drop("_pid", "_local", "_carry")
