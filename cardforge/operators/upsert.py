"""Keeping the latest whole row per record id.

A batch is appended to the stored table and only the last row per id
survives.  Written as one aggregate (``max_by`` over a priority struct), so
folding many batches at once equals applying them one by one, and applying a
batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardforge.operators.ordering import first_per_group


def latest_per_id(df: DataFrame, id_col: str, order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """One row per id: the last in ``order``; returns ``columns`` in order."""
    rest = [c for c in columns if c != id_col]
    out = first_per_group(df, [id_col], order, rest, last=True)
    return out.select(*columns)


def upsert(stored: DataFrame | None, batch: DataFrame, id_col: str, columns: Sequence[str],
           stored_order: Sequence[str | Column], batch_order: Sequence[str | Column]) -> DataFrame:
    """Stored rows plus the batch, one row per id; batch rows beat stored
    rows, and within each side the last in its order wins."""
    def key(df: DataFrame, order) -> Column:
        return F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"k{i}") for i, c in enumerate(order)])

    batch_key = key(batch, batch_order)
    batch_type = batch.select(batch_key.alias("k")).schema["k"].dataType
    if stored is None:
        parts = batch.select(*columns, F.struct(F.lit(1).alias("p"), batch_key.alias("b")).alias("_rank"))
        return latest_per_id(parts, id_col, ["_rank"], columns)
    stored_key = key(stored, stored_order)
    stored_type = stored.select(stored_key.alias("k")).schema["k"].dataType
    # Same struct type on both sides: priority first, then each side's own
    # order (null on the other side), so stored and new keys never compare.
    old = stored.select(*columns, F.struct(F.lit(0).alias("p"), stored_key.alias("s"),
                                           F.lit(None).cast(batch_type).alias("b")).alias("_rank"))
    new = batch.select(*columns, F.struct(F.lit(1).alias("p"), F.lit(None).cast(stored_type).alias("s"),
                                          batch_key.alias("b")).alias("_rank"))
    parts = old.unionByName(new)
    return latest_per_id(parts, id_col, ["_rank"], columns)
