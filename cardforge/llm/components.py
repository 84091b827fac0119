"""Connected components of links, within one array and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardforge.llm.texts import save


def local_components(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge groups that the pairs (a, b) link; each group is named by its smallest member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        group = group.copy()
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while True:
            shorter = group[group]
            if np.array_equal(shorter, group):
                break
            group = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node (columns a, b).

    Alternates two steps until nothing changes: each node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Minima are aggregated before they are joined back, so a node
    with very many links is no burden for one task, and no step has more rows than links.
    """
    spark = links.sparkSession
    edges = save(
        spark,
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a")
        edges = save(
            spark,
            narrow.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .distinct(),
            "components",
        )
