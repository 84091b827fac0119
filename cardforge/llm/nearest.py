"""Exact nearest vectors by inner product, with segment statistics to leave most of them out early.

A vector is cut into segments, and each segment is summed up by its mean and deviation.  Two vectors are
at least as far apart as these are, segment by segment, and finer segments give a closer bound.  For
vectors of known length that bounds their inner product from above:
distance² = |q|² + |v|² - 2 q·v, so q·v is at most the sum of width * (mean * mean' + deviation * deviation').
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardforge.llm.texts import save
from cardforge.operators.ordering import top_n_per_group

# Segment widths from coarse to fine.
WIDTHS = (32, 8, 2)

# A task compares one chunk of all vectors with one block of queries.
CHUNK_ROWS = 1 << 15
BLOCK_ROWS = 1 << 12
STEP_ROWS = 1 << 10

LAST_ID = (1 << 63) - 1


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one is followed by zeros, a longer one loses what meets only zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, values in zip(out, column):
        row[: len(values)] = values[:width]
    return out


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Per width: means and deviations of all segments, scaled so that their products add up to the bound."""
    out = []
    for width in WIDTHS:
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width))).astype(float)
        parts = padded.reshape(len(vectors), padded.shape[1] // width, width)
        both = np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1)
        out.append((both * np.sqrt(width)).astype(np.float32))
    return out


def best(scores: np.ndarray, owners: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Where each owner's ``most`` highest scores are; of equal ones, those with the smallest ids."""
    order = np.lexsort((ids, -scores, owners))
    sorted_owners = owners[order]
    nth = np.arange(len(order)) - np.searchsorted(sorted_owners, sorted_owners)
    return order[nth < most]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """For each query its ``most`` best vectors but itself: (query, position, score)."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    own = np.full(len(queries), -1)
    for q, (a, b) in enumerate(zip(np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, side="right"))):
        same = np.flatnonzero((vectors[a:b] == queries[q]).all(axis=1))
        own[q] = a + same[0] if len(same) else -1
    least = np.full(len(queries), -np.inf)
    query_parts, lengths = summaries(queries), np.linalg.norm(queries.astype(float), axis=1)
    rounding = (queries.shape[1] + 8) * 2.4e-7
    found = [np.zeros(0, np.int64)] * 3
    for at in range(0, len(vectors), STEP_ROWS):
        step = vectors[at : at + STEP_ROWS]
        slack = lengths * np.linalg.norm(step.astype(float), axis=1).max() * rounding
        # Ids ascend, so a later vector must beat the last of a full list; an equal one comes too late.
        limit = (least - slack).astype(np.float32)[:, None]
        rows, columns = np.arange(len(queries)), np.arange(len(step))
        for query_part, part in zip(query_parts, summaries(step)):
            near = query_part[rows] @ part[columns].T > limit[rows]
            asked, open_ = near.any(axis=1), near.any(axis=0)
            rows, columns, near = rows[asked], columns[open_], near[asked][:, open_]
        query, column = np.nonzero(near)
        query, column = rows[query], columns[column]
        other = own[query] != column + at
        query, column = query[other], column[other]
        score = np.empty(len(query), np.int64)
        for a in range(0, len(query), 1 << 16):
            part = slice(a, a + (1 << 16))
            score[part] = np.einsum("ij,ij->i", queries[query[part]], step[column[part]])
        beats = score > least[query]
        found = [np.concatenate(p) for p in zip(found, (query[beats], column[beats] + at, score[beats]))]
        kept = best(found[2], found[0], ids[found[1]], most)
        found = [p[kept] for p in found]
        full = np.bincount(found[0], minlength=len(queries)) == most
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, found[0], found[2])
        least = np.where(full, lowest, -np.inf)
    return found[0], order[found[1]], found[2]


def top_matches(vectors: DataFrame, queries: DataFrame, most: int = 5) -> DataFrame:
    """Per query its ``most`` rows of ``vectors`` with the highest inner product: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); other columns are not read.  Equal
    scores go by the smallest vec_id, null last.  A query is not compared with its own row, that is one row
    with its vec_id and vector.  Repeated rows are queries, and candidates, each for itself.  Null vectors
    take no part, and a shorter vector counts as followed by zeros.  Scores are exact for vectors whose
    squared length is below 2**62.
    """
    spark = vectors.sparkSession
    # Of equal vectors only the first can be among the best, one more than asked because of the query's own row.
    known = vectors.where("vector is not null").select("vec_id", "vector")
    known = save(spark, top_n_per_group(known, ["vector"], [F.col("vec_id").asc_nulls_last()], most + 1, "nth").drop("nth"), "nearest-vectors")
    asked = save(spark, queries.where("vector is not null").select(F.monotonically_increasing_id().alias("query"), "vec_id", "vector"), "nearest-queries")
    chunks = known.count() // CHUNK_ROWS + spark.sparkContext.defaultParallelism
    blocks = asked.count() // BLOCK_ROWS + 1

    def dealt(column: str, cells: int):
        return F.pmod(F.xxhash64(column), F.lit(cells)).cast("int")

    def every(cells: int):
        return F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))

    left = asked.select("*", dealt("query", blocks).alias("block")).select("*", every(chunks).alias("chunk"))
    right = known.select("*", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(chunks)).cast("int").alias("chunk")).select("*", every(blocks).alias("block"))

    def compare(block: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(chunk):
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(1, block["vector"].map(len).max())
        ids = [c["vec_id"].astype("Int64").fillna(LAST_ID).to_numpy(np.int64) for c in (block, chunk)]
        query, at, score = search(matrix(block["vector"], width), ids[0], matrix(chunk["vector"], width), ids[1], most)
        return pd.DataFrame({"query": block["query"].to_numpy()[query], "query_id": ids[0][query], "vec_id": ids[1][at], "score": score})

    found = left.groupBy("chunk", "block").cogroup(right.groupBy("chunk", "block")).applyInPandas(
        compare, "query long, query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(found, ["query"], [F.desc("score"), "vec_id"], most)
    return ranked.select(*[F.nullif(c, F.lit(LAST_ID)).alias(c) if c.endswith("_id") else c for c in ("query_id", "rank", "vec_id", "score")])
