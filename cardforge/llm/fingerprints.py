"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.components import connected_components, local_components
from cardforge.llm.texts import add_columns, save

SEED = 42
FAN_OUT = 8

# Fingerprints searched at a time; each has at most 2,080 others within two bits.
QUERIES = 2048


def shingle_hashes(text: bytes, words_each: int) -> list[int]:
    """XXH64 of each run of words, joined by a space; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return []
    if len(words) <= words_each:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    runs = [joined[a:b] for a, b in zip(starts, ends[words_each - 1 :].tolist())]
    return list(map(xxhash.xxh64_intdigest, runs, repeat(SEED)))


def fingerprint(docs: DataFrame, words_each: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Append ``fingerprint``: a bit is set where most hashes of the text's word runs have it set.

    A text without words, null included, has fingerprint zero.
    """

    def compute(part):
        texts = part.column("text").cast(pa.binary()).to_pylist()
        hashed = [shingle_hashes(t or b"", words_each) for t in texts]
        sizes = np.array([len(h) for h in hashed], np.int64)
        out = np.zeros(len(texts), np.uint64)
        full = np.flatnonzero(sizes)
        if len(full):
            flat = np.concatenate([np.array(hashed[i], np.uint64) for i in full]).astype(">u8")
            bits = np.unpackbits(flat.view(np.uint8)).reshape(-1, 64)
            starts = np.cumsum(sizes[full]) - sizes[full]
            counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
            out[full] = np.packbits(2 * counts > sizes[full, None], axis=1).view(">u8")[:, 0]
        return [out.view(np.int64)]

    return add_columns(docs, compute, [T.StructField("fingerprint", T.LongType())], keep)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in Gray order, where neighbours differ in one bit."""
    out = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


class GrayIndex:
    """Fingerprints in Gray order below a hierarchy of shared bit patterns.

    A node stands for neighbours in that order.  It keeps the bits on which all of them agree and
    which no node above has; a search adds up the differences on its way down and leaves a whole
    group as soon as they exceed the limit.
    """

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values), kind="stable")]
        ones, zeros = [self.values], [~self.values]
        while len(ones[-1]) > FAN_OUT:
            starts = np.arange(0, len(ones[-1]), FAN_OUT)
            ones.append(np.bitwise_and.reduceat(ones[-1], starts))
            zeros.append(np.bitwise_and.reduceat(zeros[-1], starts))
        self.ones = ones
        agreed = [a | b for a, b in zip(ones, zeros)]
        self.own = [a & ~above[np.arange(len(a)) // FAN_OUT] for a, above in zip(agreed, agreed[1:])] + agreed[-1:]

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, position) whose fingerprints differ in at most ``most`` bits."""
        top = len(self.ones[-1])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differences = np.zeros(len(query), np.int64)
        for level in range(len(self.ones) - 1, -1, -1):
            differences += np.bitwise_count((queries[query] ^ self.ones[level][node]) & self.own[level][node])
            near = differences <= most
            query, node, differences = query[near], node[near], differences[near]
            if level:
                below = len(self.ones[level - 1])
                query, differences = np.repeat(query, FAN_OUT), np.repeat(differences, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < below
                query, node, differences = query[inside], node[inside], differences[inside]
        return query, node


def link_fingerprints(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Links that join exactly the fingerprints within ``most_bits`` of each other, directly or in turn.

    Two such fingerprints agree on at least one of ``most_bits + 1`` blocks of bits, so each goes
    to one partition per block, and every partition searches its own index.  It returns a link
    from each fingerprint to the first of its group there, not all pairs.
    """
    edges = [64 * k // (most_bits + 1) for k in range(most_bits + 2)]
    blocks = [
        F.struct(F.lit(k).alias("block"), F.expr(f"shiftrightunsigned(shiftleft(fingerprint, {64 - b}), {64 - b + a})").alias("bits"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    dealt = fingerprints.withColumn("key", F.explode(F.array(*blocks))).repartition("key").select("fingerprint")

    def link(batches):
        found = [b.column(0).to_numpy() for b in batches if b.num_rows]
        if not found:
            return
        index = GrayIndex(np.unique(np.concatenate(found)).view(np.uint64))
        values = index.values
        group = np.arange(len(values))
        for at in range(0, len(values), QUERIES):
            query, other = index.search(values[at : at + QUERIES], most_bits)
            pairs = query + at < other
            group = local_components(group, query[pairs] + at, other[pairs])
        linked = np.flatnonzero(group != np.arange(len(values)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[linked].view(np.int64)), pa.array(values[group[linked]].view(np.int64))], names=["a", "b"]
        )

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = 3, most_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint, ``component_id``, the smallest doc_id that links
    reach, and ``first_fingerprint``, the smallest fingerprint there.

    Texts whose fingerprints differ in at most ``most_bits`` bits are linked, and so are equal
    ones.  Repeated rows stay.  A row without a doc_id is linked like any other; component_id is
    null only where no row of the group has a doc_id.
    """
    spark = docs.sparkSession
    marked = save(spark, fingerprint(docs, words_each, keep=["doc_id"]), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = save(spark, link_fingerprints(first.select("fingerprint"), most_bits), "links")
    roots = connected_components(links)
    linked = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = linked.join(smallest, "root").select("fingerprint", "root", "group_id")
    named = first.join(groups, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("group_id", "first_id").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("first_fingerprint"),
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "first_fingerprint")


def drop_near_duplicates(docs: DataFrame, words_each: int = 3, most_bits: int = 2) -> DataFrame:
    """One row from each group of near duplicates: that with the smallest doc_id, then fingerprint, then text.

    Rows without a doc_id come last.  Rows that share a doc_id stay if they are of different groups.
    """
    spark = docs.sparkSession
    judged = save(spark, near_duplicates(docs, words_each, most_bits), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")).alias("first")
    firsts = judged.groupBy("first_fingerprint").agg(first).select("first.doc_id", "first.fingerprint")
    single = judged.where("doc_id is not null").groupBy("doc_id").count().where("count = 1")
    kept = docs.join(firsts.join(single, "doc_id", "left_semi"), "doc_id", "left_semi").select(docs.columns)
    # Where a doc_id does not tell rows apart, their fingerprints do.
    shared = save(spark, firsts.join(single, "doc_id", "left_anti"), "shared-ids")
    if shared.isEmpty():
        return kept
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    ids = shared.select(F.col("doc_id").alias("id")).distinct()
    rows = fingerprint(rows.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi"), words_each)
    wanted = shared.select(F.col("doc_id").alias("id"), F.col("fingerprint").alias("print"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("fingerprint") == F.col("print"))
    chosen = rows.join(wanted, same, "left_semi").groupBy("doc_id", "fingerprint")
    return kept.union(chosen.agg(F.min_by("row", F.coalesce("text", F.lit(""))).alias("row")).select("row.*"))
