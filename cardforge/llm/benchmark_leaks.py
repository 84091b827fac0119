"""Benchmark items inside documents: MinHash containment search by size class, verified on shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.texts import add_columns, hash_distinct, ship, split_words, window_hashes

WORDS_EACH = 5
LEAST_CONTAINMENT = 0.8

# MinHash functions.  A window of a document is at most four times as large as an item of its
# class, so they agree on each with a chance of 0.19 or more if the item is contained: all 48
# miss once in 25,000 items.
FUNCTIONS = 48
FACTORS = np.random.default_rng(48).integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Characters of items that one pass over the documents takes; more items take more passes.
ITEMS_EACH = 16_000_000


class Shingles:
    """Hashes of the word runs of all texts, end to end, and where each text's begin."""

    def __init__(self, column: pa.Array):
        words = split_words(column, loose=True)
        ids, distinct = words.ids()
        self.words, self.bounds = hash_distinct(distinct)[ids], words.bounds

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.maximum(np.diff(self.bounds) - width + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], sizes)
        return window_hashes(self.words, width)[at], bounds


class ItemIndex:
    """MinHash values of items by size class, and the hashes of items too short for them."""

    def __init__(self, texts: list[str]):
        words = Shingles(pa.array(texts, pa.string()))
        flat, bounds = words.runs(WORDS_EACH)
        self.items = [np.unique(flat[a:b]) for a, b in zip(bounds, bounds[1:])]
        by_class: dict[int, list[int]] = {}
        for i, size in enumerate(np.diff(bounds).tolist()):
            if size:
                by_class.setdefault(size.bit_length(), []).append(i)
        self.classes = {}
        for k, members in by_class.items():
            least = np.array([[(self.items[i] * f).min() for i in members] for f in FACTORS])
            order = np.argsort(least, axis=1, kind="stable")
            self.classes[1 << k] = (np.take_along_axis(least, order, 1), np.array(members)[order])
        # An item of fewer words is a single run of its own length.
        self.short = {}
        sizes = np.diff(words.bounds)
        for width in range(1, WORDS_EACH):
            members = np.flatnonzero(sizes == width)
            if len(members):
                hashes = window_hashes(words.words, width)[words.bounds[members]]
                order = np.argsort(hashes, kind="stable")
                self.short[width] = (hashes[order], members[order])

    def candidates(self, flat: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs where a window of the document shares a MinHash value with the item."""
        sizes = np.diff(bounds)
        found = set()
        # Blocks of a class are as long as its largest items, windows are two blocks in a row.
        grids = {}
        for step in self.classes:
            per_doc = (sizes + step - 1) // step
            doc = np.repeat(np.arange(len(sizes)), per_doc)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            grids[step] = (bounds[doc] + nth * step, doc)
        for k, factor in enumerate(FACTORS):
            values = flat * factor
            for step, (least, items) in self.classes.items():
                starts, doc = grids[step]
                minima = np.minimum.reduceat(values, starts)
                minima[:-1] = np.where(doc[:-1] == doc[1:], np.minimum(minima[:-1], minima[1:]), minima[:-1])
                left = np.searchsorted(least[k], minima, side="left")
                hit = np.flatnonzero(least[k][np.minimum(left, len(least[k]) - 1)] == minima)
                for w in hit.tolist():
                    at = int(left[w])
                    while at < len(least[k]) and least[k][at] == minima[w]:
                        found.add((int(doc[w]), int(items[k][at])))
                        at += 1
        return found

    def search(self, column: pa.Array) -> list[list[tuple[int, float]]]:
        """For each text, the items it contains and how much of each."""
        words = Shingles(column)
        flat, bounds = words.runs(WORDS_EACH)
        out: list[list[tuple[int, float]]] = [[] for _ in range(len(column))]
        if len(flat) and self.classes:
            for doc, item in sorted(self.candidates(flat, bounds)):
                share = float(np.isin(self.items[item], flat[bounds[doc] : bounds[doc + 1]]).mean())
                if share >= LEAST_CONTAINMENT:
                    out[doc].append((item, share))
        for width, (hashes, members) in self.short.items():
            runs, bounds = words.runs(width)
            hit = np.flatnonzero(np.isin(runs, hashes))
            for doc, run in sorted(set(zip((np.searchsorted(bounds, hit, side="right") - 1).tolist(), runs[hit].tolist()))):
                a, b = np.searchsorted(hashes, np.uint64(run)), np.searchsorted(hashes, np.uint64(run), side="right")
                out[doc].extend((item, 1.0) for item in members[a:b].tolist())
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Append ``leaks``: item_id and containment of each benchmark item that a document contains.

    Containment is the share of the item's distinct five-word runs, compared without case and
    punctuation.  A shorter item counts as one run, so the document must have its words in a row.  An
    item without words is never found, and a null or empty text contains none.  Repeated items are found
    each, and repeated rows are judged alike.  An existing column ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    numbered = isinstance(benchmark.schema["item_id"].dataType, T.IntegralType)
    id_type = T.LongType() if numbered else T.StringType()
    arrow_type = pa.list_(pa.struct([("item_id", pa.int64() if numbered else pa.string()), ("containment", pa.float64())]))
    found = T.ArrayType(T.StructType([T.StructField("item_id", id_type), T.StructField("containment", T.DoubleType())]))
    items = benchmark.select(F.col("item_id").cast(id_type), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // ITEMS_EACH + 1
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != "leaks"]
    # The row stays in one column meanwhile, so no name of its own can clash.
    out = docs.select(F.struct(*columns).alias("row"), "text", F.array().cast(found).alias("leaks"))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        index = ship(spark, (ItemIndex([r["text"] for r in rows]), [r["item_id"] for r in rows]))

        def compute(part, index=index):
            known, ids = index()
            hits = known.search(part.column("text"))
            return [pa.array([[{"item_id": ids[i], "containment": share} for i, share in found] for found in hits], arrow_type)]

        passed = ["row", "leaks", *(["text"] if k + 1 < passes else [])]
        out = add_columns(out, compute, [T.StructField("more", found)], passed).withColumn("leaks", F.concat("leaks", "more")).drop("more")
    return out.select("row.*", "leaks")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text contains no benchmark item, with their columns; null and empty texts stay."""
    rows = find_leaks(docs.select(F.struct(*docs.columns).alias("row"), "text"), benchmark, keep=["row"])
    return rows.where(F.size("leaks") == 0).select("row.*")
