"""Byte strings of a least length that occur more than once in a corpus, removed wherever they stand.

Candidate windows are gathered by their anchors, so equal ones meet in one partition together with
the text around them.  There a Burrows-Wheeler transform tells them apart: intervals of equal
prefixes are extended backwards, breadth first, which yields the longest common prefixes of
neighbouring suffixes in increasing order and stops at the least length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.repeat_candidates import anchor_lists, repeated_anchors, window_anchors, with_keys
from cardforge.llm.texts import add_columns, flat_bytes, mix, save, steps

WINDOW = 200
RUN = 64

# Bytes that one transform covers, and the most distinct contexts of an anchor that go into one.
# Anchors with more are spread by whole windows, which are counted before they are shuffled.
TRANSFORM_BYTES = 1 << 17
MOST_CONTEXTS = 5_000

BASE = 0x9E3779B97F4A7C15


def byte_runs(data: np.ndarray, run: int) -> np.ndarray:
    """A 64-bit hash of the ``run`` bytes from each byte on."""
    if len(data) < run:
        return np.zeros(0, np.uint64)
    power = np.cumprod(np.full(len(data), BASE, np.uint64))
    back = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power)])
    return mix((total[run:] - total[:-run]) * back[: len(data) - run + 1])


def rotation_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """All rotations of ``symbols`` (9 bits each) in order of at least their first ``depth`` symbols."""
    n = len(symbols)
    key = np.zeros(n, np.int64)
    for k in range(7):
        key = (key << 9) | np.roll(symbols, -k)
    done = 7
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        number = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if done >= depth or number[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = number
        key = rank * n + np.roll(rank, -done)
        done *= 2


def long_common_prefixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of rotations, and whether each shares at least ``least`` symbols with the one before it."""
    n = len(symbols)
    order = rotation_order(symbols, least)
    last = symbols[order - 1]
    by_symbol = np.argsort(last.astype(np.uint16), kind="stable")
    step = np.empty(n, np.int64)
    step[by_symbol] = np.arange(n)
    place = last[by_symbol] * n + by_symbol
    earlier = np.full(n, -1)
    same = last[by_symbol][1:] == last[by_symbol][:-1]
    earlier[by_symbol[1:][same]] = by_symbol[:-1][same]
    heads = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
    heads_to = np.cumsum(np.append(True, last[1:] != last[:-1]))
    open_ = np.ones(n + 1, bool)
    open_[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        # Each symbol that precedes an interval's suffixes begins at its first place there: the
        # interval's start or the head of a run of equal symbols.
        first, more = heads_to[low], heads_to[high - 1] - heads_to[low]
        owner = np.repeat(np.arange(len(low)), more)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(more) - more, more)
        at = np.concatenate([low, heads[first[owner] + nth]])
        owner = np.concatenate([np.arange(len(low)), owner])
        new = earlier[at] < low[owner]
        at, owner = at[new], owner[new]
        end = high[owner]
        wide = end - low[owner] > 1
        low = step[at]
        high = low + 1
        high[wide] = np.searchsorted(place, last[at[wide]] * n + end[wide])
        # A boundary reached for the first time has just this many symbols in common.
        fresh = open_[high]
        low, high = low[fresh], high[fresh]
        open_[high] = False
        if not len(low):
            break
    return order, open_[:n]


def repeated_starts(contexts: list[bytes], times: np.ndarray, window: int) -> list[np.ndarray]:
    """For each distinct context, the starts of windows that occur again, in it or in another."""
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[begins + sizes] = False
    symbols[inside] = np.frombuffer(b"".join(contexts), np.uint8).astype(np.int64) + 1
    order, shared = long_common_prefixes(symbols, window)
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = shared | np.append(shared[1:], False)
    return [
        np.arange(size - window + 1) if n > 1 else np.flatnonzero(repeated[begin : begin + size - window + 1])
        for begin, size, n in zip(begins.tolist(), sizes.tolist(), times.tolist())
    ]


def _anchored(part, window: int):
    data, bounds = flat_bytes(part.column("text"))
    runs = byte_runs(data, RUN)
    return data, bounds, runs, window_anchors(runs, bounds, RUN, window)


def _find_starts(contexts: DataFrame, window: int) -> DataFrame:
    """For each distinct context (c1, c2): the starts in it of windows that occur more than once."""
    distinct = contexts.groupBy("anchor", "c1", "c2", "context").agg(F.count("*").alias("n"))
    distinct = save(contexts.sparkSession, distinct, "byte-contexts")
    group = distinct.groupBy("anchor").agg(F.count("*").alias("members"))
    sized = distinct.join(group, "anchor")
    schema = "c1 long, c2 long, starts array<int>"

    def transform(batches):
        held: list = []
        size = 0

        def solve():
            c1, c2, _, context, n = zip(*held)
            starts = repeated_starts(list(context), np.array(n), window)
            return pa.RecordBatch.from_arrays(
                [pa.array(c1), pa.array(c2), pa.array([s.astype(np.int32) for s in starts], pa.list_(pa.int32()))],
                names=["c1", "c2", "starts"],
            )

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= TRANSFORM_BYTES and row[2] != held[-1][2]:
                    yield solve()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield solve()

    alone = sized.where("members = 1 and n > 1").select(
        "c1", "c2", F.sequence(F.lit(0), F.length("context") - window).alias("starts")
    )
    # A context by itself that occurs once can still repeat a window within itself.
    some = sized.where((F.col("members") <= MOST_CONTEXTS) & ((F.col("members") > 1) | (F.col("n") == 1))).select("c1", "c2", "anchor", "context", "n")
    solved = some.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(transform, schema)

    def spread(batches):
        for batch in batches:
            for part in steps(batch, "context"):
                for c1, c2, context, n in zip(*(column.to_pylist() for column in part.columns)):
                    count = len(context) - window + 1
                    hashes = [hashlib.blake2b(context[i : i + window], digest_size=16).digest() for i in range(count)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c1] * count), pa.array([c2] * count), pa.array([n] * count), pa.array(range(count), pa.int32()), pa.array(hashes, pa.binary())],
                        names=["c1", "c2", "n", "start", "hash"],
                    )

    many = sized.where(F.col("members") > MOST_CONTEXTS).select("c1", "c2", "context", "n")
    windows = many.mapInArrow(spread, "c1 long, c2 long, n long, start int, hash binary")
    again = windows.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")
    counted = windows.join(again, "hash").groupBy("c1", "c2").agg(F.collect_list("start").alias("starts"))
    return alone.union(solved).union(counted).where("size(starts) > 0")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """Per row: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A byte goes if a string of ``window`` bytes that covers it also starts anywhere else, in the
    same row or another, as the texts were given; repeated rows are each other's copies.  Spans
    are unbroken stretches of removed bytes.  A null text is empty.  With ``digest``, ``kept``
    is the SHA-256 of the bytes in hexadecimal digits.
    """
    spark = docs.sparkSession
    keyed = with_keys(docs)
    kept_type = T.StringType() if digest else T.BinaryType()

    def render(raw: bytes):
        return hashlib.sha256(raw).hexdigest() if digest else raw

    arrow_type = pa.string() if digest else pa.binary()

    def survey(part):
        _, bounds, runs, (_, doc, anchors) = _anchored(part, window)
        whole = [render(t) for t in part.column("text").cast(pa.binary()).to_pylist()]
        return [np.diff(bounds), pa.array(whole, arrow_type), anchor_lists(doc, anchors, part.num_rows, (runs, bounds))]

    fields = [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("whole", kept_type),
        T.StructField("anchors", T.ArrayType(T.LongType())),
    ]
    rows = save(spark, add_columns(keyed, survey, fields, ["doc_id", "order_id", "h1", "h2"]), "bytes-rows")
    copies = rows.groupBy("h1", "h2").agg(F.min("order_id").alias("first_id"), F.count("*").alias("copies"))

    # One of each text is searched; copies are each other's repeats as a whole.
    same = ["h1", "h2", "order_id"]
    firsts = rows.where("size(anchors) > 0").join(copies.withColumnRenamed("first_id", "order_id"), same)
    texts = save(spark, keyed.select("order_id", "h1", "text").join(repeated_anchors(firsts), ["order_id", "h1"]), "bytes-texts")

    def contexts(batches):
        for batch in batches:
            for part in steps(batch):
                data, bounds, _, (starts, doc, anchors) = _anchored(part, window)
                at = np.flatnonzero(np.isin(anchors, np.unique(part.column("anchors").flatten().to_numpy())))
                if not len(at):
                    continue
                new = np.append(True, (np.diff(at) > 1) | (anchors[at][1:] != anchors[at][:-1]) | (doc[at][1:] != doc[at][:-1]))
                first, last = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
                raw, owner = data.tobytes(), pa.array(doc[first])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("order_id").take(owner),
                        part.column("h1").take(owner),
                        pa.array((starts[first] - bounds[doc[first]])),
                        pa.array(anchors[first]),
                        pa.array([raw[a : b + window] for a, b in zip(starts[first].tolist(), starts[last].tolist())], pa.binary()),
                    ],
                    names=["order_id", "h1", "start", "anchor", "context"],
                )

    found = texts.mapInArrow(contexts, "order_id long, h1 long, start long, anchor long, context binary")
    found = save(
        spark, found.withColumns({"c1": F.xxhash64("context"), "c2": F.xxhash64(F.lit(1), "context")}), "bytes-found"
    )
    removed = (
        found.select("order_id", "h1", "start", "c1", "c2").join(_find_starts(found, window), ["c1", "c2"])
        .groupBy("order_id", "h1").agg(F.flatten(F.collect_list(F.expr("transform(starts, s -> s + start)"))).alias("starts"))
    )

    def cut(part):
        counts, spans, kept = [], [], []
        for text, starts in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("starts")):
            raw = np.frombuffer(text, np.uint8)
            edge = np.zeros(len(raw) + 1, np.int64)
            starts = starts.values.to_numpy()
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + window, -1)
            gone = np.cumsum(edge)[:-1] > 0
            counts.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
            kept.append(render(raw[~gone].tobytes()))
        return [pa.array(counts, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, arrow_type)]

    fields = [T.StructField("cut", T.LongType()), T.StructField("spans", T.LongType()), T.StructField("rest", kept_type)]
    cuts = add_columns(texts.drop("anchors").join(removed, ["order_id", "h1"]), cut, fields, ["order_id", "h1"], ["starts"])
    judged = rows.drop("anchors").join(copies, ["h1", "h2"]).join(cuts.dropDuplicates(["order_id", "h1"]), ["order_id", "h1"], "left")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= window)
    return judged.select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.lit(render(b""))).otherwise(F.coalesce("rest", "whole")).alias("kept"),
    )
