"""Passages that an earlier document has already: found by runs of words of doubled length.

Runs of a quarter of a window are compared first.  Where one of them repeats, runs of twice its length
are, and where those repeat, whole windows.  Longer repeats are unions of windows, so doubling ends there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.repeat_candidates import anchor_lists, repeated_anchors, window_anchors, with_keys
from cardforge.llm.texts import add_columns, hash_distinct, mix, save, split_words, steps, window_hashes

WINDOW = 50
DOUBLINGS = 2

# Windows that make up more than this part of all are at most as many as it goes into one.
COMMON = 1 / 1000


def _render(words: list[bytes], digest: bool) -> str:
    joined = b" ".join(words)
    return hashlib.sha256(joined).hexdigest() if digest else joined.decode()


def _windows(part, window: int, run: int):
    """The word hashes of a step, where its texts begin, and the start, text and anchor of its windows."""
    words = split_words(part.column("text"))
    ids, distinct = words.ids()
    items = hash_distinct(distinct)[ids] if len(ids) else np.zeros(0, np.uint64)
    return items, words.bounds, window_anchors(window_hashes(items, run), words.bounds, run, window)


def _repeated(part, anchors: np.ndarray) -> np.ndarray:
    """The windows whose anchor is one of those listed for the texts of a step."""
    return np.flatnonzero(np.isin(anchors, np.unique(part.column("anchors").flatten().to_numpy())))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """Per row: doc_id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if a window of ``window`` words that covers it also starts in a document with a
    smaller doc_id, as the documents were given.  Rows without a doc_id count as the last ones.
    Rows with the same doc_id do not take from each other, and a null text has no words.  With
    ``digest``, ``kept`` is the SHA-256 of the text instead.
    """
    spark = docs.sparkSession
    keyed = with_keys(docs)
    runs = [-(-window // 2**k) for k in range(DOUBLINGS, 0, -1)]

    def survey(part):
        _, bounds, (_, doc, anchors) = _windows(part, window, runs[0])
        whole = [_render(t.split(), digest) for t in part.column("text").cast(pa.binary()).to_pylist()]
        return [np.diff(bounds), pa.array(whole, pa.string()), anchor_lists(doc, anchors, part.num_rows)]

    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("whole", T.StringType()),
        T.StructField("anchors", T.ArrayType(T.LongType())),
    ]
    rows = save(spark, add_columns(keyed, survey, fields, ["doc_id", "order_id", "h1", "h2"]), "passages-rows")
    first = rows.groupBy("h1", "h2").agg(F.min("order_id").alias("first_id"))

    # Copies of a text need no search: all their windows start in the first of them.
    same = ["h1", "h2", "order_id"]
    firsts = rows.where("size(anchors) > 0").join(first.withColumnRenamed("first_id", "order_id"), same)
    texts = save(spark, keyed.select("order_id", "h1", "text").join(repeated_anchors(firsts), ["order_id", "h1"]), "passages-texts")

    for run, longer in zip(runs, runs[1:]):

        def lengthen(part, run=run, longer=longer):
            items, bounds, (_, doc, anchors) = _windows(part, window, run)
            at = _repeated(part, anchors)
            _, _, anchors = window_anchors(window_hashes(items, longer), bounds, longer, window)
            return [anchor_lists(doc[at], anchors[at], part.num_rows)]

        longer_runs = add_columns(texts, lengthen, [T.StructField("anchors", T.ArrayType(T.LongType()))], ["order_id", "h1"], ["anchors"])
        again = repeated_anchors(save(spark, longer_runs, "passages-runs"))
        texts = save(spark, texts.drop("anchors").join(again, ["order_id", "h1"]), "passages-texts")

    def full_windows(batches):
        for batch in batches:
            for part in steps(batch):
                items, _, (starts, doc, anchors) = _windows(part, window, runs[-1])
                at = _repeated(part, anchors)
                begins = np.searchsorted(doc, np.arange(part.num_rows))
                owner = pa.array(doc[at])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("order_id").take(owner),
                        part.column("h1").take(owner),
                        pa.array((at - begins[doc[at]]).astype(np.int32)),
                        # Two hashes, because among very many windows one alone would meet by chance.
                        pa.array(window_hashes(items, window)[starts[at]].view(np.int64)),
                        pa.array(window_hashes(mix(items), window)[starts[at]].view(np.int64)),
                    ],
                    names=["order_id", "h1", "start", "hash", "check"],
                )

    schema = "order_id long, h1 long, start int, hash long, check long"
    windows, same = save(spark, texts.mapInArrow(full_windows, schema), "passages-windows"), ["hash", "check"]
    ranges = windows.groupBy(*same).agg(F.min("order_id").alias("earliest"), F.max("order_id").alias("latest"), F.count("*").alias("n"))
    ranges = save(spark, ranges.where("earliest < latest").drop("latest"), "passages-earliest")
    # The few windows that very many texts share are sent to all tasks, so that none gets all their places.
    common = F.col("n") > windows.count() * COMMON
    shared = F.broadcast(ranges.where(common).drop("n"))
    late = windows.join(shared, same).unionByName(
        windows.join(shared.select(*same), same, "left_anti").join(ranges.where(~common).drop("n"), same)
    )
    removed = late.where("order_id > earliest").groupBy("order_id", "h1").agg(F.collect_set("start").alias("starts"))

    def cut(part):
        counts, kept = [], []
        for text, starts in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("starts")):
            words = text.split()
            edge = np.zeros(len(words) + 1, np.int64)
            starts = starts.values.to_numpy()
            edge[starts] += 1
            edge[starts + window] -= 1
            stays = np.cumsum(edge)[:-1] == 0
            counts.append(len(words) - int(stays.sum()))
            kept.append(_render([words[i] for i in np.flatnonzero(stays)], digest))
        return [pa.array(counts, pa.int64()), pa.array(kept, pa.string())]

    fields = [T.StructField("cut", T.LongType()), T.StructField("rest", T.StringType())]
    cuts = add_columns(texts.drop("anchors").join(removed, ["order_id", "h1"]), cut, fields, ["order_id", "h1"], ["starts"])
    judged = rows.drop("anchors").join(first, ["h1", "h2"]).join(cuts.dropDuplicates(["order_id", "h1"]), ["order_id", "h1"], "left")
    copied = (F.col("order_id") > F.col("first_id")) & (F.col("n_words") >= window)
    return judged.select(
        "doc_id",
        "n_words",
        F.when(copied, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
        F.when(copied, _render([], digest)).otherwise(F.coalesce("rest", "whole")).alias("kept"),
    )
