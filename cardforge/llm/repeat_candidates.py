"""Which texts may share a window with another: found from a few sampled runs of each text.

Every window of a text is represented by the run with the smallest hash inside it, its anchor.
Equal windows have equal anchors, so a window whose anchor occurs once in the corpus occurs
once itself.  Neighbouring windows mostly share their anchor, which makes anchors few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardforge.llm.texts import mix

# Rows without a doc_id come after all others.
LAST_ID = (1 << 63) - 1


def with_keys(docs: DataFrame) -> DataFrame:
    """doc_id, text and keys: ``order_id`` to compare documents by, ``h1`` and ``h2`` for equal texts."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("order_id"),
        F.xxhash64(text).alias("h1"),
        F.xxhash64(F.lit(1), text).alias("h2"),
        text.alias("text"),
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(runs: np.ndarray, bounds: np.ndarray, run: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, the text and the anchor of every window that lies within one text.

    ``runs`` has a hash of the ``run`` items from each item on; ``bounds`` says where texts begin.
    """
    sizes = np.maximum(np.diff(bounds) - window + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(doc)) + np.repeat(bounds[:-1] - (np.cumsum(sizes) - sizes), sizes)
    if not len(starts):
        return starts, doc, np.zeros(0, np.int64)
    return starts, doc, sliding_min(runs, window - run + 1)[starts].view(np.int64)


def anchor_lists(
    doc: np.ndarray, anchors: np.ndarray, texts: int, places: tuple[np.ndarray, np.ndarray] | None = None
) -> pa.Array:
    """Each text's anchors.  With ``places`` (run hashes, text bounds), one that stands at several
    places of its text is listed twice, because windows may repeat within the text."""
    if not len(doc):
        return pa.array([[]] * texts, pa.list_(pa.int64()))
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1]))
    values, owners = anchors[new], doc[new]
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1]))
    values, owners = values[new], owners[new]
    if places:
        runs, bounds = places
        low = np.uint64((1 << 20) - 1)
        listed = np.zeros(1 << 20, bool)
        listed[values.view(np.uint64) & low] = True
        at = np.flatnonzero(listed[runs & low])
        found = np.sort(runs[at] + mix((np.searchsorted(bounds, at, side="right") - 1).astype(np.uint64)))
        wanted = values.view(np.uint64) + mix(owners.astype(np.uint64))
        times = np.searchsorted(found, wanted, side="right") - np.searchsorted(found, wanted)
        values, owners = np.repeat(values, np.minimum(times, 2)), np.repeat(owners, np.minimum(times, 2))
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owners, np.arange(texts + 1)), pa.int32()), pa.array(values)
    )


def repeated_anchors(firsts: DataFrame) -> DataFrame:
    """For each text (order_id, h1, anchors) that has some: those of its anchors that occur again."""
    each = firsts.select("order_id", "h1", F.explode("anchors").alias("anchor"))
    again = each.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    return each.join(again, "anchor").groupBy("order_id", "h1").agg(F.collect_set("anchor").alias("anchors"))
