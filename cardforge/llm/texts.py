"""Shared helpers: Arrow passes over whole texts, words as arrays, saved tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.session import fresh_workspace

# Text bytes that one Python step works on at a time; a longer text is a step of its own.
STEP_BYTES = 3 << 19

# The ASCII white space that separates words: tab to carriage return, and space.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def steps(batch: pa.RecordBatch, column: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, so memory stays bounded."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def add_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], list],
    fields: list[T.StructField],
    keep: list[str] | None = None,
    read: list[str] | None = None,
    size: int = STEP_BYTES,
) -> DataFrame:
    """Append columns that ``compute`` derives from each step of rows.

    Columns in ``keep`` (default: all) pass through; one that bears the name of a new column
    gives way to it.  ``compute`` sees those, ``text``, and the columns in ``read``.
    A step has about ``size`` bytes of text.
    """
    added = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    schema = T.StructType([docs.schema[c] for c in kept] + fields)

    def run(batches):
        for batch in batches:
            for part in steps(batch, size=size):
                columns = [part.column(part.schema.get_field_index(c)) for c in kept] + [
                    x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in compute(part)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        # The worker lives on for other tasks; it need not hold this one's buffers.
        pa.default_memory_pool().release_unused()

    needed = list(dict.fromkeys([*kept, "text", *(read or [])]))
    return docs.select(*needed).mapInArrow(run, schema)


def strings(column: pa.Array) -> list[str]:
    """The texts of a column; a null text is empty."""
    return pc.fill_null(column, "").to_pylist()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and the offset at which each text begins (plus the end)."""
    texts = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of many texts in order: byte ranges, their values, and where each text's begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    values: pa.Array

    def ids(self) -> tuple[np.ndarray, pa.Array]:
        """A small integer for each word, equal for equal words, and the distinct words."""
        coded = self.values.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


# For loose comparison: capitals become small letters (also accented ones of Latin-1), ASCII punctuation goes.
LOOSE = np.arange(256, dtype=np.uint8)
LOOSE[65:91] += 32
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def split_words(column: pa.Array, loose: bool = False) -> Words:
    """Words are runs of bytes other than ASCII white space.

    With ``loose``, values have no capitals A-Z and no ASCII punctuation; words of nothing else go.
    """
    data, offsets = flat_bytes(column)
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~WHITE[data]
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = solid[1:-1][edges]
    last = edges[1:] - 1
    ends[last] = solid[1:-1][last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    inside = solid[1:-1]
    at = np.zeros(len(starts) + 1, dtype=np.int64)
    if loose:
        inside = inside & ~PUNCTUATION[data]
        before = np.concatenate([[0], np.cumsum(inside)])
        full = before[stops] > before[starts]
        starts, stops = starts[full], stops[full]
        at = np.append(before[starts], before[-1])
    else:
        np.cumsum(stops - starts, out=at[1:])
    kept = data[inside]
    if loose:
        kept = LOOSE[kept]
        kept[1:][(kept[:-1] == 0xC3) & (kept[1:] < 0x9F) & (kept[1:] != 0x97)] += 32
    values = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(kept)]
    )
    return Words(data, starts, stops, np.searchsorted(starts, offsets), values)


# Odd constants that mix 64-bit values.
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def hash_distinct(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` items, built from runs of doubled length.

    ``items`` holds one hash for each item; entry i covers items i to i + width - 1.
    """
    out, done, power, size = None, 0, mix(items + np.uint64(1)), 1
    while True:
        if width & size:
            if out is None:
                out = power
            else:
                n = len(power) - done
                out = mix(out[: max(n, 0)] * np.uint64(0x9E3779B97F4A7C15) + power[done:])
            done += size
        if done == width:
            return out[: max(0, len(items) - width + 1)]
        n = max(0, len(power) - size)
        power = mix(power[:n] * np.uint64(0xD6E8FEB86659FD93) + power[size:])
        size *= 2


def fold(doc_id: str = "doc_id") -> Column:
    """crc32 of the decimal id, by which rows are held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary"))


def ship(spark: SparkSession, value: object) -> Callable[[], object]:
    """A function by which tasks get ``value``, sent to each executor once and with its class."""
    sent, held = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get():
        if not held:
            held.append(pickle.loads(sent.value))
        return held[0]

    return get


def save(spark: SparkSession, frame: DataFrame, label: str, codec: str = "zstd") -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, which cuts its lineage."""
    path = f"{fresh_workspace(spark, label)}/table"
    frame.write.option("compression", codec).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
