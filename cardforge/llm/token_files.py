"""Token ids in compact files: one canonical Huffman code for a whole corpus.

A file set is two tables in one folder.  ``codes`` holds the length of each id's code; lengths
alone fix a canonical code.  ``documents`` holds one row per document in ascending order of
doc_id: its coded ids, and the bit offset of every block of 256 ids, so blocks are decoded
independently of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.chunk_tables import ByteLevelTable, read_model, table_for
from cardforge.llm.texts import add_columns, flat_bytes, save, strings
from cardforge.session import fresh_workspace

BLOCK = 256

# Text bytes that are encoded at a time: a step looks each of its distinct words up once.
ENCODED_BYTES = 6 << 20

# Ids that are packed at a time, few enough for a processor's cache, and ids that are counted or decoded at a time.
PACKED_IDS, READ_IDS = 1 << 17, 1 << 19

# Bits of the longest code, unless the vocabulary needs more: the decoding table has 2 ** LONGEST entries.
LONGEST = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code lengths of least total size, none over ``longest`` (package-merge); 0 where the count is 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, merged = [], leaves
    is_leaf = np.ones(len(leaves), bool)
    for _ in range(longest):
        levels.append(is_leaf)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        merged, is_leaf = both[order], order < len(leaves)
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:take].sum())
        lengths[used[:taken]] += 1
        take = 2 * (take - taken)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id, each one more than the last."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    top = int(sizes.max(initial=0))
    starts = np.concatenate([[0], np.cumsum(1 << (top - sizes))[:-1]]) if len(sizes) else sizes
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (top - sizes)
    return codes


def pack(ids: np.ndarray, bounds: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[list, list]:
    """Code each document's ids; returns payloads and the bit offsets of their blocks."""
    size = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    doc_bits = ends[bounds[1:]] - ends[bounds[:-1]]
    # Every document begins at a 64-bit word of its own.
    words = np.concatenate([[0], np.cumsum((doc_bits + 63) // 64)])
    shift = np.repeat(words[:-1] * 64 - ends[bounds[:-1]], np.diff(bounds))
    at = ends[:-1] + shift
    out = np.zeros(words[-1] * 2 + 1, np.uint32)
    if len(ids):
        # A code begins in one half word and ends there or in the next, as no code is longer than 32 bits.
        half = at >> 5
        high = (codes << (64 - lengths.astype(np.uint64)) % 64)[ids] >> (at & 31).view(np.uint64)
        first = np.flatnonzero(np.diff(half, prepend=-1))
        both, half = np.bitwise_or.reduceat(high, first), half[first]
        out[half] = both >> 32
        out[half + 1] |= both.astype(np.uint32)
    raw = out.astype(">u4").tobytes()
    payloads, blocks = [], []
    for k in range(len(bounds) - 1):
        begin = int(words[k]) * 8
        payloads.append(raw[begin : begin + int(doc_bits[k] + 7) // 8])
        blocks.append((at[bounds[k] : bounds[k + 1] : BLOCK] - words[k] * 64).astype("<u4" if doc_bits[k] < 1 << 32 else "<u8").tobytes())
    return payloads, blocks


class Decoder:
    """Looks up the next bits of many blocks at once."""

    def __init__(self, lengths: np.ndarray):
        codes = canonical_codes(lengths)
        self.top = int(lengths.max(initial=1))
        self.ids = np.zeros(1 << self.top, np.uint32)
        self.sizes = np.ones(1 << self.top, np.uint8)
        order = np.lexsort((codes, lengths))
        order = order[lengths[order] > 0]
        span = 1 << (self.top - lengths[order].astype(np.int64))
        self.ids[: span.sum()] = np.repeat(order, span)
        self.sizes[: span.sum()] = np.repeat(lengths[order], span)

    def decode(self, payloads: list[bytes], blocks: list[bytes], counts: np.ndarray) -> np.ndarray:
        """The ids of all documents end to end."""
        total = int(counts.sum())
        out = np.zeros(total, np.uint32)
        if not total:
            return out
        sizes = np.array([len(p) for p in payloads], np.int64)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(payloads) + bytes(8), np.uint8).astype(np.uint64)
        # Entry i has the 32 bits from byte i on.
        view = (data[:-3] << np.uint64(24)) | (data[1:-2] << np.uint64(16)) | (data[2:-1] << np.uint64(8)) | data[3:]
        per_doc = (counts + BLOCK - 1) // BLOCK
        doc = np.repeat(np.arange(len(counts)), per_doc)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
        offset = np.concatenate([np.frombuffer(b, "<u4" if len(b) == 4 * n else "<u8").astype(np.int64) for b, n in zip(blocks, per_doc)])
        bit = offset + begins[doc] * 8
        left = np.minimum(BLOCK, counts[doc] - nth * BLOCK)
        to = (np.cumsum(counts) - counts)[doc] + nth * BLOCK
        order = np.argsort(-left, kind="stable")
        bit, left, to = bit[order], left[order], to[order]
        alive = np.searchsorted(-left, -np.arange(BLOCK), side="left")
        mask, top = np.uint64((1 << self.top) - 1), 32 - self.top
        for step in range(int(left[0])):
            n = alive[step]
            now = bit[:n]
            code = ((view[now >> 3] >> (top - (now & 7)).astype(np.uint64)) & mask).astype(np.int64)
            out[to[:n] + step] = self.ids[code]
            bit[:n] = now + self.sizes[code]
        return out


def write_token_files(
    docs: DataFrame, model_path: str, path: str, end_id: int | None = None
) -> None:
    """Encode every text and write the file set below ``path``, in ascending order of doc_id.

    A null text has no ids but ``end_id``, which is appended to each document when given.  Rows
    without a doc_id come first; rows that share one stay separate and follow each other.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(model_path))
    fields = [T.StructField("ids", T.BinaryType())]

    def encode(part):
        table = table_for(ByteLevelTable, model.value)
        tail = b"" if end_id is None else np.array([end_id], table.dtype).tobytes()
        return [pa.array([ids + tail for ids in table.encode(strings(part.column("text")))], pa.binary())]

    coded = save(spark, add_columns(docs, encode, fields, keep=["doc_id"], size=ENCODED_BYTES), "token-ids", codec="snappy")
    dtype = table_for(ByteLevelTable, model.value).dtype

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = flat_bytes(batch.column(0))[0].view(dtype)
            for at in range(0, len(ids), READ_IDS):
                more = np.bincount(ids[at : at + READ_IDS])
                if len(more) > len(total):
                    total = np.concatenate([total, np.zeros(len(more) - len(total), np.int64)])
                total[: len(more)] += more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    # One row per id of the vocabulary reaches the driver.
    rows = coded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    spark.createDataFrame(
        [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int"
    ).coalesce(1).write.parquet(f"{path}/codes")
    shipped = spark.sparkContext.broadcast(lengths)

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = coded.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def squeeze(batches):
        lengths = shipped.value
        codes = canonical_codes(lengths)
        for batch in batches:
            doc_ids = batch.column(0)
            known = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
            at = 0
            raw = batch.column(1)
            while at < len(raw):
                part, size = [], 0
                while at + len(part) < len(raw) and size < PACKED_IDS:
                    part.append(np.frombuffer(raw[at + len(part)].as_buffer(), dtype))
                    size += len(part[-1])
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in part])])
                payloads, blocks = pack(np.concatenate(part), bounds, codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.slice(at, len(part)),
                        pa.array(np.searchsorted(cuts, known[at : at + len(part)], side="left").astype(np.int32)),
                        pa.array(np.diff(bounds)),
                        pa.array(payloads, pa.binary()),
                        pa.array(blocks, pa.binary()),
                    ],
                    names=["doc_id", "part", "n_tokens", "payload", "blocks"],
                )
                at += len(part)

    def number(batches):
        start = 0
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            ends = start + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - sizes)], names=[*batch.schema.names, "start_in_part"])
            start = int(ends[-1]) if len(ends) else start

    schema = "doc_id long, part int, n_tokens long, payload binary, blocks binary"
    packed = coded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(squeeze, schema)
    ordered = packed.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("doc_id", "n_tokens", "payload")
    # Codes have no redundancy left for a general compressor.
    ordered.mapInArrow(number, f"{schema}, start_in_part long").write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: doc_id, ``start`` (ids before the document), n_tokens and
    ``token_ids`` (little-endian unsigned 32-bit)."""
    table = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint8)
    lengths[table["id"].to_numpy(np.int64)] = table["length"].to_numpy(np.uint8)
    shipped = spark.sparkContext.broadcast(lengths)
    files = spark.read.parquet(f"{path}/documents")
    sizes = {r["part"]: r["n"] for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    def decode(batches):
        decoder = Decoder(shipped.value)
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(np.cumsum(counts[at:]), READ_IDS, side="right")) + at)
                rows = batch.slice(at, stop - at)
                n = counts[at:stop]
                ids = decoder.decode(rows.column("payload").to_pylist(), rows.column("blocks").to_pylist(), n)
                edges = np.concatenate([[0], np.cumsum(n)]) * 4
                raw = ids.astype("<u4").tobytes()
                start = rows.column("start_in_part").to_numpy() + np.array([before[p] for p in rows.column("part").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(start), pa.array(n), pa.array([raw[a:b] for a, b in zip(edges, edges[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "token_ids"],
                )
                at = stop

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids binary")


def tokenize_to_files(docs: DataFrame, model_path: str, end_id: int | None = None) -> DataFrame:
    """Write a file set to the shared folder and return what its files hold."""
    spark = docs.sparkSession
    path = f"{fresh_workspace(spark, 'tokens')}/files"
    write_token_files(docs, model_path, path, end_id)
    return read_token_files(spark, path)
