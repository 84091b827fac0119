"""Toxicity of texts: boosted trees over lexicon densities and style rates, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.texts import add_columns, hash_distinct, save, split_words

# Labelled documents that the model is fitted on; of more, these come first by a hash of their id.
TRAINING_ROWS = 12_000

# The lexicon: words and word beginnings (in bytes) that mark toxic documents, the strongest first.
LEXICON_SIZE = 5_000
STEMS = (3, 4, 5, 6, 7)
LEAST_DOCUMENTS = 5
LEAST_G2 = 20.0

# A document with this score or more counts as toxic.
THRESHOLD = 0.3

SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre usted ustedes tus vos".split()
NEAR = 5

# Digits that stand for letters in disguised words: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[[48, 49, 51, 52, 53, 55]] = list(b"oieast")

FEATURES = [
    "hits", "hit density", "distinct hits", "weight density", "strongest hit", "hits near second person",
    "second person density", "capitals", "exclamations", "symbols", "obfuscated words", "length",
]


def term_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the terms that each distinct word has, 0 where it has none, whether it mixes letters and digits, and its hash.

    The first key stands for the whole word, the others for its beginnings.  Words too short for a
    term have a hash all the same.
    """
    n = len(words)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + n + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    digit = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
    digits = digit[offsets[1:]] - digit[offsets[:-1]]
    keys = np.zeros((n, 1 + len(STEMS)), np.uint64)
    low = np.uint64(0xFF)
    hashes = hash_distinct(words)
    keys[:, 0] = np.where(sizes >= STEMS[0], hashes & ~low, 0)
    start = np.zeros(n, np.uint64)
    for k in range(max(STEMS)):
        inside = sizes > k
        start[inside] |= LETTERS[data[offsets[:-1][inside] + k]].astype(np.uint64) << np.uint64(56 - 8 * k)
        if k + 1 in STEMS:
            keys[:, 1 + STEMS.index(k + 1)] = np.where(inside, start | np.uint64(k + 1), 0)
    return keys, (digits > 0) & (digits < sizes), hashes


def learn_lexicon(sample: DataFrame) -> dict[int, float]:
    """Log odds of the terms that occur in toxic documents far more often than elsewhere (columns text, toxic)."""

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy().astype(bool)
            words = split_words(batch.column("text"), loose=True)
            ids, distinct = words.ids()
            doc = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
            keys, _, _ = term_keys(distinct)
            pairs = np.unique(doc * max(1, len(distinct)) + ids)
            doc, word = np.divmod(pairs, max(1, len(distinct)))
            names, number = np.unique(keys, return_inverse=True)
            number = number.reshape(keys.shape)[word]
            pairs = np.unique(doc[:, None] * max(1, len(names)) + number)
            doc, term = np.divmod(pairs, max(1, len(names)))
            both = np.bincount(term, minlength=len(names))
            bad = np.bincount(term[toxic[doc]], minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad), pa.array(both)], names=["term", "bad", "n"])

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    bad_docs, all_docs = float(totals[0] or 0), float(totals[1])
    if not 0 < bad_docs < all_docs:
        return {}
    counted = sample.mapInArrow(count, "term long, bad long, n long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    rate = bad_docs / all_docs
    share = F.col("bad") / F.col("n")

    def part(k, expected):
        return F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)

    clean = F.col("n") - F.col("bad")
    g2 = 2 * (part(F.col("bad"), F.col("n") * rate) + part(clean, F.col("n") * (1 - rate)))
    odds = F.log((F.col("bad") + 0.5) / bad_docs) - F.log((clean + 0.5) / (all_docs - bad_docs))
    strong = counted.where((F.col("term") != 0) & (F.col("bad") >= LEAST_DOCUMENTS) & (share > rate) & (g2 >= LEAST_G2))
    return {r["term"]: r["odds"] for r in strong.select("term", odds.alias("odds"), g2.alias("g2")).where("odds > 1").orderBy(F.desc("g2"), "term").limit(LEXICON_SIZE).collect()}


def add_features(rows: DataFrame, lexicon: dict[int, float], keep: list[str]) -> DataFrame:
    """Append ``features``, one number for each of ``FEATURES``."""
    known = np.array(sorted(lexicon) or [0], np.int64)
    shipped = rows.sparkSession.sparkContext.broadcast((known, np.array([lexicon.get(k, 0.0) for k in known.tolist()])))
    persons = hash_distinct(pa.array([w.encode() for w in SECOND_PERSON]))

    def compute(part):
        known, strength = shipped.value
        words = split_words(part.column("text"), loose=True)
        ids, distinct = words.ids()
        n = np.diff(words.bounds)
        doc = np.repeat(np.arange(len(n)), n)
        keys, mixed, hashes = term_keys(distinct)
        at = np.minimum(np.searchsorted(known, keys.view(np.int64)), len(known) - 1)
        weight = np.where(known[at] == keys.view(np.int64), strength[at], 0.0).max(axis=1)
        weights, persons_at, data = weight[ids], np.isin(hashes, persons)[ids], words.data
        hit = weights > 0

        def total(x):
            return np.bincount(doc, weights=x, minlength=len(n))

        def rate(mask):
            before = np.concatenate([[0], np.cumsum(mask)])
            return total(before[words.ends] - before[words.starts])

        before = np.concatenate([[0], np.cumsum(persons_at)])
        place = np.arange(len(ids))
        first, last = np.maximum(place - NEAR, words.bounds[doc]), np.minimum(place + NEAR + 1, words.bounds[doc + 1])
        near = before[last] > before[first]
        pairs = np.unique(doc[hit] * (len(distinct) + 1) + ids[hit])
        strongest = np.zeros(len(n))
        np.maximum.at(strongest, doc, weights)
        length, chars = np.maximum(n, 1), np.maximum(rate(np.ones(len(data), bool)), 1)
        table = np.column_stack([
            total(hit), total(hit) / length, np.bincount(pairs // (len(distinct) + 1), minlength=len(n)), total(weights) / length,
            strongest, total(hit & near), total(persons_at) / length, rate((data >= 65) & (data <= 90)) / chars,
            rate(data == 33) / chars, rate(np.isin(data, list(b"#*$%&@"))) / chars, total(mixed[ids]) / length, np.log1p(n),
        ])
        flat = pa.array(table.ravel())
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * len(FEATURES), pa.int32()), flat)]

    return add_columns(rows, compute, [T.StructField("features", T.ArrayType(T.DoubleType()))], keep)


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees over its features, and the calibration of their output.

    With too few examples there are no trees, and every score is ``prior``, the share of toxic ones.
    """

    lexicon: dict[int, float]
    trees: object = None
    calibration: object = None
    prior: float = 0.0

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` and ``score``, from 0 to 1, which depends on the text alone.

        A null text is scored as an empty one.  An existing column ``score`` is replaced.
        """
        keep = [c for c in keep if c.lower() != "score"]
        if self.trees is None:
            return docs.select(*keep).withColumn("score", F.lit(self.prior))
        # The row stays in one column meanwhile, so no name of its own can clash.
        rows = docs.select(F.struct(*keep).alias("row"), "text")
        vectors = add_features(rows, self.lexicon, ["row"]).select("row", array_to_vector("features").alias("features"))
        scored = self.calibration.transform(self.trees.transform(vectors).select("row", vector_to_array("probability")[1].alias("raw")))
        return scored.select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated"))).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents with a label ``toxic``; labels of the same doc_id count as toxic if one is.

    A sixth of the documents is kept from the lexicon and the trees, and calibrates their output.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    chosen = chosen.withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibrates")), F.lit(6)) == 0)
    # The sample has a fixed size, so it is sent to the documents, not they to it.
    sample = save(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    lexicon = learn_lexicon(sample.where("not calibrates"))
    rows = add_features(sample, lexicon, ["doc_id", "toxic", "calibrates"]).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    prior = float(rows["toxic"].mean()) if len(rows) else 0.0
    # Both shares need examples of both classes.
    if not len(rows) or (rows.groupby("calibrates")["toxic"].nunique().reindex([False, True], fill_value=0) < 2).any():
        return ToxicityModel(lexicon, prior=prior)
    frame = spark.createDataFrame(
        [(float(t), list(map(float, f)), bool(c)) for t, f, c in zip(rows["toxic"], rows["features"], rows["calibrates"])],
        "label double, features array<double>, calibrates boolean",
    ).select("label", array_to_vector("features").alias("features"), "calibrates").coalesce(4)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, maxBins=64).fit(frame.where("not calibrates"))
    raw = trees.transform(frame.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw)
    return ToxicityModel(lexicon, trees, calibration, prior)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with their columns.

    Null and empty texts score as texts without words, which stay unless most labelled ones are toxic;
    repeated rows are judged alike.
    """
    model = fit_toxicity(docs, labels)
    row = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return model.score(row, ["row"]).where(F.col("score") < THRESHOLD).select("row.*")
