"""Language of texts by a linear-chain conditional random field over their words.

Every word gets a label, so code-switched text is followed word by word: forward-backward gives each
label's probability at each word, and a text's language is the one with most words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.texts import Words, add_columns, flat_bytes, hash_distinct, mix, ship, split_words, strings

UNKNOWN = "und"

# Bounds of the training sample: texts of each language, and characters, which the languages share equally.
LANGUAGE_TEXTS = 400
TRAINING_CHARS = 2_500_000
# The part of its language's characters that one text may take; a longer text is read up to there.
TEXT_SHARE = 0.1

# Features are hashed into this many weights per label.
BUCKETS = 1 << 18
NGRAMS = (2, 3, 4)

# Words that forward-backward passes at a time; longer texts join their runs exactly.
RUN = 64
ROUNDS = 25


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of distinct words, and the word each belongs to, in order of words.

    Features are the n-grams between a begin and an end mark, which make affixes differ from
    inner n-grams, and the word itself for the lexicon.
    """
    n = len(words)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + n + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    word = np.repeat(np.arange(n), sizes + 2)
    begin = np.cumsum(sizes + 2) - sizes - 2
    marked = np.full(len(word), 2, np.uint64)
    inner = np.ones(len(word), bool)
    inner[begin] = inner[begin + sizes + 1] = False
    marked[begin + sizes + 1] = 3
    marked[inner] = data
    numbers, owners = [mix(hash_distinct(words)) % np.uint64(BUCKETS)], [np.arange(n)]
    code = marked
    for size in range(2, max(NGRAMS) + 1):
        code = (code[:-1] << np.uint64(8)) | marked[size - 1 :]
        if size in NGRAMS:
            whole = word[: len(code)] == word[size - 1 :]
            numbers.append(mix(code[whole] + np.uint64(size << 40)) % np.uint64(BUCKETS))
            owners.append(word[: len(code)][whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(numbers)[order].astype(np.int64), owner[order]


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights of features and transitions; ``labels`` are the languages learned."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, distinct: pa.Array) -> np.ndarray:
        """exp(score) of every label for each distinct word, the best being 1."""
        numbers, owner = word_features(distinct)
        starts = np.searchsorted(owner, np.arange(len(distinct)))
        scores = np.add.reduceat(self.weights[numbers], starts, axis=0)
        return np.maximum(np.exp(scores - scores.max(axis=1, keepdims=True)), 1e-30)

    def posteriors(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each word's label probabilities within its text (bounds as for words)."""
        step = np.exp(self.transitions)
        sizes = np.diff(bounds)
        per_doc = (sizes + RUN - 1) // RUN
        doc = np.repeat(np.arange(len(sizes)), per_doc)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
        start = bounds[doc] + nth * RUN
        length = np.minimum(RUN, bounds[doc + 1] - start)
        runs, labels = len(doc), len(self.labels)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        alive = [int(np.searchsorted(-length, -t, side="left")) for t in range(RUN)]
        # What a run does to any message that passes through it.
        through = np.tile(np.eye(labels), (runs, 1, 1))
        for t in range(RUN):
            n = alive[t]
            moved = (through[:n] @ step) * emissions[start[:n] + t][:, None, :]
            through[:n] = moved / moved.sum(axis=(1, 2), keepdims=True)
        place = np.empty(runs, np.int64)
        place[order] = np.arange(runs)
        ahead, back = np.full((runs, labels), 1 / labels), np.full((runs, labels), 1 / labels)
        first = np.cumsum(per_doc) - per_doc
        most = int(per_doc.max(initial=0))
        for k in range(1, most):
            here = place[first[per_doc > k] + k]
            before = place[first[per_doc > k] + k - 1]
            ahead[here] = _normal(np.einsum("ni,nij->nj", ahead[before], through[before]))
        for k in range(most - 2, -1, -1):
            here = place[first[per_doc > k + 1] + k]
            after = place[first[per_doc > k + 1] + k + 1]
            back[here] = _normal(np.einsum("nij,nj->ni", through[after], back[after]))
        out = np.empty_like(emissions)
        for t in range(RUN):
            n = alive[t]
            ahead[:n] = _normal((ahead[:n] @ step) * emissions[start[:n] + t])
            out[start[:n] + t] = ahead[:n]
        for t in range(RUN - 1, -1, -1):
            n = alive[t]
            at = start[:n] + t
            out[at] = _normal(out[at] * back[:n])
            back[:n] = _normal((emissions[at] * back[:n]) @ step.T)
        return out


def draw_texts(docs: DataFrame) -> list[tuple[str, str]]:
    """Texts and their languages to learn from: of every language the same number, or all it has.

    Texts are drawn by a hash, so equal texts count once and the order of rows does not matter.
    """
    known = docs.where("text is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    known = known.select("lang", F.xxhash64("text").alias("key"), "text")
    sizes = known.select("lang", "key").distinct().groupBy("lang").count().collect()
    if not sizes:
        return []
    share = max(1, TRAINING_CHARS // len(sizes))
    most = max(1, int(share * TEXT_SHARE))
    # Keys are spread evenly, so those up to this one are about twice the texts needed.
    last = [(r["lang"], min(2**63 - 1, 2**64 * 2 * LANGUAGE_TEXTS // r["count"] - 2**63)) for r in sizes]
    lasts = docs.sparkSession.createDataFrame(last, "lang string, last long")
    drawn = known.join(F.broadcast(lasts), "lang").where("key <= last").groupBy("lang", "key")
    texts = drawn.agg(F.min(F.substring("text", 1, most)).alias("text"))
    rows, left, taken = [], {r["lang"]: share for r in sizes}, Counter()
    for row in texts.orderBy(F.xxhash64("key"), "key", "lang").toLocalIterator():
        lang, text = row["lang"], row["text"][: left[row["lang"]]]
        if text and taken[lang] < LANGUAGE_TEXTS:
            rows.append((text, lang))
            left[lang] -= len(text)
            taken[lang] += 1
    return rows


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from documents with a text and a language (``lang``); None where there are none.

    Every word of a training text bears the text's language.  The texts stand end to end, so the
    transitions between languages are learned where one text ends and the next begins.
    """
    rows = draw_texts(docs)
    words = split_words(pa.array([text for text, _ in rows], pa.string()), loose=True)
    ids, distinct = words.ids()
    if not len(ids):
        return None
    labels = sorted({lang for _, lang in rows})
    truth = np.repeat([labels.index(lang) for _, lang in rows], np.diff(words.bounds))
    numbers, owner = word_features(distinct)
    starts = np.searchsorted(owner, np.arange(len(distinct)))
    k = len(labels)
    runs = -(-len(ids) // RUN)
    pad = runs * RUN - len(ids)
    ids, truth = np.concatenate([ids, ids[:1].repeat(pad)]), np.concatenate([truth, truth[:1].repeat(pad)])
    ids, truth = ids.reshape(runs, RUN), truth.reshape(runs, RUN)
    seen = np.zeros((len(distinct), k))
    np.add.at(seen, (ids.ravel(), truth.ravel()), 1)
    pairs = np.zeros((k, k))
    np.add.at(pairs, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    model = LanguageModel(labels, np.zeros((BUCKETS, k)), np.zeros((k, k)))
    used, inverse = np.unique(numbers, return_inverse=True)
    squares, squares_t = np.full((len(used), k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(ROUNDS):
        emissions = model.emissions(distinct)[ids]
        step = np.exp(model.transitions)
        ahead = np.empty_like(emissions)
        now = np.full((runs, k), 1 / k)
        for t in range(RUN):
            now = _normal((now @ step if t else now) * emissions[:, t])
            ahead[:, t] = now
        back, joint = np.full((runs, k), 1 / k), np.zeros((k, k))
        expected = np.zeros((len(distinct), k))
        marginals = np.empty_like(emissions)
        for t in range(RUN - 1, -1, -1):
            marginals[:, t] = _normal(ahead[:, t] * back)
            if t:
                after = emissions[:, t] * back
                both = ahead[:, t - 1][:, :, None] * step * after[:, None, :]
                joint += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                back = _normal(after @ step.T)
        for j in range(k):
            expected[:, j] = np.bincount(ids.ravel(), marginals[:, :, j].ravel(), len(distinct))
        error = (seen - expected)[owner]
        gradient = np.column_stack([np.bincount(inverse, error[:, j], len(used)) for j in range(k)]) - 0.1 * model.weights[used]
        # Each weight's step shrinks with the gradients that it has seen.
        squares += gradient**2
        model.weights[used] += 0.3 * gradient / np.sqrt(squares)
        gradient = pairs - joint - 0.1 * model.transitions
        squares_t += gradient**2
        model.transitions += 0.3 * gradient / np.sqrt(squares_t)
    return model


PARTS = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())])
)


def _parts(column: pa.Array, words: Words, best: np.ndarray, known: np.ndarray, labels: list[str]) -> pa.Array:
    """Runs of words with the same ``best`` label, for the texts that are ``known``; code points, end exclusive."""
    doc = np.repeat(np.arange(len(known)), np.diff(words.bounds))
    edge = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(best, prepend=-1) != 0))
    last = np.append(edge[1:], len(doc))[: len(edge)] - 1
    edge, last = edge[known[doc[edge]]], last[known[doc[edge]]]
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    begin = points[flat_bytes(column)[1][doc[edge]]]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[edge], minlength=len(known)))])
    columns = [points[words.starts[edge]] - begin, points[words.ends[last]] - begin]
    names = pa.array(labels, pa.string()).take(pa.array(best[edge]))
    runs = pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns), names], names=["start", "end", "lang"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None, parts: bool = True
) -> DataFrame:
    """Append ``lang_pred`` and ``score``, the mean probability of that language over the words.

    With ``parts``, also append ``lang_parts``: start, end and language of each run of words in one
    language, so a text that changes its language has several.

    A text that is null or has no letter is ``und`` with score 0 and has no parts, and so is every
    text without a model.  Existing columns with these names are replaced.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    fields += [T.StructField("lang_parts", PARTS)] if parts else []
    if model is None:
        rest = [c for c in (docs.columns if keep is None else keep) if c.lower() not in {f.name for f in fields}]
        none = [F.lit(UNKNOWN), F.lit(0.0), F.array().cast(PARTS)]
        return docs.select(*rest, *(value.alias(f.name) for value, f in zip(none, fields)))
    shipped = ship(docs.sparkSession, model)

    def compute(part):
        model = shipped()
        words = split_words(part.column("text"), loose=True)
        sizes = np.diff(words.bounds)
        ids, distinct = words.ids()
        share, chances = np.zeros((len(sizes), len(model.labels))), np.zeros((0, len(model.labels)))
        if len(ids):
            chances = model.posteriors(model.emissions(distinct)[ids], words.bounds)
            full = np.flatnonzero(sizes)
            share[full] = np.add.reduceat(chances, words.bounds[full], axis=0) / sizes[full, None]
        best = share.argmax(axis=1)
        known = [n > 0 and any(map(str.isalpha, text)) for n, text in zip(sizes.tolist(), strings(part.column("text")))]
        columns = [
            pa.array([model.labels[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)], pa.string()),
            np.where(known, share.max(axis=1), 0.0).clip(0, 1),
        ]
        if parts:
            columns.append(_parts(part.column("text"), words, chances.argmax(axis=1), np.array(known, bool), model.labels))
        return columns

    return add_columns(docs, compute, fields, keep)
