"""Phrases whose words stand together more often than their parts would suggest.

A frequent phrase has only frequent words, so the texts are first read for the words of each branch, and the
frequent ones get numbers.  The numbers of a phrase's words make up its hash, which no other phrase shares.
Then the texts are read once more.  All word positions advance together, one word a level, through a
double-array trie of bounded size, which holds the phrases that a share of the texts has most often, and every
phrase that they reach is counted on the spot.  The phrases that the trie has no room for are summed by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardforge.llm.texts import flat_bytes, hash_distinct, mix, save, ship, steps
from cardforge.llm.tries import DoubleArrayTrie
from cardforge.operators.ordering import top_n_per_group

# Hashes that a task adds up by itself before Spark sums them, and phrases that the trie holds at most.
HASHES_EACH = 1_000_000
PHRASES_EACH = 250_000

# Rows that Python hands to Spark at a time.
ROWS_OUT = 1 << 16

# One text in so many is looked at to choose the phrases of the trie.  The choice changes the time, not the counts.
TEXTS_A_LOOK = 16

# Words of more bytes are hashed one by one.
LONG_WORD = 64

# Masks that keep the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Capitals A-Z become small letters.  Space and tab part words; these marks and line ends part pieces.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MARKS = np.zeros(256, bool)
MARKS[[*b".,;:!?", 10, 11, 12, 13]] = True
GAPS = MARKS.copy()
GAPS[[9, 32]] = True


def split_pieces(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts in order: their ids, the distinct words, the text and the piece of each."""
    data, offsets = flat_bytes(column)
    data = LOWER[data]
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    solid = ~GAPS[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (solid[1:] != solid[:-1]) | (owner[1:] != owner[:-1])
    bounds = np.flatnonzero(edge)
    filled = solid[bounds[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = bounds[:-1][filled], bounds[1:][filled]
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[solid])]).dictionary_encode()
    doc = owner[starts]
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary, doc, np.cumsum(MARKS[data])[starts] + doc


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, from eight bytes at a time of all words together."""
    starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]
    left = np.diff(starts)
    out = mix(left.astype(np.uint64))
    long = np.flatnonzero(left > LONG_WORD)
    out[long] = hash_distinct(words.take(pa.array(long)))
    data = np.append(np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    active = np.flatnonzero((left > 0) & (left <= LONG_WORD))
    at, left = starts[active], left[active]
    while len(active):
        out[active] = mix(out[active] ^ (eights[at] & FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        active, at, left = active[more], at[more] + 8, left[more] - 8
    return out


def branch_words(part: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, pa.Array, np.ndarray]:
    """The words of all texts in order: their ids, the branch and the word of each id, and the piece of each word."""
    ids, distinct, doc, piece = split_pieces(part.column("text"))
    groups = part.column("branch").dictionary_encode()
    group = groups.indices.to_numpy(zero_copy_only=False).astype(np.int64)[doc]
    pairs = pa.array(group * len(distinct) + ids).dictionary_encode()
    group, word = np.divmod(pairs.dictionary.to_numpy(), max(1, len(distinct)))
    return pairs.indices.to_numpy(), groups.dictionary.take(pa.array(group)), distinct.take(pa.array(word)), piece


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each branch: branch, word, n."""

    def count(batches):
        for batch in batches:
            found = []
            for part in steps(batch):
                ids, branches, words, _ = branch_words(part)
                found.append(pa.table({"branch": branches, "word": words, "n": np.bincount(ids, minlength=len(words))}))
            if found:
                sums = pa.concat_tables(found).group_by(["branch", "word"], use_threads=False).aggregate([("n", "sum")])
                columns = [sums["branch"], sums["word"].cast(pa.binary()).cast(pa.string()), sums["n_sum"]]
                yield from pa.table(columns, names=["branch", "word", "n"]).to_batches(ROWS_OUT)
        pa.default_memory_pool().release_unused()

    sums = texts.mapInArrow(count, "branch string, word string, n long").groupBy("branch", "word").agg(F.sum("n").alias("n"))
    return save(texts.sparkSession, sums, "phrases-words")


class Vocabulary:
    """Numbers from 1 on for words of branches, and hashes of phrases made of these numbers.

    A hash has as many 64-bit columns as it takes to keep all phrases of ``most_words`` words apart.
    """

    def __init__(self, branches: pa.Array, words: pa.Array, most_words: int):
        self.branches, self.words = branches, words.cast(pa.binary()).cast(pa.large_binary())
        hashes = self._hash(self.branches, self.words)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.size = len(words) + 1
        self.words_a_column = max(k for k in range(1, most_words + 1) if k == 1 or self.size**k < 1 << 63)
        self.columns = [f"hash{i}" for i in range(-(-most_words // self.words_a_column))]

    @staticmethod
    def _hash(branches: pa.Array, words: pa.Array) -> np.ndarray:
        groups = branches.dictionary_encode()
        return mix(hash_words(words) ^ hash_distinct(groups.dictionary.cast(pa.binary()))[groups.indices.to_numpy()])

    def number(self, branches: pa.Array, words: pa.Array) -> np.ndarray:
        """The number of each word in its branch, or 0."""
        if self.size == 1:
            return np.zeros(len(words), np.int64)
        place = self.order[np.minimum(np.searchsorted(self.hashes, self._hash(branches, words)), self.size - 2)]
        same = pc.and_(pc.equal(self.words.take(pa.array(place)), words), pc.equal(self.branches.take(pa.array(place)), branches))
        return np.where(same.to_numpy(zero_copy_only=False), place + 1, 0)

    def add_word(self, hashes: list[np.ndarray], nth: int, numbers: np.ndarray) -> None:
        """Make hashes of ``nth`` words (from 0) those of one word more."""
        column = nth // self.words_a_column
        hashes[column] = hashes[column] * self.size + numbers

    def unpack(self, hashes: list[np.ndarray]) -> np.ndarray:
        """The word numbers of each phrase in order, with zeros between."""
        numbers = [column // self.size**k % self.size for column in hashes for k in reversed(range(self.words_a_column))]
        return np.stack(numbers, axis=1)

    def spell(self, hashes: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
        """The branch and the text of each phrase."""
        numbers = self.unpack(hashes)
        words = [self.words.take(pa.array(n - 1, mask=n == 0)) for n in numbers.T]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        return self.branches.take(pa.array(numbers[:, self.words_a_column - 1] - 1)), phrases.cast(pa.large_string()).cast(pa.string())


class PhraseTrie:
    """Phrases in a double-array trie, in which each word is a number of ``digits`` bytes."""

    def __init__(self, vocabulary: Vocabulary, hashes: list[np.ndarray]):
        self.hashes = hashes
        numbers = vocabulary.unpack(hashes)
        self.digits = (vocabulary.size.bit_length() + 7) // 8
        spelled = numbers[numbers > 0].astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - self.digits :].tobytes()
        ends = np.cumsum((numbers > 0).sum(axis=1)) * self.digits
        self.trie = DoubleArrayTrie([spelled[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())])
        self.first = self.follow(np.zeros(vocabulary.size, np.int32), np.arange(vocabulary.size))

    def follow(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The state of each position after one word more, or -1 once it has left the trie."""
        at = np.flatnonzero(states >= 0)
        state, number = states[at], numbers[at]
        for digit in reversed(range(self.digits)):
            state, there = self.trie.step(state, number >> 8 * digit & 255)
            at, state, number = at[there], state[there], number[there]
        out = np.full(len(states), -1, np.int32)
        out[at] = state
        return out


def count_phrases(texts: DataFrame, vocabulary: Vocabulary, hashes: list[np.ndarray], most_words: int) -> DataFrame:
    """How often each phrase of 2 to ``most_words`` numbered words occurs: its hash and n.

    The phrases with the given hashes are counted by a trie."""
    names = vocabulary.columns
    shipped = ship(texts.sparkSession, (vocabulary, PhraseTrie(vocabulary, hashes)))

    def count(batches):
        vocabulary, phrases = shipped()
        totals = np.zeros(len(phrases.hashes[0]), np.int64)

        def others(part: pa.RecordBatch) -> Iterator[pa.Table]:
            """Hashes of the phrases that the trie does not have; those that it has go into the totals."""
            ids, branches, words, piece = branch_words(part)
            number = vocabulary.number(branches, words)[ids]
            goes_on = np.append((number[1:] > 0) & (piece[1:] == piece[:-1]), False)
            at = np.flatnonzero((number > 0) & goes_on[: len(number)])
            state = phrases.first[number[at]]
            found = [np.zeros(len(at), np.int64) for _ in names]
            vocabulary.add_word(found, 0, number[at])
            for nth in range(1, most_words):
                there = goes_on[at + nth - 1]
                at, state, found = at[there], state[there], [column[there] for column in found]
                vocabulary.add_word(found, nth, number[at + nth])
                state = phrases.follow(state, number[at + nth])
                keys = np.where(state >= 0, phrases.trie.key_at[state], -1)
                np.add(totals, np.bincount(keys[keys >= 0], minlength=len(totals)), out=totals)
                yield pa.table([column[keys < 0] for column in found], names=names)

        def summed(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            sums = pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([([], "count_all")])
            yield from sums.select([*names, "count_all"]).rename_columns([*names, "n"]).to_batches(ROWS_OUT)

        waiting = []
        for batch in batches:
            for part in steps(batch):
                waiting.extend(others(part))
                if sum(map(len, waiting)) >= HASHES_EACH:
                    yield from summed(waiting)
                    waiting = []
        if waiting:
            yield from summed(waiting)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(c[seen]) for c in (*phrases.hashes, totals)], names=[*names, "n"])
        pa.default_memory_pool().release_unused()

    schema = ", ".join(f"{c} long" for c in [*names, "n"])
    return texts.mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def choose_phrases(texts: DataFrame, vocabulary: Vocabulary, most_words: int) -> list[np.ndarray]:
    """Hashes of the phrases that are most frequent in a share of the texts, as many as the trie holds."""
    none = [np.zeros(0, np.int64) for _ in vocabulary.columns]
    share = texts.where(F.pmod(F.xxhash64("text"), F.lit(TEXTS_A_LOOK)) == 0)
    sums = save(texts.sparkSession, count_phrases(share, vocabulary, none, most_words).where("n > 1"), "phrases-seen")
    least, room = None, PHRASES_EACH
    for n, phrases in sorted(map(tuple, sums.groupBy("n").count().collect()), reverse=True):
        room -= phrases
        if room < 0:
            break
        least = n
    if least is None:
        return none
    chosen = sums.where(F.col("n") >= least).toArrow()
    return [chosen[c].to_numpy() for c in vocabulary.columns]


def frequent_phrases(texts: DataFrame, words: DataFrame, most_words: int, least: int) -> DataFrame:
    """The phrases of 2 to ``most_words`` words that occur ``least`` times: branch, phrase, n."""
    listed = words.where(F.col("n") >= least).toArrow().sort_by([("n", "descending")]).combine_chunks()
    # Frequent words get small numbers, which share their first bytes in the trie.
    vocabulary = Vocabulary(*(pa.concat_arrays([pa.array([], pa.string()), *listed[c].chunks]) for c in ("branch", "word")), most_words)
    counted = count_phrases(texts, vocabulary, choose_phrases(texts, vocabulary, most_words), most_words)
    shipped = ship(texts.sparkSession, vocabulary)

    def spell(batches):
        vocabulary = shipped()
        for batch in batches:
            branches, phrases = vocabulary.spell([batch.column(c).to_numpy() for c in vocabulary.columns])
            yield pa.RecordBatch.from_arrays([branches, phrases, batch.column("n")], names=["branch", "phrase", "n"])

    named = counted.where(F.col("n") >= least).mapInArrow(spell, "branch string, phrase string, n long")
    return save(texts.sparkSession, named, "phrases-counted")


def mine_phrases(
    docs: DataFrame, branch: str = "lang", most_words: int = 3, least: int = 10, covered: int = 50, best: int = 2000
) -> DataFrame:
    """The strongest phrases of 2 to ``most_words`` words for each value of ``branch``.

    Words are runs without white space, with A-Z in small letters, and no phrase crosses a mark ``.,;:!?``
    or a line end.  A phrase that occurs a times, at least ``least``, is cut in two; with parts that occur l
    and r times the cut scores floor(1,000,000 a² / (l r)), and the weakest cut counts.  A phrase gives way to
    a longer one around it that occurs at least ``covered`` percent as often.  Of each branch the first ``best``
    are returned: branch, rank, phrase, a, l, r, n (the words of the branch) and score.  A null branch is
    ``und``, null and empty texts have no words, and repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col(branch).cast("string"), F.lit("und")).alias("branch"), "text")
    counted = count_words(texts)
    words = counted.groupBy("branch").agg(F.sum("n").alias("n"))
    single = counted.where(F.col("n") >= least).selectExpr("branch", "word as phrase", "n")
    counts = single.union(frequent_phrases(texts, counted, most_words, least)).selectExpr("branch", "phrase", "n as a", "split(phrase, ' ') as words")
    phrases = counts.where("size(words) > 1")

    cuts = phrases.selectExpr("*", "explode(sequence(1, size(words) - 1)) as k").selectExpr(
        "branch", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') as first", "array_join(slice(words, k + 1, size(words)), ' ') as rest"
    )
    parts = counts.select("branch", F.col("phrase").alias("first"), F.col("a").alias("l"))
    cuts = cuts.join(parts, ["branch", "first"]).join(parts.selectExpr("branch", "first as rest", "l as r"), ["branch", "rest"])
    exact = "cast({} as decimal(15, 0))"
    score = f"(1000000bd * {exact.format('a')} * {exact.format('a')}) div ({exact.format('l')} * {exact.format('r')})"
    weakest = cuts.withColumn("score", F.expr(score)).groupBy("branch", "phrase").agg(
        F.max("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    inside = phrases.where("size(words) > 2").selectExpr("branch", "a", "words", "explode(sequence(2, size(words) - 1)) as size").selectExpr(
        "branch", "a", "explode(transform(sequence(1, size(words) - size + 1), i -> array_join(slice(words, i, size), ' '))) as phrase"
    )
    around = inside.groupBy("branch", "phrase").agg(F.max("a").alias("around"))
    strong = weakest.join(around, ["branch", "phrase"], "left").where(F.coalesce("around", F.lit(0)) * 100 < F.col("a") * covered)
    ranked = top_n_per_group(strong.select("branch", "phrase", "a", "cut.*"), ["branch"], [F.desc("score"), F.desc("a"), "phrase"], best)
    return ranked.join(words, "branch").select("branch", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
