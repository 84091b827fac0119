"""Phrases, manifests and nearest vectors against plain versions on small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardforge.llm import collocations, manifest, nearest
from cardforge.llm.tries import DoubleArrayTrie


def test_trie_finds_its_keys_and_no_others():
    rng = random.Random(3)
    keys = sorted({bytes(rng.choice(b"abc \xff\x00") for _ in range(rng.randrange(1, 9))) for _ in range(3000)} | {bytes([i]) for i in range(256)})
    rng.shuffle(keys)
    trie = DoubleArrayTrie(keys)

    def find(key):
        state = np.zeros(1, np.int64)
        for letter in key:
            state, there = trie.step(state, letter)
            if not there[0]:
                return -1
        return trie.key_at[state[0]]

    assert [find(k) for k in keys] == list(range(len(keys)))
    assert find(b"abcabcabcabc") == find(b"\x01\x01") == find(b"") == -1


def plain_phrases(rows, least, best):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for k in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        ranked = []
        for p, a in phrases.items():
            if p not in gone:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, i, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(8)
    vocabulary = ["New", "new", "york", "the", "of", "é", "\x01odd", "x" * 60, "y" * 60, "a-b", "\xa0", "it", "is"]
    rows = []
    for i in range(80):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\r\n", " \x1c "]) for _ in range(rng.randrange(60)))
        rows.append((i, text + "in New York City", rng.choice(["en", "fr", None, ""]), None, None))
    return rows + rows[:3] + [(90, None, "en", None, None), (91, "", None, None, None), (None, " . ,", "en", None, None)]


@pytest.mark.parametrize("each", [7, 10_000])
def test_phrases_equal_a_plain_count(spark, odd_docs, no_docs, phrase_rows, monkeypatch, each):
    # Few phrases a trie, so that counting takes several.
    monkeypatch.setattr(collocations, "PHRASES_EACH", max(each, 100))
    monkeypatch.setattr(collocations, "HASHES_EACH", max(each, 150))
    docs = spark.createDataFrame(phrase_rows, odd_docs.schema).withColumn("phrase", F.lit(1)).withColumn("n", F.lit(1))
    got = sorted(map(tuple, collocations.mine_phrases(docs, least=10, best=20).collect()))
    assert got == plain_phrases([(r[2], r[1]) for r in phrase_rows], 10, 20) and len(got) > 20
    assert collocations.mine_phrases(no_docs).count() == 0


def test_phrases_read_the_texts_equally_often_however_many_there_are(spark, odd_docs, phrase_rows, monkeypatch):
    docs = spark.createDataFrame(phrase_rows, odd_docs.schema).select("text", "lang")

    def rows_read():
        seen = spark.sparkContext.accumulator(0)

        def note(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        assert collocations.mine_phrases(docs.mapInArrow(note, docs.schema)).count() > 20
        return seen.value

    once = rows_read()
    monkeypatch.setattr(collocations, "PHRASES_EACH", 20)
    monkeypatch.setattr(collocations, "HASHES_EACH", 20)
    assert rows_read() == once <= 3 * len(phrase_rows)


def test_long_phrase_hashes_take_more_columns():
    words = [f"w{i}" for i in range(3000)]
    vocabulary = collocations.Vocabulary(pa.array(["en"] * 3000), pa.array(words), 7)
    assert len(vocabulary.columns) == 2
    phrases = [[2999, 0, 5, 2999, 7, 2999, 2999], [0, 0], [1, 2, 3, 4, 5, 6]]
    for phrase in phrases:
        hashes = [np.zeros(1, np.int64) for _ in vocabulary.columns]
        for nth, word in enumerate(phrase):
            vocabulary.add_word(hashes, nth, np.array([word + 1]))
        branch, text = vocabulary.spell(hashes)
        assert (branch.to_pylist(), text.to_pylist()) == (["en"], [" ".join(words[i] for i in phrase)])


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of nodes, and the siblings on the way there from each."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            sibling = at[i] ^ 1
            proof.append((nodes[sibling] if sibling < len(nodes) else "", bool(at[i] & 1)))
            at[i] >>= 1
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_equals_a_plain_tree(spark, odd_docs, no_docs, monkeypatch, height):
    # Low blocks, so that branches take several rounds.
    monkeypatch.setattr(manifest, "HEIGHT", height)
    many = spark.range(100, 137).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("fr").alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(1).cast("long").alias("n_chars"))
    docs = odd_docs.union(many).withColumn("leaf", F.lit("other")).withColumn("at", F.lit(0))
    fields = ["doc_id", "text", "n_chars"]
    rows = manifest.build_manifest(docs, fields, "lang", "doc_id", ["doc_id", "at"])
    got = Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in rows.collect())
    branches = defaultdict(list)
    for r in docs.collect():
        leaf = sha(*["-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in fields])
        branches[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf, r["doc_id"]))
    names = sorted(branches, key=lambda b: (b is not None, b or ""))
    trees = {b: plain_tree([x[2] for x in sorted(branches[b], key=lambda x: x[:3])]) for b in names}
    root, tops = plain_tree([trees[b][0] for b in names])
    want = Counter(
        (x[3], x[2], trees[b][0], root, tuple(proof + top))
        for b, top in zip(names, tops) for x, proof in zip(sorted(branches[b], key=lambda x: x[:3]), trees[b][1])
    )
    assert got == want
    folded = rows.select((manifest.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok"),
                         (manifest.fold_proof(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).alias("forged")).distinct().collect()
    assert [tuple(r) for r in folded] == [(True, False)]
    assert manifest.build_manifest(no_docs, fields, "lang", "doc_id", ["doc_id"]).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    table = [(i, rng.integers(-300, 300, 19).tolist()) for i in range(400)]
    # Copies of one vector, zeros, ties, a short and a long vector, nulls and repeated rows.
    table += [(1000 + i, table[7][1]) for i in range(30)] + [(2000 + i, [0] * 19) for i in range(9)]
    table += [(3000, [5]), (3001, [1] * 25), (3002, []), (3003, None), (None, table[50][1]), table[0], table[50], (50, table[60][1])]
    vectors = spark.createDataFrame([(*r, 1) for r in table], "vec_id long, vector array<long>, score int")
    queries = vectors.where("vec_id % 50 = 0 or vec_id > 2999")
    got = Counter(map(tuple, nearest.top_matches(vectors, queries, 5).collect()))
    rows = [(i, np.array(v + [0] * (25 - len(v)), np.int64)) for i, v in table if v is not None]
    want = Counter()
    for n, (i, v) in enumerate(rows):
        if i is not None and (i % 50 == 0 or i > 2999):
            others = sorted((-int(v @ w), j is None, j or 0) for m, (j, w) in enumerate(rows) if m != n)[:5]
            want.update((i, rank, None if none else j, -score) for rank, (score, none, j) in enumerate(others, 1))
    assert got == want
    assert nearest.top_matches(vectors.limit(0), queries).count() == nearest.top_matches(vectors, queries.limit(0)).count() == 0
