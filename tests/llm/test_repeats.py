"""Removal of repeats, near duplicates and leaks against brute force on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardforge.llm import byte_repeats, fingerprints
from cardforge.llm.benchmark_leaks import drop_leaked, find_leaks
from cardforge.llm.components import connected_components
from cardforge.llm.passages import remove_repeated_passages
from cardforge.llm.repetition import judge_quality, repeat_lengths


@pytest.fixture(scope="module")
def shared_texts():
    """Texts that share stretches of a few common passages, some of them periodic."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ba", "do", "ki", "mu") for b in ("ra", "ten", "lo", "sh", "vi")]
    passages = [[rng.choice(vocabulary) for _ in range(90)] for _ in range(4)] + [["tick", "tock"] * 40]
    texts = []
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        passage = rng.choice(passages)
        start = rng.randrange(60)
        texts.append(" ".join(words + passage[start : start + rng.randrange(70)] + words[::-1]))
    return texts + texts[:5]


def key(doc_id):
    return 1 << 63 if doc_id is None else doc_id


def covered(length, starts, width):
    gone = np.zeros(length, bool)
    for s in starts:
        gone[s : s + width] = True
    return gone


def expected_passages(rows, width):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - width + 1):
            w = tuple(words[i : i + width])
            first[w] = min(first.get(w, key(doc_id)), key(doc_id))
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = covered(len(words), [i for i in range(len(words) - width + 1) if first[tuple(words[i : i + width])] < key(doc_id)], width)
        out.append((doc_id, len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return Counter(out)


@pytest.mark.parametrize("width", [7, 50])
def test_passages_of_earlier_documents_go(make_docs, shared_texts, odd_docs, width):
    for docs in (make_docs(shared_texts), odd_docs):
        want = expected_passages([(r["doc_id"], r["text"]) for r in docs.collect()], width)
        assert Counter(map(tuple, remove_repeated_passages(docs, width).collect())) == want


def expected_bytes(rows, width):
    raw = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[i : i + width] for _, t in raw for i in range(len(t) - width + 1))
    out = []
    for doc_id, t in raw:
        gone = covered(len(t), [i for i in range(len(t) - width + 1) if times[t[i : i + width]] > 1], width)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((doc_id, len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])))
    return Counter(out)


@pytest.mark.parametrize("most_contexts", [5000, 0])
def test_repeated_bytes_go(make_docs, shared_texts, odd_docs, monkeypatch, most_contexts):
    # With a limit of 0, all anchors take the way of those with very many contexts.
    monkeypatch.setattr(byte_repeats, "MOST_CONTEXTS", most_contexts)
    for docs in (make_docs(shared_texts), odd_docs):
        want = expected_bytes([(r["doc_id"], r["text"]) for r in docs.collect()], 200)
        got = byte_repeats.remove_repeated_bytes(docs).collect()
        assert Counter((*r[:4], bytes(r[4])) for r in got) == want


def test_empty_tables(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    assert byte_repeats.remove_repeated_bytes(no_docs).count() == 0
    assert fingerprints.near_duplicates(no_docs).count() == 0
    assert judge_quality(no_docs).count() == 0


def test_index_finds_all_close_fingerprints():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([centres, *(centres ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for _ in range(9))]))
    index = fingerprints.GrayIndex(values)
    for most in (0, 2, 3):
        found = set(zip(*(x.tolist() for x in index.search(index.values, most))))
        near = np.bitwise_count(index.values[:, None] ^ index.values[None]) <= most
        assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (-5, 100)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: -5 for i in [-5, *range(100, 130)]}


def test_near_duplicates_and_their_removal(odd_docs):
    rows = fingerprints.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for a in rows:
        for b in rows:
            if bin((a["fingerprint"] ^ b["fingerprint"]) & (1 << 64) - 1).count("1") <= 2:
                assert a["component_id"] == b["component_id"]
    kept = fingerprints.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r["first_fingerprint"] for r in rows})
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (2, 3, 4)} == {0}


def test_unrelated_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("ash", "birch", "cedar", "elm")]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (None, texts[2]), (None, texts[3]), (3, texts[0])]
    kept = fingerprints.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(texts[0], 1), (texts[1], 1), (texts[2], 2), (texts[3], None)]


def test_leaks_are_found_whole_and_inside_long_texts(spark, make_docs, no_docs):
    item = " ".join(f"item{i}" for i in range(40))
    other = " ".join(f"other{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    filler = " ".join(f"filler{i}" for i in range(5000))
    half = " ".join(item.split()[:20])
    docs = make_docs([f"{filler} {item.upper()}. {filler}", f"{filler} {half} {filler}", other + " " + item, "", None])
    found = {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in find_leaks(docs, benchmark).collect()}
    assert found == {0: {1}, 1: set(), 2: {1, 2}, 3: set(), 4: set()}
    assert sorted(r["doc_id"] for r in drop_leaked(docs, benchmark).collect()) == [1, 3, 4]
    assert find_leaks(no_docs, benchmark).count() == 0
    assert drop_leaked(docs, benchmark.where("item_id > 9")).count() == 5


def test_repeat_lengths_by_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        docs = [[rng.randrange(3) for _ in range(rng.randrange(1, 20))] for _ in range(3)]
        want = []
        for d in docs:
            for i in range(len(d)):
                common = [next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), 0) for j in range(len(d)) if j != i]
                want.append(max(common, default=0))
        doc = np.repeat(np.arange(3), [len(d) for d in docs])
        assert repeat_lengths(np.array(sum(docs, [])), doc).tolist() == want


def test_quality_rules(make_docs):
    clean = " ".join(f"w{i}" for i in range(60))
    repeated = " ".join(f"w{i}" for i in range(30))
    docs = make_docs([clean, repeated, f"{repeated}\n{repeated}\n#$", None, f"{clean} {repeated}"])
    rows = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert [rows[i]["kept"] for i in range(5)] == [True, False, False, False, False]
    assert [rows[i]["base_failed"] for i in range(5)] == [False, True, True, True, True]
    assert (rows[2]["n_dup_lines"], rows[2]["n_symbols"], rows[2]["longest_repeat"]) == (1, 2, 30)


def test_short_items_are_found_as_one_run(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "Name four grey geese?"), (2, "geese"), (3, "..."), (4, None)], "item_id long, text string")
    docs = make_docs(["please name, FOUR grey geese", "name four geese", "four grey", None, ""]).withColumn("more", F.lit(1)).withColumn("row", F.lit(2))
    found = {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in find_leaks(docs, benchmark).collect()}
    assert found == {0: {1, 2}, 1: {2}, 2: set(), 3: set(), 4: set()}
    assert drop_leaked(docs, benchmark).columns == docs.columns
