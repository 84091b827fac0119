"""The jobs over a folder of tables against plain versions, and the whole pipeline.  All texts are made up."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cardforge.llm import queries
from cardforge.session import fresh_workspace
from conftest import LONG, PLAIN, SCHEMA
from test_repeats import expected_bytes, expected_passages

PERSONAL = "mail a.b@mail.example.org from 10.0.0.1, pay 4111 1111 1111 1111 or call +1 (555) 010-9999"
TEXTS = [
    PLAIN, None, "", " \t\n", LONG, LONG + " more", PLAIN, PERSONAL, f"{PLAIN}\n{PLAIN}\n#$ é\x1cx", "x" * 3000,
    PLAIN.upper() + " " + PERSONAL, "ab " * 300, "4111 1111 1111 1112 999.1.1.1 a@b",
]


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text):
    return re.findall("[^ \t-\r]+", text or "")


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_workspace(spark, "test-text-jobs")
    rows = [(i, t, "en" if i % 3 else None, "s", None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(frame):
    rows = {r["doc_id"]: r for r in frame.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return [rows[i] for i in range(len(TEXTS))]


def test_personal_data_spans(spark, folder):
    # The plain patterns; what fails its check is dropped.
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(d := re.sub("[ -]", "", s)) <= 19 and sum(
            sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    for text, row in zip(TEXTS, by_id(queries.personal_data_spans(spark, folder))):
        spans = {k: [m.span() for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in kinds.items()}
        assert [row[f"n_{k}"] for k in kinds] == [len(s) for s in spans.values()]
        listed = [f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s]
        assert row["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(row["spans"].split(",")) | {""}


def test_token_digests(spark, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    start = 0
    for text, files, coded in zip(TEXTS, by_id(queries.token_file_digests(spark, folder)), by_id(queries.piece_digests(spark, folder))):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(files)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        ids = pieces.encode(text or "", add_bos=True, add_eos=True)
        assert tuple(coded)[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(pieces.decode(ids)))


def test_repeats_removed(spark, folder):
    rows = list(enumerate(TEXTS))
    want = {(i, n, gone, sha(kept)) for i, n, gone, kept in expected_passages(rows, 50)}
    assert {tuple(r) for r in by_id(queries.passages_removed(spark, folder))} == want
    want = {(*r[:4], sha(r[4])) for r in expected_bytes(rows, 200)}
    assert {tuple(r) for r in by_id(queries.repeated_bytes_removed(spark, folder))} == want


def test_quality_counts(spark, folder):
    for text, row in zip(TEXTS, by_id(queries.quality_verdicts(spark, folder))):
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if len(runs) < 1000 else set()
        want = (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(found) < 50 or 2 * len(repeated) > len(found)) and not (row["base_failed"] and row["kept"])


def test_near_duplicate_groups(spark, folder):
    prints = []
    for text in TEXTS:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    groups = list(range(len(TEXTS)))
    for _ in TEXTS:
        groups = [min(g for g, q in zip(groups, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = by_id(queries.near_duplicate_groups(spark, folder))
    assert [(r["fingerprint"], r["component_id"]) for r in got] == [(f"{p:016x}", g) for p, g in zip(prints, groups)]


def test_models_learn_without_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").count()
    for job, parts, rest, extra in ((queries.toxicity_scores, 4, 2, "predicted"), (queries.predicted_languages, 5, 0, "lang_pred")):
        rows = job(spark, sf001).collect()
        assert len(rows) == docs and all(0 <= r["score"] <= 1 and r[extra] is not None for r in rows)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == rest) for r in rows)


def test_pipeline_on_odd_rows_and_an_empty_table(spark):
    path, empty = fresh_workspace(spark, "test-pipeline"), fresh_workspace(spark, "test-pipeline-empty")
    item = " ".join(f"item{i}" for i in range(12))
    texts = [*TEXTS, f"{PERSONAL} {item}", None]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    docs = docs.withColumn("score", F.lit(1)).withColumn("more", F.lit(2)).withColumn("fingerprint", F.lit("f"))
    for place, rows in ((path, docs), (empty, docs.limit(0))):
        rows.write.parquet(f"{place}/documents.parquet")
        spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{place}/labels.parquet")
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, path).collect()}
    # Gone: copies of the first text, all but one text without words, and the one with the benchmark item.
    assert {0, 1, 4, 7, 9} <= set(rows) and not {2, 3, 6, 13, 14} & set(rows)
    assert "<email>" in rows[7]["text"] and "@" not in rows[7]["decoded"] and rows[7]["score"] == 1
    assert corpus_pipeline.run(spark, empty).count() == 0
