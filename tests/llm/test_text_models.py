"""Personal data by pattern, and held-out accuracy of the learned models."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardforge.llm import languages, personal_data, toxicity

# Invented identifiers; the card and bank numbers only satisfy their checksums.
CASES = {
    "write to a.b@mail.example.org now": ["email"],
    "a@b@c.de and x@y": ["email"],
    "from 10.0.0.1.2.3.4.5 and 999.1.1.1": ["ip", "ip"],
    "pay 4111 1111 1111 1111 please": ["card"],
    "pay 4111 1111 1111 1112 please": [],
    "call +1 (555) 010-9999 today": ["phone"],
    "bank account GB82 WEST 1234 5698 7654 32 ok": ["iban"],
    "bank account GB83 WEST 1234 5698 7654 32 ok": [],
    "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": ["iban"],
    "IBAN ES91 2100 0418 4502 0005 1332 2024 PAID": ["iban"],
    "IBAN AT611904300234573201 EUR 50": ["iban"],
    "account DE12 ABCD BE68 5390 0754 7034 ok": ["iban"],
    "her ssn is 078-05-1120": ["national_id"],
    "part 078-05-1120 fits": [],
}


def test_kinds_checksums_and_context():
    for text, kinds in CASES.items():
        found = [s[0] for s in personal_data.find_spans(text)]
        assert sorted(found)[: len(kinds)] == sorted(kinds) and set(found) == set(kinds), text


def test_emails_equal_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ["a@b.c_d@e.f", "@@a@b.c", "x" * 50 + "@", "a@b.c.d@e.f.", "a@.b c@d.e"]:
        assert personal_data.emails(text) == [m.span() for m in pattern.finditer(text)]


def test_masking_keeps_rows_and_columns(make_docs, odd_docs, no_docs):
    masked = personal_data.mask_personal_data(make_docs(["at a@b.org or +1 (555) 010-9999.", None, "none"])).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["at <email> or <phone>.", None, "none"]
    assert [r["n_chars"] for r in masked] == [22, None, 4]
    assert personal_data.mask_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


@pytest.fixture(scope="module")
def tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    return docs, spark.read.parquet(f"{sf001}/labels.parquet")


def test_toxicity_on_held_out_documents(tables, odd_docs):
    docs, labels = tables
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    rows = model.score(docs.where(held), ["doc_id"]).join(labels, "doc_id").where("toxic is not null").collect()
    found = Counter((r["toxic"], r["score"] >= toxicity.THRESHOLD) for r in rows)
    assert found[1, True] >= 0.6 * (found[1, True] + found[1, False])
    assert found[0, False] >= 0.95 * (found[0, True] + found[0, False])
    odd = model.score(odd_docs, odd_docs.columns).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)


def test_features_depend_on_the_text_alone(make_docs):
    texts = ["a badword", "you are", "badword", "we are", "", "your badword you", None]

    def features(order):
        rows = toxicity.add_features(make_docs([texts[i] for i in order]).coalesce(1), lexicon, ["doc_id"]).collect()
        return {texts[order[r["doc_id"]]]: r["features"] for r in rows}

    keys = toxicity.term_keys(toxicity.split_words(toxicity.pa.array(["badword"]), loose=True).ids()[1])[0]
    lexicon = {int(keys.view("int64")[0, 0]): 2.0}
    first = features(range(len(texts)))
    assert first == features([4, 3, 2, 1, 0, 6, 5]) == features([1, 0, 1, 2, 1, 5, 3, 4, 6])
    near = toxicity.FEATURES.index("hits near second person")
    assert [first[t][near] for t in ("a badword", "badword", "your badword you")] == [0, 0, 1]


def test_short_words_count_as_second_person(make_docs):
    rows = toxicity.add_features(make_docs([f"{w} xx" for w in toxicity.SECOND_PERSON] + ["it xx"]), {}, ["doc_id"]).orderBy("doc_id").collect()
    density = [r["features"][toxicity.FEATURES.index("second person density")] for r in rows]
    assert density == [0.5] * len(toxicity.SECOND_PERSON) + [0.0]


def test_toxicity_without_examples(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd_docs, none).count() == odd_docs.count()


def test_languages_on_held_out_documents(tables, odd_docs, no_docs):
    docs, _ = tables
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.fit_languages(docs.where(~held))
    rows = languages.identify_languages(docs.where(held & F.col("lang").isNotNull() & F.col("text").isNotNull()), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    odd = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(odd_docs, model).collect()}
    assert [odd[i] for i in (2, 3, 4)] == ["und"] * 3 and odd[5] in model.labels
    assert languages.fit_languages(no_docs) is None
    assert languages.identify_languages(odd_docs, None).where("lang_pred = 'und'").count() == odd_docs.count()


def test_long_texts_and_rare_languages_are_learned(spark):
    # Made-up sentences; one text is longer than the whole sample, and one language has 3 texts of 3,000.
    english, german, finnish = "the cat sat on the wall", "der hund liegt unter dem tisch", "kissa istuu pienen talon katolla"
    rows = [(i, f"{english if i % 2 else german} {i}", "en" if i % 2 else "de") for i in range(3_000)]
    rows += [(-i, f"{finnish} {i}", "fi") for i in range(1, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    long = spark.range(5_000, 5_006).select("id", F.expr(f"repeat('{english} ', 120000 + cast(id as int))"), F.lit("en"))
    model = languages.fit_languages(docs.union(long))
    assert model.labels == ["de", "en", "fi"]
    asked = spark.createDataFrame([(0, english), (1, german), (2, finnish)], "doc_id long, text string")
    assert [r["lang_pred"] for r in languages.identify_languages(asked, model).orderBy("doc_id").collect()] == ["en", "de", "fi"]


def test_parts_of_a_text_that_changes_its_language(spark, odd_docs):
    # Made-up sentences.
    english, german = "the cat sat on the wall and the dog slept", "der müde hund liegt unter dem tisch und schläft"
    rows = [(i, english if i % 2 else german + f" {i}", "en" if i % 2 else "de") for i in range(40)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = f" {german}. {english}!"
    asked = spark.createDataFrame([(0, text), (1, "12 34"), (2, None), (3, english)], "doc_id long, text string")
    found = [r["lang_parts"] for r in languages.identify_languages(asked, model).orderBy("doc_id").collect()]
    assert [(text[p["start"] : p["end"]], p["lang"]) for p in found[0]] == [(german + ".", "de"), (english + "!", "en")]
    assert found[1] == found[2] == [] and [tuple(p) for p in found[3]] == [(0, len(english), "en")]
    assert languages.identify_languages(odd_docs, None).where("size(lang_parts) = 0").count() == odd_docs.count()


def test_long_texts_join_their_runs_exactly():
    import numpy as np

    rng = np.random.default_rng(1)
    model = languages.LanguageModel(["a", "b", "c"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    bounds = np.array([0, 300, 300, 301, 500])
    chances = rng.random((500, 3)) + 0.01
    got, step = model.posteriors(chances, bounds), np.exp(model.transitions)
    for a, b in zip(bounds, bounds[1:]):
        ahead, back = np.ones((b - a, 3)), np.ones((b - a, 3))
        now = np.ones(3) / 3
        for t in range(b - a):
            now = (now @ step) * chances[a + t]
            now = ahead[t] = now / now.sum()
        for t in range(b - a - 2, -1, -1):
            back[t] = step @ (chances[a + t + 1] * back[t + 1])
            back[t] /= back[t].sum()
        want = ahead * back
        assert np.allclose(got[a:b], want / want.sum(axis=1, keepdims=True))
