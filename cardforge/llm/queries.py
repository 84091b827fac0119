"""Jobs over a folder of tables: each runs one operator on all of ``documents`` and digests its output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge.llm import benchmark_leaks, byte_repeats, collocations, fingerprints, languages, manifest, passages, personal_data
from cardforge.llm import nearest, piece_ids, repetition, token_files, toxicity
from cardforge.llm.texts import fold

END_OF_DOCUMENT = 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its ids begin in the token files, how many there are, and their crc32."""
    files = token_files.tokenize_to_files(
        documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    return files.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number and hash of its SentencePiece ids, and the hash of the decoded text."""
    coded = piece_ids.encode_pieces(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many emails, IP addresses, cards and phone numbers, and where all personal data lies."""
    found = personal_data.find_personal_data(documents(spark, folder), keep=["doc_id"])
    basic = personal_data.KINDS[:4]

    def listed(spans: str):
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in basic]
    base = "filter(spans, s -> s.kind in ({}))".format(", ".join(f"'{kind}'" for kind in basic))
    return found.select(
        "doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, and whether the quality rules keep it."""
    return repetition.judge_quality(documents(spark, folder), keep=["doc_id"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id among its near duplicates."""
    groups = fingerprints.near_duplicates(documents(spark, folder), words_each=3, most_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks_found(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document contains, with the share of it found there."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmark_leaks.find_leaks(documents(spark, folder), benchmark, keep=["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.containment")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, learned from the labels of the documents that are not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold() % 4 != 2)
    scored = toxicity.fit_toxicity(docs, labels).score(docs, ["doc_id"])
    return scored.select(
        "doc_id",
        (fold() % 4 == 2).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from the documents that are not held out."""
    docs = documents(spark, folder)
    model = languages.fit_languages(docs.where(fold() % 5 != 0))
    found = languages.identify_languages(docs, model, keep=["doc_id"], parts=False)
    return found.select("doc_id", (fold() % 5 == 0).alias("held_out"), "lang_pred", "score")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them an earlier document has already, and the hash of the rest."""
    cleaned = passages.remove_repeated_passages(documents(spark, folder), digest=True)
    return cleaned.withColumnRenamed("kept", "kept_sha256")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many of them stand in repeated strings, and the hash of the rest."""
    cleaned = byte_repeats.remove_repeated_bytes(documents(spark, folder), digest=True)
    return cleaned.withColumnRenamed("kept", "kept_sha256")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its leaf in the manifest, and whether its proof still leads to the root.

    Of one document in seven, ``n_chars`` is raised by one before its proof is tried, which must fail.
    """
    docs = documents(spark, folder)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    raised = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields]
    docs = docs.withColumn("tampered", F.when(fold() % 7 == 0, manifest.row_hash(raised)))
    proofs = manifest.build_manifest(docs, fields, branch="lang", order="doc_id", keep=["doc_id", "tampered"])
    folded = manifest.fold_proof(F.coalesce("tampered", "leaf"), F.col("proof"))
    siblings = F.array_join(F.transform("proof", lambda s: s["hash"]), "")
    digests = proofs.select("doc_id", "leaf", "subroot", "root", manifest.digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
    return digests.withColumn("verified", F.col("folded_root") == F.col("root"))


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest other embeddings of every fiftieth one, by inner product of 256ths."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table.select("vec_id", F.when(usable, rounded).alias("vector"))
    return nearest.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """For each language, the phrases whose words stand together more often than their parts suggest."""
    return collocations.mine_phrases(documents(spark, folder), branch="lang").withColumnRenamed("branch", "lang")
