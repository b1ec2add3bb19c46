"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import clusters, decontamination, licenses, near_duplicates, packing, personal_data, quality, repeats, rules, sharding, toxicity, whitening
from sluice.sources.warehouse import scan_source


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose sets of two-word shingles have at least 80 % in common."""
    return near_duplicates.near_duplicate_components(scan_source(spark, "documents", sf_dir), percent=80, shingle_words=2)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, tokens and rows."""
    dealt = sharding.shard_documents(scan_source(spark, "documents", sf_dir), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training windows of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(scan_source(spark, "documents", sf_dir), ranks_file(), size=2048, end_id=1)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document, and which benchmark items, runs of ten words share."""
    documents = scan_source(spark, "documents", sf_dir).select("doc_id", "text")
    found = decontamination.benchmark_overlaps(documents, scan_source(spark, "benchmark", sf_dir), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the bytes of strings of 200 bytes that occur twice."""
    return repeats.repeat_digests(scan_source(spark, "documents", sf_dir), length=200)


def _held_out() -> Column:
    """Marks a fifth of the documents, whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.WordModel:
    """The toxicity classifier, fitted on labelled documents outside the held-out fifth."""
    return toxicity.train(scan_source(spark, "documents", sf_dir), scan_source(spark, "labels", sf_dir).where(~_held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document."""
    documents = scan_source(spark, "documents", sf_dir).select("doc_id", "text")
    return toxicity.score_toxicity(documents, toxicity_model(spark, sf_dir)).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document from its text, its source and the source's part in its language."""
    return quality.quality_posteriors(scan_source(spark, "documents", sf_dir), scan_source(spark, "labels", sf_dir),
                                      host=F.col("source"), path=F.concat_ws("/", "source", "lang"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(scan_source(spark, "documents", sf_dir))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's measures, and whether the voting rules keep it."""
    judged = rules.judge_quality(scan_source(spark, "documents", sf_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of 16 centroids for each vector, after three rounds of moving them."""
    found = clusters.cluster_vectors(scan_source(spark, "embeddings", sf_dir), clusters=16, rounds=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of each vector; a ``deviation`` too large for a long is null."""
    found = whitening.whiten(scan_source(spark, "embeddings", sf_dir), components=32)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data of each kind a document holds, and where."""
    documents = scan_source(spark, "documents", sf_dir)
    found = personal_data.find_personal_data(documents, personal_data.train(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s.plain)
    return found.select("doc_id", *map(counted, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
