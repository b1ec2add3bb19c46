"""A training corpus from raw documents, in five stages.

Toxic documents go, then near duplicates, then passages that documents share, then
benchmark text; what is left is packed into training windows. Each stage reads what the
one before it has written, so a failed run loses at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, jobs, near_duplicates, packing, repeats, toxicity
from sluice.llm.tables import Workspace
from sluice.sources.warehouse import scan_source


def _recounted(documents: DataFrame) -> DataFrame:
    """``n_chars`` as the texts are now; that of a null text stays."""
    return documents.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def _sized(spark: SparkSession) -> None:
    """Hand texts to Python in small batches, of which each worker holds one at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity classifier accepts."""
    _sized(spark)
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles have 80 % in common."""
    _sized(spark)
    return near_duplicates.without_near_duplicates(docs, percent=80, shingle_words=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without strings of 200 bytes that occur more than once."""
    _sized(spark)
    return _recounted(repeats.without_repeats(docs, length=200))


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without runs of ten words of a benchmark item; those made up mostly of them go."""
    _sized(spark)
    return _recounted(decontamination.decontaminate(docs, scan_source(spark, "benchmark", sf_dir), window=10))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in training windows of 2048 tokens."""
    _sized(spark)
    return packing.pack_documents(docs, jobs.ranks_file(), size=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents`` of ``sf_dir``; returns the last one's result."""
    work = Workspace(spark, "corpus")
    docs = scan_source(spark, "documents", sf_dir)
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir), name)
    return docs
