"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """text and label (0 or 1, as ``target``) of at most ``rows`` labelled documents, drawn by a hash of the id.

    The drawn labels have a fixed size, so they are sent to the documents and not the
    other way round. Labels that are null, other values and null ids are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    drawn = usable.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("target")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id").select("text", "target")
