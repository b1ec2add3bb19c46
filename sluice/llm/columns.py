"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def packed(documents: DataFrame) -> DataFrame:
    """doc_id, text and ``others``, a struct of all other columns, whose names then can't meet those of later steps."""
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    fields = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]
    return documents.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *fields).alias("others"))


def unpacked(rows: DataFrame, documents: DataFrame, *added: str) -> DataFrame:
    """The columns of ``documents`` in their order, from rows that ``packed`` has made of it, and some added ones."""
    others = iter(range(len(documents.columns)))
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others")[f"c{next(others)}"].alias(c) for c in documents.columns), *added)
