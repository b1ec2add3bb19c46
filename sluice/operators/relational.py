"""Relational building blocks: projections, filters, joins, aggregates, windows.

Each function is lazy and returns a DataFrame whose plan Catalyst optimises
with the rest of the query, so filters and column pruning reach the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import month_start


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename columns.

    ``mapping`` goes from output name to an input column name (hyphenated
    names are quoted) or to a Column expression.
    """
    cols = [(_quoted(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()]
    return df.select(*cols)


def stamp_loaded_at(df: DataFrame, at: dt.datetime | None = None, col: str = "loaded_at") -> DataFrame:
    """Add one load time, identical for every row of the batch.

    The clock is read once on the driver (or injected), so a retried task
    writes the same stamp.
    """
    if at is None:
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return df.withColumn(col, F.lit(at).cast("timestamp_ntz"))


def exclude_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Drop rows whose text matches a case-sensitive LIKE pattern.

    NULL text is dropped as well, as in SQL ``where not col like pattern``.
    """
    return df.where(~F.col(col).like(pattern))


def after_watermark(df: DataFrame, col: str, mark) -> DataFrame:
    """Keep rows strictly later than ``mark``; no rows when ``mark`` is None."""
    if mark is None:
        return df.limit(0)
    return df.where(F.col(col) > F.lit(mark))


def from_cursor(df: DataFrame, col: str | Column, cursor, default) -> DataFrame:
    """Keep rows at or after the cursor, or after ``default`` when there is none."""
    start = default if cursor is None else cursor
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c >= F.lit(start))


def left_enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                fact_columns: Sequence[str], dim_columns: Sequence[str]) -> DataFrame:
    """Many-to-one left join where the output key comes from the dimension.

    Facts whose key is NULL or unknown keep NULL in every dimension column,
    their own key included. Spark decides broadcast or sort-merge from the
    measured sizes (adaptive execution).
    """
    f, d = facts.alias("f"), dim.alias("d")
    joined = f.join(d, F.col(f"f.{fact_key}") == F.col(f"d.{dim_key}"), "left")
    return joined.select(*[F.col(f"f.{c}").alias(c) for c in fact_columns],
                         *[F.col(f"d.{c}").alias(c) for c in dim_columns])


def left_join_chain(root: DataFrame, steps: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """One-to-many left equi-joins by column name, keeping childless parents."""
    out = root
    for child, key in steps:
        out = out.join(child, key, "left")
    return out


def high_watermark(df: DataFrame, col: str):
    """Global maximum of a column as a Python value; None on empty input.

    A one-row aggregate: partial maxima per partition, one final row.
    """
    return df.agg(F.max(col).alias("m")).first()["m"]


def period_sum(df: DataFrame, date_col: str, keys: Sequence[str], value: str,
               out_period: str = "month", out_value: str = "total_value") -> DataFrame:
    """Sum a measure per calendar month and keys.

    NULL values are skipped and an all-NULL group sums to NULL. Partial sums
    are combined before the shuffle, so a hot key costs one row per task.
    """
    return (df.groupBy(month_start(date_col).alias(out_period), *keys)
              .agg(F.sum(value).alias(out_value)))


def entity_totals(df: DataFrame, keys: Sequence[str], count_col: str, sum_col: str,
                  count_name: str, sum_name: str, distinct: bool = False) -> DataFrame:
    """Per entity, the non-NULL count (or distinct count) of one column and the sum of another."""
    counted = F.count_distinct(count_col) if distinct else F.count(count_col)
    return df.groupBy(*keys).agg(counted.alias(count_name), F.sum(sum_col).alias(sum_name))


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under the given ordering.

    Written as ``row_number() = 1``; Spark turns this into a per-task group
    limit before the shuffle, so each task sends at most one row per key and a
    key repeated across many loads does not pile up in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1)
              .drop("__rn"))


def newest_page(df: DataFrame, order_by: Sequence[Column], length: int, offset: int = 0,
                row_col: str = "page_row") -> DataFrame:
    """One page of rows under a total ordering, with its 1-based position.

    The sort is a top-k (each task keeps its best ``offset + length`` rows);
    the numbering then runs over at most ``offset + length`` rows.
    """
    top = df.orderBy(*order_by).limit(offset + length)
    w = Window.orderBy(*order_by)
    numbered = top.withColumn(row_col, F.row_number().over(w))
    return numbered.where(F.col(row_col) > offset).withColumn(row_col, F.col(row_col) - F.lit(offset))


def expand_and_format(df: DataFrame, array_col: str, keep: Sequence[str], index_col: str,
                      sentence_col: str, parts: Sequence[Column | str]) -> DataFrame:
    """One row per array element, with a sentence assembled from its fields.

    ``parts`` mixes literal text and Columns over the element ``e``.
    """
    exploded = df.select(*keep, F.posexplode(array_col).alias(index_col, "e"))
    pieces = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return exploded.select(*keep, F.col(index_col).cast("int").alias(index_col),
                           F.concat(*pieces).alias(sentence_col))
