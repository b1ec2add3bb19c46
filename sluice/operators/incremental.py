"""Incremental maintenance: upserts, watermark loads and type-2 history.

Parquet tables cannot be updated in place, so every operator here takes the
old table as a DataFrame and returns the new one; the caller writes it to a
new location. The batch forms fold a whole sequence of daily batches in one
set-based plan instead of one Spark job per batch, and give exactly the
table that applying the batches one at a time would give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import scd_id
from sluice.operators.relational import after_watermark, from_cursor, high_watermark, stamp_loaded_at
from sluice.sources.warehouse import append_raw


#: Up to so many batches (a few MB), their marks are broadcast to the rows.
BROADCAST_BATCHES = 50_000


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    """Join condition on several key columns, optionally NULL-safe."""
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def upsert_by_key(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  null_safe: bool = True) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then insert the batch.

    Target keys absent from the batch stay; repeated batch keys are all
    inserted. With ``null_safe`` a NULL key part matches NULL; without it a
    NULL part never matches, so such target rows stay beside the new ones.
    No target means the batch becomes the table.
    """
    if target is None:
        return batch
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, key_match(target, batch_keys, keys, null_safe), "left_anti")
    return kept.unionByName(batch)


def incremental_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                       watermark_col: str, null_safe: bool = False) -> DataFrame:
    """Upsert the source rows strictly later than the target's latest value.

    First run (no target): the whole source. A target whose watermark is NULL
    (empty, or NULL dates only) takes nothing more.
    """
    if target is None:
        return source
    mark = high_watermark(target, watermark_col)
    fresh = after_watermark(source, watermark_col, mark)
    return upsert_by_key(target, fresh, keys, null_safe=null_safe)


def incremental_load(source: DataFrame, raw: DataFrame | None, cursor: Column, default_start,
                     at=None, target: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """One cursor-driven load: rows of ``source`` from the raw table's cursor on.

    The cursor is the greatest value of ``cursor`` over ``raw`` (one scalar,
    computed as partial maxima); a missing raw table, or one whose cursor is
    NULL, starts from ``default_start``. The bound is inclusive, so the
    latest loaded period is fetched again and latest-wins staging absorbs the
    overlap. Kept rows are stamped with one load time and, when ``target``
    is given, appended to it. Returns the stamped rows.
    """
    mark = None if raw is None else raw.agg(F.max(cursor).alias("c")).first()["c"]
    fresh = from_cursor(source, cursor, mark, default_start)
    stamped = stamp_loaded_at(fresh, at)
    if target is not None:
        append_raw(stamped, target, format=format, **options)
    return stamped


def scd2_snapshot(history: DataFrame | None, source: DataFrame, key: str, updated_at: str,
                  tie_break: Sequence[Column] = ()) -> DataFrame:
    """One run of a type-2 history with the timestamp strategy.

    ``history`` is the previous output (None on the first run) and
    ``source`` the current rows. The rules are those of ``scd2_fold`` with a
    single batch: rows with a NULL key or NULL ``updated_at`` are ignored,
    one row per key is used, a key's open version is closed only by a
    strictly later ``updated_at``, and keys missing from the source keep
    their versions. Output: the source columns, ``scd_id``, ``updated_at``,
    ``valid_from`` and ``valid_to``.
    """
    return scd2_fold(source, None, key, updated_at, source.columns, list(tie_break), history=history)


def _versions(rows: DataFrame, key: str, updated_at: str, columns: Sequence[str]) -> DataFrame:
    """New versions of a type-2 history, from rows that have their ``valid_to``."""
    return rows.select(*columns,
                       scd_id(key, updated_at).alias("scd_id"),
                       F.col(updated_at).alias("updated_at"),
                       F.col(updated_at).alias("valid_from"),
                       "valid_to")


def fold_incremental_batches(batches: DataFrame, batch_col: str, key: str, watermark_col: str,
                             target: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply daily batches one after another with the strict-watermark upsert.

    Rules per batch: without a target the batch is the table. Otherwise the
    mark is the target's greatest ``watermark_col``; rows strictly later are
    kept (NULL never, and nothing when the mark is NULL); target rows whose
    key equals a kept row's key are deleted and every kept row is inserted,
    repeats included. A NULL key never matches.

    Returns ``(table, counts)``: the table after the last batch and, per
    batch, the number of rows kept.
    """
    cols = [c for c in batches.columns if c != batch_col]
    marks = _small(_marks(batches, batch_col, watermark_col, target))
    rows = batches.join(marks, batch_col, "inner")
    kept_cond = F.col("first") | (F.col("mark").isNotNull() & (F.col(watermark_col) > F.col("mark")))
    kept = rows.where(kept_cond).select(*cols, batch_col)
    counts = (marks.join(kept.groupBy(batch_col).agg(F.count(F.lit(1)).alias("new_rows")), batch_col, "left")
                   .select(batch_col, F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows")))
    # A kept row survives unless a later batch kept a row with the same key.
    # NULL keys never match anything; each such row's content is its own group,
    # so they all survive without landing together in one shuffle partition.
    own = F.when(F.col(key).isNull(), F.xxhash64(batch_col, *cols))
    latest = F.rank().over(Window.partitionBy(key, own).orderBy(F.col(batch_col).desc()))
    survivors = kept.withColumn("__rank", latest).where(F.col("__rank") == 1).select(*cols)
    if target is not None:
        replaced = kept.where(F.col(key).isNotNull()).select(key).distinct()
        old = target.join(replaced, key, "left_anti").select(*cols)
        survivors = old.unionByName(survivors)
    return survivors, counts


def _small(marks: DataFrame) -> DataFrame:
    """``marks`` computed once and ready to broadcast, or as it is if it has too many rows."""
    rows = marks.limit(BROADCAST_BATCHES + 1).collect()
    if len(rows) > BROADCAST_BATCHES:
        return marks
    return F.broadcast(marks.sparkSession.createDataFrame(rows, marks.schema))


def _marks(batches: DataFrame, batch_col: str, watermark_col: str, target: DataFrame | None) -> DataFrame:
    """Per batch: ``mark`` before it and whether it is the first (full) load."""
    per_batch = batches.groupBy(batch_col).agg(F.max(watermark_col).alias("batch_max"))
    cal = Window.orderBy(batch_col)
    before = cal.rowsBetween(Window.unboundedPreceding, -1)
    if target is None:
        first_max = F.first("batch_max").over(cal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        prior = F.max("batch_max").over(before)
        # A first load that leaves the mark NULL stops every later load.
        mark = F.when(first_max.isNotNull(), prior)
        return per_batch.select(batch_col, mark.alias("mark"), (F.row_number().over(cal) == 1).alias("first"))
    # The target's mark is one scalar, read once and passed as a literal.
    start = high_watermark(target, watermark_col)
    if start is None:
        mark = F.lit(None).cast(per_batch.schema["batch_max"].dataType)
    else:
        mark = F.greatest(F.lit(start), F.max("batch_max").over(before))
    return per_batch.select(batch_col, mark.alias("mark"), F.lit(False).alias("first"))


def scd2_fold(batches: DataFrame, batch_col: str | None, key: str, updated_at: str,
              columns: Sequence[str], tie_break: Sequence[Column | str],
              history: DataFrame | None = None) -> DataFrame:
    """Type-2 history with the timestamp strategy over a sequence of batches.

    Per batch, rows with a NULL key or NULL ``updated_at`` are ignored and one
    row per key is used (latest ``updated_at``, then ``tie_break``). A key with
    no open version gets one (valid_from = updated_at, valid_to NULL); a row
    strictly later than the open version's valid_from closes it at that time
    and opens a new one; anything else changes nothing. Keys absent from a
    batch keep their versions.

    The open version's valid_from is always the greatest ``updated_at`` seen
    for the key, so across batches a new version starts exactly where a row
    beats every earlier one. After one row per key and batch, a key has at
    most one row per batch, which bounds each window partition by the number
    of batches, however hot the key.

    Without ``batch_col`` all rows are one batch. On a first run that one row per key
    is the history, so the rows are shuffled once.
    """
    if batch_col is None and history is not None:
        batches, batch_col = batches.withColumn("__run", F.lit(0)), "__run"
    clean = batches.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull())
    ties = [F.col(c) if isinstance(c, str) else c.alias(f"__t{i}") for i, c in enumerate(tie_break)]
    compared = [key, updated_at, *(c for c in tie_break if isinstance(c, str))]
    best = F.max(F.struct(F.col(updated_at), *ties, *[F.col(c) for c in columns if c not in compared]))
    batch = [] if batch_col is None else [batch_col]
    per_batch = clean.groupBy(key, *batch).agg(best.alias("__best"))
    rows = per_batch.select(key, *batch, *[F.col(f"__best.{c}").alias(c) for c in columns if c != key])
    if batch_col is None:
        return _versions(rows.withColumn("valid_to", F.lit(None).cast(batches.schema[updated_at].dataType)), key, updated_at, columns)
    rows = rows.withColumn("__new", F.lit(True))
    closed = None
    if history is not None:
        open_versions = history.where(F.col("valid_to").isNull())
        closed = history.where(F.col("valid_to").isNotNull())
        seed = open_versions.select(key, F.lit(None).cast(batches.schema[batch_col].dataType).alias(batch_col),
                                    *[F.col(c) for c in columns if c != key],
                                    F.lit(False).alias("__new"))
        rows = seed.unionByName(rows)
    by_key = Window.partitionBy(key).orderBy(F.col(batch_col).asc_nulls_first())
    prev_max = F.max(updated_at).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    versions = rows.withColumn("__prev", prev_max).where(
        F.col("__prev").isNull() | (F.col(updated_at) > F.col("__prev")))
    nxt = F.lead(updated_at).over(Window.partitionBy(key).orderBy(F.col(batch_col).asc_nulls_first()))
    versions = versions.withColumn("valid_to", nxt)
    if history is not None:
        # Existing open versions keep their identity; only valid_to can change.
        old_open = versions.where(~F.col("__new")).select(key, "valid_to")
        reopened = history.where(F.col("valid_to").isNull()).drop("valid_to").join(old_open, key, "inner")
        fresh = versions.where(F.col("__new"))
    else:
        fresh = versions
    out = _versions(fresh, key, updated_at, columns)
    if history is not None:
        out = closed.unionByName(reopened.select(*out.columns)).unionByName(out)
    return out
