"""Column checks: each returns the violating rows, and a report counts them.

A check passes when its violation query returns no rows. The report runs a
declared list of checks and gives one row per check with its failure count
and status; it never stops the job by itself (``enforce`` does that).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each repeated non-NULL value with its number of rows (``n_records``).

    Counted with partial aggregation, so a very frequent value costs one row
    per task before the shuffle.
    """
    return (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("n_records"))
              .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Each value outside the list with its number of rows; NULL passes.

    Comparison is exact, so case and blanks matter.
    """
    return (df.where(~F.col(col).isin(list(values))).groupBy(col)
              .agg(F.count(F.lit(1)).alias("n_records")))


def has_rows() -> Column:
    """True for a table with at least one row; an aggregate that a write can require."""
    return F.count(F.lit(1)) > 0


def count_new_rows(source: DataFrame, col: str, mark) -> tuple[int, str]:
    """Rows strictly past the watermark and the decision: process or skip."""
    if mark is None:
        n = 0
    else:
        n = source.where(F.col(col) > F.lit(mark)).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return n, ("process" if n > 0 else "skip")


@dataclass(frozen=True)
class Check:
    """One declared check on one column of one model."""
    model: str
    column: str
    kind: str  # not_null, unique or accepted_values
    values: tuple[str, ...] = field(default=())


def check_failures(df: DataFrame, check: Check) -> DataFrame:
    """One row ``(model, column, check, failures)`` for a check.

    Failures are the rows a not-null check returns, or the distinct values a
    unique or accepted-values check returns.
    """
    c = F.col(check.column)
    if check.kind == "not_null":
        failures = df.agg(F.count_if(c.isNull()).alias("failures"))
    elif check.kind == "unique":
        failures = check_unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "accepted_values":
        failures = check_accepted_values(df, check.column, check.values).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check {check.kind!r}")
    return failures.select(F.lit(check.model).alias("model"), F.lit(check.column).alias("column"),
                           F.lit(check.kind).alias("check"), F.col("failures").cast("bigint").alias("failures"))


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Report of every check: ``model, column, check, failures, status``.

    Not-null and accepted-values checks of one model share a single
    aggregate, so each model is scanned once for them; each unique check is
    one grouped count. All of it is one plan, and only the small report
    reaches the driver.
    """
    parts = []
    by_model: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.kind == "unique":
            parts.append(check_failures(tables[ch.model], ch))
        elif ch.kind in ("not_null", "accepted_values"):
            by_model.setdefault(ch.model, []).append(ch)
        else:
            raise ValueError(f"unknown check {ch.kind!r}")
    for model, model_checks in by_model.items():
        aggs = []
        for i, ch in enumerate(model_checks):
            c = F.col(ch.column)
            if ch.kind == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
            else:
                aggs.append(F.count_distinct(F.when(~c.isin(list(ch.values)), c)).alias(f"f{i}"))
        wide = tables[model].agg(*aggs)
        rows = F.array(*[F.struct(F.lit(ch.model).alias("model"), F.lit(ch.column).alias("column"),
                                  F.lit(ch.kind).alias("check"), F.col(f"f{i}").cast("bigint").alias("failures"))
                         for i, ch in enumerate(model_checks)])
        parts.append(wide.select(F.inline(rows)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return report.withColumn("status", status)


def enforce(report_rows, on_failure: str = "report") -> bool:
    """Decide on collected report rows; raise when asked to and a check failed."""
    failed = [r for r in report_rows if r["status"] != "pass"]
    if failed and on_failure == "raise":
        names = ", ".join(f"{r['model']}.{r['column']} {r['check']}" for r in failed)
        raise ValueError(f"checks failed: {names}")
    return not failed
