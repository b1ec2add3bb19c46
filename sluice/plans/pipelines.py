"""End-to-end runs: one weekly series feed, and the whole shop project.

Each run is ordinary function calls in dependency order, so there is no
model graph or scheduler: load, stage, check, then build and write the
marts. Check reports are written to the warehouse's ``audit`` layer; with
``on_failure="raise"`` a failing check stops the run before any mart is
written; with ``on_failure="stop"`` it ends the run there without an error.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.quality import enforce, has_rows, run_checks
from sluice.plans import series, shop
from sluice.plans.checks import series_checks
from sluice.plans.loads import load_series
from sluice.schemas import FEEDS, RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS, RAW_SERIES, raw_table_name, staged_model_name
from sluice.schemas import MONTHLY_MART as MONTHLY_MART_SCHEMA
from sluice.sources.seeds import load_seed
from sluice.functions import month_start, parse_date
from sluice.sources.warehouse import Warehouse, publish_model

MONTHLY_MART = "fct_petroleum_consumption_monthly"

SEED_SCHEMAS = {"raw_customers": RAW_CUSTOMERS, "raw_orders": RAW_ORDERS, "raw_payments": RAW_PAYMENTS}


@dataclass
class RunResult:
    """What a run returns: its result rows, the collected check report and new raw rows."""
    frame: DataFrame
    report: list
    loaded: DataFrame | None = None


def _report(wh: Warehouse, report: DataFrame, name: str, on_failure: str) -> tuple[DataFrame, list]:
    """Store and collect a check report (one row per check); raise if asked to."""
    stored = publish_model(report, name, layer="audit", materialized="table", warehouse=wh)
    rows = stored.collect()
    enforce(rows, on_failure)
    return stored, rows


def _stopped(rows: list, on_failure: str) -> bool:
    return on_failure == "stop" and any(r["status"] != "pass" for r in rows)


def _touched_months(wh: Warehouse, feed: str, reader: str) -> tuple[set[str], set]:
    """(batches, months in them) of a feed's raw table that a later step has not taken over yet."""
    new = wh.unseen_batches("raw", raw_table_name(feed), reader)
    rows = wh.read_log("raw", raw_table_name(feed), RAW_SERIES, new) if new else None
    # At most one value for each calendar month reaches the driver.
    return new, {r.m for r in rows.select(month_start(parse_date("period")).alias("m")).distinct().collect()} if rows is not None else set()


def in_months(month: Column, months: Collection) -> Column:
    """Whether a month is one of the given ones, of which None stands for no month."""
    return F.when(month.isNull(), None in months).otherwise(month.isin([m for m in months if m is not None]))


def raw_rows_of_months(raw: DataFrame, months: Collection) -> DataFrame:
    """The raw rows of some months; Parquet row groups without any of them are skipped.

    All rows of an observation have the same period, so staging these rows alone gives
    what staging the whole table gives for the months.
    """
    near = series.period_text_in_months([m for m in months if m is not None])
    return raw.where(near | F.col("period").isNull() if None in months else near).where(in_months(month_start(parse_date("period")), months))


def restage_series(wh: Warehouse, feed: str, full: bool = False) -> DataFrame:
    """Stage a feed's raw table and store it in the staging layer, a partition for each month.

    Staging is stored rather than left as a view because the checks and the
    mart both read it; the dedup then runs once. Only the months found in raw batches that
    are new since the last run are staged again and replaced. Without any, nothing is
    written. A first run, or ``full=True``, stages everything.
    """
    model = staged_model_name(feed)
    raw = wh.read_log("raw", raw_table_name(feed), RAW_SERIES)
    if raw is None:
        raw = wh.spark.createDataFrame([], RAW_SERIES)
    schema = series.typed_series(raw).select(*series.STAGED_COLUMNS).schema
    if full or not wh.batches("audit", f"{raw_table_name(feed)}_seen_by_staging"):
        new, months = wh.batches("raw", raw_table_name(feed)), None
    else:
        new, months = _touched_months(wh, feed, "staging")
        raw = raw_rows_of_months(raw, months)
    if new:
        wh.replace_parts(series.stage_by_month(raw), "staging", model, "month")
        wh.mark_seen(raw_table_name(feed), "staging", new)
    stored = wh.read_parts("staging", model, schema)
    return publish_model(wh.spark.createDataFrame([], schema) if stored is None else stored, model)


def read_monthly_mart(wh: Warehouse) -> DataFrame | None:
    """The stored monthly mart, or None before its first build."""
    stored = wh.read_parts("marts", MONTHLY_MART, MONTHLY_MART_SCHEMA)
    # Only the mark of a month without rows has no product name.
    return None if stored is None else stored.where(F.col("product_name").isNotNull())


def store_first_mart(wh: Warehouse, mart: DataFrame) -> None:
    """Store a mart that reflects all raw batches so far."""
    replace_mart_months(wh, mart)
    wh.mark_seen(raw_table_name("consumption"), "mart", wh.batches("raw", raw_table_name("consumption")))


def replace_mart_months(wh: Warehouse, rows: DataFrame, months: Collection | None = None) -> None:
    """Replace the given months of the stored mart by ``rows``; without months, all those that the rows lie in."""
    if months is not None:
        # An empty month is written as a mark, since Spark replaces only partitions that get a row.
        marks = wh.spark.createDataFrame([(m, None, None, None) for m in months], MONTHLY_MART_SCHEMA)
        rows = rows.unionByName(marks)
    # A month has a row for each product and unit, so one task can write it.
    tasks = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    wh.replace_parts(rows.repartition(tasks, "month"), "marts", MONTHLY_MART, "month")


def refresh_series(wh: Warehouse, feed: str, payloads: DataFrame, on_failure: str = "report",
                   null_safe: bool = False) -> RunResult:
    """One weekly run of a feed: append new records, restage, check, build the mart.

    New rows are the feed's valid landed records from its request start.
    Only consumption has a mart: the old mart is upserted with the mart over
    the new staging. By default keys match by plain equality, so a key with a
    NULL part never matches and stays beside its new row; with ``null_safe``
    NULL parts match each other and a repeated run leaves the mart as it
    was. Only months with new rows are written (by plain equality, also those with
    NULL key parts). A run stopped after its append and started again finds its pages
    already ingested, appends nothing more and completes the other steps.
    """
    loaded = load_series(wh, payloads, feeds=[feed])
    staged = restage_series(wh, feed)
    model = staged_model_name(feed)
    checks = [c for c in series_checks() if c.model == model]
    stored_report, report = _report(wh, run_checks({model: staged}, checks), f"checks_{model}", on_failure)
    if _stopped(report, on_failure):
        return RunResult(stored_report, report, loaded)
    if feed != "consumption":
        return RunResult(staged, report, loaded)
    old = read_monthly_mart(wh)
    if old is None:
        store_first_mart(wh, series.monthly_mart(staged))
    else:
        new, months = _touched_months(wh, feed, "mart")
        if not null_safe:
            months |= {r.month for r in old.where("month is null or units is null").select("month").distinct().collect()}
        if months:
            fresh = series.monthly_mart(staged.where(in_months(month_start("period_date"), months)))
            replace_mart_months(wh, series.upsert_monthly(old.where(in_months(F.col("month"), months)), fresh, null_safe=null_safe))
        wh.mark_seen(raw_table_name(feed), "mart", new)
    stored = read_monthly_mart(wh)
    mart = publish_model(wh.spark.createDataFrame([], MONTHLY_MART_SCHEMA) if stored is None else stored, MONTHLY_MART)
    return RunResult(mart, report, loaded)


def load_seeds(wh: Warehouse, seeds: dict[str, str], format: str = "csv", need_rows: bool = False) -> dict[str, DataFrame]:
    """Load the seed files with declared types into the raw layer.

    With ``need_rows`` a seed without any row raises an error, and its table stays as it was.
    """
    out = {}
    for name, path in seeds.items():
        df = load_seed(wh.spark, path, SEED_SCHEMAS[name], format=format)
        out[name] = publish_model(df, name, layer="raw", materialized="table", warehouse=wh,
                                  require={"has rows": has_rows()} if need_rows else None)
    return out


def _stage_shop(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    staged = {
        "stg_customers": shop.stg_customers(raw["raw_customers"]),
        "stg_orders": shop.stg_orders(raw["raw_orders"]),
        "stg_payments": shop.stg_payments(raw["raw_payments"]),
    }
    for name, df in staged.items():
        publish_model(df, name)
    return staged


def _shop_marts(wh: Warehouse, staged: dict[str, DataFrame]) -> DataFrame:
    orders = publish_model(shop.int_customer_orders(staged["stg_orders"], staged["stg_customers"]),
                           "int_customer_orders")
    dim = shop.dim_customers(staged["stg_customers"], orders, staged["stg_payments"])
    stored_dim = publish_model(dim, "dim_customers", layer="marts", materialized="table", warehouse=wh)
    # First run of the order fact: no target, so it is the staged orders.
    publish_model(staged["stg_orders"], "fct_orders", layer="marts", materialized="table", warehouse=wh)
    return stored_dim


def build_shop(wh: Warehouse, seeds: dict[str, str], format: str = "csv", on_failure: str = "report") -> RunResult:
    """The whole shop build: seeds, staging, checks, marts and the first order history.

    Checks run and are reported before any mart is written. With
    ``on_failure="raise"`` a failing check or an empty seed stops the build there with an
    error; with ``on_failure="stop"`` it stops there quietly and the result's
    frame is the stored check report instead of the customer dimension.
    """
    raw = load_seeds(wh, seeds, format=format, need_rows=on_failure == "raise")
    staged = _stage_shop(raw)
    stored_report, report = _report(wh, run_checks(staged, shop.SHOP_CHECKS), "checks_shop", on_failure)
    if _stopped(report, on_failure):
        return RunResult(stored_report, report)
    dim = _shop_marts(wh, staged)
    snapshot = shop.orders_snapshot(staged["stg_orders"], batch_col=None)
    publish_model(snapshot, "orders_snapshot", layer="snapshots", materialized="table", warehouse=wh)
    return RunResult(dim, report)


def run_then_test_shop(wh: Warehouse, raw: dict[str, DataFrame]) -> RunResult:
    """Models first, then checks, over seed tables already loaded.

    Builds staging, the customer dimension and the first order fact; only
    afterwards runs and reports the checks, and a failing check does not undo
    the models. Seeds are not reloaded and the order history is untouched.
    """
    staged = _stage_shop(raw)
    dim = _shop_marts(wh, staged)
    _, report = _report(wh, run_checks(staged, shop.SHOP_CHECKS), "checks_shop", "report")
    return RunResult(dim, report)


def gated_shop_build(wh: Warehouse, seeds: dict[str, str], format: str = "csv") -> RunResult:
    """The shop build with its checks as a gate in front of the marts.

    Returns the stored check report with ``marts_written``: true when every
    check passed and the build went on to the marts and the order history,
    false when a failing check ended it first, leaving no mart behind.
    """
    result = build_shop(wh, seeds, format=format, on_failure="stop")
    written = wh.read("marts", "dim_customers") is not None
    report = wh.read("audit", "checks_shop")
    return RunResult(report.withColumn("marts_written", F.lit(written)), result.report)
