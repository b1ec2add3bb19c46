"""Runnable jobs over a folder of source tables.

Each function takes a session and the folder that holds the source tables as
``{name}.parquet`` and returns the job's result as a lazy DataFrame. Jobs
that write tables do so in a fresh folder under the session's shared
checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import (api_loads, balance, checks, compaction, crew, forecast, loads, mart_history, order_changes, pipelines,
                          publish, series, shop)
from sluice.schemas import (CREW_PAYLOADS, FEEDS, ORDER_BATCHES, RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS,
                            RAW_SERIES, SERIES_API_REPLIES, SERIES_PAYLOADS, raw_table_name, staged_model_name)
from sluice.session import new_work_dir
from sluice.sources import payloads, series_api
from sluice.sources.warehouse import Warehouse, path_exists, publish_model, scan_source


def raw_series_table(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return scan_source(spark, raw_table_name(feed), base).select(*RAW_SERIES.fieldNames())


def series_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Observations of every feed whose value a later load changed."""
    return series.series_revisions({feed: raw_series_table(spark, base, feed) for feed in FEEDS})


def series_week_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Weeks loaded and missing per series of every feed."""
    return series.series_week_coverage({feed: raw_series_table(spark, base, feed) for feed in FEEDS})


def stg_petroleum_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Typed, deduplicated weekly product-supplied series."""
    return series.stage_series(raw_series_table(spark, base, "consumption"))


def stg_petroleum_import_export(spark: SparkSession, base: str) -> DataFrame:
    """Typed, deduplicated weekly import and export series."""
    return series.stage_series(raw_series_table(spark, base, "import_export"))


def stg_petroleum_input_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Typed, deduplicated weekly refinery input and utilization series."""
    return series.stage_series(raw_series_table(spark, base, "input_utilization"))


def consumption_monthly_mart(spark: SparkSession, base: str) -> DataFrame:
    """First build of the monthly consumption mart over the whole raw table."""
    return series.monthly_mart(stg_petroleum_consumption(spark, base))


def consumption_trailing_year(spark: SparkSession, base: str) -> DataFrame:
    """The monthly mart with each product's last twelve months and the twelve before."""
    return series.trailing_year(consumption_monthly_mart(spark, base))


def consumption_monthly_history(spark: SparkSession, base: str) -> DataFrame:
    """Every total that the monthly mart has shown, from which weekly load to which."""
    return mart_history.mart_history(raw_series_table(spark, base, "consumption"))


def stale_mart_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows that the weekly upserts left in the monthly mart without any observation behind them."""
    return mart_history.stale_mart_rows(raw_series_table(spark, base, "consumption"))


def consumption_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each product's monthly consumption for the next twelve months, and the same forecast made a year before."""
    wh = Warehouse(spark, new_work_dir(spark, "forecast"))
    # Stored, because the forecast reads the mart more than once.
    mart = publish_model(consumption_monthly_mart(spark, base), pipelines.MONTHLY_MART, "marts", "table", wh)
    return forecast.consumption_forecast(mart)


def petroleum_balance_monthly(spark: SparkSession, base: str) -> DataFrame:
    """The monthly supply balance of all feeds, written to the marts of a new warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "balance"))
    rows = balance.monthly_balance({feed: series.stage_series(raw_series_table(spark, base, feed)) for feed in FEEDS})
    return spark.read.parquet(wh.write_version(rows, "marts", balance.MONTHLY_BALANCE))


def compact_raw_series(spark: SparkSession, base: str) -> DataFrame:
    """The raw rows of all feeds that told something new when they were loaded, written as new raw tables."""
    wh = Warehouse(spark, new_work_dir(spark, "compacted"))
    return compaction.compact_raw_series(wh, {feed: raw_series_table(spark, base, feed) for feed in FEEDS})


def newest_consumption_page(spark: SparkSession, base: str) -> DataFrame:
    """The newest 5000 staged consumption observations, newest period first."""
    return series.newest_series_page(stg_petroleum_consumption(spark, base), length=5000)


def staged_null_violations(spark: SparkSession, base: str) -> DataFrame:
    """Staged series rows failing the declared not-null checks."""
    staged = {staged_model_name(f): series.stage_series(raw_series_table(spark, base, f)) for f in FEEDS}
    return series.series_null_violations(staged)


def raw_series_parse_errors(spark: SparkSession, base: str) -> DataFrame:
    """Raw series rows whose period or value text would fail staging."""
    parts = [series.raw_parse_errors(raw_series_table(spark, base, f), f) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Shop ---------------------------------------------------------------------

def _shop_raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        "raw_customers": scan_source(spark, "raw_customers", base).select(*RAW_CUSTOMERS.fieldNames()),
        "raw_orders": scan_source(spark, "raw_orders", base).select(*RAW_ORDERS.fieldNames()),
        "raw_payments": scan_source(spark, "raw_payments", base).select(*RAW_PAYMENTS.fieldNames()),
    }


def _shop_staged(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    raw = _shop_raw(spark, base)
    return {
        "stg_customers": shop.stg_customers(raw["raw_customers"]),
        "stg_orders": shop.stg_orders(raw["raw_orders"]),
        "stg_payments": shop.stg_payments(raw["raw_payments"]),
    }


def stg_customers(spark: SparkSession, base: str) -> DataFrame:
    """Staged customers."""
    return _shop_staged(spark, base)["stg_customers"]


def stg_orders(spark: SparkSession, base: str) -> DataFrame:
    """Staged orders."""
    return _shop_staged(spark, base)["stg_orders"]


def stg_payments(spark: SparkSession, base: str) -> DataFrame:
    """Staged payments in dollars."""
    return _shop_staged(spark, base)["stg_payments"]


def int_customer_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders enriched with their customer's names."""
    m = _shop_staged(spark, base)
    return shop.int_customer_orders(m["stg_orders"], m["stg_customers"])


def _dim(spark: SparkSession, base: str, distinct: bool) -> DataFrame:
    m = _shop_staged(spark, base)
    orders = shop.int_customer_orders(m["stg_orders"], m["stg_customers"])
    return shop.dim_customers(m["stg_customers"], orders, m["stg_payments"], distinct_orders=distinct)


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension counting joined order rows."""
    return _dim(spark, base, distinct=False)


def dim_customers_distinct_orders(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension counting distinct orders."""
    return _dim(spark, base, distinct=True)


def lifetime_value_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Payments that the customers' lifetime values leave out or count more than once."""
    m = _shop_staged(spark, base)
    return shop.miscounted_payments(m["stg_customers"], m["stg_orders"], m["stg_payments"])


def shop_unique_violations(spark: SparkSession, base: str) -> DataFrame:
    """Repeated identifiers in the staged shop models."""
    return shop.unique_violations(_shop_staged(spark, base))


def shop_accepted_value_violations(spark: SparkSession, base: str) -> DataFrame:
    """Statuses and payment methods outside their accepted lists."""
    return shop.accepted_value_violations(_shop_staged(spark, base))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """All twelve declared column checks in one report."""
    models = {staged_model_name(f): series.stage_series(raw_series_table(spark, base, f)) for f in FEEDS}
    models.update(_shop_staged(spark, base))
    return checks.quality_report(models)


def _order_feed(spark: SparkSession, base: str) -> DataFrame:
    raw = scan_source(spark, "order_batches", base).select(*ORDER_BATCHES.fieldNames())
    return shop.order_batches_as_staged(raw)


def fct_orders_over_batches(spark: SparkSession, base: str) -> DataFrame:
    """The order fact after applying every daily order batch in order."""
    fact, _ = shop.fct_orders(_order_feed(spark, base))
    return fact


def new_orders_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per daily batch, the rows the order fact takes and process or skip."""
    _, per_batch = shop.fct_orders(_order_feed(spark, base))
    return per_batch


def orders_snapshot_over_batches(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 order history after every daily order batch."""
    return shop.orders_snapshot(_order_feed(spark, base))


def orders_snapshot_from_seed(spark: SparkSession, base: str) -> DataFrame:
    """First run of the order history over the staged order seed."""
    return shop.orders_snapshot(stg_orders(spark, base), batch_col=None)


def daily_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each daily batch adds to or alters in the stored current orders: first the backlog, then the newest day."""
    wh = Warehouse(spark, new_work_dir(spark, "current-orders"))
    feed = _order_feed(spark, base)
    newest = feed.agg(F.max("batch_date")).first()[0]
    order_changes.apply_batches(wh, feed.where(F.col("batch_date") < F.lit(newest)))
    order_changes.apply_batches(wh, feed)
    return order_changes.read_order_changes(wh)


def repair_order_fact(spark: SparkSession, base: str) -> DataFrame:
    """Orders that the incremental order fact lost or holds outdated; the stored fact is repaired."""
    wh = Warehouse(spark, new_work_dir(spark, "order-fact"))
    feed = _order_feed(spark, base)
    wh.write_version(shop.fct_orders(feed)[0], "marts", "fct_orders")
    return order_changes.repair_fact(wh, feed)


# Landed series pages and loads -------------------------------------------

def series_payloads_table(spark: SparkSession, base: str) -> DataFrame:
    return scan_source(spark, "series_payloads", base).select(*SERIES_PAYLOADS.fieldNames())


def unwrap_series_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Landed API pages as one row per series record, fields as text."""
    return payloads.unwrap_series_payloads(series_payloads_table(spark, base))


def quarantine_series_records(spark: SparkSession, base: str) -> DataFrame:
    """Unusable pages and invalid records, with the reason each is kept out."""
    return payloads.quarantine_series_records(series_payloads_table(spark, base))


def empty_fetch_report(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered per landed page, flagging empty and unusable fetches."""
    return payloads.empty_fetch_report(series_payloads_table(spark, base))


def series_load_cursor(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, the start date of the next API request."""
    raws = {f: (raw_series_table(spark, base, f) if path_exists(spark, f"{base}/{raw_table_name(f)}.parquet") else None)
            for f in FEEDS}
    return loads.cursor_table(spark, raws)


def initial_series_load(spark: SparkSession, base: str) -> DataFrame:
    """First run of every feed into a new, empty warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "initial-series-load"))
    return loads.load_series(wh, series_payloads_table(spark, base))


def _api_replies(spark: SparkSession, base: str) -> DataFrame:
    return scan_source(spark, "series_api_replies", base).select(*SERIES_API_REPLIES.fieldNames())


def series_api_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page of each recorded API listing, fetched anew, and which of its records have landed before."""
    replies = _api_replies(spark, base)
    wh = Warehouse(spark, new_work_dir(spark, "api-pages"))
    pages = series_api.fetch_listings(replies, series_api.recorded, api_loads.landing_in(wh, "replay"), series_api.with_replies(replies), retry_wait=0)
    return api_loads.page_coverage(pages, series_payloads_table(spark, base))


def load_series_from_api(spark: SparkSession, base: str) -> DataFrame:
    """The rows that loads of all recorded API listings append to new raw tables."""
    replies = _api_replies(spark, base)
    wh = Warehouse(spark, new_work_dir(spark, "api-load"))
    return api_loads.load_from_api(wh, replies, series_api.recorded, prepare=series_api.with_replies(replies), retry_wait=0).rows


# Crew responses ---------------------------------------------------------

def _crew_payloads(spark: SparkSession, base: str) -> DataFrame:
    return scan_source(spark, "crew_payloads", base).select(*CREW_PAYLOADS.fieldNames())


def crew_roster_or_default(spark: SparkSession, base: str) -> DataFrame:
    """Roster per crew response, with the default roster where a fetch failed."""
    return crew.crew_roster_or_default(_crew_payloads(spark, base))


def crew_count(spark: SparkSession, base: str) -> DataFrame:
    """Reported head count and people listed per crew response."""
    return crew.crew_count(_crew_payloads(spark, base))


def crew_greetings(spark: SparkSession, base: str) -> DataFrame:
    """One greeting sentence per person on the roster."""
    return crew.crew_greetings(crew.crew_roster_or_default(_crew_payloads(spark, base)))


def publish_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """All sources and models published by name, with the rows that another session finds there."""
    wh = Warehouse(spark, new_work_dir(spark, "published"))
    published = publish.publish_warehouse(wh, {name: f"{base.rstrip('/')}/{name}.parquet" for name in publish.SOURCES})
    return publish.published_rows(spark, published)


# Whole shop runs --------------------------------------------------------

def _seed_paths(base: str) -> dict[str, str]:
    return {name: f"{base.rstrip('/')}/{name}.parquet" for name in pipelines.SEED_SCHEMAS}


def build_shop_project(spark: SparkSession, base: str) -> DataFrame:
    """Whole shop build from the seed tables into a new warehouse; returns the customer dimension."""
    wh = Warehouse(spark, new_work_dir(spark, "shop-build"))
    return pipelines.build_shop(wh, _seed_paths(base), format="parquet").frame


def checks_before_marts(spark: SparkSession, base: str) -> DataFrame:
    """Shop build gated by its checks: the check report and whether the marts were written."""
    wh = Warehouse(spark, new_work_dir(spark, "shop-gated-build"))
    return pipelines.gated_shop_build(wh, _seed_paths(base), format="parquet").frame


def run_then_test_shop(spark: SparkSession, base: str) -> DataFrame:
    """Models then checks over the already loaded seed tables; returns the customer dimension."""
    wh = Warehouse(spark, new_work_dir(spark, "shop-run-then-test"))
    return pipelines.run_then_test_shop(wh, _shop_raw(spark, base)).frame
