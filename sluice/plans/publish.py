"""The whole warehouse under names that other sessions can query.

Every relation becomes a view ``layer.name`` in the session's catalog, over files that are
complete by then. Publishing again points the names to new files, so a reader sees either
the old rows or the new ones, and nothing has to be deleted. With a metastore the names last until they are
replaced; without one they last as long as the application, for all of its sessions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import series, shop
from sluice.plans.pipelines import MONTHLY_MART
from sluice.schemas import FEEDS, raw_table_name, staged_model_name
from sluice.sources.warehouse import Warehouse

#: Source tables of all models.
SOURCES = [*map(raw_table_name, FEEDS), "raw_customers", "raw_orders", "raw_payments"]


def publish_files(spark: SparkSession, layer: str, name: str, path: str) -> DataFrame:
    """Give a folder or file of Parquet rows the name ``layer.name``, and read it by that name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{path.replace('`', '``')}`")
    return spark.table(f"{layer}.{name}")


def publish_warehouse(wh: Warehouse, sources: Mapping[str, str]) -> list[tuple[str, str]]:
    """Publish the sources, given as paths, and all models built from them; returns (layer, name) of each.

    A first build: the order fact holds all staged orders, and the order history one version of each.
    """
    published = []

    def publish(layer: str, name: str, path: str) -> DataFrame:
        published.append((layer, name))
        return publish_files(wh.spark, layer, name, path)

    def build(layer: str, name: str, model: DataFrame) -> DataFrame:
        return publish(layer, name, wh.write_version(model, layer, name))

    raw = {name: publish("raw", name, sources[name]) for name in SOURCES}
    staged = {feed: build("staging", staged_model_name(feed), series.stage_series(raw[raw_table_name(feed)])) for feed in FEEDS}
    build("marts", MONTHLY_MART, series.monthly_mart(staged["consumption"]))
    customers = build("staging", "stg_customers", shop.stg_customers(raw["raw_customers"]))
    orders = build("staging", "stg_orders", shop.stg_orders(raw["raw_orders"]))
    payments = build("staging", "stg_payments", shop.stg_payments(raw["raw_payments"]))
    enriched = build("staging", "int_customer_orders", shop.int_customer_orders(orders, customers))
    build("marts", "dim_customers", shop.dim_customers(customers, enriched, payments))
    build("marts", "fct_orders", orders)
    build("snapshots", "orders_snapshot", shop.orders_snapshot(orders, batch_col=None))
    return published


def published_rows(spark: SparkSession, published: list[tuple[str, str]]) -> DataFrame:
    """How many rows a new session finds under each published name."""
    other = spark.newSession()
    rows = [(layer, name, other.table(f"{layer}.{name}").count()) for layer, name in published]
    return spark.createDataFrame(rows, "layer string, name string, rows bigint")


# Reference SQL (DuckDB dialect), over the sources registered as views.
PUBLISHED_ROWS_SQL = "\nunion all\n".join(
    f"select '{layer}' as layer, '{name}' as name, count(*) as rows from ({sql}) t" for layer, name, sql in [
        *(("raw", name, f"select * from {name}") for name in SOURCES),
        *(("staging", staged_model_name(feed), series.staged_series_sql(raw_table_name(feed))) for feed in FEEDS),
        ("marts", MONTHLY_MART, series.CONSUMPTION_MONTHLY_MART_SQL), ("staging", "stg_customers", shop.STG_CUSTOMERS_SQL),
        ("staging", "stg_orders", shop.STG_ORDERS_SQL), ("staging", "stg_payments", shop.STG_PAYMENTS_SQL),
        ("staging", "int_customer_orders", shop.INT_CUSTOMER_ORDERS_SQL), ("marts", "dim_customers", shop.DIM_CUSTOMERS_SQL),
        ("marts", "fct_orders", shop.STG_ORDERS_SQL), ("snapshots", "orders_snapshot", shop.ORDERS_SNAPSHOT_FROM_SEED_SQL)])
