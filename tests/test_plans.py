"""Plan shape: built-in expressions only, no cartesian products, pushed-down scans."""

import pytest
from pyspark.sql import functions as F

from sluice.plans import jobs, shop

from comparison import data_dir

LAZY_JOBS = [
    jobs.stg_petroleum_consumption, jobs.consumption_monthly_mart, jobs.newest_consumption_page,
    jobs.staged_null_violations, jobs.raw_series_parse_errors, jobs.int_customer_orders, jobs.dim_customers,
    jobs.dim_customers_distinct_orders, jobs.shop_unique_violations, jobs.quality_report,
    jobs.fct_orders_over_batches, jobs.new_orders_per_batch, jobs.orders_snapshot_over_batches,
    jobs.unwrap_series_payloads, jobs.quarantine_series_records, jobs.empty_fetch_report,
    jobs.crew_roster_or_default, jobs.crew_count, jobs.crew_greetings,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_udf_and_no_cartesian_product(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text


def test_staging_limits_each_key_before_the_shuffle(spark):
    text = plan_text(jobs.stg_petroleum_consumption(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_and_columns_reach_the_scan(spark):
    staged = jobs.stg_petroleum_consumption(spark, data_dir("sf0.001"))
    q = staged.where(F.col("duoarea") == "R0001").select("duoarea", "value")
    text = plan_text(q)
    assert "PushedFilters: [IsNotNull(duoarea), EqualTo(duoarea,R0001)]" in text
    orders = jobs.stg_orders(spark, data_dir("sf0.001")).select("order_id")
    assert "ReadSchema: struct<id:bigint>" in plan_text(orders)


def test_order_fact_reads_the_feed_once_and_never_shuffles_it_by_batch(spark):
    feed = jobs._order_feed(spark, data_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, _ = shop.fct_orders(feed)
        plan = plan_text(fact)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("FileScan parquet") == 1
    assert "BroadcastHashJoin" in plan and "hashpartitioning(batch_date" not in plan
