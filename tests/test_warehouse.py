"""Round trips through the warehouse, seeds and whole runs."""

import datetime as dt
import pathlib
import uuid

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators.quality import has_rows
from sluice.plans import jobs, pipelines, series
from sluice.schemas import MONTHLY_MART, RAW_ORDERS
from sluice.sources.seeds import load_seed
from sluice.sources.warehouse import Warehouse, publish_model

from comparison import data_dir, rows_of


def test_append_only_table_round_trip(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    df = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    assert wh.read_log("raw", "t") is None
    wh.append(df, "raw", "t")
    wh.append(df, "raw", "t")
    assert rows_of(wh.read_log("raw", "t")) == rows_of(df.unionAll(df))


def test_versions_ignore_uncommitted_folders(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write_version(spark.range(3), "marts", "m")
    (tmp_path / "marts" / "m" / "v00000002").mkdir()
    assert wh.read("marts", "m").count() == 3
    path = wh.write_version(spark.range(5), "marts", "m")
    assert path.endswith("v00000003") and wh.read("marts", "m").count() == 5


def test_versions_are_compressed_well(spark, tmp_path):
    path = Warehouse(spark, str(tmp_path)).write_version(spark.range(3), "marts", "m")
    files = list(pathlib.Path(path).glob("*.parquet"))
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}


def test_a_version_that_breaks_a_requirement_is_not_committed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rules = {"has rows": has_rows(), "days are known": F.count_if(F.col("id").isNull()) == 0}
    wh.write_version(spark.range(3), "marts", "days", require=rules)
    for rows, broken in ((spark.range(0), "has rows"), (spark.range(9).where("id < 0"), "has rows"), (spark.sql("select cast(null as bigint) as id"), "days are known")):
        with pytest.raises(ValueError, match=broken):
            wh.write_version(rows, "marts", "days", require=rules)
    assert wh.read("marts", "days").count() == 3
    wh.write_version(spark.range(4), "marts", "days", require=rules)
    assert wh.read("marts", "days").count() == 4


def test_an_empty_seed_stops_a_strict_build(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    seeds = {name: f"{data_dir('sf0.001')}/{name}.parquet" for name in pipelines.SEED_SCHEMAS}
    empty = f"{tmp_path}/no_orders"
    spark.read.parquet(seeds["raw_orders"]).limit(0).write.parquet(empty)
    with pytest.raises(ValueError, match="raw.raw_orders is not written.*has rows"):
        pipelines.build_shop(wh, seeds | {"raw_orders": empty}, format="parquet", on_failure="raise")
    assert wh.read("raw", "raw_orders") is None and wh.read("marts", "dim_customers") is None


def test_publish_model_view_and_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    publish_model(spark.range(4), "four_rows")
    assert spark.sql("select count(*) from four_rows").first()[0] == 4
    stored = publish_model(spark.range(2), "two_rows", layer="marts", materialized="table", warehouse=wh)
    assert stored.count() == 2 and spark.sql("select count(*) from two_rows").first()[0] == 2


def test_csv_seed_keeps_blanks_and_nulls_and_fails_on_bad_fields(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "orders.csv").write_text(
        'id,user_id,order_date,status\n1,3,2019-01-01,"placed"\n2,,2019-01-02," completed"\n'
        '2,,2019-01-02," completed"\n3,4,,""\n4,4,2019-01-03,\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in load_seed(spark, str(good), RAW_ORDERS).collect())
    assert rows == [(1, 3, dt.date(2019, 1, 1), "placed"), (2, None, dt.date(2019, 1, 2), " completed"),
                    (2, None, dt.date(2019, 1, 2), " completed"), (3, 4, None, ""), (4, 4, dt.date(2019, 1, 3), None)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "orders.csv").write_text("id,user_id,order_date,status\nx1,3,2019-01-01,placed\n", encoding="utf-8")
    with pytest.raises(Exception):
        load_seed(spark, str(bad), RAW_ORDERS).collect()


def test_a_repeated_batch_replaces_itself(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    df = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    for batch in ("one", "two", "two"):
        wh.append(df, "raw", "t", batch)
    assert rows_of(wh.read_log("raw", "t")) == rows_of(df.unionAll(df))
    assert rows_of(wh.read_log("raw", "t", batches=["one"])) == rows_of(df)
    assert wh.unseen_batches("raw", "t", "staging") == {"one", "two"}
    wh.mark_seen("t", "staging", ["one"])
    assert wh.unseen_batches("raw", "t", "staging") == {"two"} and wh.unseen_batches("raw", "t", "mart") == {"one", "two"}


def stored_files(wh, layer, name):
    return {str(f) for f in pathlib.Path(wh.path(layer, name)).rglob("*.parquet")}


def staged_rows(wh, feed="consumption"):
    return rows_of(wh.spark.read.parquet(wh.path("staging", f"stg_petroleum_{feed}")).select(*series.STAGED_COLUMNS))


def seeded(spark, tmp_path, folder, feed):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append(jobs.raw_series_table(spark, folder, feed), "raw", f"raw_petroleum_{feed}")
    return wh


def test_refresh_rerun_finds_pages_ingested_and_keeps_the_mart(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = seeded(spark, tmp_path, folder, "consumption")
    pipelines.replace_mart_months(wh, jobs.consumption_monthly_mart(spark, folder))
    pages = jobs.series_payloads_table(spark, folder)
    first = pipelines.refresh_series(wh, "consumption", pages)
    mart = rows_of(first.frame)
    loaded = first.loaded.count()
    assert loaded > 0 and [(r["model"], r["column"]) for r in first.report] == [
        ("stg_petroleum_consumption", "period_date")]
    second = pipelines.refresh_series(wh, "consumption", pages)
    assert second.loaded.count() == 0
    assert rows_of(series.stage_series(wh.read_log("raw", "raw_petroleum_consumption"))) == staged_rows(wh)
    # Only NULL-keyed rows can grow on a rerun: they never match a batch key.
    grown = rows_of(second.frame) - mart
    assert all(None in (r[0], r[1], r[3]) for r in grown.elements())


def test_null_safe_rerun_leaves_the_mart_unchanged(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = seeded(spark, tmp_path, folder, "consumption")
    # A stored mart with a NULL-unit row, which only a NULL-safe match replaces.
    old = jobs.consumption_monthly_mart(spark, folder)
    null_row = old.limit(1).withColumn("units", F.lit(None).cast("string"))
    pipelines.replace_mart_months(wh, old.unionByName(null_row))
    pages = jobs.series_payloads_table(spark, folder)
    first = rows_of(pipelines.refresh_series(wh, "consumption", pages, null_safe=True).frame)
    second = pipelines.refresh_series(wh, "consumption", pages, null_safe=True)
    assert second.loaded.count() == 0
    assert rows_of(second.frame) == first
    assert sum(1 for r in first.elements() if r[3] is None) >= 1


def test_failing_check_can_stop_a_run_before_the_mart(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = seeded(spark, tmp_path, folder, "input_utilization")
    with pytest.raises(ValueError, match="checks failed"):
        pipelines.refresh_series(wh, "input_utilization", jobs.series_payloads_table(spark, folder),
                                 on_failure="raise")
    shop_wh = Warehouse(spark, str(tmp_path / "shop"))
    seeds = {n: f"{folder}/{n}.parquet" for n in pipelines.SEED_SCHEMAS}
    with pytest.raises(ValueError):
        pipelines.build_shop(shop_wh, seeds, format="parquet", on_failure="raise")
    assert shop_wh.read("marts", "dim_customers") is None


def test_build_shop_writes_every_layer(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path))
    seeds = {n: f"{folder}/{n}.parquet" for n in pipelines.SEED_SCHEMAS}
    result = pipelines.build_shop(wh, seeds, format="parquet")
    assert len(result.report) == 8
    assert rows_of(wh.read("marts", "fct_orders")) == rows_of(jobs.stg_orders(spark, folder))
    assert rows_of(wh.read("snapshots", "orders_snapshot")) == rows_of(jobs.orders_snapshot_from_seed(spark, folder))
    assert rows_of(result.frame) == rows_of(jobs.dim_customers(spark, folder))
    assert wh.read("marts", "dim_customers").where(F.col("customer_id").isNull()).count() == 0


def _write_seeds(spark, folder, customers, orders, payments):
    from sluice.schemas import RAW_CUSTOMERS, RAW_PAYMENTS
    paths = {}
    for name, rows, schema in [("raw_customers", customers, RAW_CUSTOMERS), ("raw_orders", orders, RAW_ORDERS),
                               ("raw_payments", payments, RAW_PAYMENTS)]:
        paths[name] = str(folder / f"{name}.parquet")
        spark.createDataFrame(rows, schema).write.parquet(paths[name])
    return paths


def test_gated_shop_build_writes_marts_only_when_every_check_passes(spark, tmp_path):
    # Small made-up seeds: one clean set, and one with a repeated payment id.
    customers = [(1, "Ada", "L."), (2, "Bo", None)]
    orders = [(10, 1, dt.date(2024, 1, 2), "placed"), (11, 2, dt.date(2024, 1, 3), "returned")]
    clean = _write_seeds(spark, tmp_path / "clean", customers, orders,
                         [(100, 10, "coupon", 250), (101, 11, "gift_card", 1000)])
    wh = Warehouse(spark, str(tmp_path / "wh_clean"))
    report = pipelines.gated_shop_build(wh, clean, format="parquet").frame.collect()
    assert len(report) == 8 and all(r["status"] == "pass" and r["marts_written"] for r in report)
    assert wh.read("marts", "dim_customers").count() == 2
    assert wh.read("snapshots", "orders_snapshot").count() == 2

    dirty = _write_seeds(spark, tmp_path / "dirty", customers, orders,
                         [(100, 10, "coupon", 250), (100, 11, "gift_card", 1000)])
    wh = Warehouse(spark, str(tmp_path / "wh_dirty"))
    report = pipelines.gated_shop_build(wh, dirty, format="parquet").frame.collect()
    failed = [(r["model"], r["column"], r["check"], r["failures"]) for r in report if r["status"] == "fail"]
    assert failed == [("stg_payments", "payment_id", "unique", 1)]
    assert not any(r["marts_written"] for r in report)
    assert wh.read("marts", "dim_customers") is None and wh.read("marts", "fct_orders") is None
    assert wh.read("snapshots", "orders_snapshot") is None


def test_incremental_restage_equals_a_full_restage(spark, tmp_path):
    from sluice.schemas import RAW_SERIES
    folder = data_dir("sf0.001")
    wh = seeded(spark, tmp_path, folder, "consumption")
    pages = jobs.series_payloads_table(spark, folder)
    times = sorted(r[0] for r in pages.select("fetched_at").distinct().collect())
    cut = times[len(times) // 2]

    def full():
        return rows_of(series.stage_series(wh.read_log("raw", "raw_petroleum_consumption", RAW_SERIES)))

    pipelines.refresh_series(wh, "consumption", pages.where(F.col("fetched_at") < cut))
    pipelines.refresh_series(wh, "consumption", pages.where(F.col("fetched_at") >= cut))
    assert staged_rows(wh) == full()
    # Rows appended by other means are picked up too. Made-up rows: a NULL
    # period, and a later load of an existing observation with a new value.
    some = spark.table("stg_petroleum_consumption").where(F.col("period_date").isNotNull()).first()
    extra = spark.createDataFrame([
        (None, "R9", "Area", "EPX", "Fuel X", "VPP", "Supplied", "WX", "Series X", "1", "MBBL", None),
        (some["period_date"].isoformat(), some["duoarea"], some["area_name"], some["product"],
         some["product_name"], some["process"], some["process_name"], some["series"],
         some["series_description"], "123.5", some["units"], dt.datetime(2099, 1, 1)),
    ], RAW_SERIES)
    wh.append(extra, "raw", "raw_petroleum_consumption")
    pipelines.restage_series(wh, "consumption")
    assert staged_rows(wh) == full()
    # Nothing new: nothing is written.
    before = stored_files(wh, "staging", "stg_petroleum_consumption")
    pipelines.restage_series(wh, "consumption")
    assert stored_files(wh, "staging", "stg_petroleum_consumption") == before


def test_a_run_writes_only_the_months_with_new_rows(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = seeded(spark, tmp_path, folder, "consumption")
    none = jobs.series_payloads_table(spark, folder).limit(0)
    first = rows_of(pipelines.refresh_series(wh, "consumption", none, null_safe=True).frame)
    tables = [("staging", "stg_petroleum_consumption"), ("marts", pipelines.MONTHLY_MART)]
    before = [stored_files(wh, *t) for t in tables]
    assert rows_of(pipelines.refresh_series(wh, "consumption", none, null_safe=True).frame) == first
    assert [stored_files(wh, *t) for t in tables] == before
    pipelines.refresh_series(wh, "consumption", jobs.series_payloads_table(spark, folder), null_safe=True)
    for old, table in zip(before, tables):
        new = stored_files(wh, *table)
        months = {f.split("month=")[1].split("/")[0] for f in new ^ old}
        assert months and min(months) >= "2026-10-01" and len(new & old) > len(new ^ old)
    assert rows_of(pipelines.read_monthly_mart(wh)) >= rows_of(series.monthly_mart(series.stage_series(wh.read_log("raw", "raw_petroleum_consumption"))))


def test_a_month_without_rows_is_empty_in_the_mart(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    month, other = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = spark.createDataFrame([(month, "A", None, "x"), (other, "B", None, None), (None, "C", None, None)], MONTHLY_MART)
    pipelines.replace_mart_months(wh, rows)
    pipelines.replace_mart_months(wh, rows.limit(0), [month, None])
    assert [r.product_name for r in pipelines.read_monthly_mart(wh).collect()] == ["B"]


def test_restage_takes_over_a_batch_without_any_month(spark, tmp_path):
    from sluice.schemas import RAW_SERIES
    # Made-up rows, the second of them without a period.
    wh = Warehouse(spark, str(tmp_path))
    raw = _raw_rows([("2024-01-05", "R1", "1", _LOADS[0]), (None, "R1", "1", _LOADS[0])])
    for row in raw:
        wh.append(spark.createDataFrame([row], RAW_SERIES), "raw", "raw_petroleum_consumption")
        pipelines.restage_series(wh, "consumption")
    assert staged_rows(wh) == rows_of(series.stage_series(spark.createDataFrame(raw, RAW_SERIES)))


_PERIODS = ["2024-01-05", "2024-01-26", "2024-02-02", "2024-03-29", None]
_LOADS = [dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 8), None]


def _raw_rows(draw_rows):
    return [(p, a, f"Area {a}", "EPM", "Fuel", "VPP", "Supplied", "W1", "Series", v, "MBBL", t)
            for p, a, v, t in draw_rows]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(_PERIODS), st.sampled_from(["R1", "R2"]),
                          st.sampled_from(["1", "2.5", None]), st.sampled_from(_LOADS)),
                min_size=1, max_size=12),
       st.integers(min_value=1, max_value=3))
def test_restage_after_each_append_equals_full_restage(spark, tmp_path, rows, pieces):
    from sluice.schemas import RAW_SERIES
    # Made-up load logs: repeated keys, NULL periods, NULL load times, several months.
    wh = Warehouse(spark, str(tmp_path / f"wh-{uuid.uuid4().hex}"))
    raw = _raw_rows(rows)
    size = -(-len(raw) // pieces)
    for i in range(0, len(raw), size):
        wh.append(spark.createDataFrame(raw[i:i + size], RAW_SERIES), "raw", "raw_petroleum_consumption")
        pipelines.restage_series(wh, "consumption")
    full = series.stage_series(spark.createDataFrame(raw, RAW_SERIES))
    assert staged_rows(wh) == rows_of(full)
