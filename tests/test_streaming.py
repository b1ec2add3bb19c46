"""Streams over landed files equal the batch jobs, across restarts and replays."""

import pytest
from pyspark.sql import functions as F

from sluice.plans import jobs, loads, pipelines, series
from sluice.schemas import ORDER_BATCHES, SERIES_PAYLOADS
from sluice.sources.warehouse import Warehouse
from sluice.streaming import refresh
from sluice.streaming.refresh import (apply_order_batches, apply_series_pages, batch_reports, stream_order_changes,
                                      stream_series_refresh)

from comparison import data_dir, rows_of


def land_in_groups(df, col, landing, groups, after_each):
    values = sorted(r[0] for r in df.select(col).distinct().collect())
    size = -(-len(values) // groups)
    for i in range(0, len(values), size):
        df.where(F.col(col).isin(values[i:i + size])).write.mode("append").parquet(landing)
        after_each()


def test_order_stream_equals_batch_after_restarts_and_replay(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    rows = jobs.scan_source(spark, "order_batches", folder).select(*ORDER_BATCHES.fieldNames())
    land_in_groups(rows, "batch_date", landing, 3, lambda: stream_order_changes(wh, landing, ckpt))
    snapshot = wh.read("snapshots", "orders_snapshot")
    assert rows_of(snapshot) == rows_of(jobs.orders_snapshot_over_batches(spark, folder))
    assert rows_of(wh.read("marts", "fct_orders")) == rows_of(jobs.fct_orders_over_batches(spark, folder))
    reports = batch_reports(spark, wh).drop("epoch")
    assert rows_of(reports) == rows_of(jobs.new_orders_per_batch(spark, folder))
    # Replaying every batch changes neither table.
    apply_order_batches(wh, rows, epoch=999)
    assert rows_of(wh.read("snapshots", "orders_snapshot")) == rows_of(snapshot)
    assert rows_of(wh.read("marts", "fct_orders")) == rows_of(jobs.fct_orders_over_batches(spark, folder))


def test_series_stream_equals_full_recompute(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for feed in ("consumption", "import_export", "input_utilization"):
        wh.append(jobs.raw_series_table(spark, folder, feed), "raw", f"raw_petroleum_{feed}")
    pipelines.replace_mart_months(wh, jobs.consumption_monthly_mart(spark, folder))
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    pages = jobs.series_payloads_table(spark, folder).select(*SERIES_PAYLOADS.fieldNames())
    land_in_groups(pages, "fetched_at", landing, 3, lambda: stream_series_refresh(wh, landing, ckpt))
    raw = wh.read_log("raw", "raw_petroleum_consumption")
    assert rows_of(pipelines.read_monthly_mart(wh)) == rows_of(series.monthly_mart(series.stage_series(raw)))
    # Landing the same pages again ingests nothing new.
    before = raw.count()
    pages.write.mode("append").parquet(landing)
    stream_series_refresh(wh, landing, ckpt)
    assert wh.read_log("raw", "raw_petroleum_consumption").count() == before
    assert spark.table("stg_petroleum_consumption").count() == series.stage_series(raw).count()


def test_series_backlog_in_small_micro_batches_equals_full_recompute(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append(jobs.raw_series_table(spark, folder, "consumption"), "raw", "raw_petroleum_consumption")
    pipelines.replace_mart_months(wh, jobs.consumption_monthly_mart(spark, folder))
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    pages = jobs.series_payloads_table(spark, folder).select(*SERIES_PAYLOADS.fieldNames())
    # The whole backlog lands before the stream starts, one file per group.
    land_in_groups(pages.coalesce(1), "fetched_at", landing, 3, lambda: None)
    stream_series_refresh(wh, landing, ckpt, max_files_per_trigger=1)
    files = [f for f in (tmp_path / "landing").iterdir() if f.suffix == ".parquet"]
    commits = [f for f in (tmp_path / "ckpt" / "commits").iterdir() if f.name.isdigit()]
    assert len(files) >= 2 and len(commits) == len(files)
    raw = wh.read_log("raw", "raw_petroleum_consumption")
    assert rows_of(pipelines.read_monthly_mart(wh)) == rows_of(series.monthly_mart(series.stage_series(raw)))


@pytest.mark.parametrize("stops_before", ["second feed", "mart"])
def test_series_pages_replayed_after_a_stop_load_once(spark, tmp_path, monkeypatch, stops_before):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pages = jobs.series_payloads_table(spark, folder).select(*SERIES_PAYLOADS.fieldNames())
    # The warehouse starts with raw rows but without a mart.
    wh.append(jobs.raw_series_table(spark, folder, "consumption"), "raw", "raw_petroleum_consumption")
    before = wh.read_log("raw", "raw_petroleum_consumption").count()
    append = Warehouse.append

    def stopping_append(self, df, layer, name, batch=None):
        if stops_before == "second feed" and name.endswith("import_export"):
            raise InterruptedError
        append(self, df, layer, name, batch)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "append", stopping_append)
        patched.setattr(refresh, "replace_mart_months", stop)
        with pytest.raises(InterruptedError):
            apply_series_pages(wh, pages, batch_id="one")
    for _ in range(2):
        apply_series_pages(wh, pages, batch_id="one")
    for feed in ("consumption", "import_export"):
        new = loads.series_load_rows(pages, {feed: "0001-01-01"}).where(f"feed = '{feed}'").count()
        assert new > 0 and wh.read_log("raw", f"raw_petroleum_{feed}").count() == new + (before if feed == "consumption" else 0)
    raw = wh.read_log("raw", "raw_petroleum_consumption")
    assert rows_of(pipelines.read_monthly_mart(wh)) == rows_of(series.monthly_mart(series.stage_series(raw)))
