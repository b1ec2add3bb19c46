"""Structured Streaming refreshes over landed files.

Both streams read landed Parquet files with a file source and do their work
in ``foreachBatch``, because latest-wins staging and the watermark folds are
not streaming operators: each micro-batch reads the stored tables, applies
its rows with the same set-based operators as the batch jobs and writes new
table versions. The file source's checkpoint makes a restart resume with
the first unprocessed files. Replaying a micro-batch is harmless: the
series load appends each epoch's rows once and finds them again on every
attempt, so the mart gets their months even after a stop in between, and applying an order
batch a second time changes neither the fact nor the history. An epoch log
lets a replayed epoch skip its report as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import month_start, parse_date
from sluice.plans import series, shop
from sluice.plans.loads import load_series
from sluice.plans.pipelines import raw_rows_of_months, read_monthly_mart, replace_mart_months
from sluice.schemas import FEEDS, ORDER_BATCHES, RAW_SERIES, SERIES_PAYLOADS, raw_table_name, staged_model_name
from sluice.sources.warehouse import Warehouse, path_exists, publish_model, replace_partitions, touch

# Without a cursor every valid record loads: the start is before any period.
NO_CURSOR = {feed: "0001-01-01" for feed in FEEDS}


def _epoch_marker(wh: Warehouse, stream: str, epoch: int) -> str:
    return f"{wh.path('audit', f'_{stream}_epochs')}/{epoch:012d}"


def _epoch_done(wh: Warehouse, stream: str, epoch: int) -> bool:
    return path_exists(wh.spark, _epoch_marker(wh, stream, epoch))


def _mark_epoch(wh: Warehouse, stream: str, epoch: int) -> None:
    touch(wh.spark, _epoch_marker(wh, stream, epoch))


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool) -> None:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The name that Spark gave a stream when its checkpoint was made; restarts keep it."""
    return spark.read.text(f"{checkpoint.rstrip('/')}/metadata").select(F.get_json_object("value", "$.id")).first()[0]


def stream_refresh(stream: DataFrame, raw_target: str, refresh, checkpoint: str, available_now: bool = True) -> None:
    """Append each micro-batch of ``stream`` to a raw table, then refresh downstream.

    ``raw_target`` is a folder, in which each micro-batch becomes a partition named after
    the stream and its epoch. One that Spark replays after a stop replaces its own
    partition, so no row is there twice. ``refresh(spark)`` rebuilds whatever reads the raw
    table (staging, marts) after every micro-batch, a replayed one included. The stream's
    checkpoint makes a restart resume with the first unprocessed input.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        name = f"{stream_id(batch.sparkSession, checkpoint)}-{epoch:012d}"
        replace_partitions(batch.withColumn("batch", F.lit(name)), raw_target, ["batch"])
        refresh(batch.sparkSession)

    _run(stream, process, checkpoint, available_now)


def refresh_staged_views(wh: Warehouse) -> None:
    """Point the staged views at the current raw tables."""
    for feed in FEEDS:
        raw = wh.read_log("raw", raw_table_name(feed), RAW_SERIES)
        if raw is not None:
            publish_model(series.stage_series(raw, survey_texts=False), staged_model_name(feed))


def apply_series_pages(wh: Warehouse, pages: DataFrame, batch_id: str | None = None) -> None:
    """Ingest one micro-batch of landed pages and rewrite the touched months.

    Valid records go to their feed's raw table, stamped with their page's
    fetch time. Every month touched by new consumption rows is recomputed
    from all raw consumption rows and replaces that whole month of the mart;
    without a stored mart, all months are built. A repeated ``batch_id`` appends
    nothing and rewrites the same months.
    The touched months are collected to the driver: at most one value per
    calendar month, however many rows arrive.
    """
    loaded = load_series(wh, pages, starts=NO_CURSOR, batch_id=batch_id)
    months = {r["month"] for r in loaded.where(F.col("feed") == "consumption")
              .select(month_start(parse_date("period")).alias("month")).distinct().collect()}
    raw = wh.read_log("raw", raw_table_name("consumption"), RAW_SERIES)
    if raw is not None and read_monthly_mart(wh) is None:
        replace_mart_months(wh, series.monthly_mart(series.stage_series(raw)))
    elif months:
        replace_mart_months(wh, series.monthly_mart(series.stage_series(raw_rows_of_months(raw, months))), months)
    refresh_staged_views(wh)


def stream_series_refresh(wh: Warehouse, landing: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int = 1000) -> DataFrame:
    """Ingest landed API pages as they arrive; return the monthly mart afterwards.

    ``landing`` is a folder of Parquet files with the landed-page schema.
    With ``available_now`` the stream processes what has landed and stops;
    run it again later to pick up new files. A backlog is taken in
    micro-batches of at most ``max_files_per_trigger`` files, which is safe
    because pages are independent: each is ingested once by its fetch id and
    the latest load wins whatever order the pages arrive in.
    """
    spark = wh.spark
    stream = (spark.readStream.schema(SERIES_PAYLOADS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))

    def process(batch: DataFrame, epoch: int) -> None:
        if _epoch_done(wh, "series_stream", epoch):
            return
        apply_series_pages(wh, batch, batch_id=f"{stream_id(spark, checkpoint)}-{epoch:012d}")
        _mark_epoch(wh, "series_stream", epoch)

    _run(stream, process, checkpoint, available_now)
    return read_monthly_mart(wh)


def apply_order_batches(wh: Warehouse, rows: DataFrame, epoch: int) -> None:
    """Apply one micro-batch of daily order batches to the fact and the history.

    The per-batch counts are written first, from the state before the
    micro-batch, so a replay after a crash keeps the original counts.
    """
    feed = shop.order_batches_as_staged(rows)
    fact_old = wh.read("marts", "fct_orders")
    history_old = wh.read("snapshots", "orders_snapshot")
    fact, counts = shop.fct_orders(feed, target=fact_old)
    report_path = f"{wh.path('audit', 'new_orders_per_batch')}/epoch={epoch:012d}"
    if not path_exists(wh.spark, f"{report_path}/_SUCCESS"):
        counts.write.mode("overwrite").parquet(report_path)
    wh.write_version(fact, "marts", "fct_orders")
    wh.write_version(shop.orders_snapshot(feed, history=history_old), "snapshots", "orders_snapshot")


def stream_order_changes(wh: Warehouse, landing: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Consume daily order batches as they land; return the order history afterwards.

    Each batch date must land whole and in ascending order; a micro-batch may
    hold several dates, which are applied in date order. Micro-batches are
    not bounded by a file count: a date split across two of them would be
    held against a watermark its own rows had already moved.
    """
    spark = wh.spark
    stream = spark.readStream.schema(ORDER_BATCHES).parquet(landing)

    def process(batch: DataFrame, epoch: int) -> None:
        if _epoch_done(wh, "order_stream", epoch):
            return
        apply_order_batches(wh, batch, epoch)
        _mark_epoch(wh, "order_stream", epoch)

    _run(stream, process, checkpoint, available_now)
    return wh.read("snapshots", "orders_snapshot")


def batch_reports(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """Per-batch counts reported by the order stream so far."""
    path = wh.path("audit", "new_orders_per_batch")
    return spark.read.parquet(path) if path_exists(spark, path) else None
