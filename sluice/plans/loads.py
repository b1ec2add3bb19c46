"""Series loads: where each feed's next request starts and what a run appends.

A run reads each feed's cursor from its raw table, takes the valid landed
records from that start, stamps them with their page's fetch time and
appends them to the raw table as one batch. Raw rows keep their page's fetch id, so later
runs skip the page. A page belongs to one feed and a batch arrives whole or not at all, so
a run that stops between two feeds is completed by the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import format_cursor, parse_date
from sluice.plans.series import series_cursor
from sluice.schemas import FEEDS, RAW_SERIES, SERIES_TEXT_COLUMNS, raw_table_name
from sluice.sources.payloads import series_load_rows, series_load_sql
from sluice.sources.warehouse import Warehouse

#: Raw rows as stored, with the page that they came from.
STORED_SERIES = T.StructType([*RAW_SERIES.fields, T.StructField("fetch_id", T.LongType())])


def cursor_table(spark: SparkSession, raws: dict[str, DataFrame | None]) -> DataFrame:
    """One row per feed: ``feed, cursor_date, request_start``.

    ``cursor_date`` is the greatest period of the raw table (NULL when the
    table is missing, empty or has no period); a malformed period fails the
    query. Only feeds with a cursor start from it.
    """
    parts = []
    for feed, spec in FEEDS.items():
        raw = raws.get(feed)
        if raw is None:
            base = spark.range(1).select(F.lit(None).cast(T.DateType()).alias("cursor_date"))
        else:
            base = raw.agg(F.max(parse_date("period")).alias("cursor_date"))
        start = format_cursor("cursor_date", spec["default_start"]) if spec["cursor"] else F.lit(spec["default_start"])
        parts.append(base.select(F.lit(feed).alias("feed"), "cursor_date", start.alias("request_start")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def request_starts(wh: Warehouse, feeds: Iterable[str] = tuple(FEEDS)) -> dict[str, str]:
    """Per feed, the ``yyyy-MM-dd`` start of the next request.

    A missing or empty raw table gives the default start; any other failure
    to read the cursor is raised rather than silently restarting the feed.
    """
    starts = {}
    for feed in feeds:
        spec = FEEDS[feed]
        cursor = series_cursor(wh.read_log("raw", raw_table_name(feed), RAW_SERIES)) if spec["cursor"] else None
        starts[feed] = cursor.isoformat() if cursor is not None else spec["default_start"]
    return starts


def pending_pages(wh: Warehouse, payloads: DataFrame, feed: str) -> DataFrame:
    """The feed's landed pages of which no row has been loaded.

    A page without any record to load stays pending and is looked at again, which changes nothing.
    """
    pages = payloads.where(F.col("route") == FEEDS[feed]["route"])
    raw = wh.read_log("raw", raw_table_name(feed), STORED_SERIES)
    if raw is None:
        return pages
    return pages.join(raw.select("fetch_id").where(F.col("fetch_id").isNotNull()).distinct(), "fetch_id", "left_anti")


def load_series(wh: Warehouse, payloads: DataFrame, starts: dict[str, str] | None = None,
                feeds: list[str] | None = None, batch_id: str | None = None) -> DataFrame:
    """Append one run's new rows to the raw series tables and return them.

    Rows carry a ``feed`` column naming the raw table they went to. Raw
    tables are created when there are rows for them. ``feeds`` limits the run to
    some feeds; only their routes' pages are read. A ``batch_id`` that a raw table already
    has is not loaded again, and the same rows are returned.
    """
    feeds = list(feeds or FEEDS)
    batch_id = batch_id or uuid.uuid4().hex
    starts = starts or request_starts(wh, feeds)
    for feed in feeds:
        if batch_id not in wh.batches("raw", raw_table_name(feed)):
            rows = series_load_rows(pending_pages(wh, payloads, feed), {feed: starts[feed]})
            # Sorted by period within each task, so every Parquet row group spans
            # few periods and a month filter on the raw table skips the rest.
            wh.append(rows.drop("feed").sortWithinPartitions("period"), "raw", raw_table_name(feed), batch_id)
    return loaded_rows(wh, batch_id, feeds)


def loaded_rows(wh: Warehouse, batch_id: str, feeds: Iterable[str]) -> DataFrame:
    """The raw rows that a batch appended."""
    columns = [*SERIES_TEXT_COLUMNS, "loaded_at"]
    out = wh.spark.createDataFrame([], RAW_SERIES).select(F.lit("").alias("feed"), *columns)
    for feed in feeds:
        rows = wh.read_log("raw", raw_table_name(feed), RAW_SERIES, [batch_id])
        if rows is not None:
            out = out.unionByName(rows.select(F.lit(feed).alias("feed"), *columns))
    return out


# Reference SQL (DuckDB dialect): the next request start per feed, over the
# raw series tables registered as views.

SERIES_LOAD_CURSOR_SQL = """
select 'consumption' as feed, max(cast(strptime(period, '%Y-%m-%d') as date)) as cursor_date,
       coalesce(strftime(max(cast(strptime(period, '%Y-%m-%d') as date)), '%Y-%m-%d'), '2000-01-01') as request_start
from raw_petroleum_consumption
union all
select 'import_export', max(cast(strptime(period, '%Y-%m-%d') as date)), '2020-01-01' from raw_petroleum_import_export
union all
select 'input_utilization', max(cast(strptime(period, '%Y-%m-%d') as date)), '2020-01-01'
from raw_petroleum_input_utilization
"""

# Valid landed records from each feed's start, with the starts read from the
# raw tables as they were before the run.
INCREMENTAL_SERIES_LOAD_SQL = series_load_sql(SERIES_LOAD_CURSOR_SQL)
