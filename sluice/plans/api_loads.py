"""Loads straight from the series API: fetch and store the pages, then load each listing as a whole."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.plans.loads import STORED_SERIES
from sluice.schemas import FEEDS, SERIES_KEY, SERIES_TEXT_COLUMNS, raw_table_name
from sluice.session import new_work_dir
from sluice.sources.payloads import (RECORD_FIELDS_SQL, RECORD_REASON_SQL, UNWRAP_SERIES_PAYLOADS_SQL, classify_pages, explode_records, record_reason,
                                     route_to_feed, unwrap_series_payloads)
from sluice.sources.series_api import LISTING, Ask, fetch_listings
from sluice.sources.warehouse import Warehouse

LANDED_PAGES = "landed_series_pages"


def landing_in(wh: Warehouse, run: str) -> Callable[[DataFrame, str], DataFrame]:
    """Stores pages in the warehouse's landing table, a batch for each part of a run."""
    def store(pages: DataFrame, name: str) -> DataFrame:
        wh.append(pages, "raw", LANDED_PAGES, f"{run}-{name}")
        stored = wh.read_log("raw", LANDED_PAGES, pages.schema, [f"{run}-{name}"])
        return pages.limit(0) if stored is None else stored
    return store


def page_coverage(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per fetched page, how many of its records have landed before with the same or another value.

    ``payloads`` are the pages landed before. Without a usable answer, all but the page's own
    columns are NULL. Landed observations are made distinct before they meet the records.
    """
    page = [*LISTING, "request_offset"]
    observation = ["route", "period", "duoarea", "product", "process", "series"]
    records = explode_records(classify_pages(pages), keep=page)
    landed = unwrap_series_payloads(payloads).select(*observation, "value")
    same, known = landed.distinct().withColumn("same", F.lit(1)), landed.select(*observation).distinct().withColumn("known", F.lit(1))

    def matched(left: DataFrame, right: DataFrame, columns: list[str], mark: str) -> DataFrame:
        right = right.select(*(F.col(c).alias(f"landed {c}") for c in columns), mark)
        on = [F.col(c).eqNullSafe(F.col(f"landed {c}")) for c in columns]
        return left.join(right, on, "left").drop(*(f"landed {c}" for c in columns))

    met = matched(matched(records, same, [*observation, "value"], "same"), known, observation, "known")
    counts = met.groupBy(*page).agg(
        F.count(F.lit(1)).alias("records"), F.count("same").alias("landed_same"),
        F.count_if(F.col("same").isNull() & F.col("known").isNotNull()).alias("landed_changed"), F.count_if(F.col("known").isNull()).alias("not_landed"))
    numbers = ["records", "landed_same", "landed_changed", "not_landed"]
    return pages.select(*page, "attempts").join(counts, page, "left").select(
        *page, "attempts", *(F.when(F.col("attempts").isNotNull(), F.coalesce(n, F.lit(0))).alias(n) for n in numbers))


@dataclass
class ApiLoad:
    """The rows that a run appended, and one row per listing with its ``valid_records`` and why it failed, if it did."""

    rows: DataFrame
    report: DataFrame


def load_from_api(wh: Warehouse, listings: DataFrame, ask: Ask, run: str | None = None, **fetching) -> ApiLoad:
    """Fetch each listing, store its pages, and append its valid records to the feed's raw table.

    A listing loads as a whole or not at all. It fails with ``unanswered_page`` when one of its pages has no
    usable answer, and with ``no_valid_records`` when it delivers nothing; others go on. Its
    rows are stamped with the time of its latest answer. The report is added to the
    audit table ``api_loads``. A ``run`` that is repeated under its name replaces its own pages and rows.
    """
    run = run or uuid.uuid4().hex
    pages = fetch_listings(listings, ask, landing_in(wh, run), **fetching)
    records = explode_records(classify_pages(pages.drop("total")), keep=[*LISTING, "fetch_id"]).where(record_reason().isNull())
    # Stored, since the verdict needs their number before any of them may load.
    checked = f"{new_work_dir(wh.spark, 'api-load')}/records"
    records.withColumn("feed", route_to_feed()).where(F.col("feed").isNotNull()).write.parquet(checked)
    records = wh.spark.read.parquet(checked)

    valid = records.groupBy(*LISTING).agg(F.count(F.lit(1)).alias("valid_records"))
    fetched = pages.groupBy(*LISTING).agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("attempts").isNull()).alias("unanswered"),
                                          F.max(F.when(F.col("attempts").isNotNull(), F.col("fetched_at"))).alias("loaded_at"))
    failure = F.when(F.col("unanswered") > 0, "unanswered_page").when(F.col("valid_records") == 0, "no_valid_records")
    report = fetched.join(valid, LISTING, "left").withColumn("valid_records", F.coalesce("valid_records", F.lit(0))).withColumn("failure", failure)
    wh.append(report, "audit", "api_loads", run)
    stored = wh.read_log("audit", "api_loads", report.schema, [run])
    report = report.limit(0) if stored is None else stored

    good = records.join(report.where(F.col("failure").isNull()).select(*LISTING, "loaded_at"), LISTING)
    columns = [*SERIES_TEXT_COLUMNS, "loaded_at"]
    out = None
    source = pages.select("listing_id", "fetch_id").distinct()
    for feed in FEEDS:
        wh.append(good.where(F.col("feed") == feed).select(*columns, "fetch_id").sortWithinPartitions("period"), "raw", raw_table_name(feed), run)
        stored = wh.read_log("raw", raw_table_name(feed), STORED_SERIES, [run])
        stored = wh.spark.createDataFrame([], STORED_SERIES) if stored is None else stored
        rows = stored.join(source, "fetch_id").select("listing_id", F.lit(feed).alias("feed"), *columns)
        out = rows if out is None else out.unionByName(rows)
    return ApiLoad(out, report)


# Reference SQL (DuckDB dialect): the answers to each page, what they deliver and what
# loads, over series_api_replies and series_payloads registered as views.

_ANSWERS_SQL = """
with tried as (
    select *, row_number() over (partition by listing_id, route, request_start, request_offset order by reply_id) as attempt,
           case when http_status = 200 and json_valid(body) then json_type(body, '$.response.data') is not distinct from 'ARRAY' else false end as usable
    from series_api_replies
),
answers as (
    select distinct on (listing_id, route, request_start, request_offset) * from tried where usable and attempt <= 4
    order by listing_id, route, request_start, request_offset, attempt
),
listings as (select distinct listing_id, route, request_start, case when route = 'petroleum/cons/wpsup' then 5000 else 50 end as length from series_api_replies),
offsets as (
    select l.*, 0 as request_offset from listings l
    union all
    select l.*, unnest(range(length, cast(json_extract_string(a.body, '$.response.total') as bigint), length))
    from listings l join answers a using (listing_id, route, request_start) where a.request_offset = 0
),
pages as (
    select o.listing_id, o.route, o.request_start, cast(o.request_offset as bigint) as request_offset, cast(a.attempt as integer) as attempts, a.body, a.replied_at
    from offsets o left join answers a using (listing_id, route, request_start, request_offset)
),
elements as (
    select listing_id, route, request_start, request_offset, json_extract(body, '$.response.data[' || i || ']') as r
    from pages, range(cast(coalesce(json_array_length(body, '$.response.data'), 0) as bigint)) t(i)
)"""

SERIES_API_PAGES_SQL = f"""{_ANSWERS_SQL},
landed as ({UNWRAP_SERIES_PAYLOADS_SQL}),
fetched as (select listing_id, route, request_start, request_offset, {RECORD_FIELDS_SQL} from elements),
seen as (
    select f.*, exists (select 1 from landed l where l.route = f.route and {{match}}) as known,
           exists (select 1 from landed l where l.route = f.route and {{match}} and l.value is not distinct from f.value) as same
    from fetched f
)
select p.listing_id, p.route, p.request_start, p.request_offset, p.attempts,
       case when attempts is not null then count(s.known) end as records,
       case when attempts is not null then count(*) filter (where same) end as landed_same,
       case when attempts is not null then count(*) filter (where known and not same) end as landed_changed,
       case when attempts is not null then count(*) filter (where not known) end as not_landed
from pages p left join seen s using (listing_id, route, request_start, request_offset)
group by p.listing_id, p.route, p.request_start, p.request_offset, p.attempts
""".replace("{match}", " and ".join(f"l.{c} is not distinct from f.{c}" for c in SERIES_KEY))

LOAD_SERIES_FROM_API_SQL = f"""{_ANSWERS_SQL},
fetched as (select listing_id, route, request_start, {RECORD_FIELDS_SQL} from elements),
valid as (select * from fetched where ({RECORD_REASON_SQL}) is null),
loads as (select listing_id, route, request_start, max(replied_at) as loaded_at from pages group by all having count(*) = count(attempts))
select listing_id, case route when 'petroleum/cons/wpsup' then 'consumption' when 'petroleum/move/wimpc' then 'import_export'
                              when 'petroleum/pnp/wiup' then 'input_utilization' end as feed,
       {", ".join(SERIES_TEXT_COLUMNS)}, loaded_at
from valid join loads using (listing_id, route, request_start)
"""
