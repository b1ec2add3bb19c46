"""Landed API responses: classify pages, unwrap records, quarantine faults.

A landed page is one fetched API response kept as text. Pages can be landed
twice (identical rows per ``fetch_id``); a page is usable when the fetch
succeeded (HTTP 200) and its body is a JSON object with an array at
``response.data``. Each body is parsed once, by a strict parser that keeps numbers as
they are written; Spark's own JSON functions read them as doubles and accept single quotes.
Only the declared record fields are read, all as text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import is_decimal_text, is_iso_date
from sluice.schemas import FEEDS, SERIES_RECORD_FIELDS, SERIES_TEXT_COLUMNS

PAGE_COLUMNS = ["fetch_id", "route", "fetched_at"]


def landed_pages(payloads: DataFrame, id_col: str = "fetch_id") -> DataFrame:
    """One row per fetch: pages landed twice are identical, so any copy serves."""
    return payloads.dropDuplicates([id_col])


class _Number(str):
    """A JSON number as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_PARSER = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_no_constant)


def parse_json(body: str):
    """A whole JSON document, with numbers as text; anything else is a ValueError."""
    try:
        return _PARSER.decode(body)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def array_at(document, path: str) -> list | None:
    """The array at a dotted path of a parsed document, if there is one."""
    for name in path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    return document if isinstance(document, list) else None


def _json_text(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _as_text(value) -> str | None:
    """A field as text: strings and numbers as they are, other values as JSON."""
    if value is None:
        return None
    text = str(value) if isinstance(value, str) else _json_text(value)
    # Half a surrogate pair is valid in JSON, but not in a column of text.
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def with_records(df: DataFrame, body_col: str, path: str, fields: list[str]) -> DataFrame:
    """``df`` without its bodies, but with ``is_json`` and ``records``, the array at ``path`` of each.

    Both are NULL for a NULL body. ``records`` is NULL when there is no array; an element that
    is not an object has NULL in every field.
    """
    keep = [f for f in df.schema if f.name != body_col]
    record = pa.struct([(f, pa.string()) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One body at a time: its records are much larger as objects than as columns.
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                body, sound, records = row.column(len(keep))[0].as_py(), None, None
                if body is not None:
                    try:
                        found, sound = array_at(parse_json(body), path), True
                    except ValueError:
                        found, sound = None, False
                    if found is not None:
                        found = [r if isinstance(r, dict) else {} for r in found]
                        columns = [pa.array([_as_text(r.get(f)) for r in found], pa.string()) for f in fields]
                        records = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(record)))
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:len(keep)], pa.array([sound], pa.bool_()), pa.nulls(1, pa.list_(record)) if records is None else records],
                    names=[*(f.name for f in keep), "is_json", "records"])

    element = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    schema = T.StructType([*keep, T.StructField("is_json", T.BooleanType()), T.StructField("records", T.ArrayType(element))])
    return df.select(*(f.name for f in keep), body_col).mapInArrow(run, schema)


def classify_pages(pages: DataFrame, body_col: str = "body", status_col: str = "http_status") -> DataFrame:
    """The pages without their bodies, but with ``records`` (the array at response.data, NULL unless usable)
    and ``page_reason`` (NULL for a usable page).

    Reasons, the first that applies: ``no_response`` (NULL body or status),
    ``http_error`` (status other than 200), ``bad_json`` (not one whole JSON document),
    ``no_data`` (no array at response.data).
    """
    early = (F.when(F.col(body_col).isNull() | F.col(status_col).isNull(), "no_response")
              .when(F.col(status_col) != 200, "http_error"))
    judged = pages.withColumn("page_reason", early).withColumn(body_col, F.when(F.col("page_reason").isNull(), F.col(body_col)))
    parsed = with_records(judged, body_col, "response.data", SERIES_RECORD_FIELDS)
    late = F.when(~F.col("is_json"), "bad_json").when(F.col("records").isNull(), "no_data")
    return parsed.withColumn("page_reason", F.coalesce("page_reason", late)).drop("is_json")


def explode_records(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every usable page, with its 0-based ``record_index``.

    Record fields become columns named with underscores for hyphens; missing
    keys and JSON nulls are NULL, everything else is kept as text.
    """
    keep = keep if keep is not None else PAGE_COLUMNS
    usable = classified.where(F.col("page_reason").isNull())
    exploded = usable.select(*keep, F.posexplode("records").alias("record_index", "r"))
    fields = [F.col("r").getField(f).alias(f.replace("-", "_")) for f in SERIES_RECORD_FIELDS]
    return exploded.select(*keep, F.col("record_index").cast(T.IntegerType()).alias("record_index"), *fields)


def unwrap_records(df: DataFrame, body_col: str, path: str, record_schema: T.StructType,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per element of the JSON array at ``path`` in each body.

    Only the fields of ``record_schema`` are read, and cast from their text. A body with an empty array
    gives no rows; a body with no array at ``path`` (missing key, JSON null,
    unparseable text) fails the query instead of losing its records silently.
    """
    keep = keep or []
    shown = F.coalesce(F.col(body_col).substr(1, 200), F.lit("NULL")).alias("shown body")
    parsed = with_records(df.select(*keep, shown, body_col), body_col, path, record_schema.names)
    checked = F.when(F.col("records").isNull(), F.raise_error(F.concat(F.lit(f"no array at {path} in body: "), "shown body")))
    rows = parsed.select(*keep, F.explode(checked.otherwise(F.col("records"))).alias("r"))
    return rows.select(*keep, *(F.col("r").getField(f.name).cast(f.dataType).alias(f.name) for f in record_schema))


def unwrap_series_payloads(payloads: DataFrame) -> DataFrame:
    """Landed pages turned into one row per series record, fields as text."""
    return explode_records(classify_pages(landed_pages(payloads)))


def record_reason(period: Column | None = None, value: Column | None = None) -> Column:
    """Why a record cannot load: ``bad_period`` first, then ``bad_value``; NULL if valid."""
    period = F.col("period") if period is None else period
    value = F.col("value") if value is None else value
    bad_period = period.isNull() | ~F.coalesce(is_iso_date(period), F.lit(False))
    bad_value = value.isNotNull() & ~F.coalesce(is_decimal_text(value), F.lit(False))
    return F.when(bad_period, "bad_period").when(bad_value, "bad_value")


def quarantine_series_records(payloads: DataFrame) -> DataFrame:
    """Every unusable page and every invalid record of a usable page, with the reason."""
    classified = classify_pages(landed_pages(payloads))
    rows = classified.select("fetch_id", "route", "page_reason", F.posexplode_outer("records").alias("record_index", "r"))
    period, value = F.col("r.period"), F.col("r.value")
    # An empty page has neither a reason nor a record.
    reason = F.coalesce("page_reason", F.when(F.col("record_index").isNotNull(), record_reason(period, value)))
    return rows.select("fetch_id", "route", "record_index", reason.alias("reason"), period.alias("period"), value.alias("value")).where(
        F.col("reason").isNotNull())


def empty_fetch_report(payloads: DataFrame) -> DataFrame:
    """Per landed page: records delivered and a verdict (ok, empty or unusable)."""
    classified = classify_pages(landed_pages(payloads))
    records = F.when(F.col("page_reason").isNull(), F.size("records")).cast(T.LongType())
    verdict = F.when(F.col("records_n") > 0, "ok").when(F.col("records_n") == 0, "empty").otherwise("unusable")
    return (classified.select(*PAGE_COLUMNS, records.alias("records_n"))
            .select(*PAGE_COLUMNS, F.col("records_n").alias("records"), verdict.alias("verdict")))


def route_to_feed() -> Column:
    """The feed a route's records go to; NULL for any other route."""
    out = None
    for feed, spec in FEEDS.items():
        cond = F.col("route") == spec["route"]
        out = F.when(cond, feed) if out is None else out.when(cond, feed)
    return out


def valid_series_records(payloads: DataFrame) -> DataFrame:
    """Records that pass validation, tagged with their feed and page fetch time."""
    records = unwrap_series_payloads(payloads)
    return (records.where(record_reason().isNull())
            .withColumn("feed", route_to_feed())
            .where(F.col("feed").isNotNull()))


def series_load_rows(payloads: DataFrame, starts: dict[str, str]) -> DataFrame:
    """New raw rows per feed: valid records on or after the feed's request start.

    ``starts`` maps feed to its ``yyyy-MM-dd`` request start. ``loaded_at``
    is the page's fetch time; repeats within a page are kept. ``fetch_id`` names the page.
    """
    start = None
    for feed, s in starts.items():
        cond = F.col("feed") == feed
        lit = F.lit(s).cast(T.DateType())
        start = F.when(cond, lit) if start is None else start.when(cond, lit)
    rows = valid_series_records(payloads)
    kept = rows.where(F.to_date("period", "yyyy-MM-dd") >= start)
    return kept.select("feed", *SERIES_TEXT_COLUMNS, F.col("fetched_at").alias("loaded_at"), "fetch_id")


# Crew roster responses ----------------------------------------------------

def _integral(v: Column) -> Column:
    """A JSON integer, or text of decimal digits, as a bigint; else NULL."""
    kind = F.schema_of_variant(v)
    as_long = F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))
    text = F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    digits = F.when(text.rlike("^[0-9]+$"), text.try_cast(T.LongType()))
    return F.coalesce(as_long, digits)


def parse_crew(payloads: DataFrame) -> DataFrame:
    """Per crew response: ``number``, the ``people`` array (NULL if none) and ``usable``.

    A body is usable when it is a JSON object with keys ``number`` and
    ``people``, ``people`` being an array. Bodies are parsed into Spark's
    VARIANT type, which keeps the JSON type of ``number`` so that a JSON
    integer and a string of digits can both be read and anything else
    rejected.
    """
    v = F.try_parse_json("body")
    parsed = landed_pages(payloads).select("fetch_id", "fetched_at", v.alias("v"))
    number_v = F.variant_get("v", "$.number", "variant")
    people = F.try_variant_get("v", "$.people", "array<variant>")
    is_object = F.schema_of_variant("v").startswith("OBJECT")
    usable = F.coalesce(is_object & number_v.isNotNull() & people.isNotNull(), F.lit(False))
    return parsed.select("fetch_id", "fetched_at",
                         F.when(is_object, _integral(number_v)).alias("number"),
                         F.when(is_object, people).alias("people"),
                         usable.alias("usable"))


def crew_people(people: Column) -> Column:
    """The people array as ``array<struct<craft, name>>`` of text."""
    return F.transform(people, lambda e: F.struct(
        F.try_variant_get(e, "$.craft", "string").alias("craft"),
        F.try_variant_get(e, "$.name", "string").alias("name")))


def records_or_default(payloads: DataFrame, default_number: int,
                       default_people: list[tuple[str, str]]) -> DataFrame:
    """One row per person of every response, the default roster where the body is unusable.

    ``default_people`` lists ``(craft, name)`` pairs. Columns: ``fetch_id,
    used_default, number, person_index, craft, name``.
    """
    parsed = parse_crew(payloads)
    default = F.array(*[F.struct(F.lit(c).alias("craft"), F.lit(n).alias("name")) for c, n in default_people])
    roster = F.when(F.col("usable"), crew_people(F.col("people"))).otherwise(default)
    number = F.when(F.col("usable"), F.col("number")).otherwise(F.lit(default_number).cast(T.LongType()))
    rows = parsed.select("fetch_id", (~F.col("usable")).alias("used_default"), number.alias("number"),
                         F.posexplode(roster).alias("person_index", "p"))
    return rows.select("fetch_id", "used_default", "number",
                       F.col("person_index").cast(T.IntegerType()).alias("person_index"),
                       F.col("p.craft").alias("craft"), F.col("p.name").alias("name"))


# Reference SQL (DuckDB dialect) for the landed-page queries, over
# series_payloads registered as a view.

_PAGES_SQL = """
with pages as (select distinct on (fetch_id) * from series_payloads),
classified as (
    select *,
           case when body is null or http_status is null then 'no_response'
                when http_status <> 200 then 'http_error'
                when not json_valid(body) then 'bad_json'
                when json_type(body) <> 'OBJECT' or json_type(body, '$.response.data') is distinct from 'ARRAY'
                     then 'no_data'
           end as page_reason
    from pages
)
"""

_RECORDS_SQL = _PAGES_SQL + """
, records as (
    select fetch_id, route, fetched_at, cast(i as integer) as record_index,
           json_extract(body, '$.response.data[' || i || ']') as r
    from classified, range(cast(json_array_length(body, '$.response.data') as bigint)) t(i)
    where page_reason is null
)
"""

RECORD_FIELDS_SQL = ",\n".join(
    f"json_extract_string(r, '$.\"{f}\"') as {f.replace('-', '_')}" for f in SERIES_RECORD_FIELDS)

UNWRAP_SERIES_PAYLOADS_SQL = _RECORDS_SQL + f"""
select fetch_id, route, fetched_at, record_index,
{RECORD_FIELDS_SQL}
from records
"""

RECORD_REASON_SQL = """
case when period is null or not regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          or try_strptime(period, '%Y-%m-%d') is null then 'bad_period'
     when value is not null and not regexp_full_match(trim(value), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
          then 'bad_value'
end
"""

QUARANTINE_SERIES_RECORDS_SQL = f"""
with u as ({UNWRAP_SERIES_PAYLOADS_SQL}),
pages as ({_PAGES_SQL} select * from classified)
select fetch_id, route, cast(null as integer) as record_index, page_reason as reason,
       cast(null as varchar) as period, cast(null as varchar) as value
from pages where page_reason is not null
union all
select fetch_id, route, record_index, reason, period, value
from (select *, {RECORD_REASON_SQL} as reason from u) x where reason is not null
"""

EMPTY_FETCH_REPORT_SQL = _PAGES_SQL + """
select fetch_id, route, fetched_at,
       case when page_reason is null then cast(json_array_length(body, '$.response.data') as bigint) end as records,
       case when page_reason is not null then 'unusable'
            when json_array_length(body, '$.response.data') > 0 then 'ok' else 'empty' end as verdict
from classified
"""


def series_load_sql(starts_sql: str) -> str:
    """Valid records from each feed's start; ``starts_sql`` yields ``feed, request_start``."""
    return f"""
with u as ({UNWRAP_SERIES_PAYLOADS_SQL}),
valid as (
    select *, case route when 'petroleum/cons/wpsup' then 'consumption'
                         when 'petroleum/move/wimpc' then 'import_export'
                         when 'petroleum/pnp/wiup' then 'input_utilization' end as feed
    from u where ({RECORD_REASON_SQL}) is null
),
starts as ({starts_sql})
select v.feed, period, duoarea, area_name, product, product_name, process, process_name, series,
       series_description, value, units, fetched_at as loaded_at
from valid v join starts s on v.feed = s.feed
where cast(period as date) >= cast(s.request_start as date)
"""


INITIAL_SERIES_LOAD_SQL = series_load_sql(
    "select * from (values ('consumption', '2000-01-01'), ('import_export', '2020-01-01'), "
    "('input_utilization', '2020-01-01')) t(feed, request_start)")
