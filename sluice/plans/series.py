"""Weekly series models: staging, the monthly mart and their checks.

Staging types the raw load log and keeps the latest loaded row per
observation key. The mart sums staged consumption per month, product name and
units. Both are lazy; a caller that needs a stored table writes the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import is_decimal_text, is_iso_date, month_start, parse_date, parse_numeric
from sluice.operators.incremental import upsert_by_key
from sluice.operators.relational import dedup_latest, exclude_like, newest_page, period_sum
from sluice.schemas import SERIES_KEY, staged_model_name
from sluice.session import new_work_dir

STAGED_COLUMNS = [
    "period_date", "duoarea", "area_name", "product", "product_name", "process",
    "process_name", "series", "series_description", "value", "units", "loaded_at",
]

STAGED_KEY = ["period_date", "duoarea", "product", "process", "series"]

MART_KEY = ["month", "product_name", "units"]

SERIES_ID = ["duoarea", "product", "process", "series"]

#: The texts that a series repeats in every week. The first five, after its latest load and value, decide between rows.
SERIES_TEXTS = ["product_name", "area_name", "process_name", "series_description", "units", *SERIES_ID]

#: The columns of an observation's key that don't name its series.
PERIOD_COLUMNS = ["period", "period_date", "odd_period"]

#: Up to so many different rows of such texts (some 20 MB) are broadcast.
BROADCAST_TEXTS = 50_000

#: Up to so many numbers of such texts (some 150 MB) are broadcast.
BROADCAST_NUMBERS = 2_000_000

#: Fewer rows than these are sorted in memory with all their texts.
MANY_ROWS = 1_000_000

#: Tasks that stage the rows of one month.
MONTH_TASKS = 4

# Staged rows carrying these product names are pre-aggregated totals.
TOTAL_ROWS_PATTERN = "%Total%"


def stage_series(raw: DataFrame, precision: int = 28, scale: int = 6, survey_texts: bool = True) -> DataFrame:
    """Typed, deduplicated series: the latest loaded row per observation key.

    The key is the raw text of (period, duoarea, product, process, series); a
    NULL part is a key value of its own. The latest ``loaded_at`` wins, NULL
    counting as latest, so a later NULL value replaces an earlier number.
    Ties go to the greatest typed value, then the greatest product name, area
    name, process name, description and units, NULL lowest. Malformed period
    or value text fails the query (ANSI casts), because typing happens before
    the dedup decides anything.

    The call reads the texts of the series at once, and stores those of a large table, to move less in its query (see
    ``number_texts``). Without ``survey_texts`` it reads nothing, which suits a view that may never be queried.
    """
    typed = typed_series(raw, precision, scale)
    rows, texts = number_texts(typed) if survey_texts else (typed, None)
    return restore_texts(dedup_latest(rows, *_observation(texts)), texts).select(*STAGED_COLUMNS)


def stage_by_month(raw: DataFrame) -> DataFrame:
    """The rows of ``stage_series`` with their ``month``, dealt out and sorted so that a table partitioned by month can be written from them.

    An observation lies in one month, so the rows are dealt out once for both the dedup and
    the write. With more than ``BROADCAST_TEXTS`` different texts, only the rows that the dedup keeps are dealt out by month.
    A month goes to at most ``MONTH_TASKS`` tasks, which bounds its files.
    """
    rows, texts = number_texts(typed_series(raw))
    key, order = _observation(texts)
    month = month_start("period_date")
    if texts is not None and texts.count() > BROADCAST_TEXTS:
        staged = restore_texts(dedup_latest(rows, key, order), texts).select(*STAGED_COLUMNS, month.alias("month"))
        return staged.repartition("month", F.pmod(F.hash(*SERIES_ID), F.lit(MONTH_TASKS)))
    part = F.pmod(F.hash(*(c for c in key if c not in PERIOD_COLUMNS)), F.lit(MONTH_TASKS))
    rows = rows.withColumn("month", month).withColumn("part", part)
    near = rows.sortWithinPartitions("month", *key).repartition("month", "part")
    return restore_texts(dedup_latest(near, ["month", "part", *key], order), texts).select(*STAGED_COLUMNS, "month")


def number_texts(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows with two numbers in place of their series' texts, and the texts of each number.

    The texts are most of a row, and a series has the same ones in nearly every week. Rows without
    them are sorted in memory where whole rows would spill. ``series_number`` stands for the
    series and ``text_number`` for all its texts, in the order in which staging prefers those of one series. The
    texts are stored in the shared work folder, so that their numbers stay the same. ``period_date`` also stands
    for the period's text, which ``odd_period`` keeps only where it is written in another way. Fewer than
    ``MANY_ROWS`` rows stay as they are, and the second result is None.
    """
    if rows.count() < MANY_ROWS:
        return rows, None
    # A hash leaves out NULLs, so it gets their places too.
    text_hash = F.xxhash64(*SERIES_TEXTS, *(F.isnull(c) for c in SERIES_TEXTS))
    near = rows.select(*SERIES_TEXTS).distinct().repartition(*SERIES_ID).sortWithinPartitions(*SERIES_ID, *SERIES_TEXTS)
    numbered = near.select("*", F.monotonically_increasing_id().alias("text_number"), text_hash.alias("text_hash"))
    numbered = numbered.withColumn("series_number", F.min("text_number").over(Window.partitionBy(*SERIES_ID)))
    path = new_work_dir(rows.sparkSession, "series-texts")
    numbered.write.parquet(path)
    texts = rows.sparkSession.read.schema(numbered.schema).parquet(path)
    n_texts, n_hashes = texts.agg(F.count(F.lit(1)), F.count_distinct("text_hash")).first()
    if n_hashes < n_texts:
        # Two texts share a hash, which would mix up their rows.
        return rows, None
    numbers = texts.select("text_hash", "series_number", "text_number")
    found = rows.withColumn("text_hash", text_hash).join(F.broadcast(numbers) if n_texts <= BROADCAST_NUMBERS else numbers, "text_hash")
    texts = texts.drop("text_hash", "series_number")
    odd_period = F.when(F.col("period") != F.col("period_date").cast("string"), F.col("period"))
    found = found.withColumn("odd_period", odd_period).drop("text_hash", "period", *SERIES_TEXTS)
    return found, F.broadcast(texts) if n_texts <= BROADCAST_TEXTS else texts


def restore_texts(rows: DataFrame, texts: DataFrame | None) -> DataFrame:
    """Rows of ``number_texts`` with their texts again."""
    return rows if texts is None else rows.join(texts, "text_number")


def _observation(texts: DataFrame | None) -> tuple[list[str], list[Column]]:
    """The key of an observation and the order of its rows, as ``number_texts`` left them."""
    if texts is None:
        return SERIES_KEY, latest_row_first()
    return ["series_number", "period_date", "odd_period"], [*latest_row_first()[:2], F.col("text_number").desc()]


def typed_series(raw: DataFrame, precision: int = 28, scale: int = 6) -> DataFrame:
    """Raw series rows with ``period_date`` and a decimal ``value``; malformed text fails the query."""
    return raw.select(
        *SERIES_KEY,
        parse_date("period").alias("period_date"),
        "area_name", "product_name", "process_name", "series_description", "units", "loaded_at",
        parse_numeric("value", precision, scale).alias("value"),
    )


def latest_row_first() -> list[Column]:
    """The order in which staging prefers an observation's rows."""
    ties = ["value", "product_name", "area_name", "process_name", "series_description", "units"]
    return [F.col("loaded_at").desc_nulls_first(), *(F.col(c).desc_nulls_last() for c in ties)]


def series_revisions(raws: Mapping[str, DataFrame], precision: int = 28, scale: int = 6) -> DataFrame:
    """Observations whose value a later load changed, per feed.

    ``raws`` maps feed name to its raw load log. Per observation key (the
    staging key) the first load is the earliest ``loaded_at`` (NULL counts as
    latest, as in staging) and the latest load is the row staging keeps;
    within one load time the greater value wins, NULL lowest. Keys whose
    first and latest values differ (NULL-safely) are returned with
    ``loads``, the number of raw rows for the key.

    Both ends are ``min``/``max`` of structs, which Spark combines per task
    before the shuffle, so a key loaded many times sends one row per task.
    """
    parts = []
    for feed, raw in raws.items():
        typed = raw.select(*SERIES_KEY, "loaded_at",
                           parse_numeric("value", precision, scale).alias("value"))
        unknown = F.col("loaded_at").isNull()
        first = F.min(F.struct(unknown.alias("u"), F.col("loaded_at").alias("t"),
                               F.col("value").isNull().alias("n"), (-F.col("value")).alias("neg"),
                               F.col("value").alias("v")))
        latest = F.max(F.struct(unknown.alias("u"), F.col("loaded_at").alias("t"), F.col("value").alias("v")))
        per_key = typed.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("loads"),
                                                 first.alias("first"), latest.alias("latest"))
        parts.append(per_key.where(~F.col("first.v").eqNullSafe(F.col("latest.v"))).select(
            F.lit(feed).alias("feed"), parse_date("period").alias("period_date"),
            "duoarea", "product", "process", "series", "loads",
            F.col("first.t").alias("first_loaded_at"), F.col("first.v").alias("first_value"),
            F.col("latest.t").alias("latest_loaded_at"), F.col("latest.v").alias("latest_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def series_week_coverage(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and series, which weeks between its first and last load are missing.

    ``raws`` maps feed name to its raw load log. A series is the observation
    key without its period. Its dated periods (parsed strictly; NULL periods
    are left out) give ``first_period``, ``last_period``, ``weeks_loaded``
    (distinct periods), ``weeks_spanned`` (7-day steps from first to last,
    both ends counted) and ``weeks_missing``, the weeks in that span no load
    ever delivered.

    Distinct periods per series are found first and then counted per series;
    both steps are aggregated per task before their shuffle, so a series with
    a huge share of the rows sends at most one row per period from each task.
    """
    parts = []
    for feed, raw in raws.items():
        dated = raw.select(*SERIES_ID, parse_date("period").alias("period_date")).where(
            F.col("period_date").isNotNull())
        periods = dated.distinct()
        per_series = periods.groupBy(*SERIES_ID).agg(
            F.min("period_date").alias("first_period"), F.max("period_date").alias("last_period"),
            F.count(F.lit(1)).alias("weeks_loaded"))
        spanned = (F.floor(F.datediff("last_period", "first_period") / 7) + 1).cast("bigint")
        parts.append(per_series.select(
            F.lit(feed).alias("feed"), *SERIES_ID, "first_period", "last_period", "weeks_loaded",
            spanned.alias("weeks_spanned"), (spanned - F.col("weeks_loaded")).alias("weeks_missing")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def monthly_mart(staged: DataFrame) -> DataFrame:
    """Monthly sums of staged values per product name and units.

    Total rows are dropped with a case-sensitive match (``Subtotal`` and
    ``TOTAL`` stay), and so are NULL product names. A week counts wholly in
    the month of its period date; daily rates and volumes are added as they
    are. The filter stays above the dedup on purpose: a revision can rename a
    product, and only the surviving name decides.
    """
    kept = exclude_like(staged, "product_name", TOTAL_ROWS_PATTERN)
    return period_sum(kept, "period_date", ["product_name", "units"], "value").select(
        "month", "product_name", "total_value", "units")


def trailing_year(mart: DataFrame) -> DataFrame:
    """Each mart row with its key's sum over the twelve months up to it, and over the twelve before those.

    The frames span calendar months, so a month without a row adds nothing and moves
    nothing. NULL totals are skipped, a sum without any value is NULL, and NULL units are a
    group of their own. Rows without a month are left out.
    """
    number = F.year("month") * 12 + F.month("month")
    months = Window.partitionBy("product_name", "units").orderBy("number")
    sums = {name: F.sum("total_value").over(months.rangeBetween(first, last)).cast("decimal(38,6)")
            for name, first, last in (("trailing_year", -11, 0), ("previous_year", -23, -12))}
    change = F.col("trailing_year") - F.col("previous_year")
    pct = F.when(F.col("previous_year") != 0, 100 * change.cast("double") / F.col("previous_year").cast("double"))
    return (mart.where(F.col("month").isNotNull()).withColumn("number", number).withColumns(sums)
            .select("month", "product_name", "units", "total_value", *sums, pct.alias("change_pct")))


def upsert_monthly(target: DataFrame | None, batch: DataFrame, null_safe: bool = False) -> DataFrame:
    """Upsert a recomputed mart into the stored one by (month, product_name, units)."""
    return upsert_by_key(target, batch, MART_KEY, null_safe=null_safe)


def period_text_in_months(months, col: str = "period") -> Column:
    """A filter on raw period text for rows of the given calendar months.

    Valid period text is ``yyyy-MM-dd``, so a month is the text range from
    ``yyyy-MM`` up to the next month's ``yyyy-MM``. Plain comparisons on the
    stored column reach the Parquet scan, which skips row groups whose period
    range misses every month; the caller keeps its exact month test on the
    parsed date, which this range never narrows for valid text.
    """
    cond = None
    for m in months:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        one = (F.col(col) >= F.lit(f"{m:%Y-%m}")) & (F.col(col) < F.lit(f"{nxt:%Y-%m}"))
        cond = one if cond is None else cond | one
    return F.lit(False) if cond is None else cond


def replace_months(mart: DataFrame, recomputed: DataFrame, months: DataFrame) -> DataFrame:
    """Replace whole months of the mart with their recomputed rows.

    ``months`` lists the touched months; every mart row of those months goes,
    whether or not its key still exists, and the recomputed rows of those
    months come in. A NULL month is a month of its own.
    """
    touched = months.select("month").distinct()
    keep = mart.join(touched, mart["month"].eqNullSafe(touched["month"]), "left_anti")
    fresh = recomputed.join(touched, recomputed["month"].eqNullSafe(touched["month"]), "left_semi")
    return keep.unionByName(fresh)


def newest_series_page(staged: DataFrame, length: int = 5000, offset: int = 0) -> DataFrame:
    """The first page of a descending request: newest period first.

    Ties are broken by the rest of the key in code-point order, NULL last, so
    the page is the same on every run.
    """
    order = [F.col("period_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ["duoarea", "product", "process", "series"]]
    page = newest_page(staged, order, length, offset)
    return page.select(F.col("page_row").cast("int").alias("page_row"), *STAGED_COLUMNS)


def series_null_violations(staged: Mapping[str, DataFrame],
                           checks: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Staged rows failing the declared not-null checks, one row per check.

    ``staged`` maps model name to staged DataFrame; ``checks`` maps model name
    to the columns checked (by default period_date everywhere and value in the
    input/utilization model only).
    """
    checks = checks or declared_series_checks()
    parts = []
    for model, cols in checks.items():
        df = staged[model]
        for col in cols:
            parts.append(df.where(F.col(col).isNull()).select(
                F.lit(model).alias("model"), F.lit(col).alias("column"),
                "period_date", "duoarea", "product", "process", "series", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_series_checks() -> dict[str, list[str]]:
    """Not-null checks declared on the staged series."""
    return {
        staged_model_name("consumption"): ["period_date"],
        staged_model_name("import_export"): ["period_date"],
        staged_model_name("input_utilization"): ["period_date", "value"],
    }


def raw_parse_errors(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows whose period or value text would make staging fail.

    ``reason`` is ``period``, ``value`` or ``both``; repeated rows each count.
    """
    bad_period = F.col("period").isNotNull() & ~F.coalesce(is_iso_date("period"), F.lit(False))
    bad_value = F.col("value").isNotNull() & ~F.coalesce(is_decimal_text("value"), F.lit(False))
    reason = (F.when(bad_period & bad_value, "both")
               .when(bad_period, "period")
               .when(bad_value, "value"))
    return raw.select(F.lit(feed).alias("feed"), reason.alias("reason"), "period", "duoarea",
                      "product", "process", "series", "value", "loaded_at").where(F.col("reason").isNotNull())


def series_cursor(raw: DataFrame | None):
    """Greatest non-NULL period of a raw table as a date; None if there is none.

    Every non-NULL period is parsed, so a malformed one fails the query
    instead of silently restarting the feed from its default.
    """
    if raw is None:
        return None
    return raw.agg(F.max(parse_date("period")).alias("c")).first()["c"]


# Reference SQL (DuckDB dialect) stating what the series models return, over
# the source tables registered as views under their own names. Used by the
# tests as an independent statement of the rules.

def staged_series_sql(raw_table: str) -> str:
    return f"""
with typed as (
    select period, duoarea, product, process, series,
           cast(strptime(period, '%Y-%m-%d') as date) as period_date,
           area_name, product_name, process_name, series_description, units, loaded_at,
           cast(trim(value) as decimal(28, 6)) as value
    from {raw_table}
), ranked as (
    select *, row_number() over (
        partition by period, duoarea, product, process, series
        order by loaded_at desc nulls first, value desc nulls last,
                 product_name desc nulls last, area_name desc nulls last,
                 process_name desc nulls last, series_description desc nulls last,
                 units desc nulls last) as rn
    from typed
)
select period_date, duoarea, area_name, product, product_name, process, process_name,
       series, series_description, value, units, loaded_at
from ranked where rn = 1
"""


def series_revisions_sql(raw_tables: Mapping[str, str]) -> str:
    """Revised observations per feed, over raw tables registered as views."""
    parts = []
    for feed, table in raw_tables.items():
        parts.append(f"""
select '{feed}' as feed, cast(strptime(period, '%Y-%m-%d') as date) as period_date,
       duoarea, product, process, series, loads,
       first_loaded_at, first_value, latest_loaded_at, latest_value
from (
    select period, duoarea, product, process, series,
           count(*) over k as loads,
           first_value(loaded_at) over (k order by loaded_at asc nulls last, value desc nulls last
                                        rows between unbounded preceding and unbounded following) as first_loaded_at,
           first_value(value) over (k order by loaded_at asc nulls last, value desc nulls last
                                    rows between unbounded preceding and unbounded following) as first_value,
           loaded_at as latest_loaded_at, value as latest_value,
           row_number() over (k order by loaded_at desc nulls first, value desc nulls last) as rn
    from (select period, duoarea, product, process, series, loaded_at,
                 cast(trim(value) as decimal(28, 6)) as value from {table}) t
    window k as (partition by period, duoarea, product, process, series)
) r
where rn = 1 and first_value is distinct from latest_value""")
    return "\nunion all\n".join(parts)


def series_week_coverage_sql(raw_tables: Mapping[str, str]) -> str:
    """Weeks loaded and missing per feed and series, over raw tables registered as views."""
    parts = []
    for feed, table in raw_tables.items():
        parts.append(f"""
select '{feed}' as feed, duoarea, product, process, series,
       min(d) as first_period, max(d) as last_period, count(*) as weeks_loaded,
       cast(date_diff('day', min(d), max(d)) // 7 + 1 as bigint) as weeks_spanned,
       cast(date_diff('day', min(d), max(d)) // 7 + 1 as bigint) - count(*) as weeks_missing
from (select distinct duoarea, product, process, series, cast(strptime(period, '%Y-%m-%d') as date) as d
      from {table} where period is not null) p
group by duoarea, product, process, series""")
    return "\nunion all\n".join(parts)


STG_PETROLEUM_CONSUMPTION_SQL = staged_series_sql("raw_petroleum_consumption")
STG_PETROLEUM_IMPORT_EXPORT_SQL = staged_series_sql("raw_petroleum_import_export")
STG_PETROLEUM_INPUT_UTILIZATION_SQL = staged_series_sql("raw_petroleum_input_utilization")

def monthly_mart_sql(staged_sql: str) -> str:
    return f"""
select cast(date_trunc('month', period_date) as date) as month, product_name,
       cast(sum(value) as decimal(38, 6)) as total_value, units
from ({staged_sql}) s
where product_name not like '%Total%'
group by all
"""


def upsert_sql(target_sql: str, batch_sql: str, null_safe: bool) -> str:
    eq = "is not distinct from" if null_safe else "="
    return f"""
with target as ({target_sql}), batch as ({batch_sql})
select * from batch
union all
select * from target t where not exists (
    select 1 from batch b
    where b.month {eq} t.month and b.product_name {eq} t.product_name and b.units {eq} t.units)
"""


CONSUMPTION_MONTHLY_MART_SQL = monthly_mart_sql(STG_PETROLEUM_CONSUMPTION_SQL)

CONSUMPTION_TRAILING_YEAR_SQL = f"""
with mart as ({CONSUMPTION_MONTHLY_MART_SQL}),
sums as (
    select m.month, m.product_name, m.units, m.total_value,
           cast(sum(o.total_value) filter (where o.month > m.month - interval 12 month) as decimal(38, 6)) as trailing_year,
           cast(sum(o.total_value) filter (where o.month <= m.month - interval 12 month) as decimal(38, 6)) as previous_year
    from mart m join mart o on o.product_name = m.product_name and o.units is not distinct from m.units
         and o.month <= m.month and o.month > m.month - interval 24 month
    group by all
)
select *, case when previous_year <> 0 then 100 * cast(trailing_year - previous_year as double) / cast(previous_year as double) end as change_pct
from sums
"""

NEWEST_CONSUMPTION_PAGE_SQL = f"""
select cast(row_number() over (order by period_date desc nulls last, duoarea asc nulls last,
            product asc nulls last, process asc nulls last, series asc nulls last) as integer) as page_row, *
from ({STG_PETROLEUM_CONSUMPTION_SQL}) s
order by page_row
limit 5000
"""

SERIES_NULL_VIOLATIONS_SQL = f"""
select 'stg_petroleum_consumption' as model, 'period_date' as "column",
       period_date, duoarea, product, process, series, value
from ({STG_PETROLEUM_CONSUMPTION_SQL}) a where period_date is null
union all
select 'stg_petroleum_import_export', 'period_date', period_date, duoarea, product, process, series, value
from ({STG_PETROLEUM_IMPORT_EXPORT_SQL}) b where period_date is null
union all
select 'stg_petroleum_input_utilization', 'period_date', period_date, duoarea, product, process, series, value
from ({STG_PETROLEUM_INPUT_UTILIZATION_SQL}) c where period_date is null
union all
select 'stg_petroleum_input_utilization', 'value', period_date, duoarea, product, process, series, value
from ({STG_PETROLEUM_INPUT_UTILIZATION_SQL}) d where value is null
"""


def _parse_errors_sql(raw_table: str, feed: str) -> str:
    return f"""
select '{feed}' as feed, reason, period, duoarea, product, process, series, value, loaded_at from (
    select *,
           case when bp and bv then 'both' when bp then 'period' when bv then 'value' end as reason
    from (
        select *,
               period is not null and (not regexp_full_match(period, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                       or try_strptime(period, '%Y-%m-%d') is null) as bp,
               value is not null and not regexp_full_match(trim(value), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') as bv
        from {raw_table}
    ) x
) y where reason is not null
"""


RAW_SERIES_PARSE_ERRORS_SQL = " union all ".join(
    _parse_errors_sql(f"raw_petroleum_{f}", f) for f in ["consumption", "import_export", "input_utilization"])

SERIES_REVISIONS_SQL = series_revisions_sql({
    "consumption": "raw_petroleum_consumption",
    "import_export": "raw_petroleum_import_export",
    "input_utilization": "raw_petroleum_input_utilization",
})

SERIES_WEEK_COVERAGE_SQL = series_week_coverage_sql({
    "consumption": "raw_petroleum_consumption",
    "import_export": "raw_petroleum_import_export",
    "input_utilization": "raw_petroleum_input_utilization",
})
