"""Series staging and the monthly mart on hand-made rows, and against SQL."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.plans import jobs, series
from sluice.schemas import RAW_SERIES

from comparison import assert_same_as_sql, data_dir, rows_of

T1 = dt.datetime(2024, 2, 10, 6, 0)
T2 = dt.datetime(2024, 2, 17, 6, 0)


def raw_row(period, product, name, value, loaded_at, area="R01", units="MBBL"):
    return (period, area, f"Area {area}", product, name, "VPP", "Product Supplied",
            f"W{product}", f"Series {product}", value, units, loaded_at)


# Made-up load log covering revisions, ties, total rows and a NULL revision.
HAND_ROWS = [
    raw_row("2024-01-19", "A", "Fuel A", "10", T1),
    raw_row("2024-01-26", "A", "Fuel A", "20", T1),
    raw_row("2024-01-26", "A", "Fuel A", "15.5", T2),
    raw_row("2024-02-02", "A", "Fuel A", "7", T2),
    raw_row("2024-02-02", "A", "Fuel A", "8", T2),
    raw_row("2024-01-26", "B", "Total Products", "99", T1),
    raw_row("2024-01-26", "C", "Subtotal Blend", "3", T1),
    raw_row("2024-01-26", "D", None, "4", T1),
    raw_row("2024-01-26", "E", "Fuel E", "5", T1),
    raw_row("2024-01-26", "E", "Fuel E", None, T2),
]


def test_staging_keeps_latest_load_and_breaks_ties_by_value(spark):
    staged = series.stage_series(spark.createDataFrame(HAND_ROWS, RAW_SERIES))
    got = {(r.period_date, r.product): r.value for r in staged.collect()}
    assert len(got) == 7
    assert got[(dt.date(2024, 1, 26), "A")] == Decimal("15.5")
    assert got[(dt.date(2024, 2, 2), "A")] == Decimal("8")
    assert got[(dt.date(2024, 1, 26), "E")] is None


def test_mart_sums_by_month_and_drops_total_rows(spark):
    staged = series.stage_series(spark.createDataFrame(HAND_ROWS, RAW_SERIES))
    got = {(r.month, r.product_name): r.total_value for r in series.monthly_mart(staged).collect()}
    assert got == {
        (dt.date(2024, 1, 1), "Fuel A"): Decimal("25.5"),
        (dt.date(2024, 1, 1), "Subtotal Blend"): Decimal("3"),
        (dt.date(2024, 1, 1), "Fuel E"): None,
        (dt.date(2024, 2, 1), "Fuel A"): Decimal("8"),
    }


def test_null_loaded_at_counts_as_latest_and_null_key_parts_group(spark):
    rows = [raw_row(None, "A", "Fuel A", "1", T1), raw_row(None, "A", "Fuel A", "2", None),
            raw_row("2024-01-05", "A", "Fuel A", "3", T2), raw_row("2024-01-05", "A", "Fuel A", "4", None)]
    staged = series.stage_series(spark.createDataFrame(rows, RAW_SERIES))
    assert sorted((r.period_date is None, r.value) for r in staged.collect()) == [
        (False, Decimal("4")), (True, Decimal("2"))]


def test_staging_fails_on_malformed_value(spark):
    rows = [raw_row("2024-01-05", "A", "Fuel A", "NaN", T1)]
    with pytest.raises(Exception):
        series.stage_series(spark.createDataFrame(rows, RAW_SERIES)).collect()


def test_upsert_null_keys_match_only_when_null_safe(spark):
    schema = "month date, product_name string, total_value decimal(38,6), units string"
    target = spark.createDataFrame([(dt.date(2024, 1, 1), "X", Decimal(1), None),
                                    (dt.date(2024, 2, 1), "Y", Decimal(2), "MBBL")], schema)
    batch = spark.createDataFrame([(dt.date(2024, 1, 1), "X", Decimal(5), None)], schema)
    plain = series.upsert_monthly(target, batch, null_safe=False)
    safe = series.upsert_monthly(target, batch, null_safe=True)
    assert plain.count() == 3
    assert rows_of(safe) == rows_of(spark.createDataFrame(
        [(dt.date(2024, 1, 1), "X", Decimal(5), None), (dt.date(2024, 2, 1), "Y", Decimal(2), "MBBL")], schema))
    assert rows_of(series.upsert_monthly(safe, batch, null_safe=True)) == rows_of(safe)


def test_replace_months_drops_vanished_keys(spark):
    schema = "month date, product_name string, total_value decimal(38,6), units string"
    mart = spark.createDataFrame([(dt.date(2024, 1, 1), "Old", Decimal(1), "MBBL"),
                                  (dt.date(2024, 2, 1), "Keep", Decimal(2), "MBBL")], schema)
    fresh = spark.createDataFrame([(dt.date(2024, 1, 1), "New", Decimal(3), "MBBL")], schema)
    months = spark.createDataFrame([(dt.date(2024, 1, 1),)], "month date")
    got = {r.product_name for r in series.replace_months(mart, fresh, months).collect()}
    assert got == {"New", "Keep"}


@settings(max_examples=15, deadline=None)
@given(st.permutations(HAND_ROWS), st.integers(min_value=1, max_value=5))
def test_staging_ignores_row_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(list(rows), RAW_SERIES).repartition(parts)
    want = rows_of(series.stage_series(spark.createDataFrame(HAND_ROWS, RAW_SERIES)))
    assert rows_of(series.stage_series(df)) == want


SERIES_QUERIES = [
    (jobs.stg_petroleum_consumption, series.STG_PETROLEUM_CONSUMPTION_SQL),
    (jobs.stg_petroleum_import_export, series.STG_PETROLEUM_IMPORT_EXPORT_SQL),
    (jobs.stg_petroleum_input_utilization, series.STG_PETROLEUM_INPUT_UTILIZATION_SQL),
    (jobs.consumption_monthly_mart, series.CONSUMPTION_MONTHLY_MART_SQL),
    (jobs.newest_consumption_page, series.NEWEST_CONSUMPTION_PAGE_SQL),
    (jobs.staged_null_violations, series.SERIES_NULL_VIOLATIONS_SQL),
    (jobs.raw_series_parse_errors, series.RAW_SERIES_PARSE_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", SERIES_QUERIES, ids=[j.__name__ for j, _ in SERIES_QUERIES])
def test_series_jobs_match_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same_as_sql(job(spark, folder), folder, sql)


def test_period_text_range_selects_exactly_the_months(spark):
    import datetime as dt
    from sluice.functions import month_start, parse_date
    texts = ["2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01", "2024-12-15", "2025-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "period string")
    months = [dt.date(2024, 1, 1), dt.date(2024, 12, 1)]
    by_text = df.where(series.period_text_in_months(months))
    by_date = df.where(month_start(parse_date("period")).isin(months))
    assert sorted(r[0] for r in by_text.collect()) == sorted(r[0] for r in by_date.collect()) == [
        "2024-01-01", "2024-01-31", "2024-12-15"]
    assert df.where(series.period_text_in_months([])).count() == 0


def _revisions_by_hand(rows):
    """Brute force: per key, sort the loads and compare the first and the latest."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1], r[3], r[5], r[7]), []).append(r)
    out = set()
    for key, group in by_key.items():
        def value(r):
            return None if r[9] is None else Decimal(r[9].strip())
        # First: earliest load, NULL load time last; then greatest value, NULL last.
        first = min(group, key=lambda r: (r[11] is None, r[11] or T1, value(r) is None, -(value(r) or 0)))
        # Latest: NULL load time first, then latest; then greatest value, NULL last.
        latest = max(group, key=lambda r: (r[11] is None, r[11] or T1, value(r) is not None, value(r) or 0))
        if value(first) != value(latest):
            out.add(("consumption", dt.date.fromisoformat(key[0]), key[1], key[2], key[3], key[4], len(group),
                     first[11], value(first), latest[11], value(latest)))
    return out


def test_series_revisions_equal_brute_force(spark):
    # Made-up loads: a NULL load time (counts as latest), a value revised to
    # NULL, ties within one load, and a key loaded once.
    rows = HAND_ROWS + [
        raw_row("2024-01-19", "A", "Fuel A", "11", None),
        raw_row("2024-02-09", "F", "Fuel F", "1", T2),
        raw_row("2024-02-09", "F", "Fuel F", " 1 ", T1),
    ]
    got = series.series_revisions({"consumption": spark.createDataFrame(rows, RAW_SERIES)})
    norm = {tuple(Decimal(v).normalize() if isinstance(v, Decimal) else v for v in r) for r in got.collect()}
    want = {tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in _revisions_by_hand(rows)}
    assert norm == want
    keys = {(r[1], r[3]) for r in want}
    assert keys == {(dt.date(2024, 1, 19), "A"), (dt.date(2024, 1, 26), "A"), (dt.date(2024, 1, 26), "E")}


def test_series_revisions_match_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_as_sql(jobs.series_revisions(spark, folder), folder, series.SERIES_REVISIONS_SQL)


def test_series_week_coverage_counts_gaps(spark):
    # Made-up loads: series A skips one week and loads one week twice, series F
    # has a single week, and a NULL period is left out.
    rows = HAND_ROWS + [
        raw_row("2024-02-16", "A", "Fuel A", "9", T2),
        raw_row("2024-02-09", "F", "Fuel F", "1", T2),
        raw_row(None, "F", "Fuel F", "2", T2),
    ]
    got = series.series_week_coverage({"consumption": spark.createDataFrame(rows, RAW_SERIES)})
    by_series = {r["product"]: r for r in got.collect()}
    a = by_series["A"]
    assert (a["feed"], a["first_period"], a["last_period"]) == ("consumption", dt.date(2024, 1, 19), dt.date(2024, 2, 16))
    assert (a["weeks_loaded"], a["weeks_spanned"], a["weeks_missing"]) == (4, 5, 1)
    f = by_series["F"]
    assert (f["weeks_loaded"], f["weeks_spanned"], f["weeks_missing"]) == (1, 1, 0)
    assert sorted(by_series) == ["A", "B", "C", "D", "E", "F"]


def test_series_week_coverage_matches_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_as_sql(jobs.series_week_coverage(spark, folder), folder, series.SERIES_WEEK_COVERAGE_SQL)
