"""The mart's history and its stale rows against a loop that makes every weekly load."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from sluice.plans import jobs, series, shop
from sluice.plans.mart_history import mart_history, stale_mart_rows
from sluice.schemas import RAW_SERIES

from comparison import assert_same_as_sql, data_dir, rows_of

TIMES = [dt.datetime(2024, 3, 6, 6, 0, 0, 5) + dt.timedelta(weeks=w) for w in range(5)]


def made_up_log(rng, rows, times):
    """A made-up load log: few observations, often renamed, and NULLs in every part."""
    out = []
    for _ in range(rows):
        area = rng.choice("AB")
        out.append((rng.choice(["2024-01-05", "2024-01-12", "2024-02-02", None]), area, rng.choice(["x", None]), "P", rng.choice(["Fuel", "Fuel (revised)", "Total Fuel", None]),
                    "V", None, "S", rng.choice(["d", "e"]), rng.choice(["1", "2", "-1", None]), rng.choice(["MBBL", None]), rng.choice(times)))
    return out


def looped(log):
    """(history, last mart, last result) after making each load in turn; a mart maps keys to (total, load)."""
    loads = sorted({r[11] for r in log if r[11]}) or [None]
    mart, history, result = {}, [], {}
    for load in loads:
        arrived = [r for r in log if r[11] is not None and r[11] <= load or r[11] is None and load == loads[-1]]
        best = {}
        for r in arrived:
            low = [(v is not None, v or "") for v in (r[4], r[2], r[6], r[8], r[10])]
            rank = (r[11] is None, r[11] or dt.datetime.min, r[9] is not None, Decimal(r[9] or 0), *low)
            key = (r[0], r[1], r[3], r[5], r[7])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
        result = {}
        for _, r in best.values():
            if r[4] is not None and "Total" not in r[4]:
                month = r[0] and dt.date.fromisoformat(r[0]).replace(day=1)
                result.setdefault((month, r[4], r[10]), []).append(r[9])
        for key, values in result.items():
            numbers = [Decimal(v) for v in values if v is not None]
            total = sum(numbers) if numbers else None
            if key not in mart or mart[key][0] != total:
                history.append([*key, total, load, None])
                for row in history[:-1]:
                    if tuple(row[:3]) == key and row[5] is None:
                        row[5] = load
            mart[key] = (total, load)
    return history, mart, result


@pytest.mark.parametrize("times", [TIMES, [*TIMES, None], [None]], ids=["timed", "some untimed", "untimed"])
def test_history_and_stale_rows_equal_a_loop_over_the_loads(spark, times):
    rng = random.Random(len(times))
    for rows in (0, 1, 12, 40, 200):
        log = made_up_log(rng, rows, times)
        raw = spark.createDataFrame(log, RAW_SERIES)
        history, mart, result = looped(log)
        if times != [None]:
            assert sorted(map(repr, mart_history(raw).collect())) == sorted(map(repr, spark.createDataFrame(
                history, "month date, product_name string, units string, total_value decimal(38,6), valid_from timestamp_ntz, valid_to timestamp_ntz").collect()))
        else:
            assert {tuple(r)[:4] for r in mart_history(raw).collect()} == {tuple(h[:4]) for h in history}
        stale = {tuple(r)[:3]: (r.total_value, r.last_load) for r in stale_mart_rows(raw).collect()}
        assert stale == {key: value for key, value in mart.items() if key not in result}


def test_last_totals_of_the_history_are_the_upserted_mart(spark):
    folder = data_dir("sf0.001")
    now = jobs.consumption_monthly_history(spark, folder).where("valid_to is null").select("month", "product_name", "total_value", "units")
    stale = jobs.stale_mart_rows(spark, folder).select("month", "product_name", "total_value", "units")
    assert stale.count() > 0
    assert rows_of(now) == rows_of(jobs.consumption_monthly_mart(spark, folder)) + rows_of(stale)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_trailing_year_and_reconciliation_match_sql(spark, tables):
    folder = data_dir(tables)
    assert_same_as_sql(jobs.consumption_trailing_year(spark, folder), folder, series.CONSUMPTION_TRAILING_YEAR_SQL)
    assert_same_as_sql(jobs.lifetime_value_reconciliation(spark, folder), folder, shop.LIFETIME_VALUE_RECONCILIATION_SQL)


def test_trailing_year_over_gaps(spark):
    rows = [(dt.date(2022, 1, 1), "A", 5, None), (dt.date(2022, 12, 1), "A", None, None), (dt.date(2023, 1, 1), "A", 7, None),
            (dt.date(2024, 1, 1), "A", 0, None), (dt.date(2024, 1, 1), "A", 9, "x"), (None, "A", 9, None), (dt.date(2025, 1, 1), "A", 1, None)]
    mart = spark.createDataFrame(rows, "month date, product_name string, total int, units string")
    found = series.trailing_year(mart.selectExpr("month", "product_name", "cast(total as decimal(38,6)) as total_value", "units"))
    assert {(str(r.month), r.units): (r.trailing_year, r.previous_year, r.change_pct) for r in found.collect()} == {
        ("2022-01-01", None): (5, None, None), ("2022-12-01", None): (5, None, None), ("2023-01-01", None): (7, 5, 40),
        ("2024-01-01", None): (0, 7, -100), ("2024-01-01", "x"): (9, None, None), ("2025-01-01", None): (1, 0, None)}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_miscounted_payments_explain_the_lifetime_values(spark, tables):
    folder = data_dir(tables)
    lifetime = jobs.dim_customers(spark, folder).selectExpr("coalesce(sum(lifetime_value), 0)").first()[0]
    paid = jobs.stg_payments(spark, folder).selectExpr("coalesce(sum(amount), 0)").first()[0]
    apart = jobs.lifetime_value_reconciliation(spark, folder).selectExpr("coalesce(sum(amount * (times_counted - 1)), 0)").first()[0]
    assert lifetime == paid + apart
