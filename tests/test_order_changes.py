"""Current orders and the repaired order fact against loops over made-up daily batches."""

import datetime as dt
import glob
import random

import pytest

from sluice.plans import jobs, shop
from sluice.plans.order_changes import (CURRENT_ORDERS, DAILY_ORDER_CHANGES_SQL, ORDER_FACT_PROBLEMS_SQL, apply_batches, fact_problems,
                                        newest_orders, read_current_orders, read_order_changes, repair_fact)
from sluice.sources.warehouse import Warehouse

from comparison import assert_same_as_sql, data_dir, rows_of

FEED = "order_id bigint, customer_id bigint, order_date date, status string, batch_date date"
DAY = dt.date(2024, 3, 1)


def made_up_feed(rng, rows, days=6, orders=8):
    def maybe(value):
        return value if rng.random() < 0.9 else None

    return [(maybe(rng.randrange(orders)), maybe(rng.randrange(3)), maybe(DAY + dt.timedelta(rng.randrange(4))), maybe(rng.choice(["a", "B", ""])),
             DAY + dt.timedelta(rng.randrange(days))) for _ in range(rows)]


def rank(row):
    """Latest date, then greatest status, then greatest customer, None lowest."""
    return (row[2] is not None, row[2] or DAY), (row[3] is not None, row[3] or ""), (row[1] is not None, row[1] or 0)


def looped(feed):
    """(changes, current orders) after applying the batches one at a time."""
    current, changes = {}, []
    for day in sorted({r[4] for r in feed}):
        best = {}
        for r in feed:
            if r[4] == day and r[0] is not None and (r[0] not in best or rank(r) > rank(best[r[0]])):
                best[r[0]] = r
        for order, r in best.items():
            if current.get(order) != r[:4]:
                changes.append((day, order, "update" if order in current else "insert", *r[1:4]))
                current[order] = r[:4]
    return changes, current


def part_files(wh):
    return {path for path in glob.glob(f"{wh.path('marts', CURRENT_ORDERS)}/part=*/*.parquet")}


def test_changes_equal_a_loop_however_the_batches_are_grouped_into_runs(spark, tmp_path):
    rng = random.Random(3)
    for case, rows in enumerate((0, 1, 60)):
        log = made_up_feed(rng, rows)
        feed = spark.createDataFrame(log, FEED)
        changes, current = looped(log)
        for runs in ([6], [0, 1, 2, 5]):
            wh = Warehouse(spark, f"{tmp_path}/{case}-{len(runs)}")
            for last in runs:
                apply_batches(wh, feed.where(feed.batch_date <= DAY + dt.timedelta(last)), parts=4)
            assert sorted(map(repr, map(tuple, read_order_changes(wh).collect()))) == sorted(map(repr, changes))
            stored = read_current_orders(wh)
            assert {r.order_id: tuple(r) for r in (stored.collect() if stored is not None else [])} == current


def test_runs_rewrite_only_parts_with_changed_orders(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = [(n, 1, DAY, "placed", DAY) for n in range(200)]
    apply_batches(wh, spark.createDataFrame(first, FEED), parts=8)
    before = part_files(wh)
    later = DAY + dt.timedelta(1)
    same = spark.createDataFrame([(n, 1, DAY, "placed", later) for n in range(50)], FEED)
    apply_batches(wh, same, parts=8)
    assert part_files(wh) == before and read_order_changes(wh).count() == 200
    # An earlier order date is no obstacle.
    one = spark.createDataFrame([(7, 1, DAY - dt.timedelta(9), "returned", later)], FEED)
    apply_batches(wh, one, parts=8)
    after = part_files(wh)
    assert len({path.split("/")[-2] for path in before - after}) == 1
    assert read_current_orders(wh).count() == 200
    apply_batches(wh, one, parts=8)
    assert part_files(wh) == after and read_order_changes(wh).count() == 201
    with pytest.raises(ValueError, match="not divided into 9 parts"):
        apply_batches(wh, one, parts=9)


def test_a_run_that_stopped_after_its_log_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    log = made_up_feed(random.Random(5), 60)
    feed = spark.createDataFrame(log, FEED)
    apply_batches(wh, feed.where(feed.batch_date <= DAY), parts=4)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(wh, "replace_parts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            apply_batches(wh, feed.where(feed.batch_date <= DAY + dt.timedelta(3)), parts=4)
    apply_batches(wh, feed, parts=4)
    changes, current = looped(log)
    assert sorted(map(repr, map(tuple, read_order_changes(wh).collect()))) == sorted(map(repr, changes))
    assert {r.order_id: tuple(r) for r in read_current_orders(wh).collect()} == current


def test_repaired_fact_has_no_problem_left(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    feed = spark.createDataFrame([
        (1, 5, DAY, "placed", DAY), (2, 5, DAY, "placed", DAY), (2, 5, DAY, "placed", DAY), (None, 5, DAY, "lost id", DAY), (4, None, None, None, DAY),
        (1, 5, DAY, "returned", DAY + dt.timedelta(1)), (3, 6, None, "placed", DAY + dt.timedelta(1))], FEED)
    wh.write_version(shop.fct_orders(feed)[0], "marts", "fct_orders")
    old = wh.read("marts", "fct_orders")
    found = {r.order_id: (r.problem, r.fact_rows, r.status) for r in repair_fact(wh, feed).collect()}
    assert found == {1: ("outdated", 1, "returned"), 2: ("repeated", 2, "placed"), 3: ("missing", 0, "placed")}
    fact = wh.read("marts", "fct_orders")
    assert fact_problems(fact, newest_orders(feed)).isEmpty()
    assert fact.count() == 5 and old.count() == 5 and fact.where("order_id is null").count() == 1
    assert {r.problem: r.orders for r in wh.read("audit", "order_fact_repairs").collect()} == {"outdated": 1, "repeated": 1, "missing": 1}
    repaired = wh.current_path("marts", "fct_orders")
    assert repair_fact(wh, feed).isEmpty() and wh.current_path("marts", "fct_orders") == repaired


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_jobs_match_sql(spark, tables):
    folder = data_dir(tables)
    assert_same_as_sql(jobs.daily_order_changes(spark, folder), folder, DAILY_ORDER_CHANGES_SQL)
    assert_same_as_sql(jobs.repair_order_fact(spark, folder), folder, ORDER_FACT_PROBLEMS_SQL)


def test_last_change_of_each_order_is_its_newest_row(spark):
    folder = data_dir("sf0.001")
    last = {}
    for r in sorted(jobs.daily_order_changes(spark, folder).collect(), key=lambda r: r.batch_date):
        last[r.order_id] = (r.order_id, r.customer_id, r.order_date, r.status)
    feed = shop.order_batches_as_staged(spark.read.parquet(f"{folder}/order_batches.parquet"))
    assert set(rows_of(newest_orders(feed).drop("batch_date"))) == set(last.values())
