"""Shop models: hand-worked joins and two-run cases, folds against a brute-force loop, SQL."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.plans import checks, jobs, shop
from sluice.schemas import ORDERS_SNAPSHOT, STG_ORDERS

from comparison import assert_same_as_sql, data_dir, rows_of

D = dt.date


def test_enrich_keeps_unknown_customers_with_null_columns(spark):
    customers = spark.createDataFrame([(1, "Ann", "K."), (2, "Bo", "L."), (3, "Cy", "M.")],
                                      "customer_id bigint, first_name string, last_name string")
    orders = spark.createDataFrame([(10, 1, D(2024, 1, 1), "placed"), (11, 2, D(2024, 1, 2), "placed"),
                                    (12, 9, D(2024, 1, 3), "placed"), (13, None, D(2024, 1, 3), "placed")],
                                   STG_ORDERS)
    payments = spark.createDataFrame([(1, 10, "coupon", Decimal("1.50")), (2, 10, "cash", Decimal("2.50")),
                                      (3, 12, "credit_card", Decimal("5.00"))],
                                     "payment_id bigint, order_id bigint, payment_method string, amount decimal(19,2)")
    enriched = shop.int_customer_orders(orders, customers)
    by_order = {r.order_id: r.customer_id for r in enriched.collect()}
    assert by_order == {10: 1, 11: 2, 12: None, 13: None}
    dim = {r.customer_id: (r.number_of_orders, r.lifetime_value)
           for r in shop.dim_customers(customers, enriched, payments).collect()}
    assert dim == {1: (2, Decimal("4.00")), 2: (1, None), 3: (0, None)}
    distinct = {r.customer_id: r.number_of_orders
                for r in shop.dim_customers(customers, enriched, payments, distinct_orders=True).collect()}
    assert distinct == {1: 1, 2: 1, 3: 0}


def feed(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, status string, "
                                       "batch_date int")


RUN1 = [(1, 1, D(2024, 1, 1), "placed"), (2, 1, D(2024, 1, 2), "placed"), (3, 1, D(2024, 1, 5), "placed"),
        (6, 1, D(2024, 1, 3), "placed")]
RUN2 = [(1, 1, D(2024, 1, 1), "shipped"), (2, 1, D(2024, 1, 9), "shipped"), (4, 1, D(2024, 1, 5), "placed"),
        (5, 1, D(2024, 1, 6), "placed"), (6, 1, D(2024, 1, 4), "shipped")]


def test_two_runs_of_fact_and_snapshot(spark):
    rows = [r + (1,) for r in RUN1] + [r + (2,) for r in RUN2]
    fact, counts = shop.fct_orders(feed(spark, rows))
    got = {(r.order_id, r.order_date, r.status) for r in fact.collect()}
    assert got == {(1, D(2024, 1, 1), "placed"), (2, D(2024, 1, 9), "shipped"), (3, D(2024, 1, 5), "placed"),
                   (5, D(2024, 1, 6), "placed"), (6, D(2024, 1, 3), "placed")}
    assert {(r.batch_date, r.new_rows, r.decision) for r in counts.collect()} == {(1, 4, "process"),
                                                                                 (2, 2, "process")}
    snap = shop.orders_snapshot(feed(spark, rows)).collect()
    assert len(snap) == 8 and sum(r.valid_to is None for r in snap) == 6
    closed = {(r.order_id, r.valid_from, r.valid_to) for r in snap if r.valid_to is not None}
    assert closed == {(2, D(2024, 1, 2), D(2024, 1, 9)), (6, D(2024, 1, 3), D(2024, 1, 4))}


# Brute-force versions: apply the rules one batch at a time in plain Python.

def brute_fact(rows):
    target = None
    for b in sorted({r[4] for r in rows}):
        batch = [r[:4] for r in rows if r[4] == b]
        if target is None:
            target = list(batch)
            continue
        dates = [r[2] for r in target if r[2] is not None]
        if not dates:
            continue
        mark = max(dates)
        kept = [r for r in batch if r[2] is not None and r[2] > mark]
        ids = {r[0] for r in kept if r[0] is not None}
        target = [r for r in target if r[0] is None or r[0] not in ids] + kept
    return sorted(target or [], key=repr)


def _rank(r):
    return (r[2], (r[3] is not None, r[3] or ""), (r[1] is not None, r[1] or 0))


def brute_snapshot(rows):
    versions, open_by_key = [], {}
    for b in sorted({r[4] for r in rows}):
        best = {}
        for r in rows:
            if r[4] != b or r[0] is None or r[2] is None:
                continue
            if r[0] not in best or _rank(r) > _rank(best[r[0]]):
                best[r[0]] = r
        for k, r in best.items():
            current = open_by_key.get(k)
            if current is not None and not r[2] > current["valid_from"]:
                continue
            if current is not None:
                current["valid_to"] = r[2]
            v = {"row": r[:4], "valid_from": r[2], "valid_to": None}
            versions.append(v)
            open_by_key[k] = v
    return sorted(((v["row"], v["valid_from"], v["valid_to"]) for v in versions), key=repr)


order_rows = st.lists(st.tuples(
    st.sampled_from([1, 2, 3, None]), st.sampled_from([7, 8, None]),
    st.sampled_from([D(2024, 1, d) for d in (1, 2, 3, 5)] + [None]),
    st.sampled_from(["placed", "shipped", "Shipped", None]), st.integers(min_value=1, max_value=4)),
    min_size=1, max_size=14)


@settings(max_examples=25, deadline=None)
@given(order_rows)
def test_fact_fold_equals_batch_by_batch(spark, rows):
    fact, _ = shop.fct_orders(feed(spark, rows))
    assert sorted((tuple(r) for r in fact.collect()), key=repr) == brute_fact(rows)


@settings(max_examples=25, deadline=None)
@given(order_rows)
def test_snapshot_fold_equals_batch_by_batch(spark, rows):
    snap = shop.orders_snapshot(feed(spark, rows)).collect()
    got = sorted(((tuple(r)[:4], r.valid_from, r.valid_to) for r in snap), key=repr)
    assert got == brute_snapshot(rows)
    assert len({r.order_id for r in snap if r.valid_to is None}) == sum(r.valid_to is None for r in snap)


@settings(max_examples=15, deadline=None)
@given(order_rows, st.integers(min_value=1, max_value=4))
def test_folding_in_two_steps_equals_one(spark, rows, cut):
    first = [r for r in rows if r[4] <= cut]
    second = [r for r in rows if r[4] > cut]
    if not first or not second:
        return
    fact1, _ = shop.fct_orders(feed(spark, first))
    fact2, _ = shop.fct_orders(feed(spark, second), target=spark.createDataFrame(fact1.collect(), STG_ORDERS))
    assert rows_of(fact2) == rows_of(shop.fct_orders(feed(spark, rows))[0])
    hist1 = spark.createDataFrame(shop.orders_snapshot(feed(spark, first)).collect(), ORDERS_SNAPSHOT)
    hist2 = shop.orders_snapshot(feed(spark, second), history=hist1)
    assert rows_of(hist2) == rows_of(shop.orders_snapshot(feed(spark, rows)))
    replay = shop.orders_snapshot(feed(spark, second), history=spark.createDataFrame(hist2.collect(), ORDERS_SNAPSHOT))
    assert rows_of(replay) == rows_of(hist2)


SHOP_QUERIES = [
    (jobs.stg_customers, shop.STG_CUSTOMERS_SQL),
    (jobs.stg_orders, shop.STG_ORDERS_SQL),
    (jobs.stg_payments, shop.STG_PAYMENTS_SQL),
    (jobs.int_customer_orders, shop.INT_CUSTOMER_ORDERS_SQL),
    (jobs.dim_customers, shop.DIM_CUSTOMERS_SQL),
    (jobs.dim_customers_distinct_orders, shop.DIM_CUSTOMERS_DISTINCT_ORDERS_SQL),
    (jobs.shop_unique_violations, shop.SHOP_UNIQUE_VIOLATIONS_SQL),
    (jobs.shop_accepted_value_violations, shop.SHOP_ACCEPTED_VALUE_VIOLATIONS_SQL),
    (jobs.quality_report, checks.QUALITY_REPORT_SQL),
    (jobs.fct_orders_over_batches, shop.FCT_ORDERS_SQL),
    (jobs.new_orders_per_batch, shop.NEW_ORDERS_PER_BATCH_SQL),
    (jobs.orders_snapshot_over_batches, shop.ORDERS_SNAPSHOT_SQL),
    (jobs.orders_snapshot_from_seed, shop.ORDERS_SNAPSHOT_FROM_SEED_SQL),
    (jobs.build_shop_project, shop.DIM_CUSTOMERS_SQL),
    (jobs.run_then_test_shop, shop.DIM_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", SHOP_QUERIES, ids=[j.__name__ for j, _ in SHOP_QUERIES])
def test_shop_jobs_match_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same_as_sql(job(spark, folder), folder, sql)


def test_a_first_history_of_one_batch_shuffles_its_orders_once(spark):
    # Made-up orders: repeated ones, ties, and parts without a value.
    orders = [(k, c, d, s) for k in (1, 2, None) for c in (1, None) for d in (D(2024, 1, 1), D(2024, 1, k or 3), None) for s in ("placed", "shipped", None)]
    whole = shop.orders_snapshot(feed(spark, [(*o, 1) for o in orders]))
    first = shop.orders_snapshot(spark.createDataFrame(orders, STG_ORDERS), batch_col=None)
    assert first._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert first.schema == whole.schema and rows_of(first) == rows_of(whole)
    later = spark.createDataFrame([(1, 5, D(2024, 2, 1), "returned"), (7, 5, D(2024, 2, 1), None)], STG_ORDERS)
    history = spark.createDataFrame(first.collect(), ORDERS_SNAPSHOT)
    assert {(r.order_id, r.valid_to) for r in shop.orders_snapshot(later, history=history, batch_col=None).collect()} == {
        (1, D(2024, 2, 1)), (1, None), (2, None), (7, None)}
