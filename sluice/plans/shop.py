"""Shop models: staging, the customer dimension, the order fact and history.

Staging renames the seed columns and converts cents to dollars. The customer
dimension and order fact follow the shop's rules exactly, including their
quirks: an order with three payments counts three times, orders of unknown
customers count nowhere, and the order fact only takes orders dated after
its latest order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import cents_to_dollars
from sluice.operators.incremental import fold_incremental_batches, scd2_fold
from sluice.operators.quality import Check, check_accepted_values, check_unique
from sluice.operators.relational import left_enrich, project_rename
from sluice.schemas import ORDER_STATUSES, PAYMENT_METHODS, STG_ORDERS

ORDER_COLUMNS = STG_ORDERS.fieldNames()


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with ``id`` renamed; names copied exactly."""
    return project_rename(raw, {"customer_id": "id", "first_name": "first_name", "last_name": "last_name"})


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with ids renamed; status text kept as it is."""
    return project_rename(raw, {"order_id": "id", "customer_id": "user_id",
                                "order_date": "order_date", "status": "status"})


def stg_payments(raw: DataFrame) -> DataFrame:
    """Payments with ``id`` renamed and the amount in dollars, exactly."""
    return project_rename(raw, {"payment_id": "id", "order_id": "order_id",
                                "payment_method": "payment_method",
                                "amount": cents_to_dollars("amount")})


def int_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer's names; the customer columns come from the customer.

    An order whose customer id is NULL or unknown keeps NULL in all three
    customer columns, its own customer id included.
    """
    keyed = orders.where(F.col("customer_id").isNotNull())
    joined = left_enrich(keyed, customers, "customer_id", "customer_id",
                         ["order_id", "order_date", "status"], ["customer_id", "first_name", "last_name"])
    # NULL keys never match, so they skip the join instead of sharing a partition.
    unmatched = orders.where(F.col("customer_id").isNull()).select(
        "order_id", "order_date", "status",
        F.lit(None).cast(T.LongType()).alias("customer_id"),
        F.lit(None).cast(T.StringType()).alias("first_name"),
        F.lit(None).cast(T.StringType()).alias("last_name"))
    return joined.unionByName(unmatched)


def dim_customers(customers: DataFrame, customer_orders: DataFrame, payments: DataFrame,
                  distinct_orders: bool = False) -> DataFrame:
    """Per customer, joined order rows (or distinct orders) and lifetime value.

    The result equals joining customers to their order rows and each order row
    to its payments, keeping parents without children, then counting the
    joined rows that carry an order and summing the amounts. It is computed
    without materialising that join: payments are first summed per order,
    then order rows per customer, so every shuffle carries partial aggregates
    and a customer or order with a huge share of rows costs one row per task.

    An order row joins ``max(1, payment rows)`` rows; its value is the sum of
    its payments' amounts, NULL when none has an amount.
    """
    per_order = (payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("paid")))
    rows = (customer_orders.where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_id")
            .join(per_order, "order_id", "left"))
    joined_rows = F.when(F.col("order_id").isNull(), F.lit(0)).otherwise(F.coalesce("n_payments", F.lit(1)))
    counted = F.count_distinct("order_id") if distinct_orders else F.sum(joined_rows)
    per_customer = rows.groupBy("customer_id").agg(counted.alias("number_of_orders"),
                                                   F.sum("paid").alias("lifetime_value"))
    out = customers.join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id", "first_name", "last_name",
        F.coalesce("number_of_orders", F.lit(0)).cast(T.LongType()).alias("number_of_orders"),
        F.col("lifetime_value").cast(T.DecimalType(38, 2)).alias("lifetime_value"))


def miscounted_payments(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that the customer dimension doesn't count exactly once, with the reason.

    ``times_counted`` is the number of order rows that bring the payment to a known customer.
    Adding amount * (times_counted - 1) over these rows to the sum of all payments gives the
    sum of all lifetime values. Order rows are counted per order before they meet the payments,
    so the join adds no row.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn("known", F.lit(1))
    rows = orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("rows"))
    per_order = rows.join(known, "customer_id", "left").groupBy("order_id").agg(F.sum(F.coalesce(F.col("rows") * F.col("known"), F.lit(0))).alias("times"))
    columns = ["payment_id", "order_id", "payment_method", "amount"]
    matched = payments.where(F.col("order_id").isNotNull()).join(per_order, "order_id", "left").select(*columns, "times")
    # NULL ids never match, so they skip the join instead of sharing a partition.
    unmatched = payments.where(F.col("order_id").isNull()).select(*columns, F.lit(None).cast(T.LongType()).alias("times"))
    reason = F.when(F.col("times").isNull(), "no_order").when(F.col("times") == 0, "no_customer").when(F.col("times") > 1, "repeated_order")
    return matched.unionByName(unmatched).where(reason.isNotNull()).select(
        *columns, F.coalesce("times", F.lit(0)).cast(T.LongType()).alias("times_counted"), reason.alias("reason"))


def fct_orders(batches: DataFrame, target: DataFrame | None = None,
               batch_col: str = "batch_date") -> tuple[DataFrame, DataFrame]:
    """The order fact after applying each batch of staged orders in order.

    Returns ``(fact, per_batch)``; ``per_batch`` has ``batch_date, new_rows,
    decision`` with ``process`` when the batch added rows and ``skip`` when it
    left the fact unchanged.
    """
    fact, counts = fold_incremental_batches(batches.select(*ORDER_COLUMNS, batch_col), batch_col,
                                            "order_id", "order_date", target=target)
    decision = F.when(F.col("new_rows") > 0, "process").otherwise("skip")
    return fact.select(*ORDER_COLUMNS), counts.withColumn("decision", decision)


def orders_snapshot(batches: DataFrame, history: DataFrame | None = None,
                    batch_col: str | None = "batch_date") -> DataFrame:
    """Type-2 order history, versioned by ``order_date``.

    Within a batch an order's latest date wins, ties going to the greatest
    status (NULL lowest); a status change alone makes no version. Without
    ``batch_col`` all orders are one batch.
    """
    return scd2_fold(batches, batch_col, "order_id", "order_date", ORDER_COLUMNS,
                     tie_break=["status", "customer_id"], history=history)


def order_batches_as_staged(raw_batches: DataFrame) -> DataFrame:
    """The daily change feed renamed as staging renames the order seed."""
    return project_rename(raw_batches, {"order_id": "id", "customer_id": "user_id", "order_date": "order_date",
                                        "status": "status", "batch_date": "batch_date"})


SHOP_CHECKS = [
    Check("stg_customers", "customer_id", "not_null"),
    Check("stg_customers", "customer_id", "unique"),
    Check("stg_orders", "order_id", "not_null"),
    Check("stg_orders", "order_id", "unique"),
    Check("stg_orders", "status", "accepted_values", tuple(ORDER_STATUSES)),
    Check("stg_payments", "payment_id", "not_null"),
    Check("stg_payments", "payment_id", "unique"),
    Check("stg_payments", "payment_method", "accepted_values", tuple(PAYMENT_METHODS)),
]


def unique_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated identifiers per staged shop model, with their counts."""
    parts = []
    for ch in SHOP_CHECKS:
        if ch.kind == "unique":
            parts.append(check_unique(models[ch.model], ch.column).select(
                F.lit(ch.model).alias("model"), F.lit(ch.column).alias("column"),
                F.col(ch.column).cast(T.LongType()).alias("value"), "n_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_value_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Statuses and payment methods outside their lists, with their counts."""
    parts = []
    for ch in SHOP_CHECKS:
        if ch.kind == "accepted_values":
            parts.append(check_accepted_values(models[ch.model], ch.column, ch.values).select(
                F.lit(ch.model).alias("model"), F.lit(ch.column).alias("column"),
                F.col(ch.column).alias("value"), "n_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) stating what the shop models return, over the
# source tables registered as views under their own names. The order fact and
# history are stated in closed form: the watermark before a batch is the
# running maximum of every earlier batch's dates, and a new version starts
# where a date beats every earlier date of the order.

STG_CUSTOMERS_SQL = "select id as customer_id, first_name, last_name from raw_customers"

STG_ORDERS_SQL = "select id as order_id, user_id as customer_id, order_date, status from raw_orders"

STG_PAYMENTS_SQL = """
select id as payment_id, order_id, payment_method,
       cast(cast(amount as decimal(21, 2)) * 0.01 as decimal(19, 2)) as amount
from raw_payments
"""

INT_CUSTOMER_ORDERS_SQL = f"""
select o.order_id, o.order_date, o.status, c.customer_id, c.first_name, c.last_name
from ({STG_ORDERS_SQL}) o left join ({STG_CUSTOMERS_SQL}) c on o.customer_id = c.customer_id
"""


def _dim_customers_sql(order_count: str) -> str:
    return f"""
select c.customer_id, c.first_name, c.last_name, {order_count} as number_of_orders,
       cast(sum(p.amount) as decimal(38, 2)) as lifetime_value
from ({STG_CUSTOMERS_SQL}) c
left join ({INT_CUSTOMER_ORDERS_SQL}) o on c.customer_id = o.customer_id
left join ({STG_PAYMENTS_SQL}) p on o.order_id = p.order_id
group by c.customer_id, c.first_name, c.last_name
"""


DIM_CUSTOMERS_SQL = _dim_customers_sql("count(o.order_id)")
DIM_CUSTOMERS_DISTINCT_ORDERS_SQL = _dim_customers_sql("count(distinct o.order_id)")

LIFETIME_VALUE_RECONCILIATION_SQL = f"""
with counted as (
    select p.*, (select count(*) from raw_orders o where o.id = p.order_id) as all_rows,
           (select count(*) from raw_orders o join raw_customers c on c.id = o.user_id where o.id = p.order_id) as times_counted
    from ({STG_PAYMENTS_SQL}) p
)
select payment_id, order_id, payment_method, amount, times_counted,
       case when all_rows = 0 then 'no_order' when times_counted = 0 then 'no_customer' else 'repeated_order' end as reason
from counted where times_counted <> 1
"""

SHOP_UNIQUE_VIOLATIONS_SQL = """
select 'stg_customers' as model, 'customer_id' as "column", id as value, count(*) as n_records
from raw_customers where id is not null group by id having count(*) > 1
union all
select 'stg_orders', 'order_id', id, count(*) from raw_orders where id is not null group by id having count(*) > 1
union all
select 'stg_payments', 'payment_id', id, count(*) from raw_payments where id is not null group by id having count(*) > 1
"""

SHOP_ACCEPTED_VALUE_VIOLATIONS_SQL = """
select 'stg_orders' as model, 'status' as "column", status as value, count(*) as n_records
from raw_orders where status not in ('placed', 'shipped', 'completed', 'return_pending', 'returned')
group by status
union all
select 'stg_payments', 'payment_method', payment_method, count(*)
from raw_payments where payment_method not in ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
group by payment_method
"""

_ORDER_FEED_SQL = """
select id as order_id, user_id as customer_id, order_date, status, batch_date from order_batches
"""

_ORDER_MARKS_SQL = f"""
with b as ({_ORDER_FEED_SQL}),
pb as (select batch_date, max(order_date) as bmax from b group by batch_date),
m as (
    select batch_date,
           row_number() over (order by batch_date) = 1 as first,
           case when first_value(bmax) over (order by batch_date rows between unbounded preceding
                                             and unbounded following) is not null
                then max(bmax) over (order by batch_date rows between unbounded preceding and 1 preceding)
           end as mark
    from pb
),
kept as (
    select b.* from b join m using (batch_date)
    where m.first or (m.mark is not null and b.order_date > m.mark)
)
"""

FCT_ORDERS_SQL = _ORDER_MARKS_SQL + """
, last as (select order_id, max(batch_date) as lb from kept where order_id is not null group by order_id)
select order_id, customer_id, order_date, status
from kept left join last using (order_id)
where kept.order_id is null or kept.batch_date = last.lb
"""

NEW_ORDERS_PER_BATCH_SQL = _ORDER_MARKS_SQL + """
select m.batch_date, cast(count(kept.batch_date) as bigint) as new_rows,
       case when count(kept.batch_date) > 0 then 'process' else 'skip' end as decision
from m left join kept using (batch_date)
group by m.batch_date
"""


def _snapshot_sql(feed_sql: str) -> str:
    return f"""
with b as ({feed_sql}),
pick as (
    select * from (
        select *, row_number() over (partition by order_id, batch_date
                                     order by order_date desc, status desc nulls last,
                                              customer_id desc nulls last) as rn
        from b where order_id is not null and order_date is not null
    ) x where rn = 1
),
marked as (
    select *, max(order_date) over (partition by order_id order by batch_date
                                    rows between unbounded preceding and 1 preceding) as prev_max
    from pick
),
versions as (select * from marked where prev_max is null or order_date > prev_max)
select order_id, customer_id, order_date, status,
       md5(cast(order_id as varchar) || '|' || strftime(order_date, '%Y-%m-%d')) as scd_id,
       order_date as updated_at, order_date as valid_from,
       lead(order_date) over (partition by order_id order by batch_date) as valid_to
from versions
"""


ORDERS_SNAPSHOT_SQL = _snapshot_sql(_ORDER_FEED_SQL)
ORDERS_SNAPSHOT_FROM_SEED_SQL = _snapshot_sql(
    "select id as order_id, user_id as customer_id, order_date, status, 0 as batch_date from raw_orders")
