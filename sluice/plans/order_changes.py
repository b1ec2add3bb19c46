"""Current orders kept up to date from the daily batches, and repair of the order fact.

The order fact takes only orders dated after its latest order date, so it misses changes to
older orders. ``apply_batches`` misses none: it compares each batch with the stored current
orders, logs what the batch adds or alters, and rewrites only the parts of the table that
hold such orders. ``repair_fact`` finds what the order fact has missed so far and mends it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.shop import FCT_ORDERS_SQL, ORDER_COLUMNS
from sluice.schemas import STG_ORDERS
from sluice.sources.warehouse import Warehouse, list_dirs

CURRENT_ORDERS = "current_orders"
ORDER_CHANGES = "order_changes"

#: What a batch changed: the new row of an order, and whether the order is new.
CHANGE_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("order_id", T.LongType()), T.StructField("change", T.StringType()),
    *(f for f in STG_ORDERS.fields if f.name != "order_id")])

# Content of an order row in the order that decides between several: latest date, greatest status, greatest customer.
_CONTENT = ["order_date", "status", "customer_id"]


def order_changes(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """What each batch of ``feed`` adds or alters when they are applied by date to the ``current`` orders.

    A batch counts with one row per order: the latest date, then the greatest status and
    customer, NULL lowest. Rows without an order id are ignored. Batches are reduced to
    those rows before they are compared, so an order has at most one row per batch there.
    """
    best = F.max(F.struct(*_CONTENT)).alias("row")
    rows = feed.where("order_id is not null").groupBy("order_id", "batch_date").agg(best)
    if current is not None:
        rows = rows.unionByName(current.select("order_id", F.lit(None).cast(T.DateType()).alias("batch_date"), F.struct(*_CONTENT).alias("row")))
    before = F.lag("row").over(Window.partitionBy("order_id").orderBy(F.col("batch_date").asc_nulls_first()))
    change = F.when(F.col("before").isNull(), "insert").when(~F.col("before").eqNullSafe(F.col("row")), "update")
    return (rows.withColumn("before", before).withColumn("change", change).where("batch_date is not null and change is not null")
            .select("batch_date", "order_id", "change", "row.customer_id", "row.order_date", "row.status"))


def _part(parts: int) -> Column:
    """The part of the table that an order lies in; the name tells how many there are."""
    return F.concat(F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))


def read_current_orders(wh: Warehouse) -> DataFrame | None:
    """One row per order as the batches so far left it, or None before the first."""
    return wh.read_parts("marts", CURRENT_ORDERS, STG_ORDERS)


def read_order_changes(wh: Warehouse) -> DataFrame:
    """The changes of all batches so far."""
    log = wh.read_log("marts", ORDER_CHANGES, CHANGE_SCHEMA)
    return wh.spark.createDataFrame([], CHANGE_SCHEMA) if log is None else log


def _store_logged_changes(wh: Warehouse, parts: int) -> None:
    """Bring the current orders up to the log; repeating it changes nothing."""
    runs = wh.unseen_batches("marts", ORDER_CHANGES, CURRENT_ORDERS)
    if not runs:
        return
    logged = wh.read_log("marts", ORDER_CHANGES, CHANGE_SCHEMA, runs)
    newest = F.max(F.struct("batch_date", *_CONTENT)).alias("row")
    changed = logged.groupBy("order_id").agg(newest).select("order_id", "row.customer_id", "row.order_date", "row.status")
    rows = changed.withColumn("part", _part(parts))
    stored = wh.read_parts("marts", CURRENT_ORDERS, T.StructType([*STG_ORDERS.fields, T.StructField("part", T.StringType())]))
    if stored is not None:
        touched = [r.part for r in logged.select(_part(parts).alias("part")).distinct().collect()]
        rows = stored.where(F.col("part").isin(touched)).join(changed, "order_id", "left_anti").unionByName(rows)
    wh.replace_parts(rows.hint("rebalance", "part"), "marts", CURRENT_ORDERS, "part")
    wh.mark_seen(ORDER_CHANGES, CURRENT_ORDERS, runs)


def apply_batches(wh: Warehouse, feed: DataFrame, parts: int = 64) -> None:
    """Apply all batches of ``feed`` later than those of earlier runs: log their changes, then store them.

    Any number of waiting batches takes one plan and gives what single runs would give.
    Batches without changes write no rows. The changes of a run come into the log as a whole, and the
    table follows the log, so a run that stopped halfway is completed by the next one.
    ``parts`` stays the same for the life of the table; choose it so that one part holds
    some 100 MB. A batch must be complete when it is applied: rows that come later under
    the date of an applied batch are not taken.
    """
    others = [d for d in list_dirs(wh.spark, wh.path("marts", CURRENT_ORDERS)) if d.startswith("part=") and not d.endswith(f"-of-{parts}")]
    if others:
        raise ValueError(f"the stored orders are not divided into {parts} parts: {others[0]}")
    _store_logged_changes(wh, parts)
    runs = wh.batches("marts", ORDER_CHANGES)
    if runs:
        feed = feed.where(F.col("batch_date") > F.lit(max(runs)).cast("date"))
    last = feed.agg(F.max("batch_date")).first()[0]
    if last is not None:
        wh.append(order_changes(feed, read_current_orders(wh)), "marts", ORDER_CHANGES, batch=last.isoformat())
        _store_logged_changes(wh, parts)


def newest_orders(feed: DataFrame) -> DataFrame:
    """Each order's row in its latest batch, with that ``batch_date``; ties as in ``order_changes``."""
    newest = F.max(F.struct("batch_date", *_CONTENT)).alias("row")
    return feed.where("order_id is not null").groupBy("order_id").agg(newest).select(
        "order_id", "row.customer_id", "row.order_date", "row.status", "row.batch_date")


def fact_problems(fact: DataFrame, newest: DataFrame) -> DataFrame:
    """Orders that the fact does not hold exactly once and as their newest row says.

    ``problem`` is ``missing`` without any row in the fact, ``outdated`` when no row equals
    the newest one, else ``repeated``. Equal rows of the fact are counted before the join,
    so an order repeated many times does not pile up in one task.
    """
    held = fact.where("order_id is not null").groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    held = held.select("order_id", F.struct(*_CONTENT).alias("held"), "n")
    wanted = newest.select("order_id", F.struct(*_CONTENT).alias("row"), "batch_date")
    compared = wanted.join(held, "order_id", "left").groupBy("order_id", "row", "batch_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows"), F.max(F.col("held").eqNullSafe(F.col("row"))).alias("found"))
    problem = F.when(F.col("fact_rows") == 0, "missing").when(~F.col("found"), "outdated").when(F.col("fact_rows") > 1, "repeated")
    return compared.withColumn("problem", problem).where("problem is not null").select(
        "order_id", "problem", "fact_rows", "row.customer_id", "row.order_date", "row.status", F.col("batch_date").alias("last_batch"))


def repair_fact(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Compare the stored order fact with the feed, write it anew where they differ, and return the problems.

    The repaired fact holds every order's newest row and the old rows without an order id.
    It is a new version of the table: readers keep the old one until it is complete. The
    number of orders per problem goes to the audit layer as ``order_fact_repairs``.
    """
    old, newest = wh.read("marts", "fct_orders"), newest_orders(feed)
    problems = wh.spark.read.parquet(wh.write_version(fact_problems(old, newest), "audit", "order_fact_problems"))
    wh.write_version(problems.groupBy("problem").agg(F.count(F.lit(1)).alias("orders")), "audit", "order_fact_repairs")
    if not problems.isEmpty():
        wh.write_version(newest.select(*ORDER_COLUMNS).unionByName(old.where("order_id is null").select(*ORDER_COLUMNS)), "marts", "fct_orders")
    return problems


# Reference SQL (DuckDB dialect), over the order feed registered as a view.
DAILY_ORDER_CHANGES_SQL = """
with picked as (
    select id as order_id, batch_date, user_id as customer_id, order_date, status
    from order_batches where id is not null
    qualify row_number() over (partition by id, batch_date order by order_date desc nulls last, status desc nulls last, user_id desc nulls last) = 1
), compared as (
    select *, row_number() over w = 1 as first, lag(customer_id) over w as c, lag(order_date) over w as d, lag(status) over w as s
    from picked window w as (partition by order_id order by batch_date)
)
select batch_date, order_id, case when first then 'insert' else 'update' end as change, customer_id, order_date, status
from compared where first or customer_id is distinct from c or order_date is distinct from d or status is distinct from s
"""

ORDER_FACT_PROBLEMS_SQL = f"""
with fact as ({FCT_ORDERS_SQL}), newest as (
    select id as order_id, user_id as customer_id, order_date, status, batch_date
    from order_batches where id is not null
    qualify row_number() over (partition by id order by batch_date desc, order_date desc nulls last, status desc nulls last, user_id desc nulls last) = 1
), compared as (
    select n.order_id, count(f.order_id) as fact_rows, n.customer_id, n.order_date, n.status, n.batch_date as last_batch,
           count(f.order_id) filter (where f.customer_id is not distinct from n.customer_id and f.order_date is not distinct from n.order_date
                                     and f.status is not distinct from n.status) as right_rows
    from newest n left join fact f on f.order_id = n.order_id
    group by all
)
select order_id, case when fact_rows = 0 then 'missing' when right_rows = 0 then 'outdated' else 'repeated' end as problem,
       fact_rows, customer_id, order_date, status, last_batch
from compared where fact_rows <> 1 or right_rows <> 1
"""
