"""Monthly supply balance over all weekly series: what was supplied, imported, exported and refined."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import month_start
from sluice.plans.series import (STG_PETROLEUM_CONSUMPTION_SQL, STG_PETROLEUM_IMPORT_EXPORT_SQL,
                                 STG_PETROLEUM_INPUT_UTILIZATION_SQL)

MONTHLY_BALANCE = "petroleum_balance_monthly"

#: Each measure's feed and the process that its rows are named after.
MEASURES = {
    "supplied": ("consumption", "Product Supplied"),
    "imports": ("import_export", "Imports"),
    "exports": ("import_export", "Exports"),
    "refinery_input": ("input_utilization", "Refiner Input"),
}


def monthly_balance(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per month and product code, each measure in thousand barrels, and the share of supply that net imports cover.

    ``staged`` maps feed name to its staged series. Daily rates count for the seven days of
    their week, volumes as they are; other units and NULL values are left out, as are rows
    without a date or product code. A week counts wholly in the month of its date. Products
    are matched by code, so a new name changes nothing. A measure without values is NULL.
    """
    barrels = F.when(F.col("units") == "MBBL", F.col("value")).when(F.col("units") == "MBBL/D", F.col("value") * 7)
    parts = [staged[feed].where(F.col("process_name") == process)
             .select(month_start("period_date").alias("month"), "product", F.lit(measure).alias("measure"), barrels.alias("barrels"))
             for measure, (feed, process) in MEASURES.items()]
    rows = reduce(DataFrame.unionByName, parts).where("month is not null and product is not null and barrels is not null")
    sums = [F.sum(F.when(F.col("measure") == m, F.col("barrels"))).cast("decimal(38,6)").alias(m) for m in MEASURES]
    net = (F.col("imports") - F.col("exports")).cast("decimal(38,6)")
    share = F.when(F.col("supplied") != 0, 100 * F.col("net_imports").cast("double") / F.col("supplied").cast("double"))
    return rows.groupBy("month", "product").agg(*sums).withColumn("net_imports", net).withColumn("import_share", share)


# Reference SQL (DuckDB dialect), over the raw series registered as views.
PETROLEUM_BALANCE_MONTHLY_SQL = f"""
with weeks as (
    select 'supplied' as measure, * from ({STG_PETROLEUM_CONSUMPTION_SQL}) c where process_name = 'Product Supplied'
    union all
    select lower(process_name), * from ({STG_PETROLEUM_IMPORT_EXPORT_SQL}) i where process_name in ('Imports', 'Exports')
    union all
    select 'refinery_input', * from ({STG_PETROLEUM_INPUT_UTILIZATION_SQL}) u where process_name = 'Refiner Input'
), sums as (
    select cast(date_trunc('month', period_date) as date) as month, product, measure,
           sum(value * case units when 'MBBL' then 1 else 7 end) as barrels
    from weeks where units in ('MBBL', 'MBBL/D') and value is not null and period_date is not null and product is not null
    group by all
), balance as (
    select month, product, max(barrels) filter (where measure = 'supplied') as supplied, max(barrels) filter (where measure = 'imports') as imports,
           max(barrels) filter (where measure = 'exports') as exports, max(barrels) filter (where measure = 'refinery_input') as refinery_input
    from sums group by all
)
select *, imports - exports as net_imports,
       case when supplied <> 0 then 100 * cast(imports - exports as double) / cast(supplied as double) end as import_share
from balance
"""
