"""The declared column checks of both projects, as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.operators.quality import Check, run_checks
from sluice.plans.series import declared_series_checks
from sluice.plans.shop import SHOP_CHECKS


def series_checks() -> list[Check]:
    return [Check(model, col, "not_null") for model, cols in declared_series_checks().items() for col in cols]


def all_checks() -> list[Check]:
    """The twelve declared checks: four on the staged series, eight on the shop."""
    return series_checks() + list(SHOP_CHECKS)


def quality_report(models: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """``model, column, check, failures, status`` for every declared check."""
    return run_checks(models, checks or all_checks())


# Reference SQL (DuckDB dialect) for the report, over the source tables
# registered as views under their own names.

def _not_null_sql(model: str, column: str, staged_sql: str) -> str:
    return (f"select '{model}' as model, '{column}' as \"column\", 'not_null' as \"check\", "
            f"count(*) filter (where {column} is null) as failures from ({staged_sql}) s")


def _unique_sql(model: str, column: str, staged_sql: str) -> str:
    return (f"select '{model}', '{column}', 'unique', count(*) from "
            f"(select {column} from ({staged_sql}) s where {column} is not null "
            f"group by {column} having count(*) > 1) u")


def _accepted_sql(model: str, column: str, values, staged_sql: str) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (f"select '{model}', '{column}', 'accepted_values', count(distinct {column}) "
            f"from ({staged_sql}) s where {column} not in ({listed})")


def _quality_report_sql(checks: list[Check] | None = None) -> str:
    from sluice.plans import series as s
    from sluice.plans import shop as sh
    staged = {
        "stg_petroleum_consumption": s.STG_PETROLEUM_CONSUMPTION_SQL,
        "stg_petroleum_import_export": s.STG_PETROLEUM_IMPORT_EXPORT_SQL,
        "stg_petroleum_input_utilization": s.STG_PETROLEUM_INPUT_UTILIZATION_SQL,
        "stg_customers": sh.STG_CUSTOMERS_SQL,
        "stg_orders": sh.STG_ORDERS_SQL,
        "stg_payments": sh.STG_PAYMENTS_SQL,
    }
    parts = []
    for ch in checks or all_checks():
        sql = staged[ch.model]
        if ch.kind == "not_null":
            parts.append(_not_null_sql(ch.model, ch.column, sql))
        elif ch.kind == "unique":
            parts.append(_unique_sql(ch.model, ch.column, sql))
        else:
            parts.append(_accepted_sql(ch.model, ch.column, ch.values, sql))
    body = "\nunion all\n".join(parts)
    return (f"select model, \"column\", \"check\", cast(failures as bigint) as failures, "
            f"case when failures = 0 then 'pass' else 'fail' end as status from ({body}) r")


QUALITY_REPORT_SQL = _quality_report_sql()

# The shop's check report, and whether a build gated by it wrote the marts.
GATED_SHOP_BUILD_SQL = f"""
select *, count(*) filter (where status = 'fail') over () = 0 as marts_written
from ({_quality_report_sql(list(SHOP_CHECKS))}) r
"""
