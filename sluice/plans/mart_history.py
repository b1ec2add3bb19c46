"""What the monthly mart has shown over time, without building it once for each load.

Every weekly load upserts the whole recomputed mart, and keys are never removed. So a
key whose observations have all moved to another name stays with its last total. To see
this, each observation's rows become versions, each in force from the load that brought it to the
load that replaced it. A version adds its value to its mart key when it starts and takes it
away when it ends, and running sums over these events give every total in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import month_start
from sluice.operators.relational import dedup_latest, exclude_like, high_watermark
from sluice.plans.series import MART_KEY, TOTAL_ROWS_PATTERN, latest_row_first, typed_series
from sluice.schemas import SERIES_KEY


def observation_versions(raw: DataFrame) -> DataFrame:
    """Per observation and load, the row that staging prefers, with ``replaced``, the load that brought the next one."""
    last = high_watermark(raw, "loaded_at")
    last = F.lit(None if last is None else last.isoformat()).cast(T.TimestampNTZType())
    # Rows without a load time arrive with the last load.
    typed = typed_series(raw).withColumn("load", F.coalesce("loaded_at", last))
    versions = dedup_latest(typed, [*SERIES_KEY, "load"], latest_row_first())
    following = Window.partitionBy(*SERIES_KEY).orderBy("load")
    return versions.withColumn("replaced", F.lead("load").over(following))


def mart_states(raw: DataFrame) -> DataFrame:
    """Per mart key and load that touched it: ``observations`` behind it after the load, and their ``total_value``.

    Events are summed per key and load before the running sums, so a key has at most one
    row for each load there.
    """
    versions = exclude_like(observation_versions(raw), "product_name", TOTAL_ROWS_PATTERN).select(
        month_start("period_date").alias("month"), "product_name", "units", "value", "load", "replaced")
    starts = F.struct(F.col("load"), F.lit(1).alias("step"), F.col("value"))
    ends = F.struct(F.col("replaced").alias("load"), F.lit(-1).alias("step"), (-F.col("value")).alias("value"))
    events = versions.select(*MART_KEY, F.inline(F.when(F.col("replaced").isNull(), F.array(starts)).otherwise(F.array(starts, ends))))
    steps = events.groupBy(*MART_KEY, "load").agg(
        F.sum("step").alias("step"), F.sum(F.when(F.col("value").isNotNull(), F.col("step"))).alias("numbers"), F.sum("value").alias("value"))
    so_far = Window.partitionBy(*MART_KEY).orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    total = F.when(F.sum("numbers").over(so_far) > 0, F.sum("value").over(so_far))
    return steps.select(*MART_KEY, "load", F.sum("step").over(so_far).alias("observations"),
                        total.cast(T.DecimalType(38, 6)).alias("total_value"))


def mart_history(raw: DataFrame) -> DataFrame:
    """Every total that the mart has shown for a key, from which load to which; NULL ends stand for now.

    A load that leaves a key's total as it was, or no longer has the key, adds no row.
    """
    by_load = Window.partitionBy(*MART_KEY).orderBy("load")
    shown = mart_states(raw).where("observations > 0")
    before = F.lag(F.struct("total_value")).over(by_load)
    changes = shown.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.total_value").eqNullSafe(F.col("total_value")))
    return changes.select("month", "product_name", "units", "total_value", F.col("load").alias("valid_from"),
                          F.lead("load").over(by_load).alias("valid_to"))


def stale_mart_rows(raw: DataFrame) -> DataFrame:
    """Mart rows that no observation supports any more, with the total they still show.

    ``last_load`` is the last load whose result had the key. Such rows count twice in sums
    over the mart: once here, and once under the key that the observations moved to.
    """
    by_load = Window.partitionBy(*MART_KEY).orderBy("load")
    states = mart_states(raw).withColumns({"shown": F.lag("total_value").over(by_load), "later": F.lead("load").over(by_load)})
    gone = states.where("observations = 0 and later is null").select(*MART_KEY, F.col("shown").alias("total_value"), "load")
    # One row for each weekly load.
    loads = raw.select(F.col("loaded_at").alias("load")).where("load is not null").distinct()
    loads = loads.select("load", F.lag("load").over(Window.orderBy("load")).alias("last_load"))
    return gone.join(loads, "load").select(*MART_KEY, "total_value", "last_load")
