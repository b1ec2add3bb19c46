"""Forecast of each product's monthly consumption for the next twelve months, with a range.

A month's total depends on how many weekly reports fall in it, so totals become rates per
report first. The expected rate is the median of a product's recent months, moved by a
seasonal effect as far as the history bears one out. The range holds the middle 80 % of past
deviations; products with a short history borrow the spread of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.plans.series import MART_KEY

#: Months of history behind a forecast.
HISTORY = 60

#: A product with so many months of history weighs its own spread and that of all products alike.
BORROWED_MONTHS = 12

_PRODUCT = ["origin", "product_name", "units"]


def reports_in_month(month: Column) -> Column:
    """How many Fridays, the days of the weekly reports, a month has."""
    first = F.next_day(F.date_sub(month, 1), "Fri")
    return F.floor(F.datediff(F.last_day(month), first) / 7) + 1


def _recent_rates(mart: DataFrame) -> DataFrame:
    """Per origin and product, the last ``HISTORY`` months with a total up to the origin, as rates per report."""
    latest = mart.agg(F.max("month").alias("latest"))
    origins = latest.where("latest is not null").select(F.explode(F.array("latest", F.add_months("latest", -12))).alias("origin"))
    # Two rows, whatever the size of the mart.
    known = mart.where("total_value is not null").join(F.broadcast(origins), F.col("month") <= F.col("origin"))
    newest = Window.partitionBy(*_PRODUCT).orderBy(F.col("month").desc())
    return known.withColumn("n", F.row_number().over(newest)).where(F.col("n") <= HISTORY).select(
        *_PRODUCT, F.month("month").alias("season"), (F.col("total_value").cast("double") / reports_in_month(F.col("month"))).alias("rate"))


def _with_seasons(rates: DataFrame) -> DataFrame:
    """Adds each product's ``level`` and ``scale``, and each month's deviation, split into ``effect`` of the season and ``rest``.

    The mean deviation of a calendar month is shrunk by the share of its variance that
    chance alone would give (positive-part James-Stein), down to none in a series without seasons.
    """
    product, season = Window.partitionBy(*_PRODUCT), Window.partitionBy(*_PRODUCT, "season")
    out = rates.withColumns({"level": F.median("rate").over(product), "scale": F.avg(F.abs("rate")).over(product)})
    out = out.withColumn("deviation", F.when(F.col("scale") > 0, (F.col("rate") - F.col("level")) / F.col("scale")).otherwise(0.0))
    out = out.withColumns({"mean": F.avg("deviation").over(season), "years": F.count(F.lit(1)).over(season)})
    spread = F.sum((F.col("deviation") - F.col("mean")) * (F.col("deviation") - F.col("mean"))).over(product)
    out = out.withColumns({"months": F.count(F.lit(1)).over(product), "seasons": F.sum(1 / F.col("years")).over(product),
                           "inside": spread, "between": F.avg(F.col("mean") * F.col("mean")).over(product)})
    free = F.col("months") - F.round("seasons")
    chance = F.when(free > 0, F.col("inside") / free * F.col("seasons") / F.col("months"))
    share = F.when(F.col("between") > 0, F.greatest(F.lit(0.0), 1 - chance / F.col("between")))
    effect = F.when(chance.isNull(), 0.0).otherwise(F.coalesce(share, F.lit(0.0)) * F.col("mean"))
    return out.withColumn("effect", effect).withColumn("rest", F.col("deviation") - F.col("effect"))


def consumption_forecast(mart: DataFrame) -> DataFrame:
    """Forecasts from the mart's latest month and from the month a year before, each for the twelve months after it.

    Only totals up to an origin month influence its forecasts; ``actual`` is the total that
    the month got, NULL when it has none, so the earlier origin shows how good the method
    was. About 80 % of totals should lie between ``low`` and ``high``. Rows without a month are
    left out, NULL units are a group of their own, and a product without any total up to the origin gets no row.
    """
    mart = mart.where("month is not null")
    effects = F.map_from_entries(F.collect_set(F.struct("season", "effect")))
    products = _with_seasons(_recent_rates(mart)).groupBy(*_PRODUCT, "level", "scale").agg(
        F.percentile("rest", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("rest"), effects.alias("effects"), F.count(F.lit(1)).alias("n"))
    products = products.select(*_PRODUCT, "level", "scale", "effects", "n", F.col("rest")[1].alias("middle"),
                               (F.col("rest")[1] - F.col("rest")[0]).alias("below"), (F.col("rest")[2] - F.col("rest")[1]).alias("above"))
    # Two rows, one for each origin.
    common = products.groupBy("origin").agg(*((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"common_{c}") for c in ("below", "above")))
    ahead = products.join(F.broadcast(common), "origin").withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(12))))
    ahead = ahead.withColumn("month", F.add_months("origin", F.col("ahead")))
    middle = F.col("middle") + F.coalesce(F.element_at("effects", F.month("month")), F.lit(0.0))
    own = F.col("n") / (F.col("n") + BORROWED_MONTHS)

    def total(deviation: Column) -> Column:
        return (F.col("level") + F.col("scale") * deviation) * reports_in_month(F.col("month"))

    below, above = (own * F.col(c) + (1 - own) * F.col(f"common_{c}") for c in ("below", "above"))
    forecasts = ahead.select("origin", *MART_KEY, total(middle).alias("forecast"), total(middle - below).alias("low"), total(middle + above).alias("high"))
    f, m = forecasts.alias("f"), mart.alias("m")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"m.{c}")) for c in MART_KEY]
    return f.join(m, same, "left").select("f.origin", *(f"f.{c}" for c in MART_KEY), "forecast", "low", "high", F.col("m.total_value").alias("actual"))
