"""Forecasts of weekly demand by simple exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import utc_date

ALPHAS = tuple(k / 10 for k in range(1, 10))


def smoothed(weeks: Column, alpha: Column) -> Column:
    """The forecast after the last of ``weeks``, and the squared and absolute errors of those before it, summed up."""

    def add(state: Column, units: Column) -> Column:
        error = units - state["forecast"]
        return F.struct(
            (state["forecast"] + alpha * error).alias("forecast"), (state["squares"] + error * error).alias("squares"), (state["errors"] + F.abs(error)).alias("errors")
        )

    start = F.struct(F.get(weeks, F.lit(0)).alias("forecast"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("errors"))
    return F.aggregate(F.slice(weeks, F.lit(2), F.size(weeks)), start, add)


def forecast_demand(silver: DataFrame) -> DataFrame:
    """Each product's expected units in the week after the latest sale of all.

    Weeks count back from that day to the product's first sale; those without
    sales count 0.  Of several smoothing factors, the smallest counts whose
    squared errors are as good as the least.  A product has a row per week at
    most when its series is put together, however many lines it has.
    """
    dated = silver.where(F.col("invoice_date").isNotNull())
    last = utc_date(silver.select(F.max("invoice_date")).scalar())
    ago = F.floor(F.date_diff(last, utc_date("invoice_date")) / 7).cast("int")
    weekly = dated.groupBy("stock_code", ago.alias("ago")).agg(F.sum("quantity").cast("double").alias("units"))
    sold = weekly.groupBy("stock_code").agg(F.max("ago").alias("first"), F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("units"))
    every_week = F.transform(F.sequence(F.col("first"), F.lit(0), F.lit(-1)), lambda week: F.coalesce(F.try_element_at("units", week), F.lit(0.0)))
    series = sold.select("stock_code", every_week.alias("weeks"))
    tried = series.withColumn("tried", F.transform(
        F.array(*map(F.lit, ALPHAS)), lambda alpha: F.struct(alpha.alias("alpha"), smoothed(F.col("weeks"), alpha).alias("fit"))
    ))
    least = F.array_min(F.transform("tried", lambda t: t["fit"]["squares"]))
    best = F.get(F.filter("tried", lambda t: t["fit"]["squares"] <= 1.000001 * least + 0.000001), F.lit(0))
    return tried.withColumn("best", best).select(
        "stock_code", F.size("weeks").alias("weeks"), "best.alpha", F.col("best.fit.forecast").alias("next_week_units"),
        F.try_divide("best.fit.errors", F.size("weeks") - 1).alias("mean_error"),
    )
