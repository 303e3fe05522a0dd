"""How late lines changed the revenue of days that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import line_amount, utc_date
from salesmart.operators.cleaning import BUSINESS_COLUMNS, TITLE_CASE_NAMES, cast_columns, drop_missing_keys, keep_positive, parse_timestamp, rename_columns


def landed_silver(bronze: DataFrame) -> DataFrame:
    """Dated silver lines with their ``sales_date`` and the day they first landed; a line sent again keeps its first day."""
    lines = rename_columns(bronze, TITLE_CASE_NAMES).groupBy(*BUSINESS_COLUMNS).agg(utc_date(F.min("loaded_at")).alias("landed_on"))
    silver = keep_positive(cast_columns(parse_timestamp(drop_missing_keys(lines))))
    return silver.where(F.col("invoice_date").isNotNull()).withColumn("sales_date", utc_date("invoice_date"))


def sales_restatements(bronze: DataFrame, days_in_time: int = 1) -> DataFrame:
    """Per load and sales day that it changed late: the late lines and invoices, and the day's revenue before and after.

    Lines are late when they land more than ``days_in_time`` days after their
    sale.  They are summed per day and load before the running total.
    """
    late = F.date_diff("landed_on", "sales_date") > days_in_time
    loads = landed_silver(bronze).groupBy("landed_on", "sales_date").agg(
        F.count_if(late).alias("late_lines"), F.count_distinct(F.when(late, F.col("invoice"))).alias("late_invoices"),
        F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("revenue"),
    )
    so_far = F.sum("revenue").over(Window.partitionBy("sales_date").orderBy("landed_on"))
    before = F.lag("revenue_after", 1, 0.0).over(Window.partitionBy("sales_date").orderBy("landed_on"))
    return (
        loads.withColumn("revenue_after", so_far).withColumn("revenue_before", before).where("late_lines > 0")
        .select("landed_on", "sales_date", "late_lines", "late_invoices", "revenue_before", "revenue_after")
    )
