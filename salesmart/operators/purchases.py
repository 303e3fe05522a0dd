"""Purchases in their order of time: returns and their sales, buying spells and price runs.

Each works through one ordered window per customer or product.  Lines are
summed up to the window's grain first, so a wholesale customer or a postage
code brings a row per invoice or day to its window, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import MICROS_PER_DAY, line_amount, not_missing, utc_date
from salesmart.operators.aggregates import days_between


def match_returns(lines: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest purchase of the product at or before its time.

    ``lines`` are cleaned lines of either sign.  Sales and returns pass through
    the window together, sales first where times are equal; among sales of one
    time the smallest invoice counts.  Undated sales match nothing, and undated
    returns have no sale.
    """
    dated_sale = F.when((F.col("quantity") > 0) & F.col("invoice_date").isNotNull(), F.struct("invoice", "invoice_date"))
    in_order = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date", F.col("quantity") < 0, F.desc("invoice"))
    sale = F.last(dated_sale, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = lines.where(F.col("quantity") != 0).withColumn("sale", sale).where(F.col("quantity") < 0)
    return matched.select(
        "invoice", "stock_code", "customer_id", F.col("invoice_date").alias("returned_at"), (-F.col("quantity").cast("bigint")).alias("units"),
        F.col("sale.invoice").alias("sale_invoice"), F.col("sale.invoice_date").alias("sold_at"),
        days_between(F.col("sale.invoice_date"), F.col("invoice_date")).alias("days_kept"),
    )


def buying_spells(silver: DataFrame, gap_days: int = 14) -> DataFrame:
    """Each customer's purchases in spells, a new one after more than ``gap_days`` full days without any."""
    visits = silver.where(F.col("invoice_date").isNotNull()).groupBy("customer_id", "invoice_date", "invoice").agg(F.sum(line_amount()).alias("amount"))
    in_order = Window.partitionBy("customer_id").orderBy("invoice_date", "invoice")
    away = F.unix_micros("invoice_date") - F.unix_micros(F.lag("invoice_date").over(in_order))
    starts = F.coalesce(away > gap_days * MICROS_PER_DAY, F.lit(True)).cast("int")
    numbered = visits.withColumn("starts", starts).withColumn("spell", F.sum("starts").over(in_order).cast("int"))
    spells = numbered.groupBy("customer_id", "spell").agg(
        F.min("invoice_date").alias("started_at"), F.max("invoice_date").alias("ended_at"),
        F.count_distinct("invoice").alias("invoices"), F.sum("amount").alias("amount"),
    )
    before = F.lag("ended_at").over(Window.partitionBy("customer_id").orderBy("spell"))
    return spells.withColumn("days_away", days_between(before, F.col("started_at")))


def price_history(silver: DataFrame) -> DataFrame:
    """One row per product and unbroken run of days with the same price.

    A day's price is the one most of its lines have, ties to the lowest.  Lines
    without a date or a price above 0 are left out, and days without lines do
    not end a run.
    """
    priced = silver.where(F.col("invoice_date").isNotNull() & not_missing("price") & (F.col("price") > 0))
    prices = priced.groupBy("stock_code", utc_date("invoice_date").alias("day"), "price").agg(F.count("*").alias("n"))
    daily = prices.groupBy("stock_code", "day").agg(F.min(F.struct((-F.col("n")).alias("most"), "price"))["price"].alias("price"))
    days = Window.partitionBy("stock_code").orderBy("day")
    changed = F.coalesce(F.col("price") != F.lag("price").over(days), F.lit(True)).cast("int")
    runs = daily.withColumn("changed", changed).withColumn("run", F.sum("changed").over(days)).groupBy("stock_code", "run").agg(
        F.min("day").alias("valid_from"), F.first("price").alias("price"), F.count("*").alias("sale_days")
    )
    in_order = Window.partitionBy("stock_code").orderBy("run")

    def beside(step, column: str) -> Column:
        return step(column).over(in_order)

    return runs.select(
        "stock_code", "valid_from", F.date_sub(beside(F.lead, "valid_from"), 1).alias("valid_to"), "price",
        beside(F.lag, "price").alias("previous_price"), "sale_days",
    )
