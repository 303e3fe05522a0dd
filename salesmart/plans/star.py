"""Silver as a star schema for BI tools: a table of sales and one of each dimension.

Keys stay what they are from run to run.  A date's key is the date written as a
number.  Products, customers and countries that are new get keys above all that
were given out, without sorting or gathering them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import add_calendar_parts, line_amount, utc_date
from salesmart.operators.aggregates import longest_per_key
from salesmart.sources.tables import checkpointed, read_parquet, table_exists, write_parquet

#: The key of the one row that undated sales share.
UNDATED = 0


def date_key(ts: str = "invoice_date"):
    return F.coalesce(F.date_format(utc_date(ts).cast("timestamp_ntz"), "yyyyMMdd").cast("bigint"), F.lit(UNDATED).cast("bigint"))


def publish_dimension(values: DataFrame, path: str, name: str, key: str) -> DataFrame:
    """Update the dimension at ``path`` with distinct ``values``, whose column ``name`` identifies them.

    Values published before keep their key and get their other columns anew.
    """
    spark = values.sparkSession
    if table_exists(spark, path):
        published = read_parquet(spark, path).select(key, name)
        highest = published.agg(F.max(key)).first()[0] or 0
        new = values.select(name).join(published, name, "left_anti")
    else:
        published, highest, new = None, 0, values.select(name)
    keys = new.select((F.monotonically_increasing_id() + highest + 1).alias(key), name)
    keys = checkpointed(keys if published is None else published.union(keys))
    write_parquet(keys.join(values, name, "left").select(key, *values.columns), path)
    return read_parquet(spark, path)


def publish_star_schema(spark: SparkSession, silver_path: str, root: str) -> DataFrame:
    """Publish dates, products, customers, countries and sales below ``root``; returns :func:`read_sales`."""
    silver = read_parquet(spark, silver_path)
    dates = silver.groupBy(date_key().alias("date_key")).agg(F.min("invoice_date").alias("at"))
    dates = add_calendar_parts(dates, "at", ("year", "quarter", "month", "day_of_week")).select("date_key", utc_date("at").alias("sales_date"), "year", "quarter", "month", "day_of_week")
    write_parquet(dates, f"{root}/dates")
    products = publish_dimension(longest_per_key(silver), f"{root}/products", "stock_code", "product_key")
    customers = publish_dimension(silver.select("customer_id").distinct(), f"{root}/customers", "customer_id", "customer_key")
    countries = publish_dimension(silver.select("country").distinct(), f"{root}/countries", "country", "country_key")
    sales = silver
    for dimension, name, key in ((products, "stock_code", "product_key"), (customers, "customer_id", "customer_key"), (countries, "country", "country_key")):
        sales = sales.join(dimension.select(key, name), name)
    write_parquet(sales.select(
        date_key().alias("date_key"), "product_key", "customer_key", "country_key", "invoice", "invoice_date", "quantity", "price", line_amount().alias("amount")
    ), f"{root}/sales")
    return read_sales(spark, root)


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The published sales with the columns of their dimensions in place of the keys."""
    sales = read_parquet(spark, f"{root}/sales")
    for name, key in (("dates", "date_key"), ("products", "product_key"), ("customers", "customer_key"), ("countries", "country_key")):
        sales = sales.join(read_parquet(spark, f"{root}/{name}"), key)
    return sales.select(
        "invoice", "invoice_date", "sales_date", "year", "quarter", "month", "day_of_week", "stock_code", "description", "customer_id", "country",
        "quantity", "price", "amount",
    )
