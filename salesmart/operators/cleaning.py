"""Cleaning operators: bronze invoice lines to silver.

The steps run in a fixed order - dedup, trim, drop rows missing keys, parse
dates, keep positive quantities - because the order is observable: rows that
differ only in description padding are distinct when deduplicated and equal
after trimming, so both survive into silver.

Every conversion is lenient (``try_*``), so a malformed value becomes NULL
instead of failing the job under ANSI mode.  The key and quantity filters only
read columns the dedup groups by, so Catalyst moves them below the dedup
shuffle and into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType

from salesmart.functions.columns import lenient_double, lenient_int, not_missing, strict_timestamp

# The eight business columns of an invoice line, in bronze order.
BUSINESS_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")
# Load metadata carried by landed bronze lines.
LOAD_COLUMNS = ("source_file", "loaded_at")
# Older exports name the columns in title case; the cleaning job accepts either spelling.
TITLE_CASE_NAMES = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; absent names are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def project_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep ``cols`` in that order."""
    return df.select(*cols)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each fully identical row; NULLs and NaNs compare equal."""
    return df.dropDuplicates()


def trim_text(df: DataFrame, cols: Iterable[str] = ("description",)) -> DataFrame:
    """Strip leading and trailing U+0020 spaces; tabs and non-breaking spaces stay."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def drop_missing_keys(df: DataFrame, cols: Iterable[str] = ("customer_id", "invoice")) -> DataFrame:
    """Drop rows where any key is NULL, or NaN for floating keys."""
    cond = None
    for c in cols:
        floating = isinstance(df.schema[c].dataType, (DoubleType, FloatType))
        part = not_missing(c) if floating else F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df.where(cond) if cond is not None else df


def parse_timestamp(df: DataFrame, col: str = "invoice_date") -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as UTC; other text becomes NULL and the row stays."""
    if isinstance(df.schema[col].dataType, StringType):
        return df.withColumn(col, strict_timestamp(col))
    return df


def cast_columns(df: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Quantity to int (through double, truncating toward zero) and price to double, leniently.

    Columns that already have the target type are left as they are, so a
    later ``quantity > 0`` stays a plain comparison that reaches the Parquet
    scan as a pushed filter.
    """
    out = {}
    q_type = df.schema[quantity].dataType
    if not isinstance(q_type, IntegerType):
        out[quantity] = lenient_int(quantity, isinstance(q_type, StringType))
    p_type = df.schema[price].dataType
    if isinstance(p_type, StringType):
        out[price] = lenient_double(price)
    elif not isinstance(p_type, DoubleType):
        out[price] = F.col(price).try_cast("double")
    return df.withColumns(out) if out else df


def keep_positive(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Drop rows whose value is zero, negative or NULL."""
    return df.where(F.col(col) > 0)


def keep_negative(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Keep only rows whose value is below zero (returns and write-offs)."""
    return df.where(F.col(col) < 0)


def business_lines(bronze: DataFrame) -> DataFrame:
    """The eight business columns of bronze, with either column spelling accepted."""
    return project_columns(rename_columns(bronze, TITLE_CASE_NAMES), BUSINESS_COLUMNS)


def prepare_lines(bronze: DataFrame) -> DataFrame:
    """Cleaning steps 1-4 and the numeric casts: dedup, trim, key drop, date parse.

    The quantity filter is left to the caller, so returns can be studied too.
    """
    df = business_lines(bronze)
    df = drop_duplicate_rows(df)
    df = trim_text(df, ["description"])
    df = drop_missing_keys(df, ["customer_id", "invoice"])
    df = parse_timestamp(df, "invoice_date")
    return cast_columns(df)


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Silver invoice lines from bronze.

    In order: keep one copy of rows equal in all eight business columns,
    trim spaces from the description, drop rows without a customer or
    invoice, parse the invoice time strictly (NULL when malformed, row kept),
    and keep positive quantities.  Zero and negative prices, NULL dates and
    NULL or empty descriptions stay.
    """
    return keep_positive(prepare_lines(bronze), "quantity")


def basket_lines(bronze: DataFrame) -> DataFrame:
    """(invoice, stock_code) of the lines that reach silver, repeats included.

    For work on distinct products per invoice, which spares the removal of
    repeated lines.
    """
    lines = drop_missing_keys(business_lines(bronze), ["customer_id", "invoice"])
    return keep_positive(cast_columns(lines)).select("invoice", "stock_code")


def cleaning_funnel(bronze: DataFrame) -> DataFrame:
    """Row counts after each cleaning step, from one grouped pass over bronze.

    Bronze is grouped once on the business columns; every later count is a
    weighted sum over those groups, so no step is recomputed.
    """
    lines = business_lines(bronze)
    groups = lines.groupBy(*BUSINESS_COLUMNS).agg(F.count("*").alias("n"))
    g = cast_columns(trim_text(groups, ["description"]))
    g = g.withColumn("parsed_date", strict_timestamp("invoice_date") if isinstance(lines.schema["invoice_date"].dataType, StringType) else F.col("invoice_date"))
    keys = not_missing("customer_id") & F.col("invoice").isNotNull()
    positive = keys & (F.col("quantity") > 0)
    counts = g.agg(
        F.sum("n").alias("bronze"),
        F.count("*").alias("distinct"),
        F.count_if(keys).alias("with_keys"),
        F.count_if(positive).alias("positive_quantity"),
        F.count_if(positive & F.col("parsed_date").isNull()).alias("null_date"),
    )
    stages = ["bronze", "distinct", "with_keys", "positive_quantity", "null_date"]
    stack = ", ".join(f"{i + 1}, '{s}', coalesce(`{s}`, 0L)" for i, s in enumerate(stages))
    return counts.selectExpr(f"stack({len(stages)}, {stack}) as (step, stage, rows)").select(
        F.col("step").cast("int"), "stage", F.col("rows").cast("bigint")
    )
