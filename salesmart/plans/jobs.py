"""Batch jobs that read one layer and publish the next.

Every job takes its input and output paths as arguments and replaces its
output table whole.  Checks that can fail (the bronze layout, the feature
standardization) run before anything is written, and an error propagates, so
a failed step publishes nothing and later steps do not run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.cleaning import clean_transactions
from salesmart.plans import gold
from salesmart.sources import csv_lines
from salesmart.sources.tables import (
    overwrite_table,
    read_parquet,
    read_table,
    replace_table,
    write_parquet,
    write_sample,
)

# Layout of bronze landed from CSV exports: quantity and date stay text.
CSV_BRONZE_LAYOUT = (
    ("invoice", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "string"),
    ("invoice_date", "string"),
    ("price", "double"),
    ("customer_id", "double"),
    ("country", "string"),
    ("source_file", "string"),
)


def ingest_bronze(spark: SparkSession, lines_path: str, bronze_path: str) -> DataFrame:
    """Parse a table of raw CSV export lines and land it as the bronze table."""
    lines = read_parquet(spark, lines_path)
    bronze = csv_lines.parse_invoice_lines(lines)
    write_parquet(bronze, bronze_path)
    return read_parquet(spark, bronze_path)


def ingest_csv_files(spark: SparkSession, csv_path: str, bronze_path: str) -> DataFrame:
    """Land a folder of export CSV files, each with a header line, as the bronze table, without cleaning.

    Layout and types are those of :func:`ingest_bronze`, but an empty field is
    NULL also where it is quoted.  Each row names its file.
    """
    write_parquet(csv_lines.typed_lines(csv_lines.read_export_files(spark, csv_path), empty_as_null=True), bronze_path)
    return read_parquet(spark, bronze_path)


def audit_bronze(spark: SparkSession, bronze_path: str, marker_path: str, profile_path: str) -> DataFrame:
    """Write a 10-row ingestion marker and the schema profile of bronze.

    The marker is written whatever the data holds.  Returns the profile with
    the total row count on every row.
    """
    bronze = read_parquet(spark, bronze_path)
    write_sample(bronze, marker_path, 10)
    profile = quality.schema_profile(spark, bronze)
    total = bronze.select(F.count("*")).scalar()
    profile = profile.withColumn("row_count", total.cast("bigint"))
    write_parquet(profile, profile_path)
    return read_parquet(spark, profile_path)


def clean(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    expected_layout: Sequence[tuple[str, str]] | None = quality.EXPECTED_BRONZE_LAYOUT,
) -> DataFrame:
    """Build silver from bronze and replace the silver table.

    With ``expected_layout`` the bronze columns are checked first and a
    mismatch stops the run before anything is written.
    """
    bronze = read_parquet(spark, bronze_path)
    if expected_layout is not None:
        quality.require_conformance(bronze, expected_layout)
    write_parquet(clean_transactions(bronze), silver_path)
    return read_parquet(spark, silver_path)


def publish_customers(spark: SparkSession, silver_path: str, path: str, format: str = "parquet") -> DataFrame:
    """Gold customer table; the overwrite keeps the stored schema."""
    features = gold.customer_features(read_parquet(spark, silver_path))
    overwrite_table(features, path, format)
    return read_table(spark, path, format)


def publish_business(spark: SparkSession, silver_path: str, path: str, format: str = "parquet") -> DataFrame:
    """Gold business table; rows and schema are replaced."""
    replace_table(gold.business_performance(read_parquet(spark, silver_path)), path, format)
    return read_table(spark, path, format)


def publish_products(spark: SparkSession, silver_path: str, path: str, format: str = "parquet") -> DataFrame:
    """Gold product catalog; rows and schema are replaced."""
    replace_table(gold.product_catalog(read_parquet(spark, silver_path)), path, format)
    return read_table(spark, path, format)


def publish_segments(
    spark: SparkSession, customers_path: str, path: str, format: str = "parquet", ranked: bool = False
) -> DataFrame:
    """Segmentation table from the gold customer table."""
    features = read_table(spark, customers_path, format)
    fit = gold.segment_customers_ranked if ranked else gold.segment_customers
    segments = fit(features, materialize=False)
    replace_table(segments, path, format)
    return read_table(spark, path, format)


def publish_centres(spark: SparkSession, customers_path: str, path: str, format: str = "parquet") -> DataFrame:
    """Fit the segment centres and store them in the stored-centre layout."""
    centres = gold.segment_centres(read_table(spark, customers_path, format), materialize=False)
    replace_table(centres.drop("size"), path, format)
    return centres


def publish_audit_silver(spark: SparkSession, silver_path: str, path: str) -> DataFrame:
    write_parquet(quality.audit_silver(read_parquet(spark, silver_path)), path)
    return read_parquet(spark, path)


def publish_audit_gold(
    spark: SparkSession, customers_path: str, business_path: str, products_path: str, path: str, format: str = "parquet"
) -> DataFrame:
    report = quality.audit_gold(
        read_table(spark, customers_path, format),
        read_table(spark, business_path, format),
        read_table(spark, products_path, format),
    )
    write_parquet(report, path)
    return read_parquet(spark, path)


# Tables published by a full refresh, in the order they are written.
REFRESH_TABLES = ("silver", "customers", "business", "products", "segments", "audit_silver", "audit_gold")


def full_refresh(spark: SparkSession, bronze_path: str, root: str, format: str = "parquet") -> DataFrame:
    """Bronze to silver, gold, segments and audits under ``root``.

    Each step reads what the previous one wrote and replaces its own table
    whole, so a run stopped anywhere and started again (or a second run)
    leaves the same tables as one clean run; segmentation is repeatable
    because the fit uses a fixed layout.  A failing step raises and the later
    steps do not publish.  Returns each table's row count.
    """
    root = root.rstrip("/")
    p = {name: f"{root}/{name}" for name in REFRESH_TABLES}
    clean(spark, bronze_path, p["silver"])
    publish_customers(spark, p["silver"], p["customers"], format)
    publish_business(spark, p["silver"], p["business"], format)
    publish_products(spark, p["silver"], p["products"], format)
    publish_segments(spark, p["customers"], p["segments"], format)
    publish_audit_silver(spark, p["silver"], p["audit_silver"])
    publish_audit_gold(spark, p["customers"], p["business"], p["products"], p["audit_gold"], format)
    counts = None
    for name in REFRESH_TABLES:
        fmt = "parquet" if name in ("silver", "audit_silver", "audit_gold") else format
        one = read_table(spark, p[name], fmt).select(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
