"""Named reports over a folder of landed tables.

Each report takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
Parquet tables ``invoice_lines`` (typed bronze lines), ``invoice_csv`` (raw
CSV export lines) and ``segment_centres`` (stored segment centres), and
returns a DataFrame.  Reports that publish tables write them under a fresh
folder inside the session's shared checkpoint folder and return what they
read back; the others are lazy plans from bronze through silver.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import (
    day_of_week,
    fold_text,
    line_amount,
    longest_text_rank,
    month_of,
    month_start,
    quarter_of,
    strict_timestamp,
    utc_date,
    utc_hour_start,
    year_of,
)
from salesmart.operators import aggregates as agg
from salesmart.operators import baskets, churn, demand, pseudonyms, purchases, restatements, similar_texts
from salesmart.operators import features as feat
from salesmart.operators import quality
from salesmart.operators.cleaning import (
    BUSINESS_COLUMNS,
    basket_lines,
    business_lines,
    cleaning_funnel as funnel_counts,
    clean_transactions as clean_lines,
    keep_negative,
    prepare_lines,
)
from salesmart.plans import gold, jobs, star
from salesmart.sources import csv_lines
from salesmart.sources.tables import (
    checkpointed,
    load_table,
    new_run_dir,
    overwrite_table,
    read_parquet,
    replace_table,
    table_path,
    write_parquet,
)

DEFAULT_AS_OF = datetime(2024, 6, 30, 23, 59, 59)
QUANTILE_PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)
SAMPLE_STEPS = 1_000_000


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "invoice_lines")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(bronze(spark, data_dir))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "invoice_csv")


# ---------------------------------------------------------------- layers and jobs


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV export lines and land them as a bronze table."""
    run = new_run_dir(spark, "ingest_bronze")
    return jobs.ingest_bronze(spark, table_path(data_dir, "invoice_csv"), f"{run}/bronze")


def audit_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema profile and row count of landed bronze, writing a 10-row marker beside it."""
    run = new_run_dir(spark, "audit_bronze")
    return jobs.audit_bronze(spark, table_path(data_dir, "invoice_lines"), f"{run}/ingestion_marker", f"{run}/schema_profile")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed bronze lines and publish silver."""
    run = new_run_dir(spark, "clean_transactions")
    return jobs.clean(spark, table_path(data_dir, "invoice_lines"), f"{run}/silver")


def clean_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV exports as bronze, then clean that bronze into silver."""
    run = new_run_dir(spark, "clean_csv_transactions")
    jobs.ingest_bronze(spark, table_path(data_dir, "invoice_csv"), f"{run}/bronze")
    return jobs.clean(spark, f"{run}/bronze", f"{run}/silver", jobs.CSV_BRONZE_LAYOUT)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold customer table from silver."""
    run = new_run_dir(spark, "customer_features")
    path = f"{run}/customers"
    overwrite_table(gold.customer_features(silver(spark, data_dir)), path)
    return read_parquet(spark, path)


def business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold business-performance table from silver."""
    run = new_run_dir(spark, "business_performance")
    path = f"{run}/business"
    replace_table(gold.business_performance(silver(spark, data_dir)), path)
    return read_parquet(spark, path)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold product catalog from silver."""
    run = new_run_dir(spark, "product_catalog")
    path = f"{run}/products"
    replace_table(gold.product_catalog(silver(spark, data_dir)), path)
    return read_parquet(spark, path)


def _published_customers(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    customers = f"{run}/customers"
    overwrite_table(gold.customer_features(silver(spark, data_dir)), customers)
    return run, customers


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the k-means segmentation of the gold customer table."""
    run, customers = _published_customers(spark, data_dir, "segment_customers")
    return jobs.publish_segments(spark, customers, f"{run}/segments")


def segment_customers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segmentation with value-ranked segment names."""
    run, customers = _published_customers(spark, data_dir, "segment_customers_ranked")
    return jobs.publish_segments(spark, customers, f"{run}/segments_ranked", ranked=True)


def segment_migration(spark: SparkSession, data_dir: str, previous_refresh: str = "2024-06-30 23:59:59 UTC") -> DataFrame:
    """Which customers changed segment since an earlier refresh, to follow churn between refreshes."""
    landed = bronze(spark, data_dir)
    earlier = landed.where(F.col("loaded_at") <= F.lit(previous_refresh).cast("timestamp"))
    return gold.segment_migration(clean_lines(earlier), clean_lines(landed))


def segment_centres_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the segment centres; returns them with their sizes."""
    run, customers = _published_customers(spark, data_dir, "segment_centres_fit")
    centres = jobs.publish_centres(spark, customers, f"{run}/segment_centres")
    sizes_path = f"{run}/segment_centre_sizes"
    write_parquet(centres, sizes_path)
    return read_parquet(spark, sizes_path)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, average recency, frequency and spend, and total spend per fitted segment."""
    return gold.segment_summary(segment_customers(spark, data_dir))


def segment_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-segment sum of squared distances for k = 2 to 8."""
    run, customers = _published_customers(spark, data_dir, "segment_cost_by_k")
    return gold.segment_cost_by_k(read_parquet(spark, customers))


def audit_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver audit report."""
    run = new_run_dir(spark, "audit_silver")
    path = f"{run}/audit_silver"
    write_parquet(quality.audit_silver(silver(spark, data_dir)), path)
    return read_parquet(spark, path)


def audit_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three gold tables and their audit report.

    Silver is written once and read by all three gold builds.
    """
    run = new_run_dir(spark, "audit_gold")
    silver_path = f"{run}/silver"
    write_parquet(silver(spark, data_dir), silver_path)
    jobs.publish_customers(spark, silver_path, f"{run}/customers")
    jobs.publish_business(spark, silver_path, f"{run}/business")
    jobs.publish_products(spark, silver_path, f"{run}/products")
    return jobs.publish_audit_gold(spark, f"{run}/customers", f"{run}/business", f"{run}/products", f"{run}/audit_gold")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch flow from the landed bronze lines."""
    run = new_run_dir(spark, "full_refresh")
    return jobs.full_refresh(spark, table_path(data_dir, "invoice_lines"), run)


def sample_silver_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Publish a repeatable Bernoulli sample of silver lines.

    A line is kept when a seeded hash of its landed business columns falls
    under the fraction, so the same lines give the same sample in any layout.
    Copies of a line share its hash, so the choice is made before they are
    removed and only the sample is shuffled.
    """
    run = new_run_dir(spark, "sample_silver_lines")
    lines = bronze(spark, data_dir)
    draw = F.pmod(F.xxhash64(F.lit(seed), *BUSINESS_COLUMNS), F.lit(SAMPLE_STEPS))
    path = f"{run}/silver_sample"
    write_parquet(clean_lines(lines.where(draw < round(fraction * SAMPLE_STEPS))), path)
    return read_parquet(spark, path)


# ---------------------------------------------------------------- customers


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled recency, frequency and monetary value per customer."""
    return agg.customer_rfm(silver(spark, data_dir))


def customer_rfm_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Point-in-time RFM using only silver lines up to ``as_of`` (a naive time is read as UTC)."""
    return agg.customer_rfm(silver(spark, data_dir), as_of=as_of)


def customer_rfm_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's RFM at every month end since its first purchase."""
    return agg.customer_rfm_month_ends(silver(spark, data_dir))


def rfm_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of each RFM feature across customers."""
    rfm = agg.customer_rfm(silver(spark, data_dir))
    complete = feat.rfm_features(rfm).where(
        F.col("Recency").isNotNull() & F.col("Frequency").isNotNull() & F.col("Monetary").isNotNull()
    )
    return feat.scaler_stats_frame(complete)


def top_customers_by_monetary(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The customers with the highest spend, ranked (ties by customer id)."""
    rfm = agg.customer_rfm(silver(spark, data_dir))
    top = rfm.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "monetary", "frequency", "recency"
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines versus invoices, active days and first and last purchase per customer."""
    s = silver(spark, data_dir)
    per = s.groupBy("customer_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct(utc_date("invoice_date")).alias("active_days"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    return per.select(
        "customer_id",
        F.col("lines").cast("bigint"),
        F.col("invoices").cast("bigint"),
        (F.col("lines") / F.col("invoices")).cast("double").alias("lines_per_invoice"),
        F.col("active_days").cast("bigint"),
        "first_purchase",
        "last_purchase",
        agg.days_between(F.col("first_purchase"), F.col("last_purchase")).alias("tenure_days"),
    )


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, invoices, units and spend per customer and calendar month."""
    s = silver(spark, data_dir)
    return s.groupBy(
        "customer_id", year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month")
    ).agg(
        F.count("*").alias("lines"),
        agg.distinct_count("invoice").alias("invoices"),
        agg.units().alias("units"),
        agg.revenue().alias("amount"),
    )


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose first dated purchase falls in each month, and their total revenue."""
    s = silver(spark, data_dir)
    per = s.groupBy("customer_id").agg(F.min("invoice_date").alias("first"), agg.revenue().alias("rev"))
    return (
        per.where(F.col("first").isNotNull())
        .groupBy(year_of("first").alias("year"), month_of("first").alias("month"))
        .agg(F.count("*").alias("new_customers"), F.sum("rev").alias("their_revenue"))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers first buying in a month, how many buy in each later month.

    Lines collapse to distinct (customer, month) pairs first, so the window
    that finds each customer's cohort sees at most one row per month.
    """
    s = silver(spark, data_dir).where(F.col("invoice_date").isNotNull())
    active = s.select("customer_id", month_start(utc_date("invoice_date")).alias("month")).distinct()
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = cohort.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", F.col("active_customers").cast("bigint"), size.cast("bigint").alias("cohort_size")
    )


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines carry more than one country, with lines per country."""
    s = silver(spark, data_dir)
    pairs = s.groupBy("customer_id", "country").agg(F.count("*").alias("lines"))
    counted = pairs.withColumn("countries", F.count("*").over(Window.partitionBy("customer_id")))
    return counted.where(F.col("countries") >= 2).select(
        "customer_id", "country", F.col("lines").cast("bigint"), F.col("countries").cast("bigint")
    )


def approx_monetary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of customer spend from a mergeable sketch."""
    rfm = agg.customer_rfm(silver(spark, data_dir))
    return agg.approx_quantiles(rfm, "monetary", QUANTILE_PROBABILITIES)


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers against the stored segment centres without refitting."""
    return gold.current_segments(agg.customer_rfm(silver(spark, data_dir)), load_table(spark, data_dir, "segment_centres"))


# ---------------------------------------------------------------- sales KPIs


def _kpis(s: DataFrame, by, names=agg.KPI_NAMES, approximate=False, extra=()) -> DataFrame:
    return agg.sales_kpis(s, by, names=names, approximate=approximate, extra=extra)


def sales_by_day_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs per country; distinct counts recomputed at the day grain."""
    return _kpis(silver(spark, data_dir), [utc_date("invoice_date").alias("sales_date"), "country"])


def sales_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per country."""
    return _kpis(
        silver(spark, data_dir),
        [year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month"), "country"],
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs over all countries."""
    return _kpis(silver(spark, data_dir), [year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month")])


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly KPIs over all countries."""
    return _kpis(
        silver(spark, data_dir), [year_of("invoice_date").alias("year"), quarter_of("invoice_date").alias("quarter")]
    )


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per day of the week (1 = Sunday ... 7 = Saturday)."""
    return _kpis(silver(spark, data_dir), [day_of_week("invoice_date").alias("day_of_week")])


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per stock code over the whole period."""
    return _kpis(silver(spark, data_dir), ["stock_code"])


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period KPIs per country with first and last sale times."""
    out = _kpis(
        silver(spark, data_dir),
        ["country"],
        extra=[
            F.count("*").alias("lines"),
            F.min("invoice_date").alias("first_sale"),
            F.max("invoice_date").alias("last_sale"),
        ],
    )
    return out.select(
        "country", F.col("lines").cast("bigint"), *agg.KPI_NAMES, "first_sale", "last_sale"
    )


def approx_business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business KPIs with sketch-based distinct order and customer counts."""
    return gold.business_performance(silver(spark, data_dir), approximate=True)


def approx_customers_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and approximate distinct customers per month and country."""
    s = silver(spark, data_dir)
    return s.groupBy(
        year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month"), "country"
    ).agg(F.count("*").alias("lines"), agg.distinct_count("customer_id", approximate=True).alias("customers"))


def non_positive_aov_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-performance rows whose average order value is zero or negative."""
    bp = gold.business_performance(silver(spark, data_dir))
    return bp.where(F.col("AOV") <= 0).select("InvoiceDate", "Country", "Revenue", "OrderCount", "AOV")


def returns_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units and value per month and country (negative-quantity lines)."""
    r = keep_negative(prepare_lines(bronze(spark, data_dir)), "quantity")
    return r.groupBy(
        year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month"), "country"
    ).agg(
        (-F.sum("quantity")).cast("bigint").alias("returned_units"),
        (-agg.revenue()).alias("returned_value"),
        agg.distinct_count("invoice").alias("return_invoices"),
        agg.distinct_count("customer_id").alias("customers"),
    )


# ---------------------------------------------------------------- products and invoices


def stock_description_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (stock code, description) pairs with their line counts."""
    return agg.description_pairs(silver(spark, data_dir)).select(
        "stock_code", "description", F.col("lines").cast("bigint")
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes with several descriptions, the kept one and its lines."""
    return agg.catalog_conflicts(silver(spark, data_dir))


def non_positive_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes with zero or negative unit prices in silver."""
    s = silver(spark, data_dir)
    per = s.groupBy("stock_code").agg(
        F.count_if(F.col("price") == 0).alias("zero_price_lines"),
        F.count_if(F.col("price") < 0).alias("negative_price_lines"),
        F.sum(F.when(F.col("price") <= 0, line_amount())).alias("value"),
        F.count("*").alias("all_lines"),
    )
    return per.where((F.col("zero_price_lines") + F.col("negative_price_lines")) > 0).select(
        "stock_code",
        F.col("zero_price_lines").cast("bigint"),
        F.col("negative_price_lines").cast("bigint"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
        F.col("all_lines").cast("bigint"),
    )


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, invoices and buyers per stock code and month."""
    s = silver(spark, data_dir)
    return s.groupBy(
        "stock_code", year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month")
    ).agg(
        agg.revenue().alias("revenue"),
        agg.units().alias("units"),
        agg.distinct_count("invoice").alias("invoices"),
        agg.distinct_count("customer_id").alias("customers"),
    )


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The stock codes with the highest revenue, with catalog description and units.

    Revenue, units and the catalog description come from one aggregate per
    code; only the top rows are then ordered and ranked.
    """
    s = silver(spark, data_dir)
    per = s.groupBy("stock_code").agg(
        agg.revenue().alias("revenue"),
        agg.units().alias("sales_volume"),
        F.min(longest_text_rank("description"))["text"].alias("description"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("stock_code").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "stock_code",
        "description",
        "revenue",
        "sales_volume",
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice with its customer, time, country, lines, units, amount and products."""
    return agg.invoice_totals(silver(spark, data_dir))


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of invoice amounts."""
    return agg.approx_quantiles(agg.invoice_totals(silver(spark, data_dir)), "amount", QUANTILE_PROBABILITIES)


# ---------------------------------------------------------------- raw data quality


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed bronze columns and types with the expected bronze layout."""
    return quality.schema_conformance(spark, bronze(spark, data_dir))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics of the raw bronze lines, all ten columns."""
    return quality.raw_quality_profile(bronze(spark, data_dir))


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings that differ only in case or surrounding white space."""
    b = bronze(spark, data_dir).where(F.col("country").isNotNull())
    spellings = b.groupBy("country").agg(F.count("*").alias("lines")).withColumn("folded", fold_text("country"))
    counted = spellings.withColumn("spellings", F.count("*").over(Window.partitionBy("folded")))
    return counted.where(F.col("spellings") >= 2).select("folded", "country", F.col("lines").cast("bigint"))


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice date texts the cleaning step cannot parse, with lines and invoices."""
    b = bronze(spark, data_dir)
    bad = b.where(strict_timestamp("invoice_date").isNull())
    return bad.groupBy("invoice_date").agg(
        F.count("*").alias("lines"), agg.distinct_count("invoice").alias("invoices")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each cleaning step."""
    return funnel_counts(bronze(spark, data_dir))


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze business rows that occur more than once, with their copies."""
    lines = business_lines(bronze(spark, data_dir))
    groups = lines.groupBy(*BUSINESS_COLUMNS).agg(F.count("*").alias("copies"))
    return groups.where(F.col("copies") >= 2)


def silver_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows still repeated after cleaning, with their copies."""
    groups = silver(spark, data_dir).groupBy(*BUSINESS_COLUMNS).agg(F.count("*").alias("copies"))
    return groups.where(F.col("copies") >= 2)


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, lines whose business content also arrived in another file.

    Rows are first counted per (business columns, file), keeping each file's
    earliest load time; a window over the business columns then sees one row
    per file holding that content, so a much-repeated line never gathers its
    copies into one task.  One more grouping by file gives the repeated and
    total lines from the same scan, with no join.
    """
    b = bronze(spark, data_dir)
    per_file = b.groupBy(*BUSINESS_COLUMNS, "source_file").agg(
        F.count("*").alias("n"), F.min("loaded_at").alias("first_loaded")
    )
    flagged = per_file.withColumn("files", F.count("*").over(Window.partitionBy(*BUSINESS_COLUMNS)))
    per_source = flagged.groupBy("source_file").agg(
        F.sum(F.when(F.col("files") >= 2, F.col("n")).otherwise(F.lit(0))).alias("repeated_lines"),
        F.sum("n").alias("total_lines"),
        F.min("first_loaded").alias("first_loaded"),
    )
    return per_source.where(F.col("repeated_lines") > 0).select(
        "source_file", F.col("repeated_lines").cast("bigint"), F.col("total_lines").cast("bigint"), "first_loaded"
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Per export file: total, late (more than one day) and unparsed lines, and the worst delay."""
    parsed = strict_timestamp("invoice_date")
    delay = F.datediff(utc_date("loaded_at"), utc_date(parsed))
    return lines.groupBy("source_file").agg(
        F.count("*").alias("total_lines"),
        F.count_if(delay > 1).alias("late_lines"),
        F.count_if(parsed.isNull()).alias("unparsed_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def late_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each export file arrived late, and the worst delay in days."""
    return late_lines(bronze(spark, data_dir))


# ---------------------------------------------------------------- CSV exports


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of the CSV exports inferred from all their values."""
    return csv_lines.infer_column_types(export_lines(spark, data_dir))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quarantine of CSV lines that cannot become well-formed invoice lines."""
    run = new_run_dir(spark, "csv_malformed_lines")
    path = f"{run}/quarantine"
    write_parquet(csv_lines.malformed_lines(export_lines(spark, data_dir)), path)
    return read_parquet(spark, path)


# ---------------------------------------------------------------- added reports


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold and returned units per stock code, and the share of sold units that came back.

    Sales are the silver lines (positive quantities); returns are the
    negative-quantity lines that cleaning removes.  Both come from one pass
    over the deduplicated lines, grouped once by stock code.
    """
    prepared = prepare_lines(bronze(spark, data_dir))
    sold = F.col("quantity") > 0
    returned = F.col("quantity") < 0
    per = prepared.groupBy("stock_code").agg(
        F.count_if(sold).alias("sold_lines"),
        F.sum(F.when(sold, F.col("quantity"))).cast("bigint").alias("sold_units"),
        F.count_if(returned).alias("return_lines"),
        (-F.sum(F.when(returned, F.col("quantity")))).cast("bigint").alias("returned_units"),
        (-F.sum(F.when(returned, line_amount()))).alias("returned_value"),
    )
    kept = per.where((F.col("sold_lines") > 0) | (F.col("return_lines") > 0))
    return kept.select(
        "stock_code",
        F.col("sold_lines").cast("bigint"),
        F.coalesce("sold_units", F.lit(0)).cast("bigint").alias("sold_units"),
        F.col("return_lines").cast("bigint"),
        F.coalesce("returned_units", F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce("returned_value", F.lit(0.0)).alias("returned_value"),
        F.try_divide(F.coalesce("returned_units", F.lit(0)).cast("double"), F.col("sold_units")).alias("return_rate"),
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic 1-5 RFM scores per customer from approximate quintiles of each feature.

    The customer table is checkpointed once; the quintile cut points come
    from one global sketch aggregate over it (no sort of all customers).  Recent buyers score high on recency; frequent and
    high-spending buyers score high on the other two.  ``rfm_cell`` joins the
    three digits, for example ``'545'``.
    """
    rfm = checkpointed(
        agg.customer_rfm(silver(spark, data_dir)).where(F.col("recency").isNotNull() & F.col("monetary").isNotNull())
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = rfm.select(
        F.struct(
            *[F.percentile_approx(c, probs, 10_000).alias(c) for c in ("recency", "frequency", "monetary")]
        ).alias("cuts")
    ).scalar()

    def above(c: str) -> Column:
        hits = [F.when(cuts[c][i] < F.col(c), 1).otherwise(0) for i in range(len(probs))]
        total = hits[0]
        for h in hits[1:]:
            total = total + h
        return total

    r_score = (F.lit(5) - above("recency")).cast("int")
    f_score = (F.lit(1) + above("frequency")).cast("int")
    m_score = (F.lit(1) + above("monetary")).cast("int")
    scored = rfm.select(
        "customer_id", "recency", "frequency", "monetary",
        r_score.alias("r_score"), f_score.alias("f_score"), m_score.alias("m_score"),
    )
    return scored.withColumn(
        "rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per country with the previous calendar month's revenue and the change.

    Lines roll up to one row per country and month before the window, so
    the largest country contributes one row per month.  A month without
    sales before it has NULL previous revenue and growth.
    """
    s = silver(spark, data_dir).where(F.col("invoice_date").isNotNull())
    monthly = s.groupBy("country", month_start(utc_date("invoice_date")).alias("month")).agg(
        agg.revenue().alias("revenue")
    )
    w = Window.partitionBy("country").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("revenue").over(w))
    out = monthly.select("country", "month", "revenue", prev_rev.alias("previous_revenue"))
    return out.select(
        "country",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        "revenue",
        "previous_revenue",
        F.try_divide(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")).alias("growth"),
    )


def hourly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines per UTC hour of invoice time and country, over all dated silver lines.

    The batch view of the watermarked hourly stream: the stream drops lines
    that arrive after their hour was finalized, this report keeps them all.
    """
    s = silver(spark, data_dir).where(F.col("invoice_date").isNotNull())
    return s.groupBy(utc_hour_start("invoice_date").alias("hour_start"), "country").agg(
        agg.revenue().alias("revenue"), agg.units().alias("units"), F.count("*").alias("lines")
    )


# ---------------------------------------------------------------- buying behaviour


def product_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Which products are bought together, with support, confidence and lift, for cross-selling and bundles."""
    return baskets.association_rules(basket_lines(bronze(spark, data_dir)), min_support)


def recommend_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The products that best go with what each customer bought and that it has never bought."""
    lines = checkpointed(silver(spark, data_dir).groupBy("customer_id", "invoice", "stock_code", "description").agg(F.count("*").alias("lines")))
    return baskets.recommendations(lines, baskets.association_rules(lines), n)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each returned line with the sale it most likely undoes, to see which sales come back and how soon."""
    return purchases.match_returns(prepare_lines(bronze(spark, data_dir)))


def customer_buying_spells(spark: SparkSession, data_dir: str, gap_days: int = 14) -> DataFrame:
    """Customers' purchases in spells, to see how often they return, after how long, and what each spell brings."""
    return purchases.buying_spells(silver(spark, data_dir), gap_days)


def customer_churn_risk(spark: SparkSession, data_dir: str, horizon_days: int = 90) -> DataFrame:
    """How likely each customer is to buy nothing for the next ``horizon_days``."""
    return churn.churn_risk(silver(spark, data_dir), horizon_days)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's prices over time, to review changes and look up the price at any date."""
    return purchases.price_history(silver(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for every combination of country, product and month with all subtotals."""
    return agg.sales_cube(silver(spark, data_dir))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog descriptions that differ by a typing error or two, to spot products entered twice."""
    catalog = agg.longest_per_key(silver(spark, data_dir)).select("stock_code", similar_texts.folded_text("description").alias("form"))
    codes = checkpointed(catalog.where(F.col("form") != "").groupBy("form").agg(F.min("stock_code").alias("code")))
    pairs = similar_texts.similar_pairs(codes, "form")
    return (
        pairs.join(codes.toDF("text", "stock_code"), "text").join(codes.toDF("similar_text", "similar_stock_code"), "similar_text")
        .select(F.col("text").alias("description"), F.col("similar_text").alias("similar_description"), "distance", "stock_code", "similar_stock_code")
    )


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's expected units in the coming week, with the error such forecasts have had, for restocking."""
    return demand.forecast_demand(silver(spark, data_dir))


# ---------------------------------------------------------------- for others to use


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sales days every night's load changed after they were reported, and from what revenue to what."""
    return restatements.sales_restatements(bronze(spark, data_dir))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as a star schema for dashboards and read it back."""
    run = new_run_dir(spark, "star_schema")
    write_parquet(silver(spark, data_dir), f"{run}/silver")
    return star.publish_star_schema(spark, f"{run}/silver", run)


def pseudonymise_customers(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write a copy of bronze for outside analysts, with stand-ins for the customer numbers.

    The same ``secret`` gives the same stand-ins.  Without one a new one is
    drawn and forgotten, so that nobody can trace them back.
    """
    path = f"{new_run_dir(spark, 'pseudonymised')}/lines"
    write_parquet(pseudonyms.pseudonymised(bronze(spark, data_dir), secret or secrets.token_hex(32)), path)
    return read_parquet(spark, path)
