"""Incremental versions of the ingest, cleaning and KPI jobs.

Every job reads a folder of Parquet files as a stream, processes the files
in arrival order and keeps its progress in a checkpoint folder, so a
stop and restart resumes after the last committed batch without loss or
doubles:

* bronze appends go to Spark's Parquet file sink, whose commit log makes each
  batch land exactly once (readers only see committed files);
* the silver stream's new lines and the aggregates' changed groups are
  written per batch into ``epoch=<id>`` folders that are published once, also
  if a batch is replayed (:mod:`changelog`); aggregates run in update mode with their
  state in the state store, and exact distinct counts come from per-pair
  dedups, so no state row holds a whole group.

The streams chain like the batch layers: landed lines feed the silver
stream, and the gold streams (KPIs, RFM, hourly sales) read the lines the
silver stream appends.  Cleaning keeps the batch job's rules.  Its dedup
remembers every distinct line for as long as the query lives, because a
repeated line must be dropped however late it arrives; the key and quantity
filters run before the dedup, as in the batch plan, so only candidate silver
lines are remembered.  The silver table itself, kept by month, is that memory:
a batch of any size is compared with it in one grouping and written once.  The
state of the aggregates is kept on disk (RocksDB), so it may outgrow the
executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.columns import (
    add_calendar_parts,
    average_order_value,
    line_amount,
    month_of,
    not_missing,
    strict_timestamp,
    utc_date,
    year_of,
)
from salesmart.operators.aggregates import days_between
from salesmart.operators.cleaning import BUSINESS_COLUMNS
from salesmart.plans.gold import BUSINESS_COLUMNS as GOLD_BUSINESS_COLUMNS
from salesmart.plans.gold import current_segments
from salesmart.sources import csv_lines
from salesmart.streaming import changelog

# Schema of landed invoice lines (typed bronze).
BRONZE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, invoice_date string, "
    "price double, customer_id double, country string, source_file string, loaded_at timestamp"
)
# Schema of landed raw CSV export lines.
CSV_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
# Schema of silver lines written by the cleaning stream.
SILVER_SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, invoice_date timestamp, "
    "price double, customer_id double, country string"
)
# What a silver line looked like when it landed, where cleaning changed more than its types; else NULL.
LANDED_SCHEMA = "landed_description string, landed_date string"

# Where streams keep their state unless the session says otherwise: on disk, with a bounded cache in memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_landing(spark: SparkSession, path: str, schema: str = BRONZE_SCHEMA, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Set :data:`STATE_STORE` for the queries started meanwhile; a query keeps the settings it started with."""
    added = {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, "") == ""}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _start(stream: DataFrame, writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_on_disk(stream.sparkSession):
        return writer.start(path) if path else writer.start()


def ingest_bronze(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every landed line to bronze unchanged."""
    src = read_landing(spark, landing, BRONZE_SCHEMA, max_files)
    return _start(src, src.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, bronze_path)


def ingest_csv(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
               max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse landed CSV export lines into bronze with the fixed bronze schema.

    Parsing is per line (header and blank lines are recognised on their
    own), so the stream needs no state.
    """
    src = read_landing(spark, landing, CSV_LINE_SCHEMA, max_files)
    parsed = csv_lines.parse_invoice_lines(src)
    return _start(parsed, parsed.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, bronze_path)


def candidate_lines(lines: DataFrame) -> DataFrame:
    """The business columns of the lines that may reach silver."""
    return lines.select(*BUSINESS_COLUMNS).where(
        not_missing("customer_id") & F.col("invoice").isNotNull() & (F.col("quantity") > 0)
    )


def silver_columns(lines: DataFrame) -> DataFrame:
    """Apply the trim, date parse and casts of the cleaning job, losing no difference between two landed lines.

    Lines that differ only in padding or in an unreadable date stay apart by
    :data:`LANDED_SCHEMA`.  A readable date has one spelling, so its text is not kept.
    """
    trimmed = F.trim("description")
    cleaned = lines.select(
        "invoice",
        "stock_code",
        trimmed.alias("description"),
        F.col("quantity").cast("int").alias("quantity"),
        strict_timestamp("invoice_date").alias("invoice_date"),
        "price",
        "customer_id",
        "country",
        F.when(F.col("description") != trimmed, F.col("description")).alias("landed_description"),
        F.col("invoice_date").alias("landed_date"),
    )
    # From the parsed column, so that a date is parsed once.
    return cleaned.withColumn("landed_date", F.when(F.col("invoice_date").isNull(), F.col("landed_date")))


def new_silver_lines(lines: DataFrame, silver_path: str, epoch_id: int) -> DataFrame:
    """One silver line, with its month, for each candidate line of a batch that no earlier batch had.

    Copies of a line share its date, so only the months of silver that this
    batch has lines of are read, however long the stream has run.  Earlier lines
    and new ones are grouped together: copies combine map-side, and one shuffle does it.
    """
    spark = lines.sparkSession
    # Dates that only look like one of these months do no harm: a month too many is read.
    written = F.concat(F.substring("invoice_date", 1, 4), F.substring("invoice_date", 6, 2)).try_cast("int")
    written = lines.select(F.when((written % 100).between(1, 12), written).alias("month")).distinct()
    lines = silver_columns(lines)
    columns = lines.columns
    lines = lines.withColumn(changelog.MONTH, F.coalesce(year_of("invoice_date") * 100 + month_of("invoice_date"), F.lit(0)))
    if not changelog.exists(spark, silver_path):
        return lines.distinct()
    months = {0, *(r["month"] or 0 for r in written.collect())}
    earlier = spark.read.schema(f"{SILVER_SCHEMA}, {LANDED_SCHEMA}, {changelog.MONTH} int, {changelog.EPOCH} bigint").parquet(silver_path)
    earlier = earlier.where((F.col(changelog.EPOCH) < epoch_id) & F.col(changelog.MONTH).isin(months)).drop(changelog.EPOCH)
    both = lines.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    return both.groupBy(*columns, changelog.MONTH).agg(F.min("new").alias("new")).where("new").drop("new")


def clean_transactions(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain silver by appending each batch's new cleaned lines.

    Each batch's new lines go to their own ``epoch=<id>`` folder under
    ``silver_path`` (published once, also if the batch is replayed), so the table is
    the union of the folders; read it with :func:`read_silver`.
    """
    write = changelog.epoch_writer(silver_path)

    def append_new(batch: DataFrame, epoch_id: int) -> None:
        write(new_silver_lines(batch, silver_path, epoch_id), epoch_id)

    lines = candidate_lines(read_landing(spark, landing, BRONZE_SCHEMA, max_files))
    return _start(lines, lines.writeStream.foreachBatch(append_new), checkpoint, available_now)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver table maintained by :func:`clean_transactions`."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).drop(changelog.EPOCH, changelog.MONTH)


def read_silver_stream(spark: SparkSession, silver_path: str, max_files: int | None = None) -> DataFrame:
    """Stream the lines that :func:`clean_transactions` appends, oldest batch first.

    Every line arrives once, already deduplicated across all batches, so the
    gold streams reading it need no dedup of their own.
    """
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(silver_path)


def kpi_stream(silver: DataFrame, keys: Sequence[tuple[str, object]], names: Sequence[str]) -> DataFrame:
    """Streaming revenue, units and exact distinct orders and customers per group.

    Structured Streaming has no distinct aggregate, and keeping each group's
    set of invoices in one state row would make a busy group (one day of the
    largest country) huge.  Instead two extra dedups remember each (group,
    invoice) and (group, customer) pair once; their first appearances count
    1 in a union with the lines, and one additive aggregate sums everything.
    Every state row stays small, whatever the size of a group.
    """
    rev, vol, orders, customers = names
    key_cols = [F.col(c) if isinstance(c, str) else c for _, c in keys]
    key_names = [n for n, _ in keys]
    keyed = silver.select(
        *[c.alias(n) for n, c in zip(key_names, key_cols)], "invoice", "customer_id", "quantity",
        line_amount().alias("amount"),
    )
    no_amount = F.lit(None).cast("double")
    no_units = F.lit(None).cast("bigint")
    first_orders = keyed.dropDuplicates([*key_names, "invoice"]).select(
        *key_names, F.lit(1).alias("o"), F.lit(0).alias("c"), no_amount.alias("a"), no_units.alias("q")
    )
    first_customers = keyed.dropDuplicates([*key_names, "invoice", "customer_id"]).dropDuplicates([*key_names, "customer_id"]).select(
        *key_names, F.lit(0).alias("o"), F.lit(1).alias("c"), no_amount.alias("a"), no_units.alias("q")
    )
    lines = keyed.select(
        *key_names, F.lit(0).alias("o"), F.lit(0).alias("c"), F.col("amount").alias("a"),
        F.col("quantity").cast("bigint").alias("q"),
    )
    merged = first_orders.unionByName(first_customers).unionByName(lines)
    return merged.groupBy(*key_names).agg(
        F.sum("a").alias(rev),
        F.sum("q").cast("bigint").alias(vol),
        F.sum("o").cast("bigint").alias(orders),
        F.sum("c").cast("bigint").alias(customers),
    )


def business_performance(spark: SparkSession, silver_path: str, table_path: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the gold KPIs per invoice timestamp and country current, from the silver stream.

    A late line updates its group; each batch writes the changed groups to
    the changelog at ``table_path``.
    """
    silver = read_silver_stream(spark, silver_path, max_files)
    grouped = kpi_stream(
        silver, [("InvoiceDate", "invoice_date"), ("Country", "country")],
        ("Revenue", "SalesVolume", "OrderCount", "CustomerCount"),
    )
    shaped = add_calendar_parts(grouped.withColumn("AOV", average_order_value("Revenue", "OrderCount")), "InvoiceDate")
    out = shaped.select(*GOLD_BUSINESS_COLUMNS)
    return _start(out, out.writeStream.outputMode("update").foreachBatch(changelog.epoch_writer(table_path)), checkpoint, available_now)


def sales_by_day_country(spark: SparkSession, silver_path: str, table_path: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep daily per-country KPIs current from the silver stream; late lines update the day of their invoice."""
    silver = read_silver_stream(spark, silver_path, max_files)
    grouped = kpi_stream(
        silver, [("sales_date", utc_date("invoice_date")), ("country", "country")],
        ("revenue", "sales_volume", "order_count", "customer_count"),
    )
    out = grouped.withColumn("aov", average_order_value("revenue", "order_count"))
    return _start(out, out.writeStream.outputMode("update").foreachBatch(changelog.epoch_writer(table_path)), checkpoint, available_now)


def customer_totals(spark: SparkSession, silver_path: str, table_path: str, checkpoint: str,
                    max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each customer's lines, spend and latest purchase current, from the silver stream."""
    silver = read_silver_stream(spark, silver_path, max_files)
    grouped = silver.groupBy("customer_id").agg(
        F.count("*").alias("frequency"),
        F.sum(line_amount()).alias("monetary"),
        F.max("invoice_date").alias("last_purchase"),
    )
    return _start(grouped, grouped.writeStream.outputMode("update").foreachBatch(changelog.epoch_writer(table_path)), checkpoint, available_now)


def customer_rfm_view(spark: SparkSession, table_path: str) -> DataFrame:
    """Current RFM per customer: recency against the latest purchase seen so far."""
    totals = changelog.current_rows(spark, table_path, ["customer_id"])
    anchor = totals.select(F.max("last_purchase")).scalar()
    return totals.select(
        "customer_id",
        days_between(F.col("last_purchase"), anchor).alias("recency"),
        F.col("frequency").cast("bigint"),
        "monetary",
    )


def segment_view(spark: SparkSession, table_path: str, centres: DataFrame) -> DataFrame:
    """Every customer's segment as of the last batch, from the totals that :func:`customer_totals` keeps.

    The reference date and the standardization follow from all lines so far, so
    a batch may move any customer; scores are therefore worked out when read.
    """
    return current_segments(customer_rfm_view(spark, table_path), centres)


def late_lines_by_file(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Monitor landed files: total, late and unparsed lines and the worst delay, per file."""
    src = read_landing(spark, landing, BRONZE_SCHEMA, max_files)
    parsed = strict_timestamp("invoice_date")
    delay = F.datediff(utc_date("loaded_at"), utc_date(parsed))
    grouped = src.groupBy("source_file").agg(
        F.count("*").alias("total_lines"),
        F.count_if(delay > 1).alias("late_lines"),
        F.count_if(parsed.isNull()).alias("unparsed_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return _start(grouped, grouped.writeStream.outputMode("update").foreachBatch(changelog.epoch_writer(table_path)), checkpoint, available_now)


def hourly_sales_watermarked(spark: SparkSession, silver_path: str, out_path: str, checkpoint: str,
                             lateness: str = "2 days", max_files: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Hourly revenue per country by invoice time, final once the watermark passes the hour.

    Reads the lines that :func:`clean_transactions` appends to ``silver_path``.  The watermark trails the latest invoice
    time seen by ``lateness``; a line arriving after its hour was finalized
    is dropped.  Each finalized hour is appended once.
    """
    lines = read_silver_stream(spark, silver_path, max_files).where(F.col("invoice_date").isNotNull())
    hourly = (
        lines.withWatermark("invoice_date", lateness)
        .groupBy(F.window("invoice_date", "1 hour").alias("hour"), "country")
        .agg(
            F.sum(line_amount()).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count("*").alias("lines"),
        )
    )
    out = hourly.select(F.col("hour.start").alias("hour_start"), "country", "revenue", "units", "lines")
    return _start(out, out.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, out_path)
