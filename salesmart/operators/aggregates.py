"""Aggregation operators over silver invoice lines.

Each measure is a ``Column`` builder so that several measures share one
``groupBy``: one shuffle per grain, with map-side partial aggregation, which
also absorbs hot keys (one wholesale customer or one postage code can carry a
large share of all lines without overloading a task).  Distinct counts are
exact unless a function says otherwise; Spark plans them with an expand step
keyed on the distinct value, so they too stay skew-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import (
    average_order_value,
    line_amount,
    longest_text_rank,
    utc_date,
)

# Column names of the KPI measures in report tables (lower case) and gold tables (title case).
KPI_NAMES = ("revenue", "sales_volume", "order_count", "customer_count", "aov")
GOLD_KPI_NAMES = ("Revenue", "SalesVolume", "OrderCount", "CustomerCount", "AOV")


def revenue(quantity: str = "quantity", price: str = "price") -> Column:
    """Gross revenue: sum of quantity times price (NULL amounts are skipped)."""
    return F.sum(line_amount(quantity, price))


def units(quantity: str = "quantity") -> Column:
    return F.sum(quantity).cast("bigint")


def distinct_count(col: str, approximate: bool = False, rsd: float = 0.02) -> Column:
    """Distinct non-NULL values; a HyperLogLog++ sketch when ``approximate``.

    ``rsd`` is the target relative standard deviation.  The sketch size grows
    fast as it shrinks (about 21 KB per group at 0.01, 3 KB at 0.02, 1.7 KB at
    0.03), so fine-grained groupings want a larger value.
    """
    if approximate:
        return F.approx_count_distinct(col, rsd).cast("bigint")
    return F.count_distinct(F.col(col)).cast("bigint")


def sales_kpis(
    silver: DataFrame,
    by: Sequence[Column | str],
    names: Sequence[str] = KPI_NAMES,
    approximate: bool = False,
    extra: Sequence[Column] = (),
    rsd: float = 0.02,
) -> DataFrame:
    """Revenue, units, distinct orders and customers and average order value per group.

    Distinct counts are computed at this grain from the lines, never summed
    from a finer grain.  With ``approximate`` they come from HyperLogLog++
    sketches with relative standard deviation ``rsd``, which avoids the
    distinct expand and merges map-side.
    """
    rev, vol, orders, customers, aov = names
    grouped = silver.groupBy(*by).agg(
        revenue().alias(rev),
        units().alias(vol),
        distinct_count("invoice", approximate, rsd).alias(orders),
        distinct_count("customer_id", approximate, rsd).alias(customers),
        *extra,
    )
    return grouped.withColumn(aov, average_order_value(rev, orders))


def sales_cube(silver: DataFrame) -> DataFrame:
    """KPIs for every combination of country, product and month and every subtotal, from one scan.

    ``by_country``, ``by_product`` and ``by_month`` say which of them a row is
    about; the others are summed over and NULL.  A NULL month of a row by month
    stands for undated lines.  Distinct counts are taken at every level.
    """
    kept = {"country": "by_country", "stock_code": "by_product", "month": "by_month"}
    lines = silver.withColumn("month", F.trunc(utc_date("invoice_date"), "month"))
    # Lines that count alike at every level are added up before they are repeated for each of them.
    lines = lines.groupBy(*kept, "invoice", "customer_id").agg(revenue().alias("amount"), units().alias("units"))
    cube = lines.cube(*kept).agg(
        F.sum("amount").alias("revenue"), F.sum("units").alias("sales_volume"), distinct_count("invoice").alias("order_count"),
        distinct_count("customer_id").alias("customer_count"), *((F.grouping(c) == 0).alias(flag) for c, flag in kept.items()),
    )
    return cube.select(*kept.values(), *kept, *KPI_NAMES[:-1], average_order_value("revenue", "order_count").alias("aov"))


def reference_date(silver: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """One-row frame holding the latest non-NULL timestamp: the recency anchor."""
    return silver.agg(F.max(ts).alias("anchor"))


def customer_recency(silver: DataFrame, key: str = "customer_id", as_of: datetime | None = None) -> DataFrame:
    """Calendar days from each customer's latest purchase to the anchor (``as_of`` or the latest line)."""
    return customer_rfm(silver, as_of, key).select(key, "recency")


def customer_frequency(silver: DataFrame, key: str = "customer_id") -> DataFrame:
    """Number of silver lines (not invoices) per customer."""
    return silver.groupBy(key).agg(F.count("*").alias("frequency"))


def customer_monetary(silver: DataFrame, key: str = "customer_id") -> DataFrame:
    """Total spend per customer."""
    return silver.groupBy(key).agg(revenue().alias("monetary"))


def sales_totals(silver: DataFrame, by: Sequence[Column | str] = ("invoice_date", "country")) -> DataFrame:
    """Revenue and units per group."""
    return silver.groupBy(*by).agg(revenue().alias("revenue"), units().alias("sales_volume"))


def sales_distinct_counts(silver: DataFrame, by: Sequence[Column | str] = ("invoice_date", "country")) -> DataFrame:
    """Exact distinct orders and customers per group."""
    return silver.groupBy(*by).agg(
        distinct_count("invoice").alias("order_count"), distinct_count("customer_id").alias("customer_count")
    )


def customer_totals(silver: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer: latest invoice time, lines (frequency) and spend (monetary)."""
    return silver.groupBy(key).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("*").alias("frequency"),
        revenue().alias("monetary"),
    )


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the UTC date of ``start`` to that of ``end``."""
    return F.datediff(utc_date(end), utc_date(start))


def customer_rfm(silver: DataFrame, as_of: datetime | None = None, key: str = "customer_id") -> DataFrame:
    """Recency, frequency and monetary value per customer.

    Recency counts calendar days from the customer's latest purchase to the
    anchor: ``as_of`` when given (and only lines up to it count), else the
    latest invoice time in silver.  The anchor is a scalar subquery, computed
    once as a global aggregate with map-side partials (Catalyst reduces it to
    a narrow scan of the columns it needs, since a maximum ignores repeats),
    so no per-customer row passes through one task or the driver.  A
    customer with no dated line has NULL recency.
    """
    if as_of is not None:
        instant = as_of if as_of.tzinfo is not None else as_of.replace(tzinfo=timezone.utc)
        cutoff = F.lit(instant).cast("timestamp")
        lines = silver.where(F.col("invoice_date") <= cutoff)
        totals = customer_totals(lines, key)
        anchor = cutoff
    else:
        totals = customer_totals(silver, key)
        anchor = silver.select(F.max("invoice_date")).scalar()
    return totals.select(
        key,
        days_between(F.col("last_purchase"), anchor).alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary"),
    )


def customer_rfm_month_ends(silver: DataFrame, key: str = "customer_id") -> DataFrame:
    """Each customer's RFM as it stood at every month end since its first purchase.

    Lines are first rolled up per customer and month, so the hottest
    customer contributes one row per month.  A running window over those
    rows gives cumulative frequency, spend and latest purchase; each monthly
    state is then repeated for the month ends until the customer's next
    active month (or the last month of the data).
    """
    dated = silver.where(F.col("invoice_date").isNotNull()).withColumn("month", F.trunc(utc_date("invoice_date"), "month"))
    monthly = dated.groupBy(key, "month").agg(
        F.count("*").alias("n"), revenue().alias("amount"), F.max("invoice_date").alias("latest")
    )
    last_month = monthly.select(F.max("month")).scalar()
    w = Window.partitionBy(key).orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = monthly.select(
        key,
        "month",
        F.sum("n").over(running).alias("frequency"),
        F.sum("amount").over(running).alias("monetary"),
        F.max("latest").over(running).alias("latest"),
        F.coalesce(F.add_months(F.lead("month").over(w), -1), last_month).alias("until"),
    )
    expanded = states.select(
        key,
        F.explode(F.sequence(F.col("month"), F.col("until"), F.expr("INTERVAL 1 MONTH"))).alias("m"),
        "frequency",
        "monetary",
        "latest",
    )
    month_end = F.last_day("m")
    return expanded.select(
        month_end.alias("month_end"),
        key,
        F.datediff(month_end, utc_date("latest")).alias("recency"),
        F.col("frequency").cast("bigint"),
        "monetary",
    )


def distinct_values(df: DataFrame, cols: Sequence[str] = ("stock_code", "description")) -> DataFrame:
    return df.select(*cols).distinct()


def longest_per_key(df: DataFrame, key: str = "stock_code", text: str = "description", out: str | None = None) -> DataFrame:
    """One row per key with its longest text; ties go to the smaller string.

    ``min`` over a (negative length, text) struct is a declarative aggregate
    with map-side partial aggregation: one shuffle and no global sort.  The
    text is NULL only when every text of the key is NULL.
    """
    return df.groupBy(key).agg(F.min(longest_text_rank(text))["text"].alias(out or text))


def description_pairs(silver: DataFrame) -> DataFrame:
    """Distinct (stock_code, description) pairs with the number of silver lines carrying each."""
    return silver.groupBy("stock_code", "description").agg(F.count("*").alias("lines"))


def catalog_conflicts(silver: DataFrame) -> DataFrame:
    """Codes with two or more distinct descriptions, the kept description and its lines.

    Works on the pair counts, so each code's rows are already collapsed to
    one per description before the second grouping.
    """
    pairs = description_pairs(silver)
    rank = longest_text_rank("description")
    per_code = pairs.groupBy("stock_code").agg(
        F.count("description").alias("variants"),
        F.min(rank)["text"].alias("kept"),
        F.min_by("lines", rank).alias("kept_lines"),
    )
    return per_code.where(F.col("variants") >= 2).select(
        "stock_code", F.col("variants").cast("bigint"), "kept", F.col("kept_lines").cast("bigint")
    )


def invoice_totals(silver: DataFrame) -> DataFrame:
    """One row per invoice: customer, earliest time, country, lines, units, amount and products."""
    return silver.groupBy("invoice").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.min("country").alias("country"),
        F.count("*").alias("lines"),
        units().alias("items"),
        revenue().alias("amount"),
        distinct_count("stock_code").alias("products"),
    )


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from a mergeable sketch: rank error at most n / accuracy."""
    probs = list(probabilities)
    q = df.where(F.col(col).isNotNull()).agg(F.percentile_approx(col, probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probability"), F.col("q").alias("value"))
    return q.select(F.inline(pairs)).select(
        F.col("probability").cast("double"), F.col("value").cast("double")
    )
