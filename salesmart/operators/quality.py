"""Data-quality checks that report metric rows instead of printing text.

A report row is ``(table_name, metric, column_name, value)``.  Each table is
audited with one grouped scan: rows are grouped on all columns (NULL equal to
NULL) to get each distinct row's multiplicity ``n``, and every metric is a
weighted sum over those groups.  Checks that do not look for repeats count the
rows as they are, each once, so only their partial sums are shuffled.  A check whose column is absent reports NULL
("not checked") rather than 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns of an audit report.
METRIC_COLUMNS = ("table_name", "metric", "column_name", "value")


def _multiplicities(df: DataFrame) -> DataFrame:
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("__n"))


def _single_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("__n", F.lit(1))


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("__n"))), F.lit(0)).cast("bigint")


def _metric(table: str, metric: str, column: str | None, value: Column | None):
    return (table, metric, column, value)


def _report(grouped: DataFrame, specs) -> DataFrame:
    """Evaluate (table, metric, column, value-aggregate) specs in one aggregate and unpivot."""
    aggs = []
    for i, (_, _, _, value) in enumerate(specs):
        aggs.append((value if value is not None else F.lit(None).cast("bigint")).alias(f"v{i}"))
    row = grouped.agg(*aggs)
    parts = []
    for i, (table, metric, column, _) in enumerate(specs):
        col_sql = "CAST(NULL AS STRING)" if column is None else "'" + column.replace("'", "''") + "'"
        parts.append(f"'{table}', '{metric}', {col_sql}, CAST(v{i} AS BIGINT)")
    stack = ", ".join(parts)
    return row.selectExpr(f"stack({len(specs)}, {stack}) as (table_name, metric, column_name, value)")


def row_count_metric(table: str) -> tuple:
    return _metric(table, "row_count", None, F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint"))


def duplicate_groups_metric(table: str) -> tuple:
    """Distinct rows occurring more than once; a row present three times counts 1."""
    return _metric(table, "duplicate_groups", None, F.count_if(F.col("__n") > 1).cast("bigint"))


def duplicate_excess_metric(table: str) -> tuple:
    """Rows minus distinct rows; a row present three times counts 2."""
    return _metric(table, "duplicate_excess", None, F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint"))


def null_key_metric(df: DataFrame, table: str, col: str = "customer_id") -> tuple:
    """Rows whose key is NULL (NaN is not NULL); NULL when the column is absent."""
    value = _weighted(F.col(f"`{col}`").isNull()) if col in df.columns else None
    return _metric(table, "null_key_count", col, value)


def negative_metric(df: DataFrame, table: str, col: str = "quantity") -> tuple:
    """Rows strictly below zero; NULL when the column is absent."""
    value = _weighted(F.col(f"`{col}`") < 0) if col in df.columns else None
    return _metric(table, "negative_count", col, value)


def non_positive_metric(df: DataFrame, table: str, col: str = "AOV") -> tuple:
    """Rows at or below zero; NULL values are not counted."""
    value = _weighted(F.col(f"`{col}`") <= 0) if col in df.columns else None
    return _metric(table, "non_positive_count", col, value)


def null_metrics(df: DataFrame, table: str) -> list[tuple]:
    """NULL count of every column (NaN is not counted)."""
    return [_metric(table, "null_count", c, _weighted(F.col(f"`{c}`").isNull())) for c in df.columns]


def row_count(df: DataFrame, table_name: str = "table") -> DataFrame:
    return _report(_single_rows(df), [row_count_metric(table_name)])


def duplicate_groups(df: DataFrame, table_name: str = "table") -> DataFrame:
    return _report(_multiplicities(df), [duplicate_groups_metric(table_name)])


def duplicate_excess(df: DataFrame, table_name: str = "table") -> DataFrame:
    return _report(_multiplicities(df), [duplicate_excess_metric(table_name)])


def null_key_count(df: DataFrame, col: str = "customer_id", table_name: str = "table") -> DataFrame:
    return _report(_single_rows(df), [null_key_metric(df, table_name, col)])


def null_profile(df: DataFrame, table_name: str = "table") -> DataFrame:
    return _report(_single_rows(df), null_metrics(df, table_name))


def negative_count(df: DataFrame, col: str = "quantity", table_name: str = "table") -> DataFrame:
    return _report(_single_rows(df), [negative_metric(df, table_name, col)])


def non_positive_count(df: DataFrame, col: str = "AOV", table_name: str = "table") -> DataFrame:
    return _report(_single_rows(df), [non_positive_metric(df, table_name, col)])


def audit_silver(silver: DataFrame, table_name: str = "silver") -> DataFrame:
    """Rows, repeated-row groups, NULL customers and negative quantities of silver."""
    specs = [
        row_count_metric(table_name),
        duplicate_groups_metric(table_name),
        null_key_metric(silver, table_name, "customer_id"),
        negative_metric(silver, table_name, "quantity"),
    ]
    return _report(_multiplicities(silver), specs)


def audit_table(df: DataFrame, table_name: str, aov_column: str | None = None) -> DataFrame:
    """Rows, NULLs per column, excess repeats and (optionally) non-positive AOV of one gold table."""
    specs = [row_count_metric(table_name)] + null_metrics(df, table_name) + [duplicate_excess_metric(table_name)]
    if aov_column is not None:
        specs.append(non_positive_metric(df, table_name, aov_column))
    return _report(_multiplicities(df), specs)


def audit_gold(customers: DataFrame, business: DataFrame, products: DataFrame) -> DataFrame:
    """Audit report of the customer, business and product gold tables."""
    return (
        audit_table(customers, "customers")
        .unionByName(audit_table(business, "business", "AOV"))
        .unionByName(audit_table(products, "products"))
    )


def raw_quality_profile(bronze: DataFrame, table_name: str = "bronze") -> DataFrame:
    """Rows, repeats two ways, NULL customers, NULLs per column and negative quantities of bronze."""
    specs = [
        row_count_metric(table_name),
        duplicate_groups_metric(table_name),
        duplicate_excess_metric(table_name),
        null_key_metric(bronze, table_name, "customer_id"),
        *null_metrics(bronze, table_name),
        negative_metric(bronze, table_name, "quantity"),
    ]
    return _report(_multiplicities(bronze), specs)


def schema_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position (1-based), name and lower-case type name of each column."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# Landed bronze layout: business columns then load metadata.
EXPECTED_BRONZE_LAYOUT = (
    ("invoice", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "int"),
    ("invoice_date", "string"),
    ("price", "double"),
    ("customer_id", "double"),
    ("country", "string"),
    ("source_file", "string"),
    ("loaded_at", "timestamp"),
)


def schema_conformance_rows(actual: StructType, expected: Sequence[tuple[str, str]] = EXPECTED_BRONZE_LAYOUT) -> list[tuple]:
    """Compare column names (case-insensitively) and type names of a schema with a layout."""
    have = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in actual.fields}
    want = {n.lower(): (n, t.lower()) for n, t in expected}
    rows = []
    for key in list(want) + [k for k in have if k not in want]:
        exp = want.get(key)
        act = have.get(key)
        name = exp[0] if exp else act[0]
        e_type = exp[1] if exp else None
        a_type = act[1] if act else None
        if exp and act:
            status = "ok" if e_type == a_type else "type_changed"
        elif exp:
            status = "missing"
        else:
            status = "extra"
        rows.append((name, e_type, a_type, status))
    return rows


def schema_conformance(spark: SparkSession, df: DataFrame, expected: Sequence[tuple[str, str]] = EXPECTED_BRONZE_LAYOUT) -> DataFrame:
    """One row per column of the layout or the table: expected type, actual type and status."""
    return spark.createDataFrame(schema_conformance_rows(df.schema, expected), "column_name string, expected_type string, actual_type string, status string")


class SchemaConformanceError(ValueError):
    """The landed table does not have the expected layout."""


def require_conformance(df: DataFrame, expected: Sequence[tuple[str, str]] = EXPECTED_BRONZE_LAYOUT) -> None:
    """Raise :class:`SchemaConformanceError` unless every column conforms."""
    bad = [r for r in schema_conformance_rows(df.schema, expected) if r[3] != "ok"]
    if bad:
        detail = ", ".join(f"{n} ({s})" for n, _, _, s in bad)
        raise SchemaConformanceError(f"bronze does not match the expected layout: {detail}")
