"""Cleaning rules on hand-written lines, one rule at a time."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from fixtures import bronze_frame

from salesmart.operators import cleaning
from salesmart.operators.quality import require_conformance, SchemaConformanceError, schema_conformance_rows
from salesmart.streaming.jobs import silver_columns


def _silver_rows(spark, lines):
    return cleaning.clean_transactions(bronze_frame(spark, lines)).collect()


def test_mini_silver_has_nine_rows(spark):
    silver = cleaning.clean_transactions(bronze_frame(spark)).collect()
    assert len(silver) == 9
    padded = [r for r in silver if r.invoice == "1001" and r.stock_code == "A1"]
    # The padded copy survives the dedup and equals the first line after trimming.
    assert len(padded) == 2 and {r.description for r in padded} == {"RED MUG"}


def test_trim_removes_spaces_only(spark):
    lines = [
        ("1", "A", "\tTAB ", 1, "2021-01-01 10:00:00", 1.0, 1.0, "UK"),
        ("2", "A", "NBSP ", 1, "2021-01-01 10:00:00", 1.0, 1.0, "UK"),
        ("3", "A", "", 1, "2021-01-01 10:00:00", 1.0, 1.0, "UK"),
    ]
    got = {r.invoice: r.description for r in _silver_rows(spark, lines)}
    assert got == {"1": "\tTAB", "2": "NBSP ", "3": ""}


def test_nan_and_null_keys_are_dropped(spark):
    lines = [
        ("1", "A", "X", 1, "2021-01-01 10:00:00", 1.0, float("nan"), "UK"),
        ("2", "A", "X", 1, "2021-01-01 10:00:00", 1.0, None, "UK"),
        (None, "A", "X", 1, "2021-01-01 10:00:00", 1.0, 7.0, "UK"),
        ("4", "A", "X", 1, "2021-01-01 10:00:00", 1.0, 7.0, "UK"),
    ]
    assert [r.invoice for r in _silver_rows(spark, lines)] == ["4"]


@pytest.mark.parametrize(
    "text",
    ["12/1/2009 7:45", "2021-02-30 10:00:00", "2021-1-1 10:00:00", "2021-01-01T10:00:00", "01.02.2021 10:00",
     "2021-01-01 24:00:00", "2021-01-01 10:00:60", "2021-01-01 10:00:00 "],
)
def test_malformed_dates_become_null_and_rows_stay(spark, text):
    lines = [("1", "A", "X", 1, text, 1.0, 1.0, "UK")]
    rows = _silver_rows(spark, lines)
    assert len(rows) == 1 and rows[0].invoice_date is None


def test_strict_date_is_read_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = cleaning.clean_transactions(bronze_frame(spark, [("1", "A", "X", 1, "2021-03-01 23:30:00", 1.0, 1.0, "UK")]))
        micros = df.selectExpr("unix_micros(invoice_date) AS m").first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int((datetime(2021, 3, 1, 23, 30) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def test_streamed_lines_parse_each_date_once(spark):
    silver = silver_columns(bronze_frame(spark, [("1", "A", " X", 1, "2021-02-30 10:00:00", 1.0, 1.0, "UK"), ("2", "A", "X", 1, "2021-01-01 10:00:00", 1.0, 1.0, "UK")]))
    assert silver._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    got = {r.invoice: (r.invoice_date is None, r.landed_date, r.landed_description) for r in silver.collect()}
    assert got == {"1": (True, "2021-02-30 10:00:00", " X"), "2": (False, None, None)}


def test_quantity_text_is_converted_leniently(spark):
    df = spark.createDataFrame(
        [("1", "A", "X", q, "2021-01-01 10:00:00", 1.0, 1.0, "UK") for q in ["x", "2.7", "0.5", " 12 ", "-3", "3 x"]],
        "invoice string, stock_code string, description string, quantity string, invoice_date string, "
        "price double, customer_id double, country string",
    )
    got = sorted(r.quantity for r in cleaning.clean_transactions(df).collect())
    assert got == [2, 12]


def test_prices_are_not_filtered(spark):
    lines = [
        ("1", "A", "X", 1, "2021-01-01 10:00:00", 0.0, 1.0, "UK"),
        ("2", "A", "X", 1, "2021-01-01 10:00:00", -4.0, 1.0, "UK"),
        ("3", "A", "X", 1, "2021-01-01 10:00:00", None, 1.0, "UK"),
    ]
    assert len(_silver_rows(spark, lines)) == 3


def test_title_case_columns_are_accepted(spark):
    df = bronze_frame(spark).drop("source_file", "loaded_at")
    titled = df.toDF("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country")
    assert sorted(map(tuple, cleaning.clean_transactions(titled).collect())) == sorted(
        map(tuple, cleaning.clean_transactions(df).collect())
    )


def test_cleaning_funnel_counts_each_step(spark):
    rows = {r.stage: r.rows for r in cleaning.cleaning_funnel(bronze_frame(spark)).collect()}
    assert rows == {"bronze": 14, "distinct": 13, "with_keys": 11, "positive_quantity": 9, "null_date": 0}


def test_empty_bronze_gives_empty_silver(spark):
    assert cleaning.clean_transactions(bronze_frame(spark, [])).count() == 0


def test_schema_conformance_statuses(spark):
    df = bronze_frame(spark).drop("loaded_at")
    df = df.withColumn("quantity", df["quantity"].cast("string")).withColumn("Extra", df["price"])
    rows = {r[0]: r[3] for r in schema_conformance_rows(df.schema)}
    assert rows["loaded_at"] == "missing"
    assert rows["quantity"] == "type_changed"
    assert rows["Extra"] == "extra"
    assert rows["invoice"] == "ok"
    with pytest.raises(SchemaConformanceError):
        require_conformance(df)
    require_conformance(bronze_frame(spark))


def test_nan_price_is_kept(spark):
    rows = _silver_rows(spark, [("1", "A", "X", 1, "2021-01-01 10:00:00", float("nan"), 1.0, "UK")])
    assert len(rows) == 1 and math.isnan(rows[0].price)


def test_country_folding_strips_all_surrounding_white_space(spark):
    from salesmart.functions.columns import fold_text

    df = spark.createDataFrame([("France",), ("\tfrance ",), ("FRANCE ",), ("Fr ance",)], "country string")
    got = [r[0] for r in df.select(fold_text("country")).collect()]
    assert got == ["france", "france", "france", "fr ance"]
