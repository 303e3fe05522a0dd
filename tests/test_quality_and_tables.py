"""Audit metrics and table sinks."""

from __future__ import annotations

import pytest
from fixtures import bronze_frame

from salesmart.operators import quality
from salesmart.operators.cleaning import clean_transactions
from salesmart.plans import gold, jobs
from salesmart.sources.tables import (
    SchemaMismatchError,
    SelfOverwriteError,
    overwrite_table,
    read_table,
    replace_table,
    write_parquet,
)


def _metrics(df):
    return {(r.table_name, r.metric, r.column_name): r.value for r in df.collect()}


def test_audit_silver_on_mini(spark):
    m = _metrics(quality.audit_silver(clean_transactions(bronze_frame(spark))))
    assert m == {
        ("silver", "row_count", None): 9,
        ("silver", "duplicate_groups", None): 1,
        ("silver", "null_key_count", "customer_id"): 0,
        ("silver", "negative_count", "quantity"): 0,
    }


def test_repeats_two_ways(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(2, "b")], "k int, v string")
    assert quality.duplicate_groups(df).first().value == 1
    assert quality.duplicate_excess(df).first().value == 2


def test_absent_column_is_not_checked(spark):
    df = spark.createDataFrame([(1,)], "k int")
    assert quality.null_key_count(df, "customer_id").first().value is None
    assert quality.negative_count(df, "quantity").first().value is None


def test_nan_is_not_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "customer_id double")
    assert quality.null_key_count(df).first().value == 1


def test_audit_gold_on_mini(spark):
    silver = clean_transactions(bronze_frame(spark))
    m = _metrics(quality.audit_gold(gold.customer_features(silver), gold.business_performance(silver), gold.product_catalog(silver)))
    assert m[("customers", "row_count", None)] == 5
    assert m[("business", "row_count", None)] == 6
    assert m[("products", "row_count", None)] == 5
    assert m[("business", "non_positive_count", "AOV")] == 2
    assert m[("products", "null_count", "Description")] == 1
    assert all(v == 0 for k, v in m.items() if k[1] == "duplicate_excess")
    assert sum(v for k, v in m.items() if k[1] == "null_count") == 1


def test_empty_table_audits_zero(spark):
    m = _metrics(quality.audit_silver(clean_transactions(bronze_frame(spark, []))))
    assert all(v == 0 for v in m.values())


def test_overwrite_keeps_schema(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    overwrite_table(df, path)
    with pytest.raises(SchemaMismatchError):
        overwrite_table(df.withColumn("extra", df.k), path)
    assert read_table(spark, path).collect() == [(1, "a")]
    overwrite_table(spark.createDataFrame([(2,)], "k int"), path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(2, None)]
    replace_table(df.withColumn("extra", df.k), f"{scratch_dir}/t")
    assert read_table(spark, path).columns == ["k", "v", "extra"]


def test_refuses_to_overwrite_its_own_input(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_parquet(spark.createDataFrame([(1,)], "k int"), path)
    with pytest.raises(SelfOverwriteError):
        write_parquet(spark.read.parquet(path), path)


def test_missing_bronze_path_raises(spark, scratch_dir):
    with pytest.raises(Exception):
        jobs.clean(spark, f"{scratch_dir}/absent", f"{scratch_dir}/silver")


def test_full_refresh_twice_gives_equal_tables(spark, scratch_dir):
    bronze = f"{scratch_dir}/bronze"
    write_parquet(bronze_frame(spark), bronze)
    root = f"{scratch_dir}/root"
    first = {r.table_name: r.rows for r in jobs.full_refresh(spark, bronze, root).collect()}
    snapshot = {t: sorted(map(tuple, spark.read.parquet(f"{root}/{t}").collect())) for t in jobs.REFRESH_TABLES}
    second = {r.table_name: r.rows for r in jobs.full_refresh(spark, bronze, root).collect()}
    again = {t: sorted(map(tuple, spark.read.parquet(f"{root}/{t}").collect())) for t in jobs.REFRESH_TABLES}
    assert first == second == {
        "silver": 9, "customers": 5, "business": 6, "products": 5, "segments": 5, "audit_silver": 4, "audit_gold": 27,
    }
    assert snapshot == again


def test_failed_step_stops_later_steps(spark, scratch_dir):
    bronze = f"{scratch_dir}/bronze"
    # Every customer lacks a price, so the feature step fails.
    lines = [("1", "A", "X", 1, "2021-01-01 10:00:00", None, 1.0, "UK")]
    write_parquet(bronze_frame(spark, lines), bronze)
    root = f"{scratch_dir}/root"
    with pytest.raises(Exception):
        jobs.full_refresh(spark, bronze, root)
    from pathlib import Path

    assert Path(f"{root}/silver").exists()
    assert not Path(f"{root}/customers").exists() and not Path(f"{root}/segments").exists()


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (None, "a", None)], "a int, b string, c double")
    got = {r.column_name: r.value for r in quality.null_profile(df, "t").collect()}
    assert got == {"a": 1, "b": 1, "c": 1}


def test_simple_counts_do_not_shuffle_rows(spark):
    df = spark.createDataFrame([(1.0, -1, 0.0), (None, 2, 3.0), (None, 2, 3.0)], "customer_id double, quantity int, AOV double")
    checks = {quality.row_count: [3], quality.null_key_count: [2], quality.negative_count: [1], quality.non_positive_count: [1], quality.null_profile: [2, 0, 0]}
    for check, values in checks.items():
        report = check(df)
        assert [r.value for r in report.collect()] == values
        assert "hashpartitioning" not in report._jdf.queryExecution().executedPlan().toString()
        assert all(r.value == 0 for r in check(df.limit(0)).collect())


def test_distinct_pairs_and_csv_round_trip(spark, scratch_dir):
    from salesmart.operators.aggregates import distinct_values
    from salesmart.sources.tables import read_csv

    silver = clean_transactions(bronze_frame(spark))
    pairs = sorted(map(tuple, distinct_values(silver).collect()), key=repr)
    assert ("A1", "RED MUG") in pairs and ("C3", None) in pairs and len(pairs) == len(set(pairs))
    path = f"{scratch_dir}/csv"
    silver.select("invoice", "quantity", "price").write.option("header", True).csv(path)
    typed = read_csv(spark, path)
    assert dict(typed.dtypes) == {"invoice": "int", "quantity": "int", "price": "double"}
    given = read_csv(spark, path, "invoice string, quantity int, price double")
    assert sorted(map(tuple, given.collect())) == sorted(map(tuple, silver.select("invoice", "quantity", "price").collect()))


def test_failed_overwrite_keeps_the_table(spark, scratch_dir):
    from pyspark.sql import functions as F

    from salesmart.sources.tables import write_parquet

    path = f"{scratch_dir}/kept"
    write_parquet(spark.range(10), path)
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("long").alias("id"))
    for write in (write_parquet, overwrite_table, replace_table):
        with pytest.raises(Exception, match="broken row"):
            write(broken, path)
        assert spark.read.parquet(path).count() == 10
    write_parquet(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_time_followed_by_a_line_break_is_null(spark):
    from salesmart.functions.columns import strict_timestamp

    df = spark.createDataFrame([("2021-01-01 10:00:00\n",), ("2021-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(strict_timestamp("t")).collect()] == [True, False]


def test_tables_are_read_in_small_splits_unless_the_session_says_otherwise(spark):
    from conftest import data_root

    from salesmart.sources import tables

    key, folder = "spark.sql.files.maxPartitionBytes", str(data_root() / "sf0.001")
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        tables.load_table(spark, folder, "invoice_lines")
        assert spark.conf.get(key) == tables.SPLIT_BYTES
        spark.conf.set(key, "64m")
        tables.read_parquet(spark, tables.table_path(folder, "invoice_lines"))
        assert spark.conf.get(key) == "64m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_shuffles_start_with_more_parts_for_larger_tables(spark, monkeypatch):
    from conftest import data_root

    from salesmart.sources import tables

    key, folder = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(data_root() / "sf0.001")
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        tables.load_table(spark, folder, "invoice_lines")
        assert spark.conf.get(key, None) is None
        size = (data_root() / "sf0.001" / "invoice_lines.parquet").stat().st_size
        for parts in (50, 100, 20):
            monkeypatch.setattr(tables, "PART_BYTES", size // parts)
            tables.load_table(spark, folder, "invoice_lines")
            assert int(spark.conf.get(key)) >= parts
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
