"""Reports without an exact answer, checked against exact versions of themselves."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from salesmart.operators import aggregates as agg
from salesmart.plans import gold, reports


@pytest.fixture(scope="module")
def data_dir():
    return str(data_root() / "sf0.01")


def _close(approx, exact):
    return abs(approx - exact) <= 1 if exact < 10 else abs(approx - exact) <= 0.1 * exact


def test_approx_business_counts_are_close(spark, data_dir):
    keys = ["InvoiceDate", "Country"]
    exact = {tuple(r[k] for k in keys): r for r in gold.business_performance(reports.silver(spark, data_dir)).collect()}
    approx = reports.approx_business_performance(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[k] for k in keys)]
        assert r.Revenue == pytest.approx(e.Revenue) and r.SalesVolume == e.SalesVolume
        assert _close(r.OrderCount, e.OrderCount) and _close(r.CustomerCount, e.CustomerCount)
        assert r.AOV == pytest.approx(r.Revenue / r.OrderCount)


def test_approx_customers_by_country_month(spark, data_dir):
    s = reports.silver(spark, data_dir)
    exact = {
        (r.year, r.month, r.country): r
        for r in s.groupBy(
            F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "country"
        ).agg(F.count("*").alias("lines"), F.count_distinct("customer_id").alias("customers")).collect()
    }
    approx = reports.approx_customers_by_country_month(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.year, r.month, r.country)]
        assert r.lines == e.lines and _close(r.customers, e.customers)


def _check_quantiles(rows, values):
    values = sorted(values)
    n = len(values)
    for r in rows:
        target = math.ceil(r.probability * n)
        # Money sums may differ in the last bits between runs, so values match within a tolerance.
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r.value, rel_tol=1e-9, abs_tol=1e-9)]
        assert ranks, f"{r.value} is not an input value"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_monetary_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    rows = reports.approx_monetary_quantiles(spark, data_dir).collect()
    assert [r.probability for r in rows] == [0.05, 0.25, 0.5, 0.75, 0.95]
    _check_quantiles(rows, [r.monetary for r in reports.customer_rfm(spark, data_dir).collect() if r.monetary is not None])


def test_invoice_value_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    rows = reports.approx_invoice_value_quantiles(spark, data_dir).collect()
    _check_quantiles(rows, [r.amount for r in reports.invoice_totals(spark, data_dir).collect() if r.amount is not None])


def test_sample_is_repeatable_and_sized(spark, data_dir):
    first = sorted(map(tuple, reports.sample_silver_lines(spark, data_dir).collect()))
    second = sorted(map(tuple, reports.sample_silver_lines(spark, data_dir).collect()))
    assert first == second
    silver = reports.silver(spark, data_dir)
    n = silver.count()
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    counts = {}
    for r in map(tuple, silver.collect()):
        counts[r] = counts.get(r, 0) + 1
    for r in first:
        assert counts.get(r, 0) >= first.count(r)


def test_month_end_snapshot_equals_point_in_time(spark, data_dir):
    s = reports.silver(spark, data_dir)
    snap = reports.customer_rfm_month_ends(spark, data_dir).where(F.col("month_end") == F.lit("2023-06-30").cast("date"))
    as_of = agg.customer_rfm(s, as_of=datetime(2023, 6, 30, 23, 59, 59))
    a = {r.customer_id: (r.recency, r.frequency, round(r.monetary, 6)) for r in snap.collect()}
    b = {r.customer_id: (r.recency, r.frequency, round(r.monetary, 6)) for r in as_of.collect()}
    assert a == b and len(a) > 0


def test_segment_summary_covers_all_customers(spark, data_dir):
    summary = reports.segment_summary(spark, data_dir).collect()
    customers = reports.customer_rfm(spark, data_dir).count()
    assert sum(r.customers for r in summary) == customers
    assert len(summary) <= 4


def test_cost_falls_with_more_segments(spark, data_dir):
    rows = sorted(reports.segment_cost_by_k(spark, data_dir).collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == list(range(2, 9))
    assert rows[-1].cost < rows[0].cost


def test_rfm_scores_are_quintiles(spark, data_dir):
    rows = reports.customer_rfm_scores(spark, data_dir).collect()
    assert len(rows) == reports.customer_rfm(spark, data_dir).where("recency IS NOT NULL AND monetary IS NOT NULL").count()
    for score in ("r_score", "f_score", "m_score"):
        counts = [sum(1 for r in rows if r[score] == s) for s in range(1, 6)]
        assert sum(counts) == len(rows) and all(1 <= r[score] <= 5 for r in rows)
    by_m = sorted(rows, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(by_m, by_m[1:]))
    by_r = sorted(rows, key=lambda r: r.recency)
    assert all(a.r_score >= b.r_score for a, b in zip(by_r, by_r[1:]))
    assert all(r.rfm_cell == f"{r.r_score}{r.f_score}{r.m_score}" for r in rows)


@pytest.mark.parametrize("name", ["customer_rfm", "sales_by_day_country", "customer_cohort_retention", "late_lines_by_file"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    d = str(data_root() / "sf0.001")
    utc = sorted(map(tuple, getattr(reports, name)(spark, d).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = sorted(map(tuple, getattr(reports, name)(spark, d).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(utc) == len(other)
    for a, b in zip(utc, other):
        assert all((x == y) or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9)) for x, y in zip(a, b))
