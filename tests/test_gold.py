"""Gold tables on the hand-written lines, with the values worked out by hand."""

from __future__ import annotations

import pytest
from fixtures import bronze_frame
from support import assert_same_rows

from salesmart.operators.cleaning import clean_transactions
from salesmart.operators.features import FeatureError
from salesmart.plans import gold


@pytest.fixture()
def silver(spark):
    return clean_transactions(bronze_frame(spark))


def test_customer_features_values(silver):
    rows = gold.customer_features(silver).collect()
    expected = [
        (1.0, 31, 3, 20.0, 0.847830, 1.434274, -0.384111),
        (2.0, 31, 2, 40.0, 0.847830, 0.239046, 0.128037),
        (3.0, 25, 1, 0.0, 0.468204, -0.956183, -0.896258),
        (4.0, 0, 2, 15.0, -1.113567, 0.239046, -0.512148),
        (5.0, 1, 1, 100.0, -1.050296, -0.956183, 1.664479),
    ]
    assert_same_rows([tuple(r) for r in rows], expected, rel=0, abs_=5e-7)


def test_feature_invariants(silver):
    features = gold.customer_features(silver)
    rows = features.collect()
    assert sum(r.Frequency for r in rows) == silver.count()
    assert min(r.Recency for r in rows) == 0
    for col in ("Recency_Scaled", "Frequency_Scaled", "Monetary_Scaled"):
        vals = [r[col] for r in rows]
        mean = sum(vals) / len(vals)
        var = sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)
        assert abs(mean) < 1e-9 and abs(var - 1) < 1e-9
    revenue = sum(r.Revenue for r in gold.business_performance(silver).collect())
    assert abs(sum(r.Monetary for r in rows) - revenue) < 1e-9


def test_business_performance_rows(silver):
    rows = gold.business_performance(silver).drop("Year", "Month").collect()
    from datetime import datetime as d

    expected = [
        (d(2021, 3, 1, 9, 0), "UK", 30.0, 9, 2, 2, 1, 2, 15.0),
        (d(2021, 3, 1, 23, 59), "UK", 30.0, 3, 1, 1, 1, 2, 30.0),
        (d(2021, 3, 7, 12, 0), "France", 0.0, 5, 1, 1, 1, 1, 0.0),
        (d(2021, 3, 15, 8, 0), "Germany", -5.0, 1, 1, 1, 1, 2, -5.0),
        (d(2021, 3, 31, 23, 59), "France", 100.0, 10, 1, 1, 1, 4, 100.0),
        (d(2021, 4, 1, 0, 1), "Germany", 20.0, 1, 1, 1, 2, 5, 20.0),
    ]
    assert_same_rows([tuple(r) for r in rows], expected)


def test_product_catalog_prefers_longest_then_smallest(silver):
    got = {r.StockCode: r.Description for r in gold.product_catalog(silver).collect()}
    assert got == {"A1": "RED MUG LARGE", "B2": "AQUA JAR", "C3": None, "D4": "TRAY, OAK", "E5": "ADJUST"}


def test_catalog_plan_has_no_global_sort(silver):
    plan = gold.product_catalog(silver)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan.lower()


def test_null_monetary_stops_features(spark):
    lines = [
        ("1", "A", "X", 1, "2021-01-01 10:00:00", None, 1.0, "UK"),
        ("2", "A", "X", 1, "2021-01-02 10:00:00", 2.0, 2.0, "UK"),
    ]
    with pytest.raises(FeatureError, match="Monetary"):
        gold.customer_features(clean_transactions(bronze_frame(spark, lines)))


def test_empty_silver_stops_features(spark):
    with pytest.raises(FeatureError, match="no customers"):
        gold.customer_features(clean_transactions(bronze_frame(spark, [])))


def test_single_customer_scales_to_zero(spark):
    lines = [("1", "A", "X", 2, "2021-01-01 10:00:00", 3.0, 1.0, "UK")]
    row = gold.customer_features(clean_transactions(bronze_frame(spark, lines))).first()
    assert (row.Recency_Scaled, row.Frequency_Scaled, row.Monetary_Scaled) == (0.0, 0.0, 0.0)


def test_empty_silver_gives_empty_gold_tables(spark):
    empty = clean_transactions(bronze_frame(spark, []))
    assert gold.business_performance(empty).count() == 0
    assert gold.product_catalog(empty).count() == 0


def test_recency_counts_calendar_days(spark):
    lines = [
        ("1", "A", "X", 1, "2021-03-01 23:59:00", 1.0, 1.0, "UK"),
        ("2", "A", "X", 1, "2021-03-02 00:01:00", 1.0, 2.0, "UK"),
    ]
    got = {r.customer_id: r.recency for r in gold.customer_rfm(clean_transactions(bronze_frame(spark, lines))).collect()}
    assert got == {1.0: 1, 2.0: 0}


def test_plans_have_no_python_evaluation(silver):
    for df in (gold.business_performance(silver), gold.product_catalog(silver), gold.customer_rfm(silver)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mllib_scaler_route_matches_column_scaling(silver):
    from salesmart.operators import features as feat

    rfm = feat.rfm_features(gold.customer_rfm(silver))
    vectors = feat.assemble_features(rfm)
    model = feat.fit_scaler(vectors)
    flat = feat.flatten_vector(feat.standardize(vectors, model), "scaled_features", ["r", "f", "m"])
    by_vector = {r.CustomerID: (r.r, r.f, r.m) for r in flat.collect()}
    by_columns = {
        r.CustomerID: (r.Recency_Scaled, r.Frequency_Scaled, r.Monetary_Scaled)
        for r in gold.customer_features(silver).collect()
    }
    assert by_vector.keys() == by_columns.keys()
    for k, v in by_vector.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(v, by_columns[k]))


def test_measure_builders_agree_with_rfm(silver):
    from salesmart.operators import aggregates as agg

    rfm = {r.customer_id: r for r in agg.customer_rfm(silver).collect()}
    rec = {r.customer_id: r.recency for r in agg.customer_recency(silver).collect()}
    freq = {r.customer_id: r.frequency for r in agg.customer_frequency(silver).collect()}
    mon = {r.customer_id: r.monetary for r in agg.customer_monetary(silver).collect()}
    assert all(rec[k] == v.recency and freq[k] == v.frequency and abs(mon[k] - v.monetary) < 1e-9 for k, v in rfm.items())
    anchor = agg.reference_date(silver).first().anchor
    assert anchor.isoformat() == "2021-04-01T00:01:00"
    totals = {(r.invoice_date, r.country): r for r in agg.sales_totals(silver).collect()}
    counts = {(r.invoice_date, r.country): r for r in agg.sales_distinct_counts(silver).collect()}
    kpis = {(r.InvoiceDate, r.Country): r for r in gold.business_performance(silver).collect()}
    for k, r in kpis.items():
        assert totals[k].sales_volume == r.SalesVolume and counts[k].order_count == r.OrderCount


def test_cleaning_filters_reach_the_parquet_scan(spark, scratch_dir):
    from salesmart.sources.tables import write_parquet

    write_parquet(bronze_frame(spark), f"{scratch_dir}/bronze")
    silver = clean_transactions(spark.read.parquet(f"{scratch_dir}/bronze"))
    plan = gold.customer_rfm(silver)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThan(quantity,0)" in line and "IsNotNull(invoice)" in line for line in pushed[:1])
