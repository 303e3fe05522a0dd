"""K-means segmentation: planted clusters, laws on real tables, labels and scoring."""

from __future__ import annotations

import math

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from salesmart.functions.columns import segment_label
from salesmart.operators import clustering as km
from salesmart.plans import gold, reports
from salesmart.sources.tables import load_table

FEATURES = ("Recency_Scaled", "Frequency_Scaled", "Monetary_Scaled")


def _planted(spark, partitions):
    centres = [(0, 0, 0), (10, 0, 0), (0, 10, 0), (0, 0, 10)]
    rows = []
    cid = 0
    for cx, cy, cz in centres:
        for i in range(25):
            d = (i % 5) * 0.01
            rows.append((float(cid), 1, 1, 1.0, cx + d, cy - d, cz + d / 2))
            cid += 1
    df = spark.createDataFrame(
        rows, "CustomerID double, Recency int, Frequency bigint, Monetary double, "
        "Recency_Scaled double, Frequency_Scaled double, Monetary_Scaled double"
    )
    return df.repartition(partitions)


def test_planted_clusters_are_recovered_under_any_partitioning(spark):
    results = []
    for parts in (1, 3, 7):
        seg = gold.segment_customers(_planted(spark, parts))
        groups = seg.groupBy("Customer_Segment").agg(F.collect_set(F.floor(F.col("CustomerID") / 25)).alias("g"))
        results.append(sorted((r.Customer_Segment, tuple(sorted(r.g))) for r in groups.collect()))
    assert all(len(g) == 1 for _, g in results[0])
    assert len(results[0]) == 4
    assert results[0] == results[1] == results[2]


def test_two_distinct_points_give_two_centres(spark):
    rows = [(float(i), 1, 1, 1.0, float(i % 2), 0.0, 0.0) for i in range(10)]
    df = spark.createDataFrame(
        rows, "CustomerID double, Recency int, Frequency bigint, Monetary double, "
        "Recency_Scaled double, Frequency_Scaled double, Monetary_Scaled double"
    )
    model, _ = gold.fit_segments(df)
    assert len(model.clusterCenters()) == 2


@pytest.mark.parametrize("customers", [1, 2, 3])
def test_few_customers_are_segments_of_their_own(spark, customers):
    rows = [(float(i), i, i, float(i), i - 1.0, 0.0, -i / 3) for i in range(customers)]
    df = spark.createDataFrame(
        rows, "CustomerID double, Recency int, Frequency bigint, Monetary double, "
        "Recency_Scaled double, Frequency_Scaled double, Monetary_Scaled double"
    )
    for segments in (gold.segment_customers(df), gold.segment_customers_ranked(df)):
        assert len({r.Customer_Segment for r in segments.collect()}) == customers
    assert [r["size"] for r in gold.segment_centres(df).collect()] == [1] * customers
    assert [r.clusters for r in gold.segment_cost_by_k(df, ks=(2, 3)).collect()] == [min(k, customers) for k in (2, 3)]


def test_labels_follow_cluster_numbers(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "c int")
    got = [r[0] for r in df.select(segment_label("c")).collect()]
    assert got == ["VIP", "Loyal", "Potential", "At Risk", "At Risk"]


@pytest.fixture(scope="module")
def features(spark):
    silver = reports.silver(spark, str(data_root() / "sf0.001"))
    return gold.customer_features(silver)


def _nearest_own_mean(points, tolerance=1e-4):
    means = {}
    for p in points:
        means.setdefault(p[0], []).append(p[1])
    centres = {k: [sum(c) / len(v) for c in zip(*v)] for k, v in means.items()}
    for label, x in points:
        own = math.dist(x, centres[label])
        best = min(math.dist(x, c) for c in centres.values())
        assert own <= best + tolerance


def test_segment_laws_on_real_customers(spark, features):
    seg = gold.segment_customers(features)
    joined = seg.join(features.select("CustomerID", *FEATURES), "CustomerID").collect()
    assert len(joined) == features.count() == len({r.CustomerID for r in joined})
    assert len({r.Customer_Segment for r in joined}) <= 4
    _nearest_own_mean([(r.Customer_Segment, [r[c] for c in FEATURES]) for r in joined])
    reshuffled = gold.segment_customers(features.repartition(5)).collect()
    assert sorted(map(tuple, reshuffled)) == sorted(map(tuple, seg.collect()))


def test_ranked_labels_put_the_best_segment_first(spark, features):
    seg = gold.segment_customers_ranked(features).join(features.select("CustomerID", *FEATURES), "CustomerID")
    scores = {
        r.Customer_Segment: r.s
        for r in seg.groupBy("Customer_Segment")
        .agg((F.avg("Frequency_Scaled") + F.avg("Monetary_Scaled") - F.avg("Recency_Scaled")).alias("s"))
        .collect()
    }
    assert scores["VIP"] == max(scores.values())


def test_migration_compares_two_refreshes(spark):
    def lines(spend):
        rows = [("1", "A", "x", 1, day, price, customer, "Spain") for customer, (day, price) in spend.items()]
        columns = "invoice string, stock_code string, description string, quantity int, day string, price double, customer_id double, country string"
        return spark.createDataFrame(rows, columns).withColumn("invoice_date", F.to_timestamp("day")).drop("day")

    # Ten customers at each of four levels of spend; the top and the bottom level change places.
    day, levels = "2024-01-09", [1000.0, 600.0, 300.0, 10.0]
    before = {float(i): (day, levels[i // 10] + i % 10) for i in range(40)} | {98.0: (None, 5.0)}
    after = {float(i): (day, levels[[3, 1, 2, 0][i // 10]] + i % 10) for i in range(40)} | {98.0: (None, 5.0), 99.0: (day, 1005.0)}
    earlier, current = lines(before), lines(after)
    got = {r.CustomerID: tuple(r)[1:] for r in gold.segment_migration(earlier, current).collect()}
    kept = [("Loyal", "Loyal", False), ("Potential", "Potential", False)]
    expected = [("VIP", "At Risk", True), *kept, ("At Risk", "VIP", True)]
    assert got == {float(i): expected[i // 10] for i in range(40)} | {98.0: (None, None, False), 99.0: (None, "VIP", False)}
    first = gold.segment_migration(earlier.limit(0), current).collect()
    assert len(first) == 42 and all(r.Previous_Segment is None and not r.Changed for r in first)


def test_centres_lie_at_their_members_mean(spark, features):
    centres = gold.segment_centres(features).collect()
    assert sum(r["size"] for r in centres) == features.count()
    assert len(centres) <= 4
    stored = [(r.cluster_id, [r.recency_scaled, r.frequency_scaled, r.monetary_scaled]) for r in centres]
    scored = km.nearest_centre(features, stored)
    means = scored.groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
    by_id = dict(stored)
    for m in means:
        assert math.dist([m[c] for c in FEATURES], by_id[m.cluster_id]) < 1e-4


def test_scoring_picks_the_nearest_stored_centre(spark):
    d = str(data_root() / "sf0.001")
    scored = reports.assign_segments(spark, d).collect()
    centres = [(r.cluster_id, [r.recency_scaled, r.frequency_scaled, r.monetary_scaled])
               for r in load_table(spark, d, "segment_centres").collect()]
    for r in scored:
        x = [r[c] for c in FEATURES]
        dists = sorted((math.dist(x, c), i) for i, c in centres)
        assert r.cluster_id == dists[0][1]
        assert abs(r.distance - dists[0][0]) < 1e-9


def test_segments_do_not_depend_on_the_bronze_layout(spark):
    from salesmart.operators.cleaning import clean_transactions

    bronze = load_table(spark, str(data_root() / "sf0.001"), "invoice_lines")
    results = []
    for layout in (bronze, bronze.repartition(7), bronze.repartition(3, "invoice")):
        seg = gold.segment_customers(gold.customer_features(clean_transactions(layout)))
        results.append(sorted((r.CustomerID, r.Customer_Segment) for r in seg.collect()))
    assert results[0] == results[1] == results[2]
