"""Gold tables and segmentation built from DataFrames (no storage access).

Inputs and outputs use the gold column names: ``CustomerID``, ``InvoiceDate``,
``Revenue`` and so on.  Silver may spell the customer column either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import add_calendar_parts
from salesmart.operators import aggregates as agg
from salesmart.operators import clustering as km
from salesmart.operators import features as feat
from salesmart.operators.cleaning import TITLE_CASE_NAMES, rename_columns
from salesmart.sources.tables import checkpointed

BUSINESS_COLUMNS = (
    "InvoiceDate",
    "Country",
    "Revenue",
    "SalesVolume",
    "OrderCount",
    "CustomerCount",
    "Year",
    "Quarter",
    "Month",
    "DayOfWeek",
    "AOV",
)
SEGMENT_COLUMNS = ("CustomerID", "Recency", "Frequency", "Monetary", "Customer_Segment")


def _silver(df: DataFrame) -> DataFrame:
    return rename_columns(df, TITLE_CASE_NAMES)


def customer_rfm(silver: DataFrame) -> DataFrame:
    return agg.customer_rfm(_silver(silver))


def customer_features(silver: DataFrame) -> DataFrame:
    """Gold customer table: raw and standardized RFM per customer.

    Fails with :class:`~salesmart.operators.features.FeatureError` before
    anything is written when silver is empty or a customer has no dated or
    priced line.
    """
    return feat.customer_features(checkpointed(customer_rfm(silver)))


def business_performance(silver: DataFrame, approximate: bool = False, rsd: float = 0.03) -> DataFrame:
    """Sales KPIs per invoice timestamp and country, with calendar parts and AOV.

    The grain is the full timestamp; a NULL time or country forms its own
    group.  With ``approximate`` the distinct counts come from sketches of
    relative deviation ``rsd``: groups at this grain are many and small, so a
    compact sketch (0.03) costs about as much as the exact count while a
    1% sketch would cost ten times more.
    """
    s = _silver(silver)
    kpis = agg.sales_kpis(
        s,
        [F.col("invoice_date").alias("InvoiceDate"), F.col("country").alias("Country")],
        names=agg.GOLD_KPI_NAMES,
        approximate=approximate,
        rsd=rsd,
    )
    return add_calendar_parts(kpis, "InvoiceDate").select(*BUSINESS_COLUMNS)


def product_catalog(silver: DataFrame) -> DataFrame:
    """One description per stock code: the longest, ties to the smaller string."""
    s = _silver(silver)
    return agg.longest_per_key(s, "stock_code", "description").select(
        F.col("stock_code").alias("StockCode"), F.col("description").alias("Description")
    )


def fit_segments(features: DataFrame, k: int = 4, seed: int = 42, partitions: int | None = None,
                 materialize: bool = True):
    """Fit k-means on the scaled RFM points of the gold customer table.

    The fit layout has ``partitions`` partitions, or by default one per
    million customers (at least 16): a count that depends only on the
    customers, so the same customers always give the same layout and result.
    With ``materialize`` the features are checkpointed first, so the fit and
    the scoring do not recompute them; pass False when they are read from a
    stored table.  Returns the model and the features with their ``Cluster``,
    scored where they lie, without the layout that the fit needs.
    """
    if materialize:
        features = checkpointed(features)
    if partitions is None:
        partitions = km.layout_partitions(features.count())
    points = km.kmeans_points(features, partitions=partitions)
    model = km.fit_kmeans(points, k=k, seed=seed)
    return model, km.assign_clusters(km.fit_vectors(features), model)


def segment_customers(features: DataFrame, k: int = 4, seed: int = 42, partitions: int | None = None,
                      materialize: bool = True) -> DataFrame:
    """Cluster customers and name clusters 0, 1, 2 'VIP', 'Loyal', 'Potential', others 'At Risk'.

    Cluster numbers are arbitrary, so the names need not rank value; see
    :func:`segment_customers_ranked`.
    """
    _, assigned = fit_segments(features, k, seed, partitions, materialize)
    return km.label_segments(assigned).select(*SEGMENT_COLUMNS)


def segment_customers_ranked(features: DataFrame, k: int = 4, seed: int = 42, partitions: int | None = None,
                             materialize: bool = True) -> DataFrame:
    """As :func:`segment_customers`, but names follow the segment's value score."""
    _, assigned = fit_segments(features, k, seed, partitions, materialize)
    return km.ranked_labels(assigned).select(*SEGMENT_COLUMNS)


def ranked_segments(silver: DataFrame) -> DataFrame:
    """(CustomerID, Customer_Segment) of a fit on the customers that have all three RFM values; no rows if none has."""
    rfm = checkpointed(customer_rfm(silver).dropna(subset=["recency", "frequency", "monetary"]))
    if rfm.isEmpty():
        return rfm.select(F.col("customer_id").alias("CustomerID"), F.lit(None).cast("string").alias("Customer_Segment"))
    return segment_customers_ranked(feat.customer_features(rfm)).select("CustomerID", "Customer_Segment")


def segment_migration(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Each current customer's segment in a fit on ``earlier`` silver lines and in one on ``current`` ones.

    Both fits have their own reference date and scaling.  A segment is NULL
    where the customer took no part in that fit, which is not a change.
    """
    previous = ranked_segments(earlier).withColumnRenamed("Customer_Segment", "Previous_Segment")
    now = ranked_segments(current).withColumnRenamed("Customer_Segment", "Current_Segment")
    customers = _silver(current).select(F.col("customer_id").alias("CustomerID")).distinct()
    return customers.join(previous, "CustomerID", "left").join(now, "CustomerID", "left").withColumn(
        "Changed", F.coalesce(F.col("Previous_Segment") != F.col("Current_Segment"), F.lit(False))
    )


def segment_centres(features: DataFrame, k: int = 4, seed: int = 42, partitions: int | None = None,
                    materialize: bool = True) -> DataFrame:
    """Fitted centres with their sizes, in the stored-centre layout."""
    model, assigned = fit_segments(features, k, seed, partitions, materialize)
    spark = features.sparkSession
    centres = spark.createDataFrame(
        [(i, *c) for i, c in km.centre_rows(model)],
        "cluster_id int, recency_scaled double, frequency_scaled double, monetary_scaled double",
    )
    sizes = assigned.groupBy(F.col("Cluster").alias("cluster_id")).agg(F.count("*").alias("size"))
    return centres.join(sizes, "cluster_id", "left").select(
        "cluster_id", "recency_scaled", "frequency_scaled", "monetary_scaled",
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, average recency, frequency and spend, and total spend per segment."""
    return segments.groupBy("Customer_Segment").agg(
        F.count("*").alias("customers"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"),
        F.avg("Monetary").alias("avg_monetary"),
        F.sum("Monetary").alias("total_monetary"),
    )


def segment_cost_by_k(features: DataFrame, ks=range(2, 9), seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Within-segment sum of squared distances for each k, to judge the choice of k."""
    features = checkpointed(features)
    if partitions is None:
        partitions = km.layout_partitions(features.count())
    points = km.kmeans_points(features, partitions=partitions).persist()
    try:
        rows = []
        for k in ks:
            model = km.fit_kmeans(points, k=k, seed=seed)
            rows.append((int(k), len(model.clusterCenters()), km.training_cost(model)))
    finally:
        points.unpersist()
    return features.sparkSession.createDataFrame(rows, "k int, clusters int, cost double")


def current_segments(rfm: DataFrame, centres: DataFrame) -> DataFrame:
    """Score customers against stored centres by the standardization statistics of ``rfm`` itself.

    Customers without all three features take no part.
    """
    complete = checkpointed(rfm.where(F.col("recency").isNotNull() & F.col("monetary").isNotNull()))
    stats = [
        feat.ScalerStats(r["feature"], int(r["n"]), float(r["mean"] or 0.0), float(r["std"] or 0.0))
        for r in feat.scaler_stats_frame(feat.rfm_features(complete)).collect()
    ]
    return assign_segments(complete, stats, km.read_centres(centres))


def assign_segments(rfm: DataFrame, stats_rows, centres) -> DataFrame:
    """Score customers against stored centres: nearest centre, distance and label."""
    points = feat.standardize_columns(feat.rfm_features(rfm), stats_rows)
    scored = km.nearest_centre(points, centres)
    return km.label_segments(scored, cluster="cluster_id").select(
        "CustomerID", *km.SCALED_FEATURES, F.col("cluster_id").cast("int"), "distance", "Customer_Segment"
    )
