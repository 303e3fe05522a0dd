"""Customer segmentation with MLlib k-means.

MLlib's seed fixes the random start only for a fixed row layout: k-means||
samples each partition with the seed and the partition index.  Before every
fit the points are therefore hash-partitioned by customer into a fixed number
of partitions and sorted within them, and the coordinates are rounded far
below the tolerance so that the last bits of floating sums (whose order
depends on the shuffle) cannot change the start.  The same customers then give
the same clusters however the input was partitioned.

Scoring against stored centres needs no model object: the centres (a handful
of rows, size-checked) become literals of a distance expression evaluated in
the JVM, so no join or Python code is involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import DEFAULT_SEGMENT, SEGMENT_LABELS, segment_label

SCALED_FEATURES = ("Recency_Scaled", "Frequency_Scaled", "Monetary_Scaled")
# Decimal places kept in the coordinates handed to k-means.
FIT_DECIMALS = 9


def layout_partitions(customers: int, per_partition: int = 1_000_000, minimum: int = 16) -> int:
    """Partition count for the fit layout: one per ``per_partition`` customers, at least ``minimum``."""
    return max(minimum, -(-int(customers) // per_partition))


def stable_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key`` into a fixed count and sort within partitions."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_vectors(df: DataFrame, cols: Sequence[str] = SCALED_FEATURES, out: str = "scaled_features") -> DataFrame:
    """Rows with their rounded coordinates as a ``scaled_features`` vector."""
    rounded = df.withColumns({f"__fit_{c}": F.round(F.col(c), FIT_DECIMALS) for c in cols})
    return VectorAssembler(inputCols=[f"__fit_{c}" for c in cols], outputCol=out, handleInvalid="error").transform(rounded)


def kmeans_points(
    df: DataFrame,
    cols: Sequence[str] = SCALED_FEATURES,
    key: str = "CustomerID",
    partitions: int = 16,
    out: str = "scaled_features",
) -> DataFrame:
    """:func:`fit_vectors` in a repeatable layout for fitting."""
    return fit_vectors(stable_layout(df, key, partitions), cols, out)


@dataclass(frozen=True)
class PointModel:
    """Few distinct points, each the centre of its own cluster; stands in for a fitted model."""

    points: list[list[float]]

    def clusterCenters(self) -> list[list[float]]:
        return self.points


def fit_kmeans(
    points: DataFrame,
    features: str = "scaled_features",
    k: int = 4,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> KMeansModel | PointModel:
    """Train k-means (k-means|| start, Euclidean distance) on a vector column.

    With at most ``k`` distinct points, of which MLlib may find no start, each
    becomes a centre of its own.
    """
    if points.select(F.approx_count_distinct(features) <= 2 * k).first()[0]:
        distinct = points.select(vector_to_array(features).alias("point")).distinct().orderBy("point").limit(k + 1).collect()
        if len(distinct) <= k:
            return PointModel([r["point"] for r in distinct])
    km = KMeans(
        featuresCol=features,
        predictionCol="Cluster",
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        initMode="k-means||",
        initSteps=2,
        distanceMeasure="euclidean",
    )
    return km.fit(points)


def assign_clusters(df: DataFrame, model: KMeansModel | PointModel, out: str = "Cluster", features: str = "scaled_features") -> DataFrame:
    """Add the zero-based number of the nearest fitted centre."""
    if isinstance(model, PointModel):
        known = F.array(*(F.array(*map(F.lit, p)) for p in model.points))
        return df.withColumn(out, F.array_position(known, vector_to_array(features)).cast("int") - 1)
    return model.setPredictionCol(out).transform(df)


def training_cost(model: KMeansModel | PointModel) -> float:
    """Sum of squared distances of the fitted points to their centres."""
    return 0.0 if isinstance(model, PointModel) else float(model.summary.trainingCost)


def centre_rows(model: KMeansModel) -> list[tuple[int, list[float]]]:
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def squared_distances(centres: Sequence[Sequence[float]], cols: Sequence[str] = SCALED_FEATURES) -> list[Column]:
    out = []
    for c in centres:
        d = None
        for name, v in zip(cols, c):
            term = (F.col(name) - F.lit(float(v))) * (F.col(name) - F.lit(float(v)))
            d = term if d is None else d + term
        out.append(d)
    return out


def nearest_centre(
    df: DataFrame,
    centres: Sequence[tuple[int, Sequence[float]]],
    cols: Sequence[str] = SCALED_FEATURES,
    id_col: str = "cluster_id",
    distance_col: str = "distance",
) -> DataFrame:
    """Nearest of the given centres (ties to the smaller id) and the Euclidean distance to it.

    The centres become part of the plan, so they should be a model's worth, not a table's.
    """
    if not centres:
        raise ValueError("no centres to score against")
    ordered = sorted(centres, key=lambda c: c[0])
    dists = F.array(*squared_distances([c[1] for c in ordered], cols))
    ids = F.array(*[F.lit(int(c[0])) for c in ordered])
    best = F.array_position(dists, F.array_min(dists))
    return df.withColumns(
        {
            id_col: F.element_at(ids, best.cast("int")),
            distance_col: F.sqrt(F.array_min(dists)),
        }
    )


def read_centres(centres: DataFrame, cols: Sequence[str] = ("recency_scaled", "frequency_scaled", "monetary_scaled"), most: int = 1_000) -> list[tuple[int, list[float]]]:
    """Collect stored centres for scoring; a table of more than ``most`` rows is taken for a mistake and raises."""
    rows = centres.select("cluster_id", *cols).limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"centre table holds more than {most} rows")
    return [(int(r[0]), [float(x) for x in r[1:]]) for r in rows]


def label_segments(df: DataFrame, cluster: str = "Cluster", out: str = "Customer_Segment",
                   labels: Sequence[str] = SEGMENT_LABELS, default: str = DEFAULT_SEGMENT) -> DataFrame:
    """Name clusters 0, 1, 2 by ``labels`` and every other number (or NULL) ``default``.

    Cluster numbers are arbitrary, so these names need not rank customer
    value; :func:`ranked_labels` gives value-ordered names.
    """
    return df.withColumn(out, segment_label(cluster, labels, default))


RANKED_LABELS = ("VIP", "Loyal", "Potential", "At Risk")


def segment_means(assigned: DataFrame, cluster: str = "Cluster", cols: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """Mean scaled point and size of each segment."""
    return assigned.groupBy(cluster).agg(F.count("*").alias("size"), *[F.avg(c).alias(c) for c in cols])


def ranked_labels(assigned: DataFrame, cluster: str = "Cluster", out: str = "Customer_Segment",
                  labels: Sequence[str] = RANKED_LABELS) -> DataFrame:
    """Name segments by value: score = Frequency + Monetary - Recency of the member mean.

    The highest score is the first label.  The per-segment means are at most
    k rows, collected to build the naming expression.
    """
    means = segment_means(assigned, cluster).collect()
    if len(means) > len(labels):
        raise ValueError(f"{len(means)} segments but only {len(labels)} labels")
    scored = sorted(
        means,
        key=lambda r: (-(r["Frequency_Scaled"] + r["Monetary_Scaled"] - r["Recency_Scaled"]), r[cluster]),
    )
    expr = None
    for rank, r in enumerate(scored):
        cond = F.col(cluster) == int(r[cluster])
        expr = F.when(cond, labels[rank]) if expr is None else expr.when(cond, labels[rank])
    return assigned.withColumn(out, expr if expr is not None else F.lit(None).cast("string"))
